from datetime import datetime

from quarry.llm import urls


def test_paths_keep_their_case_and_hosts_do_not(spark):
    day = datetime(2024, 1, 2)
    entries = spark.createDataFrame([("OK.example/Ads", day, "a", True), ("Bad.Example", day, "b", True)],
                                    "pattern string, listed_at timestamp, category string, listed boolean")
    cases = {"http://ok.example/Ads": "ok.example/Ads", "http://Ok.Example/Ads/?q=1": "ok.example/Ads", "http://ok.example/ads": None,
             "http://bad.example/X": "bad.example"}
    captures = spark.createDataFrame([(i, url, day) for i, url in enumerate(cases)], "page_id long, url string, fetched_at timestamp")
    found = {r.url: r.matched for r in urls.judge_captures(captures, entries).collect()}
    assert found == cases
