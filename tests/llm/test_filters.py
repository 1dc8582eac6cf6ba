from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quarry.llm import language, licenses, quality, secrets, urls

WORDS = {"en": "the river and old mill stood where water turned wheel with their friends",
         "de": "der fluss und die alte mühle standen wo das wasser mit ihren freunden floss",
         "fr": "la rivière et le vieux moulin étaient où leurs amis tournaient avec une roue"}


def test_measures_equal_plain_counting(documents):
    texts = [None, "", " \n\t ", "a b c a b c", "x x x x", "one # two $$\none # two $$\n\n<b> & c\n", "to " * 3000, "a b", "ü ö | ü\x0b ö"]
    rows = {r.doc_id: r for r in quality.text_measures(documents(texts)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        inside = {p for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for p in (k, k + 1, k + 2)}
        lines = [x for x in (text or "").split("\n") if x.encode().split()]
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_symbols, rows[i].n_dup_lines, rows[i].n_repeat_words) == (
            len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside))


def test_documents_of_shared_lines_are_rejected(documents):
    menu = "home about contact imprint privacy"
    own = [" ".join(f"word{i}x{k}" for k in range(60)) for i in range(30)]
    texts = [f"{menu}\n{t}" for t in own] + ["\n".join([menu.upper()] * 12), None, own[0]]
    rows = {r.doc_id: r for r in quality.quality_verdicts(documents(texts), min_words=5, max_repeated=100).collect()}
    assert len(rows) == len(texts)
    assert all(rows[i].kept and rows[i].removed_chars == len(menu) for i in range(30))
    assert not rows[30].base_failed and not rows[30].kept and rows[32].kept and rows[31].base_failed
    strict = quality.quality_verdicts(documents([menu + f" {k}" for k in range(10, 50)]), min_words=5).collect()
    assert not any(r.kept for r in strict)  # digits don't tell lines apart


def test_lists_count_from_their_date_on(spark):
    at = lambda day: datetime(2024, 1, day)
    entries = spark.createDataFrame([
        ("bad.example", at(5), "a", True), ("bad.example", at(9), "a", False), ("sub.bad.example", at(7), "b", True),
        ("ok.example/ads", at(2), "c", True), (None, at(1), "d", True), ("late.example", None, "e", True),
    ], "pattern string, listed_at timestamp, category string, listed boolean")
    cases = [
        ("http://bad.example/x", 4, None), ("http://bad.example/x", 5, "bad.example"), ("https://user@WWW.Bad.Example:80/", 8, "bad.example"),
        ("http://bad.example", 9, None), ("http://sub.bad.example/", 8, "sub.bad.example"), ("http://sub.bad.example/", 10, "sub.bad.example"),
        ("http://notbad.example/", 8, None), ("https://www.ok.example/ads/?q=1#x", 3, "ok.example/ads"), ("https://ok.example/adsense", 3, None),
        (None, 8, None), ("no address", 8, None), ("http://late.example/", 8, None),
    ]
    captures = spark.createDataFrame([(i, u, at(d)) for i, (u, d, _) in enumerate(cases)] + [(99, "http://bad.example", None)],
                                     "page_id long, url string, fetched_at timestamp")
    rows = {r.page_id: r for r in urls.judge_captures(captures, entries).collect()}
    assert {i: r.matched for i, r in rows.items()} == {**{i: m for i, (_, _, m) in enumerate(cases)}, 99: None}
    assert all(r.blocked == (r.matched is not None) for r in rows.values())


def test_languages_of_held_out_texts(documents):
    texts, langs = [], []
    for lang, words in WORDS.items():
        w = words.split()
        for i in range(60):
            texts.append(" ".join(w[(i * 7 + k * (i % 5 + 1)) % len(w)] for k in range(25)))
            langs.append(lang)
    docs = documents(texts, langs)
    rows = language.identify_languages(docs, language.learned_languages(docs)).join(docs, "doc_id").filter(language.held_out(F.col("doc_id"))).collect()
    assert len(rows) > 20 and all(r.lang_pred == r.lang and r.accepted and 0.5 < r.score <= 1 for r in rows)
    odd = documents([None, "", "12 34 ..", texts[0]])
    samples = language.learned_languages(docs)
    assert [r.lang_pred for r in language.identify_languages(odd, samples).orderBy("doc_id").collect()] == ["und", "und", "und", "en"]
    assert [r.doc_id for r in language.with_clear_language(odd, samples).collect()] == [3]
    assert {r.lang_pred for r in language.identify_languages(docs, {}).collect()} == {"und"}


def test_licence_families(documents):
    cases = {"Licensed under the Apache License, Version 2.0.": "Apache-2.0", "// Released under the MIT License (see file)": "MIT",
             "This work is licensed under the GNU General Public License, version 2.": "GPL", "He lost his driving license in May.": "unknown",
             "All rights reserved, copyright 2020.": "unknown", "Licensed under CC BY-NC 4.0": "CC-BY-NC"}
    rows = licenses.find_licenses(documents([None, "", "no rights here", "first line\n" + "\n".join(cases)])).collect()
    assert {r.line - 2: r.family for r in rows} == dict(enumerate(cases.values()))


@pytest.fixture(scope="module")
def forest(spark):
    return secrets.fit_forest(secrets.seed_findings(spark))


def test_credentials_are_found_and_marked(documents, forest):
    # All credentials here are made up for the test.
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    texts = [f'use token = "{key}" now, token = "{key[::-1]}"', "card 4929348385146306 and report-general-station-weather", None, "",
             f"{key} is no word but see sha1 checksum"]
    docs = documents(texts)
    found = secrets.find_secrets(docs, forest)
    cleaned = {r.doc_id: r.text for r in secrets.redact(docs, found).collect()}
    assert cleaned[0] == 'use token = "<secret>" now, token = "<secret>"'
    assert [cleaned[i] for i in (1, 2, 3)] == texts[1:4]


def test_forest_on_findings_kept_from_training(spark):
    findings = secrets.seed_findings(spark, 1200).withColumn("doc_id", F.monotonically_increasing_id())
    forest = secrets.fit_forest(findings.filter("doc_id < 800"))
    rest = findings.filter("doc_id >= 800")
    judged = secrets.find_secrets(rest, forest, path="path").groupBy("doc_id").agg(F.max("secret").alias("found"))
    right = judged.join(rest, "doc_id").selectExpr("avg(int(found = secret))").first()[0]
    assert right > 0.9
