import pandas as pd

from quarry.streaming import rating_stats, weather_ingest


def test_rating_stats_survive_restart(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = pd.DataFrame({"user_id": [1, 1, 2], "movie_id": [10, 10, 10], "rating": [4.0, 4.0, 2.0],
                          "rated_at": [100, 100, None]})
    late = pd.DataFrame({"user_id": [3, 1], "movie_id": [10, 11], "rating": [3.0, 5.0], "rated_at": [50, 90]})
    spark.createDataFrame(first, rating_stats.RATINGS_SCHEMA).write.parquet(src)
    rating_stats.start(spark, src, out, ckpt).awaitTermination()
    spark.createDataFrame(late, rating_stats.RATINGS_SCHEMA).write.mode("append").parquet(src)
    rating_stats.start(spark, src, out, ckpt).awaitTermination()
    rating_stats.start(spark, src, out, ckpt).awaitTermination()  # nothing new: nothing counted twice
    got = {r["movie_id"]: (r["n_rows"], r["mean_rating"], r["last_rated_at"]) for r in rating_stats.results(spark, out).collect()}
    assert got == {10: (3, 3.0, 100), 11: (1, 5.0, 90)}


def test_weather_ingest_quarantines_and_resumes(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    # made-up CSV lines, with a blank and a broken line among them
    good = "S1,TMAX,2001," + ",".join(["5"] * 365)
    wave1 = spark.createDataFrame([(good, "a.csv"), ("", "a.csv"), (good, "a.csv")], "line string, source_file string")
    wave2 = spark.createDataFrame([("bad,line", "b.csv"), (good.replace("S1", "S2"), "b.csv")], "line string, source_file string")
    wave1.write.partitionBy("source_file").text(landing)
    weather_ingest.run_available(spark, landing, out, ckpt)
    wave2.write.mode("append").partitionBy("source_file").text(landing)
    weather_ingest.run_available(spark, landing, out, ckpt)
    rows = sorted(r["station"] for r in weather_ingest.good_rows(spark, out).collect())
    assert rows == ["S1", "S1", "S2"]
    assert weather_ingest.bad_lines(spark, out).count() == 2
