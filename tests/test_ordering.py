import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from quarry.operators.ordering import dense_index, global_rank, ordered_scan, top_k_per_group


def test_ordered_scan_matches_pandas_across_partitions(spark):
    rng = np.random.default_rng(3)
    n = 3000
    pdf = pd.DataFrame({"g": rng.integers(0, 3, n), "t": rng.permutation(n), "v": rng.normal(size=n)})
    pdf.loc[::17, "v"] = np.nan  # a few missing values
    df = spark.createDataFrame(pdf).withColumn("v", F.when(F.isnan("v"), None).otherwise(F.col("v")))
    out = ordered_scan(df, [F.col("t").asc()], group_cols=["g"], sums=["v"], lags=["v"], partitions=7).toPandas()
    ref = pdf.sort_values(["g", "t"]).copy()
    ref["row"] = ref.groupby("g").cumcount() + 1
    ref["cum"] = ref["v"].fillna(0).groupby(ref["g"]).cumsum()
    ref["prev"] = ref.groupby("g")["v"].shift()
    m = out.merge(ref, on=["g", "t"])
    assert len(m) == n
    assert (m["_row"] == m["row"]).all()
    assert np.allclose(m["cum_v"], m["cum"])
    assert ((m["prev_v"].isna() & m["prev"].isna()) | np.isclose(m["prev_v"], m["prev"])).all()


def test_global_rank_and_dense_index(spark):
    df = spark.createDataFrame([(5, 1), (3, 2), (5, 3), (9, 4), (3, 5)], "k long, id long")
    ranked = {r["id"]: r["rank"] for r in global_rank(df, [F.col("k").desc(), F.col("id").asc()], partitions=3).collect()}
    assert ranked == {4: 1, 1: 2, 3: 3, 2: 4, 5: 5}
    idx = {r["k"]: r["ix"] for r in dense_index(df, "k", "ix", partitions=2).collect()}
    assert idx == {3: 0, 5: 1, 9: 2}


def test_top_k_per_group_with_ties(spark):
    df = spark.createDataFrame([("a", 1, 10), ("a", 2, 10), ("a", 3, 5), ("b", 4, 1)], "g string, id long, n long")
    out = top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("id").asc()], 2).select("g", "id", "rank").collect()
    assert sorted(map(tuple, out)) == [("a", 1, 1), ("a", 2, 2), ("b", 4, 1)]


def test_groups_with_nulls_span_batches(spark):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        df = spark.range(600).select("id", F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("g"))
        out = ordered_scan(df, [F.col("id").asc()], group_cols=["g"], partitions=5).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert {r.id: r._row for r in out} == {i: i // 3 + 1 for i in range(600)}
