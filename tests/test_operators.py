import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.operators import aggregates as A
from quarry.operators import layout as L
from quarry.operators import relational as R
from quarry.operators import udf as U


def ints(spark, xs, name="x"):
    return spark.createDataFrame([(x,) for x in xs], f"{name} long")


def drawn(seed, n, *choices):
    """Rows of random values, many of them repeated."""
    draw = random.Random(seed)
    return [tuple(draw.choice(c) for c in choices) for _ in range(n)]


def test_set_operations(spark):
    left, right = ([x for x, in drawn(seed, 40, [None, *range(30)])] for seed in (1, 2))
    a, b = ints(spark, left), ints(spark, right)
    assert {r[0] for r in R.intersect(a, b).collect()} == set(left) & set(right)
    assert Counter(r[0] for r in R.subtract(a, b).collect()) == Counter(x for x in left if x not in right)


def test_keyed_aggregates(spark):
    rows = [(k, v, t) for t, (k, v) in enumerate(drawn(3, 60, "pqrs", range(-9, 10)))]
    df = spark.createDataFrame(rows, "k string, v long, t long").repartition(3)
    by_key = {key: [v for k, v, _ in rows if k == key] for key in {r[0] for r in rows}}
    assert {r["k"]: r["v"] for r in A.as_map(df, "k", "v", "t").collect()} == {k: vs[-1] for k, vs in by_key.items()}
    assert {r["k"]: r["values"] for r in A.group_values(df, ["k"], "v").collect()} == {k: sorted(vs) for k, vs in by_key.items()}
    assert {r["k"]: r["mean"] for r in A.combine_mean(df, ["k"], "v").collect()} == pytest.approx({k: sum(vs) / len(vs) for k, vs in by_key.items()})


def test_sum_squares_and_extremes(spark):
    assert A.sum_squares(ints(spark, range(4)), "x").collect()[0][0] == 14
    assert A.sum_squares(ints(spark, range(1, 10000)), "x").collect()[0][0] == 333283335000
    words = spark.createDataFrame([("k" * n,) for n in range(2, 7)] + [("m" * 6,)], "w string")
    r = A.extreme_by_length(words, "w").collect()[0]
    assert (r["shortest"], r["longest"]) == ("kk", "mmmmmm")


def test_joins_and_not_in(spark):
    left, right = drawn(4, 25, range(12), range(5)), drawn(5, 9, range(12), range(5))
    a, b = (spark.createDataFrame(rows, "k long, v long") for rows in (left, right))
    assert Counter(map(tuple, R.join_suffixed(a, b, ["k"]).collect())) == Counter((k, v, w) for k, v in left for j, w in right if j == k)
    alone = [row for row in left if row[0] not in {k for k, _ in right}]
    assert Counter(map(tuple, R.subtract_by_key(a, b, ["k"]).collect())) == Counter(alone)
    assert Counter(map(tuple, R.not_in(spark, a, b, "k").collect())) == Counter(alone)
    with_null = b.select("k").union(spark.createDataFrame([(None,)], "k long"))
    assert R.not_in(spark, a, with_null, "k").count() == 0
    assert R.subtract_by_key(a, with_null, ["k"]).count() == len(alone)


def test_layout_and_bucket(spark):
    df = spark.range(0, 1_000_000, 5).select(F.col("id").alias("k"))
    sizes = {r["bucket"]: r["n_rows"] for r in L.bucket_sizes(df, "k", 10).collect()}
    assert sizes[0] == 100_000 and sizes[5] == 100_000 and sum(sizes.values()) == 200_000 and sizes[3] == 0
    years = spark.createDataFrame([(1850,), (1950,), (2005,), (2020,)], "y long")
    labs = [r[0] for r in years.select(R.bucket(F.col("y"), [1900, 2000, 2010], ["old", "mid", "new"], "bad")).collect()]
    assert labs == ["old", "mid", "new", "bad"]


def test_user_accumulator_and_table_function(spark):
    pairs = drawn(6, 50, range(4), [0.5, 1.25, 8.0, -3.0])
    kv = spark.createDataFrame(pairs, "k long, v double").repartition(3)
    means = {key: sum(v for k, v in pairs if k == key) / sum(k == key for k, _ in pairs) for key in {k for k, _ in pairs}}
    got = U.aggregate_by(kv, ["k"], "v", create=lambda: (0.0, 0), add=lambda s, v: (s[0] + v, s[1] + 1),
                         merge=lambda a, b: (a[0] + b[0], a[1] + b[1]), finish=lambda s: s[0] / s[1],
                         result_type="double")
    assert {r["k"]: r["result"] for r in got.collect()} == pytest.approx(means)
    rows = spark.createDataFrame([(1, 3), (2, 0)], "id long, n long")
    out = U.expand_rows(rows, lambda n: [(i,) for i in range(n)], ["n"], "i long")
    assert sorted((r["id"], r["i"]) for r in out.collect()) == [(1, 0), (1, 1), (1, 2)]
    scaled = U.apply_scalar(rows, lambda s: s * 2, ["n"], "long", "n2")
    assert sorted(r["n2"] for r in scaled.collect()) == [0, 6]
    centered = U.subtract_group_mean(kv, ["k"], "v")
    assert sorted(r["v"] for r in centered.collect()) == pytest.approx(sorted(v - means[k] for k, v in pairs))


def test_bucket_by_modulo_places_keys(spark):
    df = spark.range(0, 200).select(F.col("id").alias("k"))
    placed = L.bucket_by_modulo(df, "k", 4).select("k", F.spark_partition_id().alias("p")).collect()
    assert len(placed) == 200 and all(r["p"] == r["k"] % 4 for r in placed)


def test_keyed_split_and_sample_are_reproducible(spark):
    df = spark.range(0, 5000).select(F.col("id").alias("k"))
    a = R.keyed_split(df, [6, 2, 2], 99, "k").groupBy("part").count().collect()
    b = R.keyed_split(df.repartition(7), [6, 2, 2], 99, "k").groupBy("part").count().collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    shares = {r["part"]: r["count"] / 5000 for r in a}
    assert abs(shares[0] - 0.6) < 0.03 and abs(shares[2] - 0.2) < 0.03
    s1 = {r["k"] for r in R.keyed_sample(df, 0.1, 7, "k").collect()}
    s2 = {r["k"] for r in R.keyed_sample(df.repartition(3), 0.1, 7, "k").collect()}
    assert s1 == s2 and 350 < len(s1) < 650


def test_melt_pivot_and_frequent(spark):
    wide = spark.createDataFrame([(1, 2.0, None), (2, None, 4.0)], "id long, a double, b double")
    long = {(r["id"], r["variable"]): r["value"] for r in A.melt(wide, ["id"], ["a", "b"]).collect()}
    assert long == {(1, "a"): 2.0, (2, "b"): 4.0}
    back = {r["id"]: (r["a"], r["b"]) for r in A.pivot(A.melt(wide, ["id"], ["a", "b"]), "id", "variable", "value", ["a", "b"]).collect()}
    assert back == {1: (2.0, 0.0), 2: (0.0, 4.0)}
    tags = spark.createDataFrame([("x",)] * 5 + [("y",)] * 1 + [("z",)] * 4, "t string")
    assert sorted(r["t"] for r in A.frequent_items(tags, "t", 0.4).collect()) == ["x", "z"]
