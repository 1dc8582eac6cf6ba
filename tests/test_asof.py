import random

import pytest
from pyspark.sql import functions as F

from quarry.operators.asof import join_as_of


@pytest.mark.parametrize("partitions", [1, 9])
def test_equals_looking_at_every_row(spark, partitions):
    """One key holds most rows, times repeat, and keys, times and values are missing at times."""
    draw = random.Random(4)
    some = lambda choices, null=0.05: None if draw.random() < null else draw.choice(choices)
    keys, times = [1, 1, 1, 1, 2, 3], range(40)
    right = [(some(keys), some(times), some([0.5, 1.0, 4.0]), i) for i in range(700)]
    left = [(some(keys), some(times), f"row {i % 90}") for i in range(200)]
    got = join_as_of(spark.createDataFrame(left, "k int, t int, name string"), spark.createDataFrame(right, "k int, at int, v double, n int"),
                     ["k"], "t", "at", latest=["v", "n"], sums=["v"], ties=[F.col("n")], partitions=partitions).collect()
    expected = []
    for k, t, name in left:
        before = sorted((r for r in right if None not in (k, t, r[1]) and r[0] == k and r[1] <= t), key=lambda r: (r[1], r[3]))
        values = [r[2] for r in before if r[2] is not None]
        expected.append((k, t, name, values[-1] if values else None, float(before[-1][3]) if before else None, sum(values)))
    order = lambda row: tuple((x is None, x) for x in map(str, row))
    assert sorted(map(tuple, got), key=order) == sorted(expected, key=order)


def test_sides_without_rows(spark):
    one = spark.createDataFrame([(1, 5, 2.0)], "k int, t int, v double")
    assert [tuple(r) for r in join_as_of(one, one.limit(0), ["k"], "t", "t", latest=["v"], sums=["v"]).collect()] == [(1, 5, 2.0, None, 0.0)]
    assert join_as_of(one.limit(0), one, ["k"], "t", "t", latest=["v"]).count() == 0
