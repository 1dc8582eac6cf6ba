"""Connected components of a graph given as edges, by repeated joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize


class Groups:
    """Union by smallest member, for the few rows that a task compares at a time."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def find(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = self.up[self.up[i]]
            i = self.up[i]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.find(i), self.find(j)
        self.up[max(i, j)] = min(i, j)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) of every node with an edge; columns ``a`` and ``b`` in.

    Alternates two steps until nothing changes: every node hands its smallest neighbour to its larger
    neighbours, then to its smaller ones. Paths shrink to stars in about log(n) rounds. Each round is
    stored, so a lost executor costs one step, and so that joins can split a node with very many edges.
    """
    now = materialize(edges.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
                      "edges")
    seen = None
    while (state := now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()) != seen:
        seen = state
        both = now.union(now.select("v", "u"))
        low = materialize(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "smallest")
        large = materialize(both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(),
                            "larger")
        low = materialize(large.groupBy("u").agg(F.min("v").alias("m")), "smallest")
        small = large.join(low, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = materialize(small.union(low).distinct(), "edges")
    stars = now.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
    return materialize(stars.union(now.select("v", F.col("v").alias("w")).distinct()), "components")
