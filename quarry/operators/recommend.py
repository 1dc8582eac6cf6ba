"""Rating-matrix operators: the current rating per pair, activity filters, title matching and
item neighbours by cosine distance.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.ordering import top_k_per_group
from quarry.session import materialize, ship_package


def rating_matrix(ratings: DataFrame, user: str = "user_id", item: str = "movie_id") -> DataFrame:
    """One row per (user, item): the latest rating (NULL time counts as oldest), then the highest.

    Adds ``n_rows``, the number of input rows of the pair. One grouped aggregate with map-side
    partial aggregation; the struct maximum orders by (has time, time, rating).
    """
    key = F.struct(F.col("rated_at").isNotNull().alias("has_t"), F.col("rated_at").alias("t"),
                   F.col("rating").alias("r"))
    agg = ratings.groupBy(user, item).agg(F.max(key).alias("_k"), F.count(F.lit(1)).alias("n_rows"))
    return agg.select(user, item, F.col("_k.r").alias("rating"), F.col("_k.t").alias("rated_at"), "n_rows")


def active_ratings(matrix: DataFrame, min_item: int = 50, min_user: int = 50, user: str = "user_id",
                   item: str = "movie_id") -> DataFrame:
    """Ratings whose item has >= min_item and whose user has >= min_user ratings, both counted on
    the whole matrix (thresholds inclusive)."""
    items = matrix.groupBy(item).count().filter(F.col("count") >= min_item).select(item)
    users = matrix.groupBy(user).count().filter(F.col("count") >= min_user).select(user)
    return matrix.join(items, item, "left_semi").join(users, user, "left_semi")


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence (code points).

    One bit for each character of ``a`` holds a row of the usual table: it is 0 where the length grows, so a character of ``b`` costs one addition.
    """
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for c in b:
        met = row & places.get(c, 0)
        row = (row + met | row - met) & full
    return len(a) - row.bit_count()


def similarity_ratio(a: str, b: str) -> int:
    """round(200 * LCS / (len(a) + len(b))) of the lower-cased strings, halves away from zero."""
    a, b = a.lower(), b.lower()
    total = len(a) + len(b)
    if total == 0:
        return 0
    x = 200 * lcs_length(a, b)
    # integer arithmetic: floor(x/total + 1/2) equals rounding half away from zero for x >= 0
    return (2 * x + total) // (2 * total)


def title_ratios(titles: DataFrame, queries: list[str], title_col: str = "title",
                 min_ratio: int = 60) -> DataFrame:
    """Rows (query, <title row columns>, ratio) with ratio >= min_ratio.

    The query list is a small parameter, so each title computes its ratio to every query in one
    vectorised UDF call; no join of titles with queries is needed. Titles too long to reach
    ``min_ratio`` against a query are skipped by a length bound before any Python work:
    ratio <= 200*len(q)/(len(q)+len(t)).
    """
    ship_package(titles.sparkSession)
    qs = [q for q in queries]
    q_lens = [len(q.lower()) for q in qs]

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def ratios(t: pd.Series) -> pd.Series:
        out = []
        for title in t:
            if title is None:
                out.append([None] * len(qs))
            else:
                out.append([similarity_ratio(q, title) for q in qs])
        return pd.Series(out)

    max_q = max(q_lens) if q_lens else 0
    # 200*q/(q+t) >= min_ratio - 0.5  <=>  t <= q*(200 - min_ratio + 0.5)/(min_ratio - 0.5)
    limit = max_q * (200 - min_ratio + 0.5) / max(min_ratio - 0.5, 1e-9)
    cand = titles.filter(F.length(title_col) <= F.lit(limit))
    scored = cand.withColumn("_r", ratios(F.col(title_col)))
    q_arr = F.array(*[F.lit(q) for q in qs])
    exploded = scored.select("*", F.posexplode("_r").alias("_qi", "ratio")).drop("_r")
    return (exploded.withColumn("query", F.element_at(q_arr, F.col("_qi") + 1)).drop("_qi")
            .filter(F.col("ratio") >= min_ratio))


def pair_sums(active: DataFrame, user: str, item: str, rating: str) -> DataFrame:
    """Both orders of every two items with a common user: ``_a``, ``_b``, ``_dot`` (sum of products) and ``_common`` (sum of the smaller rating).

    Each unordered pair is summed once and stored.
    """
    a, b = (active.select(F.col(user), F.col(item).alias(f"_{x}"), F.col(rating).alias(f"_r{x}")) for x in "ab")
    half = materialize(a.join(b, user).filter(F.col("_a") < F.col("_b")).groupBy("_a", "_b").agg(
        F.sum(F.col("_ra") * F.col("_rb")).alias("_dot"), F.sum(F.least("_ra", "_rb")).alias("_common")), "pair-sums")
    return half.union(half.select("_b", "_a", "_dot", "_common"))


def neighbors_by_metric(active: DataFrame, k: int = 10, user: str = "user_id", item: str = "movie_id", rating: str = "rating") -> DataFrame:
    """The k nearest other items by Euclidean and by Manhattan distance of rating vectors (unrated as 0, ratings not negative).

    Rows (metric, item, rank, neighbor_id, distance), ties by neighbour id. Distances follow from sums for each item and
    for each pair with a common user. Without a common user, the smaller an item's own sum, the nearer it is to
    everything, so only the k + 1 items of smallest sum can be among the nearest that way.
    """
    active = materialize(active.select(user, item, rating), "active-ratings")
    sums = materialize(active.groupBy(item).agg(F.sum(rating).alias("total"), F.sum(F.col(rating) * F.col(rating)).alias("square")), "item-sums")
    small = {row[0] for by in ("total", "square") for row in sums.orderBy(by, item).select(item).limit(k + 1).collect()}
    pairs = pair_sums(active, user, item, rating)
    fill = (sums.select(F.col(item).alias("_a"), F.explode(F.array(*map(F.lit, sorted(small))).cast(f"array<{dict(sums.dtypes)[item]}>")).alias("_b"))
            .filter("_a != _b").join(pairs, ["_a", "_b"], "left_anti").select("_a", "_b", F.lit(0.0), F.lit(0.0)))
    a, b = (sums.select(F.col(item).alias(f"_{x}"), F.col("total").alias(f"_t{x}"), F.col("square").alias(f"_s{x}")) for x in "ab")
    distances = F.create_map(F.lit("euclidean"), F.sqrt(F.expr("_sa + _sb - 2 * _dot")), F.lit("manhattan"), F.expr("_ta + _tb - 2 * _common"))
    found = pairs.union(fill).join(a, "_a").join(b, "_b").select("_a", "_b", F.explode(distances).alias("metric", "distance"))
    top = top_k_per_group(found, ["metric", "_a"], [F.col("distance").asc(), F.col("_b").asc()], k)
    return top.select("metric", F.col("_a").alias(item), F.col("rank").cast("int").alias("rank"), F.col("_b").alias("neighbor_id"), "distance")


def item_neighbors(active: DataFrame, k: int = 10, items: DataFrame | None = None, user: str = "user_id",
                   item: str = "movie_id", rating: str = "rating") -> DataFrame:
    """The k nearest other items of each item by cosine distance of rating vectors (unrated as 0).

    Rows (item, rank, neighbor_id, distance), nearest first, ties by neighbour id. Pairs sharing a
    user come from a self-join on user (adaptive skew-join splitting handles heavy users); the work
    grows with the sum of squared user degrees, which is inherent to exact all-item neighbours; items
    sharing no user have distance 1 and fill the list from the smallest ids when fewer than k
    items share a user. ``items`` restricts the query side to those ids.
    """
    active = materialize(active.select(user, item, rating), "active-ratings")
    norms = active.groupBy(item).agg(F.sqrt(F.sum(F.col(rating) * F.col(rating))).alias("_norm"))
    if items is None:
        dots = pair_sums(active, user, item, rating).drop("_common")
    else:
        a = active.join(items.select(item), item, "left_semi").select(F.col(user), F.col(item).alias("_a"), F.col(rating).alias("_ra"))
        b = active.select(F.col(user), F.col(item).alias("_b"), F.col(rating).alias("_rb"))
        dots = materialize(a.join(b, user).filter(F.col("_a") != F.col("_b"))
                           .groupBy("_a", "_b").agg(F.sum(F.col("_ra") * F.col("_rb")).alias("_dot")), "pair-sums")
    na = norms.select(F.col(item).alias("_a"), F.col("_norm").alias("_na"))
    nb = norms.select(F.col(item).alias("_b"), F.col("_norm").alias("_nb"))
    shared = (dots.join(na, "_a").join(nb, "_b")
              .select("_a", "_b", (F.lit(1.0) - F.col("_dot") / (F.col("_na") * F.col("_nb"))).alias("distance")))
    # Items with fewer than k shared-user neighbours are topped up at distance 1 from the 2k
    # smallest item ids: at most k ids are excluded (the item and its < k shared neighbours).
    smallest = [r[0] for r in norms.select(item).orderBy(item).limit(2 * k).collect()]
    query_items = (norms if items is None else norms.join(items.select(item), item, "left_semi")).select(
        F.col(item).alias("_a"))
    counts = shared.groupBy("_a").count()
    needy = query_items.join(counts, "_a", "left").filter(F.coalesce(F.col("count"), F.lit(0)) < k).select("_a")
    fill = (needy.select("_a", F.explode(F.array(*[F.lit(x) for x in smallest]).cast("array<long>")).alias("_b"))
            .filter(F.col("_a") != F.col("_b"))
            .join(shared.select("_a", "_b"), ["_a", "_b"], "left_anti")
            .select("_a", "_b", F.lit(1.0).alias("distance")))
    allc = shared.unionByName(fill)
    top = top_k_per_group(allc, ["_a"], [F.col("distance").asc(), F.col("_b").asc()], k)
    return top.select(F.col("_a").alias(item), F.col("rank").cast("int").alias("rank"),
                      F.col("_b").alias("neighbor_id"), "distance")
