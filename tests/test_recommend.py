import math
import random

import numpy as np
import pytest
from quarry.operators.recommend import item_neighbors, lcs_length, rating_matrix, similarity_ratio, title_ratios


def test_similarity_ratio_examples():
    assert similarity_ratio("Iron Man", "Iron Man (2008)") == 70
    assert similarity_ratio("Iron Man", "Iron Man 2 (2010)") == 64
    assert similarity_ratio("Iron Man", "Iron Man 3 (2013)") == 64


def test_common_subsequence_equals_the_full_table():
    rng = random.Random(3)
    for _ in range(300):
        a, b = ("".join(rng.choices("abc é", k=rng.randrange(0, 90))) for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a, 1):
            for j, y in enumerate(b, 1):
                table[i][j] = table[i - 1][j - 1] + 1 if x == y else max(table[i - 1][j], table[i][j - 1])
        assert lcs_length(a, b) == table[-1][-1]


def test_title_ratios_length_bound_keeps_matches(spark):
    movies = spark.createDataFrame([(1, "Iron Man (2008)"), (2, "x" * 500), (3, None)], "movie_id long, title string")
    got = {(r["query"], r["movie_id"]): r["ratio"] for r in title_ratios(movies, ["Iron Man"], "title", 60).collect()}
    assert got == {("Iron Man", 1): 70}


def test_rating_matrix_keeps_latest_then_highest(spark):
    rows = [(1, 1, 3.0, 10), (1, 1, 4.0, 10), (1, 1, 5.0, None), (1, 1, 3.0, 10), (2, 1, 1.0, None), (2, 1, 2.0, None)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at long")
    got = {(r["user_id"], r["movie_id"]): (r["rating"], r["rated_at"], r["n_rows"]) for r in rating_matrix(df).collect()}
    assert got == {(1, 1): (4.0, 10, 4), (2, 1): (2.0, None, 2)}


def test_item_neighbors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = []
    for u in range(40):
        for i in rng.choice(15, size=rng.integers(1, 8), replace=False):
            rows.append((u, int(i), float(rng.integers(1, 11)) / 2))
    rows.append((99, 20, 4.0))  # an item sharing no user with any other
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    got = {(r["movie_id"], r["rank"]): (r["neighbor_id"], r["distance"]) for r in item_neighbors(df, k=10).collect()}
    items = sorted({r[1] for r in rows})
    users = sorted({r[0] for r in rows})
    M = np.zeros((len(items), len(users)))
    for u, i, r in rows:
        M[items.index(i), users.index(u)] = r
    norms = np.linalg.norm(M, axis=1)
    for a, ia in enumerate(items):
        d = [(1 - M[a] @ M[b] / (norms[a] * norms[b]), ib) for b, ib in enumerate(items) if b != a]
        d.sort(key=lambda t: (round(t[0], 12), t[1]))
        for rank, (dist, ib) in enumerate(d[:10], 1):
            nb, gd = got[(ia, rank)]
            assert math.isclose(gd, dist, abs_tol=1e-9)
            assert nb == ib or math.isclose(gd, dist, abs_tol=1e-9)


def test_fuzzy_title_ranking_ties_to_larger_id(spark, tmp_path):
    from quarry.plans.ratings import movie_fuzzy_title
    # made-up catalogue: equal titles under two ids, and a weaker match
    movies = spark.createDataFrame([(1, "Orvelan Rises (2009)", "Drama"), (7, "Orvelan Rises (2009)", "Drama"),
                                    (3, "Orvelan Rise", "Drama"), (4, "Something Else", "Drama")],
                                   "movie_id long, title string, genres string")
    movies.write.parquet(str(tmp_path / "movies.parquet"))
    got = [(r["movie_id"], r["rank"]) for r in movie_fuzzy_title(spark, str(tmp_path)).orderBy("rank").collect()
           if r["query"] == "orvelan rises"]
    # 'orvelan rise' scores 96; the two equal titles score 79 and tie to the larger id first
    assert got == [(3, 1), (7, 2), (1, 3)]
