"""Jobs over film ratings, the film catalogue and free-text tags.

Most jobs start from the rating matrix: one current rating per (user, film), the latest by time
(a missing time counts as oldest), then the highest score.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.draws import keyed_draw
from quarry.functions.text import collapse_whitespace
from quarry.operators import als
from quarry.operators import neural
from quarry.operators.aggregates import extreme_by_length, spread
from quarry.operators.models import best_index
from quarry.operators.ordering import dense_index, global_rank, top_k_per_group
from quarry.operators.recommend import active_ratings, item_neighbors, neighbors_by_metric, rating_matrix, title_ratios
from quarry.operators.series import to_series
from quarry.session import materialize, scratch_path
from quarry.sources.tables import table


SPLIT_SEED = 99
ACTIVE_MIN = 50
FAVOURITES = ["orvelan rises", "Kalo"]
TITLE_QUERIES = ["orvelan rises", "Kalo", "the velshi"]
KNN_TITLE = "orvelan rises"
QUANTILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99]

# DuckDB form of the rating matrix, shared by the reference SQL below.
MATRIX_CTE = """
matrix AS (
  SELECT user_id, movie_id, rating, rated_at, n_rows FROM (
    SELECT user_id, movie_id, rating, rated_at,
           count(*) OVER (PARTITION BY user_id, movie_id) AS n_rows,
           row_number() OVER (PARTITION BY user_id, movie_id
                              ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rn
    FROM ratings) WHERE rn = 1)
"""


def matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_matrix(table(spark, data_dir, "ratings"))


def rating_latest_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix(spark, data_dir).select("user_id", "movie_id", "rating", "rated_at", "n_rows")


RATING_LATEST_PER_PAIR_SQL = f"WITH {MATRIX_CTE} SELECT user_id, movie_id, rating, rated_at, n_rows FROM matrix"


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    m = matrix(spark, data_dir)
    stats = m.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    movies = table(spark, data_dir, "movies").select("movie_id", "title")
    return stats.join(movies, "movie_id", "left").select("movie_id", "title", "n_ratings", "mean_rating")


MOVIE_RATING_STATS_SQL = f"""WITH {MATRIX_CTE}
SELECT s.movie_id, m.title, s.n_ratings, s.mean_rating FROM (
  SELECT movie_id, count(*)::BIGINT AS n_ratings, avg(rating) AS mean_rating FROM matrix GROUP BY movie_id) s
LEFT JOIN movies m USING (movie_id)"""


def movie_rating_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: users, rated and unrated catalogue films, fewest ratings per user and per film."""
    m = matrix(spark, data_dir)
    per_movie = m.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    per_user = m.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    movies = table(spark, data_dir, "movies").select("movie_id")
    mv = per_movie.agg(F.count(F.lit(1)).alias("n_movies_rated"), F.min("n").alias("min_per_movie"),
                       F.sum(F.when(F.col("n") == 1, 1).otherwise(0)).cast("long").alias("n_movies_rated_once"))
    us = per_user.agg(F.count(F.lit(1)).alias("n_users"), F.min("n").alias("min_per_user"))
    cat = movies.join(per_movie.select("movie_id", F.lit(True).alias("_rated")), "movie_id", "left").agg(
        F.count(F.lit(1)).alias("n_movies_catalogue"),
        F.sum(F.when(F.col("_rated").isNull(), 1).otherwise(0)).cast("long").alias("n_movies_unrated"))
    # three one-row aggregates side by side
    one = F.lit(1)
    out = us.withColumn("_k", one).join(mv.withColumn("_k", one), "_k").join(cat.withColumn("_k", one), "_k")
    return out.select("n_users", "n_movies_rated", "n_movies_catalogue", "n_movies_unrated", "min_per_user",
                      "min_per_movie", "n_movies_rated_once")


MOVIE_RATING_OVERVIEW_SQL = f"""WITH {MATRIX_CTE},
pm AS (SELECT movie_id, count(*) AS n FROM matrix GROUP BY movie_id),
pu AS (SELECT user_id, count(*) AS n FROM matrix GROUP BY user_id)
SELECT (SELECT count(*) FROM pu)::BIGINT AS n_users,
       (SELECT count(*) FROM pm)::BIGINT AS n_movies_rated,
       (SELECT count(*) FROM movies)::BIGINT AS n_movies_catalogue,
       (SELECT count(*) FROM movies WHERE movie_id NOT IN (SELECT movie_id FROM pm))::BIGINT AS n_movies_unrated,
       (SELECT min(n) FROM pu)::BIGINT AS min_per_user,
       (SELECT min(n) FROM pm)::BIGINT AS min_per_movie,
       (SELECT count(*) FROM pm WHERE n = 1)::BIGINT AS n_movies_rated_once"""


def genres(movies: DataFrame) -> DataFrame:
    """(movie_id, title, genre): genres split on the literal '|', empty pieces dropped."""
    return (movies.select("movie_id", "title", F.explode(F.split(F.col("genres"), r"\|")).alias("genre"))
            .filter(F.col("genre") != ""))


def movie_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    g = genres(table(spark, data_dir, "movies"))
    return g.groupBy("genre").agg(F.countDistinct("movie_id").alias("n_movies"))


MOVIE_GENRE_COUNTS_SQL = """
SELECT genre, count(DISTINCT movie_id)::BIGINT AS n_movies FROM (
  SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies) WHERE genre <> '' GROUP BY genre"""


def movie_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per score with ln(count), plus a 0.0 row counting the empty matrix cells."""
    m = matrix(spark, data_dir)
    per = m.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    size = m.agg(F.countDistinct("user_id").alias("u"), F.countDistinct("movie_id").alias("i"),
                 F.count(F.lit(1)).alias("s"))
    empty = size.select(F.lit(0.0).alias("rating"), (F.col("u") * F.col("i") - F.col("s")).alias("n"))
    both = per.unionByName(empty)
    return both.select("rating", "n", F.when(F.col("n") > 0, F.log(F.col("n").cast("double"))).alias("log_n"))


MOVIE_RATING_DISTRIBUTION_SQL = f"""WITH {MATRIX_CTE},
d AS (SELECT rating, count(*)::BIGINT AS n FROM matrix GROUP BY rating
      UNION ALL
      SELECT 0.0, (count(DISTINCT user_id) * count(DISTINCT movie_id) - count(*))::BIGINT FROM matrix)
SELECT rating, n, CASE WHEN n > 0 THEN ln(n) END AS log_n FROM d"""


def movie_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    m = matrix(spark, data_dir)
    s = m.agg(F.countDistinct("user_id").alias("n_users"), F.countDistinct("movie_id").alias("n_movies"),
              F.count(F.lit(1)).alias("n_ratings"))
    return s.select("n_users", "n_movies", "n_ratings",
                    (F.lit(1.0) - F.col("n_ratings") / (F.col("n_users") * F.col("n_movies"))).alias("sparsity"))


MOVIE_SPARSITY_SQL = f"""WITH {MATRIX_CTE}
SELECT count(DISTINCT user_id)::BIGINT AS n_users, count(DISTINCT movie_id)::BIGINT AS n_movies,
       count(*)::BIGINT AS n_ratings,
       1.0 - count(*) / (count(DISTINCT user_id) * count(DISTINCT movie_id)) AS sparsity FROM matrix"""


def active(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_ratings(matrix(spark, data_dir), ACTIVE_MIN, ACTIVE_MIN)


def movie_activity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return active(spark, data_dir).select("user_id", "movie_id", "rating")


MOVIE_ACTIVITY_FILTER_SQL = f"""WITH {MATRIX_CTE}
SELECT user_id, movie_id, rating FROM matrix
WHERE movie_id IN (SELECT movie_id FROM matrix GROUP BY movie_id HAVING count(*) >= {ACTIVE_MIN})
  AND user_id IN (SELECT user_id FROM matrix GROUP BY user_id HAVING count(*) >= {ACTIVE_MIN})"""


def movie_fuzzy_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue titles matching each typed title with ratio >= 60, best first (ties: larger id)."""
    movies = table(spark, data_dir, "movies").select("movie_id", "title")
    matches = title_ratios(movies, TITLE_QUERIES, "title", 60)
    # every match is ranked, so the ranking is range-partitioned rather than one window per query
    ranked = global_rank(matches, [F.col("ratio").desc(), F.col("movie_id").desc()], group_cols=["query"])
    return ranked.select("query", "movie_id", "title", "ratio", F.col("rank").cast("int").alias("rank"))


def movie_item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_neighbors(active(spark, data_dir), k=10)


def movie_neighbors_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest active films to each active film by Euclidean and by Manhattan distance."""
    return neighbors_by_metric(active(spark, data_dir), k=10)


MOVIE_NEIGHBORS_BY_METRIC_SQL = f"""WITH {MATRIX_CTE},
act AS ({MOVIE_ACTIVITY_FILTER_SQL.split(MATRIX_CTE)[1]}),
films AS (SELECT DISTINCT movie_id FROM act),
grid AS (SELECT movie_id, user_id, coalesce(rating, 0) AS rating
         FROM films CROSS JOIN (SELECT DISTINCT user_id FROM act) LEFT JOIN act USING (movie_id, user_id)),
apart AS (SELECT a.movie_id, b.movie_id AS neighbor_id, sqrt(sum((a.rating - b.rating) ** 2)) AS euclidean,
                 sum(abs(a.rating - b.rating)) AS manhattan
          FROM grid a JOIN grid b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL),
found AS (SELECT 'euclidean' AS metric, movie_id, neighbor_id, euclidean AS distance FROM apart
          UNION ALL SELECT 'manhattan', movie_id, neighbor_id, manhattan FROM apart)
SELECT metric, movie_id, (row_number() OVER (PARTITION BY metric, movie_id ORDER BY distance, neighbor_id))::INT AS rank, neighbor_id, distance
FROM found QUALIFY rank <= 10"""


def movie_knn_similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest active films to the active film best matching the favourite title."""
    act = active(spark, data_dir)
    movies = table(spark, data_dir, "movies").select("movie_id", "title")
    active_movies = movies.join(act.select("movie_id").distinct(), "movie_id", "left_semi")
    matches = title_ratios(active_movies, [KNN_TITLE], "title", 60)
    best = top_k_per_group(matches, ["query"], [F.col("ratio").desc(), F.col("movie_id").desc()], 1)
    query = best.select("movie_id")
    nn = item_neighbors(act, k=10, items=query)
    titles = movies.select(F.col("movie_id").alias("neighbor_id"), "title")
    return nn.join(titles, "neighbor_id", "left").select(
        F.col("movie_id").alias("query_movie_id"), "rank", F.col("neighbor_id").alias("movie_id"), "title",
        "distance")


def heaviest_user(ratings: DataFrame) -> DataFrame:
    """The user with the most rating rows, ties to the smallest id (one-row DataFrame)."""
    per = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return per.agg(F.min_by("user_id", F.struct(-F.col("n"), F.col("user_id"))).alias("user_id"))


def movie_unrated_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue films the heaviest user has not rated, with SQL NOT IN (null-aware) semantics."""
    ratings = table(spark, data_dir, "ratings")
    movies = table(spark, data_dir, "movies")
    user = heaviest_user(ratings)
    rated = ratings.join(user, "user_id", "left_semi").select("movie_id")
    return spark.sql("SELECT movie_id, title FROM {movies} WHERE movie_id NOT IN (SELECT movie_id FROM {rated})",
                     movies=movies, rated=rated)


MOVIE_UNRATED_NOT_IN_SQL = """
WITH u AS (SELECT user_id FROM ratings GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
SELECT movie_id, title FROM movies
WHERE movie_id NOT IN (SELECT movie_id FROM ratings WHERE user_id = (SELECT user_id FROM u))"""


def movie_dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    m = matrix(spark, data_dir).select("user_id", "movie_id", "rating")
    m = dense_index(m, "user_id", "user_index")
    m = dense_index(m, "movie_id", "movie_index")
    return m.select("user_id", "movie_id", "user_index", "movie_index", "rating")


MOVIE_DENSE_IDS_SQL = f"""WITH {MATRIX_CTE}
SELECT user_id, movie_id,
       (dense_rank() OVER (ORDER BY user_id) - 1)::INTEGER AS user_index,
       (dense_rank() OVER (ORDER BY movie_id) - 1)::INTEGER AS movie_index, rating FROM matrix"""


def movie_rank_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = matrix(spark, data_dir).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    return global_rank(counts, [F.col("n_ratings").desc(), F.col("movie_id").asc()]).select(
        "movie_id", "n_ratings", "rank")


MOVIE_RANK_FREQUENCY_SQL = f"""WITH {MATRIX_CTE}
SELECT movie_id, n_ratings, row_number() OVER (ORDER BY n_ratings DESC, movie_id) AS rank FROM (
  SELECT movie_id, count(*)::BIGINT AS n_ratings FROM matrix GROUP BY movie_id)"""


def rating_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact linearly interpolated quantiles of ratings per film and per user."""
    m = matrix(spark, data_dir)
    parts = []
    for entity, key in (("movie", "movie_id"), ("user", "user_id")):
        counts = m.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        q = counts.agg(F.percentile(F.col("n"), QUANTILES).alias("v"))
        parts.append(q.select(F.lit(entity).alias("entity"),
                              F.posexplode("v").alias("_i", "value")).select(
            "entity", F.element_at(F.array(*[F.lit(p) for p in QUANTILES]), F.col("_i") + 1).alias("p"),
            F.col("value").cast("double").alias("value")))
    return parts[0].unionByName(parts[1])


RATING_COUNT_QUANTILES_SQL = f"""WITH {MATRIX_CTE},
c AS (SELECT 'movie' AS entity, count(*) AS n FROM matrix GROUP BY movie_id
      UNION ALL SELECT 'user', count(*) FROM matrix GROUP BY user_id)
SELECT entity, unnest([{', '.join(str(p) for p in QUANTILES)}])::DOUBLE AS p,
       unnest(quantile_cont(n, [{', '.join(str(p) for p in QUANTILES)}]))::DOUBLE AS value
FROM c GROUP BY entity"""


def split_part(draw) -> object:
    return F.when(draw < 0.6, "train").when(draw < 0.8, "validation").otherwise("test")


def ratings_keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    m = matrix(spark, data_dir)
    return m.select("user_id", "movie_id", "rating",
                    split_part(keyed_draw(SPLIT_SEED, "user_id", "movie_id")).alias("part"))


def _duck_draw(expr: str) -> str:
    return f"(('0x' || substr(md5({expr}), 1, 8))::UBIGINT::DOUBLE / 4294967296.0)"


RATINGS_KEYED_SPLIT_SQL = f"""WITH {MATRIX_CTE}
SELECT user_id, movie_id, rating,
       CASE WHEN d < 0.6 THEN 'train' WHEN d < 0.8 THEN 'validation' ELSE 'test' END AS part
FROM (SELECT *, {_duck_draw("'99:' || user_id || ':' || movie_id")} AS d FROM matrix)"""


def genre_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most-rated catalogue films of each genre (ties by smaller id)."""
    counts = matrix(spark, data_dir).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    g = genres(table(spark, data_dir, "movies")).dropDuplicates(["genre", "movie_id"])
    j = g.join(counts, "movie_id")
    top = top_k_per_group(j, ["genre"], [F.col("n_ratings").desc(), F.col("movie_id").asc()], 3)
    return top.select("genre", F.col("rank").cast("int").alias("rank"), "movie_id", "title", "n_ratings")


GENRE_TOP_MOVIES_SQL = f"""WITH {MATRIX_CTE},
c AS (SELECT movie_id, count(*)::BIGINT AS n_ratings FROM matrix GROUP BY movie_id),
g AS (SELECT DISTINCT movie_id, title, genre FROM (
        SELECT movie_id, title, unnest(string_split(genres, '|')) AS genre FROM movies) WHERE genre <> '')
SELECT genre, rank::INTEGER AS rank, movie_id, title, n_ratings FROM (
  SELECT g.genre, g.movie_id, g.title, c.n_ratings,
         row_number() OVER (PARTITION BY g.genre ORDER BY c.n_ratings DESC, g.movie_id) AS rank
  FROM g JOIN c USING (movie_id)) WHERE rank <= 3"""


def utc_date(epoch_seconds):
    """Calendar date (UTC) of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / 86400).cast("int"))


def movie_year_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """365-slot yearly series of daily mean rating per film; 29 February is left out."""
    r = table(spark, data_dir, "ratings").filter(F.col("rated_at").isNotNull()).distinct()
    dated = r.select("movie_id", utc_date(F.col("rated_at")).alias("day"), "rating")
    return to_series(dated, ["movie_id"], "day", "rating")


def eval_rmse_movie_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of predicting each current rating by its film's mean rating."""
    m = matrix(spark, data_dir)
    means = m.groupBy("movie_id").agg(F.avg("rating").alias("_p"))
    e = m.join(means, "movie_id").agg(F.count(F.lit(1)).alias("n"),
                                      F.avg(F.pow(F.col("rating") - F.col("_p"), 2)).alias("mse"))
    return e.select("n", "mse", F.sqrt("mse").alias("rmse"))


EVAL_RMSE_MOVIE_MEAN_SQL = f"""WITH {MATRIX_CTE},
p AS (SELECT movie_id, avg(rating) AS p FROM matrix GROUP BY movie_id)
SELECT count(*)::BIGINT AS n, avg((rating - p) * (rating - p)) AS mse,
       sqrt(avg((rating - p) * (rating - p))) AS rmse FROM matrix JOIN p USING (movie_id)"""


def ratings_approx_distinct(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Per UTC year of rating (NULL time its own group): exact rows, approximate distinct users and films."""
    r = table(spark, data_dir, "ratings")
    year = F.year(utc_date(F.col("rated_at")))
    return r.groupBy(year.alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("user_id", rsd).alias("approx_users"),
        F.approx_count_distinct("movie_id", rsd).alias("approx_movies"))


def ratings_bucket_skew_report(spark: SparkSession, data_dir: str, n_buckets: int = 16) -> DataFrame:
    """Rows per id-mod-n bucket of user and film ids, empty buckets included."""
    r = table(spark, data_dir, "ratings")
    total = r.count()
    buckets = spark.range(n_buckets).select(F.col("id").cast("int").alias("bucket"))
    parts = []
    for key, col in (("user", "user_id"), ("movie", "movie_id")):
        c = r.groupBy(F.pmod(F.col(col), F.lit(n_buckets)).cast("int").alias("bucket")).agg(
            F.count(F.lit(1)).alias("n_rows"))
        parts.append(buckets.join(c, "bucket", "left").select(
            F.lit(key).alias("key"), "bucket", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")))
    out = parts[0].unionByName(parts[1])
    return out.withColumn("share", F.col("n_rows") / F.lit(float(total)) if total else F.lit(None).cast("double"))


RATINGS_BUCKET_SKEW_REPORT_SQL = """
WITH b AS (SELECT range::INTEGER AS bucket FROM range(16)),
k AS (SELECT 'user' AS key UNION ALL SELECT 'movie'),
c AS (SELECT 'user' AS key, (user_id % 16)::INTEGER AS bucket, count(*) AS n FROM ratings GROUP BY 1, 2
      UNION ALL SELECT 'movie', (movie_id % 16)::INTEGER, count(*) FROM ratings GROUP BY 1, 2)
SELECT k.key, b.bucket, coalesce(c.n, 0)::BIGINT AS n_rows,
       coalesce(c.n, 0) / (SELECT count(*) FROM ratings) AS share
FROM k CROSS JOIN b LEFT JOIN c ON c.key = k.key AND c.bucket = b.bucket"""


def tag_frequent_items(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Normalised tags used on at least ``support`` of all tag rows."""
    t = table(spark, data_dir, "movie_tags")
    total = t.count()
    norm = t.select(collapse_whitespace(F.col("tag")).alias("tag")).filter(F.col("tag") != "")
    counts = norm.groupBy("tag").agg(F.count(F.lit(1)).alias("n_rows"))
    return (counts.filter(F.col("n_rows") >= F.lit(support * total))
            .select("tag", "n_rows", (F.col("n_rows") / F.lit(float(max(total, 1)))).alias("share")))


# ---- matrix factorisation ----


ALS_RANKS = [8, 10, 12, 14, 16, 18, 20]
ALS_REGS = [0.001, 0.01, 0.05, 0.1, 0.2]


def stored_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating matrix, stored for jobs that read it many times."""
    return materialize(matrix(spark, data_dir).select("user_id", "movie_id", "rating"), "rating-matrix")


def keyed_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    m = stored_matrix(spark, data_dir)
    return m.withColumn("draw", keyed_draw(SPLIT_SEED, "user_id", "movie_id"))


def movie_als_fit_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-20 ALS on draw < 0.8; predictions for held-out pairs with known user and film."""
    m = keyed_matrix(spark, data_dir)
    maps = als.id_maps(m)
    train, test = m.filter(F.col("draw") < 0.8), m.filter(F.col("draw") >= 0.8)
    pred = als.fit_predict(train, test, 20, 0.05, 10, maps=maps)
    return pred.select("user_id", "movie_id", "rating", F.col("prediction").cast("double").alias("prediction"))


def movie_als_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE after 1 to 10 iterations (same seed, fresh model each)."""
    m = keyed_matrix(spark, data_dir)
    maps = als.id_maps(m)
    train = m.filter(F.col("draw") < 0.6)
    valid = m.filter((F.col("draw") >= 0.6) & (F.col("draw") < 0.8))
    its = list(range(1, 11))
    scores = als.grid_rmse(train, valid, [(20, 0.05, i) for i in its], maps=maps)
    return spark.createDataFrame([(i, float(s)) for i, s in zip(its, scores)], "iterations int, validation_rmse double")


def movie_als_tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank by regularisation grid on the 6/2/2 split; the best point's test RMSE."""
    m = keyed_matrix(spark, data_dir)
    maps = als.id_maps(m)
    train = m.filter(F.col("draw") < 0.6)
    valid = m.filter((F.col("draw") >= 0.6) & (F.col("draw") < 0.8))
    test = m.filter(F.col("draw") >= 0.8)
    points = [(r, g, 10) for r in ALS_RANKS for g in ALS_REGS]
    scores = als.grid_rmse(train, valid, points, maps=maps)
    best = best_index([s if s is not None else float("inf") for s in scores], larger_is_better=False)
    test_rmse = als.grid_rmse(train, test, [points[best]], maps=maps)[0]
    rows = [(p[0], p[1], float(s), i == best, float(test_rmse) if i == best else None)
            for i, (p, s) in enumerate(zip(points, scores))]
    return spark.createDataFrame(rows, "rank int, reg double, validation_rmse double, best boolean, test_rmse double")


def favourite_matches(movies: DataFrame, favourites: list[str]) -> DataFrame:
    """Films whose lower-cased title contains a lower-cased favourite as a literal substring."""
    cond = F.lit(False)
    for fav in favourites:
        cond = cond | F.lower(F.col("title")).contains(F.lit(fav.lower()))
    return movies.filter(cond).select("movie_id")


def movie_als_recommend_new_user(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Ten films for a new user who rates every favourite match 5.0, by refitting on the matrix."""
    m = stored_matrix(spark, data_dir)
    movies = table(spark, data_dir, "movies").select("movie_id", "title")
    liked = favourite_matches(movies, FAVOURITES)
    new_user = int(m.agg(F.max("user_id")).collect()[0][0]) + 1
    added = liked.select(F.lit(new_user).cast("long").alias("user_id"), "movie_id", F.lit(5.0).alias("rating"))
    data = m.unionByName(added)
    maps = als.id_maps(data)
    fitted = als.fit(data, 20, 0.05, 10, maps=maps)
    candidates = (m.select("movie_id").distinct().join(liked, "movie_id", "left_anti")
                  .select(F.lit(new_user).cast("long").alias("user_id"), "movie_id"))
    scored = als.predict(fitted, candidates, maps).select("movie_id", "prediction")
    top = top_k_per_group(scored.withColumn("_g", F.lit(0)), ["_g"],
                          [F.col("prediction").desc(), F.col("movie_id").asc()], n)
    # no favourite matched: the new user has no ratings, and ALS drops unseen users
    return top.join(movies, "movie_id", "left").select(
        F.col("rank").cast("int").alias("rank"), "movie_id", "title", F.col("prediction").cast("double").alias("prediction"))


# ---- neural recommenders ----


def rating_parts(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Training (draw below 0.6), validation (below 0.8) and test ratings with users ``u`` and films ``i`` numbered densely."""
    m = dense_index(dense_index(keyed_matrix(spark, data_dir), "user_id", "u"), "movie_id", "i").select(
        F.col("u").cast("long").alias("u"), F.col("i").cast("long").alias("i"), "rating", "draw")
    m = materialize(m, "numbered-ratings")
    return [m.filter(rule).drop("draw") for rule in ("draw < 0.6", "draw >= 0.6 and draw < 0.8", "draw >= 0.8")]


#: Embeddings that start away from zero let a film's or user's general level be learned first.
GMF = neural.NetSpec("gmf", mf_dim=10, start=0.3)


def _neural(spark: SparkSession, data_dir: str, spec: neural.NetSpec) -> DataFrame:
    """One row per epoch with the kept weights' test RMSE."""
    h = neural.train(spec, *rating_parts(spark, data_dir), max_epochs=30, patience=10)
    return spark.createDataFrame([(*epoch, h.test_rmse) for epoch in h.epochs],
                                 "epoch int, train_rmse double, validation_rmse double, test_rmse double")


def movie_gmf_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return _neural(spark, data_dir, GMF)


def movie_mlp_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return _neural(spark, data_dir, neural.NetSpec("mlp", layers=(64, 32, 16, 8), reg=1e-6, lr=1e-3))


def movie_neumf_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return _neural(spark, data_dir, neural.NetSpec("neumf", mf_dim=10, layers=(64, 32, 16, 8), reg=1e-6, lr=1e-3))


OPTIMIZERS = ["sgd", "adam", "rmsprop", "adagrad"]


def movie_optimizer_tune(spark: SparkSession, data_dir: str, store: str | None = None, go_on: bool = False) -> DataFrame:
    """Errors of the factorisation network with each optimiser, and which has the lowest validation error.

    The errors of every epoch and the weights of the last are kept in ``store``; with ``go_on``, trainings that were stopped there are continued.
    """
    parts, store = rating_parts(spark, data_dir), store or scratch_path(spark, "optimizers")

    def trained(name: str) -> neural.History:
        return neural.train(replace(GMF, optimizer=name), *parts, store=f"{store}/{name}", go_on=go_on)

    with ThreadPoolExecutor(2) as pool:  # one trains while another stores; more at once would only need more disk
        found = list(pool.map(trained, OPTIMIZERS))
    lowest = [min((v for _, _, v in h.epochs if v is not None), default=None) for h in found]
    best = best_index(lowest, larger_is_better=False)
    return spark.createDataFrame([(name, len(h.epochs), v, h.test_rmse, i == best) for i, (name, h, v) in enumerate(zip(OPTIMIZERS, found, lowest))],
                                 "optimizer string, epochs int, validation_rmse double, test_rmse double, best boolean")


# ---- further rating and catalogue reports ----


def movie_title_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortest and longest catalogue title (ties to the lexically last), with their lengths."""
    t = extreme_by_length(table(spark, data_dir, "movies").filter(F.col("title").isNotNull()), "title")
    return t.select("shortest", F.length("shortest").alias("shortest_len"), "longest",
                    F.length("longest").alias("longest_len"))


MOVIE_TITLE_EXTREMES_SQL = """
SELECT s.title AS shortest, length(s.title) AS shortest_len, l.title AS longest, length(l.title) AS longest_len
FROM (SELECT title FROM movies WHERE title IS NOT NULL ORDER BY length(title), title DESC LIMIT 1) s,
     (SELECT title FROM movies WHERE title IS NOT NULL ORDER BY length(title) DESC, title DESC LIMIT 1) l"""


def rating_user_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: number, mean, population stddev, lowest and highest of their current ratings."""
    m = matrix(spark, data_dir)
    s = spread(m, ["user_id"], "rating")
    n = m.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    return n.join(s, "user_id").select("user_id", "n_ratings", "mean", "stddev_pop", "min", "max")


RATING_USER_SPREAD_SQL = f"""WITH {MATRIX_CTE}
SELECT user_id, count(*)::BIGINT AS n_ratings, avg(rating) AS mean, stddev_pop(rating) AS stddev_pop,
       min(rating) AS min, max(rating) AS max FROM matrix GROUP BY user_id"""


def movie_tags_unrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films that carry tags but have no rating, with their tag rows and distinct taggers."""
    tags = table(spark, data_dir, "movie_tags")
    rated = table(spark, data_dir, "ratings").select("movie_id")
    lone = tags.join(rated, "movie_id", "left_anti")
    return lone.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_tags"), F.countDistinct("user_id").alias("n_taggers"))


MOVIE_TAGS_UNRATED_SQL = """
SELECT movie_id, count(*)::BIGINT AS n_tags, count(DISTINCT user_id)::BIGINT AS n_taggers FROM movie_tags
WHERE movie_id NOT IN (SELECT movie_id FROM ratings) GROUP BY movie_id"""


# Unicode white space spelled out for DuckDB's regular expressions (its \s is ASCII only).
_WS = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

TAG_FREQUENT_ITEMS_SQL = rf"""
WITH t AS (SELECT lower(regexp_replace(regexp_replace(tag, '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+', ' ', 'g')) AS tag
           FROM movie_tags),
c AS (SELECT tag, count(*) AS n FROM t WHERE tag <> '' GROUP BY tag)
SELECT tag, n::BIGINT AS n_rows, n / (SELECT count(*) FROM movie_tags) AS share FROM c
WHERE n >= 0.01 * (SELECT count(*) FROM movie_tags)"""


MOVIE_YEAR_SERIES_SQL = r"""
WITH r AS (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings WHERE rated_at IS NOT NULL),
d AS (SELECT movie_id, CAST(make_timestamp(rated_at * 1000000) AS DATE) AS day, rating FROM r),
s AS (SELECT movie_id, year(day) AS year, dayofyear(day) AS doy,
             ((year(day) % 4 = 0 AND year(day) % 100 <> 0) OR year(day) % 400 = 0) AS leap, rating FROM d),
t AS (SELECT movie_id, year, CASE WHEN leap AND doy = 60 THEN NULL WHEN leap AND doy > 60 THEN doy - 2 ELSE doy - 1 END AS slot,
             rating FROM s),
m AS (SELECT movie_id, year, slot, avg(rating) AS v FROM t WHERE slot IS NOT NULL GROUP BY movie_id, year, slot),
g AS (SELECT movie_id, year, map(list(slot ORDER BY slot), list(v ORDER BY slot)) AS mp, count(*) AS n
      FROM m GROUP BY movie_id, year)
SELECT movie_id, year::INTEGER AS year, list_transform(range(0, 365), lambda i: mp[i]) AS day_values,
       n::INTEGER AS n_days FROM g"""


def movie_recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every user the ten films they have not rated that factorisation of all ratings predicts highest."""
    m = stored_matrix(spark, data_dir)
    maps = als.id_maps(m)
    best = als.recommend_unrated(als.fit(m, rank=20, reg=0.05, iters=10, maps=maps), m, 10, maps)
    titles = table(spark, data_dir, "movies").select("movie_id", "title")
    return best.join(titles, "movie_id", "left").select("user_id", F.col("rank").cast("int").alias("rank"), "movie_id", "title", "prediction")
