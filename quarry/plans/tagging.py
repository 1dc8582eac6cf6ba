"""Jobs over films' tags together with their ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.asof import join_as_of
from quarry.operators.layout import store_in_buckets
from quarry.operators.recommend import rating_matrix
from quarry.plans.ratings import MATRIX_CTE
from quarry.sources.tables import table


def movie_tag_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tag with the tagger's own rating of the film, and the film's rating count and mean, as of that moment.

    All rating events count, re-ratings too, but exact repeats and events without a time don't.
    """
    tags = table(spark, data_dir, "movie_tags").select("user_id", "movie_id", "tag", "tagged_at")
    ratings = table(spark, data_dir, "ratings").filter("rated_at is not null").distinct().withColumn("one", F.lit(1))
    own = join_as_of(tags, ratings, ["user_id", "movie_id"], "tagged_at", "rated_at", latest=["rating"], ties=[F.col("rating")])
    film = join_as_of(own.withColumnRenamed("last_rating", "own_rating"), ratings, ["movie_id"], "tagged_at", "rated_at", sums=["one", "rating"])
    return film.select("user_id", "movie_id", "tag", "tagged_at", "own_rating", F.col("cum_one").cast("long").alias("n_ratings"),
                       F.when(F.col("cum_one") > 0, F.col("cum_rating") / F.col("cum_one")).alias("mean_rating"))


MOVIE_TAG_CONTEXT_SQL = """
WITH t AS (SELECT row_number() OVER () AS id, * FROM movie_tags),
r AS (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings WHERE rated_at IS NOT NULL),
own AS (SELECT t.id, arg_max(r.rating, (r.rated_at, r.rating)) AS own_rating FROM t
        JOIN r ON t.user_id = r.user_id AND t.movie_id = r.movie_id AND r.rated_at <= t.tagged_at GROUP BY t.id),
film AS (SELECT t.id, count(*)::BIGINT AS n_ratings, avg(r.rating) AS mean_rating FROM t
         JOIN r ON t.movie_id = r.movie_id AND r.rated_at <= t.tagged_at GROUP BY t.id)
SELECT user_id, movie_id, tag, tagged_at, own_rating, coalesce(n_ratings, 0)::BIGINT AS n_ratings, mean_rating
FROM t LEFT JOIN own USING (id) LEFT JOIN film USING (id)"""


def user_films(rated: DataFrame, tagged: DataFrame) -> DataFrame:
    """What each user rated and tagged, film by film, from two tables stored in equal buckets by ``user_id``.

    Both sides are brought to one row per user, so the join needs no other order than the stored one. Such a row holds the
    films of one user: no more than the catalogue has.
    """
    scores = rated.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("movie_id", F.struct("rating", "rated_at")))).alias("scores"))
    texts = tagged.groupBy("user_id", "movie_id").agg(F.array_sort(F.collect_set("tag")).alias("tags"))
    texts = texts.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("movie_id", "tags"))).alias("texts"))
    films = F.array_union(*(F.coalesce(F.map_keys(c), F.array().cast("array<bigint>")) for c in ("scores", "texts")))
    rows = scores.join(texts, "user_id", "full_outer").withColumn("movie_id", F.explode(films))
    score = F.try_element_at("scores", F.col("movie_id"))
    return rows.select("user_id", "movie_id", score["rating"].alias("rating"), score["rated_at"].alias("rated_at"),
                       F.coalesce(F.try_element_at("texts", F.col("movie_id")), F.array().cast("array<string>")).alias("tags"))


def user_movie_history(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """Every user's rated and tagged films. Both tables are stored by user first, in as many buckets as there are shuffle partitions."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rated = rating_matrix(table(spark, data_dir, "ratings")).select("user_id", "movie_id", "rating", "rated_at")
    tagged = table(spark, data_dir, "movie_tags").select("user_id", "movie_id", "tag").distinct()
    return user_films(*(store_in_buckets(df.repartition(buckets, "user_id"), ["user_id"], buckets, name)
                        for df, name in ((rated, "ratings-by-user"), (tagged, "tags-by-user"))))


USER_MOVIE_HISTORY_SQL = f"""WITH {MATRIX_CTE},
tags AS (SELECT user_id, movie_id, list_sort(list(DISTINCT tag)) AS tags FROM movie_tags GROUP BY user_id, movie_id)
SELECT user_id, movie_id, rating, rated_at, coalesce(tags, []) AS tags FROM matrix FULL JOIN tags USING (user_id, movie_id)"""
