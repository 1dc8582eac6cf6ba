"""Jobs that hold the film catalogue against ratings and tags: what is missing where, and the catalogue as documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.plans.ratings import MATRIX_CTE, matrix
from quarry.session import scratch_path
from quarry.sources.tables import table

NO_GENRES = "(no genres listed)"


def movie_catalogue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for every film that the catalogue, the ratings or the tags know, with what each says of it."""
    listed = table(spark, data_dir, "movies").select("movie_id", "title", F.lit(True).alias("listed"))
    rated = matrix(spark, data_dir).groupBy("movie_id").agg(F.count("*").alias("ratings"), F.avg("rating").alias("mean_rating"))
    tagged = table(spark, data_dir, "movie_tags").groupBy("movie_id").agg(
        F.count("*").alias("tags"), F.count_distinct("user_id").alias("taggers"))
    zero = F.lit(0).cast("long")
    return listed.join(rated, "movie_id", "full").join(tagged, "movie_id", "full").select(
        "movie_id", F.coalesce("listed", F.lit(False)).alias("in_catalogue"), "title", F.coalesce("ratings", zero).alias("n_ratings"),
        "mean_rating", F.coalesce("tags", zero).alias("n_tags"), F.coalesce("taggers", zero).alias("n_taggers"))


MOVIE_CATALOGUE_AUDIT_SQL = f"""WITH {MATRIX_CTE},
ids AS (SELECT movie_id FROM movies UNION SELECT movie_id FROM ratings UNION SELECT movie_id FROM movie_tags),
r AS (SELECT movie_id, count(*) AS n, avg(rating) AS mean FROM matrix GROUP BY movie_id),
t AS (SELECT movie_id, count(*) AS n, count(DISTINCT user_id) AS users FROM movie_tags GROUP BY movie_id)
SELECT ids.movie_id, m.movie_id IS NOT NULL AS in_catalogue, m.title, coalesce(r.n, 0)::BIGINT AS n_ratings, r.mean AS mean_rating,
       coalesce(t.n, 0)::BIGINT AS n_tags, coalesce(t.users, 0)::BIGINT AS n_taggers
FROM ids LEFT JOIN movies m USING (movie_id) LEFT JOIN r USING (movie_id) LEFT JOIN t USING (movie_id)"""


def rating_tag_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users, and how many pairs of user and film, rate, tag or do both."""
    ratings, tags = (table(spark, data_dir, name) for name in ("ratings", "movie_tags"))

    def level(name: str, *keys: str) -> DataFrame:
        rated = ratings.select(*keys).distinct().withColumn("rated", F.lit(True))
        tagged = tags.select(*keys).distinct().withColumn("tagged", F.lit(True))
        sets = {"either": F.lit(True), "both": F.col("rated") & F.col("tagged"), "rated_only": F.col("tagged").isNull(),
                "tagged_only": F.col("rated").isNull()}
        counts = rated.join(tagged, list(keys), "full").agg(*(F.count_if(own).alias(s) for s, own in sets.items()))
        return (counts.withColumn("all", F.col("either")).unpivot(["all"], list(sets), "set_name", "n")
                .select(F.lit(name).alias("level"), "set_name", "n", F.expr("n / nullif(all, 0)").alias("share")))

    return level("user", "user_id").union(level("user_movie", "user_id", "movie_id"))


RATING_TAG_OVERLAP_SQL = """
WITH k AS (SELECT 'user' AS level, user_id, 0 AS movie_id, 'r' AS src FROM ratings
           UNION SELECT 'user', user_id, 0, 't' FROM movie_tags
           UNION SELECT 'user_movie', user_id, movie_id, 'r' FROM ratings
           UNION SELECT 'user_movie', user_id, movie_id, 't' FROM movie_tags),
m AS (SELECT level, CASE WHEN count(*) = 2 THEN 'both' WHEN min(src) = 'r' THEN 'rated_only' ELSE 'tagged_only' END AS set_name
      FROM k GROUP BY level, user_id, movie_id),
wanted AS (SELECT * FROM (VALUES ('user'), ('user_movie')) l(level), (VALUES ('either'), ('both'), ('rated_only'), ('tagged_only')) s(set_name)),
n AS (SELECT w.level, w.set_name, count(m.level)::BIGINT AS n FROM wanted w
      LEFT JOIN m ON m.level = w.level AND (m.set_name = w.set_name OR w.set_name = 'either') GROUP BY ALL)
SELECT level, set_name, n, n / nullif(max(n) OVER (PARTITION BY level), 0) AS share FROM n"""


def write_documents(movies: DataFrame, tags: DataFrame, path: str) -> None:
    """One JSON object for each film, on a line of its own, with its genres and its tags from the oldest on."""
    own = tags.groupBy("movie_id").agg(F.sort_array(F.collect_list(F.struct("tagged_at", "user_id", "tag"))).alias("tags"))
    genres = F.when(F.col("genres") == NO_GENRES, F.array().cast("array<string>")).otherwise(F.split("genres", r"\|"))
    (movies.join(own, "movie_id", "left")
     .select("movie_id", "title", genres.alias("genres"), F.coalesce("tags", F.array()).alias("tags"))
     .write.option("ignoreNullFields", False).json(path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents with the structure found in them. Where no film has a tag, the lists tell no structure and are typed here."""
    found = spark.read.json(path)
    kind = found.schema["tags"].dataType if "tags" in found.columns else None
    if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType):
        return found
    return spark.read.schema("movie_id long, title string, genres array<string>, "
                             "tags array<struct<tag: string, tagged_at: long, user_id: long>>").json(path)


def movie_documents_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalogue as JSON documents, load them back and list each film's genres, tags and taggers."""
    path = scratch_path(spark, "movie_documents")
    write_documents(table(spark, data_dir, "movies"), table(spark, data_dir, "movie_tags"), path)
    return read_documents(spark, path).select(
        "movie_id", "title", "genres", F.col("tags.tag").alias("tags"),
        F.size(F.array_distinct("tags.user_id")).cast("long").alias("n_taggers"), F.array_max("tags.tagged_at").alias("last_tagged_at"))


MOVIE_DOCUMENTS_JSON_SQL = f"""
WITH t AS (SELECT movie_id, list(tag ORDER BY tagged_at, user_id, tag) AS tags, count(DISTINCT user_id) AS users, max(tagged_at) AS last
           FROM movie_tags GROUP BY movie_id)
SELECT movie_id, title, CASE WHEN genres = '{NO_GENRES}' THEN [] ELSE string_split(genres, '|') END AS genres,
       coalesce(tags, []) AS tags, coalesce(users, 0)::BIGINT AS n_taggers, last AS last_tagged_at
FROM movies LEFT JOIN t USING (movie_id)"""
