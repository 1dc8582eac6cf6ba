from pyspark.sql import functions as F

from quarry.operators.layout import store_in_buckets
from quarry.plans.tagging import user_films


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_tables_in_equal_buckets_join_without_exchange(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rated = spark.range(300).select((F.col("id") % 40).alias("user_id"), "id", (F.col("id") % 5 / 2).alias("rating"), F.lit(7).cast("long").alias("rated_at"))
        tagged = spark.range(100).select((F.col("id") % 50).alias("user_id"), (F.col("id") * 3).alias("id"), F.lit("Tag").alias("tag"))
        sides = [df.withColumnRenamed("id", "movie_id") for df in (rated, tagged)]
        stored = [store_in_buckets(df, ["user_id"], 5, "test") for df in sides]
        assert all(a.exceptAll(b).count() == 0 == b.exceptAll(a).count() for a, b in zip(sides, stored))
        assert "Exchange" not in plan_of(user_films(*stored))
        assert "Exchange" in plan_of(user_films(*sides))
        assert user_films(*stored).exceptAll(user_films(*sides)).count() == 0
        assert not [t for t in spark.catalog.listTables() if t.name.startswith("test")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
