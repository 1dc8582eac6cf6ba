"""Per-day profiles of user event series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import table


def events_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series per (user, event type), slot = day of month - 1, value = that day's mean value; then per
    event type and slot the sum, count, mean and population variance of the series values."""
    e = table(spark, data_dir, "events").filter(F.col("ts").isNotNull() & F.col("value").isNotNull())
    daily = e.groupBy("user_id", "event_type", (F.dayofmonth("ts") - 1).alias("slot")).agg(F.avg("value").alias("v"))
    agg = daily.groupBy("event_type", "slot").agg(F.sum("v").alias("e_sum"), F.count("v").alias("ne_count"),
                                                  F.var_pop("v").alias("var_pop"))
    return agg.select("event_type", F.col("slot").cast("int").alias("slot"), "e_sum", "ne_count",
                      (F.col("e_sum") / F.col("ne_count")).alias("mean"), "var_pop")


EVENTS_DAILY_PROFILE_SQL = """
WITH d AS (SELECT user_id, event_type, (day(ts) - 1) AS slot, avg(value) AS v FROM events
           WHERE ts IS NOT NULL AND value IS NOT NULL GROUP BY user_id, event_type, slot)
SELECT event_type, slot::INTEGER AS slot, sum(v) AS e_sum, count(v)::BIGINT AS ne_count, sum(v) / count(v) AS mean,
       var_pop(v) AS var_pop FROM d GROUP BY event_type, slot"""
