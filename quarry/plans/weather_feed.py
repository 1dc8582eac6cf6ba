"""Merging a feed of single station readings into the archive of yearly series, and finding what that changed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.packed import unpack
from quarry.operators.relational import compare_versions
from quarry.operators.series import day_slot
from quarry.plans.weather import DAYS, KEYS
from quarry.session import materialize, scratch_path, ship_package
from quarry.sources.tables import table

EFFECTS = ["n_added", "n_withdrawn", "n_replaced", "n_confirmed"]


def current_readings(readings: DataFrame) -> DataFrame:
    """The readings that hold, as ``days`` (slot and value) of each station, measurement and year.

    Of one day's readings the one received last holds, then the highest value, missing ones last. 29 February is left out.
    """
    value = F.when(~F.isnan("value"), F.col("value"))
    date = F.to_date("observed_at")
    latest = (readings.select("station", "measurement", date.alias("date"), value.alias("v"), "received_at")
              .groupBy("station", "measurement", "date").agg(F.max_by("v", F.struct("received_at", F.col("v").isNotNull(), "v")).alias("v")))
    slots = latest.select("station", "measurement", F.year("date").alias("year"), F.struct(day_slot(F.col("date")).alias("slot"), "v").alias("day"))
    return slots.filter("day.slot is not null").groupBy(*KEYS).agg(F.collect_list("day").alias("days"))  # 365 at most


def merge_readings(archive: DataFrame, readings: DataFrame, stations: DataFrame) -> DataFrame:
    """The archive after the readings have replaced their days: packed ``day_values``, ``state``, ``in_archive`` and the readings by effect.

    Every gap is written alike. Readings are rounded to half precision; what is too large for that is a gap.
    """
    ship_package(archive.sparkSession)
    both = archive.dropDuplicates(KEYS).select(*KEYS, "state", "day_values", F.lit(True).alias("in_archive")).join(
        current_readings(readings), KEYS, "full_outer")
    listed = stations.select("station", F.col("state").alias("listed_state"))
    placed = both.join(listed, "station", "left").select(*KEYS, F.coalesce("state", "listed_state").alias("state"), "day_values",
                                                         F.coalesce("in_archive", F.lit(False)).alias("in_archive"), "days")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rb in batches:
            cells, days = rb.column("day_values").to_pylist(), rb.column("days").to_pylist()
            years = np.full((rb.num_rows, DAYS), np.nan, "<f2")
            effects = np.zeros((len(EFFECTS), rb.num_rows), np.int32)
            for i, (cell, new) in enumerate(zip(cells, days)):
                if cell is not None and len(cell) == 2 * DAYS:
                    years[i] = np.frombuffer(cell, "<f2")
                if new:
                    slots = np.array([day["slot"] for day in new])
                    with np.errstate(over="ignore"):
                        values = np.array([day["v"] for day in new], float).astype("<f2")
                    had, has = np.isfinite(years[i, slots]), np.isfinite(values)
                    same = (had == has) & (~has | (years[i, slots] == values))
                    effects[:, i] = [(~had & has).sum(), (had & ~has).sum(), (had & has & ~same).sum(), same.sum()]
                    years[i, slots] = values
            years = np.where(np.isfinite(years), years + np.float16(0), np.float16(np.nan)).astype("<f2")  # -0 becomes 0
            columns = {c: rb.column(c) for c in (*KEYS, "state", "in_archive")}
            yield pa.RecordBatch.from_pydict(columns | {"day_values": pa.array([y.tobytes() for y in years], pa.binary())}
                                             | {name: pa.array(n) for name, n in zip(EFFECTS, effects)})

    kinds = dict(placed.dtypes)
    return placed.mapInArrow(merge, ", ".join([*(f"{c} {kinds[c]}" for c in (*KEYS, "state", "in_archive")), "day_values binary",
                                               *(f"{name} int" for name in EFFECTS)]))


def merged_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored result of merging all readings into the archive."""
    return materialize(merge_readings(table(spark, data_dir, "weather_series"), table(spark, data_dir, "weather_readings"),
                                      table(spark, data_dir, "stations")), "merged-series")


def weather_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed, store the new archive in the form of the old one, and report each series with what its readings changed."""
    merged = merged_archive(spark, data_dir)
    columns = table(spark, data_dir, "weather_series").columns
    merged.select(*columns).write.parquet(scratch_path(spark, "weather-archive"))
    return unpack(merged, "day_values", DAYS).select(*KEYS, "state", "day_values", "in_archive", *EFFECTS)


def weather_archive_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series kept, removed and added by merging the feed, for each state and measurement; a changed day makes another series."""
    rows = [*KEYS, "state", "day_values"]
    # Merging nothing writes the old archive's gaps in the same way as the new one's.
    archive = table(spark, data_dir, "weather_series")
    nothing = table(spark, data_dir, "weather_readings").limit(0)
    before = merge_readings(archive, nothing, archive.select("station", "state").limit(0)).select(*rows)
    found = compare_versions(before, merged_archive(spark, data_dir).select(*rows))
    counts = {"n_kept": "in_before and in_after", "n_removed": "not in_after", "n_added": "not in_before"}
    return found.groupBy("state", "measurement").agg(*(F.count_if(F.expr(rule)).alias(name) for name, rule in counts.items()))
