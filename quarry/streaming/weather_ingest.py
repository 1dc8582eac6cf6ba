"""Continuous ingestion of raw weather CSV files, with the same parsing and quarantine as the
batch conversion (:func:`quarry.sources.lines.parse_wide_series`).

Two streaming queries read the landing folder: one appends good rows to ``<out>/good``, the other
appends bad lines to ``<out>/bad``. Both use Spark's Parquet file sink, whose commit log makes the
output exactly-once: a batch replayed after a failure is not written twice, readers see only
committed files, and a restarted query resumes from its checkpoint without losing lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.sources.lines import parse_wide_series

DAYS = 365


def start(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
          files_per_batch: int = 8, available_now: bool = True) -> list[StreamingQuery]:
    """Start the good-row and quarantine queries. Landing files sit in ``source_file=<name>/``
    folders, one CSV line per text line. With ``available_now`` the queries process what has
    arrived and stop; otherwise they poll for new files."""
    lines = (spark.readStream.format("text").schema("value string, source_file string")
             .option("maxFilesPerTrigger", files_per_batch).load(landing_dir)
             .select("source_file", F.col("value").alias("line")))
    good, bad = parse_wide_series(lines, "line", DAYS)
    queries = []
    for name, df in (("good", good), ("bad", bad.select("source_file", "line"))):
        w = (df.writeStream.format("parquet").option("path", f"{out_dir}/{name}")
             .option("checkpointLocation", f"{checkpoint_dir}/{name}").outputMode("append"))
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        queries.append(w.start())
    return queries


def run_available(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str) -> None:
    """Ingest everything that has arrived, then return."""
    for q in start(spark, landing_dir, out_dir, checkpoint_dir):
        q.awaitTermination()


def good_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """All good rows committed so far."""
    return spark.read.parquet(f"{out_dir}/good")


def bad_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/bad")
