"""Per-film rating counts and means kept current while ratings arrive as a stream.

Exact repeats (all four columns equal) count once over the whole stream, so the query keeps one
deduplication key per distinct row in its state store; no watermark is set because late rows must
never be dropped. The aggregate runs in complete mode; every micro-batch writes the full result as
a new snapshot folder ``snapshot=<batch>/attempt=<id>`` and nothing is ever overwritten or
removed, so a replayed batch only adds an equal snapshot. Readers take the newest committed
snapshot; the checkpoint resumes the stream after a stop.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

RATINGS_SCHEMA = "user_id long, movie_id long, rating double, rated_at long"


def stats(rows: DataFrame) -> DataFrame:
    """Distinct rows per film: count, mean rating and latest non-NULL time (works batch or stream)."""
    distinct = rows.dropDuplicates(["user_id", "movie_id", "rating", "rated_at"])
    return distinct.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_rows"), F.avg("rating").alias("mean_rating"),
                                            F.max("rated_at").alias("last_rated_at"))


def start(spark: SparkSession, source_dir: str, results_path: str, checkpoint_dir: str,
          files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Stream Parquet rating files from ``source_dir`` into snapshots under ``results_path``."""
    rows = spark.readStream.schema(RATINGS_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{results_path}/snapshot={batch_id:012d}/attempt={uuid.uuid4().hex}")

    writer = (stats(rows).writeStream.outputMode("complete").foreachBatch(snapshot)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def results(spark: SparkSession, results_path: str) -> DataFrame:
    """The newest committed snapshot (one attempt of the latest batch)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(results_path)
    fs = root.getFileSystem(conf)
    snaps = sorted(s.getPath().getName() for s in fs.listStatus(root) if s.getPath().getName().startswith("snapshot="))
    for snap in reversed(snaps):
        for att in fs.listStatus(jvm.org.apache.hadoop.fs.Path(f"{results_path}/{snap}")):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(att.getPath().toString() + "/_SUCCESS")):
                return spark.read.parquet(att.getPath().toString())
    raise FileNotFoundError(f"no committed snapshot under {results_path}")
