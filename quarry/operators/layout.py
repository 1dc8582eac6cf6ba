"""Partition layout: rebalancing, placing integer keys by modulo, and per-bucket row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import scratch_path


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Even out partition sizes after a selective filter (round-robin shuffle)."""
    return df.repartition(n)


def bucket_by_modulo(df: DataFrame, key: str, n: int) -> DataFrame:
    """Partition ``p`` holds the rows whose integer key satisfies key mod n == p."""
    return df.repartitionById(n, F.pmod(F.col(key), F.lit(n)).cast("int"))


def bucket_sizes(df: DataFrame, key: str, n: int) -> DataFrame:
    """Rows per bucket key mod n, with empty buckets listed as 0."""
    spark = df.sparkSession
    counts = df.groupBy(F.pmod(F.col(key), F.lit(n)).cast("int").alias("bucket")).agg(F.count(F.lit(1)).alias("n_rows"))
    all_b = spark.range(n).select(F.col("id").cast("int").alias("bucket"))
    return all_b.join(counts, "bucket", "left").select("bucket", F.coalesce("n_rows", F.lit(0)).alias("n_rows"))


def spread_if_narrow(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it arrives in fewer partitions than that.

    Large inputs already come in many read splits and are returned unchanged; a small input with
    heavy per-row work (regular expressions over long texts) otherwise runs on a few cores only.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def store_in_buckets(df: DataFrame, keys: list[str], n: int, name: str) -> DataFrame:
    """Store ``df`` in ``n`` buckets by ``keys``, sorted in each, and read it back.

    Tables stored with equal keys and numbers of buckets can be joined and grouped by the keys without an exchange. The files
    stay under the shared checkpoint folder; the name that Spark needs for them in its catalog is given up again.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    entry = path.rsplit("/", 1)[1].replace("-", "_")
    df.write.bucketBy(n, *keys).sortBy(*keys).option("path", path).saveAsTable(entry)
    stored = spark.table(entry)
    stored.schema  # the table is looked up before its name goes
    spark.sql(f"DROP TABLE {entry}")
    return stored
