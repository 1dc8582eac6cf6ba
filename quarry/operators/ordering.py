"""Order-dependent operators that scale past one task.

A window with an ORDER BY but no PARTITION BY runs in a single task, and a window partitioned by
a hot key puts that key's rows in one task. :func:`ordered_scan` instead range-partitions the rows
on the full sort order, computes positions, running sums and previous values inside each sorted
partition (NumPy over Arrow batches), then repairs the partition boundaries from a table with one
row per partition. Every task holds one range partition, whatever the key distribution.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _partitions(df: DataFrame, n: int | None) -> int:
    if n:
        return n
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def ordered_scan(df: DataFrame, order: list[Column], group_cols: tuple[str, ...] | list[str] = (),
                 sums: tuple[str, ...] | list[str] = (), lags: tuple[str, ...] | list[str] = (),
                 row_col: str = "_row", partitions: int | None = None, fills: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Add, in the order ``group_cols`` (ascending) then ``order``, within each group:

    * ``row_col``: 1-based position;
    * ``cum_<c>`` for each ``c`` in ``sums``: inclusive running sum (NULL counts as 0), double;
    * ``prev_<c>`` for each ``c`` in ``lags``: the previous row's value as double, NULL on the first row;
    * ``last_<c>`` for each ``c`` in ``fills``: the latest value up to this row that is not NULL, as double.

    ``order`` must make the order total (end with a unique column) when positions must be exact.
    The sorted rows are checkpointed once so that both the per-partition results and the boundary
    table come from the same partitioning.
    """
    group_cols, sums, lags, fills = list(group_cols), list(sums), list(lags), list(fills)
    spark = df.sparkSession
    from quarry.session import checkpoint_root, ship_package
    checkpoint_root(spark)
    ship_package(spark)
    n = _partitions(df, partitions)
    keys = [F.col(g).asc_nulls_first() for g in group_cols] + list(order)
    # Hashed by Spark: in pandas a column's type, and so its hashes, depend on whether a batch has nulls.
    # Each column's nullness is hashed too, since a null alone leaves the hash as it is.
    group = F.xxhash64(*(x for g in group_cols for x in (F.col(g), F.col(g).isNull()))) if group_cols else F.lit(0).cast("long")
    sorted_df = df.withColumn("_ghash", group).repartitionByRange(n, *keys).sortWithinPartitions(*keys)

    extra = [T.StructField("_ghash", T.LongType(), False), T.StructField("_pid", T.IntegerType(), False),
             T.StructField("_seq", T.LongType(), False), T.StructField("_row_local", T.LongType(), False)]
    extra += [T.StructField(f"_cum_{c}", T.DoubleType(), False) for c in sums]
    extra += [T.StructField(f"_prev_{c}", T.DoubleType(), True) for c in lags]
    extra += [T.StructField(f"_last_{c}", T.DoubleType(), True) for c in fills]
    out_schema = T.StructType(list(df.schema.fields) + extra)
    in_names = df.columns
    out_names = [f.name for f in out_schema.fields]

    def scan(batches):
        pid = TaskContext.get().partitionId()
        seq0 = 0
        carry_hash = None
        carry_row = 0
        carry_sums = np.zeros(len(sums))
        carry_lags = [None] * len(lags)
        carry_fills = [np.nan] * len(fills)
        for rb in batches:
            rows = rb.num_rows
            if rows == 0:
                continue
            h = rb.column(rb.num_columns - 1).to_numpy()
            prev = np.empty(rows, dtype=np.int64)
            prev[1:] = h[:-1]
            first_new = carry_hash is None or h[0] != carry_hash
            prev[0] = h[0] if not first_new else ~h[0]
            new_group = h != prev
            idx = np.arange(rows)
            start = np.maximum.accumulate(np.where(new_group, idx, 0))
            continued = (start == 0) & (not first_new)
            row_local = idx - start + 1 + np.where(continued, carry_row, 0)
            out = [rb.column(i) for i in range(rb.num_columns)]
            out += [pa.array(np.full(rows, pid, np.int32)), pa.array(np.arange(seq0, seq0 + rows, dtype=np.int64)),
                    pa.array(row_local.astype(np.int64))]
            new_sums = []
            for j, c in enumerate(sums):
                v = np.nan_to_num(rb.column(rb.schema.get_field_index(c)).to_numpy(zero_copy_only=False)
                                  .astype(np.float64), nan=0.0)
                cs = np.cumsum(v)
                base = cs[start] - v[start]
                local = cs - base + np.where(continued, carry_sums[j], 0.0)
                new_sums.append(local[-1])
                out.append(pa.array(local))
            new_lags = []
            for j, c in enumerate(lags):
                v = rb.column(rb.schema.get_field_index(c)).cast(pa.float64()).to_numpy(zero_copy_only=False)
                p = np.empty(rows, dtype=np.float64)
                p[1:] = v[:-1]
                p[0] = np.nan
                mask = new_group.copy()
                if not first_new:
                    mask[0] = carry_lags[j] is None
                    p[0] = carry_lags[j] if carry_lags[j] is not None else np.nan
                null_prev = np.isnan(p) | mask
                out.append(pa.array(p, mask=null_prev))
                last = v[-1]
                new_lags.append(None if np.isnan(last) else float(last))
            for j, c in enumerate(fills):
                v = rb.column(rb.schema.get_field_index(c)).cast(pa.float64()).to_numpy(zero_copy_only=False)
                at = np.maximum.accumulate(np.where(np.isnan(v), -1, idx))
                found = np.where(at >= start, v[at], np.where(continued, carry_fills[j], np.nan))
                out.append(pa.array(found, mask=np.isnan(found)))
                carry_fills[j] = found[-1]
            carry_hash = h[-1]
            carry_row = int(row_local[-1])
            carry_sums = np.array(new_sums) if sums else carry_sums
            carry_lags = new_lags
            seq0 += rows
            yield pa.RecordBatch.from_arrays(out, names=out_names)

    local = sorted_df.mapInArrow(scan, out_schema).checkpoint(eager=True)

    # One row per partition: its first and last group, and the last row's running values.
    last = F.struct(*([F.col("_row_local").alias("r")] + [F.col(f"_cum_{c}").alias(f"s_{c}") for c in sums]
                      + [F.col(c).cast("double").alias(f"l_{c}") for c in lags] + [F.col(f"_last_{c}").alias(f"f_{c}") for c in fills]))
    bounds = local.groupBy("_pid").agg(
        F.min_by("_ghash", "_seq").alias("first_hash"),
        F.max_by("_ghash", "_seq").alias("last_hash"),
        F.max_by(last, "_seq").alias("last"),
    )
    # Partitions that end with the same group follow each other, and the first partition after them that starts with
    # it continues them. So what a partition adds to the next ones is a running sum within its last group.
    ends = bounds.select("_pid", F.col("last_hash").alias("h"), "last", F.lit(False).alias("asks"))
    starts = bounds.select("_pid", F.col("first_hash").alias("h"), F.lit(None).cast(bounds.schema["last"].dataType), F.lit(True))
    before = Window.partitionBy("h").orderBy("_pid", F.desc("asks")).rowsBetween(Window.unboundedPreceding, -1)
    latest = F.last(F.when(~F.col("asks"), F.col("last")), ignorenulls=True).over(before)
    carry = (ends.union(starts)
             .select("_pid", "h", "asks", F.sum("last.r").over(before).alias("_off_row"),
                     *[F.sum(f"last.s_{c}").over(before).alias(f"_off_{c}") for c in sums],
                     *[latest[f"l_{c}"].alias(f"_lag_{c}") for c in lags],
                     *[F.last(f"last.f_{c}", ignorenulls=True).over(before).alias(f"_fill_{c}") for c in fills])
             .filter("asks and _off_row is not null").drop("asks").withColumnRenamed("h", "_first_hash"))
    # The boundary table has at most one row per partition, a bound fixed by the partition count.
    joined = local.join(F.broadcast(carry), "_pid", "left")
    in_first = F.col("_ghash") == F.col("_first_hash")
    cols = [F.col(c) for c in in_names]
    cols.append((F.col("_row_local") + F.when(in_first, F.col("_off_row")).otherwise(0)).alias(row_col))
    for c in sums:
        cols.append((F.col(f"_cum_{c}") + F.when(in_first, F.col(f"_off_{c}")).otherwise(0.0)).alias(f"cum_{c}"))
    for c in lags:
        is_first_row = in_first & (F.col("_row_local") == 1)
        cols.append(F.when(is_first_row, F.col(f"_lag_{c}")).otherwise(F.col(f"_prev_{c}")).alias(f"prev_{c}"))
    for c in fills:
        cols.append(F.coalesce(f"_last_{c}", F.when(in_first, F.col(f"_fill_{c}"))).alias(f"last_{c}"))
    return joined.select(*cols)


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", group_cols=(),
                partitions: int | None = None) -> DataFrame:
    """1-based row number in a total order (within ``group_cols`` if given), as a long column."""
    return ordered_scan(df, order, group_cols=group_cols, row_col=name, partitions=partitions)


def dense_index(df: DataFrame, col: str, name: str, partitions: int | None = None) -> DataFrame:
    """Join a 0-based int index of ``col`` among its distinct values in ascending order.

    Suited to ALS, which needs 32-bit ids; raises (through the cast) past 2**31 distinct values.
    """
    ids = df.select(col).distinct()
    ranked = global_rank(ids, [F.col(col).asc()], name="_r", partitions=partitions)
    index = ranked.select(col, (F.col("_r") - 1).cast("int").alias(name))
    return df.join(index, col)


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with their 1-based rank.

    A ``row_number() <= k`` filter lets Spark insert a per-partition group limit before the
    shuffle, so a hot group sends at most k rows per partition to its final task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
