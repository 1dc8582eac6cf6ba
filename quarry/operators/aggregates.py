"""Grouped and global aggregates with rules of their own (all partial, map-side combinable)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_squares(df: DataFrame, col: str) -> DataFrame:
    """Sum of x*x, widened to a 38-digit decimal so large integer inputs cannot overflow."""
    x = F.col(col).cast("decimal(38,0)") if dict(df.dtypes)[col] in ("int", "bigint", "smallint", "tinyint") \
        else F.col(col).cast("double")
    return df.agg(F.sum(x * x).alias("sum_squares"))


def extreme_by_length(df: DataFrame, col: str) -> DataFrame:
    """Shortest and longest text; ties go to the lexically last value."""
    key = F.struct(F.length(col), F.col(col))
    shortest = F.struct((-F.length(col)).alias("l"), F.col(col).alias("v"))
    return df.agg(F.max(shortest)["v"].alias("shortest"), F.max(key)[col].alias("longest"))


def group_values(df: DataFrame, keys: list[str], col: str, out: str = "values") -> DataFrame:
    """All values per key, sorted, NULLs kept (a struct wrapper stops collect_list dropping them).

    Use for groups of bounded size only: the whole group's values end up in one row.
    """
    agg = df.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(F.col(col).alias("v")))).alias("_s"))
    return agg.select(*keys, F.transform("_s", lambda s: s["v"]).alias(out))


def combine_mean(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    """(sum, count) accumulated per key, finished as a mean."""
    a = df.groupBy(*keys).agg(F.sum(col).alias("_s"), F.count(col).alias("_n"))
    return a.select(*keys, (F.col("_s") / F.col("_n")).alias("mean"))


def as_map(df: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """One value per key: the one with the largest ``order`` (the last one wins)."""
    return df.groupBy(key).agg(F.max_by(value, order).alias(value))


def count_distinct_with_null(df: DataFrame, col: str) -> DataFrame:
    """Exact number of distinct values, NULL counted as one value (unlike COUNT(DISTINCT))."""
    return df.select(col).distinct().agg(F.count(F.lit(1)).alias("n_distinct"))


def frequent_items(df: DataFrame, col: str, support: float) -> DataFrame:
    """Values occurring in at least ``support`` of the rows: an exact grouped count, so the sketch
    answer of ``df.freqItems`` is not needed and there are no false positives."""
    total = df.count()
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") >= F.lit(support * total))


def pivot(df: DataFrame, index: str, column: str, value: str, values: list, fill=0) -> DataFrame:
    """Long to wide with an explicit, bounded list of output columns."""
    return df.groupBy(index).pivot(column, values).agg(F.first(value)).na.fill(fill)


def melt(df: DataFrame, ids: list[str], cols: list[str], name: str = "variable", value: str = "value") -> DataFrame:
    """Wide to long; NULL cells give no row."""
    return df.unpivot(ids, cols, name, value).filter(F.col(value).isNotNull())


def spread(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Mean, population stddev, min and max of repeated measurements per key."""
    return df.groupBy(*keys).agg(F.avg(col).alias("mean"), F.stddev_pop(col).alias("stddev_pop"),
                                 F.min(col).alias("min"), F.max(col).alias("max"))


def quantiles(df: DataFrame, col: str, probs: list[float], keys: list[str] = ()) -> DataFrame:
    """Exact, linearly interpolated quantiles (one row per group and p)."""
    ps = F.array(*[F.lit(p) for p in probs])
    q = df.groupBy(*keys).agg(F.percentile(F.col(col), probs).alias("_q"))
    return q.select(*keys, F.posexplode("_q").alias("_i", "value")).select(
        *keys, F.element_at(ps, F.col("_i") + 1).alias("p"), "value")


def approx_quantiles(df: DataFrame, col: str, probs: list[float], rank_error: float, keys: list[str] = ()) -> DataFrame:
    """Quantiles from a sketch whose rank error is at most ``rank_error`` of the rows."""
    ps = F.array(*[F.lit(p) for p in probs])
    q = df.groupBy(*keys).agg(F.percentile_approx(col, probs, int(round(1 / rank_error))).alias("_q"))
    return q.select(*keys, F.posexplode("_q").alias("_i", "value")).select(
        *keys, F.element_at(ps, F.col("_i") + 1).alias("p"), "value")


def recode(col: Column, mapping: dict) -> Column:
    """Map values through ``mapping``; a value outside it stops the job with an error."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    found = F.try_element_at(m, col)
    return F.when(col.isNull(), F.lit(None)).when(found.isNull(), F.raise_error(F.concat(
        F.lit("unknown value: "), col.cast("string")))).otherwise(found)


def parse_time(col: Column, epoch_seconds: bool = False) -> Column:
    """Text with optional fractional seconds, or epoch seconds, to a timestamp (NULL if unparsable)."""
    return F.timestamp_seconds(col) if epoch_seconds else F.try_to_timestamp(col)
