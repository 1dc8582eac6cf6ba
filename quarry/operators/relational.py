"""Row-level relational operators whose semantics differ from the obvious Spark call.

Plain projections, filters, sorts and limits are Spark's own ``select``, ``filter``, ``orderBy``
and ``limit``; this module only holds the cases with a rule of their own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.draws import keyed_draw


def bucket(col: Column, bounds: list, labels: list, default) -> Column:
    """First strict upper bound wins: value < bounds[i] gives labels[i]; otherwise ``default``."""
    expr = None
    for b, lab in zip(bounds, labels):
        expr = F.when(col < F.lit(b), F.lit(lab)) if expr is None else expr.when(col < F.lit(b), F.lit(lab))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns; a value that does not convert becomes NULL instead of failing the job."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def flatten_values(df: DataFrame, keys: list[str], array_col: str, out: str = "value") -> DataFrame:
    """One row per array element, each repeating its row's keys (empty arrays give no rows)."""
    return df.select(*keys, F.explode(array_col).alias(out))


def where_in(df: DataFrame, col: str, values: list, negate: bool = False) -> DataFrame:
    cond = F.col(col).isin(values)
    return df.filter(~cond if negate else cond)


def search(df: DataFrame, col: str, terms: list[str], ignore_case: bool = True) -> DataFrame:
    """Rows whose text contains any term as a literal substring (no pattern characters)."""
    text = F.lower(F.col(col)) if ignore_case else F.col(col)
    conds = [text.contains(F.lit(t.lower() if ignore_case else t)) for t in terms]
    return df.filter(reduce(lambda a, b: a | b, conds, F.lit(False)))


def fill_missing(df: DataFrame, value=0) -> DataFrame:
    """Fill NULL in numeric columns only; text columns keep their NULLs."""
    return df.na.fill(value)


def drop_missing(df: DataFrame) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any column."""
    return df.na.drop(how="any")


def keyed_sample(df: DataFrame, fraction: float, seed, *keys: str) -> DataFrame:
    """Reproducible Bernoulli sample: a row is kept when its keyed draw is below ``fraction``."""
    return df.filter(keyed_draw(seed, *keys) < F.lit(fraction))


def keyed_split(df: DataFrame, weights: list[float], seed, *keys: str, col: str = "part") -> DataFrame:
    """Disjoint parts 0..len(weights)-1 in proportion to the normalised weights, by keyed draw."""
    total = float(sum(weights))
    d = keyed_draw(seed, *keys)
    edge, expr = 0.0, None
    for i, w in enumerate(weights[:-1]):
        edge += w / total
        expr = F.when(d < edge, F.lit(i)) if expr is None else expr.when(d < edge, F.lit(i))
    expr = F.lit(len(weights) - 1) if expr is None else expr.otherwise(F.lit(len(weights) - 1))
    return df.withColumn(col, expr)


def sql(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Run SQL that names the given DataFrames as ``{name}``; no global views are created."""
    return spark.sql(text, **tables)


def join_suffixed(a: DataFrame, b: DataFrame, keys: list[str], how: str = "inner", suffix: str = "_right") -> DataFrame:
    """Join on ``keys``, renaming right-hand columns that clash with left-hand ones."""
    clash = (set(a.columns) & set(b.columns)) - set(keys)
    b2 = b.select(*[F.col(c).alias(c + suffix) if c in clash else F.col(c) for c in b.columns])
    return a.join(b2, keys, how)


def not_in(spark: SparkSession, a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Rows of ``a`` whose key is NOT IN b's keys, with SQL semantics: one NULL key in ``b``
    empties the result (unlike an anti join). Spark plans it as a null-aware anti join."""
    return spark.sql(f"SELECT * FROM {{a}} WHERE {key} NOT IN (SELECT {key} FROM {{b}})", a=a, b=b)


def keep_keys(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    return a.join(b.select(*keys).distinct(), keys, "left_semi")


def subtract_by_key(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    return a.join(b.select(*keys), keys, "left_anti")


def union_all(*dfs: DataFrame, distinct: bool = False) -> DataFrame:
    out = reduce(lambda x, y: x.unionByName(y), dfs)
    return out.distinct() if distinct else out


def intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows present in both, each once."""
    return a.intersect(b)


def subtract(a: DataFrame, b: DataFrame) -> DataFrame:
    """Remove every row of ``a`` that occurs in ``b``; surviving duplicates stay.

    [1,1,2,2,3] minus [2] is [1,1,3]: EXCEPT would give [1,3] and EXCEPT ALL [1,1,2,3]. NULLs match
    NULLs, as in a set difference.
    """
    cond = reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in a.columns])
    return a.join(b.distinct(), cond, "left_anti")


def compare_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """The distinct rows of two versions of a table, with ``in_before`` and ``in_after``; NULLs are equal.

    Union, intersection and both differences in one exchange: keep the rows with the marks wanted.
    """
    marked = before.withColumns({"_b": F.lit(True), "_a": F.lit(False)}).unionByName(after.withColumns({"_b": F.lit(False), "_a": F.lit(True)}))
    return marked.groupBy(*before.columns).agg(F.bool_or("_b").alias("in_before"), F.bool_or("_a").alias("in_after"))
