"""Extension points for user code: vectorised scalar functions, row and group maps, user
accumulators and table functions. All run through Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package


def apply_scalar(df: DataFrame, fn: Callable[..., pd.Series], cols: list[str], return_type: str, out: str) -> DataFrame:
    """Add ``out`` = fn(*columns as pandas Series), evaluated one Arrow batch at a time."""
    ship_package(df.sparkSession)
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(out, udf(*[F.col(c) for c in cols]))


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to each pandas batch of rows; it may add columns."""
    ship_package(df.sparkSession)
    return df.mapInPandas(lambda it: (fn(pdf) for pdf in it), schema)


def map_groups(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to each group as one pandas frame. A group must fit in one task's memory."""
    ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInPandas(fn, schema)


def subtract_group_mean(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    """The grouped-map example done without a Python stage: value minus its group's mean."""
    means = df.groupBy(*keys).agg(F.avg(col).alias("_mean"))
    return df.join(means, keys).withColumn(col, F.col(col) - F.col("_mean")).drop("_mean")


def aggregate_by(df: DataFrame, keys: list[str], col: str, create: Callable, add: Callable, merge: Callable,
                 finish: Callable, result_type: str) -> DataFrame:
    """User accumulator: ``create()`` a state, ``add(state, value)`` within each partition,
    ``merge(a, b)`` across partitions, ``finish(state)`` to the result.

    Partition-level states come from ``mapInPandas`` (one row per key and partition), so only
    states, not values, are shuffled before the per-key merge.
    """
    import pickle

    ship_package(df.sparkSession)
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.select(*keys).schema.fields)

    def partial(it):
        states = {}
        for pdf in it:
            for k, v in zip(pdf[keys].itertuples(index=False, name=None), pdf[col]):
                states[k] = add(states.get(k, create()), v)
        rows = [(*k, pickle.dumps(s)) for k, s in states.items()]
        yield pd.DataFrame(rows, columns=[*keys, "_state"])

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        state = None
        for s in pdf["_state"]:
            s = pickle.loads(s)
            state = s if state is None else merge(state, s)
        return pd.DataFrame([[*pdf[keys].iloc[0].tolist(), finish(state)]], columns=[*keys, "result"])

    parts = df.select(*keys, col).mapInPandas(partial, f"{key_schema}, _state binary")
    return parts.groupBy(*keys).applyInPandas(final, f"{key_schema}, result {result_type}")


def expand_rows(df: DataFrame, fn: Callable[..., list[tuple]], cols: list[str], schema: str) -> DataFrame:
    """User table function: ``fn(*values)`` yields zero or more output rows per input row, joined
    laterally to the input row's columns (a Python UDTF, Arrow-optimised)."""
    ship_package(df.sparkSession)

    class Expand:
        def eval(self, *values):
            yield from fn(*values)

    table_fn = F.udtf(Expand, returnType=schema, useArrow=True)
    return df.lateralJoin(table_fn(*[F.col(c).outer() for c in cols]))
