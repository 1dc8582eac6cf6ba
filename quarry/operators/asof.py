"""Joining each row with how things stood at its time.

A join on "at or before" has no single partner row to hash on, and comparing all rows of a key with all
others squares the work. Here both tables are merged in one order by key and time, and one pass carries the
latest values and the running sums along. The order is cut into ranges, so a key with very many rows is
spread over tasks like any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import ordered_scan


def join_as_of(left: DataFrame, right: DataFrame, on: list[str], left_time: str, right_time: str, latest: list[str] | tuple = (),
               sums: list[str] | tuple = (), ties: list[Column] | tuple = (), partitions: int | None = None) -> DataFrame:
    """Every row of ``left`` with the state of ``right`` at its time, over rows with equal ``on`` columns.

    Adds ``last_<c>`` for each numeric column in ``latest``: its value in the latest row of ``right`` with a time at or
    before the left row's, that is not NULL. Adds ``cum_<c>`` for each column in ``sums``: its sum over all those rows, 0 when
    there are none. Both are doubles. Among rows of one time the last by ``ties`` counts as latest. Rows of ``right``
    without a time never count, and a left row with a NULL key or time finds nothing. Rows of ``left`` are kept, repeats too.
    """
    names = [f"_v{i}" for i in range(len(latest) + len(sums))]
    own = F.struct(*(F.col(c) for c in left.columns))
    empty = F.lit(None).cast(left.select(own.alias("row")).schema["row"].dataType)
    # Equal times: first what stood already, in the order of ties, then the rows that ask.
    stood = right.filter(F.col(right_time).isNotNull()).select(
        *on, F.col(right_time).alias("_time"), F.lit(0).alias("_asks"), F.struct(*(ties or [F.lit(0)])).alias("_tie"),
        empty.alias("_row_of"), *(F.col(c).cast("double").alias(n) for n, c in zip(names, [*latest, *sums])))
    asks = left.select(*on, F.col(left_time).alias("_time"), F.lit(1), F.lit(None).cast(stood.schema["_tie"].dataType), own,
                       *(F.lit(None).cast("double").alias(n) for n in names))
    merged = ordered_scan(stood.union(asks), [F.col("_time").asc_nulls_first(), F.col("_asks").asc(), F.col("_tie").asc()], group_cols=on,
                          sums=names[len(latest):], fills=names[:len(latest)], partitions=partitions)
    known = reduce(Column.__and__, [F.col(f"_row_of.{c}").isNotNull() for c in on])
    return merged.filter("_asks = 1").select(
        "_row_of.*", *(F.when(known, F.col(f"last_{n}")).alias(f"last_{c}") for n, c in zip(names, latest)),
        *(F.when(known, F.col(f"cum_{n}")).otherwise(0.0).alias(f"cum_{c}") for n, c in zip(names[len(latest):], sums)))
