"""Parsing raw comma-separated text lines into typed rows with Spark expressions.

Lines are split once with ``split(line, ',', -1)`` (trailing empty fields kept); every check and
cast is a column expression, so parsing stays inside generated code and lines that fail are
routed to a quarantine table instead of stopping the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A written integer and a written decimal number (optional sign, fraction and exponent). Unlike $, \z lets no line end follow.
INTEGER_RE = r"^[+-]?[0-9]+\z"
DECIMAL_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def as_int(x: Column) -> Column:
    return F.when(x.rlike(INTEGER_RE), x.try_cast("int"))


def as_double(x: Column) -> Column:
    return F.when(x.rlike(DECIMAL_RE), x.try_cast("double"))


def as_bool(x: Column) -> Column:
    low = F.lower(x)
    return F.when(low.isin("true", "1"), F.lit(True)).when(low.isin("false", "0"), F.lit(False))


def as_timestamp(x: Column) -> Column:
    return F.try_to_timestamp(x)


_CASTS = {"str": lambda x: x, "int": as_int, "float": as_double, "double": as_double, "bool": as_bool,
          "datetime": as_timestamp}


@dataclass(frozen=True)
class Field:
    """One field of a specification: ``count`` None is a scalar, n an array of n positions."""
    name: str
    kind: str
    count: int | None = None


def parse_by_spec(df: DataFrame, line_col: str, spec: list[Field], keep: list[str] = ()) -> DataFrame:
    """Typed columns from consecutive comma-separated positions, as declared by ``spec``.

    A value that does not convert, or a missing position, gives NULL (for arrays: NULL entries for
    bad values, a NULL array when positions are missing). Extra positions are ignored.
    """
    f = fields(F.col(line_col))
    n = F.size(f)
    cols = [F.col(k) for k in keep]
    pos = 0
    for fld in spec:
        cast = _CASTS[fld.kind]
        if fld.count is None:
            cols.append(F.when(n > pos, cast(F.get(f, pos))).alias(fld.name))
            pos += 1
        else:
            part = F.slice(f, pos + 1, fld.count)
            arr = F.transform(part, lambda x: F.when(x != "", cast(x)))
            cols.append(F.when(n >= pos + fld.count, arr).alias(fld.name))
            pos += fld.count
    return df.select(*cols)


def is_header(line: Column, prefix: str) -> Column:
    return line.startswith(prefix)


def is_blank(line: Column) -> Column:
    return F.trim(line) == ""


def wide_series_check(line: Column, n: int) -> Column:
    """True for a line of exactly 3 + n fields, an integer third field and each value empty or a number."""
    f = fields(line)
    values = F.slice(f, 4, n)
    return ((F.size(f) == n + 3) & as_int(F.get(f, 2)).isNotNull()
            & F.forall(values, lambda x: (x == "") | x.rlike(DECIMAL_RE)))


def parse_wide_series(df: DataFrame, line_col: str = "line", n: int = 365, keep: list[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(good, bad): station, measurement, year and n daily values per good line; bad lines as they came.

    One validity flag is computed once; good and bad are its two sides, so every input line lands
    in exactly one of them. An empty value is a gap (NULL).
    """
    flagged = df.withColumn("_ok", F.coalesce(wide_series_check(F.col(line_col), n), F.lit(False)))
    good = parse_by_spec(flagged.filter("_ok"), line_col,
                         [Field("station", "str"), Field("measurement", "str"), Field("year", "int"),
                          Field("day_values", "double", n)], keep)
    bad = flagged.filter(~F.col("_ok")).drop("_ok")
    return good, bad
