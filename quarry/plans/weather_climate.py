"""Climate tables from the daily weather series: monthly means, quantiles by decade, and gaps."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import digest
from quarry.operators.udf import aggregate_by, apply_scalar, expand_rows
from quarry.plans.weather import KEYS, SERIES_LONG_CTE, distinct_series
from quarry.session import materialize
from quarry.sources.tables import table

MONTHS = dict(jan=31, feb=28, mar=31, apr=30, may=31, jun=30, jul=31, aug=31, sep=30, oct=31, nov=30, dec=31)
QUANTILES = [0.1, 0.5, 0.9]


def monthly_normals(series: DataFrame) -> DataFrame:
    """Mean of all values of each calendar month for every station and measurement, one column per month, and ``n_years``.

    Each series gives twelve sums, so no row per day is made. Series without observed days don't count.
    """
    ends = list(accumulate(MONTHS.values()))
    parts = [(name, F.filter(F.slice("day_values", end - size + 1, size), lambda x: x.isNotNull())) for (name, size), end in zip(MONTHS.items(), ends)]
    sums = [F.struct(F.lit(name).alias("month"), F.aggregate(part, F.lit(0.0), lambda a, x: a + x).alias("total"), F.size(part).alias("days"))
            for name, part in parts]
    years = F.struct(F.lit("year").alias("month"), F.lit(0.0).alias("total"), F.lit(1).alias("days"))
    rows = series.filter("n_observed > 0").select("station", "measurement", F.explode(F.array(*sums, years)).alias("m")).select("station", "measurement", "m.*")
    wide = rows.groupBy("station", "measurement").pivot("month", [*MONTHS, "year"]).agg(F.sum("total").alias("total"), F.sum("days").alias("days"))
    return wide.select("station", "measurement", F.col("year_days").alias("n_years"),
                       *(F.try_divide(f"{name}_total", f"{name}_days").alias(name) for name in MONTHS))


def weather_monthly_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_normals(distinct_series(spark, data_dir))


WEATHER_MONTHLY_NORMALS_SQL = f"""WITH {SERIES_LONG_CTE}
SELECT station, measurement, count(DISTINCT year)::BIGINT AS n_years,
       {', '.join(f"avg(value) FILTER (day BETWEEN {end - size + 1} AND {end}) AS {name}"
                  for (name, size), end in zip(MONTHS.items(), accumulate(MONTHS.values())))}
FROM long GROUP BY station, measurement"""


def missing_spells(cell: bytes | None) -> list[tuple[int, int, int]]:
    """First day, last day and length of each longest run of days without a finite value in a packed year."""
    missing = ~np.isfinite(np.frombuffer(cell or b"", "<f2"))
    edges = np.flatnonzero(np.diff(missing, prepend=False, append=False)).reshape(-1, 2)
    return [(int(a) + 1, int(b), int(b - a)) for a, b in edges]


def weather_gap_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row for every spell of missing days in each distinct series."""
    cells = table(spark, data_dir, "weather_series").select(*KEYS, "day_values").dropDuplicates(KEYS)
    spells = expand_rows(cells, missing_spells, ["day_values"], "first_day int, last_day int, n_days int")
    return spells.select(*KEYS, "first_day", "last_day", "n_days")


WEATHER_GAP_SPELLS_SQL = f"""WITH {SERIES_LONG_CTE},
gaps AS (SELECT station, measurement, year, i + 1 AS day FROM ws, range(365) t(i)
         EXCEPT SELECT station, measurement, year, day FROM long),
spells AS (SELECT *, day - row_number() OVER (PARTITION BY station, measurement, year ORDER BY day) AS spell FROM gaps)
SELECT station, measurement, year, min(day)::INTEGER AS first_day, max(day)::INTEGER AS last_day, count(*)::INTEGER AS n_days
FROM spells GROUP BY station, measurement, year, spell"""


def year_digests(series: DataFrame) -> DataFrame:
    """Add ``digest``, a summary of the packed ``day_values`` of each series; NULL without observed days."""

    def summaries(cells: pd.Series) -> pd.Series:
        years = (np.frombuffer(cell, "<f2").astype("<f4") for cell in cells)
        return pd.Series([digest.summarize(year[np.isfinite(year)]) for year in years], dtype=object)

    return apply_scalar(series, summaries, ["day_values"], "binary", "digest")


def weather_quantile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deciles and median of the daily values by state, measurement and decade, from one stored summary of each year.

    A value's rank is off by one in a hundred at most.
    """
    series = table(spark, data_dir, "weather_series").dropDuplicates(KEYS)
    store = materialize(year_digests(series).filter("digest is not null").select(*KEYS, "state", "digest"), "year-digests")
    by = store.select("state", "measurement", F.expr("cast(floor(year / 10) * 10 as int)").alias("decade"), "digest")
    found = aggregate_by(by, ["state", "measurement", "decade"], "digest", digest.new, digest.add, digest.merge,
                         lambda state: digest.quantiles(state, QUANTILES), "array<double>")
    at = F.explode(F.arrays_zip(F.array(*map(F.lit, QUANTILES)).alias("p"), F.slice("result", 2, len(QUANTILES)).alias("value")))
    return (found.select("state", "measurement", "decade", F.col("result")[0].cast("long").alias("n_values"), at.alias("q"))
            .select("state", "measurement", "decade", "q.p", "n_values", "q.value"))
