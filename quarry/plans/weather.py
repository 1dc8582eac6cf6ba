"""Jobs over the daily weather series, the station table and raw weather CSV lines.

``weather_series.day_values`` holds 365 little-endian half floats per (station, measurement,
year); NaN and infinity are gaps. Rows equal in those three keys are copies, so the statistics
jobs count each series once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.packed import unpack
from quarry.operators import series as S
from quarry.operators.ordering import global_rank
from quarry.session import scratch_path
from quarry.sources.tables import table

KEYS = ["station", "measurement", "year"]
DAYS = 365
MAX_GAPS = 50


def distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (station, measurement, year) once, decoded to array<double> with n_observed."""
    raw = table(spark, data_dir, "weather_series").dropDuplicates(KEYS)
    return unpack(raw, "day_values", DAYS, "float16", count_col="n_observed")


def series_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key columns of the distinct series, read without the day-value cells (for sizing groups)."""
    return table(spark, data_dir, "weather_series").select(*KEYS, "state").dropDuplicates(KEYS)


def usable_series(series: DataFrame, max_gaps: int = MAX_GAPS) -> DataFrame:
    """Series with at most ``max_gaps`` missing days."""
    return series.filter(F.lit(DAYS) - F.col("n_observed") <= max_gaps)


def weather_unpack_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row, decoded, with its number of observed days."""
    raw = table(spark, data_dir, "weather_series")
    out = unpack(raw, "day_values", DAYS, "float16", count_col="n_observed")
    return out.select("station", "measurement", "year", "state", "day_values", "n_observed")


def weather_series_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct series and observed day."""
    return S.long_form(distinct_series(spark, data_dir), [*KEYS, "state"])


def series_row_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    s = distinct_series(spark, data_dir)
    return s.select(*KEYS, "n_observed", S.row_mean(s, "day_values").alias("row_mean"))


def series_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.moments(S.long_form(distinct_series(spark, data_dir), KEYS), ["measurement"])


def series_tail_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.tail_bounds(S.long_form(distinct_series(spark, data_dir), KEYS), ["measurement"])


def series_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.daily_profile(S.long_form(distinct_series(spark, data_dir), KEYS), ["measurement"])


def weather_gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    s = distinct_series(spark, data_dir)
    return (s.groupBy("measurement", (F.lit(DAYS) - F.col("n_observed")).cast("int").alias("gaps"))
            .agg(F.count(F.lit(1)).alias("n_series")))


def series_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-aware covariance between days, per measurement, over all distinct series."""
    s = distinct_series(spark, data_dir)
    partials = S.gram_partials(s, ["measurement"], ["station", "year"], size_source=series_keys(spark, data_dir))
    return S.covariance_table(partials, ["measurement"])


def _pca(spark: SparkSession, data_dir: str, group_cols: list[str], k: int) -> DataFrame:
    s = usable_series(distinct_series(spark, data_dir))
    partials = S.gram_partials(s, group_cols, ["station", "year"] + [c for c in ["measurement"] if c not in group_cols],
                               size_source=series_keys(spark, data_dir))
    return S.pca_table(partials, group_cols, k)


def pca_by_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading 10 eigenvalues and explained variance per measurement; k = 0 is the empty prefix."""
    pca = _pca(spark, data_dir, ["measurement"], 10)
    zero = pca.filter(F.col("component") == 1).select(
        "measurement", F.lit(0).alias("k"), F.lit(None).cast("double").alias("eigenvalue"),
        F.lit(0.0).alias("explained"), "n_series")
    rest = pca.select("measurement", F.col("component").alias("k"), "eigenvalue", "explained", "n_series")
    return zero.unionByName(rest)


def weather_pca_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    pca = _pca(spark, data_dir, ["state", "measurement"], 5)
    return pca.select("state", "measurement", "component", "n_series", "eigenvalue", "explained", "vector")


def weather_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct series on its (state, measurement) mean and top five eigenvectors."""
    groups = ["state", "measurement"]
    basis = S.basis(_pca(spark, data_dir, groups, 5), groups, 5)
    out = S.decompose(distinct_series(spark, data_dir), KEYS, groups, basis, 5, size_source=series_keys(spark, data_dir))
    return out.select(*KEYS, "state", *[f"coeff_{i}" for i in range(1, 6)], "total_var", "res_mean",
                      *[f"res_{i}" for i in range(1, 6)])


def series_reconstruct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct series rebuilt from its measurement mean and first three components."""
    groups = ["measurement"]
    basis = S.basis(_pca(spark, data_dir, groups, 3), groups, 3)
    s = distinct_series(spark, data_dir)
    return S.reconstruct(s, KEYS, groups, basis, size_source=series_keys(spark, data_dir)).select(*KEYS, "reconstruction")


def series_fourier(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.fourier_coefficients(distinct_series(spark, data_dir), KEYS, harmonics=4, d=DAYS)


def series_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    s = distinct_series(spark, data_dir)
    return s.select(*KEYS, S.smooth(F.col("day_values"), 10, DAYS).alias("smoothed"))


def series_factor_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of coeff_1's variance explained by station and by year, per state and measurement."""
    dec = weather_decompose(spark, data_dir).filter(F.col("coeff_1").isNotNull())
    return S.factor_share(dec, ["state", "measurement"], ["station", "year"], "coeff_1")


def weather_station_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series rows with station details; unknown stations keep NULL details. -999.9 elevation is NULL."""
    ws = table(spark, data_dir, "weather_series").select("station", "measurement", "year", "state")
    st = table(spark, data_dir, "stations").select(
        "station", F.col("state").alias("station_state"), "latitude", "longitude", "dist_coast",
        F.when(F.col("elevation") == -999.9, None).otherwise(F.col("elevation")).alias("elevation"), "name")
    return ws.join(st, "station", "left").select(
        "station", "measurement", "year", "state", "station_state", "latitude", "longitude", "dist_coast",
        "elevation", "name")


def station_map(series: DataFrame, typical: DataFrame, basis: DataFrame, stations: DataFrame, size_source: DataFrame | None = None) -> DataFrame:
    """Per station and measurement: where the station lies, its mean, and what the typical year has on the days it observed.

    ``typical`` and ``basis`` hold one row per measurement (see :func:`quarry.operators.series.mean_by_position` and
    :func:`quarry.operators.series.basis`); a measurement without a basis has NULL coefficients.
    """
    def compare(x, typical, mean, vectors):
        seen = np.isfinite(x)
        coeff = np.full(len(x), np.nan) if vectors is None else S.deviations(x, mean, vectors)[1][:, 0]
        return {"n_observed": seen.sum(axis=1), "total": np.where(seen, x, 0.0).sum(axis=1), "usual": seen @ np.nan_to_num(typical), "coeff_1": coeff}

    compared = S.beside_groups(series.filter("n_observed > 0"), KEYS, ["measurement"], typical.join(basis, "measurement", "left"), compare,
                               {"n_observed": "long", "total": "double", "usual": "double", "coeff_1": "double"}, size_source=size_source)
    per = compared.groupBy("station", "measurement").agg(
        F.count(F.lit(1)).alias("n_series"), (F.sum("total") / F.sum("n_observed")).alias("mean_value"),
        (F.sum("usual") / F.sum("n_observed")).alias("typical_value"), F.avg("coeff_1").alias("mean_coeff_1"))
    places = stations.select("station", "latitude", "longitude", F.nullif("elevation", F.lit(-999.9)).alias("elevation"), "name")
    return per.join(places, "station", "left").select(*per.columns, *places.columns[1:])


def weather_station_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stations on a map, each measurement beside the typical year of all stations on the same days."""
    s = distinct_series(spark, data_dir)
    basis = S.basis(_pca(spark, data_dir, ["measurement"], 1), ["measurement"], 1)
    return station_map(s, S.mean_by_position(s, ["measurement"]), basis, table(spark, data_dir, "stations"), series_keys(spark, data_dir))


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations ranked by observed days over their distinct series."""
    s = distinct_series(spark, data_dir)
    per = s.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_series"), F.countDistinct("measurement").alias("n_measurements"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.sum("n_observed").cast("long").alias("observed_days"))
    names = table(spark, data_dir, "stations").select("station", "name")
    joined = per.join(names, "station", "left")
    ranked = global_rank(joined, [F.col("observed_days").desc(), F.col("station").asc()])
    return ranked.select("station", "n_series", "n_measurements", "first_year", "last_year", "observed_days",
                         "name", F.col("rank").cast("int").alias("rank"))


def weather_stored_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precipitation series, selected by SQL that names the stored files, with no table loaded or registered."""
    path = scratch_path(spark, "stored_series")
    table(spark, data_dir, "weather_series").write.parquet(path)
    return spark.sql(f"SELECT station, measurement, year FROM parquet.`{path}` WHERE measurement = 'PRCP'")


WEATHER_STORED_SELECT_SQL = "SELECT station, measurement, year FROM weather_series WHERE measurement = 'PRCP'"


def write_by_state(df: DataFrame, path: str) -> None:
    """Write rows as a Parquet dataset partitioned by state."""
    df.write.mode("errorifexists").partitionBy("state").parquet(path)


def weather_write_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all series rows partitioned by state, read them back, and count per state."""
    path = scratch_path(spark, "weather_by_state")
    src = table(spark, data_dir, "weather_series")
    write_by_state(src, f"{path}/data")
    back = spark.read.schema(src.schema).parquet(f"{path}/data")
    return back.groupBy("state").agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("station").alias("n_stations"))


def build_statistics(series: DataFrame, by: list[str], path: str) -> dict[str, str]:
    """Compute and store the statistics bundle per group as Parquet tables under ``path``.

    Tables: moments, tails, gaps, profile (per day), covariance (per day pair) and pca (leading
    eigenpairs of the gap-aware covariance of series with at most 50 gaps). Returns name -> path.
    """
    long = S.long_form(series, [c for c in KEYS if c not in by] + by)
    partials = S.gram_partials(series, by, [c for c in ["station", "year", "measurement"] if c not in by])
    usable = S.gram_partials(usable_series(series), by, [c for c in ["station", "year", "measurement"] if c not in by])
    tables = {
        "moments": S.moments(long, by),
        "tails": S.tail_bounds(long, by),
        "gaps": series.groupBy(*by, (F.lit(DAYS) - F.col("n_observed")).cast("int").alias("gaps"))
                      .agg(F.count(F.lit(1)).alias("n_series")),
        "profile": S.daily_profile(long, by),
        "covariance": S.covariance_table(partials, by),
        "pca": S.pca_table(usable, by, 10),
    }
    out = {}
    for name, df in tables.items():
        out[name] = f"{path}/{name}"
        df.write.mode("errorifexists").parquet(out[name])
    return out


def load_statistics(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(p) for name, p in paths.items()}


def weather_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the bundle per measurement, reload it, and summarise one row per measurement."""
    paths = build_statistics(distinct_series(spark, data_dir), ["measurement"], scratch_path(spark, "weather_stats"))
    t = load_statistics(spark, paths)
    pca = t["pca"].groupBy("measurement").agg(
        F.max(F.when(F.col("component") == 1, F.col("eigenvalue"))).alias("eigenvalue_1"),
        F.max(F.when(F.col("component") == 5, F.col("explained"))).alias("explained_5"),
        F.first("n_series").alias("n_usable_series"))
    gaps = t["gaps"].groupBy("measurement").agg(F.sum("n_series").alias("n_series"),
                                               (F.sum(F.col("gaps") * F.col("n_series")) / F.sum("n_series")).alias("mean_gaps"))
    cov = t["covariance"].groupBy("measurement").agg(F.count(F.lit(1)).alias("n_day_pairs"))
    return (t["moments"].join(t["tails"].drop("n_values"), "measurement").join(gaps, "measurement")
            .join(cov, "measurement").join(pca, "measurement", "left"))


WEATHER_STATION_JOIN_SQL = """
SELECT w.station, w.measurement, w.year, w.state, s.state AS station_state, s.latitude, s.longitude, s.dist_coast,
       CASE WHEN s.elevation = -999.9 THEN NULL ELSE s.elevation END AS elevation, s.name
FROM weather_series w LEFT JOIN stations s ON w.station = s.station"""


WEATHER_WRITE_BY_STATE_SQL = """
SELECT state, count(*)::BIGINT AS n_rows, count(DISTINCT station)::BIGINT AS n_stations FROM weather_series GROUP BY state"""


# DuckDB form of the distinct series in long form: the half floats are decoded from the bytes
# (little-endian: the second byte is the high one), NaN and infinity dropped.
SERIES_LONG_CTE = r"""
ws AS (SELECT DISTINCT ON (station, measurement, year) station, measurement, year, state, hex(day_values) AS hx
       FROM weather_series),
bits AS (SELECT station, measurement, year, state, i + 1 AS day,
                ('0x' || substr(hx, 4 * i + 3, 2) || substr(hx, 4 * i + 1, 2))::INTEGER AS b
         FROM ws, range(365) t(i)),
long AS (SELECT station, measurement, year, state, day,
                CASE WHEN b >> 15 = 1 THEN -1.0 ELSE 1.0 END
                * CASE WHEN (b >> 10) & 31 = 0 THEN (b & 1023) * pow(2, -24)
                       ELSE (1024 + (b & 1023)) * pow(2, ((b >> 10) & 31) - 25) END AS value
         FROM bits WHERE (b >> 10) & 31 <> 31),
obs AS (SELECT station, measurement, year, count(*) AS n, avg(value) AS m FROM long GROUP BY station, measurement, year)"""

WEATHER_SERIES_LONG_SQL = f"""WITH {SERIES_LONG_CTE}
SELECT station, measurement, year, state, day::INTEGER AS day, value FROM long"""

SERIES_MOMENTS_SQL = f"""WITH {SERIES_LONG_CTE}
SELECT measurement, count(*)::BIGINT AS n_values, avg(value) AS mean, stddev_pop(value) AS stddev_pop
FROM long GROUP BY measurement"""

SERIES_DAILY_PROFILE_SQL = f"""WITH {SERIES_LONG_CTE}
SELECT measurement, day::INTEGER AS day, sum(value) AS e_sum, count(*)::BIGINT AS ne_count, avg(value) AS mean,
       var_pop(value) AS var_pop, avg(value) - sqrt(var_pop(value)) AS mean_minus_std,
       avg(value) + sqrt(var_pop(value)) AS mean_plus_std
FROM long GROUP BY measurement, day"""

WEATHER_GAP_DISTRIBUTION_SQL = f"""WITH {SERIES_LONG_CTE}
SELECT ws.measurement, (365 - coalesce(obs.n, 0))::INTEGER AS gaps, count(*)::BIGINT AS n_series
FROM ws LEFT JOIN obs USING (station, measurement, year) GROUP BY ws.measurement, 2"""

SERIES_ROW_MEAN_SQL = f"""WITH {SERIES_LONG_CTE}
SELECT ws.station, ws.measurement, ws.year, coalesce(obs.n, 0)::INTEGER AS n_observed, obs.m AS row_mean
FROM ws LEFT JOIN obs USING (station, measurement, year)"""

SERIES_TAIL_BOUNDS_SQL = f"""WITH {SERIES_LONG_CTE},
s AS (SELECT measurement, value, row_number() OVER (PARTITION BY measurement ORDER BY value) - 1 AS pos,
             count(*) OVER (PARTITION BY measurement) AS n FROM long)
SELECT measurement, max(n)::BIGINT AS n_values,
       max(CASE WHEN pos = floor(n / 100) THEN value END) AS low_100,
       CASE WHEN floor(max(n) / 100) = 0 THEN max(value)
            ELSE max(CASE WHEN pos = n - floor(n / 100) THEN value END) END AS high_100,
       max(CASE WHEN pos = floor(n / 1000) THEN value END) AS low_1000,
       CASE WHEN floor(max(n) / 1000) = 0 THEN max(value)
            ELSE max(CASE WHEN pos = n - floor(n / 1000) THEN value END) END AS high_1000
FROM s GROUP BY measurement"""

WEATHER_COVERAGE_SQL = f"""WITH {SERIES_LONG_CTE},
per AS (SELECT ws.station, count(*) AS n_series, count(DISTINCT ws.measurement) AS n_measurements,
               min(ws.year) AS first_year, max(ws.year) AS last_year, sum(coalesce(obs.n, 0)) AS observed_days
        FROM ws LEFT JOIN obs USING (station, measurement, year) GROUP BY ws.station)
SELECT per.station, n_series::BIGINT AS n_series, n_measurements::BIGINT AS n_measurements,
       first_year::INTEGER AS first_year, last_year::INTEGER AS last_year, observed_days::BIGINT AS observed_days,
       s.name, (row_number() OVER (ORDER BY observed_days DESC, per.station))::INTEGER AS rank
FROM per LEFT JOIN stations s ON s.station = per.station"""
