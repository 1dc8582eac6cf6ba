"""Jobs converting raw weather CSV lines into typed yearly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import materialize, scratch_path
from quarry.sources.lines import (Field, fields, is_blank, is_header, parse_by_spec,
                                  parse_wide_series)
from quarry.sources.tables import table

DAYS = 365
HEADER_PREFIX = "station,measurement,year"
SAMPLE_FRACTION = 0.001
SAMPLE_SEED = 11
SPEC = [Field("station", "str"), Field("measurement", "str"), Field("year", "int"), Field("day_values", "double", DAYS)]


def convert_lines(lines: DataFrame, out_dir: str, fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """Parse, quarantine bad lines, write the good rows ordered by year plus a sampled copy.

    Writes ``<out_dir>/full``, ``<out_dir>/sample`` and ``<out_dir>/bad`` (with source_file and
    line); fails if good plus bad lines do not add up to the input. Returns the stored full set.
    """
    good, bad = parse_wide_series(lines, "line", DAYS)
    good.orderBy("year", "station", "measurement").write.mode("errorifexists").parquet(f"{out_dir}/full")
    stored = lines.sparkSession.read.parquet(f"{out_dir}/full")
    stored.sample(fraction=fraction, seed=SAMPLE_SEED).write.mode("errorifexists").parquet(f"{out_dir}/sample")
    bad.select("source_file", "line").write.mode("errorifexists").parquet(f"{out_dir}/bad")
    n_in = lines.count()
    n_good = stored.count()
    n_bad = lines.sparkSession.read.parquet(f"{out_dir}/bad").count()
    if n_good + n_bad != n_in:
        raise RuntimeError(f"line accounting failed: {n_good} good + {n_bad} bad != {n_in} input")
    return stored


def weather_lines_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = table(spark, data_dir, "weather_lines")
    return convert_lines(lines, scratch_path(spark, "weather_lines"))


def weather_field_spec_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines other than headers and blanks, parsed by the declared field specification."""
    lines = table(spark, data_dir, "weather_lines")
    body = lines.filter(~is_header(F.col("line"), HEADER_PREFIX) & ~is_blank(F.col("line")))
    return parse_by_spec(body, "line", SPEC, keep=["source_file"])


WHOLE = r"^-?[0-9]{1,9}\z"
NUMBER = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def column_types(lines: DataFrame, width: int) -> list[str]:
    """``int``, ``float`` or ``string`` for each column, by what more than half of its non-empty values are.

    Every line of ``width`` fields counts. One row for each column of the format reaches the driver.
    """
    cells = (lines.filter(F.size(fields(F.col("line"))) == width)
             .select(F.posexplode(fields(F.col("line"))).alias("pos", "value")).filter("value != ''"))
    counts = {r.pos: r for r in cells.groupBy("pos").agg(
        F.count("*").alias("n"), F.count_if(F.col("value").rlike(WHOLE)).alias("whole"),
        F.count_if(F.col("value").rlike(NUMBER)).alias("numbers")).collect()}
    return ["string" if (c := counts.get(i)) is None or 2 * c.numbers <= c.n else "int" if 2 * c.whole > c.n else "float"
            for i in range(width)]


def checked_csv(lines: DataFrame, days: int = DAYS, header_prefix: str = HEADER_PREFIX) -> DataFrame:
    """Every line but headers and blanks, typed, or with the ``reason`` why it does not fit.

    ``reason`` is ``width`` for a wrong number of fields and ``type`` where a non-empty value is not of its
    column's inferred type; such lines have no typed values.
    """
    body = lines.filter(~is_header(F.col("line"), header_prefix) & ~is_blank(F.col("line")))
    wanted = F.array(*map(F.lit, column_types(body, days + 3)))
    cells = body.select("source_file", "line", fields(F.col("line")).alias("_cells"))
    fits = F.forall(F.arrays_zip(F.col("_cells").alias("value"), wanted.alias("wanted")),
                    lambda x: (x["value"] == "") | (x["wanted"] == "string") | ((x["wanted"] == "int") & x["value"].rlike(WHOLE))
                    | ((x["wanted"] == "float") & x["value"].rlike(NUMBER)))
    reason = F.when(F.size("_cells") != days + 3, "width").when(~fits, "type")
    good = lambda column: F.when(F.col("reason").isNull(), column)
    filled = lambda i: F.nullif(F.get("_cells", F.lit(i)), F.lit(""))
    values = F.transform(F.slice("_cells", 4, days), lambda x: F.nullif(x, F.lit("")).try_cast("double"))
    return cells.withColumn("reason", reason).select(
        "source_file", "line", "reason", good(filled(0)).alias("station"), good(filled(1)).alias("measurement"),
        good(filled(2).try_cast("int")).alias("year"), good(values).alias("day_values"))


def weather_lines_checked_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """All data lines with inferred types; good lines are stored as a typed table, the rest aside with reasons."""
    out = scratch_path(spark, "weather_csv")
    checked = materialize(checked_csv(table(spark, data_dir, "weather_lines")), "checked_csv")
    checked.filter("reason is null").drop("line", "reason").write.parquet(f"{out}/typed")
    checked.filter("reason is not null").select("source_file", "line", "reason").write.parquet(f"{out}/quarantine")
    return checked


WEATHER_LINES_TO_PARQUET_SQL = r"""
WITH f AS (SELECT string_split(line, ',') AS p FROM weather_lines)
SELECT p[1] AS station, p[2] AS measurement, CAST(p[3] AS INTEGER) AS year,
       list_transform(p[4:368], lambda x: CASE WHEN x = '' THEN NULL ELSE CAST(x AS DOUBLE) END) AS day_values
FROM f
WHERE len(p) = 368 AND regexp_matches(p[3], '^[+-]?[0-9]+$') AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
  AND list_bool_and(list_transform(p[4:368], lambda x: x = ''
      OR regexp_matches(x, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')))"""


WEATHER_FIELD_SPEC_PARSE_SQL = r"""
WITH f AS (SELECT source_file, string_split(line, ',') AS p FROM weather_lines
           WHERE NOT starts_with(line, 'station,measurement,year') AND trim(line) <> '')
SELECT source_file, p[1] AS station, CASE WHEN len(p) >= 2 THEN p[2] END AS measurement,
       CASE WHEN len(p) >= 3 AND regexp_matches(p[3], '^[+-]?[0-9]+$') THEN TRY_CAST(p[3] AS INTEGER) END AS year,
       CASE WHEN len(p) >= 368 THEN list_transform(p[4:368], lambda x: CASE WHEN x = '' THEN NULL
            WHEN regexp_matches(x, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(x AS DOUBLE) END)
       END AS day_values
FROM f"""


def weather_station_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed station with its series in the archive and in the raw export, and the latest year of either."""
    key = ["station", "measurement", "year"]
    raw, _ = parse_wide_series(table(spark, data_dir, "weather_lines"), "line", DAYS)
    archived = table(spark, data_dir, "weather_series").select(*key).distinct().withColumn("archived", F.lit(True))
    series = archived.union(raw.select(*key).distinct().withColumn("archived", F.lit(False)))
    counts = series.groupBy("station").agg(F.count_if("archived").alias("a"), F.count_if(~F.col("archived")).alias("r"),
                                           F.max("year").alias("last_year"))
    zero = F.lit(0).cast("long")
    return (table(spark, data_dir, "stations").join(counts, "station", "left")
            .select("station", "name", "state", F.coalesce("a", zero).alias("n_archived"), F.coalesce("r", zero).alias("n_raw"), "last_year"))


WEATHER_STATION_INVENTORY_SQL = f"""
WITH raw AS ({WEATHER_LINES_TO_PARQUET_SQL}),
s AS (SELECT DISTINCT station, measurement, year, true AS archived FROM weather_series
      UNION ALL SELECT DISTINCT station, measurement, year, false FROM raw)
SELECT t.station, any_value(t.name) AS name, any_value(t.state) AS state, count(*) FILTER (archived)::BIGINT AS n_archived,
       count(*) FILTER (NOT archived)::BIGINT AS n_raw, max(s.year) AS last_year
FROM stations t LEFT JOIN s ON s.station = t.station GROUP BY t.station"""
