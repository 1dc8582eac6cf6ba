"""File readers and writers with declared schemas and quarantine of lines that fail them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """UTF-8 CSV with one header row; values with a comma or quote are quoted (quotes doubled),
    NULL is an empty field, white space is kept."""
    w = (df.write.mode("errorifexists").option("header", True).option("quote", '"').option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if compression:
        w = w.option("compression", compression)
    w.csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, header: bool = True,
                   null_value: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(good, bad): rows parsed with the declared ``schema`` and the raw lines that fail it.

    Types are declared, never inferred. An empty unquoted field is NULL and a quoted empty field is
    an empty string; ``null_value`` replaces the empty field as the text marker for NULL. The reader keeps each failing line in a corrupt-record column, which splits it
    off into ``bad``.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType(), True)])
    r = (spark.read.schema(full).option("header", header).option("mode", "PERMISSIVE")
         .option("columnNameOfCorruptRecord", CORRUPT).option("quote", '"').option("escape", '"')
         .option("multiLine", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    # The parser hands an unquoted empty field over as the null marker and a quoted empty field ("")
    # as an empty string; a marker no export contains keeps the two apart.
    r = r.option("nullValue", null_value if null_value is not None else "\u0000")
    df = r.csv(path).cache()
    good = df.filter(F.col(CORRUPT).isNull()).drop(CORRUPT)
    bad = df.filter(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("line"))
    return good, bad


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A CSV export with a header row, each column with the first type that fits all its values.

    The types are boolean (true or false), long, double and string. An empty field is missing; a column
    without values is a string. Every value is looked at, in one aggregate that returns one row.
    """
    text = (spark.read.option("header", True).option("inferSchema", False).option("quote", '"').option("escape", '"').option("multiLine", True)
            .option("maxCharsPerColumn", -1).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    values = [F.nullif(F.col(f"`{name}`"), F.lit("")) for name in text.columns]

    def fits(value):
        return F.struct(
            F.every(value.isin("true", "false")).alias("boolean"),
            F.every(F.when(value.isNotNull(), value.rlike(r"\A-?[0-9]+\z") & value.try_cast("bigint").isNotNull())).alias("bigint"),
            F.every(value.rlike(r"\A-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\z")).alias("double"))

    # Nulls are passed over by every(), which is null if nothing else is there.
    kinds = text.agg(*(fits(value).alias(f"c{i}") for i, value in enumerate(values))).first()
    types = [next((kind for kind, fit in found.asDict().items() if fit), "string") for found in kinds]
    return text.select(*(value.cast(kind).alias(name) for value, kind, name in zip(values, types, text.columns)))


def column_report(df: DataFrame) -> DataFrame:
    """For each column its ``position`` from 1, ``inferred_type``, ``n_values`` and ``n_missing``."""
    names = {"bigint": "long"}
    rows = [F.struct(F.lit(name).alias("column_name"), F.lit(i).alias("position"), F.lit(names.get(kind, kind)).alias("inferred_type"),
                     F.count(f"`{name}`").alias("n_values"), (F.count("*") - F.count(f"`{name}`")).alias("n_missing"))
            for i, (name, kind) in enumerate(df.dtypes, 1)]
    return df.agg(F.array(*rows).alias("columns")).select(F.inline("columns"))
