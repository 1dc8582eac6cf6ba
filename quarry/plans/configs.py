"""Typed extraction of submitted experiment configuration documents (JSON)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import scratch_path
from quarry.sources.tables import table

# Top-level text fields of a configuration document; the misspelt keys belong to the format.
TEXT_FIELDS = ["experiment_name", "experiment_id", "problem_type", "estimator", "eval_metric"]


def _typed(v, path: str, kind: str, sql_type: str):
    """The value at ``path`` when its JSON kind is ``kind`` (e.g. STRING, BOOLEAN), else NULL."""
    return F.when(F.expr(f"schema_of_variant(variant_get({v}, '{path}'))") == kind,
                  F.expr(f"variant_get({v}, '{path}', '{sql_type}')"))


def parse_configs(docs: DataFrame, doc_col: str = "doc") -> tuple[DataFrame, DataFrame]:
    """(parsed, quarantined): documents that are one valid JSON object, and the rest with their ids.

    Parsing uses Spark's VARIANT type, so escaped and unescaped Unicode give the same text and key
    order or white space do not matter. A value of the wrong JSON type becomes NULL; a threshold
    given as text holding a number is read as that number.
    """
    v = docs.withColumn("_v", F.expr(f"try_parse_json({doc_col})"))
    # The variant parser stops after the first value. Whatever follows it breaks a list or an object around it.
    alone = (F.expr(f"try_parse_json(concat('[', {doc_col}, ']')) is not null")
             & F.expr(f"try_parse_json(concat('{{\"d\":', {doc_col}, '}}')) is not null"))
    is_obj = F.col("_v").isNotNull() & F.expr("schema_of_variant(_v)").startswith("OBJECT") & alone
    good = v.filter(is_obj)
    bad = v.filter(~is_obj | F.col("_v").isNull()).drop("_v")
    cols = [F.col("config_id")]
    for f in TEXT_FIELDS:
        cols.append(_typed("_v", f"$.{f}", "STRING", "string").alias(f))
    cols.append(_typed("_v", "$.fit_gird", "BOOLEAN", "boolean").alias("fit_gird"))
    ev_kind = F.expr("schema_of_variant(variant_get(_v, '$.model_monitor.evaluator'))")
    cols.append(F.when(ev_kind == "ARRAY<STRING>", F.expr("variant_get(_v, '$.model_monitor.evaluator', 'array<string>')"))
                .when(ev_kind == "ARRAY<VOID>", F.array().cast("array<string>")).alias("evaluators"))
    th_kind = F.expr("schema_of_variant(variant_get(_v, '$.model_monitor.threshold'))")
    numeric = th_kind.startswith("DECIMAL") | th_kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
    th = (F.when(numeric, F.expr("variant_get(_v, '$.model_monitor.threshold', 'double')"))
          .when(th_kind == "STRING", F.expr("variant_get(_v, '$.model_monitor.threshold', 'string')")
                .try_cast("double")))
    cols.append(th.alias("threshold"))
    cols.append(_typed("_v", "$.model_monitor.is_vaild", "BOOLEAN", "boolean").alias("is_vaild"))
    return good.select(*cols), bad


def experiment_config_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed configuration rows; documents that are not valid JSON objects go to a quarantine table."""
    good, bad = parse_configs(table(spark, data_dir, "experiment_configs"))
    bad.select("config_id", "doc").write.mode("errorifexists").parquet(scratch_path(spark, "config_quarantine"))
    return good


EXPERIMENT_CONFIG_EXTRACT_SQL = """
SELECT config_id,
  CASE WHEN json_type(doc, '$.experiment_name') = 'VARCHAR' THEN json_extract_string(doc, '$.experiment_name') END AS experiment_name,
  CASE WHEN json_type(doc, '$.experiment_id') = 'VARCHAR' THEN json_extract_string(doc, '$.experiment_id') END AS experiment_id,
  CASE WHEN json_type(doc, '$.problem_type') = 'VARCHAR' THEN json_extract_string(doc, '$.problem_type') END AS problem_type,
  CASE WHEN json_type(doc, '$.estimator') = 'VARCHAR' THEN json_extract_string(doc, '$.estimator') END AS estimator,
  CASE WHEN json_type(doc, '$.eval_metric') = 'VARCHAR' THEN json_extract_string(doc, '$.eval_metric') END AS eval_metric,
  CASE WHEN json_type(doc, '$.fit_gird') = 'BOOLEAN' THEN json_extract(doc, '$.fit_gird')::BOOLEAN END AS fit_gird,
  CASE WHEN json_type(doc, '$.model_monitor.evaluator') = 'ARRAY'
            AND list_bool_and(list_transform(json_extract(doc, '$.model_monitor.evaluator[*]'), lambda e: json_type(e) = 'VARCHAR'))
       THEN json_extract_string(doc, '$.model_monitor.evaluator[*]') END AS evaluators,
  CASE WHEN json_type(doc, '$.model_monitor.threshold') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
            THEN json_extract(doc, '$.model_monitor.threshold')::DOUBLE
       WHEN json_type(doc, '$.model_monitor.threshold') = 'VARCHAR'
            THEN TRY_CAST(json_extract_string(doc, '$.model_monitor.threshold') AS DOUBLE) END AS threshold,
  CASE WHEN json_type(doc, '$.model_monitor.is_vaild') = 'BOOLEAN' THEN json_extract(doc, '$.model_monitor.is_vaild')::BOOLEAN END AS is_vaild
FROM experiment_configs
WHERE json_valid(doc) AND json_type(doc) = 'OBJECT' AND starts_with(trim(doc), '{') AND ends_with(trim(doc), '}')"""
