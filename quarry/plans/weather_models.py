"""Telling measurements apart by the values of their series."""

from __future__ import annotations

from pyspark.ml.feature import IndexToString, StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.draws import keyed_draw
from quarry.operators import boosting
from quarry.operators.metrics import weighted_class_metrics
from quarry.operators.series import row_mean
from quarry.plans.weather import KEYS, distinct_series
from quarry.session import materialize, scratch_path

SUMMARY = ["mean", "stddev", "low", "high"]
SEED = 123


def series_summary(series: DataFrame) -> DataFrame:
    """Keys, mean, population standard deviation, minimum and maximum of each series with observed days."""
    seen = series.filter("n_observed > 0").withColumn("mean", row_mean(series))
    squares = F.aggregate(F.filter("day_values", lambda x: x.isNotNull()), F.lit(0.0), lambda s, x: s + (x - F.col("mean")) * (x - F.col("mean")))
    return seen.select(*KEYS, "mean", F.sqrt(squares / F.col("n_observed")).alias("stddev"), F.array_min("day_values").alias("low"),
                       F.array_max("day_values").alias("high"))


def train_labelled(rows: DataFrame, label: str, features: list[str], path: str, rounds: int = 100) -> None:
    """Train softmax boosted trees on named labels and store them under ``path`` with the names.

    Labels are indexed from 0 by how often they occur, ties by name. All labels that training has not seen share the next index.
    """
    indexer = StringIndexer(inputCol=label, outputCol="label_index", stringOrderType="frequencyDesc", handleInvalid="keep").fit(rows)
    model, _ = boosting.fit(indexer.transform(rows), features, "label_index", n_classes=max(1, len(indexer.labels)), rounds=rounds, depth=2, eta=0.1)
    boosting.save(model, rows.sparkSession, f"{path}/trees")
    indexer.write().save(f"{path}/labels")


def score_labelled(rows: DataFrame, features: list[str], keep: list[str], path: str) -> DataFrame:
    """``keep``, ``label_index`` and ``predicted``, the name of the most probable label, by a model stored under ``path``."""
    spark = rows.sparkSession
    names, model = StringIndexerModel.load(f"{path}/labels"), boosting.load(spark, f"{path}/trees")
    scored = boosting.score(model, names.transform(rows), features, [*keep, "label_index"])
    first = F.col("_m")[0] > 0 if model.n_classes == 2 else None
    best = first.cast("double") if first is not None else (F.array_position("_m", F.array_max("_m")) - 1).cast("double")
    return (IndexToString(inputCol="_best", outputCol="predicted", labels=names.labels).transform(scored.withColumn("_best", best))
            .select(*keep, F.col("label_index").cast("int").alias("label_index"), "predicted"))


def weather_measurement_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measurement that each held-out series looks like, by a stored and reloaded model; its accuracy is stored beside it."""
    rows = materialize(series_summary(distinct_series(spark, data_dir)).withColumn("_draw", keyed_draw(SEED, *KEYS)), "series-summaries")
    path = scratch_path(spark, "measurement-model")
    train_labelled(rows.filter("_draw < 0.8"), "measurement", SUMMARY, path)
    scored = materialize(score_labelled(rows.filter("_draw >= 0.8"), SUMMARY, KEYS, path), "measurements-told")
    weighted_class_metrics(scored, "measurement", "predicted").write.parquet(f"{path}/metrics")
    return scored
