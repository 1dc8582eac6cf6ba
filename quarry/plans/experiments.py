"""Running submitted experiment configurations on the suggested connections."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import boosting
from quarry.operators.metrics import metrics_at
from quarry.operators.models import probability_of
from quarry.plans.configs import parse_configs
from quarry.plans.friends import MODEL_FEATURES, model_rows
from quarry.session import materialize, scratch_path
from quarry.sources.tables import table

EVALUATORS = ["auc", "precision", "recall", "ks"]


def boosted_scores(rows: DataFrame) -> DataFrame:
    """``label`` and ``probability`` of the rows with draw 0.8 or more, by boosted trees that learn from the others."""
    parts = rows.withColumn("_part", F.when(F.col("draw") < 0.8, "train").otherwise("test"))
    _, scored = boosting.fit(parts, MODEL_FEATURES, "label", n_classes=2, rounds=20, depth=3, eta=0.3, missing=0.0, set_col="_part", keep=("label",))
    return scored.filter("_set = 'test'").select("label", boosting.probabilities(F.col("_m"), 2).alias("probability"))


def ml_scores(estimator):
    """The same by an estimator of Spark ML."""
    def scores(rows: DataFrame) -> DataFrame:
        vectors = VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features").transform(rows)
        model = estimator().fit(vectors.filter("draw < 0.8"))
        return model.transform(vectors.filter("draw >= 0.8")).select("label", probability_of("probability", 1).alias("probability"))
    return scores


ESTIMATORS = {
    "boosted_trees": boosted_scores,
    "gbt": ml_scores(lambda: GBTClassifier(labelCol="label", maxIter=20, maxDepth=3, seed=1)),
    "random_forest": ml_scores(lambda: RandomForestClassifier(labelCol="label", numTrees=30, maxDepth=8, minInstancesPerNode=5, seed=1)),
    "logistic_regression": ml_scores(lambda: LogisticRegression(labelCol="label")),
}


def runnable(configs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(configurations to run, those that name an unknown estimator) among the valid ones for a classifier with a threshold."""
    asked = configs.filter("problem_type = 'classifier' and is_vaild and threshold is not null")
    known = F.coalesce(F.col("estimator").isin(list(ESTIMATORS)), F.lit(False))
    return asked.filter(known), asked.filter(~known)


def run_configs(configs: DataFrame, rows: DataFrame) -> DataFrame:
    """The metrics each configuration asks for: ``config_id``, ``evaluator``, ``estimator``, ``threshold``, ``value``.

    Every estimator that some configuration names is trained once; all thresholds are then read off its scores.
    """
    named = [r.estimator for r in configs.select("estimator").distinct().collect()]  # as many as ESTIMATORS at most
    wanted = configs.select("config_id", "estimator", "threshold", F.explode(F.array_distinct("evaluators")).alias("evaluator")).filter(
        F.col("evaluator").isin(EVALUATORS))
    rows = materialize(rows, "model-rows")
    scores = [ESTIMATORS[name](rows).select(F.lit(name).alias("estimator"), "label", "probability") for name in sorted(named)]
    if not scores:
        return wanted.select("config_id", "evaluator", "estimator", "threshold", F.lit(None).cast("double").alias("value"))
    found = metrics_at(materialize(reduce(DataFrame.union, scores), "test-scores"), "probability", "label", ["estimator"],
                       wanted.select("estimator", "threshold").distinct())
    value = F.coalesce(*(F.when(F.col("evaluator") == name, F.col(name)) for name in EVALUATORS))
    return wanted.join(found, ["estimator", "threshold"], "left").select("config_id", "evaluator", "estimator", "threshold", value.alias("value"))


def experiment_run_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all valid classifier configurations; those that name an unknown estimator go to a table of their own."""
    good, _ = parse_configs(table(spark, data_dir, "experiment_configs"))
    run, unknown = runnable(materialize(good, "parsed-configs"))
    unknown.write.parquet(scratch_path(spark, "unknown_estimators"))
    return run_configs(run, model_rows(spark, data_dir))
