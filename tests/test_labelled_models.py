import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import boosting
from quarry.plans.experiments import ESTIMATORS, run_configs, runnable
from quarry.plans.weather_models import score_labelled, series_summary, train_labelled


def test_names_survive_storing_and_unseen_ones_share_an_index(spark, tmp_path):
    """Indexes follow frequency, then name; b and c are equally frequent."""
    train = [("c", 2.0, 1), ("b", 1.0, 2), ("a", 0.0, 3)] * 20 + [("a", 0.0, 4)] * 5
    schema = "name string, x double, id int"
    train_labelled(spark.createDataFrame(train, schema), "name", ["x"], str(tmp_path / "model"), rounds=5)
    new = [("a", -1.0, 1), ("b", 1.0, 2), ("c", 2.5, 3), ("z", 2.0, 4), ("y", None, 5), (None, 1.0, 6)]
    rows = score_labelled(spark.createDataFrame(new, schema), ["x"], ["id"], str(tmp_path / "model")).orderBy("id").collect()
    assert [r.label_index for r in rows] == [0, 1, 2, 3, 3, 3]
    assert [r.predicted for r in rows[:4]] == ["a", "b", "c", "c"] and rows[5].predicted == "b"


@pytest.mark.parametrize("labels", [["only"], ["no", "yes"]])
def test_one_or_two_labels(spark, tmp_path, labels):
    rows = spark.createDataFrame([(labels[i % len(labels)], float(i % len(labels)), i) for i in range(40)], "name string, x double, id int")
    train_labelled(rows, "name", ["x"], str(tmp_path / "model"), rounds=3)
    assert score_labelled(rows, ["x"], ["name"], str(tmp_path / "model")).filter("name <> predicted").count() == 0


def test_histograms_add_up_over_tasks_and_skip_rows_without_label(spark):
    draw = random.Random(2)
    rows = [(draw.random(), draw.randrange(3), None if i % 10 == 0 else i % 3, "train" if i % 4 else "other") for i in range(600)]
    df = spark.createDataFrame(rows, "x double, z int, y int, part string")
    fits = [boosting.fit(df, ["x", "z"], "y", 3, 3, 2, 0.3, set_col="part", track_errors=True, rows_per_task=n) for n in (1000, 100)]
    one, many = (m for m, _ in fits)
    assert fits[1][1].count() == 540
    for a, b in zip(one.trees, many.trees):
        assert a["leaves"] == pytest.approx(b["leaves"])
    assert one.history == many.history and {s for _, s, _ in one.history} == {"train", "other"}


def test_configurations_get_the_metrics_they_name(spark, monkeypatch):
    """Estimators are replaced by a fixed score, so that the values are known."""
    trained = []
    for name in ("gbt", "logistic_regression"):
        monkeypatch.setitem(ESTIMATORS, name, lambda rows, name=name: trained.append(name) or rows.select("label", F.col("x").alias("probability")))
    configs = spark.createDataFrame(
        [(1, "classifier", "gbt", ["recall", "auc", "recall", "other"], 0.5, True), (2, "classifier", "gbt", ["recall"], 0.9, True),
         (3, "classifier", "logistic_regression", None, 0.5, True), (4, "regressor", "gbt", ["auc"], 0.5, True), (5, "classifier", "svm", ["auc"], 0.5, True),
         (6, "classifier", None, ["auc"], 0.5, True), (7, "classifier", "gbt", ["auc"], None, True), (8, "classifier", "gbt", ["auc"], 0.5, False)],
        "config_id long, problem_type string, estimator string, evaluators array<string>, threshold double, is_vaild boolean")
    run, unknown = runnable(configs)
    assert sorted(r.config_id for r in unknown.collect()) == [5, 6]
    rows = spark.createDataFrame([(0.2, 0.0), (0.6, 1.0), (0.95, 1.0), (0.7, 0.0)], "x double, label double")
    got = {(r.config_id, r.evaluator): r.value for r in run_configs(run, rows).collect()}
    assert got == {(1, "recall"): 1.0, (1, "auc"): 0.75, (2, "recall"): 0.5}
    assert sorted(trained) == ["gbt", "logistic_regression"]


def test_series_summary(spark):
    rows = spark.createDataFrame([("a", "T", 1, [1.0, None, 3.0], 2), ("b", "T", 1, [None, None, None], 0)],
                                 "station string, measurement string, year int, day_values array<double>, n_observed int")
    assert [tuple(r) for r in series_summary(rows).collect()] == [("a", "T", 1, 2.0, 1.0, 1.0, 3.0)]
