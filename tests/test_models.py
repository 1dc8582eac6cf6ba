import time

import numpy as np
import pandas as pd
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from quarry.operators import boosting


def planted(spark, n=2000, seed=0):
    rng = np.random.default_rng(seed)
    x1, x2 = rng.normal(size=n), rng.normal(size=n)
    y = ((x1 + 0.5 * x2 + rng.normal(scale=0.3, size=n)) > 0).astype(int)
    x1[rng.random(n) < 0.1] = 0.0  # some values "missing" as zero
    part = np.where(rng.random(n) < 0.7, "train", "test")
    return spark.createDataFrame(pd.DataFrame({"x1": x1, "x2": x2, "y": y, "part": part}))


def test_boosting_learns_planted_signal(spark):
    df = planted(spark)
    model, scored = boosting.fit(df, ["x1", "x2"], "y", n_classes=2, rounds=15, depth=3, eta=0.3, missing=0.0,
                                 set_col="part", keep=("y",), track_errors=True)
    test = scored.filter(F.col("_set") == "test").select(boosting.probabilities(F.col("_m"), 2).alias("p"),
                                                          F.col("_y").cast("double").alias("y"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="y", numBins=0).evaluate(test)
    assert auc > 0.85
    train_err = [e for r, s, e in model.history if s == "train"]
    assert train_err[-1] <= train_err[0]


def test_softmax_boosting_three_classes(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(900, 2))
    y = np.argmax(np.stack([x[:, 0], x[:, 1], -x[:, 0] - x[:, 1]], axis=1), axis=1)
    df = spark.createDataFrame(pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "y": y}))
    model, scored = boosting.fit(df, ["a", "b"], "y", n_classes=3, rounds=10, depth=2, eta=0.3, track_errors=True)
    errs = [e for r, s, e in model.history if s == "train"]
    assert errs[-1] < 0.2 and errs[-1] <= errs[0]
    probs = scored.select(boosting.probabilities(F.col("_m"), 3).alias("p")).collect()
    assert all(abs(sum(r["p"]) - 1) < 1e-9 for r in probs)


def test_factorisation_reads_the_stored_matrix(spark, tiny):
    """The ratings are exchanged once, not for every step that looks at the matrix."""
    from quarry.plans import ratings
    assert not any("/ratings.parquet" in f for f in ratings.movie_als_fit_predict(spark, tiny).inputFiles())


def test_new_user_films_read_the_stored_matrix(spark, tiny):
    from quarry.plans import ratings
    assert not any("/ratings.parquet" in f for f in ratings.movie_als_recommend_new_user(spark, tiny).inputFiles())


def cached_soon(spark, most):
    """Cached RDDs, after waiting up to ten seconds for at most ``most``: Spark removes them in the background."""
    for _ in range(50):
        if (n := spark.sparkContext._jsc.getPersistentRDDs().size()) <= most:
            break
        time.sleep(0.2)
    return n


def test_tuned_fits_do_not_pile_up(spark, tiny, monkeypatch):
    from quarry.plans import ratings
    monkeypatch.setattr(ratings, "ALS_RANKS", [2])
    monkeypatch.setattr(ratings, "ALS_REGS", [0.1 * i for i in range(1, 13)])
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    rows = ratings.movie_als_tune(spark, tiny).collect()
    assert [r.test_rmse is not None for r in rows] == [r.best for r in rows] and sum(r.best for r in rows) == 1
    assert cached_soon(spark, before + 12) <= before + 12
