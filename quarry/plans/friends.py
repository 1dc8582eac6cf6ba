"""Jobs over suggested-connection records: loading, evaluation metrics and monitoring."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.draws import keyed_draw
from quarry.operators import boosting
from quarry.operators.metrics import binary_auc, weighted_class_metrics
from quarry.operators.models import probability_of
from quarry.sources.tables import table


INT_FEATURES = ["user_contact_book_size", "user_app_contacts_in_book", "user_story_post_score_7d",
                "user_message_sent_score_7d", "friend_contact_book_size", "friend_app_contacts_in_book",
                "friend_story_post_score_7d", "friend_message_sent_score_7d", "friend_counting_score",
                "contact_book_similarity_score", "contact_book_normalized_similarity_score"]
# Text marker for NULL when the records are read from CSV.
NULL_MARKER = "MISSING_VALUE"


def load_pairs(pairs: DataFrame) -> DataFrame:
    """Drop the story-view outcome text, make both labels 0.0/1.0, drop rows with any NULL."""
    df = pairs.drop("total_story_viewed", "total_story_viewed_from_friend")
    for c in ("friend_addition_result", "friend_reciprocation_result"):
        df = df.withColumn(c, F.col(c).cast("double"))
    return df.na.drop(how="any")


def friend_pairs_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_pairs(table(spark, data_dir, "friend_pairs"))


FRIEND_PAIRS_LOAD_SQL = f"""
SELECT encoded_user_id, encoded_friend_user_id, {', '.join(INT_FEATURES)}, is_friend_in_users_contact_book,
       friend_addition_result::DOUBLE AS friend_addition_result,
       friend_reciprocation_result::DOUBLE AS friend_reciprocation_result,
       total_messages_sent, total_messages_sent_from_friend
FROM friend_pairs WHERE {' AND '.join(c + ' IS NOT NULL' for c in ['encoded_user_id', 'encoded_friend_user_id'] + INT_FEATURES + ['is_friend_in_users_contact_book', 'friend_addition_result', 'friend_reciprocation_result', 'total_messages_sent', 'total_messages_sent_from_friend'])}"""


def eval_binary_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    p = table(spark, data_dir, "friend_pairs")
    return binary_auc(p, "contact_book_similarity_score", "friend_addition_result").select("n", "auc_roc", "auc_pr")


def _auc_sql(score: str, label: str) -> str:
    return f"""
WITH v AS (SELECT {score} AS s, CASE WHEN {label} THEN 1 ELSE 0 END AS y FROM friend_pairs WHERE {score} IS NOT NULL),
t AS (SELECT s, sum(y) AS pos, sum(1 - y) AS neg FROM v GROUP BY s),
c AS (SELECT s, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, row_number() OVER w AS rn,
             (SELECT sum(y) FROM v) AS P, (SELECT sum(1 - y) FROM v) AS N
      FROM t WINDOW w AS (ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
d AS (SELECT *, lag(tp, 1, 0) OVER (ORDER BY s DESC) AS tp0, lag(fp, 1, 0) OVER (ORDER BY s DESC) AS fp0 FROM c)
SELECT (max(P) + max(N))::BIGINT AS n,
  CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum((fp / N - fp0 / N) * (tp / P + tp0 / P) / 2) END AS auc_roc,
  CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum((tp / P - tp0 / P) *
       (tp / (tp + fp) + CASE WHEN rn = 1 THEN tp / (tp + fp) ELSE tp0 / (tp0 + fp0) END) / 2) END AS auc_pr,
  CASE WHEN max(P) > 0 AND max(N) > 0 THEN max(tp / P - fp / N) END AS ks
FROM d"""


EVAL_BINARY_AUC_SQL = (f"SELECT n, auc_roc, auc_pr FROM ({_auc_sql('contact_book_similarity_score', 'friend_addition_result')})")


def outcome_class(df: DataFrame) -> DataFrame:
    """label 0 not added, 1 added only, 2 reciprocated; prediction by the contact-book rule."""
    label = (F.when(F.col("friend_reciprocation_result"), 2).when(F.col("friend_addition_result"), 1).otherwise(0))
    in_book = F.coalesce(F.col("is_friend_in_users_contact_book"), F.lit(False))
    score = F.col("contact_book_similarity_score")
    pred = F.when(~in_book, 0).when(score.isNull() | (score < 30), 1).otherwise(2)
    return df.select(label.alias("label"), pred.alias("prediction"))


def eval_multiclass_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return weighted_class_metrics(outcome_class(table(spark, data_dir, "friend_pairs")), "label", "prediction")


EVAL_MULTICLASS_F1_SQL = """
WITH v AS (SELECT CASE WHEN friend_reciprocation_result THEN 2 WHEN friend_addition_result THEN 1 ELSE 0 END AS y,
                  CASE WHEN NOT coalesce(is_friend_in_users_contact_book, false) THEN 0
                       WHEN contact_book_similarity_score IS NULL OR contact_book_similarity_score < 30 THEN 1
                       ELSE 2 END AS p FROM friend_pairs),
cls AS (SELECT y AS c, count(*) AS ny, sum(CASE WHEN p = y THEN 1 ELSE 0 END) AS tp,
               (SELECT count(*) FROM v v2 WHERE v2.p = v.y) AS np FROM v GROUP BY y),
m AS (SELECT ny, tp, CASE WHEN np > 0 THEN tp / np ELSE 0 END AS pr, CASE WHEN ny > 0 THEN tp / ny ELSE 0 END AS rc FROM cls)
SELECT sum(ny)::BIGINT AS n, sum(tp) / sum(ny) AS accuracy, sum(ny * pr) / sum(ny) AS weighted_precision,
       sum(ny * rc) / sum(ny) AS weighted_recall,
       sum(ny * CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END) / sum(ny) AS weighted_f1 FROM m"""


def model_monitor_report(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """AUC, precision and recall at ``threshold`` and KS of the normalised similarity score."""
    p = table(spark, data_dir, "friend_pairs").select(
        (F.col("contact_book_normalized_similarity_score") / 100.0).alias("score"),
        F.col("friend_addition_result").cast("double").alias("y")).filter(F.col("score").isNotNull())
    auc = binary_auc(p, "score", "y")
    at = p.agg(F.sum(F.when((F.col("score") >= threshold) & (F.col("y") == 1), 1.0).otherwise(0.0)).alias("_tp"),
               F.sum(F.when(F.col("score") >= threshold, 1.0).otherwise(0.0)).alias("_pp"),
               F.sum(F.when(F.col("y") == 1, 1.0).otherwise(0.0)).alias("_p"))
    j = auc.withColumn("_k", F.lit(1)).join(at.withColumn("_k", F.lit(1)), "_k")
    return j.select("n", F.col("auc_roc").alias("auc"),
                    F.when(F.col("_pp") > 0, F.col("_tp") / F.col("_pp")).alias("precision"),
                    F.when(F.col("_p") > 0, F.col("_tp") / F.col("_p")).alias("recall"), "ks")


MODEL_MONITOR_REPORT_SQL = f"""
WITH a AS ({_auc_sql('contact_book_normalized_similarity_score / 100.0', 'friend_addition_result')}),
v AS (SELECT contact_book_normalized_similarity_score / 100.0 AS s, CASE WHEN friend_addition_result THEN 1 ELSE 0 END AS y
      FROM friend_pairs WHERE contact_book_normalized_similarity_score IS NOT NULL),
b AS (SELECT sum(CASE WHEN s >= 0.5 AND y = 1 THEN 1 ELSE 0 END) AS tp, sum(CASE WHEN s >= 0.5 THEN 1 ELSE 0 END) AS pp,
             sum(y) AS p FROM v)
SELECT a.n, a.auc_roc AS auc, CASE WHEN pp > 0 THEN tp / pp END AS precision, CASE WHEN p > 0 THEN tp / p END AS recall,
       a.ks FROM a, b"""


# ---- models predicting whether a suggested friend is added ----


MODEL_FEATURES = INT_FEATURES + ["in_book"]
PAIR_SEED = 24


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded pairs with numeric features, the label and a keyed train/test draw per pair."""
    p = load_pairs(table(spark, data_dir, "friend_pairs"))
    return p.select("encoded_user_id", "encoded_friend_user_id", *INT_FEATURES,
                    F.col("is_friend_in_users_contact_book").cast("double").alias("in_book"),
                    F.col("friend_addition_result").alias("label"),
                    keyed_draw(PAIR_SEED, "encoded_user_id", "encoded_friend_user_id").alias("draw"))


def friend_pairs_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest of 30 trees (depth 8, seed 1234, leaves of 5 rows or more) trained on draw < 0.8,
    scored on the rest."""
    rows = model_rows(spark, data_dir)
    vec = VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features").transform(rows)
    train, test = vec.filter(F.col("draw") < 0.8), vec.filter(F.col("draw") >= 0.8)
    # leaves of at least 5 rows keep the averaged class shares from resting on single rows
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=30, maxDepth=8, seed=1234,
                                minInstancesPerNode=5)
    model = rf.fit(train)
    out = model.transform(test).select("encoded_user_id", "encoded_friend_user_id", "label",
                                       probability_of("probability", 1).alias("probability"))
    return out.withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))


def friend_pairs_boost(spark: SparkSession, data_dir: str, rounds: int = 100) -> DataFrame:
    """Logistic boosted trees (depth 3, rate 0.1) where a feature value 0 counts as missing."""
    rows = model_rows(spark, data_dir).withColumn("_part", F.when(F.col("draw") < 0.8, "train").otherwise("test"))
    model, scored = boosting.fit(rows, MODEL_FEATURES, "label", n_classes=2, rounds=rounds, depth=3, eta=0.1,
                                 missing=0.0, set_col="_part", n_bins=256, keep=("encoded_user_id", "encoded_friend_user_id",
                                                                     "label"))
    test = scored.filter(F.col("_set") == "test")
    return test.select("encoded_user_id", "encoded_friend_user_id", "label",
                       boosting.probabilities(F.col("_m"), 2).alias("probability"))
