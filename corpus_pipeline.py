"""From raw documents to packed training sequences, in stages that each read what the one before has kept.

``run(spark, data_dir)`` reads ``<data_dir>/documents.parquet``. Every stage but the last returns the columns of
its input; its result is stored under ``spark.checkpoint.dir`` and read again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.llm import language, neartext, packing, repeats, secrets
from quarry.session import materialize, scratch_path
from quarry.sources.tables import table


def on_texts(work: Callable[[DataFrame, DataFrame], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """Make a stage of work that sees ids and texts only; the other columns travel in one, so their names can't clash.

    ``work`` takes and returns ``doc_id``, ``text`` and ``others``; its second argument is the documents as they came.
    """

    @wraps(work)
    def stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in ("doc_id", "text")]
        texts = docs.select("doc_id", "text", F.struct(*others).alias("others") if others else F.lit(0).alias("others"))
        done = work(texts, docs)
        return done.select(*(F.col("others").getField(c).alias(c) if c in others else F.col(c) for c in docs.columns))

    return stage


@on_texts
def clear_language(texts: DataFrame, docs: DataFrame) -> DataFrame:
    """Drop texts without letters and those that two languages fit alike."""
    return language.with_clear_language(texts, language.learned_languages(docs))


@on_texts
def one_of_near_copies(texts: DataFrame, docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    kept = materialize(neartext.near_copies(texts).filter("kept").select("doc_id"), "kept-documents")
    return texts.join(kept, "doc_id", "left_semi")


@on_texts
def without_repeats(texts: DataFrame, docs: DataFrame) -> DataFrame:
    """Cut passages that an earlier document has; drop documents of which nothing is left."""
    cut = repeats.remove_repeats(texts).filter("n_removed = 0 or n_removed < n_words")
    return with_text(cut, F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text")))


@on_texts
def without_secrets(texts: DataFrame, docs: DataFrame) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    forest = secrets.fit_forest(secrets.seed_findings(docs.sparkSession))
    return with_text(secrets.redact(texts, secrets.find_secrets(docs, forest)), F.col("text"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens."""
    return packing.pack_sequences(docs)


def with_text(texts: DataFrame, text: Column) -> DataFrame:
    """Set the text, and its length where the documents have one."""
    texts, others = texts.withColumn("text", text), texts.schema["others"].dataType
    if isinstance(others, StructType) and "n_chars" in others.names:
        return texts.withColumn("others", F.col("others").withField("n_chars", F.length("text").cast(others["n_chars"].dataType)))
    return texts


STAGES = [
    ("language", clear_language),
    ("near copies", one_of_near_copies),
    ("repeats", without_repeats),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the packed sequences."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
