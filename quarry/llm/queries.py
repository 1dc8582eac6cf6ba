"""The jobs of this package over the tables of a data folder: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, language, licenses, mixing, neartext, packing, phrases, quality, repeats, secrets, vectors
from quarry.sources.tables import table


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, one row for each piece of a document."""
    return packing.pack_pieces(table(spark, data_dir, "documents")).drop("ids")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-pair encoding of every document, as token counts and digests of ids and decoded text."""
    return bpe.encoding_digests(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document; its source is the host whose repeated lines count."""
    return quality.quality_verdicts(table(spark, data_dir, "documents")).drop("clear_text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = table(spark, data_dir, "documents")
    found = language.identify_languages(docs, language.learned_languages(docs))
    return found.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the documents that speaks of rights, with the licence family it names."""
    return licenses.find_licenses(table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate credentials in all documents, judged by a forest trained on findings labelled by rule."""
    return secrets.find_secrets(table(spark, data_dir, "documents"), secrets.fit_forest(secrets.seed_findings(spark)))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, and the one that stays of each group."""
    return neartext.near_copies(table(spark, data_dir, "documents"))


def document_repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages that an earlier one has, as word counts and a digest of what stays."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of nearly equal embeddings with one label."""
    return vectors.near_vectors(table(spark, data_dir, "embeddings"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix takes of every document, with sources weighing 1, 2 and 3 in turn and repeated up to three times."""
    taken = mixing.repeats_by_source(table(spark, data_dir, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most exceed chance in standing together."""
    return phrases.top_collocations(table(spark, data_dir, "documents"))
