"""Word and word-pair counts over the document corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import ascii_normalize, space_words, word_ngrams
from quarry.operators.layout import spread_if_narrow
from quarry.sources.tables import table


def word_counts(docs: DataFrame, col: str = "text") -> DataFrame:
    """Tokens between single spaces and line breaks, empty pieces dropped, case and punctuation kept."""
    # split on runs of separators, then drop the empty edge pieces after the explode
    return (spread_if_narrow(docs.select(col)).select(F.explode(F.split(F.col(col), "[ \n]+")).alias("word"))
            .filter(F.col("word") != "")
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_counts(table(spark, data_dir, "documents"))


DOCUMENT_WORD_COUNT_SQL = r"""
SELECT word, count(*)::BIGINT AS n FROM (
  SELECT unnest(regexp_split_to_array(text, '[ \n]')) AS word FROM documents) WHERE word <> '' GROUP BY word"""


def document_vocabulary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    wc = word_counts(table(spark, data_dir, "documents"))
    a = wc.agg(F.count(F.lit(1)).alias("n_distinct"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_total"))
    return a.select("n_distinct", "n_total",
                    F.when(F.col("n_distinct") > 0, F.col("n_total") / F.col("n_distinct")).alias("mean_uses"))


DOCUMENT_VOCABULARY_STATS_SQL = f"""
WITH w AS ({DOCUMENT_WORD_COUNT_SQL})
SELECT count(*)::BIGINT AS n_distinct, coalesce(sum(n), 0)::BIGINT AS n_total,
       CASE WHEN count(*) > 0 THEN sum(n) / count(*) END AS mean_uses FROM w"""


def line_ngrams(docs: DataFrame, k: int = 2, col: str = "text") -> DataFrame:
    """Word k-grams of normalised lines (lines split at newlines)."""
    lines = spread_if_narrow(docs.select(col)).select(F.explode(F.split(F.col(col), "\n")).alias("line"))
    words = lines.select(space_words(ascii_normalize(F.col("line"))).alias("w"))
    return words.select(F.explode(word_ngrams(F.col("w"), k)).alias("gram"))


def document_top_bigrams(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The most frequent word pairs, ranked by count then text."""
    grams = line_ngrams(table(spark, data_dir, "documents"), 2)
    counts = grams.groupBy(F.col("gram").alias("bigram")).agg(F.count(F.lit(1)).alias("n"))
    # a top-k report: sort-limit keeps only k rows per partition before the final merge
    best = counts.orderBy(F.col("n").desc(), F.col("bigram").asc()).limit(top)
    # ranking the ``top`` kept rows: a window over a bounded row set
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("bigram").asc())))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "bigram", "n")


DOCUMENT_TOP_BIGRAMS_SQL = r"""
WITH l AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents),
w AS (SELECT list_filter(string_split(lower(regexp_replace(line, '[^A-Za-z0-9 ]', ' ', 'g')), ' '), lambda x: x <> '') AS w FROM l),
g AS (SELECT unnest(list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])) AS bigram FROM w WHERE len(w) >= 2),
c AS (SELECT bigram, count(*)::BIGINT AS n FROM g GROUP BY bigram)
SELECT rank::INTEGER AS rank, bigram, n FROM (
  SELECT *, row_number() OVER (ORDER BY n DESC, bigram) AS rank FROM c) WHERE rank <= 100"""
