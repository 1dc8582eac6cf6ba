"""Quality rules over documents: measures of the text itself, and lines that a host repeats across documents.

Menus, notices and other furniture of a site are lines that many of its documents share. They are
counted by host as distinct documents for each normalised line; frequent ones are taken out, and a
document of which little is left is rejected. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import SEPARATORS
from quarry.session import materialize

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def split_words(text: Column) -> Column:
    """The words of a text; none for null or white space."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, SEPARATORS)).otherwise(F.array().cast("array<string>"))


def text_measures(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` to the documents.

    ``n_repeat_words`` counts the words inside three-word windows that occur twice or more in the text.
    Nulls count as empty texts. Columns of ``docs`` are kept; their names must not start with ``_``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    rows = docs.withColumns({"_words": split_words(text), "_lines": lines})
    rows = rows.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.translate(text, SPACES, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.when(F.size("_words") > 2, F.transform(
            F.sequence(F.lit(1), F.size("_words") - 2),
            lambda i: F.xxhash64(F.element_at("_words", i), F.element_at("_words", i + 1), F.element_at("_words", i + 2)))),
    }).drop("_words", "_lines")
    # Sorting brings equal windows together; texts without any are spared it.
    rows = rows.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("_windows")
    again = F.filter("_sorted", lambda x, j: (x["h"] == F.get("_sorted", j - 1)["h"]) | (x["h"] == F.get("_sorted", j + 1)["h"]))
    inside = F.flatten(F.transform(again, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
    return rows.withColumn("n_repeat_words", F.coalesce(F.size(F.array_distinct(inside)), F.lit(0)).cast("long")).drop("_sorted")


def plain_line(text: Column) -> Column:
    """Lower case, with every digit as 0 and no white space at the ends: what lines are told apart by."""
    return F.btrim(F.translate(F.lower(text), "123456789", "0" * 9), F.lit(SPACES))


def distinct_lines(text: Column) -> Column:
    """A text's lines as :func:`plain_line` writes them, each once."""
    return F.array_distinct(F.transform(F.split(text, "\n"), plain_line))


def line_chars(text: Column) -> Column:
    """Characters of a text's distinct lines; 0 for null."""
    return F.coalesce(F.aggregate(distinct_lines(text), F.lit(0).cast("long"), lambda n, line: n + F.length(line)), F.lit(0).cast("long"))


def host_lines(docs: DataFrame, host: str) -> DataFrame:
    """One row for each document and distinct normalised line in it: ``host``, ``doc_id``, ``content``, ``line``.

    ``content`` identifies the text, so that copies of one document count once.
    """
    return (docs.select(F.col(host).alias("host"), "doc_id", F.xxhash64("text").alias("content"),
                        F.explode(distinct_lines(F.col("text"))).alias("line"))
            .filter(F.length("line") > 0)
            .select("host", "doc_id", "content", F.xxhash64("line").alias("line")))


def with_clear_text(docs: DataFrame, host: str = "source", least_docs: int = 20) -> DataFrame:
    """Add ``clear_text``: the text without lines that more than ``least_docs`` distinct documents of its host have.

    The limit is the same for hosts of any size. A null host is a host of its own.
    """
    lines = materialize(host_lines(docs, host), "host-lines")
    frequent = lines.groupBy("host", "line").agg(F.count_distinct("content").alias("n")).filter(F.col("n") > least_docs)
    f, x = frequent.alias("f"), lines.alias("x")
    gone = (x.join(f, (F.col("x.line") == F.col("f.line")) & F.col("x.host").eqNullSafe(F.col("f.host")))
            .groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("x.line").alias("_gone")))  # at most the document's own lines
    kept = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("_gone", F.xxhash64(plain_line(line))))
    return (docs.join(gone, F.col("doc_id") == F.col("_doc"), "left")
            .withColumn("clear_text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
            .drop("_doc", "_gone"))


def quality_verdicts(docs: DataFrame, host: str = "source", least_docs: int = 20,
                     left: float = 0.2, min_words: int = 50, max_repeated: int = 50) -> DataFrame:
    """Measures of each document, ``base_failed``, ``kept``, ``removed_chars`` and ``clear_text``.

    The base rules fail a text of fewer than ``min_words`` words, or with more than ``max_repeated``
    per cent of its words in repeated windows. ``clear_text`` is the text without lines that more than
    ``least_docs`` distinct documents of its host have. A document is depleted if less than the part
    ``left`` of its distinct lines' characters remains there. A null host is a host of its own.
    """
    clear = with_clear_text(docs, host, least_docs).select("doc_id", "text", "clear_text")
    # Only texts that lost lines can be depleted; the others are spared the count.
    sized = clear.withColumn("line_chars", F.when(F.col("clear_text") != F.col("text"), line_chars(F.col("text"))).otherwise(0).cast("long"))
    removed = F.when(F.col("line_chars") > 0, F.col("line_chars") - line_chars(F.col("clear_text"))).otherwise(0).cast("long")
    measured = text_measures(sized.withColumn("removed_chars", removed))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    remains = F.col("line_chars") - F.col("removed_chars") >= left * F.col("line_chars")
    return (measured.withColumns({"kept": ~failed & remains, "base_failed": failed})
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                    "removed_chars", "clear_text"))
