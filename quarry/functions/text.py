"""Text column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_normalize(col: Column) -> Column:
    """Every character other than ASCII letters, digits and space becomes a space; then lower-case."""
    return F.lower(F.regexp_replace(col, r"[^A-Za-z0-9 ]", " "))


def split_tokens(col: Column, separators: str = " \n") -> Column:
    """Non-empty pieces between any of the single-character ``separators``."""
    cls = "".join("\\n" if c == "\n" else ("\\t" if c == "\t" else c) for c in separators)
    return F.filter(F.split(col, f"[{cls}]"), lambda t: t != F.lit(""))


def space_words(col: Column) -> Column:
    """Words of text that holds only letters, digits and spaces: the pieces between runs of spaces."""
    t = F.trim(col)
    return F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, " +"))


def collapse_whitespace(col: Column) -> Column:
    """Lower-case, trim, and turn each run of Unicode white space into one space."""
    trimmed = F.regexp_replace(col, r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"(?U)\s+", " "))


def word_ngrams(words: Column, k: int) -> Column:
    """Consecutive k-word sequences of an array of words, joined by one space; empty when too short."""
    if k == 2:
        n = F.size(words) - 1
        return F.when(n > 0, F.zip_with(F.slice(words, 1, F.greatest(n, F.lit(1))),
                                        F.slice(words, 2, F.greatest(n, F.lit(1))),
                                        lambda a, b: F.concat(a, F.lit(" "), b))
                      ).otherwise(F.array().cast("array<string>"))
    n = F.size(words) - F.lit(k) + 1
    return F.when(n > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.array_join(F.slice(words, i, k), " "),
    )).otherwise(F.array().cast("array<string>"))
