"""Phrases whose words stand together more often than chance: counted level by level, from words to five words.

A phrase is a shorter phrase and one more word. The most frequent of both have a rank, and a pair of ranks
is a cell of a table cut into tiles: where many pairs of a task fall into one tile, they are counted by
address in a dense array, elsewhere by sorting their cells. What has no rank is counted by its fingerprints.
Frequent phrases are then ranked anew for the next level.

A phrase can only be frequent if both its parts are. A bit table of fixed size says which parts may be, so
that other pairs are never counted; a wrong yes costs work, but changes nothing.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import MIX, WordHashes, scrambled, slices
from quarry.operators.ordering import top_k_per_group
from quarry.session import materialize, ship_package

#: Full stops and other signs that end a stretch of words, and line ends, are written as one of them; tabs as spaces; A-Z in lower case.
BREAK, TEXT_END = b".", b"\xff"  # no text in UTF-8 holds the byte FF
PLAIN = bytes.maketrans(b",;:!?\n\x0b\x0c\r\tABCDEFGHIJKLMNOPQRSTUVWXYZ", b"......... abcdefghijklmnopqrstuvwxyz")
#: Ranked words and phrases, cells along a tile's side, bits of the table of frequent parts, pairs counted at once, distinct words held at once.
RANKS, SIDE, BITS, PAIRS, WORDS = 1 << 16, 1 << 10, 26, 1 << 22, 1 << 19
SLOTS = 1 << 20


def group_print(group: str) -> np.uint64:
    """A group's own fingerprint. Its seed tells it from the word of the same letters: else "en" in ``es`` would equal "es" in ``en``."""
    return np.uint64(xxhash.xxh3_64_intdigest(group, seed=1))


def fingerprint(group: str, words: np.ndarray) -> np.ndarray:
    """Fingerprints of words (given by their own) within a group."""
    return scrambled(words ^ group_print(group))


def extended(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Fingerprints of phrases with one more word each."""
    return scrambled((phrases ^ (phrases >> np.uint64(29))) * MIX + words)


@dataclass
class Frequent:
    """What tasks need to know of the frequent words or phrases of one length; its size does not grow with them.

    ``ranked`` has the fingerprints of the most frequent ones, ``slots`` their ranks by address, and ``bits``
    one bit for each address that any frequent one has.
    """

    ranked: np.ndarray
    slots: np.ndarray
    bits: np.ndarray

    def possible(self, prints: np.ndarray) -> np.ndarray:
        at = prints >> np.uint64(64 - BITS)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1) > 0

    def rank(self, prints: np.ndarray) -> np.ndarray:
        """Ranks from 0; -1 for those without."""
        found = self.slots[prints & np.uint64(len(self.slots) - 1)]
        return np.where((found >= 0) & (self.ranked[found] == prints), found, -1)


def frequent_index(phrases: DataFrame) -> Frequent:
    """The index of a table with ``print`` and ``a`` (its frequency)."""
    top = phrases.select("print", "a").orderBy(F.desc("a"), "print").limit(RANKS).toArrow()
    ranked = np.concatenate([top.column("print").to_numpy().view(np.uint64), np.zeros(1, np.uint64)])
    slots = np.full(SLOTS, -1, np.int32)
    slots[ranked[-2::-1] & np.uint64(SLOTS - 1)] = np.arange(len(ranked) - 1, dtype=np.int32)[::-1]  # the more frequent one keeps the slot
    address = F.shiftrightunsigned("print", 64 - BITS) + 1  # Spark's bitmaps count from 1
    parts = phrases.groupBy(F.bitmap_bucket_number(address).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(address)).alias("bits"))
    bits = np.zeros(1 << (BITS - 3), np.uint8)
    for part, content in parts.collect():  # 2,048 parts of 4 KB at most
        bits[(part - 1) * len(content):part * len(content)] = np.frombuffer(content, np.uint8)
    return Frequent(ranked, slots, bits)


def count_pairs(left: np.ndarray, right: np.ndarray, lefts: Frequent, rights: Frequent) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of fingerprints and how often each occurs."""
    i, j = lefts.rank(left), rights.rank(right)
    ranked = (i >= 0) & (j >= 0)
    i, j = i[ranked].astype(np.int64), j[ranked].astype(np.int64)
    tile = (i // SIDE) * (RANKS // SIDE) + j // SIDE
    full = np.bincount(tile, minlength=(RANKS // SIDE) ** 2) >= SIDE * SIDE // 8
    cells, counts = [], []
    for t in np.flatnonzero(full):
        inside = tile == t
        dense = np.bincount((i[inside] % SIDE) * SIDE + j[inside] % SIDE, minlength=SIDE * SIDE)
        hit = np.flatnonzero(dense)
        row, column = np.divmod(t, RANKS // SIDE)
        cells.append((row * SIDE + hit // SIDE) * RANKS + column * SIDE + hit % SIDE)
        counts.append(dense[hit])
    sparse = ~full[tile]
    found, number = np.unique(i[sparse] * RANKS + j[sparse], return_counts=True)
    cells = np.concatenate([*cells, found])
    left, right = left[~ranked], right[~ranked]
    _, one, rest = np.unique(extended(left, right), return_index=True, return_counts=True)
    return (np.concatenate([lefts.ranked[cells // RANKS], left[one]]), np.concatenate([rights.ranked[cells % RANKS], right[one]]),
            np.concatenate([*counts, number, rest]))


def plain_bytes(texts: pa.Array) -> list[bytes]:
    return [(t or b"").translate(PLAIN) for t in texts.cast(pa.binary()).to_pylist()]


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``word``, ``print`` and frequency ``a``; a row without a word has the number of all words of its ``lang``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)

        def batch() -> pa.RecordBatch:
            rows = [(lang, word, n) for lang, own in counts.items() for word, n in own.items()]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary()).cast(pa.string()),
                                               pa.array([r[2] for r in rows], pa.int64())], names=["lang", "word", "a"])

        for part in slices(batches, "text"):
            for lang, text in zip(part.column("lang").to_pylist(), plain_bytes(part.column("text"))):
                words = text.replace(BREAK, b" ").split()
                counts[lang].update(words)
                counts[lang][None] += len(words)
            if sum(map(len, counts.values())) > WORDS:
                yield batch()
        yield batch()

    return docs.mapInArrow(work, "lang string, word string, a bigint").groupBy("lang", "word").agg(F.sum("a").alias("a"))


def with_prints(words: DataFrame) -> DataFrame:
    """Add ``print``, the fingerprint of each word in its ``lang``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            prints = [fingerprint(lang, np.array([xxhash.xxh3_64_intdigest(word)], np.uint64))[0]
                      for lang, word in zip(part.column("lang").to_pylist(), part.column("word").to_pylist())]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.array(prints, np.uint64).view(np.int64))],
                                             names=[*part.schema.names, "print"])

    return words.mapInArrow(work, "lang string, word string, a bigint, print bigint")


def longer_phrases(docs: DataFrame, size: int, shorter: Frequent, words: Frequent) -> DataFrame:
    """Frequencies ``a`` of the phrases of ``size`` words whose two parts of ``size - 1`` words may be frequent.

    ``shorter`` and ``word`` are the fingerprints of the phrase without its last word, and of that word.
    """
    known = docs.sparkSession.sparkContext.broadcast((shorter, words))  # two bit tables of 8 MB, and tables of ranks

    def pairs(part: pa.RecordBatch, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
        langs = np.array([group_print(lang) for lang in part.column("lang").to_pylist()], np.uint64)
        text = TEXT_END.join(plain_bytes(part.column("text")))
        prints = hashes.of(text.replace(BREAK, b" . ").replace(TEXT_END, b" \xff ").split())
        ends = prints == np.uint64(hashes[TEXT_END])
        word = ~(ends | (prints == np.uint64(hashes[BREAK])))
        prints = scrambled(prints ^ langs[np.cumsum(ends)])
        phrase, whole = prints, word
        for i in range(1, size - 1):
            phrase, whole = extended(phrase[:-1], prints[i:]), whole[:-1] & word[i:]
        may = whole.copy()
        may[whole] = known.value[0].possible(phrase[whole])
        at = np.flatnonzero(may[:-1] & may[1:])
        return phrase[at], prints[at + size - 1]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held = WordHashes(), []

        def batch() -> pa.RecordBatch:
            left, right = (np.concatenate([h[i] for h in held]) for i in range(2))
            held.clear()
            left, right, counts = count_pairs(left, right, *known.value)
            return pa.RecordBatch.from_arrays([pa.array(left.view(np.int64)), pa.array(right.view(np.int64)), pa.array(counts)],
                                              names=["shorter", "word", "a"])

        for part in slices(batches, "text"):
            held.append(pairs(part, hashes))
            if sum(len(h[0]) for h in held) > PAIRS:
                yield batch()
        if held:
            yield batch()

    return (docs.mapInArrow(work, "shorter bigint, word bigint, a bigint").groupBy("shorter", "word").agg(F.sum("a").alias("a")))


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5, group: str = "lang", unnamed: str = "und") -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times or more, and the number of words of each ``lang``.

    The first table has ``lang``, ``phrase`` (an array of words) and ``a``, its frequency.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("text", F.coalesce(F.col(group).cast("string"), F.lit(unnamed)).alias("lang"))
    counted = materialize(word_counts(docs).filter(F.col("word").isNull() | (F.col("a") >= least)), "frequent-words")
    totals = counted.filter("word is null").select("lang", F.col("a").alias("n"))
    words = materialize(with_prints(counted.filter("word is not null")), "word-prints")
    last = words.select(F.col("print").alias("word"), F.col("word").alias("last"))
    level = words.select("lang", F.array("word").alias("phrase"), "a", "print")
    levels, index = [level], frequent_index(level)
    shorter = index
    for size in range(2, longest + 1):
        found = materialize(with_phrase_prints(longer_phrases(docs, size, shorter, index).filter(F.col("a") >= least)), "frequent-pairs")
        before = level.select(F.col("print").alias("shorter"), "lang", "phrase")
        level = materialize(found.join(before, "shorter").join(last, "word")
                            .select("lang", F.array_append("phrase", F.col("last")).alias("phrase"), "a", "print"), "frequent-phrases")
        levels.append(level)
        shorter = frequent_index(level)
    return reduce(DataFrame.unionByName, levels).drop("print"), totals


def with_phrase_prints(pairs: DataFrame) -> DataFrame:
    """Add ``print``, the fingerprint of each phrase, from those of its parts."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            left, right = (part.column(c).to_numpy().view(np.uint64) for c in ("shorter", "word"))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(extended(left, right).view(np.int64))], names=[*part.schema.names, "print"])

    return pairs.mapInArrow(work, "shorter bigint, word bigint, a bigint, print bigint")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, group: str = "lang") -> DataFrame:
    """Phrases of two words or more with their score: ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` is the phrase's frequency and ``n`` the number of words of its ``lang``. Cut in two, with frequencies ``l`` and
    ``r`` of the parts, it scores ``1000 a n / (l r)``, rounded down; the cut with the lowest score counts, the first among equals.
    A phrase is left out if it always stands inside one longer phrase. Phrases don't cross punctuation or line ends, A-Z
    count as lower case, a null ``group`` is ``und``, and a null text has no words.
    """
    phrases, totals = frequent_phrases(docs, least, longest, group)
    parts = phrases.select("lang", F.array_join("phrase", " ").alias("part"), F.col("a").alias("times"))
    many = phrases.filter(F.size("phrase") > 1)
    # If a longer phrase occurs as often as one inside it, so do those between: one more word on either side is enough to look at.
    size = F.size("phrase")
    inner = F.array(F.slice("phrase", 2, size - 1), F.slice("phrase", 1, size - 1))
    around = (many.filter(size > 2).select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
    own = many.join(around, ["lang", "phrase"], "left").filter("around is null or around < a").drop("around")
    cuts = own.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": F.array_join(F.slice("phrase", 1, F.col("cut")), " "),
                             "right": F.array_join(F.slice("phrase", F.col("cut") + 1, size - F.col("cut")), " ")})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("part").alias(side), F.col("times").alias(name)), ["lang", side])
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r", "n")}
    score = F.call_function("div", exact["a"] * F.lit(1000).cast("decimal(4,0)") * exact["n"], exact["l"] * exact["r"])
    best = (cuts.join(totals, "lang").withColumn("score", score).groupBy("lang", "phrase", "a", "n")
            .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")))
    return best.select("lang", F.array_join("phrase", " ").alias("phrase"), "a", "best.l", "best.r", "n", "best.score")


def top_collocations(docs: DataFrame, most: int = 2000, least: int = 100, longest: int = 5, group: str = "lang") -> DataFrame:
    """The ``most`` best phrases of each ``lang`` with their ``rank``: by score, then frequency, then alphabet."""
    best = top_k_per_group(collocations(docs, least, longest, group), ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], most)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
