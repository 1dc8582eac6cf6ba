"""Removing passages that repeat an earlier document, found by recompression of the word sequences.

Each round of recompression names pairs of neighbouring symbols (and first, runs of one word) by rules that
look at the symbols alone, so equal passages get equal names inside, wherever they stand. A name is a
fingerprint of its parts: all tasks name the same run or pair alike, with nothing to exchange. Every window of
words is filed under the longest name that the window itself decides. Names go to buckets, where those
that several documents share reveal repeats, and the windows under them are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.words import MIX, WordHashes, gram_hashes, scrambled, slices, words_of
from quarry.session import ship_package

WINDOW = 13
ADDED = ("n_words", "n_removed", "kept_text")
ROUNDS = 8
SLICE = 2_000_000          # bytes of text that a task works on at a time
BUCKET_TEXT = 2_000_000    # characters of text for each bucket of names


def new_names(words: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Round by round the new names, how many words they cover, and the range ``low`` to ``high`` of words that decides them.

    What stays single does so because of a neighbour, so its range takes in the neighbour's.
    """
    # Runs of one word. That a word is no longer run shows in the words on both sides.
    start = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
    size = np.diff(start, append=len(words))
    name = np.where(size > 1, scrambled(words[start] * MIX + size.astype(np.uint64)), words[start])
    low, high = start - 1, start + size + 1
    yield name, size, low, high
    for r in range(ROUNDS):
        if len(name) < 3:
            return
        # A bit of each symbol makes it a first or a second part; a first part joins a second that follows.
        second = (scrambled(name + np.uint64(r)) >> np.uint64(40)) & np.uint64(1) == 1
        joins = np.append(~second[:-1] & second[1:], False)
        taken = np.concatenate([[False], joins[:-1]])
        mate = np.clip(np.arange(len(name)) + np.where(second, -1, 1), 0, len(name) - 1)
        low, high = np.minimum(low, low[mate]), np.maximum(high, high[mate])
        made = scrambled((name ^ (name >> np.uint64(31))) * MIX + np.append(name[1:], np.uint64(0)))
        name, size = np.where(joins, made, name), size + np.where(joins, np.append(size[1:], 0), 0)
        keep, new = ~taken, joins[~taken]
        name, size, low, high = name[keep], size[keep], low[keep], high[keep]
        yield name[new], size[new], low[new], high[new]


def window_names(words: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """For each window of words the longest name that it decides, of equally long ones the largest value.

    Runs and single words name only windows that decide no pair. A window's name follows from its own words.
    """
    pairs = np.zeros(max(0, len(words) - window + 1), np.uint64)
    if not len(pairs):
        return pairs
    single, *longer = new_names(words)
    for name, size, low, high in longer:
        fits = (low >= 0) & (high <= len(words)) & (high - low <= window)
        raise_names(pairs, name[fits], size[fits], low[fits], high[fits], window)
    name, size, low, high = single
    # Hardly ever needed, so only what stands in a window without any pair is tried.
    open_ = np.concatenate([[0], np.cumsum(pairs == 0)])
    fits = ((low >= 0) & (high <= len(words)) & (high - low <= window)
            & (open_[np.clip(low + 1, 0, len(pairs))] > open_[np.clip(low + 1 - window, 0, len(pairs))]))
    others = np.zeros_like(pairs)
    raise_names(others, name[fits], size[fits], low[fits], high[fits], window)
    return np.where(pairs == 0, others, pairs)


def raise_names(best: np.ndarray, name: np.ndarray, size: np.ndarray, low: np.ndarray, high: np.ndarray, window: int) -> None:
    """Put each name into ``best`` for all windows that hold its range, unless they have a greater one."""
    value = (size.astype(np.uint64) << np.uint64(56)) | (name >> np.uint64(8))
    spare = window - (high - low)
    for back in range(window):
        more = (spare >= back) & (low >= back)
        value, low, spare = value[more], low[more], spare[more]
        if not len(value):
            break
        inside = low - back < len(best)
        np.maximum.at(best, low[inside] - back, value[inside])


#: What travels to a bucket, each column compressed by itself: fingerprints of windows, then names, sizes, documents and places of stretches.
SENT = {"grams": np.uint64, "names": np.uint16, "sizes": np.uint32, "docs": np.int64, "places": np.int32}


def packed(grams: np.ndarray, names: np.ndarray, ids: np.ndarray, places: np.ndarray) -> list[bytes]:
    """Windows as stretches of neighbours under one name, which say in differences where they stand."""
    first = np.flatnonzero(np.concatenate([[True], (names[1:] != names[:-1]) | (ids[1:] != ids[:-1]) | (places[1:] != places[:-1] + 1)]))
    columns = grams, names[first], np.diff(first, append=len(ids)), np.diff(ids[first], prepend=0), np.diff(places[first], prepend=0)
    pack = zstandard.ZstdCompressor(level=1).compress
    return [pack(c.astype(kind).tobytes()) for c, kind in zip(columns, SENT.values())]


def unpacked(columns: tuple[bytes, ...]) -> tuple[np.ndarray, ...]:
    """The windows given to :func:`packed`."""
    unpack = zstandard.ZstdDecompressor().decompress
    grams, names, sizes, docs, places = (np.frombuffer(unpack(c), kind) for c, kind in zip(columns, SENT.values()))
    before = np.cumsum(sizes, dtype=np.int64) - sizes
    places = np.repeat(np.cumsum(places, dtype=np.int64) - before, sizes) + np.arange(sizes.sum())
    return grams, np.repeat(names, sizes), np.repeat(np.cumsum(docs), sizes), places


def sent_windows(ids: np.ndarray, texts: list, hashes: WordHashes, buckets: int, window: int) -> Iterator[tuple]:
    """For documents in order of their ids: ``bucket`` and what :func:`repeats_in` unpacks.

    Windows that an earlier document of the same slice has are repeats already. They travel as such
    (without fingerprints), and only the first copy stands for them, so copies don't pile up in a bucket.
    """
    words, sizes = [], []
    for i, text in enumerate(texts):
        own = hashes.of(words_of(text))
        # Texts are separated by a word that no text has and that stands nowhere else.
        words += [own, scrambled(np.array([i], np.uint64) ^ MIX)]
        sizes.append(len(own) + 1)
    words, sizes = np.concatenate(words), np.array(sizes)
    starts = np.cumsum(sizes) - sizes
    grams = gram_hashes(words, window)
    if not len(grams):
        return
    names = window_names(words, window)
    owner = np.repeat(np.arange(len(sizes)), sizes)[:len(grams)]
    place = np.arange(len(grams)) - starts[owner]
    real = np.flatnonzero(place + window < sizes[owner])
    names, grams, owner, place = (x[real] for x in (names, grams, owner, place))
    _, first, back = np.unique(grams, return_index=True, return_inverse=True)
    again = ids[owner[first]][back] < ids[owner]
    bucket = (names % np.uint64(buckets)).astype(np.int64)
    # Within a bucket a short form of the name is enough: two names that share it are told apart by their windows.
    names = (names // np.uint64(buckets)).astype(np.uint16)
    for known, chosen in enumerate((np.flatnonzero(~again), np.flatnonzero(again))):
        chosen = chosen[np.argsort(bucket[chosen], kind="stable")]
        edges = np.flatnonzero(np.diff(bucket[chosen], prepend=-1))
        for part in np.split(chosen, edges[1:]) if len(chosen) else []:
            own = (grams[:0], np.zeros(len(part), np.uint16)) if known else (grams[part], names[part])
            yield int(bucket[part[0]]), *packed(*own, ids[owner[part]], place[part])


def runs(ids: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
    """Windows as stretches: ``doc_id``, first window, number of windows."""
    order = np.lexsort((places, ids))
    ids, places = ids[order], places[order]
    first = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (places[1:] != places[:-1] + 1)]))
    return ids[first], places[first], np.diff(first, append=len(ids))


def repeats_in(rows: list[tuple[bytes, ...]]) -> tuple[np.ndarray, ...]:
    """All repeated windows among those sent to one bucket, as stretches."""
    sent = [unpacked(row) for row in rows]
    found = [np.stack(windows[2:]) for windows in sent if not len(windows[0])]
    open_ = [windows for windows in sent if len(windows[0])]
    del sent
    if open_:
        grams, names, ids, places = map(np.concatenate, zip(*open_))
        del open_
        # Only names that stand in several documents can hold a repeat.
        order = np.lexsort((ids, names))
        group = np.cumsum(np.concatenate([[False], names[order][1:] != names[order][:-1]]))
        edges = np.flatnonzero(np.diff(group, prepend=-1))
        several = ids[order][edges] < ids[order][np.append(edges[1:], len(order)) - 1]
        shared = order[several[group]]
        if len(shared):
            shared = shared[np.lexsort((ids[shared], grams[shared], names[shared]))]
            new = np.concatenate([[True], (grams[shared][1:] != grams[shared][:-1]) | (names[shared][1:] != names[shared][:-1])])
            earliest = ids[shared][np.maximum.accumulate(np.where(new, np.arange(len(shared)), 0))]
            again = shared[earliest < ids[shared]]
            found.append(np.stack([ids[again], places[again]]))
    both = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return runs(*both) if both.shape[1] else (both[0], both[0], both[0])


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``start`` and ``count`` of stretches of windows that a document with a smaller id has too."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter("text is not null")
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = max(256, 1 << (total // BUCKET_TEXT).bit_length())

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in slices(batches, "text", SLICE):
            part = part.take(pa.array(np.argsort(part.column("doc_id").to_numpy(), kind="stable")))
            rows = list(sent_windows(part.column("doc_id").to_numpy(), part.column("text").to_pylist(), hashes, buckets, window))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.binary() if i else pa.int32()) for i in range(1 + len(SENT))],
                                             names=["bucket", *SENT])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b.column(i).to_pylist() for i in range(1 + len(SENT)))))
        for _, own in groupby(rows, key=lambda row: row[0]):
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in repeats_in([row[1:] for row in own])],
                                             names=["doc_id", "start", "count"])

    sent = texts.mapInArrow(send, ", ".join(["bucket int", *(f"{name} binary" for name in SENT)]))
    return (sent.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(compare, "doc_id bigint, start bigint, count bigint"))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """All columns of ``docs``, then ``n_words``, ``n_removed`` and ``kept_text``: the text without repeated passages.

    A window is ``window`` consecutive words of one document; it is a repeat if the same words stand
    in a row in a document with a smaller ``doc_id``. Windows are judged on the input. Kept words are
    joined by single spaces. Null, empty and short texts lose nothing. ``doc_id`` is an integer and unique.
    """
    spans = (repeated_windows(docs, window).groupBy(F.col("doc_id").alias("_doc"))
             .agg(F.collect_list(F.struct("start", "count")).alias("_spans")))  # at most one for each word of the text

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE):
            rows = []
            for text, own in zip(part.column("text").to_pylist(), part.column("_spans").to_pylist()):
                words = words_of(text)
                gone = np.zeros(len(words) + 1, np.int64)
                for span in own or ():
                    gone[span["start"]] += 1
                    gone[span["start"] + span["count"] + window - 1] -= 1
                gone = np.cumsum(gone)[:-1] > 0
                kept = b" ".join(w for w, g in zip(words, gone.tolist()) if not g)
                rows.append((len(words), int(gone.sum()), kept.decode("utf-8")))
            new = [pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *new], names=[*part.schema.names[:-1], *ADDED])

    joined = docs.join(spans, F.col("doc_id") == F.col("_doc"), "left").drop("_doc")
    added = [T.StructField(name, kind) for name, kind in zip(ADDED, (T.LongType(), T.LongType(), T.StringType()))]
    return joined.mapInArrow(cut, T.StructType([*docs.schema.fields, *added]))
