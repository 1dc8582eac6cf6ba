"""Words, their fingerprints and memory-bounded walks over Arrow text columns, for code inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)
#: Spark SQL's pattern for what separates words: the space and the five control characters next to tab.
SEPARATORS = r"[\x20\x09-\x0D]+"


class WordHashes(dict):
    """Word (bytes) to 64-bit fingerprint; forgets everything beyond ``limit`` words to bound memory."""

    def __init__(self, limit: int = 300_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def words_of(text: str | None) -> list[bytes]:
    """The words ``[^\\x20\\x09-\\x0D]+`` as UTF-8; splitting bytes separates at exactly these characters."""
    return text.encode("utf-8").split() if text else []


def scrambled(x: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit values, so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Fingerprints of all runs of ``k`` consecutive words, given the words' own fingerprints."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for j in range(1, k):
        out = (out ^ (out >> np.uint64(29))) * MIX + words[j:n + j]
    return scrambled(out)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each part holds about ``limit`` bytes of ``column``, one row at least."""
    for batch in batches:
        sizes = np.cumsum(np.nan_to_num(np.asarray(
            pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False), float)))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + limit, "right")))
            yield batch.slice(start, end - start)
            start = end
