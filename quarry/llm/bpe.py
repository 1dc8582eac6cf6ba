"""Byte-pair encoding and decoding: guess the tokens of each distinct piece, check the guess, merge only if it fails.

A sequence of tokens is what the merge rules give for a piece exactly if the rules leave every two
neighbours apart. So greedy longest matches propose tokens, one vectorised check tests all
neighbours, and only pieces with a failing pair go through the merges one by one. Texts are split into
pieces (a word with the space before it, or white space), and each distinct piece is worked out once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame

from quarry.llm.words import scrambled, slices
from quarry.session import ship_package

#: Byte-level vocabularies split texts into pieces before merging: these endings after an apostrophe, and runs
#: of letters, of numbers or of other signs, each with the space before it; white space otherwise stands alone.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
OTHER, LETTER, NUMBER, SPACE = range(4)
NEVER = np.iinfo(np.int64).max
#: Texts are encoded about so many characters at a time. A longer one is cut where a space between letters starts a new piece anyway.
AT_ONCE = 1 << 20
CUT = regex.compile(r"(?<=\p{L}) (?=\p{L})")
#: Sums of powers tell short pieces apart; for longer ones, regular texts are known that share a sum.
SHORT = 256
BASE = np.uint64(0xD6E8FEB86659FD93)


def byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Codec:
    """Encoder and decoder for one byte-level vocabulary (the text of its JSON file)."""

    def __init__(self, spec: str, cached_pieces: int = 700_000):
        model = json.loads(spec)
        alphabet = byte_alphabet()
        vocab = {bytes(alphabet[c] for c in token): i for token, i in model["model"]["vocab"].items()
                 if all(c in alphabet for c in token)}
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.size = 1 + max([*vocab.values(), *self.special.values()])
        self.bytes = [b""] * self.size
        for word, i in [*vocab.items(), *((s.encode(), i) for s, i in self.special.items())]:
            self.bytes[i] = word
        self.ids = vocab
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

        # Merges by pair, and for each token the merge that makes it: rank and two parts (itself if a single byte).
        merges = [p.split(" ") if isinstance(p, str) else p for p in model["model"]["merges"]]
        left, right = np.array([[vocab[bytes(alphabet[c] for c in x)] for x in p] for p in merges], np.int64).T
        self.made = np.array([vocab[self.bytes[a] + self.bytes[b]] for a, b in zip(left, right)], np.int64)
        self.rank = np.full(self.size, -1, np.int64)
        self.first, self.last = np.arange(self.size), np.arange(self.size)
        ranks = np.arange(len(merges))
        for of, value in ((self.rank, ranks), (self.first, left), (self.last, right)):
            of[self.made[::-1]] = value[::-1]  # the earliest merge counts
        keys = left * self.size + right
        self.pair_ranks = np.argsort(keys)
        self.pair_keys = keys[self.pair_ranks]

        # The vocabulary as a tree of bytes: sorted edges (node * 256 + byte), and the token that ends at each node.
        nodes: dict[bytes, int] = {b"": 0}
        edges = {}
        for word in vocab:
            for i in range(1, len(word) + 1):
                if word[:i] not in nodes:
                    edges[nodes[word[:i - 1]] * 256 + word[i - 1]] = nodes[word[:i]] = len(nodes)
        self.edges = np.array(sorted(edges), np.int64)
        self.child = np.array([edges[e] for e in self.edges.tolist()], np.int64)
        self.ends = np.array([vocab.get(word, -1) for word in nodes], np.int64)

        self.kind = np.zeros(0x110000, np.uint8)
        signs = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "-" for c in range(0x110000))
        for kind, name in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
            for run in regex.finditer(name, signs):
                self.kind[run.start():run.end()] = kind
        self.cached_pieces = cached_pieces
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # fingerprints of pieces, ascending
        self.at = np.zeros(0, np.int64)      # where their tokens start in self.tokens
        self.count = np.zeros(0, np.int64)
        self.tokens = np.zeros(0, np.int32)

    # Many pieces at once; text holds their bytes one after the other

    def longest_matches(self, text: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens (in order) and the pieces they belong to, taking the longest token at each place."""
        stop = np.cumsum(sizes)
        begin, live = stop - sizes, np.flatnonzero(sizes)
        at = begin[live]
        node, token, after = np.zeros_like(at), np.zeros_like(at), at.copy()
        out = []
        while live.size:
            key = node * 256 + text[np.minimum(at, len(text) - 1)]
            edge = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            goes = (at < stop[live]) & (self.edges[edge] == key)
            node = np.where(goes, self.child[edge], 0)
            at = np.where(goes, at + 1, after)
            found = goes & (self.ends[node] >= 0)
            token, after = np.where(found, self.ends[node], token), np.where(found, at, after)
            out.append((live[~goes], after[~goes], token[~goes]))
            go = goes | (after < stop[live])
            live, at, node, token, after = (x[go] for x in (live, at, node, token, after))
        owner, place, tokens = (np.concatenate([x[i] for x in out]) if out else np.zeros(0, np.int64) for i in range(3))
        order = np.argsort(place)
        return tokens[order], owner[order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """When the merge rules join each pair of tokens; NEVER if they don't."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NEVER)

    def merged(self, text: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens and their pieces by the merges themselves: in each piece the lowest rank first."""
        single = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        parts, owner = single[text], np.repeat(np.arange(len(sizes)), sizes)
        out = []
        while parts.size:
            rank = np.append(np.where(owner[1:] == owner[:-1], self.ranks(parts[:-1], parts[1:]), NEVER), NEVER)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(owner)))
            over = best == NEVER
            out.append((parts[over], owner[over]))
            joins = (rank == best) & ~over
            # In a run such as aaa the pairs overlap: every other one joins, from the left.
            place = np.arange(len(joins))
            run = np.maximum.accumulate(np.where(joins & ~np.concatenate([[False], joins[:-1]]), place, 0))
            joins &= (place - run) % 2 == 0
            parts = np.where(joins, self.made[np.where(joins, rank, 0)], parts)
            keep = ~over & ~np.concatenate([[False], joins[:-1]])
            parts, owner = parts[keep], owner[keep]
        parts, owner = (np.concatenate([x[i] for x in out]) if out else np.zeros(0, np.int64) for i in range(2))
        order = np.argsort(owner, kind="stable")
        return parts[order], owner[order]

    def stays_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For pairs of neighbouring tokens: whether no merge joins them across the border between them.

        Goes back in time from the finished tokens: undoes whichever was made later, and asks at
        each step if the parts that then touched would have merged before either joined its own side.
        """
        apart = np.ones(len(left), bool)
        live, a, b = np.arange(len(left)), left.astype(np.int64), right.astype(np.int64)
        until_a = np.full(len(left), NEVER)
        until_b = until_a.copy()
        while live.size:
            rank = self.ranks(a, b)
            joins = (rank < until_a) & (rank <= until_b) & (rank < NEVER)
            apart[live[joins]] = False
            made_a, made_b = self.rank[a], self.rank[b]
            go = ~joins & ((made_a >= 0) | (made_b >= 0))
            undo_a = made_a > made_b
            until_a = np.where(undo_a, made_a, until_a)[go]
            until_b = np.where(undo_a, until_b, made_b)[go]
            a, b = np.where(undo_a, self.last[a], a)[go], np.where(undo_a, b, self.first[b])[go]
            live = live[go]
        return apart

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces one after the other, and how many each has."""
        text = np.frombuffer(b"".join(pieces), np.uint8)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        tokens, owner = self.longest_matches(text, sizes)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, back = np.unique(tokens[inner] * self.size + tokens[inner + 1], return_inverse=True)
        apart = self.stays_apart(pairs // self.size, pairs % self.size)[back]
        wrong = np.zeros(len(pieces), bool)
        wrong[owner[inner[~apart]]] = True
        right, mended = self.merged(text[np.repeat(wrong, sizes)], sizes[wrong])
        tokens = np.concatenate([tokens[~wrong[owner]], right])
        owner = np.concatenate([owner[~wrong[owner]], np.flatnonzero(wrong)[mended]])
        return tokens[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(pieces))

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        tokens, counts = self.encode_pieces([p.encode("utf-8") for p in pieces])
        at = len(self.tokens) + np.cumsum(counts) - counts
        self.tokens = np.concatenate([self.tokens, tokens.astype(np.int32)])
        place = np.searchsorted(self.known, hashes)
        self.known, self.at, self.count = (np.insert(x, place, y) for x, y in
                                           ((self.known, hashes), (self.at, at), (self.count, counts)))

    # Whole texts

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts one after the other (int32), and how many each text has."""
        if self.marks and any(mark in t for mark in self.special for t in texts):
            parts = [[p for p in self.marks.split(t) if p] for t in texts]
            ids, counts = self._encode_parts([p for ps in parts for p in ps if p not in self.special])
            plain = iter(np.split(ids, np.cumsum(counts)))
            rows = [[np.array([self.special[p]], np.int32) if p in self.special else next(plain) for p in ps] for ps in parts]
            return (np.concatenate([np.zeros(0, np.int32), *(x for r in rows for x in r)]),
                    np.array([sum(map(len, r)) for r in rows], np.int64))
        return self._encode_parts(texts)

    def _encode_parts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if sum(map(len, texts)) <= AT_ONCE:
            return self._encode(texts)
        ids, counts, held, size = [], np.zeros(len(texts), np.int64), [], 0
        parts = [(i, part) for i, text in enumerate(texts) for part in parts_of(text)]
        for at, (i, part) in enumerate(parts):
            held.append((i, part))
            size += len(part)
            if size >= AT_ONCE or at == len(parts) - 1:
                found, each = self._encode([p for _, p in held])
                ids.append(found)
                np.add.at(counts, [j for j, _ in held], each)
                held, size = [], 0
        return np.concatenate(ids), counts

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = "".join(texts)
        n = len(joined)
        if not n:
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
        signs = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        starts = self.piece_starts(signs, ends)
        stops = np.append(starts[1:], n)

        power, inverse = powers(1 << (n - 1).bit_length())
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(scrambled(signs.astype(np.uint64) + np.uint64(1)) * power[:n], out=total[1:])
        hashes = (total[stops] - total[starts]) * inverse[starts]
        for i in np.flatnonzero(stops - starts > SHORT):
            hashes[i] = xxhash.xxh3_64_intdigest(joined[starts[i]:stops[i]])
        unique, one, back = np.unique(hashes, return_index=True, return_inverse=True)

        if len(self.known) + len(unique) > self.cached_pieces:
            self.forget()
        new = ~self._has(unique)
        if new.any():
            self._learn(unique[new], [joined[starts[i]:stops[i]] for i in one[new]])
        entry = np.searchsorted(self.known, unique)[back]
        counts = self.count[entry]
        sums = np.cumsum(counts)
        ids = self.tokens[np.repeat(self.at[entry] - (sums - counts), counts) + np.arange(sums[-1])]
        upto = np.concatenate([[0], sums])[np.searchsorted(starts, ends)]
        return ids, np.diff(upto, prepend=0)

    def piece_starts(self, signs: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where the pieces of the texts that end at ``ends`` begin."""
        n, kind = len(signs), self.kind[signs]
        border = np.zeros(n + 1, bool)
        border[0] = border[ends] = True
        space, after_space = kind == SPACE, np.concatenate([[False], kind[:-1] == SPACE])
        changed = np.concatenate([[True], kind[1:] != kind[:-1]])
        joined_on = np.concatenate([[False], signs[:-1] == 32])  # a plain space belongs to what follows it
        last_space = np.append(~space[1:] & ~border[1:-1], False)
        starts = border[:-1] | np.where(space, ~after_space | last_space, changed & ~joined_on)
        marks = np.flatnonzero((signs == 39) & starts)
        for ending in ENDINGS:
            at = marks[marks + len(ending) < n]
            for i, sign in enumerate(ending, 1):
                at = at[(signs[at + i] == ord(sign)) & ~border[at + i]]
            starts[at + 1] = False
            at = at[at + len(ending) + 1 < n] + len(ending) + 1
            starts[at[~space[at]]] = True
        return np.flatnonzero(starts)

    def _has(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.known):
            return np.zeros(len(hashes), bool)
        return self.known[np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)] == hashes

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids.tolist()))


def parts_of(text: str) -> Iterator[str]:
    """A text in parts of about AT_ONCE characters whose pieces are those of the whole."""
    start = 0
    while len(text) - start > AT_ONCE and (cut := CUT.search(text, start + AT_ONCE)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


@lru_cache(maxsize=2)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse, modulo 2**64."""
    inverse = np.uint64(pow(int(BASE), -1, 2 ** 64))
    out = []
    for x in (BASE, inverse):
        steps = np.full(n, x, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps))
    return out[0], out[1]


@lru_cache(maxsize=1)
def _codec(spec: str) -> Codec:
    return Codec(spec)


@contextmanager
def codec(spec: str) -> Iterator[Codec]:
    """The Python worker's codec for one task. Workers are used again, so the pieces it has learned go when the task ends."""
    own = _codec(spec)
    try:
        yield own
    finally:
        own.forget()
        powers.cache_clear()


def read_vocabulary(path: str | None = None) -> str:
    """The text of a byte-level vocabulary file; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit) and ``decoded`` text of every document.

    A null text counts as empty. Strings of special tokens in a text become those tokens.
    Nothing is exchanged: each task encodes the rows it reads, a bounded number of characters at a time.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spec = spark.sparkContext.broadcast(read_vocabulary(vocabulary))  # one vocabulary file, about 1.5 MB

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with codec(spec.value) as own:
            for part in slices(batches, "text"):
                ids, counts = own.encode([t or "" for t in part.column("text").to_pylist()])
                rows = np.split(ids.astype("<u4"), np.cumsum(counts)[:-1])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([r.tobytes() for r in rows], pa.binary()),
                     pa.array([own.decode_bytes(r).decode("utf-8", "replace") for r in rows], pa.string())],
                    names=["doc_id", "ids", "decoded"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id {kind}, ids binary, decoded string")


def encoding_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Number of tokens of every document, with SHA-256 digests of its ids and of the text decoded from them."""
    return encode_documents(docs, vocabulary).selectExpr(
        "doc_id", "cast(length(ids) / 4 as bigint) as n_tokens", "sha2(ids, 256) as ids_sha256",
        "sha2(cast(decoded as binary), 256) as decoded_sha256")
