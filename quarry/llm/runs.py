"""Passages that repeat themselves at once: runs of words with a period, found with a suffix automaton.

The states of a suffix automaton, joined by their suffix links, form a tree. Appending a word touches the
path from its state to the root, and every state on the path remembers where it ended last. Stretches of
the path with one such end are kept together in a link-cut tree, so one step recolours a whole stretch. If
a stretch ended ``d`` words ago and holds a suffix of length ``d``, the last ``2 d`` words are a square.
Squares of one period at consecutive places make up a run.

Only places where words come back within a short distance can lie in a run, so the automaton is built over
those; in ordinary text there are none.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import slices
from quarry.session import ship_package

FAR = np.iinfo(np.int64).max


def suffix_links(words: list[int]) -> tuple[array, array, array]:
    """The suffix automaton of a text: length and link of each state, and the state of each prefix.

    State 0 is the empty text. Most states have one way on, which two arrays hold; only the rest have a dictionary.
    """
    length, link, word, to = (array("q", [x]) for x in (0, -1, -1, 0))
    more: dict[int, dict[int, int]] = {}
    prefixes, last = array("q"), 0
    for c in words:
        new = len(length)
        for column, value in ((length, length[last] + 1), (link, 0), (word, -1), (to, 0)):
            column.append(value)
        prefixes.append(new)
        p, found = last, -1
        while p >= 0:
            if word[p] == c:
                found = to[p]
                break
            if word[p] < 0:
                word[p], to[p] = c, new
            else:
                ways = more.setdefault(p, {})
                found = ways.setdefault(c, new)
                if found != new:
                    break
                found = -1
            p = link[p]
        if found >= 0:
            if length[found] == length[p] + 1:
                link[new] = found
            else:
                copy = len(length)
                for column, value in ((length, length[p] + 1), (link, link[found]), (word, word[found]), (to, to[found])):
                    column.append(value)
                if found in more:
                    more[copy] = dict(more[found])
                while p >= 0:
                    if word[p] == c:
                        if to[p] != found:
                            break
                        to[p] = copy
                    elif more.get(p, {}).get(c) == found:
                        more[p][c] = copy
                    else:
                        break
                    p = link[p]
                link[found] = link[new] = copy
        last = new
    return length, link, prefixes


class LastEnds:
    """Where each state of a suffix automaton ended last, as a link-cut tree over the suffix links.

    A path of states with one last end is a splay tree ordered by length; its root holds the end. ``up`` leads
    from there to the state above the path. State 0 stands for nothing.
    """

    def __init__(self, length: array, link: array):
        self.length, self.up = length, array("q", link)
        self.left, self.right = (array("q", bytes(8 * len(length))) for _ in range(2))
        self.end = array("q", [-1]) * len(length)

    def splay(self, x: int) -> None:
        """Make ``x`` the root of its path's tree."""
        up, left, right = self.up, self.left, self.right
        while (p := up[x]) and (left[p] == x or right[p] == x):
            g = up[p]
            inner = g and (left[g] == p or right[g] == p)
            if inner and (left[g] == p) == (left[p] == x):
                self._lift(p)
            elif inner:
                self._lift(x)
            self._lift(x)

    def _lift(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        p = up[x]
        g = up[p]
        if left[p] == x:
            inner = left[p] = right[x]
            right[x] = p
        else:
            inner = right[p] = left[x]
            left[x] = p
        if inner:
            up[inner] = p
        if g and left[g] == p:
            left[g] = x
        elif g and right[g] == p:
            right[g] = x
        else:
            self.end[x] = self.end[p]
        up[x], up[p] = g, x

    def append(self, state: int, place: int) -> Iterator[int]:
        """Let all suffixes of ``state`` end at ``place``; yields the periods of the squares that end there."""
        below, x = 0, state
        while x:
            self.splay(x)
            end, above = self.end[x], self.up[x]
            if end >= 0 and self.length[above] < place - end <= self.length[x]:
                yield place - end
            if self.right[x]:
                self.end[self.right[x]] = end
            self.right[x] = below
            below, x = x, above
        self.end[below] = place


def runs_of(words: list[int], least_words: int = 6, least_periods: int = 4) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run with so many words and periods, by start, then period."""
    length, link, prefixes = suffix_links(words)
    ends = LastEnds(length, link)
    found: list[tuple[int, int, int]] = []
    growing: dict[int, tuple[int, int]] = {}  # by period: the first and the last place where a square ends

    def close(period: int) -> None:
        first, last = growing.pop(period)
        size = last - first + 2 * period
        if size >= max(least_words, least_periods * period):
            found.append((first - 2 * period + 1, size, period))

    for place, state in enumerate(prefixes):
        for period in ends.append(state, place):
            if period in growing and growing[period][1] < place - 1:
                close(period)
            growing[period] = growing.get(period, (place,))[0], place
    for period in list(growing):
        close(period)
    return sorted(found, key=lambda run: (run[0], run[2]))


def distances(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """How many words ago each word stood in the same text; FAR for the first time."""
    order = np.argsort(texts * (words.max(initial=0) + 1) + words, kind="stable")
    same = (words[order[1:]] == words[order[:-1]]) & (texts[order[1:]] == texts[order[:-1]])
    out = np.full(len(words), FAR)
    out[order[1:][same]] = (order[1:] - order[:-1])[same]
    return out


def repeating_stretches(distance: np.ndarray, least_words: int, least_periods: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of all stretches that could be a run without its first period.

    There, each word was seen one period ago or later, and the period is at most the stretch's length over
    ``least_periods - 1``. Words seen longer ago split the stretch, which lowers that limit, until none is left.
    """
    place = np.flatnonzero(distance < FAR)
    while place.size:
        begins = np.flatnonzero(np.diff(place, prepend=-2) > 1)
        sizes = np.diff(begins, append=len(place))
        limit = sizes // (least_periods - 1)
        keep = distance[place] <= np.repeat(np.where(sizes + limit >= least_words, limit, 0), sizes)
        if keep.all():
            return place[begins], place[begins] + sizes
        place = place[keep]
    return place, place


def find_runs(docs: DataFrame, least_words: int = 6, least_periods: int = 4) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` (start, length, period) and ``collapsed`` text of every document.

    A run is a stretch of words that equal those one period before, as long as it goes on; ``period`` is the
    smallest such distance. Runs of fewer than ``least_words`` words or ``least_periods`` (2 or more) periods
    don't count. ``collapsed`` keeps the first period of each run only, with one space between words. A null or
    empty text has no words and no runs. Each text is worked on by itself, as a whole; other columns of
    ``docs`` are not read, and rows with equal ids stay apart.
    """
    ship_package(docs.sparkSession)
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            split = [(t or b"").split() for t in part.column("text").cast(pa.binary()).to_pylist()]
            sizes = np.fromiter(map(len, split), np.int64, len(split))
            number = defaultdict(count().__next__)
            words = np.fromiter((number[w] for t in split for w in t), np.int64, sizes.sum())
            owner, first = np.repeat(np.arange(len(split)), sizes), np.cumsum(sizes) - sizes
            runs: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
            for start, end in zip(*repeating_stretches(distances(words, owner), least_words, least_periods)):
                text = int(owner[start])
                begin = max(int(first[text]), int(start - (end - start) // (least_periods - 1)))
                for at, length, period in runs_of(words[begin:end].tolist(), least_words, least_periods):
                    if begin + at + period >= start:  # else the rest of a run that belongs to an earlier stretch
                        runs[text].append((begin + at - int(first[text]), length, period))
            for text, found in runs.items():
                found.sort(key=lambda run: (run[0], run[2]))
                dropped = np.zeros(len(split[text]) + 1, np.int64)
                for start, length, period in found:
                    dropped[start + period] += 1
                    dropped[start + length] -= 1
                split[text] = [w for w, d in zip(split[text], np.cumsum(dropped).tolist()) if not d]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes),
                 pa.array([[dict(zip(("start", "length", "period"), run)) for run in runs.get(i, ())] for i in range(len(split))],
                          pa.list_(run_type)),
                 pa.array([b" ".join(t) for t in split], pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        work, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words bigint, "
              "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def run_digests(docs: DataFrame, least_words: int = 6, least_periods: int = 4) -> DataFrame:
    """Number of runs of every document, its run of most periods, and digests of all runs and of the collapsed text.

    ``exponent_milli`` is length over period in thousandths, rounded down; equal ratios go to the smallest start,
    then period. Documents without runs have nulls there. ``runs_sha256`` covers a line ``start,length,period`` for each run.
    """
    found = find_runs(docs, least_words, least_periods)
    # Runs stand by start, then period, so only a truly larger ratio replaces one.
    longest = F.reduce("runs", F.get("runs", F.lit(0)),
                       lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return (found.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
                    F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))
