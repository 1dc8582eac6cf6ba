"""Near copies of texts: which documents share most of their five-word shingles, directly or through others.

Candidates come from tensored banding. Two collections of a few minhash bands each are computed, and every
pair of one band from either side keys a table: as many tables as the product, for the hashes of the
sum. Only bands that some other text shares are paired. Texts with equal sets are one text from the
start. Every text is first compared with one hub, its smallest partner in any table, on full shingle sets. That
connects most groups, however large. Only tables that still hold texts of several groups go on: their texts
are put into blocks, and a task compares two blocks. No pair of documents is ever a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import Groups, connected_components
from quarry.llm.words import MIX, WordHashes, gram_hashes, scrambled, slices
from quarry.session import materialize, ship_package

BANDS = 10        # in each of the two collections, so 100 tables
PER_BAND = 3      # minhashes; at similarity 0.85 one pair in seven thousand meets in no table
BLOCK = 200       # documents; a task holds two blocks at a time


def shingles(text: str | None, hashes: WordHashes, k: int = 5) -> np.ndarray:
    """Distinct fingerprints of all runs of ``k`` words, A-Z in lower case; of the whole text if it is shorter."""
    words = hashes.of((text or "").encode("utf-8").lower().split())
    return np.unique(gram_hashes(words, min(k, len(words)))) if len(words) else words


def minhash_bands(grams: np.ndarray) -> list[int]:
    """One value for each band of both collections; it also tells the bands apart."""
    seeds = scrambled(np.arange(1, 2 * BANDS * PER_BAND + 1, dtype=np.uint64))
    least = np.full(len(seeds), ~np.uint64(0))
    for start in range(0, len(grams), 4096):
        part = grams[start:start + 4096]
        mixed = (part[None, :] ^ seeds[:, None]) * MIX
        least = np.minimum(least, (mixed ^ (mixed >> np.uint64(32))).min(axis=1))
    rows = least.reshape(2 * BANDS, PER_BAND)
    out = np.arange(2 * BANDS, dtype=np.uint64)
    for column in rows.T:
        out = scrambled(out * MIX + column)
    return out.view(np.int64).tolist()


def text_signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, a fingerprint of the whole set (``sum``, ``mix``) and the minhash ``bands``."""
    ship_package(docs.sparkSession)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in slices(batches, "text", 4_000_000):
            rows = []
            for text in part.column("text").to_pylist():
                grams = shingles(text, hashes)
                prints = np.array([grams.sum(), scrambled(grams ^ MIX).sum()], np.uint64).view(np.int64)
                rows.append((len(grams), *prints.tolist(), minhash_bands(grams) if len(grams) else []))
            counts, sums, mixes, bands = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(x, pa.int64()) for x in (counts, sums, mixes)), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "sum", "mix", "bands"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        work, f"doc_id {kind}, n_shingles bigint, sum bigint, mix bigint, bands array<bigint>")


def candidate_buckets(texts: DataFrame) -> DataFrame:
    """``bucket``, ``doc_id`` and ``lead`` (the bucket's smallest id) wherever two texts or more share a table key."""
    bands = materialize(texts.select("doc_id", F.posexplode("bands").alias("at", "band")), "bands")
    shared = materialize(bands.groupBy("band").count().filter("count > 1").select("band"), "shared-bands")
    own = bands.join(shared, "band").groupBy("doc_id").agg(
        *(F.collect_list(F.when(side, F.col("band"))).alias(name)
          for name, side in (("left", F.col("at") < BANDS), ("right", F.col("at") >= BANDS))))
    keyed = materialize(own.select("doc_id", "right", F.explode("left").alias("a"))
                        .select("doc_id", "a", F.explode("right").alias("b"))
                        .select("doc_id", F.xxhash64("a", "b").alias("bucket")), "table-keys")
    leads = materialize(keyed.groupBy("bucket").agg(F.min("doc_id").alias("lead"), F.count("*").alias("n"))
                        .filter("n > 1").drop("n"), "bucket-leads")
    return materialize(keyed.join(leads, "bucket"), "buckets")


def hub_pairs(buckets: DataFrame) -> DataFrame:
    """``pair``, ``side`` and ``doc_id``: every document against its smallest partner, in parts of ``BLOCK``."""
    homes = materialize(buckets.groupBy("doc_id").agg(F.min("lead").alias("home")).filter("doc_id != home"), "homes")
    parts = materialize(homes.groupBy("home").agg(F.ceil(F.count("*") / BLOCK).alias("parts")), "home-parts")
    guests = homes.join(parts, "home").select("home", F.pmod(F.xxhash64("doc_id"), "parts").alias("part"), F.lit(1).alias("side"), "doc_id")
    hubs = parts.select("home", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.lit(0), "home")
    return guests.union(hubs).select(F.xxhash64("home", "part").alias("pair"), "side", "doc_id")


def block_pairs(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """``pair``, ``side`` and ``doc_id``: which documents still have to meet, as pairs of blocks of about ``BLOCK``.

    ``groups`` (``node``, ``component``) tells what is connected already. A bucket within one component has
    nothing to add. In the others, a component that fills blocks of its own is not compared with itself.
    Documents with the same smallest partner share blocks, and two blocks meet only in a common bucket.
    """
    known = materialize(buckets.join(groups, F.col("doc_id") == F.col("node"), "left")
                        .select("bucket", "lead", "doc_id", F.coalesce("component", "doc_id").alias("component")), "known-buckets")
    several = known.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b")).filter("a != b").select("bucket")
    left = materialize(known.join(several, "bucket"), "open-buckets")
    homes = materialize(left.groupBy("doc_id", "component").agg(F.min("lead").alias("home")), "open-homes")
    large = homes.groupBy("home", "component").count().filter(F.col("count") > BLOCK).withColumn("whole", F.col("component")).drop("count")
    pools = materialize(homes.join(large, ["home", "component"], "left")
                        .select("doc_id", "whole", F.xxhash64("home", "whole").alias("pool")), "pools")
    parts = materialize(pools.groupBy("pool").agg(F.ceil(F.count("*") / BLOCK).alias("parts")), "pool-parts")
    blocks = materialize(pools.join(parts, "pool").select(
        "doc_id", "whole", F.xxhash64("pool", F.pmod(F.xxhash64("doc_id"), "parts")).alias("block")), "blocks")
    held = materialize(left.join(blocks, "doc_id").select("bucket", "block", "whole").distinct(), "bucket-blocks")
    mixed, whole = held.filter("whole is null"), held.filter("whole is not null")
    rivals = whole.groupBy("bucket").agg(F.min("whole").alias("a"), F.max("whole").alias("b")).filter("a != b").select("bucket")

    def meet(one: DataFrame, other: DataFrame, condition: str) -> DataFrame:
        a, b = one.alias("a"), other.alias("b")
        return a.join(b, F.expr(f"a.bucket = b.bucket and {condition}")).select(F.col("a.block").alias("a"), F.col("b.block").alias("b"))

    contested = whole.join(rivals, "bucket")
    pairs = (meet(mixed, held, "(b.whole is not null or a.block < b.block)").union(meet(contested, contested, "a.whole < b.whole"))
             .union(blocks.filter("whole is null").select("block", F.col("block").alias("b"))).distinct())
    return (pairs.select(F.xxhash64("a", "b").alias("pair"), F.posexplode(F.array_distinct(F.array("a", "b"))).alias("side", "block"))
            .join(blocks, "block").select("pair", "side", "doc_id"))


def overlaps(sets: list[np.ndarray], sides: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each set of side 0, its common elements with each set of the other side (of its own, if there is one)."""
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    other = np.array(sides)[owner] == max(sides)
    order = np.argsort(column[other], kind="stable")
    holders, starts = owner[other][order], np.searchsorted(column[other][order], np.arange(column.max() + 2))
    ends = np.cumsum([len(x) for x in sets])
    for i, side in enumerate(sides):
        if side == 0:
            mine = column[ends[i] - len(sets[i]):ends[i]]
            sizes = starts[mine + 1] - starts[mine]
            total = np.cumsum(sizes)
            at = np.repeat(starts[mine] - total + sizes, sizes) + np.arange(total[-1])
            yield i, np.bincount(holders[at], minlength=len(sets))


def verified_links(members: DataFrame, docs: DataFrame, percent: int = 85) -> DataFrame:
    """Edges ``a``, ``b`` that connect all texts of a pair of blocks whose sets overlap by ``percent`` or more."""
    kind = dict(docs.dtypes)["doc_id"]
    rows = members.join(docs.select("doc_id", "text"), "doc_id")
    ready = rows.repartition("pair").sortWithinPartitions("pair")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()

        def links(ids: list, sides: list[int], sets: list[np.ndarray]) -> Iterator[tuple]:
            size, groups = np.array([len(x) for x in sets]), Groups(len(ids))
            for i, common in overlaps(sets, sides):
                near = 100 * common >= percent * (size + size[i] - common)
                for j in np.flatnonzero(near & (common > 0)).tolist():
                    groups.join(i, j)
            return ((ids[i], ids[groups.find(i)]) for i in range(len(ids)) if groups.find(i) != i)

        def found() -> Iterator[tuple]:
            pair, held = None, ([], [], [])
            every = chain.from_iterable(zip(*(part.column(c).to_pylist() for c in ("pair", "doc_id", "side", "text")))
                                        for part in slices(batches, "text", 4_000_000))
            for key, doc, side, text in every:
                if key != pair:
                    if len(held[0]) > 1:
                        yield from links(*held)
                    pair, held = key, ([], [], [])
                for column, value in zip(held, (doc, side, shingles(text, hashes))):
                    column.append(value)
            if len(held[0]) > 1:
                yield from links(*held)

        edges = list(found())  # fewer than the rows that this task compared
        yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in edges],
                                         schema=pa.schema([("a", ready_type), ("b", ready_type)]))

    ready_type = pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()
    return ready.select("pair", "doc_id", "side", "text").mapInArrow(work, f"a {kind}, b {kind}")


def near_copies(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Texts are linked if their distinct five-word shingles overlap by at least ``percent`` of the union; a
    component has everything reachable through links, its smallest ``doc_id`` names it and is kept. A null,
    empty or blank text is linked with nothing. ``doc_id`` must be unique.
    """
    signed = materialize(text_signatures(docs), "signatures")
    sets = materialize(signed.filter("n_shingles > 0").groupBy("n_shingles", "sum", "mix")
                       .agg(F.min("doc_id").alias("first"), F.any_value("bands").alias("bands")), "sets")
    buckets = candidate_buckets(sets.select(F.col("first").alias("doc_id"), "bands"))
    groups = connected_components(verified_links(hub_pairs(buckets), docs, percent))
    links = materialize(verified_links(block_pairs(buckets, groups), docs, percent), "links")
    components = groups if links.isEmpty() else connected_components(
        links.union(groups.filter("node != component").select("node", "component")))
    first = F.coalesce("component", "first", "doc_id")
    return (signed.drop("bands").join(sets.drop("bands"), ["n_shingles", "sum", "mix"], "left")
            .join(components.withColumnRenamed("node", "first"), "first", "left")
            .select("doc_id", "n_shingles", first.alias("component_id"), (first == F.col("doc_id")).alias("kept")))
