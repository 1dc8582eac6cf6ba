"""Mixing sources to target weights: how often each document is repeated so that sources take their shares.

Sizes are summed by source, each source gets a target, and its documents are repeated ``target / size``
times: as often as the whole part says, and once more with the rest as probability. That draw is seeded by
the document's id, so it falls the same way in every run and on every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import global_rank
from quarry.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Each source's draws are made with this many seeds; the one that comes nearest to its target counts.
SEEDS = 64
DRAWS = 1 << 20


def draw(key: Column, seed: int | Column) -> Column:
    """A number from 0 up to 1 for each key, the same whenever it is asked for."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.pmod(F.xxhash64(seed.cast("int"), key.cast("string")), F.lit(DRAWS)) / DRAWS


def source_targets(sources: DataFrame, most: float = 3.0) -> DataFrame:
    """Add ``target`` to rows with ``source_size`` and ``weight``: shares of the total size by weight.

    A source gets at most ``most`` times its size; what is over goes to the others by weight, until none is above.
    Each step only needs sums over all sources.
    """
    level, above = 0.0, -1
    while True:
        capped = F.col("source_size") * most <= F.col("weight") * F.lit(level)
        total, given, weights, n = sources.agg(
            F.sum("source_size"), F.sum(F.when(capped, F.col("source_size") * most).otherwise(0.0)),
            F.sum(F.when(~capped, F.col("weight")).otherwise(0.0)), F.count_if(capped)).first()
        if n == above or not weights:
            return sources.withColumn("target", F.least(F.col("source_size") * most, F.col("weight") * F.lit(level)))
        level, above = (total - given) / weights, n


def weights_by_order(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Add ``weight``: the given weights in turn over the sources by name, null last."""
    ranked = global_rank(sources, [F.col("source").asc_nulls_last()], name="place")
    return ranked.withColumn("weight", F.get(F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights)).cast("int"))).drop("place")


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` in words of every document, stored so that texts are read once."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return materialize(docs.select("doc_id", "source", words.alias("size")), "document-sizes")


def source_rates(sizes: DataFrame, weigh=weights_by_order, most: float = 3.0) -> DataFrame:
    """One row for each source: ``of`` (its name), ``source_size``, ``target``, ``rate`` of repetition and ``seed`` of its draws.

    Only whole documents are taken, so a source with few or very uneven ones can miss its target. Of ``SEEDS``
    ways to draw, each source uses the one that comes nearest.
    """
    sources = materialize(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = materialize(source_targets(weigh(sources), most).select(F.col("source").alias("of"), "source_size", "target", rate.alias("rate")),
                        "source-targets")
    rest = F.col("rate") - F.floor("rate")
    extra = [F.sum(F.when(draw(F.col("doc_id"), seed) < rest, F.col("size")).otherwise(0)) for seed in range(SEEDS)]
    drawn = (sizes.join(rates, F.col("source").eqNullSafe(F.col("of"))).groupBy("of", "source_size", "target", "rate")
             .agg(F.array(*extra).alias("extra")))
    misses = F.transform("extra", lambda taken, seed: F.struct(F.abs(taken - rest * F.col("source_size")), seed.alias("seed")))
    return materialize(drawn.select("of", "source_size", "target", "rate", F.array_min(misses)["seed"].alias("seed")), "source-rates")


def with_copies(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``copies``, how often each document is taken, and its source's columns of ``rates``."""
    once_more = draw(F.col("doc_id"), F.col("seed")) < F.col("rate") - F.floor("rate")
    return docs.join(rates, F.col("source").eqNullSafe(F.col("of"))).withColumn("copies", F.floor("rate") + once_more.cast("long"))


def repeats_by_source(docs: DataFrame, weigh=weights_by_order, most: float = 3.0) -> DataFrame:
    """``doc_id``, ``size`` in words, ``source_size``, ``target`` of its source, and ``copies`` for every document.

    ``weigh`` adds a ``weight`` to one row for each source (``source``, ``source_size``). A null source is a source of
    its own, a null text has no words, and rows with equal ids and sources are repeated equally often. No document is
    taken more than ``most`` times, rounded up. An empty table gives no rows.
    """
    sizes = document_sizes(docs)
    return with_copies(sizes, source_rates(sizes, weigh, most)).select("doc_id", "size", "source_size", "target", "copies")


def mix_sources(docs: DataFrame, weigh=weights_by_order, most: float = 3.0) -> DataFrame:
    """The documents themselves, each as often as :func:`repeats_by_source` says, with all their columns.

    Texts stay where they are read as long as the table of sources is small enough for Spark to send it around.
    """
    placed = with_copies(docs.select(F.struct("*").alias("row"), "doc_id", "source"), source_rates(document_sizes(docs), weigh, most))
    return placed.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")
