"""Near copies among embedding vectors, by a pigeonhole join over blocks of rotated coordinates.

Two unit vectors of cosine c are sqrt(2 - 2c) apart. Cut into blocks, they can't be further apart in every block
than that block's share of the squared distance. So each block is joined by itself: vectors are filed in
cells along its first coordinates, visit the cells within reach, and are compared there, first in the
block and then in full. Large cells are cut into parts, and each pair of parts is a group of its own. A pair
of vectors counts in the first block in which it is close enough, so nothing has to be made distinct. Equal
vectors are one vector from the start, which counts for all of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import Groups, connected_components
from quarry.session import materialize, ship_package

BLOCKS = 4
PART = 6000   # vectors; a task compares two parts at a time
SLACK = 1e-5  # for rounding, where distances only select what is then checked exactly


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation, which spreads every difference evenly over the blocks."""
    return np.linalg.qr(np.random.default_rng(11).standard_normal((size, size)))[0]


def unit_rows(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def usable_vectors(vectors: DataFrame, vector: str = "embedding", group: str = "label") -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` of the rows that can be compared at all: label and all components finite, not all zero."""
    parts = F.col(vector).cast("array<double>")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select("vec_id", F.col(group).alias("label"), parts.alias("vector"))
            .filter(F.col("label").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0)))


def filed_vectors(usable: DataFrame, cosine: float, blocks: int) -> DataFrame:
    """A row for each block and cell that a vector visits: ``block``, ``cell``, ``home`` (whether it is filed there)."""

    def work(batches):
        for batch in batches:
            rows = []
            sizes = np.array([len(v) for v in batch.column("vector").to_pylist()]) if batch.num_rows else []
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                x = unit_rows(batch.column("vector").take(pa.array(at)))
                x = x / np.linalg.norm(x / np.abs(x).max(axis=1, keepdims=True), axis=1, keepdims=True) / np.abs(x).max(axis=1, keepdims=True)
                turned = x @ rotation(int(size))
                for b, columns in enumerate(np.array_split(np.arange(size), min(blocks, size))):
                    reach = np.sqrt((2 - 2 * cosine) * len(columns) / size) + SLACK
                    y = turned[:, columns[0]]
                    own = np.floor(y / (2 * reach)).astype(np.int64)
                    for step in (-1, 0, 1):
                        cell = own + step
                        near = (y + reach >= cell * 2 * reach) & (y - reach <= (cell + 1) * 2 * reach)
                        rows.append((at[near], np.full(near.sum(), b), cell[near] * 4096 + size, np.full(near.sum(), step == 0)))
            if rows:
                at, block, cell, home = (np.concatenate(c) for c in zip(*rows))
                at = pa.array(at)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), batch.column(2).take(at), pa.array(block),
                                                  pa.array(cell), pa.array(home), batch.column(3).take(at)],
                                                 names=["vec_id", "label", "vector", "block", "cell", "home", "copies"])

    kinds = dict(usable.dtypes)
    return usable.mapInArrow(work, f"vec_id {kinds['vec_id']}, label {kinds['label']}, vector array<double>, "
                                   "block bigint, cell bigint, home boolean, copies bigint")


def linked_vectors(filed: DataFrame, cosine: float, blocks: int) -> DataFrame:
    """``vec_id``, ``links`` found in one group of two parts, and ``root``, a vector it is connected to there."""
    cells = ["label", "block", "cell"]
    parts = materialize(filed.groupBy(*cells).agg(F.ceil(F.count("*") / PART).alias("parts")), "cell-parts")
    salted = filed.join(parts, cells).withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
    # A row at home meets the visitors of every part, and a visitor the rows at home of every part.
    every = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    homes = salted.filter("home").select(*cells, "vec_id", "vector", "copies", F.lit(True).alias("home"), F.col("part").alias("p"), F.explode(every).alias("q"))
    guests = salted.select(*cells, "vec_id", "vector", "copies", F.lit(False).alias("home"), F.explode(every).alias("p"), F.col("part").alias("q"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        home = table.column("home").to_numpy()
        ids, copies = (np.array(table.column(c).to_pylist()) for c in ("vec_id", "copies"))
        x = unit_rows(table.column("vector").combine_chunks())
        top = np.abs(x).max(axis=1, keepdims=True)
        x = x / top
        norm = np.sqrt((x * x).sum(axis=1))
        size, b = x.shape[1], table.column("block")[0].as_py()
        turned = (x / norm[:, None]) @ rotation(size)
        a, g = np.flatnonzero(home), np.flatnonzero(~home)
        _, node = np.unique(ids, return_inverse=True)
        links, groups = np.zeros(len(ids), np.int64), Groups(len(ids))
        one = {}
        for i, k in enumerate(node.tolist()):
            one.setdefault(k, i)
        shares = np.array_split(np.arange(size), min(blocks, size))
        for start in range(0, len(a), 256):
            mine = a[start:start + 256]
            close = None
            for k in range(b, -1, -1):  # near in this block, and in none before it
                u, v = turned[np.ix_(mine, shares[k])], turned[np.ix_(g, shares[k])]
                apart = (u * u).sum(1)[:, None] + (v * v).sum(1)[None, :] - 2 * u @ v.T
                within = apart <= (2 - 2 * cosine) * len(shares[k]) / size + SLACK
                close = within if close is None else close & ~within
                if not close.any():
                    break
            i, j = np.nonzero(close & (ids[mine][:, None] != ids[g][None, :]))
            i, j = mine[i], g[j]
            near = (x[i] * x[j]).sum(axis=1) / (norm[i] * norm[j]) >= cosine
            links += np.bincount(i[near], copies[j[near]], len(ids)).astype(np.int64)
            for p, q in zip(i[near].tolist(), j[near].tolist()):
                groups.join(one[node[p]], one[node[q]])
        roots = np.array([groups.find(one[k]) for k in node.tolist()], np.int64)
        told = np.flatnonzero((links > 0) | ((roots != np.arange(len(ids))) & ~home & (np.bincount(roots, minlength=len(ids))[roots] > 1)))
        kind = table.schema.field("vec_id").type
        return pa.table({"vec_id": pa.array(ids[told], kind), "links": pa.array(links[told]), "root": pa.array(ids[roots[told]], kind)})

    kind = dict(filed.dtypes)["vec_id"]
    return homes.union(guests).groupBy(*cells, "p", "q").applyInArrow(compare, f"vec_id {kind}, links bigint, root {kind}")


def near_vectors(vectors: DataFrame, cosine: float = 0.93, vector: str = "embedding", group: str = "label", blocks: int = BLOCKS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every vector.

    Vectors of one ``group`` value are linked from ``cosine`` on, computed in double precision. A null group, a null or
    zero vector, and one with a null or infinite component or NaN link with nothing; neither do vectors
    of different sizes. ``vec_id`` must be unique.
    """
    ship_package(vectors.sparkSession)
    usable = usable_vectors(vectors, vector, group)
    same = ["label", "print", "mix"]
    prints = materialize(usable.select("vec_id", "label", F.xxhash64("vector").alias("print"), F.xxhash64(F.lit(1), "vector").alias("mix")), "vector-prints")
    firsts = materialize(prints.groupBy(*same).agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "distinct-vectors")
    filed = filed_vectors(usable.join(firsts.select(F.col("first").alias("vec_id"), "copies"), "vec_id"), cosine, blocks)
    found = materialize(linked_vectors(filed, cosine, blocks), "vector-links")
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "first")
    counts = found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("links").alias("links"))
    classes = firsts.join(counts, "first", "left").join(components, "first", "left").select(
        *same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "vec_id")
    return (vectors.select("vec_id").join(prints.join(classes, same).drop(*same), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.cast("long").alias("component_id"),
                    (component == F.col("vec_id")).alias("kept")))
