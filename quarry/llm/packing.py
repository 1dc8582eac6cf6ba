"""Packing documents into training sequences: lay all tokens end to end, then cut at fixed places.

Two passes and no exchange of tokens. The first encodes the documents and stores their ids with the
task that wrote them and their place among its tokens. A running sum over one total per task then
turns places in a task into places in the whole corpus, and the second pass cuts there. Only the last
sequence can need padding. A sequence that spans two files is put together from its boundary records.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.bpe import codec, read_vocabulary
from quarry.llm.words import slices
from quarry.session import scratch_path, ship_package

PIECES = ("start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
          "ids binary")


def token_runs(docs: DataFrame, separator: int = 0, vocabulary: str | None = None) -> DataFrame:
    """Each document's ids (little-endian unsigned 32-bit, ``separator`` last), with ``task`` and ``place`` in its tokens.

    Stored in the shared checkpoint folder, since both passes must see the same files.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spec = spark.sparkContext.broadcast(read_vocabulary(vocabulary))  # one vocabulary file, about 1.5 MB

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, place = TaskContext.get().partitionId(), 0
        with codec(spec.value) as own:
            for part in slices(batches, "text"):
                ids, counts = own.encode([t or "" for t in part.column("text").to_pylist()])
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, separator).astype("<u4")
                sizes = counts + 1
                ends = np.cumsum(sizes)
                offsets = np.concatenate([[0], ends * 4]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.full(len(sizes), task, np.int32)), pa.array(place + ends - sizes), pa.array(sizes),
                     pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])],
                    names=["doc_id", "task", "place", "size", "ids"])
                place += int(ends[-1])

    kind = dict(docs.dtypes)["doc_id"]
    path = scratch_path(spark, "token-runs")
    (docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, task int, place bigint, size bigint, ids binary")
     .write.option("compression", "zstd").parquet(path))
    return spark.read.parquet(path)


def pack_pieces(docs: DataFrame, length: int = 1024, separator: int = 0, vocabulary: str | None = None) -> DataFrame:
    """Cut all documents into sequences of ``length`` tokens; one row for each piece of a document.

    ``start`` and ``length`` place the piece in its document's ids, ``sequence_id`` and ``offset`` in
    the sequences; ``ids`` holds it and ``ids_crc32`` its checksum. A null or empty text gives the
    separator alone. An empty table gives no rows. Rows with equal ``doc_id`` are packed each by itself.
    """
    runs = token_runs(docs, separator, vocabulary)
    totals = runs.groupBy("task").agg(F.max(F.col("place") + F.col("size")).alias("total"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task of the first pass, however many documents there are.
    offsets = totals.select("task", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "ids", 4_000_000):
            places = part.column("place").to_numpy()
            rows: list[list] = [[] for _ in range(8)]
            for doc, place, ids in zip(part.column("doc_id").to_pylist(), places.tolist(), part.column("ids").to_pylist()):
                tokens, done = len(ids) // 4, 0
                while done < tokens:
                    sequence, offset = divmod(place + done, length)
                    size = min(tokens - done, length - offset)
                    piece = ids[4 * done:4 * (done + size)]
                    for column, value in zip(rows, (doc, done, size, zlib.crc32(piece), tokens, sequence, offset, piece)):
                        column.append(value)
                    done += size
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[0], part.column("doc_id").type), *(pa.array(r, pa.int64()) for r in rows[1:7]),
                 pa.array(rows[7], pa.binary())],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])

    placed = (runs.join(F.broadcast(offsets), "task")
              .select("doc_id", (F.col("place") + F.col("base")).alias("place"), "ids"))
    return placed.mapInArrow(cut, f"doc_id {dict(docs.dtypes)['doc_id']}, {PIECES}")


def pack_sequences(docs: DataFrame, length: int = 1024, separator: int = 0, vocabulary: str | None = None) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``ids`` (binary) and the ``doc_ids`` in them, in order.

    Pieces come in order, so each task puts whole sequences together as it goes. Only the first and last
    sequence of what a task reads can lack pieces; these boundary records are grouped.
    """
    pieces = pack_pieces(docs, length, separator, vocabulary).select("sequence_id", "offset", "ids", "doc_id")
    kind = dict(docs.dtypes)["doc_id"]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_type = None
        held: list[list] = []

        def batch() -> pa.RecordBatch:
            columns = [[p[0][0] for p in held], [p[0][1] for p in held], [b"".join(x[2] for x in p) for p in held],
                       [[x[3] for x in p] for p in held]]
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.list_(doc_type))
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              names=["sequence_id", "offset", "ids", "doc_ids"])

        for part in batches:
            doc_type = part.column("doc_id").type
            for row in zip(*(c.to_pylist() for c in part.columns)):
                if held and held[-1][0][0] == row[0]:
                    held[-1].append(row)
                else:
                    if len(held) > 2000:
                        last = held.pop()
                        yield batch()
                        held = [last]
                        if last[0][0] == row[0]:
                            last.append(row)
                            continue
                    held.append([row])
        if held:
            yield batch()

    parts = pieces.mapInArrow(gather, f"sequence_id bigint, offset bigint, ids binary, doc_ids array<{kind}>")
    whole = F.length("ids") == 4 * length
    ends = (parts.filter(~whole).groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids", "doc_ids"))).alias("parts"))
            .select("sequence_id", F.expr("aggregate(parts.ids, cast('' as binary), (a, b) -> concat(a, b))").alias("ids"),
                    F.flatten("parts.doc_ids").alias("doc_ids")))
    return parts.filter(whole).select("sequence_id", "ids", "doc_ids").union(ends)
