"""Language identification by compression: the language whose sample text helps most to compress a text.

Each language is a raw-content zstandard dictionary cut from labelled texts. A text is compressed
with every dictionary, in short blocks so that the dictionary counts to its end, and the smallest
total wins. If the runner-up is nearly as small, the text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.words import slices
from quarry.session import ship_package

UNKNOWN = "und"
NO_LETTERS = regex.compile(r"[^\p{L}]+")
BLOCK = 4096
#: Greedy search with short matches: syllables count, and it is faster than the levels that find them.
SEARCH = {"window_log": 18, "hash_log": 17, "chain_log": 17, "search_log": 2, "min_match": 4,
          "strategy": zstandard.STRATEGY_GREEDY, "write_content_size": 0}


def letters_of(text: str) -> bytes:
    """The text's words in lower case; what digits, signs and capitals add says nothing about the language."""
    return NO_LETTERS.sub(" ", text.lower()).strip().encode("utf-8")


def sample_texts(labelled: DataFrame, texts: int = 60, longest: int = 8000) -> dict[str, bytes]:
    """A dictionary for each value of ``lang``, from ``texts`` different texts, of long ones the first ``longest`` characters.

    The texts are the first by a hash of their content, each once, however many rows carry them. So at most
    ``texts * longest`` characters for each language reach the driver, however many rows are labelled.
    """
    # From the first letter on, so that what is cut off a long text leaves some.
    excerpt = F.substring(F.regexp_replace("text", r"^[^\p{L}]++", ""), 1, longest)
    different = (labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
                 .groupBy("lang", F.xxhash64(excerpt).alias("h")).agg(F.min("doc_id").alias("doc_id")))
    first = Window.partitionBy("lang").orderBy("h")
    chosen = different.withColumn("r", F.row_number().over(first)).filter(F.col("r") <= texts).select("doc_id", "r")
    rows = labelled.join(F.broadcast(chosen), "doc_id").select("lang", "r", excerpt.alias("text")).collect()
    out: dict[str, list[bytes]] = {}
    for row in sorted(rows, key=lambda row: (row.lang, row.r)):
        out.setdefault(row.lang, []).append(letters_of(row.text))
    return {lang: b"\n".join(own) for lang, own in out.items()}


def judge_texts(docs: DataFrame, samples: dict[str, bytes], margin: float) -> DataFrame:
    """All columns of ``docs``, which must have ``text``, then ``_lang``, ``_score`` and ``_accepted``."""
    ship_package(docs.sparkSession)
    names = sorted(samples)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packers, search = [], zstandard.ZstdCompressionParameters(**SEARCH)
        for name in names:
            content = zstandard.ZstdCompressionDict(samples[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(compression_params=search)
            packers.append(zstandard.ZstdCompressor(dict_data=content, compression_params=search))
        for part in slices(batches, "text"):
            found = []
            for text in part.column("text").to_pylist():
                data = letters_of(text or "")
                if not data or not names:
                    found.append((UNKNOWN, 0.0, False))
                    continue
                blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
                sizes = np.array([sum(len(p.compress(b)) for b in blocks) for p in packers])
                order = np.argsort(sizes, kind="stable")
                best, next_best = sizes[order[0]], sizes[order[min(1, len(order) - 1)]]
                lead = (next_best - best) / next_best if len(order) > 1 else 1.0
                found.append((names[order[0]], float(1 - 0.5 * np.exp(-lead / 0.02)), bool(lead >= margin)))
            columns = [pa.array(x, kind) for x, kind in zip(zip(*found), (pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=[*part.schema.names, "_lang", "_score", "_accepted"])

    schema = T.StructType([*docs.schema.fields, T.StructField("_lang", T.StringType()), T.StructField("_score", T.DoubleType()),
                           T.StructField("_accepted", T.BooleanType())])
    return docs.mapInArrow(work, schema)


def identify_languages(docs: DataFrame, samples: dict[str, bytes], margin: float = 0.005) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``accepted`` for every document.

    ``score`` is 0.5 if two languages fit alike and nears 1 as the best one leads. ``accepted`` is
    false where its lead is below the part ``margin`` of the runner-up's size. A text that is null or
    without letters is ``und`` with score 0, and so is every text if there are no samples.
    """
    return judge_texts(docs.select("doc_id", "text"), samples, margin).selectExpr(
        "doc_id", "_lang as lang_pred", "_score as score", "_accepted as accepted")


def with_clear_language(docs: DataFrame, samples: dict[str, bytes], margin: float = 0.005) -> DataFrame:
    """The documents whose language is accepted, with all their columns."""
    return judge_texts(docs, samples, margin).filter("_accepted").select(*docs.columns)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning, to measure accuracy: a quarter of them, by their id."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def learned_languages(docs: DataFrame) -> dict[str, bytes]:
    """Samples for each language from the documents that are not held out."""
    return sample_texts(docs.filter(~held_out(F.col("doc_id"))))
