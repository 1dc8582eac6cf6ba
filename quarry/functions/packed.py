"""Packed numeric arrays in binary cells.

A series cell holds ``n`` little-endian numbers of one dtype (half-precision floats for the daily
weather series). Decoding runs once per Arrow batch with ``np.frombuffer`` inside ``mapInArrow``:
the binary column of a batch is one contiguous buffer, so a batch of equal-width cells is
reinterpreted without copying row by row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quarry.session import ship_package

_DTYPES = {"float16": "<f2", "int16": "<i2", "float32": "<f4", "float64": "<f8"}


def short_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that what is computed beside long arrays stays small."""
    for rb in batches:
        for at in range(0, rb.num_rows, rows):
            yield rb.slice(at, rows)


def _decode_binary(arr: pa.Array, n: int, dtype: str) -> tuple[pa.Array, pa.Array]:
    """Decode a binary Arrow array into (list<double> with NULL gaps, int32 observed counts)."""
    np_dtype = np.dtype(_DTYPES[dtype])
    width = n * np_dtype.itemsize
    arr = arr.cast(pa.large_binary()) if arr.type != pa.large_binary() else arr
    rows = len(arr)
    values = np.full((rows, n), np.nan, dtype=np.float64)
    row_ok = np.zeros(rows, dtype=bool)
    if rows:
        offsets = np.frombuffer(arr.buffers()[1], dtype=np.int64)[arr.offset: arr.offset + rows + 1]
        lengths = np.diff(offsets)
        valid = np.asarray(arr.is_valid())
        data = arr.buffers()[2]
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        if valid.all() and (lengths == width).all():
            start = offsets[0]
            block = raw[start: start + rows * width]
            values[:] = np.frombuffer(block.tobytes(), dtype=np_dtype).reshape(rows, n)
            row_ok[:] = True
        else:
            for i in range(rows):
                if valid[i] and lengths[i] == width:
                    cell = raw[offsets[i]: offsets[i + 1]].tobytes()
                    values[i] = np.frombuffer(cell, dtype=np_dtype)
                    row_ok[i] = True
    finite = np.isfinite(values)
    counts = finite.sum(axis=1).astype(np.int32)
    flat = pa.array(values.reshape(-1), type=pa.float64(), mask=~finite.reshape(-1))
    list_offsets = pa.array(np.arange(0, rows * n + 1, n, dtype=np.int32))
    lists = pa.ListArray.from_arrays(list_offsets, flat, mask=pa.array(~row_ok))
    return lists, pa.array(counts, mask=~row_ok)


def unpack(df: DataFrame, col: str, n: int, dtype: str = "float16", out: str | None = None,
           count_col: str | None = None) -> DataFrame:
    """Replace binary column ``col`` by ``array<double>`` of its ``n`` packed values.

    NaN and infinity become NULL entries (gaps). A cell of the wrong width becomes a NULL array.
    With ``count_col`` the number of non-NULL entries is added as an int column.
    ``dtype`` is required to be one of float16, int16, float32, float64.
    """
    if dtype not in _DTYPES:
        raise ValueError(f"unknown dtype {dtype!r}")
    out = out or col
    fields = []
    for f in df.schema.fields:
        if f.name == col:
            fields.append(T.StructField(out, T.ArrayType(T.DoubleType(), True), True))
        elif f.name not in (out, count_col):
            fields.append(f)
    if count_col:
        fields.append(T.StructField(count_col, T.IntegerType(), True))
    schema = T.StructType(fields)
    names = [f.name for f in fields]

    def decode(batches):
        for rb in short_batches(batches):
            lists, counts = _decode_binary(rb.column(rb.schema.get_field_index(col)), n, dtype)
            cols = []
            for name in names:
                if name == out:
                    cols.append(lists)
                elif name == count_col:
                    cols.append(counts)
                else:
                    cols.append(rb.column(rb.schema.get_field_index(name)))
            yield pa.RecordBatch.from_arrays(cols, names=names)

    ship_package(df.sparkSession)
    return df.mapInArrow(decode, schema)


def pack(df: DataFrame, col: str, dtype: str = "float16", out: str | None = None) -> DataFrame:
    """Inverse of :func:`unpack`: write ``array<double>`` cells as packed little-endian binary.

    NULL entries are written as NaN. Values outside the dtype's finite range raise an error
    instead of silently becoming infinity.
    """
    if dtype not in _DTYPES:
        raise ValueError(f"unknown dtype {dtype!r}")
    np_dtype = np.dtype(_DTYPES[dtype])
    out = out or col
    fields = [T.StructField(out, T.BinaryType(), True) if f.name == col else f
              for f in df.schema.fields if not (f.name == out and out != col)]
    schema = T.StructType(fields)
    names = [f.name for f in fields]

    def encode(batches):
        for rb in batches:
            lists = rb.column(rb.schema.get_field_index(col))
            cells = []
            for cell in lists.to_pylist():
                if cell is None:
                    cells.append(None)
                    continue
                vals = np.array([np.nan if v is None else v for v in cell], dtype=np.float64)
                if np_dtype.kind == "f":
                    finite = np.isfinite(vals)
                    if np.any(np.abs(vals[finite]) > np.finfo(np_dtype).max):
                        raise ValueError(f"value too large for {dtype}")
                cells.append(vals.astype(np_dtype).tobytes())
            cols = [pa.array(cells, pa.binary()) if name == out else rb.column(rb.schema.get_field_index(name))
                    for name in names]
            yield pa.RecordBatch.from_arrays(cols, names=names)

    ship_package(df.sparkSession)
    return df.mapInArrow(encode, schema)
