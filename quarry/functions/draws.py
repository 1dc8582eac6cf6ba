"""Reproducible per-row random draws from a keyed hash.

``draw = int(first 8 hex digits of md5('<seed>:<k1>:<k2>...'), 16) / 2**32`` lies in [0, 1) and
depends only on the row's key, so splits and samples do not change with partitioning, retries or
engine, and can be recomputed in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_draw(seed, *keys) -> Column:
    """Uniform draw in [0, 1) from md5 of the seed and key columns joined by ':'."""
    parts = [F.lit(str(seed))]
    for k in keys:
        parts.append(F.lit(":"))
        parts.append(F.col(k).cast("string") if isinstance(k, str) else k.cast("string"))
    digest = F.md5(F.concat(*parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(4294967296.0)


def keyed_fold(seed, n_folds: int, *keys) -> Column:
    """Fold number 0..n_folds-1 as floor(n_folds * keyed_draw)."""
    return F.floor(F.lit(n_folds) * keyed_draw(seed, *keys)).cast("int")
