"""Quantile digests: small summaries of numbers that can be combined in any order.

A digest keeps every so many of the sorted values, each with the number of values it stands for, so that for
any limit the number of values below it is off by one part in a hundred at most. Combining digests adds up weights, and
so the errors in proportion: the bound holds for the whole whatever the order.
"""

from __future__ import annotations

import numpy as np

POINT = np.dtype([("value", "<f4"), ("weight", "<i8")])
STORED = np.dtype([("value", "<f4"), ("weight", "<u2")])
ERROR = 0.01
HELD = 256


def summarize(values: np.ndarray) -> bytes | None:
    """The digest of up to 65,535 finite numbers (as 32-bit floats); None without any."""
    n = len(values)
    if not n:
        return None
    step = 2 * int(ERROR * n) + 1  # its middle value stands for it
    starts = np.arange(0, n, step)
    sizes = np.minimum(step, n - starts)
    out = np.empty(len(starts), STORED)
    out["value"], out["weight"] = np.sort(values)[starts + sizes // 2], sizes
    return out.tobytes()


def combined(digests: list) -> np.ndarray:
    """One table of points, by value, from stored digests and such tables."""
    points = np.concatenate([np.frombuffer(d, STORED).astype(POINT) if isinstance(d, bytes) else d for d in digests])
    values, at = np.unique(points["value"], return_inverse=True)
    out = np.zeros(len(values), POINT)
    out["value"] = values
    np.add.at(out["weight"], at, points["weight"])
    return out


def new() -> list:
    return []


def add(state: list, digest: bytes) -> list:
    """Take up one stored digest; now and then all are combined, so the state stays small."""
    state.append(digest)
    return [combined(state)] if len(state) > HELD else state


def merge(a: list, b: list) -> list:
    return [combined(a + b)]


def quantiles(state: list, ps: list[float]) -> list[float]:
    """The number of values, then for each ``p`` the smallest value that ``p`` of them reach or stay below."""
    points = combined(state)
    upto = np.cumsum(points["weight"])
    at = np.searchsorted(upto, np.array(ps) * upto[-1] - 1e-9 * upto[-1])
    return [float(upto[-1]), *points["value"][np.minimum(at, len(points) - 1)].astype(float).tolist()]
