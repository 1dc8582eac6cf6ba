import datetime
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarry.operators import digest
from quarry.operators.relational import compare_versions
from quarry.plans.weather_climate import QUANTILES, weather_quantile_store
from quarry.plans.weather_feed import current_readings, weather_archive_changes, weather_feed_merge


def rows_of(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def decoded(cell):
    return tuple(float(v) if np.isfinite(v) else None for v in np.frombuffer(cell, "<f2"))


def plain_merge(folder):
    """The merged archive, reading by reading."""
    archive = {(r["station"], r["measurement"], r["year"]): (r["state"], decoded(r["day_values"])) for r in rows_of(folder, "weather_series")}
    states = {r["station"]: r["state"] for r in rows_of(folder, "stations")}
    holds = {}
    for r in rows_of(folder, "weather_readings"):
        value = None if r["value"] is None or math.isnan(r["value"]) else r["value"]
        day = (r["station"], r["measurement"], r["observed_at"].date())
        rank = (r["received_at"], value is not None, value or 0.0)
        if day not in holds or rank > holds[day][0]:
            holds[day] = rank, value
    merged = {key: [state, list(values), True, Counter()] for key, (state, values) in archive.items()}
    for (station, measurement, date), (_, value) in holds.items():
        if (date.month, date.day) == (2, 29):
            continue
        slot = (datetime.date(2001, date.month, date.day) - datetime.date(2001, 1, 1)).days
        row = merged.setdefault((station, measurement, date.year), [states.get(station), [None] * 365, False, Counter()])
        if value is not None:
            with np.errstate(over="ignore"):
                value = float(np.float16(value))
            value = value if math.isfinite(value) else None
        old = row[1][slot]
        row[3]["same" if old == value else "added" if old is None else "withdrawn" if value is None else "replaced"] += 1
        row[1][slot] = value
    return archive, merged


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merge_and_changes_equal_going_reading_by_reading(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    archive, merged = plain_merge(folder)
    got = {(r.station, r.measurement, r.year): r for r in weather_feed_merge(spark, folder).collect()}
    assert set(got) == set(merged)
    for key, (state, values, stored, effects) in merged.items():
        r = got[key]
        assert (r.state, list(r.day_values), r.in_archive) == (state, values, stored)
        assert (r.n_added, r.n_withdrawn, r.n_replaced, r.n_confirmed) == tuple(effects[e] for e in ("added", "withdrawn", "replaced", "same"))

    before = {(*key, state, values) for key, (state, values) in archive.items()}
    after = {(*key, row[0], tuple(row[1])) for key, row in merged.items()}
    expected = defaultdict(lambda: [0, 0, 0])
    for i, rows in enumerate((before & after, before - after, after - before)):
        for r in rows:
            expected[r[3], r[1]][i] += 1
    changes = {(r.state, r.measurement): [r.n_kept, r.n_removed, r.n_added] for r in weather_archive_changes(spark, folder).collect()}
    assert changes == expected


def test_last_received_reading_holds(spark):
    t = datetime.datetime
    rows = [(t(2024, 3, 1, 9), 1.0, t(2024, 3, 2)), (t(2024, 3, 1, 7), 3.0, t(2024, 3, 2)), (t(2024, 3, 1, 8), None, t(2024, 3, 2)),
            (t(2024, 2, 28), 5.0, t(2024, 3, 2)), (t(2024, 2, 28), math.nan, t(2024, 3, 3)), (t(2024, 2, 29), 9.0, t(2024, 3, 3))]
    readings = spark.createDataFrame([("s", "T", *r) for r in rows], "station string, measurement string, observed_at timestamp, value double, received_at timestamp")
    assert [sorted(map(tuple, r.days)) for r in current_readings(readings).collect()] == [[(58, None), (59, 3.0)]]


def test_versions_are_compared_by_whole_rows(spark):
    before = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    after = spark.createDataFrame([("y", 2), (None, 1)], "b string, a int")
    got = {tuple(r) for r in compare_versions(before, after).collect()}
    assert got == {(1, None, True, True), (2, "x", True, False), (2, "y", False, True)}


def within(values, p, found, error=digest.ERROR):
    """Whether ``found`` stands where ``p`` of the sorted values end, give or take the stated error."""
    n, slack = len(values), error * len(values) + 1
    low, high = (min(max(int(x), 1), n) for x in (math.floor(p * n - slack), math.ceil(p * n + slack)))
    return values[low - 1] <= found <= values[high - 1]


def test_digests_keep_their_bound_in_any_order():
    draw = np.random.default_rng(7)
    parts = [np.round(draw.gamma(1 + i % 5, 20, draw.integers(1, 366))).astype("<f4") for i in range(700)]
    whole = np.sort(np.concatenate(parts))
    for _ in range(3):
        states = [digest.new() for _ in range(9)]
        for i in draw.permutation(len(parts)):
            k = draw.integers(9)
            states[k] = digest.add(states[k], digest.summarize(parts[i]))
        state = states[0]
        for other in states[1:]:
            state = digest.merge(state, other)
        n, *found = digest.quantiles(state, [0.0, 0.01, 0.5, 0.9, 1.0])
        assert n == len(whole) and all(within(whole, p, v) for p, v in zip([0.0, 0.01, 0.5, 0.9, 1.0], found))
    assert digest.summarize(np.zeros(0)) is None and len(digest.summarize(np.arange(365.0))) < 365


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_summaries_answer_within_the_bound(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    values = defaultdict(list)
    for r in {(r["station"], r["measurement"], r["year"]): r for r in rows_of(folder, "weather_series")}.values():
        values[r["state"], r["measurement"], r["year"] // 10 * 10] += [v for v in decoded(r["day_values"]) if v is not None]
    values = {k: sorted(v) for k, v in values.items() if v}
    rows = weather_quantile_store(spark, folder).collect()
    assert len(rows) == len(QUANTILES) * len(values)
    for r in rows:
        own = values[r.state, r.measurement, r.decade]
        assert r.n_values == len(own) and within(own, r.p, r.value)
