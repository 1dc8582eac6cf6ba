"""Gap-aware series operators against the worked examples and a NumPy brute force."""

import math

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quarry.functions.packed import pack, unpack
from quarry.operators import series as S
from quarry.plans import weather


def series_df(spark, rows, d):
    data = [("s%d" % i, "M", 2000 + i, "XX", [None if v is None else float(v) for v in vals])
            for i, vals in enumerate(rows)]
    return spark.createDataFrame(data, "station string, measurement string, year int, state string, day_values array<double>")


def test_covariance_example(spark):
    df = series_df(spark, [[1.0, 2.0], [3.0, None], [None, 6.0], [5.0, 4.0]], 2)
    parts = S.gram_partials(df, ["measurement"], ["station", "year"], d=2)
    cov = {(r["day_i"], r["day_j"]): r for r in S.covariance_table(parts, ["measurement"], d=2).collect()}
    assert math.isclose(cov[(1, 1)]["cov"], 8 / 3)
    assert math.isclose(cov[(1, 2)]["cov"], -1.0)
    assert cov[(1, 2)]["n_pairs"] == 2


def test_decompose_example(spark):
    df = series_df(spark, [[3.0, None, 5.0]], 3)
    u = [1 / math.sqrt(3)] * 3
    basis = spark.createDataFrame([("M", [1.0] * 3, [u])], "measurement string, mean array<double>, vectors array<array<double>>")
    r = S.decompose(df, ["station", "year"], ["measurement"], basis, 1, d=3).collect()[0]
    assert math.isclose(r["coeff_1"], 3.464102, rel_tol=1e-6)
    assert math.isclose(r["total_var"], 34.0)
    assert math.isclose(r["res_mean"], 20 / 34)
    assert math.isclose(r["res_1"], 0.2, rel_tol=1e-9)


def test_tail_bounds_example(spark):
    df = spark.createDataFrame([("M", float(v)) for v in range(1, 1001)], "measurement string, value double")
    r = S.tail_bounds(df, ["measurement"]).collect()[0]
    assert (r["low_100"], r["high_100"], r["low_1000"], r["high_1000"]) == (11.0, 991.0, 2.0, 1000.0)


def test_fourier_example(spark):
    t = np.arange(365)
    v1 = math.sqrt(2 / 365) * np.sin(2 * np.pi * t / 365)
    v5 = math.sqrt(2 / 365) * np.sin(2 * np.pi * 3 * t / 365)
    df = series_df(spark, [list(2 * v1 - 4 * v5)], 365)
    c = S.fourier_coefficients(df, ["station", "year"]).collect()[0]["coeffs"]
    assert np.allclose(c, [0, 2, 0, 0, 0, -4, 0, 0, 0], atol=1e-9)


def test_row_mean_example(spark):
    df = series_df(spark, [[1.0, None, 2.0, None, 3.0, 4.0, 5.0]], 7)
    assert df.select(S.row_mean(df, "day_values")).collect()[0][0] == 3.0


def test_pca_of_rank_two_mixes(spark):
    rng = np.random.default_rng(0)
    a, b = rng.normal(size=10), rng.normal(size=10)
    rows = [list(x * a + y * b) for x, y in rng.normal(size=(1000, 2))]
    df = series_df(spark, rows, 10)
    parts = S.gram_partials(df, ["measurement"], ["station", "year"], d=10)
    eig = sorted(r["eigenvalue"] for r in S.pca_table(parts, ["measurement"], 10, d=10).collect())
    assert sum(1 for e in eig if abs(e) > 1e-6 * max(eig)) == 2


def test_pack_unpack_round_trip(spark):
    df = series_df(spark, [[1.5, None, -2.0], [None, None, None]], 3)
    back = unpack(pack(df, "day_values", "float16"), "day_values", 3, "float16", count_col="n").collect()
    assert back[0]["day_values"] == [1.5, None, -2.0] and back[0]["n"] == 2
    assert back[1]["day_values"] == [None, None, None] and back[1]["n"] == 0


def brute(tiny):
    t = pq.read_table(f"{tiny}/weather_series.parquet").to_pandas().drop_duplicates(["station", "measurement", "year"])
    x = np.stack([np.frombuffer(b, dtype="<f2").astype(np.float64) for b in t["day_values"]])
    x[~np.isfinite(x)] = np.nan
    return t.reset_index(drop=True), x


def test_weather_statistics_match_numpy(spark, tiny):
    t, x = brute(tiny)
    prof = {(r["measurement"], r["day"]): r for r in weather.series_daily_profile(spark, tiny).collect()}
    mom = {r["measurement"]: r for r in weather.series_moments(spark, tiny).collect()}
    for meas in t["measurement"].unique():
        xm = x[(t["measurement"] == meas).to_numpy()]
        vals = xm[np.isfinite(xm)]
        assert mom[meas]["n_values"] == len(vals)
        assert math.isclose(mom[meas]["mean"], vals.mean(), rel_tol=1e-9)
        assert math.isclose(mom[meas]["stddev_pop"], vals.std(), rel_tol=1e-9)
        for day in (1, 100, 365):
            col = xm[:, day - 1]
            col = col[np.isfinite(col)]
            if len(col):
                r = prof[(meas, day)]
                assert r["ne_count"] == len(col) and math.isclose(r["mean"], col.mean(), rel_tol=1e-9)


def test_covariance_matches_numpy(spark, tiny):
    t, x = brute(tiny)
    meas = t["measurement"].iloc[0]
    xm = x[(t["measurement"] == meas).to_numpy()]
    m = np.isfinite(xm)
    z = np.where(m, xm, 0)
    O, NO = z.T @ z, m.T.astype(float) @ m
    mean = z.sum(0) / np.maximum(m.sum(0), 1)
    cov = weather.series_covariance(spark, tiny).filter(F.col("measurement") == meas)
    for r in cov.filter((F.col("day_i") <= 5) & (F.col("day_j") <= 40)).collect():
        i, j = r["day_i"] - 1, r["day_j"] - 1
        assert r["n_pairs"] == NO[i, j]
        if NO[i, j]:
            assert math.isclose(r["cov"], O[i, j] / NO[i, j] - mean[i] * mean[j], rel_tol=1e-9, abs_tol=1e-9)


def test_gap_distribution_and_row_mean(spark, tiny):
    t, x = brute(tiny)
    gaps = {(r["measurement"], r["gaps"]): r["n_series"] for r in weather.weather_gap_distribution(spark, tiny).collect()}
    assert sum(gaps.values()) == len(t)
    rm = {(r["station"], r["measurement"], r["year"]): r for r in weather.series_row_mean(spark, tiny).collect()}
    for k in range(0, len(t), max(1, len(t) // 20)):
        r = rm[(t["station"][k], t["measurement"][k], int(t["year"][k]))]
        obs = x[k][np.isfinite(x[k])]
        assert r["n_observed"] == len(obs)
        if len(obs):
            assert math.isclose(r["row_mean"], obs.mean(), rel_tol=1e-12)


def test_smooth_matches_numpy(spark, tiny):
    t, x = brute(tiny)
    sm = {(r["station"], r["measurement"], r["year"]): r["smoothed"] for r in weather.series_smooth(spark, tiny).collect()}
    k = 0
    got = sm[(t["station"][k], t["measurement"][k], int(t["year"][k]))]
    for i in (0, 10, 200, 364):
        w = x[k][max(0, i - 10): i + 11]
        w = w[np.isfinite(w)]
        assert (got[i] is None and len(w) == 0) or math.isclose(got[i], w.mean(), rel_tol=1e-12)


def test_decompose_keeps_series_without_observations(spark):
    df = series_df(spark, [[3.0, None, 5.0], [None, None, None]], 3)
    u = [1 / math.sqrt(3)] * 3
    basis = spark.createDataFrame([("M", [1.0] * 3, [u])], "measurement string, mean array<double>, vectors array<array<double>>")
    rows = {r["station"]: r for r in S.decompose(df, ["station", "year"], ["measurement"], basis, 1, d=3).collect()}
    empty = rows["s1"]
    assert empty["coeff_1"] == 0.0 and empty["total_var"] == 0.0 and empty["res_mean"] is None and empty["res_1"] is None
    rec = {r["station"]: r["reconstruction"] for r in S.reconstruct(df, ["station", "year"], ["measurement"], basis, d=3).collect()}
    assert rec["s1"] == [1.0, 1.0, 1.0]


def test_to_series_leap_years(spark):
    import datetime as dt
    rows = [(1, dt.date(2024, 2, 28), 1.0), (1, dt.date(2024, 2, 29), 9.0), (1, dt.date(2024, 3, 1), 3.0),
            (1, dt.date(2024, 3, 1), 5.0), (1, dt.date(2023, 12, 31), 2.0), (1, dt.date(2024, 12, 31), 7.0)]
    df = spark.createDataFrame(rows, "k long, day date, v double")
    got = {r["year"]: r for r in S.to_series(df, ["k"], "day", "v").collect()}
    y24 = got[2024]["day_values"]
    assert y24[58] == 1.0 and y24[59] == 4.0 and y24[364] == 7.0 and got[2024]["n_days"] == 3
    assert got[2023]["day_values"][364] == 2.0


def test_decompose_and_reconstruct_match_numpy(spark, tiny):
    t, x = brute(tiny)
    pca = weather.weather_pca_by_state(spark, tiny).collect()
    vectors = {}
    for r in sorted(pca, key=lambda r: r["component"]):
        vectors.setdefault((r["state"], r["measurement"]), []).append(r["vector"])
    got = {(r["station"], r["measurement"], r["year"]): r for r in weather.weather_decompose(spark, tiny).collect()}
    usable = np.isfinite(x).sum(axis=1) >= 365 - 50
    expected = 0
    for k, row in t.iterrows():
        u = vectors.get((row["state"], row["measurement"]))
        if u is None:
            continue
        expected += 1
        peers = x[((t["state"] == row["state"]) & (t["measurement"] == row["measurement"])).to_numpy() & usable]
        seen = np.isfinite(peers)
        m = np.where(seen, peers, 0).sum(axis=0) / np.maximum(seen.sum(axis=0), 1)
        d = np.where(np.isfinite(x[k]), x[k] - m, 0)
        r = got[(row["station"], row["measurement"], row["year"])]
        coeffs = np.array(u) @ d
        assert np.allclose([r[f"coeff_{j}"] for j in range(1, 6)], coeffs, atol=1e-6 * (1 + np.abs(d).sum()))
        assert math.isclose(r["total_var"], np.nansum(np.where(np.isfinite(x[k]), x[k], 0) ** 2), rel_tol=1e-9)
        if (d ** 2).sum() > 1e-6:
            left = np.where(np.isfinite(x[k]), d - coeffs @ np.array(u), 0)
            assert math.isclose(r["res_5"], (left ** 2).sum() / (d ** 2).sum(), rel_tol=1e-6, abs_tol=1e-9)
    assert len(got) == expected


def test_series_meet_their_group_in_one_exchange(spark):
    df = series_df(spark, [[3.0, None, 5.0], [1.0, 2.0, 3.0], [4.0, 4.0, 4.0]], 3)
    one = df.filter("station != 's2'").union(df.filter("station = 's2'").withColumn("measurement", F.lit("other")))
    basis = spark.createDataFrame([("M", [1.0] * 3, [[1.0, 0.0, 0.0]])], "measurement string, mean array<double>, vectors array<array<double>>")
    out = S.beside_groups(one, ["station", "year"], ["measurement"], basis, lambda x, mean, vectors: {"n": np.isfinite(x).sum(axis=1)},
                          {"n": "long"}, d=3, rows_per_task=1)
    assert sorted((r["station"], r["n"]) for r in out.collect()) == [("s0", 2), ("s1", 3)]  # s2 has no arrays
    assert out._jdf.queryExecution().sparkPlan().toString().count("RepartitionByExpression") <= 1
    assert out._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1


def test_station_map_matches_numpy(spark, tiny):
    t, x = brute(tiny)
    seen = np.isfinite(x)
    rows = {(r["station"], r["measurement"]): r for r in weather.weather_station_map(spark, tiny).collect()}
    keep = t[seen.any(axis=1)]
    assert len(rows) == len(keep.groupby(["station", "measurement"]))
    places = pq.read_table(f"{tiny}/stations.parquet").to_pandas().set_index("station")
    for (station, measurement), own in keep.groupby(["station", "measurement"]):
        r = rows[(station, measurement)]
        peers = (t["measurement"] == measurement).to_numpy()
        typical = np.where(seen[peers], x[peers], 0).sum(axis=0) / np.maximum(seen[peers].sum(axis=0), 1)
        n = seen[own.index].sum()
        assert r["n_series"] == len(own)
        assert math.isclose(r["mean_value"], np.where(seen[own.index], x[own.index], 0).sum() / n, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r["typical_value"], (seen[own.index] @ typical).sum() / n, rel_tol=1e-9, abs_tol=1e-9)
        if station in places.index:
            assert r["latitude"] == places.loc[station, "latitude"] and r["elevation"] != -999.9
        else:
            assert r["latitude"] is None and r["name"] is None


def test_factor_share_matches_numpy(spark):
    rng = np.random.default_rng(5)
    rows = [(f"g{i % 2}", f"s{rng.integers(4)}", int(rng.integers(3)), float(rng.normal())) for i in range(80)] + [("flat", "s0", 1, 2.0)] * 2
    df = spark.createDataFrame(rows, "grp string, station string, year int, v double")
    got = {(r["grp"], r["factor"]): r for r in S.factor_share(df, ["grp"], ["station", "year"], "v").collect()}
    assert len(got) == 6
    for (group, factor), r in got.items():
        own = [(row[1] if factor == "station" else row[2], row[3]) for row in rows if row[0] == group]
        values = np.array([v for _, v in own])
        levels = {level: np.array([v for x, v in own if x == level]) for level, _ in own}
        total = ((values - values.mean()) ** 2).sum()
        between = sum(len(v) * (v.mean() - values.mean()) ** 2 for v in levels.values())
        assert r["n_series"] == len(own)
        assert r["share"] is None if total == 0 else math.isclose(r["share"], between / total, rel_tol=1e-9)


def test_stored_statistics_match_numpy(spark, tiny):
    t, x = brute(tiny)
    rows = {r["measurement"]: r for r in weather.weather_statistics_job(spark, tiny).collect()}
    for measurement in t["measurement"].unique():
        own = x[(t["measurement"] == measurement).to_numpy()]
        seen, r = np.isfinite(own), rows[measurement]
        ordered = np.sort(own[seen])
        assert r["n_series"] == len(own) and r["n_values"] == seen.sum() and r["n_day_pairs"] == 365 * 366 // 2
        assert math.isclose(r["mean"], ordered.mean(), rel_tol=1e-9) and math.isclose(r["mean_gaps"], (~seen).sum(axis=1).mean(), rel_tol=1e-9)
        assert r["low_100"] == ordered[len(ordered) // 100]
        usable = own[(~seen).sum(axis=1) <= 50]
        if not len(usable):
            continue
        m = np.isfinite(usable).astype(float)
        z = np.where(m > 0, usable, 0)
        mean = z.sum(axis=0) / np.maximum(m.sum(axis=0), 1)
        pairs = m.T @ m
        cov = np.where(pairs > 0, z.T @ z / np.maximum(pairs, 1) - np.outer(mean, mean), 0)
        assert r["n_usable_series"] == len(usable) and math.isclose(r["eigenvalue_1"], np.linalg.eigvalsh(cov)[-1], rel_tol=1e-6, abs_tol=1e-6)


def test_series_meet_their_group_in_short_batches(spark):
    """However many series a group has, few are computed with at once."""
    series = spark.range(1200).select("id", F.lit("a").alias("g"), F.array(F.col("id").cast("double"), F.lit(1.0)).alias("day_values"))
    mean = spark.createDataFrame([("a", [0.0, 1.0])], "g string, mean array<double>")
    rows = S.beside_groups(series, ["id"], ["g"], mean, lambda x, mean: {"n": np.full(len(x), float(len(x))), "first": x[:, 0]},
                           {"n": "double", "first": "double"}, d=2).collect()
    assert len(rows) == 1200 and all(r["first"] == r["id"] for r in rows) and max(r["n"] for r in rows) <= 500


def test_packed_series_survive_being_cut_into_short_batches(spark):
    cells = spark.range(1200).select("id", F.when(F.col("id") % 7 != 0, F.array(F.col("id").cast("double"), F.lit(None).cast("double"))).alias("v")).coalesce(1)
    back = {r["id"]: r["v"] for r in unpack(pack(cells, "v", "float64"), "v", 2, "float64").collect()}
    assert back == {i: [float(i), None] if i % 7 else None for i in range(1200)}
