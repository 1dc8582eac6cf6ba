"""Fixed-length series with gaps: statistics, gap-aware covariance, PCA and decomposition.

A series is one row with key columns and ``array<double>`` of length ``d`` whose NULL entries are
gaps. Position-wise statistics run on the long form (one row per observed position), which Spark
aggregates with partial, map-side combining. Projections on a group's own arrays are matrix products
over batches of whole series. The d x d covariance is accumulated as dense Gram
matrices inside tasks (NumPy over Arrow batches) and summed across tasks by Spark; eigen-
decompositions run once per group on its d x d matrix. No step gathers series rows of a group
into one task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.packed import short_batches
from quarry.operators.ordering import ordered_scan
from quarry.session import materialize, ship_package

#: Up to so many groups, a table with one short row for each is broadcast (a few megabytes).
FEW_GROUPS = 100_000


def observed_count(arr: Column) -> Column:
    return F.size(F.filter(arr, lambda x: x.isNotNull()))


def long_form(df: DataFrame, keys: list[str], col: str = "day_values", pos: str = "day",
              value: str = "value") -> DataFrame:
    """One row per observed position: keys, 1-based ``pos`` and ``value``. Gaps give no row."""
    return (df.select(*keys, F.posexplode(col).alias("_p", value))
            .filter(F.col(value).isNotNull())
            .select(*keys, (F.col("_p") + 1).cast("int").alias(pos), value))


def row_mean(df: DataFrame, col: str = "day_values") -> Column:
    """Mean of the observed entries; NULL when none is observed."""
    obs = F.filter(col, lambda x: x.isNotNull())
    total = F.aggregate(obs, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(obs) > 0, total / F.size(obs))


def moments(long_df: DataFrame, by: list[str], value: str = "value") -> DataFrame:
    """Count, mean and population standard deviation of all observed values per group."""
    return long_df.groupBy(*by).agg(F.count(value).alias("n_values"), F.avg(value).alias("mean"),
                                    F.stddev_pop(value).alias("stddev_pop"))


def daily_profile(long_df: DataFrame, by: list[str], pos: str = "day", value: str = "value") -> DataFrame:
    """Per group and position: sum, count, mean, population variance, mean -/+ one stddev."""
    agg = long_df.groupBy(*by, pos).agg(F.sum(value).alias("e_sum"), F.count(value).alias("ne_count"),
                                        F.var_pop(value).alias("var_pop"))
    mean = F.col("e_sum") / F.col("ne_count")
    std = F.sqrt(F.col("var_pop"))
    return agg.select(*by, pos, "e_sum", "ne_count", mean.alias("mean"), "var_pop",
                      (mean - std).alias("mean_minus_std"), (mean + std).alias("mean_plus_std"))


def tail_bounds(long_df: DataFrame, by: list[str], value: str = "value", ps=(100, 1000)) -> DataFrame:
    """Exact order statistics S[L] and S[n-L] with L = floor(n/p) of the sorted values of each group.

    High is the maximum when L = 0. Values are counted per distinct value first, then cumulative
    counts come from a range-partitioned scan, so no task holds a whole group.
    """
    counts = long_df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    scanned = ordered_scan(counts, [F.col(value).asc()], group_cols=by, sums=["_c"])
    totals = counts.groupBy(*by).agg(F.sum("_c").alias("n_values"))
    j = scanned.join(totals, by)
    aggs = [F.first("n_values").alias("n_values")]
    for p in ps:
        L = F.floor(F.col("n_values") / p)
        aggs.append(F.min(F.when(F.col("cum__c") >= L + 1, F.col(value))).alias(f"low_{p}"))
        aggs.append(F.min(F.when(F.col("cum__c") >= F.col("n_values") - L + 1, F.col(value))).alias(f"_hi_{p}"))
        aggs.append(F.floor(F.first("n_values") / p).alias(f"_L_{p}"))
    aggs.append(F.max(value).alias("_max"))
    out = j.groupBy(*by).agg(*aggs)
    cols = [*by, F.col("n_values").cast("long").alias("n_values")]
    for p in ps:
        cols += [F.col(f"low_{p}"), F.when(F.col(f"_L_{p}") == 0, F.col("_max")).otherwise(F.col(f"_hi_{p}")).alias(f"high_{p}")]
    return out.select(*cols)


def group_salts(df: DataFrame, group_cols: list[str], rows_per_task: int) -> DataFrame:
    """Each group with ``_salts``, the number of tasks to spread its rows over.

    Joining a broadcast table leaves the series where they are until they are exchanged by group and salt.
    """
    salts = materialize(df.groupBy(*group_cols).agg(F.ceil(F.count(F.lit(1)) / rows_per_task).alias("_salts")), "group-salts")
    return F.broadcast(salts) if salts.count() <= FEW_GROUPS else salts


def series_matrix(arr: pa.Array, d: int) -> tuple[np.ndarray, np.ndarray]:
    """An Arrow column of series as rows of a matrix with NaN for gaps, and which of them have ``d`` entries (others are all NaN)."""
    ok = np.asarray(pc.and_(pc.is_valid(arr), pc.fill_null(pc.equal(pc.list_value_length(arr), d), False)).to_numpy(zero_copy_only=False), bool)
    x = np.full((len(arr), d), np.nan)
    if ok.any():
        x[ok] = arr.filter(pa.array(ok)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, d)
    return x, ok


def _salted(df: DataFrame, group_cols: list[str], salt_keys: list[str], rows_per_task: int,
            size_source: DataFrame | None = None) -> DataFrame:
    """Spread each group over ceil(rows / rows_per_task) salts so no task holds a hot group.

    Group sizes come from ``size_source`` when given (any table with one row per series and the
    group columns, such as the key columns of the stored table), so the series themselves are not
    computed twice. The sizes only choose salt counts and may overestimate.
    """
    sized = df.join(group_salts(size_source if size_source is not None else df, group_cols, rows_per_task), group_cols, "left")
    salt = F.pmod(F.xxhash64(*[F.col(k) for k in salt_keys]), F.col("_salts"))
    return sized.withColumn("_salt", salt).drop("_salts")


def gram_partials(df: DataFrame, group_cols: list[str], salt_keys: list[str], col: str = "day_values",
                  d: int = 365, rows_per_task: int = 200_000, size_source: DataFrame | None = None) -> DataFrame:
    """Per group, summed over its series: O = Z'Z, NO = M'M, E = column sums, NE = column counts.

    Z is the zero-filled batch of series and M its 0/1 observation mask. Rows are exchanged by
    (group, salt), each task accumulates the dense matrices of its runs with NumPy, and Spark sums
    the salts per (group, position) with a vector aggregate. Output: one row per group and
    0-based position ``i`` with arrays ``o`` and ``no`` (row i of O and NO), ``e``, ``ne`` and
    ``n_series``.
    """
    spark = df.sparkSession
    ship_package(spark)
    salted = _salted(df.select(*group_cols, *salt_keys, col), group_cols, salt_keys, rows_per_task, size_source)
    run_keys = [*group_cols, "_salt"]
    # no explicit count: adaptive execution may coalesce small partitions of this exchange
    staged = (salted.repartition(*[F.col(c) for c in run_keys])
              .sortWithinPartitions(*run_keys).select(*run_keys, col))
    key_fields = [f for f in staged.schema.fields if f.name in run_keys]
    out_schema = T.StructType(key_fields + [
        T.StructField("i", T.IntegerType(), False),
        T.StructField("o", T.ArrayType(T.DoubleType(), False), False),
        T.StructField("no", T.ArrayType(T.DoubleType(), False), False),
        T.StructField("e", T.DoubleType(), False),
        T.StructField("ne", T.DoubleType(), False),
        T.StructField("n_series", T.LongType(), False),
    ])

    def accumulate(batches):
        current, acc = None, None
        for rb in short_batches(batches):
            x, ok = series_matrix(rb.column(col), d)
            keys_df = rb.select(run_keys).to_pandas()
            tuples = list(keys_df.itertuples(index=False, name=None))
            # rows arrive sorted by run key: split the batch into runs
            starts = [0] + [k for k in range(1, len(tuples)) if tuples[k] != tuples[k - 1]] + [len(tuples)]
            for a, b in zip(starts[:-1], starts[1:]):
                key = tuples[a]
                if key != current:
                    if current is not None:
                        yield _emit_batch(current, acc, run_keys, d, out_schema)
                    current = key
                    acc = [np.zeros((d, d)), np.zeros((d, d)), np.zeros(d), np.zeros(d), 0]
                sel = ok[a:b]
                xs = x[a:b][sel]
                if len(xs) == 0:
                    continue
                m = np.isfinite(xs)
                z = np.where(m, xs, 0.0)
                mf = m.astype(np.float64)
                acc[0] += z.T @ z
                acc[1] += mf.T @ mf
                acc[2] += z.sum(axis=0)
                acc[3] += mf.sum(axis=0)
                acc[4] += len(xs)
        if current is not None:
            yield _emit_batch(current, acc, run_keys, d, out_schema)

    partial = staged.mapInArrow(accumulate, out_schema)
    summed = (partial.select(*group_cols, "i", array_to_vector("o").alias("o"), array_to_vector("no").alias("no"),
                             "e", "ne", "n_series")
              .groupBy(*group_cols, "i")
              .agg(Summarizer.sum(F.col("o")).alias("o"), Summarizer.sum(F.col("no")).alias("no"),
                   F.sum("e").alias("e"), F.sum("ne").alias("ne"), F.sum("n_series").alias("n_series")))
    return summed.select(*group_cols, "i", vector_to_array("o").alias("o"), vector_to_array("no").alias("no"),
                         "e", "ne", "n_series")


def _emit_batch(key, acc, run_keys, d, schema: T.StructType) -> pa.RecordBatch:
    zz, mm, e, ne, n = acc
    arrays = []
    for f in schema.fields:
        if f.name in run_keys:
            v = key[run_keys.index(f.name)]
            arrays.append(pa.array([v] * d, type=_arrow_type(f.dataType)))
        elif f.name == "i":
            arrays.append(pa.array(np.arange(d, dtype=np.int32)))
        elif f.name == "o":
            arrays.append(pa.ListArray.from_arrays(pa.array(np.arange(0, d * d + 1, d, dtype=np.int32)),
                                                   pa.array(zz.reshape(-1))))
        elif f.name == "no":
            arrays.append(pa.ListArray.from_arrays(pa.array(np.arange(0, d * d + 1, d, dtype=np.int32)),
                                                   pa.array(mm.reshape(-1))))
        elif f.name == "e":
            arrays.append(pa.array(e))
        elif f.name == "ne":
            arrays.append(pa.array(ne))
        elif f.name == "n_series":
            ns = np.zeros(d, dtype=np.int64)
            ns[0] = n
            arrays.append(pa.array(ns))
    return pa.RecordBatch.from_arrays(arrays, names=[f.name for f in schema.fields])


def _arrow_type(dt):
    return {T.StringType: pa.string(), T.IntegerType: pa.int32(), T.LongType: pa.int64(),
            T.DoubleType: pa.float64()}[type(dt)]


def _cov_from_rows(pdf: pd.DataFrame, d: int):
    pdf = pdf.sort_values("i")
    o = np.zeros((d, d))
    no = np.zeros((d, d))
    e = np.zeros(d)
    ne = np.zeros(d)
    idx = pdf["i"].to_numpy()
    o[idx] = np.stack(pdf["o"].to_numpy())
    no[idx] = np.stack(pdf["no"].to_numpy())
    e[idx] = pdf["e"].to_numpy()
    ne[idx] = pdf["ne"].to_numpy()
    with np.errstate(invalid="ignore", divide="ignore"):
        mean = np.where(ne > 0, e / np.where(ne > 0, ne, 1), np.nan)
        cov = o / np.where(no > 0, no, 1) - np.outer(np.nan_to_num(mean), np.nan_to_num(mean))
    cov[no == 0] = np.nan
    return mean, cov, no, int(pdf["n_series"].sum())


def covariance_table(partials: DataFrame, group_cols: list[str], d: int = 365) -> DataFrame:
    """Long covariance per group: one row per (day_i <= day_j), 1-based, with n_pairs and cov.

    cov = O/NO - Mean[i]*Mean[j], Mean from every series observing that day; NULL where NO is 0.
    """
    key_fields = [f for f in partials.schema.fields if f.name in group_cols]
    schema = T.StructType(key_fields + [T.StructField("day_i", T.IntegerType()), T.StructField("day_j", T.IntegerType()),
                                        T.StructField("n_pairs", T.LongType()), T.StructField("cov", T.DoubleType())])
    iu, ju = np.triu_indices(d)

    def per_group(key, pdf):
        mean, cov, no, _ = _cov_from_rows(pdf, d)
        vals = cov[iu, ju]
        out = pd.DataFrame({"day_i": (iu + 1).astype(np.int32), "day_j": (ju + 1).astype(np.int32),
                            "n_pairs": no[iu, ju].astype(np.int64), "cov": np.where(np.isnan(vals), None, vals)})
        for name, v in zip(group_cols, key):
            out.insert(len(out.columns) - 4, name, v)
        return out[[f.name for f in schema.fields]]

    return partials.groupBy(*group_cols).applyInPandas(per_group, schema)


def pca_table(partials: DataFrame, group_cols: list[str], k: int, d: int = 365) -> DataFrame:
    """Eigen-decomposition of each group's gap-aware covariance (0 where no series observes a pair).

    One row per group and component 1..k: eigenvalue (descending), explained (running sum of
    eigenvalues over the trace; may exceed 1 because eigenvalues can be negative), the unit vector
    with its largest-magnitude entry positive, the group's ``mean`` series (NULL where unobserved),
    ``trace`` and ``n_series``.
    """
    key_fields = [f for f in partials.schema.fields if f.name in group_cols]
    schema = T.StructType(key_fields + [
        T.StructField("component", T.IntegerType()), T.StructField("n_series", T.LongType()),
        T.StructField("eigenvalue", T.DoubleType()), T.StructField("explained", T.DoubleType()),
        T.StructField("trace", T.DoubleType()),
        T.StructField("vector", T.ArrayType(T.DoubleType())), T.StructField("mean", T.ArrayType(T.DoubleType()))])

    def per_group(key, pdf):
        mean, cov, _, n = _cov_from_rows(pdf, d)
        c = np.nan_to_num(cov)
        c = (c + c.T) / 2
        w, v = np.linalg.eigh(c)
        order = np.argsort(-w, kind="stable")
        w, v = w[order], v[:, order]
        trace = float(np.trace(c))
        rows = []
        mean_list = [None if np.isnan(x) else float(x) for x in mean]
        for comp in range(min(k, d)):
            vec = v[:, comp]
            if vec[np.argmax(np.abs(vec))] < 0:
                vec = -vec
            expl = float(np.sum(w[: comp + 1]) / trace) if trace != 0 else None
            rows.append((*key, comp + 1, n, float(w[comp]), expl, trace, vec.tolist(), mean_list))
        return pd.DataFrame(rows, columns=[f.name for f in schema.fields])

    return partials.groupBy(*group_cols).applyInPandas(per_group, schema)


def beside_groups(series: DataFrame, keys: list[str], group_cols: list[str], arrays: DataFrame, compute, added: dict[str, str],
                  col: str = "day_values", d: int = 365, rows_per_task: int = 200_000, size_source: DataFrame | None = None) -> DataFrame:
    """Keys and group of each series, then the columns ``added`` (name to type) that ``compute`` makes of it and its group's arrays.

    ``arrays`` holds one row per group. Both sides are exchanged once, by group and salt, and merged in order:
    a group's arrays come first, then its series. ``compute`` gets a matrix of series with NaN for gaps and the
    arrays by name (None for NULL); it returns an array or matrix with a row for each series, NaN for NULL, for
    each added column. Series of a NULL group, or of a group without a row in ``arrays``, give no row.
    """
    ship_package(series.sparkSession)
    names = keys + [c for c in group_cols if c not in keys]
    given = [c for c in arrays.columns if c not in group_cols]
    run_keys = [*group_cols, "_salt"]
    salts = group_salts(size_source if size_source is not None else series, group_cols, rows_per_task)
    salt = F.pmod(F.xxhash64(*keys), F.col("_salts"))
    rows = series.join(salts, group_cols).select(*names, salt.alias("_salt"), col, F.lit(True).alias("_series"))
    firsts = arrays.join(salts, group_cols).select(*arrays.columns, F.explode(F.sequence(F.lit(0).cast("long"), F.col("_salts") - 1)).alias("_salt"),
                                                   F.lit(False).alias("_series"))
    merged = (rows.unionByName(firsts, allowMissingColumns=True).repartition(*run_keys)
              .sortWithinPartitions(*run_keys, "_series"))
    fields = [series.schema[c] for c in names]

    def walk(batches):
        current, beside = None, None
        for rb in short_batches(batches):
            x, _ = series_matrix(rb.column(col), d)
            is_series = rb.column("_series").to_numpy(zero_copy_only=False)
            groups = rb.select(run_keys).to_pandas()
            edges = [*np.flatnonzero((groups != groups.shift()).any(axis=1)), rb.num_rows]
            made = []
            for a, b in zip(edges[:-1], edges[1:]):
                group = tuple(groups.iloc[a])
                if group != current:
                    current, beside = group, None
                if not is_series[a]:
                    values = {name: rb.column(name)[a].as_py() for name in given}
                    beside = {name: None if v is None else np.array(v, np.float64) for name, v in values.items()}
                    a += 1
                if beside is not None and a < b:
                    out = compute(x[a:b], **beside)
                    made.append(pa.RecordBatch.from_arrays([*(rb.column(c).slice(a, b - a) for c in names), *(_column(out[c]) for c in added)],
                                                           names=[*names, *added]))
            if made:
                yield pa.concat_batches(made)

    extra = T.StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in added.items()))
    return merged.mapInArrow(walk, T.StructType([*fields, *extra.fields]))


def _column(x: np.ndarray) -> pa.Array:
    """Numbers, or a list of numbers for each row of a matrix, with NULL for NaN."""
    flat = pa.array(x.reshape(-1), from_pandas=True)
    return flat if x.ndim == 1 else pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32)), flat)


def mean_by_position(series: DataFrame, by: list[str], col: str = "day_values", name: str = "typical") -> DataFrame:
    """One row per group: the mean of each position over the series that observe it, NULL where none does."""
    filled = F.transform(col, lambda x: F.coalesce(x, F.lit(0.0)))
    seen = F.transform(col, lambda x: x.isNotNull().cast("double"))
    sums = series.filter(F.col(col).isNotNull()).groupBy(*by).agg(Summarizer.sum(array_to_vector(filled)).alias("_sum"),
                                                                 Summarizer.sum(array_to_vector(seen)).alias("_n"))
    mean = F.zip_with(vector_to_array("_sum"), vector_to_array("_n"), lambda total, n: F.when(n > 0, total / n))
    return sums.select(*by, mean.alias(name))


def basis(pca: DataFrame, group_cols: list[str], k: int) -> DataFrame:
    """One row per group with its ``mean`` and ``vectors``, the first ``k`` eigenvectors of :func:`pca_table`."""
    ordered = F.sort_array(F.collect_list(F.struct("component", "vector")))
    return pca.filter(F.col("component") <= k).groupBy(*group_cols).agg(F.first("mean").alias("mean"), ordered["vector"].alias("vectors"))


def deviations(x: np.ndarray, mean: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each series minus the mean (0 on gaps and where the mean is unknown), and its coefficients on the vectors."""
    apart = np.where(np.isfinite(x), x - np.nan_to_num(mean), 0.0)
    return apart, apart @ vectors.T


def decompose(series: DataFrame, keys: list[str], group_cols: list[str], basis: DataFrame, k: int,
              col: str = "day_values", d: int = 365, size_source: DataFrame | None = None) -> DataFrame:
    """Coefficients and residual energy shares of each series on its group's mean and vectors (see :func:`basis`).

    With d = x - m on observed days (0 on gaps): coeff_j = sum d*U_j; total_var = sum x^2;
    res_mean = sum d^2 / total_var; res_j = sum over observed days of (d - sum_{l<=j} coeff_l U_l)^2
    / sum d^2; NULL on a zero denominator. Series of groups without a basis give no row. ``series``
    holds one row per series (deduplicate before calling).
    """
    def shares(x, mean, vectors):
        seen = np.isfinite(x)
        rest, coeffs = deviations(x, mean, vectors)
        total, energy = (np.where(seen, x, 0.0) ** 2).sum(axis=1), (rest ** 2).sum(axis=1)
        out = {f"coeff_{j + 1}": coeffs[:, j] for j in range(k)} | {"total_var": total}
        with np.errstate(invalid="ignore", divide="ignore"):
            out["res_mean"] = np.where(total != 0, energy / total, np.nan)
            for j in range(k):
                rest = rest - np.where(seen, coeffs[:, j, None] * vectors[j], 0.0)
                out[f"res_{j + 1}"] = np.where(energy != 0, (rest ** 2).sum(axis=1) / energy, np.nan)
        return out

    columns = [*(f"coeff_{j}" for j in range(1, k + 1)), "total_var", "res_mean", *(f"res_{j}" for j in range(1, k + 1))]
    return beside_groups(series, keys, group_cols, basis, shares, dict.fromkeys(columns, "double"), col, d, size_source=size_source)


def fourier_coefficients(series: DataFrame, keys: list[str], harmonics: int = 4, d: int = 365,
                         col: str = "day_values") -> DataFrame:
    """Projection on the orthonormal Fourier basis: 1/sqrt(d), then sqrt(2/d) sin and cos per harmonic. Gaps count as 0."""
    ship_package(series.sparkSession)
    angles = 2 * math.pi * np.arange(d) / d
    waves = [math.sqrt(2 / d) * wave(h * angles) for h in range(1, harmonics + 1) for wave in (np.sin, np.cos)]
    terms = np.stack([np.full(d, 1 / math.sqrt(d)), *waves])

    @F.arrow_udf("array<double>")
    def project(values: pa.Array) -> pa.Array:
        return _column(np.nan_to_num(series_matrix(values, d)[0]) @ terms.T)

    return series.select(*keys, project(col).alias("coeffs"))


def smooth(col: Column, half_width: int = 10, d: int = 365) -> Column:
    """Centred mean over observed entries within +-half_width positions, cut at the ends; NULL if none."""
    def at(i):
        lo = F.greatest(i - half_width, F.lit(1))
        hi = F.least(i + half_width, F.lit(d))
        window = F.filter(F.slice(col, lo, hi - lo + 1), lambda x: x.isNotNull())
        total = F.aggregate(window, F.lit(0.0), lambda acc, x: acc + x)
        return F.when(F.size(window) > 0, total / F.size(window))
    return F.transform(F.sequence(F.lit(1), F.lit(d)), at)


def reconstruct(series: DataFrame, keys: list[str], group_cols: list[str], basis: DataFrame,
                d: int = 365, col: str = "day_values", size_source: DataFrame | None = None) -> DataFrame:
    """m + sum of coeff_j U_j at every position, over all vectors of the basis, coefficients as in :func:`decompose`."""
    def rebuilt(x, mean, vectors):
        return {"reconstruction": np.nan_to_num(mean) + deviations(x, mean, vectors)[1] @ vectors}

    return beside_groups(series, keys, group_cols, basis, rebuilt, {"reconstruction": "array<double>"}, col, d, size_source=size_source)


def factor_share(df: DataFrame, by: list[str], factors: list[str], value: str) -> DataFrame:
    """Between-group over total sum of squares of ``value`` per group in ``by`` for each factor.

    One aggregate with grouping sets gives count, mean and population variance per factor level;
    then SSB = sum n_l (m_l - m)^2 and SST = SSB + sum n_l var_l per group. One row per group and
    factor with n_series and share (NULL when SST is 0). The input is scanned once.
    """
    level = F.coalesce(*[F.col(f).cast("string") for f in factors])
    sets = [[*by, f] for f in factors]
    stats = (df.groupingSets(sets, *by, *factors)
             .agg(F.count(value).alias("_n"), F.avg(value).alias("_m"), F.var_pop(value).alias("_v"),
                  F.grouping_id().alias("_gid")))
    # grouping_id has one bit per grouping column; the factor left in each set identifies it
    names = F.lit(None).cast("string")
    n_cols = len(by) + len(factors)
    for i, f in enumerate(factors):
        mask = sum(1 << (n_cols - 1 - (len(by) + j)) for j in range(len(factors)) if j != i)
        names = F.when(F.col("_gid") == mask, F.lit(f)).otherwise(names)
    stats = stats.withColumn("factor", names)
    # level statistics are small (one row per factor level), so the group totals come from a window
    w = Window.partitionBy(*by, "factor")
    j = stats.withColumn("n_series", F.sum("_n").over(w)).withColumn(
        "_mu", F.sum(F.col("_n") * F.col("_m")).over(w) / F.col("n_series"))
    dev = F.col("_m") - F.col("_mu")
    out = j.groupBy(*by, "factor").agg(
        F.first("n_series").alias("n_series"),
        F.sum(F.col("_n") * dev * dev).alias("_ssb"),
        F.sum(F.col("_n") * F.col("_v")).alias("_ssw"))
    sst = F.col("_ssb") + F.col("_ssw")
    return out.select(*by, "factor", "n_series", F.when(sst != 0, F.col("_ssb") / sst).alias("share"))


def day_slot(date: Column) -> Column:
    """0-based slot of a date in a 365-slot year: day of year - 1, one less after 28 February in
    leap years; 29 February itself gives NULL."""
    year = F.year(date)
    doy = F.dayofyear(date)
    leap = F.dayofmonth(F.last_day(F.make_date(year, F.lit(2), F.lit(1)))) == 29
    return F.when(leap & (doy == 60), None).when(leap & (doy > 60), doy - 2).otherwise(doy - 1)


def to_series(df: DataFrame, keys: list[str], date_col: str, value_col: str, d: int = 365) -> DataFrame:
    """Dated values to one row per (keys, year): ``day_values`` with the daily mean in each slot
    (NULL for days without values, 29 February left out) and ``n_days``.

    Values are averaged per day first (partial aggregation), so each collected list holds at
    most 365 entries per series.
    """
    dt = F.col(date_col)
    daily = (df.select(*keys, F.year(dt).alias("year"), day_slot(dt).alias("slot"), F.col(value_col).alias("_v"))
             .filter(F.col("slot").isNotNull())
             .groupBy(*keys, "year", "slot").agg(F.avg("_v").alias("_m")))
    per = daily.groupBy(*keys, "year").agg(F.map_from_entries(F.collect_list(F.struct("slot", "_m"))).alias("_map"))
    arr = F.transform(F.sequence(F.lit(0), F.lit(d - 1)), lambda i: F.try_element_at(F.col("_map"), i))
    return per.select(*keys, "year", arr.alias("day_values"), F.size("_map").alias("n_days"))


def from_series(df: DataFrame, keys: list[str], col: str = "day_values") -> DataFrame:
    """Inverse of :func:`to_series` in long form: one row per observed slot (0-based)."""
    return (df.select(*keys, F.posexplode(col).alias("slot", "value"))
            .filter(F.col("value").isNotNull()))
