"""Histogram gradient boosting on DataFrames (Chen and Guestrin, 2016, second-order boosting).

Features are cut into quantile bins once. Each tree level is one map-only pass: every task
traverses the partial tree for its rows and adds gradient and Hessian sums into a NumPy histogram
per (node, class, feature, bin). Spark adds these up feature by feature, so one histogram for each level
reaches the driver, however many tasks there are. It picks the best split of every node, including the side that missing values take. Leaf values come from the
last level's histograms, so a depth-d round costs d passes. Margins are updated by a map over the
cached rows and checkpointed every few rounds. Binary labels use the logistic loss with one tree
per round; more classes use the softmax loss with one tree per class per round. Rows of named
evaluation sets move down the same trees, and their error per round is counted in the same passes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import checkpoint_root, ship_package


@dataclass
class BoostedTrees:
    """A fitted ensemble. ``trees[r]`` holds per level the split arrays of all classes and the leaf
    values: levels[l] = (feature, bin, missing_left) arrays of shape (K, 2**l); leaves (K, 2**depth)."""
    cuts: list[list[float]]
    n_classes: int
    n_bins: int
    depth: int
    base_margin: list[float]
    missing: float | None = None
    trees: list[dict] = field(default_factory=list)
    history: list[tuple[int, str, float]] = field(default_factory=list)


def _binned(base: DataFrame, features: list[str], cuts: list[list[float]], missing: float | None, n_bins: int,
            base_margin: list[float], keep: list[str]) -> DataFrame:
    """Rows with ``_bins`` (searchsorted against the cut points, NumPy per Arrow batch), ``_y``,
    ``_set`` and the base margins ``_m``."""
    schema = T.StructType([T.StructField("_bins", T.ArrayType(T.IntegerType(), False)),
                           T.StructField("_y", T.IntegerType()), T.StructField("_set", T.StringType()),
                           T.StructField("_m", T.ArrayType(T.DoubleType(), False))]
                          + [base.schema[k] for k in keep])
    cut_arrays = [np.asarray(c, dtype=np.float64) for c in cuts]
    K = len(base_margin)

    def run(batches):
        for rb in batches:
            n = rb.num_rows
            out = np.empty((n, len(features)), dtype=np.int32)
            for j, c in enumerate(features):
                x = rb.column(rb.schema.get_field_index(c)).to_numpy(zero_copy_only=False).astype(np.float64)
                miss = np.isnan(x) if missing is None else (np.isnan(x) | (x == missing))
                out[:, j] = np.where(miss, n_bins, np.searchsorted(cut_arrays[j], x, side="left"))
            bins = pa.ListArray.from_arrays(pa.array(np.arange(0, out.size + 1, len(features), dtype=np.int32)),
                                            pa.array(out.ravel()))
            m = np.tile(np.asarray(base_margin, dtype=np.float64), n)
            marg = pa.ListArray.from_arrays(pa.array(np.arange(0, n * K + 1, K, dtype=np.int32)), pa.array(m))
            cols = [bins, rb.column(rb.schema.get_field_index("_y")), rb.column(rb.schema.get_field_index("_set")),
                    marg] + [rb.column(rb.schema.get_field_index(k)) for k in keep]
            yield pa.RecordBatch.from_arrays(cols, names=schema.fieldNames())

    return base.mapInArrow(run, schema)


def _grad_hess(m: np.ndarray, y: np.ndarray, n_classes: int):
    if n_classes == 2:
        p = 1.0 / (1.0 + np.exp(-m[:, 0]))
        return (p - y)[:, None], np.maximum(p * (1 - p), 1e-16)[:, None]
    z = m - m.max(axis=1, keepdims=True)
    e = np.exp(z)
    p = e / e.sum(axis=1, keepdims=True)
    onehot = np.zeros_like(p)
    onehot[np.arange(len(y)), y.clip(0, p.shape[1] - 1)] = 1.0
    return p - onehot, np.maximum(2.0 * p * (1 - p), 1e-16)


def _traverse(bins: np.ndarray, levels: list, n_bins: int, K: int) -> np.ndarray:
    """Node index (within the deepest level given) of every row for each class: shape (n, K)."""
    n = bins.shape[0]
    node = np.zeros((n, K), dtype=np.int64)
    rows = np.arange(n)
    for feat, thr, miss_left in levels:
        for k in range(K):
            f = feat[k][node[:, k]]
            b = thr[k][node[:, k]]
            ml = miss_left[k][node[:, k]]
            binv = bins[rows, np.maximum(f, 0)]
            go_left = np.where(f < 0, True, np.where(binv == n_bins, ml, binv <= b))
            node[:, k] = 2 * node[:, k] + np.where(go_left, 0, 1)
    return node


def _decode(rb: pa.RecordBatch, F_: int, K: int):
    bins = rb.column(rb.schema.get_field_index("_bins")).flatten().to_numpy(zero_copy_only=False)
    bins = bins.astype(np.int64).reshape(-1, F_)
    m = rb.column(rb.schema.get_field_index("_m")).flatten().to_numpy(zero_copy_only=False).reshape(-1, K)
    y = rb.column(rb.schema.get_field_index("_y")).to_numpy(zero_copy_only=False).astype(np.int64)
    sets = rb.column(rb.schema.get_field_index("_set")).to_pylist()
    return bins, m, y, sets


def _add_up(batches):
    """Sum the vectors of equal ``slot`` and ``name``."""
    sums = {}
    for rb in batches:
        for slot, name, values in zip(*(c.to_pylist() for c in rb.columns)):
            found = np.frombuffer(values)
            sums[slot, name] = sums[slot, name] + found if (slot, name) in sums else found
    yield _sum_rows(sums)


def _sum_rows(sums: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([k[0] for k in sums], pa.int32()), pa.array([k[1] for k in sums], pa.string()),
                                       pa.array([v.tobytes() for v in sums.values()], pa.binary())], names=["slot", "name", "sums"])


def _histograms(df: DataFrame, levels: list, n_classes: int, F_: int, n_bins: int, train_set: str,
                count_errors: bool, tasks: int = 2):
    """One pass: summed (g, h) histograms of shape (nodes, K, F, bins+1) and per-set error counts.

    What a task has for one feature is a row; the rows of a feature are added up in one place. A single task's
    rows are whole already.
    """
    K = 1 if n_classes == 2 else n_classes
    n_nodes = 2 ** len(levels)
    cells = n_nodes * K * (n_bins + 1)

    def run(batches):
        sums = {(f, ""): np.zeros(2 * cells) for f in range(F_)}
        for rb in batches:
            if rb.num_rows == 0:
                continue
            bins, m, y, sets = _decode(rb, F_, K)
            sets = np.array(sets, dtype=object)
            if count_errors:
                pred = (m[:, 0] > 0).astype(np.int64) if n_classes == 2 else m.argmax(axis=1)
                for s in np.unique(sets):
                    sel = sets == s
                    sums[-1, s] = sums.get((-1, s), 0) + np.array([(pred != y)[sel].sum(), sel.sum()], float)
            tr = sets == train_set
            if not tr.any():
                continue
            bins, m, y = bins[tr], m[tr], y[tr]
            g, h = _grad_hess(m, y, n_classes)
            node = _traverse(bins, levels, n_bins, K)
            for k in range(K):
                for f in range(F_):
                    at = (node[:, k] * K + k) * (n_bins + 1) + bins[:, f]
                    sums[f, ""][:cells] += np.bincount(at, weights=g[:, k], minlength=cells)
                    sums[f, ""][cells:] += np.bincount(at, weights=h[:, k], minlength=cells)
        yield _sum_rows(sums)

    parts = df.mapInArrow(run, "slot int, name string, sums binary")
    if tasks > 1:
        parts = parts.repartition("slot").mapInArrow(_add_up, parts.schema)
    both = np.zeros((2, n_nodes, K, F_, n_bins + 1))
    errors = {}
    for slot, name, sums in parts.collect():
        if slot < 0:
            errors[name] = np.frombuffer(sums).tolist()
        else:
            both[:, :, :, slot] = np.frombuffer(sums).reshape(2, n_nodes, K, n_bins + 1)
    return both[0], both[1], errors


def _split_level(G: np.ndarray, H: np.ndarray, n_bins: int, lam: float, min_child: float):
    """Best split of every (node, class): arrays feature, bin, missing_left, and child (g, h) sums."""
    n_nodes, K, F_, _ = G.shape
    feat = np.full((K, n_nodes), -1, dtype=np.int64)
    thr = np.zeros((K, n_nodes), dtype=np.int64)
    ml = np.ones((K, n_nodes), dtype=bool)
    child = np.zeros((K, 2 * n_nodes, 2))
    for k in range(K):
        for nd in range(n_nodes):
            g, h = G[nd, k, :, :n_bins], H[nd, k, :, :n_bins]
            gm, hm = G[nd, k, :, n_bins], H[nd, k, :, n_bins]
            Gt, Ht = g.sum(axis=1) + gm, h.sum(axis=1) + hm
            tot_g, tot_h = float(Gt[0]), float(Ht[0])
            best = (0.0, -1, 0, True, tot_g, tot_h)
            parent = tot_g * tot_g / (tot_h + lam)
            gl, hl = np.cumsum(g, axis=1)[:, :-1], np.cumsum(h, axis=1)[:, :-1]
            for miss_left in (True, False):
                GL = gl + (gm[:, None] if miss_left else 0.0)
                HL = hl + (hm[:, None] if miss_left else 0.0)
                GR, HR = Gt[:, None] - GL, Ht[:, None] - HL
                ok = (HL >= min_child) & (HR >= min_child)
                gain = np.where(ok, GL * GL / (HL + lam) + GR * GR / (HR + lam) - parent, -np.inf)
                if gain.size == 0:
                    continue
                fi, bi = np.unravel_index(int(np.argmax(gain)), gain.shape)
                if gain[fi, bi] > best[0] + 1e-12:
                    best = (float(gain[fi, bi]), int(fi), int(bi), miss_left, float(GL[fi, bi]), float(HL[fi, bi]))
            _, f, b, m, lg, lh = best
            feat[k, nd], thr[k, nd], ml[k, nd] = f, b, m
            child[k, 2 * nd] = (lg, lh)
            child[k, 2 * nd + 1] = (tot_g - lg, tot_h - lh)
    return (feat, thr, ml), child


def _update(df: DataFrame, levels: list, leaves: np.ndarray, n_classes: int, F_: int, n_bins: int) -> DataFrame:
    K = 1 if n_classes == 2 else n_classes
    schema = df.schema

    def run(batches):
        for rb in batches:
            if rb.num_rows == 0:
                yield rb
                continue
            bins, m, _, _ = _decode(rb, F_, K)
            node = _traverse(bins, levels, n_bins, K)
            m = m + np.stack([leaves[k][node[:, k]] for k in range(K)], axis=1)
            offsets = pa.array(np.arange(0, m.size + 1, K, dtype=np.int32))
            new_m = pa.ListArray.from_arrays(offsets, pa.array(m.ravel()))
            cols = [new_m if name == "_m" else rb.column(i) for i, name in enumerate(rb.schema.names)]
            yield pa.RecordBatch.from_arrays(cols, names=rb.schema.names)

    return df.mapInArrow(run, schema)


def fit(data: DataFrame, features: list[str], label: str, n_classes: int, rounds: int, depth: int, eta: float,
        lam: float = 1.0, n_bins: int = 32, missing: float | None = None, set_col: str | None = None,
        train_set: str = "train", min_child: float = 1.0, checkpoint_every: int = 10, keep: tuple = (),
        track_errors: bool = False, rows_per_task: int = 200_000) -> tuple[BoostedTrees, DataFrame]:
    """Fit on rows of ``train_set`` (all rows when ``set_col`` is None); every row gets margins.

    Returns the model and the rows with ``_m`` (final margins) and ``_set``, so held-out sets are
    scored by the same passes. ``missing`` marks an extra value (such as 0) to treat as absent.
    Rows without a label are left out of every set.
    With ``track_errors`` the model's history holds (round, set, error) for every set.
    """
    spark = data.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    K = 1 if n_classes == 2 else n_classes
    F_ = len(features)
    sets = F.col(set_col) if set_col else F.lit(train_set)
    keep = list(keep)
    base = data.select(*keep, *[F.col(c).cast("double").alias(c) for c in features],
                       F.col(label).cast("int").alias("_y"), sets.alias("_set")).filter("_y is not null")
    train = base.filter(F.col("_set") == train_set)
    probs = [(i + 1) / n_bins for i in range(n_bins - 1)]
    cleaned = train.select(*[(F.when(F.col(c) != F.lit(missing), F.col(c)) if missing is not None else F.col(c)).alias(c)
                             for c in features])
    qs = cleaned.approxQuantile(features, probs, 1.0 / (4 * n_bins))
    cuts = [sorted(set(q)) for q in qs]
    counts = {r["_y"]: r["count"] for r in train.groupBy("_y").count().collect()}
    total = sum(counts.values())
    if n_classes == 2:
        p1 = min(max(counts.get(1, 0) / total, 1e-6), 1 - 1e-6)
        base_margin = [math.log(p1 / (1 - p1))]
    else:
        base_margin = [math.log(max(counts.get(k, 0) / total, 1e-6)) for k in range(n_classes)]
    df = _binned(base, features, cuts, missing, n_bins, base_margin, keep)
    # one task per ~rows_per_task rows: every level is a pass, so tiny tasks cost more than they give
    n_rows = base.count()
    n_parts = max(1, math.ceil(n_rows / rows_per_task))
    df = df.repartition(n_parts).checkpoint(eager=True)
    model = BoostedTrees(cuts=cuts, n_classes=n_classes, n_bins=n_bins, depth=depth, base_margin=base_margin, missing=missing)
    cached = []
    for r in range(rounds):
        levels = []
        for lvl in range(depth):
            G, H, errors = _histograms(df, levels, n_classes, F_, n_bins, train_set, track_errors and lvl == 0 and r > 0, n_parts)
            if errors:
                for s, (w, n) in sorted(errors.items()):
                    model.history.append((r, s, w / n if n else None))
            split, child = _split_level(G, H, n_bins, lam, min_child)
            levels.append(split)
        leaves = -eta * child[:, :, 0] / (child[:, :, 1] + lam)
        model.trees.append({"levels": levels, "leaves": leaves})
        df = _update(df, levels, leaves, n_classes, F_, n_bins)
        if (r + 1) % checkpoint_every == 0 or r == rounds - 1:
            df = df.checkpoint(eager=True)
            for c in cached:
                c.unpersist()
            cached = []
        else:
            df = df.cache()
            cached.append(df)
    if track_errors:
        _, _, errors = _histograms(df, [], n_classes, F_, n_bins, "\u0000", True, n_parts)
        for s, (w, n) in sorted(errors.items()):
            model.history.append((rounds, s, w / n if n else None))
    return model, df


def probabilities(margins: Column, n_classes: int) -> Column:
    """Class probabilities from margins: logistic for two classes (P(class 1)), softmax otherwise."""
    if n_classes == 2:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-F.element_at(margins, 1)))
    mx = F.array_max(margins)
    exps = F.transform(margins, lambda m: F.exp(m - mx))
    total = F.aggregate(exps, F.lit(0.0), lambda a, e: a + e)
    return F.transform(exps, lambda e: e / total)


def save(model: BoostedTrees, spark, path: str) -> None:
    """Store a model as two tables under ``path``: its settings and cut points, and a row for each tree."""
    settings = (model.cuts, model.n_classes, model.n_bins, model.depth, model.base_margin, model.missing)
    trees = []
    for r, tree in enumerate(model.trees):
        for k in range(len(tree["leaves"])):
            splits = [np.concatenate([level[part][k] for level in tree["levels"]]).tolist() for part in range(3)]
            trees.append((r, k, *splits, tree["leaves"][k].tolist()))
    spark.createDataFrame([settings], "cuts array<array<double>>, n_classes int, n_bins int, depth int, base_margin array<double>, "
                                      "missing double").write.parquet(f"{path}/settings")
    spark.createDataFrame(trees, "round int, class int, feature array<int>, bin array<int>, missing_left array<boolean>, "
                                 "leaves array<double>").write.parquet(f"{path}/trees")


def load(spark, path: str) -> BoostedTrees:
    """The model that :func:`save` stored under ``path``."""
    settings = spark.read.parquet(f"{path}/settings").first().asDict()
    model = BoostedTrees(**settings)
    rounds: dict[int, list] = {}
    for row in spark.read.parquet(f"{path}/trees").orderBy("round", "class").collect():  # rounds times classes
        rounds.setdefault(row["round"], []).append(row)
    for trees in rounds.values():
        parts = [np.array([t[c] for t in trees]) for c in ("feature", "bin", "missing_left")]
        model.trees.append({"levels": [tuple(p[:, 2 ** level - 1:2 ** (level + 1) - 1] for p in parts) for level in range(model.depth)],
                            "leaves": np.array([t["leaves"] for t in trees])})
    return model


def score(model: BoostedTrees, data: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """The columns ``keep`` of new rows and ``_m``, their margins; ``features`` in the order of training."""
    ship_package(data.sparkSession)
    base = data.select(*keep, *(F.col(c).cast("double").alias(c) for c in features), F.lit(0).alias("_y"), F.lit("").alias("_set"))
    rows = _binned(base, features, model.cuts, model.missing, model.n_bins, model.base_margin, keep)
    K = len(model.base_margin)

    def run(batches):
        for rb in batches:
            if rb.num_rows:
                bins, m, _, _ = _decode(rb, len(features), K)
                for tree in model.trees:
                    node = _traverse(bins, tree["levels"], model.n_bins, K)
                    m = m + np.stack([tree["leaves"][k][node[:, k]] for k in range(K)], axis=1)
                margins = pa.ListArray.from_arrays(pa.array(np.arange(0, m.size + 1, K, dtype=np.int32)), pa.array(m.ravel()))
                yield pa.RecordBatch.from_arrays([*(rb.column(rb.schema.get_field_index(c)) for c in keep), margins], names=[*keep, "_m"])

    return rows.mapInArrow(run, T.StructType([*(data.schema[c] for c in keep), T.StructField("_m", T.ArrayType(T.DoubleType()))]))
