"""Tree ensembles as portable tables, and scoring with such a table.

Export reads the node data a saved Spark tree model writes (Parquet) and projects it with Spark:
one row per node with its split feature, threshold, children and leaf class shares. Scoring
collects the exported table (its size is fixed by the number of trees and their depth, not by
the data) and walks every tree for a whole Arrow batch at once with NumPy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import scratch_path, ship_package

NODE_SCHEMA = ("tree int, node int, feature int, threshold double, left int, right int, "
               "leaf_values array<double>, prediction double, tree_weight double")


def export_trees(spark: SparkSession, model, path: str | None = None) -> DataFrame:
    """Node table of a fitted tree-ensemble (or single tree) model.

    Internal nodes send ``value <= threshold`` to ``left``; leaves carry class shares (classifier)
    or the predicted value (regressor) in ``leaf_values``.
    """
    path = path or scratch_path(spark, "tree_model")
    model.write().save(path)
    data = spark.read.parquet(f"{path}/data")
    tree_col = F.col("treeID") if "treeID" in data.columns else F.lit(0)
    n = F.col("nodeData") if "nodeData" in data.columns else F.struct(*[F.col(c) for c in data.columns])
    is_leaf = n["leftChild"] < 0
    stats = n["impurityStats"]
    total = F.aggregate(stats, F.lit(0.0), lambda a, x: a + x)
    shares = F.when(F.size(stats) > 1, F.transform(stats, lambda x: x / total)).otherwise(F.array(n["prediction"]))
    nodes = data.select(
        tree_col.cast("int").alias("tree"), n["id"].cast("int").alias("node"),
        F.when(~is_leaf, n["split"]["featureIndex"]).cast("int").alias("feature"),
        F.when(~is_leaf, F.element_at(n["split"]["leftCategoriesOrThreshold"], 1)).alias("threshold"),
        F.when(~is_leaf, n["leftChild"]).cast("int").alias("left"),
        F.when(~is_leaf, n["rightChild"]).cast("int").alias("right"),
        F.when(is_leaf, shares).alias("leaf_values"), n["prediction"].alias("prediction"))
    try:
        meta = spark.read.parquet(f"{path}/treesMetadata")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return nodes.withColumn("tree_weight", F.lit(1.0))  # a single tree is saved without weights
    # columns are (tree id, tree metadata, tree weight)
    weights = meta.select(F.col(meta.columns[0]).cast("int").alias("tree"),
                          F.col(meta.columns[-1]).cast("double").alias("tree_weight"))
    return nodes.join(weights, "tree", "left")


def score_trees(df: DataFrame, features: str, trees: DataFrame, out: str = "probability") -> DataFrame:
    """Average over trees of the leaf class shares reached by each row's feature array.

    A value at or below a node's threshold goes left; a NULL split input makes that row's result
    NULL. ``features`` is an ``array<double>`` column.
    """
    ship_package(df.sparkSession)
    rows = trees.collect()
    n_trees = max(r["tree"] for r in rows) + 1
    n_nodes = max(r["node"] for r in rows) + 1
    width = max(len(r["leaf_values"]) for r in rows if r["leaf_values"] is not None)
    feat = np.full((n_trees, n_nodes), -1, dtype=np.int64)
    thr = np.zeros((n_trees, n_nodes))
    left = np.zeros((n_trees, n_nodes), dtype=np.int64)
    right = np.zeros((n_trees, n_nodes), dtype=np.int64)
    leaf = np.zeros((n_trees, n_nodes, width))
    for r in rows:
        t, nd = r["tree"], r["node"]
        if r["leaf_values"] is not None:
            leaf[t, nd, :len(r["leaf_values"])] = r["leaf_values"]
        else:
            feat[t, nd], thr[t, nd], left[t, nd], right[t, nd] = r["feature"], r["threshold"], r["left"], r["right"]
    roots = np.zeros(n_trees, dtype=np.int64)
    for t in range(n_trees):
        ids = [r["node"] for r in rows if r["tree"] == t]
        children = {c for r in rows if r["tree"] == t for c in (r["left"], r["right"]) if c is not None}
        roots[t] = [i for i in ids if i not in children][0]
    schema = T.StructType(list(df.schema.fields) + [T.StructField(out, T.ArrayType(T.DoubleType()), True)])

    def run(batches):
        for rb in batches:
            n = rb.num_rows
            col = rb.column(rb.schema.get_field_index(features))
            lengths = np.asarray(col.value_lengths().fill_null(0))
            d = int(lengths.max()) if n else 0
            x = np.full((n, max(d, 1)), np.nan)
            ok = lengths == d
            if n and ok.any():
                x[ok] = col.filter(pa.array(ok)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, d)
            acc = np.zeros((n, width))
            bad = ~ok
            idx = np.arange(n)
            for t in range(n_trees):
                node = np.full(n, roots[t])
                for _ in range(n_nodes):
                    f = feat[t, node]
                    inner = f >= 0
                    if not inner.any():
                        break
                    v = x[idx, np.maximum(f, 0)]
                    bad |= inner & np.isnan(v)
                    go_left = v <= thr[t, node]
                    node = np.where(inner, np.where(go_left, left[t, node], right[t, node]), node)
                acc += leaf[t, node]
            prob = acc / n_trees
            offsets = pa.array(np.arange(0, n * width + 1, width, dtype=np.int32))
            arr = pa.ListArray.from_arrays(offsets, pa.array(prob.ravel()), mask=pa.array(bad))
            yield pa.RecordBatch.from_arrays([rb.column(i) for i in range(rb.num_columns)] + [arr],
                                             names=list(rb.schema.names) + [out])

    return df.mapInArrow(run, schema)
