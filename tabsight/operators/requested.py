"""Running requested analyses on uploaded datasets, all requests at once.

Every upload becomes a long table of cells ``(upload_id, record_no, column,
value)`` with a type per column.  Each run request names a job and its
columns; the runs are joined to the cells of their upload and every analysis
is computed for all runs together, keyed by ``run_id``:

* Statistics - per (run, column) aggregates.
* Linear Regression - per-run normal equations from summed cross products,
  solved per run on the executors (a small p x p system per run).
* FPGrowth - column-value items of complete rows; itemsets grow item by item
  from the best ones so far, for any number of chosen columns.
* K-Means - Lloyd's iterations for all runs at once: each point is compared
  with the k centres of its own run only, where it lies.

Like the service, a model job uses only complete rows: rows with a value in
every column of the dataset (and no NaN in a numeric column).
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsight.session import materialize

NUMERIC = ["int", "bigint", "double", "float"]


def _names(params: Column, key: str) -> Column:
    return F.coalesce(F.from_json(F.get_json_object(params, f"$.{key}"), "array<string>"),
                      F.array().cast("array<string>"))


def requested_columns(runs: DataFrame) -> DataFrame:
    """``run_id, job_name, upload_id, target, features, k`` from the JSON
    parameters (features: ``x`` for regressions, ``cols`` otherwise)."""
    p = F.col("params")
    job = F.col("job_name")
    features = (F.when(job.isin("Linear Regression", "Decision Tree"), _names(p, "x"))
                .otherwise(_names(p, "cols")))
    return runs.select(
        "run_id", "job_name", "upload_id",
        F.get_json_object(p, "$.y").alias("target"),
        features.alias("features"),
        F.get_json_object(p, "$.k").try_cast("int").alias("k"))


def complete_records(cells: DataFrame, columns: DataFrame) -> DataFrame:
    """``upload_id, record_no`` of records with a usable value in every
    column of their dataset."""
    width = columns.groupBy("upload_id").agg(F.count(F.lit(1)).alias("__w"))
    typed = cells.join(columns.select("upload_id", "column", "data_type"),
                       ["upload_id", "column"])
    usable = F.col("value").isNotNull() & ~(
        F.col("data_type").isin(*NUMERIC) & (F.col("value").try_cast("double").isNull()
                                             | F.isnan(F.col("value").try_cast("double"))))
    per_record = typed.groupBy("upload_id", "record_no").agg(
        F.count_if(usable).alias("__ok"))
    return (per_record.join(width, "upload_id")
            .where(F.col("__ok") == F.col("__w")).select("upload_id", "record_no"))


def check_runs(req: DataFrame, columns: DataFrame) -> DataFrame:
    """Add ``error``: why a run cannot proceed on its dataset (unknown or
    non-numeric columns), NULL when it can."""
    cols = columns.groupBy("upload_id").agg(
        F.map_from_entries(F.collect_list(F.struct("column", "data_type"))).alias("__types"))
    joined = req.join(cols, "upload_id", "left")
    types = F.col("__types")
    wanted = F.when(F.col("target").isNotNull(),
                    F.concat(F.col("features"), F.array("target"))).otherwise(F.col("features"))
    unknown = F.exists(wanted, lambda n: F.element_at(types, n).isNull())
    numeric_job = F.col("job_name").isin("K-Means", "Linear Regression", "Decision Tree")
    not_numeric = F.exists(wanted, lambda n: ~F.element_at(types, n).isin(*NUMERIC))
    error = (F.when(types.isNull(), "dataset not readable")
             .when((F.col("job_name") != "Statistics") & unknown, "unknown column")
             .when(numeric_job & not_numeric, "column is not numeric"))
    return joined.withColumn("error", error).drop("__types")


def statistics_results(runs: DataFrame, cells: DataFrame, columns: DataFrame) -> DataFrame:
    """Per Statistics run: rows, columns and every column's NULL share,
    count, mean, stddev, min and max (as JSON)."""
    rows = cells.groupBy("upload_id").agg(F.count_distinct("record_no").alias("rows"))
    number = F.col("value").try_cast("double")

    def extreme_value(extreme):
        """By value in columns of numbers, else by text."""
        ranked = F.when(number.isNotNull(), F.struct(number.alias("number"), "value"))
        return (F.when(F.count(number) == F.count("value"), extreme(ranked)["value"])
                .otherwise(extreme("value")))

    per_col = (cells.groupBy("upload_id", "column").agg(
        F.count("value").alias("count"),
        F.avg(F.col("value").try_cast("double")).alias("mean"),
        F.stddev_samp(F.col("value").try_cast("double")).alias("stddev"),
        extreme_value(F.min).alias("min"), extreme_value(F.max).alias("max")))
    per_col = (per_col.join(rows, "upload_id")
               .withColumn("null_pct", F.lit(100.0) * (F.col("rows") - F.col("count"))
                           / F.col("rows")))
    summary = per_col.groupBy("upload_id", "rows").agg(
        F.count(F.lit(1)).alias("columns"),
        F.array_sort(F.collect_list(F.struct("column", "null_pct", "count", "mean", "stddev",
                                             "min", "max"))).alias("stats"))
    return runs.join(summary, "upload_id").select(
        "run_id", F.col("rows").alias("n_rows"),
        F.to_json(F.struct("rows", "columns", "stats")).alias("result"))


def _numeric_rows(runs: DataFrame, cells: DataFrame, complete: DataFrame,
                  with_target: bool) -> DataFrame:
    """``run_id, record_no, x array<double>[, y]`` for the complete rows of
    each run's dataset, features in the requested order."""
    wanted = runs.select("run_id", "upload_id", "target",
                         F.posexplode("features").alias("i", "column"))
    vals = (cells.join(complete, ["upload_id", "record_no"], "left_semi")
            .join(wanted, ["upload_id", "column"])
            .groupBy("run_id", "record_no")
            .agg(F.array_sort(F.collect_list(F.struct("i", F.col("value").cast("double")
                                                      .alias("v")))).alias("__xs")))
    out = vals.select("run_id", "record_no",
                      F.transform("__xs", lambda s: s["v"]).alias("x"))
    if with_target:
        y = (cells.join(complete, ["upload_id", "record_no"], "left_semi")
             .join(runs.select("run_id", "upload_id", F.col("target").alias("column")),
                   ["upload_id", "column"])
             .select("run_id", "record_no", F.col("value").cast("double").alias("y")))
        out = out.join(y, ["run_id", "record_no"])
    return out


def _solve_normal_equations(pdf: pd.DataFrame) -> pd.DataFrame:
    """Coefficients of one run from its centred sums of products."""
    first = pdf.iloc[0]
    p = len(first["x_mean"])
    sxx, sxy = np.zeros((p, p)), np.zeros(p)
    sxx[pdf["i"], pdf["j"]] = pdf["sxx"]
    sxy[pdf["i"]] = pdf["sxy"]
    # Columns of any magnitude weigh the same.
    scale = np.sqrt(np.diag(sxx))
    scale[scale == 0] = 1.0
    beta, _, rank, _ = np.linalg.lstsq(sxx / np.outer(scale, scale), sxy / scale, rcond=1e-12)
    beta /= scale
    result = {"intercept": float(first["y_mean"] - beta @ np.asarray(first["x_mean"])),
              "coefficients": [float(b) for b in beta], "unique": bool(rank == p)}
    return pd.DataFrame({"run_id": [int(first["run_id"])], "n_rows": [int(first["n"])],
                         "result": [json.dumps(result)]})


def regression_results(runs: DataFrame, cells: DataFrame, complete: DataFrame) -> DataFrame:
    """Per Linear Regression run: least squares with intercept of the target
    on the features (JSON with intercept and coefficients in order).  Values
    are centred on their means first, so large ones keep their precision."""
    rows = materialize(_numeric_rows(runs, cells, complete, with_target=True), "regression-rows")
    x_mean = (rows.select("run_id", F.posexplode("x").alias("i", "v"))
              .groupBy("run_id", "i").agg(F.avg("v").alias("v"))
              .groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct("i", "v"))).alias("m"))
              .select("run_id", F.transform("m", lambda m: m["v"]).alias("x_mean")))
    means = materialize(rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("y_mean"))
                        .join(x_mean, "run_id"), "regression-means")
    sums = (rows.join(means, "run_id")
            .select("run_id", (F.col("y") - F.col("y_mean")).alias("y"),
                    F.zip_with("x", "x_mean", lambda v, m: v - m).alias("x"))
            .select("run_id", "y", "x", F.posexplode("x").alias("i", "xi"))
            .select("run_id", "y", "i", "xi", F.posexplode("x").alias("j", "xj"))
            .groupBy("run_id", "i", "j").agg(F.sum(F.col("xi") * F.col("xj")).alias("sxx"),
                                             F.sum(F.col("xi") * F.col("y")).alias("sxy")))
    return sums.join(means, "run_id").groupBy("run_id").applyInPandas(
        _solve_normal_equations, "run_id long, n_rows long, result string")


def itemset_results(runs: DataFrame, cells: DataFrame, complete: DataFrame,
                    min_support: float = 0.1, top: int = 15) -> DataFrame:
    """Per FPGrowth run: the ``top`` most frequent itemsets over the chosen
    columns of complete rows; ties go by the sorted items.

    A set is never more frequent than the set without its last item, and sorts
    after it.  So only sets among the best so far can grow into better ones,
    and each level extends at most ``top`` sets of a run."""
    wanted = runs.select("run_id", "upload_id", F.explode("features").alias("column"))
    rows = materialize(
        cells.join(complete, ["upload_id", "record_no"], "left_semi")
        .join(wanted, ["upload_id", "column"])
        .groupBy("run_id", "record_no")
        .agg(F.array_sort(F.collect_set(F.concat("column", F.lit("-"), "value"))).alias("row")), "item-rows")
    n = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("run_id").orderBy(F.desc("freq"), F.asc("items"))
    best, size = None, 1
    grown = rows.select("run_id", F.explode("row").alias("item")).select("run_id", F.array("item").alias("items"))
    while True:
        found = (grown.groupBy("run_id", "items").agg(F.count(F.lit(1)).alias("freq"))
                 .join(n, "run_id").where(F.col("freq") >= F.ceil(F.lit(min_support) * F.col("n")))
                 .select("run_id", "items", "freq"))
        best = materialize((best.drop("rank").unionByName(found) if best else found)
                           .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top), "itemsets")
        longest = best.where(F.size("items") == size).select("run_id", "items")
        if longest.isEmpty():
            break
        grown = (rows.join(longest, "run_id").where("forall(items, i -> array_contains(row, i))")
                 .select("run_id", "items", F.explode(F.expr("filter(row, i -> i > element_at(items, -1))")).alias("item"))
                 .select("run_id", F.concat("items", F.array("item")).alias("items")))
        size += 1
    found = best.groupBy("run_id").agg(F.to_json(F.array_sort(F.collect_list(
        F.struct("rank", "items", "freq")))).alias("result"))
    return n.join(found, "run_id", "left").select(
        "run_id", F.col("n").alias("n_rows"),
        F.coalesce("result", F.lit("[]")).alias("result"))


def _dist2(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda u, v: (u - v) * (u - v)),
                       F.lit(0.0), lambda acc, d: acc + d)


def _nearest(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Points with ``near``, the distance (squared) and number of the nearest
    centre of their run.  Each run's few centres travel to its points."""
    per_run = centres.groupBy("run_id").agg(F.collect_list(F.struct("cid", "c")).alias("centres"))
    near = F.array_min(F.transform("centres", lambda k: F.struct(
        _dist2(F.col("x"), k["c"]).alias("d"), k["cid"].alias("cid"))))
    return points.join(per_run, "run_id").withColumn("near", near).drop("centres")


def kmeans_results(runs: DataFrame, cells: DataFrame, complete: DataFrame,
                   iterations: int = 100, tol: float = 1e-12) -> DataFrame:
    """Per K-Means run: Lloyd's k-means on the chosen columns of complete
    rows, for all runs at once.  Starting centres are chosen farthest-first
    (at most k distinct points per run); centres then move to their points'
    means until none moves by more than ``tol`` (squared).  ``converged``
    tells whether a run's centres came to rest within ``iterations``."""
    pts = materialize(_numeric_rows(runs, cells, complete, with_target=False), "kmeans-points")
    k_of = runs.select("run_id", F.coalesce("k", F.lit(3)).alias("k"))
    # Farthest-first start: the point with the smallest hash, then the point
    # farthest from the centres so far.
    centres = materialize(
        pts.groupBy("run_id").agg(F.min_by("x", F.struct(F.xxhash64("x"), "record_no")).alias("c"))
        .select("run_id", F.lit(0).alias("cid"), "c"), "kmeans-centres")
    for i in range(1, k_of.agg(F.max("k")).first()[0] or 0):
        far = (_nearest(pts.join(k_of.where(F.col("k") > i), "run_id", "left_semi"), centres)
               .where("near.d > 0")
               .groupBy("run_id").agg(F.max_by("x", F.struct("near.d", "record_no")).alias("c"))
               .select("run_id", F.lit(i).alias("cid"), "c"))
        centres = materialize(centres.unionByName(far), "kmeans-centres")
    centres = centres.withColumn("shift", F.lit(None).cast("double"))
    for _ in range(iterations):
        means = (_nearest(pts, centres).select("run_id", "near.cid", F.posexplode("x").alias("j", "v"))
                 .groupBy("run_id", "cid", "j").agg(F.avg("v").alias("v"))
                 .groupBy("run_id", "cid").agg(F.array_sort(F.collect_list(F.struct("j", "v"))).alias("m"))
                 .select("run_id", "cid", F.transform("m", lambda m: m["v"]).alias("c")))
        old = centres.select("run_id", "cid", F.col("c").alias("old"))
        centres = materialize(means.join(old, ["run_id", "cid"])
                              .select("run_id", "cid", "c", _dist2(F.col("c"), F.col("old")).alias("shift")),
                              "kmeans-centres")
        if (centres.agg(F.max("shift")).first()[0] or 0.0) <= tol:
            break
    sizes = (_nearest(pts, centres).groupBy("run_id", "near.cid")
             .agg(F.count(F.lit(1)).alias("size"), F.sum("near.d").alias("cost")))
    return (centres.join(sizes, ["run_id", "cid"]).groupBy("run_id").agg(
                F.sum("size").alias("n_rows"), F.sum("cost").alias("cost"),
                F.coalesce(F.max("shift") <= tol, F.lit(False)).alias("converged"),
                F.array_sort(F.collect_list(F.struct(F.col("c").alias("centre"), "size"))).alias("centres"))
            .select("run_id", "n_rows", F.to_json(F.struct("centres", "cost", "converged")).alias("result")))


def tree_results(runs: DataFrame, cells: DataFrame, complete: DataFrame,
                 bins: int = 32, sample: int = 15) -> DataFrame:
    """Per Decision Tree run: a regression tree (variance impurity, up to
    ``bins`` quantile thresholds per feature, depth ``max_depth``) grown on
    the training side of a keyed 80/20 split of the complete rows, for all
    runs at once, level by level; the held-out rows are scored and a sample
    of ``sample`` predictions (in record order) is returned."""
    from tabsight.functions.columns import md5_bucket
    depth = runs.select("run_id", F.coalesce(
        F.get_json_object("params", "$.max_depth").try_cast("int"), F.lit(3)).alias("depth")) \
        if "params" in runs.columns else runs.select("run_id", F.lit(3).alias("depth"))
    rows = _numeric_rows(runs, cells, complete, with_target=True)
    rows = (rows.withColumn("train", md5_bucket(F.col("record_no")) < 80)
            .withColumn("node", F.lit(1)).join(depth, "run_id"))
    rows = materialize(rows, "tree-rows")
    probs = [i / bins for i in range(1, bins)]
    thresholds = (rows.where("train").select("run_id", F.posexplode("x").alias("j", "v"))
                  .groupBy("run_id", "j")
                  .agg(F.array_distinct(F.percentile_approx("v", probs, 10000)).alias("thr")))
    thresholds = materialize(thresholds, "tree-thresholds")
    max_depth = depth.agg(F.max("depth")).first()[0] or 0
    for level in range(max_depth):
        active = rows.where(F.col("train") & (F.col("depth") > level)
                            & (F.col("node") >= 2 ** level))
        binned = (active.select("run_id", "node", "y", F.posexplode("x").alias("j", "v"))
                  .join(thresholds, ["run_id", "j"])
                  .withColumn("b", F.size(F.filter("thr", lambda t: t < F.col("v")))))
        hist = binned.groupBy("run_id", "node", "j", "b").agg(
            F.count(F.lit(1)).alias("n"), F.sum("y").alias("s"),
            F.sum(F.col("y") * F.col("y")).alias("q"))
        w_cum = (Window.partitionBy("run_id", "node", "j").orderBy("b")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        w_all = Window.partitionBy("run_id", "node", "j")
        cum = hist.select(
            "run_id", "node", "j", "b",
            F.sum("n").over(w_cum).alias("ln"), F.sum("s").over(w_cum).alias("ls"),
            F.sum("q").over(w_cum).alias("lq"), F.sum("n").over(w_all).alias("tn"),
            F.sum("s").over(w_all).alias("ts"), F.sum("q").over(w_all).alias("tq"))

        def sse(n: Column, s: Column, q: Column) -> Column:
            return q - s * s / n

        rn, rs, rq = (F.col("tn") - F.col("ln"), F.col("ts") - F.col("ls"),
                      F.col("tq") - F.col("lq"))
        gain = (sse(F.col("tn"), F.col("ts"), F.col("tq"))
                - sse(F.col("ln"), F.col("ls"), F.col("lq")) - sse(rn, rs, rq))
        cands = cum.where((F.col("ln") > 0) & (rn > 0)).withColumn("gain", gain)
        best = (cands.where(F.col("gain") > 1e-12)
                .groupBy("run_id", "node")
                .agg(F.max_by(F.struct("j", "b"), F.struct("gain", -F.col("j"), -F.col("b")))
                     .alias("split"))
                .select("run_id", "node", F.col("split.j").alias("sj"),
                        F.col("split.b").alias("sb"))
                .join(thresholds.withColumnRenamed("j", "sj"), ["run_id", "sj"])
                .select("run_id", "node", "sj",
                        F.element_at("thr", F.col("sb") + 1).alias("t")))
        moved = (rows.join(best, ["run_id", "node"], "left")
                 .withColumn("node", F.when(F.col("t").isNull(), F.col("node"))
                             .otherwise(F.col("node") * 2
                                        + (F.element_at("x", F.col("sj") + 1) > F.col("t"))
                                        .cast("int")))
                 .drop("sj", "t"))
        rows = materialize(moved, "tree-rows")
    leaves = (rows.where("train").groupBy("run_id", "node")
              .agg(F.avg("y").alias("prediction")))
    scored = rows.where(~F.col("train")).join(leaves, ["run_id", "node"], "left")
    w = Window.partitionBy("run_id").orderBy("record_no")
    picked = (scored.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= sample)
              .groupBy("run_id").agg(F.to_json(F.array_sort(F.collect_list(F.struct(
                  "record_no", F.col("x").alias("features"), "prediction")))).alias("result")))
    n = rows.groupBy("run_id").agg(F.count_if("train").alias("n_rows"))
    return n.join(picked, "run_id", "left").select(
        "run_id", "n_rows", F.coalesce("result", F.lit("[]")).alias("result"))
