"""Requested analyses computed for many runs at once."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from tabsight.operators import requested as R


def dataset(spark):
    """Two made-up uploads in long form: upload 1 holds three blobs in
    (x, y) and an exact plane z = 3 + 2x - 0.5y; upload 2 holds baskets."""
    cells, cols = [], []
    rec = 0
    for cx, cy in [(0, 0), (10, 10), (20, 0)]:
        for dx, dy in [(-1, -1), (-1, 1), (1, -1), (1, 1)]:
            rec += 1
            x, y = cx + dx, cy + dy
            for name, v in [("x", x), ("y", y), ("z", 3 + 2 * x - 0.5 * y)]:
                cells.append((1, rec, name, str(float(v))))
    cols += [(1, n, "double") for n in ["x", "y", "z"]]
    baskets = [("red", "S")] * 12 + [("red", "L")] * 8 + [("blue", "L")] * 3 + [("green", "S")] * 2
    for i, (color, size) in enumerate(baskets, 1):
        cells += [(2, i, "color", color), (2, i, "size", size)]
    cols += [(2, "color", "string"), (2, "size", "string")]
    c = spark.createDataFrame(cells, "upload_id long, record_no long, column string, value string")
    t = spark.createDataFrame(cols, "upload_id long, column string, data_type string")
    return c, t


def runs(spark):
    rows = [(1, "K-Means", 1, '{"k": 3, "cols": ["x", "y"]}'),
            (2, "Linear Regression", 1, '{"y": "z", "x": ["x", "y"]}'),
            (3, "FPGrowth", 2, '{"cols": ["color", "size"]}'),
            (4, "Statistics", 2, '{}'),
            (5, "K-Means", 2, '{"k": 3, "cols": ["color", "size"]}'),
            (6, "FPGrowth", 1, '{"cols": ["nope"]}')]
    return spark.createDataFrame(rows, "run_id long, job_name string, upload_id long, params string")


def test_all_requested_analyses(spark):
    cells, cols = dataset(spark)
    complete = R.complete_records(cells, cols)
    req = R.check_runs(R.requested_columns(runs(spark)), cols)
    errors = {r.run_id: r.error for r in req.collect()}
    assert errors[5] == "column is not numeric" and errors[6] == "unknown column"
    ok = req.where(F.col("error").isNull())

    def of(job):
        return ok.where(F.col("job_name") == job)

    km = json.loads(R.kmeans_results(of("K-Means"), cells, complete).first().result)
    centres = sorted(tuple(c["centre"]) for c in km["centres"])
    assert centres == [(0.0, 0.0), (10.0, 10.0), (20.0, 0.0)] and math.isclose(km["cost"], 24.0)
    assert km["converged"]
    lr = json.loads(R.regression_results(of("Linear Regression"), cells, complete).first().result)
    assert math.isclose(lr["intercept"], 3.0, abs_tol=1e-9)
    assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(lr["coefficients"], [2.0, -0.5]))
    fp = json.loads(R.itemset_results(of("FPGrowth"), cells, complete).first().result)
    assert [(tuple(s["items"]), s["freq"]) for s in fp][:3] == [
        (("color-red",), 20), (("size-S",), 14), (("color-red", "size-S"), 12)]
    assert len(fp) == 7
    st = json.loads(R.statistics_results(of("Statistics"), cells, cols).first().result)
    assert st["rows"] == 25 and st["columns"] == 2


def long_table(spark, columns):
    """Cells and types of one made-up upload, number 5, given by column."""
    cells = [(5, i, name, str(v)) for name, values in columns.items() for i, v in enumerate(values)]
    kinds = [(5, name, "double" if isinstance(values[0], (int, float)) else "string")
             for name, values in columns.items()]
    return (spark.createDataFrame(cells, "upload_id long, record_no long, column string, value string"),
            spark.createDataFrame(kinds, "upload_id long, column string, data_type string"))


def request(spark, job, params):
    row = spark.createDataFrame([(1, job, 5, json.dumps(params))],
                                "run_id long, job_name string, upload_id long, params string")
    return R.requested_columns(row)


def test_itemsets_over_many_columns_match_all_subsets(spark):
    import itertools
    import random
    draw = random.Random(3)
    columns = {f"c{i:02}": [draw.choice("aab" if i % 3 else "a") for _ in range(30)] for i in range(14)}
    cells, kinds = long_table(spark, columns)
    got = json.loads(R.itemset_results(request(spark, "FPGrowth", {"cols": list(columns)}), cells,
                                       R.complete_records(cells, kinds)).first().result)
    rows = [{f"{name}-{values[i]}" for name, values in columns.items()} for i in range(30)]
    items = sorted(set().union(*rows))
    counts = [(-sum(r.issuperset(s) for r in rows), s)
              for size in (1, 2, 3, 4, 5, 6) for s in itertools.combinations(items, size)]
    assert [(-s["freq"], tuple(s["items"])) for s in got] == sorted(counts)[:15]


def test_regression_keeps_the_precision_of_large_values(spark):
    x = [10**9 + i for i in range(40)]
    z = [(i * 7 % 11) / 1000 for i in range(40)]
    columns = {"x": x, "z": z, "y": [2.0 * (a - 10**9) + 50 * b for a, b in zip(x, z)]}
    cells, kinds = long_table(spark, columns)
    fit = json.loads(R.regression_results(request(spark, "Linear Regression", {"y": "y", "x": ["x", "z"]}), cells,
                                          R.complete_records(cells, kinds)).first().result)
    assert fit["unique"] and math.isclose(fit["coefficients"][0], 2, rel_tol=1e-9)
    assert math.isclose(fit["coefficients"][1], 50, rel_tol=1e-6)


def test_requested_tree_fits_steps(spark):
    # Made-up steps: y = 0, 10, 100, 110 for successive pairs of x.
    cells = [(3, i * 8 + x + 1, name, str(float(v)))
             for i in range(5) for x in range(8)
             for name, v in [("x", x), ("y", [0.0, 10.0, 100.0, 110.0][x // 2])]]
    c = spark.createDataFrame(cells, "upload_id long, record_no long, column string, value string")
    t = spark.createDataFrame([(3, "x", "double"), (3, "y", "double")],
                              "upload_id long, column string, data_type string")
    run = spark.createDataFrame([(7, "Decision Tree", 3, '{"y": "y", "x": ["x"], "max_depth": 2}')],
                                "run_id long, job_name string, upload_id long, params string")
    req = R.requested_columns(run).join(run.select("run_id", "params"), "run_id")
    out = R.tree_results(req, c, R.complete_records(c, t)).first()
    preds = json.loads(out.result)
    truth = {float(x): [0.0, 10.0, 100.0, 110.0][x // 2] for x in range(8)}
    assert preds and all(math.isclose(p["prediction"], truth[p["features"][0]]) for p in preds)


def test_requested_statistics_agree_with_upload_profiles(spark, small_dir):
    from tabsight.plans import requested_runs, upload_reports
    runs = requested_runs.run_requested_jobs(spark, small_dir)
    stats = runs.where("job_name = 'Statistics' AND status = 'FINISHED'").collect()
    profiles = {}
    for r in upload_reports.profile_per_upload(spark, small_dir).collect():
        profiles.setdefault(r.upload_id, {})[r.column_name] = (r.rows, r.null_pct)
    checked = 0
    for r in stats:
        if r.upload_id not in profiles:
            continue
        result = json.loads(r.result)
        for col in result["stats"]:
            rows, pct = profiles[r.upload_id][col["column"]]
            assert result["rows"] == rows
            assert math.isclose(col["null_pct"], pct, abs_tol=1e-9)
            checked += 1
    assert checked > 0
