"""Which requested analyses can run, and why others can't."""

from __future__ import annotations

import json

from tabsight.operators.request_checks import request_outcomes
from tabsight.plans import requested_runs, upload_reports

REQUESTS = "request_id int, upload_id int, job_name string, cols array<string>, target string, k int, max_depth int"


def test_reasons_in_their_order(spark):
    tables = spark.createDataFrame(
        [(1, {"a": "int", "b.c": "double", "t": "string", "big": "decimal(20,0)"}, 5), (2, {"a": "int", "b.c": "int"}, 0)],
        "upload_id int, columns map<string,string>, complete_rows long")
    cases = [  # upload, job, cols, target, k, max_depth, reason
        (9, "K-Means", [], None, None, None, "unreadable"), (9, "Statistics", [], None, None, None, "unreadable"),
        (2, "Statistics", ["zz"], None, 99, None, None), (1, "Sorting", ["a"], None, None, None, "bad_parameters"),
        (1, "K-Means", ["a", "a", None], None, 3, None, "bad_parameters"),
        (1, "K-Means", ["a", "b.c"], None, None, None, None), (1, "K-Means", ["a", "b.c"], None, 11, None, "bad_parameters"),
        (1, "K-Means", ["a", "zz"], None, 1, None, "bad_parameters"), (1, "K-Means", ["a", "B.C"], None, 3, None, "unknown_column"),
        (1, "K-Means", ["t", "zz"], None, 3, None, "unknown_column"), (1, "K-Means", ["a", "t"], None, 3, None, "not_numeric"),
        (1, "K-Means", ["a", "big"], None, 3, None, "not_numeric"), (2, "K-Means", ["a", "b.c"], None, 3, None, "no_complete_rows"),
        (1, "Linear Regression", ["a"], "b.c", None, 99, None), (1, "Linear Regression", ["a"], None, None, None, "bad_parameters"),
        (1, "Linear Regression", ["a"], "a", None, None, "bad_parameters"), (1, "Linear Regression", ["a"], "t", None, None, "not_numeric"),
        (1, "Decision Tree", ["a"], "b.c", None, None, None), (1, "Decision Tree", ["a"], "b.c", None, 6, "bad_parameters"),
        (1, "FPGrowth", ["t"], "zz", None, None, None), (1, "FPGrowth", [None], None, None, None, "bad_parameters")]
    requests = spark.createDataFrame([(i, *case[:-1]) for i, case in enumerate(cases)], REQUESTS)
    got = {r.request_id: (r.reason, r.complete_rows) for r in request_outcomes(requests, tables).collect()}
    assert got == {i: (case[-1], {1: 5, 2: 0}.get(case[0])) for i, case in enumerate(cases)}


def test_stored_requests_match_their_uploads(spark, small_dir, tmp_path):
    spark.conf.set("tabsight.output.dir", str(tmp_path))
    try:
        outcomes = {r.request_id: r for r in requested_runs.run_request_outcomes(spark, small_dir).collect()}
        log = spark.read.parquet(f"{tmp_path}/request_outcomes/status").collect()
        ready = {r.upload_id for r in upload_reports.upload_validation(spark, small_dir).collect() if r.status == "READY"}
    finally:
        spark.conf.unset("tabsight.output.dir")
    failed = {i: r.reason for i, r in outcomes.items() if r.reason}
    assert {(d["request_id"], d["error"]) for d in (json.loads(r.detail) for r in log)} == set(failed.items())
    requests = spark.read.parquet(f"{small_dir}/run_requests.parquet").collect()
    assert outcomes.keys() == {r.request_id for r in requests}
    types = {}
    for r in upload_reports.infer_column_types(spark, small_dir).orderBy("position").collect():
        types.setdefault(r.upload_id, []).append(r.data_type)
    complete = dict.fromkeys(types, 0)
    records = upload_reports.read_csv_records(spark, small_dir).union(upload_reports.read_tsv_records(spark, small_dir))
    for r in records.collect():
        complete[r.upload_id] += all(v is not None and not (v == "NaN" and kind == "double")
                                     for v, kind in zip(r.fields, types[r.upload_id]))
    for r in outcomes.values():
        assert (r.reason == "unreadable") == (r.upload_id not in ready) == (r.complete_rows is None)
        if r.upload_id in complete:
            assert r.complete_rows == complete[r.upload_id]
