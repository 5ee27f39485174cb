"""Readers of stored uploads, profiling and validation on small inputs."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from tabsight.operators import joblog, profile, scaling
from tabsight.operators.inference import column_kinds
from tabsight.operators.uploads import upload_intake
from tabsight.sources import delimited as D
from tabsight.sources import json_docs as J
from tabsight.sources import pdf as P

# Made-up uploads for the tests: odd CSV and TSV files.
CSV_LINES = [
    "\ufeffid,name,,Name,note\r",
    "1,ann,x,y,plain",
    '2,"bob, jr","say ""hi""",z,"multi',
    "line",
    "",
    'still"""',
    "",
    "3,,,,",
    "4,short",
    "5,a,b,c,d,extra",
    '6,"x"tail,q"uote,,',
    '7,"open',
    '"',
    "8,done,,,",
]
TSV_LINES = ["a\tb", "1\t2", "", "x,y,z", '"q\tr"\ts']


def uploads_frame(spark):
    rows = [(1, "j1", "C:\\data\\odd.CSV", 10, None, 1),
            (1, "j1", "C:\\data\\odd.CSV", 10, None, 1),
            (2, "j2", "../x/table.txt", 5, None, 2),
            (3, "j3", "noext", 1, None, 4),
            (4, "j4", "doc.json", 1, None, 8)]
    return spark.createDataFrame(rows, "upload_id long, job_id string, file_name string, "
                                       "size_bytes long, uploaded_at timestamp, "
                                       "nodes_setting int")


def lines_frame(spark, with_repeats=True):
    rows = [(1, i + 1, line) for i, line in enumerate(CSV_LINES)]
    rows += [(2, i + 1, line) for i, line in enumerate(TSV_LINES)]
    if with_repeats:
        rows += [(1, 3, CSV_LINES[2]), (2, 2, TSV_LINES[1])]
    return spark.createDataFrame(rows, "upload_id long, line_no int, line string")


EXPECTED = {
    (1, 1): ["1", "ann", "x", "y", "plain"],
    (1, 2): ["2", "bob, jr", 'say "hi"', "z", 'multi\nline\n\nstill"'],
    (1, 3): ["3", None, None, None, None],
    (1, 4): ["4", "short", None, None, None],
    (1, 5): ["5", "a", "b", "c", "d"],
    (1, 6): ["6", "xtail", 'q"uote', None, None],
    (1, 7): ["7", "open\n", None, None, None],
    (1, 8): ["8", "done", None, None, None],
    (2, 1): ["1", "2"],
    (2, 2): ["x,y,z", None],
    (2, 3): ["q\tr", "s"],
}


@pytest.mark.parametrize("chunk", [4096, 2, 3])
def test_delimited_records_match_hand_parsed(spark, monkeypatch, chunk):
    monkeypatch.setattr(D, "LINES_PER_CHUNK", chunk)
    intake = upload_intake(uploads_frame(spark))
    dl = D.delimited_lines(intake, lines_frame(spark))
    heads = D.headers(dl)
    got = {(r.upload_id, r.record_no): r.fields
           for r in D.aligned_records(D.records(dl), heads).collect()}
    assert got == EXPECTED


def test_headers_and_quarantine(spark):
    intake = upload_intake(uploads_frame(spark))
    dl = D.delimited_lines(intake, lines_frame(spark))
    heads = D.headers(dl)
    names = {(r.upload_id, r.position): r.column_name
             for r in D.normalise_headers(heads).collect()}
    assert [names[(1, i)] for i in range(5)] == ["id", "name1", "_c2", "Name3", "note"]
    bad = {(r.upload_id, r.record_no): (r.reason, r.n_fields, r.n_header)
           for r in D.malformed_records(D.records(dl), heads).collect()}
    assert bad == {(1, 4): ("short", 2, 5), (1, 5): ("long", 6, 5),
                   (1, 7): ("short", 2, 5), (2, 2): ("short", 1, 2)}


def test_upload_intake_cleans_names(spark):
    rows = {r.upload_id: r for r in upload_intake(uploads_frame(spark)).collect()}
    assert len(rows) == 4
    assert rows[1].safe_name == "C:dataodd.CSV" and rows[1].file_type == "csv"
    assert rows[2].safe_name == "..xtable.txt" and rows[2].accepted
    assert rows[3].file_type == "" and not rows[3].accepted
    assert rows[2].stored_path == "uploads/j2_..xtable.txt"


def test_type_inference_joins_kinds(spark):
    cells = [(0, v) for v in ["1", "-2", None]] + [(1, v) for v in ["1", "3000000000"]] \
        + [(2, v) for v in ["1", "123456789012345678901"]] + [(3, v) for v in ["1", "2.5e3", "NaN"]] \
        + [(4, v) for v in ["TRUE", "false"]] + [(5, v) for v in ["2024-01-01", "2024-01-02 10:00:00"]] \
        + [(6, v) for v in ["1", "true"]] + [(7, None)] + [(8, v) for v in ["n/a", "1"]]
    df = spark.createDataFrame(cells, "position int, value string")
    got = {r.position: r.data_type for r in column_kinds(df, ["position"]).collect()}
    assert got == {0: "int", 1: "bigint", 2: "decimal(21,0)", 3: "double", 4: "boolean",
                   5: "timestamp", 6: "string", 7: "string", 8: "string"}


def test_json_documents_lines_and_corrupt(spark):
    docs = {
        10: '[{"id": 1, "tags": ["a"], "geo": {"lat": 1.5}}, 3, {"id": 2.5, "tags": []}]',
        11: '{"a": 1}\n{"b": 2}',
        12: '{"a":',
        13: '{"only": "one", "ü": "é"}',
    }
    rows = [(uid, i + 1, line) for uid, text in docs.items()
            for i, line in enumerate(text.split("\n"))]
    jl = spark.createDataFrame(rows, "upload_id long, line_no int, line string")
    d = J.documents(jl)
    kinds = {r.upload_id: (r.kind, r.n_values)
             for r in J.classify(d, J.line_checks(jl)).collect()}
    assert kinds == {10: ("document", 3), 11: ("lines", 2), 12: ("corrupt", 0),
                     13: ("document", 1)}
    recs = {(r.upload_id, r.record_no): (r["keys"], json.loads(r.record))
            for r in J.document_records(jl).collect()}
    assert recs[(10, 2)] == (["id", "tags"], {"id": 2.5, "tags": []})
    assert recs[(13, 1)][1]["ü"] == "é"
    schema = {(r.upload_id, r.path): r.data_type
              for r in J.merged_schema(J.document_records(jl)).collect()}
    assert schema[(10, "id")] == "double"
    assert schema[(10, "tags")] == "array" and schema[(10, "tags[]")] == "string"
    assert schema[(10, "geo")] == "struct" and schema[(10, "geo.lat")] == "double"


def test_json_documents_match_a_strict_parser(spark):
    texts = ["[1,2]", "\u00a0[1,2]", "[1,\u00a0]", "[\u00a0]", "[ \t]", "[]", "", " \n ", "12", "12\n13", '"a,[b"', '"a"\n\t',
             "[1,]", "[,]", "[1}", "[[1,2],\n[3]]", '[{"a":\n"],"},\n7\n]', '[{"a":1}]\nx', '{"a":[1,\n2]}', '{"a":1}{',
             '{}\n{}', "]", "[1]]", '["a\\"]"]', '["a', "null", "\ufeff[1]", '[NaN]', '[{"a":"' + "x" * 100_000 + '"}]']
    rows = [(i, n, line) for i, text in enumerate(texts) for n, line in enumerate(text.split("\n"), 1)]
    want = {}
    for i, text in enumerate(texts):
        try:
            value = J.strict_loads(text)
            want[i] = (True, len(value) if isinstance(value, list) else 1)
        except ValueError:
            want[i] = (False, 0)
    jl = spark.createDataFrame(rows, "upload_id long, line_no int, line string")
    assert {r.upload_id: (r.valid, r.n_values) for r in J.documents(jl).collect()} == want


def test_pdf_pages_split_on_form_feeds(spark):
    df = spark.createDataFrame([(1, bytearray(b"a\x0c\x0cb")), (2, bytearray(b""))],
                               "upload_id long, content binary")
    pages = [(r.upload_id, r.page_no, r.pdf_content) for r in P.pages(df).collect()]
    assert sorted(pages) == [(1, 1, "a"), (1, 2, ""), (1, 3, "b"), (2, 1, "")]
    stats = {r.upload_id: r for r in P.page_stats(P.pages(df)).collect()}
    assert stats[1].pages == 3 and stats[1].blank_pages == 1 and stats[1].words == 2


def test_profile_of_mixed_columns(spark):
    df = spark.createDataFrame(
        [(1, 1.5, "10", True), (2, float("nan"), "9", False),
         (3, None, "n/a", True), (4, 4.5, "20", None)],
        "id int, x double, code string, flag boolean")
    rows = {r.column: r for r in profile.describe_columns(df).collect()}
    assert rows["id"]["count"] == 4 and math.isclose(rows["id"].stddev, 1.290994, rel_tol=1e-6)
    assert rows["x"]["count"] == 3 and math.isnan(rows["x"].mean) and rows["x"].max == "NaN"
    assert math.isclose(rows["code"].mean, 13.0) and rows["code"].max == "n/a"
    assert rows["flag"]["count"] is None and rows["flag"].null_pct == 25.0
    empty = profile.null_percentages(df.limit(0)).collect()
    assert all(r.null_pct is None for r in empty)


def test_approx_distinct_exact_when_small(spark):
    df = spark.range(5000).select((F.col("id") % 7).alias("small"), F.col("id").alias("big"))
    got = {r.column: r.n_distinct_est for r in profile.approx_distinct_counts(df).collect()}
    assert got["small"] == 7
    assert abs(got["big"] - 5000) <= 500


def test_scaling_metrics_rules(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 1, 1)
    rows = [(1, "km", 2, 8.0), (2, "km", 1, 12.0), (3, "km", 2, 8.0), (4, "km", 4, 4.0),
            (5, "km", 1, 10.0), (6, "km", 8, 2.0), (7, "km", 4, 0.0), (8, "fp", 4, 3.0),
            (9, "fp", 1, 0.0), (10, "fp", 2, 1.0), (11, "km", 1, None)]
    df = spark.createDataFrame(
        [(i, job, n, t0 + dt.timedelta(hours=i * 7), s) for i, job, n, s in rows],
        "run_id long, job_name string, nodes int, started_at timestamp, seconds double")
    got = {r.run_id: (r.speedup, r.efficiency)
           for r in scaling.scaling_metrics(df).collect()}
    assert got == {1: (0.0, 0.0), 2: (1.0, 1.0), 3: (1.5, 0.75), 4: (3.0, 0.75),
                   5: (1.0, 1.0), 6: (5.0, 0.625), 7: (0.0, 0.0), 8: (0.0, 0.0),
                   9: (1.0, 1.0), 10: (0.0, 0.0), 11: (0.0, 0.0)}


def test_current_status_ignores_arrival_order(spark):
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    rows = [("j", "RECEIVED", t, t, None), ("j", "FAILED", t + dt.timedelta(1), t, '{"error":"x"}'),
            ("j", "READY", t + dt.timedelta(1), t + dt.timedelta(3), None),
            ("j", "READY", t + dt.timedelta(1), t + dt.timedelta(5), None)]
    log = spark.createDataFrame(rows, "job_id string, status string, ts timestamp, "
                                      "arrived_at timestamp, detail string")
    cur = joblog.current_status(log).first()
    assert cur.status == "READY" and cur.events == 3
    assert cur.last_arrived_at == t + dt.timedelta(5)
