"""Readers of files on disk and the result writers, by round trip."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tabsight.sinks import write_result_csv, write_summary_json
from tabsight.sources.files import load_dataset, read_csv, read_json
from tabsight.sources.pdf import read_pdf_pages
from tests.compare import diff


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tabsight-files-")


def test_csv_tsv_json_round_trips(spark, small_dir, scratch):
    customer = spark.read.parquet(f"{small_dir}/customer.parquet")
    customer.write.option("header", True).csv(f"{scratch}/c.csv")
    customer.write.option("header", True).option("sep", "\t").csv(f"{scratch}/c.txt")
    customer.write.json(f"{scratch}/c.jsonl")
    for path, fmt in [(f"{scratch}/c.csv", None), (f"{scratch}/c.txt", None),
                      (f"{scratch}/c.jsonl", "jsonl")]:
        back = load_dataset(spark, path, fmt).select(
            *[F.col(c).cast(t) for c, t in customer.dtypes])
        a, b = diff(back.collect(), customer.collect())
        assert not a and not b, path


def test_csv_reader_handles_quotes_and_short_rows(spark, scratch):
    path = f"{scratch}/odd.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write('a,b\n3\n"x ""q""",5\n')
    rows = read_csv(spark, path).collect()
    assert rows[0]["b"] is None and rows[1]["a"] == 'x "q"'


def test_json_document_and_corrupt_file(spark, scratch):
    good = f"{scratch}/doc.json"
    with open(good, "w", encoding="utf-8") as f:
        f.write('[{"id": 1, "tags": ["a", "b"], "geo": {"lat": 1.5}},\n {"id": 2, "tags": []}]')
    df = read_json(spark, good)
    assert df.count() == 2 and "geo" in df.columns
    bad = f"{scratch}/bad.json"
    with open(bad, "w", encoding="utf-8") as f:
        f.write('{"a":')
    with pytest.raises(ValueError):
        read_json(spark, bad)


def test_pdf_files_use_the_given_extractor(spark, scratch):
    os.makedirs(f"{scratch}/pdfs")
    with open(f"{scratch}/pdfs/one.pdf", "wb") as f:
        f.write(b"a\x0c\x0cb")
    df = read_pdf_pages(spark, f"{scratch}/pdfs",
                        extractor=lambda data: data.decode("utf-8").split("\x0c"))
    assert sorted((r.page_no, r.pdf_content) for r in df.collect()) == \
        [(1, "a"), (2, ""), (3, "b")]


def test_result_writers(spark, scratch):
    df = spark.createDataFrame([(["a", "b"], 3)], "items array<string>, freq long")
    path = write_result_csv(df, scratch, "run1", "itemsets")
    back = spark.read.option("header", True).option("escape", '"').csv(path).collect()
    assert json.loads(back[0]["items"]) == ["a", "b"] and back[0]["freq"] == "3"
    meta = write_summary_json(spark, {"minSupport": 0.1, "note": "é"}, scratch, "run1", "meta")
    text = "".join(r.value for r in spark.read.text(meta).collect())
    assert json.loads(text) == {"minSupport": 0.1, "note": "é"} and "é" in text


def test_upsert_keeps_newest_row_per_key(spark, scratch):
    from tabsight.sinks import upsert_table
    path = f"{scratch}/table"
    first = spark.createDataFrame([("a", 1, "x"), ("b", 5, "y")], "k string, v int, s string")
    upsert_table(spark, path, first, ["k"], ["v"])
    second = spark.createDataFrame([("a", 2, "z"), ("b", 3, "old")], "k string, v int, s string")
    got = {r.k: (r.v, r.s) for r in upsert_table(spark, path, second, ["k"], ["v"]).collect()}
    assert got == {"a": (2, "z"), "b": (5, "y")}


def test_command_line_runs_a_report(spark, tiny_dir, scratch):
    from tabsight.__main__ import main
    assert main(["table_shape", tiny_dir, f"{scratch}/shape"]) == 0
    row = spark.read.parquet(f"{scratch}/shape").first()
    assert row.columns == 17 and row.rows > 0
    assert main(["encode_items", tiny_dir, f"{scratch}/items", "--format", "csv"]) == 0
    assert spark.read.option("header", True).csv(f"{scratch}/items").count() > 0
