"""Readers for uploaded files on disk: CSV, tab-separated .txt, JSON, PDF
and Parquet, chosen by extension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, sep: str = ",",
             schema: StructType | None = None, **options) -> DataFrame:
    """Delimited text with a header; types inferred unless ``schema`` is
    given.  Doubled quotes inside quoted fields are read as one quote;
    ``multiLine=True`` also reads quoted line breaks (at the cost of
    splitting files)."""
    reader = (spark.read.option("header", True).option("sep", sep)
              .option("escape", '"'))
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def read_tsv(spark: SparkSession, path: str, **options) -> DataFrame:
    """A ``.txt`` upload: a tab-separated table with a header."""
    return read_csv(spark, path, sep="\t", **options)


def read_json(spark: SparkSession, path: str, multiline: bool = True,
              schema: StructType | None = None, **options) -> DataFrame:
    """JSON: each file one document (``multiline=True``) or JSON Lines.
    Nesting is kept.  A file that only yields corrupt records raises."""
    reader = spark.read.options(**options).option("multiLine", multiline)
    if schema:
        reader = reader.schema(schema)
    df = reader.json(path)
    if df.columns == ["_corrupt_record"]:
        raise ValueError(f"{path}: not valid JSON")
    return df


def load_dataset(spark: SparkSession, path: str, fmt: str | None = None,
                 schema: StructType | None = None, **options) -> DataFrame:
    """Read an upload by its type (default: the lower-cased last extension):
    csv, txt (tab-separated), json, jsonl, pdf or parquet.

    CSV, txt and JSON take a ``schema`` instead of inferring one, and Spark's
    reader options, such as ``multiLine=True`` for quoted line breaks."""
    kind = (fmt or path.rsplit(".", 1)[-1]).lower()
    if kind == "csv":
        return read_csv(spark, path, schema=schema, **options)
    if kind == "txt":
        return read_tsv(spark, path, schema=schema, **options)
    if kind in ("json", "jsonl"):
        return read_json(spark, path, multiline=kind == "json", schema=schema, **options)
    if schema or options:
        raise ValueError(f"{kind} files take no schema or options")
    if kind == "pdf":
        from tabsight.sources.pdf import read_pdf_pages
        return read_pdf_pages(spark, path)
    if kind == "parquet":
        return spark.read.parquet(path)
    raise ValueError(f"unsupported file type: {kind!r}")
