"""PDF uploads as page tables.

Stored PDF contents here are UTF-8 page texts separated by form feeds, so a
page split is a built-in ``split``.  For real PDF files on disk,
:func:`read_pdf_pages` reads them with Spark's ``binaryFile`` source and runs
a text extractor per file on the executors.
"""

from __future__ import annotations

from typing import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.operators.inference import number_value


def pages(pdf_files: DataFrame, key: str = "upload_id") -> DataFrame:
    """One row per page: ``<key>, page_no`` (from 1), ``pdf_content`` (the
    page text exactly).  Empty pages are kept; zero bytes give one empty
    page."""
    text = F.decode(F.col("content"), "UTF-8")
    return (pdf_files.select(key, F.posexplode(F.split(text, "\f", -1))
                             .alias("i", "pdf_content"))
            .select(key, (F.col("i") + 1).cast("int").alias("page_no"),
                    "pdf_content"))


def page_stats(page_rows: DataFrame, key: str = "upload_id") -> DataFrame:
    """Per upload: pages, blank pages (empty or only Unicode white space),
    characters (code points) and words (runs of non-white-space)."""
    text = F.col("pdf_content")
    blank = text.rlike("(?U)^\\s*$")
    return page_rows.groupBy(key).agg(
        F.count(F.lit(1)).cast("int").alias("pages"),
        F.count_if(blank).cast("int").alias("blank_pages"),
        F.sum(F.length(text)).cast("bigint").alias("chars"),
        F.sum(F.regexp_count(text, F.lit("(?U)\\S+"))).cast("bigint").alias("words"))


def page_table_profile(page_rows: DataFrame, key: str = "upload_id") -> DataFrame:
    """The statistics job on each upload's one-column page table: pages,
    NULL share (pages are never NULL), count, smallest and largest page text
    and the mean of page texts that read as numbers."""
    text = F.col("pdf_content")
    return page_rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.lit(100.0) * F.count_if(text.isNull()) / F.count(F.lit(1))).alias("null_pct"),
        F.count(text).alias("count"),
        F.min(text).alias("min_text"), F.max(text).alias("max_text"),
        F.avg(number_value(text)).alias("mean_value"))


def _default_extractor(data: bytes) -> list[str]:
    try:
        from pypdf import PdfReader
    except ImportError as exc:
        raise RuntimeError("reading PDF files needs the pypdf package") from exc
    import io
    reader = PdfReader(io.BytesIO(data))
    return [page.extract_text() or "" for page in reader.pages]


def read_pdf_pages(spark: SparkSession, path: str,
                   extractor: Callable[[bytes], Iterable[str]] | None = None) -> DataFrame:
    """Read PDF files under ``path`` into ``path, page_no, pdf_content``.
    Files are read in parallel; each file's pages are extracted by
    ``extractor`` (default: pypdf) inside a task."""
    extract = extractor or _default_extractor

    def run(batches):
        for batch in batches:
            out = {"path": [], "page_no": [], "pdf_content": []}
            for p, content in zip(batch["path"], batch["content"]):
                for i, text in enumerate(extract(bytes(content)), 1):
                    out["path"].append(p)
                    out["page_no"].append(i)
                    out["pdf_content"].append(text)
            yield pd.DataFrame(out)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(run, "path string, page_no int, pdf_content string")
