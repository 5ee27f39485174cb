"""Reports over uploads: the registry, the stored text lines of CSV, TSV and
JSON files, and the stored content of PDF files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsight.functions.scan import running_sum
from tabsight.operators import uploads as U
from tabsight.operators.inference import column_kinds, number_value
from tabsight.session import materialize, output_dir
from tabsight.sinks import record_statuses
from tabsight.sources import delimited as D
from tabsight.sources import json_docs as J
from tabsight.sources import pdf as P
from tabsight.sources.tables import read_table
from tabsight.sources.typed import read_typed

# Exports of electricity meters, and the texts they write for missing values.
METER_SCHEMA = T.StructType([
    T.StructField("meter_id", T.IntegerType()), T.StructField("read_at", T.TimestampType()),
    T.StructField("kwh", T.DoubleType()), T.StructField("voltage", T.DoubleType()),
    T.StructField("phase", T.StringType()), T.StructField("ok", T.BooleanType())])
METER_NULLS = ("n/a", "NULL")


def intake(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.upload_intake(read_table(spark, data_dir, "uploads"))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_lines")


def upload_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register every upload once; record RECEIVED then STORED for its job
    and write the registry table."""
    reg = intake(spark, data_dir).drop("size_bytes")
    out = output_dir(spark, "intake")
    reg.write.mode("overwrite").parquet(f"{out}/registry")
    reg = spark.read.parquet(f"{out}/registry")
    record_statuses(reg, f"{out}/status", "RECEIVED")
    detail = F.to_json(F.struct(F.col("stored_path").alias("file_path"), "file_type"))
    record_statuses(reg, f"{out}/status", "STORED", detail)
    return reg


def upload_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads, declared bytes and distinct names per day and file type."""
    return U.upload_volume_daily(intake(spark, data_dir))


def repeat_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files uploaded more than once (same cleaned name and size)."""
    return U.repeat_uploads(intake(spark, data_dir))


def _delimited(spark, data_dir, types=("csv", "txt")):
    dl = D.delimited_lines(intake(spark, data_dir), _lines(spark, data_dir), types)
    return dl, D.headers(dl)


def _aligned(spark, data_dir, types=("csv", "txt")) -> DataFrame:
    dl = D.delimited_lines(intake(spark, data_dir), _lines(spark, data_dir), types)
    return D.aligned_records(D.records(dl))


def read_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every CSV upload, aligned to its header."""
    return _aligned(spark, data_dir, ("csv",)).select("upload_id", "record_no", "fields")


def read_tsv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every tab-separated .txt upload, aligned to its header."""
    return _aligned(spark, data_dir, ("txt",)).select("upload_id", "record_no", "fields")


def normalise_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names each delimited upload's header gives."""
    _, heads = _delimited(spark, data_dir)
    return D.normalise_headers(heads)


def _cells(aligned: DataFrame) -> DataFrame:
    return aligned.select("upload_id", "record_no",
                          F.posexplode("fields").alias("position", "value")) \
        .withColumn("position", F.col("position").cast("int"))


def _column_types(aligned: DataFrame, names: DataFrame) -> DataFrame:
    kinds = column_kinds(_cells(aligned), ["upload_id", "position"])
    return (names.join(kinds, ["upload_id", "position"], "left")
            .select("upload_id", "position", "column_name",
                    F.coalesce("data_type", F.lit("string")).alias("data_type")))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inferred type of every column of every delimited upload."""
    dl, heads = _delimited(spark, data_dir)
    aligned = D.aligned_records(D.records(dl))
    return _column_types(aligned, D.normalise_headers(heads))


def profile_per_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record count and NULL share of every column of every delimited
    upload."""
    dl, heads = _delimited(spark, data_dir)
    # Every record has a field for each column of its header.
    counts = (_cells(D.aligned_records(D.records(dl))).groupBy("upload_id", "position")
              .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("value").isNull()).alias("nulls")))
    out = D.normalise_headers(heads).join(counts, ["upload_id", "position"], "left")
    n = F.coalesce(F.col("rows"), F.lit(0))
    return out.select("upload_id", "position", "column_name", n.alias("rows"),
                      F.try_divide(F.lit(100.0) * F.coalesce("nulls", F.lit(0)), n)
                      .alias("null_pct"))


def summary_stats_per_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, stddev, min and max of every numeric column of every
    delimited upload."""
    dl, heads = _delimited(spark, data_dir)
    cells = _cells(D.aligned_records(D.records(dl))).withColumn("number", number_value(F.col("value")))
    # Types and statistics come from one pass; only then is it known which
    # columns hold nothing but numbers.
    x = F.col("number")
    stats = column_kinds(cells, ["upload_id", "position"], also={
        "count": F.count(x), "mean": F.avg(x), "stddev": F.stddev_samp(x), "min": F.min(x), "max": F.max(x)})
    numeric = stats.where(F.col("data_type").isin("int", "bigint", "double")
                          | F.col("data_type").startswith("decimal"))
    path = output_dir(spark, "upload_summary")
    (D.normalise_headers(heads).join(numeric, ["upload_id", "position"])
     .select("upload_id", "position", "column_name", "count", "mean", "stddev", "min", "max")
     .write.mode("overwrite").parquet(path))
    return spark.read.parquet(path)


def load_with_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored meter exports as one table of typed readings.

    Exports are the CSV and TSV uploads whose header is exactly the schema's.
    Records with fields that don't fit also go, as read, to a table of their
    own, so that their senders can be told."""
    _, heads = _delimited(spark, data_dir)
    exports = heads.where(F.col("header") == F.array(*map(F.lit, METER_SCHEMA.names)))
    # Only the exports' lines are parsed into records.
    lines = D.delimited_lines(intake(spark, data_dir).join(exports, "upload_id", "left_semi"), _lines(spark, data_dir))
    records = D.aligned_records(D.records(lines)).drop("file_type").withColumn("as_read", F.col("fields"))
    typed = read_typed(records, METER_SCHEMA, METER_NULLS)
    out = output_dir(spark, "meter_readings")
    typed.drop("as_read").write.mode("overwrite").parquet(f"{out}/readings")
    (typed.where(F.size("bad_fields") > 0)
     .select("upload_id", "record_no", F.col("as_read").alias("fields"), "bad_fields")
     .write.mode("overwrite").parquet(f"{out}/bad_records"))
    return spark.read.parquet(f"{out}/readings")


def quarantine_malformed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose field count differs from the header's go to the
    quarantine table; the others go, aligned, to the parsed table."""
    recs = D.records(D.delimited_lines(intake(spark, data_dir), _lines(spark, data_dir)))
    out = output_dir(spark, "quarantine")
    D.malformed_records(recs).write.mode("overwrite").parquet(f"{out}/quarantine")
    good = recs.where(F.size("raw_fields") == F.col("n_header"))
    D.aligned_records(good).write.mode("overwrite").parquet(f"{out}/parsed")
    return spark.read.parquet(f"{out}/quarantine")


def _json(spark, data_dir):
    jl = J.json_lines(intake(spark, data_dir), _lines(spark, data_dir))
    return jl, J.documents(jl)


def json_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each JSON upload classified as document, JSON Lines or corrupt."""
    jl, docs = _json(spark, data_dir)
    docs = materialize(docs, "json-documents")
    return J.classify(docs, J.line_checks(J.lines_to_check(jl, docs)))


def read_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every JSON upload that is one document."""
    return J.document_records(J.json_lines(intake(spark, data_dir), _lines(spark, data_dir)))


def read_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object lines of every JSON Lines upload."""
    jl, docs = _json(spark, data_dir)
    docs = materialize(docs, "json-documents")
    checks = J.line_checks(J.lines_to_check(jl, docs)).persist()
    try:
        kinds = J.classify(docs, checks).where(F.col("kind") == "lines")
        rows = (checks.join(kinds.select("upload_id"), "upload_id", "left_semi")
                .where(F.col("is_object"))
                .select("upload_id", F.col("line_no").cast("int").alias("line_no"),
                        "keys", "record"))
        path = output_dir(spark, "json_lines")
        rows.write.mode("overwrite").parquet(path)
    finally:
        checks.unpersist()
    return spark.read.parquet(path)


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field path of every JSON document upload with its merged type."""
    return J.merged_schema(read_json_documents(spark, data_dir))


def _pdf_pages(spark, data_dir) -> DataFrame:
    return P.pages(read_table(spark, data_dir, "pdf_files"))


def read_pdf_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text row per page of every PDF upload."""
    return _pdf_pages(spark, data_dir)


def pdf_page_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages, blank pages, characters and words per PDF upload."""
    return P.page_stats(_pdf_pages(spark, data_dir))


def pdf_descriptive_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics job on every PDF upload's page table; the stats table
    is written as CSV per upload with a JSON summary, and RUNNING then
    FINISHED is recorded for each upload's job."""
    out = output_dir(spark, "pdf_statistics")
    jobs = intake(spark, data_dir).select("upload_id", "job_id")
    stored = read_table(spark, data_dir, "pdf_files").select("upload_id")
    # Recorded before the work, so that a crash leaves a trace.
    record_statuses(jobs.join(stored, "upload_id", "left_semi"), f"{out}/status", "RUNNING",
                    F.lit('{"job": "Descriptive Statistics"}'))
    stats = P.page_table_profile(_pdf_pages(spark, data_dir))
    stats.write.mode("overwrite").parquet(f"{out}/table")
    stats = spark.read.parquet(f"{out}/table")
    with_jobs = stats.join(jobs, "upload_id")
    (stats.write.mode("overwrite").partitionBy("upload_id")
     .option("header", True).csv(f"{out}/stats_table"))
    summary = F.to_json(F.struct("rows", F.lit(1).alias("columns"),
                                 F.array(F.struct(F.lit("pdf_content").alias("column"),
                                                  F.lit("string").alias("dtype")))
                                 .alias("dtypes"),
                                 F.create_map(F.lit("pdf_content"), F.col("null_pct"))
                                 .alias("null_percentage")))
    (stats.select("upload_id", summary.alias("value")).write.mode("overwrite")
     .partitionBy("upload_id").text(f"{out}/stats_summary"))
    record_statuses(with_jobs, f"{out}/status", "FINISHED")
    return stats


def upload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every accepted upload with the reader of its type and mark it
    READY or FAILED with record and column counts; VALIDATING and the
    outcome (with the error text of failures) go to the status log."""
    reg = intake(spark, data_dir).where(F.col("accepted"))
    out = output_dir(spark, "validation")
    record_statuses(reg, f"{out}/status", "VALIDATING")
    lines = _lines(spark, data_dir)
    dl = D.delimited_lines(reg, lines)
    heads = D.headers(dl)
    n_recs = D.records(dl).groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_rec"))
    delim = (heads.join(n_recs, "upload_id", "left")
             .select("upload_id", F.lit("READY").alias("status"),
                     F.coalesce("n_rec", F.lit(0)).cast("bigint").alias("n_records"),
                     F.size("header").cast("int").alias("n_columns"),
                     F.lit(None).cast("string").alias("error")))
    jl = J.json_lines(reg, lines)
    docs, recs = J.parse_documents(jl)
    docs = materialize(docs, "json-documents")
    kinds = J.classify(docs, J.line_checks(J.lines_to_check(jl, docs)))
    keys = (recs.select("upload_id", F.explode("keys").alias("k"))
            .groupBy("upload_id").agg(F.count_distinct("k").alias("n_keys")))
    is_doc = F.col("kind") == "document"
    js = (kinds.join(keys, "upload_id", "left")
          .select("upload_id", F.when(is_doc, "READY").otherwise("FAILED").alias("status"),
                  F.when(is_doc, F.col("n_values")).alias("n_records"),
                  F.when(is_doc, F.coalesce("n_keys", F.lit(0))).cast("int").alias("n_columns"),
                  F.when(~is_doc, F.concat(F.lit("not a JSON document: "), F.col("kind")))
                  .alias("error")))
    pdf = (P.pages(read_table(spark, data_dir, "pdf_files"))
           .groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_records"))
           .select("upload_id", F.lit("READY").alias("status"), "n_records",
                   F.lit(1).alias("n_columns"), F.lit(None).cast("string").alias("error")))
    found = delim.unionByName(js).unionByName(pdf)
    result = (reg.select("upload_id", "job_id", "file_type")
              .join(found, "upload_id", "left")
              .select("upload_id", "job_id", "file_type",
                      F.coalesce("status", F.lit("FAILED")).alias("status"),
                      "n_records", "n_columns",
                      F.when(F.col("status").isNull(),
                             F.when(F.col("file_type") == "pdf", "no stored PDF content")
                             .otherwise("no header line")).otherwise(F.col("error"))
                      .alias("error")))
    result.write.mode("overwrite").parquet(f"{out}/result")
    result = spark.read.parquet(f"{out}/result")
    for status in ("READY", "FAILED"):
        detail = F.to_json(F.struct("error")) if status == "FAILED" else None
        record_statuses(result.where(F.col("status") == status), f"{out}/status",
                        status, detail)
    return result.select("upload_id", "file_type", "status", "n_records", "n_columns")


def duplicate_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of uploads with identical content.

    A text upload's content is its line sequence; it is fingerprinted in
    parallel from (ordinal, line) hashes summed per upload, so even a huge
    upload is never gathered in one place.  PDF contents are fingerprinted
    by SHA-256.  Equal (kind, size, fingerprint) form a group."""
    lines = _lines(spark, data_dir).dropDuplicates(["upload_id", "line_no"])
    chunked = lines.withColumn("__chunk", (F.col("line_no") / 4096).cast("long"))
    ordinal = running_sum(chunked, ["upload_id"], "__chunk", ["line_no"],
                          F.lit(1).cast("long"), "ordinal", inclusive=True)
    p = F.lit(2147483647)
    h1 = F.pmod(F.xxhash64(F.col("ordinal"), F.col("line")), p)
    h2 = F.pmod(F.xxhash64(F.col("line"), F.col("ordinal"), F.lit("tabsight")), p)
    h3 = F.pmod(F.hash(F.col("ordinal"), F.col("line")), p)
    text = (ordinal.groupBy("upload_id")
            .agg(F.count(F.lit(1)).alias("size"), F.sum(h1).alias("a"),
                 F.sum(h2).alias("b"), F.sum(h3).alias("c"))
            .select("upload_id", F.lit("text").alias("kind"), "size",
                    F.concat_ws(":", "a", "b", "c").alias("fp")))
    pdf = (read_table(spark, data_dir, "pdf_files")
           .select("upload_id", F.lit("pdf").alias("kind"),
                   F.length("content").cast("bigint").alias("size"),
                   F.sha2(F.col("content"), 256).alias("fp")))
    both = text.unionByName(pdf)
    return (both.groupBy("kind", "size", "fp")
            .agg(F.array_sort(F.collect_list("upload_id")).alias("upload_ids"),
                 F.count(F.lit(1)).alias("n_uploads"))
            .where(F.col("n_uploads") >= 2)
            .select("upload_ids", "n_uploads", "size"))


def upload_outcomes_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file type: registered uploads and how many of their jobs became
    READY, FAILED, FINISHED, or are still without an outcome - where the
    service loses uploads."""
    from tabsight.operators.joblog import STATUS_ORDER
    log = read_table(spark, data_dir, "job_events")
    flags = log.groupBy("job_id").agg(*[
        F.max(F.when(F.col("status") == s, 1).otherwise(0)).alias(s.lower())
        for s in STATUS_ORDER])
    reg = intake(spark, data_dir).select("upload_id", "job_id", "file_type")
    joined = reg.join(flags, "job_id", "left")
    none = F.coalesce(F.col("ready"), F.lit(0)) + F.coalesce(F.col("failed"), F.lit(0)) == 0
    return joined.groupBy("file_type").agg(
        F.count(F.lit(1)).alias("uploads"),
        F.sum(F.coalesce("ready", F.lit(0))).cast("bigint").alias("ready"),
        F.sum(F.coalesce("failed", F.lit(0))).cast("bigint").alias("failed"),
        F.sum(F.coalesce("finished", F.lit(0))).cast("bigint").alias("finished"),
        F.count_if(none).alias("no_outcome"))
