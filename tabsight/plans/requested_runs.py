"""The service's entry point: run every requested analysis on its upload.

Each upload is read with the reader its file type selects (CSV, tab-separated
.txt, JSON document or PDF pages) into rows of cells; every run
request is validated against the parameter rules and against its dataset's
columns, and then all runs of one job kind are computed together (see
:mod:`tabsight.operators.requested`).  The result has one row per run:
status FINISHED with a JSON result, or FAILED with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.operators import requested as R
from tabsight.operators.params import validate_params
from tabsight.operators.request_checks import request_outcomes
from tabsight.plans.upload_reports import _column_types, _lines, intake
from tabsight.session import materialize, output_dir
from tabsight.sinks import record_statuses
from tabsight.sources import delimited as D
from tabsight.sources import json_docs as J
from tabsight.sources import pdf as P
from tabsight.sources.tables import read_table


def upload_rows(spark: SparkSession, data_dir: str, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows (upload_id, record_no, cells)`` with each record's cells as
    structs of ``column`` and ``value``, and ``columns (upload_id, column,
    data_type)``, of every readable upload whose id is in ``wanted``."""
    reg = intake(spark, data_dir).join(wanted, "upload_id", "left_semi")
    lines = _lines(spark, data_dir)
    dl = D.delimited_lines(reg, lines)
    aligned = D.aligned_records(D.records(dl))
    names = materialize(D.normalise_headers(D.headers(dl)), "header-names")
    dtypes = _column_types(aligned, names)
    named = names.groupBy("upload_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "column_name"))).alias("named"))
    # A hash join: the records needn't be sorted to find their header.
    drows = aligned.join(named.hint("shuffle_hash"), "upload_id").select(
        "upload_id", "record_no", F.zip_with("named", "fields", lambda n, v: F.struct(
            n["column_name"].alias("column"), v.alias("value"))).alias("cells"))
    recs = materialize(J.document_records(J.json_lines(reg, lines)),
                       "json-records")
    jrows = recs.select("upload_id", "record_no", F.transform(
        F.map_entries(F.from_json("record", "map<string,string>")),
        lambda e: F.struct(e["key"].alias("column"), e["value"].alias("value"))).alias("cells"))
    top = recs.select("upload_id", F.explode("keys").alias("path")).distinct()
    jtypes = J.merged_schema(recs).join(top, ["upload_id", "path"], "left_semi") \
        .select("upload_id", F.col("path").alias("column"), "data_type")
    pages = P.pages(read_table(spark, data_dir, "pdf_files").join(wanted, "upload_id", "left_semi"))
    prows = pages.select("upload_id", F.col("page_no").cast("bigint").alias("record_no"), F.array(F.struct(
        F.lit("pdf_content").alias("column"), F.col("pdf_content").alias("value"))).alias("cells"))
    ptypes = pages.select("upload_id").distinct().select(
        "upload_id", F.lit("pdf_content").alias("column"), F.lit("string").alias("data_type"))
    columns = (dtypes.select("upload_id", F.col("column_name").alias("column"), "data_type")
               .unionByName(jtypes).unionByName(ptypes))
    return (materialize(drows.unionByName(jrows).unionByName(prows), "upload-rows"),
            materialize(columns, "upload-columns"))


def cells_of(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """``upload_id, record_no, column, value`` of the uploads that ``runs``
    analyse, in as many partitions as their records need."""
    uploads = materialize(runs.select("upload_id").distinct(), "analysed-uploads")
    block = (F.col("record_no") / D.LINES_PER_CHUNK).cast("long")
    return (D.spread(rows.join(uploads, "upload_id", "left_semi"), "upload_id", block)
            .select("upload_id", "record_no", F.inline("cells")))


def upload_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per readable upload: ``upload_id``, ``columns`` (map of column
    name to type; of columns with one name the first counts) and
    ``complete_rows``, its records without a missing value or NaN."""
    reg = intake(spark, data_dir).where("accepted")
    lines = _lines(spark, data_dir)
    dl = D.delimited_lines(reg, lines)
    heads = D.headers(dl)
    aligned = materialize(D.aligned_records(D.records(dl)), "aligned-records")
    named = (_column_types(aligned, materialize(D.normalise_headers(heads), "header-names"))
             .groupBy("upload_id").agg(F.array_sort(F.collect_list(
                 F.struct("position", "column_name", "data_type"))).alias("named")))
    named = materialize(named, "column-types")
    whole = F.forall(F.arrays_zip("fields", "named"), lambda x: x["fields"].isNotNull() & ~(
        (x["named"]["data_type"] == "double") & (x["fields"] == "NaN")))
    complete = aligned.join(named.hint("shuffle_hash"), "upload_id").where(whole).groupBy("upload_id").count()
    first_of_name = F.filter("named", lambda x, i: ~F.exists(
        F.slice("named", F.lit(1), i), lambda y: y["column_name"] == x["column_name"]))
    delimited = named.join(complete, "upload_id", "left").select(
        "upload_id", F.map_from_entries(F.transform(first_of_name, lambda x: F.struct(
            x["column_name"], x["data_type"]))).alias("columns"), "count")

    docs, recs = J.parse_documents(J.json_lines(reg, lines))
    docs, recs = materialize(docs, "json-documents"), materialize(recs, "json-records")
    top = recs.select("upload_id", F.explode("keys").alias("path")).distinct()
    columns = (J.merged_schema(recs).join(top, ["upload_id", "path"], "left_semi").groupBy("upload_id")
               .agg(F.map_from_entries(F.collect_list(F.struct("path", "data_type"))).alias("columns")))
    values = F.map_values(F.from_json("record", "map<string,string>"))
    present = F.coalesce(F.size(F.array_compact(values)), F.lit(0))
    complete = (recs.join(columns, "upload_id", "left")
                .where(present == F.coalesce(F.size("columns"), F.lit(0))).groupBy("upload_id").count())
    documents = (docs.where("valid").select("upload_id").join(columns, "upload_id", "left")
                 .join(complete, "upload_id", "left").select("upload_id", "columns", "count"))

    pages = P.pages(read_table(spark, data_dir, "pdf_files").join(reg, "upload_id", "left_semi"))
    texts = pages.groupBy("upload_id").count().select(
        "upload_id", F.create_map(F.lit("pdf_content"), F.lit("string")).alias("columns"), "count")
    return (delimited.unionByName(documents).unionByName(texts)
            .select("upload_id", F.coalesce("columns", F.create_map().cast("map<string,string>")).alias("columns"),
                    F.coalesce("count", F.lit(0)).alias("complete_rows")))


def run_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each requested analysis can run on its upload, with the complete
    rows it gets or the reason why not.  FAILED is recorded, with the reason,
    for the job of each request that can't."""
    requests = read_table(spark, data_dir, "run_requests")
    out = output_dir(spark, "request_outcomes")
    request_outcomes(requests, upload_tables(spark, data_dir)).select(
        "request_id", "upload_id", "job_name", "reason", "complete_rows").write.mode("overwrite").parquet(f"{out}/outcomes")
    outcomes = spark.read.parquet(f"{out}/outcomes")
    jobs = intake(spark, data_dir).select("upload_id", "job_id")
    record_statuses(outcomes.where("reason IS NOT NULL").join(jobs, "upload_id", "left"), f"{out}/status", "FAILED",
                    F.to_json(F.struct("request_id", "job_name", F.col("reason").alias("error"))))
    return outcomes


def run_requested_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every requested analysis on its upload; one row per run with
    ``status``, ``error``, ``n_rows`` (rows the analysis used) and a JSON
    ``result``."""
    runs = read_table(spark, data_dir, "job_runs")
    rows, columns = upload_rows(spark, data_dir, runs.select("upload_id").distinct())
    req = R.check_runs(R.requested_columns(runs), columns)
    rules = validate_params(runs).select("run_id", "reason")
    req = req.join(rules, "run_id").withColumn(
        "error", F.coalesce(F.col("reason"), F.col("error"))).drop("reason")
    req = materialize(req, "run-requests")
    ok = req.where(F.col("error").isNull())

    def of(job: str) -> DataFrame:
        return ok.where(F.col("job_name") == job)

    # Cells take far more room than records: they are only made of uploads with
    # a run that can proceed, and only models ask for complete records.
    cells = materialize(cells_of(rows, ok.where("job_name != 'Statistics'")), "model-cells")
    complete = materialize(R.complete_records(cells, columns), "complete-records")
    present = {r[0] for r in ok.select("job_name").distinct().collect()}
    branches = {
        "Statistics": lambda: R.statistics_results(
            of("Statistics"), cells_of(rows, of("Statistics")), columns),
        "Linear Regression": lambda: R.regression_results(of("Linear Regression"),
                                                          cells, complete),
        "FPGrowth": lambda: R.itemset_results(of("FPGrowth"), cells, complete),
        "K-Means": lambda: R.kmeans_results(of("K-Means"), cells, complete),
        "Decision Tree": lambda: R.tree_results(
            of("Decision Tree").join(runs.select("run_id", "params"), "run_id"),
            cells, complete),
    }
    results = spark.createDataFrame([], "run_id long, n_rows long, result string")
    for job, build in branches.items():
        if job in present:
            results = results.unionByName(build())
    out = req.join(results, "run_id", "left")
    status = (F.when(F.col("error").isNotNull(), "FAILED")
              .when(F.col("result").isNull() | (F.col("n_rows") == 0), "FAILED")
              .otherwise("FINISHED"))
    error = (F.when(F.col("error").isNotNull(), F.col("error"))
             .when((F.col("result").isNull() | (F.col("n_rows") == 0))
                   & (F.col("job_name") == "Statistics"), "no rows")
             .when(F.col("result").isNull() | (F.col("n_rows") == 0), "no complete rows"))
    return out.select("run_id", "job_name", "upload_id", status.alias("status"),
                      error.alias("error"), F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                      "result")
