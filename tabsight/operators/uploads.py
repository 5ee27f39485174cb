"""The upload registry: cleaned names, file types, volumes and repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsight.functions.columns import utc_date

# File types the service accepts, by the last extension of the file name.
ACCEPTED_TYPES = ["csv", "json", "txt", "pdf"]


def safe_name(file_name: Column) -> Column:
    """The file name with every '/' and '\\' removed, nothing else changed."""
    return F.translate(file_name, "/\\", "")


def file_type(file_name: Column) -> Column:
    """Lower-cased text after the last '.', or '' when there is none."""
    return F.when(F.instr(file_name, ".") > 0,
                  F.lower(F.substring_index(file_name, ".", -1))).otherwise(F.lit(""))


def upload_intake(uploads: DataFrame) -> DataFrame:
    """Register every upload once (replayed registrations collapse): cleaned
    name, file type, acceptance and stored path."""
    once = uploads.dropDuplicates(["upload_id"])
    ft = file_type(F.col("file_name"))
    safe = safe_name(F.col("file_name"))
    return once.select(
        "upload_id", "job_id", safe.alias("safe_name"), ft.alias("file_type"),
        ft.isin(*ACCEPTED_TYPES).alias("accepted"),
        F.concat(F.lit("uploads/"), F.col("job_id"), F.lit("_"), safe)
        .alias("stored_path"),
        "uploaded_at", "nodes_setting", "size_bytes")


def upload_volume_daily(intake: DataFrame) -> DataFrame:
    """Per (UTC day, file type): uploads, declared bytes, distinct names."""
    return (intake.groupBy(utc_date(F.col("uploaded_at")).alias("day"), "file_type")
            .agg(F.count(F.lit(1)).alias("uploads"),
                 F.sum("size_bytes").cast("bigint").alias("declared_bytes"),
                 F.count_distinct("safe_name").alias("distinct_names")))


def repeat_uploads(intake: DataFrame) -> DataFrame:
    """Files uploaded more than once, by cleaned name and declared size."""
    first = F.min_by("upload_id", F.struct("uploaded_at", "upload_id"))
    return (intake.groupBy("safe_name", "size_bytes")
            .agg(F.count(F.lit(1)).alias("copies"),
                 first.alias("first_upload_id"),
                 F.min("uploaded_at").alias("first_at"),
                 F.max("uploaded_at").alias("last_at"))
            .where(F.col("copies") >= 2))
