"""Deciding before any work whether a requested analysis can run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMERIC = ["int", "bigint", "double"]
MODELS = ["K-Means", "Linear Regression", "Decision Tree"]


def request_outcomes(requests: DataFrame, tables: DataFrame) -> DataFrame:
    """Add ``reason`` and ``complete_rows`` to every request.

    ``tables`` has one row per readable upload: ``upload_id``, ``columns`` (map
    of column name to type) and ``complete_rows``.  ``reason`` is the first
    that applies, NULL when the request can run:

    * unreadable: the upload has no table.  Nothing else stops Statistics.
    * bad_parameters: too few columns (two for K-Means, else one), a missing
      target or one among the columns, ``k`` outside 2 to 10, ``max_depth``
      outside 2 to 5, or an unknown job.  NULL ``k`` and ``max_depth`` mean 3;
      NULLs and repeats in ``cols`` are ignored.
    * unknown_column: a column or the target isn't in the table.
    * not_numeric: one of them isn't a number; itemsets take any type.
    * no_complete_rows: every row has a missing value.
    """
    job = F.col("job_name")
    cols = F.array_distinct(F.array_compact("cols"))
    joined = requests.join(tables, "upload_id", "left").withColumn("__cols", cols)
    size, target = F.size("__cols"), F.col("target")
    target_ok = target.isNotNull() & ~F.array_contains("__cols", F.coalesce(target, F.lit("")))
    supervised = job.isin("Linear Regression", "Decision Tree")
    parameters_ok = (
        F.when(job == "K-Means", (size >= 2) & F.coalesce("k", F.lit(3)).between(2, 10))
        .when(job == "Linear Regression", (size >= 1) & target_ok)
        .when(job == "Decision Tree",
              (size >= 1) & target_ok & F.coalesce("max_depth", F.lit(3)).between(2, 5))
        .when(job == "FPGrowth", size >= 1).otherwise(F.lit(False)))
    used = F.when(supervised, F.concat("__cols", F.array("target"))).otherwise(F.col("__cols"))
    kinds = F.transform(used, lambda name: F.element_at("columns", name))
    reason = (F.when(F.col("complete_rows").isNull(), "unreadable")
              .when(job == "Statistics", None)
              .when(~parameters_ok, "bad_parameters")
              .when(F.exists(kinds, lambda kind: kind.isNull()), "unknown_column")
              .when(job.isin(MODELS) & F.exists(kinds, lambda kind: ~kind.isin(NUMERIC)), "not_numeric")
              .when(F.col("complete_rows") == 0, "no_complete_rows"))
    return joined.withColumn("reason", reason).drop("__cols", "columns")
