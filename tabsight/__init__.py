"""tabsight: profile, model and track uploaded tabular data on Spark.

The library is a set of plain functions from DataFrames to DataFrames that run
on the caller's SparkSession:

* ``tabsight.sources``   – readers for uploaded files and for the service's
  own tables (upload lines, PDF contents, job logs, run records).
* ``tabsight.operators`` – profiling, data preparation, model fitting,
  itemset mining, run scaling metrics and job-log analytics.
* ``tabsight.functions`` – column expressions shared by the operators.
* ``tabsight.sinks``     – CSV/JSON result writers and the job status log.
* ``tabsight.plans``     – end-to-end reports over a folder of tables.
* ``tabsight.streaming`` – incremental versions of the stateful reports.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so the pandas UDFs it
    defines run on executors where the package is not installed."""
    import sys
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
