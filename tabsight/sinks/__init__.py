"""Result writers: CSV tables, JSON summaries, the job status log and the
run-timing log."""

from tabsight.sinks.results import (  # re-exported for callers
    record_status, record_statuses, run_timer, upsert_table, write_result_csv,
    write_summary_json, write_table)

__all__ = ["record_status", "record_statuses", "run_timer", "upsert_table",
           "write_result_csv",
           "write_summary_json", "write_table"]
