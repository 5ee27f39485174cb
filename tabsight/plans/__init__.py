"""Reports over a folder of the service's tables.

Every report is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` (``<data_dir>/<table>.parquet``) and returns
its result, lazily unless the report's job is to write output, record
statuses or fit a model.

Next to the report modules, ``<report>.sql`` files state in DuckDB SQL what
several reports return; :func:`reference_sql` loads them for tests.
"""

from __future__ import annotations

from pathlib import Path


def reference_sql() -> dict[str, str]:
    """Report name -> DuckDB SQL over the tables (as views by name)."""
    here = Path(__file__).parent
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(here.glob("*.sql"))}
