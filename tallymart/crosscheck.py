"""Load the DuckDB reference queries, written independently of the Spark jobs to test their output.

Each query is stored in the ``sql`` folder of its job's package, is named after the job, and reads the
source folder's tables as views. A ``{{name}}`` placeholder expands to a list of common table
expressions shared by several files.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_SQL_PATHS = {
    "silver_layer": _PACKAGE_DIR / "plans/sql/silver_layer.sql",
    "gold_layer": _PACKAGE_DIR / "plans/sql/gold_layer.sql",
    "latest_changes": _PACKAGE_DIR / "plans/sql/latest_changes.sql",
    "parsed_records": _PACKAGE_DIR / "sources/sql/parsed_records.sql",
    "check_results": _PACKAGE_DIR / "quality/sql/check_results.sql",
    "approved_figures": _PACKAGE_DIR / "quality/sql/approved_figures.sql",
}


def has_sql(job: Callable) -> bool:
    return _get_sql_path(job).exists()


def load_job_sql(job: Callable) -> str:
    """Return the job's reference SQL with all placeholders expanded."""
    return _render_sql_template(_get_sql_path(job))


def _render_sql_template(path: Path) -> str:
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: _render_sql_template(_SHARED_SQL_PATHS[match[1]]),
        path.read_text(),
    )


def _get_sql_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
