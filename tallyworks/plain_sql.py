"""Reference DuckDB queries that define each job's expected result independently of its Spark code.

A job's query is stored in ``<job>.sql`` next to its module. An ``-- include <name>`` line expands
to the shared fragment ``<name>.sql`` in the same directory.
"""

import inspect
import re
from pathlib import Path

from tallyworks.registry import Job


def plain_sql(job: Job) -> str | None:
    """Return the job's reference query over the input tables, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return _expand_includes(path) if path.exists() else None


def _expand_includes(path: Path) -> str:
    text = path.read_text(encoding="utf-8")
    return re.sub(
        r"(?m)^-- include (\w+)$",
        lambda match: _expand_includes(path.with_stem(match[1])).rstrip(),
        text,
    )
