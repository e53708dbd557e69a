"""Validate a job's result against its reference SQL, property checks or brute-force implementation."""

import pyarrow as pa

from tallyworks.plain_sql import plain_sql
from tallyworks.registry import Job
from tests.support.brute_force import BRUTE_FORCE
from tests.support.compare import assert_same_rows
from tests.support.laws import PROPERTY_CHECKS
from tests.support.tables import Tables


def assert_job_result(job: Job, result: pa.Table, tables: Tables) -> None:
    """Assert that ``result`` is the expected output of ``job`` for ``tables`` with default options."""
    if sql := plain_sql(job):
        expected = tables.query(sql)
        assert result.column_names == expected.column_names
        assert_same_rows(result, expected)
    elif job.__name__ in PROPERTY_CHECKS:
        PROPERTY_CHECKS[job.__name__](result.to_pylist(), tables)
    else:
        assert_same_rows(result, BRUTE_FORCE[job.__name__](tables))
