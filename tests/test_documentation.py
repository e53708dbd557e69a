"""Check that docs/jobs.md stays in sync with the job registry."""

import inspect
from pathlib import Path

from tallyworks.registry import all_jobs


def test_every_job_is_documented_with_its_summary():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    for name, job in all_jobs().items():
        assert (
            f"`{name}`" in jobs_doc and inspect.getdoc(job).splitlines()[0] in jobs_doc
        )
