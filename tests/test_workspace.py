"""Tests that only a build's intermediate tables are deleted once its result is written."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tallyworks.workspace import stage, stage_with_cleanup


def get_table_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_cleanup_keeps_only_result_and_existing_tables(spark):
    existing_df = stage(spark.range(3))
    intermediate_dirs = []

    def track(df):
        intermediate_dirs.append(get_table_dir(df))
        return df

    result_df = stage_with_cleanup(
        lambda: track(stage_with_cleanup(lambda: track(stage(existing_df)))).union(
            track(stage(existing_df))
        )
    )
    assert len(intermediate_dirs) == 3 and not any(
        table_dir.exists() for table_dir in intermediate_dirs
    )
    assert (result_df.count(), existing_df.count()) == (6, 3)


def test_failed_build_cleans_up_intermediate_tables(spark):
    intermediate_dirs = []

    def build():
        intermediate_dirs.append(get_table_dir(stage(spark.range(3))))
        raise ValueError("stopped")

    with pytest.raises(ValueError):
        stage_with_cleanup(build)
    assert not intermediate_dirs[0].exists()
