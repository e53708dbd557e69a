"""Test that the prefix filter never misses an occurrence of a benchmark n-gram."""

import random

import pytest

from tallyworks.llm.decontamination import drop_contaminated
from tallyworks.llm.queries import contamination_report
from tests.support.compare import assert_same_rows


def test_drops_only_contaminated_rows_with_duplicate_or_null_ids(spark):
    rows = [
        (1, "a LEAKED, answer"),
        (1, "clean"),
        (None, "leaked answer"),
        (None, None),
        (2, "leaked"),
        (2, "leaked"),
    ]
    benchmark = spark.createDataFrame(
        [(None, "Leaked answer.")], "item_id long, text string"
    )
    clean_df = drop_contaminated(
        spark.createDataFrame(rows, "digest long, text string"), benchmark
    )
    assert_same_rows(clean_df, [rows[1], *rows[3:]])
