"""Test that results do not depend on how texts are split into batches, slices and shards."""

import pyarrow as pa
import pytest
from tallyworks.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    iter_shards,
    set_default_arrow_batch_size,
)


def split_into_shards(texts, rows_per_batch, shard_bytes):
    batches = pa.table({"text": pa.array(texts, pa.string())}).to_batches(
        rows_per_batch
    )
    shards = iter_shards(batches, "text", shard_bytes, slice_bytes=1_000)
    return [
        [text for part in shard for text in part["text"].to_pylist()]
        for shard in shards
    ]


@pytest.mark.parametrize("rows_per_batch", [1, 7, 10_000])
def test_shards_match_target_size_regardless_of_batch_size(rows_per_batch):
    texts = [f"{i:036}" for i in range(1_000)]
    shards = split_into_shards(texts, rows_per_batch, 10_000)
    assert sum(shards, []) == texts
    assert len(shards) == 10 and all(90 <= len(shard) <= 110 for shard in shards)


def test_oversized_text_is_not_split_and_ends_its_shard():
    assert split_into_shards(["", "x" * 50_000, "a", "b"], 3, 10_000) == [
        ["", "x" * 50_000],
        ["a", "b"],
    ]
    assert split_into_shards([], 3, 10_000) == []


def test_default_batch_size_does_not_override_explicit_config(spark):
    session = spark.newSession()
    set_default_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == str(BATCH_BYTES)
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "32m")
    set_default_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "32m"
