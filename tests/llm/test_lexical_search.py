"""Tests that pruning blocks by their score bounds preserves the top ten search results."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tallyworks.llm.lexical_index import (
    BLOCK_DOCUMENTS,
    RUN_DTYPE,
    LexicalIndex,
    build_index,
)
from tallyworks.llm.lexical_search import Segment, search
from tallyworks.llm.queries import benchmark_search
from tallyworks.sources.tables import read_table
from tests.support.compare import assert_same_rows


def test_score_matches_hand_computed_value(spark):
    docs = spark.createDataFrame(
        list(zip("abcd", ["Cat, cat dog", "dog", "?", None])), "key string, body string"
    )
    queries = spark.createDataFrame([("q", "CAT cat bird")], "name string, text string")
    # With two indexed documents and four tokens, "cat" has IDF floor(1000 ln 2) and "a" has m = 25 + 450 div 4.
    expected = 2 * 693 * (2_000_000_000 // (2000 + 8 * 137))
    results_df = search(
        build_index(docs, id_col="key", text_col="body"), queries, id_col="name"
    )
    assert_same_rows(results_df, [("q", 1, "a", expected)])


def test_postings_are_stratified_and_bounds_prune_most_blocks(frame, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    texts = ["needle " * (1 + i % 3) + "hay " * (i // 6) for i in range(900)] + [
        "hay " * 70
    ] * 300
    rows = build_index(frame(*texts)).table.orderBy("term").toArrow()
    directory = rows["directory"][0].as_py()
    assert max(directory["sizes"]) == BLOCK_DOCUMENTS and directory[
        "normalisers"
    ] == sorted(directory["normalisers"])
    runs = [
        (block, -tf)
        for block, _, tf in np.frombuffer(rows["runs"][2].as_py(), RUN_DTYPE).tolist()
    ]
    assert runs == sorted(set(runs)) and len(runs) < 500

    segment = Segment(rows, pa.array(["hay", "needle"]))
    top_indices, _ = segment.best(np.array([1]), np.array([100]), np.zeros(4, np.int64))
    assert segment.ids.take(top_indices).to_pylist() == [2, 5, 8, 11]
    assert segment.n_visits < len(directory["sizes"]) / 10


def test_partitions_are_balanced_with_skewed_text_lengths(frame):
    texts = (
        ["short text"] * 1_500
        + ["copy " * 200] * 800
        + ["long " * (2_000 + i) for i in range(200)]
    )
    directories = (
        build_index(frame(*texts))
        .table.filter("term IS NULL")
        .select("directory.ids")
        .collect()
    )
    partition_sizes = [
        sum(len(texts[doc_id]) for doc_id in row.ids) for row in directories
    ]
    assert (
        len(partition_sizes) == 4
        and max(partition_sizes) < 1.2 * sum(partition_sizes) / 4
    )


def test_partially_written_index_cannot_be_loaded_or_overwritten(
    spark, frame, tmp_path
):
    index = build_index(frame("some text"))
    index.table.write.parquet(f"{tmp_path}/postings")
    with pytest.raises(AnalysisException, match="already exists"):
        index.save(str(tmp_path))
    with pytest.raises(FileNotFoundError):
        LexicalIndex.load(spark, str(tmp_path))


def test_search_requires_positive_k(frame):
    with pytest.raises(ValueError):
        search(None, frame("a"), k=0)
