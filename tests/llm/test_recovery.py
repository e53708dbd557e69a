"""Tests that results can be recomputed after losing all shuffle output, as on executor failure."""

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from tallyworks.llm import queries
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.license_matches,
        queries.duplicate_classes,
        queries.language_model_scores,
        queries.contamination_report,
        queries.sentence_piece_round_trip,
        queries.quality_report,
        queries.unigram_token_counts,
    ],
)
def test_recomputes_same_rows_after_shuffle_loss(
    spark, sample_tables, as_if_large, query
):
    result = query(spark, sample_tables.path)
    expected = result.collect()
    lose_shuffle_output(spark)
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_token_export,
        queries.benchmark_search,
        queries.embedding_classes,
        corpus_pipeline.run,
    ],
)
def test_shuffle_loss_before_each_write_preserves_results(
    spark, sample_tables, as_if_large, monkeypatch, query
):
    """Inject shuffle loss during execution, since these queries return tables already written to storage."""

    def with_shuffle_loss(write):
        return lambda *args, **kwargs: lose_shuffle_output(spark) or write(
            *args, **kwargs
        )

    expected = query(spark, sample_tables.path).collect()
    for name in ("parquet", "text", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_shuffle_loss(getattr(DataFrameWriter, name))
        )
    assert_same_rows(query(spark, sample_tables.path).collect(), expected)


def lose_shuffle_output(spark):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnHost(
        spark_env.blockManager().blockManagerId().host()
    )
