"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, redaction and tokenization.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory. All stages
except the last preserve the input columns, including any extra ones. Texts are never truncated,
and an empty input produces an empty result.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.batches import set_default_arrow_batch_size
from tallyworks.llm.decontamination import drop_contaminated
from tallyworks.llm.near_duplicates import drop_near_duplicates
from tallyworks.llm.quality import drop_low_quality
from tallyworks.llm.queries import round_trip_tokenize, fit_labelled_log_ratios
from tallyworks.llm.secret_scan import redact_secrets
from tallyworks.parallel import ensure_min_partitions
from tallyworks.sources.tables import read_table
from tallyworks.workspace import release_staged, stage_with_cleanup


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are very short, repetitive or dissimilar to those labelled as high quality.

    Null and empty texts count as too short. Each row is evaluated on its full text, regardless of id or length.
    """
    set_default_arrow_batch_size(spark)
    return drop_low_quality(docs, fit_labelled_log_ratios(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group.

    Null and empty texts are duplicates of each other, and long texts are compared without truncation.
    Rows that share an id are deduplicated; rows with a null id are all kept.
    """
    set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept. Each row is evaluated on its full text, regardless of id or length.
    """
    set_default_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``, if present, for redacted rows.

    No rows are dropped, even duplicates. Null and empty texts are unchanged, and long texts are scanned in full.
    """
    set_default_arrow_batch_size(spark)
    redacted_df = redact_secrets(docs.select(F.struct("*").alias("row"), "text"))
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(F.col("text") != F.col("row.text"), updated_row).otherwise(
        F.col("row")
    )
    return redacted_df.select(F.inline(F.array(row)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids, with digests of the ids and the decoded text.

    Produces one row per input row. Null and empty texts have no tokens, and long texts are not truncated.
    """
    set_default_arrow_batch_size(spark)
    return round_trip_tokenize(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scans", remove_secrets),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each result is staged as Parquet in the shared directory. Once the next stage has written its own
    output, its input and temporary tables are deleted. The first stage drops null and empty texts and
    the second drops duplicate rows. An empty table produces an empty result.
    """
    docs = ensure_min_partitions(read_table(spark, sf_dir, "documents"))
    for _, stage_fn in STAGES:
        staged_df = stage_with_cleanup(partial(stage_fn, spark, docs, sf_dir))
        release_staged(docs)
        docs = staged_df
    return docs
