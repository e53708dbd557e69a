"""Queries that run each operator on its full input table, summarizing large outputs as digests."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.batches import set_default_arrow_batch_size
from tallyworks.llm.collocations import find_frequent_phrases, rank_collocations
from tallyworks.llm.decontamination import find_contamination
from tallyworks.llm.embedding_duplicates import LinkingConfig, find_embedding_components
from tallyworks.llm.language_model import score_texts, train_language_model
from tallyworks.llm.lexical_index import build_index
from tallyworks.llm.lexical_search import search
from tallyworks.llm.licenses import scan_licenses
from tallyworks.llm.near_duplicates import find_near_duplicate_classes
from tallyworks.llm.personal_data import BASE_RECOGNIZERS, find_personal_data
from tallyworks.llm.piece_model import resolve_tokenizer_path
from tallyworks.llm.quality import fit_log_ratios, score_quality
from tallyworks.llm.secret_scan import BASE_RULES, find_secrets
from tallyworks.llm.sentence_pieces import encode_pieces
from tallyworks.llm.token_counts import count_tokens, compute_zipf_scores
from tallyworks.llm.token_files import read_token_files, write_token_files
from tallyworks.parallel import ensure_min_partitions
from tallyworks.sources.tables import read_table
from tallyworks.workspace import new_scratch_path, release_staged

BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with the coverage and position of each match."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the email addresses, IP addresses, card numbers, phone numbers and other PII in each document."""
    findings = find_personal_data(_documents(spark, data_dir), output_col="found")
    kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    return findings.select(
        "doc_id",
        *_span_report("found", kinds),
        F.array_max("found.score").alias("max_score"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the password assignments, access keys, long hex strings and other credentials in each document."""
    findings = find_secrets(_documents(spark, data_dir), output_col="found")
    return findings.select(
        "doc_id", *_span_report("found", [rule.kind for rule in BASE_RULES])
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id among its exact and near duplicates."""
    return find_near_duplicate_classes(_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language models with one seventh of the documents held out, then score all documents."""
    docs = _documents(spark, data_dir)
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False)
    )
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def packed_token_export(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as bit-packed token ids, then read back each document's location and checksum."""
    set_default_arrow_batch_size(spark)
    target = target or new_scratch_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(BYTE_PAIR_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"), target, tokenizer_path, END_ID
    )
    return read_token_files(spark, target, with_ids=False)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word and repetition counts, quality score and filter decision."""
    docs = _documents(spark, data_dir)
    return score_quality(docs, fit_labelled_log_ratios(docs, data_dir)).select(
        "doc_id", "quality.*"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark 10-grams, and which items they match."""
    matches = find_contamination(
        _documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return matches.select(
        "doc_id",
        "n_words",
        _length("hit_words").alias("n_hit"),
        _length("item_ids").alias("n_items"),
        _digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text."""
    return round_trip_tokenize(_documents(spark, data_dir), tokenizer_dir).drop("ids")


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's most likely unigram segmentation over the SentencePiece vocabulary."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return count_tokens(
        _documents(spark, data_dir), model_path, compute_zipf_scores(model_path)
    )


def benchmark_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` documents by BM25 score for each benchmark item."""
    set_default_arrow_batch_size(spark)
    index = build_index(read_table(spark, data_dir, "documents"))
    ranked = search(index, read_table(spark, data_dir, "benchmark"), k)
    release_staged(index.table)
    return ranked.withColumnRenamed("query_id", "item_id")


def embedding_classes(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Return each embedding's cosine near-duplicate count and the smallest id in its connected component."""
    return find_embedding_components(
        read_table(spark, data_dir, "embeddings"), LinkingConfig(threshold)
    )


def top_collocations(
    spark: SparkSession, data_dir: str, min_count: int = 30, top: int = 2000
) -> DataFrame:
    """Return the frequent two- to four-word phrases with the highest association scores in each language."""
    phrases = find_frequent_phrases(_documents(spark, data_dir), min_count)
    ranked = rank_collocations(phrases, top)
    release_staged(phrases)
    return ranked


def fit_labelled_log_ratios(docs: DataFrame, data_dir: str) -> np.ndarray:
    """Fit the quality model with positive labels as the trusted set, stratified by language if available."""
    positive_labels = read_table(docs.sparkSession, data_dir, "labels").filter(
        F.col("quality") == 1
    )
    return fit_log_ratios(
        docs, positive_labels, stratum_col="lang" if "lang" in docs.columns else None
    )


def round_trip_tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's SentencePiece ``ids``, token count, and digests of the ids and decoded text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return encode_pieces(docs, model_path, round_trip=True).select(
        "doc_id",
        _length("ids").alias("n_tokens"),
        _digest(F.col("ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    set_default_arrow_batch_size(spark)
    return ensure_min_partitions(read_table(spark, data_dir, "documents"))


def _span_report(spans_col: str, base_kinds: Sequence[str]) -> list[Column]:
    """Build columns for the span count per base kind, a digest of those spans, and all spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )

    return [
        *(_length(filter_spans(kind)).alias(f"n_{kind}") for kind in base_kinds),
        _digest(format_spans(filter_spans(*base_kinds))).alias("base_sha256"),
        F.array_join(format_spans(spans_col), ",").alias("spans"),
    ]


def _length(values: Column | str) -> Column:
    return F.size(values).cast("long")


def _digest(strings: Column) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)
