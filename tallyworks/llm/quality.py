"""Quality filtering by the likelihood ratio of a text under trusted documents versus the raw corpus.

Both are modelled as multinomials over hashed n-grams, as in Xie et al., "Data Selection for Language
Models via Importance Resampling" (2023). Here the log-likelihood ratio is normalized by the n-gram
count and compared with a threshold, so filtering is deterministic. In addition to word unigrams and
bigrams, the features include byte 4-grams, whose counts are reliable even in a small corpus.
"""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import (
    lengths_to_offsets,
    map_text_batches,
    concat_ranges,
    segment_sums,
    aggregate_counts,
    sanitize_text,
)
from tallyworks.llm.text_statistics import STATISTICS, text_statistics
from tallyworks.llm.words import TokenizedTexts, utf8_bytes, hash_windows
from tallyworks.operators.splits import sample_rows

log = logging.getLogger(__name__)

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Strata are hashed into this many buckets, regardless of the column's type or cardinality.
MAX_STRATA = 1 << 12

# Knuth's multiplicative hash constant for 32-bit integers.
_MULTIPLIER = np.uint32(2654435761)
_QUALITY_SCHEMA = f"struct<{', '.join(f'{name}: long' for name in STATISTICS)}, base_failed: boolean, kept: boolean, score: double>"


def fit_log_ratios(
    docs: DataFrame,
    trusted_ids: DataFrame,
    *,
    stratum_col: str | None = None,
    max_trusted: int = 200_000,
    bucket_bits: int = 18,
    smoothing: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> np.ndarray:
    """Estimate ln(P(bucket | trusted texts) / P(bucket | all texts)) for ``2 ** bucket_bits`` hash buckets.

    The raw distribution is fitted on all rows, including duplicates. The target distribution is fitted on
    the documents in ``trusted_ids``, downsampled by hash to ``max_trusted`` ids if needed to bound the
    broadcast size. Null ids are never trusted. Each bucket gets a target pseudocount of ``smoothing`` and a
    proportional raw pseudocount, so unseen n-grams are neutral. Without trusted text all log ratios are 0.

    If ``stratum_col`` is set (e.g. to the language), trusted texts are reweighted to match each stratum's
    proportion of the corpus. Otherwise a rarely labelled language would score as low quality.
    A stratum with no trusted text still does, and is logged in a warning.
    """
    ids = trusted_ids.select(F.col(id_col).alias("id")).dropna().distinct()
    sample = sample_rows(ids, ["id"], ids.count(), max_trusted).withColumn(
        "trusted", F.lit(True)
    )
    stratum = F.pmod(F.xxhash64(stratum_col), MAX_STRATA) if stratum_col else F.lit(0)
    name = (
        F.substring(F.col(stratum_col).cast("string"), 1, 40)
        if stratum_col
        else F.lit("")
    )
    texts = docs.select(F.col(id_col), sanitize_text(text_col), stratum, name).toDF(
        "id", "text", "stratum", "name"
    )
    texts = (
        texts.join(F.broadcast(sample), "id", "left")
        .fillna(False, "trusted")
        .drop("id")
    )
    stratum_weights = _compute_stratum_weights(texts) if stratum_col else np.ones(1)
    n_buckets = 1 << bucket_bits

    def count_ngrams(batch: pa.RecordBatch) -> np.ndarray:
        weights = stratum_weights[batch["stratum"].to_numpy()] * batch[
            "trusted"
        ].to_numpy(zero_copy_only=False)
        counts = np.zeros((2, n_buckets))
        for buckets, bounds in _hash_ngrams(
            batch["text"], TokenizedTexts.split(batch["text"]), bucket_bits
        ):
            counts[0] += np.bincount(
                buckets, np.repeat(weights, np.diff(bounds)), n_buckets
            )
            counts[1] += np.bincount(buckets, minlength=n_buckets)
        return counts.ravel()

    target_counts, raw_counts = aggregate_counts(
        texts.drop("name"), count_ngrams, 2 * n_buckets
    ).reshape(2, -1)
    expected_counts = raw_counts * target_counts.sum() / max(raw_counts.sum(), 1)
    return np.log((target_counts + smoothing) / (expected_counts + smoothing))


def score_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    *,
    threshold: float = -0.4,
    text_col: str = "text",
    output_col: str = "quality",
) -> DataFrame:
    """Add a struct column with each text's `STATISTICS`, ``base_failed``, ``kept`` and ``score``.

    ``score`` is the mean log ratio of the text's n-grams, or 0 if it has none. ``base_failed`` flags texts with
    fewer than ten words (including null and empty texts) or more than 20% of their words in repeated windows.
    Other texts are ``kept`` if their score is at least ``threshold``; the default requires the typical n-gram
    to be about two thirds as likely in trusted text as in the corpus. Texts are never truncated and
    duplicate rows are preserved. An existing ``output_col`` is overwritten.
    """
    weights = docs.sparkSession.sparkContext.broadcast(log_ratios)
    bucket_bits = len(log_ratios).bit_length() - 1

    def score_batch(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.split(texts)
        ngrams = _hash_ngrams(texts, words, bucket_bits)
        total = sum(
            segment_sums(weights.value[buckets], bounds) for buckets, bounds in ngrams
        )
        score = total / np.maximum(sum(np.diff(bounds) for _, bounds in ngrams), 1)
        fields = text_statistics(texts, words)
        failed = (words.lengths < MIN_WORDS) | (
            100 * fields["n_repeat_words"] > MAX_REPEATED_PERCENT * words.lengths
        )
        fields |= {
            "base_failed": failed,
            "kept": ~failed & (score >= threshold),
            "score": score,
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return docs.withColumn(
        output_col, map_text_batches(score_batch, _QUALITY_SCHEMA, text_col)
    )


def drop_low_quality(
    docs: DataFrame, log_ratios: np.ndarray, *, text_col: str = "text", **options
) -> DataFrame:
    """Filter ``docs`` to the rows that `score_quality` marks as ``kept``, preserving the input columns."""
    wrapped = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return (
        score_quality(wrapped, log_ratios, **options)
        .filter("quality.kept")
        .select("row.*")
    )


def _compute_stratum_weights(texts: DataFrame) -> np.ndarray:
    """Return weights that rescale trusted text to the corpus's stratum proportions, preserving its total size."""
    size = F.octet_length("text")
    sizes = texts.groupBy("stratum").agg(
        F.sum(size), F.sum(F.when(F.col("trusted"), size).otherwise(0))
    )
    sizes = np.array([column.to_numpy() for column in sizes.toArrow().columns])
    strata, raw_bytes, trusted_bytes = sizes[:, sizes[2] > 0]
    if 0 < len(strata) < sizes.shape[1]:
        unlabelled = (
            texts.filter(~F.col("stratum").isin(strata.tolist()))
            .groupBy("stratum")
            .agg(F.min("name"))
        )
        names = sorted(str(name) for _, name in unlabelled.collect())
        log.warning(
            "these strata have no trusted text, so most of theirs will be rejected: %s",
            ", ".join(names),
        )
    weights = np.zeros(MAX_STRATA)
    weights[strata] = (
        raw_bytes / trusted_bytes * (trusted_bytes.sum() / max(raw_bytes.sum(), 1))
    )
    return weights


def _hash_ngrams(
    texts: pa.Array, words: TokenizedTexts, bucket_bits: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (bucket per occurrence, bounds per text) for word unigrams, word bigrams and byte 4-grams."""
    unigrams = words.hashes()
    bigrams = hash_windows(unigrams, 2)[words.window_starts(2)]

    data, offsets = utf8_bytes(texts)
    byte_windows = np.ndarray(
        len(data), "<u4", np.append(data, np.zeros(4, np.uint8)), strides=(1,)
    )
    n_incomplete = np.minimum(np.diff(offsets), 3)
    byte_ngrams = np.delete(
        byte_windows * _MULTIPLIER,
        concat_ranges(offsets[1:] - n_incomplete, n_incomplete),
    )
    return [
        ((unigrams >> (64 - bucket_bits)).view(np.int64), words.bounds),
        (
            (bigrams >> (64 - bucket_bits)).view(np.int64),
            lengths_to_offsets(np.maximum(words.lengths - 1, 0)),
        ),
        (
            (byte_ngrams >> (32 - bucket_bits)).astype(np.int64),
            lengths_to_offsets(np.diff(offsets) - n_incomplete),
        ),
    ]
