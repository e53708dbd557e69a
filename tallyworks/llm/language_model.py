"""A hidden Markov language model trained with Baum-Welch on a full corpus, plus a unigram baseline.

Tokens are ASCII-lowercased words, plus one end token per text. The states emit symbols: each frequent
word has a dedicated symbol, while all other words are hashed by suffix into shared symbols and weighted
within each bucket by their counts. This keeps the HMM parameters at a fixed size. The full word counts
grow with the corpus, so they stay in a table that is joined and never collected to the driver.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import (
    lengths_to_offsets,
    iter_shards,
    to_list_array,
    map_text_batches,
    segment_sums,
    aggregate_counts,
    sanitize_text,
)
from tallyworks.llm.hidden_markov import HiddenMarkovModel
from tallyworks.llm.packing import from_binary_array, to_binary_array
from tallyworks.llm.words import TokenizedTexts
from tallyworks.workspace import release_staged, stage

# Cannot collide with a real word, because words are lowercased.
END_TOKEN = "END"
N_SUFFIX_BUCKETS = 512

_MAX_COMMON_WORD_BYTES = 64
_SHARD_BYTES = 16 << 20
_SYMBOL_DTYPE = np.dtype("<i4")


@dataclass(frozen=True)
class CommonWords:
    """The bounded subset of the vocabulary that is broadcast to tasks, most frequent first.

    The first ``n_own`` words have dedicated symbols. ``ending_mass`` is, per suffix bucket, the sum of count + 1
    over all other vocabulary words and one unknown word.
    """

    words: pa.StringArray
    counts: np.ndarray
    n_own: int
    ending_mass: np.ndarray

    def symbol_frequencies(self) -> np.ndarray:
        """Return each symbol's smoothed relative frequency in the training data."""
        counts = np.concatenate([self.counts[: self.n_own], self.ending_mass])
        return counts / counts.sum()

    def symbols(self, tokens: pa.StringArray) -> np.ndarray:
        """Map each token to its symbol id."""
        symbols = _lookup_token_indices(tokens, self.words[: self.n_own]).copy()
        unmatched = np.flatnonzero(symbols < 0)
        symbols[unmatched] = self.n_own + _hash_suffixes(tokens.take(unmatched))
        return symbols


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` has a ``count`` per ``token``: ``n_distinct`` rows that sum to ``n_tokens``."""

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    common: CommonWords
    states: HiddenMarkovModel


def train_language_model(
    docs: DataFrame,
    *,
    n_states: int = 12,
    n_iterations: int = 4,
    max_word_symbols: int = 16_384,
    max_common_words: int = 2_000_000,
    seed: int = 0,
    text_col: str = "text",
) -> LanguageModel:
    """Count the tokens in ``docs``, then fit the HMM in ``n_iterations`` further full passes.

    Each text is one sequence, regardless of length. A word is common, and is broadcast, if it accounts for at least
    one in ``max_common_words`` tokens, so there are at most that many. A null or empty text contributes only its
    end token, duplicate rows are each counted, and empty input produces an uninformative model.
    """
    texts = docs.select(sanitize_text(text_col).alias("text"))
    partial_counts = texts.mapInArrow(
        _count_tokens, "token string, ending int, count long"
    )
    vocabulary = stage(
        partial_counts.groupBy("token", "ending").agg(F.sum("count").alias("count"))
    )

    suffix_mass = np.ones(N_SUFFIX_BUCKETS)
    n_tokens = 0
    n_distinct = 0
    for bucket, n_occurrences, n_words in (
        vocabulary.groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
    ):
        suffix_mass[bucket] += n_occurrences + n_words
        n_tokens = n_tokens + n_occurrences
        n_distinct = n_distinct + n_words
    common = _select_common_words(
        vocabulary, n_tokens / max_common_words, max_word_symbols, suffix_mass
    )

    initial_hmm = HiddenMarkovModel.initial(common.symbol_frequencies(), n_states, seed)
    hmm = _fit_hmm(texts, common, initial_hmm, n_iterations)
    return LanguageModel(
        vocabulary.select("token", "count"), n_tokens, n_distinct, common, hmm
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score each input row, returning its id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the untruncated text from the forward algorithm, and ``base_score`` is the
    same under an add-one smoothed unigram model. ``n_known`` counts the tokens seen in training. A null or empty
    text is scored as just the end token. Null and duplicate ids pass through unchanged, and other columns are
    ignored. Common words are looked up in a broadcast variable so that they do not skew the join.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    model_bc = docs.sparkSession.sparkContext.broadcast((model.common, model.states))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_shards(batches, "text", _SHARD_BYTES):
            yield _compute_partial_scores(shard, *model_bc.value)

    schema = f"""id {texts.schema["id"].dataType.simpleString()}, n_tokens long, n_common long,
        base_score double, score double, rare array<string>"""
    partial_scores = stage(
        texts.mapInArrow(score_partition, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    rare_scores = (
        partial_scores.select("row", F.explode("rare").alias("token"))
        .join(model.vocabulary, "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_score"),
        )
    )
    log_denominator = float(np.log10(model.n_tokens + model.n_distinct + 1))
    return (
        partial_scores.join(rare_scores, "row", "left")
        .fillna(0, ["n_rare", "rare_score"])
        .select(
            F.col("id").alias(id_col),
            "n_tokens",
            (F.col("n_common") + F.col("n_rare")).alias("n_known"),
            (
                F.col("base_score")
                + F.col("rare_score")
                - F.col("n_tokens") * log_denominator
            ).alias("base_score"),
            (F.col("score") + F.col("rare_score")).alias("score"),
        )
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in iter_shards(batches, "text", _SHARD_BYTES):
        chunks = [_tokenize(batch["text"]).tokens for batch in shard]
        tokens, counts = pc.value_counts(pa.chunked_array(chunks)).flatten()
        yield pa.record_batch(
            {"token": tokens, "ending": _hash_suffixes(tokens), "count": counts}
        )


def _select_common_words(
    vocabulary: DataFrame,
    min_count: float,
    max_word_symbols: int,
    suffix_mass: np.ndarray,
) -> CommonWords:
    frequent = vocabulary.filter(
        (F.col("count") >= min_count)
        & (F.octet_length("token") <= _MAX_COMMON_WORD_BYTES)
    )
    words, buckets, counts = (
        frequent.toArrow()
        .sort_by([("count", "descending"), ("token", "ascending")])
        .columns
    )
    counts = counts.to_numpy()
    # Low-count words have too few observations to estimate their own emission probabilities.
    n_word_symbols = min(max_word_symbols, int(np.count_nonzero(counts >= 5)))
    word_symbol_mass = np.bincount(
        buckets.to_numpy()[:n_word_symbols],
        counts[:n_word_symbols] + 1,
        N_SUFFIX_BUCKETS,
    )
    return CommonWords(
        words.combine_chunks().cast(pa.string()),
        counts,
        n_word_symbols,
        suffix_mass - word_symbol_mass,
    )


def _fit_hmm(
    texts: DataFrame, common: CommonWords, hmm: HiddenMarkovModel, n_iterations: int
) -> HiddenMarkovModel:
    """Run Baum-Welch on the texts, which are encoded once, sorted by length within partitions and staged."""
    sc = texts.sparkSession.sparkContext
    word_symbols = np.arange(common.n_own)
    alphabet_bc = sc.broadcast(
        replace(
            common,
            words=common.words.take(word_symbols),
            counts=common.counts[word_symbols],
        )
    )

    def encode_symbols(text_batch: pa.Array) -> pa.Array:
        tokenized = _tokenize(text_batch)
        return to_binary_array(
            alphabet_bc.value.symbols(tokenized.tokens).astype(_SYMBOL_DTYPE),
            tokenized.bounds,
        )

    def compute_expected_counts(
        model_bc: Broadcast, batch: pa.RecordBatch
    ) -> np.ndarray:
        symbols, offsets = from_binary_array(batch["text"], _SYMBOL_DTYPE)
        return model_bc.value.expected_counts(
            symbols, offsets[:-1], np.diff(offsets)
        ).ravel()

    encoded = texts.select(
        map_text_batches(encode_symbols, "binary", "text").alias("text")
    )
    sequences = stage(encoded.sortWithinPartitions(F.octet_length("text")))
    for _ in range(n_iterations):
        hmm_bc = sc.broadcast(hmm)
        counts = aggregate_counts(
            sequences,
            functools.partial(compute_expected_counts, hmm_bc),
            math.prod(hmm.counts_shape),
        )
        hmm_bc.unpersist()
        hmm = HiddenMarkovModel.from_counts(
            counts.reshape(hmm.counts_shape), common.symbol_frequencies()
        )
    release_staged(sequences)
    return hmm


def _compute_partial_scores(
    shard: Iterator[pa.RecordBatch], common: CommonWords, hmm: HiddenMarkovModel
) -> pa.RecordBatch:
    """Compute both scores with words outside ``common`` treated as unknown, and list those words for each text."""
    ids, chunks = zip(*((batch["id"], _tokenize(batch["text"])) for batch in shard))
    tokens = pa.chunked_array([chunk.tokens for chunk in chunks])
    lengths = np.concatenate([chunk.lengths for chunk in chunks])
    symbols = np.concatenate([common.symbols(chunk.tokens) for chunk in chunks])
    offsets = lengths_to_offsets(lengths)
    word_indices = _lookup_token_indices(tokens, common.words)

    log_counts = np.log10(np.append(common.counts, 0) + 1)
    bucketed_log_counts = np.where(
        np.arange(len(log_counts)) < common.n_own, 0, log_counts
    )
    log_mass = np.concatenate([np.zeros(common.n_own), np.log10(common.ending_mass)])
    in_bucket_scores = segment_sums(
        bucketed_log_counts[word_indices], offsets
    ) - segment_sums(log_mass[symbols], offsets)
    n_rare = segment_sums(word_indices < 0, offsets)
    return pa.record_batch(
        {
            "id": pa.concat_arrays(ids),
            "n_tokens": lengths,
            "n_common": lengths - n_rare,
            "base_score": segment_sums(log_counts[word_indices], offsets),
            "score": hmm.log10_likelihoods(symbols, offsets[:-1], lengths)
            + in_bucket_scores,
            "rare": to_list_array(
                tokens.filter(word_indices < 0).combine_chunks(),
                lengths_to_offsets(n_rare),
            ),
        }
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.split(
        pc.binary_join_element_wise(
            pc.ascii_lower(texts.cast(pa.string())), END_TOKEN, " "
        )
    )


def _hash_suffixes(tokens: pa.StringArray) -> np.ndarray:
    suffixes = TokenizedTexts(
        pc.utf8_slice_codeunits(tokens, -3), lengths_to_offsets([len(tokens)])
    )
    return (suffixes.hashes() % np.uint64(N_SUFFIX_BUCKETS)).astype(np.int32)


def _lookup_token_indices(
    tokens: pa.Array | pa.ChunkedArray, words: pa.StringArray
) -> np.ndarray:
    """Return each token's index in ``words``, or -1 if it is missing."""
    return pc.index_in(tokens, value_set=words).fill_null(-1).to_numpy()
