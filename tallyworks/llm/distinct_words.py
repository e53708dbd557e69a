"""Apply an expensive function once per distinct word in a corpus and join the results back by position.

Joining every occurrence to a word table would shuffle several times the corpus size, and frequent words
would cause data skew. Instead, texts are first dictionary-encoded in shards. Only the dictionaries are
shuffled by word, so each word is shuffled once per shard regardless of its frequency. Each bucket
encodes its distinct words once and sends a response to every shard, which then looks up the words of
its texts in the responses by position. All shuffled data is packed column by column.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import (
    lengths_to_offsets,
    iter_shards,
    to_list_array,
    sliced,
    sanitize_text,
)
from tallyworks.llm.packing import pack, dictionary_encode_parts, unpack
from tallyworks.llm.words import TokenizedTexts, strings_from_offsets, utf8_bytes
from tallyworks.parallel import get_shuffle_partitions, repartition_by_keys
from tallyworks.workspace import stage

SHARD_BYTES = 24 << 20

# Size limit for a task's per-bucket word cache.
MAX_TABLE_BYTES = 64 << 20

_OUTPUT_ROWS = 256

WordEncoder = Callable[[pa.StringArray], pa.ListArray]


class WordCache:
    """Cache of the integers that ``encode`` returns for each word, computed on first lookup.

    Above ``max_bytes``, the most recently added half is evicted, since it holds the rare words.
    Eviction causes recomputation but does not affect results.
    """

    def __init__(self, encode: WordEncoder, max_bytes: int):
        self._evaluate = encode
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._values = pa.array([], pa.list_(pa.int32()))

    def look_up(self, word_arrays: list[pa.StringArray]) -> Iterator[pa.ListArray]:
        """Return the per-word encodings for each array of words."""
        if self._words.nbytes + self._values.nbytes > self._max_bytes:
            self._words, self._values = (
                column[: len(column) // 2] for column in (self._words, self._values)
            )
        self._words, (cached_codes, *codes) = dictionary_encode_parts(
            [self._words, *word_arrays]
        )
        if len(self._words) > len(cached_codes):
            self._values = pa.concat_arrays(
                [self._values, self._evaluate(self._words[len(cached_codes) :])]
            )
        return map(self._values.take, codes)


def per_text(per_word: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate the per-word lists into one list per text, preserving order."""
    return to_list_array(per_word.values, per_word.offsets.to_numpy()[bounds])


def map_distinct_words(
    docs: DataFrame,
    tokenize: Callable[[pa.Array], TokenizedTexts],
    encode: WordEncoder,
    *,
    finish: Callable[
        [pa.ListArray], dict[str, pa.Array | np.ndarray]
    ] = lambda encodings: {"numbers": encodings},
    columns: str = "numbers array<int>",
    bucket_key: Callable[[pa.StringArray], pa.StringArray] = lambda words: words,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return each input row's id and the ``columns`` that ``finish`` derives from its concatenated word encodings.

    ``tokenize`` splits texts into words, and ``encode`` maps each word to a list of non-negative 32-bit
    integers. Words with the same ``bucket_key`` are encoded by the same task. Shards are staged
    first, so retried tasks see identical dictionaries and the texts are never shuffled again.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    id_type = texts.schema["id"].dataType.simpleString()
    n_buckets = get_shuffle_partitions(docs.sparkSession)

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard_batches in enumerate(
            iter_shards(batches, "text", SHARD_BYTES),
            TaskContext.get().partitionId() << 32,
        ):
            yield _build_shard_row(
                shard_id, shard_batches, tokenize, bucket_key, n_buckets
            )
            pa.default_memory_pool().release_unused()

    def encode_bucket(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(encode, MAX_TABLE_BYTES)
        for batch in sliced(requests, "content", SHARD_BYTES // 8):
            requested_words = [
                strings_from_offsets(data, bounds)
                for data, bounds in _unpack_runs(batch)
            ]
            responses = [
                (pack(encodings.value_lengths()), pack(encodings.values))
                for encodings in cache.look_up(requested_words)
            ]
            yield pa.record_batch(
                [batch["shard"], batch["bucket"], *map(pa.array, zip(*responses))],
                batch.schema.names,
            )

    def build_output_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_struct_array():
                for ids, encodings in _iter_encoded_texts(shard):
                    yield pa.record_batch({"id": ids} | finish(encodings))
        pa.default_memory_pool().release_unused()

    schema = f"""shard long, ids array<{id_type}>, n_words binary, frequencies binary, ranks binary,
        requests array<struct<bucket: long, lengths: binary, content: binary>>"""
    shards = stage(texts.mapInArrow(encode_shards, schema), bucket_by="shard")
    requests = shards.select("shard", F.inline("requests"))
    responses = (
        repartition_by_keys(requests, "bucket")
        .groupBy("bucket")
        .applyInArrow(encode_bucket, requests.schema)
    )
    sorted_responses = F.sort_array(
        F.collect_list(F.struct("bucket", "lengths", "content"))
    )
    shard_responses = (
        repartition_by_keys(responses, "shard")
        .groupBy("shard")
        .agg(sorted_responses.alias("answers"))
    )
    joined = shards.drop("requests").join(
        shard_responses.hint("merge"), "shard", "left"
    )
    return joined.mapInArrow(
        build_output_batches, f"id {id_type}, {columns}"
    ).withColumnRenamed("id", id_col)


def _build_shard_row(
    shard_id: int,
    batches: Iterator[pa.RecordBatch],
    tokenize: Callable,
    bucket_key: Callable,
    n_buckets: int,
) -> pa.RecordBatch:
    """Build a row with a shard's distinct words by bucket and its texts as frequency ranks, which compress well."""
    ids, n_words, words, codes = _dictionary_encode(batches, tokenize)
    buckets = (
        TokenizedTexts(bucket_key(words), lengths_to_offsets([len(words)])).hashes()
        % np.uint64(n_buckets)
    ).astype(np.int64)
    order = pc.sort_indices(
        pa.table({"bucket": buckets, "word": words}),
        [("bucket", "ascending"), ("word", "ascending")],
    ).to_numpy()
    frequencies = np.zeros(len(words), np.int64)
    np.add.at(frequencies, codes, 1)
    frequencies = frequencies[order]
    rank_by_code = np.empty(len(words), np.uint32)
    rank_by_code[order[_argsort_by_frequency(frequencies)]] = np.arange(len(words))

    data, offsets = utf8_bytes(words.take(order))
    bucket_ids, bucket_sizes = np.unique(buckets, return_counts=True)
    bucket_bounds = lengths_to_offsets(bucket_sizes)
    requests = [
        {
            "bucket": bucket,
            "lengths": pack(np.diff(word_offsets)),
            "content": pack(data[word_offsets[0] : word_offsets[-1]]),
        }
        for bucket, word_offsets in zip(
            bucket_ids,
            (
                offsets[start : stop + 1]
                for start, stop in zip(bucket_bounds, bucket_bounds[1:])
            ),
        )
    ]
    request_type = pa.struct(
        {"bucket": pa.int64(), "lengths": pa.binary(), "content": pa.binary()}
    )
    return pa.record_batch(
        {
            "shard": [shard_id],
            "ids": to_list_array(ids, lengths_to_offsets([len(ids)])),
            "n_words": [pack(n_words)],
            "frequencies": [pack(frequencies)],
            "ranks": [pack(pc.take(rank_by_code, codes))],
            "requests": pa.array([requests], pa.list_(request_type)),
        }
    )


def _iter_encoded_texts(
    shard: pa.StructScalar,
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """Yield a shard's ids and encoded texts in small batches. ``answers`` is null if the shard has no words."""
    packed = shard["answers"]
    runs = (
        _unpack_runs(pa.RecordBatch.from_struct_array(packed.values))
        if packed.is_valid
        else []
    )
    responses = [
        to_list_array(values.astype(np.int32), bounds) for values, bounds in runs
    ]
    encodings_by_rank = pa.chunked_array(
        responses, pa.list_(pa.int32())
    ).combine_chunks()
    encodings_by_rank = encodings_by_rank.take(
        _argsort_by_frequency(unpack(shard["frequencies"]))
    )

    ids = shard["ids"].values
    ranks = unpack(shard["ranks"])
    bounds = lengths_to_offsets(unpack(shard["n_words"]))
    for start in range(0, len(ids), _OUTPUT_ROWS):
        offsets = bounds[start : start + _OUTPUT_ROWS + 1]
        yield ids[start : start + _OUTPUT_ROWS], per_text(
            encodings_by_rank.take(ranks[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )


def _dictionary_encode(
    batches: Iterator[pa.RecordBatch], tokenize: Callable
) -> tuple[pa.Array, np.ndarray, pa.StringArray, np.ndarray]:
    """Return the text ids, per-text word counts, dictionary of distinct words and each word's dictionary index.

    Batches are encoded incrementally to avoid holding a whole shard's texts or words in memory.
    """
    ids, n_words, encoded = [], [], []
    for batch in batches:
        words = tokenize(batch["text"])
        # Copy the ids, since a view would keep the whole batch in memory.
        ids.append(pa.concat_arrays([batch["id"]]))
        n_words.append(words.lengths)
        encoded.append(pc.dictionary_encode(words.tokens))
    dictionary, index_maps = dictionary_encode_parts(
        [chunk.dictionary for chunk in encoded]
    )
    codes = [index_map[encoded.pop(0).indices.to_numpy()] for index_map in index_maps]
    pa.default_memory_pool().release_unused()
    return (
        pa.concat_arrays(ids),
        np.concatenate(n_words),
        dictionary,
        np.concatenate(codes),
    )


def _argsort_by_frequency(frequencies: np.ndarray) -> np.ndarray:
    return np.argsort(-frequencies.astype(np.int64), kind="stable")


def _unpack_runs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for lengths, content in zip(batch["lengths"], batch["content"]):
        yield unpack(content), lengths_to_offsets(unpack(lengths))
