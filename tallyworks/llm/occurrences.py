"""Sharded storage of phrase occurrences, with frequency counts across all shards.

One row per occurrence would shuffle many times the corpus size, and common words would cause skew.
The relation is therefore stored in dictionary-encoded shards that are never shuffled. Only a shard's
distinct keys and counts are shuffled, to buckets of bounded size, which return one rank per key.
A single word is keyed by its text, and a longer phrase by its word ids.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import lengths_to_offsets
from tallyworks.llm.packing import (
    from_binary_array,
    to_binary_array,
    pack,
    run_bounds,
    unpack,
)
from tallyworks.llm.words import TokenizedTexts
from tallyworks.parallel import (
    repartition_by_group_index,
    get_shuffle_partitions,
    repartition_by_keys,
)
from tallyworks.workspace import stage

BUCKET_BYTES = 16 << 20

SHARD_SCHEMA = "shard long, gaps binary, repeated binary, keys binary, sizes binary, counts binary, n_bytes long"

_KEY_COUNTS_SCHEMA = "bucket long, shard long, keys binary, sizes binary, counts binary"
_KEY_RANKS_SCHEMA = (
    "bucket int, shard long, ranks binary, id long, key binary, count long"
)
_BYTE, _NUMBER = np.dtype("u1"), np.dtype("<i4")
_HASH_BATCH_SIZE = 1 << 16
_INFREQUENT = -1


@dataclass(frozen=True)
class Occurrences:
    """A shard of occurrences, sorted by slot: the phrase with key ``keys[numbers[i]]`` starts at ``slots[i]``.

    A slot encodes both text segment and position: words occupy consecutive slots, with one empty slot
    between segments. Keys are ordered by first occurrence.
    """

    slots: np.ndarray
    numbers: np.ndarray
    keys: pa.BinaryArray

    @classmethod
    def from_row(cls, shard: pa.Table) -> Self:
        """Deserialize a shard produced by `to_row`."""
        deltas, repeat_codes = (unpack(shard[name][0]) for name in ("gaps", "repeated"))
        codes = np.where(repeat_codes, repeat_codes, np.cumsum(repeat_codes == 0)) - 1
        return cls(np.cumsum(deltas, dtype=np.int64), codes, _unpack_keys(shard))

    def to_row(self, shard_id: int) -> pa.RecordBatch:
        """Serialize to one `SHARD_SCHEMA` row with precomputed key counts; first occurrences need no explicit code."""
        data, offsets = from_binary_array(self.keys, _BYTE)
        is_repeat = np.diff(np.maximum.accumulate(self.numbers), prepend=-1) == 0
        return pa.record_batch(
            {
                "shard": [shard_id],
                "gaps": [pack(np.diff(self.slots, prepend=0))],
                "repeated": [pack((self.numbers + 1) * is_repeat)],
                "keys": to_binary_array(data, offsets[[0, -1]]),
                "sizes": [pack(np.diff(offsets))],
                "counts": [pack(np.bincount(self.numbers))],
                "n_bytes": [self.keys.nbytes],
            }
        )

    def among(self, is_frequent: np.ndarray) -> Self:
        """Keep the occurrences whose keys are flagged in ``is_frequent`` (a semi-join)."""
        mask = is_frequent[self.numbers]
        return type(self)(self.slots[mask], self.numbers[mask], self.keys)

    def extended(self, id_bytes: int) -> Self:
        """Extend phrases by one word with a merge self-join on the next slot.

        Slots are sorted, so a row can only match the row after it.
        """
        matched = np.flatnonzero(np.diff(self.slots) == 1)
        codes, pairs = distinct_pairs(self.numbers[matched], self.numbers[matched + 1])
        keys = from_binary_array(self.keys, _BYTE)[0].reshape(len(self.keys), -1)
        extended_keys = np.hstack(
            [
                keys.take(pairs[:, 0], axis=0),
                keys.take(pairs[:, 1], axis=0)[:, -id_bytes:],
            ]
        )
        return type(self)(self.slots[matched], codes, _rows_to_keys(extended_keys))


class FrequentGroups:
    """Counts of the keys that occur at least ``min_count`` times across all shards, staged in ``table``.

    Keys consist of word ids of ``id_bytes`` bytes each. If ``id_bytes`` is None, keys are single words
    and are assigned ids here.
    """

    def __init__(
        self, relation: DataFrame, min_count: int, id_bytes: int | None = None
    ):
        n_bytes = relation.agg(F.sum("n_bytes")).first()[0] or 0
        is_unigram = id_bytes is None
        n_buckets = max(
            get_shuffle_partitions(relation.sparkSession), n_bytes // BUCKET_BYTES
        )

        def partition_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _partition_key_counts(batch[i : i + 1], n_buckets)
                for batch in batches
                for i in range(batch.num_rows)
            )

        def rank_keys(key_counts: pa.Table) -> pa.Table:
            return _rank_frequent_keys(key_counts, min_count, n_buckets, is_unigram)

        key_counts = relation.select("shard", "keys", "sizes", "counts").mapInArrow(
            partition_counts, _KEY_COUNTS_SCHEMA
        )
        self.table = stage(
            repartition_by_group_index(key_counts, "bucket")
            .groupBy("bucket")
            .applyInArrow(rank_keys, _KEY_RANKS_SCHEMA)
        )
        self.id_bytes = (
            id_bytes
            or (self.table.agg(F.max("id")).first()[0] or 0).bit_length() // 8 + 1
        )
        self._relation = relation
        self._n_buckets = n_buckets
        self._of_words = is_unigram

    def counts(self) -> DataFrame:
        """Return each frequent ``key`` with its ``count`` and, for single words, its ``id``."""
        return self.table.filter("count IS NOT NULL").select("id", "key", "count")

    def next_relation(self) -> DataFrame:
        """Stage and return the (n+1)-gram occurrences whose prefix and suffix n-grams are both frequent."""
        n_buckets = self._n_buckets
        id_bytes = self.id_bytes
        is_unigram = self._of_words

        def extend_shard(shard: pa.Table, key_ranks: pa.Table) -> pa.Table:
            ngrams = Occurrences.from_row(shard)
            buckets, order = _assign_buckets(ngrams.keys, n_buckets)
            ranks = np.empty(len(order), np.int64)
            ranks[order], _ = from_binary_array(
                key_ranks.sort_by("bucket")["ranks"], _NUMBER
            )
            if is_unigram:
                ids = (
                    (ranks * n_buckets + buckets)
                    .astype(">i8")
                    .view(_BYTE)
                    .reshape(-1, 8)
                )
                ngrams = replace(ngrams, keys=_rows_to_keys(ids[:, -id_bytes:]))
            next_ngrams = ngrams.among(ranks != _INFREQUENT).extended(id_bytes)
            return pa.table(
                next_ngrams.to_row(shard["shard"][0].as_py())
                if len(next_ngrams.slots)
                else {}
            )

        shards = self._relation.select(
            "shard", "gaps", "repeated", "keys", "sizes"
        ).groupBy("shard")
        key_ranks = repartition_by_keys(
            self.table.filter("shard IS NOT NULL").select("shard", "bucket", "ranks"),
            "shard",
        )
        return stage_relation(
            shards.cogroup(key_ranks.groupBy("shard")).applyInArrow(
                extend_shard, SHARD_SCHEMA
            )
        )


def stage_relation(shards: DataFrame) -> DataFrame:
    """Stage shards bucketed by ``shard``, so only their key ranks need to be shuffled for the cogroup."""
    return stage(shards, bucket_by="shard", bulky=True)


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode pairs of integers below 2^31, returning the codes and a matrix of the distinct pairs."""
    pairs = pa.array(left.astype(np.int64) << 32 | right).dictionary_encode()
    return pairs.indices.to_numpy(), np.column_stack(
        np.divmod(pairs.dictionary.to_numpy(), 1 << 32)
    )


def _rows_to_keys(rows: np.ndarray) -> pa.BinaryArray:
    return to_binary_array(
        np.ascontiguousarray(rows).ravel(), rows.shape[1] * np.arange(len(rows) + 1)
    )


def _unpack_keys(shard: pa.Table | pa.RecordBatch) -> pa.BinaryArray:
    return to_binary_array(
        from_binary_array(shard["keys"], _BYTE)[0],
        lengths_to_offsets(unpack(shard["sizes"][0])),
    )


def _assign_buckets(
    keys: pa.BinaryArray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's hash bucket and the order in which keys are sent and their ranks returned."""
    batches = (
        keys[start : start + _HASH_BATCH_SIZE].view(pa.string())
        for start in range(0, len(keys), _HASH_BATCH_SIZE)
    )
    hashes = np.concatenate(
        [
            TokenizedTexts(batch, lengths_to_offsets([len(batch)])).hashes()
            for batch in batches
        ]
    )
    buckets = (hashes % np.uint64(n_buckets)).astype(np.min_scalar_type(n_buckets))
    return buckets.astype(np.int64), np.argsort(buckets, kind="stable")


def _partition_key_counts(shard: pa.RecordBatch, n_buckets: int) -> pa.RecordBatch:
    """Partition a shard's distinct keys and counts into one row per non-empty bucket."""
    keys = _unpack_keys(shard)
    counts = unpack(shard["counts"][0]).astype(_NUMBER)
    buckets, order = _assign_buckets(keys, n_buckets)
    bucket_offsets, (data, key_offsets) = run_bounds(buckets[order]), from_binary_array(
        keys.take(order), _BYTE
    )
    return pa.record_batch(
        {
            "bucket": buckets[order[bucket_offsets[:-1]]],
            "shard": np.full(len(bucket_offsets) - 1, shard["shard"][0].as_py()),
            "keys": to_binary_array(data, key_offsets[bucket_offsets]),
            "sizes": to_binary_array(
                np.diff(key_offsets).astype(_NUMBER), bucket_offsets
            ),
            "counts": to_binary_array(counts[order], bucket_offsets),
        }
    )


def _rank_frequent_keys(
    key_counts: pa.Table, min_count: int, n_buckets: int, assign_ids: bool
) -> pa.Table:
    """Aggregate one bucket into a row per frequent key and a row per shard with the ``ranks`` of its keys.

    A rank is a key's index among the bucket's frequent keys. If no ids are needed, all frequent keys
    get rank 0, which compresses well.
    """
    (data, _), (sizes, _) = from_binary_array(
        key_counts["keys"], _BYTE
    ), from_binary_array(key_counts["sizes"], _NUMBER)
    counts, shard_offsets = from_binary_array(key_counts["counts"], _NUMBER)
    encoded_keys = to_binary_array(data, lengths_to_offsets(sizes)).dictionary_encode()
    codes = encoded_keys.indices.to_numpy()
    totals = np.zeros(len(encoded_keys.dictionary), np.int64)
    np.add.at(totals, codes, counts.astype(np.int64))

    frequent = np.flatnonzero(totals >= min_count)
    ranks = np.full(len(totals), _INFREQUENT, _NUMBER)
    ranks[frequent] = np.arange(len(frequent)) if assign_ids else 0
    ids = ranks[frequent].astype(np.int64) * n_buckets + key_counts["bucket"][0].as_py()
    key_rows = pa.table(
        {
            "id": ids,
            "key": encoded_keys.dictionary.take(frequent),
            "count": totals[frequent],
        }
    )
    shard_rows = key_counts.select(["bucket", "shard"]).append_column(
        "ranks", to_binary_array(ranks[codes], shard_offsets)
    )
    return pa.concat_tables([shard_rows, key_rows], promote_options="default")
