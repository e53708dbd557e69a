"""Bounded-size Bloom filters that drop most non-matching rows before a join."""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of 64-bit words in the bitmap. The size is 8 MB regardless of key count, so it is safe to broadcast.
N_WORDS = 1 << 20
_PAGE_WORDS = 1 << 12

# Bitmaps sized by key count are capped at 64 MB. A hash's low bits select the word; the shifts select bits within it.
MAX_SIZED_WORDS = 1 << 23
_PROBE_SHIFTS = range(28, 64, 6)

# Expand a page's sorted non-zero words into a dense array that ends at the last non-zero word.
_DENSE_PAGE_SQL = """flatten(transform(used, (word, at) ->
    array_append(array_repeat(0L, word.place - coalesce(get(used, at - 1).place, -1) - 1), word.bits)))"""


class HashFilter:
    """A single-probe Bloom filter over 64-bit hashes.

    There are no false negatives. Beyond roughly ten million keys the filter saturates and the
    false positive rate rises, leaving more work for the exact join that must follow.
    """

    def __init__(self, keys: DataFrame, key_hash: Column):
        words = keys.groupBy(*_word_address(key_hash)).agg(
            F.bit_or(_bit_mask(key_hash)).alias("bits")
        )
        pages = words.groupBy("page").agg(
            F.sort_array(F.collect_list(F.struct("place", "bits"))).alias("used")
        )
        self._pages = pages.select("page", F.expr(_DENSE_PAGE_SQL).alias("words"))

    def passed(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Return the rows whose hash may be in the filter."""
        return self._probed(df, key_hash).filter("passes").select("row.*")

    def rejected(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Return the rows whose hash is definitely not in the filter."""
        return self._probed(df, key_hash).filter("NOT passes").select("row.*")

    def _probed(self, df: DataFrame, key_hash: Column) -> DataFrame:
        probes = df.select(
            F.struct("*").alias("row"),
            *_word_address(key_hash),
            _bit_mask(key_hash).alias("bit")
        )
        joined = probes.join(F.broadcast(self._pages), "page", "left")
        return joined.select(
            "row", F.expr("(coalesce(get(words, place), 0) & bit) != 0").alias("passes")
        )


def build_bloom_bitmap(keys: DataFrame, key_hash: Column) -> np.ndarray:
    """Build a Bloom filter for `may_contain`, with at least one word per two keys, capped at `MAX_SIZED_WORDS`.

    Each hash sets several bits in a single word. The false positive rate is at most 0.03% with up to
    16 million keys, and 2% with 50 million.
    """
    n_words = min(1 << (keys.count() // 2).bit_length(), MAX_SIZED_WORDS)
    bits = reduce(
        lambda a, b: a.bitwiseOR(b),
        (_bit_mask(F.shiftright(key_hash, shift)) for shift in _PROBE_SHIFTS),
    )
    word_indices, masks = (
        keys.groupBy(key_hash.bitwiseAND(n_words - 1).cast("int"))
        .agg(F.bit_or(bits))
        .toArrow()
        .columns
    )
    bitmap = np.zeros(n_words, np.int64)
    bitmap[word_indices.to_numpy()] = masks.to_numpy()
    return bitmap


def may_contain(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the signed 64-bit hashes that may be in a filter from `build_bloom_bitmap`."""
    indices = np.arange(len(hashes))
    words = bitmap[hashes & (len(bitmap) - 1)]
    for shift in _PROBE_SHIFTS:
        hits = np.flatnonzero(words >> (hashes >> shift & 63) & 1)
        indices = indices[hits]
        words = words[hits]
        hashes = hashes[hits]
    return indices


def exclude_ids(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Anti-join ``docs`` against the materialized table ``ids``, shuffling only likely matches."""
    id_hash = F.xxhash64(id_col)
    id_filter = HashFilter(ids, id_hash)
    false_positives = id_filter.passed(docs, id_hash).join(
        ids.select(id_col), id_col, "left_anti"
    )
    return id_filter.rejected(docs, id_hash).unionByName(false_positives)


def _word_address(key_hash: Column) -> tuple[Column, Column]:
    word_index = F.shiftright(key_hash, 6).bitwiseAND(N_WORDS - 1).cast("int")
    return F.floor(word_index / _PAGE_WORDS).alias("page"), (
        word_index % _PAGE_WORDS
    ).alias("place")


def _bit_mask(key_hash: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
