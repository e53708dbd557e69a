"""Exact, linear-cost pruning of texts that cannot be similar to any other text in the dataset.

Similarity is bounded by the fraction of a text's shingle weight that it shares with the other text.
A shuffle by shingle finds the shingles unique to one text, and a shuffle by text sums their weights.
Both shuffle arrays rather than one row per shingle, and the number of groups scales with the input.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    segment_sums,
    sliced,
)
from tallyworks.llm.probminhash import Shingles
from tallyworks.llm.words import mix64
from tallyworks.parallel import get_shuffle_partitions
from tallyworks.workspace import release_staged, stage

_GROUP_TEXT_BYTES = 8 << 20


def drop_low_overlap_texts(
    texts: DataFrame, shingle_words: int, min_overlap: float
) -> DataFrame:
    """Stage and return the rows whose ``text`` shares at least ``min_overlap`` of its weight with other texts."""
    texts = stage(texts.withColumn("row", F.monotonically_increasing_id()))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_groups = max(
        get_shuffle_partitions(texts.sparkSession), n_bytes // _GROUP_TEXT_BYTES
    )

    def emit_shingle_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield each slice's distinct shingles with weights normalized per text, or 0 if shared within the slice."""
        for batch in sliced(batches, "text"):
            shingles = Shingles.of(batch["text"], shingle_words)
            hashes, first_idx, n_texts = np.unique(
                shingles.hashes.view(np.int64), return_index=True, return_counts=True
            )
            text_idx = np.searchsorted(shingles.bounds, first_idx, "right") - 1
            weights = (
                (n_texts == 1)
                * shingles.weights[first_idx]
                / segment_sums(shingles.weights, shingles.bounds)[text_idx]
            )
            yield _partition_by_hash(
                hashes,
                n_groups,
                row=batch["row"].to_numpy()[text_idx],
                share=weights,
                shingle=hashes,
            )

    def select_unshared_weights(group: pa.Table) -> pa.Table:
        row_ids, weights, shingles = _flatten_columns(group)
        _, first_idx, n_slices = np.unique(
            shingles, return_index=True, return_counts=True
        )
        unshared = first_idx[(n_slices == 1) & (weights[first_idx] > 0)]
        return pa.table(
            _partition_by_hash(
                row_ids[unshared],
                n_groups,
                row=row_ids[unshared],
                share=weights[unshared],
            )
        )

    def find_low_overlap_rows(group: pa.Table) -> pa.Table:
        row_ids, weights = _flatten_columns(group)
        distinct_ids, inverse_idx = np.unique(row_ids, return_inverse=True)
        return pa.table(
            {"row": distinct_ids[1 - np.bincount(inverse_idx, weights) < min_overlap]}
        )

    weights_schema = "number long, row array<long>, share array<double>"
    low_overlap_df = (
        texts.mapInArrow(emit_shingle_weights, f"{weights_schema}, shingle array<long>")
        .groupBy("number")
        .applyInArrow(select_unshared_weights, weights_schema)
        .groupBy("number")
        .applyInArrow(find_low_overlap_rows, "row long")
    )
    filtered_df = stage(texts.join(low_overlap_df, "row", "left_anti").drop("row"))
    release_staged(texts)
    return filtered_df


def _partition_by_hash(
    keys: np.ndarray, n_groups: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition the columns by ``keys``, returning one row of arrays per non-empty group."""
    group_ids = (mix64(keys.view(np.uint64)) % np.uint64(n_groups)).astype(np.int64)
    order, (distinct_ids, sizes) = np.argsort(group_ids), np.unique(
        group_ids, return_counts=True
    )
    list_columns = {
        name: to_list_array(values[order], lengths_to_offsets(sizes))
        for name, values in columns.items()
    }
    return pa.record_batch({"number": distinct_ids} | list_columns)


def _flatten_columns(group: pa.Table) -> list[np.ndarray]:
    return [
        column.combine_chunks().flatten().to_numpy()
        for column in group.drop_columns("number").columns
    ]
