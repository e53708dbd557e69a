"""An inverted index stratified by document length, for BM25 in exact integer arithmetic.

A term's contribution to a document's score depends only on its term frequency, tf, and on the
document's length normaliser, m. The corpus is therefore sorted by length into strata of documents
with equal m, and a term's postings within a stratum are grouped into runs of equal tf, highest
first. The impact is computed once per run, and the first run gives an upper bound for the stratum.

Strata are split into small blocks, which keeps the upper bounds tight and lets any number of
documents have the same length. A segment holds the blocks for several megabytes of text. The corpus
is range-partitioned by length so that every task gets an equal share of the bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.batches import (
    lengths_to_offsets,
    iter_shards,
    map_text_batches,
    concat_ranges,
    segment_sums,
    sanitize_text,
)
from tallyworks.llm.packing import to_binary_array, run_bounds, dictionary_encode_parts
from tallyworks.llm.words import TokenizedTexts, is_one_of, utf8_bytes
from tallyworks.operators.overall import create_small_dataframe
from tallyworks.parallel import get_shuffle_partitions
from tallyworks.sources.filesystem import Folder
from tallyworks.workspace import stage

SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

# BM25's b in hundredths and k1 in tenths. A normaliser of 100 corresponds to the mean document length.
LENGTH_WEIGHT = 75
SATURATION = 8

SEGMENT_BYTES = 8 << 20
TASK_BYTES = 16 * SEGMENT_BYTES
BLOCK_DOCUMENTS = 128

# Lengths within a band differ by less than 2%, and any corpus has fewer than 1,400 bands.
_LENGTH_BAND_SQL = "int(64 * ln(length + 1))"
_ROW_BYTES = 64

_COMPLETE = "_COMPLETE"

# A run covers ``size`` documents in one block that each contain the term ``tf`` times.
RUN_DTYPE = np.dtype([("block", "<u2"), ("size", "u1"), ("tf", "<u4")])


@dataclass(frozen=True)
class LexicalIndex:
    """A materialized index ``table``, reusable across searches, and the number of documents that have terms.

    The table has one row per segment and term, with the term's ``df`` in that segment, its ``runs`` and one
    byte per posting: the document's offset in its block. Each segment also has one row with a null term
    that holds the ``directory``: the document ids, and each block's size and normaliser.
    """

    table: DataFrame
    n_documents: int

    def save(self, path: str) -> None:
        """Write the index to ``path``, which must not already contain one, then add a completion marker."""
        spark = self.table.sparkSession
        self.table.write.parquet(f"{path}/postings", compression="zstd")
        create_small_dataframe(
            spark, [(self.n_documents,)], "n_documents long"
        ).write.parquet(f"{path}/summary")
        Folder(spark, path).mark(_COMPLETE)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an index written by `save`, raising if it is incomplete. Searching does not need the source texts."""
        if not Folder(spark, path).exists(_COMPLETE):
            raise FileNotFoundError(f"{path} holds no complete index")
        summary = spark.read.parquet(f"{path}/summary").first()
        return cls(spark.read.parquet(f"{path}/postings"), summary.n_documents)


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into maximal runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return TokenizedTexts.split(pc.ascii_lower(texts), SEPARATORS)


def compute_impacts(tf: np.ndarray, normalisers: np.ndarray) -> np.ndarray:
    """Return tf / (tf + k1 * m) in millionths, rounded down."""
    tf = tf.astype(np.int64)
    return 10**9 * tf // (1000 * tf + SATURATION * normalisers)


def build_index(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> LexicalIndex:
    """Index every term of every row, shuffling the texts once.

    Texts with no terms, including null and empty ones, never match and do not count as documents.
    A text larger than a segment is indexed in full. Duplicate rows and rows with a null id are indexed
    as regular documents, other columns are ignored, and empty input produces an empty index.
    """
    length = map_text_batches(_count_terms, "long", text_col).alias("length")
    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text"), length
    )
    n_documents, n_terms, band_bytes = _compute_corpus_stats(texts)
    n_partitions = max(
        get_shuffle_partitions(docs.sparkSession), int(band_bytes.sum() // TASK_BYTES)
    )
    segment_bytes = SEGMENT_BYTES

    def compute_normaliser(length: int) -> int:
        return (
            100 - LENGTH_WEIGHT + LENGTH_WEIGHT * length * n_documents // (n_terms or 1)
        )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment_ids = count(TaskContext.get().partitionId(), n_partitions)
        for segment_id, shard in zip(
            segment_ids, iter_shards(batches, "text", segment_bytes)
        ):
            ids, tokenized = zip(
                *((batch["id"], split_terms(batch["text"])) for batch in shard)
            )
            lengths = np.concatenate([chunk.lengths for chunk in tokenized])
            block_sizes, normalisers = _blocks(
                np.array([compute_normaliser(length) for length in lengths.tolist()])
            )
            terms, codes = dictionary_encode_parts(
                [chunk.tokens for chunk in tokenized]
            )
            del tokenized
            if len(terms):
                postings = _build_postings(np.concatenate(codes), lengths, block_sizes)
                yield from _build_segment_rows(
                    segment_id,
                    terms,
                    postings,
                    pa.concat_arrays(ids),
                    block_sizes,
                    normalisers,
                )
            pa.default_memory_pool().release_unused()

    schema = f"""segment long, term string, df long, runs binary, places binary, directory struct<
        ids: array<{texts.schema["id"].dataType.simpleString()}>, sizes: array<long>, normalisers: array<long>>"""
    partitioned = texts.repartitionById(
        n_partitions, _partition_by_length(band_bytes, n_partitions)
    )
    return LexicalIndex(
        stage(
            partitioned.sortWithinPartitions("length", "id").mapInArrow(
                index_partition, schema
            )
        ),
        n_documents,
    )


def _compute_corpus_stats(texts: DataFrame) -> tuple[int, int, np.ndarray]:
    """Return the number of documents that have terms, the total term count and the bytes per length band."""
    totals = (
        F.expr("count_if(length > 0)"),
        F.sum("length"),
        F.sum(F.octet_length("text").cast("long") + _ROW_BYTES),
    )
    band_stats = texts.groupBy(F.expr(_LENGTH_BAND_SQL)).agg(*totals).toArrow()
    bands, n_documents, n_terms, n_bytes = (
        column.to_numpy() for column in band_stats.columns
    )
    return int(n_documents.sum()), int(n_terms.sum()), np.bincount(bands, n_bytes)


def _partition_by_length(band_bytes: np.ndarray, n_partitions: int) -> Column:
    """Assign each length band a partition range proportional to its bytes, and hash its texts across that range."""
    starts = lengths_to_offsets(band_bytes) / max(band_bytes.sum(), 1) * n_partitions
    edges = F.expr(f"array({', '.join(f'{start}D' for start in starts.tolist())})")
    band = F.expr(_LENGTH_BAND_SQL)
    hash_fraction = F.pmod(F.xxhash64("id", "text"), 1 << 30) / (1 << 30)
    return (edges[band] + hash_fraction * (edges[band + 1] - edges[band])).cast("int")


def _count_terms(texts: pa.Array) -> pa.Array:
    data, offsets = utf8_bytes(texts)
    is_separator = is_one_of(data, SEPARATORS)
    after_separator = np.append(True, is_separator)
    after_separator[offsets] = True
    return pa.array(segment_sums(after_separator[:-1] & ~is_separator, offsets))


def _blocks(normalisers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split length-sorted documents into blocks and return each block's size and normaliser."""
    stratum_offsets = run_bounds(normalisers)
    index_in_stratum = np.arange(len(normalisers)) - np.repeat(
        stratum_offsets[:-1], np.diff(stratum_offsets)
    )
    starts = np.flatnonzero(index_in_stratum % BLOCK_DOCUMENTS == 0)
    return np.diff(starts, append=len(normalisers)), normalisers[starts]


def _build_postings(
    codes: np.ndarray, lengths: np.ndarray, block_sizes: np.ndarray
) -> dict[str, pa.Array]:
    """Build the per-term ``df``, ``runs`` and ``places`` columns from the concatenated term ids of all texts."""
    n_documents = len(lengths)
    term_doc_keys = codes.astype(np.int64) * n_documents + np.repeat(
        np.arange(n_documents), lengths
    )
    term_doc_keys, tf = np.unique(term_doc_keys, return_counts=True)
    terms, documents = np.divmod(term_doc_keys, n_documents)
    blocks = np.repeat(np.arange(len(block_sizes)), block_sizes)[documents]
    list_offsets = run_bounds(terms, blocks)
    order = np.argsort(
        np.repeat(list_offsets[:-1] << 32, np.diff(list_offsets)) - tf, kind="stable"
    )
    tf = tf[order]
    doc_offsets = concat_ranges(np.zeros_like(block_sizes), block_sizes).astype(
        np.uint8
    )[documents[order]]

    run_offsets = run_bounds(terms, blocks, tf)
    term_offsets = run_bounds(terms)
    runs = np.empty(len(run_offsets) - 1, RUN_DTYPE)
    runs["block"], runs["size"], runs["tf"] = (
        blocks[run_offsets[:-1]],
        np.diff(run_offsets),
        tf[run_offsets[:-1]],
    )
    return {
        "df": pa.array(np.diff(term_offsets)),
        "runs": to_binary_array(runs, np.searchsorted(run_offsets, term_offsets)),
        "places": to_binary_array(doc_offsets, term_offsets),
    }


def _build_segment_rows(
    segment_id: int,
    terms: pa.Array,
    postings: dict,
    ids: pa.Array,
    block_sizes: np.ndarray,
    normalisers: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    fields = [
        pa.ListArray.from_arrays(lengths_to_offsets([len(values)]), values)
        for values in (ids, block_sizes, normalisers)
    ]
    directory = pa.StructArray.from_arrays(fields, ["ids", "sizes", "normalisers"])
    columns = {"term": terms} | postings
    null_columns = {name: pa.nulls(1, column.type) for name, column in columns.items()}
    yield pa.record_batch(
        {"segment": [segment_id], **null_columns, "directory": directory}
    )
    null_directory = pa.nulls(len(terms), directory.type)
    yield pa.record_batch(
        {
            "segment": np.full(len(terms), segment_id),
            **columns,
            "directory": null_directory,
        }
    )
