"""Write and read a corpus as bit-packed token ids, sorted by document id.

The output folder contains ``blocks``, binary files in the `token_blocks` format, and the Parquet table
``index`` with one row per block: ``file``, byte offset ``position``, ``first_doc_id``,
``last_doc_id``, ``n_tokens`` and global token offset ``start``. The index is written last.
"""

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.batches import iter_shards, to_list_array, sanitize_text
from tallyworks.llm.bit_packing import bits_needed
from tallyworks.llm.text_encoder import TextEncoder
from tallyworks.llm.token_blocks import Block, serialize_block, iter_blocks
from tallyworks.operators.ordered import running_sum, scan
from tallyworks.workspace import stage

BLOCK_TEXT_BYTES = 1 << 20
BLOCKS_PER_FILE = 64

# Per-file token ranges are broadcast for up to this many files (over 100 TB of text), and shuffled above that.
MAX_BROADCAST_FILES = 2_000_000

_ENCODE_BATCH_SIZE = 8 << 20
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"
_INDEX_SCHEMA = "file string, position long, sequence long, first_doc_id long, last_doc_id long, n_tokens long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    eos_id: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each text, append ``eos_id`` and write the token ids to a new ``folder`` at the minimum bit width.

    Document ids must be integers. Nulls sort first, and rows with duplicate ids are ordered by text
    hash. A null or empty text encodes to just ``eos_id``, and a very long text gets its own
    block. Empty input produces an empty index, and other columns are ignored. Files are published
    by Spark's output committer, so a failed task leaves no partial output.
    """
    encoder = TextEncoder(tokenizer_path)
    bits = bits_needed(max(encoder.vocabulary_size, eos_id + 1))
    encoder_bc = docs.sparkSession.sparkContext.broadcast(encoder)

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32
        for chunks in map(
            list, iter_shards(batches, "text", _ENCODE_BATCH_SIZE, BLOCK_TEXT_BYTES)
        ):
            for chunk, token_ids in zip(
                chunks, encoder_bc.value.encode([chunk["text"] for chunk in chunks])
            ):
                offsets = token_ids.offsets.to_numpy()
                ids_with_eos = np.insert(
                    token_ids.values.to_numpy(), offsets[1:], eos_id
                )
                block = serialize_block(
                    sequence,
                    chunk["id"],
                    offsets + np.arange(len(offsets)),
                    ids_with_eos,
                    bits,
                )
                yield pa.record_batch({"block": [block]})
                sequence += 1
            pa.default_memory_pool().release_unused()

    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), sanitize_text(text_col).alias("text")
    )
    sorted_texts = texts.withColumn("tie", F.xxhash64("text")).orderBy("id", "tie")
    # The text writer preserves each value's raw bytes and works on any file system.
    blocks = sorted_texts.mapInArrow(encode_blocks, "block binary").select(
        F.col("block").cast("string")
    )
    blocks.write.option("maxRecordsPerFile", BLOCKS_PER_FILE).text(
        f"{folder}/blocks", "none", "\n"
    )
    _build_block_index(docs.sparkSession, folder).write.parquet(f"{folder}/index")


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids_crc32``.

    The checksum covers the unpacked ids as little-endian 32-bit integers. ``with_ids`` adds the ``ids`` column.
    The read fails if an indexed file is missing, truncated or corrupt.
    """
    token_range = F.struct(
        F.min("start").alias("start"),
        F.max(F.col("start") + F.col("n_tokens")).alias("stop"),
    )
    file_ranges = (
        spark.read.parquet(f"{folder}/index")
        .groupBy("file")
        .agg(token_range.alias("span"))
    )
    if missing := file_ranges.join(
        _read_binary_files(spark, folder).select("file"), "file", "left_anti"
    ).take(1):
        raise FileNotFoundError(
            f"the token file {missing[0].file} is missing from {folder}"
        )
    if file_ranges.count() <= MAX_BROADCAST_FILES:
        file_ranges = F.broadcast(file_ranges)

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for expected, blocks in _iter_file_blocks(batches, "span"):
            start = expected["start"]
            for block in blocks:
                block.verify()
                token_ids, offsets = (
                    block.tokens(0, block.n_tokens).astype("<u4", copy=False),
                    block.offsets,
                )
                checksums = [
                    zlib.crc32(doc_tokens)
                    for doc_tokens in np.split(token_ids, offsets[1:-1])
                ]
                columns = [
                    block.doc_ids,
                    start + offsets[:-1],
                    np.diff(offsets),
                    checksums,
                ]
                batch = pa.record_batch(columns, _DOCUMENT_SCHEMA.split()[::2])
                yield (
                    batch.append_column(
                        "ids", to_list_array(token_ids.view("<i4"), offsets)
                    )
                    if with_ids
                    else batch
                )
                start += block.n_tokens
            if start != expected["stop"]:
                raise ValueError(
                    f"the file with the tokens from {expected['start']} on differs from the index"
                )

    schema = f"{_DOCUMENT_SCHEMA}, ids array<int>" if with_ids else _DOCUMENT_SCHEMA
    return (
        _read_binary_files(spark, folder)
        .join(file_ranges, "file")
        .mapInArrow(decode_blocks, schema)
    )


def _build_block_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build the index by reading back the written blocks, which also verifies their integrity."""

    def extract_block_metadata(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file_name, blocks in _iter_file_blocks(batches, "file"):
            for block in blocks:
                block.verify()
                id_range = pc.min_max(block.doc_ids)
                values = [
                    file_name,
                    block.position,
                    block.sequence,
                    id_range["min"],
                    id_range["max"],
                    block.n_tokens,
                ]
                yield pa.record_batch(
                    [pa.array([value]) for value in values], _INDEX_SCHEMA.split()[::2]
                )

    blocks = stage(
        _read_binary_files(spark, folder).mapInArrow(
            extract_block_metadata, _INDEX_SCHEMA
        )
    )
    running_totals = scan(blocks, [], ["sequence"], stop=running_sum("n_tokens"))
    return running_totals.withColumn("start", F.col("stop") - F.col("n_tokens")).drop(
        "stop"
    )


def _read_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(f"{folder}/blocks")
    return files.select(F.col("_metadata.file_name").alias("file"), "content")


def _iter_file_blocks(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[object, Iterator[Block]]]:
    for batch in batches:
        for value, content in zip(batch[column].to_pylist(), batch["content"]):
            yield value, iter_blocks(np.frombuffer(content.as_buffer(), np.uint8))
