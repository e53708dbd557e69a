"""Split delimited files of any size at record boundaries, using multiple tasks per file.

Spark's text reader gives each task the lines of a byte range, but the task cannot tell whether a line
starts inside a quoted field. Each chunk is therefore parsed speculatively for both start states:
outside and inside quotes. A prefix scan over the summaries (a few numbers per megabyte) then resolves
each chunk's actual start state and record offset. Only records that span chunk boundaries are shuffled.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.operators.lookup import lookup_join
from tallyworks.sources.records import Layout
from tallyworks.workspace import stage

CHUNK_BYTES = 1 << 20

_FILE_ID = "xxhash64(_metadata.file_path) AS file_id"

# Each parse in ``readings`` has ``n_whole`` complete records between byte offsets ``first`` and ``last``.
# Earlier bytes finish a previous record; later bytes start one that is still inside quotes at the chunk's end.
# ``n_trailing`` counts the lines after the last quote that could open or close a field (null if there is none).
_CHUNK_SCHEMA = """file_id long, range_start long, chunk_no long, content binary, n_trailing long,
    readings array<struct<first: int, last: int, n_whole: long, n_started: long, ends_inside: int>>"""


def list_files(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Return the ``file_id`` and ``file_path`` of the files whose chunks `align_chunks_to_records` processes."""
    files_df = spark.read.load(list(locations), "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(_FILE_ID, "_metadata.file_path")


def read_chunks(
    spark: SparkSession, locations: Sequence[str], layout: Layout
) -> DataFrame:
    """Read ``locations`` recursively and stage the files as line-aligned chunks for `align_chunks_to_records`.

    The encoding must represent a line feed as the same single byte as ASCII.
    """
    if "\n".encode(layout.encoding) != b"\n":
        raise ValueError(f"files in {layout.encoding} cannot be cut at line feeds")
    text_df = spark.read.text(list(locations), lineSep="\n", recursiveFileLookup=True)
    lines_df = text_df.selectExpr(
        _FILE_ID, "_metadata.file_block_start AS range_start", "binary(value) AS line"
    )
    chunk_bytes = CHUNK_BYTES
    schema = to_arrow_schema(StructType.fromDDL(_CHUNK_SCHEMA))

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk_no, chunk in enumerate(_iter_chunks(batches, chunk_bytes)):
            chunk_key = {
                name: chunk[name][0].as_py() for name in ("file_id", "range_start")
            } | {"chunk_no": chunk_no}
            yield pa.RecordBatch.from_pylist(
                [chunk_key | _summarize_chunk(chunk["line"].to_pylist(), layout)],
                schema,
            )

    return stage(lines_df.mapInArrow(summarize_partition, _CHUNK_SCHEMA), bulky=True)


def align_chunks_to_records(chunks_df: DataFrame) -> DataFrame:
    """Return blocks of complete records as ``file_bytes``, with ``file_id`` and the offset ``records_before``."""
    keys = ["file_id", "range_start", "chunk_no"]
    resolved_df = lookup_join(
        chunks_df.select(*keys, "content"),
        _resolve_chunk_states(chunks_df.drop("content"), keys),
        keys,
    )
    complete_df = resolved_df.selectExpr(
        "file_id",
        "records_before",
        "substring(content, first + 1, last - first) AS file_bytes",
    )
    fragments_df = resolved_df.selectExpr(
        *keys,
        """stack(2, records_before - 1, substring(content, 1, first),
            records_before + n_whole, substring(content, last + 1)) AS (records_before, part)""",
    )
    sorted_sql = (
        "sort_array(collect_list((range_start, chunk_no, string(part) AS part)))"
    )
    grouped_fragments = fragments_df.where("length(part) > 0").groupBy(
        "file_id", "records_before"
    )
    return complete_df.union(
        grouped_fragments.agg(
            F.expr(f"binary(array_join({sorted_sql}.part, '')) AS file_bytes")
        )
    )


def _resolve_chunk_states(chunks_df: DataFrame, keys: list[str]) -> DataFrame:
    """Select the parse that matches each chunk's actual start state and compute its ``records_before``.

    A chunk either resets the quote state to a fixed value, preserves it, or flips it. Its end state is
    therefore that of the most recent reset, toggled once for each flip since then.
    """
    file_window = Window.partitionBy("file_id").orderBy(*keys[1:])
    running_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    end_if_unquoted, end_if_quoted = (
        F.col("readings")[state]["ends_inside"] for state in (0, 1)
    )
    flips_df = chunks_df.withColumns(
        {
            "n_flips": F.count_if(end_if_unquoted > end_if_quoted).over(running_window),
            "quotes_follow": F.count("n_trailing").over(running_window)
            < F.count("n_trailing").over(full_window),
        }
    )
    last_reset = F.last(
        F.when(end_if_unquoted == end_if_quoted, end_if_unquoted + F.col("n_flips")),
        ignorenulls=True,
    ).over(running_window)
    end_states_df = flips_df.withColumn(
        "state", (F.coalesce(last_reset, F.lit(0)) + F.col("n_flips")) % 2
    )

    # A quote with no closing quote in the rest of the file does not open a field, so each later line is a record.
    can_close_quote = F.col("quotes_follow") | F.col("n_trailing").isNotNull()
    start_state = (
        F.when(can_close_quote, F.lag("state", 1, 0).over(file_window))
        .otherwise(0)
        .cast("int")
    )
    resolved_df = end_states_df.withColumn("reading", F.get("readings", start_state))
    n_started = F.expr(
        "reading.n_started + if(quotes_follow, 0, reading.ends_inside * coalesce(n_trailing, 0))"
    )
    return resolved_df.select(
        *keys,
        "reading.*",
        (F.sum(n_started).over(running_window) - n_started).alias("records_before"),
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of consecutive lines, each from a single byte range."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch["line"]).to_numpy() + 1, dtype=np.int64)
            // chunk_bytes
        )
        chunk_keys = np.column_stack(
            [batch["file_id"], batch["range_start"], chunk_ids]
        )
        boundaries = np.flatnonzero((chunk_keys[1:] != chunk_keys[:-1]).any(axis=1)) + 1
        yield from (
            batch[start:end]
            for start, end in pairwise([0, *boundaries, batch.num_rows])
        )


def _summarize_chunk(lines: list[bytes], layout: Layout) -> dict:
    content = b"\n".join([*lines, b""])
    if not layout.quote:
        summary = {
            "first": 0,
            "last": len(content),
            "n_whole": len(lines),
            "n_started": len(lines),
            "ends_inside": 0,
        }
        return {"content": content, "readings": [summary, summary]}

    quote, delimiter, delimiter_start = map(
        re.escape, (layout.quote, layout.delimiter, layout.delimiter[0])
    )
    quoted_tail = f"(?:[^{quote}]++|{quote}{quote})*+{quote}"
    unquoted_pattern = (
        rf"(?:[^{delimiter_start}\n]++|(?!{delimiter}){delimiter_start})*+"
    )
    field_pattern = f"(?>{quote}{quoted_tail}|(?!{quote})){unquoted_pattern}"
    record_tail = rf"(?:{delimiter}{field_pattern})*+\n"
    record_re = re.compile(field_pattern + record_tail)
    continuation_re = re.compile(quoted_tail + unquoted_pattern + record_tail)
    text = content.decode(layout.encoding, "surrogateescape")
    line_offsets = np.cumsum([0, *(len(line) + 1 for line in lines)])

    def scan_records(position: int) -> dict:
        first, n_complete = position, 0
        while record := record_re.match(text, position):
            position, n_complete = record.end(), n_complete + 1
        first, last = (
            line_offsets[text.count("\n", 0, offset)] for offset in (first, position)
        )
        n_partial = int(position < len(text))
        return {
            "first": first,
            "last": last,
            "n_whole": n_complete,
            "n_started": n_complete + n_partial,
            "ends_inside": n_partial,
        }

    continuation = continuation_re.match(text)
    quoted_summary = (
        scan_records(continuation.end())
        if continuation
        else scan_records(len(text)) | {"ends_inside": 1}
    )
    _, unescaped_quote, trailing = text.replace(2 * layout.quote, "").rpartition(
        layout.quote
    )
    n_trailing = trailing.count("\n") - 1 if unescaped_quote else None
    return {
        "content": content,
        "n_trailing": n_trailing,
        "readings": [scan_records(0), quoted_summary],
    }
