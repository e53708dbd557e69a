"""Read, decode, split and write whole files, represented as one row per file.

A files DataFrame has the columns file_id, folder, file_path, file_name and file_bytes, whether it
is read from the landing table or directly from a directory.
"""

import codecs
import logging
import posixpath
import re
import uuid
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.overall import create_small_dataframe
from tallyworks.operators.per_row import map_values
from tallyworks.parallel import repartition_by_keys
from tallyworks.sources.filesystem import Folder
from tallyworks.sources.tables import read_table
from tallyworks.workspace import stage

log = logging.getLogger(__name__)

LINES_PER_BLOCK = 10_000

# Sentinel for undecodable bytes; Unicode reserves this code point for internal use.
_NONCHARACTER = "\uffff"
# A path with an empty, '.', '..' or overlong segment or a NUL could escape the target directory or be invalid.
_UNSAFE_PATH = r"(\A|/)\.{0,2}(/|\z)|[^/]{256}|\x00"


def read_landing_files(
    spark: SparkSession, data_dir: str, *folders: str, with_failed: bool = False
) -> DataFrame:
    """Read the files in ``folders`` from the landing table; ``with_failed`` includes failed fetches (null bytes)."""
    files_df = (
        read_table(spark, data_dir, "raw_files")
        .drop("modified_at")
        .filter(F.col("folder").isin(*folders))
    )
    return files_df if with_failed else files_df.filter("file_bytes IS NOT NULL")


def read_folder_files(spark: SparkSession, root: str) -> DataFrame:
    """Read all files under ``root`` recursively, with relative paths and IDs hashed from those paths.

    ``folder`` is the first path segment. Spark's file listing skips empty files and names that start
    with a dot or an underscore, so the executors list the directory tree breadth-first instead.
    """
    uri = _to_arrow_uri(spark, root)

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = pyarrow.fs.FileSystem.from_uri(uri)
        for directory in chain.from_iterable(
            batch["file_path"].to_pylist() for batch in batches
        ):
            if entries := fs.get_file_info(
                pyarrow.fs.FileSelector(posixpath.join(root_path, directory))
            ):
                paths = [
                    posixpath.join(directory, entry.base_name) for entry in entries
                ]
                yield pa.record_batch(
                    {"file_path": paths, "kind": [entry.type.name for entry in entries]}
                )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = pyarrow.fs.FileSystem.from_uri(uri)
        for path in chain.from_iterable(
            batch["file_path"].to_pylist() for batch in batches
        ):
            with fs.open_input_file(posixpath.join(root_path, path)) as file:
                yield pa.record_batch(
                    {"file_path": [path], "file_bytes": [file.read()]}
                )

    listings = []
    dirs_df = create_small_dataframe(spark, [("",)], "file_path string")
    while not dirs_df.isEmpty():
        listings.append(
            stage(
                repartition_by_keys(dirs_df, "file_path").mapInArrow(
                    list_directories, "file_path string, kind string"
                )
            )
        )
        dirs_df = listings[-1].filter("kind = 'Directory'")
    paths_df = repartition_by_keys(
        reduce(DataFrame.union, listings).filter("kind = 'File'"), "file_path"
    )
    return paths_df.mapInArrow(
        read_files, "file_path string, file_bytes binary"
    ).select(
        F.xxhash64("file_path").alias("file_id"),
        F.substring_index("file_path", "/", 1).alias("folder"),
        "file_path",
        F.substring_index("file_path", "/", -1).alias("file_name"),
        "file_bytes",
    )


def with_text(files_df: DataFrame, encoding: str = "utf-8") -> DataFrame:
    """Replace file_bytes with decoded ``text``, normalizing CRLF to LF.

    Invalid UTF-8 bytes become U+FFFD. In a legacy encoding one invalid byte misaligns everything after it,
    so a file that fails to decode gets null text instead.
    """
    if _is_utf8(encoding):
        decoded_df = files_df.withColumn(
            "text", F.expr("make_valid_utf8(string(file_bytes))")
        ).drop("file_bytes")
    else:
        decoded_df = map_values(
            files_df,
            "file_bytes",
            lambda content: _decode(content, encoding),
            "text",
            "string",
        )
    return decoded_df.withColumn("text", F.replace("text", F.lit("\r\n"), F.lit("\n")))


def with_lines(
    files_df: DataFrame, encoding: str = "utf-8", strict: bool = False
) -> DataFrame:
    """Replace file_bytes with a ``lines`` array, split on LF or CRLF.

    Lines are decoded independently, so only those that fail are null. Unless ``strict`` is set, invalid
    UTF-8 bytes become U+FFFD instead.
    """
    if _is_utf8(encoding) and strict:
        return files_df.withColumn(
            "lines", _as_utf8(F.split(_decode_as_latin1(), "\r?\n"))
        ).drop("file_bytes")
    if _is_utf8(encoding):
        return (
            with_text(files_df).withColumn("lines", F.split("text", "\n")).drop("text")
        )

    def decode_lines(content: bytes) -> list[str | None]:
        return [
            _decode(line, encoding)
            for line in content.replace(b"\r\n", b"\n").split(b"\n")
        ]

    return map_values(files_df, "file_bytes", decode_lines, "lines", "array<string>")


def with_records(files_df: DataFrame, record_pattern: str, encoding: str) -> DataFrame:
    """Split files like `with_lines`, but into records that may span multiple lines.

    Each record is group 1 of a match of the ASCII regex ``record_pattern``. Undecodable records are null.
    """
    if _is_utf8(encoding):
        records = F.regexp_extract_all(_decode_as_latin1(), F.lit(record_pattern))
        return files_df.withColumn("lines", _as_utf8(records)).drop("file_bytes")

    def decode_with_sentinel(content: bytes) -> str:
        return re.sub(
            "[\udc80-\udcff]",
            _NONCHARACTER,
            content.decode(encoding, "surrogateescape"),
        )

    records = F.regexp_extract_all("text", F.lit(record_pattern))
    decoded_records = F.transform(
        records, lambda text: F.when(~text.contains(_NONCHARACTER), text)
    )
    text_df = map_values(files_df, "file_bytes", decode_with_sentinel, "text", "string")
    return text_df.withColumn("lines", decoded_records).drop("text")


def explode_lines(files_df: DataFrame) -> DataFrame:
    """Explode the ``lines`` array into one row per ``line``, with a 1-based ``line_no``.

    Lines are repartitioned in blocks so that multiple tasks can parse one large file.
    """
    block_starts = F.explode(
        F.sequence(
            F.lit(1), F.greatest(F.size("lines"), F.lit(1)), F.lit(LINES_PER_BLOCK)
        )
    )
    blocks_df = files_df.withColumn("_first", block_starts).withColumn(
        "lines", F.slice("lines", "_first", LINES_PER_BLOCK)
    )
    lines_df = repartition_by_keys(blocks_df, "file_id", "_first").select(
        "*", F.posexplode("lines").alias("line_no", "line")
    )
    return lines_df.withColumn("line_no", F.col("line_no") + F.col("_first")).drop(
        "lines", "_first"
    )


def write_files(files_df: DataFrame, target: str, encoding: str = "utf-8") -> DataFrame:
    """Write each row's ``text`` to its ``file_path`` under ``target``, directly from the executors.

    Returns the paths that were rejected because they are invalid or could escape ``target``. Each file is
    written atomically, and task retries are idempotent.
    """
    uri = _to_arrow_uri(files_df.sparkSession, target)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = pyarrow.fs.FileSystem.from_uri(uri)
        for batch in batches:
            paths = [
                f"{root_path}/{relative_path}"
                for relative_path in batch["file_path"].to_pylist()
            ]
            for parent in set(map(posixpath.dirname, paths)):
                fs.create_dir(parent)
            for path, text in zip(paths, batch["text"].to_pylist()):
                temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(text.encode(encoding))
                fs.move(temp_path, path)
            yield batch.select(["file_path"])

    is_unsafe = F.col("file_path").rlike(_UNSAFE_PATH)
    written_df = (
        files_df.filter(~is_unsafe)
        .select("file_path", "text")
        .mapInArrow(write_partition, "file_path string")
    )
    written_df.write.format("noop").mode("append").save()
    return files_df.filter(is_unsafe).select("file_path")


def report_skipped(files_df: DataFrame, target: str) -> None:
    """Write each file's ``file_path`` and ``problem`` to ``<target>/skipped``, overwriting any previous report."""
    files_df.select("file_path", "problem").write.json(f"{target}/skipped", "overwrite")
    log.info("skipped files are listed in %s/skipped", target)


def _to_arrow_uri(spark: SparkSession, path: str) -> str:
    return re.sub(r"\As3[an]:", "s3:", Folder(spark, path).uri)


def _decode_as_latin1() -> Column:
    """Decode file_bytes as one character per byte, so regexes can split it without altering invalid bytes."""
    return F.decode("file_bytes", "ISO-8859-1")


def _as_utf8(parts: Column) -> Column:
    return F.transform(
        parts,
        lambda part: F.try_validate_utf8(F.encode(part, "ISO-8859-1").cast("string")),
    )


def _is_utf8(encoding: str) -> bool:
    return codecs.lookup(encoding).name == "utf-8"


def _decode(content: bytes, encoding: str) -> str | None:
    try:
        return content.decode(encoding)
    except UnicodeDecodeError:
        return None
