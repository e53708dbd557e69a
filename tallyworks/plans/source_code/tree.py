"""Reading and writing a source tree in its legacy encoding."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.parallel import ensure_min_partitions
from tallyworks.sources.files import (
    read_folder_files,
    read_landing_files,
    report_skipped,
    with_text,
    write_files,
)

ENCODING = "gbk"


def read_sources(
    spark: SparkSession,
    data_dir: str,
    source_dir: str | None,
    extensions: Sequence[str],
) -> DataFrame:
    """Read files with the given extensions from ``source_dir``, or from the landing table if it is not set.

    ``text`` is null for a file that cannot be decoded.
    """
    files = (
        read_folder_files(spark, source_dir)
        if source_dir
        else read_landing_files(spark, data_dir, "source")
    )
    matching = files.filter(F.col("file_name").rlike(rf"\.({'|'.join(extensions)})\z"))
    return with_text(
        ensure_min_partitions(matching.select("file_id", "file_path", "file_bytes")),
        ENCODING,
    )


def filter_decoded(sources: DataFrame) -> DataFrame:
    """Return the files that were decoded successfully."""
    return sources.filter("text IS NOT NULL")


def filter_undecodable(sources: DataFrame) -> DataFrame:
    """Return ``file_path`` and ``problem`` for the files that failed to decode."""
    return sources.filter("text IS NULL").select(
        "file_path", F.lit(f"not {ENCODING}").alias("problem")
    )


def write_sources(sources: DataFrame, target: str) -> None:
    """Write the files under ``<target>/files``, reporting undecodable files and unsafe paths as skipped."""
    rejected = write_files(
        filter_decoded(sources), f"{target}/files", ENCODING
    ).withColumn("problem", F.lit("unsafe path"))
    report_skipped(filter_undecodable(sources).union(rejected), target)
