"""Load external files into a declared schema, with a limit on invalid rows per load."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.lookup import LookupTable, lookup_join
from tallyworks.sources.byte_ranges import (
    list_files,
    read_chunks,
    align_chunks_to_records,
)
from tallyworks.sources.records import Layout, convert_columns, parse_delimited
from tallyworks.workspace import checkpoint, release_staged, stage

log = logging.getLogger(__name__)

FORMATS = ("text", "csv", "parquet")


@dataclass(frozen=True)
class RejectLimit:
    """Maximum invalid rows per load: the greater of ``rows`` and ``percent`` of its row count, rounded down."""

    rows: int = 0
    percent: float = 0

    def is_exceeded(self, n_invalid: Column, n_rows: Column) -> Column:
        """Return whether the limit is exceeded, using exact decimal arithmetic."""
        return (n_invalid > self.rows) & (
            n_invalid * Decimal(100) > n_rows * Decimal(str(self.percent))
        )


@dataclass(frozen=True)
class RejectLimitResult:
    """All rows with their state, and the ``failed`` loads with their invalid row counts.

    Invalid rows are 'rejected'. Exceeding the limit suggests that the whole load is faulty, so its
    valid rows are 'withheld'. Valid rows in other loads are still 'loaded'.
    """

    rows: DataFrame
    failed: DataFrame


def load_external_table(
    spark: SparkSession,
    locations: Sequence[str],
    file_format: str,
    layout: Layout,
    limit: RejectLimit,
    target: str,
    carried: Sequence[str] = (),
    load_by: Sequence[str] = ("file_path",),
) -> RejectLimitResult:
    """Write valid rows from the files at ``locations`` to ``<target>/table``, excluding failed loads.

    All `FORMATS` support files larger than memory; 'csv' is 'text' with a quote character (a double quote
    by default). Each row has its ``file_path``, the layout's fields (null if the row is invalid) and a
    ``row_state``. Text formats add ``line_no``, and Parquet passes the ``carried`` columns through unchanged.
    Rows are grouped into loads by ``load_by``; failed loads are listed in ``<target>/failed_loads``.
    """
    if file_format not in FORMATS:
        raise ValueError(
            f"an external table is one of {', '.join(FORMATS)}, not {file_format!r}"
        )
    if file_format == "parquet":
        source_df = spark.read.parquet(*locations, recursiveFileLookup=True)
        parsed_df = convert_columns(
            source_df,
            layout.fields,
            [F.col("_metadata.file_path"), *map(F.col, carried)],
        )
    else:
        layout = replace(
            layout,
            quote=(layout.quote or '"') if file_format == "csv" else None,
            strict=True,
        )
        chunks_df = read_chunks(spark, locations, layout)
        aligned_df = lookup_join(
            align_chunks_to_records(chunks_df),
            list_files(spark, locations),
            ["file_id"],
        ).drop("file_id")
        parsed_df = stage(parse_delimited(aligned_df, layout).drop("line"))
        release_staged(chunks_df)

    result = _apply_reject_limit(parsed_df, load_by, limit, target)
    result.failed.write.json(f"{target}/failed_loads", "overwrite")
    return result


def load_with_reject_limit(
    files_df: DataFrame, layout: Layout, reject_limit: int, target: str
) -> RejectLimitResult:
    """Load a DataFrame of delimited files like `load_external_table`, treating each file as one load.

    Rows include ``file_id``, ``line_no`` and ``line_state``; failed files are listed in ``<target>/failed_files``.
    """
    parsed_df = checkpoint(
        parse_delimited(files_df.select("file_id", "file_bytes"), layout).drop("line")
    )
    result = _apply_reject_limit(
        parsed_df, ["file_id"], RejectLimit(reject_limit), target
    )
    failed_df = result.failed.toDF("file_id", "n_bad_lines").join(
        files_df.select("file_id", "file_path"), "file_id"
    )
    failed_df.write.json(f"{target}/failed_files", "overwrite")
    lines_df = result.rows.select(
        "file_id", "line_no", F.col("row_state").alias("line_state"), *layout.names
    )
    return RejectLimitResult(lines_df, failed_df)


def _apply_reject_limit(
    parsed_df: DataFrame, load_by: Sequence[str], limit: RejectLimit, target: str
) -> RejectLimitResult:
    """Derive ``row_state`` from ``is_good`` and the reject limit, then write the 'loaded' rows."""
    # Wrap the load key in a struct to make the join null-safe.
    keyed_df = parsed_df.withColumn("_load", F.struct(*load_by))
    counts_df = keyed_df.groupBy("_load").agg(
        F.expr("count_if(NOT is_good) AS _n_bad"), F.count("*").alias("_n_rows")
    )
    failed_loads = LookupTable(
        counts_df.filter(limit.is_exceeded(F.col("_n_bad"), F.col("_n_rows"))),
        ["_load"],
    )
    row_state = F.expr(
        "CASE WHEN NOT is_good THEN 'rejected' WHEN _n_bad > 0 THEN 'withheld' ELSE 'loaded' END"
    )
    rows_df = (
        failed_loads.join(keyed_df, "left")
        .withColumn("row_state", row_state)
        .drop("is_good", *counts_df.columns)
    )

    rows_df.filter("row_state = 'loaded'").drop("row_state").write.parquet(
        f"{target}/table", "overwrite"
    )
    if failed_loads.n_rows:
        log.warning(
            "%d loads exceed the reject limit; they are listed in %s",
            failed_loads.n_rows,
            target,
        )
    return RejectLimitResult(
        rows_df, failed_loads.table.selectExpr("_load.*", "_n_bad AS n_bad_rows")
    )
