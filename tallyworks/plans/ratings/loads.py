"""Ingestion of viewer and rating files, and summary statistics on viewer demographics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.clock import from_unix_seconds
from tallyworks.functions.text import IDENTIFIER_DIGITS
from tallyworks.operators.histograms import equal_width_histogram
from tallyworks.registry import job
from tallyworks.sources.files import read_landing_files
from tallyworks.sources.records import (
    Field,
    Layout,
    LoadResult,
    parse_delimited,
    write_parsed_lines,
)
from tallyworks.sources.tables import read_table
from tallyworks.workspace import new_scratch_path

VIEWER_LAYOUT = Layout(
    [
        Field("user_id", "long", IDENTIFIER_DIGITS),
        Field("age", "int", "[0-9]{1,3}"),
        Field("gender"),
        Field("occupation"),
        Field("zip_code"),
    ],
    delimiter="|",
)

RATING_LAYOUT = Layout(
    [
        Field("user_id", "long", IDENTIFIER_DIGITS),
        Field("item_id", "long", IDENTIFIER_DIGITS),
        Field("rating", "int", "[1-5]"),
        Field("rated_at", "long", "[0-9]{1,10}"),
    ],
    delimiter="\t",
)


@job
def viewer_profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count viewers, distinct genders, occupations and zip codes, and rejected lines in the viewer files."""
    return parse_delimited(
        read_landing_files(spark, data_dir, "viewer_text"), VIEWER_LAYOUT
    ).agg(
        F.count_if("is_good").alias("n_users"),
        F.count_distinct("gender").alias("n_genders"),
        F.count_distinct("occupation").alias("n_occupations"),
        F.count_distinct("zip_code").alias("n_zip_codes"),
        F.count_if(~F.col("is_good")).alias("n_rejected"),
    )


@job
def viewer_age_histogram(
    spark: SparkSession, data_dir: str, n_bins: int = 20
) -> DataFrame:
    """Compute an equal-width density histogram of viewer ages for plotting."""
    histogram = equal_width_histogram(
        read_table(spark, data_dir, "viewers"), "age", n_bins
    )
    return histogram.withColumnRenamed("n", "n_viewers")


def load_ratings(files: DataFrame, target: str) -> LoadResult:
    """Load tab-separated rating files into a typed table, converting Unix seconds to UTC timestamps."""
    parsed = parse_delimited(files.select("file_id", "file_bytes"), RATING_LAYOUT)
    return write_parsed_lines(
        parsed.withColumn("rated_at", from_unix_seconds(F.col("rated_at"))), target
    )


@job
def rating_file_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the rating files into a typed table, quarantining malformed lines next to it for inspection."""
    return load_ratings(
        read_landing_files(spark, data_dir, "rating_text"),
        target or new_scratch_path(spark, "ratings"),
    ).rows
