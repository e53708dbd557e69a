"""Loading, holdout splitting, summary statistics and feature scaling for numeric samples."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.numbers import is_finite
from tallyworks.operators.learning.features import describe_features, fit_scalers
from tallyworks.registry import job
from tallyworks.sources.files import read_landing_files
from tallyworks.sources.records import parse_matrix, write_parsed_lines
from tallyworks.sources.tables import read_table
from tallyworks.workspace import new_scratch_path

FEATURES = ("x0", "x1", "x2", "x3", "x4", "x5")
HOLD_OUT_EVERY = 5


def read_samples(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``sample_id`` and the given columns, keeping only rows where all of those columns are finite."""
    return (
        read_table(spark, data_dir, "samples")
        .filter(is_finite(*columns))
        .select("sample_id", *columns)
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of samples held out for evaluation. The rest form the training set."""
    return F.col("sample_id") % HOLD_OUT_EVERY == 0


@job
def matrix_file_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load headerless numeric files as feature vectors and targets, quarantining malformed lines next to the table."""
    parsed = parse_matrix(
        read_landing_files(spark, data_dir, "matrix").select("file_id", "file_bytes")
    )
    return write_parsed_lines(
        parsed, target or new_scratch_path(spark, "matrices")
    ).rows


@job
def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's count, range, mean, variance and correlation with the target."""
    return describe_features(read_table(spark, data_dir, "samples"), FEATURES, "y")


@job
def feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each feature two ways: min-max to [0, 1], and mean-centred then divided by its variance."""
    samples = read_samples(spark, data_dir, *FEATURES)
    scaled_features = [
        F.struct(
            F.lit(scaler.feature).alias("feature"),
            scaler.to_unit_range().alias("unit_value"),
            scaler.by_variance().alias("standard_value"),
        )
        for scaler in fit_scalers(samples, FEATURES)
    ]
    return samples.select("sample_id", F.inline(F.array(*scaled_features)))
