"""Summary statistics and scaling for numeric features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import correlation, is_finite


def describe_features(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Return one row per feature with the count, range, mean and variance of its finite values, in one pass.

    ``corr_<target>`` is Pearson's r over the rows where the target is also finite.
    """
    values_df = df.unpivot(
        F.when(is_finite(target), F.col(target)).alias("target"),
        list(features),
        "feature",
        "value",
    )
    # Add a null placeholder row per feature so that features with no finite values stay in the result.
    names_df = df.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(list(features))).alias("feature")
    )
    return (
        values_df.filter(is_finite("value"))
        .unionByName(names_df, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            F.count("value").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            (F.max("value") - F.min("value")).alias("value_range"),
            F.avg("value").alias("mean"),
            F.var_pop("value").alias("variance"),
            correlation(F.col("value"), F.col("target")).alias(f"corr_{target}"),
        )
    )


@dataclass(frozen=True)
class FeatureScaler:
    """Fitted statistics for scaling one feature. Both scaling methods return null for a constant feature."""

    feature: str
    n_rows: int
    low: float | None
    high: float | None
    mean: float | None
    variance: float | None

    def to_unit_range(self) -> Column:
        """Min-max scale the feature to [0, 1]."""
        if self.low == self.high:
            return F.lit(None).cast("double")
        return (F.col(self.feature) - self.low) / (self.high - self.low)

    def by_variance(self) -> Column:
        """Centre the feature and divide by its variance (not standard deviation), as the penalised fits expect."""
        if self.low == self.high:
            return F.lit(None).cast("double")
        return F.try_divide(F.col(self.feature) - self.mean, F.lit(self.variance))


def fit_scalers(df: DataFrame, features: Sequence[str]) -> list[FeatureScaler]:
    """Fit a scaler for each feature in one pass. All feature values must be finite."""
    agg_exprs = (
        f"(count(*), min(`{name}`), max(`{name}`), avg(`{name}`), var_pop(`{name}`))"
        for name in features
    )
    return [
        FeatureScaler(name, *stats)
        for name, stats in zip(features, df.selectExpr(*agg_exprs).first())
    ]
