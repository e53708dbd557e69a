"""The distribution of daily trading volumes across all stocks, at single-share resolution."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.convolution import sum_of
from tallyworks.operators.distribution import Distribution
from tallyworks.plans.stocks.bars import read_daily_bars
from tallyworks.plans.stocks.returns import RECENT_FROM
from tallyworks.registry import job

# The sum of two volumes below this limit cannot overflow a 64-bit integer.
MAX_VOLUME = 1e18


@job
def pmf_wide_sum(
    spark: SparkSession, data_dir: str, recent_from: date = RECENT_FROM
) -> DataFrame:
    """Compute the exact PMF of a recent daily volume plus or minus an earlier one, over its full support."""
    bars = read_daily_bars(spark, data_dir, "volume").filter(
        F.abs("volume") < MAX_VOLUME
    )
    bars = bars.withColumn("is_recent", F.col("tran_date") >= recent_from)
    volumes = (
        Distribution.of(bars, ["is_recent"], F.floor("volume")).checkpointed().table
    )
    signed_volumes = volumes.selectExpr(
        "is_recent",
        "w",
        "stack(2, 'sum', x, 'difference', if(is_recent, x, -x)) AS (combination, x)",
    )
    recent, earlier = (
        Distribution(signed_volumes.filter(period_filter), ["combination"])
        for period_filter in ("is_recent", "NOT is_recent")
    )
    return (
        sum_of(recent, earlier)
        .cumulative()
        .selectExpr("combination", "x", "w AS n_pairs", "p", "cum_p")
    )
