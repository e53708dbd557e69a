"""The distribution of each stock's daily returns and amplitudes, in percent."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.functions import probability
from tallyworks.functions.numbers import round_down
from tallyworks.operators import distribution
from tallyworks.operators.distribution import Distribution
from tallyworks.operators.grids import discretize, expand_to_grid
from tallyworks.operators.sampling import sample_group_sums, sample_sums
from tallyworks.plans.stocks.bars import read_daily_bars
from tallyworks.registry import job
from tallyworks.sources.files import read_landing_files
from tallyworks.sources.watchlists import parse_watchlists

RECENT_FROM = date(2024, 10, 1)


def _distribution_per_stock(bars: DataFrame, value: Column) -> Distribution:
    """Build a compact distribution per stock; one bar per day bounds the number of distinct values."""
    return Distribution.of(bars, ["code"], value, compact=True)


@job
def return_distribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily returns per stock: mean, variance, mode, median, central interval, gain and loss rates."""
    lower_bound, upper_bound = distribution.credible_interval(90)
    return _distribution_per_stock(
        read_daily_bars(spark, data_dir, "change_rate").repartition("code"),
        F.col("change_rate"),
    ).summary(
        n_days=F.sum("w"),
        mean=distribution.mean(),
        variance=distribution.variance(),
        most_likely=distribution.mode(),
        p05=lower_bound,
        p50=distribution.percentile(50),
        p95=upper_bound,
        p_gain=distribution.probability_that(F.col("x") > 0),
        p_loss=distribution.probability_that(F.col("x") < 0),
    )


@job
def cdf_lookup(
    spark: SparkSession, data_dir: str, recent_from: date = RECENT_FROM
) -> DataFrame:
    """Evaluate the empirical CDF of each stock's earlier returns at each of its recent returns."""
    bars = read_daily_bars(spark, data_dir, "change_rate").repartition("code")
    is_recent = F.col("tran_date") >= recent_from
    history = _distribution_per_stock(bars.filter(~is_recent), F.col("change_rate"))
    return history.share_up_to(bars.filter(is_recent), "change_rate").withColumnRenamed(
        "total", "n_history"
    )


def _return_amplitude_distribution(spark: SparkSession, data_dir: str) -> Distribution:
    """Build the joint distribution of return and amplitude per stock, in whole-percent bins."""
    joint_bin = F.struct(
        round_down(F.col("change_rate")).alias("change_floor"),
        round_down(F.col("amplitude")).alias("amplitude_floor"),
    )
    return _distribution_per_stock(
        read_daily_bars(spark, data_dir, "change_rate", "amplitude").repartition(
            "code"
        ),
        joint_bin,
    )


@job
def max_likelihood_region(
    spark: SparkSession, data_dir: str, percent: float = 90
) -> DataFrame:
    """Find the smallest set of whole-percent (return, amplitude) bins covering ``percent`` of each stock's days."""
    region = _return_amplitude_distribution(spark, data_dir).most_likely(percent)
    return region.selectExpr("code", "int(rank) AS cell_no", "x.*", "p", "cum_p")


@job
def volatile_day_returns(
    spark: SparkSession, data_dir: str, min_amplitude: int = 2
) -> DataFrame:
    """Compute each stock's whole-percent return distribution, conditional on amplitude >= ``min_amplitude``."""
    volatile_days = _return_amplitude_distribution(spark, data_dir).given(
        F.col("x.amplitude_floor") >= min_amplitude
    )
    return (
        volatile_days.mapped(F.col("x.change_floor"))
        .cumulative()
        .selectExpr("code", "x AS change_floor", "p", "cum_p")
    )


@job
def pmf_sum_difference(
    spark: SparkSession, data_dir: str, recent_from: date = RECENT_FROM
) -> DataFrame:
    """Compute each stock's exact PMF of a recent return plus or minus an earlier one, also as a price factor."""
    bars = read_daily_bars(spark, data_dir, "change_rate").repartition("code")
    is_recent = F.col("tran_date") >= recent_from
    recent, earlier = (
        _distribution_per_stock(
            bars.filter(period_filter), round_down(F.col("change_rate"))
        )
        for period_filter in (is_recent, ~is_recent)
    )
    outcomes = recent.paired_with(earlier).table.selectExpr(
        "code",
        "w",
        "stack(2, 'sum', x.first + x.second, 'difference', x.first - x.second) AS (combination, result)",
    )
    combined = Distribution.of(
        outcomes, ["code", "combination"], F.col("result"), F.col("w")
    )
    return combined.table.selectExpr(
        "code", "combination", "x", "1 + x / 100 AS factor", "w AS p"
    )


@job
def sampled_sum_distribution(
    spark: SparkSession,
    data_dir: str,
    n_days: int = 5,
    n_trials: int = 2_000,
    seed: int = 0,
) -> DataFrame:
    """Estimate each stock's return distribution over ``n_days`` by resampling its whole-percent daily returns."""
    daily_returns = _distribution_per_stock(
        read_daily_bars(spark, data_dir, "change_rate"),
        round_down(F.col("change_rate")),
    )
    sums = sample_sums(daily_returns, n_days, n_trials, seed)
    return sums.table.select(
        "code", "x", F.col("w").alias("n_trials"), (F.col("w") / n_trials).alias("p")
    )


@job
def portfolio_return_simulation(
    spark: SparkSession, data_dir: str, n_trials: int = 2_000, seed: int = 0
) -> DataFrame:
    """Simulate each watchlist's summed daily return by sampling one whole-percent return per stock in each trial."""
    daily_returns = _distribution_per_stock(
        read_daily_bars(spark, data_dir, "change_rate"),
        round_down(F.col("change_rate") + 0.5),
    )
    watchlist_stocks = parse_watchlists(
        read_landing_files(spark, data_dir, "catalog")
    ).filter("kind = 'stock'")
    sums = sample_group_sums(
        daily_returns,
        watchlist_stocks.select("file_id", "code").distinct(),
        "file_id",
        n_trials,
        seed,
    )
    return sums.table.selectExpr(
        "file_id",
        "x",
        "int(n_members) AS n_stocks",
        "w AS n_trials",
        f"w / {n_trials} AS p",
    )


@job
def gaussian_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each daily return against its stock's fitted normal distribution, and add that model's 5% quantile."""
    stock_window = Window.partitionBy("code")
    daily_return = F.col("change_rate")
    mean = F.col("mean")
    stddev = F.col("deviation")
    has_variance = F.min(daily_return).over(stock_window) < F.max(daily_return).over(
        stock_window
    )
    fitted = read_daily_bars(spark, data_dir, "change_rate").withColumns(
        {
            "mean": F.avg(daily_return).over(stock_window),
            "deviation": F.when(
                has_variance,
                F.nullifzero(F.stddev_pop(daily_return).over(stock_window)),
            ),
        }
    )
    return fitted.withColumn("z", (daily_return - mean) / stddev).select(
        "code",
        "tran_date",
        F.exp(probability.normal_log_density(daily_return, mean, stddev)).alias(
            "density"
        ),
        probability.standard_normal_cdf(F.col("z")).alias("cum_p"),
        probability.normal_quantile(0.05, mean, stddev).alias("q05"),
    )


@job
def parametric_pmf_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit uniform, Gaussian, exponential and Poisson models to each stock's daily amplitude and discretize them."""
    amplitudes = read_daily_bars(spark, data_dir, "amplitude").filter("amplitude > 0")
    amplitude_stats = amplitudes.groupBy("code").agg(
        F.avg("amplitude").alias("mean"),
        F.stddev_pop("amplitude").alias("deviation"),
        F.min("amplitude").alias("least"),
        F.max("amplitude").alias("most"),
    )
    families = amplitude_stats.filter("least < most AND deviation > 0").selectExpr(
        "*",
        """stack(4,
            'uniform', least, most, 101,
            'gaussian', mean - 4 * deviation, mean + 4 * deviation, 201,
            'exponential', 0D, most, 200,
            'poisson', 0D, 20D, 21
        ) AS (family, low, high, n_points)""",
    )
    family = F.col("family")
    x = F.col("x")
    mean = F.col("mean")
    log_density = (
        F.when(
            family == "gaussian",
            probability.normal_log_density(x, mean, F.col("deviation")),
        )
        .when(family == "exponential", probability.exponential_log_density(x, 1 / mean))
        .when(family == "poisson", probability.poisson_log_pmf(x, mean))
        .otherwise(0.0)
    )
    grid_points = expand_to_grid(
        families, F.col("low"), F.col("high"), F.col("n_points")
    )
    return discretize(grid_points, ["code", "family"], log_density).select(
        "code", "family", "point_no", "x", "p"
    )
