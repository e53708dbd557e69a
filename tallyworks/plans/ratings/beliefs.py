"""Bayesian inference about users and items from their ratings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.probability import (
    exponential_cdf,
    log_choose,
    log_choose_entropy,
    odds,
    probability_from_odds,
    sequence_log_probability,
)
from tallyworks.operators.bayes import (
    Likelihood,
    compute_beta_posterior,
    discretize_beta,
    compute_dirichlet_posterior,
    simulate_posterior_means,
    uniform_prior,
    compute_posterior,
)
from tallyworks.operators.distribution import Distribution, credible_interval
from tallyworks.operators.lookup import lookup_join
from tallyworks.parallel import repartition_by_keys
from tallyworks.plans.ratings.scale import (
    RATINGS,
    counts_by_occupation,
    is_like,
    rating_counts,
    read_ratings,
)
from tallyworks.registry import job
from tallyworks.sources.tables import read_table
from tallyworks.workspace import checkpoint

_POSTERIOR_SCALE = 10**12


@job
def bayes_update(
    spark: SparkSession,
    data_dir: str,
    prior: DataFrame | None = None,
    likelihood: Likelihood | None = None,
) -> DataFrame:
    """Infer each user's occupation from their ratings.

    By default, the prior over occupations is uniform and a rating's likelihood is its relative frequency
    within the occupation. See `compute_posterior` for how to pass a custom prior or likelihood.
    """
    user_counts = rating_counts(read_ratings(spark, data_dir), "user_id").checkpointed()
    if prior is None or likelihood is None:
        empirical_likelihood = (
            counts_by_occupation(user_counts, read_table(spark, data_dir, "viewers"))
            .normalized()
            .table
        )
        empirical_likelihood = checkpoint(
            empirical_likelihood.selectExpr(
                "occupation AS hypothesis", "x", "w AS likelihood"
            )
        )
        likelihood = empirical_likelihood if likelihood is None else likelihood
        prior = uniform_prior(empirical_likelihood) if prior is None else prior
    return compute_posterior(user_counts, RATINGS, prior, likelihood).withColumnRenamed(
        "hypothesis", "occupation"
    )


@job
def likeliest_occupations(
    spark: SparkSession, data_dir: str, percent: float = 50
) -> DataFrame:
    """Return each user's smallest ``percent`` credible set of occupations with their odds, most probable first."""
    posteriors = bayes_update(spark, data_dir).filter("posterior > 0")
    # Round so that posteriors differing only by floating-point summation order are treated as ties.
    weights = posteriors.selectExpr(
        "user_id",
        "occupation AS x",
        f"bigint(rint(posterior * {_POSTERIOR_SCALE})) AS w",
    )
    credible_sets = Distribution(weights, ["user_id"], compact=True).most_likely(
        percent
    )
    return credible_sets.withColumn("odds", odds(F.col("p"))).selectExpr(
        "user_id", "int(rank) AS choice_no", "x AS occupation", "p AS posterior", "odds"
    )


@job
def beta_posterior(
    spark: SparkSession, data_dir: str, n_points: int = 101
) -> DataFrame:
    """Return the discretized density and CDF of the Beta posterior for each item's like rate."""
    posteriors = compute_beta_posterior(
        read_ratings(spark, data_dir), ["item_id"], is_like()
    )
    grid = discretize_beta(
        repartition_by_keys(posteriors, "item_id"), ["item_id"], n_points
    )
    return grid.select("item_id", "point_no", "alpha", "beta", "p", "cum_p")


@job
def user_like_intervals(
    spark: SparkSession, data_dir: str, percent: float = 90, n_points: int = 101
) -> DataFrame:
    """Return the posterior mean and central credible interval of each user's like rate under Jeffreys' prior.

    Interval bounds lie on an evenly spaced grid over [0, 1]. The CDF is computed once per distinct (alpha, beta).
    """
    posteriors = checkpoint(
        compute_beta_posterior(
            read_ratings(spark, data_dir), ["user_id"], is_like(), prior=(0.5, 0.5)
        )
    )
    shape_columns = ["alpha", "beta"]
    grid = discretize_beta(
        posteriors.select(*shape_columns).distinct(), shape_columns, n_points
    )
    distributions = Distribution.from_cumulative(grid, shape_columns, compact=True)
    low, high = credible_interval(percent)
    return lookup_join(
        posteriors, distributions.summary(low=low, high=high), shape_columns
    ).select(*posteriors.columns, "low", "high")


@job
def dirichlet_posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's posterior predictive distribution over ratings 1 to 5 under a flat Dirichlet prior."""
    posteriors = compute_dirichlet_posterior(
        rating_counts(read_ratings(spark, data_dir), "user_id"), RATINGS
    )
    return posteriors.withColumnRenamed("x", "rating")


@job
def posterior_rating_simulation(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[int] = RATINGS,
    concentration: float = 1.0,
    n_draws: int = 2_000,
    seed: int = 0,
) -> DataFrame:
    """Sample each item's Dirichlet posterior to estimate the median and 90% credible interval of its mean rating."""
    counts = rating_counts(read_table(spark, data_dir, "ratings"), "item_id")
    simulated = simulate_posterior_means(
        counts, categories, (5, 50, 95), concentration, n_draws, seed
    )
    score_exprs = (
        f"percentiles[{index}] AS score_{name}"
        for index, name in enumerate(("low", "median", "high"))
    )
    return simulated.selectExpr("item_id", "total AS n_ratings", *score_exprs)


@job
def binomial_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the binomial log-probability of each user's like count at the global rate. Very low values flag outliers."""
    by_user = read_ratings(spark, data_dir).groupBy("user_id")
    counts = checkpoint(
        by_user.agg(
            F.count("*").alias("n_ratings"), F.count_if(is_like()).alias("n_likes")
        )
    )
    n, k = F.col("n_ratings"), F.col("n_likes")
    like_rate = F.lit(counts.agg(F.sum(k) / F.sum(n)).first()[0]).cast("double")
    log_coefficients = counts.withColumns(
        {"log_choose": log_choose(n, k), "log_choose_entropy": log_choose_entropy(n, k)}
    )
    return log_coefficients.withColumn(
        "log_probability",
        F.col("log_choose") + sequence_log_probability(n, k, like_rate),
    )


@job
def like_rate_hypotheses(
    spark: SparkSession,
    data_dir: str,
    rates: Sequence[float] = (0.1, 0.3, 0.5, 0.7, 0.9),
) -> DataFrame:
    """Compute each candidate like rate's posterior per item, both overall and pairwise against the most likely rate.

    Rates must lie strictly between 0 and 1. Likelihoods are computed in log space to avoid underflow on popular items.
    """
    counts = compute_beta_posterior(
        read_ratings(spark, data_dir), ["item_id"], is_like(), prior=(0, 0)
    )
    hypotheses = counts.withColumn("x", F.explode(F.lit(list(rates))))
    log_likelihoods = hypotheses.selectExpr(
        "item_id", "x", "alpha * ln(x) + beta * ln(1 - x) AS log_w"
    )
    posteriors = Distribution.from_log_weights(
        log_likelihoods, ["item_id"], compact=True
    ).cumulative()
    p_against_best = probability_from_odds(F.col("w")).alias("p_against_best")
    return posteriors.select(
        "item_id", F.col("x").alias("like_rate"), "p", p_against_best
    )


@job
def return_within_probability(
    spark: SparkSession, data_dir: str, n_days: float = 7.0
) -> DataFrame:
    """Estimate each user's probability of rating again within ``n_days``, assuming exponential inter-arrival times.

    Uses the user's historical rate, which requires two distinct timestamps. Ratings without a timestamp are ignored.
    """
    by_user = (
        read_table(spark, data_dir, "ratings").filter("rated_at > 0").groupBy("user_id")
    )
    activity_spans = by_user.agg(
        F.count("*").alias("n_ratings"),
        F.expr("(max(rated_at) - min(rated_at)) / 86400 AS days"),
    )
    daily_rates = activity_spans.filter("days > 0").selectExpr(
        "user_id", "n_ratings", "(n_ratings - 1) / days AS daily_rate"
    )
    return daily_rates.withColumn(
        "p_return", exponential_cdf(F.lit(n_days), F.col("daily_rate"))
    )
