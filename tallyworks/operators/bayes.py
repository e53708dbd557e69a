"""Bayesian updates over a table of hypotheses, and conjugate updates for Beta and Dirichlet priors."""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.arrow import from_matrix, to_matrix
from tallyworks.functions.beta import beta_cdf_curve
from tallyworks.functions.probability import xlogy
from tallyworks.operators.distribution import Distribution
from tallyworks.operators.grids import discretize
from tallyworks.operators.lookup import lookup_join
from tallyworks.parallel import repartition_by_keys

# A table (hypothesis, x, likelihood) where missing pairs count as 0, or a column function of (x, hypothesis).
Likelihood = DataFrame | Callable[[Column, Column], Column]


def uniform_prior(df: DataFrame) -> DataFrame:
    """Assign equal probability ``p`` to each distinct ``hypothesis`` in ``df``."""
    hypotheses = df.select("hypothesis").distinct()
    return hypotheses.withColumn("p", F.lit(1 / max(hypotheses.count(), 1)))


def compute_posterior(
    observed: Distribution, outcomes: Sequence, prior: DataFrame, likelihood: Likelihood
) -> DataFrame:
    """Compute each key's posterior over the hypotheses, assuming independent observations.

    ``observed`` holds the counts of ``outcomes`` per key; ``prior`` has the columns
    ``hypothesis`` and ``p``. The result has one row per key and hypothesis with ``log_likelihood``,
    ``posterior`` and ``log_evidence``. Working in log space avoids underflow with many observations;
    null represents log(0). The posterior is null for a key whose observations rule out every hypothesis.
    """
    model = prior.select(
        "hypothesis",
        F.ln("p").alias("log_prior"),
        F.explode(F.lit(list(outcomes))).alias("x"),
    )
    if isinstance(likelihood, DataFrame):
        model = model.join(likelihood, ["hypothesis", "x"], "left")
    else:
        model = model.withColumn(
            "likelihood", likelihood(F.col("x"), F.col("hypothesis"))
        )
    model = model.select(
        "hypothesis", "x", "log_prior", F.ln("likelihood").alias("log_term")
    )

    # Repartition the counts by key first to avoid shuffling the much larger join result.
    terms = lookup_join(
        repartition_by_keys(observed.table.filter("w > 0"), *observed.keys),
        model,
        ["x"],
    )
    scored = terms.groupBy(*observed.keys, "hypothesis").agg(
        F.max("log_prior").alias("log_prior"),
        F.expr(
            "if(count(log_term) = count(*), sum(w * log_term), NULL) AS log_likelihood"
        ),
    )
    window = Window.partitionBy(*observed.keys)
    log_joint = F.col("log_prior") + F.col("log_likelihood")
    weight = F.exp(log_joint - F.col("peak"))
    scored = scored.withColumn("peak", F.max(log_joint).over(window)).withColumn(
        "mass", F.sum(weight).over(window)
    )
    return scored.select(
        *observed.keys,
        "hypothesis",
        "log_likelihood",
        (F.coalesce(weight, F.lit(0.0)) / F.col("mass")).alias("posterior"),
        F.expr("peak + ln(mass) AS log_evidence"),
    )


def compute_beta_posterior(
    trials: DataFrame,
    keys: Sequence[str],
    success: Column,
    prior: tuple[float, float] = (1, 1),
) -> DataFrame:
    """Update a Beta prior with each key's trials, returning ``alpha``, ``beta`` and ``posterior_mean``.

    This is a plain aggregation, so ``trials`` may be a streaming DataFrame.
    """
    posteriors = trials.groupBy(*keys).agg(
        (F.count_if(success) + prior[0]).alias("alpha"),
        (F.count_if(~success) + prior[1]).alias("beta"),
    )
    return posteriors.withColumn("posterior_mean", F.expr("alpha / (alpha + beta)"))


def discretize_beta(
    beta_params: DataFrame, keys: Sequence[str], n_points: int
) -> DataFrame:
    """Discretize each Beta distribution on a uniform grid ``x`` over [0, 1], with ``p`` and continuous CDF ``cum_p``.

    ``p`` is proportional to the density. If either parameter is below 1, the density is infinite at an
    endpoint, so each point gets the probability mass between it and the previous point instead.
    """
    cdf = beta_cdf_curve(F.col("alpha"), F.col("beta"), n_points)
    points = beta_params.select("*", F.posexplode(cdf).alias("point_no", "cum_p"))
    points = points.withColumn("x", F.col("point_no") / (n_points - 1))
    log_density = xlogy(F.col("alpha") - 1, F.col("x")) + xlogy(
        F.col("beta") - 1, 1 - F.col("x")
    )
    log_mass = F.ln(
        F.col("cum_p")
        - F.lag("cum_p").over(Window.partitionBy(*keys).orderBy("point_no"))
    )
    return discretize(
        points,
        keys,
        F.when(F.least("alpha", "beta") < 1, log_mass).otherwise(log_density),
    )


def compute_dirichlet_posterior(
    observed: Distribution, outcomes: Sequence, concentration: float = 1
) -> DataFrame:
    """Update a symmetric Dirichlet prior with each key's counts, returning one row per key and outcome.

    ``alpha`` and ``beta`` describe the outcome's marginal Beta distribution; ``predictive`` is the
    probability that the next observation is this outcome.
    """
    counts = observed.completed(outcomes).table
    posteriors = counts.select(
        *observed.keys, "x", (F.col("w") + concentration).alias("alpha")
    )
    alpha_sum = F.sum("alpha").over(Window.partitionBy(*observed.keys))
    return posteriors.withColumns(
        {"beta": alpha_sum - F.col("alpha"), "predictive": F.col("alpha") / alpha_sum}
    )


def simulate_posterior_means(
    observed: Distribution,
    outcomes: Sequence[float],
    percentiles: Sequence[float],
    concentration: float = 1,
    n_draws: int = 2_000,
    seed: int = 0,
) -> DataFrame:
    """Return each key's ``total`` count and the ``percentiles`` of its mean outcome under the Dirichlet posterior.

    The mean's distribution has no convenient closed form, so outcome probabilities are sampled ``n_draws``
    times and percentiles use the nearest-rank method. Samples depend only on ``seed``, the key and its counts.
    They are never shuffled or collected.
    """
    values = np.array(outcomes, float)
    ranks = [
        max(math.ceil(Fraction(str(percentile)) * n_draws / 100), 1) - 1
        for percentile in percentiles
    ]

    @F.arrow_udf("array<double>")
    def sample_percentiles(key_seeds: pa.Array, counts: pa.Array) -> pa.Array:
        estimates = [
            np.sort(
                np.random.default_rng(key_seed).dirichlet(
                    key_counts + concentration, n_draws
                )
                @ values
            )[ranks]
            for key_seed, key_counts in zip(
                key_seeds.to_numpy().view(np.uint64), to_matrix(counts)
            )
        ]
        return from_matrix(np.clip(estimates, values.min(), values.max()))

    counts = F.array(
        *(
            F.sum(F.when(F.col("x") == outcome, F.col("w")).otherwise(0))
            for outcome in outcomes
        )
    )
    grouped = repartition_by_keys(
        observed.table.filter(F.col("x").isin(*outcomes)), *observed.keys
    ).groupBy(*observed.keys)
    counts_df = grouped.agg(F.sum("w").alias("total"), counts.alias("counts"))
    key_seed = F.xxhash64(F.lit(seed), *observed.keys)
    return counts_df.select(
        *observed.keys,
        "total",
        sample_percentiles(key_seed, "counts").alias("percentiles"),
    )
