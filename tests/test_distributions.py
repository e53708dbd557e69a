"""Test discrete distribution operations on cases that can be verified by hand."""

import math
import random
from itertools import combinations

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallyworks.operators import distribution, lookup
from tallyworks.operators.bayes import discretize_beta, compute_posterior
from tallyworks.operators.distribution import Distribution
from tallyworks.operators.dominance import compare_members
from tallyworks.operators.sampling import sample_sums
from tallyworks.operators.series import interpolate
from tests.support.compare import assert_same_rows


@pytest.fixture(params=[True, False], ids=["compact", "sliced"])
def counts(request, spark, as_if_large):
    rows = [("a", 1, 1), ("a", 2, 2), ("a", 3, 1), ("a", 5, 1), ("b", 7, 4)]
    return Distribution(
        spark.createDataFrame(rows, "key string, x int, w long"), ["key"], request.param
    )


@pytest.fixture
def die(spark):
    return Distribution(
        spark.range(1, 7).selectExpr("'d6' AS key", "id AS x", "1L AS w"),
        ["key"],
        compact=True,
    )


def test_summary_statistics(counts):
    summary_df = counts.summary(
        mean=distribution.mean(),
        variance=distribution.variance(),
        about_zero=distribution.variance(around=0),
        mode=distribution.mode(),
        least=distribution.percentile(0),
        on_a_step=distribution.percentile(60),
        past_a_step=distribution.percentile(60.5),
        greatest=distribution.percentile(100),
        above_two=distribution.probability_that(F.col("x") > 2),
    )
    assert_same_rows(
        summary_df,
        [
            ("a", 2.6, 1.84, 8.6, 2, 1, 2, 3, 5, 0.4),
            ("b", 7.0, 0.0, 49.0, 7, 7, 7, 7, 7, 1.0),
        ],
    )


def test_percentile_rejects_out_of_range_percentage(spark):
    with pytest.raises(ValueError, match="between 0 and 100"):
        distribution.percentile(101)


def test_cdf_and_log_weights_round_trip(counts):
    pmf = [("a", 1, 0.2), ("a", 2, 0.4), ("a", 3, 0.2), ("a", 5, 0.2), ("b", 7, 1.0)]
    assert_same_rows(
        Distribution.from_cumulative(
            counts.cumulative(), ["key"], compact=counts.compact
        ).table,
        pmf,
    )
    log_df = counts.table.withColumn("log_w", F.ln("w") - 5_000)
    assert_same_rows(
        Distribution.from_log_weights(log_df, ["key"], compact=counts.compact)
        .normalized()
        .table,
        pmf,
    )


def test_normalization_raises_on_zero_total_weight(die):
    zero_weight_dist = Distribution(
        die.table.withColumn("w", F.col("x") * 0), ["key"], compact=True
    )
    with pytest.raises(SparkRuntimeException, match="zero weight"):
        zero_weight_dist.normalized().table.collect()


def test_share_up_to_is_a_step_function(spark, counts):
    query_df = spark.createDataFrame(
        [("a", 0), ("a", 2), ("a", 2), ("a", 4), ("b", 9), ("c", 1)],
        "key string, at int",
    )
    expected = [("a", 0, 5, 0.0), ("a", 2, 5, 0.6), ("a", 2, 5, 0.6), ("a", 4, 5, 0.8)]
    expected += [("b", 9, 4, 1.0), ("c", 1, 0, None)]
    assert_same_rows(counts.share_up_to(query_df, "at"), expected)


def test_sum_conditional_and_maximum_of_two_dice(die):
    joint = die.paired_with(die)
    total = F.col("x.first") + F.col("x.second")
    assert_same_rows(
        joint.mapped(total).table,
        [("d6", x, (6 - abs(x - 7)) / 36) for x in range(2, 13)],
    )
    assert_same_rows(
        joint.given(total == 11).mapped(F.col("x.first")).table,
        [("d6", 5, 0.5), ("d6", 6, 0.5)],
    )
    assert_same_rows(
        die.maximum_of(2),
        [("d6", x, x * x / 36, (2 * x - 1) / 36) for x in range(1, 7)],
    )


def test_samples_depend_on_the_seed_but_not_on_partitioning(die):
    repartitioned = Distribution(die.table.repartition(5), ["key"], compact=True)
    cases = [(die, 1), (repartitioned, 1), (die, 2)]
    baseline, same_seed, other_seed = (
        sample_sums(source, 3, 500, seed).table.collect() for source, seed in cases
    )
    assert sorted(baseline) == sorted(same_seed) != sorted(other_seed)


def test_compare_members_across_multiple_tiles(spark):
    rng = random.Random(3)
    draws = {
        name: [rng.randrange(25) for _ in range(size)]
        for name, size in zip("abcde", (60, 1, 9, 30, 4))
    }
    df = spark.createDataFrame(
        [(0, name, x) for name in draws for x in draws[name]],
        "team int, name string, x int",
    )
    expected = []
    for a, b in combinations(draws, 2):
        signs = [(x > y) - (x < y) for x in draws[a] for y in draws[b]]
        expected.append(
            (0, a, b, *(signs.count(sign) / len(signs) for sign in (-1, 0, 1)))
        )
    assert_same_rows(
        compare_members(Distribution.of(df, ["team", "name"], F.col("x")), tile_rows=7),
        expected,
    )


def test_posterior_from_likelihood_table(spark):
    prior_df = spark.createDataFrame(
        [("one", 0.5), ("two", 0.5)], "hypothesis string, p double"
    )
    rows = [
        ("one", "vanilla", 0.75),
        ("one", "chocolate", 0.25),
        ("two", "vanilla", 0.5),
        ("two", "chocolate", 0.5),
    ]
    likelihood_df = spark.createDataFrame(
        rows, "hypothesis string, x string, likelihood double"
    )
    observed_df = spark.createDataFrame(
        [(1, "vanilla", 1), (2, "mint", 1)], "key int, x string, w long"
    )
    observed = Distribution(observed_df, ["key"])
    posterior_df = compute_posterior(
        observed, ["vanilla", "chocolate", "mint"], prior_df, likelihood_df
    ).drop("log_likelihood")
    log_evidence = math.log(0.5 * 0.75 + 0.5 * 0.5)
    expected = [
        (1, "one", 0.6, log_evidence),
        (1, "two", 0.4, log_evidence),
        (2, "one", None, None),
        (2, "two", None, None),
    ]
    assert_same_rows(posterior_df, expected)


def test_posterior_from_likelihood_expression_with_many_observations(spark):
    def die_likelihood(face, sides):
        return F.when(face <= sides, 1 / sides)

    prior_df = spark.createDataFrame(
        [(4, 0.5), (6, 0.25), (8, 0.25)], "hypothesis int, p double"
    )
    rolls = Distribution(
        spark.createDataFrame([(1, 6, 1), (2, 5, 10**9)], "key int, x int, w long"),
        ["key"],
    )
    posterior_df = compute_posterior(
        rolls, range(1, 9), prior_df, die_likelihood
    ).select("key", "hypothesis", "posterior")
    assert_same_rows(
        posterior_df,
        [
            (1, 4, 0.0),
            (1, 6, 4 / 7),
            (1, 8, 3 / 7),
            (2, 4, 0.0),
            (2, 6, 1.0),
            (2, 8, 0.0),
        ],
    )


def test_discretize_beta_uses_probability_mass_for_shapes_below_one(spark):
    params_df = spark.createDataFrame(
        [(1, 0.5, 0.5)], "key int, alpha double, beta double"
    )
    expected = [(0, 0.0), (1, 1 / 3), (2, 1 / 6), (3, 1 / 6), (4, 1 / 3)]
    assert_same_rows(
        discretize_beta(params_df, ["key"], 5).select("point_no", "p"), expected
    )


@pytest.mark.parametrize("small_groups", [True, False])
def test_interpolation_clamps_at_both_ends(spark, as_if_large, small_groups):
    knots_df = spark.createDataFrame(
        [(1, 0.0, 10.0), (1, 4.0, 2.0), (1, 5.0, 3.0)], "key int, x double, y double"
    )
    expected = [
        (1, -1.0, 10.0),
        (1, 1.0, 8.0),
        (1, 4.0, 2.0),
        (1, 5.0, 3.0),
        (1, 9.0, 3.0),
        (2, 0.0, None),
    ]
    query_df = spark.createDataFrame([row[:2] for row in expected], "key int, x double")
    assert_same_rows(
        interpolate(knots_df, query_df, ["key"], small_groups=small_groups), expected
    )


@pytest.mark.parametrize(
    ("broadcast_limit", "n_values"), [("-1", 3), ("10m", 3), ("-1", 20)]
)
def test_mixture_join_bounds_rows_per_partition(
    spark, configure, monkeypatch, broadcast_limit, n_values
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    joined_dfs = []
    original_join = lookup.LookupTable.join
    monkeypatch.setattr(
        lookup.LookupTable,
        "join",
        lambda *args, **kwargs: joined_dfs.append(original_join(*args, **kwargs))
        or joined_dfs[-1],
    )
    monkeypatch.setattr(distribution, "MIXED_TERMS", 600, raising=False)
    components_df = spark.range(400).selectExpr(
        "id div 2 AS part", f"id % {n_values} AS x", "1 + 2 * (id % 2) AS w"
    )
    weights_df = spark.range(2_000).selectExpr(
        "id div 2 AS key", "id % 200 AS part", "1 + id % 2 AS share"
    )
    mixture = Distribution(components_df, ["part"], compact=True).mixed_by(
        weights_df, ["key"], F.col("share")
    )

    expected = {}
    for row_id in range(2_000):
        for offset, weight in enumerate((0.25, 0.75)):
            entry = (row_id // 2, (2 * (row_id % 200) + offset) % n_values)
            expected[entry] = expected.get(entry, 0) + weight * (1 + row_id % 2) / 3
    assert_same_rows(
        mixture.table, [(*entry, weight) for entry, weight in expected.items()]
    )
    assert (
        max(
            row["count"]
            for row in joined_dfs[0].groupBy(F.spark_partition_id()).count().collect()
        )
        <= 900
    )
