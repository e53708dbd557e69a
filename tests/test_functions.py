"""Test column expressions against reference values from the standard library."""

import math
from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallyworks.functions import clock, probability, text
from tallyworks.functions.beta import beta_cdf_curve
from tallyworks.functions.numbers import double_array, is_finite, round_down


def evaluate(spark, schema, inputs, expression):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return (
        spark.createDataFrame(rows, schema)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def test_is_finite_excludes_null_nan_and_infinity(spark):
    values = [0.0, -1e308, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, "x double", values, is_finite("x")) == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]


def test_round_down_preserves_values_outside_bigint_range(spark):
    assert evaluate(
        spark, "x double", [-0.5, 2.0, 1e300, -1e30], round_down(F.col("x"))
    ) == [-1, 2, 1e300, -1e30]


def test_double_array_preserves_full_precision(spark):
    values = [0.1, 1 / 3, -5e-324, 1e308, math.inf]
    assert evaluate(spark, "x int", [0], double_array(values)) == [values]


def test_normal_cdf_keeps_relative_precision_in_the_tails(spark):
    z_scores = [
        -37.0,
        -20.0,
        -8.9,
        -8.8,
        -3.0,
        -1e-9,
        0.0,
        0.7,
        5.0,
        60.0,
        math.inf,
        -math.inf,
    ]
    expected = [math.erfc(-z / math.sqrt(2)) / 2 for z in z_scores]
    actual = evaluate(
        spark, "z double", z_scores, probability.standard_normal_cdf(F.col("z"))
    )
    assert actual == pytest.approx(expected, rel=1e-12, abs=0)


def test_normal_quantile_accepts_column_arguments(spark):
    quantile = probability.normal_quantile(F.col("p"), F.lit(10.0), F.lit(2.0))
    actual = evaluate(spark, "p double", [0.5, 0.975, 1.0, None], quantile)
    assert actual == [10, pytest.approx(13.919928), None, None]


def test_log_choose_is_precise_for_huge_n(spark):
    pairs = [
        (0, 0),
        (5, 5),
        (5, 2),
        (63, 31),
        (64, 1),
        (2000, 900),
        (10**12, 1),
        (10**15, 3),
    ]
    actual = evaluate(
        spark, "n long, k long", pairs, probability.log_choose(F.col("n"), F.col("k"))
    )
    assert actual == pytest.approx(
        [math.log(math.comb(n, k)) for n, k in pairs], rel=1e-13
    )


def test_poisson_pmf_and_exponential_cdf(spark):
    pmf = evaluate(
        spark,
        "k int",
        [0, 3, 100],
        F.exp(probability.poisson_log_pmf(F.col("k"), F.lit(2.5))),
    )
    assert pmf == pytest.approx(
        [2.5**k * math.exp(-2.5) / math.factorial(k) for k in (0, 3, 100)], rel=1e-12
    )
    cdf = evaluate(
        spark,
        "x double",
        [0.0, 2.0],
        probability.exponential_cdf(F.col("x"), F.lit(0.5)),
    )
    assert cdf == pytest.approx([0, 1 - math.exp(-1)])


def test_probability_to_odds_round_trip(spark):
    probabilities = [0.0, 0.2, 0.75, 1.0]
    odds = probability.odds(F.col("p"))
    assert evaluate(spark, "p double", probabilities, odds) == [0, 0.25, 3, math.inf]
    assert (
        evaluate(
            spark, "p double", probabilities, probability.probability_from_odds(odds)
        )
        == probabilities
    )
    assert evaluate(
        spark, "yes double", [2.0], probability.probability_from_odds(F.col("yes"), 6.0)
    ) == [0.25]


def test_beta_cdf_for_small_integer_and_huge_parameters(spark):
    curve = beta_cdf_curve(F.col("a"), F.col("b"), 11)
    arcsine_cdf, integer_cdf, huge_cdf = evaluate(
        spark, "a double, b double", [(0.5, 0.5), (70.0, 131.0), (1e11, 1e11)], curve
    )
    grid = [Fraction(point, 10) for point in range(11)]
    binomial_tail = [
        float(
            sum(math.comb(200, k) * x**k * (1 - x) ** (200 - k) for k in range(70, 201))
        )
        for x in grid
    ]
    assert arcsine_cdf == pytest.approx(
        [2 / math.pi * math.asin(math.sqrt(x)) for x in grid], abs=1e-13
    )
    assert integer_cdf == pytest.approx(binomial_tail, abs=1e-13)
    assert huge_cdf == pytest.approx([0] * 5 + [0.5] + [1] * 5, abs=1e-9)


def test_parse_date_requires_valid_date_in_strict_iso_format(spark):
    texts = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        " 2024-02-09",
        "2024-02-09\n",
        "2024-02-09T00",
        None,
    ]
    assert (
        evaluate(spark, "t string", texts, text.parse_date(F.col("t")))
        == [date(2024, 2, 29)] + [None] * 6
    )


def test_parse_json_rejects_malformed_input_and_trailing_content(spark):
    texts = [
        '{"a": 1} ',
        '{"a": 1};',
        '{"a": 1}]',
        '{"a": 1},{"a": 2}',
        "{'a': 1}",
        '{"a": 1',
        "",
    ]
    parsed_field = text.parse_json(F.col("t"), "a int").a
    assert evaluate(spark, "t string", texts, parsed_field) == [1] + [None] * 6


def test_words_tokenizes_unicode_text(spark):
    actual = evaluate(
        spark,
        "t string",
        ["An ÉTÉ-day_1, чай; 茶叶蛋 ok", None],
        text.words(F.col("t")),
    )
    assert actual == [["été", "day_1", "чай", "茶叶蛋"], []]


def test_unix_seconds_ignore_session_time_zone(spark):
    expected = [datetime(2024, 3, 10, 2, 30), datetime(1969, 12, 31, 23, 59, 59)]
    timestamp = clock.from_unix_seconds(F.col("s"))
    assert evaluate(spark, "s long", [1710037800, -1], timestamp) == expected
    end_of_second = timestamp + F.expr("INTERVAL 999999 MICROSECOND")
    assert evaluate(
        spark, "s long", [1710037800, -1], clock.to_unix_seconds(end_of_second)
    ) == [1710037800, -1]


def test_month_start_crosses_year_boundary():
    assert clock.month_start(date(2025, 1, 31), 3) == date(2024, 10, 1)
