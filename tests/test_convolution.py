"""Test convolution of wide distributions against brute-force pairwise sums."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworks.operators import convolution
from tallyworks.operators.convolution import (
    BLOCK_BITS,
    convolve_blocks,
    difference_of,
    sum_of,
)
from tallyworks.operators.distribution import Distribution
from tallyworks.operators.spectra import FFTLayers
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize(
    ("combine", "sign", "kind"), [(sum_of, 1, "long"), (difference_of, -1, "double")]
)
def test_convolves_dense_blocks_gaps_and_outliers_per_key(spark, combine, sign, kind):
    rng = np.random.default_rng(6)

    def make_rows(*keys):
        values = [*(2 * np.unique(rng.integers(-150, 150, 200))).tolist(), 10**17]
        weights = (
            rng.integers(1, 10**8, 201) if kind == "long" else rng.uniform(0.1, 1, 201)
        ).tolist()
        return [
            (key, *entry)
            for key in keys
            for entry in [*zip(values, weights), (1, type(weights[0])(0))]
        ]

    left_rows = make_rows("a", None, "only")
    right_rows = make_rows("a", None)
    expected = Counter()
    for key, x, w in left_rows:
        expected.update(
            {
                (key, x + sign * y): w * v
                for right_key, y, v in right_rows
                if right_key == key
            }
        )
    schema = f"key string, x long, w {kind}"
    operands = (
        Distribution(spark.createDataFrame(rows, schema), ["key"])
        for rows in (left_rows, right_rows)
    )
    assert_same_rows(
        combine(*operands, block_bits=8).table,
        [(*entry, w) for entry, w in expected.items() if w],
    )


@pytest.mark.parametrize(
    ("combine", "sign", "kind"), [(sum_of, 1, "double"), (difference_of, -1, "long")]
)
def test_convolves_dense_spans_sparse_tails_and_outliers(
    spark, monkeypatch, combine, sign, kind
):
    monkeypatch.setattr(convolution, "SPAN_BITS", 4)
    rng = np.random.default_rng(8)

    def make_rows(**widths):
        rows = []
        for key, width in widths.items():
            values = [
                *(x for x in range(-width, width, 3) if not 40 < x < 110),
                1_000,
                1_500,
                -(10**17),
            ]
            weights = (
                rng.integers(1, 10**8, len(values))
                if kind == "long"
                else rng.uniform(0.1, 1, len(values))
            )
            rows += [
                (None if key == "unnamed" else key, *entry)
                for entry in zip(values, weights.tolist())
            ]
        return rows

    left = make_rows(a=700, unnamed=260, lopsided=300, only=300)
    right = make_rows(a=300, unnamed=260, lopsided=9)
    expected = Counter()
    for key, x, w in left:
        expected.update(
            {
                (key, x + sign * y): w * v
                for right_key, y, v in right
                if right_key == key
            }
        )
    schema = f"key string, x long, w {kind}"
    operands = (
        Distribution(spark.createDataFrame(rows, schema), ["key"])
        for rows in (left, right)
    )
    assert_same_rows(
        combine(*operands, block_bits=5).table,
        [(*entry, w) for entry, w in expected.items()],
    )


def test_dense_spans_skip_pairwise_block_convolution(spark, monkeypatch, as_if_large):
    n = 20_000
    original_block_by_block = convolution._block_by_block
    pair_counts = []

    def record_pair_count(left, right):
        pair_counts.append(left.count() * right.count())
        return original_block_by_block(left, right)

    monkeypatch.setattr(convolution, "_block_by_block", record_pair_count)
    uniform = Distribution.of(
        spark.range(n).withColumn("name", F.lit("never null")), ["name"], F.col("id")
    )
    is_correct = F.col("w") == F.least(F.col("x") + 1, 2 * n - 1 - F.col("x"))
    sums_df = sum_of(uniform, uniform, block_bits=8).table
    assert sums_df.agg(F.count("*"), F.count_if(is_correct)).first() == (
        2 * n - 1,
        2 * n - 1,
    )
    assert sum(pair_counts) == 0


def test_sum_supports_non_nullable_keys(spark):
    coin = Distribution.of(
        spark.range(2).withColumn("name", F.lit("coin")), ["name"], F.col("id")
    )
    assert_same_rows(
        sum_of(coin, coin).table, [("coin", 0, 1), ("coin", 1, 2), ("coin", 2, 1)]
    )


def test_fft_layers_are_exact_up_to_int64_for_longest_spans():
    layers = FFTLayers(n_pairs=1 << 56, least=1)

    def multiply_counts(*counts):
        spectra = (
            layers.spectrum(np.array([1]), np.array([count]), count, 8)
            for count in counts
        )
        return [array.tolist() for array in layers.weights(layers.multiplied(*spectra))]

    assert layers.digit_bits == 7
    assert multiply_counts(2**32 - 1, 2**31 - 1) == [[2], [(2**32 - 1) * (2**31 - 1)]]
    with pytest.raises(OverflowError):
        multiply_counts(2**32, 2**31)


def test_sum_scales_to_large_distributions(spark):
    n = 300_000
    uniform = Distribution.of(spark.range(n), [], F.col("id"))
    is_correct = F.col("w") == F.least(F.col("x") + 1, 2 * n - 1 - F.col("x"))
    assert sum_of(uniform, uniform).table.agg(
        F.count_if(is_correct), F.sum("w")
    ).first() == (2 * n - 1, n * n)


def test_full_block_convolution_is_exact_and_raises_on_overflow():
    x = np.arange(1 << BLOCK_BITS)
    large_weights = np.full(len(x), 2**22 - 1)
    sums, counts = convolve_blocks(x, large_weights, x, large_weights)
    assert np.array_equal(
        counts, np.minimum(sums + 1, 2 * len(x) - 1 - sums) * (2**22 - 1) ** 2
    )
    with pytest.raises(OverflowError):
        convolve_blocks(x, 4 * large_weights, x, large_weights)


def test_sum_rejects_non_integer_values(spark):
    fractional = Distribution.of(spark.range(3), [], F.col("id") / 2)
    with pytest.raises(ValueError, match="whole numbers"):
        sum_of(fractional, fractional)
