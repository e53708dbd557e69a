"""Sums and differences of independent whole numbers with very many possible values, without pairing the values.

This is overlap-add. Each distribution is cut into blocks of consecutive numbers, and only occupied blocks
exist, so a far outlier costs one block. Two blocks are convolved by FFT, and a shuffle adds up the results
where they overlap. Where both sides have long, well-filled spans of blocks, not even the blocks are paired:
`spectra` convolves such spans as a whole. Counts stay exact either way.
"""

from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyworks.operators.blocks import cogroup_in_blocks
from tallyworks.operators.distribution import Distribution
from tallyworks.operators.lookup import LookupTable
from tallyworks.operators.spectra import FFTLayers, convolve_spans, describe_spans
from tallyworks.parallel import run_concurrently
from tallyworks.workspace import checkpoint

BLOCK_BITS = 18
# A span holds up to 1,024 blocks, or about 268 million consecutive integers.
SPAN_BITS = 10

# Transform a whole span once pairwise convolution would need this many pairs per block of its extent.
_MIN_PAIRS_PER_BLOCK = 8


def sum_of(
    first: Distribution, second: Distribution, block_bits: int = BLOCK_BITS
) -> Distribution:
    """Return the distribution of the sum of one draw from each input, for keys present in both.

    The result has exactly one row per possible sum, weighted by the summed products of the input weights.
    Weights are exact if both inputs hold counts; otherwise they are accurate to about 1e-15 of the largest
    weight a pair of spans produces. Fractional values must be scaled to integer units, such as cents.
    """
    tables = first.table, second.table
    if not all(isinstance(df.schema["x"].dataType, IntegralType) for df in tables):
        raise ValueError("only whole numbers can be convolved")
    if block_bits > BLOCK_BITS:
        raise ValueError(f"a block is one row, and so has at most {BLOCK_BITS} bits")
    weight_type = (
        "long"
        if all(isinstance(df.schema["w"].dataType, IntegralType) for df in tables)
        else "double"
    )

    def split_into_blocks(df: DataFrame) -> tuple[DataFrame, LookupTable]:
        blocks = checkpoint(_blocks(df, first.keys, weight_type, block_bits))
        return blocks, LookupTable(
            describe_spans(blocks).filter(_is_dense_span(block_bits)), ["key", "span"]
        )

    (left, left_spans), (right, right_spans) = run_concurrently(
        first.table.sparkSession, split_into_blocks, tables
    )
    if left_spans.n_rows and right_spans.n_rows:
        parts = convolve_spans(
            [left, right], [left_spans.table, right_spans.table], block_bits
        )
        parts = parts.union(_block_by_block(left_spans.join(left, "left_anti"), right))
        parts = parts.union(
            _block_by_block(
                left_spans.join(left, "left_semi"), right_spans.join(right, "left_anti")
            )
        )
    else:
        parts = _block_by_block(left, right)
    keyed = parts.select(
        *(F.col("key")[name].alias(name) for name in first.keys), "x", "w"
    )
    return Distribution.of(keyed, first.keys, F.col("x"), F.col("w"))


def difference_of(
    first: Distribution, second: Distribution, block_bits: int = BLOCK_BITS
) -> Distribution:
    """Return the distribution of a draw from ``first`` minus a draw from ``second``; see `sum_of`."""
    return sum_of(
        first,
        replace(second, table=second.table.withColumn("x", -F.col("x"))),
        block_bits,
    )


def convolve_blocks(
    x: np.ndarray, w: np.ndarray, other_x: np.ndarray, other_w: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the possible sums of two ascending value arrays and their weights. Sums may contain duplicates."""
    layers = FFTLayers(len(x) * len(other_x), w.min().item() * other_w.min().item())
    sum_bounds = [int(x[end]) + int(other_x[end]) for end in (0, -1)]
    count_bound = (
        np.linalg.norm(w.astype(float)) * np.linalg.norm(other_w.astype(float))
        if layers.has_counts
        else 0
    )
    if max(*map(abs, sum_bounds), count_bound) >= 2**63:
        raise OverflowError("a sum or its count may not fit 64 bits")

    size = sum_bounds[1] - sum_bounds[0] + 1
    # Convolve directly when there are fewer value pairs than FFT points.
    if layers.n_pairs <= size:
        return np.add.outer(x, other_x).ravel(), np.outer(w, other_w).ravel()

    def to_spectrum(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return layers.spectrum(
            values - values[0], weights, weights.max().item(), 1 << size.bit_length()
        )

    offsets, weights = layers.weights(
        layers.multiplied(to_spectrum(x, w), to_spectrum(other_x, other_w))
    )
    return offsets + sum_bounds[0], weights


def _blocks(
    table: DataFrame, keys: list[str], weight: str, block_bits: int
) -> DataFrame:
    """Collect the ``entries`` of each non-empty ``block``. Keys are packed in a struct so null keys match in joins."""
    key = F.struct(*keys) if keys else F.lit(0)
    entry = F.struct(
        F.col("x").cast("long").alias("x"), F.col("w").cast(weight).alias("w")
    )
    entries = table.filter("w > 0").select(key.alias("key"), entry.alias("entry"))
    blocks = entries.groupBy("key", F.shiftright("entry.x", block_bits).alias("block"))
    # Center a span on zero so that small positive and negative values share it.
    span = F.shiftright(F.col("block") + (1 << SPAN_BITS - 1), SPAN_BITS)
    return blocks.agg(F.collect_list("entry").alias("entries")).withColumn("span", span)


def _is_dense_span(block_bits: int) -> Column:
    """Check whether a whole-span FFT is cheaper than pairing blocks or values with those of a similar span."""
    n_pairs = F.least(F.pow("n_blocks", 2), F.pow("n_values", 2) / (1 << block_bits))
    return n_pairs >= _MIN_PAIRS_PER_BLOCK * F.col("extent")


def _block_by_block(left: DataFrame, right: DataFrame) -> DataFrame:
    """Convolve every pair of left and right blocks with the same key, returning ``key``, ``x`` and ``w``."""

    def convolve(left_blocks: pa.Table, right_blocks: pa.Table) -> pa.Table:
        pairs = product(
            map(_entries, left_blocks["entries"]),
            map(_entries, right_blocks["entries"]),
        )
        x, w = map(
            np.concatenate, zip(*(convolve_blocks(*lhs, *rhs) for lhs, rhs in pairs))
        )
        return pa.table(
            {"key": left_blocks["key"].take(np.zeros(len(x), np.int8)), "x": x, "w": w}
        )

    left, right = (df.select("key", "entries") for df in (left, right))
    schema = left.select("key", F.inline("entries")).schema
    return cogroup_in_blocks(
        left, right, "key", convolve, schema, max_left=1, max_right=1
    )


def _entries(block: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    x, w = (block.values.field(name).to_numpy() for name in ("x", "w"))
    order = np.argsort(x)
    return x[order], w[order]
