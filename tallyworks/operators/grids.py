"""Discretization of continuous densities on evenly spaced grids."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.arrow import from_matrix
from tallyworks.functions.numbers import evenly_spaced
from tallyworks.operators.lookup import lookup_join
from tallyworks.workspace import checkpoint

SAMPLES_PER_CHUNK = 10_000


def expand_to_grid(
    models: DataFrame, low: Column, high: Column, n_points: Column | int
) -> DataFrame:
    """Explode each row into ``n_points`` rows, with a 0-based ``point_no`` and ``x`` from ``low`` to ``high``."""
    exploded = models.withColumn(
        "point_no", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1)))
    )
    return exploded.withColumn(
        "x", evenly_spaced(low, high, F.col("point_no"), n_points)
    )


def discretize(
    points: DataFrame, keys: Sequence[str], log_density: Column
) -> DataFrame:
    """Add ``p``, the density normalized to sum to 1 over each key's grid.

    ``log_density`` may be unnormalized, and null means zero density. Its maximum is subtracted
    before exponentiating, so a very narrow density does not underflow at every point.
    """
    key_window = Window.partitionBy(*keys)
    weighted = points.withColumn("p", log_density)
    weighted = weighted.withColumn(
        "p", F.coalesce(F.exp(F.col("p") - F.max("p").over(key_window)), F.lit(0.0))
    )
    return weighted.withColumn("p", F.try_divide("p", F.sum("p").over(key_window)))


def estimate_kernel_density(
    samples: DataFrame, keys: Sequence[str], value_col: str, n_points: int
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per key, as ``p`` on a grid spanning the key's values.

    The ``bandwidth`` follows Scott's rule. Keys with a single distinct value have no bandwidth and
    are omitted. Each key's samples are hashed into chunks of bounded size, and each chunk is evaluated
    over the whole grid at once, which avoids materializing a row per sample and grid point.
    """
    samples = checkpoint(
        samples.select(*keys, F.col(value_col).cast("double").alias("_sample"))
    )
    key_stats = samples.groupBy(*keys).agg(
        F.min("_sample").alias("_low"),
        F.max("_sample").alias("_high"),
        F.expr("stddev_samp(_sample) * pow(count(*), -0.2D) AS bandwidth"),
        F.expr(f"ceil(count(*) / {SAMPLES_PER_CHUNK}) AS _packs"),
    )
    numbered = samples.withColumn("_place", F.monotonically_increasing_id())
    joined = lookup_join(
        numbered, key_stats.filter("_low < _high AND bandwidth > 0"), keys
    )
    grid_cols = ["_low", "_high", "bandwidth"]
    chunks = joined.groupBy(*keys, *grid_cols, F.expr("pmod(xxhash64(_place), _packs)"))

    @F.arrow_udf("array<double>")
    def sum_kernels(
        values: pa.Array, lows: pa.Array, highs: pa.Array, bandwidths: pa.Array
    ) -> pa.Array:
        grids = np.linspace(lows.to_numpy(), highs.to_numpy(), n_points, axis=1)
        sums = [
            np.exp(
                -np.square((points[:, None] - chunk.values.to_numpy()) / bandwidth) / 2
            ).sum(axis=1)
            for chunk, points, bandwidth in zip(values, grids, bandwidths.to_numpy())
        ]
        return from_matrix(np.array(sums))

    parts = chunks.agg(F.collect_list("_sample").alias("_pack"))
    parts = parts.select(
        *keys,
        *grid_cols,
        F.posexplode(sum_kernels("_pack", *grid_cols)).alias("point_no", "_weight"),
    )
    summed = parts.groupBy(*keys, *grid_cols, "point_no").agg(
        F.sum("_weight").alias("_weight")
    )
    return summed.select(
        *keys,
        "point_no",
        evenly_spaced(F.col("_low"), F.col("_high"), F.col("point_no"), n_points).alias(
            "x"
        ),
        "bandwidth",
        (F.col("_weight") / F.sum("_weight").over(Window.partitionBy(*keys))).alias(
            "p"
        ),
    )
