"""Reproducible sampling from distributions."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.arrow import from_matrix
from tallyworks.operators.distribution import Distribution
from tallyworks.operators.lookup import lookup_join

_MEMBER_BATCH_SIZE = 1_000


def sample_sums(
    distribution: Distribution, n_draws: int, n_trials: int, seed: int
) -> Distribution:
    """Return a histogram per key of ``n_trials`` sums, each of ``n_draws`` independent samples.

    Uses inverse transform sampling with each key's distribution collected into a single row, so
    ``distribution`` must be compact. Each key seeds its own generator, making the result
    independent of partitioning and task retries.
    """
    keys = list(distribution.keys)
    packed_df = _packed(distribution).withColumn(
        "seed", F.xxhash64(F.lit(seed), *distribution.keys)
    )

    def sample_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, counts = [], []
            for samples in _draw_samples(batch, (n_draws, n_trials)):
                unique_sums, frequencies = np.unique(
                    samples.sum(axis=0), return_counts=True
                )
                sums.append(unique_sums)
                counts.append(frequencies)
            histograms = batch.select(keys).append_column(
                "x", pa.array(sums, pa.list_(pa.float64()))
            )
            yield histograms.append_column("w", pa.array(counts, pa.list_(pa.int64())))

    schema = packed_df.select(*keys, "x", F.col("w").cast("array<long>")).schema
    histogram_df = packed_df.mapInArrow(sample_histograms, schema).select(
        *keys, F.inline(F.arrays_zip("x", "w"))
    )
    return Distribution(histogram_df, keys, compact=True)


def sample_group_sums(
    distribution: Distribution,
    members: DataFrame,
    group_col: str,
    n_trials: int,
    seed: int,
) -> Distribution:
    """Return a histogram per group of ``n_trials`` sums, each of one sample from every member.

    The result is keyed by ``group_col`` and ``n_members``. ``members`` maps groups to keys of
    ``distribution``, which must be compact. Keys without a distribution are dropped. Each
    (group, key) pair seeds its own generator, and large groups are summed across multiple tasks.
    """
    seeded_df = members.select(
        group_col,
        *distribution.keys,
        F.xxhash64(F.lit(seed), group_col, *distribution.keys).alias("seed"),
    )
    packed_df = lookup_join(seeded_df, _packed(distribution), distribution.keys)

    def sample_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _MEMBER_BATCH_SIZE):
                chunk = batch.slice(start, _MEMBER_BATCH_SIZE)
                groups = chunk[group_col].dictionary_encode("encode")
                group_indices = groups.indices.to_numpy()
                sums = np.zeros((len(groups.dictionary), n_trials))
                for group_index, samples in zip(
                    group_indices, _draw_samples(chunk, (n_trials,))
                ):
                    sums[group_index] += samples
                yield pa.record_batch(
                    {
                        group_col: groups.dictionary,
                        "n": np.bincount(group_indices),
                        "x": from_matrix(sums),
                    }
                )

    partial_sums = packed_df.mapInArrow(
        sample_partial_sums,
        packed_df.select(group_col, F.col("seed").alias("n"), "x").schema.toNullable(),
    )
    trials = partial_sums.select(
        group_col, "n", F.posexplode("x").alias("trial", "x")
    ).groupBy(group_col, "trial")
    sums = trials.agg(F.sum("n").alias("n_members"), F.sum("x").alias("x"))
    return Distribution.of(sums, [group_col, "n_members"], F.col("x"), compact=True)


def _packed(distribution: Distribution) -> DataFrame:
    """Return one row per key with arrays of values ``x`` and weights ``w``, sorted by value."""
    if not distribution.compact:
        raise ValueError(
            "only compact distributions can be sampled; round the values first"
        )
    packed_df = distribution.table.groupBy(*distribution.keys).agg(
        F.expr("sort_array(collect_list((x, w))) AS steps")
    )
    return packed_df.select(
        *distribution.keys,
        *(F.col("steps")[name].cast("array<double>").alias(name) for name in "xw"),
    )


def _draw_samples(
    batch: pa.RecordBatch, shape: tuple[int, ...]
) -> Iterator[np.ndarray]:
    for seed, values, weights in zip(batch["seed"].to_pylist(), batch["x"], batch["w"]):
        cumulative_weights = np.cumsum(weights.values.to_numpy())
        uniform_samples = (
            np.random.default_rng(seed % 2**64).random(shape) * cumulative_weights[-1]
        )
        yield values.values.to_numpy()[
            np.searchsorted(cumulative_weights[:-1], uniform_samples, side="right")
        ]
