"""Measure the projection forest's link recall on the input data.

The forest is fitted to a target recall on synthetic pairs generated from a sample. This module validates it on
real pairs: a bounded set of probes is compared with every vector in one scan, shuffling only a count per probe.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.embedding_duplicates import LinkingConfig
from tallyworks.llm.vector_balls import directions
from tallyworks.operators.overall import sum_over_batches

_BLOCK_ROWS = 256
_SAMPLING_BUCKETS = 1 << 40


@dataclass(frozen=True)
class RecallMetrics:
    """Recall over ``n_probes`` sampled vectors, of which ``n_linked`` have at least one true link.

    ``n_true`` is the total number of true links and ``n_found`` the number reported. ``mean_share`` is the
    recall macro-averaged over linked probes, so large duplicate clusters cannot mask missed pairs.
    It is 1 if there are no true links.
    """

    n_probes: int = 0
    n_linked: int = 0
    n_true: int = 0
    n_found: int = 0
    mean_share: float = 1.0


def measure_recall(
    df: DataFrame,
    components: DataFrame,
    config: LinkingConfig = LinkingConfig(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> RecallMetrics:
    """Evaluate the ``components`` from `find_embedding_components` against a brute-force search of ``df``.

    About ``config.sample_size`` rows (at most twice that) are sampled as probes by a hash of their id.
    Rows with a null or duplicate id are never probes but still count as neighbours. Vectors that cannot be
    normalized or differ in dimension are never linked. Extra columns are ignored; empty input has no probes.
    """
    vectors = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    probes = _sample_probes(
        vectors,
        components.select(F.col(id_col).alias("id"), "n_links"),
        config.sample_size,
    )
    if not (n_probes := len(probes)):
        return RecallMetrics()
    probes_by_dim = {
        unit_vectors.shape[1]: (indices, unit_vectors)
        for indices, unit_vectors in directions(probes["vector"].combine_chunks())
    }
    broadcast_probes = df.sparkSession.sparkContext.broadcast(probes_by_dim)

    def count_links(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(n_probes)
        for _, unit_vectors in directions(batch["vector"]):
            indices, probe_vectors = broadcast_probes.value.get(
                unit_vectors.shape[1], (slice(0), unit_vectors[:0])
            )
            for start in range(0, len(unit_vectors), _BLOCK_ROWS):
                counts[indices] += (
                    probe_vectors @ unit_vectors[start : start + _BLOCK_ROWS].T
                    >= config.threshold
                ).sum(axis=1)
        return counts

    # Subtract the self-match of every probe that can be normalized.
    true_counts = np.maximum(
        sum_over_batches(vectors.select("vector"), count_links, (n_probes,)) - 1, 0
    )
    broadcast_probes.unpersist()
    found_counts = probes["n_links"].to_numpy()
    linked_indices = np.flatnonzero(true_counts)
    mean_recall = (
        float(np.mean(found_counts[linked_indices] / true_counts[linked_indices]))
        if len(linked_indices)
        else 1.0
    )
    return RecallMetrics(
        n_probes,
        len(linked_indices),
        int(true_counts.sum()),
        int(found_counts.sum()),
        mean_recall,
    )


def _sample_probes(
    vectors: DataFrame, link_counts: DataFrame, sample_size: int
) -> pa.Table:
    """Sample probes by id hash and return each one's ``vector`` and reported ``n_links``."""
    is_sampled = (
        F.pmod(F.xxhash64("id"), _SAMPLING_BUCKETS)
        < sample_size / max(vectors.count(), 1) * _SAMPLING_BUCKETS
    )
    sample = (
        vectors.filter(is_sampled)
        .groupBy("id")
        .agg(F.count("*").alias("n_rows"), F.first("vector").alias("vector"))
    )
    probes = sample.filter("n_rows = 1").join(
        link_counts.filter(is_sampled).distinct(), "id"
    )
    return probes.select("vector", "n_links").limit(2 * sample_size).toArrow()
