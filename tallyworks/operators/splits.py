"""Train/test splitting and deterministic sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each counting pass narrows a target id's search range to one of at most 2 ** _BITS_PER_PASS buckets.
_BITS_PER_PASS = 10
_N_HASH_VALUES = 2**52


def find_ids_at_positions(
    df: DataFrame, id_column: str, positions: Sequence[int]
) -> list[int]:
    """Return the ids at the given zero-based positions in ascending id order. Ids must be unique integers.

    Positions past the last row are omitted. Only counts are sorted or shuffled: each pass buckets
    ids by their leading bits and keeps the buckets that contain a target position, so a few
    increasingly selective single-column scans suffice regardless of how sparse the ids are.
    """
    ids = df.select(F.col(id_column).cast("long").alias("id"))
    range_aggs = [F.min("id"), F.max("id"), F.count("*")]
    low, high, size = ids.agg(*range_aggs).first()
    # Search state per position: the id range bounds, the range's row count, and the offset within it.
    targets = [(low, high, size, position) for position in positions if position < size]

    while sparse_ranges := sorted(
        {(low, high) for low, high, size, _ in targets if high - low >= size}
    ):
        cases = " ".join(
            f"WHEN id BETWEEN {low} AND {high} THEN "
            f"array({low}, shiftright(id, {max((high - low).bit_length() - _BITS_PER_PASS, 0)}))"
            for low, high in sparse_ranges
        )
        in_ranges = " OR ".join(
            f"id BETWEEN {low} AND {high}" for low, high in sparse_ranges
        )
        bucket_stats = (
            ids.filter(in_ranges)
            .groupBy(F.expr(f"CASE {cases} END"))
            .agg(*range_aggs)
            .collect()
        )
        buckets = sorted(tuple(row[1:]) for row in bucket_stats)
        targets = [_narrow_search_range(target, buckets) for target in targets]
    return [low + offset for low, _, _, offset in targets]


def _narrow_search_range(
    target: tuple[int, int, int, int], buckets: list[tuple[int, int, int]]
) -> tuple[int, int, int, int]:
    low, high, _, offset = target
    for min_id, max_id, size in buckets:
        if low <= min_id <= high:
            if offset < size:
                return min_id, max_id, size, offset
            offset -= size
    return target


def assign_contiguous_fold(df: DataFrame, id_column: str, n_folds: int) -> Column:
    """Return each row's one-based fold number, using contiguous id ranges with nearly equal row counts."""
    n_rows = df.count()
    starts = find_ids_at_positions(
        df, id_column, [-(-fold * n_rows // n_folds) for fold in range(1, n_folds)]
    )
    return sum(((F.col(id_column) >= start).cast("int") for start in starts), F.lit(1))


def is_in_first_n(df: DataFrame, id_column: str, n_rows: int) -> Column:
    """Return a predicate matching the ``n_rows`` rows of ``df`` with the lowest ids."""
    cutoff_ids = find_ids_at_positions(df, id_column, [n_rows])
    return F.col(id_column) < cutoff_ids[0] if cutoff_ids else F.lit(True)


def is_sampled(keys: Sequence[str], fraction: float, seed: int) -> Column:
    """Return a predicate that samples a fraction of the keys, determined only by the key and the seed."""
    return _hash_bucket(keys, seed) < fraction * _N_HASH_VALUES


def sample_rows(
    df: DataFrame, keys: Sequence[str], n_rows: int, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` of ``n_rows`` rows in reproducible random order, for seeding or partitioning.

    Rows are prefiltered to a small multiple of the sample size, so the sort cost does not grow with the input.
    """
    candidates = df.filter(
        is_sampled(keys, (2 * sample_size + 100) / max(n_rows, 1), seed)
    )
    return candidates.orderBy(_hash_bucket(keys, seed), *keys).limit(sample_size)


def _hash_bucket(keys: Sequence[str], seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), *keys), _N_HASH_VALUES)
