"""Frequent itemset and association rule mining."""

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import combinations, groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.lookup import LookupTable
from tallyworks.operators.overall import create_small_dataframe, sum_over_batches
from tallyworks.parallel import get_shuffle_partitions
from tallyworks.workspace import checkpoint, stage

MAX_LEVEL_WISE_SETS = 100_000

_CANDIDATE_BATCH_SIZE = 1_000


@dataclass(frozen=True)
class Baskets:
    """Baskets filtered to their frequent items. ``table`` has an ``items`` array, most frequent first.

    ``frequent_items`` holds each frequent ``item`` and its ``count``. ``n_baskets`` includes baskets
    with no frequent items, which have no row in ``table``.
    """

    table: DataFrame
    frequent_items: LookupTable
    n_baskets: int
    min_count: int


def build_baskets(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_count_fn: Callable[[int], int],
    *,
    merge_identical: bool = False,
) -> Baskets:
    """Group (basket, item) rows into baskets. ``min_count_fn`` maps the basket count to the minimum support count.

    Infrequent items cannot appear in a frequent itemset and are dropped before grouping, so basket size
    is bounded by the number of frequent items, regardless of the number of input rows.
    """
    pairs_df = checkpoint(
        df.select(
            F.col(basket_col).alias("basket"), F.col(item_col).alias("item")
        ).distinct()
    )
    if merge_identical:
        unique_baskets = LookupTable(_deduplicate_baskets(pairs_df), ["basket"])
        pairs_df = unique_baskets.join(pairs_df, "left_semi")
        n_baskets = unique_baskets.n_rows
    else:
        n_baskets = pairs_df.select("basket").distinct().count()

    min_count = min_count_fn(n_baskets)
    frequent_items = LookupTable(
        pairs_df.groupBy("item").count().filter(F.col("count") >= min_count), ["item"]
    )
    sorted_items = F.expr(
        "sort_array(collect_list((-count AS rarity, item))).item AS items"
    )
    baskets_df = (
        frequent_items.join(pairs_df).groupBy("basket").agg(sorted_items).drop("basket")
    )
    return Baskets(checkpoint(baskets_df), frequent_items, n_baskets, min_count)


def _deduplicate_baskets(pairs_df: DataFrame) -> DataFrame:
    """Return one basket ID per distinct set of items, compared by size and a 192-bit order-independent hash."""
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), "item")).alias(f"hash_{seed}")
        for seed in range(3)
    ]
    fingerprints_df = pairs_df.groupBy("basket").agg(
        F.count("*").alias("size"), *hashes
    )
    return (
        fingerprints_df.groupBy(*fingerprints_df.columns[1:])
        .agg(F.min("basket").alias("basket"))
        .select("basket")
    )


def apriori(baskets: Baskets, max_sets: int = MAX_LEVEL_WISE_SETS) -> DataFrame:
    """Return each frequent itemset as sorted ``item_ids`` with its ``n_baskets``. Suits high support thresholds.

    Each pass counts the itemsets of the next size whose subsets are all frequent. Only counts are
    shuffled, and a task holds one batch of baskets at a time. Candidates are sent to every task, so
    above ``max_sets`` itemsets this falls back to `fp_growth`, which gives the same result.
    """
    frequent_items = baskets.frequent_items
    if frequent_items.n_rows > max_sets:
        return fp_growth(baskets)
    itemsets = level_itemsets = {
        (item,): count for item, count in frequent_items.table.collect()
    }
    while candidates := list(
        islice(_generate_candidates(level_itemsets), max_sets - len(itemsets) + 1)
    ):
        if len(itemsets) + len(candidates) > max_sets:
            return fp_growth(baskets)
        support_counts = zip(candidates, _count_support(baskets.table, candidates))
        level_itemsets = {
            candidate: count
            for candidate, count in support_counts
            if count >= baskets.min_count
        }
        itemsets = itemsets | level_itemsets
    schema = f"item_ids {dict(baskets.table.dtypes)['items']}, n_baskets long"
    return create_small_dataframe(baskets.table.sparkSession, itemsets.items(), schema)


def _generate_candidates(itemsets: Collection[tuple]) -> Iterator[tuple]:
    for _, prefix_group in groupby(sorted(itemsets), key=lambda items: items[:-1]):
        for first, second in combinations(prefix_group, 2):
            candidate = (*first, second[-1])
            if all(
                subset in itemsets for subset in combinations(candidate, len(first))
            ):
                yield candidate


def _count_support(baskets_df: DataFrame, candidates: list[tuple]) -> list[int]:
    """Count the baskets containing each candidate by intersecting the basket bitmaps of its items."""
    items, encoded_candidates = np.unique(candidates, return_inverse=True)

    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        flat_items = batch[0].flatten()
        item_indices = pc.index_in(
            flat_items, pa.array(items, flat_items.type)
        ).fill_null(len(items))
        is_present = np.zeros((len(items) + 1, batch.num_rows), bool)
        is_present[
            item_indices.to_numpy(),
            np.repeat(np.arange(batch.num_rows), batch[0].value_lengths()),
        ] = True
        bitmaps = np.packbits(is_present, axis=1)
        parts = np.array_split(
            encoded_candidates, len(encoded_candidates) // _CANDIDATE_BATCH_SIZE + 1
        )
        return np.concatenate(
            [
                np.bitwise_count(np.bitwise_and.reduce(bitmaps[part.T])).sum(axis=1)
                for part in parts
            ]
        )

    return (
        sum_over_batches(baskets_df, count_batch, (len(candidates),))
        .astype(int)
        .tolist()
    )


def fp_growth(baskets: Baskets) -> DataFrame:
    """Mine the same itemsets as `apriori` in two passes, without candidate generation. Suits low support thresholds."""
    # MLlib takes a fraction and rounds it up to a count, so subtract half a basket to guard against rounding error.
    min_support = max(baskets.min_count - 0.5, 0) / max(
        baskets.table.count(), baskets.min_count, 1
    )
    # FP-growth partitions the search by item.
    n_partitions = min(
        get_shuffle_partitions(baskets.table.sparkSession),
        max(baskets.frequent_items.n_rows, 1),
    )
    estimator = FPGrowth(minSupport=min_support, numPartitions=n_partitions)
    return estimator.fit(baskets.table).freqItemsets.selectExpr(
        "sort_array(items) AS item_ids", "freq AS n_baskets"
    )


def generate_association_rules(
    itemsets_df: DataFrame, min_confidence: float
) -> DataFrame:
    """Return every split of a frequent itemset into ``antecedent`` and ``consequent`` that meets ``min_confidence``.

    MLlib only generates single-item consequents; here either side can have any size. Moving an item to
    the consequent never raises the confidence, so consequents are generated level by level: two qualifying
    consequents of an itemset that differ only in their last item form a candidate of the next size.
    """
    counts = LookupTable(
        itemsets_df.selectExpr("item_ids AS antecedent", "n_baskets AS n_antecedent"),
        ["antecedent"],
    )
    threshold = Fraction(str(min_confidence))
    meets_confidence = f"n_baskets * {threshold.denominator}BD >= n_antecedent * {threshold.numerator}BD"
    support_df = counts.table.toDF("item_ids", "n_baskets")
    candidates_df = support_df.selectExpr(
        "*", "slice(item_ids, 1, 0) AS stem", "explode(item_ids) AS last"
    )
    levels = []
    while not levels or not levels[-1].filter("size(antecedent) > 1").isEmpty():
        rules_df = candidates_df.withColumn(
            "antecedent", F.expr("array_except(item_ids, array_append(stem, last))")
        )
        levels.append(stage(counts.join(rules_df).filter(meets_confidence)))
        grouped_df = (
            levels[-1]
            .groupBy(*support_df.columns, "stem")
            .agg(F.sort_array(F.collect_list("last")).alias("lasts"))
        )
        candidates_df = grouped_df.selectExpr(
            "*", "posexplode(lasts) AS (at, first)"
        ).selectExpr(
            *support_df.columns,
            "array_append(stem, first) AS stem",
            "explode(slice(lasts, at + 2, size(lasts))) AS last",
        )
    return reduce(DataFrame.union, levels).selectExpr(
        "antecedent",
        "array_append(stem, last) AS consequent",
        "n_baskets",
        "n_baskets / n_antecedent AS confidence",
    )


def build_conditional_pattern_bases(baskets: Baskets) -> DataFrame:
    """Return each frequent item's prefix paths (the more frequent items before it in a basket) with their counts."""
    exploded_df = (
        baskets.table.groupBy("items")
        .count()
        .selectExpr("*", "posexplode(items) AS (place, item_id)")
    )
    by_prefix = exploded_df.filter("place > 0").groupBy(
        "item_id", F.expr("slice(items, 1, place) AS prefix_ids")
    )
    return by_prefix.agg(F.sum("count").alias("n_baskets"))
