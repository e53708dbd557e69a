"""Train/test splits for evaluating recommenders."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.text import null_to_empty
from tallyworks.operators.ordered import running_count, scan_skewed
from tallyworks.operators.splits import is_in_first_n, assign_contiguous_fold
from tallyworks.parallel import run_concurrently
from tallyworks.registry import job
from tallyworks.sources.tables import read_table
from tallyworks.workspace import checkpoint, new_scratch_path, stage

_OUTPUT_COLUMNS = ("user_id", "item_id", "rating", "rated_at")


@dataclass(frozen=True)
class HoldOut:
    """Hold out each user's ratings ``first_rank`` to ``last_rank``, capped at ``max_rows`` overall in line order."""

    first_rank: int
    last_rank: int
    max_rows: int | None = None


def write_train_test_sets(
    ratings: DataFrame, test_filters: Mapping[str, Column], target: str
) -> DataFrame:
    """Write ``<target>/<split>/base`` (train) and ``test`` as TSV, overwriting existing output.

    Read in file name order, each set is sorted by user and item. The ratings are sorted and
    serialized once; a checkpoint preserves that order, so each set only needs a filter. Returns the
    checkpointed ratings with an ``in_test_<split>`` column for each split.
    """
    line = F.concat_ws(
        "\t", *(null_to_empty(F.col(name).cast("string")) for name in _OUTPUT_COLUMNS)
    )
    ordered = ratings.orderBy("user_id", "item_id", "line_no")
    lines = checkpoint(ordered.withColumn("_line", line))
    filters = {f"{name}/test": is_test for name, is_test in test_filters.items()}
    filters |= {f"{name}/base": ~is_test for name, is_test in test_filters.items()}

    def write(folder: str) -> None:
        lines.filter(filters[folder]).select("_line").write.mode("overwrite").text(
            f"{target}/{folder}"
        )

    run_concurrently(ratings.sparkSession, write, filters)
    return lines.drop("_line").withColumns(
        {f"in_test_{name}": is_test for name, is_test in test_filters.items()}
    )


def split_into_folds(ratings: DataFrame, n_folds: int, target: str) -> DataFrame:
    """Assign each row to one of ``n_folds`` contiguous folds (``test_fold``) and write their train/test sets."""
    folds = ratings.withColumn(
        "test_fold", assign_contiguous_fold(ratings, "line_no", n_folds)
    )
    write_train_test_sets(
        folds,
        {f"fold{fold}": F.col("test_fold") == fold for fold in range(1, n_folds + 1)},
        target,
    )
    return folds


def split_per_user(
    ratings: DataFrame, hold_outs: Mapping[str, HoldOut], target: str
) -> DataFrame:
    """Add ``user_rank`` (row number per user) and ``in_test_<name>``, and write each split's train/test sets."""
    ranked = scan_skewed(ratings, ["user_id"], ["line_no"], user_rank=running_count())
    if any(hold_out.max_rows is not None for hold_out in hold_outs.values()):
        ranked = stage(ranked)
    test_filters = {}
    for name, hold_out in hold_outs.items():
        test_filters[name] = F.col("user_rank").between(
            hold_out.first_rank, hold_out.last_rank
        )
        if hold_out.max_rows is not None:
            test_filters[name] &= is_in_first_n(
                ranked.filter(test_filters[name]), "line_no", hold_out.max_rows
            )
    return write_train_test_sets(ranked, test_filters, target)


@job
def ratings_kfold_split(
    spark: SparkSession, data_dir: str, n_folds: int = 5, target: str | None = None
) -> DataFrame:
    """Split the ratings in file order for k-fold cross-validation and write each fold's train/test sets."""
    return split_into_folds(
        read_table(spark, data_dir, "ratings"),
        n_folds,
        target or new_scratch_path(spark, "folds"),
    )


@job
def ratings_per_user_split(
    spark: SparkSession,
    data_dir: str,
    first_rank: int = 1,
    last_rank: int = 10,
    max_test_rows: int | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write two disjoint per-user splits: 'a' holds out the given rank range, 'b' the next range of equal size."""
    hold_outs = {
        "a": HoldOut(first_rank, last_rank, max_test_rows),
        "b": HoldOut(last_rank + 1, 2 * last_rank - first_rank + 1, max_test_rows),
    }
    ratings = read_table(spark, data_dir, "ratings")
    split = split_per_user(
        ratings, hold_outs, target or new_scratch_path(spark, "hold-outs")
    )
    return split.select(
        "line_no", "user_id", "item_id", "user_rank", "in_test_a", "in_test_b"
    )
