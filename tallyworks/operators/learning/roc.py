"""Receiver operating characteristic (ROC) curve and AUC for a classifier score."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.ordered import group_sum, running_count, running_sum, scan
from tallyworks.operators.overall import with_global_aggregates


def roc_curve(
    df: DataFrame,
    id_column: str,
    score: Column,
    is_positive: Column,
    *extra_columns: Column
) -> DataFrame:
    """Return one ROC point per row, from (1, 1) to (0, 0) by ascending score, with the overall ``auc``.

    ``tpr`` and ``fpr`` are the fractions of positives and negatives ranked after the row. Tied
    scores are ordered by id rather than merged. The result is empty unless both classes are
    present. ``extra_columns`` appear after the id column.
    """
    scored = df.select(
        id_column,
        *extra_columns,
        score.alias("_rank"),
        is_positive.cast("int").alias("hit"),
    )
    cumulative_counts = scan(
        scored,
        [],
        ["_rank", id_column],
        step_no=running_count(),
        hits=running_sum("hit"),
        positives=group_sum("hit"),
        negatives=group_sum(1 - F.col("hit")),
    )
    curve = cumulative_counts.filter("positives > 0 AND negatives > 0").selectExpr(
        *scored.columns[:-2],
        "hit",
        "step_no",
        "(negatives - (step_no - hits)) / negatives AS fpr",
        "(positives - hits) / positives AS tpr",
    )
    return with_global_aggregates(
        curve, auc=F.expr("avg(tpr) FILTER (WHERE hit = 0)")
    ).drop("hit")
