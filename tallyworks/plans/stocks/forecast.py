"""Closing price prediction."""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.numbers import squared_error
from tallyworks.operators.overall import with_global_aggregates
from tallyworks.operators.splits import sample_rows, is_sampled
from tallyworks.parallel import repartition_by_keys
from tallyworks.plans.stocks.bars import read_daily_bars
from tallyworks.registry import job
from tallyworks.workspace import checkpoint

PRICES = ("open_price", "high_price", "low_price")
PREDICTORS = (*PRICES, "volume")

_KEYS = ("code", "tran_date")
_MIN_ARRANGED_ROWS = 100_000
_ROWS_PER_PARTITION = 500_000
_Z_ORDER_SAMPLE_SIZE = 8_192
_Z_ORDER_BITS = 6


def forecast_closes(
    bars: DataFrame, regressor: RandomForestRegressor, test_share: float, seed: int
) -> DataFrame:
    """Add ``is_test`` to ``bars`` and, for test rows, a ``prediction`` from a random forest trained on the rest.

    A single model covers all stocks. Trees cannot extrapolate beyond the price levels seen in
    training, so the label is the close's offset from the median of the other three prices, which
    is robust to one bad price. Splits then capture intraday price movement rather than the
    differences in price level between stocks.
    """
    with_median = bars.withColumn("level", F.sort_array(F.array(*PRICES))[1])
    offsets = {f"{price}_offset": F.col(price) - F.col("level") for price in PRICES}
    label_and_split = {
        "label": F.col("close_price") - F.col("level"),
        "is_test": is_sampled(_KEYS, test_share, seed),
    }
    prepared = checkpoint(
        with_median.withColumns(offsets | label_and_split).withColumn(
            "place", F.xxhash64(*_KEYS)
        )
    )
    features = [*PREDICTORS, *offsets]
    prepared = checkpoint(_repartition_deterministically(prepared, features))
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(
        prepared
    )
    train_df = assembled.filter("NOT is_test")
    test_df = assembled.filter("is_test")

    if train_df.isEmpty():
        predictions = test_df.withColumn("prediction", F.col("level"))
    else:
        model = regressor.fit(train_df)
        predictions = model.transform(test_df).withColumn(
            "prediction", F.col("level") + F.col("prediction")
        )
    output_cols = [*bars.columns, "is_test"]
    return predictions.select(*output_cols, "prediction").unionByName(
        train_df.select(*output_cols), allowMissingColumns=True
    )


def _repartition_deterministically(bars: DataFrame, features: list[str]) -> DataFrame:
    """Partition and sort rows deterministically, without using the close, so that bagging is reproducible.

    Large tables are Z-ordered by feature. Similar bars follow the same tree paths, which keeps the nodes and
    their statistics in the CPU cache. Each partition shuffles the statistics of all nodes at every depth, so
    the partition count is kept as low as the core count and the partition size limit allow.
    """
    n_rows = bars.count()
    if n_rows < _MIN_ARRANGED_ROWS:
        return repartition_by_keys(bars, "place", n_rows=n_rows).sortWithinPartitions(
            "place", *_KEYS
        )
    n_cores = bars.sparkSession.sparkContext.defaultParallelism
    with_z_index = bars.withColumn(
        "curve",
        _z_order(
            sample_rows(bars, _KEYS, n_rows, _Z_ORDER_SAMPLE_SIZE).select(*features)
        ),
    )
    repartitioned = with_z_index.repartition(
        n_cores * math.ceil(n_rows / _ROWS_PER_PARTITION / n_cores), "place"
    )
    return repartitioned.sortWithinPartitions("curve", "place", *_KEYS).drop("curve")


def _z_order(sample: DataFrame) -> Column:
    """Return a locality-preserving Z-order index over quantile bins of the sample's columns."""
    probabilities = np.arange(1, 2**_Z_ORDER_BITS) / 2**_Z_ORDER_BITS
    bin_edges = [
        np.quantile(column.to_numpy(), probabilities, method="lower")
        for column in sample.toArrow().columns
    ]

    @F.arrow_udf("long")
    def compute_z_index(*columns: pa.Array) -> pa.Array:
        bin_indices = [
            np.searchsorted(edges, column.to_numpy())
            for edges, column in zip(bin_edges, columns)
        ]
        z_index = 0
        for bit in reversed(range(_Z_ORDER_BITS)):
            for bin_index in bin_indices:
                z_index = 2 * z_index + (bin_index >> bit & 1)
        return pa.array(z_index)

    return compute_z_index(*sample.columns)


@job
def stock_close_forest(
    spark: SparkSession,
    data_dir: str,
    n_trees: int = 100,
    max_depth: int = 8,
    max_bins: int = 64,
    min_leaf_rows: int = 5,
    test_share: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Predict closes from open, high, low and volume with a random forest, and report the hold-out MSE.

    Tree size is limited by ``max_depth`` (at most 30) and ``min_leaf_rows``, and each feature is
    discretized into up to ``max_bins`` quantile bins. The model is held in memory and can double
    in size with each level, so fully grown trees are only suitable for small tables.
    """
    regressor = RandomForestRegressor(
        numTrees=n_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        minInstancesPerNode=min_leaf_rows,
        seed=seed,
    )
    forecast = forecast_closes(
        read_daily_bars(spark, data_dir, *PREDICTORS, "close_price"),
        regressor,
        test_share,
        seed,
    )
    return with_global_aggregates(
        forecast.drop(*PREDICTORS),
        mse=F.avg(squared_error("prediction", "close_price")),
    )
