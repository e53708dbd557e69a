"""Test the ordering of random forest training rows for large stock bar tables."""

import numpy as np
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from tallyworks.plans.stocks import forecast
from tests.support.compare import assert_same_rows


def test_training_rows_are_clustered_without_test_label_leakage(spark, monkeypatch):
    estimator = RandomForestRegressor(numTrees=3, maxDepth=3, seed=42)
    fit_inputs = []
    original_fit = estimator.fit
    monkeypatch.setattr(
        estimator,
        "fit",
        lambda df: fit_inputs.append(df.select("volume").toArrow()) or original_fit(df),
    )
    monkeypatch.setattr(forecast, "_MIN_ARRANGED_ROWS", 1_000, raising=False)
    bars_df = spark.range(2_000).selectExpr(
        "string(id div 100) AS code",
        "date_from_unix_date(id % 100) AS tran_date",
        *(f"double(10 + id % 7) AS {price_col}" for price_col in forecast.PRICES),
        "double(id % 5) AS volume",
        "10 + id % 7 + sin(id) AS close_price",
    )
    baseline_df = forecast.forecast_closes(bars_df, estimator, 0.2, 42)
    volumes = fit_inputs[0]["volume"].to_numpy()
    assert (
        len(volumes) == baseline_df.filter("NOT is_test").count()
        and np.mean(volumes[1:] == volumes[:-1]) > 0.9
    )

    masked_df = baseline_df.withColumn(
        "close_price", F.expr("if(is_test, -1, close_price)")
    ).drop("is_test", "prediction")
    rerun_df = forecast.forecast_closes(masked_df.repartition(5), estimator, 0.2, 42)
    assert_same_rows(rerun_df.drop("close_price"), baseline_df.drop("close_price"))
