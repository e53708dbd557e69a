"""Daily stock bars and the time series derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.numbers import double_array, is_finite
from tallyworks.operators.keyed import first_per_key
from tallyworks.operators.ordered import running_sum, scan
from tallyworks.operators.series import interpolate
from tallyworks.registry import job
from tallyworks.sources.tables import read_table
from tallyworks.workspace import checkpoint

VOLUME_PERCENTAGES = (0, 25, 50, 75, 100)


def read_daily_bars(spark: SparkSession, data_dir: str, *value_cols: str) -> DataFrame:
    """Read ``value_cols`` from the first downloaded bar per code and day, keeping rows where all are finite.

    Deduplication limits each stock to one row per day despite repeated downloads; jobs rely on that bound.
    """
    bars = read_table(spark, data_dir, "stock_bars").filter("tran_date IS NOT NULL")
    deduped = first_per_key(
        bars.select("code", "tran_date", "bar_no", *value_cols),
        ["code", "tran_date"],
        "bar_no",
    )
    return deduped.filter(is_finite(*value_cols)).drop("bar_no")


@job
def stock_close_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's dates and closing prices as two date-ordered arrays for plotting."""
    curve = F.expr("sort_array(collect_list((tran_date, close_price))) AS curve")
    curves = read_daily_bars(spark, data_dir, "close_price").groupBy("code").agg(curve)
    return curves.selectExpr(
        "code",
        "size(curve) AS n_days",
        "curve.tran_date AS tran_dates",
        "curve.close_price AS closes",
    )


@job
def interpolate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each stock's cumulative volume curve and its inverse.

    'forward' gives the volume traded by the first day of every month in the data; 'reverse' gives
    the fractional day at which each 25% step of the total was reached. Days count from 1970-01-01.
    """
    bars = read_daily_bars(spark, data_dir, "volume").filter("volume > 0")
    curve = checkpoint(
        scan(
            bars,
            ["code"],
            ["tran_date"],
            small_groups=True,
            traded=running_sum("volume"),
        )
    )
    knots = curve.selectExpr(
        "code",
        """stack(2, 'forward', double(unix_date(tran_date)), traded, 'reverse', traded, double(unix_date(tran_date)))
            AS (direction, x, y)""",
    )

    # Safe to collect to the driver: at most twelve values per year, regardless of data size.
    months = curve.agg(
        F.collect_set(F.unix_date(F.trunc("tran_date", "month")))
    ).first()[0]
    totals = curve.groupBy("code").agg(F.max("traded").alias("total"))

    def build_probes(direction: str, values: Sequence[int], x_expr: str) -> DataFrame:
        exploded = totals.withColumn("probe", F.explode(double_array(values)))
        return exploded.selectExpr(
            "code",
            f"'{direction}' AS direction",
            "int(probe) AS probe",
            f"{x_expr} AS x",
        )

    probes = build_probes("forward", months, "probe").union(
        build_probes("reverse", VOLUME_PERCENTAGES, "total * (probe / 100)")
    )
    interpolated = interpolate(knots, probes, ["code", "direction"], small_groups=True)
    return interpolated.selectExpr("code", "direction", "probe", "y AS answer")
