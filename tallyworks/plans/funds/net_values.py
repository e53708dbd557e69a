"""Convert scraped quotes into net asset values (NAVs) that are comparable across funds.

A quote is either the NAV itself or, for value type 'revenue', the daily income per 10,000
units, which compounds on the previous NAV.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.text import DECIMAL, parse_date, parse_strictly
from tallyworks.operators.keyed import first_per_key, filter_incremental_rows
from tallyworks.operators.per_row import with_computed
from tallyworks.operators.series import compound_growth, fill_gaps, rebased
from tallyworks.plans.funds.watchlists import history_starts_after
from tallyworks.registry import job
from tallyworks.sources.files import read_landing_files
from tallyworks.sources.marks import MarkedTable
from tallyworks.sources.tables import read_table
from tallyworks.sources.watchlists import watched_codes
from tallyworks.workspace import new_scratch_path

INCOME_UNITS = 10_000
INTEREST_DAYS_PER_YEAR = 360
HORIZON_DAYS = (365, 180, 60, 30)
BENCHMARK_PERCENTS = (0, 1, 2, 3, 4, 5)
REPORT_DATE = date(2024, 12, 31)

NET_VALUE_SCHEMA = "code string, nav_date date, net_value double, fetched_on date"


def parse_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Parse the scraped date and amount into ``nav_date`` and ``quote``, dropping rows where either is invalid."""
    nav_date = parse_date(F.col("rpt_date"))
    amount = parse_strictly(F.col("quote_text"), DECIMAL, "double")
    valid = with_computed(quotes, nav_date=nav_date, quote=amount).filter(
        "nav_date IS NOT NULL AND quote IS NOT NULL"
    )
    is_income = F.expr("value_type <=> 'revenue' AS is_income")
    return valid.select(
        "code", "fetched_on", "quote_no", "nav_date", "quote", is_income
    )


def _with_net_value(daily_quotes: DataFrame, opening_nav: Column) -> DataFrame:
    quoted_nav = F.when(~F.col("is_income"), F.col("quote"))
    return compound_growth(
        daily_quotes,
        ["code"],
        "nav_date",
        quoted_nav,
        1 + F.col("quote") / INCOME_UNITS,
        opening_nav,
        "net_value",
    )


def compute_daily_net_values(quotes: DataFrame, since: date | None = None) -> DataFrame:
    """Compute one NAV per fund and calendar day, using the first valid quote per date and filling gaps."""
    net_values = _with_net_value(
        first_per_key(parse_valid_quotes(quotes), ["code", "nav_date"], "quote_no"),
        F.lit(1.0),
    )
    return fill_gaps(net_values, ["code"], "nav_date", "net_value", since)


def build_trailing_series(
    quotes: DataFrame, today: date, horizons: Sequence[int]
) -> DataFrame:
    """Return each fund's daily NAV series for each trailing horizon, ``rebased`` to start at 1.

    Each horizon's ``start_date`` is shifted back one extra day, because the latest NAV expected
    to be available is yesterday's.
    """
    daily = compute_daily_net_values(quotes, since=today - timedelta(max(horizons) + 1))
    windows = daily.withColumn("horizon_days", F.explode(F.lit(list(horizons))))
    windows = windows.withColumn(
        "start_date", F.date_sub(F.lit(today), F.col("horizon_days") + 1)
    )
    in_window = windows.filter("nav_date >= start_date")
    return in_window.withColumn(
        "rebased", rebased(["code", "horizon_days"], "nav_date", "net_value")
    )


def net_value_table(
    spark: SparkSession, path: str, storage: str = "table"
) -> MarkedTable:
    """Return the NAV table, stored as a single Parquet table ('table') or as CSV partitioned by fund ('csv')."""
    if storage == "table":
        return MarkedTable(spark, path, NET_VALUE_SCHEMA, "code", "nav_date")
    if storage == "csv":
        return MarkedTable(
            spark,
            path,
            NET_VALUE_SCHEMA,
            "code",
            "nav_date",
            file_format="csv",
            partition_by=["code"],
        )
    raise ValueError(f"net values are stored as 'table' or 'csv', not {storage!r}")


def sync_net_values(
    quotes: DataFrame, watchlist: DataFrame, table: MarkedTable
) -> None:
    """Incrementally append NAVs for watchlist funds, as if the download batches were processed sequentially.

    Income compounds from the last stored NAV. New rows are committed atomically, so an interrupted
    run is safe to retry.
    """
    downloads = first_per_key(
        parse_valid_quotes(quotes), ["code", "fetched_on", "nav_date"], "quote_no"
    )
    downloads = downloads.join(watchlist, "code", "left_semi")
    initial_watermark = history_starts_after("fund", F.col("fetched_on"))
    new_quotes = filter_incremental_rows(
        downloads,
        table.last_rows(),
        "code",
        "nav_date",
        "fetched_on",
        initial_watermark,
    )
    table.append(
        _with_net_value(new_quotes, F.coalesce("last_stored.net_value", F.lit(1.0)))
    )


@job
def fund_nav_sync(
    spark: SparkSession, data_dir: str, store: str | None = None, storage: str = "table"
) -> DataFrame:
    """Incrementally update the NAV table for watchlist funds and return its contents."""
    table = net_value_table(
        spark, store or new_scratch_path(spark, "net-values"), storage
    )
    watchlist = watched_codes(read_landing_files(spark, data_dir, "catalog"), "fund")
    sync_net_values(read_table(spark, data_dir, "fund_quotes"), watchlist, table)
    return table.read()


@job
def fund_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular quotes to one NAV per fund and calendar day, using linear interpolation."""
    return compute_daily_net_values(read_table(spark, data_dir, "fund_quotes"))


@job
def fund_rebased_series(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DATE,
    horizons: Sequence[int] = HORIZON_DAYS,
) -> DataFrame:
    """Compare funds over trailing horizons using gap-filled daily NAV series rebased to start at 1."""
    series = build_trailing_series(
        read_table(spark, data_dir, "fund_quotes"), today, horizons
    )
    return series.select("code", "horizon_days", "nav_date", "net_value", "rebased")


@job
def fund_benchmark_comparison(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DATE,
    horizons: Sequence[int] = HORIZON_DAYS,
) -> DataFrame:
    """Compare each fund's growth per horizon with simple-interest benchmarks of 0 to 5 percent a year."""
    series = build_trailing_series(
        read_table(spark, data_dir, "fund_quotes"), today, horizons
    )
    growth = series.groupBy("code", "horizon_days", "start_date").agg(
        F.max_by("rebased", "nav_date").alias("growth")
    )
    benchmark_growth = (
        1 + F.col("horizon_days") / INTEREST_DAYS_PER_YEAR * F.col("rate_pct") / 100
    )
    return growth.withColumn(
        "rate_pct", F.explode(F.lit(list(BENCHMARK_PERCENTS)))
    ).select(
        "code",
        "horizon_days",
        "rate_pct",
        "start_date",
        "growth",
        benchmark_growth.alias("line_end"),
        (F.col("growth") / benchmark_growth).alias("relative_growth"),
    )
