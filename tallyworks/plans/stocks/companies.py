"""Insert-only loads of company reports into keyed tables; the first version of a report is never overwritten."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.text import null_to_empty
from tallyworks.operators.keyed import first_per_key
from tallyworks.operators.ordered import running_count, scan
from tallyworks.parallel import run_concurrently
from tallyworks.registry import job
from tallyworks.sources.stores import AppendTable, in_touched_periods
from tallyworks.sources.tables import REPORT_FIGURES, read_table
from tallyworks.workspace import new_scratch_path

STATEMENT_KINDS = ("performance", "balance", "profit", "cashflow")

# Maps each downloaded fundamentals field to its target column name.
BASICS_COLUMN_MAPPING = {
    "profit": "net_profit",
    "total_cap": "market_value",
    "float_cap": "circulation_market_value",
    "pe": "pe_ratio",
    "pb": "pb_ratio",
    "roe": "roe",
    "gross_margin": "gross_profit_ratio",
    "net_margin": "net_profit_ratio",
}


def _filter_by_kind(reports: DataFrame, kind: str) -> DataFrame:
    return reports.filter((F.col("report_kind") == kind) & F.col("code").isNotNull())


def _insert_new_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], store: str
) -> DataFrame:
    """Insert the first record for each new key, checking only the year partitions present in the batch."""
    dated = df.filter("stat_date IS NOT NULL").withColumn(
        "stat_year", F.year("stat_date")
    )
    deduplicated = first_per_key(dated, keys, *order_by).drop("row_no")
    table = AppendTable(
        df.sparkSession, store, deduplicated.schema, partition_by=["stat_year"]
    )
    table.insert_absent(
        deduplicated,
        keys,
        in_touched_periods(dated, "stat_year") if table.exists() else None,
    )
    return table.read().drop("stat_year")


def load_basics(reports: DataFrame, store: str) -> DataFrame:
    """Insert each company's fundamentals, keyed by download date, and return the stored table."""
    basics = _filter_by_kind(reports, "basics").select(
        F.col("fetched_on").alias("stat_date"),
        "code",
        "row_no",
        "short_name",
        "industry",
        *(
            F.col("basics")[source].alias(target)
            for source, target in BASICS_COLUMN_MAPPING.items()
        ),
    )
    return _insert_new_records(basics, ["stat_date", "code"], ["row_no"], store)


def load_holders(reports: DataFrame, store: str) -> DataFrame:
    """Insert shareholders, keyed by their rank (``seqno``) in the download, and return the stored table."""
    holders = _filter_by_kind(reports, "holders").select(
        "stat_date", "code", "fetched_on", "row_no", "holders.*"
    )
    ranked = scan(
        holders, ["stat_date", "code", "fetched_on"], ["row_no"], seqno=running_count()
    )
    ranked = ranked.withColumn("seqno", F.col("seqno").cast("int"))
    return _insert_new_records(
        ranked, ["stat_date", "code", "seqno"], ["fetched_on"], store
    )


def load_statements(reports: DataFrame, kind: str, store: str) -> DataFrame:
    """Insert financial statements of one kind, filling missing figures with 0, and return the stored table."""
    statements = _filter_by_kind(reports, kind).select(
        "stat_date",
        "code",
        "fetched_on",
        "row_no",
        "short_name",
        *(
            [null_to_empty(F.col("industry")).alias("industry")]
            if kind == "performance"
            else []
        ),
        *(
            F.expr(f"coalesce(nanvl({kind}.{figure}, 0), 0) AS {figure}")
            for figure in REPORT_FIGURES[kind]
        ),
    )
    return _insert_new_records(
        statements, ["stat_date", "code"], ["fetched_on", "row_no"], store
    )


@job
def company_basics_load(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load daily company fundamentals, skipping (date, company) keys that already exist."""
    return load_basics(
        read_table(spark, data_dir, "company_reports"),
        store or new_scratch_path(spark, "basics"),
    )


@job
def top_holders_load(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load each company's ranked top shareholders per reporting date; existing ranks are never overwritten."""
    return load_holders(
        read_table(spark, data_dir, "company_reports"),
        store or new_scratch_path(spark, "holders"),
    )


@job
def financial_statements_load(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load the four statement kinds into separate tables and return their union; restatements are ignored."""
    reports = read_table(spark, data_dir, "company_reports")
    store = store or new_scratch_path(spark, "statements")

    def load_kind(kind: str) -> DataFrame:
        return load_statements(reports, kind, f"{store}/{kind}").select(
            F.lit(kind).alias("report_kind"),
            "stat_date",
            "code",
            "fetched_on",
            "short_name",
            (
                "industry"
                if kind == "performance"
                else F.lit(None).cast("string").alias("industry")
            ),
            F.array(*REPORT_FIGURES[kind]).alias("figures"),
        )

    return reduce(
        DataFrame.unionByName, run_concurrently(spark, load_kind, STATEMENT_KINDS)
    )
