"""Load scraped quotes as an external table with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.functions.text import ISO_DATE
from tallyworks.registry import job
from tallyworks.sources.records import Field, Layout
from tallyworks.sources.reject_limit import RejectLimit, load_external_table
from tallyworks.sources.tables import table_path
from tallyworks.workspace import new_scratch_path

QUOTE_LAYOUT = Layout(
    [
        Field("rpt_date", "date", ISO_DATE),
        Field(
            "quote",
            "decimal(18, 4)",
            r"-?[0-9]{1,14}(\.[0-9]{1,4})?",
            source="quote_text",
        ),
    ]
)
_PASSTHROUGH_COLUMNS = ("quote_no", "fetched_on", "code", "value_type")


@job
def external_parquet_load(
    spark: SparkSession,
    data_dir: str,
    reject_percent: float = 1,
    target: str | None = None,
) -> DataFrame:
    """Load quotes as dates and decimals, skipping batches over the reject limit, and return each row's load status."""
    locations = [table_path(data_dir, "fund_quotes")]
    limit = RejectLimit(percent=reject_percent)
    target = target or new_scratch_path(spark, "quotes")
    result = load_external_table(
        spark,
        locations,
        "parquet",
        QUOTE_LAYOUT,
        limit,
        target,
        _PASSTHROUGH_COLUMNS,
        ["fetched_on"],
    )
    return result.rows.drop("file_path")
