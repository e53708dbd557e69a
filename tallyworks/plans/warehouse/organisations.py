"""Load organisation units from a legacy export and reconcile them against the master list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.lookup import lookup_join
from tallyworks.registry import job
from tallyworks.sources.files import read_landing_files
from tallyworks.sources.records import Layout, parse_delimited
from tallyworks.sources.reject_limit import load_with_reject_limit
from tallyworks.workspace import checkpoint, new_scratch_path

LEGACY_ENCODING = "gb18030"
DELIMITER = "|"
UNIT_SCHEMA = "inner_no long, org_id string, org_name string, ref_no string, parent_name string, parent_ref_no string"
UNIT_IDS = ("inner_no",)
MASTER_SCHEMA = "ref_no string, parent_ref_no string"


@job
def external_table_load(
    spark: SparkSession,
    data_dir: str,
    schema: str = UNIT_SCHEMA,
    delimiter: str = DELIMITER,
    encoding: str = LEGACY_ENCODING,
    reject_limit: int = 10,
    target: str | None = None,
    quote: str | None = None,
) -> DataFrame:
    """Load the unit files with a per-file reject limit for malformed lines, and return each line's load status."""
    files = read_landing_files(spark, data_dir, "org_units")
    layout = Layout.from_schema(
        schema, delimiter, encoding, UNIT_IDS, quote=quote, strict=True
    )
    return load_with_reject_limit(
        files, layout, reject_limit, target or new_scratch_path(spark, "units")
    ).rows


@job
def org_reconciliation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the units whose (``ref_no``, ``parent_ref_no``) pair is missing from the master list.

    They are also written to ``<target>/issues`` as 'org_id,org_name' lines, ordered by ``inner_no``.
    """

    def read_valid_records(folder: str, schema: str) -> DataFrame:
        files = read_landing_files(spark, data_dir, folder).select(
            "file_id", "file_bytes"
        )
        parsed = parse_delimited(
            files, Layout.from_schema(schema, DELIMITER, LEGACY_ENCODING, UNIT_IDS)
        )
        return parsed.filter("is_good").drop("line", "is_good")

    master = (
        read_valid_records("org_master", MASTER_SCHEMA)
        .drop("file_id", "line_no")
        .distinct()
    )
    unmatched = lookup_join(
        read_valid_records("org_units", UNIT_SCHEMA),
        master,
        master.columns,
        "left_anti",
    )
    issues = checkpoint(
        unmatched.select("file_id", "line_no", "inner_no", "org_id", "org_name")
    )
    report_lines = issues.orderBy("inner_no", "file_id", "line_no").select(
        F.concat_ws(",", "org_id", "org_name")
    )
    report_lines.write.mode("overwrite").text(
        f"{target or new_scratch_path(spark, 'reconciliation')}/issues"
    )
    return issues
