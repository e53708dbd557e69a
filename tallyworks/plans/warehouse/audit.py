"""Audit who changed which table or function, against a baseline of definitions.

Audit artefacts are JSON records partitioned by schema and object kind rather than individual files, to
avoid the small files problem. Each record carries the ``artefact_path`` that auditors use to identify it.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.clock import format_date, timestamp_ntz_literal
from tallyworks.operators.keyed import first_per_key, last_per_key
from tallyworks.operators.lookup import lookup_join
from tallyworks.operators.ordered import running_count, scan
from tallyworks.operators.per_row import with_computed
from tallyworks.plans.warehouse.catalog import column_definitions
from tallyworks.registry import job
from tallyworks.sources.tables import read_table
from tallyworks.workspace import checkpoint, new_scratch_path

BASELINE_SCHEMAS = ("ods", "mart", "risk", "ledger")
AUDITED_SCHEMAS = ("public", *BASELINE_SCHEMAS)
DEFAULT_SCHEMA = "public"
AUDIT_START = datetime(2024, 12, 1)

# Matches CREATE FUNCTION after an optional /** banner **/; group 1 captures the function name.
_CREATE_FUNCTION_PATTERN = r"(?is)\A\s*+(?:/\*\*.*\*\*/)?\s*CREATE\s+(?:OR\s+REPLACE\s+)?FUNCTION\s+([\w.]+)\s*\("


def _change_path(kind: str, name_col: str) -> Column:
    return F.format_string(
        f"change/%s/{kind}/%s.%s.sql",
        "schema_name",
        name_col,
        format_date(F.col("logged_at")),
    )


def _write_artefacts(records: DataFrame, output_dir: str) -> None:
    rebalanced = records.hint("rebalance", "schema_name", "obj_kind")
    writer = rebalanced.write.option("partitionOverwriteMode", "static").partitionBy(
        "schema_name", "obj_kind"
    )
    writer.json(output_dir, "overwrite")


def _latest_per_artefact(changes: DataFrame) -> DataFrame:
    return last_per_key(changes, ["artefact_path"], "logged_at", "log_no")


def get_current_definitions(catalog: DataFrame, schemas: Sequence[str]) -> DataFrame:
    """Return each table's and function's non-empty ``definition_text``; for duplicate names, keep the oldest object."""
    audited = catalog.filter(
        F.col("schema_name").isin(*schemas)
        & F.col("obj_kind").isin("table", "function")
    )
    definition_text = F.when(F.col("obj_kind") == "function", F.col("body")).otherwise(
        column_definitions(F.col("column_list"))
    )
    definitions = audited.select(
        "schema_name",
        "obj_kind",
        "obj_name",
        "obj_id",
        definition_text.alias("definition_text"),
    )
    return first_per_key(
        definitions.filter("definition_text != ''"),
        ["schema_name", "obj_kind", "obj_name"],
        "obj_id",
    )


@job
def warehouse_baseline_snapshot(
    spark: SparkSession,
    data_dir: str,
    schemas: Sequence[str] = BASELINE_SCHEMAS,
    target: str | None = None,
) -> DataFrame:
    """Overwrite ``<target>/baseline`` with all table and function definitions in ``schemas``."""
    definitions = get_current_definitions(
        read_table(spark, data_dir, "warehouse_objects"), schemas
    )
    path = F.format_string(
        "baseline/%s/%s/%s.sql", "schema_name", "obj_kind", "obj_name"
    )
    baseline = checkpoint(definitions.withColumn("artefact_path", path))
    _write_artefacts(baseline, f"{target or new_scratch_path(spark, 'audit')}/baseline")
    return baseline


def get_table_changes(
    log: DataFrame, catalog: DataFrame, schemas: Sequence[str], since: datetime
) -> DataFrame:
    """Return the CREATE TABLE and ALTER TABLE events after ``since``, numbered newest first.

    Partitions are excluded: they are routinely added and dropped with the data and would obscure real schema changes.
    """
    changes = log.filter(
        (F.col("logged_at") > timestamp_ntz_literal(since))
        & F.col("schema_name").isin(*schemas)
        & F.expr(
            "class_name = 'pg_class' AND sub_type = 'TABLE' AND action_name IN ('CREATE', 'ALTER')"
        )
        & F.col("obj_name").isNotNull()
    ).select(
        "log_no", "logged_at", "schema_name", "obj_name", "user_name", "action_name"
    )
    partitions = (
        catalog.filter("parent_id IS NOT NULL")
        .select("schema_name", "obj_name")
        .distinct()
    )
    non_partition_changes = lookup_join(
        changes, partitions, ["schema_name", "obj_name"], "left_anti"
    )
    numbered = scan(
        non_partition_changes,
        [],
        [F.desc("logged_at"), "log_no"],
        change_no=running_count(),
    )
    path = _change_path("table", "obj_name").alias("artefact_path")
    return numbered.select("log_no", "change_no", *changes.columns[1:], path)


@job
def table_change_audit(
    spark: SparkSession,
    data_dir: str,
    schemas: Sequence[str] = AUDITED_SCHEMAS,
    since: datetime = AUDIT_START,
    target: str | None = None,
) -> DataFrame:
    """List table changes in ``schemas``, and write each changed table's column definitions once per change date."""
    catalog = read_table(spark, data_dir, "warehouse_objects")
    changes = get_table_changes(
        read_table(spark, data_dir, "warehouse_log"), catalog, schemas, since
    )
    daily_changes = _latest_per_artefact(changes.drop("change_no")).withColumn(
        "obj_kind", F.lit("table")
    )
    artefacts = daily_changes.join(
        get_current_definitions(catalog, schemas),
        ["schema_name", "obj_kind", "obj_name"],
        "left",
    )
    _write_artefacts(
        artefacts, f"{target or new_scratch_path(spark, 'audit')}/table-changes"
    )
    return changes


def get_function_changes(
    log: DataFrame, schemas: Sequence[str], since: datetime
) -> DataFrame:
    """Return the CREATE FUNCTION statements for ``schemas`` logged at or after ``since``."""
    recent_log = log.filter(F.col("logged_at") >= timestamp_ntz_literal(since))
    create_statements = with_computed(
        recent_log, name=F.regexp_extract("statement_text", _CREATE_FUNCTION_PATTERN, 1)
    ).filter("name != ''")
    name_parts = F.split("name", r"\.")
    is_qualified = F.size(name_parts) == 2
    changes = create_statements.select(
        "log_no",
        "logged_at",
        "user_name",
        F.when(is_qualified, name_parts[0])
        .otherwise(DEFAULT_SCHEMA)
        .alias("schema_name"),
        F.when(is_qualified, F.get(name_parts, 1))
        .otherwise(name_parts[0])
        .alias("function_name"),
        "statement_text",
    )
    audited = changes.filter(F.col("schema_name").isin(*schemas))
    return audited.withColumn(
        "artefact_path", _change_path("function", "function_name")
    )


@job
def function_change_audit(
    spark: SparkSession,
    data_dir: str,
    schemas: Sequence[str] = AUDITED_SCHEMAS,
    since: datetime = AUDIT_START,
    target: str | None = None,
) -> DataFrame:
    """List who defined which function in ``schemas``, and write each function's latest definition per day."""
    changes = checkpoint(
        get_function_changes(
            read_table(spark, data_dir, "warehouse_log"), schemas, since
        )
    )
    artefacts = _latest_per_artefact(changes).withColumn("obj_kind", F.lit("function"))
    _write_artefacts(
        artefacts, f"{target or new_scratch_path(spark, 'audit')}/function-changes"
    )
    return changes.drop("statement_text")
