"""Generate DDL scripts from the catalog to set up a target warehouse."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.keyed import first_per_key
from tallyworks.operators.lookup import lookup_join
from tallyworks.operators.per_row import with_computed
from tallyworks.operators.rewriting import RewriteRule, apply_rewrite_rules
from tallyworks.plans.warehouse.audit import get_current_definitions
from tallyworks.plans.warehouse.catalog import column_definitions
from tallyworks.plans.warehouse.migration import (
    clamp_sequence_max,
    convert_column_constraint,
    convert_column_type,
)
from tallyworks.plans.warehouse.transfer import LOADER_PREFIX, plan_transfer
from tallyworks.registry import job
from tallyworks.sources.tables import read_table
from tallyworks.workspace import checkpoint, new_scratch_path

# Object kinds in dependency order: later kinds reference earlier ones.
CREATION_ORDER = ("sequence", "table", "view", "function")

# Rewrite stored procedures as void functions and replace calls that the target does not support.
PROCEDURE_RULES = (
    RewriteRule(
        r"(?im)^([ \t]*)DBMS_OUTPUT\.PUT_LINE\s*\((.*)\)\s*;", "$1RAISE NOTICE '%', $2;"
    ),
    RewriteRule(r"(?i)(INSERT\s+INTO\s+[\w.]+)\s+NOLOGGING\b", "$1"),
    RewriteRule(r"(?im)^([ \t]*)(DBMS_STATS\.[^;]*;)", "$1/* $2 */"),
    RewriteRule(
        r'(?is)\A\s*(?:CREATE\s+(?:OR\s+REPLACE\s+)?)?PROCEDURE\s+"?([\w.]+)"?\s*(?:\((.*?)\))?\s*\b(?:IS|AS)\b\s*'
        r"(.*)\bEND\b[\w\s]*;\s*\z",
        "CREATE OR REPLACE FUNCTION $1($2) RETURNS void AS \\$\\$\nDECLARE\n$3END;\n\\$\\$ LANGUAGE plpgsql;",
    ),
)

# Warnings prepended to a statement when the catalog lacks the metadata to fully recreate the object.
_PARTITIONED_TABLE_WARNING = "-- REVIEW: partitioned at the source; the catalog lacks the bounds, so this is a plain table\n"
_PARTITION_WARNING = "-- REVIEW: a partition of object %d at the source; the catalog lacks its bounds, so it is not attached\n"
_EXTERNAL_TABLE_WARNING = "-- REVIEW: external at the source; the catalog lacks its location and format, so this is a plain table\n"

_SEQUENCE_STATEMENT = "DROP SEQUENCE IF EXISTS %1$s;\nCREATE SEQUENCE %1$s %2$s;"
_TABLE_STATEMENT = "DROP TABLE IF EXISTS %1$s CASCADE;\nCREATE TABLE %1$s (\n%2$s\n);"
_VIEW_STATEMENT = "CREATE OR REPLACE VIEW %s AS %s;"


def _qualified_name() -> Column:
    return F.concat_ws(".", "schema_name", "obj_name")


def _build_table_ddl(columns: Column) -> Column:
    return F.format_string(_TABLE_STATEMENT, _qualified_name(), columns)


def _to_create_or_replace(function_ddl: Column) -> Column:
    """Rewrite CREATE FUNCTION as CREATE OR REPLACE FUNCTION to make the statement idempotent."""
    return F.regexp_replace(
        function_ddl, r"(?i)\A\s*CREATE\s+FUNCTION\b", "CREATE OR REPLACE FUNCTION"
    )


def _write_script(statements: DataFrame, order_by: list[str], output_dir: str) -> None:
    """Write a single script to ``output_dir``, as part files to read in name order."""
    statements.orderBy(*order_by).select("statement").write.mode("overwrite").text(
        output_dir
    )


def build_migration_statements(catalog: DataFrame) -> DataFrame:
    """Build the DDL ``statement``, in the target database's dialect, for each object that has a definition."""

    def convert_column(column: Column) -> Column:
        with_target_type = column.withField(
            "col_type", convert_column_type(column["col_type"])
        )
        return with_target_type.withField(
            "col_rule", convert_column_constraint(column["col_rule"])
        )

    kind = F.col("obj_kind")
    body = F.col("body")
    name = _qualified_name()
    schema_replacement = F.format_string(
        "$0%s.", F.regexp_replace("schema_name", r"[\\$]", r"\\$0")
    )
    function_ddl = F.regexp_replace(
        _to_create_or_replace(body),
        r"\ACREATE OR REPLACE FUNCTION (?=\w+\s*\()",
        schema_replacement,
    )
    review_warnings = [
        F.when(F.col("partition_kind").isNotNull(), _PARTITIONED_TABLE_WARNING),
        F.when(
            F.col("parent_id").isNotNull(),
            F.format_string(_PARTITION_WARNING, "parent_id"),
        ),
    ]
    table_ddl = F.concat_ws("", *review_warnings, _build_table_ddl(F.col("columns")))
    objects = apply_rewrite_rules(catalog, "body", PROCEDURE_RULES)
    objects = objects.withColumn(
        "columns", column_definitions(F.transform("column_list", convert_column))
    )
    max_value = clamp_sequence_max(F.col("max_value")).cast("string")
    max_value_clause = F.coalesce(
        F.concat(F.lit("MAXVALUE "), max_value), F.lit("NO MAXVALUE")
    )
    statement = (
        F.when(
            kind == "sequence",
            F.format_string(_SEQUENCE_STATEMENT, name, max_value_clause),
        )
        .when((kind == "table") & (F.col("columns") != ""), table_ddl)
        .when(
            (kind == "view") & (body != ""),
            F.format_string(_VIEW_STATEMENT, name, body),
        )
        .when((kind == "function") & (body != ""), function_ddl)
    )
    phase_no = (
        F.array_position(F.lit(list(CREATION_ORDER)), kind)
        .cast("int")
        .alias("phase_no")
    )
    with_ddl = with_computed(objects, statement=statement).filter(
        "statement IS NOT NULL"
    )
    return with_ddl.select(
        "obj_id", phase_no, "obj_kind", "schema_name", "obj_name", "statement"
    )


@job
def migration_ddl_script(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the DDL script that recreates all sequences, tables, views and functions in the target database.

    The script is idempotent. Partitioned tables and their partitions are flagged for review.
    """
    statements = checkpoint(
        build_migration_statements(read_table(spark, data_dir, "warehouse_objects"))
    )
    _write_script(
        statements,
        ["phase_no", "obj_id"],
        f"{target or new_scratch_path(spark, 'migration')}/ddl",
    )
    return statements


@job
def transfer_ddl_script(
    spark: SparkSession, data_dir: str, schema: str = "ods", target: str | None = None
) -> DataFrame:
    """Write the DDL script for a transfer: each base table, then its loader function, then its companion tables."""
    catalog = read_table(spark, data_dir, "warehouse_objects")
    transfer_plan = plan_transfer(catalog, schema).withColumnRenamed(
        "obj_name", "base_name"
    )
    base_tables = first_per_key(transfer_plan, ["base_name"], "obj_id")
    object_names = F.concat(
        F.array("base_name", F.concat(F.lit(LOADER_PREFIX), "base_name")), "companions"
    )
    objects = base_tables.select(
        "subsystem",
        "base_name",
        F.posexplode(object_names).alias("member_no", "obj_name"),
    )
    objects = objects.withColumn(
        "obj_kind", F.expr("if(member_no = 1, 'function', 'table')")
    )

    definition_text = F.col("definition_text")
    table_ddl = F.concat_ws(
        "",
        F.when(F.col("obj_name").endswith("_ext"), _EXTERNAL_TABLE_WARNING),
        _build_table_ddl(definition_text),
    )
    statement = F.when(F.col("obj_kind") == "table", table_ddl).otherwise(
        _to_create_or_replace(definition_text)
    )
    with_definitions = lookup_join(
        objects, get_current_definitions(catalog, [schema]), ["obj_kind", "obj_name"]
    )
    statements = checkpoint(
        with_definitions.select(*objects.columns, statement.alias("statement"))
    )
    output_dir = f"{target or new_scratch_path(spark, 'transfer')}/ddl"
    _write_script(statements, ["subsystem", "base_name", "member_no"], output_dir)
    return statements
