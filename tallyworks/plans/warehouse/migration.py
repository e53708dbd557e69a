"""Migrate a warehouse's column types, sequences and data to another database."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.overall import create_small_dataframe
from tallyworks.parallel import run_concurrently
from tallyworks.registry import job
from tallyworks.sources.tables import read_table
from tallyworks.workspace import new_scratch_path

MAX_SEQUENCE_VALUE = 999_999_999_999_999_999
MAX_FLOAT_PRECISION = 53
MIGRATED_TABLES = ("viewers", "fund_quotes", "warehouse_log")

# (pattern, replacement) pairs for column types whose syntax differs in the target database.
_TYPE_MAPPINGS = (
    (r"\ANUMBER\(\*", "NUMBER(16"),
    (r"\ALONG\z", "TEXT"),
    (r"\AVARCHAR2\(([0-9]+)\s+CHAR\)\z", "VARCHAR2($1)"),
)

# Lossless standard CSV: Spark's defaults trim whitespace, escape with backslashes and drop microseconds.
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}
_PROFILE_SCHEMA = "table_name string, column_name string, n_rows long, n_nulls long, n_distinct long, n_chars long"


def convert_column_type(column_type: Column) -> Column:
    """Convert a column type to the target database's dialect."""
    precision = F.regexp_extract(column_type, r"\AFLOAT\(([0-9]+)\)\z", 1).try_cast(
        "double"
    )
    mapped_type = reduce(
        lambda acc, rule: F.regexp_replace(acc, *rule), _TYPE_MAPPINGS, column_type
    )
    return F.when(
        precision > MAX_FLOAT_PRECISION, f"FLOAT({MAX_FLOAT_PRECISION})"
    ).otherwise(mapped_type)


def convert_column_constraint(constraint: Column) -> Column:
    """Convert a column constraint to the target database's dialect."""
    return F.replace(constraint, F.lit("NOT NULL ENABLE"), F.lit("NOT NULL"))


def clamp_sequence_max(max_value: Column) -> Column:
    """Clamp a sequence's upper bound to the target database's limit."""
    return F.when(max_value > MAX_SEQUENCE_VALUE, MAX_SEQUENCE_VALUE).otherwise(
        max_value
    )


@job
def column_type_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every table column in the catalog with its type and constraint converted for the target database."""
    tables = read_table(spark, data_dir, "warehouse_objects").filter(
        "obj_kind = 'table'"
    )
    return tables.select(
        "obj_id", F.posexplode("column_list").alias("place", "entry")
    ).select(
        "obj_id",
        (F.col("place") + 1).alias("col_no"),
        "entry.col_name",
        F.col("entry.col_type").alias("old_type"),
        convert_column_type(F.col("entry.col_type")).alias("new_type"),
        convert_column_constraint(F.col("entry.col_rule")).alias("new_rule"),
    )


@job
def sequence_bounds_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every sequence in the catalog with its upper bound clamped to the target database's limit."""
    sequences = read_table(spark, data_dir, "warehouse_objects").filter(
        "obj_kind = 'sequence'"
    )
    new_max = clamp_sequence_max(F.col("max_value"))
    was_capped = ~new_max.eqNullSafe(F.col("max_value"))
    clamped = sequences.withColumns({"new_max": new_max, "was_capped": was_capped})
    return clamped.select("obj_id", "schema_name", "obj_name", "new_max", "was_capped")


def migrate_through_csv(
    spark: SparkSession, sources: Mapping[str, DataFrame], target: str
) -> dict[str, DataFrame]:
    """Export each non-empty source to ``<target>/csv/<name>``, then overwrite ``<target>/tables/<name>`` from it.

    An empty CSV field represents null, so empty strings load as null; all other values are preserved.
    """

    def migrate_table(name: str) -> DataFrame | None:
        source = sources[name]
        if source.isEmpty():
            return None
        csv_path = f"{target}/csv/{name}"
        table_path = f"{target}/tables/{name}"
        # In a single-column table an unquoted empty field would be a blank line, which CSV readers skip.
        null_value = '""' if len(source.columns) == 1 else ""
        source.replace("", None).write.options(**_CSV_OPTIONS).csv(
            csv_path, "overwrite", nullValue=null_value
        )
        spark.read.options(**_CSV_OPTIONS).csv(csv_path, source.schema).write.parquet(
            table_path, "overwrite"
        )
        return spark.read.schema(source.schema).parquet(table_path)

    loaded = zip(sources, run_concurrently(spark, migrate_table, sources))
    return {name: table for name, table in loaded if table is not None}


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, nulls, distinct values and (for strings) characters per column. Equal tables have equal profiles."""
    if not tables:
        return create_small_dataframe(spark, [], _PROFILE_SCHEMA)

    def unpivot_table(name: str) -> DataFrame:
        column_structs = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(data_type == "string").alias("is_text"),
                F.col(column).cast("string").alias("value"),
            )
            for column, data_type in tables[name].dtypes
        ]
        return tables[name].select(
            F.lit(name).alias("table_name"), F.inline(F.array(*column_structs))
        )

    unpivoted = reduce(DataFrame.union, map(unpivot_table, tables))
    value_counts = unpivoted.groupBy(*unpivoted.columns).count()
    return value_counts.groupBy("table_name", "column_name").agg(
        F.sum("count").alias("n_rows"),
        F.expr("sum(if(value IS NULL, count, 0)) AS n_nulls"),
        F.count("value").alias("n_distinct"),
        F.expr(
            "sum(count * coalesce(length(value), 0)) FILTER (WHERE is_text) AS n_chars"
        ),
    )


@job
def table_csv_migration(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = MIGRATED_TABLES,
    skip: Sequence[str] = (),
    target: str | None = None,
) -> DataFrame:
    """Migrate tables through CSV files, and profile each column of the migrated tables for sign-off."""
    sources = {
        name: read_table(spark, data_dir, name) for name in tables if name not in skip
    }
    return profile_columns(
        spark,
        migrate_through_csv(
            spark, sources, target or new_scratch_path(spark, "migration")
        ),
    )
