"""Plan and run table transfers to another warehouse."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.lookup import lookup_join
from tallyworks.operators.overall import create_small_dataframe
from tallyworks.parallel import run_concurrently
from tallyworks.registry import job
from tallyworks.sources.tables import read_table
from tallyworks.workspace import new_scratch_path

# Related objects share a name stem: '<stem>_f' is the base table and 'fn_<stem>_f' its loader. Companions
# are its incremental and external tables. A second external incremental table indicates mixed content.
BASE_SUFFIX = "_f"
LOADER_PREFIX = "fn_"
COMPANION_SUFFIXES = ("_i", "_f_ext", "_i_ext")
MIXED_SUFFIX = "_i2_ext"

COPIED_TABLES = ("customer", "supplier", "orders", "lineitem")
ROW_FILTERS = {"customer": "c_mktsegment != 'HOUSEHOLD'"}


def plan_transfer(catalog_df: DataFrame, schema: str) -> DataFrame:
    """Return one row per base table in the schema, with its subsystem, companions, loader flag and ``copy_mode``."""
    objects_df = catalog_df.filter(F.col("schema_name") == schema)
    is_table = F.col("obj_kind") == "table"

    # Each object name contains its stem, so a single aggregation avoids a lookup per suffix.
    name_pattern = F.when(
        is_table, rf"(?s)\A(.+)({'|'.join([*COMPANION_SUFFIXES, MIXED_SUFFIX])})\z"
    ).when(
        F.col("obj_kind") == "function", rf"(?s)\A{LOADER_PREFIX}(.+)({BASE_SUFFIX})\z"
    )
    related_df = objects_df.select(
        F.explode(F.regexp_extract_all("obj_name", name_pattern, 1)).alias("stem"),
        F.get(F.regexp_extract_all("obj_name", name_pattern, 2), 0).alias("suffix"),
    )
    suffixes_df = related_df.groupBy("stem").agg(
        F.collect_set("suffix").alias("suffixes")
    )

    stem = F.regexp_extract("obj_name", rf"(?s)\A([^_]*_.*){BASE_SUFFIX}\z", 1)
    base_df = (
        objects_df.filter(is_table)
        .select("obj_id", "obj_name", "num_rows", stem.alias("stem"))
        .filter("stem != ''")
    )
    suffixes = F.coalesce("suffixes", F.array())
    companion_suffixes = F.array_intersect(F.lit(list(COMPANION_SUFFIXES)), suffixes)
    companions = F.transform(
        companion_suffixes, lambda suffix: F.concat("stem", suffix)
    )
    is_mixed = F.array_contains(suffixes, MIXED_SUFFIX)
    copy_mode = (
        F.when(F.col("num_rows") == 0, "skip")
        .when(is_mixed, "filtered")
        .otherwise("full")
    )
    return lookup_join(base_df, suffixes_df, ["stem"], "left").select(
        "obj_id",
        "obj_name",
        F.substring_index("obj_name", "_", 1).alias("subsystem"),
        companions.alias("companions"),
        F.array_contains(suffixes, BASE_SUFFIX).alias("has_loader"),
        copy_mode.alias("copy_mode"),
    )


@job
def subsystem_transfer_plan(
    spark: SparkSession, data_dir: str, schema: str = "ods"
) -> DataFrame:
    """Return each base table's copy mode (full, filtered, or skip if empty) and its related objects."""
    return plan_transfer(read_table(spark, data_dir, "warehouse_objects"), schema)


def copy_tables(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    row_filters: Mapping[str, str],
    target: str,
) -> DataFrame:
    """Overwrite ``<target>/<name>`` with each non-empty source, applying any row filter, and return row counts."""

    def copy_table(name: str) -> tuple[str, str, int, int]:
        source_df = sources[name]
        source_count = source_df.count()
        if not source_count:
            return name, "skip", 0, 0
        source_df.filter(row_filters.get(name, "true")).write.parquet(
            f"{target}/{name}", "overwrite"
        )
        copied_count = (
            spark.read.schema(source_df.schema).parquet(f"{target}/{name}").count()
        )
        return (
            name,
            "filtered" if name in row_filters else "full",
            source_count,
            copied_count,
        )

    report = run_concurrently(spark, copy_table, sources)
    return create_small_dataframe(
        spark,
        report,
        "table_name string, copy_mode string, source_rows long, copied_rows long",
    )


@job
def table_filtered_copy(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = COPIED_TABLES,
    row_filters: Mapping[str, str] = ROW_FILTERS,
    target: str | None = None,
) -> DataFrame:
    """Copy tables to the target location, skipping empty tables and applying per-table row filters."""
    sources = dict(
        zip(
            tables,
            run_concurrently(
                spark, lambda name: read_table(spark, data_dir, name), tables
            ),
        )
    )
    return copy_tables(
        spark, sources, row_filters, target or new_scratch_path(spark, "copy")
    )
