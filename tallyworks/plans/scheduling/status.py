"""Daily job statuses. Days are independent: a job depends only on its parents' rows for the same day.

Job execution is left to the scheduler.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.dependencies import compute_dependency_levels
from tallyworks.operators.lookup import LookupTable, lookup_join
from tallyworks.registry import job
from tallyworks.sources.stores import DatedTable
from tallyworks.sources.tables import SCHEMAS, read_table
from tallyworks.workspace import new_scratch_path

PENDING, DONE = 0, 1
DATA_SENSOR_JOB_TYPE = 0
DATE_PLACEHOLDER = "<AC_DATE> "
LANDING_SCHEMA = "ods"

_DEFINITION_COLUMNS = ("job_type", "cmd", "parameter_str")


def status_table(spark: SparkSession, path: str) -> DatedTable:
    """Return the date-partitioned status table; updating one day leaves the other partitions untouched."""
    return DatedTable(spark, path, SCHEMAS["job_status"], "dt")


def _get_unfinished_parents(statuses: DataFrame) -> DataFrame:
    """Return each day's unfinished (blocking) jobs as ``parent``, with a ``has_failed`` flag."""
    unfinished = statuses.filter(F.col("status") != DONE)
    has_failed = F.bool_or(F.col("status") != PENDING).alias("has_failed")
    return unfinished.groupBy("dt", F.col("job_id").alias("parent")).agg(has_failed)


def _get_dependencies(statuses: DataFrame) -> DataFrame:
    """Return one row per day, job and parent (null if none), flagged if any of its source rows is pending."""
    exploded = statuses.select(
        "dt", "job_id", "status", F.explode_outer("parent_ids").alias("parent")
    )
    return exploded.groupBy("dt", "job_id", "parent").agg(
        F.bool_or(F.col("status") == PENDING).alias("is_pending")
    )


def _get_landed_dates(catalog: DataFrame) -> DataFrame:
    """Return the dates for which each landing table has rows."""
    tables = catalog.filter(
        (F.col("schema_name") == LANDING_SCHEMA) & (F.col("obj_kind") == "table")
    )
    return tables.select(
        F.explode("data_dates").alias("dt"), F.col("obj_name").alias("table_name")
    ).distinct()


def initialize_day(history: DataFrame, table: DatedTable, day: date) -> None:
    """Insert each job in ``history`` as pending for ``day``, using that job's latest definition.

    Idempotent: jobs that already exist for the day keep their rows.
    """
    definitions = history.groupBy("job_id", *_DEFINITION_COLUMNS).agg(
        F.max("dt").alias("dt"),
        F.max(F.struct("dt", "parent_ids", "set_tables")).alias("latest"),
    )
    latest_dates = history.groupBy("job_id").agg(F.max("dt").alias("dt"))
    pending = lookup_join(
        definitions, latest_dates, ["job_id", "dt"], "left_semi"
    ).select(
        "job_id",
        F.lit(day).alias("dt"),
        *_DEFINITION_COLUMNS,
        F.lit(PENDING).alias("status"),
        "latest.parent_ids",
        "latest.set_tables",
    )
    existing = table.read().filter(F.col("dt") == day)
    new_jobs = pending.join(existing.select("job_id").distinct(), "job_id", "left_anti")
    table.replace_partitions(existing.unionByName(new_jobs))


@job
def job_status_init(
    spark: SparkSession,
    data_dir: str,
    day: date | None = None,
    store: str | None = None,
) -> DataFrame:
    """Initialize a scheduling day, by default the one after the latest, with every known job pending."""
    history = read_table(spark, data_dir, "job_status")
    day = day or history.agg(F.date_add(F.max("dt"), 1)).first()[0]
    table = status_table(spark, store or new_scratch_path(spark, "job-status"))
    if day is not None:
        initialize_day(history, table, day)
    return (
        table.read()
        .filter(F.col("dt") == day)
        .select("dt", "job_id", *_DEFINITION_COLUMNS, "status")
    )


@job
def runnable_jobs(
    spark: SparkSession, data_dir: str, same_day_only: bool = True
) -> DataFrame:
    """Return each day's pending jobs that are not blocked by an unfinished parent; unknown parents do not block.

    If ``same_day_only`` is false, a parent that is unfinished on any day blocks its children on all days.
    """
    statuses = read_table(spark, data_dir, "job_status")
    join_keys = ["dt", "parent"] if same_day_only else ["parent"]
    blockers = (
        _get_unfinished_parents(statuses)
        .select(*join_keys)
        .distinct()
        .withColumn("blocks", F.lit(True))
    )
    deps = lookup_join(_get_dependencies(statuses), blockers, join_keys, "left")
    jobs = deps.groupBy("dt", "job_id").agg(
        F.count("parent").cast("int").alias("n_parents"),
        (F.bool_or("is_pending") & (F.count("blocks") == 0)).alias("is_runnable"),
    )
    return jobs.filter("is_runnable").drop("is_runnable")


@job
def job_dependency_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending job's topological level as ``wave``; null if blocked by a failure or a cycle."""
    statuses = read_table(spark, data_dir, "job_status")
    pending = (
        statuses.filter(F.col("status") == PENDING).select("dt", "job_id").distinct()
    )
    deps = lookup_join(
        _get_dependencies(statuses).drop("is_pending"),
        pending,
        ["dt", "job_id"],
        "left_semi",
    )
    # Model a failed parent as a self-loop, since both block the job indefinitely.
    blocker = F.expr("CASE has_failed WHEN true THEN job_id WHEN false THEN parent END")
    edges = lookup_join(
        deps, _get_unfinished_parents(statuses), ["dt", "parent"], "left"
    ).select("dt", "job_id", blocker)
    levels = compute_dependency_levels(edges.toDF("graph", "node", "parent"))
    return levels.selectExpr("graph AS dt", "node AS job_id", "int(level) AS wave")


@job
def datasets_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day and required dataset, count the tables with rows for that day; it is ready if all have rows."""
    statuses = read_table(spark, data_dir, "job_status")
    sensors = statuses.filter(
        (F.col("job_type") == DATA_SENSOR_JOB_TYPE) & F.col("parameter_str").isNotNull()
    )
    required = sensors.select(
        "dt",
        F.regexp_replace("parameter_str", rf"\A{DATE_PLACEHOLDER}", "").alias("set_id"),
        F.explode_outer("set_tables").alias("table_name"),
    )
    landed = _get_landed_dates(
        read_table(spark, data_dir, "warehouse_objects")
    ).withColumn("has_rows", F.lit(True))
    joined = lookup_join(required.distinct(), landed, ["dt", "table_name"], "left")
    datasets = joined.groupBy("dt", "set_id").agg(
        F.count("table_name").cast("int").alias("n_required"),
        F.count("has_rows").cast("int").alias("n_present"),
    )
    return datasets.withColumn(
        "is_ready", F.expr("n_required > 0 AND n_required = n_present")
    )


def _condition_id() -> Column:
    """Hash a pending sensor's date and dependencies into a surrogate key, since rows have no unique ID."""
    is_pending_sensor = (F.col("status") == PENDING) & (
        F.col("job_type") == DATA_SENSOR_JOB_TYPE
    )
    return F.when(
        is_pending_sensor,
        F.unhex(F.sha2(F.to_json(F.struct("dt", "parent_ids", "set_tables")), 256)),
    )


def run_sensor_pass(
    table: DatedTable, catalog: DataFrame, day: date | None = None
) -> DataFrame:
    """Mark each pending sensor job as done if it has no unfinished parent and all its tables have rows.

    All rows are evaluated against the statuses from before the pass, and only changed partitions are
    overwritten, in a single write. Returns the evaluated rows with ``new_status``.
    """
    statuses = table.read() if day is None else table.read().filter(F.col("dt") == day)
    keyed = statuses.withColumn("condition_id", _condition_id())
    sensors = keyed.filter("condition_id IS NOT NULL")
    unpivoted = sensors.selectExpr(
        "*", "stack(2, false, parent_ids, true, set_tables) AS (is_table, names)"
    )
    deps = unpivoted.select(
        "condition_id",
        "dt",
        "is_table",
        F.explode(F.array_compact("names")).alias("name"),
    )

    # A parent dependency is met if it is absent from this lookup, a table dependency if it is present.
    state = _get_unfinished_parents(statuses).selectExpr(
        "dt", "false AS is_table", "parent AS name"
    )
    state = state.union(
        _get_landed_dates(catalog).selectExpr("dt", "true", "table_name")
    ).withColumn("is_fact", F.lit(True))
    grouped = lookup_join(deps, state, ["dt", "is_table", "name"], "left").groupBy(
        "condition_id", "dt"
    )
    readiness = grouped.agg(
        F.expr("any(is_table) AND every(is_table = (is_fact IS NOT NULL)) AS is_met")
    )
    ready = LookupTable(
        readiness.filter("is_met"), ["condition_id", "dt"], days=F.collect_set("dt")
    )

    result = ready.join(keyed, "left").withColumn(
        "new_status", F.when(F.col("is_met"), DONE).otherwise(F.col("status"))
    )
    if ready.n_rows:
        changed_partitions = result.filter(F.col("dt").isin(ready.totals["days"]))
        table.replace_partitions(
            changed_partitions.withColumn("status", F.col("new_status"))
        )
    return result.select(*statuses.columns, "new_status")


@job
def job_status_update(
    spark: SparkSession,
    data_dir: str,
    day: date | None = None,
    store: str | None = None,
) -> DataFrame:
    """Run one sensor pass on the status table, seeded from the input if missing; return old and new statuses."""
    table = status_table(spark, store or new_scratch_path(spark, "job-status"))
    if not table.exists():
        table.replace_partitions(read_table(spark, data_dir, "job_status"))
    result = run_sensor_pass(
        table, read_table(spark, data_dir, "warehouse_objects"), day
    )
    return result.selectExpr(
        "job_id", "dt", "job_type", "status AS old_status", "new_status"
    )
