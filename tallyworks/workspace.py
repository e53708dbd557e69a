"""Storage for intermediate results that must survive executor loss.

All data is written under the shared directory configured in ``spark.checkpoint.dir``.
Only a local-mode session without that setting falls back to its own temporary directory.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyworks.parallel import get_shuffle_partitions

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_STAGING_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}

# DataFrame attribute holding a staged table's directory. A registry could not be serialized with closures.
_STAGED_FOLDER = "_staged_folder"
# Thread attribute listing the tables that the thread has staged inside `stage_with_cleanup`.
_STAGED_INTERMEDIATES = "_staged_on_the_way"


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting it as the checkpoint directory if none is set."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _create_temp_folder(sc.master))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _create_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="tallyworks-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for use when the caller gives no output location."""
    return f"{ensure_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage, preserving partitioning and ordering."""
    ensure_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(
    rows: DataFrame, bucket_by: str | None = None, bulky: bool = False
) -> DataFrame:
    """Truncate lineage by writing a Parquet table, which is kept until `release_staged` or application exit.

    Unlike a checkpoint, this allows column pruning and resets the optimizer's size estimate, which
    iterative self-joins would otherwise square on every iteration. With ``bucket_by``, a later join
    on that column shuffles only the other side.
    Set ``bulky`` for multi-megabyte rows, so that writers and readers buffer only a few at a time.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "stage")
    writer = rows.write.options(**(_STAGING_WRITE_OPTIONS if bulky else {}))
    if bucket_by:
        # Bucketing metadata requires a catalog entry. The table is external, so dropping it keeps its files.
        table_name = f"stage_{uuid.uuid4().hex}"
        writer.bucketBy(get_shuffle_partitions(spark), bucket_by).saveAsTable(
            table_name, "parquet", path=folder
        )
        table = spark.table(table_name).select("*")
        spark.sql(f"DROP TABLE {table_name}")
    else:
        writer.parquet(folder)
        table = spark.read.schema(rows.schema).parquet(folder)
    fs, path = _get_fs_and_path(spark, folder)
    fs.deleteOnExit(path)
    vars(table)[_STAGED_FOLDER] = folder
    vars(threading.current_thread()).get(_STAGED_INTERMEDIATES, []).append(table)
    return table


def stage_with_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """`stage` the result of ``build``, then release the intermediate tables it staged, even on failure."""
    thread_state = vars(threading.current_thread())
    outer_tables, staged_tables, result = (
        thread_state.get(_STAGED_INTERMEDIATES),
        [],
        None,
    )
    thread_state[_STAGED_INTERMEDIATES] = staged_tables
    try:
        result = stage(build())
    finally:
        del thread_state[_STAGED_INTERMEDIATES]
        if outer_tables is not None:
            thread_state[_STAGED_INTERMEDIATES] = outer_tables
            outer_tables.extend(table for table in staged_tables if table is result)
        release_staged(*(table for table in staged_tables if table is not result))
    return result


def release_staged(*tables: DataFrame) -> None:
    """Delete the files of tables returned by `stage`, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if folder := vars(table).pop(_STAGED_FOLDER, None):
            fs, path = _get_fs_and_path(table.sparkSession, folder)
            fs.delete(path, True)


def _get_fs_and_path(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
