"""SparkSession factories for the command line and local mode."""

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative model fitting builds and compiles many similar query plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
}


def open_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session on the master specified by ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName("tallyworks")
        .config(map=DEFAULT_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def create_local_session(
    cores: int | str = "*", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with few shuffle partitions, to keep small jobs fast."""
    return open_session(
        {"spark.master": f"local[{cores}]"} | LOCAL_SETTINGS | (settings or {})
    )
