"""SparkSession builders for dimension jobs.

The jobs run in any session, regardless of its time zone, and never modify its configuration.
These builders are for the CLI and local runs.
"""

from pyspark.sql import SparkSession

# Joins in this library are written so that adaptive query execution can split skewed partitions.
_DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Small inputs need small splits, and few shuffle partitions, to keep a handful of cores busy.
_LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.ui.showConsoleProgress": "false",
}


def job_session(app_name: str = "dimhist") -> SparkSession:
    """Get or create a session that takes its master, catalog and resources from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=_DEFAULT_SETTINGS)
        .getOrCreate()
    )


def local_session(
    cores: int, memory: str = "4g", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session; ``settings`` override the defaults."""
    resource_settings = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
    }
    builder = SparkSession.builder.appName("dimhist").master(f"local[{cores}]")
    return builder.config(
        map=_DEFAULT_SETTINGS | _LOCAL_SETTINGS | resource_settings | (settings or {})
    ).getOrCreate()
