"""A local Spark session for the command line and for tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_LOCAL_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site of every column expression takes longer than many small jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Cached data is read only once or twice, so compression is not worth the overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Listing 1,000 local directories on the driver is faster than starting a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    # Local files are cheap to open, so even a table of a few MB benefits from multiple partitions.
    "spark.sql.files.openCostInBytes": "262144",
    # Reuse compiled code across repeated query plans and streaming query restarts.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local Spark session, or return the active one.

    Results do not depend on these settings. On a cluster, use your existing session instead.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName("loadbay")
    return builder.config(map={**_LOCAL_SETTINGS, **(settings or {})}).getOrCreate()
