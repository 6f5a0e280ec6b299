"""SparkSession builder with settings tuned for these jobs.

All library functions also work with an externally created session and never modify its settings.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings, which must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless overridden by the cluster, ``spark-submit`` or the caller.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Most joins are one-to-one between large tables. A shuffled hash join halves their cost, and
    # AQE only chooses it after measuring that every partition is below this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    # Streams accept arbitrarily late data, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    settings = STARTUP_SETTINGS | dict(settings or {})
    builder = SparkSession.builder.appName("wardmetrics").config(map=settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    context_conf = spark.sparkContext.getConf()
    for name, value in DEFAULT_SETTINGS.items():
        if name not in settings and not context_conf.contains(name):
            spark.conf.set(name, value)
    return spark
