"""Library-specific Spark settings and a session builder tuned for barcast jobs."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer tuning setting that can be overridden per session. Settings never affect results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Target rows per slice when splitting a skewed ticker, run or join key.
SLICE_ROWS = Setting("spark.barcast.sliceRows", 16_384)

# Maximum row count for broadcasting a lookup table.
BROADCAST_ROWS = Setting("spark.barcast.broadcastRows", 500_000)

# Price files larger than this are read in parallel, in chunks of about this size.
CHUNK_BYTES = Setting("spark.barcast.pieceBytes", 4 * 1024 * 1024)

# Partitioning of a new store: the number of ticker buckets and the months per time partition.
STORE_BUCKETS = Setting("spark.barcast.storeBuckets", 4)
STORE_MONTHS = Setting("spark.barcast.storeMonths", 12)

# Performance tuning only; no job requires these settings.
SPARK_TUNING_CONF = {
    # A single feature plan generates about 100 classes, enough to fill the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # The JVM does not JIT-compile methods larger than this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Slicing keeps window partitions within this size, so they do not need a spillable buffer.
    "spark.sql.windowExec.buffer.in.memory.threshold": "65536",
    # Stores have many small files: pack more into each task, and list a batch of them without launching a Spark job.
    "spark.sql.files.openCostInBytes": "262144",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    # TCP adds about 40 ms to every Python task. Unix socket paths must be short; no data is stored there.
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.python.unix.domain.socket.dir": "/tmp",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "barcast") -> SparkSession.Builder:
    """Return a session builder for unattended runs, with ``SPARK_TUNING_CONF`` applied and the Spark UI disabled."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SPARK_TUNING_CONF)
        .config("spark.ui.enabled", "false")
    )
