"""Spark session setup."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Without its native library, Hadoop spawns a process per local file; vfork reduces that overhead.
LOCAL_JVM_OPTIONS = "-XX:+UseParallelGC" + (
    " -Djdk.lang.Process.launchMechanism=vfork" if sys.platform == "linux" else ""
)


def local_session(cores: int, memory: str = "8g") -> SparkSession:
    """Get or create a local-mode session. On a cluster, let ``spark-submit`` supply the session."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("stationlake")
        .config("spark.driver.memory", memory)
        .config("spark.driver.extraJavaOptions", LOCAL_JVM_OPTIONS)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.shuffle.partitions", cores)
        .config("spark.sql.files.openCostInBytes", "1m")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
