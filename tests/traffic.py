"""Collect task shuffle, output and peak memory metrics from Spark's event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


@dataclass
class IOMetrics:
    rows_shuffled: int = 0
    bytes_shuffled: int = 0
    rows_written: int = 0
    most_rows_in_a_task: int = 0
    most_rows_from_a_task: int = 0
    most_bytes_in_a_task: int = 0

    def add(self, metrics: dict) -> None:
        self.rows_shuffled += metrics["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
        self.bytes_shuffled += metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        records_written = metrics["Output Metrics"]["Records Written"]
        self.rows_written += records_written
        self.most_rows_from_a_task = max(self.most_rows_from_a_task, records_written)
        shuffle_records_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
        self.most_rows_in_a_task = max(self.most_rows_in_a_task, shuffle_records_read)
        self.most_bytes_in_a_task = max(
            self.most_bytes_in_a_task, metrics["Peak Execution Memory"]
        )


@contextmanager
def measured(spark: SparkSession) -> Iterator[IOMetrics]:
    """Collect metrics for Spark jobs run in the block. The yielded object is populated on exit."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    metrics = IOMetrics()
    conf = context.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "events").open() as event_log:
            for event in map(json.loads, event_log):
                if "Task Metrics" in event:
                    metrics.add(event["Task Metrics"])
    assert metrics != IOMetrics()
