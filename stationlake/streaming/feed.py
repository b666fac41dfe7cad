"""Helpers to read file streams, start micro-batch jobs and replay stored tables as streams."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from stationlake import schemas
from stationlake.operators.layout import BYTES_PER_TASK, scaled_shuffle_partitions
from stationlake.session import settings
from stationlake.storage.scratch import temporary_checkpoints
from stationlake.storage.tables import overwrite_partitions

Job = Callable[..., StreamingQuery]


@dataclass(frozen=True)
class Batch:
    """A micro-batch. If it is interrupted, Spark replays the same rows with the same batch ID."""

    rows: DataFrame
    number: int

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def stream(self) -> str:
        """The streaming query ID, which is stable for the lifetime of the checkpoint."""
        return self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")

    @property
    def name(self) -> str:
        """An idempotency key that is stable on replay and unique across batches and streams."""
        return f"{self.stream}-{self.number}"

    def append(self, df: DataFrame, path: str) -> None:
        """Append to a table partitioned by batch. A replay overwrites its own partition."""
        overwrite_partitions(df.withColumn("batch", lit(self.number)), path, ["batch"])


def read_feed(
    spark: SparkSession,
    source_dir: str,
    table: str = "readings",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using the declared schema of ``table``."""
    reader = spark.readStream.schema(schemas.TABLES[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[Batch], None],
    checkpoint: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handler``, which must be idempotent.

    ``every`` is the trigger interval, such as ``"1 hour"``. Without it, the query processes all
    available data and stops.
    """

    def process_batch(df: DataFrame, batch_id: int) -> None:
        # Streaming may disable adaptive query execution, but the batch jobs need it to handle skew.
        spark = df.sparkSession
        with settings(
            spark, {"spark.sql.adaptive.enabled": "true"}
        ), temporary_checkpoints(spark):
            handler(Batch(df, batch_id))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    # A query captures its configuration at startup and uses it to split each batch's input files.
    with scaled_shuffle_partitions(stream.sparkSession):
        return writer.option("checkpointLocation", checkpoint).start()


def replay(
    job: Job, source_dir: str, deliveries: Mapping[str, Sequence[DataFrame]]
) -> None:
    """Replay stored tables through a job one delivery at a time, e.g. to backfill its output.

    ``job`` receives one stream per table. It stops after each delivery and resumes from its
    checkpoint for the next, as it would under a scheduler.
    """
    for delivery in zip(*deliveries.values(), strict=True):
        streams = []
        for table, df in zip(deliveries, delivery):
            # Limit the row group size, since a row group cannot be split across tasks.
            writer = df.write.mode("append").option(
                "parquet.block.size", BYTES_PER_TASK // 2
            )
            writer.parquet(f"{source_dir}/{table}", compression="zstd")
            streams.append(read_feed(df.sparkSession, f"{source_dir}/{table}", table))
        job(*streams).awaitTermination()
