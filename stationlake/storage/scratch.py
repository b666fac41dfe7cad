"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stationlake.session import settings
from stationlake.storage.folders import Folder

Materializer = Callable[[DataFrame], DataFrame]

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_LOW_RESOURCE_SETTINGS = {
    # Shuffle files are no longer needed once a result is written, so let Spark clean them up.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python is held in several copies, all outside the executor heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8000000",
}
_temp_materializer: ContextVar[Materializer | None] = ContextVar(
    "keep_briefly", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the shared ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="stationlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def unique_run_path(spark: SparkSession, name: str) -> str:
    """Return a path in shared storage that is unique to this run."""
    return f"{shared_folder(spark)}/stationlake/{name}-{uuid4().hex}"


def write_checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    if materialize := _temp_materializer.get():
        return materialize(rows)
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Materialize a DataFrame as a compressed Parquet table in shared storage.

    Unlike a checkpoint, this evaluates the DataFrame only once and supports column pruning.
    """
    return _write_and_read(rows, unique_run_path(rows.sparkSession, name))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like :func:`stored` whose tables are deleted on successful exit."""
    folder = Folder(spark, f"{shared_folder(spark)}/stationlake")
    with folder.staging_area() as staging_dir:
        yield lambda rows: _write_and_read(
            rows, f"{folder.uri}/{staging_dir}/{uuid4().hex}"
        )


@contextmanager
def temporary_checkpoints(spark: SparkSession) -> Iterator[None]:
    """Scope :func:`write_checkpoint` output to a block so long-running jobs don't accumulate it."""
    with temporary_tables(spark) as materialize:
        token = _temp_materializer.set(materialize)
        try:
            yield
        finally:
            _temp_materializer.reset(token)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    with settings(rows.sparkSession, _LOW_RESOURCE_SETTINGS):
        rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse by several writes in a block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
