"""Read and write whole files by object key on executors.

Spark's writers generate their own file names, so this module uses Arrow file systems instead. They
support shared mounts, HDFS, S3 and compatible stores, and Google Cloud Storage.
"""

import hashlib
import math
import posixpath
import shutil
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, lit, raise_error
from pyspark.sql.pandas.types import from_arrow_type

from stationlake.operators.layout import repartition_by_key
from stationlake.session import register_module_by_value
from stationlake.storage.buckets import arrow_options
from stationlake.storage.folders import Folder

register_module_by_value(__name__)

_CHUNK_BYTES = 1 << 20
_DIGEST_TYPE = pa.struct(
    {"n_bytes": pa.int64(), "md5": pa.string(), "sha256": pa.string()}
)


@dataclass(frozen=True)
class ObjectStore:
    """Key-based access to the files under a root. Cheap to serialize in a task closure."""

    files: fs.FileSystem
    root: str

    def path(self, key: str) -> str:
        if {"", ".", ".."} & set(key.split("/")):
            raise ValueError(f"{key!r} is not a key below the root")
        return f"{self.root}/{key}"

    def open(self, key: str) -> pa.NativeFile:
        return self.files.open_input_file(self.path(key))

    def summary(self, key: str) -> tuple[int, str, str] | None:
        """Return a file's size, MD5 and SHA-256, or None if it does not exist."""
        size = 0
        digests = (hashlib.md5(), hashlib.sha256())
        try:
            stream = self.open(key)
        except FileNotFoundError:
            return None
        with stream:
            while chunk := stream.read(_CHUNK_BYTES):
                size += len(chunk)
                for digest in digests:
                    digest.update(chunk)
        return size, *(digest.hexdigest() for digest in digests)

    def entries(self, prefix: str) -> list[str]:
        """List non-hidden keys directly under a prefix. Non-root directory keys end in a slash."""
        file_infos = self.files.get_file_info(
            fs.FileSelector(f"{self.root}/{prefix}".rstrip("/"))
        )
        visible_infos = (
            info for info in file_infos if not info.base_name.startswith(("_", "."))
        )
        return [
            prefix + info.base_name + "/" * (not info.is_file) for info in visible_infos
        ]

    def walk(self, keys: list[str], depth: float = math.inf) -> list[str]:
        """Recursively expand directory keys into their entries, up to ``depth`` levels."""
        while depth and any(key.endswith("/") for key in keys):
            keys = [
                e
                for key in keys
                for e in (self.entries(key) if key.endswith("/") else [key])
            ]
            depth -= 1
        return keys

    @contextmanager
    def replace(self, key: str) -> Iterator[pa.NativeFile]:
        """Write to a hidden temporary file and rename it to ``key`` once the write succeeds."""
        target_path = self.path(key)
        temp_path = f"{posixpath.dirname(target_path)}/.{uuid4().hex}.partial"
        self.files.create_dir(posixpath.dirname(target_path))
        stream = self.files.open_output_stream(temp_path, compression=None)
        try:
            with stream:
                yield stream
        except BaseException:
            self.files.delete_file(temp_path)
            raise
        self.files.move(temp_path, target_path)


def open_store(spark: SparkSession, root: str, create: bool = True) -> ObjectStore:
    """Open a store using Spark's path resolution and settings, optionally creating its root."""
    uri = root if root.startswith("s3a://") else Folder(spark, root).uri
    scheme, _, path = uri.partition(":")
    if scheme == "s3a":
        options = arrow_options(spark, bucket=path.split("/")[2])
        store = ObjectStore(
            fs.S3FileSystem(**options, allow_bucket_creation=True), path.strip("/")
        )
    elif scheme == "file":
        store = ObjectStore(fs.LocalFileSystem(), path)
    else:
        store = ObjectStore(*fs.FileSystem.from_uri(uri))
    if create:
        store.files.create_dir(store.root)
    return store


def list_keys(spark: SparkSession, root: str) -> DataFrame:
    """List the ``landing_key`` of every non-hidden file, including empty files.

    The listing is distributed across tasks by month directory.
    """
    store = open_store(spark, root, create=False)
    prefixes = pa.array(store.walk(store.entries(""), depth=1), pa.string())

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key in batch["landing_key"].to_pylist():
                yield pa.record_batch(
                    {"landing_key": pa.array(store.walk([key]), pa.string())}
                )

    prefixes_df = repartition_by_key(
        spark.createDataFrame(pa.table({"landing_key": prefixes})), ["landing_key"]
    )
    return prefixes_df.mapInArrow(list_files, prefixes_df.schema)


def copy_files(keys_df: DataFrame, source: str, target: str) -> None:
    """Copy the file at each row's ``landing_key`` from one root to another."""
    src_store, dst_store = (
        open_store(keys_df.sparkSession, root) for root in (source, target)
    )

    def copy_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key in batch["landing_key"].to_pylist():
                with src_store.open(key) as src_stream, dst_store.replace(
                    key
                ) as dst_stream:
                    shutil.copyfileobj(src_stream, dst_stream, _CHUNK_BYTES)
            yield batch

    copied_df = keys_df.select("landing_key").mapInArrow(
        copy_batches, "landing_key string"
    )
    copied_df.write.format("noop").mode("append").save()


def put_files(files_df: DataFrame, root: str) -> None:
    """Write each row's ``content`` to its ``landing_key``. Keys must be unique."""
    store = open_store(files_df.sparkSession, root)

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, content in zip(batch["landing_key"], batch["content"]):
                with store.replace(key.as_py()) as stream:
                    stream.write(content.as_py())
            yield batch.select(["landing_key"])

    written_df = files_df.select("landing_key", "content").mapInArrow(
        put, "landing_key string"
    )
    written_df.write.format("noop").mode("append").save()


def with_summary(keys_df: DataFrame, root: str, name: str) -> DataFrame:
    """Add a struct column with the size and digests of each row's file, or null if it is missing.

    The ``binaryFile`` source is not used because it skips empty files and does not report missing
    ones.
    """
    store = open_store(keys_df.sparkSession, root)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summaries = list(map(store.summary, batch["landing_key"].to_pylist()))
            yield batch.append_column(name, pa.array(summaries, _DIGEST_TYPE))

    schema = keys_df.withColumn(
        name, lit(None).cast(from_arrow_type(_DIGEST_TYPE))
    ).schema
    return keys_df.mapInArrow(summarize, schema)


def with_digests(keys_df: DataFrame, root: str) -> DataFrame:
    """Add ``n_bytes`` and ``md5`` of the file at each row's ``landing_key``, which must exist."""
    summary = coalesce("file", raise_error(concat(lit("no file at "), "landing_key")))
    summary_df = with_summary(
        repartition_by_key(keys_df, ["landing_key"]), root, "file"
    )
    return summary_df.withColumn("file", summary).select(
        *keys_df.columns, "file.n_bytes", "file.md5"
    )
