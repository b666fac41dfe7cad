"""Tests for syncing landed workbooks to an object store, with fake endpoints, keys and contents."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyarrow import fs

from stationlake.errors import VerificationFailed
from stationlake.landing import sync
from stationlake.landing.zone import meta_path
from stationlake.storage.buckets import Bucket
from stationlake.storage.objects import open_store
from tests.build import data_files, collect_sorted


def populate_folder(folder, contents):
    Path(folder, "2024/3/METEO").mkdir(parents=True)
    for name, content in contents.items():
        Path(folder, f"2024/3/METEO/{name}.xlsx").write_bytes(content)
    return str(folder)


def test_sync_copies_only_new_and_changed_files(spark, tmp_path, root):
    source = populate_folder(
        tmp_path / "source", {"a": b"", "b": b"same", "c": b"new!"}
    )
    before = data_files(
        populate_folder(root, {"b": b"same", "c": b"old!", "d": b"stays"})
    )
    report = collect_sorted(sync.sync_store(spark, source, root))
    assert [row[1:3] for row in report] == [
        ("added", 0),
        ("unchanged", 4),
        ("replaced", 4),
    ]
    assert collect_sorted(spark.read.parquet(meta_path(root, "sync"))) == report
    assert Path(root, "2024/3/METEO/c.xlsx").read_bytes() == b"new!"
    assert {Path(key).stem for key, _ in before.items() & data_files(root).items()} == {
        "b",
        "d",
    }
    assert (
        collect_sorted(sync.sync_store(spark, source, root), "action")
        == [("unchanged",)] * 3
    )


def test_sync_fails_verification_when_file_is_not_copied(
    spark, tmp_path, root, monkeypatch
):
    monkeypatch.setattr(sync, "copy_files", Mock())
    with pytest.raises(VerificationFailed):
        sync.sync_store(spark, populate_folder(tmp_path / "source", {"a": b"x"}), root)


@pytest.mark.parametrize(
    ("endpoint", "scheme"),
    [
        ("https://store:9000", "https"),
        ("http://store:9000/", "http"),
        ("store:9000", "http"),
    ],
)
def test_object_store_uses_spark_s3a_config(spark, monkeypatch, endpoint, scheme):
    session = spark.newSession()
    mock_s3_filesystem = Mock()
    monkeypatch.setattr(fs, "S3FileSystem", mock_s3_filesystem)
    session.conf.set("fs.s3a.endpoint", "general:9000")
    root = Bucket(endpoint, "user", "not-a-secret", "landing").mount(session)

    assert open_store(session, f"{root}/workbooks").root == "landing/workbooks"
    assert mock_s3_filesystem.call_args.kwargs == {
        "endpoint_override": "store:9000",
        "scheme": scheme,
        "access_key": "user",
        "secret_key": "not-a-secret",
        "allow_bucket_creation": True,
    }
    open_store(session, "s3a://another")
    assert mock_s3_filesystem.call_args.kwargs["endpoint_override"] == "general:9000"
    assert "secret_key" not in mock_s3_filesystem.call_args.kwargs
