"""Tests for table storage, file I/O, databases and the shared workspace."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tallyworks.plans.mail.spam import spam_word_model
from tallyworks.sources.files import read_folder_files, write_files
from tallyworks.workspace import release_staged, ensure_shared_folder, stage
from tests.support.compare import assert_same_rows

MONDAY = date(2024, 12, 30)
TUESDAY = date(2024, 12, 31)


def test_release_staged_deletes_only_staged_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    input_df = spark.read.parquet(str(tmp_path / "given"))
    staged_df = stage(input_df)
    staged_dir = Path(urlparse(staged_df.inputFiles()[0]).path).parent
    release_staged(staged_df, input_df)
    assert not staged_dir.exists() and input_df.count() == 3


def test_read_folder_files_returns_all_files(spark, tmp_path):
    files = {
        "a.pc": b"a",
        "_util.pc": b"b",
        "_gen/deep/b.pc": b"c",
        ".hidden": b"d",
        "empty.pc": b"",
        "x.gz": b"raw",
    }
    for path, content in files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    assert_same_rows(
        read_folder_files(spark, str(tmp_path)).select("file_path", "file_bytes"),
        files.items(),
    )


def test_spam_prior_includes_empty_messages(spark, tmp_path):
    for path, content in {
        "ham/1": "hello there",
        "spam/1": "buy now",
        "spam/2": "",
        "spam/_3": "cheap",
    }.items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_text(content)
    assert (
        spam_word_model(spark, "unused", corpus=str(tmp_path)).first().spam_prior
        == 0.75
    )


def test_write_files_preserves_relative_paths_and_rejects_unsafe_paths(spark, tmp_path):
    unsafe_paths = ["../outside.c", "/root.c", "a/../../b.c", "a//b.c", ""]
    rows = [(path, "注") for path in ["a b/100%.c", "top.c", *unsafe_paths]]
    files_df = spark.createDataFrame(rows, "file_path string, text string")
    target_dir = tmp_path / "new tree"
    assert_same_rows(write_files(files_df, str(target_dir), "gbk"), zip(unsafe_paths))
    written_df = read_folder_files(spark, str(target_dir)).select(
        "file_path", "file_name", "file_bytes"
    )
    assert_same_rows(
        written_df,
        [
            ("a b/100%.c", "100%.c", "注".encode("gbk")),
            ("top.c", "top.c", "注".encode("gbk")),
        ],
    )
    assert list(tmp_path.iterdir()) == [target_dir]


def _make_stub_session(master, checkpoint_dir):
    """Return a stub SparkSession that simulates running on a cluster."""
    dirs = [None]
    spark_context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_folder_requires_configured_checkpoint_dir_on_cluster():
    configured_session = _make_stub_session("yarn", "hdfs:///shared/")
    assert ensure_shared_folder(configured_session) == "hdfs:///shared"
    assert configured_session.sparkContext.getCheckpointDir() == "hdfs:///shared/"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_shared_folder(_make_stub_session("yarn", None))
