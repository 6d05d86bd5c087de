"""Intermediate tables and output files in storage that all machines share.

Everything a job writes half-way goes to the folder that the session names in
``spark.checkpoint.dir``, so a lost executor costs only its unfinished tasks.
Folders made here are deleted when the session's JVM ends.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession, label: str) -> str:
    """Name a new, unused folder in the cluster's shared storage.

    Without ``spark.checkpoint.dir`` a local session gets a temporary folder;
    on a cluster that would be a different disk on every machine, so it is an
    error there.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = "file://" + tempfile.mkdtemp(prefix="run-", dir="/tmp")
        context.setCheckpointDir(root)
    if "://" not in root and not root.startswith("file:"):
        root = "file://" + root
    folder = posixpath.join(root, f"{label}-{uuid.uuid4().hex}")
    path = context._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(context._jsc.hadoopConfiguration()).deleteOnExit(path)
    return folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write df once to shared storage and read it back, which cuts its lineage."""
    return _stored_in(df, shared_folder(df.sparkSession, label))


def _stored_in(df: DataFrame, folder: str) -> DataFrame:
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def stored_meanwhile(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """As stored, but deleted at the end of the block, when what was made from it must be written."""
    folder = shared_folder(df.sparkSession, label)
    try:
        yield _stored_in(df, folder)
    finally:
        context = df.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file address, and the path within it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class OutputFile:
    """A file that appears under its name only when it is complete.

    A repeated or speculative task writes the same bytes under another
    temporary name, and whichever ends last replaces the equal file.
    """

    def __init__(self, folder: str, name: str):
        self._fs, base = file_system(folder)
        self._final = posixpath.join(base, name)
        self._draft = posixpath.join(base, f"_{name}.{uuid.uuid4().hex}")
        self._fs.create_dir(base, recursive=True)
        self._out = self._fs.open_output_stream(self._draft)
        self.size = 0

    def write(self, data: bytes) -> None:
        self._out.write(data)
        self.size += len(data)

    def close(self) -> None:
        self._out.close()
        self._fs.move(self._draft, self._final)
