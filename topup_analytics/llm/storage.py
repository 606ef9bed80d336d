"""Intermediate tables in the shared folder, and files that tasks write there themselves."""

from __future__ import annotations

import posixpath
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from topup_analytics.runtime import new_run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to a new folder under ``spark.checkpoint.dir`` and read back.

    It cuts the lineage: what reads the result needs no executor that took part in making it.
    """
    path = new_run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or URI (file, hdfs, s3a, gs)."""
    if "://" not in uri and not uri.startswith("file:"):
        return fs.LocalFileSystem(), uri
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class NewFile:
    """A file that appears under its name only when complete.

    Several attempts of one task may write the same name; each writes its own
    temporary file, and the last complete one stays.
    """

    def __init__(self, folder: str, name: str):
        self._store, root = open_store(folder)
        self._store.create_dir(root, recursive=True)
        self._final = posixpath.join(root, name)
        self._partial = posixpath.join(root, f"_{name}.{uuid.uuid4().hex}")
        self._stream = self._store.open_output_stream(self._partial)

    def write(self, data) -> None:
        self._stream.write(data)

    def publish(self) -> None:
        self._stream.close()
        self._store.move(self._partial, self._final)
