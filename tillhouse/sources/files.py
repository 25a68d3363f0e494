"""Read and write small metadata files on any file system that Spark writes to."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def join_path(folder: str, *parts: str) -> str:
    return "/".join([str(folder).rstrip("/"), *parts])


def unique_path(parent: str, prefix: str) -> str:
    """Return a new, unique path under ``parent``."""
    return join_path(parent, f"{prefix}-{uuid.uuid4().hex}")


def writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for a new folder. It omits ``_SUCCESS``, since manifests mark completion."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")


class HadoopFileSystem:
    """A wrapper around the Hadoop FileSystem API that uses the session's configuration."""

    def __init__(self, spark: SparkSession):
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._settings = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.isFile(hadoop_path)

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        return list(self.sizes_in(folder))

    def sizes_in(self, folder: str) -> dict[str, int]:
        """Return each file's size in bytes, or an empty dict if the folder does not exist."""
        fs, hadoop_path = self._resolve(folder)
        entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        return dict(
            sorted((entry.getPath().getName(), entry.getLen()) for entry in entries)
        )

    def read_json(self, path: str) -> dict:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, path: str, content: dict) -> None:
        self.publish(path, json.dumps(content, indent=1).encode())

    def publish(self, path: str, content: bytes) -> None:
        """Write a new file atomically. An existing file is never overwritten."""
        fs, hadoop_path = self._resolve(path)
        temp_path = self._path(hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            fs.delete(temp_path, False)
            raise FileExistsError(f"{path} was already written by another job")

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a new folder path under ``parent``, and delete only that folder on exit."""
        folder = unique_path(parent, prefix)
        fs, hadoop_path = self._resolve(folder)
        try:
            yield folder
        finally:
            fs.delete(hadoop_path, True)

    def _resolve(self, path: str):
        hadoop_path = self._path(str(path))
        return hadoop_path.getFileSystem(self._settings), hadoop_path


class ManifestLog:
    """A log of versioned manifests. Writing the next version commits new data."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self._files = HadoopFileSystem(spark)
        self._folder = join_path(root, name)

    def numbers(self) -> list[int]:
        names = self._files.names_in(self._folder)
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def latest_number(self) -> int:
        """Return the latest manifest version, or 0 if there is none."""
        return max(self.numbers(), default=0)

    def read(self, version: int) -> dict:
        return self._files.read_json(self._path(version))

    def publish(self, version: int, content: dict) -> None:
        self._files.publish_json(self._path(version), content)

    def _path(self, version: int) -> str:
        return join_path(self._folder, f"{version:08d}.json")
