"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def generate_unique_name() -> str:
    """Generate a unique name, prefixed with a UTC timestamp to make directories easier to browse."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def write_json(spark: SparkSession, path: str, record: dict) -> None:
    """Write a JSON file atomically. An existing file is never overwritten."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{generate_unique_name()}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(record, indent=2).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another run")


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


class Journal:
    """An append-only log of versioned JSON entries in ``folder/_journal``. The latest defines the current state.

    Jobs write data to new paths and then commit an entry. Nothing is overwritten, so an interruption at any
    point leaves the previous commit's data intact. Only one writer per directory is supported at a time.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = f"{folder}/_journal"
        names = [
            name
            for name in list_directory(spark, self._folder)
            if name.endswith(".json")
        ]
        self._length = int(names[-1].removesuffix(".json")) if names else 0

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"

    def last(self) -> dict | None:
        """Return the latest entry, or None if the log is empty."""
        return (
            read_json(self._spark, self._path(self._length)) if self._length else None
        )

    def superseded(self) -> list[str]:
        """Return relative paths of releases and table parts referenced by earlier entries but not by the latest."""

        def paths(version: int) -> set[str]:
            entry = read_json(self._spark, self._path(version))
            parts = (
                part
                for table in entry.get("tables", {}).values()
                for part in table["parts"]
            )
            return {
                entry.get("run_id"),
                *(part[key] for part in parts for key in ("rows", "replaces")),
            } - {None}

        return (
            sorted(
                set().union(*map(paths, range(1, self._length))) - paths(self._length)
            )
            if self._length
            else []
        )

    def append(self, entry: dict) -> None:
        """Commit an entry as the next version."""
        write_json(self._spark, self._path(self._length + 1), entry)
        self._length += 1
