"""Stored tables as a folder of versions, so that a write never touches what readers see.

Every write goes to a new version folder. It counts once Spark has committed it,
which its `_SUCCESS` file shows; the latest committed version is the table. A write
that fails or stops midway leaves the previous version in place, and running it
again simply adds the next one. Old versions are kept: delete them once no reader
needs them. All paths are asked through Hadoop's file systems, so the
folder can lie on any storage that Spark reads.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession

VERSION = "version="


def path_exists(spark: SparkSession, location: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def _folders(spark: SparkSession, location: str) -> list[str]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return []
    return sorted(s.getPath().getName() for s in files.listStatus(path) if s.isDirectory())


def _committed(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def _number(folder: str, prefix: str) -> int:
    return int(folder.removeprefix(prefix).partition("-")[0])


def next_version(spark: SparkSession, location: str) -> str:
    """A new folder for the next write, after every earlier one, committed or not."""
    root = location.rstrip("/")
    last = max((_number(v, VERSION) for v in _folders(spark, root) if v.startswith(VERSION)), default=0)
    return f"{root}/{VERSION}{last + 1:010d}"


def own_version(spark: SparkSession, location: str) -> str:
    """Like `next_version`, but no other writer gets the same folder, even at the same moment.

    For tables that readers find through the catalog, since two such folders may share a number.
    """
    return f"{next_version(spark, location)}-{uuid.uuid4().hex[:12]}"


def partition_folders(spark: SparkSession, folder: str, column: str) -> dict[str, str]:
    """The folder of each value of the partition `column` below `folder`."""
    return {unquote(name.partition("=")[2]): f"{folder}/{name}" for name in _folders(spark, folder) if name.startswith(f"{column}=")}


def latest_partitions(spark: SparkSession, location: str, column: str, last: int | None = None) -> dict[str, str]:
    """For each value of the partition `column`, its folder in the latest version that has it, up to version `last`."""
    latest: dict[str, str] = {}
    for number, version in committed_numbers(spark, location, VERSION).items():
        if last is not None and number > last:
            break
        latest |= partition_folders(spark, version, column)
    return latest


def committed_numbers(spark: SparkSession, location: str, prefix: str) -> dict[int, str]:
    """Committed folders of `location` named `prefix` and a number, lowest number first."""
    root = location.rstrip("/")
    found = {_number(name, prefix): f"{root}/{name}" for name in _folders(spark, root) if name.startswith(prefix)}
    return {number: path for number, path in sorted(found.items()) if _committed(spark, path)}
