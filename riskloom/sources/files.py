"""JSON I/O and path helpers for any Hadoop-compatible file system."""

from __future__ import annotations

import json
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_within(spark: SparkSession, path: str, directory: str) -> bool:
    """Return whether `path` equals or is under `directory`, comparing fully qualified paths."""
    resolved_paths = (
        resolve_hadoop_path(spark, path),
        resolve_hadoop_path(spark, directory),
    )
    qualified_path, qualified_dir = (
        f"{file_system.makeQualified(hadoop_path).toString()}/"
        for file_system, hadoop_path in resolved_paths
    )
    return qualified_path.startswith(qualified_dir)


def write_json(spark: SparkSession, document: Any, path: str) -> None:
    """Write settings or statistics to a single JSON file, overwriting any existing file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(json.dumps(document, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by `write_json`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"There is no file at {path!r}")
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())
