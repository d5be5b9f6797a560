"""File utilities for any Hadoop-compatible file system that the Spark session uses."""

import json
import re
from contextlib import closing
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted, qualified paths under ``directory`` that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(
        spark, f"{_escape_glob(directory)}/{pattern}"
    )
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a new, small JSON file to a temporary path and rename it once it is complete."""
    file_system, temp_path = resolve_hadoop_path(spark, f"{path}.unfinished")
    with closing(file_system.create(temp_path)) as stream:
        stream.write(json.dumps(value).encode())
    if not file_system.rename(temp_path, resolve_hadoop_path(spark, path)[1]):
        raise OSError(f"cannot write {path}")


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a streaming DataFrame."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    pattern = _escape_glob(path)
    if file_system.isFile(hadoop_path):
        # The file source accepts only directories and globs, so match a single file with a glob.
        parent, _, file_name = _escape_glob(qualified_path(spark, path)).rpartition("/")
        pattern = f"{parent}/{{{file_name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark skips files more than a week older than the newest one seen.
    return reader.option("maxFileAge", "36500d").parquet(pattern)


def _escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
