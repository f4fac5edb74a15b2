"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path for `path`, using the session's configuration."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def literal(path: str) -> str:
    """Escape glob characters in `path`. Spark's readers expand globs, but its writers do not."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _glob(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = resolve_hadoop_path(spark, f"{literal(folder)}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def count_glob_matches(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the entries in `folder` that match a glob pattern."""
    return len(_glob(spark, folder, pattern))


def list_name_suffixes(
    spark: SparkSession, folder: str, prefix: str, within: str = "."
) -> list[str]:
    """Return the sorted entry names that start with `prefix`, with the prefix removed.

    Searches `folder`, or its subdirectories matching the `within` glob.
    """
    statuses = _glob(spark, folder, f"{within}/{prefix}*")
    return sorted(
        status.getPath().getName().removeprefix(prefix) for status in statuses
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Its name holds all its data, so it is never partly written."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, True).close()


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file under `path` is added, removed or rewritten."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    digest_expr = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    file_count, digest = files_df.agg(F.count("*"), digest_expr).first()
    return f"{file_count}:{digest}"
