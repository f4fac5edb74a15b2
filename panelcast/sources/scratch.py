"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from panelcast.sources import files
from panelcast.sources.tables import WriteResult, replace_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SCOPE_PROPERTY = "panelcast.scratch.scope"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory that is deleted when the enclosing `scratch_scope` or application exits."""
    scope_dir = spark.sparkContext.getLocalProperty(SCOPE_PROPERTY)
    path = f"{scope_dir or get_shared_dir(spark)}/panelcast-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    if scope_dir is None:
        fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created inside the block when it exits.

    Intended for jobs that persist their results elsewhere, and for streams, which never exit.
    """
    sc = spark.sparkContext
    parent_scope = sc.getLocalProperty(SCOPE_PROPERTY)
    path = create_scratch_dir(spark)
    sc.setLocalProperty(SCOPE_PROPERTY, path)
    try:
        yield
    finally:
        sc.setLocalProperty(SCOPE_PROPERTY, parent_scope)
        fs, hadoop_path = files.resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def materialize(rows: DataFrame, **measures: Column) -> WriteResult:
    """Compute a DataFrame once and truncate its lineage by writing it to a scratch table."""
    return replace_table(
        rows, f"{create_scratch_dir(rows.sparkSession)}/rows", **measures
    )
