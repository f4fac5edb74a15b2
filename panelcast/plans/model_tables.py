"""Model and prediction tables maintained by the modelling jobs."""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.models.settings import ModelSpec
from panelcast.sources.merging import UpsertTable, MergeTable
from panelcast.sources.schemas import PARTITION_MODELS
from panelcast.sources.tables import PartitionedTable

MODEL_KEY = ["model_version", "partition_id"]


class ModelStore(MergeTable):
    """Table of one model per partition and version. Writing a version does not affect others."""

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target, PARTITION_MODELS, "model_version")

    def load(self, version: str) -> DataFrame:
        """Read the models for `version` without scanning other versions' files."""
        return self.read([version])

    def save(self, models: DataFrame, version: str) -> DataFrame:
        """Overwrite all models for `version` and read them back."""
        self.replace(self._as_version(models, version), [version])
        return self.load(version)

    def upsert(self, models: DataFrame, version: str) -> DataFrame:
        """Upsert models into `version` by `partition_id` and return the updated version."""

        def merge_by_partition(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return existing.join(updates, "partition_id", "left_anti").unionByName(
                updates
            )

        updates = _validate_unique_partitions(self._as_version(models, version))
        self.merge(uuid.uuid4().hex, updates, merge_by_partition, [version])
        return self.load(version)

    def append(self, rows: DataFrame) -> None:
        """Append models, raising ValueError if a (version, partition) key would be duplicated."""
        self.recover()
        _validate_unique_partitions(
            self.read().select(MODEL_KEY).union(self._typed(rows).select(MODEL_KEY))
        )
        super().append(rows)

    def replace(self, rows: DataFrame, slices: Collection[str]) -> int:
        return super().replace(_validate_unique_partitions(rows), slices)

    def _as_version(self, models: DataFrame, version: str) -> DataFrame:
        return models.withColumn("model_version", F.lit(version)).select(
            self.schema.names
        )


def _validate_unique_partitions(models: DataFrame) -> DataFrame:
    counts = models.groupBy(MODEL_KEY).count()
    if violation := counts.filter(
        (F.col("count") > 1) | F.isnull("partition_id")
    ).first():
        raise ValueError(
            f"version {violation.model_version!r} cannot hold {violation['count']} models"
            f" for partition {violation.partition_id!r}"
        )
    return models


class PredictionStore(PartitionedTable):
    """Table of predictions from all scoring jobs, partitioned by job id."""

    def __init__(
        self, spark: SparkSession, target: str, spec: ModelSpec, id_type: str = "bigint"
    ):
        schema = f"job_id string, {spec.id_column} {id_type}, {spec.label} int, json_report string"
        super().__init__(spark, target, schema, "job_id")


class CurrentPredictions(UpsertTable):
    """Table of the latest prediction per id by job start time, breaking ties by highest job id."""

    def __init__(
        self, spark: SparkSession, path: str, spec: ModelSpec, id_type: str = "bigint"
    ):
        schema = (
            f"{spec.id_column} {id_type}, job_id string, model_version string, {spec.label} int, "
            "started_at timestamp_ntz"
        )
        precedence = ["started_at", "job_id", spec.label]
        super().__init__(spark, path, schema, [spec.id_column], precedence)
