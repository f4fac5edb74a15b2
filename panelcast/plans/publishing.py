"""The published forecast table, partitioned by budget case."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.forecast.panel import (
    RENEWAL_MEASURES,
    REQUIRED_FLAGS,
    Measures,
)
from panelcast.sources.schemas import PUBLISHED_MEASURES, SERIES_KEY_COLUMNS
from panelcast.sources.sizing import use_small_partitions
from panelcast.sources.tables import PartitionedTable


class PublishedForecasts(PartitionedTable):
    """Table of forecast renewal units per budget case, series and month."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        key_schema: str = SERIES_KEY_COLUMNS,
        unit_type: str = "bigint",
    ):
        schema = f"{key_schema}, {PUBLISHED_MEASURES.format(unit_type=unit_type)}"
        super().__init__(spark, target, schema, "budget_case")

    @classmethod
    def for_source(
        cls,
        source: DataFrame,
        target: str,
        keys: Sequence[str],
        measures: Measures = RENEWAL_MEASURES,
    ) -> PublishedForecasts:
        """Return a table with key and unit column types inferred from `source`."""
        units = measures.units(source, keys)
        key_schema = units.select(*keys).schema.toNullable().toDDL()
        return cls(
            source.sparkSession,
            target,
            key_schema,
            dict(units.dtypes)["expiration_units"],
        )

    @property
    def keys(self) -> list[str]:
        """Names of the columns that identify a series."""
        return self.schema.names[: self.schema.names.index("renewal_month")]

    def take_over(self, legacy_df: DataFrame) -> None:
        """Append rows from a legacy table that has no `model_name` column."""
        with use_small_partitions(legacy_df):
            self.append(legacy_df.withColumn("model_name", F.lit(None)))

    def publish(
        self,
        volumes: DataFrame,
        cases: Collection[int],
        run_time: datetime | None = None,
    ) -> int:
        """Overwrite the partitions for `cases` with `volumes`, using a single UTC run timestamp."""
        run_time = run_time or datetime.now(UTC)
        if run_time.tzinfo:
            run_time = run_time.astimezone(UTC).replace(tzinfo=None)
        metadata_columns = {
            flag: F.lit(value) for flag, value in REQUIRED_FLAGS.items()
        }
        metadata_columns["run_date"] = F.lit(run_time.isoformat()).cast("timestamp_ntz")
        return self.replace(volumes.withColumns(metadata_columns), cases)

    def retire(self, requested_cases: DataFrame) -> list[int]:
        """Delete the rows of budget cases missing from `requested_cases` and return those case ids.

        Other cases' files are not modified. If interrupted, rerun to delete the remaining cases.
        """
        existing_cases = self.read().select("budget_case").distinct()
        obsolete_cases = existing_cases.join(
            requested_cases, "budget_case", "left_anti"
        )
        obsolete_ids = sorted(case for (case,) in obsolete_cases.collect())
        self.clear(obsolete_ids)
        return obsolete_ids
