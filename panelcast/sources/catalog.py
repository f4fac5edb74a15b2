"""Register a partitioned Parquet directory as a catalog table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class CatalogEntry:
    """A catalog table partitioned by the last column of `schema`. `name` may include a database."""

    spark: SparkSession
    name: str
    schema: StructType

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def location(self) -> str:
        """Return the table location, creating the table if it does not exist.

        Raises FileExistsError if an existing table has a different schema, partitioning or format.
        """
        partition_col = self.schema.names[-1]
        table_ddl = (
            f"({self.schema.toDDL()}) USING parquet PARTITIONED BY (`{partition_col}`)"
        )
        self._run(f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) {table_ddl}")
        details = {
            key: value
            for key, value, _ in self._run("DESC EXTENDED IDENTIFIER(:name)").collect()
        }
        columns = self.spark.catalog.listColumns(self.name)
        actual = {
            (column.name.lower(), column.dataType, column.isPartition)
            for column in columns
        }
        expected = {
            (f.name.lower(), f.dataType.simpleString(), f.name == partition_col)
            for f in self.schema
        }
        if actual != expected or details.get("Provider", "").lower() != "parquet":
            raise FileExistsError(f"table {self.name} exists, but is not {table_ddl}")
        return details["Location"]

    def refresh(self) -> None:
        """Register new partitions and invalidate the cached file listing."""
        self.spark.catalog.recoverPartitions(self.name)
        self.spark.catalog.refreshTable(self.name)

    def _run(self, statement: str) -> DataFrame:
        return self.spark.sql(statement, args={"name": self.name})
