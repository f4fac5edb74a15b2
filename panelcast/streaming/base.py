"""Base class for streaming jobs, providing file sources, checkpointing and table replay."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast.session import using_settings
from panelcast.sources import schemas
from panelcast.sources.scratch import materialize, scratch_scope

# Maps each file source table to its schema and a numeric expression that orders its rows for replay.
STREAM_SOURCE_TABLES = {
    "renewal_facts": (schemas.RENEWAL_FACTS, "unix_timestamp(loaded_at)"),
    "forecaster_returns": (schemas.FORECASTER_RETURNS, "return_id"),
    "patient_features": (schemas.PATIENT_FEATURES, "unix_timestamp(recorded_at)"),
    "patient_diagnoses": (schemas.PATIENT_DIAGNOSES, "unix_timestamp(diagnosed_at)"),
}

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 10_000

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Keep state off-heap and checkpoint only its changelog, unless the session overrides this.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Streams Parquet files from `inbox/<table>` and maintains a result in `folder`.

    The checkpoint is stored alongside the result. Spark may reprocess a micro-batch after a
    restart, so `_store` must be idempotent for a given batch ID.

    Spark commits streaming state as a side effect of computing a micro-batch. When `keeps_state`
    is set, each batch is therefore fully materialized once, regardless of how `_store` uses it.
    """

    output_mode = "append"
    keeps_state = False

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        self.spark = spark
        self.inbox = inbox
        self.folder = folder

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    @abstractmethod
    def _stream(self) -> DataFrame:
        """Build the streaming DataFrame to write."""

    @abstractmethod
    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored result."""

    def start(
        self, every: str | None = None, state_partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes', or `availableNow` if unset.

        `state_partitions` is fixed on the first start and defaults to the session's number of
        shuffle partitions. Each partition writes files in every batch, so one per core is enough.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self._store(
                    materialize(batch_df).rows if self.keeps_state else batch_df,
                    batch_id,
                )

        writer = (
            self._stream()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(process_batch)
        )
        conf = self.spark.conf
        settings = {
            name: conf.get(name, default)
            for name, default in STATE_STORE_DEFAULTS.items()
        }
        settings[SHUFFLE_PARTITIONS_KEY] = state_partitions or conf.get(
            SHUFFLE_PARTITIONS_KEY
        )
        # A streaming query copies the session configuration when it starts.
        with using_settings(self.spark, settings):
            return writer.start()

    def catch_up(self, state_partitions: int | None = None) -> None:
        """Process all available input, then stop."""
        self.start(state_partitions=state_partitions).awaitTermination()

    def replay(
        self, tables: Mapping[str, DataFrame], num_batches: int = 2
    ) -> DataFrame:
        """Replay tables through `inbox`, earliest rows first, restarting the query per batch."""
        batched_tables = {
            name: _assign_batches(name, df, num_batches) for name, df in tables.items()
        }
        for batch_index in range(num_batches):
            for name, df in batched_tables.items():
                batch_df = df.filter(F.col("delivery") == batch_index).drop("delivery")
                batch_df.write.mode("append").parquet(f"{self.inbox}/{name}")
            self.catch_up(
                self.spark.sparkContext.defaultParallelism if self.keeps_state else None
            )
        return self.read()

    def _arrivals(self, table_name: str) -> DataFrame:
        schema, _ = STREAM_SOURCE_TABLES[table_name]
        reader = self.spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", FILES_PER_BATCH
        )
        return reader.parquet(f"{self.inbox}/{table_name}")


def _assign_batches(table_name: str, df: DataFrame, num_batches: int) -> DataFrame:
    """Add a zero-based `delivery` column that splits the rows into batches of roughly equal size."""
    order_expr = F.expr(STREAM_SOURCE_TABLES[table_name][1])
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = df.select(order_expr.alias("turn")).approxQuantile(
        "turn", probabilities, 0.01
    )
    exceeds_boundary = [
        F.when(order_expr > boundary, 1).otherwise(0) for boundary in boundaries
    ]
    return df.withColumn("delivery", sum(exceeds_boundary, F.lit(0)))
