"""Train and apply user-defined models per partition. Artefacts are treated as opaque strings.

User functions receive a partition's data rows as an iterator of pandas DataFrames, so a task can
stream a partition of any size without loading all of it into memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.operators.balance import cluster_by, salt_hot_keys
from panelcast.operators.custom import GroupLogic, iter_pandas_frames, conform_batches
from panelcast.operators.grouped import map_group_streams

TRAINED_MODEL_SCHEMA = "partition_id string, num_rows bigint, model_artefact string"


@dataclass(frozen=True)
class Trainer:
    """A custom trainer. `fit(chunks)` builds an artefact from a partition's `reads` columns.

    Provide `merge(artefacts)` if artefacts fitted on arbitrary subsets can be combined, so that
    large partitions can be fitted in parallel. `settings` are recorded in the model metadata.
    """

    reads: Sequence[str]
    fit: Callable[[Iterator[pd.DataFrame]], str]
    merge: Callable[[Iterator[str]], str] | None = None
    settings: Mapping[str, str | float] = field(default_factory=dict)


def train_custom_models(df: DataFrame, trainer: Trainer) -> DataFrame:
    """Train a model for each non-null `partition_id` and return them as model table rows."""
    schema = StructType.fromDDL(TRAINED_MODEL_SCHEMA)
    input_cols = list(trainer.reads)
    arrow_schema = to_arrow_schema(schema)

    def make_aggregator(
        artefact_fn: Callable[[Iterator[pa.RecordBatch]], str],
    ) -> Callable:
        def aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = {"num_rows": 0}

            def track_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
                model["partition_id"] = batch["partition_id"][0].as_py()
                model["num_rows"] += int(batch["_rows"].to_numpy().sum())
                return batch

            model["model_artefact"] = artefact_fn(map(track_batch, batches))
            if not isinstance(model["model_artefact"], str):
                raise ValueError("the training logic must return text")
            for remaining_batch in batches:
                track_batch(remaining_batch)
            yield pa.RecordBatch.from_pylist([model], arrow_schema)

        return aggregate

    def fit(batches: Iterator[pa.RecordBatch]) -> str:
        return trainer.fit(
            iter_pandas_frames(batch.select(input_cols) for batch in batches)
        )

    def merge(batches: Iterator[pa.RecordBatch]) -> str:
        return trainer.merge(
            artefact.as_py()
            for batch in batches
            for artefact in batch["model_artefact"]
        )

    partition_keys = shuffle_keys = ["partition_id"]
    df = df.dropna(subset=partition_keys).select(
        *dict.fromkeys([*partition_keys, *input_cols]), F.lit(1).alias("_rows")
    )
    if trainer.merge:
        df, _, shuffle_keys = salt_hot_keys(
            df, df.select(partition_keys), partition_keys
        )
    models_df = map_group_streams(
        cluster_by(df, shuffle_keys), shuffle_keys, make_aggregator(fit), schema
    )
    if shuffle_keys != partition_keys:
        partial_models_df = cluster_by(
            models_df.withColumnRenamed("num_rows", "_rows"), partition_keys
        )
        models_df = map_group_streams(
            partial_models_df, partition_keys, make_aggregator(merge), schema
        )
    settings = F.struct(
        [F.lit(value).alias(name) for name, value in trainer.settings.items()]
    )
    metadata = F.to_json(F.struct("num_rows", settings.alias("hyper_parameters")))
    return models_df.withColumn("partition_metadata", metadata)


def apply_artefacts(
    df: DataFrame,
    models_df: DataFrame,
    apply_fn: GroupLogic,
    schema: str,
    row_by_row: bool = False,
) -> DataFrame:
    """Call `apply_fn(chunks, artefact)` with each `partition_id`'s rows and its single artefact.

    The artefact is None if the partition has none. `apply_fn` returns or yields any number of rows
    matching `schema`, e.g. one per input row for scoring or one per partition for evaluation. Each
    output row is prefixed with the `partition_id` and the model's `trained_rows`.

    If `row_by_row` is set, large partitions are split across multiple tasks and calls.
    """
    result_schema = StructType.fromDDL(schema)
    input_cols = df.columns
    arrow_schema = to_arrow_schema(result_schema)

    def apply_model(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        model = first_batch["_model"][0].as_py() or {"artefact": None, "num_rows": None}
        data = (
            batch.filter(batch["_model"].is_null())
            for batch in chain([first_batch], batches)
        )
        data = (batch.select(input_cols) for batch in data if len(batch))
        if (first_data_batch := next(data, None)) is None:
            return
        prefix_values = [
            first_batch["partition_id"][0],
            pa.scalar(model["num_rows"], pa.int64()),
        ]
        output = apply_fn(
            iter_pandas_frames(chain([first_data_batch], data)), model["artefact"]
        )
        for result in conform_batches(output, arrow_schema):
            values = [
                pa.repeat(value, len(result)) for value in prefix_values
            ] + result.columns
            yield pa.record_batch(
                values, ["partition_id", "trained_rows", *arrow_schema.names]
            )

    model_struct = F.struct(
        F.col("model_artefact").alias("artefact"), "num_rows"
    ).alias("_model")
    lookup_df = models_df.dropna(subset="partition_id").select(
        "partition_id", model_struct
    )
    shuffle_keys = ["partition_id"]
    if row_by_row:
        df, lookup_df, shuffle_keys = salt_hot_keys(df, lookup_df, shuffle_keys)
    combined_df = cluster_by(
        df.unionByName(lookup_df, allowMissingColumns=True), shuffle_keys
    )
    output_schema = StructType.fromDDL(
        f"partition_id string, trained_rows bigint, {schema}"
    )
    # Sort each model row ahead of its data rows.
    return map_group_streams(
        combined_df, shuffle_keys, apply_model, output_schema, [F.isnull("_model")]
    )
