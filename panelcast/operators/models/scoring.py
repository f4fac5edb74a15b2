"""Score each row with the model trained for its partition."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from panelcast.limits import BROADCAST_BYTES
from panelcast.operators.balance import (
    cluster_by,
    repartition_small_input,
    salt_hot_keys,
)
from panelcast.operators.models.artefacts import (
    collect_transform_expressions,
    filter_usable_models,
    with_feature_sources,
)
from panelcast.operators.models.forest import Forest
from panelcast.sources.schemas import FEATURES
from panelcast.sources.scratch import materialize


def probability() -> Column:
    """Return the probability of class 1, the sigmoid of the `margin` column."""
    return 1 / (1 + F.exp(-F.col("margin")))


def predicted_class(margin: Column | None = None) -> Column:
    """Return 1 if the margin (default: column `margin`) is positive, else 0; null if it is null."""
    return ((F.col("margin") if margin is None else margin) > 0).cast("int")


class Scorer:
    """Scores each row with the `model_artefact` that matches it on the `by` columns.

    If `versions` is given, each row is scored with every listed `model_version` in a single pass.
    A model's stored transform is applied before scoring.

    Artefacts are parsed once, and their total size determines the strategy. Small artefacts are
    broadcast, so rows need no shuffle by key. Otherwise rows and models are co-partitioned, with
    hot keys salted across several tasks. Both strategies stream rows in batches instead of loading
    a whole partition into memory.
    """

    def __init__(
        self,
        models: DataFrame,
        features: Sequence[str] = FEATURES,
        by: Sequence[str] = ("partition_id",),
        versions: Sequence[str | int] = (),
    ):
        self._features = list(features)
        self._versions = list(versions)
        self._key = (
            F.to_json(F.struct(*by)) if len(by) > 1 else F.col(*by).cast("string")
        )
        # Model names have the form "<1-based version position>:<key>".
        self._places = [
            str(self._versions.index(version) + 1) for version in versions
        ] or ["1"]
        version_position = F.lit(1)
        if versions:
            models = models.filter(F.col("model_version").isin(self._versions))
            version_position = F.array_position(
                F.lit(self._versions), F.col("model_version")
            )
        self._models = filter_usable_models(models, features).select(
            self._key.alias("_key"),
            F.concat(version_position.cast("string"), F.lit(":"), self._key).alias(
                "_name"
            ),
            F.col("model").alias("_model"),
        )
        total_bytes = F.zeroifnull(F.sum(F.octet_length("model_artefact")))
        total_bytes, self._expressions = models.agg(
            total_bytes, collect_transform_expressions()
        ).first()
        self._sources = [*features, *self._expressions]
        self._shared = None
        if total_bytes <= BROADCAST_BYTES.of(models):
            _, model_names, parsed_models = (
                column.combine_chunks() for column in self._models.toArrow().columns
            )
            forest = Forest.of(model_names, parsed_models, self._sources)
            self._shared = models.sparkSession.sparkContext.broadcast(tuple(forest))
        else:
            self._models = materialize(self._models).rows

    def add_margin(
        self, df: DataFrame, keep_cols: Sequence[str] | None = None
    ) -> DataFrame:
        """Add a `margin` column from each row's model; null if there is no usable model.

        Only the input columns in `keep_cols` are retained (default: all). If `versions` was given,
        each input row produces one output row per `model_version`.
        """
        scored_df = self.add_margins(df, keep_cols)
        if not self._versions:
            return scored_df.withColumn("margin", F.col("margins")[0]).drop("margins")
        version_margins = F.explode(F.map_from_arrays(F.lit(self._versions), "margins"))
        exploded_df = scored_df.drop("model_version").select(
            "*", version_margins.alias("model_version", "margin")
        )
        return exploded_df.drop("margins")

    def add_margins(
        self, df: DataFrame, keep_cols: Sequence[str] | None = None
    ) -> DataFrame:
        """Like `add_margin`, but return the margins of all versions in one `margins` array."""
        keep_cols = list(df.columns if keep_cols is None else keep_cols)
        broadcast_forest = self._shared
        version_positions = self._places
        margins_schema = StructType(
            [StructField(str(i), DoubleType()) for i in range(len(version_positions))]
        )
        input_df = with_feature_sources(df, self._features, self._expressions).select(
            *keep_cols, self._key.alias("_key"), "_sources"
        )
        if broadcast_forest is None:
            scored_df = self._score_shuffled(input_df, keep_cols, margins_schema)
        else:

            def score(keys: pa.Array, sources: pa.Array) -> pa.Array:
                return _compute_margins(
                    Forest(*broadcast_forest.value), version_positions, keys, sources
                )

            # Mark as nondeterministic so a downstream margin filter does not run the UDF twice.
            score_udf = F.arrow_udf(score, margins_schema).asNondeterministic()
            scored_df = repartition_small_input(input_df).select(
                *keep_cols, score_udf("_key", "_sources").alias("margins")
            )
        return scored_df.select(*keep_cols, F.array("margins.*").alias("margins"))

    def _score_shuffled(
        self, input_df: DataFrame, keep_cols: list[str], margins_schema: StructType
    ) -> DataFrame:
        sources = self._sources
        version_positions = self._places

        def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            last_models: list[pa.RecordBatch] = []
            for batch in batches:
                models = pa.concat_batches(
                    [*last_models, batch.filter(batch["_model"].is_valid())]
                )
                last_models = [models[-len(version_positions) :]]
                forest = Forest.of(models["_name"], models["_model"], sources)
                data = batch.filter(batch["_model"].is_null())
                margins = _compute_margins(
                    forest, version_positions, data["_key"], data["_sources"]
                )
                yield data.select(keep_cols).append_column("margins", margins)

        # Counting key frequencies scans only the key columns.
        salted_df, replicated_models_df, join_keys = salt_hot_keys(
            input_df, self._models, ["_key"]
        )
        schema = StructType(
            [*input_df.select(keep_cols).schema, StructField("margins", margins_schema)]
        )
        return (
            cluster_by(
                salted_df.unionByName(replicated_models_df, allowMissingColumns=True),
                join_keys,
            )
            # Sort each key's models immediately before its data rows.
            .sortWithinPartitions(*join_keys, F.isnull("_model")).mapInArrow(
                score, schema
            )
        )


def _compute_margins(
    forest: Forest, version_positions: list[str], keys: pa.Array, sources: pa.Array
) -> pa.Array:
    """Return a struct array with each row's margin for every model version."""
    model_names = [
        pc.binary_join_element_wise(position, keys.cast(pa.string()), ":")
        for position in version_positions
    ]
    return pc.make_struct(
        *[forest.margins(name, sources.flatten()) for name in model_names]
    )
