"""Model serialisation format: plain JSON, with no pickled objects.

    {"format": 1, "features": [{"name", "shift", "min", "max"}, ...], "base": 0, "trees": [...]}

A feature is scaled to (value + shift - min) / (max - min), or to 0 if max equals min. A tree is a
list of nodes, root first. A node is either {"leaf": number} or a split, {"feature", "threshold",
"yes", "no", "missing"}. "feature" is a feature index. "yes", "no" and "missing" are the indices of
the child to visit when the scaled value is below the threshold, at or above it, or missing.
Children must come after their parent. A row's margin is `base` plus its leaf value from each tree.
Integers may be written as floats, such as 1.0.

Format 2 adds "transform", which maps features to the SQL expressions that compute them. It has a
separate format version so that readers cannot silently ignore it. Spark evaluates those expressions
when the model is used, so a model table requires the same level of trust as a stored view.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.arrays import let
from panelcast.functions.json_objects import parse_object
from panelcast.functions.numbers import is_finite
from panelcast.operators.models.settings import ModelSpec, compute_features
from panelcast.sources.schemas import FEATURES

FORMAT, TRANSFORM_FORMAT = 1, 2
TREES_SCHEMA = (
    "array<array<struct<"
    "leaf: double, feature: int, threshold: double, yes: int, no: int, missing: int>>>"
)
SCALERS_SCHEMA = "array<struct<name: string, shift: double, min: double, max: double>>"
HEADER_SCHEMA = "format double, transform map<string, string>"
ARTEFACT_SCHEMA = f"{HEADER_SCHEMA}, features {SCALERS_SCHEMA}, base double, trees {TREES_SCHEMA.replace('int', 'double')}"


def serialize_artefact(
    spec: ModelSpec, mins: Column, maxs: Column, trees: Column
) -> Column:
    """Serialise fitted trees and feature ranges to JSON. Ranges are in `spec.features` order."""
    scalers = [
        F.struct(
            F.lit(name).alias("name"),
            F.lit(spec.shift(name)).alias("shift"),
            mins[index].alias("min"),
            maxs[index].alias("max"),
        )
        for index, name in enumerate(spec.features)
    ]
    transform = [
        F.lit(expression).alias(name) for name, expression in spec.transform.items()
    ]
    return F.to_json(
        F.struct(
            F.lit(TRANSFORM_FORMAT if transform else FORMAT).alias("format"),
            *([F.struct(transform).alias("transform")] if transform else []),
            F.array(scalers).alias("features"),
            F.lit(0.0).alias("base"),
            trees.alias("trees"),
        )
    )


def parse_artefact(features: Sequence[str] = FEATURES) -> Column:
    """Parse `model_artefact` into a struct, or null if it is not a valid model for `features`.

    Each scaler gets a `source` field: its transform expression, or the feature name if it has none.
    """

    def is_valid_index(value: Column, start: Column | int, end: Column | int) -> Column:
        return (value >= start) & (value < end) & (value % 1 == 0)

    def is_valid_tree(tree: Column) -> Column:
        def is_valid_node(node: Column, index: Column) -> Column:
            children = F.array(node["yes"], node["no"], node["missing"])
            return is_finite(node["leaf"]) | (
                node["leaf"].isNull()
                & is_valid_index(node["feature"], 0, len(features))
                & is_finite(node["threshold"])
                & F.forall(
                    children,
                    lambda child: is_valid_index(child, index + 1, F.size(tree)),
                )
            )

        return (F.size(tree) > 0) & F.forall(
            F.transform(tree, is_valid_node), lambda valid: valid
        )

    def is_valid_scaler(scaler: Column) -> Column:
        return (
            is_finite(scaler["shift"])
            & is_finite(scaler["min"])
            & is_finite(scaler["max"])
        )

    def validate_model(model: Column) -> Column:
        has_transform = (model["format"] == TRANSFORM_FORMAT) & model[
            "transform"
        ].isNotNull()
        is_valid = (
            ((model["format"] == FORMAT) | has_transform)
            & is_finite(model["base"])
            & (F.sort_array(model["features"]["name"]) == F.lit(sorted(features)))
            & F.forall(model["features"], is_valid_scaler)
            & F.forall(model["trees"], is_valid_tree)
        )

        def with_source(scaler: Column) -> Column:
            expression = F.when(
                has_transform, F.try_element_at(model["transform"], scaler["name"])
            )
            return scaler.withField("source", F.coalesce(expression, scaler["name"]))

        scalers = F.transform(model["features"], with_source).alias("features")
        return F.when(
            is_valid, F.struct(scalers, *[model[n].alias(n) for n in ("base", "trees")])
        )

    return let(parse_object(F.col("model_artefact"), ARTEFACT_SCHEMA), validate_model)


def filter_usable_models(
    models_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Keep rows with a valid artefact and add the parsed artefact as the `model` column."""
    # Explode parses each artefact once; Spark would push a filter below the projection and reparse.
    parsed = F.array_compact(F.array(parse_artefact(features)))
    return models_df.withColumn("model", F.explode(parsed))


def collect_transform_expressions() -> Column:
    """Return an aggregate that collects the distinct transform expressions in a model table."""
    expressions = let(
        F.from_json("model_artefact", HEADER_SCHEMA),
        lambda model: F.when(
            model["format"] == TRANSFORM_FORMAT, F.map_values(model["transform"])
        ),
    )
    return F.sort_array(
        F.array_distinct(F.array_compact(F.flatten(F.collect_set(expressions))))
    )


def with_feature_sources(
    df: DataFrame, features: Sequence[str], expressions: Sequence[str]
) -> DataFrame:
    """Add a `_sources` struct of the features followed by the expression values, as doubles."""
    derived = {
        f"_source_{index}": expression for index, expression in enumerate(expressions)
    }
    sources = F.struct([F.col(name).cast("double") for name in [*features, *derived]])
    return (
        compute_features(df, features, derived)
        .withColumn("_sources", sources)
        .drop(*derived)
    )
