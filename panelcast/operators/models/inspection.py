"""Reports on stored models: metadata, coverage, feature usage, drift and version comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.json_objects import parse_object, variant_to_number
from panelcast.functions.labels import first_matching_label
from panelcast.functions.numbers import finite_or_null, safe_divide, min_max_scale
from panelcast.operators.balance import join_lookup
from panelcast.operators.models.artefacts import (
    parse_artefact,
    collect_transform_expressions,
    filter_usable_models,
    with_feature_sources,
)
from panelcast.operators.models.scoring import Scorer, predicted_class
from panelcast.operators.models.settings import ModelSpec
from panelcast.sources.schemas import FEATURES

METADATA_SCHEMA = (
    "num_rows variant, hyper_parameters struct<eta: variant, max_depth: variant>"
)


def filter_by_version(models_df: DataFrame, version: str) -> DataFrame:
    """Filter a model table to the given version (case-sensitive)."""
    return models_df.filter(F.col("model_version") == version)


def build_metadata_report(models_df: DataFrame) -> DataFrame:
    """Parse each model's JSON metadata into typed columns. Missing or non-numeric fields are null."""
    metadata = F.col("metadata")
    hyperparameters = metadata["hyper_parameters"]
    meta_num_rows = variant_to_number(metadata["num_rows"], "bigint")
    parsed_df = models_df.withColumn(
        "metadata", parse_object(F.col("partition_metadata"), METADATA_SCHEMA)
    )
    return parsed_df.select(
        "partition_id",
        "model_version",
        "num_rows",
        metadata.isNotNull().alias("metadata_ok"),
        meta_num_rows.alias("meta_num_rows"),
        variant_to_number(hyperparameters["eta"], "double").alias("eta"),
        variant_to_number(hyperparameters["max_depth"], "int").alias("max_depth"),
        (meta_num_rows == F.col("num_rows")).alias("rows_agree"),
        F.length("model_artefact").cast("bigint").alias("artefact_chars"),
    )


def check_coverage(df: DataFrame, models_df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Join the data's partitions to one version's models and report each one's coverage status."""
    row_counts_df = df.groupBy(spec.partition_id().alias("partition_id")).count()
    model_stats_df = models_df.select(
        "partition_id",
        F.lit(True).alias("is_stored"),
        F.col("num_rows").alias("trained_rows"),
        F.array_size(parse_artefact(spec.features)["trees"]).alias("n_trees"),
    )
    coverage = first_matching_label(
        {
            "no_model": F.isnull("is_stored"),
            "damaged": F.isnull("n_trees"),
            "no_data": F.isnull("count"),
        },
        otherwise="covered",
    )
    return row_counts_df.join(model_stats_df, "partition_id", "full").select(
        "partition_id",
        coverage.alias("coverage"),
        F.zeroifnull("count").alias("n_rows"),
        "trained_rows",
        "n_trees",
    )


def count_feature_usage(
    models_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Count how often each version's usable models split on each feature."""

    def get_split_features(nodes: Column) -> Column:
        return F.filter(nodes, lambda node: node["leaf"].isNull())["feature"]

    def count_splits(splits_col: str) -> Column:
        return F.size(splits_col) - F.size(
            F.array_remove(splits_col, F.col("position"))
        )

    model_features_df = (
        filter_usable_models(models_df, features)
        .select(
            "model_version",
            F.col("model.features.name").alias("names"),
            get_split_features(F.flatten("model.trees")).alias("splits"),
            get_split_features(F.transform("model.trees", lambda tree: tree[0])).alias(
                "root_splits"
            ),
        )
        .select("*", F.posexplode("names").alias("position", "feature"))
    )
    total_splits = F.sum("n_splits").over(Window.partitionBy("model_version"))
    return (
        model_features_df.groupBy("model_version", "feature")
        .agg(
            F.count_if(count_splits("splits") > 0).alias("n_models"),
            F.sum(count_splits("splits")).alias("n_splits"),
            F.sum(count_splits("root_splits")).alias("n_root_splits"),
        )
        .withColumn("split_share", safe_divide(F.col("n_splits"), total_splits))
    )


def with_model_inputs(
    df: DataFrame, models_df: DataFrame, spec: ModelSpec, how: str = "left"
) -> DataFrame:
    """Add `partition_id` and `inputs`, the features as preprocessed by the partition's model.

    Each feature is a struct of the `value` after the stored transform and shift, the training `min`
    and `max`, and the `scaled` value. Rows without a usable model get nulls, or are dropped if
    `how` is 'inner'.
    """
    (expressions,) = models_df.agg(collect_transform_expressions()).first()
    # Sort by name so that each feature has the same position in every model.
    scalers_df = filter_usable_models(models_df, spec.features).select(
        "partition_id", F.sort_array("model.features").alias("_scalers")
    )
    sources = F.lit([*spec.features, *expressions])

    def build_input(position: int, name: str) -> Column:
        scaler = F.col("_scalers")[position]
        source_index = F.array_position(sources, scaler["source"]).cast("int")
        value = (
            finite_or_null(F.element_at(F.array("_sources.*"), source_index))
            + scaler["shift"]
        )
        fields = {"value": value, "min": scaler["min"], "max": scaler["max"]}
        fields["scaled"] = min_max_scale(*fields.values())
        return F.struct(
            [column.alias(field) for field, column in fields.items()]
        ).alias(name)

    inputs = F.struct(
        [build_input(*feature) for feature in enumerate(sorted(spec.features))]
    )
    sources_df = with_feature_sources(spec.partitioned(df), spec.features, expressions)
    joined_df = join_lookup(sources_df, scalers_df, ["partition_id"], how)
    return joined_df.select("*", inputs.alias("inputs")).drop("_sources", "_scalers")


def compute_range_drift(
    df: DataFrame, models_df: DataFrame, spec: ModelSpec
) -> DataFrame:
    """Count the values outside the model's training range, per partition and feature."""

    def compute_drift_stats(name: str) -> Column:
        model_input = F.col("inputs")[name]
        value = model_input["value"]
        return F.struct(
            F.lit(name).alias("feature"),
            F.min(model_input["min"]).alias("trained_min"),
            F.max(model_input["max"]).alias("trained_max"),
            F.count(value).alias("n_values"),
            F.count_if(value < model_input["min"]).alias("n_below"),
            F.count_if(value > model_input["max"]).alias("n_above"),
        )

    drift_stats = F.array([compute_drift_stats(name) for name in spec.features])
    return (
        with_model_inputs(df, models_df, spec, "inner")
        .groupBy("partition_id")
        .agg(drift_stats.alias("compared"))
        .select("partition_id", F.inline("compared"))
        .withColumn(
            "outside_share",
            safe_divide(F.col("n_below") + F.col("n_above"), F.col("n_values")),
        )
    )


def score_versions(
    df: DataFrame, models_df: DataFrame, versions: Sequence[str], spec: ModelSpec
) -> DataFrame:
    """Return each labelled row's `partition_id`, label and `margin`, once per `model_version`."""
    scorer = Scorer(models_df, spec.features, versions=list(dict.fromkeys(versions)))
    labelled_df = spec.partitioned(df.filter(spec.is_labelled()))
    return scorer.add_margin(labelled_df, ["partition_id", spec.label])


def compare_versions(
    df: DataFrame, models_df: DataFrame, version_a: str, version_b: str, spec: ModelSpec
) -> DataFrame:
    """Compare two versions' error counts per partition on the same rows. Ties go to `version_a`."""
    scorer = Scorer(models_df, spec.features, versions=[version_a, version_b])
    labelled_df = spec.partitioned(df.filter(spec.is_labelled()))
    predictions_df = scorer.add_margins(
        labelled_df, ["partition_id", spec.label]
    ).withColumns(
        {
            f"class_{name}": predicted_class(F.col("margins")[i])
            for i, name in enumerate("ab")
        }
    )

    def count_mismatches(left_col: str, right_col: str) -> Column:
        return F.sum((F.col(left_col) != F.col(right_col)).cast("int"))

    b_is_better = F.isnull("errors_a") | (F.col("errors_b") < F.col("errors_a"))
    return (
        predictions_df.dropna(how="all", subset=["class_a", "class_b"])
        .groupBy("partition_id")
        .agg(
            F.count("*").alias("num_rows"),
            count_mismatches("class_a", spec.label).alias("errors_a"),
            count_mismatches("class_b", spec.label).alias("errors_b"),
            count_mismatches("class_a", "class_b").alias("n_disagree"),
        )
        .withColumn(
            "better_version", F.when(b_is_better, version_b).otherwise(version_a)
        )
    )
