"""Tests for custom models and for feature transforms stored with built-in models."""

import json
import math

import pytest
from pyspark.sql import functions as F

from panelcast.operators.models.custom_models import Trainer
from panelcast.operators.models.inspection import compute_range_drift
from panelcast.operators.models.settings import Hyperparameters, ModelSpec
from panelcast.plans import modelling
from panelcast.plans.model_tables import ModelStore, PredictionStore
from panelcast.queries import training
from panelcast.queries.datasets_sql import LABELLED_ROWS
from panelcast.queries.preparation_sql import snap_to_zero_sql
from panelcast.sources.datasets import Dataset
from panelcast.sources.schemas import PARTITION_MODELS
from tests.builders import make_df, collect_sorted
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, str(tmp_path / "models"))


@pytest.fixture
def sales(spark):
    rows = [("hot", n % 50) for n in range(200)] + [("Hot", 7), ("", 1), (None, 5)]
    make_df(spark, "shop string, amount int", rows).createOrReplaceTempView("sales")
    return Dataset("TABLE sales")


@pytest.mark.usefixtures("small_batches", "beyond_broadcast")
def test_artefact_round_trips_unchanged_per_partition(spark, sales, store):
    def fit(chunks):
        return f' {{"é"\n{sum(chunk["amount"].sum() for chunk in chunks)}'

    def echo_artefact(chunks, artefact):
        return {"size": [sum(map(len, chunks))], "artefact": [artefact]}

    store.append(
        make_df(
            spark,
            PARTITION_MODELS,
            [("gone", "own", 1, "", ""), ("hot", "v", 1, "", "")],
        )
    )
    train_set = Dataset("SELECT * FROM sales WHERE shop IS NULL OR shop <> ''")
    modelling.train_own(
        train_set, store, "own", "shop", Trainer(["amount"], fit, settings={"k": 2})
    )
    assert collect_sorted(
        store.read(), "model_version", "partition_id", "partition_metadata"
    ) == [
        ("own", "Hot", '{"num_rows":1,"hyper_parameters":{"k":2}}'),
        ("own", "hot", '{"num_rows":200,"hyper_parameters":{"k":2}}'),
        ("v", "hot", ""),
    ]
    result_df = modelling.apply_custom(
        sales, store, "own", "shop", echo_artefact, "size int, artefact string"
    )
    assert collect_sorted(result_df) == [
        (None, None, 1, None),
        ("", None, 1, None),
        ("Hot", 1, 1, ' {"é"\n7'),
        ("hot", 200, 200, ' {"é"\n4900'),
    ]


@pytest.mark.usefixtures("beyond_broadcast")
def test_skewed_partition_is_split_for_mergeable_or_row_wise_logic(sales, store):
    def add_split_size(chunks, artefact):
        amounts = [amount for chunk in chunks for amount in chunk["amount"]]
        return {"amount": amounts, "beside": [len(amounts)] * len(amounts)}

    trainer = Trainer(["amount"], lambda chunks: str(sum(map(len, chunks))), ",".join)
    models_df = modelling.train_own(sales, store, "own", "shop", trainer).where(
        "partition_id = 'hot'"
    )
    ((count, artefact),) = collect_sorted(models_df, "num_rows", "model_artefact")
    split_sizes = list(map(int, artefact.split(",")))
    assert count == sum(split_sizes) == 200 and max(split_sizes) < 100
    schema = "amount int, beside int"
    scored_df = modelling.apply_custom(
        sales, store, "own", "shop", add_split_size, schema, row_by_row=True
    )
    count, total, max_split_size = scored_df.agg(
        F.count("*"), F.sum("amount"), F.max("beside")
    ).first()
    assert (count, total) == (203, 4913) and max_split_size < 100


@pytest.mark.parametrize("added", [["p"], ["q", "q"], [None]])
def test_append_rejects_duplicate_or_null_partition_ids(spark, store, added):
    store.append(
        make_df(spark, PARTITION_MODELS, [("p", "v", 1, "", ""), ("p", "V", 1, "", "")])
    )
    with pytest.raises(ValueError, match="cannot hold"):
        store.append(
            make_df(
                spark,
                PARTITION_MODELS,
                [(partition_id, "v", 2, "", "") for partition_id in added],
            )
        )
    assert store.read().count() == 2


def test_downstream_jobs_apply_stored_transform_automatically(spark, store, tmp_path):
    rows = [(n, float(n), n + (-1.0) ** n, n % 2) for n in range(40)] + [
        (40, math.nan, 1.0, 0)
    ]
    make_df(
        spark, "id bigint, a double, b double, y int", rows
    ).createOrReplaceTempView("pairs")
    base_spec = ModelSpec(1, "id", ("a", "b"), "y")
    transform_spec = ModelSpec(
        1, "id", ("a", "b"), "y", {"a": 10}, transform={"a": "a - b", "b": "a"}
    )
    models_df = modelling.train(
        Dataset("TABLE pairs"), store, "v", transform_spec, Hyperparameters(1, 1, 2)
    )
    scalers = json.loads(models_df.first().model_artefact)["features"]
    assert [(scaler["min"], scaler["max"]) for scaler in scalers] == [(9, 11), (0, 39)]

    shifted_dataset = Dataset("SELECT id, a + 500 AS a, b + 500 AS b, y FROM pairs")
    reports = modelling.evaluate(
        shifted_dataset, models_df, ["v"], base_spec, str(tmp_path / "reports")
    )
    assert collect_sorted(reports["partition_metrics"], "num_rows", "mae") == [(41, 0)]
    prediction_store = PredictionStore(spark, str(tmp_path / "predictions"), base_spec)
    scored_df = modelling.score(
        shifted_dataset, models_df, "v", base_spec, prediction_store, "job"
    )
    assert collect_sorted(scored_df, "id", "y") == [(row[0], row[3]) for row in rows]
    drift_df = compute_range_drift(shifted_dataset.load(spark), models_df, base_spec)
    assert collect_sorted(drift_df, "feature", "n_values", "n_above") == [
        ("a", 40, 0),
        ("b", 40, 40),
    ]


def test_engineered_features_are_scaled_by_their_own_training_ranges(spark, small_dir):
    def minmax_scale_sql(column):
        min_sql, max_sql = (
            f"{agg_func}({column}) FILTER (fold_id BETWEEN 1 AND 4) OVER (PARTITION BY parity)"
            for agg_func in ("min", "max")
        )
        return snap_to_zero_sql(f"({column} - {min_sql}) / ({max_sql} - {min_sql})")

    actual = training.micromodel_stored_transform(spark, small_dir).toArrow()
    expected_sql = f"""
        SELECT patient_id, parity AS partition_id, has_diabetes,
               {minmax_scale_sql("glucose")} AS scaled_glucose, {minmax_scale_sql("insulin")} AS scaled_insulin
        FROM (SELECT *, if(pl_glc_conc > 0, pl_glc_conc, NULL) AS reading,
                     ln(reading) AS glucose, two_hour_ser_ins / reading AS insulin
              FROM ({LABELLED_ROWS}))
        QUALIFY fold_id = 0
    """
    assert_same_rows(
        actual.drop_columns(["prediction", "mae"]), run_sql(expected_sql, small_dir)
    )
    for _, group in actual.to_pandas().groupby("partition_id"):
        (mae,) = group["mae"].unique()
        assert 0.1 < mae < 0.28
        assert mae == pytest.approx(
            (group["prediction"] != group["has_diabetes"]).mean()
        )
