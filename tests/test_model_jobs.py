"""Tests for the model store and training jobs, including evaluation on held-out rows."""

import json
import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from panelcast.limits import TASK_GROUP_ROWS
from panelcast.operators.models.settings import Hyperparameters, ModelSpec
from panelcast.plans import modelling
from panelcast.plans.intake import load_patients
from panelcast.plans.model_tables import ModelStore, PredictionStore
from panelcast.queries import training
from panelcast.queries.datasets_sql import LABELLED_ROWS
from panelcast.queries.monitoring_sql import MODEL_COVERAGE
from panelcast.session import using_settings
from panelcast.sources.datasets import Dataset
from tests.builders import make_df, collect_sorted
from tests.comparison import run_sql
from tests.models import depth, margin

MODEL_SCHEMA = "partition_id string, num_rows bigint, partition_metadata string, model_artefact string"
SPEC = ModelSpec(id_column="id", features=["age"], label="y")
# The label is positive for even ids with age >= 50 and for odd ids with age < 50.
OPPOSITE_LABELS_SQL = """
    SELECT id, pmod(id, 100) AS age, int((age >= 50) = (id % 2 = 0)) AS y FROM range(:first, 200)
"""


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, str(tmp_path / "models"))


@pytest.fixture(scope="module")
def labelled(small_dir):
    return run_sql(LABELLED_ROWS, small_dir).to_pylist()


def filter_rows(rows, folds, **filters):
    return [
        row
        for row in rows
        if row["fold_id"] in folds and filters.items() <= row.items()
    ]


def count_correct_predictions(artefact, rows):
    return sum((margin(artefact, row) > 0) == row["has_diabetes"] for row in rows)


def assert_model_trained(model, rows):
    assert model.num_rows == len(rows)
    artefact = json.loads(model.model_artefact)
    assert len(artefact["trees"]) == 100 and max(map(depth, artefact["trees"])) <= 6
    for scaler in artefact["features"]:
        shift = 10 if scaler["name"] == "age" else 0
        values = [
            row[scaler["name"]] for row in rows if row[scaler["name"]] is not None
        ]
        values = [value + shift for value in values if math.isfinite(value)] or [0]
        assert (scaler["shift"], scaler["min"], scaler["max"]) == (
            shift,
            min(values),
            max(values),
        )
    assert len(rows) < 100 or count_correct_predictions(
        model.model_artefact, rows
    ) >= 0.78 * len(rows)


def test_store_overwrites_upserts_and_isolates_versions(spark, store):
    store.save(make_df(spark, MODEL_SCHEMA, [("a", 1), ("b", 1)]), "v1")
    store.save(make_df(spark, MODEL_SCHEMA, [("a", 2), ("gone", 2)]), "V1")
    store.save(make_df(spark, MODEL_SCHEMA, [("a", 3)]), "V1")
    store.upsert(make_df(spark, MODEL_SCHEMA, [("b", 4), ("c", 4)]), "v1")
    for write in (store.save, store.upsert):
        with pytest.raises(ValueError, match="2 models for partition 'a'"):
            write(make_df(spark, MODEL_SCHEMA, [("a", 5), ("a", 5)]), "v1")
    assert collect_sorted(
        store.read(), "model_version", "partition_id", "num_rows"
    ) == [
        ("V1", "a", 3),
        ("v1", "a", 1),
        ("v1", "b", 4),
        ("v1", "c", 4),
    ]


def test_models_are_stored_in_small_row_groups(spark, store, tmp_path):
    store.save(
        make_df(spark, MODEL_SCHEMA, [(str(i), 1) for i in range(200)]).coalesce(1),
        "v1",
    )
    (part_file,) = tmp_path.glob("models/*/part-*")
    assert pq.ParquetFile(part_file).num_row_groups == 4


def test_trains_per_partition_and_applies_feature_shift_in_all_jobs(
    spark, store, tmp_path
):
    dataset = Dataset(OPPOSITE_LABELS_SQL, {"first": -200})
    reports_dir = str(tmp_path / "reports")
    modelling.train(dataset, store, "v1", SPEC, Hyperparameters(n_trees=5), reports_dir)
    metadata_df = spark.read.parquet(f"{reports_dir}/training_metadata")
    assert collect_sorted(
        metadata_df, "partition_id", "meta_num_rows", "eta", "max_depth"
    ) == [
        ("0", 200, 0.2, 6),
        ("1", 200, 0.2, 6),
    ]
    metrics_df = modelling.evaluate(dataset, store.read(), ["v1"], SPEC, reports_dir)[
        "global_metrics"
    ]
    assert collect_sorted(metrics_df, "num_rows", "pooled_mae", "mean_r2") == [
        (400, 0, 1)
    ]

    prediction_store = PredictionStore(spark, str(tmp_path / "predictions"), SPEC)
    for job_id in ("first", "second", "second"):
        scored_df = modelling.score(
            dataset, store.read(), "v1", SPEC, prediction_store, job_id
        )
    assert collect_sorted(scored_df, "id", "y") == collect_sorted(
        dataset.load(spark), "id", "y"
    )
    assert Counter(collect_sorted(prediction_store.read(), "job_id")) == {
        ("first",): 400,
        ("second",): 400,
    }


def test_train_rejects_dataset_with_missing_columns(store):
    with pytest.raises(ValueError, match="lacks the columns age, y"):
        modelling.train(Dataset("SELECT 1 AS id"), store, "v1", SPEC, Hyperparameters())


def test_backfill_is_idempotent(spark, store):
    store.save(make_df(spark, MODEL_SCHEMA, [("0", 1, None, "{")]), "v1")
    args = (
        Dataset(OPPOSITE_LABELS_SQL, {"first": 0}),
        store,
        "v1",
        SPEC,
        Hyperparameters(n_trees=2),
    )
    assert collect_sorted(modelling.backfill(*args)) == [
        ("0", "replaced"),
        ("1", "inserted"),
    ]
    models = collect_sorted(store.read())
    assert (
        collect_sorted(modelling.backfill(*args)) == []
        and collect_sorted(store.read()) == models
    )


@pytest.mark.parametrize("task_rows", [100, 99], ids=["task", "cluster"])
def test_tuning_stores_best_model_per_partition(spark, store, task_rows):
    dataset = Dataset(OPPOSITE_LABELS_SQL, {"first": 0})
    candidates = [
        Hyperparameters(eta, max_depth, 3) for eta in (0.1, 0.5) for max_depth in (4, 1)
    ]
    with using_settings(spark, {TASK_GROUP_ROWS.setting: task_rows}):
        modelling.tune(dataset, dataset, store, "best", SPEC, candidates)
    metadata = [
        json.loads(text)
        for (text,) in collect_sorted(store.load("best"), "partition_metadata")
    ]
    assert (
        metadata
        == [{"num_rows": 100, "hyper_parameters": {"eta": 0.5, "max_depth": 1}}] * 2
    )


def test_load_accepts_or_rejects_every_line_and_overwrites_on_rerun(spark, tmp_path):
    # Synthetic test records.
    lines = [
        "7,1,2,3,4,5,6.5,0.25,30,1",
        None,
        " ",
        "7,1",
        "7,1,2,x,4,5,6,7,8,1",
        ",,,,,,,,,",
    ]
    lines_df = make_df(spark, "line_id bigint, line_text string", enumerate(lines))
    for _ in range(2):
        load_patients(lines_df, str(tmp_path))
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/features")) == [
        (7, 1, 2, 3, 4, 5, 6.5, 0.25, 30)
    ]
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/diagnoses")) == [(7, 1)]
    reasons = [
        "null_line",
        "blank_line",
        "wrong_field_count",
        "bad_blood_p",
        "no_patient_id",
    ]
    rejected = collect_sorted(spark.read.parquet(f"{tmp_path}/rejected"))
    assert rejected == [
        (line_id, lines[line_id], reason) for line_id, reason in enumerate(reasons, 1)
    ]


def test_parity_models_fit_training_data_and_generalise(spark, small_dir, labelled):
    models = training.micromodel_train(spark, small_dir).collect()
    assert sorted((model.partition_id, model.model_version) for model in models) == [
        ("0", "v3"),
        ("1", "v3"),
    ]
    for model in models:
        assert_model_trained(
            model, filter_rows(labelled, range(1, 5), parity=model.partition_id)
        )
        held_out = filter_rows(labelled, [0], parity=model.partition_id)
        assert count_correct_predictions(model.model_artefact, held_out) >= 0.72 * len(
            held_out
        )


def test_trains_one_model_per_clinic(spark, small_dir, labelled):
    models = training.clinic_models_train(spark, small_dir).collect()
    clinics = {row["clinic"] for row in filter_rows(labelled, range(1, 5))} - {None}
    assert sorted(model.partition_id for model in models) == sorted(clinics)
    correct = total = 0
    for model in models:
        assert_model_trained(
            model, filter_rows(labelled, range(1, 5), clinic=model.partition_id)
        )
        held_out = filter_rows(labelled, [0], clinic=model.partition_id)
        correct = correct + count_correct_predictions(model.model_artefact, held_out)
        total = total + len(held_out)
    assert correct >= 0.72 * total


def test_backfill_trains_only_clinics_without_usable_model(spark, small_dir, labelled):
    coverage = (
        run_sql(MODEL_COVERAGE, small_dir).to_pandas().set_index("clinic")["coverage"]
    )
    existing = run_sql(
        "SELECT * FROM partition_models WHERE model_version = 'clinic_b'", small_dir
    )
    artefacts = {
        row["partition_id"]: row["model_artefact"] for row in existing.to_pylist()
    }
    trainable = {row["clinic"] for row in filter_rows(labelled, range(1, 5))} - {None}
    models = training.clinic_models_backfill(spark, small_dir).collect()

    assert sorted(model.partition_id for model in models) == sorted(
        trainable | set(artefacts)
    )
    assert {model.outcome for model in models} == {"inserted", "replaced", "kept"}
    for model in models:
        status = coverage[model.partition_id]
        if model.partition_id in trainable and status != "covered":
            assert (
                model.outcome == {"no_model": "inserted", "damaged": "replaced"}[status]
            )
            assert model.is_usable
            assert_model_trained(
                model, filter_rows(labelled, range(1, 5), clinic=model.partition_id)
            )
        else:
            assert (model.outcome, model.model_artefact) == (
                "kept",
                artefacts[model.partition_id],
            )


def test_shared_model_scores_all_held_out_rows(spark, small_dir, labelled):
    scored = training.shared_model_train(spark, small_dir).collect()
    expected = Counter(
        (row["patient_id"], row["has_diabetes"]) for row in filter_rows(labelled, [0])
    )
    assert Counter((row.patient_id, row.has_diabetes) for row in scored) == expected
    assert {row.trained_rows for row in scored} == {
        len(filter_rows(labelled, range(1, 5)))
    }
    assert all(row.prediction == (row.probability > 0.5) for row in scored)
    assert sum(row.prediction == row.has_diabetes for row in scored) >= 0.72 * len(
        scored
    )


def test_lifecycle_mae_matches_predictions(spark, small_dir, labelled):
    scored = training.micromodel_lifecycle(spark, small_dir).collect()
    for partition_id, num_rows in Counter(row["parity"] for row in labelled).items():
        partition_rows = [row for row in scored if row.partition_id == partition_id]
        num_errors = sum(row.prediction != row.has_diabetes for row in partition_rows)
        assert len(partition_rows) == num_rows and num_errors <= 0.22 * num_rows
        assert {(row.num_rows, row.mae) for row in partition_rows} == {
            (num_rows, num_errors / num_rows)
        }


def test_cross_validation_excludes_test_fold_from_training(spark, small_dir, labelled):
    results = training.micromodel_cross_validate(spark, small_dir).collect()
    assert len(results) == 10
    for result in results:
        test_rows = filter_rows(labelled, [result.fold_id], parity=result.partition_id)
        all_rows = filter_rows(labelled, range(5), parity=result.partition_id)
        assert (result.train_rows, result.test_rows) == (
            len(all_rows) - len(test_rows),
            len(test_rows),
        )
        assert result.test_positives == sum(row["has_diabetes"] for row in test_rows)
        assert 0.1 < result.mae == result.n_errors / len(test_rows) < 0.28


def test_hyperparameters_are_ranked_by_held_out_loss(spark, small_dir):
    tuning_df = training.micromodel_tune(spark, small_dir)
    ranking = collect_sorted(tuning_df, "partition_id", "log_loss", "place", "mae")
    assert [rank for _, _, rank, _ in ranking] == [1, 2, 3, 4] * 2
    assert all(loss <= 0.55 for _, loss, rank, _ in ranking if rank == 1)
    assert all(0.1 < mae < 0.28 for *_, mae in ranking)


def test_boosting_stops_early_ten_rounds_after_best_round(spark, small_dir):
    curves = training.micromodel_boosting_curve(spark, small_dir).toPandas()
    assert set(curves["partition_id"]) == {"0", "1"}
    for _, curve in curves.groupby("partition_id"):
        curve = curve.set_index("round_no").sort_index()
        best_round = curve["test_loss"].idxmin()
        assert list(curve.index) == list(range(1, min(best_round + 10, 100) + 1))
        assert list(curve.index[curve["is_best"]]) == [best_round]
        assert curve["train_loss"].is_monotonic_decreasing
        assert 0.25 < curve["test_loss"][best_round] < 0.55
