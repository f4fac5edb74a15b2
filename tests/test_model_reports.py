"""Tests for model, prediction and feature reports against hand-computed expected results."""

import json
import math
from datetime import datetime

import pytest

from panelcast.queries import datasets, monitoring, scoring
from panelcast.sources.schemas import FEATURES
from tests.builders import collect_sorted

LEAF = {"leaf": 0}


def split(feature, child):
    return {
        "feature": feature,
        "threshold": 0.5,
        "yes": child,
        "no": child,
        "missing": child,
    }


def make_model(partition_id, version="clinic_b", base=1, trees=(), **overrides):
    """Build a model row with features in reverse order, so index 0 is age and index 2 is bmi."""
    scalers = [
        {"name": name, "shift": 10, "min": 30, "max": 50} for name in reversed(FEATURES)
    ]
    artefact = json.dumps(
        {"format": 1, "features": scalers, "base": base, "trees": trees} | overrides
    )
    key = {"partition_id": partition_id, "model_version": version}
    return key | {"num_rows": 7, "model_artefact": artefact}


def make_exam(patient_id, clinic="a", fold=0, **features):
    return {"patient_id": patient_id, "clinic": clinic, "fold_id": fold, **features}


def labels(*pairs, **extra_columns):
    return [
        {"patient_id": patient_id, "has_diabetes": label, **extra_columns}
        for patient_id, label in pairs
    ]


def test_coverage_reports_first_failing_check(run_on):
    models = [
        make_model("a", trees=[[LEAF]]),
        make_model("bad", format=0),
        make_model("idle"),
        make_model("A", "clinic_a"),
    ]
    exams = [make_exam(1), make_exam(1), make_exam(2, "A"), make_exam(3, None)]
    assert collect_sorted(
        run_on(
            monitoring.model_coverage, partition_models=models, patient_features=exams
        )
    ) == [
        (None, "no_model", 1, None, None),
        ("A", "no_model", 1, None, None),
        ("a", "covered", 2, 7, 1),
        ("bad", "damaged", 0, 7, None),
        ("idle", "no_data", 0, 7, 0),
    ]


def test_feature_usage_respects_per_model_feature_order(run_on):
    trees = [[split(0, 1), split(2, 2), split(0, 3), LEAF], [LEAF]]
    models = [
        make_model("a", "v", trees=trees),
        make_model("b", "v", trees=[[split(0, 1), LEAF]]),
    ]
    models += [make_model("c", "v", trees=trees, format=0), make_model("a", "V")]
    rows = collect_sorted(
        run_on(monitoring.model_feature_usage, partition_models=models)
    )
    expected = {"age": (2, 3, 2, 0.75), "bmi": (1, 1, 0, 0.25)}
    assert rows[:8] == [("V", name, 0, 0, 0, None) for name in sorted(FEATURES)]
    assert rows[8:] == [
        ("v", name, *expected.get(name, (0, 0, 0, 0))) for name in sorted(FEATURES)
    ]


def test_version_compare_prefers_first_on_tie_and_skips_unusable_models(run_on):
    base_margins = {
        "tie": (1, -1),
        "b better": (-1, 1),
        "only b": (None, -1),
        "only a": (0, None),
    }
    models = [
        make_model(clinic, version, base)
        for clinic, margins in base_margins.items()
        for version, base in zip(("clinic_a", "clinic_b"), margins)
    ]
    exams = [make_exam(1, clinic) for clinic in (*base_margins, "b better", "neither")]
    exams += [make_exam(0, "tie"), make_exam(9, "tie"), make_exam(1, "tie", fold=1)]
    tables = {
        "patient_features": exams,
        "patient_diagnoses": labels((0, 0), (1, 1), (9, 9)),
    }
    assert collect_sorted(
        run_on(scoring.model_version_compare, partition_models=models, **tables)
    ) == [
        ("b better", 2, 2, 0, 2, "clinic_b"),
        ("only a", 1, 1, None, None, "clinic_a"),
        ("only b", 1, None, 1, None, "clinic_b"),
        ("tie", 2, 1, 1, 2, "clinic_a"),
    ]


def test_calibration_bins_include_lower_bound_and_last_bin_includes_one(run_on):
    models = [make_model("even", base=0), make_model("sure", base=800)]
    exams = [make_exam(patient_id, "even") for patient_id in (0, 1, 1, 1)] + [
        make_exam(0, "sure"),
        make_exam(1, "none"),
    ]
    tables = {"patient_features": exams, "patient_diagnoses": labels((0, 0), (1, 1))}
    assert collect_sorted(
        run_on(scoring.model_calibration, partition_models=models, **tables)
    ) == [
        ("clinic_b", 6, 4, 0.5, 0.75, 0.25),
        ("clinic_b", 10, 1, 1, 0, 1),
    ]


def test_drift_counts_shifted_values_strictly_outside_range(run_on):
    exams = [
        make_exam(1, age=age, bmi=math.inf) for age in (0, 0, 20, 40, 41, None)
    ] + [make_exam(2, "A")]
    result_df = run_on(
        monitoring.scaler_range_drift,
        partition_models=[make_model("a")],
        patient_features=exams,
    )
    assert collect_sorted(result_df) == [
        ("a", name, 30, 50, *((5, 2, 1, 0.6) if name == "age" else (0, 0, 0, None)))
        for name in sorted(FEATURES)
    ]


def test_job_accuracy_join_fans_out_on_duplicate_keys(run_on):
    predictions = labels((1, 1), (1, 1), (2, 0), (2, None), (3, 1), job_id="job")
    result_df = run_on(
        monitoring.prediction_job_accuracy,
        patient_predictions=predictions + labels((1, 7), job_id="JOB"),
        patient_diagnoses=labels((1, 1), (1, 1), (1, 0), (2, 0), (2, 1), (3, 9)),
        scoring_jobs=[{"job_id": "job", "model_version": "v"}, {"job_id": "idle"}],
    )
    assert collect_sorted(result_df) == [
        ("JOB", None, 1, 0, 0, 0, 0, 0, None),
        ("job", "v", 5, 8, 4, 2, 1, 1, 3 / 8),
    ]


def test_statistics_count_zeros_as_values_and_nan_as_missing(run_on):
    exams = [
        make_exam(1, None, bmi=bmi, age=30)
        for bmi in (0.0, 0.0, 4.0, 4.0, math.nan, -math.inf, None)
    ]
    assert collect_sorted(
        run_on(datasets.partition_data_stats, patient_features=exams)
    )[:3] == [
        (None, "age", 7, 0, 0, 30, 30, 30, 0),
        (None, "blood_p", 7, 7, 0, None, None, None, None),
        (None, "bmi", 7, 3, 2, 0, 4, 2, 2),
    ]


def test_held_out_rows_are_scaled_by_training_range_without_clipping(run_on):
    exams = [
        make_exam(2, fold=1, age=20, bmi=3.0),
        make_exam(2, fold=4, age=40, bmi=math.nan),
    ]
    exams += [
        make_exam(2, fold=0, age=50, bmi=9.0),
        make_exam(2, fold=5, age=99),
        make_exam(-1, fold=0, age=5),
    ]
    tables = {"patient_features": exams, "patient_diagnoses": labels((2, 1), (-1, 0))}
    result_df = run_on(datasets.partition_minmax_scale, **tables)
    assert collect_sorted(result_df, "partition_id", "fold_id", "age", "bmi") == [
        ("0", 0, 1.5, 0),
        ("0", 1, 0, 0),
        ("0", 4, 1, None),
        ("1", 0, None, None),
    ]


def test_feature_stability_detects_in_range_drift_and_missing_values(run_on):
    baseline = {"recorded_at": datetime(2023, 12, 31)}
    recent = {"recorded_at": datetime(2024, 1, 1)}
    exams = [
        make_exam(1, None, age=age, bmi=0.1, blood_p=70) | baseline for age in (20, 40)
    ]
    exams += [make_exam(1, None, age=30, bmi=math.nan, blood_p=70) | recent] * 2
    exams += [make_exam(1, "new", age=30) | recent]
    rows = collect_sorted(
        run_on(datasets.clinic_feature_stability, patient_features=exams)
    )
    # Bin counts change from (1, 0, 1) to (0, 2, 0) for age and from (2, 0) to (0, 2) for bmi.
    assert rows[:3] == [
        (None, "age", 2, 2, pytest.approx((2 * math.log(3) + 2 * math.log(5)) / 5.5)),
        (None, "blood_p", 2, 2, 0),
        (None, "bmi", 2, 2, pytest.approx(4 * math.log(5) / 5.5)),
    ]
    assert rows[len(FEATURES) :] == [
        ("new", name, 0, 1, None) for name in sorted(FEATURES)
    ]


@pytest.mark.parametrize("plan", ["spark", "beyond_broadcast"])
def test_ablation_increases_loss_only_for_used_features(request, run_on, plan):
    request.getfixturevalue(plan)
    age_tree = [split(0, 1) | {"no": 2}, {"leaf": -1}, {"leaf": 1}]
    result_df = run_on(
        scoring.model_feature_ablation,
        partition_models=[
            make_model("a", base=0, trees=[age_tree]),
            make_model("bad", format=0),
        ],
        patient_features=[
            *[
                make_exam(1, age=60),
                make_exam(1, age=60),
                make_exam(2, age=21),
                make_exam(3),
            ],
            *[
                make_exam(1, fold=1, age=60),
                make_exam(1, "bad"),
                make_exam(1, None),
                make_exam(4, age=60),
            ],
        ],
        patient_diagnoses=labels((1, 1), (2, 0), (3, 1), (4, None)),
    )
    # Ablating age changes the margin of two rows from 1 to -1, adding exactly 1 to each row's loss.
    expected = {name: (0, 0) for name in FEATURES} | {"age": (2, pytest.approx(2 / 4))}
    assert collect_sorted(result_df) == [
        ("a", name, 4, *expected[name]) for name in sorted(FEATURES)
    ]
