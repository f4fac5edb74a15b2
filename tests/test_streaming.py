"""Tests for streaming jobs with late data, out-of-order rows and replayed micro-batches."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from panelcast.operators.models.settings import ModelSpec
from panelcast.streaming.base import STREAM_SOURCE_TABLES
from panelcast.streaming.patients import EvaluationStream, ScoringStream
from panelcast.streaming.renewals import (
    ChampionStream,
    FallbackStream,
    LateLoadsStream,
    TotalsStream,
)
from tests.builders import APRIL_REQUEST, make_fact, make_df, month, collect_sorted

SPEC = ModelSpec(features=["age"])
NEW_YEAR = datetime(2024, 1, 1)


@pytest.fixture
def place(spark, tmp_path):
    return spark, str(tmp_path / "inbox"), str(tmp_path / "job")


@pytest.fixture
def even_model(spark):
    """Return a model that predicts class 1 for all even IDs. Odd IDs have no model."""
    scalers = [{"name": "age", "shift": 0, "min": 0, "max": 1}]
    artefact = json.dumps({"format": 1, "features": scalers, "base": 1, "trees": []})
    return make_df(
        spark, "partition_id string, model_artefact string", [("0", artefact)]
    )


def write_to_inbox(job, tables):
    for name, rows in tables.items():
        schema, _ = STREAM_SOURCE_TABLES[name]
        make_df(job.spark, schema, rows).coalesce(1).write.parquet(
            f"{job.inbox}/{name}", "append"
        )


def run_batch_with_restart(job, **tables):
    """Process new files, fail between the batch write and the checkpoint commit, then restart."""
    write_to_inbox(job, tables)
    original_store = job._store

    def store_and_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise InterruptedError("stopped before progress was saved")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(job, "_store", store_and_fail)
        with pytest.raises(
            StreamingQueryException, match="stopped before progress was saved"
        ):
            job.catch_up()
    job.catch_up()


def test_totals_count_each_row_exactly_once_regardless_of_lateness(place):
    job = TotalsStream(*place)
    run_batch_with_restart(
        job, renewal_facts=[make_fact("a", -1, 10, 5), make_fact(None, -60, 10, None)]
    )
    run_batch_with_restart(
        job, renewal_facts=[make_fact(None, -60, 10, 5), make_fact(None, -60, 10, 10)]
    )
    assert collect_sorted(
        job.read(), "company", "n_rows", "expiration_units", "renewal_rate"
    ) == [
        (None, 3, 30, 0.5),
        ("a", 1, 10, 0.5),
    ]


def test_late_row_advances_forecast_origin_for_all_series(place, tmp_path):
    job = FallbackStream(*place, APRIL_REQUEST)
    run_batch_with_restart(
        job,
        renewal_facts=[
            make_fact("a", -2, 10, 8),
            make_fact("a", 0, 10, 0),
            make_fact("a", 11, 10, 0),
        ],
    )
    assert collect_sorted(job.read(), "renewal_month", "renewal") == [(month(0), 8)]
    for processed_file in tmp_path.glob("inbox/renewal_facts/part-*"):
        processed_file.unlink()
    run_batch_with_restart(job, renewal_facts=[make_fact(None, -1, 1, 1)])
    assert collect_sorted(job.read(), "renewal_month", "renewal") == [
        (month(0), 4),
        (month(11), 4),
    ]


def test_rows_with_old_load_date_are_not_dropped(place):
    job = LateLoadsStream(*place)
    old_load_time = datetime(2024, 3, 1, 0, 30)
    run_batch_with_restart(
        job,
        renewal_facts=[
            make_fact("a", 5, 1, 1),
            make_fact("a", -2, 1, 1, loaded_at=old_load_time),
        ],
    )
    run_batch_with_restart(
        job,
        renewal_facts=[
            make_fact("a", date(2024, 1, 31), 1, 7, loaded_at=old_load_time)
        ],
    )
    assert collect_sorted(job.read()) == [
        (date(2024, 3, 1), "x", 2, 1, 7, 2, date(2024, 1, 1)),
        (date(2024, 7, 1), "x", 1, 0, 0, -2, None),
    ]


def test_stream_uses_rocksdb_state_store_and_preserves_session_conf(spark, place):
    job = LateLoadsStream(*place)
    original_conf = spark.conf.getAll
    write_to_inbox(job, {"renewal_facts": [make_fact("a", 5, 1, 1)]})
    query = job.start(state_partitions=3)
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert state.numShufflePartitions == 3 and "rocksdbGetCount" in state.customMetrics
    assert spark.conf.getAll == original_conf


def test_champion_uses_latest_rmse_regardless_of_arrival_order(spark, place):
    job = ChampionStream(*place, make_df(spark, "series_ref bigint", [(1,), (2,)]))
    first_batch = [(9, 1, "ARIMA", "RMSE", 0.5), (2, 2, "Theta", "RMSE", 0.1)]
    second_batch = [(1, 1, "ARIMA", "RMSE", 0.1), (3, 1, "Theta", "RMSE", 0.3)]
    second_batch += [(4, 2, "Theta", "RMSE", None), (5, 3, "Theta", "RMSE", 0.1)]
    run_batch_with_restart(job, forecaster_returns=first_batch)
    run_batch_with_restart(job, forecaster_returns=second_batch)
    assert collect_sorted(job.read()) == [
        (1, "Theta", 0.3, 2, 3),
        (2, None, None, 0, 2),
    ]


def test_each_examination_is_scored_exactly_once(place, even_model):
    job = ScoringStream(*place, even_model, SPEC, "job")
    run_batch_with_restart(job, patient_features=[{"patient_id": 2}, {"patient_id": 3}])
    run_batch_with_restart(job, patient_features=[{"patient_id": 2}])
    assert collect_sorted(job.read()) == [
        ("job", 2, 1, ""),
        ("job", 2, 1, ""),
        ("job", 3, None, ""),
    ]


def test_running_stream_ingests_new_files_and_cleans_up_batch_scratch_dirs(
    spark, place
):
    job = LateLoadsStream(*place)
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    write_to_inbox(job, {"renewal_facts": []})
    original_paths = set(shared_dir.iterdir())
    query = job.start(every="100 milliseconds")
    try:
        for count in (1, 2):
            write_to_inbox(job, {"renewal_facts": [make_fact("a", 0, 1, 1)]})
            query.processAllAvailable()
            assert collect_sorted(job.read(), "n_rows") == [(count,)]
    finally:
        query.stop()
    assert set(shared_dir.iterdir()) == original_paths


def test_diagnoses_join_within_thirty_days_regardless_of_arrival_order(
    place, even_model
):
    job = EvaluationStream(*place, even_model, SPEC)
    epsilon = timedelta(microseconds=1)
    join_window = timedelta(days=30)
    diagnoses = [
        (2, 0, NEW_YEAR + delay)
        for delay in (-epsilon, 0 * epsilon, join_window, join_window + epsilon)
    ]
    future_exam = {"patient_id": 4, "recorded_at": NEW_YEAR + timedelta(days=900)}
    exams = [
        {"patient_id": patient_id, "recorded_at": NEW_YEAR} for patient_id in (2, 2, 3)
    ]
    run_batch_with_restart(
        job, patient_features=[future_exam], patient_diagnoses=diagnoses
    )
    diagnoses = [(2, 1, NEW_YEAR), (2, 9, NEW_YEAR), (3, 1, NEW_YEAR)]
    run_batch_with_restart(job, patient_features=exams, patient_diagnoses=diagnoses)
    assert collect_sorted(job.read()) == [("0", date(2024, 1, 1), 6, 2, 4, 4 / 6)]


def test_join_matches_rows_exactly_thirty_days_apart_across_batches(place, even_model):
    job = EvaluationStream(*place, even_model, SPEC)
    # This 30-day window spans the start of daylight saving time in the session time zone.
    exam_rows = [{"patient_id": 2, "recorded_at": datetime(2024, 3, 1, 23)}]
    diagnosis_rows = [(2, 1, datetime(2024, 3, 31, 23))]
    for features, diagnoses in ((exam_rows, []), ([], diagnosis_rows), (exam_rows, [])):
        write_to_inbox(
            job, {"patient_features": features, "patient_diagnoses": diagnoses}
        )
        job.catch_up()
    assert collect_sorted(job.read(), "diagnosis_month", "num_rows") == [
        (date(2024, 3, 1), 2)
    ]


def test_batch_with_very_late_row_scans_only_adjacent_time_partitions(
    place, even_model, tmp_path
):
    job = EvaluationStream(*place, even_model, SPEC)
    days = [datetime(year, 6, 1) for year in (2020, 2022, 2024)]
    exams = [{"patient_id": 2, "recorded_at": day} for day in days]
    write_to_inbox(job, {"patient_features": exams, "patient_diagnoses": []})
    job.catch_up()
    _, middle_file, _ = sorted(tmp_path.glob("job/events/*/*/part-*"))
    # Corrupt this file to verify partition pruning: the next batch would fail if it read it.
    middle_file.write_bytes(b"not parquet")
    diagnoses = [(2, 1, days[0]), (2, 0, days[2])]
    write_to_inbox(job, {"patient_diagnoses": diagnoses})
    job.catch_up()
    assert collect_sorted(job.read(), "diagnosis_month", "num_rows", "n_errors") == [
        (date(2020, 6, 1), 1, 0),
        (date(2024, 6, 1), 1, 1),
    ]
