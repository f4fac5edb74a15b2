"""Test boosting against an exhaustive search and in single-task and distributed modes."""

import json
import math
import re
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from panelcast.limits import COLLECT_BYTES, TASK_GROUP_ROWS
from panelcast.operators.models import cluster_training
from panelcast.operators.models.settings import Hyperparameters, ModelSpec
from panelcast.operators.models.training import train_models
from panelcast.queries import cohorts, runs, training
from panelcast.session import using_settings
from tests.builders import make_df, collect_sorted
from tests.models import depth, margin
from tests.usage import usage_of

SPEC = ModelSpec(features=("a", "b"), label="y", shifts={"b": 10})
TRAINING_SCHEMA = "partition_id string, a double, b double, y int, is_test boolean"
SMALL_MODEL_PARAMS = Hyperparameters(eta=0.3, max_depth=3, n_trees=4)


def noisy_rows(partition_id, num_rows, seed):
    rng = np.random.default_rng(seed)
    a, b = rng.integers(0, 12, (2, num_rows)).astype(float)
    y = rng.random(num_rows) < 1 / (1 + np.exp((a - b) / 3))
    a[rng.random(num_rows) < 0.1 + 0.2 * y] = math.nan
    return [
        {
            "partition_id": partition_id,
            "a": a[i],
            "b": b[i],
            "y": int(y[i]),
            "is_test": i % 4 == 0,
        }
        for i in range(num_rows)
    ]


def train(
    spark,
    rows,
    settings=SMALL_MODEL_PARAMS,
    held_out=None,
    task_rows=TASK_GROUP_ROWS.default,
):
    with using_settings(spark, {TASK_GROUP_ROWS.setting: task_rows}):
        models_df = train_models(
            make_df(spark, TRAINING_SCHEMA, rows), SPEC, [settings], held_out=held_out
        )
    return {model.partition_id: model for model in models_df.collect()}


def exhaustive_leaves(x, gradient, hessian, max_depth):
    """Return each row's leaf weight in a tree built by exhaustive split search."""

    def score(mask):
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1)

    leaf_weights = np.full(len(x), -gradient.sum() / (hessian.sum() + 1))
    splits = [
        (column < threshold) | (np.isnan(column) & default_left)
        for column in x.T
        for threshold in np.unique(column)
        for default_left in (True, False)
    ]
    valid_splits = [
        left for left in splits if min(hessian[left].sum(), hessian[~left].sum()) >= 1
    ]
    if max_depth and valid_splits:
        left = max(valid_splits, key=lambda mask: score(mask) + score(~mask))
        if score(left) + score(~left) > score(left | ~left) + 1e-6:
            for child in (left, ~left):
                leaf_weights[child] = exhaustive_leaves(
                    x[child], gradient[child], hessian[child], max_depth - 1
                )
    return leaf_weights


def test_trees_match_exhaustive_search(spark):
    rows = noisy_rows("p", 500, seed=1)
    x = np.array([(row["a"], row["b"]) for row in rows])
    y = np.array([row["y"] for row in rows])
    expected = np.zeros(len(rows))
    for _ in range(SMALL_MODEL_PARAMS.n_trees):
        p = 1 / (1 + np.exp(-expected))
        expected += SMALL_MODEL_PARAMS.eta * exhaustive_leaves(
            x, p - y, p * (1 - p), SMALL_MODEL_PARAMS.max_depth
        )

    artefact = train(spark, rows)["p"].model_artefact
    assert [margin(artefact, row) for row in rows] == pytest.approx(expected, abs=1e-4)


def test_model_is_independent_of_row_order_and_other_partitions(spark):
    target_rows = noisy_rows("m", 200, seed=2)
    other_rows = [
        row for name in "abcdefghijklnopq" for row in noisy_rows(name, 150, ord(name))
    ]
    assert (
        train(spark, other_rows + target_rows[::-1])["m"]
        == train(spark, target_rows)["m"]
    )


def test_edge_case_partitions_produce_valid_models(spark):
    rows = [
        ("single", 3.0, 4.0, 1),
        *[("one class", float(i), 1.0, 0) for i in range(20)],
        *[("no values", value, None, 1) for value in (None, math.nan, math.inf)],
        *[("told by absence", None if i % 2 else 5.0, 1.0, i % 2) for i in range(40)],
        (None, 1.0, 1.0, 1),
        ("unlabelled", 1.0, 1.0, None),
        ("unlabelled", 1.0, 1.0, 9),
    ]
    models = train(spark, rows, Hyperparameters())
    assert {name: model.num_rows for name, model in models.items()} == {
        "single": 1,
        "one class": 20,
        "no values": 3,
        "told by absence": 40,
    }
    for name, a, b, y in rows[:-3]:
        assert (margin(models[name].model_artefact, {"a": a, "b": b}) > 0) == y
    parsed = {name: json.loads(model.model_artefact) for name, model in models.items()}
    assert {len(model["trees"]) for model in parsed.values()} == {100}
    assert parsed["one class"]["features"] == [
        {"name": "a", "shift": 0, "min": 0, "max": 19},
        {"name": "b", "shift": 10, "min": 11, "max": 11},
    ]
    assert all(
        scaler["min"] == scaler["max"] == 0
        for scaler in parsed["no values"]["features"]
    )


def continuous_rows(partition_id, num_rows, seed):
    """Return `noisy_rows` with jitter added to all values of `a` and about half of `b`."""
    jitter = np.random.default_rng(seed).normal(size=(num_rows, 2))
    return [
        row | {"a": row["a"] + a, "b": row["b"] + max(b, 0)}
        for row, (a, b) in zip(noisy_rows(partition_id, num_rows, seed), jitter)
    ]


def test_distributed_training_matches_single_task_training(spark):
    rows = continuous_rows("p", 3000, seed=6)
    settings = replace(SMALL_MODEL_PARAMS, patience=4)
    single_task_models = train(spark, rows, settings, F.col("is_test"), task_rows=3000)
    assert (
        train(spark, rows, settings, F.col("is_test"), task_rows=2999)
        == single_task_models
    )
    assert (
        max(map(depth, json.loads(single_task_models["p"].model_artefact)["trees"]))
        == 3
    )

    other_rows = [row | {"b": None} for row in continuous_rows("other", 5000, seed=7)]
    shuffle_conf = {
        COLLECT_BYTES.setting: 0,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with using_settings(spark, shuffle_conf):
        distributed_models = train(
            spark, other_rows + rows[::-1], settings, F.col("is_test"), task_rows=2999
        )
    assert distributed_models == single_task_models | train(
        spark, other_rows, settings, F.col("is_test")
    )


@pytest.mark.usefixtures("small_batches")
def test_candidates_share_passes_and_large_groups_train_in_batches(
    spark, monkeypatch, caplog
):
    group_sizes = {"hot": 900, "large": 400, "larger": 500, "small": 60}
    training_df = make_df(
        spark,
        TRAINING_SCHEMA,
        [r for name, n in group_sizes.items() for r in continuous_rows(name, n, n)],
    )
    candidates = [SMALL_MODEL_PARAMS, Hyperparameters(eta=0.9, max_depth=1, n_trees=2)]
    single_task_models = collect_sorted(train_models(training_df, SPEC, candidates))
    monkeypatch.setattr(cluster_training, "NODES_PER_WAVE", 150)
    caplog.set_level("INFO", "panelcast")
    with using_settings(spark, {TASK_GROUP_ROWS.setting: 100}):
        assert (
            collect_sorted(train_models(training_df, SPEC, candidates))
            == single_task_models
        )
    assert caplog.text.count("boosting across") == 2


def test_distributed_shared_model_matches_single_task_model(
    spark, tiny_dir, monkeypatch, caplog
):
    monkeypatch.setattr(
        training, "configured_settings", lambda: Hyperparameters(n_trees=4)
    )
    single_task_result = collect_sorted(training.shared_model_train(spark, tiny_dir))
    caplog.set_level("INFO", "panelcast")
    with using_settings(spark, {TASK_GROUP_ROWS.setting: 100}):
        assert (
            collect_sorted(training.shared_model_train(spark, tiny_dir))
            == single_task_result
        )
    assert int(re.search(r"boosting across (\d+) tasks", caplog.text)[1]) > 1


def test_training_leaves_only_models_in_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*/*"))
    train(spark, noisy_rows("p", 50, seed=1))
    assert [path.name for path in set(checkpoint_dir.glob("*/*")) - existing_paths] == [
        "models"
    ]


@pytest.mark.parametrize("options", [{}, {"task_rows": 100}], ids=["task", "cluster"])
def test_early_stopping_when_held_out_loss_stops_improving(spark, options):
    rows = noisy_rows("p", 120, seed=3)
    rows.append(rows[0] | {"b": 1000.0})
    settings = Hyperparameters(eta=1, max_depth=2, n_trees=30, patience=2)
    train_only_rows = [
        row | {"is_test": False} for row in noisy_rows("unwatched", 30, seed=4)
    ]
    test_only_rows = [rows[0] | {"partition_id": "untrained"}]
    all_rows = rows + train_only_rows + test_only_rows
    models = train(spark, all_rows, settings, held_out=F.col("is_test"), **options)

    assert set(models) == {"p", "unwatched"} and models["unwatched"].n_trees == 30
    model = models["p"]
    assert np.argmin(model.test_loss) + 1 == model.n_trees == len(model.test_loss) - 2
    for is_test, losses in ((True, model.test_loss), (False, model.train_loss)):
        split_rows = [row for row in rows if row["is_test"] == is_test]
        wrong_class_margins = [
            margin(model.model_artefact, row) * (1 - 2 * row["y"]) for row in split_rows
        ]
        assert losses[model.n_trees - 1] == pytest.approx(
            np.logaddexp(0, wrong_class_margins).mean()
        )
    refit_settings = replace(settings, n_trees=model.n_trees, patience=None)
    refit_models = train(
        spark, [row for row in rows if not row["is_test"]], refit_settings
    )
    assert refit_models["p"].model_artefact == model.model_artefact


def test_task_retries_do_not_change_models(spark):
    def fail_first_attempts(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    training_df = make_df(spark, TRAINING_SCHEMA, noisy_rows("p", 300, seed=5))
    retried_df = train_models(
        training_df.mapInArrow(fail_first_attempts, training_df.schema),
        SPEC,
        [SMALL_MODEL_PARAMS],
    )
    assert collect_sorted(retried_df) == collect_sorted(
        train_models(training_df, SPEC, [SMALL_MODEL_PARAMS])
    )


@pytest.mark.parametrize(
    "settings",
    ['{"eta": 0}', '{"eta": "0.2"}', '{"max_depth": 0}', '{"depth": 3}', "null"],
)
def test_rejects_invalid_hyperparameters(settings):
    with pytest.raises(ValueError):
        Hyperparameters.from_json(f'{{"hyperParameters": {settings}}}')


@pytest.mark.parametrize(
    "query",
    [
        training.micromodel_tune,
        training.micromodel_boosting_curve,
        training.micromodel_train,
        training.micromodel_lifecycle,
        training.shared_model_train,
        runs.named_table_publish,
        training.micromodel_stored_transform,
    ],
)
def test_collect_limit_applies_across_all_passes(spark, tiny_dir, monkeypatch, query):
    settings = Hyperparameters(n_trees=6, max_depth=1)
    # Allow enough bytes for one pass in which every task returns the root histograms of four models.
    max_bytes = 34_000 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        training, "TUNING_CANDIDATES", [settings, replace(settings, eta=0.1)]
    )
    for module in (training, cohorts):
        monkeypatch.setattr(module, "configured_settings", lambda: settings)
    original_boost = cluster_training.boost
    collected_bytes = []

    def instrumented_boost(*args):
        with usage_of(spark) as usage:
            result = original_boost(*args)
        collected_bytes.append(usage.collected_bytes())
        return result

    monkeypatch.setattr(cluster_training, "boost", instrumented_boost)
    with using_settings(
        spark, {TASK_GROUP_ROWS.setting: 100, COLLECT_BYTES.setting: max_bytes}
    ):
        query(spark, tiny_dir)
    assert collected_bytes and sum(collected_bytes) < max_bytes


def test_passes_skip_query_planning_and_margin_checkpoints_do_not_change_models(
    spark, monkeypatch
):
    monkeypatch.setattr(cluster_training, "TREES_PER_CHECKPOINT", 2)
    rows = continuous_rows("p", 600, seed=8)
    settings = replace(SMALL_MODEL_PARAMS, n_trees=5, patience=5)
    with usage_of(spark) as usage:
        distributed_models = train(
            spark, rows, settings, F.col("is_test"), task_rows=100
        )
    assert distributed_models == train(spark, rows, settings, F.col("is_test"))
    # Only the three block checkpoints need query plans: one write and one read each.
    assert sum("row_block" in plan for plan in usage.plans()) <= 6
