"""Tests for model loading, scoring and evaluation metrics."""

import json
import math
import random

import pytest

from panelcast.limits import BROADCAST_BYTES, ROWS_PER_SHARD
from panelcast.operators.models.artefacts import filter_usable_models
from panelcast.operators.models.inspection import build_metadata_report
from panelcast.operators.models.metrics import (
    evaluation_metadata,
    compute_error_metrics,
)
from panelcast.operators.models.scoring import Scorer
from panelcast.session import using_settings
from panelcast.sources.schemas import PARTITION_MODELS
from tests.builders import make_df, collect_sorted
from tests.models import margin, random_model

FEATURES = ["a", "b", "c"]
MODEL_SCHEMA = "partition_id string, model_artefact string"

SCALERS = [{"name": name, "shift": 0, "min": 0, "max": 1.5} for name in FEATURES]
SPLIT = {"feature": 2, "threshold": 0.5, "yes": 1, "no": 2, "missing": 1}
LEAF = {"leaf": 1}


def make_artefact(**overrides):
    model = {
        "format": 1,
        "features": SCALERS,
        "base": 0,
        "trees": [[SPLIT, LEAF, LEAF]],
    }
    return json.dumps(model | overrides)


def make_artefact_with_split(**overrides):
    return make_artefact(trees=[[LEAF], [SPLIT | overrides, LEAF, LEAF]])


VALID_ARTEFACTS = {
    "plain": make_artefact(),
    "no trees": make_artefact(trees=[]),
    "whole numbers with a point": make_artefact(
        format=1.0, trees=[[SPLIT | {"yes": 1.0}, LEAF, LEAF]]
    ),
    "with a transform": make_artefact(format=2, transform={"a": "a + b"}),
    "extra fields": make_artefact(
        note={"trees": "é"}, trees=[[{"cover": [1], "leaf": -2.5e-3}]]
    ),
    "reordered": "\n "
    + json.dumps(json.loads(make_artefact()), sort_keys=True, indent=2)
    + "\r\n",
}
# These artefacts are intentionally malformed.
INVALID_ARTEFACTS = {
    "null": None,
    "empty": "",
    "cut off": make_artefact()[:-1],
    "trailing text": make_artefact() + "x",
    "trailing brace": make_artefact() + "}",
    "trailing field": make_artefact() + ',"more":1',
    "two objects": f"{make_artefact()},{make_artefact()}",
    "closes a list": make_artefact() + '],"x":[{}',
    "transform lacking": make_artefact(format=2),
    "in a list": f"[{make_artefact()}]",
    "single quotes": make_artefact().replace('"', "'"),
    "other case": make_artefact().replace("trees", "Trees"),
    "old format": make_artefact(format=0),
    "format as text": make_artefact(format="1"),
    "no base": make_artefact(base=None),
    "base as text": make_artefact(base="0"),
    "base not a number": make_artefact(base=math.nan),
    "feature lacking": make_artefact(features=SCALERS[:2]),
    "feature twice": make_artefact(features=[*SCALERS, SCALERS[0]]),
    "feature without range": make_artefact(
        features=[*SCALERS[:2], {"name": "c", "shift": 0}]
    ),
    "feature as number": make_artefact(features=[*SCALERS, 1]),
    "trees absent": make_artefact(trees=None),
    "trees as object": make_artefact(trees={}),
    "null tree": make_artefact(trees=[None]),
    "empty tree": make_artefact(trees=[[]]),
    "tree as object": make_artefact(trees=[[LEAF], LEAF]),
    "null node": make_artefact(trees=[[LEAF, None]]),
    "node as number": make_artefact(trees=[[LEAF, 1]]),
    "leaf as text": make_artefact(trees=[[{"leaf": "1"}]]),
    "leaf as truth": make_artefact(trees=[[{"leaf": True}]]),
    "loop": make_artefact_with_split(yes=0),
    "branch beyond the tree": make_artefact_with_split(no=3),
    "branch absent": make_artefact_with_split(missing=None),
    "fractional branch": make_artefact_with_split(missing=1.5),
    "unknown feature": make_artefact_with_split(feature=3),
    "negative feature": make_artefact_with_split(feature=-1),
    "threshold absent": make_artefact_with_split(threshold=None),
}


def test_filters_out_invalid_artefacts(spark):
    models_df = make_df(
        spark, MODEL_SCHEMA, (VALID_ARTEFACTS | INVALID_ARTEFACTS).items()
    )
    actual = collect_sorted(filter_usable_models(models_df, FEATURES), "partition_id")
    assert [name for (name,) in actual] == sorted(VALID_ARTEFACTS)


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize(
    "limits", [{}, {BROADCAST_BYTES.setting: 0, ROWS_PER_SHARD.setting: 25}]
)
def test_scores_each_row_with_its_partition_model(spark, limits):
    rng = random.Random(5)
    valid_models = {
        key: json.dumps(random_model(rng, FEATURES))
        for key in ["", "hot", *"aAbcdefgh"]
    }
    keys = [*list(valid_models)[:-1], None, "absent", "damaged", *["hot"] * 6]
    values = [None, math.nan, math.inf, -math.inf, *range(7)]
    rows = [
        {"id": row_id, "key": rng.choice(keys)}
        | {name: rng.choice(values) for name in FEATURES}
        for row_id in range(400)
    ]
    rows += rows[:20]
    models_df = make_df(spark, MODEL_SCHEMA, (valid_models | {"damaged": "{"}).items())
    features_df = make_df(
        spark, "id int, key string, a double, b double, c double", rows
    )

    def expected_margin(row):
        return (
            pytest.approx(margin(valid_models[row["key"]], row))
            if row["key"] in valid_models
            else None
        )

    with using_settings(spark, limits):
        scored_df = Scorer(models_df, FEATURES).add_margin(
            features_df.withColumnRenamed("key", "partition_id")
        )
    actual = collect_sorted(scored_df, "id", "margin")
    assert actual == [
        (row["id"], expected_margin(row))
        for row in sorted(rows, key=lambda row: row["id"])
    ]


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize(
    "limits", [{}, {BROADCAST_BYTES.setting: 0, ROWS_PER_SHARD.setting: 5}]
)
def test_each_model_applies_its_own_transform_once(spark, limits):
    trees = [[SPLIT | {"missing": 3}, {"leaf": 1}, {"leaf": 2}, {"leaf": 3}]]
    model_rows = [
        ("p", "old", make_artefact(trees=trees, transform={"c": "an extra field"})),
        (
            "p",
            "new",
            make_artefact(trees=trees, format=2, transform={"c": "1 - c", "a": "c"}),
        ),
        (
            "q",
            "new",
            make_artefact(trees=trees, format=2, transform={"c": "least(a, c) + 1"}),
        ),
    ]
    models_df = make_df(
        spark,
        "partition_id string, model_version string, model_artefact string",
        model_rows,
    )
    rows = [
        (1, "p", 9.0, 0.0, 0.0),
        (2, "q", 0.0, 0.0, 0.0),
        (3, "q", math.nan, 0.0, math.inf),
    ]
    features_df = make_df(
        spark, "id int, partition_id string, a double, b double, c double", rows * 20
    )
    with using_settings(spark, limits):
        scored_df = Scorer(models_df, FEATURES, versions=["old", "new"]).add_margins(
            features_df, ["id"]
        )
    assert (
        collect_sorted(scored_df)
        == [(1, [1, 2])] * 20 + [(2, [None, 2])] * 20 + [(3, [None, 3])] * 20
    )


def test_error_metrics_for_mixed_and_constant_labels(spark):
    pairs_by_group = {
        "mixed": [(1, 2.0), (0, -2.0), (1, 0.0), (0, -2.0), (1, None)],
        "right": [(1, 800.0)],
        "wrong": [(0, -1.0), (0, 800.0)],
        "unscored": [(1, None)],
    }
    rows = [(name, *pair) for name, pairs in pairs_by_group.items() for pair in pairs]
    metrics_df = compute_error_metrics(
        make_df(spark, "name string, y int, margin double", rows), ["name"], "y"
    )
    mixed_loss = (3 * math.log1p(math.exp(-2)) + math.log(2)) / 4
    assert collect_sorted(
        metrics_df, "name", "num_rows", "mae", "mse", "r2", "log_loss"
    ) == [
        ("mixed", 4, 0.25, 0.25, 0, pytest.approx(mixed_loss)),
        ("right", 1, 0, 0, 1, 0),
        ("wrong", 2, 0.5, 0.5, 0, pytest.approx((800 + math.log1p(math.exp(-1))) / 2)),
    ]
    (metadata_json,) = (
        metrics_df.filter("name = 'mixed'").select(evaluation_metadata()).first()
    )
    assert json.loads(metadata_json) == {
        "num_rows": 4,
        "metrics": {"MAE": "0.25", "MSE": "0.25", "R2": "0.00"},
    }


# The malformed JSON strings are synthetic test data.
METADATA_CASES = {
    '{"hyper_parameters": {"max_depth": 6, "eta": 1}, "num_rows": 5}': (
        True,
        5,
        1.0,
        6,
    ),
    '{"num_rows": 9007199254740993}': (True, 2**53 + 1, None, None),
    '{"hyper_parameters": {"eta": 2e-1}}': (True, None, 0.2, None),
    '{"num_rows": "5", "hyper_parameters": {"eta": "0.2", "max_depth": 6}}': (
        True,
        None,
        None,
        6,
    ),
    '{"num_rows": 5.5, "hyper_parameters": {"max_depth": 3000000000}}': (
        True,
        None,
        None,
        None,
    ),
    '{"num_rows": 9223372036854775808}': (True, None, None, None),
    '{"hyper_parameters": {"eta": true}}': (True, None, None, None),
    '{"hyper_parameters": [{"eta": 0.2}], "num_rows": 5}': (True, 5, None, None),
    '{"hyper_parameters": "none", "num_rows": 5}': (True, 5, None, None),
    '{"Num_Rows": 5}': (True, None, None, None),
    " {} ": (True, None, None, None),
    '{"num_rows": 5, "hyper_parameters": {e}}': (False, None, None, None),
    '{"num_rows": 5}],"x":[{}': (False, None, None, None),
    '{"num_rows": 5},{"_seal": 1}]': (False, None, None, None),
    '{"num_rows": 6.0}': (True, 6, None, None),
    **dict.fromkeys(
        [
            None,
            "",
            "null",
            "5",
            '""',
            "[]",
            "[{}]",
            '{"num_rows": 5',
            '{"num_rows": 5}}',
            "{},{}",
        ],
        (False, None, None, None),
    ),
}


def test_metadata_report_extracts_only_numeric_fields_from_valid_json_objects(spark):
    models_df = make_df(
        spark,
        PARTITION_MODELS,
        [(repr(text), "v", 5, text, "é") for text in METADATA_CASES],
    )
    report_df = build_metadata_report(models_df)
    actual = collect_sorted(
        report_df, "partition_id", "metadata_ok", "meta_num_rows", "eta", "max_depth"
    )
    assert actual == sorted(
        (repr(text), *fields) for text, fields in METADATA_CASES.items()
    )
