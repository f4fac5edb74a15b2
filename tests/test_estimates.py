"""Tests comparing sketch-based estimates with exact values."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators.forecast.audits import estimate_active_series
from panelcast.operators.models.metrics import estimate_auc
from panelcast.queries import datasets, preparation, scoring
from panelcast.queries.datasets_sql import LABELLED_ROWS
from panelcast.queries.preparation_sql import IN_SCOPE_ROWS, RATE_HISTORY
from panelcast.queries.scoring_sql import score_rows_sql
from panelcast.sources.schemas import FEATURES, SERIES_KEY
from tests.builders import make_fact, make_facts_df, make_df, collect_sorted
from tests.comparison import run_sql


def assert_near_rank(values, estimate, quantile, relative_error):
    rank_tolerance = relative_error * len(values) + 1
    assert estimate in values
    assert (values < estimate).sum() <= quantile * len(values) + rank_tolerance
    assert (values <= estimate).sum() >= quantile * len(values) - rank_tolerance


def exact_auc(labels, margins):
    return (
        np.sign(np.subtract.outer(margins[labels == 1], margins[labels == 0])).mean()
        + 1
    ) / 2


def test_approx_series_and_company_counts_are_within_tolerance(spark, untidy_dir):
    rows_by_key = defaultdict(list)
    for row in run_sql(IN_SCOPE_ROWS, untidy_dir).to_pylist():
        group = row["pnl_group"]
        month = row["renewal_month"]
        for rollup_key in (
            ("month", group, month),
            ("group", group, None),
            ("all", None, None),
        ):
            rows_by_key[rollup_key].append(row)
    estimates = preparation.approx_series_counts(spark, untidy_dir).collect()
    assert len(estimates) == len(rows_by_key)
    for estimate in estimates:
        rows = rows_by_key[estimate[:3]]
        series = {tuple(row[name] for name in SERIES_KEY) for row in rows}
        companies = {row["company"] for row in rows} - {None}
        assert estimate.n_rows == len(rows)
        assert estimate.approx_series == pytest.approx(len(series), rel=0.03)
        assert estimate.approx_companies == pytest.approx(len(companies), rel=0.03)


def test_approx_counts_are_within_tolerance_at_high_cardinality(spark):
    company_ids = F.explode(F.sequence(F.lit(1), F.lit(100_000)).cast("array<string>"))
    source_df = make_facts_df(
        spark, [make_fact("", -2, 1, 1), make_fact("", -1, 1, 1)]
    ).withColumn("company", company_ids)
    for estimate in estimate_active_series(source_df).collect():
        assert estimate[-2:] == pytest.approx((100_000, 100_000), rel=0.03)


def test_approx_rate_quantiles_are_within_rank_tolerance(spark, small_dir):
    history_pdf = run_sql(
        f"{RATE_HISTORY} WHERE renewal_rate IS NOT NULL", small_dir
    ).to_pandas()
    groups = history_pdf.groupby(["pnl_group", "renewal_month"])["renewal_rate"]
    rates = {key: values.to_numpy() for key, values in groups}
    estimates = preparation.approx_rate_quantiles(spark, small_dir).collect()
    assert sorted(estimate[:2] for estimate in estimates) == sorted(rates)
    for estimate in estimates:
        assert estimate.n_series == len(rates[estimate[:2]])
        for percentile in (10, 50, 90):
            assert_near_rank(
                rates[estimate[:2]], estimate[f"p{percentile}"], percentile / 100, 0.002
            )


@pytest.mark.parametrize("tables", ["small_dir", "untidy_dir"])
def test_approx_feature_quantiles_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    train_pdf = run_sql(
        f"{LABELLED_ROWS} AND fold_id BETWEEN 1 AND 4", data_dir
    ).to_pandas()
    estimates = datasets.approx_feature_quantiles(spark, data_dir).collect()
    assert (
        len({estimate[:3] for estimate in estimates})
        == len(estimates)
        == 2 * len(FEATURES) * 19
    )
    for estimate in estimates:
        values = train_pdf.loc[
            train_pdf["parity"] == estimate.partition_id, estimate.feature
        ].to_numpy(float)
        values = values[np.isfinite(values)]
        assert estimate.n_values == len(values)
        assert_near_rank(values, estimate.quantile_value, estimate.pct / 100, 0.002)


def test_approx_auc_of_stored_models_is_within_tolerance(spark, small_dir):
    holdout_sql = score_rows_sql(
        f"{LABELLED_ROWS} AND fold_id = 0", "parity", "v1", "v2"
    )
    expected = []
    for key, group_pdf in (
        run_sql(holdout_sql, small_dir).to_pandas().groupby(["model_version", "parity"])
    ):
        labels = group_pdf["has_diabetes"].to_numpy()
        auc = pytest.approx(
            exact_auc(labels, group_pdf["margin"].to_numpy()), abs=0.003
        )
        expected.append((*key, labels.sum(), (1 - labels).sum(), auc))
    assert collect_sorted(scoring.approx_model_auc(spark, small_dir)) == expected


def test_approx_auc_handles_ties_clustered_margins_and_missing_class(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 3000)
    base_margins = rng.normal(labels, 1)
    margins = {
        "clustered": 5 + base_margins * 1e-9,
        "constant": base_margins * 0,
        "tied": base_margins.round(),
    }
    rows = [
        (name, *pair)
        for name, group_margins in margins.items()
        for pair in zip(labels, group_margins)
    ]
    rows += [("x negatives", 0, 1.0), ("y positives", 1, 1.0), ("z unscored", 1, None)]
    estimates_df = estimate_auc(
        make_df(spark, "name string, y int, margin double", rows), ["name"], "y"
    )
    assert collect_sorted(estimates_df, "name", "auc") == [
        *[
            (name, pytest.approx(exact_auc(labels, margins[name]), abs=0.003))
            for name in margins
        ],
        ("x negatives", None),
        ("y positives", None),
    ]
