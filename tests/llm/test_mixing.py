"""Check token budgets against hand-computed values and sampling against a sequential reference."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from panelcast.llm.mixing import (
    Level,
    Mixture,
    mix_documents,
    plan_budgets,
    select_mixture,
)
from tests.builders import make_df, collect_sorted
from tests.llm.samples import make_corpus

LEVELS = [Level("lang", {"en": 3, "de": 1, "xx": 0}), Level("source", {"big": 2})]
LEAF_SIZES = {
    ("en", "big"): 500,
    ("en", "small"): 10,
    ("en", None): 200,
    ("de", "big"): 900,
}


@pytest.mark.parametrize(
    "total, max_epochs, budgets",
    [
        pytest.param(48, 1, [18, 9, 9, 12], id="by weight alone"),
        pytest.param(400, 3, [180, 30, 90, 100], id="siblings make up a shortage"),
        pytest.param(1200, 1, [500, 10, 200, 490], id="then the parent's siblings"),
        pytest.param(9999, 1.5, [750, 15, 300, 1350], id="everything runs short"),
    ],
)
def test_plan_budgets(spark, total, max_epochs, budgets):
    rows = [
        (list(path), 1, size)
        for path, size in (LEAF_SIZES | {("xx", "big"): 1000}).items()
    ]
    leaves_df = make_df(
        spark, "path array<string>, n_documents bigint, n_tokens bigint", rows
    )
    planned = plan_budgets(
        leaves_df, Mixture(LEVELS, total, max_epochs=max_epochs)
    ).collect()
    assert {tuple(leaf.path): leaf.budget for leaf in planned} == dict(
        zip(LEAF_SIZES, budgets)
    )


@pytest.fixture
def docs(spark):
    sources = ["big", "big", "big", "small", None]
    return make_corpus(
        spark, [(n, "w " * (n % 7), "en", sources[n % 5]) for n in range(350)]
    )


def test_each_leaf_fills_budget_in_seeded_epoch_order(docs):
    mixture = Mixture(LEVELS, total_tokens=1000, max_epochs=2, seed=5)
    all_rows = select_mixture(docs, replace(mixture, total_tokens=10**6)).collect()
    assert len(all_rows) == 2 * 300

    remaining_budget = {"big": 500, "small": 250, None: 250}
    expected = []
    for row in sorted(all_rows, key=lambda row: (row.epoch, row.draw)):
        if used_tokens := min(row.n_tokens, remaining_budget[row.source]):
            expected.append((row.doc_id, row.epoch, used_tokens))
            remaining_budget[row.source] -= used_tokens
    selected_df = select_mixture(docs.repartition(5), mixture)
    assert collect_sorted(selected_df, "doc_id", "epoch", "used_tokens") == sorted(
        expected
    )
    assert len({row.draw for row in all_rows}) == len(all_rows)
    reseeded_df = select_mixture(docs, replace(mixture, seed=6))
    assert collect_sorted(reseeded_df, "doc_id", "epoch", "used_tokens") != sorted(
        expected
    )


@pytest.mark.usefixtures("beyond_broadcast")
def test_deduplicates_rows_and_accepts_custom_token_counts(docs):
    mixture = Mixture(LEVELS[:1], corpus_share=2, max_epochs=2)
    mixed_rows = mix_documents(docs.union(docs), mixture, F.length("text")).collect()
    assert Counter(row.doc_id for row in mixed_rows) == {
        n: 2 for n in range(350) if n % 7
    }
    assert all(row.used_tokens == len(row.text) for row in mixed_rows)


@pytest.mark.parametrize("weight", [-1, float("nan"), float("inf")])
def test_rejects_invalid_weights(weight):
    with pytest.raises(ValueError):
        Level("lang", {"en": weight})
