"""Tests for stupid-backoff scoring against a recursive reference implementation."""

import math
import random

import pytest

from panelcast.llm import backoff
from panelcast.llm.backoff import score_with_backoff
from tests.builders import collect_sorted
from tests.llm import brute_force
from tests.llm.samples import make_corpus


def generate_random_texts(seed, count):
    rng = random.Random(seed)
    return [
        " ".join(rng.choices("aAbcdefghé", k=rng.randrange(12))) for _ in range(count)
    ]


def test_scores_match_hand_computed_values(spark):
    scored_df = score_with_backoff(
        make_corpus(spark, ["a b c x", None]), make_corpus(spark, ["a b d b c"])
    )
    log_score = math.log(1 / 5 * 1 * (0.4 * 1 / 2) * (0.4**3 / 5))
    assert collect_sorted(scored_df) == [
        (0, 4, 1, 4, pytest.approx(log_score), pytest.approx(math.exp(-log_score / 4))),
        (1, 0, 0, 0, 0, None),
    ]


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize(
    "order, counted", [(1, None), (3, None), (4, generate_random_texts(2, 60)), (2, [])]
)
def test_scores_match_brute_force(spark, order, counted):
    texts = [
        None,
        "",
        " \n",
        "own own own own",
        "twin text",
        "twin\ttext",
        "b " * 70_000,
    ]
    texts += generate_random_texts(1, 80)
    reference_df = None if counted is None else make_corpus(spark, counted)
    actual = collect_sorted(
        score_with_backoff(make_corpus(spark, texts), reference_df, order),
        "doc_id",
        "log_score",
    )
    expected = brute_force.backoff_scores(texts, counted, order)
    assert [score for _, score in actual] == pytest.approx(expected)


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize("counted", [None, generate_random_texts(4, 90)])
def test_scores_are_independent_of_block_partitioning(spark, monkeypatch, counted):
    monkeypatch.setattr(backoff, "BLOCKS_PER_LANE", 4)
    texts = generate_random_texts(3, 90)
    reference_df = counted and make_corpus(spark, counted)
    actual = collect_sorted(
        score_with_backoff(make_corpus(spark, texts), reference_df, 2),
        "doc_id",
        "log_score",
    )
    expected = brute_force.backoff_scores(texts, counted, 2)
    assert [score for _, score in actual] == pytest.approx(expected)


def test_words_unique_to_one_document_are_unknown_regardless_of_frequency(spark):
    scored_df = score_with_backoff(
        make_corpus(spark, ["shared once twice twice", "shared", "alone"])
    )
    assert collect_sorted(scored_df, "doc_id", "n_unknown") == [(0, 3), (1, 0), (2, 1)]
