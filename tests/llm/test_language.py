"""Tests for language identification against a reference naive Bayes model on unhashed n-grams."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm.language import (
    MODEL_BYTES,
    identify_languages,
    filter_by_language,
    ngram_counts,
    train_language_model,
)
from panelcast.session import using_settings
from tests.builders import collect_sorted
from tests.llm.samples import SYLLABLES, make_corpus, generate_text


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (0, generate_text(seed, 40, lang), lang)
        for lang in SYLLABLES
        for seed in range(5)
    ]
    return train_language_model(
        make_corpus(spark, [*rows, (1, None, "xx"), (2, "unlabelled", None)])
    )


def test_scores_match_naive_bayes_posteriors(spark):
    def count_ngrams(text):
        padded = f" {text.lower()} "
        return Counter(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )

    training_rows = [("abab", "x"), ("abab", "x"), ("bÄ\U0001f600a", "y")]
    model = train_language_model(
        make_corpus(spark, [(0, *row) for row in training_rows]), 3, 19, 0.5
    )

    def joint_probability(text, lang):
        sample_counts = [
            count_ngrams(sample) for sample, label in training_rows if label == lang
        ]
        counts = sum(sample_counts, Counter())
        likelihoods = [
            counts[ngram] / counts.total() / 2 + 2**-20
            for ngram in count_ngrams(text).elements()
        ]
        return len(sample_counts) * math.prod(likelihoods)

    texts = ["a", "B", "ä", "q"]
    actual = collect_sorted(
        identify_languages(make_corpus(spark, texts), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    for doc_id, lang, score in actual:
        joint_probs = {name: joint_probability(texts[doc_id], name) for name in "xy"}
        assert lang == max(joint_probs, key=joint_probs.get)
        assert score == pytest.approx(
            joint_probs[lang] / sum(joint_probs.values()), abs=1e-5
        )


def test_classifies_unseen_documents_using_full_text(spark, model):
    rows = [(0, generate_text(99, 5, lang).upper(), "misleading") for lang in SYLLABLES]
    rows += [
        (1, f"{generate_text(1, 3000)} {generate_text(2, 9000, 'de')}"),
        (2, None),
        (2, ""),
        (2, "12 ?!"),
    ]
    actual = collect_sorted(
        identify_languages(make_corpus(spark, rows), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert actual == [
        *[(0, lang, pytest.approx(1)) for lang in sorted(SYLLABLES)],
        (1, "de", 1),
        *[(2, "und", 0)] * 3,
    ]


def test_counts_ngrams_across_chunk_boundaries():
    _, features, counts = ngram_counts(pa.array(["abc" * 1_000_000]), 3, 19)
    totals = np.bincount(features, counts)
    assert sorted(totals[totals > 0]) == [
        1,
        1,
        1,
        1,
        2,
        *[999_999] * 3,
        *[1_000_000] * 6,
    ]


def test_ties_break_alphabetically_and_fail_confidence_threshold(spark):
    docs_df = make_corpus(spark, [(0, "same", "b"), (1, "same", "a")])
    tied_model = train_language_model(docs_df)
    assert (
        collect_sorted(identify_languages(docs_df, tied_model), "lang_pred", "score")
        == [("a", 0.5)] * 2
    )
    assert filter_by_language(docs_df, tied_model).count() == 0


def test_filter_overwrites_lang_with_predicted_language(spark, model):
    docs_df = make_corpus(
        spark,
        [
            (0, generate_text(7, 9), None),
            (1, generate_text(7, 9, "de"), "en"),
            (2, "42", "en"),
        ],
    )
    assert collect_sorted(filter_by_language(docs_df, model), "doc_id", "lang") == [
        (0, "en"),
        (1, "de"),
    ]
    assert collect_sorted(
        filter_by_language(docs_df, model, languages=["de"]), "doc_id"
    ) == [(1,)]


def test_language_is_undetermined_without_training_labels(spark):
    docs_df = make_corpus(spark, ["text"])
    assert collect_sorted(
        identify_languages(docs_df, train_language_model(docs_df)), "lang_pred"
    ) == [("und",)]


def test_rejects_model_too_large_to_broadcast(spark):
    with using_settings(spark, {MODEL_BYTES.setting: 1 << 18}), pytest.raises(
        ValueError
    ):
        train_language_model(make_corpus(spark, [(0, "a", "x"), (1, "b", "y")]))
