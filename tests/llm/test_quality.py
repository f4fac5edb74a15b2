"""Check k-NN quality scores against a brute-force cosine ranking and on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm.quality import score_quality, term_counts, train_quality_model
from tests.builders import make_df, collect_sorted
from tests.llm.samples import make_corpus, generate_text

LABEL_SCHEMA = "doc_id bigint, quality int"


def text_of(number):
    """Generate a sample text, corrupting every fourth with all caps and "!!" or repeated words."""
    words = generate_text(number, 20 + number).split()
    if number % 4:
        return " ".join(words)
    return "!! ".join(words).upper() if number % 8 else " ".join(sorted(words[:4] * 9))


def collect_scores(spark, texts, model, n_neighbours):
    scored_df = score_quality(make_corpus(spark, texts), model, n_neighbours)
    return [score for _, score in collect_sorted(scored_df, "doc_id", "score")]


@pytest.fixture(scope="module")
def model(spark):
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]
    )
    return train_quality_model(
        make_corpus(spark, map(text_of, range(100))), labels_df, 12, max_examples=80
    )


def test_scores_match_brute_force_knn_and_detect_unseen_corrupted_text(spark, model):
    texts = [text_of(seed) for seed in range(100, 140)]
    expected = []
    for vector in model.embed(term_counts(pa.array(texts))):
        similarities, labels = zip(
            *sorted(zip(model.examples @ vector, model.labels))[-20:]
        )
        expected.append(np.average(labels, weights=np.maximum(similarities, 0)))
    assert model.examples.shape == (80, 12)
    assert collect_scores(spark, texts, model, 20) == pytest.approx(expected)
    assert collect_scores(spark, texts, model, 5) == [
        seed % 4 > 0 for seed in range(100, 140)
    ]


def test_null_and_blank_texts_get_mean_label(spark, model):
    assert collect_scores(spark, [None, "", " "], model, 5) == pytest.approx(
        [model.labels.mean()] * 3
    )


def test_includes_tied_neighbours_and_ignores_invalid_labels(spark):
    docs = make_corpus(spark, ["same text"] * 6 + [None])
    labels = [
        (0, 1),
        (1, 1),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, None),
        (5, 7),
        (6, 0),
        (None, 0),
        (99, 0),
    ]
    model = train_quality_model(docs, make_df(spark, LABEL_SCHEMA, labels))
    assert collect_scores(spark, ["same text"], model, 1) == [2.5 / 4]


def test_score_defaults_to_half_without_training_examples(spark):
    model = train_quality_model(
        make_corpus(spark, ["text"]), make_df(spark, LABEL_SCHEMA, [])
    )
    assert collect_scores(spark, ["text", None], model, 3) == [0.5, 0.5]
