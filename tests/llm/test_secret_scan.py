"""Tests for secret scanning. All credentials and keys in this file are fake."""

import random
import string

import pytest
from pyspark.sql import functions as F

from panelcast.llm.secret_scan import (
    ALPHABET,
    generate_training_samples,
    randomness_score,
    redact_secrets,
    scan_secrets,
    train_secret_model,
)
from tests.builders import make_df, collect_sorted
from tests.llm import brute_force
from tests.llm.samples import make_corpus, generate_text

# Fake key, for testing only.
FAKE_SECRET = "q7Zx0Lm4Rk9Tb2Vw8Yc1Nd6H"


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_model(
        generate_training_samples(
            make_corpus(spark, [generate_text(n, 400) for n in range(40)])
        )
    )


def test_pattern_detection_matches_reference_regexes(spark, model):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "toKen",
        "=",
        ":",
        " ",
        "'",
        '"',
        "é",
    ]
    fragments += [
        "AKIA",
        "A1B2C3D4",
        "0123456789ab",
        "abcde",
        "\U0001f600",
        "\n",
        "token=",
        ".-",
    ]
    rng = random.Random(3)
    weights = [1] * 11 + [3, 7, 7] + [1] * 5
    texts = [None, "", "token: token: abcdef"]
    texts += ["".join(rng.choices(fragments, weights, k=60)) for _ in range(300)]
    rows = collect_sorted(
        scan_secrets(make_corpus(spark, texts), model), "doc_id", "secrets"
    )
    pattern_spans = [
        [span for span in spans if span.kind != "random"] for _, spans in rows
    ]
    assert pattern_spans == list(map(brute_force.pattern_secrets, texts))
    assert {span.kind for spans in pattern_spans for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(4)
    alphabets = [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + string.digits,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in [*alphabets, "0123456789ABCDEF"] * 50
    ]
    identifiers = [
        generate_text(seed, 5).replace(" ", sep)
        for seed in range(100, 130)
        for sep in ("", "_")
    ]
    identifiers += [
        "getElementsByClassName",
        "MAXIMUM_RETRY_INTERVAL",
        "internationalization",
    ]
    identifiers += [
        "src/main/resources/application",
        "Donaudampfschifffahrtsgesellschaft",
        "-" * 40,
    ]
    flagged_df = scan_secrets(make_corpus(spark, keys + identifiers), model).filter(
        F.size("secrets") > 0
    )
    flagged_texts = {text for (text,) in collect_sorted(flagged_df, "text")}
    assert flagged_texts <= set(keys) and len(flagged_texts) > 0.97 * len(keys)


def test_redacts_keys_embedded_in_paths(spark, model):
    # Fake URLs and keys, for testing only.
    path = "example/services/deploy/notifications/internal/settings"
    keys = [FAKE_SECRET, f"{FAKE_SECRET[:8]}/{FAKE_SECRET[8:16]}-{FAKE_SECRET[16:]}"]
    candidates = [
        candidate.replace("/", separator)
        for key in keys
        for candidate in (f"{path}/{key}", f"{key}/{path}", f"{path}/{key}/{path}")
        for separator in "/_-+"
    ]
    candidates.append(f"{path}/" * 2000 + FAKE_SECRET)
    docs = make_corpus(
        spark,
        [f"see https://hooks.{candidate} now" for candidate in (path, *candidates)],
    )
    redacted = [
        text
        for _, text in collect_sorted(
            redact_secrets(docs, model, "#"), "doc_id", "text"
        )
    ]
    assert redacted == [
        f"see https://hooks.{path} now",
        *["see https://hooks.# now"] * len(candidates),
    ]


def test_candidate_is_classified_by_highest_scoring_substring(spark, model):
    # Words and fake key fragments, for testing only.
    rng = random.Random(5)
    fragments = ["".join(rng.choices(ALPHABET, k=size)) for size in [*range(24)] * 2]
    fragments += generate_text(1, 100).split()
    candidates = [
        "/".join(rng.choices(fragments, k=rng.randint(1, 8))) for _ in range(400)
    ]
    expected = [
        (n,)
        for n, text in enumerate(candidates)
        if brute_force.is_random(text, model, ALPHABET)
    ]
    flagged_df = scan_secrets(make_corpus(spark, candidates), model).filter(
        F.array_contains("secrets.kind", "random")
    )
    assert (
        0 < len(expected) < len(candidates)
        and collect_sorted(flagged_df, "doc_id") == expected
    )


def test_markov_chains_are_trained_on_custom_samples(spark):
    def train_model(*samples):
        return train_secret_model(
            make_df(spark, "value string, is_random boolean", samples)
        )

    custom_model = train_model(
        ("ab" * 50, True), ("aa bb" * 50, False), (None, True), ("ab", None)
    )
    values_df = make_df(spark, "value string", [("aaaa",), ("abab",), ("é",), (None,)])
    scores = dict(
        values_df.select(
            "value", randomness_score(F.col("value"), custom_model)
        ).collect()
    )
    assert scores["aaaa"] < 0 < scores["abab"] and scores["é"] is scores[None] is None
    assert collect_sorted(
        scan_secrets(make_corpus(spark, [FAKE_SECRET]), train_model(("ab", True))),
        "secrets",
    ) == [([],)]


def test_redaction_merges_overlapping_secrets_and_preserves_other_text(spark, model):
    texts = [
        None,
        "",
        "clean \n text",
        f"\U0001f600 {FAKE_SECRET}, token='{'0a' * 20}' é",
        FAKE_SECRET,
    ]
    redacted = collect_sorted(
        redact_secrets(make_corpus(spark, texts), model, "#"), "doc_id", "text"
    )
    assert redacted == list(enumerate([*texts[:3], "\U0001f600 #, #' é", "#"]))


def test_redacts_document_with_many_secrets(spark, model):
    docs = make_corpus(spark, ["é secret=abcdef\n" * 30_000])
    assert collect_sorted(redact_secrets(docs, model, "#"), "text") == [
        ("é #\n" * 30_000,)
    ]
