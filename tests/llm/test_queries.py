"""Check the built-in corpus reports against brute-force references or held-out labels."""

import statistics
from collections import Counter

import pyarrow.parquet as pq
import pytest

from panelcast.llm import queries, queries_sql
from panelcast.llm.license_templates import PHRASES
from tests.comparison import assert_same_rows, run_sql
from tests.llm import brute_force

EQUIVALENT_SQL = {
    queries.language_model_scores: queries_sql.BACKOFF_SCORES_SQL,
    queries.repeated_passage_report: queries_sql.DEDUPLICATED_WORDS_SQL,
}


@pytest.fixture(scope="module")
def docs(small_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture
def report(spark, small_dir, docs):
    def run_report(query):
        rows = query(spark, small_dir).collect()
        assert sorted(row.doc_id for row in rows) == sorted(docs)
        return [(row, docs[row.doc_id]["text"]) for row in rows]

    return run_report


def test_license_report(report):
    notices = {
        "GNU General Public License, version 3": "gpl-3",
        "All rights reserved.": "all-rights-reserved",
    }
    seen_labels = set()
    for row, text in report(queries.license_report):
        matches = brute_force.find_phrase_positions(text, PHRASES)
        starts = [start for start, _ in matches]
        base_labels = {label for _, label in matches}
        assert row.n_words == len(brute_force.tokenize_license(text))
        assert row.n_base == len(matches)
        assert row.first_word == min(starts, default=None)
        assert row.last_word == max(starts, default=None)
        assert row.base_labels == ",".join(sorted(base_labels))
        labels = base_labels | {
            label for notice, label in notices.items() if notice in (text or "")
        }
        assert labels <= set(row.labels.split(","))
        assert (row.score >= 0.9) == bool(row.labels)
        seen_labels.update(filter(None, row.labels.split(",")))
    assert seen_labels == {*PHRASES.values(), *notices.values()}


def test_language_predictions(report, docs):
    held_out = [row for row, _ in report(queries.language_predictions) if row.held_out]
    assert 0.2 < len(held_out) / len(docs) < 0.3
    assert (
        statistics.mean(row.lang_pred == docs[row.doc_id]["lang"] for row in held_out)
        > 0.97
    )


def test_training_mixture(spark, small_dir, docs):
    domain_tokens = Counter()
    for row in queries.training_mixture(spark, small_dir).collect():
        domain_tokens[row.domain] += row.used_tokens
    total = round(
        0.8 * sum(len(brute_force.split_words(doc["text"])) for doc in docs.values())
    )
    shares = {"web": 0.5, "books": 0.2, "news": 0.15, "science": 0.15}
    assert domain_tokens.total() == total
    assert domain_tokens == pytest.approx(
        {name: share * total for name, share in shares.items()}, abs=1
    )


def test_near_duplicates(report):
    rows = report(queries.near_duplicates)
    fingerprints = {row.doc_id: brute_force.simhash(text) for row, text in rows}
    components = brute_force.hamming_components(fingerprints, 3)
    for row, _ in rows:
        assert row.fingerprint == f"{fingerprints[row.doc_id]:016x}"
        assert row.component_id == components[row.doc_id]


def test_secret_report(report):
    n_with_secrets = n_flagged_by_model = 0
    for row, text in report(queries.secret_report):
        secrets = brute_force.pattern_secrets(text)
        kind_counts, expected_spans = Counter(kind for kind, *_ in secrets), [
            "%s:%d:%d" % s for s in secrets
        ]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(
            kind_counts[kind] for kind in ("assign", "access", "hex")
        )
        assert row.base_sha256 == brute_force.sha256(",".join(expected_spans))
        assert [
            s for s in row.spans.split(",") if s and not s.startswith("random")
        ] == expected_spans
        assert bool(row.spans) == bool(secrets)
        n_with_secrets += bool(secrets)
        n_flagged_by_model += "random" in row.spans
    assert n_flagged_by_model > n_with_secrets / 3


def test_language_model_scores(report):
    rows, texts = zip(*report(queries.language_model_scores))
    assert [row.log_score for row in rows] == pytest.approx(
        brute_force.backoff_scores(texts)
    )


def test_quality_scores(report, small_dir):
    labels = pq.read_table(f"{small_dir}/labels.parquet").to_pydict()
    quality_by_id = dict(zip(labels["doc_id"], labels["quality"]))
    held_out = [row for row, _ in report(queries.quality_scores) if row.held_out]
    for label in (0, 1):
        correct = [
            row.predicted == label
            for row in held_out
            if quality_by_id.get(row.doc_id) == label
        ]
        assert statistics.mean(correct) > 0.9


def test_repeated_passage_report(report):
    rows = report(queries.repeated_passage_report)
    expected = brute_force.deduplicate_substrings(
        [(row.doc_id, text) for row, text in rows]
    )
    for (row, text), retained_words in zip(rows, expected):
        assert row.n_words == len(brute_force.split_words(text))
        assert row.n_removed == row.n_words - len(retained_words)
        assert row.kept_sha256 == brute_force.sha256(" ".join(retained_words))
    assert any(row.n_removed for row, _ in rows)


def test_contamination_report(report, small_dir):
    benchmark = pq.read_table(f"{small_dir}/benchmark.parquet").to_pylist()
    item_shingles = {
        item["item_id"]: brute_force.item_shingles(item["text"]) for item in benchmark
    }
    benchmark_shingles = set().union(*item_shingles.values())
    rows = report(queries.contamination_report)
    for row, text in rows:
        shingles = brute_force.item_shingles(text)
        candidates = {} if benchmark_shingles.isdisjoint(shingles) else item_shingles
        matched_ids = [
            i
            for i in sorted(candidates)
            if brute_force.best_similarity(shingles, item_shingles[i]) >= 0.8
        ]
        assert row["items"] == ",".join(map(str, matched_ids))
        assert (row.contaminated, row.n_items) == (bool(matched_ids), len(matched_ids))
    assert any(row.contaminated for row, _ in rows)


@pytest.mark.parametrize("query", EQUIVALENT_SQL)
def test_report_matches_equivalent_sql(spark, small_dir, query):
    assert_same_rows(
        query(spark, small_dir).toArrow(), run_sql(EQUIVALENT_SQL[query], small_dir)
    )
