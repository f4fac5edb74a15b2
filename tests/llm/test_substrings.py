"""Check substring deduplication against a brute-force index of all sliding windows."""

import random

import pytest

from panelcast.llm.substrings import duplicate_factors, remove_repeated_passages
from tests.builders import collect_sorted
from tests.llm import brute_force
from tests.llm.samples import make_corpus, generate_text


def generate_overlapping_texts(seed, count):
    """Generate (doc_id, text) rows with shuffled IDs, a small vocabulary and shared substrings."""
    rng = random.Random(seed)
    texts = [list("ab" * 30), list("a" * 40)]
    while len(texts) < count:
        words = []
        for source in rng.choices(texts, k=rng.randrange(5)):
            start = rng.randrange(len(source) + 1)
            words += source[start : start + rng.randrange(25)]
            words += rng.choices("abAé", k=rng.randrange(9))
        texts.append(words)
    return list(zip(rng.sample(range(-count, count), count), map(" ".join, texts)))


@pytest.mark.parametrize(
    "size, block_windows, plan",
    [(1, 512, "spark"), (7, 3, "beyond_broadcast"), (12, 16, "spark")],
)
def test_removes_exactly_the_words_in_duplicate_windows(
    spark, request, size, block_windows, plan
):
    request.getfixturevalue(plan)
    rows = sorted(generate_overlapping_texts(size, 150))
    cleaned_df = remove_repeated_passages(make_corpus(spark, rows), size, block_windows)
    retained_words = [
        text.split() for _, text in collect_sorted(cleaned_df, "doc_id", "text")
    ]
    assert retained_words == brute_force.deduplicate_substrings(rows, size)


def test_each_factor_matches_source_span_in_earlier_document(spark):
    rows = generate_overlapping_texts(5, 100)
    words = {doc_id: text.split() for doc_id, text in rows}
    factors = duplicate_factors(make_corpus(spark, rows), 6, 8).collect()
    for document, start, end, source_id, source_start in factors:
        assert source_id < document.doc_id and end - start >= 6
        assert (
            words[document.doc_id][start:end]
            == words[source_id][source_start:][: end - start]
        )
    assert factors


def test_handles_factor_boundaries_whitespace_and_edge_case_rows(spark):
    words = generate_text(1, 120).split()
    head, tail, too_short, self_repeated = (
        " ".join(words[start:end])
        for start, end in [(0, 60), (20, 70), (0, 49), (70, 120)]
    )
    rows = [
        (None, head),
        (1, head),
        (1, head),
        (2, tail),
        (4, too_short),
        (5, f"{self_repeated} {self_repeated}"),
        (6, None),
    ]
    # Only ten words follow the factor from the first text. That is below the minimum match length,
    # so they are removed only because windows can span the factor boundary.
    rows.append((3, f" before\n{'\t'.join(words[:70])}\n\nafter\n"))
    cleaned_df = remove_repeated_passages(make_corpus(spark, rows))
    assert collect_sorted(
        cleaned_df.filter("n_removed > 0"), "doc_id", "text", "spans", "n_removed"
    ) == [(3, " before\nafter\n", [(1, 71)], 70)]
    assert (
        collect_sorted(cleaned_df.filter("n_removed = 0"), "doc_id", "text")
        == rows[:-1]
    )
