"""Tests for I-Match: the lexicon's IDF range and the sensitivity of signatures to edits."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelcast.llm.imatch import (
    build_lexicon,
    fingerprint_documents,
    format_fingerprint,
    signature_similarity,
)
from tests.builders import make_df, collect_sorted
from tests.llm.samples import make_corpus, generate_text

TERMS = [f"t{i}" for i in range(3000)]


@pytest.fixture
def lexicon(spark):
    return make_df(spark, "term string", zip(TERMS))


def collect_signatures(spark, texts, lexicon, **settings):
    signatures_df = fingerprint_documents(
        make_corpus(spark, texts), lexicon, **settings
    )
    return [
        signatures
        for _, signatures in collect_sorted(signatures_df, "doc_id", "signatures")
    ]


def test_lexicon_contains_only_terms_in_idf_range(spark):
    texts = [f"Always, {generate_text(seed, 30)} É{seed % 9}" for seed in range(60)] + [
        None
    ]
    doc_terms = [set((text or "").lower().replace(",", "").split()) for text in texts]
    doc_frequencies = Counter(term for terms in doc_terms for term in terms)
    idf = {
        term: math.log(len(texts) / count) for term, count in doc_frequencies.items()
    }
    expected = {term: value for term, value in idf.items() if 1 <= value <= 3}
    assert dict(
        build_lexicon(make_corpus(spark, texts), 1, 3).collect()
    ) == pytest.approx(expected)


@pytest.mark.parametrize("plan", ["spark", "beyond_broadcast"])
def test_signatures_depend_only_on_set_of_lexicon_terms(spark, request, lexicon, plan):
    request.getfixturevalue(plan)
    texts = [
        "t1 t2 t3",
        "filler T3, t1 t1\nt2",
        "t1 t2 t4",
        "no term",
        "other",
        None,
        "",
    ]
    original, reordered, edited, *no_terms = collect_signatures(spark, texts, lexicon)
    assert original == reordered and original[0] != edited[0]
    assert (
        no_terms[2] == no_terms[3]
        and len({signatures[0] for signatures in no_terms}) == 3
    )


def test_signature_changes_iff_edit_affects_its_lexicon_subset(spark, lexicon):
    term_signatures = collect_signatures(spark, TERMS[:300], lexicon)
    subsets = [
        {n for n in range(300) if term_signatures[n][i] is not None} for i in range(61)
    ]
    left_ids = set(range(200))
    right_ids = set(range(3, 204))
    texts = [
        " ".join(TERMS[term_id] for term_id in term_ids)
        for term_ids in (left_ids, right_ids)
    ]
    for subset, left, right in zip(
        subsets, *collect_signatures(spark, texts, lexicon), strict=True
    ):
        assert (left == right) == (subset & left_ids == subset & right_ids)
        assert (left is None) == subset.isdisjoint(left_ids)
    assert collect_signatures(spark, TERMS[:300], lexicon, seed=1) != term_signatures


def test_similarity_decreases_as_term_overlap_shrinks(spark, lexicon):
    terms = random.Random(1).sample(TERMS, 400)
    texts = [" ".join(terms[offset : offset + 200]) for offset in (0, 3, 100, 200)]
    signatures_df = fingerprint_documents(make_corpus(spark, texts), lexicon)
    baseline = F.lit(signatures_df.filter("doc_id = 0").first().signatures)
    signatures = F.col("signatures")
    _, similarities, fingerprints = zip(
        *collect_sorted(
            signatures_df.select(
                "doc_id",
                signature_similarity(baseline, signatures),
                format_fingerprint(signatures),
            )
        )
    )
    assert (
        1
        == similarities[0]
        > similarities[1]
        > 0.7
        > similarities[2]
        > similarities[3]
        == 0
    )
    assert len(set(fingerprints)) == 4
