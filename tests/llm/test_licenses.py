"""Tests for license scanning against a brute-force comparison of all blocks and templates."""

import random
from itertools import product

import pytest

from panelcast.llm.license_templates import PHRASES, TEMPLATES, Template
from panelcast.llm.licenses import match_templates, scan_licenses
from tests.builders import collect_sorted
from tests.llm import brute_force
from tests.llm.samples import make_corpus, generate_text


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(1)
    tokens = [f"w{i}" for i in range(24)]
    templates = [
        Template(f"t{n}", "f", " ".join(rng.choices(tokens, k=n)))
        for n in (1, 3, 6, 14)
    ]
    texts = [
        " ".join(rng.choices(tokens, range(1, 25), k=length)) for length in range(60)
    ]
    expected = [
        (doc_id, *match)
        for doc_id, text in enumerate(texts)
        for match in brute_force.template_matches(text, templates, threshold)
    ]
    result_df = match_templates(make_corpus(spark, texts), templates, threshold)
    assert (
        expected
        and collect_sorted(result_df, "document.doc_id", "template", "start", "shared")
        == expected
    )


def test_labels_each_notice_regardless_of_formatting(spark):
    texts = [
        f"{generate_text(i, i)} {template.text.upper().replace(' ', '\n # ')} {generate_text(0, 30)}"
        for i, template in enumerate(TEMPLATES)
    ]
    result_df = scan_licenses(
        make_corpus(spark, [*texts, generate_text(1, 300)]), phrases={}
    )
    expected = [(i, [template.label], 1) for i, template in enumerate(TEMPLATES)]
    assert collect_sorted(result_df, "doc_id", "licenses", "score") == [
        *expected,
        (len(texts), [], 0),
    ]


def test_finds_notice_with_extra_words_at_every_offset(spark):
    cc_notice = (
        "This work is licensed under a Creative Commons {} 4.0 International License."
    )
    notices = {
        "cc-by": cc_notice.format("Attribution"),
        "cc-by-nc": cc_notice.format("Attribution-NonCommercial"),
        "cc-by-sa": cc_notice.format("Attribution-ShareAlike"),
        "cc-by-nc-sa": cc_notice.format("Attribution-NonCommercial-ShareAlike"),
        "mit": "Released under the terms of the MIT License.",
        "gpl-3": "Distributed under the terms of the GNU General Public License, version 3.",
    }
    cases = list(product(notices, range(30), (0, 30)))
    texts = [
        f"{generate_text(1, prefix_len)} {notices[label]} {generate_text(2, suffix_len)}"
        for label, prefix_len, suffix_len in cases
    ]
    result_df = scan_licenses(make_corpus(spark, texts), phrases={})
    expected = [(doc_id, [label], 1) for doc_id, (label, _, _) in enumerate(cases)]
    assert collect_sorted(result_df, "doc_id", "licenses", "score") == expected


def test_reworded_notice_scores_lower_and_separate_notices_both_match(spark):
    reworded = TEMPLATES[1].text.replace("hereby", "herewith")
    separate_notices = (
        f"Licensed under CC BY-SA. {generate_text(1, 200)} Licensed under CC BY."
    )
    actual = collect_sorted(
        scan_licenses(make_corpus(spark, [reworded, separate_notices])),
        "doc_id",
        "licenses",
        "score",
    )
    assert actual == [
        (0, ["mit"], 23 / 24),
        (1, ["cc-by", "cc-by-sa"], 1),
    ]


def test_phrases_match_consecutive_tokens_at_any_position(spark):
    texts = [
        None,
        "",
        "CC-BY-NC cc by\nnc_cc by",
        "é UNDER the MIT license; Apache License, Version 2.0 \U0001f600",
        "under the MİT license, apache license version 20, cc by ncé, cc by nc",
    ]
    for doc_id, n_words, positions in collect_sorted(
        scan_licenses(make_corpus(spark, texts)), "doc_id", "n_words", "phrases"
    ):
        assert n_words == len(brute_force.tokenize_license(texts[doc_id]))
        assert positions == brute_force.find_phrase_positions(texts[doc_id], PHRASES)
