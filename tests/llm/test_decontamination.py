"""Tests for decontamination against a brute-force comparison of all windows and benchmark items."""

import random
from unittest.mock import Mock

import pyarrow as pa
import pytest

from panelcast.limits import BROADCAST_BYTES
from panelcast.llm import decontamination
from panelcast.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from panelcast.session import using_settings
from tests.builders import make_df, collect_sorted
from tests.llm import brute_force
from tests.llm.samples import make_corpus, generate_text

BENCHMARK_ITEMS = [generate_text(1000 + size, size) for size in (5, 9, 20, 21, 60, 90)]


def make_benchmark_df(spark, items):
    return make_df(spark, "item_id bigint, text string", items)


def collect_matches(spark, texts, config=MatchConfig()):
    result_df = find_contamination(
        make_corpus(spark, texts),
        make_benchmark_df(spark, enumerate(BENCHMARK_ITEMS)),
        config,
    )
    return {
        (row.doc_id, match.item_id): match
        for row in result_df.collect()
        for match in row.matches
    }


@pytest.fixture(scope="module")
def texts():
    rng, documents = random.Random(1), []
    for i in range(150):
        words = BENCHMARK_ITEMS[i % len(BENCHMARK_ITEMS)].split()[
            rng.choice([0, 0, 1, 3]) :
        ]
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = "changed"
        documents.append(
            " ".join([generate_text(i, i % 5 * 9), *words, generate_text(-i, i % 5)])
        )
    return documents


def test_matches_depend_only_on_similarity_at_max_radius(spark, texts):
    similarities = {
        (doc_id, item_id): brute_force.best_similarity(
            *map(brute_force.item_shingles, (text, item))
        )
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(BENCHMARK_ITEMS)
    }
    actual = collect_matches(
        spark, texts, MatchConfig(min_similarity=0.6, radius=64, blocks=32)
    )
    expected = {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.6
    }
    assert {pair: match.similarity for pair, match in actual.items()} == pytest.approx(
        expected
    )

    for radius, blocks in [(17, 6), (9, 4), (7, 8)]:
        within_radius = collect_matches(
            spark, texts, MatchConfig(5, 0.6, radius, blocks)
        )
        assert all(match.distance <= radius for match in within_radius.values())
        assert all(
            within_radius[pair] == match
            for pair, match in actual.items()
            if match.distance <= radius
        )
    assert collect_matches(spark, texts) == {
        pair: actual[pair] for pair in similarities if similarities[pair] >= 0.8
    }
    assert collect_matches(spark, texts, MatchConfig(min_similarity=0.6)) == actual


def test_finds_similar_passage_despite_large_hamming_distance(spark):
    # Two shingles alternate, and the more frequent one determines every fingerprint bit.
    docs_df = make_corpus(spark, ["tock tick " * 30 + "tock"])
    benchmark_df = make_benchmark_df(spark, [(1, "tick tock " * 30 + "tick")])
    (match,) = find_contamination(docs_df, benchmark_df).first().matches
    assert match.similarity == 56 / 58 and match.distance > 23
    assert drop_contaminated(docs_df, benchmark_df).isEmpty()


@pytest.mark.parametrize("least", [0.3, 0.8, 1])
def test_finds_all_matches_when_items_share_shingles(monkeypatch, least):
    monkeypatch.setattr(decontamination, "STARTS_PER_TILE", 50)
    rng = random.Random(2)
    config = MatchConfig(shingle_words=2, min_similarity=least)
    words = ["a", "bb", "cccc"]
    items = [" ".join(rng.choices(words, k=rng.randint(2, 12))) for _ in range(40)]
    texts = [" ".join(rng.choices([*words, "x"], k=length)) for length in range(40)]
    index = decontamination._index_items(
        pa.table({"item_id": range(40), "text": items}), config
    )
    actual = decontamination._find_matches(pa.array(texts), index, config).to_pylist()
    for text, matches in zip(texts, actual):
        doc_shingles, *benchmark_shingles = (
            brute_force.item_shingles(passage, 2) for passage in (text, *items)
        )
        similarities = enumerate(
            brute_force.best_similarity(doc_shingles, item)
            for item in benchmark_shingles
        )
        expected = {
            item_id: similarity
            for item_id, similarity in similarities
            if similarity >= least
        }
        assert {match["item_id"]: match["similarity"] for match in matches} == expected


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(radius=17)])
def test_splits_benchmark_too_large_to_broadcast(spark, texts, matching):
    expected = collect_matches(spark, texts, matching)
    benchmark_df = make_benchmark_df(spark, enumerate(BENCHMARK_ITEMS))
    with using_settings(spark, {BROADCAST_BYTES.setting: 25_000}):
        assert len(decontamination._split_benchmark(benchmark_df, matching)) > 1
        assert collect_matches(spark, texts, matching) == expected


def test_matching_ignores_case_and_punctuation_in_long_text(spark):
    reformatted_item = ",\n".join(BENCHMARK_ITEMS[2].upper().split())
    partial_matches = (
        f"{' '.join(BENCHMARK_ITEMS[5].split()[:6])} {generate_text(1, 94)} " * 300
    )
    assert collect_matches(spark, [f"{partial_matches}({reformatted_item}) end"]) == {
        (0, 2): (2, 30_000, 30_020, 0, 1)
    }


def test_exact_copy_of_long_item_is_verified_once(monkeypatch):
    item = generate_text(1, 20_000)
    weighted_set_spy = Mock(wraps=decontamination._weighted_set)
    monkeypatch.setattr(decontamination, "_weighted_set", weighted_set_spy)
    index = decontamination._index_items(
        pa.table({"item_id": [7], "text": [item]}), MatchConfig()
    )
    text = pa.array([f"{generate_text(2, 9000)} {item} {generate_text(3, 900)}"])
    ((match,),) = decontamination._find_matches(text, index, MatchConfig()).to_pylist()
    assert tuple(match.values()) == (7, 9000, 29_000, 0, 1)
    assert weighted_set_spy.call_count == 2


def test_handles_null_empty_short_and_duplicate_inputs(spark):
    items = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (None, BENCHMARK_ITEMS[1]),
        (4, BENCHMARK_ITEMS[1]),
        (4, BENCHMARK_ITEMS[1]),
    ]
    fragments = BENCHMARK_ITEMS[1].split()[:6], BENCHMARK_ITEMS[1].split()[2:]
    docs_df = make_corpus(
        spark, [None, "", "too short", *map(" ".join, fragments), BENCHMARK_ITEMS[1]]
    )
    result_df = find_contamination(docs_df, make_benchmark_df(spark, items))
    assert collect_sorted(
        result_df.filter("size(matches) > 0"), "doc_id", "matches.item_id"
    ) == [(5, [None, 4])]
    assert (
        collect_sorted(drop_contaminated(docs_df, make_benchmark_df(spark, items)))
        == collect_sorted(docs_df)[:-1]
    )
    for unmatchable_items in ([], items[:3]):
        assert collect_sorted(
            drop_contaminated(docs_df, make_benchmark_df(spark, unmatchable_items))
        ) == collect_sorted(docs_df)
