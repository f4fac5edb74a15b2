"""Check Bloom filter joins against plain joins."""

import pytest
from pyspark.sql import functions as F

from panelcast.limits import BROADCAST_BYTES
from panelcast.llm import sieve
from panelcast.llm.license_templates import TEMPLATES
from panelcast.llm.licenses import scan_licenses
from panelcast.llm.mixing import Level, Mixture, mix_documents
from panelcast.llm.simhash import drop_near_duplicates
from panelcast.llm.substrings import remove_repeated_passages
from panelcast.session import using_settings
from tests.builders import make_df, collect_sorted
from tests.llm.samples import make_corpus, generate_text

SINGLE_BITMAP_SETTINGS = {BROADCAST_BYTES.setting: sieve.BYTES_PER_BITMAP}
CONFLICTING_COLUMNS = ["_block", "_Bitmap", "_shard", "dotted.name"]


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


@pytest.mark.parametrize("keys", [0, 1, 10**5, 10**8, 10**9])
def test_bloom_filter_stays_within_broadcast_limit(keys):
    n_bitmaps = sieve.choose_bitmap_count(keys, BROADCAST_BYTES.default)
    assert n_bitmaps * sieve.BYTES_PER_BITMAP <= BROADCAST_BYTES.default
    assert bool(n_bitmaps) == (0 < keys < 10**9)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000)
    lookup_df = spark.range(0, 200_000, 10).selectExpr("int(id) AS id")
    candidates_df, rejected_df = sieve.split_by_bloom_filter(
        df, lookup_df, ["id"], sieve.choose_bitmap_count(20_000, 1 << 20)
    )
    n_candidates, n_matches = candidates_df.selectExpr(
        "count(*)", "count_if(id % 10 = 0)"
    ).first()
    assert n_matches == 20_000 and n_candidates - n_matches < 0.01 * 180_000
    assert n_candidates + rejected_df.count() == 200_000


@pytest.mark.usefixtures("beyond_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_overloaded_bloom_filter_preserves_join_results(spark, how):
    keys = [*range(-300, 300), *[7, -7, None] * 60]
    df = with_conflicting_columns(
        make_df(spark, "place int, key long", enumerate(keys))
    )
    lookup_df = spark.range(10_000).selectExpr("id AS key", "-id AS found")
    expected_df = df.join(lookup_df, "key", how)
    with using_settings(spark, SINGLE_BITMAP_SETTINGS):
        actual_df = sieve.join_sifted(df, lookup_df, ["key"], how)
    assert actual_df.columns == expected_df.columns and collect_sorted(
        actual_df
    ) == collect_sorted(expected_df)


def mix_languages(docs):
    return mix_documents(docs, Mixture([Level("lang")], corpus_share=0.5))


@pytest.mark.parametrize(
    "operator",
    [drop_near_duplicates, remove_repeated_passages, scan_licenses, mix_languages],
)
def test_operators_return_same_rows_with_bloom_filter(spark, capsys, operator):
    duplicate_text = f"{generate_text(0, 60)} {TEMPLATES[0].text}"
    texts = [
        *[duplicate_text] * 150,
        *[generate_text(seed, 20) for seed in range(1, 40)],
        None,
        "",
        (None, duplicate_text),
    ]
    docs = with_conflicting_columns(make_corpus(spark, texts))
    expected_df = operator(docs)
    with using_settings(spark, SINGLE_BITMAP_SETTINGS):
        actual_df = operator(docs)
    actual_df.explain()
    assert "getbit" in capsys.readouterr().out
    assert actual_df.columns == expected_df.columns and collect_sorted(
        actual_df
    ) == collect_sorted(expected_df)
