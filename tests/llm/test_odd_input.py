"""Test all operators and stages on nulls, duplicates, huge texts, name conflicts and empty input."""

import re

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from panelcast.llm.backoff import score_with_backoff
from panelcast.llm.decontamination import find_contamination
from panelcast.llm.imatch import build_lexicon, fingerprint_documents
from panelcast.llm.language import identify_languages, train_language_model
from panelcast.llm.licenses import scan_licenses
from panelcast.llm.mixing import Level, Mixture, mix_documents
from panelcast.llm.quality import score_quality, train_quality_model
from panelcast.llm.secret_scan import (
    generate_training_samples,
    scan_secrets,
    train_secret_model,
)
from panelcast.llm.simhash import near_duplicate_groups
from panelcast.llm.substrings import remove_repeated_passages
from tests.llm.samples import make_corpus, generate_text

DUPLICATE_ROW = (3, generate_text(3, 60), "en", "a")
ROWS = [
    (None, None, None, None),
    (None, generate_text(0, 60), "en", "a"),
    (1, "", "en", None),
    (2, " \n", None, "a"),
    DUPLICATE_ROW,
    DUPLICATE_ROW,
    (
        4,
        f"{generate_text(4, 160_000)} {'x' * 200_000} Released under the MIT License.",
        "en",
        "a",
    ),
]
# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = """document _document _rank _result _matched _matches _prediction words place token
    start end count size path run left key node block term code digest label draw_ m""".split()
INTERNAL_COLUMN_NAMES += ["odd name", "dotted.name"]
OUTPUT_COLUMN_NAMES = [
    "score",
    "Spans",
    "secrets",
    "matches",
    "epoch",
    "n_words",
    "fingerprint",
]


def make_labels_df(docs):
    return docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))


def make_benchmark_df(docs):
    return docs.where("doc_id < 4").select(F.col("doc_id").alias("item_id"), "text")


# Each operator and its expected output row count for ROWS.
OPERATORS = {
    "licenses": (scan_licenses, 7),
    "language": (lambda docs: identify_languages(docs, train_language_model(docs)), 7),
    "mixing": (
        lambda docs: mix_documents(docs, Mixture([Level("lang"), Level("source")])),
        3,
    ),
    "simhash": (near_duplicate_groups, 7),
    "secrets": (
        lambda docs: scan_secrets(
            docs, train_secret_model(generate_training_samples(docs))
        ),
        7,
    ),
    "backoff": (score_with_backoff, 7),
    "imatch": (
        lambda docs: fingerprint_documents(docs, build_lexicon(docs, min_idf=0)),
        6,
    ),
    "quality": (
        lambda docs: score_quality(
            docs, train_quality_model(docs, make_labels_df(docs))
        ),
        7,
    ),
    "substrings": (remove_repeated_passages, 7),
    "decontamination": (
        lambda docs: find_contamination(docs, make_benchmark_df(docs)),
        7,
    ),
}
EXPECTED_STAGE_COUNTS = [4, 4, 7, 7, 3]


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    extra_columns = dict.fromkeys(
        [*INTERNAL_COLUMN_NAMES, *OUTPUT_COLUMN_NAMES], F.lit("mine")
    )
    make_corpus(spark, ROWS).withColumns(
        {"n_chars": F.lit(None).cast("long"), **extra_columns}
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_cases(odd, name):
    operator, expected_count = OPERATORS[name]
    result = operator(odd).toArrow()
    assert len(result) == expected_count
    assert len({column.lower() for column in result.column_names}) == result.num_columns
    if "text" in result.column_names:
        assert all(
            set(result[column].to_pylist()) == {"mine"}
            for column in INTERNAL_COLUMN_NAMES
        )
    empty_result = operator(odd.where("doc_id > 99")).toArrow()
    assert not len(empty_result) and empty_result.column_names == result.column_names


@pytest.mark.parametrize("name", ["licenses", "secrets", "imatch"])
def test_no_python_runs_on_executors(odd, capsys, name):
    OPERATORS[name][0](odd.where("doc_id < 4")).explain()
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", capsys.readouterr().out)


@pytest.mark.parametrize("number", range(len(STAGES)), ids=[name for name, _ in STAGES])
def test_stage_handles_edge_cases(spark, odd, tiny_dir, number):
    _, stage = STAGES[number]
    result = stage(spark, odd, tiny_dir).toArrow()
    assert all(
        set(result[column].to_pylist()) == {"mine"} for column in INTERNAL_COLUMN_NAMES
    )
    if number < len(STAGES) - 1:
        assert (
            result.column_names == odd.columns
            and len(result) == EXPECTED_STAGE_COUNTS[number]
        )
        assert all(
            set(result[column].to_pylist()) == {"mine"}
            for column in OUTPUT_COLUMN_NAMES
        )
    else:
        assert 1 <= len(result) <= EXPECTED_STAGE_COUNTS[number]
    assert stage(spark, odd.where("doc_id > 99"), tiny_dir).collect() == []


@pytest.mark.usefixtures("beyond_broadcast")
@pytest.mark.parametrize(("name", "count"), [("licenses", 101), ("mixing", 2)])
def test_heavily_duplicated_row_is_salted_in_shuffle_join(spark, name, count):
    docs = make_corpus(
        spark, [*[DUPLICATE_ROW] * 100, (4, generate_text(4, 60), "en", "a")]
    )
    assert OPERATORS[name][0](docs).count() == count
