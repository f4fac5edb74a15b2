"""Predefined corpus-wide reports, each a function of `(spark, data_dir)`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.backoff import score_with_backoff
from panelcast.llm.decontamination import find_contamination
from panelcast.llm.documents import text_or_empty
from panelcast.llm.expressions import WORD_PATTERN, matches
from panelcast.llm.language import identify_languages, train_language_model
from panelcast.llm.licenses import scan_licenses
from panelcast.llm.mixing import select_mixture
from panelcast.llm.quality import score_quality, train_quality_model
from panelcast.llm.recipe import TRAINING_MIXTURE, with_domain
from panelcast.llm.secret_scan import (
    RANDOM_KIND,
    generate_training_samples,
    scan_secrets,
    train_secret_model,
)
from panelcast.llm.simhash import near_duplicate_groups
from panelcast.llm.substrings import remove_repeated_passages
from panelcast.operators.balance import repartition_small_input
from panelcast.sources.datasets import read_table

GOOD_QUALITY_SCORE = 0.3


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs to use all cores."""
    return repartition_small_input(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether a row's id hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, with the count and positions of exact phrase matches."""
    starts = F.col("phrases.start")
    phrase_labels = F.sort_array(F.array_distinct("phrases.label"))
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(starts).cast("bigint").alias("n_base"),
        F.array_min(starts).cast("bigint").alias("first_word"),
        F.array_max(starts).cast("bigint").alias("last_word"),
        F.array_join(phrase_labels, ",").alias("base_labels"),
        F.array_join("licenses", ",").alias("labels"),
        "score",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, folds=4)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the documents for each epoch so that token counts match the target weights."""
    return select_mixture(
        with_domain(read_documents(spark, data_dir)), TRAINING_MIXTURE
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as kind:start:end, with counts and a digest of regex matches."""
    docs = read_documents(spark, data_dir)

    def format_spans(secrets: Column) -> Column:
        entries = F.transform(
            secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(entries, ",")

    def count_secrets(kind: str) -> Column:
        matching_secrets = F.filter("secrets", lambda secret: secret["kind"] == kind)
        return F.size(matching_secrets).cast("bigint").alias(f"n_{kind}")

    regex_matches = F.filter("secrets", lambda secret: secret["kind"] != RANDOM_KIND)
    return scan_secrets(
        docs, train_secret_model(generate_training_samples(docs))
    ).select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        F.sha2(format_spans(regex_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's perplexity using leave-one-out trigram counts."""
    return score_with_backoff(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with k-NN, holding out a fifth of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, folds=5)
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= GOOD_QUALITY_SCORE).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words per document duplicate an earlier passage, and a digest of the rest."""
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_removed", matches(text_or_empty(), WORD_PATTERN).alias("kept")
    ).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched items and highest similarity."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").alias("n_items"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("similarity"),
        F.array_join(F.col("matches.item_id").cast("array<string>"), ",").alias(
            "items"
        ),
    )
