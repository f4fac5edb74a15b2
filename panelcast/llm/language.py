"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training pre-aggregates the labelled texts' n-gram counts in each task and shuffles only the totals.
The model is a single matrix whose size depends only on the number of languages and `feature_bits`.
It is broadcast, so prediction is a scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.names import unique_column_name
from panelcast.limits import Limit
from panelcast.llm.documents import with_struct_fields
from panelcast.llm.words import map_texts, rebatch_by_text_size, valid_utf8_text

# Maximum size of the broadcast matrix: 1,024 languages at the default number of features.
MODEL_BYTES = Limit("spark.panelcast.languageModelBytes", 256 << 20)
UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double"
# The feature index and the text's row index in its batch are packed into one 32-bit sort key.
MAX_FEATURE_BITS = 19
CODE_POINTS_PER_BATCH = 1 << 21
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class LanguageModel(NamedTuple):
    """Sorted language labels with their log priors and per-language feature log probabilities."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    longest_ngram: int
    feature_bits: int


def ngram_counts(
    texts: pa.Array, longest_ngram: int, feature_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed n-gram counts as a sparse (row, feature, count) matrix, ordered by row.

    Texts are lowercased and padded with a space at each end, so that every row has an entry. Very
    long texts are processed in chunks, so a feature may appear once per chunk.
    """
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    code_points = np.frombuffer(
        "".join(padded.to_pylist()).encode("utf-32-le"), np.uint32
    )
    row_keys = np.arange(len(texts), dtype=np.uint32) << feature_bits
    rows = row_keys.repeat(pc.utf8_length(padded).to_numpy())

    def count_chunk(start: int) -> tuple[np.ndarray, np.ndarray]:
        hashes = np.full(min(len(code_points), CODE_POINTS_PER_BATCH), HASH_MULTIPLIER)
        keys = []
        for offset in range(start, start + longest_ngram):
            end_chars = code_points[offset:][:CODE_POINTS_PER_BATCH]
            end_rows = rows[offset:][:CODE_POINTS_PER_BATCH]
            hashes = (hashes[: len(end_chars)] ^ end_chars) * HASH_MULTIPLIER
            within_text = end_rows == rows[start:][: len(end_chars)]
            keys.append((end_rows | hashes >> (32 - feature_bits))[within_text])
        return np.unique(np.concatenate(keys), return_counts=True)

    chunk_counts = map(count_chunk, range(0, len(code_points), CODE_POINTS_PER_BATCH))
    cells, counts = map(np.concatenate, zip(*chunk_counts))
    return cells >> feature_bits, cells & ((1 << feature_bits) - 1), counts


def train_language_model(
    docs: DataFrame,
    longest_ngram: int = 3,
    feature_bits: int = 16,
    smoothing: float = 0.001,
) -> LanguageModel:
    """Train a model on all rows with non-null `text` and `lang`, including duplicates.

    `smoothing` is the fraction of each language's probability mass spread uniformly over all
    features. Using a fraction gives unseen n-grams the same penalty in every language.
    With no labelled rows, the model has no languages. Raises `ValueError` if the matrix is too
    large to broadcast.
    """
    if (
        longest_ngram < 1
        or not 1 <= feature_bits <= MAX_FEATURE_BITS
        or not 0 < smoothing < 1
    ):
        raise ValueError(
            f"need longest_ngram >= 1, 1 <= feature_bits <= {MAX_FEATURE_BITS}, 0 < smoothing < 1"
        )
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    labelled = labelled.select(
        F.col("lang").cast("string"), valid_utf8_text().alias("text")
    )
    num_features = 1 << feature_bits
    max_languages = MODEL_BYTES.of(docs) // (num_features * np.float32().nbytes)
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"too many languages: lower feature_bits or raise {MODEL_BYTES.setting}"
        )
    languages = sorted(doc_counts)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(languages) * num_features, np.int64)
        for batch in rebatch_by_text_size(batches):
            lang_indices = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.int64)
            )
            rows, features, counts = ngram_counts(
                batch["text"], longest_ngram, feature_bits
            )
            np.add.at(totals, lang_indices[rows] * num_features + features, counts)
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "times": totals[cells]})

    partial_counts = labelled.mapInArrow(count_partition, "cell bigint, times bigint")
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("times").alias("times")).toArrow()
    )
    feature_counts = np.zeros((len(languages), num_features))
    feature_counts.flat[total_counts["cell"].to_numpy()] = total_counts[
        "times"
    ].to_numpy()
    probs = (1 - smoothing) * feature_counts / feature_counts.sum(
        axis=1, keepdims=True
    ) + smoothing / num_features
    log_priors = np.log(
        [doc_counts[lang] / sum(doc_counts.values()) for lang in languages]
    )
    return LanguageModel(
        languages,
        log_priors,
        np.log(probs).astype(np.float32),
        longest_ngram,
        feature_bits,
    )


def _predict(texts: pa.Array, model: LanguageModel) -> pa.Array:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if model.languages:
        rows, features, counts = ngram_counts(
            texts, model.longest_ngram, model.feature_bits
        )
        row_starts = np.searchsorted(rows, np.arange(len(texts)))
        log_likelihoods = [
            np.add.reduceat(log_probs[features] * counts, row_starts)
            for log_probs in model.log_probabilities
        ]
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        log_joint = np.column_stack(log_likelihoods)[has_letter] + model.log_priors
        labels[has_letter] = np.array(model.languages, object)[log_joint.argmax(axis=1)]
        scores[has_letter] = 1 / np.exp(
            log_joint - log_joint.max(axis=1, keepdims=True)
        ).sum(axis=1)
    return pc.make_struct(
        pa.array(labels, pa.string()), scores, field_names=["lang_pred", "score"]
    )


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    return map_texts(
        lambda texts: _predict(texts, LanguageModel(*broadcast_model.value)),
        PREDICTION_SCHEMA,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language, and `score`, its posterior probability.

    Only the `text` column is read. Ties are broken alphabetically. Texts that are null or contain
    no letters get 'und' and a score of 0, as do all texts if the model has no languages.

    Returns one row per input row, including duplicates and rows with a null id; empty input gives
    empty output. Texts are never truncated. Other columns are preserved, except that existing
    `lang_pred` and `score` columns are overwritten.
    """
    return with_struct_fields(docs, _prediction_column(docs, model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents that score at least `min_score`, and set `lang` to the predicted language.

    Undetermined texts are dropped, as are those outside `languages` if it is given.
    """
    prediction_col = unique_column_name(docs, "_prediction")
    language = F.col(prediction_col)["lang_pred"]
    score = F.col(prediction_col)["score"]
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    predicted = docs.withColumn(prediction_col, _prediction_column(docs, model))
    filtered = predicted.filter(
        language.isin(sorted(allowed_languages)) & (score >= min_score)
    )
    return filtered.withColumn("lang", language).drop(prediction_col)
