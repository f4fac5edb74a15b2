"""Quality scoring using k-nearest neighbours (k-NN) in a latent semantic space.

Each text is encoded as a TF-IDF vector of hashed words and word shapes (case, last character, and
whether the word repeats the previous one). The latent space is a truncated SVD of the labelled
texts' vectors. Their embeddings are broadcast, and every document is compared with all of them in
blocks. The search is exact, and scoring requires no shuffle.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.documents import text_or_empty
from panelcast.llm.words import hash_strings, map_texts, split_words
from panelcast.operators.batches import to_list_array, positions_within_runs

# Number of features in each of the two groups: words and word shapes.
NUM_TERMS = 512
ENDINGS = list(string.punctuation + string.digits)
PRODUCTS_PER_BLOCK = 1 << 19
# Floating-point tolerance for treating cosine similarities as equal.
TOLERANCE = 1e-12


class QualityModel(NamedTuple):
    """A latent space with the L2-normalized embeddings and labels of its training examples."""

    idf: np.ndarray
    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def embed(self, counts: np.ndarray) -> np.ndarray:
        """Project `term_counts` rows to unit-length embeddings. Texts without words map to zeros."""
        return _l2_normalize(_compute_tfidf(counts, self.idf) @ self.basis)


def term_counts(texts: pa.Array) -> np.ndarray:
    """Return the document-term count matrix, with word features followed by shape features."""
    vocabulary, word_ids, word_counts = split_words(texts)
    case_masks = [
        predicate(vocabulary)
        for predicate in (pc.utf8_is_lower, pc.utf8_is_title, pc.utf8_is_upper)
    ]
    case_ids = np.select(
        [mask.to_numpy(zero_copy_only=False) for mask in case_masks], [1, 2, 3]
    )
    last_chars = pc.utf8_slice_codeunits(vocabulary, -1)
    ending_ids = (
        pc.index_in(last_chars, pa.array(ENDINGS)).fill_null(len(ENDINGS)).to_numpy()
    )
    is_repeat = (word_ids == np.roll(word_ids, 1)) & (
        positions_within_runs(word_counts) > 0
    )
    shape_features = NUM_TERMS + (ending_ids * 8 + case_ids * 2)[word_ids] + is_repeat
    word_features = (hash_strings(pc.utf8_lower(vocabulary)) % NUM_TERMS).astype(
        np.int64
    )[word_ids]
    row_offsets = (np.arange(len(texts)) * 2 * NUM_TERMS).repeat(word_counts)
    flat_indices = np.concatenate(
        [row_offsets + word_features, row_offsets + shape_features]
    )
    return np.bincount(flat_indices, minlength=len(texts) * 2 * NUM_TERMS).reshape(
        -1, 2 * NUM_TERMS
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=-1, keepdims=True), TOLERANCE
    )


def _compute_tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute sublinear TF-IDF, weighting words and shapes equally regardless of text length."""
    return _l2_normalize((np.sqrt(counts) * idf).reshape(-1, 2, NUM_TERMS)).reshape(
        -1, 2 * NUM_TERMS
    )


def _blocks(rows: np.ndarray, width: int) -> list[np.ndarray]:
    block_size = max(1, PRODUCTS_PER_BLOCK // width)
    return np.split(rows, range(block_size, len(rows), block_size))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, dimensions: int = 48, max_examples: int = 8192
) -> QualityModel:
    """Fit the latent space on the documents labelled 0 or 1 in `labels` (`doc_id`, `quality`).

    At most `max_examples` documents are sampled by id hash, which bounds the data collected to the
    driver and broadcast. Other label values and labels with no matching document are ignored. For
    duplicate ids, the labels are averaged and the lexicographically smallest text is used.
    """
    if dimensions < 1 or max_examples < 1:
        raise ValueError("dimensions and max_examples must be at least 1")
    quality = F.col("quality").cast("double")
    sampled_labels = (
        labels.filter(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(quality).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )

    def count_terms(texts: pa.Array) -> pa.Array:
        return to_list_array(
            term_counts(texts).astype(np.int32).ravel(),
            np.full(len(texts), 2 * NUM_TERMS),
        )

    training_data = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min(text_or_empty()).alias("text"))
        .select("doc_id", "label", map_texts(count_terms, "array<int>").alias("counts"))
        .toArrow()
        .sort_by("doc_id")
    )
    counts = (
        pc.list_flatten(training_data["counts"]).to_numpy().reshape(-1, 2 * NUM_TERMS)
    )
    idf = 1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
    blocks = _blocks(counts, 2 * NUM_TERMS)
    gram = sum(
        rows.T @ rows for rows in (_compute_tfidf(block, idf) for block in blocks)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    basis = eigenvectors[:, eigenvalues > TOLERANCE * eigenvalues[-1]][
        :, -dimensions:
    ].copy()
    model = QualityModel(idf, basis, np.empty(0), training_data["label"].to_numpy())
    return model._replace(examples=np.vstack([model.embed(block) for block in blocks]))


def _predict_knn(
    vectors: np.ndarray, model: QualityModel, neighbours: int
) -> np.ndarray:
    similarities = vectors @ model.examples.T
    kth_index = -min(neighbours, len(model.labels))
    kth_similarity = np.partition(similarities, kth_index, axis=1)[:, [kth_index]]
    rows, neighbour_indices = np.nonzero(
        similarities >= np.maximum(kth_similarity - TOLERANCE, TOLERANCE)
    )
    weights = similarities[rows, neighbour_indices]
    total_weight = np.bincount(rows, weights, len(vectors))
    weighted_sum = np.bincount(
        rows, weights * model.labels[neighbour_indices], len(vectors)
    )
    return np.divide(
        weighted_sum,
        total_weight,
        out=np.full(len(vectors), model.labels.mean()),
        where=total_weight > 0,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 15
) -> DataFrame:
    """Add `score`: the mean label of the nearest examples, weighted by cosine similarity.

    Only the text column is read. Examples tied with the k-th neighbour are included; those with a
    similarity of 0 or less are always excluded. Texts with no neighbours, such as null or empty
    ones, get the mean label of all examples. If the model has no examples, every score is 0.5.

    Returns one row per input row, including duplicates and rows with a null id. Texts are never
    truncated. Existing columns are preserved unless an output column has the same name.
    """
    if neighbours < 1:
        raise ValueError("neighbours must be at least 1")
    if not len(model.labels):
        return docs.withColumn("score", F.lit(0.5))
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> pa.Array:
        local_model = QualityModel(*broadcast_model.value)
        blocks = _blocks(local_model.embed(term_counts(texts)), len(local_model.labels))
        return pa.array(
            np.concatenate(
                [_predict_knn(b, local_model, neighbours) for b in blocks]
            ).round(9)
        )

    return docs.withColumn("score", map_texts(score_batch, "double"))
