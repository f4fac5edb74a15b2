"""Vectorized tokenization and hashing over flat arrays, avoiding per-word Python overhead."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.llm.documents import text_or_empty
from panelcast.operators.batches import run_offsets

# Texts are processed in slices of roughly this size to bound each task's working memory.
SLICE_BYTES = 1 << 20
# Fixed overhead added to each text's size, which also bounds the number of rows per slice.
ROW_BYTES = 256

GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split items into contiguous slices that exceed `target_size` by at most their last item."""
    starts = np.flatnonzero(
        np.diff(run_offsets(sizes) // target_size, prepend=-1)
    ).tolist()
    return list(map(slice, starts, [*starts[1:], len(sizes)]))


def _text_sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = SLICE_BYTES,
    columns: Sequence[str] = ("text",),
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the combined byte size of their text columns."""
    for batch in batches:
        sizes = sum(_text_sizes(batch[name]) for name in columns)
        yield from (batch[chunk] for chunk in slice_by_size(sizes, target_bytes))


def valid_utf8_text() -> Column:
    """Return the full text, substituting the replacement character for invalid UTF-8."""
    return F.make_valid_utf8(text_or_empty())


def map_texts(func: Callable[[pa.Array], pa.Array], data_type: str) -> Column:
    """Apply `func` to slices of the text column as an Arrow UDF, giving one value per document."""

    def apply(texts: pa.Array) -> pa.Array:
        chunks = slice_by_size(_text_sizes(texts), SLICE_BYTES)
        return pa.concat_arrays(
            [func(texts[chunk].cast(pa.string())) for chunk in chunks]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it when filtering on its result.
    return F.arrow_udf(apply, data_type).asNondeterministic()(valid_utf8_text())


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


class Words(NamedTuple):
    """Dictionary-encoded words from texts split on ASCII whitespace.

    `codes` holds indices into `vocabulary`, and `counts[i]` is the number of words in text i.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        return hash_strings(self.vocabulary)[self.codes]


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts on ASCII whitespace, preserving word order."""
    trimmed = pc.ascii_trim_whitespace(texts)
    tokens = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = tokens.flatten().dictionary_encode()
    counts = tokens.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return Words(encoded.dictionary, encoded.indices.to_numpy(), counts)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + lengths[i])`."""
    return np.arange(lengths.sum()) + (starts - run_offsets(lengths)).repeat(lengths)


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ (left >> np.uint64(29))) * GOLDEN_RATIO_MULTIPLIER + right


def reduce_windows(
    values: np.ndarray,
    counts: np.ndarray,
    window_size: int,
    combine: Callable = _combine_hashes,
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce every sliding window within each text, using an order-sensitive hash by default.

    Returns the result for each window and the window count for each text. The width doubles on
    each pass, up to `window_size`, so the combined halves may overlap and the cost is logarithmic
    in `window_size`.
    """
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    window_counts = np.maximum(counts - window_size + 1, 0)
    return values[concat_ranges(run_offsets(counts), window_counts)], window_counts
