"""Substring deduplication using relative Lempel-Ziv parsing against earlier documents.

A window is `min_words` consecutive words of one document. A word is a duplicate if a window that
covers it also occurs in a document with a smaller id.

1. Blocks. A window's anchor is the minimum hash of its half-length word n-grams, so equal windows
   have equal anchors. A window whose anchor is unique to its document cannot be part of a long
   factor. The spans of all remaining windows are split into blocks of bounded size.
2. Index. Every block is indexed by its full content, and every distinct block by its windows.
   Each index entry points to the earliest block containing it, so a passage shared by millions of
   documents yields one reference block per document rather than millions.
3. Parsing. Each block is greedily factorized against its reference blocks from the index by
   comparing words. A window that crosses the end of a factor may start another, so parsing resumes
   at the first such window. Factors of at least `min_words` words are the duplicate spans.

Hashes are only used to select reference blocks. A 64-bit hash collision could cause a duplicate
window to be missed, but never causes a non-duplicate word to be removed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.documents import (
    join_annotations,
    document_key,
    store,
    materialize_with_cleanup,
)
from panelcast.llm.expressions import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    matches,
    merge_spans,
    replace_spans,
)
from panelcast.llm.words import (
    GOLDEN_RATIO_MULTIPLIER,
    reduce_windows,
    concat_ranges,
    split_words,
    rebatch_by_text_size,
    valid_utf8_text,
)
from panelcast.operators.balance import join_sharded
from panelcast.operators.batches import (
    to_list_array,
    positions_within_runs,
    run_offsets,
)

DOCUMENT_KEY_SCHEMA = "document struct<doc_id: bigint, digest: bigint>"
FACTORS_SCHEMA = (
    f"{DOCUMENT_KEY_SCHEMA}, start int, end int, source_id bigint, source_start int"
)


def _select_keyed_texts(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select(
        document_key().alias("document"), valid_utf8_text().alias("text"), *columns
    )


def _spans_per_document(rows: DataFrame) -> DataFrame:
    spans = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    return (
        rows.groupBy("document")
        .agg(spans)
        .withColumn("spans", merge_spans(F.col("spans")))
    )


def _find_shared_spans(texts: DataFrame, min_words: int) -> DataFrame:
    """Return each document's spans of window starts whose anchor occurs in another document."""
    anchor_words = (min_words + 1) // 2

    def compute_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = split_words(batch["text"])
            ngrams = reduce_windows(words.hashes(), words.counts, anchor_words)
            anchors, window_counts = reduce_windows(
                *ngrams, min_words - anchor_words + 1, np.minimum
            )
            positions = positions_within_runs(window_counts).astype(np.int32)
            run_starts = np.flatnonzero(
                (anchors != np.roll(anchors, 1)) | (positions == 0)
            )
            row_idx = np.arange(len(batch)).repeat(window_counts)[run_starts]
            yield pa.record_batch(
                {
                    "document": batch["document"].take(row_idx),
                    "anchor": anchors[run_starts].view(np.int64),
                    "start": positions[run_starts],
                    "end": positions[np.roll(run_starts, -1) - 1] + 1,
                }
            )

    anchors = store(
        texts.mapInArrow(
            compute_anchors, f"{DOCUMENT_KEY_SCHEMA}, anchor bigint, start int, end int"
        )
    ).rows
    is_shared = (F.min("document.doc_id") < F.max("document.doc_id")).alias("is_shared")
    anchor_counts = anchors.groupBy("anchor").agg(
        F.count("*").alias("count"), is_shared
    )
    shared_anchors = store(anchor_counts.filter("is_shared")).rows
    return _spans_per_document(
        join_sharded(
            anchors, shared_anchors.select("anchor"), ["anchor"], counts=shared_anchors
        )
    )


def _blocks(docs: DataFrame, min_words: int, block_windows: int) -> DataFrame:
    """Split shared spans into blocks with unique ids, overlapping so each window fits in one."""

    def split_into_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = split_words(batch["text"].cast(pa.string()))
            span_starts, span_ends = (
                field.to_numpy() for field in batch["spans"].flatten().flatten()
            )
            block_counts = -(-(span_ends - span_starts) // block_windows)
            row_idx = (
                pc.list_parent_indices(batch["spans"]).to_numpy().repeat(block_counts)
            )
            starts = (
                span_starts.repeat(block_counts)
                + positions_within_runs(block_counts) * block_windows
            )
            lengths = (
                np.minimum(span_ends.repeat(block_counts) - starts, block_windows)
                + min_words
                - 1
            )
            codes = words.codes[
                concat_ranges(run_offsets(words.counts)[row_idx] + starts, lengths)
            ]
            yield pa.record_batch(
                {
                    "document": batch["document"].take(row_idx),
                    "start": starts.astype(np.int32),
                    "text": pc.binary_join(
                        to_list_array(words.vocabulary.take(codes), lengths), " "
                    ),
                }
            )

    annotated = join_annotations(
        docs, _find_shared_spans(_select_keyed_texts(docs), min_words), "inner"
    )
    blocks = _select_keyed_texts(annotated, "spans").mapInArrow(
        split_into_blocks, f"{DOCUMENT_KEY_SCHEMA}, start int, text string"
    )
    return store(blocks.withColumn("block", F.monotonically_increasing_id())).rows


def _find_earliest_blocks(entries: DataFrame) -> DataFrame:
    """Pair each `block` with the earliest block for each of its keys, if in an earlier document."""
    index = entries.groupBy("key").agg(
        F.min_by("block", "doc_id").alias("reference"),
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
        F.count("*").alias("count"),
    )
    index = store(index.filter("first_id < last_id").drop("last_id")).rows
    matched = join_sharded(entries, index.drop("count"), ["key"], counts=index)
    return store(
        matched.filter("first_id < doc_id").select("block", "reference").distinct()
    ).rows


def _pair_reference_blocks(blocks: DataFrame, min_words: int) -> DataFrame:
    """Return (`block`, `reference`) pairs that cover every duplicate window in each block."""

    def hash_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = split_words(batch["text"])
            keys, window_counts = reduce_windows(
                words.hashes(), words.counts, min_words
            )
            id_columns = batch.drop_columns("text").take(
                np.arange(len(batch)).repeat(window_counts)
            )
            yield id_columns.append_column("key", pa.array(keys.view(np.int64)))

    block_texts = blocks.select("block", "document.doc_id", "text")
    exact_duplicates = _find_earliest_blocks(
        block_texts.select("block", "doc_id", F.xxhash64("text").alias("key"))
    )
    originals = block_texts.join(exact_duplicates, "block", "left_anti")
    entries = originals.mapInArrow(
        hash_windows, "block bigint, doc_id bigint, key bigint"
    )
    return exact_duplicates.union(_find_earliest_blocks(entries))


def _factorize(
    texts: pa.Array, references: pa.Array, min_words: int
) -> Iterator[tuple[int, ...]]:
    """Greedily factorize each text against its reference.

    Yields (row index, start, length, start in reference) for each factor.
    """
    num_rows = len(texts)
    words = split_words(pa.concat_arrays([texts, references]))
    offsets = run_offsets(words.counts)
    ends = words.counts.cumsum()
    window_hashes, window_counts = reduce_windows(
        words.hashes(), words.counts, min_words
    )
    positions = concat_ranges(offsets, window_counts)
    row_indices = np.arange(2 * num_rows).repeat(window_counts) % num_rows
    window_hashes += row_indices.astype(np.uint64) * GOLDEN_RATIO_MULTIPLIER
    ref_offset = window_counts[:num_rows].sum()
    match_idx = (
        pc.index_in(window_hashes[:ref_offset], pa.array(window_hashes[ref_offset:]))
        .fill_null(-1)
        .to_numpy()
    )
    hits = np.flatnonzero(match_idx >= 0)
    starts = positions[hits]
    ref_starts = positions[ref_offset + match_idx[hits]]
    row_indices = row_indices[hits]

    hit_idx = 0
    while hit_idx < len(starts):
        row_idx = row_indices[hit_idx]
        start = starts[hit_idx]
        ref_start = ref_starts[hit_idx]
        max_length = min(ends[row_idx] - start, ends[num_rows + row_idx] - ref_start)
        mismatches = (
            words.codes[start : start + max_length]
            != words.codes[ref_start : ref_start + max_length]
        )
        length = mismatches.argmax() if mismatches.any() else max_length
        if length >= min_words:
            yield row_idx, start - offsets[row_idx], length, ref_start - offsets[
                num_rows + row_idx
            ]
        hit_idx = starts.searchsorted(start + max(length - min_words, 0) + 1)


def duplicate_factors(
    docs: DataFrame, min_words: int = 50, block_windows: int = 512
) -> DataFrame:
    """Find long factors: passages that also occur in a document with a smaller id.

    Returns `document` (id and text digest), zero-based word offsets `start` and `end` (exclusive),
    and one earlier occurrence as `source_id` and `source_start`. Factors may overlap or repeat;
    together they cover exactly the duplicate words. `block_windows` only sets the work unit size.
    """
    if min_words < 1 or block_windows < 1:
        raise ValueError("min_words and block_windows must be at least 1")
    docs_with_id = docs.select("doc_id", "text").dropna(subset="doc_id")
    blocks = _blocks(docs_with_id, min_words, block_windows)
    sources = blocks.select("block", "document.doc_id", "start", "text").toDF(
        "reference", "source_id", "source_start", "source_text"
    )
    pairs = join_sharded(
        _pair_reference_blocks(blocks, min_words), sources, ["reference"]
    )

    def factorize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, columns=("text", "source_text")):
            factors = list(_factorize(batch["text"], batch["source_text"], min_words))
            row_idx, start, length, source_start = (
                np.array(factors, np.int32).reshape(-1, 4).T
            )
            start = start + batch["start"].to_numpy()[row_idx]
            yield pa.record_batch(
                {
                    "document": batch["document"].take(row_idx),
                    "start": start,
                    "end": start + length,
                    "source_id": batch["source_id"].take(row_idx),
                    "source_start": source_start
                    + batch["source_start"].to_numpy()[row_idx],
                }
            )

    return pairs.join(blocks, "block").mapInArrow(factorize_batches, FACTORS_SCHEMA)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, block_windows: int = 512
) -> DataFrame:
    """Remove duplicate words and their trailing whitespace from `text`.

    Adds `spans`, the word ranges removed from the input text, and `n_removed`. Words are split on
    ASCII whitespace and compared exactly, and all windows are evaluated on the original input.
    Repeats within one document, or between rows with the same id, do not count as duplicates.
    Rows with a null id are neither deduplicated nor used as references. Null text stays null.

    Returns one row per input row, including duplicate rows and null ids; empty input gives empty
    output. Texts are never truncated. Other columns are preserved unless an output column has the
    same name.
    """
    duplicate_spans = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _spans_per_document(duplicate_factors(docs, min_words, block_windows)),
    )
    spans = F.col("spans")
    tokens = matches(
        F.col("text"), rf"\G{WHITESPACE_PATTERN}*+{WORD_PATTERN}{WHITESPACE_PATTERN}*"
    )
    cleaned_text = replace_spans(tokens, spans, "")
    num_removed = F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return join_annotations(docs, duplicate_spans).withColumns(
        {
            "text": F.when(spans.isNull(), F.col("text")).otherwise(cleaned_text),
            "spans": F.coalesce(spans, F.array()),
            "n_removed": F.coalesce(num_removed, F.lit(0)).cast("bigint"),
        }
    )
