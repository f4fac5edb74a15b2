"""Stupid Backoff language model scoring, computed with joins against n-gram count tables.

See Brants et al. 2007, "Large Language Models in Machine Translation". For each n-gram order:

1. Explode the texts into n-grams, each identified by a 64-bit hash.
2. Aggregate the reference corpus's n-grams into a count table, hash-partitioned into shards.
3. Join the n-grams of the documents being scored to that table, shard by shard.

The counts are then joined back to the documents, and word log scores are summed per document.

Texts are processed in blocks of a few megabytes. N-grams are deduplicated within a block, so even
the most frequent word takes one entry per block, and a block's entries are packed into one row of
arrays per shard. With very many blocks, aggregation takes two stages to avoid skew: blocks are
hashed into lanes (salt buckets) that pre-aggregate their n-grams and later receive the global
counts, so no task sees every block's entry for a frequent n-gram. Shards are then sized for a
single lane, and only the per-lane aggregates are split into the global table's finer partitions.
This keeps rows as densely packed as with a single lane, regardless of corpus size.

There is no broadcasting, sampling or lossy pruning, so the tables grow with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from panelcast.llm.documents import store, materialize_with_cleanup
from panelcast.llm.words import (
    reduce_windows,
    hash_strings,
    concat_ranges,
    split_words,
    rebatch_by_text_size,
    valid_utf8_text,
)
from panelcast.operators.batches import (
    to_list_array,
    positions_within_runs,
    run_offsets,
)
from panelcast.session import using_settings
from panelcast.sources.tables import WriteResult

BLOCK_BYTES = 4 << 20
BLOCKS_PER_ROW_GROUP = 4
# A block's word codes are compressed once and then pass through Spark as opaque bytes.
CODEC = "zstd"
BLOCKS_PER_LANE = 1 << 16
NGRAMS_PER_SHARD = 1 << 21
SHARDS_PER_PARTITION = 4
# Counts are returned to blocks as one byte each. Counts at or above this are stored separately.
LARGE_COUNT_SENTINEL = 255

BLOCKS_SCHEMA = "doc_ids array<bigint>, lengths array<bigint>, vocabulary array<bigint>, codes binary"
NGRAMS_SCHEMA = "shard bigint, block bigint, ngrams array<bigint>, times array<int>"
COUNTS_SCHEMA = "ngrams array<bigint>, times array<bigint>"
BLOCK_COUNTS_SCHEMA = "shard bigint, block bigint, small binary, large array<bigint>"
SCORES_SCHEMA = "doc_id bigint, n_words bigint, n_unknown bigint, n_backoffs bigint, log_score double"


def _flatten_column(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy()


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[i : i + 1] for batch in batches for i in range(len(batch)))


def _blocks(docs: DataFrame) -> WriteResult:
    """Tokenize documents into blocks, materialized so that block IDs and contents are stable."""

    def encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, BLOCK_BYTES):
            words = split_words(batch["text"])
            arrays = {
                "doc_ids": batch["doc_id"],
                "lengths": words.counts,
                "vocabulary": hash_strings(words.vocabulary).view(np.int64),
            }
            columns = {
                name: to_list_array(values, [len(values)])
                for name, values in arrays.items()
            }
            codes = pa.compress(words.codes, CODEC, asbytes=True)
            yield pa.record_batch(columns | {"codes": [codes]})

    texts = docs.select(F.col("doc_id").cast("bigint"), valid_utf8_text().alias("text"))
    blocks = texts.mapInArrow(encode_blocks, BLOCKS_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )
    with using_settings(
        docs.sparkSession, {"parquet.block.row.count.limit": BLOCKS_PER_ROW_GROUP}
    ):
        word_count = F.aggregate("lengths", F.lit(0).cast("bigint"), add)
        return store(blocks, words=F.zeroifnull(F.sum(word_count)))


def _extract_ngrams(
    block: pa.Table | pa.RecordBatch, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's n-gram hashes in text order, and the number of n-grams per document."""
    lengths = _flatten_column(block, "lengths")
    codes = pa.decompress(
        block["codes"][0].as_buffer(), lengths.sum() * np.int32().nbytes, CODEC
    )
    word_hashes = _flatten_column(block, "vocabulary").view(np.uint64)[
        np.frombuffer(codes, np.int32)
    ]
    ngrams, ngrams_per_doc = reduce_windows(word_hashes, lengths, order)
    return ngrams.view(np.int64), ngrams_per_doc


def _shard_ngrams(blocks: DataFrame, order: int, num_shards: int) -> DataFrame:
    """Return each block's distinct n-grams and in-block counts, sorted and split into shards."""
    shard_width = (1 << 64) // num_shards

    def split_into_shards(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _rows(batches):
            ngrams, counts = np.unique(
                _extract_ngrams(block, order)[0], return_counts=True
            )
            shard_ids, sizes = np.unique(ngrams // shard_width, return_counts=True)
            columns = {
                "shard": shard_ids,
                "block": pa.repeat(block["block"][0], len(shard_ids)),
            }
            arrays = {
                "ngrams": to_list_array(ngrams, sizes),
                "times": to_list_array(counts.astype("i4"), sizes),
            }
            yield pa.record_batch(columns | arrays)

    return blocks.drop("doc_ids").mapInArrow(split_into_shards, NGRAMS_SCHEMA)


def _build_count_table(rows: DataFrame, by: list[str], min_count: int = 1) -> DataFrame:
    """Return one row per group with its distinct n-grams and their total counts."""

    def sum_counts(group: pa.Table) -> pa.Table:
        ngrams, inverse = np.unique(
            _flatten_column(group, "ngrams"), return_inverse=True
        )
        counts = np.bincount(inverse, _flatten_column(group, "times")).astype(np.int64)
        meets_min_count = counts >= min_count
        arrays = {"ngrams": ngrams[meets_min_count], "times": counts[meets_min_count]}
        arrays = {
            name: to_list_array(values, [len(values)])
            for name, values in arrays.items()
        }
        return pa.table({name: group[name][:1] for name in by} | arrays)

    key_ddl = rows.select(by).schema.toNullable().toDDL()
    return rows.groupBy(by).applyInArrow(sum_counts, f"{key_ddl}, {COUNTS_SCHEMA}")


def _split_count_table(count_table: DataFrame, num_parts: int) -> DataFrame:
    """Split each row of a count table into at most `num_parts` rows by n-gram hash."""
    key_schema = count_table.drop("ngrams", "times").schema.toNullable()

    def split_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            ngrams = _flatten_column(row, "ngrams")
            counts = _flatten_column(row, "times")
            sort_indices = np.argsort(ngrams % num_parts)
            part_ids, sizes = np.unique(ngrams % num_parts, return_counts=True)
            columns = {
                name: pa.repeat(row[name][0], len(part_ids))
                for name in key_schema.names
            }
            arrays = {"ngrams": ngrams[sort_indices], "times": counts[sort_indices]}
            arrays = {
                name: to_list_array(values, sizes) for name, values in arrays.items()
            }
            yield pa.record_batch(columns | {"part": part_ids} | arrays)

    return count_table.mapInArrow(
        split_rows, f"{key_schema.toDDL()}, part bigint, {COUNTS_SCHEMA}"
    )


def _look_up_counts(group: pa.Table, counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the count of each n-gram in `group` (0 if missing) and the n-grams per row."""
    indices = pc.index_in(
        pc.list_flatten(group["ngrams"]), pa.array(_flatten_column(counts, "ngrams"))
    )
    ngram_counts = np.append(_flatten_column(counts, "times"), 0)[
        indices.fill_null(-1).to_numpy()
    ]
    return ngram_counts, pc.list_value_length(group["ngrams"]).to_numpy()


def _look_up_lane_counts(group: pa.Table, counts: pa.Table) -> pa.Table:
    return group.drop_columns("times").append_column(
        "times", to_list_array(*_look_up_counts(group, counts))
    )


def _look_up_block_counts(group: pa.Table, counts: pa.Table) -> pa.Table:
    """Look up counts and encode them as one byte each, storing the rare large ones separately."""
    ngram_counts, sizes = _look_up_counts(group, counts)
    capped_counts = to_list_array(
        np.minimum(ngram_counts, LARGE_COUNT_SENTINEL).astype(np.uint8), sizes
    )
    is_large = ngram_counts >= LARGE_COUNT_SENTINEL
    _, offsets, _, data = capped_counts.buffers()
    count_columns = {
        "small": pa.Array.from_buffers(pa.binary(), len(sizes), [None, offsets, data]),
        "large": to_list_array(
            ngram_counts[is_large],
            np.add.reduceat(is_large, run_offsets(sizes), dtype=int),
        ),
    }
    return pa.table({"shard": group["shard"], "block": group["block"]} | count_columns)


def _cogroup(left: DataFrame, right: DataFrame, by: list[str]) -> PandasCogroupedOps:
    return left.groupBy(by).cogroup(right.groupBy(by))


def _cogroup_with_counts(
    query_ngrams: DataFrame, corpus_ngrams: DataFrame | None, by: list[str]
) -> PandasCogroupedOps:
    """Cogroup `query_ngrams` with counts from `corpus_ngrams`, or with their own counts if None."""
    # Singletons can be pruned: leave-one-out scoring excludes their only occurrence anyway.
    count_table = (
        _build_count_table(query_ngrams, by, min_count=2)
        if corpus_ngrams is None
        else _build_count_table(corpus_ngrams, by)
    )
    return _cogroup(query_ngrams, count_table, by)


def _get_block_counts(
    query_ngrams: DataFrame, corpus_ngrams: DataFrame | None, num_lanes: int
) -> DataFrame:
    """Return the corpus counts of `query_ngrams` for each block and shard."""
    if num_lanes <= 1:
        return _cogroup_with_counts(
            query_ngrams, corpus_ngrams, ["shard"]
        ).applyInArrow(_look_up_block_counts, BLOCK_COUNTS_SCHEMA)
    lane_keys = ["shard", "lane"]
    lane = F.pmod(F.hash("block"), F.lit(num_lanes))

    def aggregate_by_lane(rows: DataFrame) -> DataFrame:
        return _split_count_table(
            _build_count_table(rows.withColumn("lane", lane), lane_keys), num_lanes
        )

    lane_ngrams = aggregate_by_lane(query_ngrams)
    lane_cogroups = _cogroup_with_counts(
        lane_ngrams,
        None if corpus_ngrams is None else aggregate_by_lane(corpus_ngrams),
        ["shard", "part"],
    )
    lane_counts = lane_cogroups.applyInArrow(_look_up_lane_counts, lane_ngrams.schema)
    block_cogroups = _cogroup(
        query_ngrams.withColumn("lane", lane), lane_counts, lane_keys
    )
    return block_cogroups.applyInArrow(_look_up_block_counts, BLOCK_COUNTS_SCHEMA)


def _counts_by_word(
    block: pa.Table, block_counts: pa.Table, order: int, leave_one_out: bool
) -> np.ndarray:
    """Return the count of the n-gram ending at each word of a block, or 0 if there is none."""
    ngrams, ngrams_per_doc = _extract_ngrams(block, order)
    _, inverse = np.unique(ngrams, return_inverse=True)
    shard_counts = block_counts.filter(pc.equal(block_counts["order"], order)).sort_by(
        "shard"
    )
    decoded_counts = np.frombuffer(
        b"".join(shard_counts["small"].to_numpy()), np.uint8
    ).astype(np.int64)
    decoded_counts[decoded_counts == LARGE_COUNT_SENTINEL] = _flatten_column(
        shard_counts, "large"
    )
    ngram_counts = decoded_counts[inverse]
    if leave_one_out:
        doc_ngram_keys = (
            np.arange(len(ngrams_per_doc)).repeat(ngrams_per_doc) * len(inverse)
            + inverse
        )
        _, key_indices, in_doc_counts = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        # Clamp at 0, because singleton n-grams are pruned from the count table.
        ngram_counts = np.maximum(ngram_counts - in_doc_counts[key_indices], 0)
    lengths = _flatten_column(block, "lengths")
    counts = np.zeros(lengths.sum())
    counts[concat_ranges(run_offsets(lengths) + order - 1, ngrams_per_doc)] = (
        ngram_counts
    )
    return counts


def _sum_scores(
    block: pa.Table, counts: list[np.ndarray], corpus_words: np.ndarray, backoff: float
) -> pa.Table:
    """Score each word by its longest known n-gram and sum the scores per document."""
    lengths = _flatten_column(block, "lengths")
    relative_freq = np.maximum(counts[0], 1) / np.maximum(corpus_words, 1).repeat(
        lengths
    )
    for lower_order, higher_order in pairwise(counts):
        np.divide(
            higher_order,
            np.roll(lower_order, 1),
            out=relative_freq,
            where=higher_order > 0,
        )
    max_orders = np.minimum(positions_within_runs(lengths) + 1, len(counts))
    backoffs = max_orders - sum(order_counts > 0 for order_counts in counts)
    doc_indices = np.arange(len(lengths)).repeat(lengths)

    def sum_per_doc(values: np.ndarray, data_type: type) -> np.ndarray:
        return np.bincount(doc_indices, values, len(lengths)).astype(data_type)

    return pa.table(
        {
            "doc_id": pc.list_flatten(block["doc_ids"]),
            "n_words": lengths,
            "n_unknown": sum_per_doc(counts[0] == 0, np.int64),
            "n_backoffs": sum_per_doc(backoffs, np.int64),
            "log_score": sum_per_doc(
                np.log(relative_freq) + backoffs * math.log(backoff), np.float64
            ),
        }
    )


def _scores(
    docs: DataFrame, corpus: DataFrame | None, order: int, backoff: float
) -> DataFrame:
    leave_one_out = corpus is None
    query_blocks = _blocks(docs)
    corpus_blocks = query_blocks if leave_one_out else _blocks(corpus)
    corpus_words = corpus_blocks.measures["words"]
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_words = max(corpus_words, query_blocks.measures["words"])
    num_lanes = math.ceil(
        max(query_blocks.count, corpus_blocks.count, 1) / BLOCKS_PER_LANE
    )
    num_shards = max(
        SHARDS_PER_PARTITION * num_partitions,
        max_words // num_lanes // NGRAMS_PER_SHARD,
    )

    def materialize_counts(ngram_order: int) -> DataFrame:
        corpus_ngrams = (
            None
            if leave_one_out
            else _shard_ngrams(corpus_blocks.rows, ngram_order, num_shards)
        )
        block_counts = _get_block_counts(
            _shard_ngrams(query_blocks.rows, ngram_order, num_shards),
            corpus_ngrams,
            num_lanes,
        )
        return store(block_counts).rows.withColumn("order", F.lit(ngram_order))

    def score_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        counts = [
            _counts_by_word(block, block_counts, n, leave_one_out)
            for n in range(1, order + 1)
        ]
        effective_corpus_words = corpus_words - leave_one_out * _flatten_column(
            block, "lengths"
        )
        return _sum_scores(block, counts, effective_corpus_words, backoff)

    # Process one order at a time, highest first, so only one shuffle uses disk space at once.
    block_counts = reduce(DataFrame.union, map(materialize_counts, range(order, 0, -1)))
    cogrouped = _cogroup(query_blocks.rows, block_counts, ["block"])
    perplexity = F.exp(F.try_divide(-F.col("log_score"), "n_words"))
    return cogrouped.applyInArrow(score_block, SCORES_SCHEMA).withColumn(
        "perplexity", perplexity
    )


def score_with_backoff(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Score each row using n-gram counts from `corpus`, or leave-one-out counts if it is None.

    Text is split on ASCII whitespace and words are matched exactly. A word's score is the count of
    the longest known n-gram ending in it, divided by the count of that n-gram's context, multiplied
    by `backoff` for each context word dropped. An unknown word backs off once more and gets a count
    of 1. Leave-one-out scoring excludes a row's own n-grams, which would otherwise always match;
    n-grams from duplicates of the row still count.

    Returns only `doc_id`, `n_words`, `n_unknown`, `n_backoffs`, `log_score` (the sum of natural
    logarithms) and `perplexity`. Documents with no words get zeros and a null perplexity.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("need order >= 1 and 0 < backoff <= 1")
    return materialize_with_cleanup(
        docs.sparkSession, lambda: _scores(docs, corpus, order, backoff)
    )
