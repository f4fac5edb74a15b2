"""Detect benchmark contamination in documents using shingles and SimHash over sliding windows.

Texts are lowercased, stripped of ASCII punctuation and split into word shingles. Each occurrence of
a shingle is weighted by its length in bytes. For each item size, a weighted SimHash is computed for
every window of that many shingles. Candidates are verified with exact weighted Jaccard similarity.

Similar texts can have distant fingerprints, so by default candidates come from a prefix filter,
which has no false negatives: a window with none of an item's rarest shingles cannot reach the
similarity threshold. If a Hamming radius is set, multi-index hashing finds all items within it
instead: at least one fingerprint block then differs in at most `radius // blocks` bits, and the
index contains every such variant. See Norouzi et al. 2012, "Fast Search in Hamming Space with
Multi-Index Hashing".

Windows that share too little weight with the benchmark to reach the threshold are pruned before
fingerprinting, which does not affect results. The index is broadcast to avoid shuffling the corpus.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.names import unique_column_name
from panelcast.limits import BROADCAST_BYTES
from panelcast.llm.documents import join_annotations, document_key, store
from panelcast.llm.words import (
    reduce_windows,
    map_texts,
    concat_ranges,
    split_words,
    valid_utf8_text,
)
from panelcast.operators.batches import run_offsets

FINGERPRINT_BITS = 64
STARTS_PER_TILE = 1 << 13
PREFILTER_BITS = 22
# Upper bounds on index size per byte of item text and per Hamming block entry.
BYTES_PER_TEXT_BYTE = 18
BYTES_PER_ENTRY = 12

PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)
MATCHES_SCHEMA = "array<struct<item_id: bigint, start: int, end: int, distance: int, similarity: double>>"
MATCH_FIELDS = {
    "item_id": "i8",
    "start": "i4",
    "end": "i4",
    "distance": "i4",
    "similarity": "f8",
}


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds: at least `min_similarity`, and Hamming distance within `radius` if set.

    At a similarity of 0.8, fingerprints differ in about 10 bits, and in more than 17 about 1% of
    the time; for repetitive texts, half the bits can differ. `blocks` only applies with `radius`.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int | None = None
    blocks: int = 6

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_similarity <= 1:
            raise ValueError("need shingle_words >= 1 and 0 < min_similarity <= 1")
        if (
            not 3 <= self.blocks <= FINGERPRINT_BITS
            or not 0 <= (self.radius or 0) < 4 * self.blocks
        ):
            raise ValueError(
                f"need 3 <= blocks <= {FINGERPRINT_BITS} and 0 <= radius < 4 * blocks"
            )

    def bit_ranges(self) -> list[tuple[int, int]]:
        """Return the bit offset and width of each block."""
        edges = [
            FINGERPRINT_BITS * block // self.blocks for block in range(self.blocks + 1)
        ]
        return [(low, high - low) for low, high in pairwise(edges)]

    def flips(self) -> list[np.ndarray]:
        """Return, for each block, all XOR masks that flip at most `radius // blocks` bits."""
        flip_counts = range(self.radius // self.blocks + 1)
        block_bits = [
            [1 << bit for bit in range(width)] for _, width in self.bit_ranges()
        ]
        return [
            np.array([sum(c) for n in flip_counts for c in combinations(bits, n)])
            for bits in block_bits
        ]

    def keys(
        self, fingerprints: np.ndarray, sizes: np.ndarray | int
    ) -> list[np.ndarray]:
        """Return each block's index keys, which pack the item size, bit offset and block value."""
        return [
            sizes << 32
            | low << 24
            | (fingerprints >> low & (1 << width) - 1).astype(np.int64)
            for low, width in self.bit_ranges()
        ]


class Shingles(NamedTuple):
    """Flattened shingle hashes and weights for a batch of texts; text i has `counts[i]` entries."""

    hashes: np.ndarray
    weights: np.ndarray
    counts: np.ndarray


class ItemIndex(NamedTuple):
    """Search index of benchmark items: their shingles, fingerprints and lookup arrays."""

    ids: list[int | None]
    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray
    sizes: list[int]
    fingerprints: np.ndarray
    sorted_keys: np.ndarray
    key_items: np.ndarray
    sorted_hashes: np.ndarray
    sieve: np.ndarray


class Candidate(NamedTuple):
    """A window that may match an item. `similarity` is an upper bound until verified."""

    similarity: float
    start: int
    length: int
    distance: int

    def merit(self) -> tuple[float, int]:
        """Return a ranking key that prefers higher similarity, then the earlier start."""
        return self.similarity, -self.start


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros((len(values) + 1, *values.shape[1:]), np.int64)
    np.cumsum(values, axis=0, out=sums[1:])
    return sums


def extract_shingles(texts: pa.Array, shingle_words: int) -> Shingles:
    """Normalise the texts and return their weighted shingles."""
    lowered = pc.utf8_lower(texts)
    validity, offsets, content = lowered.buffers()
    cleaned = pa.py_buffer(bytes(content or b"").translate(PUNCTUATION_TO_SPACE))
    words = split_words(
        pa.Array.from_buffers(texts.type, len(texts), [validity, offsets, cleaned])
    )
    hashes, counts = reduce_windows(words.hashes(), words.counts, shingle_words)
    cum_bytes = _prefix_sums(pc.binary_length(words.vocabulary).to_numpy()[words.codes])
    starts = concat_ranges(run_offsets(words.counts), counts)
    return Shingles(
        hashes, cum_bytes[starts + shingle_words] - cum_bytes[starts], counts
    )


def _bit_votes(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each shingle's SimHash votes: +weight for set hash bits, -weight for unset bits."""
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, FINGERPRINT_BITS)
    return np.where(bits, weights[:, None], -weights[:, None])


def _pack_fingerprints(votes: np.ndarray) -> np.ndarray:
    return np.packbits(votes > 0).view(np.uint64)


def _shingle_keys(hashes: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    return hashes.view(np.int64) ^ sizes


def _build_prefix_entries(
    items: Shingles, min_similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return (keys, item indices) for the prefix filter.

    Each item's shingles are indexed rarest first, until the remaining weight is too low to match.
    """
    hashes, weights, sizes = items
    item_indices = np.arange(len(sizes)).repeat(sizes)
    bounds = _prefix_sums(sizes)
    _, inverse, frequencies = np.unique(hashes, return_inverse=True, return_counts=True)
    order = np.lexsort((hashes, frequencies[inverse], item_indices))
    cum_weights = _prefix_sums(weights[order])
    low = cum_weights[bounds[item_indices]]
    high = cum_weights[bounds[item_indices + 1]]
    in_prefix = (high - cum_weights[:-1]) / (high - low) >= min_similarity
    entries = np.stack(
        [_shingle_keys(hashes[order], sizes[item_indices]), item_indices]
    )
    return tuple(np.unique(entries[:, in_prefix], axis=1))


def _build_variant_entries(
    fingerprints: np.ndarray, sizes: np.ndarray, config: MatchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return (keys, item indices) for every bit-flip variant of each fingerprint block."""
    blocks = zip(config.keys(fingerprints, sizes), config.flips())
    variants = np.hstack([keys[:, None] ^ masks for keys, masks in blocks])
    return variants.ravel(), np.arange(len(sizes)).repeat(variants.shape[1])


def _index_items(items: pa.Table, config: MatchConfig) -> ItemIndex:
    hashes, weights, counts = extract_shingles(
        items["text"].combine_chunks(), config.shingle_words
    )
    nonempty = np.flatnonzero(counts)
    sizes = counts[nonempty]
    bounds = _prefix_sums(counts[nonempty])
    votes = [
        _bit_votes(hashes[a:b], weights[a:b]).sum(axis=0) for a, b in pairwise(bounds)
    ]
    fingerprints = _pack_fingerprints(np.array(votes))
    if config.radius is None:
        keys, key_items = _build_prefix_entries(
            Shingles(hashes, weights, sizes), config.min_similarity
        )
    else:
        keys, key_items = _build_variant_entries(fingerprints, sizes, config)
    order = keys.argsort()
    prefilter = np.zeros(1 << PREFILTER_BITS, bool)
    prefilter[hashes >> (FINGERPRINT_BITS - PREFILTER_BITS)] = True
    return ItemIndex(
        ids=items["item_id"].take(nonempty).to_pylist(),
        hashes=hashes,
        weights=weights,
        bounds=bounds,
        sizes=np.unique(sizes).tolist(),
        fingerprints=fingerprints,
        sorted_keys=keys[order],
        key_items=key_items[order].astype(np.int32),
        sorted_hashes=np.sort(hashes),
        sieve=prefilter,
    )


def _occurs_in_items(hashes: np.ndarray, index: ItemIndex) -> np.ndarray:
    is_hit = index.sieve[hashes >> (FINGERPRINT_BITS - PREFILTER_BITS)]
    positions = index.sorted_hashes.searchsorted(hashes[is_hit])
    is_hit[is_hit] = index.sorted_hashes.take(positions, mode="clip") == hashes[is_hit]
    return is_hit


def _iter_candidate_windows(
    shingles: Shingles, index: ItemIndex, min_similarity: float
) -> Iterator[tuple]:
    """Yield (item size, starts, lengths, fingerprints, upper bounds) for candidate windows.

    A window's similarity is at most the fraction of its weight that occurs in any item.
    A text with fewer shingles than an item is treated as a single window.
    """
    hashes, weights, counts = shingles
    is_hit = _occurs_in_items(hashes, index)
    max_size = max(index.sizes, default=1)
    cum_hits = np.pad(_prefix_sums(is_hit), max_size - 1, mode="edge")
    near_hits = np.flatnonzero(cum_hits[2 * max_size - 1 :] > cum_hits[: len(is_hit)])
    text_ends = counts.cumsum()
    for offset in range(0, len(near_hits), STARTS_PER_TILE):
        tile = near_hits[offset : offset + STARTS_PER_TILE + max_size]
        total = _prefix_sums(weights[tile])
        overlap = _prefix_sums(weights[tile] * is_hit[tile])
        votes = _prefix_sums(_bit_votes(hashes[tile], weights[tile]))
        starts = np.arange(min(len(tile), STARTS_PER_TILE))
        text_indices = text_ends.searchsorted(tile[starts], side="right")
        remaining = text_ends[text_indices] - tile[starts]
        is_text_start = remaining == counts[text_indices]
        for size in index.sizes:
            ends = np.minimum(starts + np.minimum(size, remaining), len(tile))
            upper_bounds = (overlap[ends] - overlap[starts]) / (
                total[ends] - total[starts]
            )
            is_candidate = ((remaining >= size) | is_text_start) & (
                upper_bounds >= min_similarity
            )
            if is_candidate.any():
                low = starts[is_candidate]
                high = ends[is_candidate]
                fingerprints = _pack_fingerprints(votes[high] - votes[low])
                yield size, tile[low], high - low, fingerprints, upper_bounds[
                    is_candidate
                ]


def _look_up(keys: np.ndarray, index: ItemIndex) -> tuple[np.ndarray, np.ndarray]:
    """Return (positions in `keys`, item indices) for all matching index entries."""
    low = index.sorted_keys.searchsorted(keys)
    hit_counts = index.sorted_keys.searchsorted(keys, side="right") - low
    return (
        np.arange(len(keys)).repeat(hit_counts),
        index.key_items[concat_ranges(low, hit_counts)],
    )


def _find_prefix_candidates(
    hashes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    size: int,
    index: ItemIndex,
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each window with the items of this size whose prefix shares a shingle with it.

    The windows must be in text order.
    """
    scan_starts = np.maximum(starts, np.append(0, ends[:-1]))
    positions = concat_ranges(scan_starts, ends - scan_starts)
    hits, items = _look_up(_shingle_keys(hashes[positions], size), index)
    order = items.argsort(kind="stable")
    positions = positions[hits[order]]
    items = items[order]
    low = ends.searchsorted(positions, side="right")
    high = starts.searchsorted(positions, side="right")
    # Skip windows already emitted for the same item's previous hit.
    low = np.where(np.diff(items, prepend=-1), low, np.maximum(low, np.roll(high, 1)))
    return concat_ranges(low, high - low), items.repeat(high - low)


def _find_radius_candidates(
    fingerprints: np.ndarray, size: int, index: ItemIndex, config: MatchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each window with the items of this size within the Hamming radius. Pairs may repeat."""
    hits, items = _look_up(np.concatenate(config.keys(fingerprints, size)), index)
    windows = hits % len(fingerprints)
    in_radius = (
        np.bitwise_count(fingerprints[windows] ^ index.fingerprints[items])
        <= config.radius
    )
    return windows[in_radius], items[in_radius]


def _weighted_set(source: Shingles | ItemIndex, start: int, end: int) -> Counter:
    shingle_weights = Counter()
    span = slice(start, end)
    for shingle, weight in zip(
        source.hashes[span].tolist(), source.weights[span].tolist()
    ):
        shingle_weights[shingle] += weight
    return shingle_weights


def _find_best_window(
    candidates: list[Candidate], shingles: Shingles, item_weights: Counter
) -> Candidate:
    """Return the candidate window with the highest weighted Jaccard similarity to the item.

    Candidates are verified in descending order of upper bound, stopping once none can beat the
    best. A long item has many overlapping candidates, but an exact copy is verified only once.
    """
    best = None
    for window in sorted(candidates, key=Candidate.merit, reverse=True):
        if best and window.merit() < best.merit():
            break
        window_weights = _weighted_set(
            shingles, window.start, window.start + window.length
        )
        overlap = (window_weights & item_weights).total()
        verified = window._replace(
            similarity=overlap
            / (window_weights.total() + item_weights.total() - overlap)
        )
        best = max(best or verified, verified, key=Candidate.merit)
    return best


def _find_matches(texts: pa.Array, index: ItemIndex, config: MatchConfig) -> pa.Array:
    shingles = extract_shingles(texts, config.shingle_words)
    bounds = _prefix_sums(shingles.counts)
    candidates_by_pair = defaultdict(list)
    for size, starts, lengths, fingerprints, upper_bounds in _iter_candidate_windows(
        shingles, index, config.min_similarity
    ):
        text_indices = (bounds.searchsorted(starts, side="right") - 1).tolist()
        windows = list(zip(upper_bounds.tolist(), starts.tolist(), lengths.tolist()))
        if config.radius is None:
            window_indices, items = _find_prefix_candidates(
                shingles.hashes, starts, starts + lengths, size, index
            )
        else:
            window_indices, items = _find_radius_candidates(
                fingerprints, size, index, config
            )
        distances = np.bitwise_count(
            fingerprints[window_indices] ^ index.fingerprints[items]
        )
        for window, item, distance in set(
            zip(window_indices.tolist(), items.tolist(), distances.tolist())
        ):
            candidates_by_pair[text_indices[window], item].append(
                Candidate(*windows[window], distance)
            )

    matches = [[] for _ in range(len(texts))]
    for (text_index, item), candidates in candidates_by_pair.items():
        item_weights = _weighted_set(index, *index.bounds[item : item + 2])
        best = _find_best_window(candidates, shingles, item_weights)
        if best.similarity >= config.min_similarity:
            start = best.start - int(bounds[text_index])
            end = start + best.length + config.shingle_words - 1
            matches[text_index].append(
                (index.ids[item], start, end, best.distance, best.similarity)
            )
    fields = [
        (name, pa.from_numpy_dtype(np.dtype(dtype)))
        for name, dtype in MATCH_FIELDS.items()
    ]
    return pa.array(matches, pa.list_(pa.struct(fields)))


def _split_benchmark(benchmark: DataFrame, config: MatchConfig) -> list[DataFrame]:
    """Deduplicate and shard the items until each shard has a broadcastable index or one item."""
    entries_per_item = 0 if config.radius is None else sum(map(len, config.flips()))
    index_bytes = (
        F.octet_length("text").cast("bigint") * BYTES_PER_TEXT_BYTE
        + entries_per_item * BYTES_PER_ENTRY
    )
    items = benchmark.select(
        F.col("item_id").cast("bigint"), valid_utf8_text().alias("text")
    ).distinct()

    def split_by_hash(modulus: int, remainder: int) -> list[DataFrame]:
        shard = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(modulus)) == remainder
        )
        count, total_bytes = shard.agg(F.count("*"), F.sum(index_bytes)).first()
        if count <= 1 or total_bytes <= BROADCAST_BYTES.of(benchmark):
            return [shard] if count else []
        return split_by_hash(2 * modulus, remainder) + split_by_hash(
            2 * modulus, remainder + modulus
        )

    return split_by_hash(1, 0) or [items]


def _matches(broadcast_index: Broadcast, config: MatchConfig) -> Column:
    return map_texts(
        lambda texts: _find_matches(texts, ItemIndex(*broadcast_index.value), config),
        MATCHES_SCHEMA,
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    name: str = "matches",
) -> DataFrame:
    """Add a column `name` listing the `benchmark` items (`item_id`, `text`) found in each text.

    Each match has the `item_id`, the `start` and exclusive `end` of its best window as word offsets
    in the normalised text, the Hamming `distance` and the `similarity`. Ties go to the earliest
    window. Matches are sorted. Texts and items that are null or shorter than a shingle never
    match. Items are deduplicated, and an item with a null id is reported with a null `item_id`.

    A benchmark too large to broadcast is split into shards, with one corpus scan per shard.

    Returns one row per input row, including duplicates and rows with a null id; empty input gives
    empty output. Texts are never truncated. Other columns are preserved, except that an existing
    `name` column is overwritten.
    """
    sc = docs.sparkSession.sparkContext
    shards = _split_benchmark(benchmark, config)
    indexes = (
        sc.broadcast(tuple(_index_items(shard.toArrow(), config))) for shard in shards
    )
    if len(shards) == 1:
        return docs.withColumn(name, F.sort_array(_matches(next(indexes), config)))

    shard_matches = []
    for broadcast_index in indexes:
        doc_matches = docs.select(
            document_key().alias("document"),
            _matches(broadcast_index, config).alias("m"),
        )
        shard_matches.append(
            store(doc_matches.select("document", F.explode("m").alias("match"))).rows
        )
        broadcast_index.destroy()
    grouped = reduce(DataFrame.union, shard_matches).groupBy("document")
    annotated = join_annotations(
        docs, grouped.agg(F.sort_array(F.collect_set("match")).alias(name))
    )
    return annotated.withColumn(name, F.coalesce(name, F.array()))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows in which `find_contamination` finds a match, leaving the rest unchanged."""
    matches_col = unique_column_name(docs, "_matches")
    return (
        find_contamination(docs, benchmark, config, matches_col)
        .filter(F.size(matches_col) == 0)
        .drop(matches_col)
    )
