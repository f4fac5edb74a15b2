"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance `d` are split into `d // 2 + 1` segments, at least one
segment differs by at most one bit. Replacing that bit with a wildcard makes the segments equal, so
an equi-join on all single-wildcard variants finds candidates, which are then verified.

Exact duplicates add no work: only distinct fingerprints are processed and only distinct segments
are indexed, so each variant has at most two rows. Fingerprints that share a segment are compared
in tiles of bounded size, and each task emits a spanning forest of its edges instead of all pairs.

Near duplicates can skew a segment with many distinct fingerprints. Pairs of skewed segments are
therefore not compared directly: their fingerprints form a cell, whose remaining bits are split and
indexed recursively. At distance 3, two such splits leave at most 256 fingerprints per segment, so
the number of comparisons per fingerprint is bounded regardless of group size.

All tables here grow with the corpus, so every join is a sort-merge join. Without a hint, Spark
would estimate a side from its compressed file size and broadcast it, ignoring the variant fan-out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components, compute_spanning_edges
from panelcast.llm.documents import (
    join_annotations,
    document_key,
    store,
    materialize_with_cleanup,
    deduplicate_documents,
)
from panelcast.llm.words import map_texts, concat_ranges, slice_by_size
from panelcast.operators.balance import join_sharded
from panelcast.operators.batches import run_offsets

FINGERPRINT_BITS = 64
SEED = 42
PAIRS_PER_BATCH = 1 << 20
# Up to this many tiles, comparing a segment's fingerprints is cheaper than reindexing them.
SKEW_THRESHOLD_TILES = 4
# Narrower segments have so many neighbours at distance 1 that splitting further saves no work.
MIN_SEGMENT_BITS = 8
SEGMENT_COLUMNS = ["low", "value"]


def _fingerprint(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view("<i8")


def simhash(shingle_words: int = 3) -> Column:
    """Compute a document's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    ASCII letters are lowercased first, and every occurrence of a shingle is counted. A text shorter
    than `shingle_words` is treated as one shingle. A text with no words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).to_pylist()
        return pa.array(
            np.concatenate([_fingerprint(text, shingle_words) for text in encoded])
        )

    return map_texts(fingerprint_batch, "bigint")


def _low_bit_mask(num_bits: int) -> Column:
    return F.lit((1 << num_bits) - 1 if num_bits < FINGERPRINT_BITS else -1).cast(
        "bigint"
    )


def _segments(width: int, num_segments: int) -> Column:
    """Split the lowest `width` bits of the `bits` column into an array of segments.

    Each segment has a bit range, its `value`, and the remaining bits compacted into `rest`. `value`
    holds the segment's unshifted bits XORed with `cell`, which preserves distances within a cell
    while separating different cells. Collisions between cells only add candidates.
    """
    bits, segments = F.col("bits"), []
    for low, high in pairwise(
        width * index // num_segments for index in range(num_segments + 1)
    ):
        segment_bits = bits.bitwiseAND(F.shiftleft(_low_bit_mask(high - low), low))
        lower_bits = bits.bitwiseAND(_low_bit_mask(low))
        upper_bits = F.shiftrightunsigned(
            bits.bitwiseAND(F.bitwise_not(_low_bit_mask(high))), high - low
        )
        segments.append(
            F.struct(
                F.lit(low).alias("low"),
                F.lit(high).alias("high"),
                segment_bits.bitwiseXOR(F.col("cell")).alias("value"),
                lower_bits.bitwiseOR(upper_bits).alias("rest"),
            )
        )
    return F.array(*segments)


def _find_neighbouring_segments(segments: DataFrame) -> DataFrame:
    """Return segment pairs at Hamming distance 1, plus self-pairs for multi-member segments."""
    wildcard_mask = F.expr("shiftleft(1L, wildcard)")
    wildcards = F.explode(F.sequence("low", F.col("high") - 1)).alias("wildcard")
    variants = segments.select("low", "value", "tiles", wildcards).withColumn(
        "variant", F.col("value").bitwiseOR(wildcard_mask)
    )
    is_set = F.col("variant") == F.col("value")
    ones = variants.filter(is_set).select("wildcard", "variant", "low", "tiles")
    zeros = variants.filter(~is_set).select(
        "wildcard", "variant", F.col("tiles").alias("others")
    )
    neighbours = ones.join(zeros.hint("merge"), ["wildcard", "variant"]).select(
        "low", "variant", "tiles", F.col("variant").bitwiseXOR(wildcard_mask), "others"
    )
    self_pairs = segments.filter(F.col("count") > 1).select(
        "low", "value", "tiles", "value", "tiles"
    )
    return neighbours.union(self_pairs).toDF(
        "low", "left_value", "left_tiles", "right_value", "right_tiles"
    )


def _tile_pairs(members: DataFrame, segments: DataFrame, pairs: DataFrame) -> DataFrame:
    """Expand segment pairs into pairs of `left` and `right` tiles containing their members."""
    tiles = store(
        join_sharded(
            members,
            segments.select(*SEGMENT_COLUMNS, "tiles"),
            SEGMENT_COLUMNS,
            counts=segments,
        )
        .groupBy(*SEGMENT_COLUMNS, F.pmod(F.hash("fingerprint"), "tiles").alias("tile"))
        .agg(F.collect_list(F.struct("fingerprint", "node")).alias("members"))
    ).rows
    for side in ("left", "right"):
        join_keys = ["low", f"{side}_value", f"{side}_tile"]
        tile_index = F.explode(F.sequence(F.lit(0), F.col(f"{side}_tiles") - 1))
        side_tiles = tiles.toDF(*join_keys, side).hint("merge")
        pairs = pairs.withColumn(f"{side}_tile", tile_index).join(side_tiles, join_keys)
    unique_pairs = pairs.filter("left_value != right_value OR left_tile <= right_tile")
    return unique_pairs.select("left", "right")


def _build_cells(
    members: DataFrame, segments: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Assign each segment pair's members to one `cell`, with the remaining `bits` to split."""
    pair_values = F.array_distinct(F.array("left_value", "right_value"))
    cell = F.xxhash64("low", "left_value", "right_value").alias("cell")
    cells = (
        pairs.select("low", cell, F.explode(pair_values).alias("value"))
        .groupBy(SEGMENT_COLUMNS)
        .agg(F.collect_list("cell").alias("cells"))
    )
    return join_sharded(members, cells, SEGMENT_COLUMNS, counts=segments).select(
        "fingerprint",
        "node",
        F.col("rest").alias("bits"),
        F.explode("cells").alias("cell"),
    )


def candidate_tiles(
    nodes: DataFrame, max_distance: int = 3, tile_size: int = 512
) -> DataFrame:
    """Return tile pairs that cover every pair of fingerprints within `max_distance`.

    Each tile is an array of (`fingerprint`, `node`) structs.
    """
    num_segments = max_distance // 2 + 1
    width = FINGERPRINT_BITS
    entries = nodes.selectExpr(
        "fingerprint", "node", "fingerprint AS bits", "0L AS cell"
    )
    num_tiles = F.ceil(F.col("count") / tile_size).cast("int")
    both_skewed = F.least("left_tiles", "right_tiles") > SKEW_THRESHOLD_TILES
    candidates = []
    while True:
        members = entries.select(
            "fingerprint", "node", F.inline(_segments(width, num_segments))
        )
        segment_counts = (
            members.groupBy("high", *SEGMENT_COLUMNS)
            .count()
            .withColumn("tiles", num_tiles)
        )
        materialized = store(
            segment_counts, crowded=F.bool_or(F.col("tiles") > SKEW_THRESHOLD_TILES)
        )
        segments = materialized.rows
        pairs = _find_neighbouring_segments(materialized.rows)
        width -= width // num_segments
        if (
            not materialized.measures["crowded"]
            or width // num_segments < MIN_SEGMENT_BITS
        ):
            return reduce(
                DataFrame.union, candidates, _tile_pairs(members, segments, pairs)
            )
        pairs = store(pairs).rows
        candidates.append(_tile_pairs(members, segments, pairs.filter(~both_skewed)))
        entries = store(_build_cells(members, segments, pairs.filter(both_skewed))).rows


def _verify_candidates(
    left: pa.ListArray, right: pa.ListArray, max_distance: int
) -> np.ndarray:
    """Compare paired tiles and return the node pairs within `max_distance` as a (2, n) array."""
    left_sizes = left.value_lengths().to_numpy()
    right_sizes = right.value_lengths().to_numpy()
    candidate_counts = right_sizes.repeat(left_sizes)
    left_idx = np.arange(len(candidate_counts)).repeat(candidate_counts)
    right_idx = concat_ranges(
        run_offsets(right_sizes).repeat(left_sizes), candidate_counts
    )
    left_bits, left_nodes = (field.to_numpy() for field in left.flatten().flatten())
    right_bits, right_nodes = (field.to_numpy() for field in right.flatten().flatten())
    distances = np.bitwise_count(
        (left_bits[left_idx] ^ right_bits[right_idx]).view(np.uint64)
    )
    is_match = distances <= max_distance
    return np.stack([left_nodes[left_idx[is_match]], right_nodes[right_idx[is_match]]])


def find_hamming_edges(
    nodes: DataFrame, max_distance: int = 3, tile_size: int = 512
) -> DataFrame:
    """Return edges with the same connected components as all pairs within `max_distance` bits.

    `nodes` has one `node` per distinct bigint `fingerprint`. `tile_size` only affects performance.
    """

    def build_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.columns
            pair_counts = (
                left.value_lengths().to_numpy()
                * right.value_lengths().to_numpy().astype(int)
            )
            forest = np.empty((2, 0), np.int64)
            for chunk in slice_by_size(pair_counts, PAIRS_PER_BATCH):
                edges = _verify_candidates(left[chunk], right[chunk], max_distance)
                forest = compute_spanning_edges(np.hstack([forest, edges]))
            yield pa.record_batch({"node": forest[0], "other": forest[1]})

    candidates = candidate_tiles(nodes, max_distance, tile_size)
    return candidates.mapInArrow(build_edges, "node bigint, other bigint")


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"need shingle_words >= 1 and 0 <= max_distance < {FINGERPRINT_BITS}"
        )
    return docs.select(document_key(), simhash(shingle_words)).toDF(
        "document", "fingerprint"
    )


def _with_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add `component_id` to a materialized DataFrame of `document` and `fingerprint`."""
    aggregations = F.min("document.doc_id").alias("node"), F.count("*").alias("count")
    nodes = store(fingerprints.groupBy("fingerprint").agg(*aggregations)).rows
    roots = materialize_with_cleanup(
        fingerprints.sparkSession,
        lambda: connected_components(
            find_hamming_edges(nodes.dropna(subset="node"), max_distance)
        ),
    )
    labels = nodes.join(roots.hint("merge"), "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    return join_sharded(fingerprints, labels, ["fingerprint"], counts=nodes)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return only `doc_id`, bigint `fingerprint` and `component_id` for each input row.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the
    smallest id in the component. Texts with no words share fingerprint 0 and are grouped together.
    A row with a null id adds no edges: it takes the component of an identical fingerprint, or null
    if there is none.
    """
    fingerprints = store(_compute_fingerprints(docs, shingle_words, max_distance)).rows
    groups = _with_components(fingerprints, max_distance)
    return groups.select("document.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate each of the `near_duplicate_groups`, keeping the row with the smallest id.

    If several rows share that id, only one is kept. Rows with a null component are deduplicated
    by fingerprint.
    """
    component = F.col("component_id")
    document = F.col("document")
    grouped = _compute_fingerprints(docs, shingle_words, max_distance).groupBy(
        document, "fingerprint"
    )
    distinct = store(grouped.count(), repeated=F.bool_or(F.col("count") > 1))
    groups = store(_with_components(distinct.rows.drop("count"), max_distance)).rows
    representatives = (
        groups.filter(component.eqNullSafe(document["doc_id"]))
        .groupBy(component, F.when(component.isNull(), F.col("fingerprint")))
        .agg(F.min(document).alias("document"))
    )
    duplicates = groups.select(document).join(
        representatives.hint("merge"), "document", "left_anti"
    )
    filtered_docs = join_annotations(docs, duplicates, "left_anti")
    return (
        deduplicate_documents(filtered_docs)
        if distinct.measures["repeated"]
        else filtered_docs
    )
