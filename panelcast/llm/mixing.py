"""Mix data sources to target weights using hierarchical token budgets.

Documents are grouped into a tree, e.g. by domain, language and source. Each node's token budget is
allocated to its children by weight. Budget that exceeds a child's capacity is redistributed to its
siblings, and goes to the parent's siblings only if it exceeds the children's combined capacity.

Each leaf then samples its documents in epochs, each with its own seeded order, until its budget is
used up. The n ordered documents are split into sqrt(n) buckets. Cumulative token counts combine a
running sum within each bucket with the total of the preceding buckets. This avoids skew: even a
leaf with a third of the corpus is distributed across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelcast.llm.documents import (
    join_annotations,
    document_key,
    store,
    text_or_empty,
    deduplicate_documents,
)
from panelcast.llm.expressions import WORD_PATTERN, constant
from panelcast.operators.balance import join_lookup
from panelcast.sources.tables import WriteResult

RESULT_COLUMNS = ("epoch", "draw", "n_tokens", "used_tokens")


@dataclass(frozen=True)
class Level:
    """One level of the hierarchy: a grouping column and its values' weights relative to siblings.

    Null and unlisted values each form a node with weight `default`. A weight of 0 excludes a node.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf for weight in [self.default, *self.weights.values()]
        ):
            raise ValueError(
                f"the weights of {self.column} must be finite and not negative"
            )
        if self.column.lower() in ("doc_id", *RESULT_COLUMNS):
            raise ValueError(f"{self.column} is a result column and cannot be a level")

    def weight_of(self, value: Column) -> Column:
        """Look up the weight for `value`, falling back to `default`."""
        configured_weight = F.try_element_at(
            constant(dict(self.weights), "map<string, double>"), value
        )
        return F.coalesce(configured_weight, F.lit(float(self.default)))


@dataclass(frozen=True)
class Mixture:
    """Sampling config. The budget is `total_tokens` if set, else `corpus_share` of the corpus tokens.

    Each leaf is capped at `max_epochs` times its token count, so the result may be under budget.
    """

    levels: Sequence[Level]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        sizes = self.total_tokens or 0, self.corpus_share, self.max_epochs
        if not self.levels or not all(0 <= size < math.inf for size in sizes):
            raise ValueError(
                "a mixture needs a level, and sizes that are finite and not negative"
            )


def _exclusive_cumsum(value: Column | str, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(preceding_rows), F.lit(0))


def _allocate_tokens(nodes: DataFrame) -> DataFrame:
    """Allocate each `parent`'s `available` tokens by `weight`, capping each child at `capacity`.

    Uses water-filling: siblings saturate in order of capacity per unit weight. Each node's candidate
    rate assumes that the preceding siblings are saturated and that the others share the remaining
    tokens. The maximum of these rates is the one that allocates the full budget.
    """
    weight = F.col("weight")
    capacity = F.col("capacity")
    exact_budget = F.col("exact")
    sibling_window = Window.partitionBy("parent")
    asc_window = sibling_window.orderBy(capacity / weight, "path")
    desc_window = sibling_window.orderBy((capacity / weight).desc(), F.desc("path"))
    rate = (F.col("available") - _exclusive_cumsum(capacity, asc_window)) / F.sum(
        weight
    ).over(desc_window)
    # Round the running total rather than each share so that no tokens are lost to rounding.
    rounded_budget = F.round(F.sum(exact_budget).over(asc_window)) - F.round(
        _exclusive_cumsum(exact_budget, asc_window)
    )
    return (
        nodes.withColumn("rate", rate)
        .withColumn(
            "exact", F.least(capacity, F.max("rate").over(sibling_window) * weight)
        )
        .withColumn("budget", rounded_budget.cast("bigint"))
    )


def plan_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a token `budget` to leaves with the columns `path` (array), `n_documents` and `n_tokens`.

    Leaves under a zero-weight node are dropped.
    """
    materialized = store(leaves, tokens=F.sum("n_tokens"))
    total_budget = mixture.total_tokens
    if total_budget is None:
        total_budget = round(
            mixture.corpus_share * (materialized.measures["tokens"] or 0)
        )
    weights = [
        level.weight_of(F.col("path")[i]) for i, level in enumerate(mixture.levels)
    ]
    eligible_leaves = materialized.rows.filter(
        F.array_min(F.array(*weights)) > 0
    ).withColumn("capacity", F.floor(F.col("n_tokens") * mixture.max_epochs))
    sums = [F.sum(name).alias(name) for name in ("n_documents", "n_tokens", "capacity")]
    parents = None
    for depth, weight in enumerate(weights):
        nodes = eligible_leaves.groupBy(
            F.slice("path", 1, depth + 1).alias("path")
        ).agg(*sums)
        nodes = nodes.withColumns(
            {"parent": F.slice("path", 1, depth), "weight": weight}
        )
        allocations = _allocate_tokens(
            nodes.join(parents, "parent")
            if depth
            else nodes.withColumn("available", F.lit(total_budget))
        )
        parents = allocations.select(
            F.col("path").alias("parent"), F.col("budget").alias("available")
        )
    return allocations.select("path", "n_documents", "n_tokens", "budget")


def _sampling_key(seed: int, epoch: Column) -> Column:
    """Return a document's deterministic sort key for an epoch, uniform over [0, 1)."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, "document.doc_id"), 11)
        / 2.0**53
    )


def _compute_document_sizes(
    docs: DataFrame, mixture: Mixture, token_count: Column | None
) -> WriteResult:
    """Materialize the leaf `path` and token `size` of each distinct `document` that has tokens."""
    token_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        if token_count is None
        else token_count
    )
    path = F.array(*[F.col(level.column).cast("string") for level in mixture.levels])
    doc_sizes = docs.select(
        document_key().alias("document"),
        path.alias("path"),
        token_count.cast("bigint").alias("size"),
    )
    deduplicated = doc_sizes.groupBy("document").agg(
        F.min("path").alias("path"),
        F.max("size").alias("size"),
        F.count("*").alias("count"),
    )
    return store(
        deduplicated.filter("size > 0"), repeated=F.bool_or(F.col("count") > 1)
    )


def _sample_documents(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    size = F.col("size")
    last_epoch = F.col("last_epoch")
    totals = F.count("*").alias("n_documents"), F.sum(size).alias("n_tokens")
    leaves = plan_budgets(doc_sizes.groupBy("path").agg(*totals), mixture).select(
        "path",
        F.expr("int(budget div n_tokens)").alias("last_epoch"),
        (F.col("budget") % F.col("n_tokens")).alias("remainder"),
        F.ceil(F.sqrt("n_documents")).alias("runs"),
    )
    # Full epochs include every document, so only the final, partial epoch needs sorting.
    bucketed = (
        join_lookup(doc_sizes, leaves, ["path"])
        .withColumn("draw", _sampling_key(mixture.seed, last_epoch))
        .withColumn("run", F.floor(F.col("draw") * F.col("runs")))
    )
    bucket_totals = bucketed.groupBy("path", "run").agg(F.sum(size).alias("size"))
    offset = _exclusive_cumsum(size, Window.partitionBy("path").orderBy("run"))
    bucket_window = Window.partitionBy("path", "run").orderBy("draw", "document")
    remaining_budget = (
        F.col("remainder") - F.col("offset") - _exclusive_cumsum(size, bucket_window)
    )
    used_tokens = F.when(F.col("epoch") < last_epoch, size).otherwise(
        F.least(size, "left")
    )
    return (
        bucketed.join(
            bucket_totals.select("path", "run", offset.alias("offset")), ["path", "run"]
        )
        .withColumn("left", remaining_budget)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .filter(used_tokens > 0)
        .select(
            "document",
            "path",
            "epoch",
            _sampling_key(mixture.seed, F.col("epoch")).alias("draw"),
            size.alias("n_tokens"),
            used_tokens.alias("used_tokens"),
        )
    )


def select_mixture(
    docs: DataFrame, mixture: Mixture, token_count: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch, without the text.

    The columns are `doc_id`, the levels as strings, `epoch` (0-based), `draw` (the sort key within
    the epoch), `n_tokens` and `used_tokens`. The last two differ only for the document that
    exhausts a leaf's budget, so that `used_tokens` sums to exactly that budget.

    `token_count` defaults to the document's word count. Documents without tokens are never sampled.
    Rows with the same id and text are deduplicated and assigned to their smallest leaf path. Ties
    in `draw`, e.g. from null ids, are broken by id and text digest. No other columns are read, so
    their names cannot collide. Empty input returns no rows.
    """
    selection = _sample_documents(
        _compute_document_sizes(docs, mixture, token_count).rows, mixture
    )
    levels = [
        F.col("path")[i].alias(level.column) for i, level in enumerate(mixture.levels)
    ]
    return selection.select("document.doc_id", *levels, *RESULT_COLUMNS)


def mix_documents(
    docs: DataFrame, mixture: Mixture, token_count: Column | None = None
) -> DataFrame:
    """Sample as in `select_mixture`, keeping all document columns. Texts are not truncated."""
    doc_sizes = _compute_document_sizes(docs, mixture, token_count)
    unique_docs = (
        deduplicate_documents(docs) if doc_sizes.measures["repeated"] else docs
    )
    return join_annotations(
        unique_docs, _sample_documents(doc_sizes.rows, mixture).drop("path"), "inner"
    )
