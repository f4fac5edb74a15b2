"""License detection using an exact set-similarity join between text blocks and notice templates.

For a template of n words, the blocks are the 2n-word windows of a text that start with a template
word; no other window of that length contains more template words. A notice of up to 2n words thus
fits in one block regardless of its position or line breaks. A block's containment is the fraction
of the template's distinct words that it contains.

Tokens are sorted by corpus frequency, rarest first. To meet the threshold, a block must contain one
of the template's first few tokens (prefix filter), enough tokens overall (length filter), and enough
tokens from that one onward (positional filter). See Xiao et al. 2008, "Efficient Similarity Joins
for Near Duplicate Detection". The filters introduce no false negatives.

The templates are broadcast and only matches are shuffled. No Python runs on the executors.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.arrays import let
from panelcast.functions.names import unique_column_name
from panelcast.llm.documents import (
    join_annotations,
    document_key,
    text_or_empty,
    with_struct_fields,
)
from panelcast.llm.expressions import constant, matches
from panelcast.llm.license_templates import PHRASES, TEMPLATES, Template

# A sequence of lowercase letters, digits and non-ASCII characters.
TOKEN_PATTERN = "[a-z0-9\x80-\U0010ffff]+"
# The only non-ASCII character that lowercases to plain ASCII, and its replacement.
KELVIN = "\N{KELVIN SIGN}"
NOT_ASCII = "\N{REPLACEMENT CHARACTER}"
PREFIXES_SCHEMA = """array<struct<
    template: int, label: string, family: string, width: int, needed: int,
    template_tokens: array<string>, token: string
>>"""


def _tokenize_document() -> Column:
    return matches(
        F.lower(F.replace(text_or_empty(), F.lit(KELVIN), F.lit(NOT_ASCII))),
        TOKEN_PATTERN,
    )


def _tokenize_string(text: str) -> list[str]:
    words = re.findall(TOKEN_PATTERN, text.replace(KELVIN, NOT_ASCII).lower())
    if not words:
        raise ValueError(f"the wording {text!r} has no words")
    return words


def _sort_tokens_by_frequency(
    docs: DataFrame, templates: Sequence[Template]
) -> list[str]:
    """Sort template tokens by ascending corpus frequency. Other tokens cannot affect containment."""
    tokens = sorted(
        {word for template in templates for word in _tokenize_string(template.text)}
    )
    occurrences = docs.select(F.explode(_tokenize_document()).alias("token")).filter(
        F.col("token").isin(tokens)
    )
    counts = dict(occurrences.groupBy("token").count().collect())
    return sorted(tokens, key=lambda token: counts.get(token, 0))


def _build_prefix_entries(
    templates: Sequence[Template], token_order: list[str], threshold: float
) -> list[dict]:
    """Build one entry per template and prefix token. A matching block must contain such a token."""
    token_ranks = {token: rank for rank, token in enumerate(token_order)}
    entries = []
    for template_index, (label, family, text) in enumerate(templates):
        words = _tokenize_string(text)
        tokens = sorted(set(words), key=token_ranks.get)
        min_overlap = math.ceil(round(threshold * len(tokens), 9))
        template = {
            "template": template_index,
            "label": label,
            "family": family,
            "width": 2 * len(words),
        }
        template |= {"needed": min_overlap, "template_tokens": tokens}
        entries += [
            template | {"token": token}
            for token in tokens[: len(tokens) - min_overlap + 1]
        ]
    return entries


def match_templates(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, threshold: float = 0.9
) -> DataFrame:
    """Find all (text block, template) pairs with a containment of at least `threshold`.

    Returns `document` (id and text digest), `template` (index), `label`, `family`, `start` (the
    block's word offset), `shared` (token overlap) and `containment`. Results are deduplicated.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    token_order = _sort_tokens_by_frequency(docs, templates)
    entries = constant(
        _build_prefix_entries(templates, token_order, threshold), PREFIXES_SCHEMA
    )
    prefixes = docs.sparkSession.range(1, numPartitions=1).select(F.inline(entries))

    width = F.col("width")
    min_overlap = F.col("needed")
    block_tokens = F.col("block_tokens")
    earliest_start = F.greatest(F.col("place") - width + 1, F.lit(0))
    context_words = F.slice(
        "words", earliest_start + 1, F.col("place") - earliest_start + width
    )
    block = F.slice("words", F.col("start") + 1, width)
    # Generate blocks only around prefix tokens; no other block can pass the prefix filter.
    candidates = (
        docs.select(
            document_key().alias("document"), _tokenize_document().alias("words")
        )
        .select("*", F.posexplode_outer("words").alias("place", "token"))
        .join(F.broadcast(prefixes), "token")
        .filter(
            F.size(F.array_intersect(context_words, "template_tokens")) >= min_overlap
        )
        .withColumn("start", F.explode(F.sequence(earliest_start, "place")))
        .filter(F.array_contains("template_tokens", F.get("words", F.col("start"))))
        .withColumn(
            "block_tokens",
            F.array_intersect(constant(token_order, "array<string>"), block),
        )
    )
    length_filter = F.size(block_tokens) >= min_overlap
    positional_filter = (
        F.size(block_tokens) - F.array_position(block_tokens, F.col("token")) + 1
        >= min_overlap
    )
    return (
        candidates.filter(length_filter & positional_filter)
        .withColumn(
            "shared", F.size(F.array_intersect("template_tokens", block_tokens))
        )
        .filter(F.col("shared") >= min_overlap)
        .withColumn("containment", F.col("shared") / F.size("template_tokens"))
        .select(
            "document", "template", "label", "family", "start", "shared", "containment"
        )
        .distinct()
    )


def _find_phrase_positions(words: Column, phrase: str, label: str) -> Column:
    phrase_tokens = _tokenize_string(phrase)

    def matches_at(start: Column) -> Column:
        return reduce(
            and_,
            [F.get(words, start + i) == token for i, token in enumerate(phrase_tokens)],
        )

    may_match = F.array_contains(words, phrase_tokens[0]) & F.array_contains(
        words, phrase_tokens[-1]
    )
    starts = F.when(may_match, F.sequence(F.lit(0), F.size(words) - 1)).otherwise(
        F.array()
    )
    return F.transform(
        F.filter(starts, matches_at),
        lambda start: F.struct(start.alias("start"), F.lit(label).alias("label")),
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """Detect licenses and add the `n_words`, `phrases`, `licenses` and `score` columns.

    `phrases` holds the `start` (0-based word offset) and `label` of every exact phrase match.
    `licenses` holds the sorted labels of the matching phrases and templates. Among nearby matches
    from the same template family, the highest containment wins, then the largest token overlap;
    ties are all kept. `score` is the highest containment, or 1 if a phrase matches. Texts with no
    match, including null texts, get empty arrays and a score of 0.

    Returns one row per input row, including duplicates and rows with a null id. Texts are never
    truncated. Existing columns are preserved unless an output column has the same name.
    """
    max_block_width = 2 * max(
        (len(_tokenize_string(template.text)) for template in templates), default=0
    )
    family_window = (
        Window.partitionBy("document", "family")
        .orderBy("start")
        .rangeBetween(-max_block_width, max_block_width)
    )
    ranking_key = F.struct("containment", "shared")
    temp_col = unique_column_name(docs, "_matched")
    summary = F.struct(
        F.collect_set("label").alias("labels"), F.max("containment").alias("score")
    )
    best_matches = (
        match_templates(docs, templates, threshold)
        .withColumn("best", F.max(ranking_key).over(family_window))
        .filter(ranking_key == F.col("best"))
        .groupBy("document")
        .agg(summary.alias(temp_col))
    )

    def scan_phrases(words: Column) -> Column:
        empty_array = F.array().cast("array<struct<start: int, label: string>>")
        phrase_matches = F.concat(
            empty_array,
            *[_find_phrase_positions(words, *entry) for entry in phrases.items()],
        )
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.sort_array(phrase_matches).alias("phrases"),
        )

    labels = F.array_union(
        F.col("phrases.label"), F.coalesce(F.col(temp_col)["labels"], F.array())
    )
    score = F.coalesce(
        F.when(F.size("phrases") > 0, 1.0), F.col(temp_col)["score"], F.lit(0.0)
    )
    scanned = join_annotations(
        with_struct_fields(docs, let(_tokenize_document(), scan_phrases)), best_matches
    )
    return scanned.withColumns({"licenses": F.sort_array(labels), "score": score}).drop(
        temp_col
    )
