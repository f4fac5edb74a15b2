"""Secret detection using character-level Markov models and regexes for well-known formats.

One first-order Markov chain is trained on random strings and another on ordinary identifiers. A
long sequence of key characters is flagged if its mean log-likelihood ratio strongly favours the
first. Words attached to a key would dilute that mean, so every sufficiently long substring between
separators is also tested.

Training shuffles only character bigram counts. The model is a fixed-size lookup table embedded in
the query plan, so scanning and redaction are column expressions with no shuffle or Python UDF.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.arrays import let
from panelcast.llm.documents import text_or_empty
from panelcast.llm.expressions import (
    constant,
    matches,
    merge_spans,
    replace_spans,
    prefix_scan,
)


class Pattern(NamedTuple):
    """A secret detection rule. A match is valid if its `group` has at least `min_length` characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


# Credential assignments, cloud access key ids and long hexadecimal strings.
PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Pattern("access", "AKIA[A-Z0-9]{16,}"),
    Pattern("hex", "[0-9a-f]{24,}"),
)
RANDOM_KIND = "random"

SEPARATORS = "+/_-"
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    SEPARATORS,
)
ALPHABET = "".join(CHARACTER_CLASSES)
KEY_CHARACTER = "[A-Za-z0-9+/_-]"
# Interpolation weight of the character-class model in each transition probability.
# This smoothing keeps words from languages missing in the training data from looking random.
CLASS_SHARE = 0.4


class SecretModel(NamedTuple):
    """Bigram log-likelihood ratios, indexed by previous and current character in `ALPHABET` order.

    A sequence of key characters is a secret if the mean ratio reaches `threshold` over at least
    `min_length` characters: the whole sequence, or any substring bounded by separators or its ends.
    """

    log_ratios: list[list[float]]
    min_length: int = 20
    threshold: float = 0.8


def generate_training_samples(
    docs: DataFrame, max_documents: int = 1000, seed: int = 0
) -> DataFrame:
    """Generate synthetic training rows (`value`, `is_random`) from an unlabelled corpus.

    Samples up to `max_documents` distinct texts by hash. Each phrase yields a negative example (the
    phrase in a common identifier style, or a single repeated character) and a positive example (a
    digest in a common key encoding).
    """
    texts = docs.select(F.xxhash64(F.lit(seed), "text").alias("draw"), "text")
    sampled_hashes = (
        texts.select("draw").distinct().orderBy("draw").limit(max_documents)
    )
    sampled_texts = texts.join(F.broadcast(sampled_hashes), "draw").distinct()
    phrases = matches(text_or_empty(), r"\b[A-Za-z]++(?: [A-Za-z]++){0,3}\b")
    phrase_rows = sampled_texts.select(
        "draw", F.posexplode(phrases).alias("place", "phrase")
    )

    def join_words(phrase: Column | str, separator: str) -> Column:
        return F.replace(phrase, F.lit(" "), F.lit(separator))

    phrase_hash = F.pmod(F.hash("draw", "phrase"), F.lit(10_000))
    identifiers = [
        *(join_words("phrase", separator) for separator in ("", "_", "-", "/")),
        join_words(F.upper("phrase"), "_"),
        join_words(F.initcap("phrase"), ""),
        join_words(
            F.overlay(F.initcap("phrase"), F.lower(F.left("phrase", F.lit(1))), 1), ""
        ),
        F.concat_ws("_", join_words("phrase", "_"), phrase_hash),
        F.repeat(F.substring(F.lit(ALPHABET), phrase_hash % len(ALPHABET) + 1, 1), 12),
    ]
    digest = F.sha2(F.concat_ws(":", "draw", "place"), 256)
    base64 = F.base64(F.unhex(digest)).substr(1, 32)
    alphanumeric = F.translate(base64, "+/", "")
    keys = [
        digest.substr(1, 16),
        F.upper(digest.substr(1, 16)),
        base64,
        F.translate(base64, "+/", "-_"),
        alphanumeric,
        F.upper(alphanumeric),
        F.lower(alphanumeric),
    ]

    def build_sample(styles: list[Column], is_random: bool) -> Column:
        style_index = F.pmod(F.hash("draw", "place"), F.lit(len(styles))) + 1
        return F.struct(
            F.elt(style_index, *styles).alias("value"),
            F.lit(is_random).alias("is_random"),
        )

    return phrase_rows.select(
        F.inline(F.array(build_sample(identifiers, False), build_sample(keys, True)))
    )


def _encode_characters(value: Column) -> Column:
    """Map each character to its index in `ALPHABET`, or -1 if absent."""
    return F.transform(
        F.split(value, ""), lambda character: F.instr(F.lit(ALPHABET), character) - 1
    )


def _log_probabilities(bigram_counts: Counter) -> list[list[float]]:
    """Estimate smoothed transition log-probabilities. With no counts, classes are equally likely."""
    class_by_code = [members for members in CHARACTER_CLASSES for _ in members]
    class_counts = Counter()
    for (prev_code, next_code), count in bigram_counts.items():
        class_counts[class_by_code[prev_code], class_by_code[next_code]] += count

    def compute_transition_row(prev_code: int, prev_class: str) -> list[float]:
        class_total = sum(
            class_counts[prev_class, next_class] + 1 for next_class in CHARACTER_CLASSES
        )
        total = sum(
            bigram_counts[prev_code, next_code] for next_code in range(len(ALPHABET))
        )
        row = []
        for next_code, next_class in enumerate(class_by_code):
            class_prob = (
                (class_counts[prev_class, next_class] + 1)
                / class_total
                / len(next_class)
            )
            bigram_prob = (bigram_counts[prev_code, next_code] + class_prob) / (
                total + 1
            )
            row.append(
                math.log(CLASS_SHARE * class_prob + (1 - CLASS_SHARE) * bigram_prob)
            )
        return row

    return [
        compute_transition_row(prev_code, prev_class)
        for prev_code, prev_class in enumerate(class_by_code)
    ]


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Fit both Markov chains on all (`value`, `is_random`) rows.

    Nulls and characters outside `ALPHABET` are skipped. If either label has no samples, all ratios
    are 0 and the model detects nothing.
    """
    bigrams = let(
        _encode_characters(F.col("value")),
        lambda codes: F.transform(
            codes,
            lambda code, i: F.struct(
                F.get(codes, i - 1).alias("before"), code.alias("after")
            ),
        ),
    )
    bigram_counts = (
        samples.select(F.col("is_random").cast("boolean"), F.inline(bigrams))
        .filter("is_random IS NOT NULL AND before >= 0 AND after >= 0")
        .groupBy("is_random", "before", "after")
        .count()
    )
    counts_by_label = {True: Counter(), False: Counter()}
    for is_random, prev_code, next_code, count in bigram_counts.collect():
        counts_by_label[is_random][prev_code, next_code] = count
    if not all(counts_by_label.values()):
        return SecretModel([[0.0] * len(ALPHABET) for _ in ALPHABET])
    rows = zip(
        _log_probabilities(counts_by_label[True]),
        _log_probabilities(counts_by_label[False]),
    )
    return SecretModel([[round(a - b, 3) for a, b in zip(*pair)] for pair in rows])


def _log_likelihood_ratios(codes: Column, model: SecretModel) -> Column:
    """Look up each character's ratio given the previous one; null unless both are in `ALPHABET`."""
    lookup_table = constant(model.log_ratios, "array<array<double>>")
    return F.transform(
        codes, lambda code, i: F.get(F.get(lookup_table, F.get(codes, i - 1)), code)
    )


def randomness_score(value: Column, model: SecretModel) -> Column:
    """Return the mean log-likelihood ratio of a string's key-character bigrams, or null if none."""

    def mean(ratios: Column) -> Column:
        return F.try_divide(F.aggregate(ratios, F.lit(0.0), add), F.size(ratios))

    return let(
        F.array_compact(
            let(
                _encode_characters(value),
                lambda codes: _log_likelihood_ratios(codes, model),
            )
        ),
        mean,
    )


def _has_random_substring(candidate: Column, model: SecretModel) -> Column:
    """Check in one pass whether any separator-bounded substring meets `min_length` and `threshold`.

    A substring meets the threshold if the prefix sum of (ratio - threshold) is no lower at its last
    character than at its first. Each end position is therefore compared with the minimum prefix sum
    over all start positions that satisfy the minimum length.
    """
    lag = max(model.min_length - 1, 1)
    first_separator_code = ALPHABET.index(SEPARATORS)

    def build_state(
        end_sum: Column, start_sum: Column, min_start_sum: Column, found: Column
    ) -> Column:
        sums = (
            end_sum.alias("ahead"),
            start_sum.alias("behind"),
            min_start_sum.alias("lowest"),
        )
        return F.struct(*sums, found.alias("found"))

    def search(codes: Column, ratios: Column) -> Column:
        def margin_at(index: Column) -> Column:
            return F.coalesce(F.get(ratios, index) - model.threshold, F.lit(0.0))

        def is_boundary(index: Column) -> Column:
            return F.coalesce(F.get(codes, index) >= first_separator_code, F.lit(True))

        def update_state(acc: Column, end: Column) -> Column:
            start = end - lag
            end_sum = acc["ahead"] + margin_at(end)
            start_sum = acc["behind"] + margin_at(start)
            min_start_sum = F.least(
                acc["lowest"], F.when((start >= 0) & is_boundary(start - 1), start_sum)
            )
            found = acc["found"] | (is_boundary(end + 1) & (end_sum >= min_start_sum))
            return build_state(end_sum, start_sum, min_start_sum, found)

        initial_state = build_state(*map(F.lit, (0.0, 0.0, math.inf, False)))
        return F.aggregate(
            F.sequence(F.lit(0), F.size(codes) - 1), initial_state, update_state
        )["found"]

    return let(
        _encode_characters(candidate),
        lambda codes: let(
            _log_likelihood_ratios(codes, model), lambda ratios: search(codes, ratios)
        ),
    )


def _matches_with_offsets(text: Column, regex: str) -> Column:
    """Return each match's `value` and `end` offset, computed from the match and gap lengths."""

    def add_offsets(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, regex)).otherwise(F.array())
        segment_lengths = F.zip_with(
            F.slice(gaps, 1, F.size(values)),
            values,
            lambda a, b: F.length(a) + F.length(b),
        )
        return F.arrays_zip(values, prefix_scan(segment_lengths, add))

    return let(matches(text, regex), add_offsets).cast(
        "array<struct<value: string, end: int>>"
    )


def secret_spans(text: Column, model: SecretModel) -> Column:
    """Return (`kind`, `start`, `end`) for each secret in a text, with 0-based code point offsets.

    Spans are sorted by start, then in `PATTERNS` order, with the model's 'random' kind last. Spans
    of different kinds may overlap. A 'random' span covers the whole candidate string, since a key
    may itself contain separators and must not be left partially exposed.
    """
    candidate_pattern = Pattern(RANDOM_KIND, f"{KEY_CHARACTER}{{{model.min_length},}}")

    def find_spans(rank: int, pattern: Pattern) -> Column:
        def is_secret(match: Column) -> Column:
            if pattern is candidate_pattern:
                return _has_random_substring(match["value"], model)
            captured_group = F.regexp_extract(
                match["value"], pattern.regex, pattern.group
            )
            return F.length(captured_group) >= pattern.min_length

        return F.transform(
            F.filter(_matches_with_offsets(text, pattern.regex), is_secret),
            lambda match: F.struct(
                (match["end"] - F.length(match["value"])).alias("start"),
                F.lit(rank).alias("rank"),
                match["end"].alias("end"),
                F.lit(pattern.kind).alias("kind"),
            ),
        )

    spans = F.concat(
        *[find_spans(*entry) for entry in enumerate([*PATTERNS, candidate_pattern])]
    )
    return F.transform(
        F.sort_array(spans),
        lambda secret: F.struct(
            *[secret[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add a `secrets` column with each text's `secret_spans`; empty for null or empty texts.

    Returns one row per input row, including duplicates and rows with a null id. Texts are never
    truncated. Existing columns are preserved unless an output column has the same name.
    """
    return docs.withColumn("secrets", secret_spans(text_or_empty(), model))


def redact_secrets(
    docs: DataFrame, model: SecretModel, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret in `text` with `mask`, merging overlapping or adjacent spans first.

    Texts without secrets, including null texts, are unchanged.
    """

    def redact(secrets: Column) -> Column:
        masked = replace_spans(F.split("text", ""), merge_spans(secrets), mask)
        return F.when(F.size(secrets) > 0, masked).otherwise(F.col("text"))

    return docs.withColumn("text", let(secret_spans(text_or_empty(), model), redact))
