"""I-Match fingerprints: hashes of a text's sorted, distinct mid-frequency terms.

Very common and very rare terms are excluded so that stop words and typos do not change a signature.
Additional signatures use random subsets of the lexicon and are unaffected by edits to terms outside
their subset. See Kolcz et al. 2004, "Improved Robustness of Signature-Based Near-Replica Detection
via Lexicon Randomization". Large subsets detect near-duplicates; small ones can still match texts
that overlap by half.

No Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.arrays import let
from panelcast.llm.documents import text_or_empty
from panelcast.llm.expressions import matches
from panelcast.operators.balance import join_lookup

TERM_PATTERN = r"[\p{L}\p{N}]+"
# Each (bits, num_subsets) hash-partitions the lexicon into 2 ** bits subsets and computes
# signatures for the first `num_subsets`. The partitionings are independent because they use
# disjoint bits of a term's 32-bit hash.
SUBSET_CONFIGS = ((2, 4), (4, 8), (6, 16), (8, 16), (10, 16))


def _extract_terms() -> Column:
    return F.array_distinct(matches(F.lower(text_or_empty()), TERM_PATTERN))


def build_lexicon(
    docs: DataFrame, min_idf: float = 2.0, max_idf: float = 9.0
) -> DataFrame:
    """Return each `term` whose `idf`, ln(rows / rows with the term), is in [`min_idf`, `max_idf`].

    All rows are counted, including null and duplicate texts. Regardless of corpus size, the lexicon
    has at most exp(`max_idf`) times as many terms as an average text.
    """
    idf = F.log(F.lit(docs.count()) / F.count("*")).alias("idf")
    terms = (
        docs.select(F.explode(_extract_terms()).alias("term")).groupBy("term").agg(idf)
    )
    return terms.filter(F.col("idf").between(min_idf, max_idf))


def _signature(codes: Column) -> Column:
    return F.when(F.size(codes) > 0, F.xxhash64(codes))


def _subset_signatures(
    codes: Column, shift: int, bits: int, num_subsets: int
) -> Column:
    def get_subset(code: Column) -> Column:
        return code.bitwiseAND(((1 << bits) - 1) << shift)

    def hash_subsets(selected_codes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit((num_subsets - 1) << shift), F.lit(1 << shift)),
            lambda subset: let(
                F.filter(selected_codes, lambda x: get_subset(x) == subset), _signature
            ),
        )

    return let(
        F.filter(codes, lambda code: get_subset(code) < (num_subsets << shift)),
        hash_subsets,
    )


def fingerprint_documents(
    docs: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Compute I-Match signatures for each distinct combination of `keys` and text.

    Returns the `keys`, `n_terms` (the number of lexicon terms in the text) and `signatures`.
    The first signature covers the whole lexicon and the rest cover its subsets; a subset with none
    of the text's terms gives null. A text with no lexicon terms falls back to a hash of the text
    itself, so that such texts do not all collide. Null keys are grouped like any other value.
    Documents already partitioned by a subset of the keys are not shuffled again.

    Null texts are treated as empty, and texts are never truncated. No other columns are read, so
    their names cannot conflict. Empty input gives empty output.
    """
    key_aliases = [f"key_{index}" for index in range(len(keys))]
    terms = docs.select(
        *[F.col(key).alias(name) for key, name in zip(keys, key_aliases)],
        F.xxhash64(text_or_empty()).alias("digest"),
        _extract_terms().alias("terms"),
    ).select(*key_aliases, "digest", F.posexplode_outer("terms").alias("place", "term"))
    hashed_lexicon = lexicon.select("term", F.hash(F.lit(seed), "term").alias("code"))
    # Keep each text's first row so that texts with no lexicon terms are not dropped.
    is_first = F.coalesce("place", F.lit(0)) == 0
    doc_codes = (
        join_lookup(terms, hashed_lexicon, ["term"], "left")
        .filter(F.col("code").isNotNull() | is_first)
        .groupBy(*key_aliases, "digest")
        .agg(F.sort_array(F.collect_list("code")).alias("codes"))
    )

    def build_fingerprint(codes: Column) -> Column:
        shifts = accumulate((bits for bits, _ in SUBSET_CONFIGS), initial=0)
        subset_signatures = [
            _subset_signatures(codes, shift, *config)
            for shift, config in zip(shifts, SUBSET_CONFIGS)
        ]
        full_signature = F.array(F.coalesce(_signature(codes), "digest"))
        return F.struct(
            F.size(codes).alias("n_terms"),
            F.concat(full_signature, *subset_signatures).alias("signatures"),
        )

    fingerprint = F.inline(
        F.transform(F.array(F.array_distinct("codes")), build_fingerprint)
    )
    return doc_codes.select(
        *[F.col(name).alias(key) for key, name in zip(keys, key_aliases)], fingerprint
    )


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures, ignoring positions where both are null."""
    comparisons = F.zip_with(
        left, right, lambda a, b: F.when(a.isNotNull() | b.isNotNull(), a.eqNullSafe(b))
    )
    return let(
        F.array_compact(comparisons),
        lambda match_flags: F.size(F.array_remove(match_flags, False))
        / F.size(match_flags),
    )


def format_fingerprint(signatures: Column) -> Column:
    """Format signatures as a dash-separated hex string, with an empty field for each null."""
    return F.lower(
        F.array_join(F.transform(signatures, lambda value: F.hex(value)), "-", "")
    )
