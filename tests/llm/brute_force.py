"""Brute-force reference implementations for testing the corpus operators."""

import hashlib
import math
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import xxhash


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def tokenize_license(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_phrase_positions(text, phrases):
    tokens = tokenize_license(text)
    return sorted(
        (start, label)
        for phrase, label in phrases.items()
        for start, window in enumerate(sliding_windows(tokens, len(phrase.split())))
        if " ".join(window) == phrase
    )


def template_matches(text, templates, threshold):
    """Yield (template index, start, shared token count) for each block that meets the threshold."""
    tokens = tokenize_license(text)
    for template_index, template in enumerate(templates):
        template_tokens = tokenize_license(template.text)
        for start in (i for i, token in enumerate(tokens) if token in template_tokens):
            overlap = len(
                set(template_tokens)
                & set(tokens[start : start + 2 * len(template_tokens)])
            )
            if Fraction(overlap, len(set(template_tokens))) >= Fraction(str(threshold)):
                yield template_index, start, overlap


def simhash(text, shingle_words=3):
    words = split_words(ascii_lower(text))
    shingles = sliding_windows(words, min(shingle_words, len(words))) if words else []
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    bits = ["01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)]
    return int("".join(bits) or "0", 2)


def smallest_reachable(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def hamming_components(fingerprints, max_distance):
    pairs = combinations(fingerprints.items(), 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= max_distance]
    return smallest_reachable(fingerprints, edges)


def pattern_secrets(text):
    assignment_pattern = (
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    )
    assignment_pattern += "([A-Za-z0-9+/_.=-]+)"
    rules = [
        ("assign", re.compile(assignment_pattern, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    secrets = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def is_random(candidate, model, alphabet):
    """Return whether any separator-bounded substring meets the length and randomness thresholds."""
    boundaries = [
        -1,
        *(match.start() for match in re.finditer("[+/_-]", candidate)),
        len(candidate),
    ]
    substrings = (
        candidate[left + 1 : right] for left, right in combinations(boundaries, 2)
    )
    return any(
        sum(model.log_ratios[a][b] for a, b in pairwise(map(alphabet.index, substring)))
        >= model.threshold * (len(substring) - 1)
        for substring in substrings
        if len(substring) >= model.min_length
    )


def ngram_counts(texts, order):
    return Counter(
        ngram
        for text in texts
        for size in range(1, order + 1)
        for ngram in sliding_windows(split_words(text), size)
    )


def backoff_scores(texts, corpus=None, order=3, backoff=0.4):
    reference = texts if corpus is None else corpus
    counts = ngram_counts(reference, order)
    total = sum(len(split_words(text)) for text in reference)

    def log_score(text):
        words = tuple(split_words(text))
        held_out_counts = ngram_counts([text] if corpus is None else [], order)
        n_reference_words = max(total - (len(words) if corpus is None else 0), 1)

        def score(ngram):
            count = counts[ngram] - held_out_counts[ngram]
            if len(ngram) == 1:
                return (count or backoff) / n_reference_words
            if count:
                return count / (counts[ngram[:-1]] - held_out_counts[ngram[:-1]])
            return backoff * score(ngram[1:])

        ends = range(1, len(words) + 1)
        return sum(math.log(score(words[max(end - order, 0) : end])) for end in ends)

    return list(map(log_score, texts))


def deduplicate_substrings(rows, size=50):
    """Return the words of each (id, text), dropping windows that also occur under a smaller id."""
    min_doc_ids = {}
    for doc_id, text in rows:
        for window in sliding_windows(split_words(text), size):
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    deduplicated = []
    for doc_id, text in rows:
        words, duplicate_positions = split_words(text), set()
        for start, window in enumerate(sliding_windows(words, size)):
            if min_doc_ids[window] < doc_id:
                duplicate_positions.update(range(start, start + size))
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in duplicate_positions]
        )
    return deduplicated


def item_shingles(text, size=5):
    return sliding_windows(
        re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower()), size
    )


def weighted_jaccard(left, right):
    def weight(counts):
        return sum(
            count * len("".join(shingle).encode()) for shingle, count in counts.items()
        )

    return weight(Counter(left) & Counter(right)) / weight(
        Counter(left) | Counter(right)
    )


def best_similarity(shingles, item):
    """Return the maximum weighted Jaccard similarity between an item and any window of its size."""
    if set(item).isdisjoint(shingles):
        return 0.0
    return max(
        weighted_jaccard(w, item)
        for w in sliding_windows(shingles, len(item)) or [shingles]
    )
