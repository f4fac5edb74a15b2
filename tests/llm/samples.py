"""Small test corpora. All texts are synthetic."""

import random

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "en": "th he in er an re on at",
    "de": "sch ei ung ä ö ber keit zu",
    "el": "κα λη με ρο",
}


def generate_text(seed, n_words, lang="en"):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def make_corpus(spark, texts):
    """Build a documents DataFrame from row tuples, or from texts with ids assigned from 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows)
