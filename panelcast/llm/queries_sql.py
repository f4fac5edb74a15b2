"""DuckDB equivalents of the `queries` reports expressible in SQL. Document ids must be unique."""

from panelcast.llm.expressions import WORD_PATTERN

_WORDS_SQL = f"""
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '{WORD_PATTERN}') AS words FROM documents)
"""
_DOC_WINDOW_SPEC = "PARTITION BY doc_id ORDER BY place"

DEDUPLICATED_WORDS_SQL = f"""
    WITH windows AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS size
        FROM ({_WORDS_SQL})
        WINDOW ahead AS ({_DOC_WINDOW_SPEC} ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    ),
    starts AS (
        SELECT doc_id, place, word,
               size = 50 AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
        FROM windows
    ),
    judged AS (
        SELECT *, bool_or(repeats) OVER ({_DOC_WINDOW_SPEC} ROWS 49 PRECEDING) AS removed FROM starts
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
               AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def _leave_one_out_count_sql(*ngram: str) -> str:
    count = f"count({ngram[0]}) OVER (PARTITION BY {', '.join(ngram)}"
    return f"{count}) - {count}, doc_id)"


BACKOFF_SCORES_SQL = f"""
    WITH ngrams AS (
        SELECT *, lag(word) OVER ({_DOC_WINDOW_SPEC}) AS one_back,
               lag(word, 2) OVER ({_DOC_WINDOW_SPEC}) AS two_back
        FROM ({_WORDS_SQL})
    ),
    counts AS (
        SELECT doc_id, place, count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS total,
               {_leave_one_out_count_sql("word")} AS unigram,
               {_leave_one_out_count_sql("one_back", "word")} AS bigram,
               {_leave_one_out_count_sql("two_back", "one_back", "word")} AS trigram
        FROM ngrams
    ),
    scored AS (
        SELECT doc_id, unigram,
               least(place, 3) - sign(unigram) - sign(bigram) - sign(trigram) AS backoffs,
               CASE WHEN trigram > 0 THEN trigram / lag(bigram) OVER ({_DOC_WINDOW_SPEC})
                    WHEN bigram > 0 THEN bigram / lag(unigram) OVER ({_DOC_WINDOW_SPEC})
                    ELSE greatest(unigram, 1) / greatest(total, 1) END AS ratio
        FROM counts
    )
    SELECT doc_id, count(ratio) AS n_words, count(*) FILTER (unigram = 0) AS n_unknown,
           coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
           coalesce(sum(ln(ratio) + backoffs * ln(0.4)), 0) AS log_score,
           CASE WHEN n_words > 0 THEN exp(-log_score / n_words) END AS perplexity
    FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""
