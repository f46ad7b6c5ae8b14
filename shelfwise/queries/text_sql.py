"""DuckDB SQL equivalents of the text, split and feature queries."""

from html.entities import html5

from shelfwise.queries.reviews_sql import (
    PREPROCESS_REVIEWS,
    VALID_REVIEWS,
    clean_text_sql,
)

UNICODE_SPACE = r"\t-\r\x{85}\p{Z}"

# Text is lower-cased before decoding, so only the lower-case HTML5 entity names can occur.
_ENTITIES = {name: text for name, text in html5.items() if name == name.lower()}
_ENTITY_ROWS = ", ".join(
    f"('{name}', {list(map(ord, text))})" for name, text in _ENTITIES.items()
)
_NAMES_WITHOUT_SEMICOLON = "|".join(
    name for name in _ENTITIES if not name.endswith(";")
)

_DECODED_TEXT = f"""
WITH entities AS (
    SELECT name, array_to_string(list_transform(points, lambda point: chr(point)), '') AS meaning
    FROM (VALUES {_ENTITY_ROWS}) AS listed(name, points)),
pieces AS (
    SELECT row_no, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM (SELECT row_no, string_split(lower(review_text), '&') AS pieces FROM book_reviews)),
matched AS (
    SELECT row_no, place, piece, coalesce(whole.name, short.name) AS name,
           coalesce(whole.meaning, short.meaning) AS meaning,
           regexp_extract(piece, '^#([0-9]+|x[0-9a-f]+);?') AS digits
    FROM pieces
    LEFT JOIN entities AS whole ON whole.name = regexp_extract(piece, '^[a-z0-9]+;')
    LEFT JOIN entities AS short
        ON short.name = regexp_extract(piece, '^({_NAMES_WITHOUT_SEMICOLON})'))
SELECT row_no, string_agg(CASE
    WHEN place = 1 THEN piece
    WHEN digits <> '' THEN chr(CAST('0' || trim(digits, '#;') AS INT)) || piece[length(digits) + 1:]
    WHEN name IS NOT NULL THEN meaning || piece[length(name) + 1:]
    ELSE '&' || piece END, '' ORDER BY place) AS decoded
FROM matched
GROUP BY row_no
"""

CLEAN_TEXT_FULL = f"""
SELECT row_no, {clean_text_sql("decoded", UNICODE_SPACE)} AS review_text_clean
FROM book_reviews LEFT JOIN ({_DECODED_TEXT}) USING (row_no)
"""


def _processed_text_sql(cleaned_query: str) -> str:
    return f"""
    WITH words AS (
        SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT row_no, string_split(review_text_clean, ' ') AS words FROM ({cleaned_query}))),
    lemmas AS (
        SELECT word_form AS word, first(lemma ORDER BY length(lemma), lemma) AS lemma
        FROM lemma_forms GROUP BY word_form),
    rewritten AS (
        SELECT row_no, string_agg(coalesce(lemma, word), ' ' ORDER BY place) AS text
        FROM words LEFT JOIN lemmas USING (word)
        WHERE word <> '' AND word NOT IN (SELECT stop_word FROM stop_words)
        GROUP BY row_no)
    SELECT row_no, trim(regexp_replace(coalesce(text, ''), '[{UNICODE_SPACE}]+', ' ', 'g'))
        AS review_text_processed
    FROM ({VALID_REVIEWS}) LEFT JOIN rewritten USING (row_no)
    """


def term_counts_sql(documents_query: str, key_column: str, text_column: str) -> str:
    """Build SQL that counts unigrams and bigrams per document in `documents_query`."""
    return f"""
    WITH tokens AS (
        SELECT {key_column}, list_filter(string_split({text_column}, ' '), lambda word: length(word) > 1) AS words
        FROM ({documents_query})),
    occurrences AS (
        SELECT {key_column}, unnest(words || list_transform(
            range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1])) AS term
        FROM tokens)
    SELECT {key_column}, term, count(*) AS term_count FROM occurrences GROUP BY ALL
    """


PROCESSED_TEXT = _processed_text_sql(CLEAN_TEXT_FULL)
_PROCESSED_FROM_CLEANED = _processed_text_sql(PREPROCESS_REVIEWS)

MODE_TEXT_DIFFERENCES = f"""
SELECT row_no, direct.review_text_processed AS text_without_worker,
       cleaned.review_text_processed AS text_with_worker
FROM ({PROCESSED_TEXT}) AS direct JOIN ({_PROCESSED_FROM_CLEANED}) AS cleaned USING (row_no)
WHERE text_without_worker <> text_with_worker
"""

REVIEW_TERMS = term_counts_sql(PROCESSED_TEXT, "row_no", "review_text_processed")

STRATIFIED_SPLIT = f"""
SELECT row_no, sentiment_label,
       CASE WHEN place <= tested THEN 'test'
            WHEN place <= tested + (15 * (n - tested) + 84) // 85 THEN 'validation'
            ELSE 'train' END AS data_split
FROM (
    SELECT row_no, sentiment_label,
           row_number() OVER (
               PARTITION BY sentiment_label ORDER BY md5('42:' || row_no), row_no) AS place,
           count(*) OVER (PARTITION BY sentiment_label) AS n,
           (15 * n + 99) // 100 AS tested
    FROM ({VALID_REVIEWS}))
"""

SPLIT_CLASS_BALANCE = f"""
SELECT data_split, sentiment_label, review_count,
       CAST(sum(review_count) OVER (PARTITION BY data_split) AS BIGINT) AS split_rows,
       CAST(sum(review_count) OVER () AS BIGINT) AS rows_processed,
       split_rows / (count(*) OVER (PARTITION BY data_split) * review_count) AS class_weight
FROM (
    SELECT data_split, sentiment_label, count(*) AS review_count
    FROM ({STRATIFIED_SPLIT}) GROUP BY ALL)
"""


def _prepared(processed_query: str) -> str:
    return f"""
    SELECT row_no, item_id, user_id, rating, sentiment_label, sentiment_text,
           review_text_processed, data_split
    FROM ({VALID_REVIEWS})
    JOIN ({STRATIFIED_SPLIT}) USING (row_no, sentiment_label)
    JOIN ({processed_query}) USING (row_no)
    """


PREPROCESS_AND_SPLIT = _prepared(PROCESSED_TEXT)
PREPROCESS_FROM_CLEANED = _prepared(_PROCESSED_FROM_CLEANED)

# Shared CTEs that compute the splits, vocabulary and TF-IDF weights, for use in a WITH clause.
FEATURE_CTES = f"""
splits AS ({STRATIFIED_SPLIT}),
train AS (FROM splits WHERE data_split = 'train'),
terms AS ({REVIEW_TERMS}),
usable_terms AS (
    SELECT term, count(*) AS doc_count, CAST(sum(term_count) AS BIGINT) AS total_count
    FROM terms JOIN train USING (row_no)
    GROUP BY term
    HAVING 100 * doc_count <= 95 * (SELECT count(*) FROM train)),
vocabulary AS (
    SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INT) AS term_index, doc_count,
           total_count, ln((1 + (SELECT count(*) FROM train)) / (1 + doc_count)) + 1 AS idf
    FROM (FROM usable_terms WHERE doc_count >= 2 ORDER BY total_count DESC, term LIMIT 12000)),
weights AS (
    SELECT row_no, data_split, term,
           term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY row_no))
               AS weight
    FROM terms JOIN vocabulary USING (term) JOIN splits USING (row_no))
"""

SENTIMENT_VOCABULARY = f"WITH {FEATURE_CTES} SELECT * FROM vocabulary"

REVIEW_TFIDF = f"WITH {FEATURE_CTES} SELECT * FROM weights"

_PROFILE_SIZES = " UNION ALL ".join(
    f"""(
    WITH eligible AS (FROM usable_terms WHERE doc_count >= {min_docs} AND {condition}),
    kept AS (FROM eligible ORDER BY total_count DESC, term LIMIT {max_terms}),
    used AS (SELECT row_no FROM terms JOIN train USING (row_no) JOIN kept USING (term))
    SELECT '{name}' AS profile_name, (SELECT count(*) FROM eligible) AS eligible_terms,
           (SELECT count(*) FROM kept) AS vocabulary_size, count(*) AS nonzero_weights,
           (SELECT count(*) FROM train) - count(DISTINCT row_no) AS empty_reviews
    FROM used)"""
    for name, condition, min_docs, max_terms in (
        ("primary", "true", 2, 12000),
        ("fallback_1", "NOT contains(term, ' ')", 3, 8000),
        ("fallback_2", "NOT contains(term, ' ')", 5, 5000),
    )
)

TFIDF_PROFILE_COMPARISON = f"WITH {FEATURE_CTES} SELECT * FROM ({_PROFILE_SIZES})"
