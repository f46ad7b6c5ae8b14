"""DuckDB SQL equivalents of the review, upload and catalogue queries."""

RAW_REVIEWS = """
SELECT row_no, title AS item_id, user_id, review_score AS rating, review_text,
       review_summary AS summary, review_time
FROM book_reviews
"""

_HAS_RATING = r"""
regexp_full_match(trim(rating, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
AND isfinite(TRY_CAST(rating AS FLOAT))
"""


def valid_reviews_sql(raw_query: str) -> str:
    """Build SQL that filters `raw_query` to valid reviews and adds sentiment labels."""
    return f"""
    SELECT *, ['Negative', 'Neutral', 'Positive'][sentiment_label + 1] AS sentiment_text
    FROM (
        SELECT *, CASE WHEN rating <= 2 THEN 0 WHEN rating = 3 THEN 1 ELSE 2 END AS sentiment_label
        FROM (
            SELECT * REPLACE (
                trim(item_id, ' ') AS item_id, trim(user_id, ' ') AS user_id,
                TRY_CAST(rating AS FLOAT) AS rating, coalesce(summary, '') AS summary)
            FROM ({raw_query})
            WHERE trim(item_id, ' ') <> '' AND trim(user_id, ' ') <> '' AND {_HAS_RATING}
              AND length(review_text) >= 5))
    """


def clean_text_sql(lowercase_expr: str, whitespace: str = r"\t-\r ") -> str:
    """Build a SQL expression that strips URLs and HTML tags and keeps only a-z words."""
    without_urls = rf"regexp_replace({lowercase_expr}, '(https?://|www\.)[^{whitespace}]+', ' ', 'g')"
    without_tags = f"regexp_replace({without_urls}, '<[^>]+>', ' ', 'g')"
    return f"trim(regexp_replace({without_tags}, '[^a-z]+', ' ', 'g'))"


def item_popularity_sql(reviews_query: str) -> str:
    """Build SQL that ranks items by Bayesian average rating, given a query of valid reviews."""
    return f"""
    WITH books AS (
        SELECT item_id, avg(rating) AS avg_rating, count(*) AS review_count
        FROM ({reviews_query}) GROUP BY item_id),
    levels AS (
        SELECT *, avg(avg_rating) OVER () AS c, quantile_cont(review_count, 0.75) OVER () AS m
        FROM books),
    pulled AS (
        SELECT * EXCLUDE (c, m),
               (review_count * avg_rating + m * c) / (review_count + m) AS popularity_score_raw
        FROM levels),
    bounded AS (
        SELECT *, min(popularity_score_raw) OVER () AS lo, max(popularity_score_raw) OVER () AS hi
        FROM pulled),
    scaled AS (
        SELECT * EXCLUDE (lo, hi),
               if(hi - lo > 1e-12, (popularity_score_raw - lo) / (hi - lo), 0) AS popularity_score
        FROM bounded)
    SELECT *, row_number() OVER (
        ORDER BY round(popularity_score, 9) DESC, review_count DESC, item_id) AS popularity_rank
    FROM scaled
    """


BASIC_CLEAN_TEXT = clean_text_sql("lower(review_text)")

VALID_REVIEWS = valid_reviews_sql(RAW_REVIEWS)

REJECT_REPORT = f"""
WITH judged AS (
    SELECT CASE
        WHEN coalesce(trim(item_id, ' '), '') = '' THEN 'missing_item'
        WHEN coalesce(trim(user_id, ' '), '') = '' THEN 'missing_user'
        WHEN coalesce(trim(rating, ' '), '') = '' THEN 'missing_rating'
        WHEN ({_HAS_RATING}) IS NOT TRUE THEN 'bad_rating'
        WHEN review_text IS NULL THEN 'missing_text'
        WHEN length(review_text) < 5 THEN 'short_text'
        ELSE 'valid' END AS outcome, row_no
    FROM ({RAW_REVIEWS}))
SELECT outcome, count(row_no) AS row_count
FROM unnest(['missing_item', 'missing_user', 'missing_rating', 'bad_rating', 'missing_text',
             'short_text', 'valid']) AS outcomes(outcome)
LEFT JOIN judged USING (outcome)
GROUP BY outcome
"""

CAP_REVIEWS = f"""
SELECT row_no, row_number() OVER (ORDER BY row_no) AS review_position, item_id, user_id, rating,
       sentiment_label
FROM ({VALID_REVIEWS})
QUALIFY review_position <= 120000
"""

PREPROCESS_REVIEWS = (
    f"SELECT *, {BASIC_CLEAN_TEXT} AS review_text_clean FROM ({VALID_REVIEWS})"
)

_CSV_RECORDS = r"""
WITH lines AS (
    SELECT upload_id, list_filter(
        list_transform(
            regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\n])+'),
            lambda line: regexp_replace(line, '\r$', '')),
        lambda line: line <> '') AS lines
    FROM review_uploads),
numbered AS (
    SELECT upload_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM lines)
SELECT upload_id, line_no, list_transform(
    regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1),
    lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')) AS fields
FROM numbered
"""

UPLOAD_HEADER_CHECK = f"""
SELECT upload_id, file_name,
       CASE WHEN fields IS NULL THEN 'empty'
            WHEN len(missing_columns) = 6 THEN 'unrecognised'
            WHEN missing_columns[1] NOT IN ('review/summary', 'review/time') THEN 'incomplete'
            ELSE 'ok' END AS verdict,
       missing_columns
FROM (
    SELECT *, list_filter(
        ['Title', 'User_id', 'review/score', 'review/text', 'review/summary', 'review/time'],
        lambda name: list_position(fields, name) IS NULL) AS missing_columns
    FROM review_uploads LEFT JOIN (FROM ({_CSV_RECORDS}) WHERE line_no = 1) USING (upload_id))
"""

READ_REVIEW_CSV = f"""
WITH records AS ({_CSV_RECORDS})
SELECT upload_id,
       fields[list_position(names, 'Title')] AS item_id,
       fields[list_position(names, 'User_id')] AS user_id,
       fields[list_position(names, 'review/score')] AS rating,
       fields[list_position(names, 'review/text')] AS review_text,
       if(list_contains(names, 'review/summary'),
          fields[list_position(names, 'review/summary')], '') AS summary,
       if(list_contains(names, 'review/time'),
          fields[list_position(names, 'review/time')], '') AS review_time
FROM records
JOIN (SELECT upload_id, fields AS names FROM records WHERE line_no = 1) USING (upload_id)
WHERE line_no > 1 AND list_has_all(names, ['Title', 'User_id', 'review/score', 'review/text'])
"""

LATEST_UPLOADS = """
SELECT file_name, upload_id FROM review_uploads
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at DESC, upload_id DESC) = 1
"""

_LATEST_RECORDS = f"FROM ({LATEST_UPLOADS}) JOIN ({READ_REVIEW_CSV}) USING (upload_id)"

PREPROCESS_CSV_UPLOADS = f"""
SELECT *, {BASIC_CLEAN_TEXT} AS review_text_clean FROM ({valid_reviews_sql(_LATEST_RECORDS)})
"""

LOAD_BOOK_CATALOG = """
SELECT trim(title, ' ') AS item_id, coalesce(description, '') AS description, authors, categories,
       ratings_count
FROM book_catalog
"""

REVIEWS_WITH_BOOK_DETAILS = f"""
SELECT row_no, reviews.item_id, rating, books.item_id IS NOT NULL AS in_catalog, authors, categories
FROM ({VALID_REVIEWS}) AS reviews
LEFT JOIN (
    FROM ({LOAD_BOOK_CATALOG})
    QUALIFY row_number() OVER (
        PARTITION BY item_id
        ORDER BY if(isnan(ratings_count), NULL, ratings_count) DESC NULLS LAST,
                 authors NULLS LAST, categories NULLS LAST) = 1
) AS books ON reviews.item_id = books.item_id
"""

TOP_BOOKS_BY_CATEGORY = f"""
WITH quoted AS (
    SELECT item_id, unnest(regexp_extract_all(categories, '''[^'']*''|"[^"]*"')) AS name
    FROM ({LOAD_BOOK_CATALOG})
    WHERE starts_with(categories, '[') AND ends_with(categories, ']'))
SELECT category,
       CAST(row_number() OVER (PARTITION BY category ORDER BY popularity_rank) AS INT)
           AS category_rank,
       item_id, review_count, popularity_score
FROM (SELECT DISTINCT item_id, name[2:-2] AS category FROM quoted WHERE length(name) > 2)
JOIN ({item_popularity_sql(VALID_REVIEWS)}) USING (item_id)
QUALIFY category_rank <= 10
"""
