"""DuckDB reference SQL for the exact (non-approximate) profiling queries."""

from shelfwise.queries.reviews_sql import RAW_REVIEWS, VALID_REVIEWS
from shelfwise.queries.text_sql import UNICODE_SPACE

REVIEW_LENGTHS = f"""
SELECT len(regexp_extract_all(review_text, '[^{UNICODE_SPACE}]+')) AS amount FROM ({VALID_REVIEWS})
"""

_SUMMARY_STATS = """
count(*) AS n, avg(amount) AS mean_value, stddev_samp(amount) AS std_value,
min(amount) AS min_value, quantile_cont(amount, 0.25) AS p25, quantile_cont(amount, 0.5) AS p50,
quantile_cont(amount, 0.75) AS p75, max(amount) AS max_value
"""

EDA_REPORT = f"""
SELECT unnest(['rows', 'columns', 'unique_users', 'unique_items', 'duplicate_rows', 'avg_rating',
               'median_rating']) AS metric,
       unnest([count(*), 7, count(DISTINCT user_id), count(DISTINCT item_id),
               count(*) - count(DISTINCT (user_id, item_id, review_text, rating)),
               avg(rating), median(CAST(rating AS DOUBLE))]) AS value
FROM ({VALID_REVIEWS})
"""

PROFILE_SUMMARY_LINES = f"""
SELECT line_no, caption || ': ' || coalesce(printf(number_format, value), 'none') AS line
FROM ({EDA_REPORT})
JOIN (VALUES
    (1, 'rows', 'Reviews profiled', '%.0f'),
    (2, 'unique_users', 'Distinct readers', '%.0f'),
    (3, 'unique_items', 'Distinct books', '%.0f'),
    (4, 'duplicate_rows', 'Repeats of the same reader, book, text and rating', '%.0f'),
    (5, 'avg_rating', 'Mean rating', '%.4f'),
    (6, 'median_rating', 'Median rating', '%.4f')
) AS lines(line_no, metric, caption, number_format) USING (metric)
"""


def _null_counts_sql(reviews_sql: str, count_column: str) -> str:
    return f"""
    UNPIVOT (
        SELECT count(*) - count(COLUMNS(*))
        FROM (SELECT item_id, user_id, rating, review_text, summary, review_time FROM ({reviews_sql})))
    ON COLUMNS(*) INTO NAME column_name VALUE {count_column}
    """


MISSING_VALUES = f"""
SELECT *, CAST(row_number() OVER (ORDER BY raw_missing DESC, column_name) AS INT) AS missing_rank
FROM ({_null_counts_sql(RAW_REVIEWS, "raw_missing")})
JOIN ({_null_counts_sql(VALID_REVIEWS, "valid_missing")}) USING (column_name)
"""

DUPLICATE_REVIEWS = f"""
SELECT min(row_no) AS first_row_no, user_id, item_id, rating, count(*) - 1 AS duplicate_rows
FROM ({VALID_REVIEWS})
GROUP BY user_id, item_id, rating, review_text
HAVING count(*) > 1
"""

RATING_DISTRIBUTION = (
    f"SELECT rating, count(*) AS review_count FROM ({VALID_REVIEWS}) GROUP BY ALL"
)

LABEL_DISTRIBUTION = f"""
SELECT sentiment_label, sentiment_text, count(*) AS review_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, sentiment_label) AS INT) AS label_rank
FROM ({VALID_REVIEWS})
GROUP BY sentiment_label, sentiment_text
"""

REVIEW_LENGTH_SUMMARY = f"SELECT {_SUMMARY_STATS} FROM ({REVIEW_LENGTHS})"

REVIEW_LENGTH_HISTOGRAM = f"""
WITH bounded AS (
    SELECT amount, min(amount) OVER () AS lo, max(amount) OVER () AS hi FROM ({REVIEW_LENGTHS})),
bins AS (
    SELECT CAST(unnest(range(50)) AS INT) AS bin_no, start, width
    FROM (
        SELECT DISTINCT if(lo = hi, lo - 0.5, lo) AS start, greatest(hi - lo, 1) / 50 AS width
        FROM bounded)),
binned AS (
    SELECT amount, if(lo = hi, 25, least(50 * (amount - lo) // (hi - lo), 49)) AS bin_no
    FROM bounded)
SELECT bins.bin_no, start + bins.bin_no * width AS bin_start,
       start + (bins.bin_no + 1) * width AS bin_end, count(amount) AS review_count
FROM bins LEFT JOIN binned USING (bin_no)
GROUP BY ALL
"""

REVIEWS_PER_KEY_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{key}' AS key_name, {_SUMMARY_STATS}
    FROM (SELECT count(*) AS amount FROM ({VALID_REVIEWS}) GROUP BY {key})
    """ for key in ("user_id", "item_id"))

SENTIMENT_EXAMPLES = f"""
SELECT sentiment_text AS sentiment_bucket,
       CAST(row_number() OVER (PARTITION BY sentiment_text ORDER BY row_no) AS INT) AS example_no,
       row_no, rating, review_text
FROM ({VALID_REVIEWS})
WHERE rating IN (1, 2, 3, 4, 5)
QUALIFY example_no <= 3
"""
