"""DuckDB SQL equivalents of the recommender queries that need no matrix factorisation."""

from shelfwise.queries.reviews_sql import VALID_REVIEWS, item_popularity_sql
from shelfwise.queries.text_sql import PROCESSED_TEXT, term_counts_sql

INTERACTION_CORE = f"""
WITH RECURSIVE layers AS (
    SELECT row_no, user_id, item_id, rating, sentiment_label, false AS is_final
    FROM ({VALID_REVIEWS})
    UNION ALL
    SELECT * EXCLUDE (stays) FROM (
        SELECT * EXCLUDE (is_final), bool_and(stays) OVER () AS is_final
        FROM (
            SELECT *, least(count(*) OVER (PARTITION BY user_id),
                            count(*) OVER (PARTITION BY item_id)) >= 3 AS stays
            FROM layers WHERE NOT is_final))
    WHERE stays)
SELECT * EXCLUDE (is_final) FROM layers WHERE is_final
"""

INTERACTION_SPLIT = f"""
SELECT *, if(md5('42:' || row_no) < '33333333', 'test', 'train') AS data_split
FROM ({INTERACTION_CORE})
"""

TRAIN_INTERACTIONS = f"FROM ({INTERACTION_SPLIT}) WHERE data_split = 'train'"

LIKED_TEST_ITEMS = f"""
SELECT DISTINCT user_id, item_id FROM ({INTERACTION_SPLIT})
WHERE data_split = 'test' AND rating >= 4
"""

RATING_MATRIX = f"""
SELECT user_id, item_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx,
       dense_rank() OVER (ORDER BY item_id) - 1 AS item_idx, sum(rating) AS rating_sum
FROM ({VALID_REVIEWS})
GROUP BY user_id, item_id
"""

ITEM_POPULARITY = item_popularity_sql(VALID_REVIEWS)

ITEM_SENTIMENT = f"""
SELECT item_id, count(*) AS review_count, avg(sentiment_label) / 2 AS sentiment_score
FROM ({VALID_REVIEWS})
GROUP BY item_id
"""

RELEVANT_ITEMS = f"""
SELECT user_id, row_number() OVER (ORDER BY user_id) AS user_position,
       list(item_id ORDER BY item_id) AS item_ids, count(*) AS relevant_count
FROM ({LIKED_TEST_ITEMS})
GROUP BY user_id
"""

COLD_START_IDS = f"""
SELECT id_kind, id_value, count(*) FILTER (data_split = 'train') AS train_rows,
       count(*) FILTER (data_split = 'test') AS test_rows, train_rows = 0 AS is_cold
FROM (
    SELECT unnest(['user', 'item']) AS id_kind, unnest([user_id, item_id]) AS id_value, data_split
    FROM ({INTERACTION_SPLIT}))
GROUP BY id_kind, id_value
HAVING test_rows > 0
"""


def _item_documents_sql(reviews_query: str) -> str:
    return f"""
    SELECT item_id, CAST(count(*) AS INT) AS reviews_used,
           coalesce(string_agg(nullif(review_text_processed, ''), ' ' ORDER BY row_no), '')
               AS item_text
    FROM (FROM ({reviews_query}) QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY row_no) <= 5)
    JOIN ({PROCESSED_TEXT}) USING (row_no)
    GROUP BY item_id
    """


def item_vectors_sql(reviews_query: str) -> str:
    """Build SQL for the TF-IDF weights of each item in `reviews_query`."""
    return f"""
    WITH book_texts AS ({_item_documents_sql(reviews_query)}),
    book_terms AS ({term_counts_sql("FROM book_texts", "item_id", "item_text")}),
    vocabulary AS (
        SELECT term, ln((1 + (SELECT count(*) FROM book_texts)) / (1 + count(*))) + 1 AS idf
        FROM book_terms GROUP BY term HAVING count(*) >= 2
        ORDER BY sum(term_count) DESC, term LIMIT 15000)
    SELECT item_id, term,
           term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY item_id))
               AS weight
    FROM book_terms JOIN vocabulary USING (term)
    """


def with_content_scores(candidates_query: str, reviews_query: str) -> str:
    """Build SQL that scores (user_id, item_id) rows by content similarity to the user's history."""
    return f"""
    WITH entries AS ({candidates_query}),
    vectors AS ({item_vectors_sql(reviews_query)}),
    history AS (
        SELECT *, count(*) OVER (PARTITION BY user_id) AS books
        FROM (SELECT DISTINCT user_id, item_id FROM ({reviews_query}))),
    profiles AS (
        SELECT user_id, term, sum(weight / books) AS interest
        FROM history JOIN vectors USING (item_id) GROUP BY ALL),
    entry_terms AS MATERIALIZED (
        FROM (SELECT DISTINCT user_id, item_id FROM entries) JOIN vectors USING (item_id)),
    products AS (
        SELECT user_id, item_id, sum(weight * interest) AS product
        FROM entry_terms JOIN profiles USING (user_id, term) GROUP BY ALL)
    SELECT entries.*, least(coalesce(product, 0), 1) AS content_score
    FROM entries LEFT JOIN products USING (user_id, item_id)
    """


def user_metrics_sql(recs_query: str, relevant_query: str) -> str:
    """Build SQL for per-user precision, recall and NDCG from recommendations and relevant items."""
    return f"""
    WITH judged AS (
        SELECT user_id, best_rank, unnest([5, 10]) AS k
        FROM ({relevant_query})
        LEFT JOIN (
            SELECT user_id, item_id, min(list_rank) AS best_rank
            FROM ({recs_query}) WHERE list_rank >= 1 GROUP BY ALL) USING (user_id, item_id)),
    counted AS (
        SELECT user_id, k, count(*) AS relevant_count,
               CAST(count(*) FILTER (best_rank <= k) AS INT) AS hits,
               sum(if(best_rank <= k, 1 / log2(best_rank + 1.0), 0)) AS gain
        FROM judged GROUP BY user_id, k)
    SELECT user_id, k, relevant_count, hits, hits / k AS precision_at_k,
           hits / relevant_count AS recall_at_k,
           gain / list_sum(list_transform(
               range(least(relevant_count, k)), lambda i: 1 / log2(i + 2))) AS ndcg_at_k
    FROM counted
    """


def mean_metrics_sql(recs_query: str, relevant_query: str, catalog_query: str) -> str:
    """Build SQL that averages `user_metrics_sql` over users and computes catalogue coverage."""
    return f"""
    WITH shown AS ({recs_query}), wanted AS ({relevant_query})
    SELECT k, count(user_id) AS evaluated_users, coalesce(avg(precision_at_k), 0) AS precision_at_k,
           coalesce(avg(recall_at_k), 0) AS recall_at_k, coalesce(avg(ndcg_at_k), 0) AS ndcg_at_k,
           (SELECT count(DISTINCT item_id) FROM shown
            WHERE list_rank BETWEEN 1 AND k AND user_id IN (SELECT user_id FROM wanted))
           / (SELECT greatest(count(DISTINCT item_id), 1) FROM ({catalog_query})) AS coverage_at_k
    FROM unnest([5, 10]) AS cutoffs(k)
    LEFT JOIN ({user_metrics_sql("FROM shown", "FROM wanted")}) USING (k)
    GROUP BY k
    """


ITEM_DOCUMENTS = _item_documents_sql(VALID_REVIEWS)

ITEM_CONTENT_VECTORS = item_vectors_sql(VALID_REVIEWS)

CANDIDATE_ITEMS = f"""
WITH seen AS ({TRAIN_INTERACTIONS}),
reach AS (
    SELECT user_id, unnest(generate_series(1, 1000 + count(item_id))) AS popularity_rank
    FROM (SELECT DISTINCT user_id FROM ({LIKED_TEST_ITEMS})) LEFT JOIN seen USING (user_id)
    GROUP BY user_id)
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY popularity_rank) AS INT)
           AS pool_position,
       item_id, popularity_rank
FROM reach
JOIN ({item_popularity_sql("FROM seen")}) USING (popularity_rank)
ANTI JOIN seen USING (user_id, item_id)
QUALIFY pool_position <= 1000
"""

CONTENT_RECOMMENDATIONS = f"""
SELECT user_id,
       CAST(row_number() OVER (
           PARTITION BY user_id ORDER BY round(content_score, 9) DESC, pool_position) AS INT)
           AS list_rank,
       item_id, content_score
FROM ({with_content_scores(CANDIDATE_ITEMS, TRAIN_INTERACTIONS)})
QUALIFY list_rank <= 10
"""

POPULARITY_BASELINE_METRICS = mean_metrics_sql(
    f"SELECT user_id, pool_position AS list_rank, item_id FROM ({CANDIDATE_ITEMS})",
    LIKED_TEST_ITEMS,
    TRAIN_INTERACTIONS,
)
