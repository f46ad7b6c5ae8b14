"""DuckDB reference SQL for the queries over published recommendation lists."""

from shelfwise.queries.recommender_sql import (
    ITEM_CONTENT_VECTORS,
    ITEM_POPULARITY,
    mean_metrics_sql,
    user_metrics_sql,
    with_content_scores,
)
from shelfwise.queries.reviews_sql import VALID_REVIEWS

_LIST_ENTRIES = "SELECT DISTINCT user_id, list_rank, item_id FROM published_lists"
_LIKED_ITEMS = (
    f"SELECT DISTINCT user_id, item_id FROM ({VALID_REVIEWS}) WHERE rating >= 4"
)

LOOKUP_RECOMMENDATIONS = f"""
SELECT lookup_id, user_id, list_rank, item_id
FROM (SELECT DISTINCT lookup_id, trim(user_id, ' ') AS user_id, top_n FROM lookup_requests)
JOIN ({_LIST_ENTRIES}) USING (user_id)
WHERE user_id <> ''
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY list_rank) <= coalesce(top_n, 10)
"""

RECOMMENDED_USERS = """
SELECT user_id, row_number() OVER (ORDER BY user_id) AS user_position,
       count(DISTINCT list_rank) AS entry_count
FROM published_lists
GROUP BY user_id
"""

LIST_CONTENT_SCORES = with_content_scores(_LIST_ENTRIES, VALID_REVIEWS)

LIST_DIVERSITY = f"""
WITH tops AS (
    SELECT DISTINCT user_id, k, item_id
    FROM (SELECT *, unnest([5, 10]) AS k FROM published_lists)
    WHERE list_rank BETWEEN 1 AND k AND item_id IN (SELECT item_id FROM ({VALID_REVIEWS}))),
per_term AS (
    SELECT user_id, k, sum(weight) ** 2 - sum(weight ** 2) AS products
    FROM tops JOIN ({ITEM_CONTENT_VECTORS}) USING (item_id)
    GROUP BY user_id, k, term)
SELECT user_id, k, item_count,
       round(1 - coalesce(sum(products), 0) / (item_count * (item_count - 1)), 9) AS diversity
FROM (SELECT user_id, k, CAST(count(*) AS INT) AS item_count FROM tops GROUP BY ALL)
LEFT JOIN per_term USING (user_id, k)
WHERE item_count >= 2
GROUP BY user_id, k, item_count
"""

USER_RANKING_METRICS = user_metrics_sql(_LIST_ENTRIES, _LIKED_ITEMS)

RANKING_METRICS = mean_metrics_sql(_LIST_ENTRIES, _LIKED_ITEMS, VALID_REVIEWS)

BOOK_EXPOSURE = f"""
WITH listed AS (
    SELECT item_id, count(*) AS readers, avg(best_rank) AS mean_rank, count(is_liked) AS liked
    FROM (SELECT user_id, item_id, min(list_rank) AS best_rank
          FROM published_lists WHERE list_rank BETWEEN 1 AND 10 GROUP BY ALL)
    LEFT JOIN (SELECT *, true AS is_liked FROM ({_LIKED_ITEMS})) USING (user_id, item_id)
    GROUP BY item_id)
SELECT item_id, coalesce(review_count, 0) AS review_count, popularity_rank,
       coalesce(readers, 0) AS listed_readers, mean_rank, coalesce(liked, 0) AS liked_readers,
       coalesce(readers / sum(readers) OVER (), 0) AS exposure_share
FROM ({ITEM_POPULARITY}) FULL JOIN listed USING (item_id)
"""
