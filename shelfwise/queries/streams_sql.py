"""DuckDB SQL for the expected output of the streaming jobs once all input has been processed."""

from shelfwise.queries.recommender_sql import ITEM_POPULARITY, ITEM_SENTIMENT
from shelfwise.queries.reviews_sql import (
    LATEST_UPLOADS,
    PREPROCESS_CSV_UPLOADS,
    PREPROCESS_REVIEWS,
)

STREAM_PREPROCESS_REVIEWS = PREPROCESS_REVIEWS

STREAM_ITEM_POPULARITY = f"""
SELECT item_id, review_count, avg_rating, sentiment_score, popularity_score
FROM ({ITEM_POPULARITY}) JOIN ({ITEM_SENTIMENT}) USING (item_id, review_count)
"""

STREAM_UPLOAD_REFRESH = f"""
SELECT file_name, upload_id, count(sentiment_label) AS review_count,
       count(*) FILTER (sentiment_label = 0) AS negative_count,
       count(*) FILTER (sentiment_label = 1) AS neutral_count,
       count(*) FILTER (sentiment_label = 2) AS positive_count
FROM ({LATEST_UPLOADS}) LEFT JOIN ({PREPROCESS_CSV_UPLOADS}) USING (file_name, upload_id)
GROUP BY file_name, upload_id
"""
