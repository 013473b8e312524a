"""Independent DuckDB SQL reference queries for the final output of the streaming jobs."""

from cellartext.plans.cleaning_sql import TIDIED_REVIEWS, build_classification_query
from cellartext.plans.words_sql import PLAIN_WORDS

UNCLASSIFIED_FEED_VARIETIES = f"""
    SELECT variety, count(DISTINCT delivery_id) AS n_deliveries,
           min(issued_at) AS first_issued, max(issued_at) AS last_issued
    FROM review_feed JOIN ({build_classification_query("FROM review_feed")}) USING (variety)
    WHERE type IS NULL GROUP BY variety"""

WORD_COUNTS_BY_TYPE = f"""
    SELECT type, word, count(*) AS n, count(DISTINCT review_id) AS n_reviews
    FROM ({PLAIN_WORDS}) JOIN ({TIDIED_REVIEWS}) USING (review_id)
    WHERE type IN ('red', 'white') GROUP BY type, word"""
