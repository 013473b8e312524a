"""Independent DuckDB SQL reference queries for the update jobs, written as full recomputations."""

from cellartext.plans.cleaning_sql import TIDIED_REVIEWS, tidied
from cellartext.plans.words_sql import (
    VARIETY_WORD_COUNTS,
    build_variety_word_counts_query,
)

LATEST_DELIVERIES = tidied("""
    SELECT review_id, * EXCLUDE (review_id, issued_at) FROM review_feed
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY issued_at DESC, delivery_id DESC) = 1
""")

MERGED_REVIEWS = f"""
    SELECT *, 'kept' AS origin FROM ({TIDIED_REVIEWS})
    WHERE review_id NOT IN (SELECT review_id FROM review_feed)
    UNION ALL
    SELECT * EXCLUDE (delivery_id),
           if(review_id IN (SELECT review_id FROM wine_reviews), 'updated', 'inserted')
    FROM ({LATEST_DELIVERIES})"""

CHANGED_WORD_COUNTS = f"""
    SELECT document, word, coalesce(b.n, 0) AS n_before, coalesce(a.n, 0) AS n_after
    FROM ({VARIETY_WORD_COUNTS}) b
    FULL JOIN ({build_variety_word_counts_query(MERGED_REVIEWS)}) a USING (document, word)
    WHERE a.n IS DISTINCT FROM b.n"""
