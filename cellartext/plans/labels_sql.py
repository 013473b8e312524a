"""Independent DuckDB SQL reference queries for the label jobs."""

from cellartext.plans.cleaning_sql import TIDIED_REVIEWS
from cellartext.plans.words_sql import IS_STUDIED_VARIETY

PROVINCES_OF_STUDIED_VARIETIES = f"""
    SELECT DISTINCT variety, province FROM ({TIDIED_REVIEWS}) WHERE type = 'red' AND {IS_STUDIED_VARIETY}"""

RED_AND_WHITE_LABELS = f"""
    SELECT review_id, variety, type FROM ({TIDIED_REVIEWS})
    WHERE regexp_matches(type, 'red|white')"""

TYPES_BY_PROVINCE = f"""
    SELECT province, count(*) FILTER (type = 'red') AS n_red,
           count(*) FILTER (type = 'white') AS n_white,
           count(*) FILTER (type NOT IN ('red', 'white')) AS n_other
    FROM ({TIDIED_REVIEWS}) WHERE province IS NOT NULL AND type IS NOT NULL GROUP BY province"""
