"""Independent DuckDB SQL reference queries for the TF-IDF and distance jobs."""

from cellartext.plans.cleaning_sql import VARIETY_CLASSES
from cellartext.plans.words_sql import (
    BUCKET_LEMMA_COUNTS,
    REVIEW_LEMMA_COUNTS,
    VARIETY_WORD_COUNTS,
    build_content_words_query,
    tokenize_sql,
)


def _weights(counts_query: str) -> str:
    return f"""
    SELECT document, word, df, tf, log2(n_documents / df) AS idf, tf * idf AS weight
    FROM (SELECT document, word, n / sum(n) OVER (PARTITION BY document) AS tf,
                 count(*) OVER (PARTITION BY word) AS df,
                 count(DISTINCT document) OVER () AS n_documents
          FROM ({counts_query}) AS counts(document, word, n))
    WHERE df > n_documents / 1000"""


def _distances(counts_query: str) -> str:
    return f"""
    WITH cells AS MATERIALIZED ({counts_query}),
    documents AS (SELECT DISTINCT document FROM cells),
    units AS (
        SELECT document, word, weight / sqrt(sum(weight * weight) OVER (PARTITION BY document)) AS x
        FROM ({_weights("FROM cells")}) WHERE weight > 0
    ), related AS (
        SELECT a.document AS doc_a, b.document AS doc_b, 1 - sum(a.x * b.x) AS gap
        FROM units a JOIN units b ON a.word = b.word AND a.document < b.document GROUP BY ALL
    )
    SELECT doc_a, doc_b, if(gap < 1e-9, 0, coalesce(gap, 1)) AS distance
    FROM documents a(doc_a) JOIN documents b(doc_b) ON doc_a < doc_b
    LEFT JOIN related USING (doc_a, doc_b)"""


VARIETY_WEIGHTS = (
    f"SELECT document, word, tf, idf, weight FROM ({_weights(VARIETY_WORD_COUNTS)})"
)
REVIEW_WEIGHTS = f"""
    SELECT document AS review_id, word, df, weight FROM ({_weights(REVIEW_LEMMA_COUNTS)})"""
VARIETY_DISTANCES = _distances(VARIETY_WORD_COUNTS)
BUCKET_DISTANCES = _distances(BUCKET_LEMMA_COUNTS)

_WINERY_WORD_COUNTS = f"""
    SELECT winery, word, count(*) FROM ({build_content_words_query()})
    WHERE winery IS NOT NULL AND NOT list_contains({tokenize_sql("coalesce(title, '')")}, word)
    GROUP BY ALL"""
DISTINCTIVE_WINERY_WORDS = f"""
    WITH weights AS MATERIALIZED ({_weights(_WINERY_WORD_COUNTS)})
    SELECT w.document AS winery, w.word, w.weight, (1 + count(o.word))::INTEGER AS place
    FROM weights w LEFT JOIN weights o ON o.document = w.document AND o.weight > w.weight + 1e-12
    GROUP BY ALL HAVING place <= 10"""

SYMMETRIC_VARIETY_DISTANCES = f"""
    SELECT unnest([doc_a, doc_b]) AS document, unnest([doc_b, doc_a]) AS neighbour, distance
    FROM ({VARIETY_DISTANCES})"""

NEAREST_VARIETIES = f"""
    WITH classes AS MATERIALIZED ({VARIETY_CLASSES})
    SELECT document, (row_number() OVER nearest_first)::INTEGER AS place, neighbour, distance,
           a.type = b.type AS same_type
    FROM ({SYMMETRIC_VARIETY_DISTANCES})
    JOIN classes a ON a.variety = document JOIN classes b ON b.variety = neighbour
    WINDOW nearest_first AS (PARTITION BY document ORDER BY round(distance, 9), neighbour)
    QUALIFY place <= 5"""

SIMILAR_REVIEW_CLASSES = f"""
    WITH RECURSIVE cells AS MATERIALIZED ({REVIEW_LEMMA_COUNTS}),
    units AS MATERIALIZED (
        SELECT document, word, df,
               weight / sqrt(sum(weight * weight) OVER (PARTITION BY document)) AS x
        FROM ({_weights("FROM cells")}) WHERE weight > 0
    ), fronts AS MATERIALIZED (
        SELECT document, word FROM units
        QUALIFY sum(x * x) OVER (PARTITION BY document ORDER BY df DESC, word) > 0.639
    ), links AS MATERIALIZED (
        SELECT a, b
        FROM (SELECT DISTINCT a, b FROM fronts f(a) JOIN fronts g(b) USING (word) WHERE a != b)
        JOIN units u ON u.document = a JOIN units v ON v.document = b AND v.word = u.word
        GROUP BY ALL HAVING round(sum(u.x * v.x), 9) >= 0.8
    ), reached AS (
        SELECT DISTINCT review_id, review_id AS other FROM cells
        UNION SELECT review_id, b FROM reached JOIN links ON a = other
    )
    SELECT review_id, (SELECT count(*) FROM links WHERE a = review_id) AS n_links,
           min(other) AS class_id, count(*) AS class_size
    FROM reached GROUP BY review_id"""
