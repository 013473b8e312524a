"""Independent DuckDB SQL reference queries for the fixed-radius density clustering jobs."""

from cellartext.plans.similarity_sql import SYMMETRIC_VARIETY_DISTANCES
from cellartext.plans.words_sql import VARIETY_WORD_COUNTS

CORE_DISTANCES = f"""
    SELECT document, list(distance ORDER BY distance)[9] AS core_distance
    FROM (SELECT DISTINCT document FROM ({VARIETY_WORD_COUNTS}))
    LEFT JOIN ({SYMMETRIC_VARIETY_DISTANCES}) USING (document) GROUP BY document"""

RADIUS_CLUSTERS = f"""
    WITH RECURSIVE cores AS MATERIALIZED ({CORE_DISTANCES}),
    dense AS (SELECT document FROM cores WHERE core_distance <= 0.6),
    links AS MATERIALIZED (
        FROM ({SYMMETRIC_VARIETY_DISTANCES})
        WHERE distance <= 0.6 AND document IN (FROM dense) AND neighbour IN (FROM dense)
    ), reached AS (
        SELECT document, document AS other FROM links
        UNION SELECT r.document, l.neighbour FROM reached r JOIN links l ON l.document = r.other
    ), numbered AS (
        SELECT document, dense_rank() OVER (ORDER BY min(other)) AS cluster
        FROM reached GROUP BY document
    )
    SELECT document, coalesce(cluster, 0)::INTEGER AS cluster
    FROM cores LEFT JOIN numbered USING (document)"""
