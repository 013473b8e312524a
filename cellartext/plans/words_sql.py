"""Independent DuckDB SQL reference queries for the word count jobs."""

from cellartext.operators.words import FILLER_WORDS
from cellartext.plans.cleaning_sql import TIDIED_REVIEWS, VARIETY_CLASSES, repaired

IS_STUDIED_VARIETY = (
    "variety IN ('Pinot Noir', 'Cabernet Sauvignon', 'Syrah', 'Merlot')"
)


def tokenize_sql(text_expr: str) -> str:
    """Return a SQL expression that tokenizes text into a list of lowercase words."""
    word_pattern = r"[\p{L}\p{M}\p{N}_]+"
    return f"regexp_extract_all(lower({text_expr}), '{word_pattern}(?:[''’.]{word_pattern})*')"


STOP_LISTS = f"""
    SELECT list_name, word, string_agg(DISTINCT lexicon, '|' ORDER BY lexicon) AS lexicons
    FROM (SELECT unnest(['short', 'long']) AS list_name, word, lexicon FROM stop_words
          UNION ALL SELECT 'short', unnest({FILLER_WORDS["short"]}), 'CUSTOM'
          UNION ALL SELECT 'long', unnest({FILLER_WORDS["long"]}), 'CUSTOM')
    GROUP BY list_name, word"""


def _word_filter_sql(stop_list: str) -> str:
    return rf"""NOT regexp_matches(word, '\p{{Nd}}')
        AND word NOT IN (SELECT word FROM ({STOP_LISTS}) WHERE list_name = '{stop_list}')"""


def _build_label_words_query(tidied_query: str) -> str:
    return f"""
    SELECT word, count(*) AS n FROM (
        SELECT unnest({tokenize_sql("coalesce(label, 'NA')")}) AS word
        FROM (SELECT unnest([variety, type, province, region_1, region_2]) AS label FROM ({tidied_query}))
    ) GROUP BY word"""


def build_content_words_query(
    tidied_query: str = TIDIED_REVIEWS, stop_list: str = "long"
) -> str:
    """Build a query with one row per content word in the tidied reviews, plus the review labels."""
    return f"""
    WITH reviews AS MATERIALIZED ({tidied_query})
    FROM (SELECT * EXCLUDE (description), unnest({tokenize_sql("description")}) AS word FROM reviews)
    WHERE {_word_filter_sql(stop_list)}
        AND word NOT IN (SELECT word FROM ({_build_label_words_query("FROM reviews")}))"""


def build_variety_word_counts_query(tidied_query: str, stop_list: str = "long") -> str:
    """Build a query that counts content words for each red and white variety."""
    return f"""
    SELECT variety AS document, word, count(*) AS n
    FROM ({build_content_words_query(tidied_query, stop_list)}) WHERE type IN ('red', 'white') GROUP BY ALL"""


REVIEW_TOKENS = f"""
    SELECT review_id, generate_subscripts(words, 1)::INTEGER AS pos, unnest(words) AS word
    FROM (SELECT review_id, {tokenize_sql(repaired("description"))} AS words FROM wine_reviews)"""
PLAIN_WORDS = f"FROM ({REVIEW_TOKENS}) WHERE {_word_filter_sql('short')}"
LABEL_WORDS = _build_label_words_query(TIDIED_REVIEWS)
VARIETY_WORD_COUNTS = build_variety_word_counts_query(TIDIED_REVIEWS)

_LEMMAS = f"""
    SELECT review_id, province, coalesce(lemma, word) AS word
    FROM ({build_content_words_query()}) LEFT JOIN lemmas ON token = word"""
REVIEW_LEMMA_COUNTS = (
    f"SELECT review_id, word, count(*) AS n FROM ({_LEMMAS}) GROUP BY ALL"
)
PROVINCE_LEMMA_COUNTS = f"""
    SELECT province AS document, word, count(*) AS n FROM ({_LEMMAS}) GROUP BY ALL"""

REVIEW_BUCKETS = f"""
    SELECT *, row_number() OVER (PARTITION BY variety ORDER BY review_id) AS seq,
           ceil(seq / 1000)::BIGINT AS bucket
    FROM (SELECT DISTINCT review_id, variety FROM ({build_content_words_query()})
          WHERE type = 'red' AND {IS_STUDIED_VARIETY})"""

BUCKET_LEMMA_COUNTS = f"""
    SELECT variety || bucket AS document, word, sum(n)::BIGINT AS n
    FROM ({REVIEW_BUCKETS}) JOIN ({REVIEW_LEMMA_COUNTS}) USING (review_id) GROUP BY ALL"""

DOCUMENT_FREQUENCIES = f"""
    SELECT word, count(*) AS n_documents, sum(n)::BIGINT AS n
    FROM ({VARIETY_WORD_COUNTS}) GROUP BY word"""

_TYPED_WORDS = f"""
    SELECT review_id, type, pos, word FROM ({PLAIN_WORDS}) JOIN ({TIDIED_REVIEWS}) USING (review_id)
    WHERE type IN ('red', 'white')"""

CLOUD_WORDS = f"""
    SELECT *, (row_number() OVER (PARTITION BY type ORDER BY n DESC, word))::INTEGER AS place
    FROM (SELECT type, word, count(*) AS n FROM ({_TYPED_WORDS}) GROUP BY ALL)
    WHERE n >= 3 QUALIFY place <= 40"""

TOP_WORDS_OF_STUDIED_VARIETIES = f"""
    SELECT *, (rank() OVER (ORDER BY n DESC))::INTEGER AS place
    FROM (SELECT word, count(*) AS n FROM ({PLAIN_WORDS}) JOIN wine_reviews USING (review_id)
          WHERE {IS_STUDIED_VARIETY} GROUP BY word)
    QUALIFY place <= 10"""

TOP_WORDS_PER_VARIETY = f"""
    SELECT *, (rank() OVER (PARTITION BY document ORDER BY n DESC))::INTEGER AS place
    FROM ({VARIETY_WORD_COUNTS}) QUALIFY place <= 10"""

DISCRIMINATIVE_WORDS = f"""
    WITH smoothed AS (
        SELECT word, 1 + sum(if(type = 'red', n, 0)) AS red,
               1 + sum(if(type = 'white', n, 0)) AS white
        FROM ({VARIETY_WORD_COUNTS}) JOIN ({VARIETY_CLASSES}) ON variety = document GROUP BY word
    ), candidates AS (
        SELECT word, red / sum(red) OVER () AS red_share, white / sum(white) OVER () AS white_share,
               log2(white_share / red_share) AS log_ratio
        FROM smoothed QUALIFY red_share > 0.001 OR white_share > 0.001
    )
    FROM candidates c
    WHERE (SELECT count(*) FROM candidates o
           WHERE abs(o.log_ratio) - abs(c.log_ratio) > 1e-12) < 30"""

_BIGRAMS = f"""
    SELECT review_id, type, word AS word1, lead(word) OVER in_order AS word2 FROM ({_TYPED_WORDS})
    WINDOW in_order AS (PARTITION BY review_id ORDER BY pos)
    QUALIFY lead(pos) OVER in_order = pos + 1"""

REVIEW_BIGRAM_COUNTS = f"""
    SELECT review_id, word1 || ' ' || word2 AS bigram, count(*) AS n FROM ({_BIGRAMS}) GROUP BY ALL"""

BIGRAM_COUNTS_BY_TYPE = (
    f"SELECT type, word1, word2, count(*) AS n FROM ({_BIGRAMS}) GROUP BY ALL"
)
BIGRAM_GRAPH_EDGES = (
    f"FROM ({BIGRAM_COUNTS_BY_TYPE}) WHERE n > if(type = 'red', 400, 150)"
)

BIGRAM_GRAPH_NODES = f"""
    WITH RECURSIVE edges AS MATERIALIZED ({BIGRAM_GRAPH_EDGES}),
    ends AS (
        SELECT type, word1 AS word, word2 AS other, true AS outgoing FROM edges
        UNION ALL SELECT type, word2, word1, false FROM edges
    ), reached AS (
        SELECT type, word, word AS other FROM ends
        UNION SELECT r.type, r.word, e.other
        FROM reached r JOIN ends e ON e.type = r.type AND e.word = r.other
    )
    FROM (SELECT type, word, count(*) FILTER (outgoing) AS out_degree,
                 count(*) FILTER (NOT outgoing) AS in_degree FROM ends GROUP BY ALL)
    JOIN (SELECT type, word, min(other) AS component FROM reached GROUP BY ALL)
    USING (type, word)"""
