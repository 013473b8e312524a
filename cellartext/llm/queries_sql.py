"""DuckDB reference queries for the parts of the corpus jobs that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_STRIPPED_LINE = r"regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g')"


def _lower_ascii_sql(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


BASE_PHRASE_POSITIONS = rf"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(
            {_lower_ascii_sql("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words FROM documents
    ), placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split
    ), labelled AS (
        SELECT doc_id, place, CASE
            WHEN [word, lead(word) OVER w] = ['cc', 'by'] THEN 'cc-by'
            WHEN [word, lead(word) OVER w, lead(word, 2) OVER w] = ['general', 'public', 'license']
                THEN 'gpl'
            WHEN [word, lead(word) OVER w, lead(word, 2) OVER w] = ['all', 'rights', 'reserved']
                THEN 'reserved'
        END AS label FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    )
    SELECT doc_id, count(place) AS n_words, count(label) AS n_base,
           min(place) FILTER (label IS NOT NULL) AS first_word,
           max(place) FILTER (label IS NOT NULL) AS last_word,
           coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM split LEFT JOIN labelled USING (doc_id) GROUP BY doc_id"""

BASE_QUALITY_MEASURES = f"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS whole,
               regexp_extract_all(whole, '{_WORD_PATTERN}') AS words,
               [line FOR line IN string_split(whole, chr(10))
                IF regexp_matches(line, '{_WORD_PATTERN}')] AS lines
        FROM documents
    ), windows AS (
        SELECT doc_id, place, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
        ) AS five
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
              FROM split)
    ), repeated AS (
        SELECT doc_id, place FROM windows WHERE len(five) = 5
        QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
    ), covered AS (
        SELECT doc_id, count(DISTINCT place) AS n
        FROM (SELECT doc_id, unnest(range(place, place + 5)) AS place FROM repeated) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words,
           coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM split LEFT JOIN covered USING (doc_id)"""

SIZES_BY_SOURCE = f"""
    SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
    FROM (SELECT *, len(regexp_extract_all(coalesce(text, ''), '{_WORD_PATTERN}')) AS size
          FROM documents)"""

URL_RULE_MATCHES = f"""
    WITH parsed AS (
        SELECT page_id, {_lower_ascii_sql("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    ), rules(domain, prefix) AS (
        VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
    )
    SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
    FROM parsed LEFT JOIN rules
        ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    GROUP BY ALL"""

# Exact only if turn numbers are unique within a conversation; the order of ties is unspecified.
CONVERSATION_DIGESTS = r"""
    SELECT conv_id, n_turns, sha256(all_turns) AS turns_sha256,
        length(loss) AS loss_chars, sha256(loss) AS loss_sha256,
        length(all_turns) + n_turns * (length('<turn><text></turn>') - 1)
            + len(regexp_extract_all(all_turns, '<\\*(/?turn|text)>')) AS formatted_chars
    FROM (
        SELECT conv_id, count(*) AS n_turns,
            string_agg(concat(role, chr(10), text, chr(10)), '' ORDER BY turn, role) AS all_turns,
            coalesce(string_agg(text, '' ORDER BY turn) FILTER (role = 'assistant'), '') AS loss
        FROM conversations GROUP BY conv_id
    )"""

BOILERPLATE_LOSSES = f"""
    WITH split AS (
        SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
    ), keyed AS (
        SELECT *, {_lower_ascii_sql(_STRIPPED_LINE)} AS key
        FROM (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number
              FROM split)
    ), owners AS (
        SELECT key, max(doc_id) AS owner FROM keyed WHERE length(key) >= 40
        GROUP BY key HAVING count(DISTINCT doc_id) >= 5
    )
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (owner != doc_id) AS n_dropped,
        sha256(coalesce(
            string_agg(line, chr(10) ORDER BY number) FILTER (coalesce(owner, doc_id) = doc_id), ''
        )) AS kept_sha256
    FROM keyed LEFT JOIN owners USING (key) GROUP BY doc_id"""
