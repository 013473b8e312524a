"""Independent DuckDB SQL reference queries for the cleaning jobs, run on the input tables."""

from cellartext.sources.schemas import TIDIED_SCHEMA

_CP1252_CONTROL_PAIRS = [
    (bytes([byte]).decode("windows-1252", "ignore"), chr(byte))
    for byte in range(0x80, 0xA0)
]
_CP1252_SPECIAL_CHARS = "".join(special for special, _ in _CP1252_CONTROL_PAIRS)
_C1_CONTROL_CHARS = "".join(
    control for special, control in _CP1252_CONTROL_PAIRS if special
)


def repaired(column: str) -> str:
    """Build a SQL expression that reverses one round of UTF-8 misdecoded as Windows-1252."""
    characters = f"regexp_extract_all(translate({column}, '{_CP1252_SPECIAL_CHARS}', '{_C1_CONTROL_CHARS}'), '(?s).')"
    hex_codes = f"list_transform({characters}, lambda c: printf('%02x', unicode(c)))"
    return f"""
        CASE WHEN strlen({column}) > length({column}) AND unicode(list_max({characters})) < 256
             THEN coalesce(try(decode(unhex(array_to_string({hex_codes}, '')))), {column})
             ELSE {column} END"""


def _clean_column_sql(column: str) -> str:
    return f"nullif(nullif(trim({column}, ' ' || chr(9)), ''), 'NA') AS {column}"


LOOKUP = " UNION ALL ".join(
    f"SELECT '{name}' AS list_name, {_clean_column_sql('variety')}, {_clean_column_sql('type')} FROM {name}_types"
    for name in ("red", "white", "misc")
)


def build_classification_query(
    reviews_sql: str, lookup_sql: str = LOOKUP, fixes_sql: str = "FROM manual_fixes"
) -> str:
    """Build a query for the blend flag, type and rule of each variety in ``reviews_sql``."""
    boundary = r"[^\p{L}\p{M}\p{Nd}_]"
    keyword_cases = " ".join(
        f"WHEN regexp_matches(' ' || lower(variety) || ' ', '{boundary}{word}{boundary}') THEN '{word}'"
        for word in (
            "red",
            "champagne",
            "sherry",
            "prosecco",
            "sparkling",
            "madeira",
            "port",
        )
    )
    return f"""
    WITH grapes AS (SELECT variety AS grape, type FROM ({lookup_sql}) WHERE type IN ('red', 'white'))
    SELECT variety,
           (contains(variety, '-') OR contains(lower(variety), 'blend'))
               AND NOT contains(variety, 'Thurgau') AS blend,
           coalesce(by_override, by_keyword, by_name, by_part) AS type,
           CASE WHEN by_override IS NOT NULL THEN 'override'
                WHEN by_keyword IS NOT NULL THEN 'keyword'
                WHEN by_name IS NOT NULL THEN 'exact'
                WHEN by_part IS NOT NULL THEN 'contains' ELSE 'none' END AS rule
    FROM (
        SELECT variety,
               CASE WHEN variety = 'Apple' THEN 'apple ice wine'
                    ELSE (SELECT arg_max(new_value, fix_id) FROM ({fixes_sql})
                          WHERE fix_kind = 'type' AND old_value = variety) END AS by_override,
               CASE WHEN contains(lower(variety), 'white') THEN 'white'
                    {keyword_cases} END AS by_keyword,
               (SELECT min(type) FROM grapes WHERE grape = variety) AS by_name,
               (SELECT min(type) FROM grapes
                WHERE contains(lower(variety), lower(grape))) AS by_part
        FROM (SELECT DISTINCT variety FROM ({reviews_sql}) WHERE variety IS NOT NULL)
    )"""


_VINTAGE_EXPR = "try_cast(regexp_extract(title, '[12|][0-9]{3}') AS INTEGER)"
_FIXED_TASTER_EXPR = """coalesce((SELECT arg_max(new_value, fix_id) FROM manual_fixes
    WHERE fix_kind = 'taster' AND contains(taster_name, old_value)), taster_name)"""
_REPAIR_EXPRS = ", ".join(
    f"{repaired(column)} AS {column}"
    for column in "description designation province region_1 region_2 title winery".split()
)


def tidied(reviews_sql: str) -> str:
    """Build a query that cleans the reviews returned by ``reviews_sql``."""
    return f"""
    SELECT r.* REPLACE ({_REPAIR_EXPRS}, {_FIXED_TASTER_EXPR} AS taster_name),
           {_VINTAGE_EXPR} AS vintage, blend, type
    FROM ({reviews_sql}) r LEFT JOIN ({build_classification_query(reviews_sql)}) c ON r.variety = c.variety"""


VARIETY_CLASSES = build_classification_query("FROM wine_reviews")
TIDIED_REVIEWS = tidied("FROM wine_reviews")
VINTAGES = f"SELECT review_id, {_VINTAGE_EXPR} AS vintage FROM wine_reviews"
REPAIRED_TEXT = f"SELECT review_id, {_REPAIR_EXPRS} FROM wine_reviews"
_REVIEWS_PER_VARIETY = (
    "SELECT variety, count(*) AS n_reviews FROM wine_reviews GROUP BY ALL"
)

TYPE_LEVELS = f"""
    SELECT list_name, type,
           (row_number() OVER (PARTITION BY list_name ORDER BY type))::INTEGER AS level_no,
           n, type IN ('red', 'white', 'NA') AS allowed
    FROM (SELECT list_name, coalesce(type, 'NA') AS type, count(*) AS n
          FROM ({LOOKUP}) GROUP BY ALL)"""

LOOKUP_CONFLICTS = f"""
    SELECT variety, n_red, n_white, n - n_red - n_white AS n_other,
           n_red > 0 AND n_white > 0 AS conflict,
           CASE WHEN n_red > 0 THEN 'red' WHEN n_white > 0 THEN 'white' END AS winner
    FROM (SELECT variety, count(*) AS n, count(*) FILTER (type = 'red') AS n_red,
                 count(*) FILTER (type = 'white') AS n_white
          FROM ({LOOKUP}) WHERE variety IS NOT NULL GROUP BY variety)
    WHERE n > 1"""

_CLASSES_AFTER_REPAIR = build_classification_query(
    f"SELECT {repaired('variety')} AS variety FROM wine_reviews",
    f"SELECT {repaired('variety')} AS variety, type FROM ({LOOKUP})",
    f"SELECT * REPLACE ({repaired('old_value')} AS old_value) FROM manual_fixes",
)
TYPES_BEFORE_AND_AFTER_REPAIR = f"""
    SELECT b.variety, b.repaired, b.type AS type_before, a.type AS type_after,
           a.type IS DISTINCT FROM b.type AS changed
    FROM (SELECT *, {repaired("variety")} AS repaired FROM ({VARIETY_CLASSES})) b
    JOIN ({_CLASSES_AFTER_REPAIR}) a ON a.variety = b.repaired"""

_LEAKED_ENTRY = (
    f"SELECT 'misc', 'na', 'red' AS type FROM ({LOOKUP}) l WHERE l.type IS NULL"
)
_LEAKED_CLASSES = build_classification_query(
    "FROM wine_reviews", f"{LOOKUP} UNION ALL {_LEAKED_ENTRY}"
)
LEAKED_TYPES = f"""
    FROM (
        SELECT v.variety, c.type,
               if(v.variety IS NULL, (SELECT min(type) FROM ({_LEAKED_ENTRY})), l.type)
                   AS leaked_type,
               n_reviews
        FROM ({_REVIEWS_PER_VARIETY}) v
        LEFT JOIN ({VARIETY_CLASSES}) c ON c.variety = v.variety
        LEFT JOIN ({_LEAKED_CLASSES}) l ON l.variety = v.variety
    ) WHERE type IS DISTINCT FROM leaked_type"""

UNCLASSIFIED_VARIETIES = f"""
    SELECT variety, {repaired("variety")} AS variety_fix, n_reviews
    FROM ({VARIETY_CLASSES}) JOIN ({_REVIEWS_PER_VARIETY}) USING (variety) WHERE type IS NULL"""

GRAPES_IN_VARIETIES = f"""
    SELECT DISTINCT v.variety, g.variety AS grape, g.type AS grape_type, n_reviews
    FROM ({_REVIEWS_PER_VARIETY}) v
    JOIN ({LOOKUP}) g ON contains(lower(v.variety), lower(g.variety))
    WHERE g.type IN ('red', 'white')"""

FIXED_TASTER_NAMES = f"""
    SELECT review_id, agreed AS taster_name, agreed IS DISTINCT FROM spelt AS changed
    FROM (SELECT review_id, taster_name AS spelt, {_FIXED_TASTER_EXPR} AS agreed FROM wine_reviews)"""

VARIETY_NAME_CORRECTIONS = f"""
    SELECT DISTINCT ON (original) * FROM (
        SELECT variety AS original, {repaired("variety")} AS fixed_name, false AS manual
        FROM wine_reviews WHERE fixed_name <> variety
        UNION ALL
        SELECT old_value, arg_max(new_value, fix_id), true
        FROM manual_fixes WHERE fix_kind = 'variety' GROUP BY old_value
    ) ORDER BY manual DESC"""

TIDIED_REVIEWS_WITH_FIXED_NAMES = f"""
    SELECT t.* REPLACE (
        coalesce(t.blend, false) AS blend,
        coalesce(fixed_name, t.variety) AS variety,
        coalesce((SELECT arg_max(new_value, fix_id) FROM manual_fixes
                  WHERE fix_kind = 'taster' AND old_value = w.taster_name),
                 w.taster_name) AS taster_name)
    FROM ({TIDIED_REVIEWS}) t JOIN wine_reviews w ON w.review_id = t.review_id
    LEFT JOIN ({VARIETY_NAME_CORRECTIONS}) ON original = t.variety"""

NULL_COUNTS = f"""
    SELECT column_name, n_null, (SELECT count(*) FROM wine_reviews) AS n_rows
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM ({TIDIED_REVIEWS}))
    UNPIVOT (n_null FOR column_name IN (COLUMNS(*)))"""

_TEXT_COLUMNS = [name for name, dtype in TIDIED_SCHEMA.items() if dtype == "string"]
REIMPORTED_REVIEWS = f"""
    SELECT row_number() OVER (ORDER BY review_id) AS id,
           * EXCLUDE (review_id) REPLACE ({", ".join(map(_clean_column_sql, _TEXT_COLUMNS))})
    FROM ({TIDIED_REVIEWS})"""
