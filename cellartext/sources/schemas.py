"""Schema definitions, as ordered mappings from column name to Spark type."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

REVIEW_SCHEMA = {
    "review_id": "bigint",
    "country": "string",
    "description": "string",
    "designation": "string",
    "points": "int",
    "price": "double",
    "province": "string",
    "region_1": "string",
    "region_2": "string",
    "taster_name": "string",
    "title": "string",
    "variety": "string",
    "winery": "string",
}
TIDIED_SCHEMA = REVIEW_SCHEMA | {"vintage": "int", "blend": "boolean", "type": "string"}
DELIVERY_SCHEMA = {"delivery_id": "bigint", "issued_at": "timestamp"}
TYPE_LIST_SCHEMA = {"variety": "string", "type": "string"}
WORD_COUNTS_SCHEMA = {"word": "string", "n": "bigint"}
TERM_COUNTS_SCHEMA = {"document": "string"} | WORD_COUNTS_SCHEMA

INPUT_SCHEMAS: Mapping[str, Schema] = {
    "wine_reviews": REVIEW_SCHEMA,
    "review_feed": DELIVERY_SCHEMA | REVIEW_SCHEMA,
    "imported_reviews": {"review_id": "bigint", "source_id": "bigint"} | REVIEW_SCHEMA,
    "review_files": {"file_id": "bigint", "content": "string"},
    "red_types": TYPE_LIST_SCHEMA,
    "white_types": TYPE_LIST_SCHEMA,
    "misc_types": TYPE_LIST_SCHEMA,
    "lookup_files": {"file_name": "string", "content": "string"},
    "manual_fixes": {
        "fix_id": "bigint",
        "fix_kind": "string",
        "old_value": "string",
        "new_value": "string",
    },
    "stop_words": {"word": "string", "lexicon": "string"},
    "lemmas": {"token": "string", "lemma": "string"},
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def require_schema(df: DataFrame, schema: Schema) -> None:
    """Raise ``ValueError`` if a declared column is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in schema.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise ValueError("Unexpected schema: " + "; ".join(mismatches))
