"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII whitespace characters, and a pattern for the words that they delimit.
WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z only, so the result is independent of locale and Unicode version."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def find_all(text: Column, pattern: str) -> Column:
    """Return an array of all matches of a regex."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Count the matches of a regex."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def digest(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256, a safe join key at any corpus size."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def record(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def nested_literal(value: Any, data_type: str) -> Column:
    """Encode nested lists and dicts of any size as a single literal."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression for every element of a higher-order function that references
    it, and may inline a named column there. That would make per-word processing quadratic.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing any with the same name."""
    unpacked = F.inline(F.array(struct_col))
    return df.drop(*df.select(unpacked).columns).select("*", unpacked)
