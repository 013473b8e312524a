"""Test data helpers for the corpus tests. All text generated here is synthetic."""

import random
from itertools import product

import duckdb

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
_SYLLABLES = "ba do fi gu ke lo mi nu pa re si tö".split()
_WORDS = [
    "".join(parts) for count in (2, 3) for parts in product(_SYLLABLES, repeat=count)
]


def words(seed, count):
    return random.Random(seed).choices(_WORDS, k=count)


def make_prose(seed, count=60):
    return " ".join(words(seed, count)).capitalize() + "."


def documents(spark, texts):
    """Create a documents DataFrame, using each text's list index as its ``doc_id``."""
    return frame(spark, list(enumerate(texts)), DOCUMENTS_SCHEMA)


def add_conflicting_columns(df, *names):
    """Add the named columns, plus others with collision-prone names or edge-case types."""
    conflicting_exprs = (
        f"'theirs' AS `{name}`" for name in (*names, "a.b", "row", "key")
    )
    return df.selectExpr("*", "map(1, 2) AS pairs", *conflicting_exprs)


def connect(data_dir):
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark", "conversations", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection
