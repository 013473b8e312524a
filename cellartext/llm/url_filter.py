"""Allow or block URLs using host and path rules.

The rules are stored in a sorted digest array (:mod:`cellartext.llm.digest_array`). Each URL is
expanded into the few rule keys that could match it, and these are looked up map-side. Pages are
never shuffled, however many belong to one host.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellartext.llm.arrays import readable
from cellartext.llm.columns import (
    nested_literal,
    lower_ascii,
    null_to_empty,
    record,
    with_struct_fields,
)
from cellartext.llm.digest_array import DigestArray
from cellartext.operators.storing import checkpoint

# A rule's shape is its host label count and path length. Shapes are embedded in the query plan.
MAX_SHAPES = 100_000
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching ``rule`` and a ``verdict``.

    A ``(host, path, verdict)`` rule matches its host and all subdomains if its path is a prefix of
    the URL's path. The longest match wins, and ``block`` wins ties. If no rule matches, the URL is
    retried after browser-style normalisation: credentials, port and trailing dot are removed, and an
    empty path becomes ``/``. This fallback only sets the verdict, which is otherwise ``default``.

    A URL that is null, empty or missing ``://`` has an empty host and path and matches no rule. Rows
    are evaluated independently and long URLs are not truncated. Other columns are preserved unless
    an output column replaces them, and empty input produces empty output. A rule with a null path
    matches all paths. Duplicate rules count once. Rules are ignored if they have no host, a path
    that doesn't start with ``/``, or a verdict other than ``allow`` or ``block``.
    """
    valid_rules = checkpoint(_filter_valid_rules(rules))
    rules_by_key = valid_rules.groupBy(F.concat("host", "path").alias("entry"))
    index = DigestArray.build(rules_by_key.agg(F.max("verdict").alias("value")))
    shapes = _collect_rule_shapes(valid_rules)

    host, path = (
        F.regexp_extract(readable("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    parsed = with_struct_fields(pages, record(host=lower_ascii(host), path=path))
    raw_keys = _build_candidate_rule_keys(F.col("host"), F.col("path"), shapes)
    normalised_host = F.regexp_replace(
        F.substring_index("host", "@", -1), r"\.?(:\d*)?$", ""
    )
    normalised_keys = _build_candidate_rule_keys(
        normalised_host, F.expr("if(path = '', '/', path)"), shapes
    )
    with_matches = index.lookup(
        parsed, F.array_union(raw_keys, normalised_keys), "rule"
    )

    def find_longest_match(keys: Column) -> Column:
        matches = F.filter("rule", lambda hit: F.array_contains(keys, hit["entry"]))
        return F.array_max(F.transform(matches, _to_ranked_match))

    best_match = find_longest_match(raw_keys)
    verdict = F.coalesce(
        best_match["verdict"],
        find_longest_match(normalised_keys)["verdict"],
        F.lit(default),
    )
    return with_matches.withColumns({"rule": best_match["rule"], "verdict": verdict})


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    normalised = rules.select(
        lower_ascii(F.col("host")), null_to_empty("path"), "verdict"
    )
    return normalised.toDF("host", "path", "verdict").where(
        "host RLIKE '^[^/]+$' AND left(path, 1) IN ('', '/') AND verdict IN ('allow', 'block')"
    )


def _to_ranked_match(hit: Column) -> Column:
    return record(
        length=F.length(hit["entry"]), verdict=hit["value"], rule=hit["entry"]
    )


def _collect_rule_shapes(rules: DataFrame) -> Column:
    shape_columns = F.size(F.split("host", r"\.")).alias("n_labels"), F.length(
        "path"
    ).alias("n_chars")
    shapes = rules.select(*shape_columns).distinct().take(MAX_SHAPES + 1)
    if len(shapes) > MAX_SHAPES:
        raise ValueError(
            f"The rules have over {MAX_SHAPES} combinations of host depth and length."
        )
    return nested_literal(
        [row.asDict() for row in shapes], "array<struct<n_labels: int, n_chars: int>>"
    )


def _build_candidate_rule_keys(host: Column, path: Column, shapes: Column) -> Column:
    """For each shape, build the only rule key of that shape that could match the host and path."""

    def build_key(shape: Column) -> Column:
        domain = F.call_function(
            "substring_index", host, F.lit("."), -shape["n_labels"]
        )
        return F.concat(domain, F.left(path, shape["n_chars"]))

    applicable_shapes = F.filter(
        shapes, lambda shape: shape["n_chars"] <= F.octet_length(path)
    )
    return F.array_distinct(F.transform(applicable_shapes, build_key))
