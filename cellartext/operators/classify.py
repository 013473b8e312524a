"""Classify grape varieties by wine type.

The rules run on the distinct variety names, never on the reviews, so their cost is independent of
review volume and data skew.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellartext.functions.encoding import repair_text
from cellartext.functions.wine import is_blend, keyword_type
from cellartext.operators.joins import containment_join
from cellartext.operators.patterns import is_valid_pattern, pattern_join
from cellartext.operators.type_lists import COLOURS, get_typed_grapes


@dataclass(frozen=True)
class Rules:
    """Manually maintained reference data for cleaning: the grape lookup and the manual fixes."""

    lookup: DataFrame
    manual_fixes: DataFrame

    def fixes(self, kind: str) -> DataFrame:
        """Return the manual fixes of one kind: "type", "variety" or "taster"."""
        return self.manual_fixes.where(F.col("fix_kind") == kind).drop("fix_kind")

    def with_entries(self, entries: DataFrame) -> "Rules":
        """Return a copy with extra ``variety`` and ``type`` entries appended to the lookup."""
        return replace(
            self, lookup=self.lookup.unionByName(entries, allowMissingColumns=True)
        )

    def repaired(self) -> "Rules":
        """Return a copy with encoding repair applied to the names that the rules match on."""
        return Rules(
            self.lookup.withColumn("variety", repair_text("variety")),
            self.manual_fixes.withColumn("old_value", repair_text("old_value")),
        )


def distinct_varieties(reviews: DataFrame) -> DataFrame:
    """Return the distinct non-null varieties with their review counts in ``n_reviews``."""
    non_null = reviews.where(F.col("variety").isNotNull())
    return non_null.groupBy("variety").agg(F.count("*").alias("n_reviews"))


def classify(varieties: DataFrame, rules: Rules, column: str = "variety") -> DataFrame:
    """Add ``blend``, ``type`` and the matched ``rule`` to distinct rows with non-null names.

    Rules apply in order of precedence: a manual override, a keyword in the name, an exact lookup
    match, then a case-insensitive substring lookup match. Red takes precedence over white.
    """
    name = F.col(column)
    overrides = rules.fixes("type").select(
        F.col("old_value").alias("grape"),
        F.col("new_value").alias("grape_type"),
        "fix_id",
    )
    entries = get_typed_grapes(rules.lookup).unionByName(
        overrides, allowMissingColumns=True
    )
    # An exact match is also a substring match, so one join covers all three kinds of entry.
    matches = containment_join(
        varieties, F.lower(name), entries, F.lower("grape"), keep_all=True
    )

    is_exact = F.col("grape") == name
    is_lookup = F.col("fix_id").isNull()
    latest_fix = F.max_by("grape_type", F.when(is_exact, F.col("fix_id")))
    rule_exprs = {
        "override": F.when(name == "Apple", "apple ice wine").otherwise(latest_fix),
        "keyword": keyword_type(name),
        "exact": F.min(F.when(is_lookup & is_exact, F.col("grape_type"))),
        "contains": F.min(F.when(is_lookup, F.col("grape_type"))),
    }
    rule_results = matches.groupBy(*varieties.columns).agg(
        *(expr.alias(rule) for rule, expr in rule_exprs.items())
    )
    matched = F.coalesce(
        *(F.when(F.isnotnull(rule), rule) for rule in rule_exprs), F.lit("none")
    )
    return rule_results.select(
        *varieties.columns,
        is_blend(name).alias("blend"),
        F.coalesce(*rule_exprs).alias("type"),
        matched.alias("rule"),
    )


def classify_by_pattern(varieties: DataFrame, rules: Rules) -> DataFrame:
    """Like :func:`classify`, but the last rule treats the lookup's grapes as regular expressions.

    ``n_red`` and ``n_white`` count the distinct matching patterns, regardless of which rule
    applies. ``literal_type`` is the type assigned by :func:`classify`.
    """
    matches = pattern_join(
        varieties, "variety", get_typed_grapes(rules.lookup), "grape"
    )
    counts = {
        f"n_{colour}": F.count_if(F.col("grape_type") == colour) for colour in COLOURS
    }
    match_stats = matches.groupBy("variety").agg(
        F.min("grape_type").alias("matched"),
        *(n.alias(name) for name, n in counts.items()),
    )
    is_resolved = ~F.col("rule").isin("contains", "none")
    fallback_rule = F.when(F.col("matched").isNull(), "none").otherwise("contains")
    return (
        classify(varieties, rules)
        .join(match_stats, "variety", "left")
        .select(
            "variety",
            F.when(is_resolved, F.col("type"))
            .otherwise(F.col("matched"))
            .alias("type"),
            F.when(is_resolved, F.col("rule")).otherwise(fallback_rule).alias("rule"),
            *(F.zeroifnull(name).alias(name) for name in counts),
            F.col("type").alias("literal_type"),
        )
    )


def invalid_patterns(lookup: DataFrame) -> DataFrame:
    """Return each red or white ``grape`` that is not a valid regex, with its ``grape_type``."""
    return get_typed_grapes(lookup).distinct().where(~is_valid_pattern(F.col("grape")))


def find_contained_grapes(varieties: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join each variety to every ``grape`` its name contains (ignoring case) and its type."""
    grapes = get_typed_grapes(lookup).distinct()
    return containment_join(varieties, F.lower("variety"), grapes, F.lower("grape"))


def compare_with_repaired(varieties: DataFrame, rules: Rules) -> DataFrame:
    """Compare each variety's type before and after encoding repair of both varieties and rules."""
    before = classify(varieties, rules).select(
        "variety",
        repair_text("variety").alias("repaired"),
        F.col("type").alias("type_before"),
    )
    changed = ~F.col("type").eqNullSafe(F.col("type_before"))
    return classify(before, rules.repaired(), "repaired").select(
        *before.columns, F.col("type").alias("type_after"), changed.alias("changed")
    )


def find_untyped_entry_false_positives(reviews: DataFrame, rules: Rules) -> DataFrame:
    """Find varieties misclassified as red if untyped lookup entries acted as a red grape "NA".

    That bug would affect the null variety, and every name containing "na" that is not resolved by
    a rule with higher precedence than the substring rule.
    """
    null_variety = reviews.where(F.col("variety").isNull()).groupBy("variety")
    classified = classify(distinct_varieties(reviews), rules).unionByName(
        null_variety.agg(F.count("*").alias("n_reviews")), allowMissingColumns=True
    )
    is_unresolved = F.col("rule").isin("contains", "none") & ~F.col("type").eqNullSafe(
        "red"
    )
    is_affected = F.col("variety").isNull() | (
        is_unresolved & F.lower("variety").contains("na")
    )
    n_untyped_entries = rules.lookup.agg(F.count_if(F.col("type").isNull())).scalar()
    return classified.where(is_affected & (n_untyped_entries > 0)).select(
        "variety", "type", F.lit("red").alias("leaked_type"), "n_reviews"
    )
