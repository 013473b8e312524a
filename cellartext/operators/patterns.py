"""Join texts to the regular expressions that match them, without a full cross join.

Most patterns can only match a text that contains certain literal substrings (Cho and Rajagopalan,
2002). An equi-join on those literals finds candidate texts, and the regex is evaluated only on the
candidates. A pattern with no required literal is evaluated against every text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellartext.operators.joins import containment_join
from cellartext.operators.storing import checkpoint

# Perl-style matching: per-character case insensitivity, Unicode classes, and LF-only line endings.
_REGEX_FLAGS = "(?idU)"
# Syntax that can change the meaning of the characters after it: inline flags and other special
# groups, escapes that take arguments, and brackets inside a character class.
_COMPLEX_SYNTAX_REGEX = r"\(\?(?!:)|\\[^\WdDsSwWbB]|\[\^?\]|\[(?:\\.|[^\]\\])*+\["
# Non-literal constructs, each replaced with a dot in this order: escapes, character classes,
# groups (innermost first), and quantified tokens.
_NON_LITERAL_REGEXES = (
    r"\\.",
    r"\[[^\]]*\]",
    *[r"\([^()]*\)"] * 3,
    r"[^|]?(?:[?*+]|\{[^}]*\})",
)


def is_valid_pattern(pattern: Column) -> Column:
    """Return whether a string compiles as a regular expression."""
    compiled = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), _add_regex_flags(pattern)
    )
    return compiled.isNotNull()


def extract_required_literals(pattern: Column) -> Column:
    """Extract possibly empty literals; every match of a valid pattern contains at least one."""
    simplified = pattern
    for non_literal_regex in _NON_LITERAL_REGEXES:
        simplified = F.regexp_replace(simplified, f"(?s){non_literal_regex}", ".")

    def find_longest_literal(alternative: Column) -> Column:
        literals = F.transform(
            F.split(alternative, r"[.^$]"),
            lambda literal: F.struct(F.length(literal), literal),
        )
        return F.array_max(literals).cast("struct<length: int, run: string>")["run"]

    is_supported = ~pattern.rlike(
        f"(?s){_COMPLEX_SYNTAX_REGEX}"
    ) & ~simplified.contains("(")
    return F.transform(
        F.split(F.when(is_supported, simplified).otherwise(""), r"\|"),
        find_longest_literal,
    )


def pattern_join(
    texts_df: DataFrame, text_col: str, patterns_df: DataFrame, pattern_col: str
) -> DataFrame:
    """Return the distinct row pairs where the pattern matches anywhere in the text, ignoring case.

    Null or invalid patterns and null texts never match.
    """
    # Checkpoint first, or the optimizer might evaluate a pattern before the validity filter.
    valid_df = checkpoint(patterns_df.where(is_valid_pattern(F.col(pattern_col))))
    literals_df = valid_df.withColumn(
        "_literal", F.explode(extract_required_literals(F.col(pattern_col)))
    )
    candidates_df = containment_join(
        texts_df, _fold_case(text_col), literals_df, _fold_case("_literal")
    )
    matches_df = candidates_df.where(
        F.regexp_like(text_col, _add_regex_flags(F.col(pattern_col)))
    )
    return matches_df.drop("_literal").distinct()


def _add_regex_flags(pattern: Column) -> Column:
    return F.concat(F.lit(_REGEX_FLAGS), pattern)


def _fold_case(text_col: str) -> Column:
    """Normalize letters that match case-insensitively, including dotted and dotless i."""
    return F.translate(F.upper(F.lower(text_col)), "İ\u0307", "I")
