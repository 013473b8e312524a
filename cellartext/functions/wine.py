"""Wine attributes derived from the title or variety name alone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wine types matched as whole words in a variety name, in priority order. "white" takes precedence
# over all of them and also matches as a substring.
TYPE_KEYWORDS = (
    "red",
    "champagne",
    "sherry",
    "prosecco",
    "sparkling",
    "madeira",
    "port",
)

_NON_WORD_CHAR = r"[^\p{L}\p{M}\p{Nd}_]"


def vintage(title: Column | str) -> Column:
    """Extract the first four-digit number starting with 1 or 2 from a title, with no range check.

    A pipe followed by three digits also matches, and yields a null vintage if it comes first.
    """
    return F.regexp_extract(title, "[12|][0-9]{3}", 0).try_cast("int")


def is_blend(variety: Column) -> Column:
    """Whether a name joins grapes with a hyphen or says "blend". Müller-Thurgau is one grape."""
    has_blend_marker = variety.contains("-") | F.lower(variety).contains("blend")
    return has_blend_marker & ~variety.contains("Thurgau")


def keyword_type(variety: Column | str) -> Column:
    """Return the wine type keyword in a variety name (case-insensitive), or null if it has none."""
    name = F.lower(variety)
    result = F.when(name.contains("white"), "white")
    for word in TYPE_KEYWORDS:
        result = result.when(
            name.rlike(rf"(?:\A|{_NON_WORD_CHAR}){word}(?:\z|{_NON_WORD_CHAR})"), word
        )
    return result
