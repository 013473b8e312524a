"""The English Porter2 stemmer (Snowball 2.0 rules) as a single Spark expression.

Every rule is a regex replacement. The algorithm's regions are expressed as preconditions on the
text before a suffix: a suffix is in R1 if that text matches ``_IN_R1``. A space, which never
occurs in a word, marks the position of the current suffix.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_VOWEL, _OTHER = "[aeiouy]", "[^aeiouy]"
_SYLLABLE = f"{_OTHER}*+{_VOWEL}++{_OTHER}"
# R1 starts after these prefixes, even if the marked suffix begins inside one.
_PREFIXES = ("gener", "commun", "arsen")
_UP_TO_R1 = (
    f"(?>{'|'.join(_PREFIXES)}|(?!{'|'.join(map(' ?'.join, _PREFIXES))}){_SYLLABLE})"
)
_IN_R1 = f"{_UP_TO_R1}.*"
_IN_R2 = f"{_UP_TO_R1}{_SYLLABLE}.*"
_ENDS_IN_SHORT_SYLLABLE = f"(?:.*{_OTHER}{_VOWEL}[^aeiouywxY]|{_VOWEL}{_OTHER})"

# The algorithm's irregular words and their stems.
_IRREGULAR = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
_INVARIANT = ("sky", "news", "howe", "atlas", "cosmos", "bias", "andes")
_NOT_VERB_FORMS = "(?:inning|outing|canning|herring|earring|proceed|exceed|succeed)"

# Steps 0 to 1c, as (pattern, replacement): possessives, plurals, verb endings and a final y.
_INFLECTIONS = (
    ("^'", ""),
    (f"(^|{_VOWEL})y", "$1Y"),
    ("'(?:s'?)?$", ""),
    ("sses$", "ss"),
    ("^(.?)ie[ds]$", "$1ie"),
    ("ie[ds]$", "i"),
    (f"^({_OTHER}*+{_VOWEL}.*[^us])s$", "$1"),
    (f"^(?!{_NOT_VERB_FORMS}$)({_IN_R1})eed(?:ly)?$", "$1ee"),
    (
        f"^(?!{_NOT_VERB_FORMS}$|.*eed(?:ly)?$)({_OTHER}*+{_VOWEL}.*)(?:ed|ing)(?:ly)?$",
        "$1 ",
    ),
    ("(at|bl|iz) ", "$1e"),
    (r"([bdfgmnprt])\1 ", "$1"),
    (f"^(?={_UP_TO_R1} )({_ENDS_IN_SHORT_SYLLABLE}) ", "$1e"),
    (" ", ""),
    (f"(.{_OTHER})[yY]$", "$1i"),
)

# Steps 2 to 5, as (precondition, suffixes, replacement).
_SUFFIX_STEPS = (
    (
        (_IN_R1, "tional", "tion"),
        (_IN_R1, "enci", "ence"),
        (_IN_R1, "anci", "ance"),
        (_IN_R1, "abli", "able"),
        (_IN_R1, "entli", "ent"),
        (_IN_R1, "izer|ization", "ize"),
        (_IN_R1, "ational|ation|ator", "ate"),
        (_IN_R1, "alism|aliti|alli", "al"),
        (_IN_R1, "fulness|fulli", "ful"),
        (_IN_R1, "ousli|ousness", "ous"),
        (_IN_R1, "iveness|iviti", "ive"),
        (_IN_R1, "biliti|bli", "ble"),
        (f"{_IN_R1}(?<=l)", "ogi", "og"),
        (_IN_R1, "lessli", "less"),
        (f"{_IN_R1}(?<=[cdeghkmnrt])", "li", ""),
    ),
    (
        (_IN_R1, "tional", "tion"),
        (_IN_R1, "ational", "ate"),
        (_IN_R1, "alize", "al"),
        (_IN_R1, "icate|iciti|ical", "ic"),
        (_IN_R1, "ful|ness", ""),
        (_IN_R2, "ative", ""),
    ),
    (
        (
            _IN_R2,
            "al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|ism|ate|iti|ous|ive|ize",
            "",
        ),
        (f"{_IN_R2}(?<=[st])", "ion", ""),
    ),
    (
        (f"{_IN_R2}|(?!{_ENDS_IN_SHORT_SYLLABLE} ){_IN_R1}", "e", ""),
        (f"{_IN_R2}(?<=l)", "l", ""),
    ),
)


def _longest_suffix_rewrites(
    rules: Sequence[tuple[str, str, str]],
) -> Iterator[tuple[str, str]]:
    """Yield a step's rewrites. Only the longest suffix is tried, even if its precondition fails."""
    yield f"({'|'.join(suffixes for _, suffixes, _ in rules)})$", " $1"
    for precondition, suffixes, replacement in rules:
        yield f"^(?=[^ ]*+ (?:{suffixes})$)({precondition}) .*", f"$1{replacement}"
    yield " ", ""


def stem(word: Column) -> Column:
    """Stem a lowercase word. For example, "cherries" and "cherry" both become "cherri".

    This runs about fifty regex replacements per value, so apply it to a vocabulary rather than to
    every token.
    """
    suffix_rewrites = [
        pair for step in _SUFFIX_STEPS for pair in _longest_suffix_rewrites(step)
    ]
    regular_stem = word
    for pattern, replacement in (*_INFLECTIONS, *suffix_rewrites, ("Y", "y")):
        regular_stem = F.regexp_replace(regular_stem, pattern, replacement)
    result = F.when((F.length(word) <= 2) | word.isin(*_INVARIANT), word)
    for irregular_word, irregular_stem in _IRREGULAR.items():
        result = result.when(word == irregular_word, irregular_stem)
    return result.otherwise(regular_stem)
