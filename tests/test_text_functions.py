"""Tests for tokenization, stemming, encoding repair and wine name rules. All mojibake is synthetic."""

import itertools
import random

import pytest

from cellartext.functions import encoding, wine
from cellartext.functions.stemming import stem
from cellartext.functions.text import make_bigrams, has_digit, tokens
from cellartext.operators.charsets import detect_charsets
from tests import brute_force
from tests.brute_force import damage
from tests.support import evaluate_expression, frame


def check(spark, expression, expected):
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, expected)))
        == expected
    )


def random_texts(fragments, count, length_bound):
    rng = random.Random(1)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(length_bound)))
        for _ in range(count)
    ]


def test_tokens_keep_single_inner_apostrophes_and_dots(spark):
    expected = {
        "It's 13.5% full-bodied.": ["it's", "13.5", "full", "bodied"],
        "a..b 'c' d’e\xa0f_g\nh": ["a", "b", "c", "d’e", "f_g", "h"],
        "CRE\u0301ME ΟΔΟΣ 山の雫🍷": ["cre\u0301me", "οδος", "山の雫"],
        " -- ": [],
        None: None,
    }
    check(spark, tokens, expected)


def test_tokens_match_brute_force_on_random_and_very_long_texts(spark):
    texts = random_texts("aZ9_'’.-, \né\u0301٣²İ𝐀", 2000, 12) + [
        "a." * 200_000,
        "ab " * 200_000,
    ]
    assert evaluate_expression(spark, tokens, texts) == [
        brute_force.tokenize(text) for text in texts
    ]


def test_has_digit_matches_only_unicode_decimal_digits(spark):
    check(
        spark, has_digit, {"a1": True, "٣": True, "７": True, "½": False, "oak": False}
    )


def test_bigrams_overlap_and_require_two_tokens(spark):
    expected = {"a a b": [("a", "a"), ("a", "b")], "a": [], "": [], None: None}
    check(spark, lambda text: make_bigrams(tokens(text)), expected)


def test_stem_matches_known_examples(spark):
    known_stems = """cherries:cherri cherry:cherri grapes:grape ties:tie gas:gas gaps:gap kiwis:kiwi
        hopping:hop hoping:hope luxuriated:luxuri agreed:agre feed:feed say:say by:by skies:sky
        news:news innings:inning proceeded:proceed generously:generous communication:communic
        consolatory:consolatori conspiracy:conspiraci constable:constabl knackeries:knackeri
        knightly:knight kneeling:kneel consolidating:consolid grower's:grower controlling:control"""
    check(spark, stem, dict(pair.split(":") for pair in known_stems.split()))


def test_stem_matches_reference_porter2(spark, sql):
    prefixes = [
        "",
        "'",
        *"a y b ay yy hop tr agr sens gener commun arsen conform analog édit".split(),
    ]
    suffixes = """e l ll y s 's ss us ies ied eed ed ing ly at bl iz tt tional ational enci anci abli
        ent izer ization ation ator alism ality al ful ness ous ive ivity bility logy less alize
        icate icity ical ative ance ence er ic able ible ant ement ment ism ate ity ize sion ’s
    """.split()
    generated_words = map(
        "".join, itertools.product(prefixes, ["", *suffixes], suffixes)
    )
    words = [
        *generated_words,
        *sql("SELECT token FROM lemmas")["token"],
        *random_texts("aeylsdingt'", 5000, 9),
    ]
    check(spark, stem, {word: brute_force.porter2(word) for word in words})


def test_repair_reverses_one_layer_of_whole_value_mojibake(spark):
    clean_texts = ["Cuvée", "Žilavka", "weiß", "日本", "🍷", "it’s", "č”"]
    unchanged_texts = [
        *clean_texts,
        "plain",
        "",
        None,
        damage("Gewürz") + "’s",
        "Ã",
        "í\xa0\x80",
        "à\x80\x80",
    ]
    expected = {text: text for text in unchanged_texts} | {
        damage(text): text for text in clean_texts
    }
    check(spark, encoding.repair_text, expected | {damage(damage("é")): damage("é")})


@pytest.fixture(scope="module")
def mixed_texts():
    fragments = [
        *"a é’Ã©€\x80\x9dâðí¼",
        *map(damage, "é’🍷č"),
        damage(damage("é")),
        damage(damage("’")),
    ]
    return random_texts(fragments, 4000, 6) + [damage("é a") * 20_000]


def test_repair_matches_brute_force(spark, mixed_texts):
    check(
        spark,
        encoding.repair_text,
        {text: brute_force.repair(text) for text in mixed_texts},
    )


def test_fragment_repair_matches_brute_force_and_prefilter_has_no_false_negatives(
    spark, mixed_texts
):
    expected = {text: brute_force.repair_fragments(text) for text in mixed_texts}
    check(spark, encoding.repair_fragments, expected | {None: (None, 0)})
    assert all(
        evaluate_expression(
            spark, encoding.may_be_damaged, [t for t in expected if expected[t][1]]
        )
    )


def test_detected_charset_repairs_its_column(spark):
    clean_texts = [
        "Cuvée’s crème — Žilavka",
        "weiß čaj ąę",
        "сухое вино",
        "山の雫",
        "plain",
    ]
    charsets = [
        "windows-1252",
        "ISO-8859-2",
        "windows-1251",
        "KOI8-R",
        "macintosh",
        "IBM437",
    ]
    columns = [f"c{i}" for i in range(len(charsets))]
    rows = [
        (*(damage(text, charset) for charset in charsets), text, "ascii", None)
        for text in clean_texts
    ]
    df = frame(
        spark, rows, dict.fromkeys([*columns, "sound", "plain", "empty"], "string")
    )

    detected = {
        row.column_name: row for row in detect_charsets(df, df.columns).collect()
    }
    assert [detected[column].charset for column in df.columns] == [
        *charsets,
        *["UTF-8"] * 3,
    ]
    assert all(
        detected[column].confidence == 1 and detected[column].margin > 0
        for column in columns
    )
    repaired_df = df.select(
        *(encoding.repair_text(c, detected[c].charset) for c in columns)
    )
    assert [set(row) for row in repaired_df.collect()] == [
        {text} for text in clean_texts
    ]


def test_confidence_is_split_among_tied_charsets_with_different_repairs(spark):
    # Synthetic mojibake: repairs to "CuvÊe" under windows-1250 (alias cp1250) and "Cuvée" under ISO-8859-2.
    df = frame(spark, [("CuvĂŠe",)], "text string")
    for other_charset, confidence in (("cp1250", 1), ("ISO-8859-2", 0.5)):
        detected = detect_charsets(
            df, ["text"], ["windows-1250", other_charset]
        ).first()
        assert (detected.confidence, detected.margin) == (confidence, 0)


def test_vintage_extracts_first_match_without_range_check(spark):
    expected = {
        "Foo 2012 Red": 2012,
        "Lot 12345": 1234,
        "Est. 1850 Foo 2012": 1850,
        "3012": None,
    }
    unmatched = ["Foo |999 2012", "Bar NV", "2٠١٢", None]
    check(spark, wine.vintage, expected | dict.fromkeys(unmatched))


def test_blend_flag(spark):
    expected = {
        "Cabernet-Syrah": True,
        "Red BLEND": True,
        "Müller-Thurgau": False,
        "Müller-thurgau": True,
    }
    check(spark, wine.is_blend, expected | {"Syrah": False, None: None})


def test_keywords_match_whole_words_except_white(spark):
    expected = {
        "Whitehall Red": "white",
        "Portuguese RED": "red",
        "Port-Sherry": "sherry",
        "Port": "port",
    }
    unmatched = ["Portuguese", "red2", "_red", "éred", "red\u0301", "𝐀red", ""]
    check(spark, wine.keyword_type, expected | dict.fromkeys(unmatched))
