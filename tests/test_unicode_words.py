"""Tests for Unicode word segmentation: fixed cases and invariants that hold for all reviews."""

import regex

from cellartext.functions.unicode_words import unicode_words
from cellartext.plans import cleaning_sql, words
from tests.support import evaluate_expression, with_both_datasets, to_pandas

CASES = {
    "It's 6,000 full-bodied no.5": "it's 6,000 full bodied no 5",
    "l’eau 13.5% 3;4 1990s e.g.": "l’eau 13.5 3;4 1990s e.g",
    "snake_case 'quoted' ___ ½": "snake_case quoted",
    "CUVE\u0301E spa\u00adrk\u200dling हिन्दी": "cuve\u0301e spa\u00adrk\u200dling हिन्दी",
    'ΟΙΝΟΣ İZMİR I צה"ל': 'οινος i\u0307zmi\u0307r i צה"ל',
    "我们喜欢中国的葡萄酒。": "我们 喜欢 中国 的 葡萄酒",
    "このワインは果実の香りが強い": "この ワイン は 果実 の 香り が 強い",
    "ไวน์แดงรสชาติดี": "ไวน์ แดง รสชาติ ดี",
    "a\r\nb\tc\u00a0d": "a b c d",
    "... 🍷 —": "",
    "": "",
}


def split(spark, texts):
    return evaluate_expression(spark, lambda text: unicode_words(spark, text), texts)


def test_segments_words_in_multiple_scripts(spark):
    actual = [
        " ".join(word for _, word in tokens) for tokens in split(spark, list(CASES))
    ]
    assert actual == list(CASES.values())


def test_start_offsets_count_code_points_of_lowercased_text(spark):
    short_tokens, null_tokens, long_tokens = split(
        spark, ["🍷İ 𝒜b c", None, "🍷 oak " * 50_000]
    )
    assert short_tokens == [(2, "i\u0307"), (5, "𝒜b"), (8, "c")] and null_tokens is None
    assert len(long_tokens) == 50_000 and long_tokens[-1] == (6 * 50_000 - 3, "oak")


def test_sql_function_is_unaffected_by_turkish_default_locale(spark):
    locale = spark._jvm.java.util.Locale
    other_session = spark.newSession()
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        unicode_words(other_session, "text")
        assert other_session.sql("SELECT unicode_words('PINOT')").first()[0] == [
            (1, "pinot")
        ]
    finally:
        locale.setDefault(original_locale)


@with_both_datasets
def test_tokens_cover_every_letter_and_digit_once_without_python_udfs(
    spark, data_dir, sql
):
    tokens_df = words.unicode_review_tokens(spark, data_dir)
    assert "Python" not in tokens_df._jdf.queryExecution().executedPlan().toString()
    texts = (
        sql(cleaning_sql.REPAIRED_TEXT).set_index("review_id")["description"].dropna()
    )
    remaining_chars = {
        review_id: list(text.lower()) for review_id, text in texts.items()
    }
    for review_id, start, word in to_pandas(tokens_df).itertuples(index=False):
        span = slice(start - 1, start - 1 + len(word))
        assert "".join(remaining_chars[review_id][span]) == word
        remaining_chars[review_id][span] = "\0" * len(word)
    assert not any(
        regex.search(r"[\p{L}\p{Nd}]", "".join(chars))
        for chars in remaining_chars.values()
    )
