"""Word and bigram extraction from reviews, and stop word lists."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellartext.functions.stemming import stem
from cellartext.functions.text import Splitter, make_bigrams, has_digit, tokens
from cellartext.operators.joins import lookup_join
from cellartext.operators.storing import Stored, materialize

# Wine-specific stop words that each stop list adds to the standard ones.
FILLER_WORDS = {
    "short": "wine bottle".split(),
    "long": """
        wine bottle aromas aroma flavors finish palate drink nose notes offers hint slightly
        character mouth note mouthfeel touch texture flavor color structure delicious makes scents
        pair glass
    """.split(),
}
# Label columns whose words would leak a review's variety, type or origin.
LABEL_COLUMNS = ("variety", "type", "province", "region_1", "region_2")


def stop_list(stop_words: DataFrame, name: str) -> DataFrame:
    """Union the standard ``word`` and ``lexicon`` rows with the "short" or "long" filler words."""
    fillers = stop_words.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(FILLER_WORDS[name])).alias("word"),
        F.lit("CUSTOM").alias("lexicon"),
    )
    return stop_words.unionByName(fillers)


def describe_stop_lists(stop_words: DataFrame) -> DataFrame:
    """Return each stop list's distinct words, with the ``lexicons`` that contain them."""
    lists = (
        stop_list(stop_words, name).withColumn("list_name", F.lit(name))
        for name in FILLER_WORDS
    )
    lexicons = F.array_join(F.sort_array(F.collect_set("lexicon")), "|")
    combined = reduce(DataFrame.unionByName, lists)
    return combined.groupBy("list_name", "word").agg(lexicons.alias("lexicons"))


def label_words(reviews: DataFrame, splitter: Splitter = tokens) -> DataFrame:
    """Return the words of all label columns present in ``reviews``, with their count ``n``.

    Labels repeat often, so they are aggregated first and each distinct label is tokenized once.
    """
    labels = F.array(*(column for column in LABEL_COLUMNS if column in reviews.columns))
    label_counts = (
        reviews.select(F.explode(labels).alias("label")).groupBy("label").count()
    )
    words = label_counts.select(_tokenize_label("label", splitter), "count")
    return words.groupBy("word").agg(F.sum("count").alias("n"))


def get_type_label_words(classes: DataFrame, splitter: Splitter = tokens) -> DataFrame:
    """Return the distinct words of the ``type`` label that classification adds to raw reviews."""
    return classes.select(_tokenize_label("type", splitter)).distinct()


def _tokenize_label(column: str, splitter: Splitter) -> Column:
    """Explode a label into words, treating null as the string "NA"."""
    return F.explode(splitter(F.coalesce(column, F.lit("NA")))).alias("word")


def explode_words(
    reviews: DataFrame, *keep: Column | str, splitter: Splitter = tokens
) -> DataFrame:
    """Explode descriptions into one row per ``word``, with 1-based ``pos`` and ``keep`` columns."""
    texts = reviews.select(*keep, "description")
    words = texts.select(
        "*", F.posexplode(splitter("description")).alias("pos", "word")
    )
    return words.withColumn("pos", F.col("pos") + 1).drop("description")


def drop_words(words: DataFrame, excluded: Stored, column: str = "word") -> DataFrame:
    """Drop rows whose word contains a digit or appears in ``excluded``."""
    exclusions = excluded.renamed(word=column)
    filtered = lookup_join(words.where(~has_digit(column)), exclusions, column, "anti")
    return filtered.select(*words.columns)


def explode_bigrams(
    reviews: DataFrame, excluded: Stored, *keep: str, splitter: Splitter = tokens
) -> DataFrame:
    """Return one row per ``bigram`` of adjacent ``word1`` and ``word2``, if neither is dropped.

    Bigrams are built within each row and before filtering. This avoids a shuffle and ensures that
    dropping a word never makes its neighbours adjacent.
    """
    tokenized = reviews.select(*keep, splitter("description").alias("_words"))
    bigrams = tokenized.select(*keep, F.inline(make_bigrams("_words")))
    filtered = drop_words(drop_words(bigrams, excluded, "word1"), excluded, "word2")
    return filtered.withColumn("bigram", F.concat_ws(" ", "word1", "word2"))


def lemmatise(words: DataFrame, lemmas: Stored) -> DataFrame:
    """Replace each ``word`` matching a ``token`` in ``lemmas`` with its ``lemma``, non-recursively."""
    joined = lookup_join(words, lemmas.renamed(token="word"), "word")
    return joined.withColumn("word", F.coalesce("lemma", "word")).select(*words.columns)


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Count the rows per key as ``n``, with partial aggregation before the shuffle."""
    return df.groupBy(*keys).agg(F.count("*").alias("n"))


def count_bag_words(bags: DataFrame) -> DataFrame:
    """Build a count table from rows with a ``document`` and a ``words`` array."""
    return count_by(
        bags.select("document", F.explode("words").alias("word")), "document", "word"
    )


def count_words_and_reviews(
    reviews: DataFrame, excluded: Stored, group: str
) -> DataFrame:
    """Count each word's occurrences (``n``) and the reviews containing it (``n_reviews``) per group.

    Each review's distinct words are appended to its tokens, which avoids a distinct aggregation.
    """
    tokenized = reviews.select(group, tokens("description").alias("_words"))
    exploded = F.posexplode(F.concat("_words", F.array_distinct("_words"))).alias(
        "pos", "word"
    )
    filtered = drop_words(
        tokenized.select(group, F.size("_words").alias("length"), exploded), excluded
    )
    is_original_token = F.col("pos") < F.col("length")
    return filtered.groupBy(group, "word").agg(
        F.count_if(is_original_token).alias("n"),
        F.count_if(~is_original_token).alias("n_reviews"),
    )


def aggregate_by_stem(counts: DataFrame) -> DataFrame:
    """Replace each ``word`` with its stem and sum the counts. Each distinct word is stemmed once."""
    n_partitions = counts.sparkSession.sparkContext.defaultParallelism
    vocabulary = counts.select("word").distinct().repartition(n_partitions)
    stemmed = lookup_join(
        counts, materialize(vocabulary.withColumn("stem", stem(F.col("word")))), "word"
    )
    return stemmed.groupBy("document", F.col("stem").alias("word")).agg(
        F.sum("n").alias("n")
    )
