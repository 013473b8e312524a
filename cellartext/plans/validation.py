"""Cross-validation of the variety study's topic model on held-out reviews."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellartext.jobs import job
from cellartext.operators.joins import lookup_join
from cellartext.operators.storing import materialize, store_as_table
from cellartext.operators.topic_naming import assign_most_likely_topics, label_topics
from cellartext.operators.words import count_by
from cellartext.plans.corpus import BUCKET_SIZE, CONTENT_LEMMAS_CONFIG, Corpus
from cellartext.plans.topics import N_TOPICS, fit_and_write
from cellartext.session import run_concurrently
from cellartext.sources.tables import Outputs

log = logging.getLogger(__name__)


@job
def variety_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bucket_size: int = BUCKET_SIZE,
    n_folds: int = 5,
) -> DataFrame:
    """Cross-validate how well the variety study's topics predict the variety of held-out reviews.

    A review's fold is its sequence number within its variety, modulo ``n_folds``. Each fold is
    scored by a model trained on the buckets with that fold excluded. The model's ``beta`` and
    ``gamma`` are written to a directory such as ``cross_validation/fold0``. Also writes
    ``confusion``, per-fold ``accuracy`` and the returned ``predictions``.
    """
    outputs = Outputs(spark, output_dir).within("cross_validation")
    bags = Corpus.from_raw(spark, data_dir, CONTENT_LEMMAS_CONFIG).bucketed_bags(
        bucket_size
    )
    reviews = store_as_table(
        bags.withColumn("fold", (F.col("seq") % n_folds).cast("int"))
    ).frame
    # Pre-aggregate word counts once, so each model only has to sum its training folds.
    words = reviews.select(
        "fold", "variety", "document", F.explode("words").alias("word")
    )
    counts_by_fold = store_as_table(count_by(words, *words.columns)).frame

    def predict_fold(fold: int) -> DataFrame:
        train_df = counts_by_fold.where(F.col("fold") != fold)
        counts = train_df.groupBy("document", "word").agg(F.sum("n").alias("n"))
        model = fit_and_write(counts, N_TOPICS, outputs.within(f"fold{fold}"))
        document_lengths = train_df.groupBy("document", "variety").agg(
            F.sum("n").alias("n")
        )
        topic_labels = materialize(
            label_topics(model.gamma, document_lengths, "variety").toDF(
                "topic", "predicted"
            )
        )
        test_df = reviews.select("review_id", "variety", "fold", "words").where(
            f"fold = {fold}"
        )
        scored = assign_most_likely_topics(test_df, model.beta, N_TOPICS)
        return lookup_join(scored, topic_labels, "topic").select(
            *scored.columns, "predicted"
        )

    fold_predictions = run_concurrently(
        spark, *(partial(predict_fold, fold) for fold in range(n_folds))
    )
    predictions = outputs.write(
        "predictions", reduce(DataFrame.union, fold_predictions)
    )
    is_correct = F.col("predicted").eqNullSafe(F.col("variety")).cast("int")
    _, accuracy = outputs.write_all(
        confusion=count_by(predictions, "variety", "predicted"),
        accuracy=predictions.groupBy("fold").agg(
            F.count("*").alias("n_reviews"), F.avg(is_correct).alias("share_right")
        ),
    )
    for fold, n_reviews, fold_accuracy in sorted(accuracy.collect()):
        log.info(
            "Fold %d: %.1f%% of %d reviews are right",
            fold,
            100 * fold_accuracy,
            n_reviews,
        )
    return predictions
