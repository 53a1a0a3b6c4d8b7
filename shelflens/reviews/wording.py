"""Word-level sentiment analysis of reviews. Each word is counted once per review."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelflens.catalogue.listings import app_genre_sets
from shelflens.functions.aggregates import pooled_mean
from shelflens.functions.text import distinct_words, has_text
from shelflens.operators.ranking import top_per_group
from shelflens.operators.skew import aggregate_per_key, skew_join, repartition_if_small
from shelflens.reviews.scores import filter_complaints, scored_reviews
from shelflens.sources.tables import read_table, read_tables


def _word_totals_per_app(texts: DataFrame) -> DataFrame:
    return (
        texts.withColumn("word", F.explode(distinct_words("translated_review")))
        .groupBy("app", "word")
        .agg(
            F.count("*").alias("reviews"),
            F.sum("polarity").alias("total"),
            F.count_if(F.col("polarity") < 0).alias("negative"),
        )
    )


def score_words(reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Compute review count, app count and polarity metrics for words in at least ``min_reviews`` scored reviews."""
    texts = (
        scored_reviews(reviews)
        .filter(has_text("translated_review"))
        .select("app", "translated_review", "polarity")
    )
    return (
        aggregate_per_key(texts, ["app"], _word_totals_per_app)
        .groupBy("word")
        .agg(
            F.sum("reviews").alias("review_count"),
            F.count("app").alias("app_count"),
            pooled_mean("total", "reviews").alias("average_polarity"),
            pooled_mean("negative", "reviews").alias("negative_share"),
        )
        .filter(F.col("review_count") >= min_reviews)
    )


def find_distinctive_complaint_words(
    apps: DataFrame,
    reviews: DataFrame,
    words_per_genre: int = 10,
    min_complaints: int = 5,
) -> DataFrame:
    """Return the top words per genre, ranked by the genre's share of all complaints containing the word."""
    complaints = repartition_if_small(
        filter_complaints(reviews).select("app", "translated_review")
    )
    counts_by_genre_set = (
        skew_join(complaints, app_genre_sets(apps), ["app"])
        .select("genres", F.explode(distinct_words("translated_review")).alias("word"))
        .groupBy("genres", "word")
        .count()
    )
    # The null genre holds the store-wide total, which counts each complaint once even if it has several genres.
    counts_by_genre = (
        counts_by_genre_set.withColumn(
            "genre", F.explode(F.array_append("genres", F.lit(None).cast("string")))
        )
        .groupBy("genre", "word")
        .agg(F.sum("count").alias("complaint_count"))
        .withColumn(
            "store_count", F.max("complaint_count").over(Window.partitionBy("word"))
        )
        .filter(
            F.col("genre").isNotNull() & (F.col("complaint_count") >= min_complaints)
        )
        .withColumn("genre_share", F.col("complaint_count") / F.col("store_count"))
    )
    order_by = [F.desc("genre_share"), F.desc("complaint_count"), "word"]
    return top_per_group(counts_by_genre, ["genre"], order_by, words_per_genre).select(
        "genre", "place", "word", "complaint_count", "store_count", "genre_share"
    )


def word_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's review and app counts and the mean polarity of the reviews that contain it."""
    return score_words(read_table(spark, data_dir, "app_reviews"))


def genre_complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most distinctive words in each genre's negative reviews."""
    return find_distinctive_complaint_words(
        *read_tables(spark, data_dir, "apps", "app_reviews")
    )
