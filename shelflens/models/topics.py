"""Topic discovery for reviews.

Reviews are too short and contain too many filler words for LDA to separate topics, so two steps are used instead.

1. Keywords are selected by burstiness (Church and Gale, "Poisson Mixtures", 1995): they tend to recur
   within a review, unlike filler and opinion words. No stop word list is needed.
2. Keywords that co-occur more often than chance are linked to their strongest neighbours, and each connected
   component is a topic. An isolated keyword forms its own topic, so no mention is lost.

Words and edges stay in DataFrames throughout, so the vocabulary may be of any size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.catalogue.listings import app_genre_sets
from shelflens.functions.aggregates import pooled_mean
from shelflens.functions.text import has_text, words
from shelflens.operators.components import connected_components
from shelflens.operators.ranking import global_position, slice_in_order, top_per_group
from shelflens.operators.skew import skew_join, repartition_if_small
from shelflens.reviews.scores import with_polarity
from shelflens.sources.tables import read_tables
from shelflens.storage.folders import materialize

_TOP_WORDS_PER_TOPIC = 10
# Keep each word's strongest edge, plus any edge with at least this fraction of the maximum strength at both endpoints.
_MIN_RELATIVE_STRENGTH = 0.4


def find_bursty_words(documents: DataFrame, min_burstiness: float = 2.0) -> DataFrame:
    """Return ``word`` and ``uses`` for words that recur within reviews at least ``min_burstiness`` times above chance.

    High repeat counts are damped per review, so a single review that spams a word cannot make it a keyword.
    """
    run_ends = "filter(sequence(1, size(words)), place -> NOT get(words, place - 1) <=> get(words, place)) AS ends"
    per_review = (
        documents.select(F.sort_array("words").alias("words"))
        .selectExpr("words", run_ends)
        .select("words", "ends", F.posexplode_outer("ends").alias("run", "end"))
        .selectExpr(
            "get(words, end - 1) AS word",
            "end - coalesce(get(ends, run - 1), 0) AS uses",
            "size(words) AS n",
        )
    )
    repeat_score = F.expr(
        "CASE WHEN uses > 1 THEN asinh(uses * (uses - 1D) / (n - 1)) END"
    )
    word_stats = materialize(
        per_review.groupBy("word").agg(
            F.sum("uses").alias("uses"),
            F.count(repeat_score).alias("repeats"),
            F.sum(repeat_score).alias("returns"),
        )
    )
    expected_score = F.pow("uses", 2) / word_stats.agg(F.sum("uses")).scalar()
    is_bursty = (F.col("repeats") > 1) & (
        F.col("returns") >= min_burstiness * expected_score
    )
    return materialize(word_stats.filter(is_bursty).select("word", "uses"))


def _extract_review_keywords(documents: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return one row per review and distinct keyword."""
    review_words = documents.select(
        "review", "app", "polarity", F.explode(F.array_distinct("words")).alias("word")
    )
    return materialize(skew_join(review_words, keywords, ["word"], "left_semi"))


def _count_cooccurrences(mentions: DataFrame) -> DataFrame:
    """Count reviews containing both ``word`` and ``partner`` at any distance, emitting each pair in both directions.

    Each task partially aggregates its pairs before the shuffle.
    """
    pair_counts = (
        mentions.groupBy("review")
        .agg(F.sort_array(F.collect_list("word")).alias("words"))
        .select("words", F.posexplode("words").alias("place", "word"))
        .selectExpr("word", "explode(slice(words, 1, place)) AS partner")
        .groupBy("word", "partner")
        .count()
    )
    return materialize(
        pair_counts.selectExpr(
            "stack(2, word, partner, partner, word) AS (word, partner)", "count"
        )
    )


def _build_word_edges(mentions: DataFrame) -> DataFrame:
    """Build the edges between strongly associated keywords.

    The more words a topic has, the weaker each association is. An above-chance association is therefore compared
    only with the others of its two words: any fixed threshold would split all topics beyond a certain size.
    """
    pairs = _count_cooccurrences(mentions)

    def join_endpoint_stats(df: DataFrame, agg_expr: str) -> DataFrame:
        per_word = materialize(
            df.groupBy("word").agg(F.expr(agg_expr).alias("of_word"))
        )
        return skew_join(
            skew_join(df, per_word, ["word"]),
            per_word.toDF("partner", "of_partner"),
            ["partner"],
        )

    marginal_product = F.col("of_word") * F.col("of_partner")
    strength = (
        F.col("count") - marginal_product / pairs.agg(F.sum("count")).scalar()
    ) / F.sqrt(marginal_product)
    edges = join_endpoint_stats(pairs, "double(sum(count))").select(
        "word", "partner", strength.alias("strength")
    )
    return (
        join_endpoint_stats(materialize(edges.filter("strength > 0")), "max(strength)")
        .filter(
            f"strength = of_word OR strength >= {_MIN_RELATIVE_STRENGTH} * greatest(of_word, of_partner)"
        )
        .selectExpr("greatest(word, partner) AS high", "least(word, partner) AS low")
    )


def _describe_topics(word_components: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return each ``component`` with its top ``topic_words`` and a ``topic`` id ranked by its top word's frequency."""
    top_words = top_per_group(
        word_components.join(keywords, "word"),
        ["component"],
        [F.desc("uses"), "word"],
        _TOP_WORDS_PER_TOPIC,
    )
    topic_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias(
        "topic_words"
    )
    topics = top_words.groupBy("component").agg(
        topic_words, F.max("uses").alias("uses")
    )
    ranked = slice_in_order(topics, [F.desc("uses"), "component"])
    return ranked.select(
        "component", global_position(ranked).cast("int").alias("topic"), "topic_words"
    )


def discover_topics(apps: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the top words, review count and mean polarity for each genre and topic.

    A review can mention several topics. ``topic_share`` is the topic's fraction of all topic mentions in the
    genre, so each genre's shares sum to 1. The number of topics is determined by the data.
    """
    text_reviews = with_polarity(
        repartition_if_small(reviews.filter(has_text("translated_review")))
    )
    review_id = F.monotonically_increasing_id().alias("review")
    documents = materialize(
        text_reviews.select(
            review_id, "app", "polarity", words("translated_review").alias("words")
        )
    )
    keywords = find_bursty_words(documents)
    mentions = _extract_review_keywords(documents, keywords)
    joined = keywords.join(
        connected_components(_build_word_edges(mentions)).toDF("word", "component"),
        "word",
        "left",
    )
    word_components = materialize(
        joined.selectExpr("word", "coalesce(component, word) AS component")
    )
    per_app = materialize(
        skew_join(mentions, word_components, ["word"])
        .select("review", "app", "polarity", "component")
        .distinct()
        .groupBy("app", "component")
        .agg(
            F.count("*").alias("reviews"),
            F.count("polarity").alias("scored"),
            F.sum("polarity").alias("total"),
        )
    )
    per_genre = materialize(
        skew_join(per_app, app_genre_sets(apps), ["app"])
        .withColumn("genre", F.explode("genres"))
        .groupBy("genre", "component")
        .agg(
            F.sum("reviews").alias("review_count"),
            pooled_mean("total", "scored").alias("average_polarity"),
        )
    )
    genre_totals = per_genre.groupBy("genre").agg(
        F.sum("review_count").alias("touches")
    )
    return skew_join(
        skew_join(per_genre, genre_totals, ["genre"]),
        _describe_topics(word_components, keywords),
        ["component"],
    ).selectExpr(
        "genre",
        "topic",
        "topic_words",
        "review_count",
        "review_count / touches AS topic_share",
        "average_polarity",
    )


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover review topics and report each topic's words, share and sentiment per genre."""
    return discover_topics(*read_tables(spark, data_dir, "apps", "app_reviews"))
