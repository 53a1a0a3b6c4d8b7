"""Top-N lists and rankings of apps by rating."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.catalogue.listings import HIGH_RATING_THRESHOLD, with_primary_category
from shelflens.functions.listing import split_list
from shelflens.functions.numbers import parse_count, finite_number
from shelflens.operators.ordered import OrderedGroups
from shelflens.operators.ranking import global_position, slice_in_order, top_per_group
from shelflens.sources.tables import read_table


def _rated_listings(apps: DataFrame) -> DataFrame:
    parsed = with_primary_category(apps).withColumns(
        {"rating": finite_number("rating"), "reviews": parse_count("reviews")}
    )
    return parsed.dropna(subset=["rating", "reviews"])


def rank_top_apps_by_genre(apps: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each genre's ``top_n`` apps rated 4.0 or higher, ranked by rating, then review count, then name."""
    candidates = (
        _rated_listings(apps)
        .filter(F.col("rating") >= HIGH_RATING_THRESHOLD)
        .withColumn("genre", F.explode(split_list("genres")))
        .groupBy("genre", "app")
        .agg(F.max(F.struct("rating", "reviews")).alias("best"))
        .select("genre", "app", "best.*")
    )
    top_apps = top_per_group(
        candidates, ["genre"], [F.desc("rating"), F.desc("reviews"), "app"], top_n
    )
    return top_apps.select("genre", "place", "app", "rating", "reviews")


def rank_by_weighted_rating(apps: DataFrame, prior_votes: int = 100) -> DataFrame:
    """Rank each app store-wide and within its category, using its most reviewed listing.

    The score is a Bayesian average that adds ``prior_votes`` votes at the store's mean rating, so that an app with
    only a few five-star votes does not rank first. Both rankings share one distributed sort.
    """
    most_reviewed = F.min(
        F.struct(-F.col("reviews"), -F.col("rating"), "category", "rating", "reviews")
    )
    app_ratings = (
        _rated_listings(apps)
        .groupBy("app")
        .agg(most_reviewed.alias("listing"))
        .select("app", "listing.category", "listing.rating", "listing.reviews")
    )
    global_mean = app_ratings.agg(F.avg("rating")).scalar()
    score = (F.col("reviews") * F.col("rating") + prior_votes * global_mean) / (
        F.col("reviews") + prior_votes
    )

    ranked = slice_in_order(
        app_ratings.withColumn("score", score), [F.desc("score"), "app"]
    )
    ranked = ranked.withColumn("store_place", global_position(ranked) + 1)
    category_groups = OrderedGroups(
        ["category"], ["store_place"], sliced=ranked
    ).with_total_before(ahead=F.lit(1))
    return category_groups.rows().selectExpr(
        *app_ratings.columns, "score", "store_place", "ahead + 1 AS category_place"
    )


def top_apps_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten highest-rated apps in each genre."""
    return rank_top_apps_by_genre(read_table(spark, data_dir, "apps"))


def weighted_rating_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all apps, store-wide and per category, by a rating that discounts apps with few reviews."""
    return rank_by_weighted_rating(read_table(spark, data_dir, "apps"))
