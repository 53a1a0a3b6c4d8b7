"""Star schema for review reporting, with stable surrogate keys in place of app names.

All tables are append-only with atomic commits, and dimensions are committed before the rows that reference them.
Each step inserts only missing rows, so loads are idempotent and can be resumed after an interruption.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.catalogue.listings import app_genres
from shelflens.functions.numbers import is_finite
from shelflens.operators.cleaning import parse_numbers
from shelflens.operators.ranking import global_position, slice_in_order
from shelflens.operators.skew import skew_join, materialize_if_needed
from shelflens.sources.schemas import REVIEW_SCORES
from shelflens.sources.tables import read_tables
from shelflens.storage.batch_log import BatchLog
from shelflens.storage.folders import materialize, output_folder

DUMP_LOAD, FEED_LOAD = 1, 2

_FACT_SCHEMA = (
    "app_key bigint, load int, review_id bigint, posted_at timestamp_ntz, translated_review string, sentiment string, "
    "sentiment_polarity double, sentiment_subjectivity double"
)


class IntegrityError(RuntimeError):
    """Raised when stored rows reference dimension rows that do not exist."""


def _extend_dimension(
    dimension: BatchLog, df: DataFrame, name: str, **attributes: Column
) -> None:
    """Insert new values of column ``name``, including null, into the dimension with the next surrogate keys."""
    existing_rows = dimension.read()
    key_column = f"{name}_key"
    new_values = materialize(
        df.select(name).distinct().exceptAll(existing_rows.select(name))
    )
    if not new_values.isEmpty():
        ordered = slice_in_order(new_values, [name])
        max_key = existing_rows.agg(F.max(key_column)).first()[0] or 0
        new_rows = ordered.withColumns(
            {key_column: max_key + 1 + global_position(ordered), **attributes}
        )
        dimension.append(dimension.next_version, new_rows)
        dimension.fold()


def _with_surrogate_key(
    df: DataFrame, dimension: BatchLog, name: str, key_stats_source: DataFrame
) -> DataFrame:
    """Replace column ``name`` with its surrogate key. Wrapping the join key in a struct makes the join null-safe."""
    join_key = F.struct(name).alias("value")
    key_lookup = dimension.read().select(join_key, f"{name}_key")
    return skew_join(
        df.select("*", join_key).drop(name),
        key_lookup,
        ["value"],
        "left",
        key_stats_source.select(join_key),
    ).drop("value")


class ReviewWarehouse:
    """The ``apps`` and ``genres`` dimensions, their ``bridge`` table, and a ``facts`` table with one row per review."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.apps = BatchLog(
            spark, f"{base_dir}/dim_app", "app_key bigint, app string, first_load int"
        )
        self.genres = BatchLog(
            spark, f"{base_dir}/dim_genre", "genre_key bigint, genre string"
        )
        self.bridge = BatchLog(
            spark, f"{base_dir}/bridge_app_genre", "app_key bigint, genre_key bigint"
        )
        self.facts = BatchLog(spark, f"{base_dir}/fact_review", _FACT_SCHEMA)

    def load_dump(self, apps: DataFrame, reviews: DataFrame) -> None:
        """Load the catalogue and one fact per row of the review dump. Does nothing if the dump is already loaded."""
        if self.facts.has(DUMP_LOAD):
            return
        genre_links = materialize_if_needed(app_genres(apps))
        _extend_dimension(
            self.apps,
            apps.select("app").union(reviews.select("app")),
            "app",
            first_load=F.lit(DUMP_LOAD),
        )
        _extend_dimension(self.genres, genre_links, "genre")
        self.bridge.append(
            DUMP_LOAD,
            _with_surrogate_key(
                _with_surrogate_key(genre_links, self.apps, "app", genre_links),
                self.genres,
                "genre",
                genre_links,
            ),
        )
        facts = _with_surrogate_key(
            parse_numbers(reviews, REVIEW_SCORES), self.apps, "app", reviews
        )
        null_columns = (
            "bigint(NULL) AS review_id",
            "cast(NULL AS timestamp_ntz) AS posted_at",
        )
        self.facts.append(
            DUMP_LOAD, facts.selectExpr("*", f"{DUMP_LOAD} AS load", *null_columns)
        )

    def load_feed(self, feed: DataFrame) -> None:
        """Incrementally load the feed, adding facts for new review IDs and dimension rows for new apps."""
        if not self.facts.has(DUMP_LOAD):
            raise RuntimeError("the dump has to be loaded before the feed")
        _extend_dimension(self.apps, feed, "app", first_load=F.lit(FEED_LOAD))
        loaded_ids = (
            self.facts.read().filter("review_id IS NOT NULL").select("review_id")
        )
        new_reviews = materialize(
            skew_join(feed, loaded_ids, ["review_id"], "left_anti").distinct()
        )
        if not new_reviews.isEmpty():
            facts = _with_surrogate_key(
                new_reviews, self.apps, "app", new_reviews
            ).withColumn("load", F.lit(FEED_LOAD))
            self.facts.append(self.facts.next_version, facts)
            self.facts.fold()

    def check_integrity(self) -> None:
        """Raise :class:`IntegrityError` if any fact or bridge row references a missing dimension row."""
        references = [
            (self.facts, self.apps),
            (self.bridge, self.apps),
            (self.bridge, self.genres),
        ]
        for table, dimension in references:
            key_column = dimension.schema.names[0]
            orphan_count = (
                table.read()
                .select(key_column)
                .distinct()
                .exceptAll(dimension.read().select(key_column))
                .count()
            )
            if orphan_count:
                raise IntegrityError(
                    f"{orphan_count} values of {key_column} in {table.path} are not in {dimension.path}"
                )

    def summarise_apps(self) -> DataFrame:
        """Return each app's dimension row with its genres, review count per load and average finite polarity."""
        genre_links = skew_join(
            self.bridge.read(),
            self.genres.read().select("genre_key", "genre"),
            ["genre_key"],
        )
        genres = genre_links.groupBy("app_key").agg(
            F.sort_array(F.collect_list("genre")).alias("genres")
        )
        finite_polarity = F.when(
            is_finite("sentiment_polarity"), F.col("sentiment_polarity")
        )
        review_stats = (
            self.facts.read()
            .groupBy("app_key")
            .agg(
                F.count_if(F.col("load") == DUMP_LOAD).alias("dump_count"),
                F.count_if(F.col("load") == FEED_LOAD).alias("feed_count"),
                F.avg(finite_polarity).alias("average_polarity"),
            )
        )
        return (
            self.apps.read()
            .join(genres, "app_key", "left")
            .join(review_stats, "app_key", "left")
            .withColumn("genres", F.coalesce("genres", F.array()))
            .fillna(0, ["dump_count", "feed_count"])
            .select("app", "app_key", "first_load", "genres", *review_stats.columns[1:])
        )


def review_warehouse_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the catalogue, review dump and feed into a star schema, check referential integrity and summarise each app."""
    apps, reviews, feed = read_tables(
        spark, data_dir, "apps", "app_reviews", "review_feed"
    )
    warehouse = ReviewWarehouse(
        spark, output_folder(spark, output_dir, "review_warehouse")
    )
    warehouse.load_dump(apps, reviews)
    warehouse.load_feed(feed)
    warehouse.check_integrity()
    return warehouse.summarise_apps()
