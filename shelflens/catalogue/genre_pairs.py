"""Genre co-occurrence across apps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.catalogue.listings import app_genre_sets
from shelflens.sources.tables import read_table
from shelflens.storage.folders import materialize


def compute_genre_cooccurrence(apps: DataFrame) -> DataFrame:
    """Return joint and per-genre app counts, lift and Jaccard index for each pair of genres that share an app.

    Apps are first counted per distinct genre set. All later steps use this small aggregate,
    whose size depends on the store's genre vocabulary rather than the number of apps.
    """
    genre_sets = materialize(app_genre_sets(apps).groupBy("genres").count())
    exploded = genre_sets.select("*", F.posexplode("genres").alias("position", "genre"))
    remaining_genres = F.slice("genres", F.col("position") + 2, F.size("genres"))
    pair_counts = (
        exploded.select(
            F.col("genre").alias("genre_a"),
            F.explode(remaining_genres).alias("genre_b"),
            "count",
        )
        .groupBy("genre_a", "genre_b")
        .agg(F.sum("count").alias("pair_count"))
    )
    genre_counts = exploded.groupBy("genre").sum("count")
    pair_count = F.col("pair_count").cast("double")
    count_a = F.col("count_a")
    count_b = F.col("count_b")
    return (
        pair_counts.join(genre_counts.toDF("genre_b", "count_b"), "genre_b")
        .join(genre_counts.toDF("genre_a", "count_a"), "genre_a")
        .select(
            "genre_a",
            "genre_b",
            "pair_count",
            "count_a",
            "count_b",
            (
                pair_count
                * genre_sets.agg(F.sum("count")).scalar()
                / (count_a.cast("double") * count_b)
            ).alias("lift"),
            (pair_count / (count_a + count_b - pair_count)).alias("jaccard"),
        )
    )


def genre_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring genres and measure how much more often they occur together than by chance."""
    return compute_genre_cooccurrence(read_table(spark, data_dir, "apps"))
