"""Hot key detection and skew-tolerant joins."""

import logging
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens import settings
from shelflens.functions.names import named, unused_name
from shelflens.functions.numbers import isin_numbers
from shelflens.storage.folders import materialize

_SALT = "_salt"
_SALTS_PER_PARTITION = 4
_MIN_SALTS = 128
# Expected number of samples for a key at the hot threshold, which estimates its count to within about 5 percent.
_SAMPLES_PER_HOT_KEY = 400
_MAX_BROADCAST_KEYS = 100_000

_log = logging.getLogger(__name__)


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast safely and to ignore skew.

    Column pruning lowers Spark's size estimate without reducing the row count, so the total size of the
    plan's sources must be within the threshold too.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    max_bytes = settings.small_input_bytes(df.sparkSession)
    sources = plan.collectLeaves()
    source_bytes = sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )
    return max(source_bytes, int(plan.stats().sizeInBytes())) <= max_bytes


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input, which Spark would read in one task, so expensive per-row work uses all cores."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if is_small(df)
        else df
    )


def materialize_if_needed(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize a DataFrame that will be read several times, unless it is cheaper to recompute."""
    return df if is_small(df) else materialize(df, folder)


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the keys that each fill more than half of an average shuffle partition.

    Counts are estimated from a small sample of the key columns, so the shuffle is negligible. The estimates
    only affect partitioning, never results. The list stays short because the number of such keys is always
    less than twice the partition count.
    """
    if is_small(df):
        return []
    spark = df.sparkSession
    min_rows = settings.hot_key_rows(spark)
    fraction = _SAMPLES_PER_HOT_KEY / max(min_rows, _SAMPLES_PER_HOT_KEY)
    counts = (
        df.sample(fraction=fraction, seed=0)
        .groupBy(F.expr(_key_hash(keys)).alias("key_hash"))
        .count()
    )
    half_partition = counts.agg(F.sum("count")).scalar() / (
        2 * settings.shuffle_partitions(spark)
    )
    hot_keys = counts.filter(
        F.col("count") > F.greatest(half_partition, F.lit(min_rows * fraction))
    )
    hashes = [row.key_hash for row in hot_keys.collect()]
    if hashes:
        _log.info("splitting %d hot values of %s", len(hashes), ", ".join(keys))
    return hashes


def build_hot_key_filter(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching hot keys (those too frequent for one task), or None if there are none."""
    hashes = find_hot_key_hashes(df, keys)
    return isin_numbers(_key_hash(keys), hashes) if hashes else None


def _salts_per_hot_key(spark: SparkSession) -> int:
    """Return the number of salts needed to spread a hot key roughly evenly across all partitions."""
    return max(_MIN_SALTS, _SALTS_PER_PARTITION * settings.shuffle_partitions(spark))


def aggregate_per_key(
    df: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate``, which may explode rows and then groups by a superset of ``keys``, with minimal shuffling.

    Regular keys are repartitioned first, before their rows are exploded, so the aggregation needs no further
    shuffle. Hot keys are not repartitioned, since they benefit most from partial aggregation.
    """
    is_hot = build_hot_key_filter(df, keys)
    num_partitions = settings.shuffle_partitions(df.sparkSession)
    if is_hot is None:
        return aggregate(df.repartition(num_partitions, *keys))
    return aggregate(df.filter(~is_hot).repartition(num_partitions, *keys)).unionByName(
        aggregate(df.filter(is_hot))
    )


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows by a non-null ``key`` within each Arrow batch.

    Streaming ``dropDuplicates`` has no map-side combine, so without this step all duplicates of a row
    would be shuffled to a single task.
    """

    def deduplicate(batches):
        for batch in batches:
            yield batch.take(np.unique(batch[key], return_index=True)[1])

    return df.mapInArrow(deduplicate, df.schema)


def _hashable_columns(df: DataFrame) -> list[Column]:
    return [
        named(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be arbitrarily skewed, to a lookup table with few rows per key.

    The lookup table is broadcast if it passes the size check. Otherwise hot keys are salted across many tasks
    and their lookup rows are replicated for each salt. Adaptive query execution does not cover this case: it
    cannot split a join whose other side was just grouped by the join key, as lookup tables usually are.
    ``how`` is inner, left, left_semi or left_anti.

    If ``df`` is expensive to compute, pass ``counted_in`` to detect hot keys in that table instead. It must
    consist of some or all of the key columns, with roughly the same value frequencies as ``df``.
    """
    if is_small(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    is_hot = (
        build_hot_key_filter(df, keys)
        if counted_in is None
        else build_hot_key_filter(counted_in, counted_in.columns)
    )
    if is_hot is None:
        return df.join(lookup, list(keys), how)
    num_salts = _salts_per_hot_key(df.sparkSession)
    # Unlike a random salt, this is deterministic across task retries. The partition ID spreads exact duplicates.
    salt = F.pmod(
        F.hash(*_hashable_columns(df), F.spark_partition_id()), F.lit(num_salts)
    )
    salt_col = unused_name(_SALT, df, lookup)
    salted = df.withColumn(salt_col, F.when(is_hot, salt).otherwise(0))
    replicated = lookup.withColumn(
        salt_col,
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)


def skew_join_with_counts(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an inner :func:`skew_join` to a narrow lookup table with one row per key and its ``count`` in ``df``.

    A bounded number of the most frequent keys is broadcast, so only rows with rare keys are shuffled. When the
    keys are words, that is a small fraction of the rows. Both sides are read several times.
    """
    if is_small(lookup):
        return skew_join(df, lookup, keys)
    total = lookup.agg(F.sum("count")).first()[0] or 0
    is_frequent = F.col("count") > total / _MAX_BROADCAST_KEYS
    frequent_lookup = F.broadcast(lookup.filter(is_frequent))
    rare_joined = skew_join(
        df.join(frequent_lookup, list(keys), "left_anti"),
        lookup.filter(~is_frequent),
        keys,
    )
    return df.join(frequent_lookup, list(keys)).unionByName(rare_joined)
