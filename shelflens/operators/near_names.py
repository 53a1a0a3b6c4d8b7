"""Find all names within edit distance 1 of a name, with exact results and no pairwise comparison.

A name's deletion variants are the name itself and every string obtained by deleting one character. Two names
differ by one substitution if deleting the same position gives the same variant, and by one insertion if one
is a variant of the other. Known (reference) names are aggregated per variant and position before wanted
(query) names are matched to them, so the cost does not depend on how many names are similar to each other.

A name has as many variants as characters, so blocking prunes most of them before they are generated. When a
name is split into blocks, an edit falls in one block and leaves its prefix and suffix unchanged. These form
the blocking key (``outline``), and a block needs variants only if a known and a wanted name share that key.
Names are shuffled as halves, and only then split into quarters.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflens import settings
from shelflens.operators.skew import (
    build_hot_key_filter,
    skew_join,
    materialize_if_needed,
)
from shelflens.storage.folders import materialize

_HALVES, _QUARTERS = 2, 4


def _normalised_name() -> Column:
    return F.lower(F.trim("name"))


def _split_into_halves(names: DataFrame, slack: int) -> DataFrame:
    """Return one row per ``name``, ``block`` and ``shift`` (the target length offset, within +/- ``slack``)."""
    shifted = names.filter("name IS NOT NULL").selectExpr(
        "name", f"explode(sequence(-{slack}, {slack})) AS shift"
    )
    return shifted.withColumn("block", F.expr("explode(array(0, 1))"))


def _split_into_quarters(halves: DataFrame) -> DataFrame:
    return halves.withColumn(
        "block", F.expr("explode(array(2 * block, 2 * block + 1))")
    )


def _target_length() -> Column:
    return F.length(_normalised_name()) + F.col("shift")


def _prefix_suffix_lengths(block_count: int) -> tuple[Column, Column]:
    """Return the number of characters before and after the ``block`` in a name of the target length."""
    start, end = (
        F.floor(_target_length() * (F.col("block") + offset) / block_count).cast("int")
        for offset in (0, 1)
    )
    return start, _target_length() - end


def _blocking_key(block_count: int) -> Column:
    prefix_len, suffix_len = _prefix_suffix_lengths(block_count)
    return F.xxhash64(
        _target_length(),
        "block",
        F.left(_normalised_name(), prefix_len),
        F.right(_normalised_name(), suffix_len),
    )


def _with_blocking_key(blocks: DataFrame, block_count: int) -> DataFrame:
    """Add the blocking key ``outline``, a hash of the prefix and suffix around each block."""
    return blocks.withColumn("outline", _blocking_key(block_count))


def _filter_candidate_blocks(
    known: DataFrame, wanted: DataFrame, block_count: int
) -> DataFrame:
    """Return all ``wanted`` blocks and the ``known`` blocks that share a blocking key with one of them."""
    probes = _with_blocking_key(wanted, block_count)
    blocking_keys = materialize(probes.select("outline").distinct())
    matched = skew_join(
        _with_blocking_key(known, block_count), blocking_keys, ["outline"], "left_semi"
    )
    return matched.withColumn("known", F.lit(True)).unionByName(
        probes.withColumn("known", F.lit(False))
    )


def _repartition_by_keys(df: DataFrame, **keys: Column) -> DataFrame:
    """Repartition by key expressions, adding them as columns only afterwards to reduce the shuffle size."""
    # The data roughly doubles downstream, so double the partitions. An explicit count prevents coalescing.
    return df.repartition(
        2 * settings.shuffle_partitions(df.sparkSession), *keys.values()
    ).withColumns(keys)


def _find_shared_quarters(halves: DataFrame) -> DataFrame:
    """Return the quarters whose blocking key occurs on both sides.

    Their parent halves share a blocking key too, so matching quarters are in the same partition.
    """
    quarters = _with_blocking_key(
        _split_into_quarters(
            _repartition_by_keys(halves, half_outline=_blocking_key(_HALVES))
        ),
        _QUARTERS,
    )
    window = Window.partitionBy("outline", "half_outline")
    on_both_sides = F.min("known").over(window) != F.max("known").over(window)
    # Identical names match in every quarter, so only the first quarter is needed.
    is_needed = (F.col("block") == 0) | (
        F.min(_normalised_name()).over(window) != F.max(_normalised_name()).over(window)
    )
    return (
        quarters.withColumn("shared", on_both_sides & is_needed)
        .filter("shared")
        .select(halves.columns)
    )


def _find_candidate_quarters(halves: DataFrame) -> DataFrame:
    """Return the quarters that may contain an edit. Halves with a hot key are joined by quarter instead."""
    is_hot = build_hot_key_filter(halves, ["outline"])
    if is_hot is None:
        return _find_shared_quarters(halves)
    hot_quarters = _split_into_quarters(halves.filter(is_hot))
    hot_candidates = _filter_candidate_blocks(
        hot_quarters.filter("known"), hot_quarters.filter("NOT known"), _QUARTERS
    )
    return _find_shared_quarters(halves.filter(~is_hot)).unionByName(hot_candidates)


def _variant_text() -> Column:
    shortened = F.concat(
        F.left(_normalised_name(), F.col("gap") - 1),
        F.substr(_normalised_name(), F.col("gap") + 1),
    )
    return F.when(F.col("shift") > 0, _normalised_name()).otherwise(shortened)


def _generate_deletion_variants(quarters: DataFrame) -> DataFrame:
    """Return one row per ``gap`` in the quarter: the deletion position in the longer name, or 0 for no deletion."""
    prefix_len, suffix_len = _prefix_suffix_lengths(_QUARTERS)
    max_len = F.greatest(_target_length(), F.length(_normalised_name()))
    block_end = F.when(F.col("block") == _QUARTERS - 1, max_len).otherwise(
        _target_length() - suffix_len
    )
    positions = F.when(
        prefix_len < block_end, F.sequence(prefix_len + 1, block_end)
    ).otherwise(F.array())
    variants = quarters.withColumn("gap", F.explode(F.array_append(positions, 0)))
    # A wanted name needs gap 0 only to find exact matches, which must be counted once.
    return variants.filter("gap > 0 OR known OR (shift = 0 AND block = 0)")


def _with_variant_text(variants: DataFrame) -> DataFrame:
    """Add the variant's ``text`` and ``known_gap``, the deletion position at which a known name must produce it.

    Deleting any character of a run such as "oo" gives the same text, so the first position is flagged as
    ``starts_run``. Only that position is matched against shorter names.
    """
    gap, block = F.col("gap"), F.col("block")
    starts_run = (gap <= 1) | (
        F.substring(_normalised_name(), gap, 1)
        != F.substring(_normalised_name(), gap - 1, 1)
    )
    partitioned = _repartition_by_keys(
        variants,
        text=_variant_text(),
        known_gap=F.expr("if(shift < 0, 0, gap)"),
        block=block,
    )
    return partitioned.withColumn("starts_run", starts_run).filter(
        "shift >= 0 OR starts_run"
    )


def _match_variants(variants: DataFrame) -> DataFrame:
    """Return the matched wanted variants, with the count (``names``) and minimum (``first``) of their known names."""
    keys = ["text", "known_gap", "block"]
    # Deduplicate names with lag. Unlike distinct, this needs no memory beyond the sort for the window aggregates.
    previous = F.lag("name").over(Window.partitionBy(*keys, "known").orderBy("name"))
    deduplicated = variants.withColumn("previous", previous).filter(
        "name IS DISTINCT FROM previous"
    )
    window = Window.partitionBy(*keys)
    known_count = F.count_if("known").over(window)
    run_start_count = F.expr("count_if(known AND starts_run)").over(window)
    match_count = F.when(F.col("shift") > 0, run_start_count).otherwise(known_count)
    first_match = F.expr("min(if(known, name, NULL))").over(window)
    return deduplicated.withColumns(
        {"names": match_count, "first": first_match}
    ).filter("NOT known AND names > 0")


def find_nearest_names(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """Fuzzy-match each distinct ``name`` in ``wanted`` against the distinct names in ``known``.

    Ignores case and leading or trailing spaces. Adds ``candidate_count``, the number of known names within
    edit distance 1; ``nearest``, the closest one, with ties broken by smallest name; and its ``distance``, 0 or 1.
    """
    halves = materialize_if_needed(
        _filter_candidate_blocks(
            _split_into_halves(known, slack=0),
            _split_into_halves(wanted, slack=1),
            _HALVES,
        )
    )
    variants = _with_variant_text(
        _generate_deletion_variants(_find_candidate_quarters(halves))
    )
    # An exact match also matches at every deletion position, so subtract those duplicate counts.
    candidate_count = (
        "sum(names) - sum(if(distance = 0, names, 0)) * count_if(shift = 0 AND gap > 0)"
    )
    best_match = F.min(F.struct("distance", "first"))
    matches = (
        _match_variants(variants)
        .withColumn("distance", F.expr("int(gap > 0)"))
        .groupBy("name")
        .agg(
            F.expr(candidate_count).alias("candidate_count"),
            best_match["first"].alias("nearest"),
            best_match["distance"].alias("distance"),
        )
    )
    return wanted.join(matches, "name", "left").fillna({"candidate_count": 0})
