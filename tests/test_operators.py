"""Test the generic operators against brute-force results, using the code paths for large and skewed tables."""

from collections import Counter
from itertools import pairwise, product
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens import settings
from shelflens.operators.components import connected_components
from shelflens.operators.near_names import find_nearest_names
from shelflens.operators.ordered import OrderedGroups
from shelflens.operators.quantiles import exact_quantiles
from shelflens.operators.ranking import (
    mode_per_group,
    global_position,
    slice_in_order,
    sort_balanced,
)
from shelflens.operators.skew import (
    build_hot_key_filter,
    is_small,
    skew_join,
    skew_join_with_counts,
    deduplicate_within_batches,
)
from shelflens.storage.folders import materialize
from tests.brute_force import edit_distance, merge_overlapping
from tests.builders import as_frame
from tests.comparison import assert_rows, collect_rows
from tests.interruptions import inject_task_failures

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def lopsided(spark) -> DataFrame:
    """Return a skewed DataFrame in which half the rows have key 0 and the rest have unique keys."""
    return spark.range(0, 8000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id"
    )


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_hot_key_filter_matches_only_keys_above_threshold(lopsided):
    assert_rows(
        lopsided.filter(build_hot_key_filter(lopsided, ["key"]))
        .select("key")
        .distinct(),
        [(0,)],
    )
    assert build_hot_key_filter(lopsided, ["id"]) is None


def test_projection_of_large_table_is_not_small(spark):
    df = materialize(
        spark.range(20_000).select(
            *(F.rand(seed).alias(f"c{seed}") for seed in range(20))
        )
    )
    with settings.overridden(spark, {settings.SMALL_INPUT_BYTES: "1000000"}):
        assert not is_small(df.select("c0"))
        assert is_small(materialize(df.select("c0")))


def test_detects_hot_keys_at_low_sampling_rate(spark):
    df = spark.range(900_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 50 = 1 THEN -2 ELSE id END AS key"
    )
    with settings.overridden(spark, {settings.HOT_KEY_ROWS: "50000"}):
        assert_rows(df.filter(build_hot_key_filter(df, ["key"])).distinct(), [(-1,)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    keys = ["hot"] * 40 + [None] * 40 + ["unknown and hot"] * 40 + ["rare", "unknown"]
    df = as_frame(
        spark, "key string, value int", [(key, i % 3) for i, key in enumerate(keys)]
    )
    lookup_df = as_frame(
        spark,
        "key string, label string",
        [("hot", "a"), ("hot", "b"), ("rare", "c"), (None, "d")],
    )
    assert_rows(
        skew_join(df, lookup_df, ["key"], how),
        collect_rows(df.join(lookup_df, "key", how)),
    )


def test_skew_join_distributes_hot_key_across_partitions(lopsided):
    counts_df = lopsided.groupBy("key").count()
    assert get_max_partition_fraction(lopsided.join(counts_df, "key")) > 0.5
    assert get_max_partition_fraction(skew_join(lopsided, counts_df, ["key"])) < 0.2


def test_skew_join_distributes_duplicate_rows_across_partitions(lopsided):
    duplicates_df = lopsided.select("key")
    assert (
        get_max_partition_fraction(
            skew_join(duplicates_df, duplicates_df.groupBy("key").count(), ["key"])
        )
        < 0.25
    )


def test_slice_in_order_tolerates_task_failures(spark):
    sliced_df = slice_in_order(inject_task_failures(spark.range(500)), ["id"])
    assert_rows(
        sliced_df.select("id", global_position(sliced_df)), [(i, i) for i in range(500)]
    )


def test_deduplicate_within_batches_keeps_all_keys_and_reduces_duplicates(lopsided):
    counts = Counter(
        key
        for (key,) in collect_rows(
            deduplicate_within_batches(lopsided.select("key"), "key")
        )
    )
    assert len(counts) == 4001 and counts[0] == 16


def test_sort_balanced_distributes_ties_across_partitions(lopsided):
    assert get_max_partition_fraction(sort_balanced(lopsided, ["key"])) < 0.2


def test_running_total_distributes_hot_key_across_partitions(lopsided):
    assert (
        get_max_partition_fraction(
            OrderedGroups.of(lopsided, ["key"], ["id"])
            .with_total_before(ahead=F.lit(1))
            .rows()
        )
        < 0.2
    )


def test_global_positions_are_contiguous_across_slices(spark):
    sliced_df = slice_in_order(spark.range(500), [F.desc("id")])
    assert_rows(
        sliced_df.select("id", global_position(sliced_df)),
        [(499 - i, i) for i in range(500)],
    )


def test_mode_per_group_breaks_ties_by_smallest_value(spark):
    df = as_frame(
        spark,
        "key int, value string",
        [(1, "b"), (1, "a"), (2, "z"), (2, "z"), (2, "a")],
    )
    assert_rows(mode_per_group(df, ["key"], "value"), [(1, "a"), (2, "z")])


@pytest.mark.parametrize("backwards", [False, True])
def test_ordered_groups_propagate_values_across_empty_slices(spark, backwards):
    rng = Random(1)
    events = [
        (rng.choice("hhhhhhhabc"), time, time if rng.random() < 0.03 else None)
        for time in range(400)
    ]
    expected = []
    last_values = {}
    running_totals = Counter()
    for key, time, value in reversed(events) if backwards else events:
        expected.append((key, time, value, last_values.get(key), running_totals[key]))
        if value is not None:
            last_values[key], running_totals[key] = value, running_totals[key] + value

    groups = OrderedGroups.of(
        as_frame(spark, "key string, time int, value bigint", events), ["key"], ["time"]
    )
    groups = groups.reversed() if backwards else groups
    assert_rows(
        groups.with_last_before(last=F.col("value"))
        .with_total_before(total=F.col("value"))
        .rows(),
        expected,
    )


def test_exact_quantiles_interpolate_like_numpy(spark):
    rng = Random(2)
    values = {
        "hot": [round(rng.gauss(0, 1), 2) for _ in range(1000)],
        "two": [1.0, 4.0],
        "one": [7.0],
    }
    probabilities = {"least": 0.0, "low": 0.1, "middle": 0.5, "greatest": 1.0}
    df = as_frame(
        spark,
        "key string, value double",
        [(key, value) for key in values for value in values[key]],
    )
    expected = [
        (key, len(group), *np.quantile(group, list(probabilities.values())).tolist())
        for key, group in values.items()
    ]
    assert_rows(
        exact_quantiles(
            df.groupBy("key", "value").count(), ["key"], "value", probabilities
        ),
        expected,
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(3)
    edges = [
        *pairwise(rng.sample(range(60), 60)),
        *((199, leaf) for leaf in range(100, 160)),
    ]
    edges += [rng.sample(range(200, 260), 2) for _ in range(30)]
    edges_df = as_frame(
        spark, "high int, low int", [sorted(edge, reverse=True) for edge in edges * 2]
    )
    expected = [
        (node, min(component))
        for component in merge_overlapping(edges)
        for node in component
    ]
    assert_rows(connected_components(edges_df), expected)


def test_nearest_names_matches_brute_force_on_short_and_long_names(spark):
    rng = Random(4)
    names = {
        "".join(letters)
        for length in range(6)
        for letters in product("aB😀", repeat=length)
    }
    names |= {
        "".join(rng.choices("ab", [9, 1], k=rng.randint(14, 18))) for _ in range(200)
    }
    names = sorted(names | {" ab ", "AB", "İx", "i̇x", "  "})
    rng.shuffle(names)
    reference_names = names[:200]
    query_names = names[200:]

    expected = []
    for name in query_names:
        distances = (
            (
                edit_distance(name.strip(" ").lower(), candidate.strip(" ").lower()),
                candidate,
            )
            for candidate in reference_names
        )
        matches = sorted(pair for pair in distances if pair[0] <= 1)
        expected.append(
            (name, len(matches), *(matches[0] if matches else (None, None)))
        )
    result = find_nearest_names(
        *(
            as_frame(spark, "name string", zip(side))
            for side in (query_names, reference_names)
        )
    )
    assert_rows(
        result.select("name", "candidate_count", "distance", "nearest"), expected
    )


@pytest.mark.parametrize("hot_key_rows", ["10", "100000"])
def test_nearest_names_counts_candidates_once_with_skew_duplicates_and_edge_cases(
    spark, hot_key_rows
):
    # The names and their misspellings are synthetic.
    base = "moon bookkeeper"
    variants = {
        base[:i] + inserted + base[i + num_deleted :]
        for i in range(len(base) + 1)
        for inserted in ("", "o")
        for num_deleted in (0, 1)
    }
    similar_names = [f"wallpaper pack {i}" for i in range(150)]
    reference_names = [
        None,
        "",
        "x",
        "Star Charts",
        "Star Charts",
        "Star Chart",
        base.upper(),
        *sorted(variants),
        *similar_names[::2],
    ]
    query_names = [
        None,
        "",
        " ",
        "xy",
        "star charts",
        "nowhere",
        *sorted(name.title() for name in variants),
        *similar_names[::3],
    ]

    expected = [(None, 0, None, None)]
    candidates = set(reference_names) - {None}
    for name in query_names[1:]:
        distances = (
            (
                edit_distance(name.strip(" ").lower(), candidate.strip(" ").lower()),
                candidate,
            )
            for candidate in candidates
        )
        matches = sorted(pair for pair in distances if pair[0] <= 1)
        expected.append(
            (name, len(matches), *(matches[0] if matches else (None, None)))
        )
    with settings.overridden(spark, {settings.HOT_KEY_ROWS: hot_key_rows}):
        result = find_nearest_names(
            *(
                as_frame(spark, "name string", zip(side))
                for side in (query_names, reference_names)
            )
        )
        assert_rows(
            result.select("name", "candidate_count", "distance", "nearest"), expected
        )


def test_nearest_names_handles_empty_input(spark):
    names_df, empty_df = (
        as_frame(spark, "name string", zip(side)) for side in (["a"], [])
    )
    assert_rows(
        find_nearest_names(wanted=names_df, known=empty_df), [("a", 0, None, None)]
    )
    assert_rows(find_nearest_names(wanted=empty_df, known=names_df), [])


def test_skew_join_with_counts_matches_hot_and_rare_keys(spark):
    df = spark.range(150_000).selectExpr("if(id < 1000, id, -1) AS key")
    result = (
        skew_join_with_counts(df, df.groupBy("key").count(), ["key"])
        .groupBy("count")
        .agg(F.count("*").alias("rows"))
    )
    assert_rows(result, [(1, 1000), (149_000, 149_000)])
