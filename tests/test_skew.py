"""Test that skew-aware operators match their plain equivalents and spread hot keys across tasks."""

import random
from fractions import Fraction
from functools import reduce
from math import ceil
from operator import xor

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators.history import snapshot_changes
from tallyhouse.operators.intervals import point_in_time_join
from tallyhouse.operators.pairing import grid_join, join_matching_pairs
from tallyhouse.operators.quantiles import MEDIAN, exact_statistics
from tallyhouse.operators.skew import find_hot_keys, lookup
from tallyhouse.operators.snapshots import change_counts
from tallyhouse.operators.windows import (
    SplitWindow,
    lead_struct,
    group_sum,
    add_global_row_number,
    previous,
    running_sum,
)
from tallyhouse.sources.merge_table import MergeTable
from tests.support.tables import (
    collect_as_dicts,
    assert_same_rows,
    get_executed_plan,
    settings,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
AGGRESSIVE_SKEW_SPLITS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def create_skewed_df(spark, num_rows, value_expr="id AS value"):
    return spark.range(num_rows).selectExpr("if(id % 3 = 0, -1, id) AS key", value_expr)


def largest_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_finds_hot_keys_across_different_key_types(spark):
    bigint_df = create_skewed_df(spark, 60_000)
    int_df = bigint_df.withColumn("key", F.col("key").cast("int"))
    hot_keys = find_hot_keys([bigint_df, int_df], ["key"])
    assert len(hot_keys.sizes) == 1 and hot_keys.totals == [60_000, 60_000]
    assert (
        20_000
        <= int_df.filter(hot_keys.condition()).count()
        == hot_keys.rows / 2
        < 20_050
    )
    assert not find_hot_keys([bigint_df], ["value"])


@pytest.mark.parametrize("is_split", [False, True])
def test_join_matching_pairs_equals_plain_join(spark, request, is_split):
    if is_split:
        request.getfixturevalue("split_small_keys")
    rng = random.Random(2)

    def create_join_input(value_col, extra_hot_key):
        keys = [0] * 10 + [extra_hot_key] * 10 + [None, *range(30)]
        rows = [(rng.choice(keys), rng.choice([None, *range(9)])) for _ in range(150)]
        return spark.createDataFrame(rows, f"key int, {value_col} int")

    left_df = create_join_input("a", 1)
    right_df = create_join_input("b", 2)
    condition = ~F.col("a").eqNullSafe(F.col("b"))
    expected = collect_as_dicts(left_df.join(right_df, "key").filter(condition))
    assert_same_rows(
        join_matching_pairs(left_df, right_df, ["key"], condition), expected
    )


@pytest.mark.parametrize("hot_rows_on_the_right", [1, 300])
def test_grid_join_distributes_hot_key_across_partitions(spark, hot_rows_on_the_right):
    right_df = spark.range(9_000).selectExpr(
        f"if(id < {hot_rows_on_the_right}, -1, id) AS key", "id"
    )
    with settings(spark, NO_BROADCAST):
        joined_df = grid_join(
            create_skewed_df(spark, 30_000), right_df, ["key"]
        ).filter("key = -1")
        assert joined_df.count() == 10_000 * hot_rows_on_the_right
        assert largest_partition_fraction(joined_df) < 0.35


def test_grid_join_distributes_key_with_few_rows_but_high_fanout(spark):
    left_df, right_df = [
        spark.range(2_000_000).selectExpr(
            "if(id % 500 = 0, -1, id) AS key", f"id AS {name}"
        )
        for name in "ab"
    ]
    aggregates = F.count("*").alias("count"), F.bit_xor(F.xxhash64("key", "a", "b"))
    with settings(spark, NO_BROADCAST | {"spark.sql.shuffle.partitions": "16"}):
        joined_df = grid_join(left_df, right_df, ["key"])
        partition_stats = (
            joined_df.groupBy(F.spark_partition_id()).agg(*aggregates).collect()
        )
        expected_count, expected_checksum = (
            left_df.join(right_df, "key").agg(*aggregates).first()
        )
    assert sum(row["count"] for row in partition_stats) == expected_count == 17_996_000
    assert reduce(xor, [row[-1] for row in partition_stats]) == expected_checksum
    assert max(row["count"] for row in partition_stats) < expected_count / 4


def test_point_in_time_join_matches_only_containing_intervals(spark):
    rng = random.Random(6)

    def random_long():
        return rng.choice([-1, 1]) * rng.randrange(2 ** rng.choice([3, 8, 40, 63]))

    intervals = [
        (rng.randrange(2), *sorted([random_long(), random_long()])) for _ in range(150)
    ]
    intervals += [(0, None, 5), (0, 5, None), (1, None, None)]
    intervals_df = spark.createDataFrame(intervals, "key int, after long, until long")
    events_df = spark.createDataFrame(
        [(n % 3, random_long()) for n in range(150)], "key int, at long"
    )
    in_interval = "coalesce(after < at, true) AND coalesce(at <= until, true)"
    joined_df = point_in_time_join(
        events_df, intervals_df, ["key"], "at", "after", "until"
    )
    assert_same_rows(
        joined_df,
        collect_as_dicts(events_df.join(intervals_df, "key").filter(in_interval)),
    )


def test_unchanged_duplicates_are_not_compared_pairwise(spark):
    old_df = create_skewed_df(spark, 1_500_000, "0 AS value")
    new_df = old_df.withColumn("value", (F.col("key") == 5).cast("int"))
    assert [
        row.key for row in snapshot_changes(old_df, new_df, "key", ["value"]).collect()
    ] == [5]


def test_changed_duplicates_are_distributed_across_partitions(spark):
    old_df = spark.range(6_000).selectExpr("1 AS key", "0 AS value")
    new_df = spark.range(1_000).selectExpr("1 AS key", "1 AS value")
    changes_df = snapshot_changes(old_df, new_df, "key", ["value"])
    assert changes_df.count() == 6_000_000
    assert largest_partition_fraction(changes_df) < 0.35


def test_change_counts_does_not_materialize_row_pairs(spark):
    df = spark.range(100_000).selectExpr("1 AS key", "'x' AS site", "id AS amount")
    [counts] = change_counts(
        df, df, "key", ["site", "amount"], "site", "amount"
    ).collect()
    assert (counts.compared, counts.changed) == (10**10, 10**10 - 10**5)
    assert (counts.site_changes, counts.amount_changes, counts.net_change) == (
        0,
        counts.changed,
        0,
    )


def test_split_window_equals_plain_window_and_distributes_hot_key(spark):
    df = create_skewed_df(spark, 30_000, "nullif(id, 0) AS value").replace(
        -1, None, "key"
    )
    one = F.lit(1)
    window = Window.partitionBy("key").orderBy("value")
    expected_cols = {
        "before": F.lag(F.struct("value")).over(window),
        "after": F.lead(F.struct("value")).over(window),
        "so_far": F.sum(one).over(window),
        "total": F.sum(one).over(Window.partitionBy("key")),
    }
    result_df = SplitWindow(df, ["key"], ["value"]).add(
        df,
        before=previous("value"),
        after=lead_struct("value"),
        so_far=running_sum(one),
        total=group_sum(one),
    )
    assert_same_rows(result_df, collect_as_dicts(df.withColumns(expected_cols)))
    with settings(spark, NO_COALESCING):
        assert largest_partition_fraction(result_df.filter("total > 1")) < 0.35


def test_global_row_number_is_computed_across_partitions(spark):
    numbered_df = add_global_row_number(
        spark.range(20_000).withColumn("back", -F.col("id")), ["back"], "place"
    )
    assert numbered_df.filter("place = 20000 - id").count() == 20_000
    with settings(spark, NO_COALESCING):
        assert largest_partition_fraction(numbered_df.filter("place > 0")) < 0.35


def test_aqe_skew_join_applies_to_lookup_on_aggregated_table(spark):
    df = create_skewed_df(spark, 300_000, "xxhash64(id) AS value")
    counts_df = spark.range(-1, 50).groupBy(F.col("id").alias("key")).count()
    with settings(spark, NO_BROADCAST | AGGRESSIVE_SKEW_SPLITS):
        result_df = lookup(df, counts_df, ["key"]).agg(F.max("value"), F.sum("count"))
        assert "skew=true" in get_executed_plan(result_df)


def test_aqe_skew_join_applies_to_merge_table_read(spark, folder):
    table = MergeTable(
        folder, "key bigint, value bigint, sequence bigint", ["key"], "sequence"
    )
    table.create(create_skewed_df(spark, 300_000, "xxhash64(id) AS value"))
    for batch_id in (0, 1):
        table.upsert(batch_id, spark.createDataFrame([(1, 0, batch_id)], table.schema))
        with settings(spark, NO_BROADCAST | AGGRESSIVE_SKEW_SPLITS):
            assert "skew=true" in get_executed_plan(table.read().agg(F.max("value")))
        table.compact()


def test_exact_statistics_on_skewed_groups(spark):
    df = spark.range(30_000).selectExpr("id % 3 > 0 AS key", "id * id % 20011 AS value")
    quantiles = {"median": MEDIAN, "p90": Fraction(9, 10)}
    expected = []
    for key in (False, True):
        values = sorted(n * n % 20011 for n in range(30_000) if (n % 3 > 0) == key)
        quantile_values = {
            name: values[ceil(q * len(values)) - 1] for name, q in quantiles.items()
        }
        stats = {"min": values[0], "max": values[-1], "mean": sum(values) / len(values)}
        expected.append({"key": key, "count": len(values)} | stats | quantile_values)
    assert_same_rows(exact_statistics(df, ["key"], "value", quantiles), expected)
