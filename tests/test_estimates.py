"""Tests that compare the approximation and sampling jobs against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tallyhouse.operators.counting import find_heavy_hitters
from tallyhouse.plans.ridership.stations import (
    DURATION_QUANTILES,
    approx_duration_quantiles,
)
from tallyhouse.plans.snapshots.audit import (
    approx_snapshot_overlap,
    estimate_overlap,
    monthly_sketches,
    sample_trips_by_id,
    trip_paired_sample,
)
from tallyhouse.plans.trips import TRACKED_COLUMNS
from tallyhouse.sources.datasets import SNAPSHOT_TABLES
from tests.support.tables import assert_same_rows
from tests.support.trip_model import started_at


def test_quantiles_are_observed_durations_within_rank_error(spark, tables):
    durations = defaultdict(list)
    for row in tables.rows("trip_data_new"):
        if row["start_station"] is not None and (row["duration"] or 0) > 0:
            durations[row["start_station"]].append(row["duration"])
            durations[None].append(row["duration"])
    rows = approx_duration_quantiles(spark, tables.dir).collect()
    assert Counter(row.start_station for row in rows) == Counter(durations.keys())
    for row in rows:
        values = sorted(durations[row.start_station])
        assert row.trips == len(values)
        for name, quantile in DURATION_QUANTILES.items():
            ranks = range(
                bisect_left(values, row[name]) + 1, bisect_right(values, row[name]) + 1
            )
            assert (
                min(abs(rank - quantile * row.trips) for rank in ranks)
                <= 0.002 * row.trips + 1
            )


def test_overlap_of_small_months_is_exact(spark, tables):
    trips_by_month = defaultdict(lambda: (set(), set()))
    for snapshot_index, table_name in enumerate(SNAPSHOT_TABLES):
        for row in tables.rows(table_name):
            if row["trip_id"] is not None:
                month = started_at(row) and f"{started_at(row):%Y-%m}"
                trips_by_month[month][snapshot_index].add(
                    (row["trip_id"], *[row[name] for name in TRACKED_COLUMNS])
                )
    expected = [
        {"trip_month": month, "old_items": len(old), "new_items": len(new)}
        | {"overlap": len(old & new) / len(old | new)}
        for month, (old, new) in trips_by_month.items()
    ]
    assert_same_rows(approx_snapshot_overlap(spark, tables.dir), expected)


def test_overlap_of_large_month_has_bounded_error_and_sketch_size(spark):
    constant_exprs = (
        "'7/4/2024 9:05' AS start_date",
        "60 AS duration",
        "'Hub' AS start_station",
    )
    old_sketches_df, new_sketches_df = [
        monthly_sketches(
            spark.range(*id_range).selectExpr("id AS trip_id", *constant_exprs)
        )
        for id_range in ((0, 300_000), (100_000, 500_000))
    ]
    [estimate] = estimate_overlap(old_sketches_df, new_sketches_df).collect()
    assert estimate[1:] == pytest.approx((300_000, 400_000, 0.4), rel=0.04)
    assert len(new_sketches_df.first().sketch) < 300_000


def test_heavy_hitters_among_many_rare_keys(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 100 = 1 THEN -2 WHEN id < 400 THEN -3 ELSE id END"
    df = spark.range(300_000).selectExpr(f"{key_expr} AS key")
    assert dict(find_heavy_hitters(df, ["key"], 0.002, "rows").collect()) == {
        -1: 100_000,
        -2: 2_000,
    }


def test_paired_sample_keeps_all_rows_of_sampled_ids_in_both_snapshots(
    spark, tables, warehouse
):
    counts = trip_paired_sample(spark, tables.dir, warehouse).collect()
    sampled_ids = {row.trip_id for row in counts}
    assert len(sampled_ids) == len(counts) and None not in sampled_ids
    for table_name, count_column in zip(SNAPSHOT_TABLES, ("old_rows", "new_rows")):
        expected_rows = [
            row for row in tables.rows(table_name) if row["trip_id"] in sampled_ids
        ]
        assert_same_rows(warehouse.read(f"{table_name}_sample"), expected_rows)
        expected_counts = Counter(row["trip_id"] for row in expected_rows)
        assert all(row[count_column] == expected_counts[row.trip_id] for row in counts)


def test_sample_is_uniform_over_ids_and_nested_across_rates(spark):
    trips_df = spark.range(0, 2_000_000, 20).toDF("trip_id")
    small_sample, large_sample = [
        {row[0] for row in sample_trips_by_id(trips_df, rate, 0).collect()}
        for rate in (0.05, 0.2)
    ]
    assert small_sample < large_sample
    decile_counts = Counter(trip_id // 200_000 for trip_id in small_sample)
    assert all(
        abs(decile_counts[decile] - 500) < 4 * math.sqrt(475) for decile in range(10)
    )
