"""Operators for diffing and merging two snapshots of a table.

Values are compared exactly as stored, with null-safe equality. Snapshots are unioned and grouped
rather than joined, so duplicate keys are aggregated before the shuffle and cause no join fan-out.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyhouse.functions.columns import column, columns, differs, sum_or_zero
from tallyhouse.functions.fingerprints import hash_bucket, row_fingerprint
from tallyhouse.operators.counting import count_by
from tallyhouse.operators.pairing import grid_join
from tallyhouse.operators.skew import cluster_by_key, find_hot_keys, lookup
from tallyhouse.operators.windows import SplitWindow, group_sum, other_row_value
from tallyhouse.sources.scratch import materialize

IS_NEW = "is_new"
# Maximum number of key blocks to compare. Bounds per-task aggregation state and broadcast size.
MAX_BLOCKS = 65_536

_BLOCK_DIFFERS = "_block_differs"


def union_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Union both snapshots, flagging each row's origin with `IS_NEW`."""
    return old_df.withColumn(IS_NEW, F.lit(False)).unionByName(
        new_df.withColumn(IS_NEW, F.lit(True))
    )


def count_by_snapshot(
    union_df: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate `union_snapshots` output to ``old_rows``, ``new_rows`` and any extra aggregates."""
    is_new = F.col(IS_NEW)
    counts = F.count_if(~is_new).alias("old_rows"), F.count_if(is_new).alias("new_rows")
    return union_df.groupBy(columns(by)).agg(*counts, *extra_aggs)


def snapshot_diff(
    old_df: DataFrame, new_df: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key whose set of distinct rows differs, with its row counts.

    ``change_type`` is 'inserted', 'deleted', 'updated' (the tracked values differ) or 'untracked'.
    """
    fingerprints_df = _union_with_non_null_keys(old_df, new_df, key).select(
        column(key),
        row_fingerprint(tracked_cols).alias("_tracked"),
        row_fingerprint(old_df.columns).alias("_whole"),
        IS_NEW,
    )
    totals = [F.sum(side).alias(side) for side in ("old_rows", "new_rows")]
    has_unmatched = F.bool_or((F.col("old_rows") == 0) | (F.col("new_rows") == 0))
    change_type = (
        F.when(F.col("old_rows") == 0, "inserted")
        .when(F.col("new_rows") == 0, "deleted")
        .when(F.col("tracked_differ"), "updated")
        .otherwise("untracked")
    )
    return (
        count_by_snapshot(
            cluster_by_key(fingerprints_df, [key]), [key, "_tracked", "_whole"]
        )
        .groupBy(column(key), "_tracked")
        .agg(*totals, has_unmatched.alias("differ"))
        .groupBy(column(key))
        .agg(
            *totals,
            has_unmatched.alias("tracked_differ"),
            F.bool_or("differ").alias("differ"),
        )
        .filter("differ")
        .select(column(key), change_type.alias("change_type"), "old_rows", "new_rows")
    )


def explode_changed_fields(
    before: Column, after: Column, field_names: Sequence[str], label: str
) -> Column:
    """Explode the differing fields of two structs into ``(label, old_value, new_value)`` strings."""
    candidates = [
        F.struct(
            F.lit(name).alias(label),
            before[name].cast("string").alias("old_value"),
            after[name].cast("string").alias("new_value"),
        )
        for name in field_names
    ]
    changed_fields = F.filter(
        F.array(*candidates), lambda field: differs(field.old_value, field.new_value)
    )
    return F.inline(changed_fields)


def field_changes(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return one row per changed field, for keys with exactly one distinct row in each snapshot."""
    value_cols = [name for name in old_df.columns if name != key]
    union_df = _union_with_non_null_keys(old_df, new_df, key)
    hot_keys = find_hot_keys([union_df], [key])
    candidates_df = _filter_to_shared_blocks(
        union_df, key, sum(hot_keys.totals)
    ).filter(_BLOCK_DIFFERS)
    clustered_df = cluster_by_key(candidates_df.drop(_BLOCK_DIFFERS), [key], hot_keys)

    def get_unique_row(in_snapshot: Column) -> Column:
        fingerprint = F.when(in_snapshot, F.col("_print"))
        row = F.first(
            F.when(in_snapshot, F.struct(*columns(value_cols))), ignorenulls=True
        )
        return F.when(F.min(fingerprint) == F.max(fingerprint), row)

    return (
        clustered_df.withColumn("_print", row_fingerprint(value_cols))
        .groupBy(column(key))
        .agg(
            get_unique_row(~F.col(IS_NEW)).alias("old"),
            get_unique_row(F.col(IS_NEW)).alias("new"),
        )
        .filter(F.col("old") != F.col("new"))
        .select(
            column(key),
            explode_changed_fields(
                F.col("old"), F.col("new"), value_cols, "column_name"
            ),
        )
    )


def key_audit(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Report row counts, distinct row counts and join output size for null and duplicate keys."""
    # The null key can have billions of distinct rows, enough for a 64-bit hash to collide.
    fingerprints = {
        f"_print_{seed}": row_fingerprint(old_df.columns, seed) for seed in (0, 1)
    }
    fingerprints_df = (
        union_snapshots(old_df, new_df)
        .withColumns(fingerprints)
        .select(column(key), *fingerprints, IS_NEW)
    )
    old_rows = F.col("old_rows")
    new_rows = F.col("new_rows")
    is_null_key = column(key).isNull()
    return (
        count_by_snapshot(cluster_by_key(fingerprints_df, [key]), [key, *fingerprints])
        .groupBy(column(key))
        .agg(
            F.sum(old_rows).alias("old_rows"),
            F.sum(new_rows).alias("new_rows"),
            F.count_if(old_rows > 0).alias("old_variants"),
            F.count_if(new_rows > 0).alias("new_variants"),
        )
        .filter(is_null_key | (old_rows > 1) | (new_rows > 1))
        .withColumn("join_rows", F.when(is_null_key, 0).otherwise(old_rows * new_rows))
    )


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert source into target, returning one row per non-null key with its ``merge_action``.

    Each key keeps its greatest source row, falling back to its greatest target row.
    """
    value_struct = F.struct(*columns(name for name in source.columns if name != key))
    old_row, new_row = F.col("old"), F.col("new")
    merge_action = (
        F.when(old_row.isNull(), "inserted")
        .when(new_row.isNull(), "kept")
        .when(old_row == new_row, "unchanged")
        .otherwise("updated")
    )
    return (
        cluster_by_key(
            _union_with_non_null_keys(
                target.select(columns(source.columns)), source, key
            ),
            [key],
        )
        .groupBy(column(key))
        .agg(
            F.max(F.when(~F.col(IS_NEW), value_struct)).alias("old"),
            F.max(F.when(F.col(IS_NEW), value_struct)).alias("new"),
        )
        .select(
            column(key),
            F.coalesce(new_row, old_row).alias("_row"),
            merge_action.alias("merge_action"),
        )
        .select(column(key), "_row.*", "merge_action")
    )


def count_deltas(
    old_df: DataFrame, new_df: DataFrame, key: str, group_cols: Sequence[str]
) -> DataFrame:
    """Count the ``(key, *group_cols)`` rows added and removed in each group that changed."""
    delta = F.col("new_rows") - F.col("old_rows")
    return (
        count_by_snapshot(union_snapshots(old_df, new_df), [key, *group_cols])
        .filter(delta != 0)
        .groupBy(columns(group_cols))
        .agg(
            F.sum(F.greatest(delta, F.lit(0))).alias("added"),
            F.sum(F.greatest(-delta, F.lit(0))).alias("removed"),
        )
    )


def partition_differences(
    old_df: DataFrame, new_df: DataFrame, partition_col: str
) -> DataFrame:
    """Return each partition's old and new row counts and whether its content ``differs``.

    Only aggregates are shuffled: each side's checksum is the sum of its row fingerprints, which is
    order-independent and, unlike XOR, detects any number of duplicate rows.
    """
    fingerprint = row_fingerprint(old_df.columns).cast("decimal(20,0)")
    checksum_delta = F.sum(F.when(F.col(IS_NEW), fingerprint).otherwise(-fingerprint))
    partitions_df = count_by_snapshot(
        union_snapshots(old_df, new_df),
        [partition_col],
        (checksum_delta != 0).alias("differs"),
    )
    return partitions_df.withColumn(
        "differs", F.col("differs") | (F.col("old_rows") != F.col("new_rows"))
    )


def rekey_matches(
    old_df: DataFrame, new_df: DataFrame, key: str, identity_cols: Sequence[str]
) -> DataFrame:
    """Match each deleted ``old_<key>`` to every inserted ``new_<key>`` with equal identity columns.

    The identity columns must all be non-null. A pair ``is_unambiguous`` if neither of its keys is
    in another pair.
    """
    union_df = _union_with_non_null_keys(old_df, new_df, key).select(
        *columns([key, *identity_cols]), IS_NEW
    )
    window = SplitWindow(union_df, [key], identity_cols)
    counts_df = window.add(
        union_df,
        lambda df: count_by_snapshot(df, [key, *identity_cols]),
        in_old=group_sum(F.col("old_rows")),
        in_new=group_sum(F.col("new_rows")),
    )
    is_deleted = F.col("in_new") == 0
    is_inserted = F.col("in_old") == 0
    has_identity = reduce(and_, [col.isNotNull() for col in columns(identity_cols)])
    unmatched_df = materialize(
        counts_df.filter((is_deleted | is_inserted) & has_identity)
    )
    old_key, new_key = f"old_{key}", f"new_{key}"
    matches_df = grid_join(
        unmatched_df.filter(is_deleted).select(
            column(key).alias(old_key), *columns(identity_cols)
        ),
        unmatched_df.filter(is_inserted).select(
            column(key).alias(new_key), *columns(identity_cols)
        ),
        identity_cols,
    )
    pairs_df = matches_df.select(columns([old_key, new_key])).distinct()
    match_counts_df = lookup(
        pairs_df, count_by(pairs_df, [old_key], "of_old"), [old_key]
    )
    match_counts_df = lookup(
        match_counts_df, count_by(pairs_df, [new_key], "of_new"), [new_key]
    )
    is_unambiguous = (F.col("of_old") == 1) & (F.col("of_new") == 1)
    return match_counts_df.select(
        *columns([old_key, new_key]), is_unambiguous.alias("is_unambiguous")
    )


def change_counts(
    old_df: DataFrame,
    new_df: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    by: str,
    amount: str,
) -> DataFrame:
    """Count the old/new row pairs that share a key, grouped by the old row's ``by`` column.

    ``compared`` counts all pairs, ``changed`` those that differ in any tracked column and
    ``<name>_changes`` those that differ in that column. ``net_change`` sums new minus old
    ``amount`` where both are non-null. ``by`` and ``amount`` must be tracked columns.

    The pairs are never materialized. An old row's mismatch count is the number of new rows with
    its key minus the number with equal values, so the cost stays linear for duplicate keys.
    """
    totals_df = materialize(
        _aggregate_pair_counts(
            _union_with_non_null_keys(old_df, new_df, key),
            key,
            tracked_cols,
            by,
            amount,
        )
    )
    field_hashes_df = (
        totals_df.filter(F.col("contested").isNotNull())
        .select("contested.*")
        .select(
            "*",
            F.posexplode(F.array(*[row_fingerprint([name]) for name in tracked_cols])),
        )
    )
    join_key = [key, "pos", "col"]
    match_counts_df = field_hashes_df.groupBy(columns(join_key)).agg(
        F.sum("new_rows").alias("agreeing")
    )
    mismatch_count = F.col("old_rows") * (F.col("partners") - F.col("agreeing"))
    field_mismatches_df = lookup(field_hashes_df, match_counts_df, join_key).select(
        column(by), "pos", mismatch_count.alias("differing")
    )
    field_counts = [
        sum_or_zero(
            F.when(F.col("pos") == index, F.col("differing")).otherwise(
                column(f"{name}_changes")
            )
        ).alias(f"{name}_changes")
        for index, name in enumerate(tracked_cols)
    ]
    return (
        totals_df.drop("contested")
        .unionByName(field_mismatches_df, allowMissingColumns=True)
        .groupBy(column(by))
        .agg(
            F.sum("compared").alias("compared"),
            F.sum("changed").alias("changed"),
            *field_counts,
            sum_or_zero("net_change").cast("bigint").alias("net_change"),
        )
        .filter(F.col("compared") > 0)
    )


def _aggregate_pair_counts(
    union_df: DataFrame, key: str, tracked_cols: Sequence[str], by: str, amount: str
) -> DataFrame:
    """Aggregate pair counts per ``by``, comparing fields via lag/lead for keys with two versions.

    Keys with more versions keep them in ``contested``, and the caller counts their field changes.
    """
    union_df = union_df.select(*columns([key, *tracked_cols]), IS_NEW)
    old_rows = F.col("old_rows")
    new_rows = F.col("new_rows")
    new_rows_per_key = F.col("partners")
    exact_amount = column(amount).cast("decimal(19,0)")
    window = SplitWindow(union_df, [key], tracked_cols)
    versions_df = window.add(
        union_df,
        lambda df: count_by_snapshot(df, [key, *tracked_cols]),
        versions=group_sum(F.lit(1)),
        partners=group_sum(new_rows),
        measured=group_sum(F.when(exact_amount.isNotNull(), new_rows).otherwise(0)),
        new_amount=group_sum(F.coalesce(exact_amount * new_rows, F.lit(0))),
        **{f"_other_{name}": other_row_value(name) for name in tracked_cols},
    )
    changed_pairs = old_rows * (new_rows_per_key - new_rows)
    other_values = {name: column(f"_other_{name}") for name in tracked_cols}
    two_version_changes = F.when(F.col("versions") == 2, changed_pairs)
    field_counts = [
        F.sum(
            F.when(differs(column(name), other_values[name]), two_version_changes)
        ).alias(f"{name}_changes")
        for name in tracked_cols
    ]
    version_struct = F.struct(
        *columns([key, *tracked_cols]), old_rows, new_rows, new_rows_per_key
    )
    net_change = old_rows * (F.col("new_amount") - exact_amount * F.col("measured"))
    return versions_df.groupBy(
        column(by), F.when(F.col("versions") > 2, version_struct).alias("contested")
    ).agg(
        F.sum(old_rows * new_rows_per_key).alias("compared"),
        F.sum(changed_pairs).alias("changed"),
        *field_counts,
        F.sum(net_change).alias("net_change"),
    )


def _filter_to_shared_blocks(
    union_df: DataFrame, key: str, row_count: int
) -> DataFrame:
    """Keep the rows whose key block exists in both snapshots, and flag the blocks that differ.

    Takes the output of `_union_with_non_null_keys`. Blocks are compared with
    `partition_differences`, so only aggregates are shuffled. Adjacent integer keys share a block,
    which leaves most blocks equal if changes are rare or clustered.
    """
    if isinstance(union_df.schema[key].dataType, IntegralType):
        # Block size scales with the table, leaving most block IDs free for gaps in the keys.
        bits = (4 * row_count // MAX_BLOCKS).bit_length()
        block_id = F.pmod(
            F.shiftright(column(key).cast("bigint"), bits), F.lit(MAX_BLOCKS)
        )
    else:
        block_id = hash_bucket([column(key)], MAX_BLOCKS)
    bucketed_df = union_df.withColumn("_block", block_id)
    old_df, new_df = (
        bucketed_df.filter(F.col(IS_NEW) == is_new).drop(IS_NEW)
        for is_new in (False, True)
    )
    shared_blocks_df = (
        partition_differences(old_df, new_df, "_block")
        .filter((F.col("old_rows") > 0) & (F.col("new_rows") > 0))
        .select("_block", F.col("differs").alias(_BLOCK_DIFFERS))
    )
    return bucketed_df.join(F.broadcast(materialize(shared_blocks_df)), "_block").drop(
        "_block"
    )


def _union_with_non_null_keys(
    old_df: DataFrame, new_df: DataFrame, key: str
) -> DataFrame:
    return union_snapshots(old_df, new_df).filter(column(key).isNotNull())
