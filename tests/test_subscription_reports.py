"""Test the subscription reports against a Python reference."""

from collections import defaultdict
from itertools import product

import pytest

from tallyhouse.plans.subscriptions.reports import (
    account_sharing_groups,
    account_subscription_profile,
    approx_subscription_reach,
    notification_usage_summary,
    schedule_pattern_summary,
)
from tests.support.document_model import deduplicate_by_max_text, subscriptions
from tests.support.graph_model import components
from tests.support.tables import assert_same_rows


def get_distinct_values(documents, field):
    return {value for doc in documents for value in doc.present(field)}


def get_account_user_ids(documents):
    return {doc["account_user_id"] for doc in documents} - {None}


def test_usage_summary(spark, tables):
    groups = defaultdict(list)
    for doc in subscriptions(tables):
        dimension_values = [
            set(map(str.lower, doc.present(field))) or {None}
            for field in ("events", "notification_types")
        ]
        for event, channel in product(*dimension_values):
            groups[doc["device_type"], event, channel].append(doc)
    expected = [
        {
            **dict(zip(("device_type", "event_name", "channel"), key)),
            "subscriptions": len(group),
            "enabled_subscriptions": sum(doc["enabled"] is True for doc in group),
            "accounts": len(get_account_user_ids(group)),
        }
        for key, group in groups.items()
    ]
    assert_same_rows(notification_usage_summary(spark, tables.dir), expected)


def test_schedule_patterns(spark, tables):
    key_cols = ("days_of_week", "from_time", "to_time")
    groups = defaultdict(list)
    for doc in subscriptions(tables):
        windows = {
            (block["from_time"], block["to_time"])
            for block in doc.present("time_blocks")
        }
        groups[tuple(map(doc.flat_row().get, key_cols))].append(len(windows) > 1)
    expected = [
        {
            **dict(zip(key_cols, key)),
            "subscriptions": len(group),
            "with_other_times": sum(group),
        }
        for key, group in groups.items()
    ]
    assert_same_rows(schedule_pattern_summary(spark, tables.dir), expected)


def test_account_profile(spark, tables):
    groups, expected = defaultdict(list), []
    for doc in deduplicate_by_max_text(subscriptions(tables)).values():
        groups[doc["account_user_id"]].append(doc)
    groups.pop(None, None)
    for account_id, group in groups.items():
        addresses = get_distinct_values(group, "email_notification_list")
        timestamps = {
            doc[field]
            for doc in group
            for field in ("created_on_time", "updated_on_time")
        }
        expected.append(
            {
                "account_user_id": account_id,
                "subscriptions": len(group),
                "enabled_subscriptions": sum(doc["enabled"] is True for doc in group),
                "devices": len(get_distinct_values(group, "device_serial_numbers")),
                "recipients": len(get_distinct_values(group, "recipientUserIds")),
                "email_addresses": len(
                    {address.lower().strip(" ") for address in addresses}
                ),
                "last_change": max(timestamps - {None}, default=None),
            }
        )
    assert_same_rows(account_subscription_profile(spark, tables.dir), expected)


def test_approx_reach_is_within_tolerance_of_exact_counts(spark, tables):
    groups = defaultdict(list)
    for doc in subscriptions(tables):
        if doc["enabled"]:
            groups[False, doc["device_type"]].append(doc)
            groups[True, None].append(doc)
    rows = approx_subscription_reach(spark, tables.dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        group = groups.pop((row.is_total, row.device_type))
        fields = "device_serial_numbers", "recipientUserIds"
        value_sets = [get_distinct_values(group, field) for field in fields]
        exact_counts = [
            len(values) for values in (get_account_user_ids(group), *value_sets)
        ]
        assert row.subscriptions == len(group)
        assert [row.accounts, row.devices, row.recipients] == pytest.approx(
            exact_counts, rel=0.03
        )


def test_sharing_groups(spark, tables):
    edges = [
        (owner, user)
        for doc in subscriptions(tables)
        if (owner := doc["account_user_id"]) is not None
        for user in [
            owner,
            *doc.present("recipientUserIds"),
            *doc.present("account_users"),
        ]
    ]
    expected = [
        {"user_id": user, "group_id": min(group), "group_size": len(group)}
        for group in components(edges)
        for user in group
    ]
    assert_same_rows(account_sharing_groups(spark, tables.dir), expected)
