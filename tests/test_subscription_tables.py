"""Test the per-subscription tables against a Python reference."""

import re
from datetime import datetime

from tallyhouse.plans.subscriptions.tables import (
    REJECT_TABLE,
    subscription_list_bridge,
    subscription_membership_flags,
    subscription_time_blocks,
    subscription_weekly_minutes,
    subscriptions_nested_table,
)
from tests.support.document_model import (
    DERIVED_FLAG_SOURCES,
    STRING_ARRAY_FIELDS,
    WEEKDAYS,
    get_subscription_documents,
    subscriptions,
    encode_weekdays,
)
from tests.support.tables import assert_same_rows


def try_parse_int(text):
    is_int64 = re.fullmatch(r"-?[0-9]+", text or "") and -(2**63) <= int(text) < 2**63
    return int(text) if is_int64 else None


def try_parse_utc_timestamp(text):
    try:
        return (
            datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")
            if len(text or "") == 20
            else None
        )
    except ValueError:
        return None


def test_nested_table(spark, tables, warehouse):
    passthrough_fields = (
        """subscription_id account_user_id name enabled events notification_types
        device_serial_numbers nest_zone_ids time_blocks""".split()
    )
    expected = [
        {
            "document_id": doc.key,
            "notification_delay_minutes": try_parse_int(
                doc["notification_delay_minutes"]
            ),
            "created_on_time": try_parse_utc_timestamp(doc["created_on_time"]),
            **{field: doc[field] for field in passthrough_fields},
        }
        for doc in subscriptions(tables)
    ]
    assert_same_rows(subscriptions_nested_table(spark, tables.dir, warehouse), expected)
    rejected = [
        doc
        for doc in get_subscription_documents(tables.rows("userdata_entry"))
        if doc.raw is None
    ]
    assert_same_rows(
        warehouse.read(REJECT_TABLE),
        [{"document_id": doc.key, "document": doc.text} for doc in rejected],
    )


def test_membership_flags(spark, tables):
    expected = []
    for doc in subscriptions(tables):
        flags = {
            flag: value in map(str.lower, doc.present(field))
            for flag, (field, value) in DERIVED_FLAG_SOURCES.items()
        }
        has_mismatch = not flags.items() <= doc.flat_row().items()
        expected.append(
            {"document_id": doc.key, **flags, "differs_from_exact": has_mismatch}
        )
    assert_same_rows(subscription_membership_flags(spark, tables.dir), expected)


def test_time_blocks(spark, tables):
    expected = [
        {
            "document_id": doc.key,
            "block_no": block_no,
            "day_name": block["day"],
            "from_time": block["from_time"],
            "to_time": block["to_time"],
            "days_of_week": encode_weekdays([block["day"]]),
        }
        for doc in subscriptions(tables)
        for block_no, block in enumerate(doc["time_blocks"] or [], start=1)
        if block is not None
    ]
    assert_same_rows(subscription_time_blocks(spark, tables.dir), expected)


def test_list_bridge(spark, tables, warehouse):
    expected = [
        {
            "document_id": doc.key,
            "list_name": field,
            "item_no": item_no,
            "item": str(item),
        }
        for doc in subscriptions(tables)
        for field in [*STRING_ARRAY_FIELDS, "nest_zone_ids"]
        for item_no, item in enumerate(doc[field] or [], start=1)
        if item is not None
    ]
    assert_same_rows(subscription_list_bridge(spark, tables.dir, warehouse), expected)
    dir_entries = warehouse.location("subscription_list_items").names()
    assert {f"list_name={row['list_name']}" for row in expected} <= set(dir_entries)


def minutes_of(block):
    """Return the minutes of the week covered by a time block, or None if it is invalid."""
    minute_by_time = {
        f"{minute // 60:02}:{minute % 60:02}": minute for minute in range(24 * 60 + 1)
    }
    if block is None or block["day"] not in WEEKDAYS or block["from_time"] == "24:00":
        return None
    start = minute_by_time.get(block["from_time"])
    end = minute_by_time.get(block["to_time"])
    if start is None or end is None:
        return None
    day_offset = WEEKDAYS.index(block["day"]) * 1440
    span = range(start, end + 1440 if end < start else end)
    return {(day_offset + minute) % 10_080 for minute in span}


def test_weekly_minutes(spark, tables):
    expected = []
    for doc in subscriptions(tables):
        spans = list(map(minutes_of, doc["time_blocks"] or []))
        valid_spans = [span for span in spans if span is not None]
        expected.append(
            {
                "document_id": doc.key,
                "covered_minutes": len(set().union(*valid_spans)),
                "usable_blocks": len(valid_spans),
                "unusable_blocks": len(spans) - len(valid_spans),
            }
        )
    assert_same_rows(subscription_weekly_minutes(spark, tables.dir), expected)
