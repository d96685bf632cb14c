"""Expressions that flatten a parsed subscription into the 38 notifications table columns."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.lists import (
    format_array,
    joined_equals_ignore_case,
    first_element,
    joined,
)
from tallyhouse.functions.schedules import weekday_code
from tallyhouse.operators.documents import is_corrupt, member
from tallyhouse.plans.subscriptions.documents import FLAG_MEMBERS, list_values

# Maps each flag column to its source list field and the value to match.
FLAG_COLUMNS = {
    "event_open": ("events", "open"),
    "event_closed": ("events", "closed"),
    "event_on": ("events", "on"),
    "event_off": ("events", "off"),
    "push_notification": ("notification_types", "pushnotification"),
    "email_notification": ("notification_types", "email"),
}


def exact_match_flags() -> dict[str, Column]:
    """Build the flag columns. The entire list must match, so "Open,Closed" sets no flag."""
    return {
        flag: joined_equals_ignore_case(list_values(name), value)
        for flag, (name, value) in FLAG_COLUMNS.items()
    }


def schedule_columns() -> dict[str, Column]:
    """Build the schedule columns, taking times from the first block and days from all blocks."""
    blocks = list_values("time_blocks")
    return {
        "from_time": first_element(blocks)["from_time"],
        "to_time": first_element(blocks)["to_time"],
        "days_of_week": weekday_code(joined(blocks["day"])),
    }


def notification_columns(document_id: Column) -> list[Column]:
    """Build the notifications table columns, in order, from ``document`` and its parsed fields."""

    def as_string(name: str) -> Column:
        return member(name).cast("string")

    def as_boolean(name: str) -> Column:
        return member(name).try_cast("boolean")

    def join_values(name: str) -> Column:
        return joined(list_values(name).cast("array<string>"))

    invalid_flags = [
        member(name).isNotNull() & as_boolean(name).isNull() for name in FLAG_MEMBERS
    ]
    is_invalid = reduce(or_, invalid_flags, is_corrupt())

    # Downstream consumers depend on these column names and their order.
    columns = {
        "document_id": document_id,
        "type": as_string("type"),
        "subscription_id": as_string("subscription_id"),
        "access_schedule_id": as_string("access_schedule_id"),
        "account_users": join_values("account_users"),
        "access_events": join_values("access_events"),
        "access_groups": join_values("access_groups"),
        "email_notification_list": join_values("email_notification_list"),
        "nest_zones": as_string("nest_zones"),
        "nest_zone_ids": format_array(list_values("nest_zone_ids")),
        "name": as_string("name"),
        "enabled": as_boolean("enabled"),
        "serialnumber": join_values("device_serial_numbers"),
        "device_type": as_string("device_type"),
        "accountuserid": as_string("account_user_id"),
        "notification_delay_minutes": as_string("notification_delay_minutes"),
        **exact_match_flags(),
        **schedule_columns(),
        "is_default": as_boolean("is_default"),
        "is_changed": as_boolean("isChanged"),
        "entry_code_uses_exceeded": as_boolean("entry_code_uses_exceeded"),
        "entry_code_uses_exceeded_amount": as_string("entry_code_uses_exceeded_amount"),
        "entry_code_uses_exceeded_id": as_string("entry_code_uses_exceeded_id"),
        "entry_code_uses_exceeded_time_period": as_string(
            "entry_code_uses_exceeded_time_period"
        ),
        "created_on_time": as_string("created_on_time"),
        "created_by_user_id": as_string("created_by_user_id"),
        "updated_on_time": as_string("updated_on_time"),
        "corrupt_record": F.when(is_invalid, F.col("document")),
        "allZones": as_boolean("allZones"),
        "recipientUserIds": join_values("recipientUserIds"),
        "zones": join_values("zones"),
    }
    return [expr.alias(name) for name, expr in columns.items()]
