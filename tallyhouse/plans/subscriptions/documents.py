"""Subscription document schema and helpers for reading subscriptions from the document store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructType,
)

from tallyhouse.functions.lists import array_or_empty, value_set
from tallyhouse.operators.documents import (
    MEMBERS_COLUMN,
    is_object,
    member,
    parse_documents,
    select_documents,
)
from tallyhouse.sources.datasets import build_struct_type

SUBSCRIPTION_MARKER = "subscription_"


def _wrapped_list_type(element_type: DataType) -> StructType:
    """Return the schema of a ``{"type": ..., "values": [...]}`` list, minus the unused ``type``."""
    return build_struct_type(values=ArrayType(element_type))


_TEXT, _FLAG = StringType(), BooleanType()
_TEXT_LIST = _wrapped_list_type(_TEXT)
# Some producers quote numeric values, so numbers are read as strings.
_NUMBER = StringType()

# Known fields of a subscription document, all optional. Names match the document store exactly.
RECORDED_MEMBERS: dict[str, DataType] = {
    "access_events": _TEXT_LIST,
    "access_groups": _TEXT_LIST,
    "access_schedule_id": _TEXT,
    "account_user_id": _TEXT,
    "account_users": _TEXT_LIST,
    "allZones": _FLAG,
    "created_by_user_id": _TEXT,
    "created_on_time": _TEXT,
    "device_serial_number": _TEXT,
    "device_serial_numbers": _TEXT_LIST,
    "device_type": _TEXT,
    "document_id": _TEXT,
    "email_notification_list": _TEXT_LIST,
    "enabled": _FLAG,
    "entry_code_uses_exceeded": _FLAG,
    "entry_code_uses_exceeded_amount": _NUMBER,
    "entry_code_uses_exceeded_id": _TEXT,
    "entry_code_uses_exceeded_time_period": _NUMBER,
    "events": _TEXT_LIST,
    "isChanged": _FLAG,
    "is_default": _FLAG,
    "name": _TEXT,
    "nest_zone_ids": _wrapped_list_type(LongType()),
    "nest_zones": _TEXT,
    "notification_delay_minutes": _NUMBER,
    "notification_types": _TEXT_LIST,
    "recipientUserIds": _TEXT_LIST,
    "subscription_id": _TEXT,
    "time_blocks": _wrapped_list_type(
        build_struct_type(day=_TEXT, from_time=_TEXT, to_time=_TEXT)
    ),
    "type": _TEXT,
    "updated_on_time": _TEXT,
    "zones": _TEXT_LIST,
}
FLAG_MEMBERS = [
    name for name, data_type in RECORDED_MEMBERS.items() if data_type == _FLAG
]
VALUE_LISTS = [
    name
    for name, data_type in RECORDED_MEMBERS.items()
    if isinstance(data_type, StructType) and name != "time_blocks"
]


def recorded_schema(*fields: str) -> StructType:
    """Build a schema of the given known fields (default: all). The parser skips other fields."""
    return build_struct_type(
        **{name: RECORDED_MEMBERS[name] for name in fields or RECORDED_MEMBERS}
    )


def list_values(name: str) -> Column:
    """Return a list field's values as an array, or null if the field or its values are missing."""
    return member(name, "values")


def watched_devices() -> Column:
    """Return the distinct serial numbers in the device list and the legacy single-device field."""
    serial_numbers = array_or_empty(list_values("device_serial_numbers"))
    return value_set(F.array_append(serial_numbers, member("device_serial_number")))


def filter_subscription_rows(df: DataFrame) -> DataFrame:
    """Filter a snapshot or change feed to rows whose key contains the subscription marker."""
    return select_documents(df, SUBSCRIPTION_MARKER)


def subscriptions(df: DataFrame, *fields: str) -> DataFrame:
    """Parse the given subscription fields, dropping documents that are not JSON objects."""
    return parse_documents(
        filter_subscription_rows(df), recorded_schema(*fields)
    ).filter(is_object())


def deduplicate_subscriptions(df: DataFrame, *fields: str) -> DataFrame:
    """Deduplicate `subscriptions` by key, keeping the row whose raw document sorts last."""
    by_key = subscriptions(df, *fields).groupBy("document_id")
    return by_key.agg(F.max_by(MEMBERS_COLUMN, "document").alias(MEMBERS_COLUMN))


def deduplicate_documents(df: DataFrame) -> DataFrame:
    """Deduplicate a snapshot by key, keeping the raw document that sorts last.

    Null keys are dropped. The document is null only if every document for that key is null.
    """
    by_key = df.filter(F.col("document_id").isNotNull()).groupBy("document_id")
    return by_key.agg(F.max("document").alias("document"))
