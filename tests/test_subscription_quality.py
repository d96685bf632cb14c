"""Test document schema, data quality and referential integrity against a Python reference."""

from collections import Counter, defaultdict

from tallyhouse.plans.subscriptions.quality import (
    ACCEPTED_TABLE,
    duplicate_subscriptions,
    subscription_dangling_devices,
    subscription_member_drift,
    subscription_quarantine,
    subscription_schema_inference,
)
from tests.support.document_model import (
    BOOLEAN_FIELDS,
    TRACKED_FIELDS,
    Document,
    JsonFloat,
    deduplicate_by_max_text,
    get_subscription_documents,
    inject_document_id,
    subscriptions,
)
from tests.support.tables import Tables, assert_same_rows


def infer_schema_paths(path, values):
    type_names = {
        bool: "boolean",
        int: "long",
        JsonFloat: "double",
        str: "string",
        list: "array",
    }
    non_null = [value for value in values if value is not None]
    overflow_types = {
        "double"
        for value in non_null
        if type(value) is int and not -(2**63) <= value < 2**63
    }
    data_types = {
        type_names.get(type(value), "struct") for value in non_null
    } | overflow_types
    data_types = {"double"} if data_types == {"long", "double"} else data_types
    data_type = data_types.pop() if len(data_types) == 1 else "string"
    if path:
        yield {"path": path[1:], "data_type": data_type}
    if data_type == "array":
        yield from infer_schema_paths(
            f"{path}[]", [item for value in non_null for item in value]
        )
    if data_type == "struct":
        for name in {name for value in non_null for name in value}:
            yield from infer_schema_paths(
                f"{path}.{name}", [value.get(name) for value in non_null]
            )


def test_schema_inference(spark, tables):
    expected = infer_schema_paths("", [doc.raw for doc in subscriptions(tables)])
    assert_same_rows(subscription_schema_inference(spark, tables.dir), expected)


def test_member_drift(spark, tables):
    type_names = {
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
        type(None): "null",
    }
    documents = subscriptions(tables)
    created_times = defaultdict(list)
    for doc in documents:
        for name, value in doc.raw.items():
            created_times[name, type_names.get(type(value), "number")].append(
                doc.raw.get("created_on_time")
            )
    expected = [
        {
            "member_name": name,
            "json_type": json_type,
            "documents": len(timestamps),
            "share": len(timestamps) / len(documents),
            "is_recorded": name in TRACKED_FIELDS,
            "first_created": min(
                (ts for ts in timestamps if isinstance(ts, str)), default=None
            ),
        }
        for (name, json_type), timestamps in created_times.items()
    ]
    assert_same_rows(subscription_member_drift(spark, tables.dir), expected)


def write_document_dump(folder, *documents):
    """Write test tables with the documents under one subscription key and return the directory."""
    rows = [{"document_id": "subscription_1", "document": text} for text in documents]
    return Tables.write(folder, userdata_entry=rows).dir


def test_member_drift_ignores_non_string_creation_times(spark, tmp_path):
    duplicate_key_json = '{"a":"x","a":2.5,"created_on_time":"2024"}'
    data_dir = write_document_dump(
        tmp_path, '{"a":1,"created_on_time":1}', duplicate_key_json
    )
    drift_df = subscription_member_drift(spark, data_dir).filter("member_name = 'a'")
    assert drift_df.collect() == [("a", "number", 2, 1.0, False, "2024")]


def test_non_string_embedded_id_is_not_reported_as_mistyped_flag(spark, tmp_path):
    conflict_json = '{"document_id":5,"document_id":"5"}'
    data_dir = write_document_dump(
        tmp_path, '{"document_id":{"a":1,"a":2}}', '{"document_id":5}', conflict_json
    )
    quarantined_rows = subscription_quarantine(spark, data_dir).collect()
    assert quarantined_rows == [("subscription_1", conflict_json, "key_conflict")]


def get_quality_issue(doc):
    if doc.raw is None:
        return "null_document" if doc.text is None else "malformed"
    if inject_document_id(doc).raw is None:
        return "splice_broken"
    if any(map(doc.is_mistyped, BOOLEAN_FIELDS)):
        return "mistyped_flag"
    embedded_id = doc.raw.get("document_id")
    return (
        "key_conflict"
        if isinstance(embedded_id, str) and embedded_id != doc.key
        else None
    )


def test_quarantine(spark, tables, warehouse):
    rows = [
        ({"document_id": doc.key, "document": doc.text}, get_quality_issue(doc))
        for doc in get_subscription_documents(tables.rows("userdata_entry"))
    ]
    quarantine_df = subscription_quarantine(spark, tables.dir, warehouse)
    assert_same_rows(
        quarantine_df, [row | {"reason": issue} for row, issue in rows if issue]
    )
    assert_same_rows(
        warehouse.read(ACCEPTED_TABLE), [row for row, issue in rows if not issue]
    )


def test_dangling_devices(spark, tables):
    owners_by_key = defaultdict(set)
    for row in tables.rows("userdata_entry"):
        owners_by_key[row["document_id"]].add(
            Document(None, row["document"])["account_user_id"]
        )
    problems = set()
    for doc in subscriptions(tables):
        for serial in {
            *doc.present("device_serial_numbers"),
            doc["device_serial_number"],
        } - {None}:
            device_owners = owners_by_key.get(f"device_{serial}")
            if device_owners is None:
                problems.add((doc.key, serial, "missing"))
            elif device_owners != {None} and doc[
                "account_user_id"
            ] not in device_owners | {None}:
                problems.add((doc.key, serial, "other_owner"))
    expected = [
        dict(zip(("document_id", "serial_number", "problem"), row)) for row in problems
    ]
    assert_same_rows(subscription_dangling_devices(spark, tables.dir), expected)


def test_duplicates(spark, tables):
    def build_dedup_key(doc):
        return (
            doc["account_user_id"],
            frozenset(doc.present("device_serial_numbers")),
            frozenset(map(str.lower, doc.present("events"))),
            frozenset(map(str.lower, doc.present("notification_types"))),
            frozenset(tuple(block.values()) for block in doc.present("time_blocks")),
        )

    dedup_keys = {
        doc_id: build_dedup_key(doc)
        for doc_id, doc in deduplicate_by_max_text(subscriptions(tables)).items()
    }
    group_sizes = Counter(dedup_keys.values())
    canonical_ids = {
        dedup_keys[doc_id]: doc_id for doc_id in sorted(dedup_keys, reverse=True)
    }
    expected = [
        {
            "document_id": doc_id,
            "account_user_id": dedup_key[0],
            "keeper_id": canonical_ids[dedup_key],
            "group_size": group_sizes[dedup_key],
        }
        for doc_id, dedup_key in dedup_keys.items()
        if dedup_key[0] is not None and dedup_key[1] and group_sizes[dedup_key] > 1
    ]
    assert_same_rows(duplicate_subscriptions(spark, tables.dir), expected)
