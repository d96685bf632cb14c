"""Test rebuilding the flattened notifications table from the dump and upserting the change feed."""

import pytest

from tallyhouse.plans.core.notifications import (
    flatten_notifications,
    notifications_rebuild,
    notifications_rebuild_inferred,
)
from tallyhouse.plans.subscriptions.changes import (
    merge_mutations,
    notifications_upsert,
    open_current_notifications,
    subscription_change_history,
)
from tallyhouse.sources.datasets import DOCUMENTS_SCHEMA, load
from tests.support.document_model import (
    Document,
    deduplicate_by_max_text,
    get_subscription_documents,
    inject_document_id,
    get_subscription_mutations,
)
from tests.support.tables import collect_as_dicts, assert_same_rows, get_executed_plan

COLUMNS = (
    """document_id type subscription_id access_schedule_id account_users access_events
    access_groups email_notification_list nest_zones nest_zone_ids name enabled serialnumber
    device_type accountuserid notification_delay_minutes event_open event_closed event_on event_off
    push_notification email_notification from_time to_time days_of_week is_default is_changed
    entry_code_uses_exceeded entry_code_uses_exceeded_amount entry_code_uses_exceeded_id
    entry_code_uses_exceeded_time_period created_on_time created_by_user_id updated_on_time
    corrupt_record allZones recipientUserIds zones""".split()
)
BOOLEAN_COLUMNS = """enabled event_open event_closed event_on event_off push_notification
    email_notification is_default is_changed entry_code_uses_exceeded allZones""".split()

# Synthetic documents, some deliberately malformed, mapped to their expected column values.
CASES = {
    "{}": {"document_id": None, "corrupt_record": '{"document_id":"subscription_1", }'},
    ' {"name":"x"}': {
        "name": None,
        "zones": "",
        "event_on": False,
        "days_of_week": "mtwrfsu",
    },
    '{"name":"x"} trailing': {"document_id": "subscription_1", "corrupt_record": None},
    '{"document_id":"inner"}': {"document_id": "inner", "corrupt_record": None},
    '{"enabled":"yes","name":"x"}': {"enabled": None, "name": "x"},
    '{"enabled":"yes","enabled":true}': {"enabled": True, "corrupt_record": None},
    '{"enabled":true,"enabled":1}': {"enabled": None},
    '{"events":{"values":["Open"],"values":5}}': {"event_open": False},
    '{"events":{"values":5,"values":["Open"]}}': {
        "event_open": True,
        "corrupt_record": None,
    },
    r'{"zones":"{\"values\":[\"Porch\"]}","enabled":"true"}': {
        "zones": "",
        "enabled": None,
    },
    '{"name":1e2,"type":1e400}': {
        "name": "1e2",
        "type": "1e400",
        "corrupt_record": None,
    },
    '{"name":12345678901234567890.5}': {"name": "12345678901234567890.5"},
    '{"zones":{"values":[-1.50,"a:1.50",[2.0,"x"]]}}': {
        "zones": '-1.50,a:1.50,[2.0,"x"]'
    },
    '{"nest_zone_ids":{"values":[1.0]},"name":"x"}': {"nest_zone_ids": "", "name": "x"},
    '{"name":"x",1.5:2}': {"document_id": None, "name": None},
    '{"IsChanged":true}': {"is_changed": None, "corrupt_record": None},
    '{"events":{"values":["OPEN",null]}}': {"event_open": True, "event_closed": False},
    '{"events":{"values":["Open","Closed"]}}': {
        "event_open": False,
        "event_closed": False,
    },
    '{"name":"x","zones":{"values":["a" "b"]}}': {"document_id": None, "name": None},
    '{"nest_zone_ids":{"values":[1,null]}}': {"nest_zone_ids": "[1,null]"},
    '{"notification_delay_minutes":"7"}': {"notification_delay_minutes": "7"},
    '{"time_blocks":{"values":[]}}': {"from_time": None, "days_of_week": "mtwrfsu"},
    '{"time_blocks":{"values":[{"day":"Thursday","to_time":"09:00"},{"day":"Sunday"}]}}': {
        "to_time": "09:00",
        "days_of_week": "mtwRfsU",
    },
}


def create_documents_df(spark, *documents):
    return spark.createDataFrame(
        [("subscription_1", text) for text in documents], DOCUMENTS_SCHEMA
    )


def test_flatten_handles_edge_cases(spark):
    rows = collect_as_dicts(flatten_notifications(create_documents_df(spark, *CASES)))
    for row, (document, expected) in zip(rows, CASES.items(), strict=True):
        assert {name: row[name] for name in expected} == expected, document


def test_keep_keys_handles_documents_that_break_id_injection(spark):
    documents_df = create_documents_df(
        spark, "{}", ' {"name":"x"}', '{"document_id":"inner"}', "not JSON"
    )
    rows = flatten_notifications(documents_df, keep_keys=True).collect()
    assert {row.document_id for row in rows} == {"subscription_1"}
    actual = [(row["name"], row.corrupt_record) for row in rows]
    assert actual == [(None, None), ("x", None), (None, None), (None, "not JSON")]


def test_rebuild(spark, tables):
    documents = [
        doc
        for doc in get_subscription_documents(tables.rows("userdata_entry"))
        if doc.text is not None
    ]
    expected = [inject_document_id(doc).flat_row() for doc in documents]
    assert_same_rows(notifications_rebuild(spark, tables.dir), expected)


@pytest.mark.parametrize("job", [notifications_rebuild, notifications_rebuild_inferred])
def test_rebuild_overwrites_table_with_38_nullable_columns(
    spark, tables, warehouse, job
):
    job(spark, tables.dir, warehouse)
    job(spark, tables.dir, warehouse)
    stored_df = warehouse.read("notifications")
    assert stored_df.dtypes == [
        (name, "boolean" if name in BOOLEAN_COLUMNS else "string") for name in COLUMNS
    ]
    assert all(field.nullable for field in stored_df.schema)
    documents = get_subscription_documents(tables.rows("userdata_entry"))
    assert stored_df.count() == sum(doc.text is not None for doc in documents)


def test_flatten_scans_once_without_shuffle_or_python_udfs(spark, sample):
    plan = get_executed_plan(
        flatten_notifications(load(spark, sample.dir, "userdata_entry"))
    )
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_inferred_schema_gives_same_rows_for_valid_documents(spark, sample):
    valid_df = notifications_rebuild(spark, sample.dir).filter("corrupt_record IS NULL")
    assert valid_df.exceptAll(
        notifications_rebuild_inferred(spark, sample.dir)
    ).isEmpty()


def test_inferred_schema_preserves_values_dropped_by_fixed_schema(spark):
    documents_df = create_documents_df(
        spark,
        '{"enabled":false,"nest_zone_ids":{"values":[1]},"zones":{"values":[3]}}',
        '{"enabled":"yes","nest_zone_ids":{"values":["porch"]}}',
        '{"enabled":"perhaps"}',
    )
    flattened_df = flatten_notifications(documents_df, infer_types=True)
    actual_df = flattened_df.selectExpr(
        "enabled", "nest_zone_ids", "zones", "corrupt_record IS NOT NULL"
    )
    assert list(map(tuple, actual_df.collect())) == [
        (False, "[1]", "3", False),
        (True, "[porch]", "", False),
        (None, "", "", True),
    ]


def expected_current_rows(tables):
    snapshot = deduplicate_by_max_text(
        get_subscription_documents(tables.rows("userdata_entry"))
    )
    current = {key: (None, doc.text) for key, doc in snapshot.items()}
    for row in get_subscription_mutations(tables):
        text = None if row["is_delete"] else row["document"]
        current[row["document_id"]] = row["mutation_id"], text
    for key, (mutation_id, text) in current.items():
        if text is not None:
            doc = Document(key, text)
            metadata = {"document_id": key, "mutation_id": mutation_id}
            yield doc.flat_row() | metadata | {"is_malformed": doc.raw is None}


def test_upsert(spark, tables):
    result_df = notifications_upsert(spark, tables.dir)
    columns = "document_id mutation_id is_malformed name enabled serialnumber days_of_week".split()
    assert_same_rows(
        result_df,
        [
            {name: row[name] for name in columns}
            for row in expected_current_rows(tables)
        ],
    )


def test_upsert_stores_all_columns_with_out_of_order_and_replayed_batches(
    spark, odd, folder
):
    mutations_df = load(spark, odd.dir, "userdata_mutations")
    earlier_df = mutations_df.filter("mutation_id < 700")
    later_df = mutations_df.filter("mutation_id >= 700")
    for batch_df in (later_df, earlier_df, later_df):
        table = open_current_notifications(
            folder, load(spark, odd.dir, "userdata_entry")
        )
        merge_mutations(table, batch_df)
    assert_same_rows(table.read(), expected_current_rows(odd))


def test_change_history(spark, tables):
    def extract_settings(doc):
        list_fields = "events", "notification_types", "device_serial_numbers"
        return {name: doc.joined(name) for name in list_fields} | {
            "name": doc["name"],
            "enabled": {True: "true", False: "false"}.get(doc["enabled"]),
            "notification_delay_minutes": doc["notification_delay_minutes"],
        }

    current_docs = deduplicate_by_max_text(
        get_subscription_documents(tables.rows("userdata_entry"))
    )
    expected = []
    for row in get_subscription_mutations(tables):
        key = row["document_id"]
        before = current_docs.get(key, Document(key, None))
        after = current_docs[key] = Document(
            key, None if row["is_delete"] else row["document"]
        )
        if before.raw is not None and after.raw is not None:
            metadata = {
                name: row[name] for name in ("document_id", "mutation_id", "mutated_at")
            }
            old, new = extract_settings(before), extract_settings(after)
            expected += [
                metadata
                | {"setting": name, "old_value": old[name], "new_value": new[name]}
                for name in old
                if old[name] != new[name]
            ]
    assert_same_rows(subscription_change_history(spark, tables.dir), expected)
