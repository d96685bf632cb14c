"""Tests for partitioning the dump by kind and inferring schemas. All documents are synthetic."""

import json

from tallyhouse.operators import json_schema
from tallyhouse.plans.subscriptions.kinds import (
    document_kinds_inferred_tables,
    split_by_kind,
)
from tallyhouse.sources.datasets import DOCUMENTS_SCHEMA, load
from tests.support.document_model import is_subscription, parse_json_object
from tests.support.tables import Tables, assert_same_rows


def create_documents_df(spark, *documents):
    return spark.createDataFrame(
        [("key", text) for text in documents], DOCUMENTS_SCHEMA
    )


def test_split_preserves_all_rows_and_overwrites_previous_output(spark, odd, folder):
    split_by_kind(create_documents_df(spark, "from an earlier run"), folder.path)
    exported_df = split_by_kind(load(spark, odd.dir, "userdata_entry"), folder.path)
    assert_same_rows(exported_df.drop("kind"), odd.rows("userdata_entry"))
    kinds = ["account", "device", "other", "subscription"]
    assert sorted(folder.names("kind=*")) == [f"kind={kind}" for kind in kinds]


def test_every_non_subscription_document_produces_one_row(spark, tables):
    kind_rows = (
        document_kinds_inferred_tables(spark, tables.dir)
        .filter("column_no = 1")
        .collect()
    )
    non_subscriptions = [
        row for row in tables.rows("userdata_entry") if not is_subscription(row)
    ]
    assert sorted(row.kind for row in kind_rows) == ["account", "device", "other"]
    assert sum(row.row_count for row in kind_rows) == len(non_subscriptions)


def test_device_table_matches_source_documents(spark, sample, warehouse):
    document_kinds_inferred_tables(spark, sample.dir, warehouse)
    expected = []
    for row in sample.rows("userdata_entry"):
        if (row["document_id"] or "").startswith("device_") and not is_subscription(
            row
        ):
            device = parse_json_object(row["document"]) or {}
            expected.append(
                {
                    "document_id": row["document_id"],
                    "device_type": device.get("device_type"),
                    "firmware_major": (device.get("firmware") or {}).get("major"),
                    "online": device.get("online"),
                }
            )
    assert_same_rows(warehouse.read("device_documents").select(*expected[0]), expected)


def test_fields_are_flattened_to_sanitized_unique_columns(spark, warehouse, tmp_path):
    documents = [
        '{"On":true,"on":1,"a b":{"c.d":1.5},"ports":[1,2],"document_id":"inner","x`":{}}',
        '{"on":2,"a b":{"c.d":2},"On":"yes"}',
        "not JSON",
    ]
    rows = [
        {"document_id": f"device_{i}", "document": text}
        for i, text in enumerate(documents)
    ]
    tables = Tables.write(tmp_path, userdata_entry=rows)
    document_kinds_inferred_tables(spark, tables.dir, warehouse)
    devices_df = warehouse.read("device_documents")
    inferred_columns = ["on", "a_b_c_d", "document_id_2", "on_2", "ports", "x_"]
    assert devices_df.columns == ["document_id", *inferred_columns, "corrupt_record"]
    assert sorted(devices_df.collect()) == [
        ("device_0", "true", 1.5, "inner", 1, "[1,2]", "{}", None),
        ("device_1", "yes", 2.0, None, 2, None, None, None),
        ("device_2", None, None, None, None, None, None, "not JSON"),
    ]


def test_inference_widens_types_and_drops_paths_nested_under_conflicts(spark):
    documents_df = create_documents_df(
        spark,
        '{"n":1,"big":9223372036854775808,"mix":{"x":1},"none":null,"list":[]}',
        '{"twice":"a","twice":2}',
        '{"n":1e2,"mix":[{"y":true}],"quoted":"7","\\ud800":false} trailing',
        '{"n":"in a broken document"',
    )
    assert dict(json_schema.infer_paths(documents_df).collect()) == {
        **dict.fromkeys(["n", "big"], "double"),
        **dict.fromkeys(["mix", "none", "list[]", "quoted"], "string"),
        **{"list": "array", "twice": "long", "?": "boolean"},
    }


def test_infers_paths_at_any_nesting_depth(spark):
    paths_df = json_schema.infer_paths(
        create_documents_df(spark, '{"a":' * 7 + "[[1.0]]" + "}" * 7)
    )
    assert (
        max(paths_df.collect()) == ("a.a.a.a.a.a.a[][]", "double")
        and paths_df.count() == 9
    )


def test_dynamic_keys_are_stored_in_map_without_affecting_other_kinds(
    spark, warehouse, tmp_path
):
    dynamic_fields = {f"user {number}": number for number in range(10_001)}
    documents = {
        "account_1": {"locale": "en", "visits": dynamic_fields},
        "account_2": {"locale": "de", "visits": {"total": 3}},
        "device_1": {"firmware": {"major": 1, "minor": 2}},
        "junk": dynamic_fields,
    }
    rows = [
        {"document_id": key, "document": json.dumps(doc)}
        for key, doc in documents.items()
    ]
    tables = Tables.write(tmp_path, userdata_entry=rows)
    document_kinds_inferred_tables(spark, tables.dir, warehouse)
    expected_map = {name: str(number) for name, number in dynamic_fields.items()}
    assert warehouse.read("device_documents").columns[1:-1] == [
        "firmware_major",
        "firmware_minor",
    ]
    assert warehouse.read("other_documents").collect() == [("junk", expected_map, None)]
    accounts_df = warehouse.read("account_documents").orderBy("document_id")
    assert accounts_df.columns[1:-1] == [
        "locale",
        "visits_total",
        "visits_other_members",
    ]
    assert [row[1:-1] for row in accounts_df.collect()] == [
        ("en", None, expected_map),
        ("de", 3, None),
    ]
