"""Test document store audits and subscription version history against a Python reference."""

from collections import defaultdict

from tallyhouse.plans.subscriptions.audit import (
    document_key_audit,
    mutation_feed_audit,
    notifications_profile,
)
from tallyhouse.plans.subscriptions.changes import (
    LIST_SETTINGS,
    SCALAR_SETTINGS,
    subscription_version_history,
)
from tests.support.document_model import (
    Document,
    deduplicate_by_max_text,
    is_subscription,
    parse_json_object,
    get_subscription_documents,
    inject_document_id,
    get_subscription_mutations,
)
from tests.support.tables import assert_same_rows


def test_key_audit(spark, tables):
    rows_by_key, expected = defaultdict(list), []
    for row in tables.rows("userdata_entry"):
        rows_by_key[row["document_id"]].append(row)
    for key, rows in rows_by_key.items():
        excluded_docs = [
            Document(key, row["document"]) for row in rows if not is_subscription(row)
        ]
        missed_count = sum(doc["type"] == "subscription" for doc in excluded_docs)
        if key is None or len(rows) > 1 or missed_count:
            counts = {
                "row_count": len(rows),
                "variants": len({row["document"] for row in rows}),
            }
            expected.append(
                {"document_id": key, "missed_subscriptions": missed_count} | counts
            )
    assert_same_rows(document_key_audit(spark, tables.dir), expected)


def test_feed_audit(spark, tables):
    def get_document_kind(row):
        prefix, separator, _ = row["document_id"].partition("_")
        if is_subscription(row):
            return "subscription"
        return prefix if separator and prefix in ("device", "account") else "other"

    groups, expected = defaultdict(list), []
    for row in tables.rows("userdata_mutations"):
        groups[row["mutated_at"].date(), get_document_kind(row)].append(row)
    for (day, kind), rows in groups.items():
        mutations = {row["mutation_id"]: row for row in rows}.values()
        writes = [row for row in mutations if not row["is_delete"]]
        expected.append(
            {
                "commit_day": day,
                "kind": kind,
                "delivered": len(rows),
                "mutations": len(mutations),
                "deletes": len(mutations) - len(writes),
                "broken_writes": sum(
                    parse_json_object(row["document"]) is None for row in writes
                ),
                "distinct_keys": len({row["document_id"] for row in rows}),
            }
        )
    assert_same_rows(mutation_feed_audit(spark, tables.dir), expected)


def test_notifications_profile(spark, tables):
    documents = [
        doc
        for doc in get_subscription_documents(tables.rows("userdata_entry"))
        if doc.text is not None
    ]
    rows = [inject_document_id(doc).flat_row() for doc in documents]
    expected = []
    for column in Document(None, None).flat_row():
        values = [row[column] for row in rows if row[column] is not None]
        strings = [
            str(value).lower() if isinstance(value, bool) else value for value in values
        ]
        expected.append(
            {
                "table_name": "notifications",
                "column_name": column,
                "row_count": len(rows),
                "null_count": len(rows) - len(strings),
                "empty_count": strings.count(""),
                "distinct_count": len(set(strings)),
                "min_value": min(strings, default=None),
                "max_value": max(strings, default=None),
                "max_length": max(map(len, strings), default=None),
            }
        )
    assert_same_rows(notifications_profile(spark, tables.dir), expected)


def test_version_history(spark, tables):
    def extract_settings(doc):
        if doc.raw is None:
            return None
        list_settings = {name: doc.joined(name) for name in LIST_SETTINGS}
        return {name: doc[name] for name in SCALAR_SETTINGS} | list_settings

    snapshot = deduplicate_by_max_text(
        get_subscription_documents(tables.rows("userdata_entry"))
    )
    changes = [(doc, None) for doc in snapshot.values()]
    for row in get_subscription_mutations(tables):
        text = None if row["is_delete"] else row["document"]
        changes.append((Document(row["document_id"], text), row["mutated_at"]))

    current, versions = {}, defaultdict(list)
    for doc, mutated_at in changes:
        previous, current[doc.key] = current.get(doc.key), extract_settings(doc)
        if previous and previous != current[doc.key]:
            versions[doc.key][-1] |= {"valid_to": mutated_at, "flag": "0"}
        if current[doc.key] and previous != current[doc.key]:
            version_key = {
                "document_id": doc.key,
                "version_no": len(versions[doc.key]) + 1,
            }
            validity = {"valid_from": mutated_at, "valid_to": None, "flag": "1"}
            versions[doc.key].append(version_key | current[doc.key] | validity)
    expected = [version for history in versions.values() for version in history]
    assert_same_rows(subscription_version_history(spark, tables.dir), expected)
