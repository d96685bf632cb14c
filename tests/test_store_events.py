"""Test account purges and outage alerts against plain Python. The extra documents are synthetic."""

import json
import random
import re
from datetime import datetime, timedelta
from itertools import filterfalse

import pytest

from tallyhouse.plans.subscriptions import purge
from tallyhouse.plans.subscriptions.outages import ALERT_FLAGS, device_outage_alerts
from tests.support.document_model import (
    WEEKDAYS,
    Document,
    get_current_documents,
    deduplicate_by_max_text,
    is_subscription,
    get_ordered_mutations,
    get_subscription_mutations,
)
from tests.support.odd_rows import TIMES_OF_DAY
from tests.support.tables import (
    Tables,
    collect_as_dicts,
    assert_same_rows,
    get_file_mtimes,
)

USERS = ["ann", "bo", "ann,bo", "cy", "dee", "Cy", ""]
TIME_OF_DAY_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]"
DEVICES = ["D1", "D1", "D2", "D3", "7"]


def generate_dense_entry(rng):
    def generate_list_field(candidates):
        return {"values": rng.choices([*candidates, None], k=rng.randint(0, 3))}

    doc_type = rng.choice(
        ["account", "device", "device", "subscription", "subscription"]
    )
    if doc_type == "account":
        return f"account_{rng.choice(USERS)}", {}
    if doc_type == "device":
        online = rng.choice([True, False] * 4 + ["no"])
        return f"device_{rng.choice([*DEVICES, 'idle'])}", {"online": online}
    time_blocks = [
        {
            "day": day,
            "from_time": rng.choice(TIMES_OF_DAY),
            "to_time": rng.choice(TIMES_OF_DAY),
        }
        for day in ("Sunday", "Monday")
    ]
    return f"subscription_{rng.choice([0, rng.randrange(60)])}", {
        **{
            name: rng.choice([*USERS, None])
            for name in ("account_user_id", "created_by_user_id")
        },
        **{name: generate_list_field(USERS) for name in purge.USER_LISTS},
        "enabled": rng.choice([True, True, False, "yes"]),
        "events": generate_list_field(["Offline", "OFFLINE", "Open"]),
        "device_serial_number": rng.choice([None, None, "D2", 7]),
        "device_serial_numbers": generate_list_field(DEVICES),
        "time_blocks": generate_list_field(time_blocks),
    }


@pytest.fixture(scope="module")
def busy(tmp_path_factory):
    """Create a small document store with frequent account, device and subscription mutations."""
    rng = random.Random(1)
    entries = [generate_dense_entry(rng) for _ in range(600)]
    rows = [
        {"document_id": key, "document": json.dumps(fields)} for key, fields in entries
    ]
    mutations = [
        row
        | {"mutation_id": 3 * i - 40, "is_delete": rng.random() < 0.3}
        | {"mutated_at": datetime(2024, 8, 4) + timedelta(minutes=5 * i)}
        for i, row in enumerate(rows[100:])
    ]
    change_feed = rng.sample(mutations + mutations[::5], 600)
    folder = tmp_path_factory.mktemp("busy")
    return Tables.write(
        folder, userdata_entry=rows[:100], userdata_mutations=change_feed
    )


@pytest.fixture(params=["sample", "busy", "empty"])
def store(request):
    if request.param == "busy":
        request.getfixturevalue("split_small_keys")
    return request.getfixturevalue(request.param)


def expected_purged_rows(tables):
    delete_flags = {
        row["document_id"]: row["is_delete"] for row in get_ordered_mutations(tables)
    }

    def is_deleted(user):
        return user is not None and delete_flags.get(f"account_{user}", False)

    for doc in get_current_documents(tables, get_subscription_mutations(tables)):
        creator = doc["created_by_user_id"]
        user_lists = {name: doc.present(name) for name in purge.USER_LISTS}
        row = {
            name: ",".join(filterfalse(is_deleted, users))
            for name, users in user_lists.items()
        }
        row["accountuserid"] = doc["account_user_id"]
        row["created_by_user_id"] = None if is_deleted(creator) else creator
        action = (
            "scrubbed"
            if any(map(is_deleted, sum(user_lists.values(), [creator])))
            else "kept"
        )
        if is_deleted(doc["account_user_id"]):
            action, row = "removed", dict.fromkeys(row)
        if doc.raw is not None:
            yield {"document_id": doc.key, "purge_action": action} | row


def test_purge(spark, store):
    assert_same_rows(
        purge.deleted_account_purge(spark, store.dir), expected_purged_rows(store)
    )


def test_purge_physically_deletes_data_and_is_idempotent(spark, busy, warehouse):
    purge.deleted_account_purge(spark, busy.dir, warehouse)
    expected = list(expected_purged_rows(busy))
    assert_same_rows(purge.deleted_account_purge(spark, busy.dir, warehouse), expected)
    actions = {row["document_id"]: row["purge_action"] for row in expected}
    assert set(actions.values()) == {"removed", "scrubbed", "kept"}
    logged_actions = dict(warehouse.read(purge.LOG_TABLE).collect())
    assert logged_actions == {
        key: action for key, action in actions.items() if action != "kept"
    }

    files = map(str, get_file_mtimes((warehouse.folder / purge.PURGED_TABLE).path))
    stored_rows = collect_as_dicts(spark.read.parquet(*files))
    assert_same_rows(warehouse.read(purge.PURGED_TABLE), stored_rows)
    corrupt_records = {
        row["corrupt_record"]
        for row in stored_rows
        if row["document_id"] in logged_actions
    }
    assert corrupt_records == {None, purge.REDACTED_TEXT}


def is_in_time_block(block, timestamp):
    start = block["from_time"]
    end = block["to_time"]
    time_of_day = f"{timestamp:%H:%M}"
    if not re.fullmatch(
        f"{TIME_OF_DAY_PATTERN} ({TIME_OF_DAY_PATTERN}|24:00)", f"{start} {end}"
    ):
        return False
    is_today, was_yesterday = (
        block["day"] == WEEKDAYS[timestamp.weekday() - days_ago] for days_ago in (0, 1)
    )
    if start <= end:
        return is_today and start <= time_of_day < end
    return (is_today and start <= time_of_day) or (was_yesterday and time_of_day < end)


def expected_alert_rows(tables):
    snapshot = [
        Document(row["document_id"], row["document"])
        for row in tables.rows("userdata_entry")
    ]
    current_docs = deduplicate_by_max_text(snapshot)
    for row in get_ordered_mutations(tables):
        key = row["document_id"]
        before = current_docs.get(key, Document(key, None))
        after = Document(key, None if row["is_delete"] else row["document"])
        was_online, is_online = (
            (doc.raw or {}).get("online") for doc in (before, after)
        )
        if key.startswith("device_") and was_online is True and is_online is False:
            serial = key.removeprefix("device_")
            flags_by_subscription = {
                doc.key: (
                    doc["enabled"] is True,
                    "offline" in map(str.lower, doc.present("events")),
                    not doc.present("time_blocks")
                    or any(
                        is_in_time_block(block, row["mutated_at"])
                        for block in doc.present("time_blocks")
                    ),
                )
                for doc in current_docs.values()
                if is_subscription({"document_id": doc.key})
                and serial
                in (*doc.present("device_serial_numbers"), doc["device_serial_number"])
            }
            outage = {name: row[name] for name in ("mutation_id", "mutated_at")}
            for subscription_key, flags in (
                flags_by_subscription or {None: (False,) * 3}
            ).items():
                alert = {"serial_number": serial, "document_id": subscription_key}
                alert["should_alert"] = all(flags)
                yield outage | alert | dict(zip(ALERT_FLAGS, flags))
        current_docs[key] = after


def test_outage_alerts(spark, store):
    assert_same_rows(device_outage_alerts(spark, store.dir), expected_alert_rows(store))
