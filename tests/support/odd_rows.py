"""Small random tables of edge-case rows, skewed so that one key holds about a third of the rows.

All data is synthetic, including the email addresses and the deliberately malformed strings.
"""

import json
import random
from datetime import datetime, timedelta

STATIONS = [
    "Hub",
    "Hub",
    "Hub",
    "HUB",
    " Hub",
    "Old  Mill",
    "old\tmill",
    "Quay, North",
    "",
    None,
]
STATIONS += ["Café", "Café", "\U0001f6b2 Yard", "Ａrena", "(none)", "N", "a|1:b"]
DATES = [
    "7/4/2024 9:05",
    "07/04/2024 09:05",
    "7/4/2024 9:59",
    "6/30/2024 23:59",
    "7/1/2024 0:00",
]
DATES += [
    "3/10/2024 2:30",
    "11/5/2023 1:30",
    "2/29/2024 12:00",
    "6/25/2024 8:00",
    "6/3/2024 17:10",
]
DATES += [
    "2/30/2024 9:15",
    "3/4/2024",
    "5/6/2024 24:00",
    "7/4/2024 9:05\n",
    "7/4/24 9:05",
]
DATES += ["", None]
TRIP_VALUES = {
    "start_date": DATES,
    "duration": [60, 61, 300, 900, 4000, 86_401, 0, -5, 2**31 - 1, -(2**31), None],
    "start_station": STATIONS,
    "end_station": STATIONS,
    "end_date": DATES,
    "bike_id": [1, 1, 1, 2, 3, -4, None],
    "rider_type": ["Member", "Casual", "CASUAL", "", None],
}
SKEWED_TRIP_ID = 7

CSV_NUMBERS = [
    "12",
    "12",
    "12",
    "007",
    "-3",
    '"45"',
    "",
    '""',
    "+5",
    " 6",
    "1.0",
    "9 s",
    "٣",
]
CSV_NUMBERS += ["2147483648", "9223372036854775807", "9223372036854775808"]
CSV_STRINGS = [
    "Hub",
    " padded ",
    "",
    '""',
    '"a,b"',
    '"say ""hi"""',
    '""""',
    "back\\slash",
    "é",
]
MALFORMED_CSV_FIELDS = ['"open', 'in"side', '"closed"then', "one,more"]

USERS = [f"u{number}" for number in range(60)] + ["", "U1", None]
DEVICE_SERIALS = ["D1", "D2", "D3", "D4", "D5", "d1", "", "a,b", 17, None]
TIMES_OF_DAY = [
    "00:00",
    "08:00",
    "08:00",
    "17:00",
    "22:30",
    "23:59",
    "24:00",
    "8:00",
    "25:00",
    None,
]
DAYS = [
    "Monday",
    "Monday",
    "Tuesday",
    "Sunday",
    "Sunday",
    "monday",
    "Saturday,Sunday",
    "",
    None,
]
TIMESTAMPS = [
    "2024-03-10T02:30:00Z",
    "2023-01-05T10:00:59Z",
    "2024-02-30T00:00:00Z",
    "2024-03-09",
    "",
]
TIMESTAMPS += ["2024-03-09T17:05:60Z", "2024-03-09T17:05:00Z ", "2024-03-09T24:00:00Z"]
MALFORMED_DOCUMENTS = [
    None,
    "",
    " ",
    "{}",
    "5",
    "null",
    "[]",
    '[{"name":"x"}]',
    "<binary>",
]
MALFORMED_DOCUMENTS += ['{"name":"cut', "{'name':'x'}", '{"name":NaN}', '{"name":"x",}']
MALFORMED_DOCUMENTS += ['{"name":"tab\there"}']
MALFORMED_DOCUMENTS += [
    '{"name":"x","events":{"values":["On" "Off"]},"enabled":true}',
    'x"name":"y"}',
]
DUPLICATE_JSON_FIELDS = ['"name":"last"', '"enabled":"no"', '"enabled":false']
DUPLICATE_JSON_FIELDS += [
    '"events":{"values":["On"],"values":7}',
    '"zones":{"values":[1.50,{"a":1e2}]}',
]
NON_SUBSCRIPTION_KEYS = [
    "device_D1",
    "device_D2",
    "device_D3",
    "device_",
    "device_17",
    "account_u1",
]
EDGE_CASE_KEYS = [
    None,
    "SUBSCRIPTION_1",
    "old_subscription_2",
    'subscription_"3',
    "subscription-4",
]
EVENTS = ["Open", "OPEN", "Closed", "On", "Off", " on", "open,closed", "", None]
BOOLEAN_FIELDS = ["enabled", "is_default", "isChanged", "IsChanged", "allZones"]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    old_snapshot, new_snapshot = _generate_snapshots(rng)
    return {
        "trip_data": old_snapshot,
        "trip_data_new": new_snapshot,
        "trip_revisions": _revisions(rng, new_snapshot),
        "trip_export_lines": _generate_export_lines(rng),
        "stations": [
            {
                "station": "Hub",
                "city": "Aston",
                "latitude": 41.0,
                "longitude": -38.0,
                "docks": 9,
            },
            {
                "station": "Quay, North",
                "city": "Brook",
                "latitude": 41.1,
                "longitude": -38.1,
            },
            {
                "station": "Café",
                "city": None,
                "latitude": float("nan"),
                "longitude": 1.0,
            },
            {
                "station": "",
                "city": "(none)",
                "latitude": float("inf"),
                "longitude": None,
            },
        ],
        "userdata_entry": _add_duplicates(
            rng, [_generate_document_row(rng) for _ in range(500)]
        ),
        "userdata_mutations": _mutations(rng),
    }


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 6)
    return rng.sample(rows, len(rows))


def _generate_trip(rng, trip_id):
    return {"trip_id": trip_id} | {
        name: rng.choice(pool) for name, pool in TRIP_VALUES.items()
    }


def _mutate_trip(rng, trip):
    column = rng.choice(list(TRIP_VALUES))
    return trip | {column: rng.choice(TRIP_VALUES[column])}


def _generate_snapshots(rng):
    ids = [
        *range(-2, 160),
        *rng.choices(range(40), k=15),
        *[SKEWED_TRIP_ID] * 90,
        *[None] * 12,
    ]
    old_snapshot = [_generate_trip(rng, trip_id) for trip_id in ids]
    new_snapshot = [_generate_trip(rng, trip_id) for trip_id in range(200, 215)]
    for trip in old_snapshot:
        change_type = rng.choice(
            ["same", "same", "edited", "edited", "rekeyed", "gone"]
        )
        if change_type == "rekeyed":
            new_snapshot += [
                trip | {"trip_id": rng.randrange(300, 380)}
                for _ in range(rng.randint(1, 2))
            ]
        elif change_type != "gone":
            new_snapshot.append(
                trip if change_type == "same" else _mutate_trip(rng, trip)
            )
    return _add_duplicates(rng, old_snapshot), _add_duplicates(rng, new_snapshot)


def _revisions(rng, snapshot):
    trips_by_id = {trip["trip_id"]: trip for trip in snapshot}
    rows = []
    for i in range(240):
        trip_id = SKEWED_TRIP_ID if rng.random() < 1 / 3 else rng.randrange(50)
        current = trips_by_id.get(trip_id) or _generate_trip(rng, trip_id)
        trips_by_id[trip_id] = rng.choice(
            [current, _mutate_trip(rng, current), _generate_trip(rng, trip_id)]
        )
        changed_at = datetime(2024, 8, 3) + timedelta(hours=i // 3)
        is_delete = rng.random() < 0.2
        metadata = {
            "revision_id": 3 * i - 20,
            "changed_at": changed_at,
            "load_date": changed_at.date() + timedelta(rng.choice([1, 1, 1, 2])),
            "is_delete": is_delete,
        }
        rows.append(
            metadata | ({"trip_id": trip_id} if is_delete else trips_by_id[trip_id])
        )
    return _add_duplicates(rng, rows)


def _generate_export_lines(rng):
    lines = ["", "trip id,start date,duration", ",,,,,,,", "1,2,3", "1,,,,,,,", " "]
    for _ in range(300):
        fields = [
            rng.choice(CSV_NUMBERS if i in (0, 2, 6) else CSV_STRINGS) for i in range(8)
        ]
        if rng.random() < 0.15:
            fields[rng.randrange(8)] = rng.choice(MALFORMED_CSV_FIELDS)
        lines.append(",".join(fields))
    return [
        {
            "line_id": line_id,
            "file_name": f"week_{line_id // 150}.csv",
            "line_text": line,
        }
        for line_id, line in enumerate(_add_duplicates(rng, lines))
    ]


def _mutations(rng):
    rows = []
    for i in range(300):
        entry = _generate_document_row(rng, keys=40)
        is_delete = rng.random() < 0.15
        rows.append(
            {
                "mutation_id": 5 * i - 10,
                "document_id": entry["document_id"] or "subscription_new",
                "mutated_at": datetime(2024, 3, 10) + timedelta(minutes=i // 2),
                "is_delete": is_delete,
                "document": None if is_delete else entry["document"],
            }
        )
    return _add_duplicates(rng, rows)


def _generate_document_row(rng, keys=250):
    if rng.random() < 0.06:
        key = rng.choice(NON_SUBSCRIPTION_KEYS)
        fields = {
            "account_user_id": rng.choice(USERS[:4] + [None]),
            "firmware": {"major": 1},
        }
        if key == "device_D3":
            fields = {"online": True, "Online": "yes", "ports": [1, 2]}
    else:
        regular_key = f"subscription_{rng.randrange(keys)}"
        key = rng.choices(
            ["subscription_hot", regular_key, rng.choice(EDGE_CASE_KEYS)], [6, 11, 1]
        )[0]
        fields = _generate_subscription(rng, key)
    return {"document_id": key, "document": _serialize_document(rng, fields)}


def _generate_subscription(rng, key):
    def generate_list_field(pool, max_length=3):
        valid = {
            "type": "List",
            "values": rng.choices(pool, k=rng.randint(0, max_length)),
        }
        malformed = rng.choice(
            [{}, {"values": None}, {"values": "x"}, ["bare"], "text", 3]
        )
        return valid if rng.random() < 0.96 else malformed

    def generate_flag():
        return (
            rng.choice([True, False])
            if rng.random() < 0.96
            else rng.choice(["yes", 1, "", {}])
        )

    def generate_time_block():
        times = {
            "from_time": rng.choice(TIMES_OF_DAY),
            "to_time": rng.choice(TIMES_OF_DAY),
        }
        return {"type": "Block", "day": rng.choice(DAYS), **times}

    if rng.random() < 0.2:
        return {
            "account_user_id": "u0",
            "device_serial_numbers": generate_list_field(["D1", "D2", None]),
            "events": generate_list_field(["Open", "OPEN", None]),
            "time_blocks": generate_list_field(
                [{"day": "Monday"}, {"day": "Monday", "type": "B"}, None], 1
            ),
        }
    fields = {
        "type": "subscription",
        "document_id": rng.choice([key, key, "another", 5]),
        "name": rng.choice(["Door", "Tür \U0001f3e0", 'say "hi"\n', "", 12, True]),
        "account_user_id": rng.choice(USERS),
        "device_type": rng.choice(["gate", "Gate", "lamp"]),
        "device_serial_number": rng.choice(DEVICE_SERIALS),
        "created_on_time": rng.choice(TIMESTAMPS),
        "updated_on_time": rng.choice(TIMESTAMPS),
        "notification_delay_minutes": rng.choice(
            [0, 15, -1, "15", "soon", " 5", 1.5, 2**63]
        ),
        **{name: generate_flag() for name in BOOLEAN_FIELDS},
        "events": generate_list_field(EVENTS, 2),
        "notification_types": generate_list_field(
            ["Email", "PushNotification", "email", "Sms", None], 2
        ),
        "device_serial_numbers": generate_list_field(DEVICE_SERIALS),
        "recipientUserIds": generate_list_field(
            [f"r{rng.randrange(900)}", rng.choice(USERS[-8:])], 1
        ),
        "account_users": generate_list_field([f"r{rng.randrange(900)}", None], 1),
        "email_notification_list": generate_list_field(
            ["a@example.org", " A@Example.org ", "\tb@example.org"]
        ),
        "nest_zone_ids": generate_list_field([1, 2, -3, 2**40, None] * 4 + ["4", 1.5]),
        "zones": generate_list_field(["Porch", "", None]),
        "time_blocks": generate_list_field(
            [generate_time_block() for _ in range(30)] + [None, {}, "noon"], 6
        ),
        "client": rng.choice([{"app": "web", "build": 4}, "web/4"]),
        "extra": {
            "snooze": rng.choice([1, 0.5]),
            "tags": [],
            "no": None,
            "grid": [[1], [2, None]],
        },
    }
    return {
        name: value if rng.random() < 0.95 else None
        for name, value in fields.items()
        if rng.random() < 0.75
    }


def _serialize_document(rng, fields):
    text = json.dumps(
        fields, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, None, 1])
    )
    with_duplicate_field = f"{text[:-1]},{rng.choice(DUPLICATE_JSON_FIELDS)}}}"
    variants = [
        text,
        f" {text}",
        f"{text} #synced",
        with_duplicate_field,
        text[:-9],
        rng.choice(MALFORMED_DOCUMENTS),
    ]
    return rng.choices(variants, [28, 1, 2, 3, 1, 5])[0]
