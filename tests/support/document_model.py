"""Pure-Python, row-by-row document parsing used as a reference for the Spark jobs."""

import json
from dataclasses import dataclass

WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]
BOOLEAN_FIELDS = [
    "enabled",
    "is_default",
    "isChanged",
    "allZones",
    "entry_code_uses_exceeded",
]
STRING_ARRAY_FIELDS = (
    """events notification_types device_serial_numbers recipientUserIds account_users
    email_notification_list access_events access_groups zones""".split()
)
STRING_FIELDS = """document_id type subscription_id name account_user_id created_by_user_id created_on_time
    updated_on_time device_type device_serial_number access_schedule_id entry_code_uses_exceeded_id
    nest_zones notification_delay_minutes entry_code_uses_exceeded_amount
    entry_code_uses_exceeded_time_period""".split()
TRACKED_FIELDS = [
    *BOOLEAN_FIELDS,
    *STRING_ARRAY_FIELDS,
    *STRING_FIELDS,
    "nest_zone_ids",
    "time_blocks",
]
DERIVED_FLAG_SOURCES = {
    f"event_{word}": ("events", word) for word in ("open", "closed", "on", "off")
} | {
    "push_notification": ("notification_types", "pushnotification"),
    "email_notification": ("notification_types", "email"),
}


class JsonFloat(float):
    """A JSON number with a fraction or exponent that preserves its original literal."""

    def __init__(self, literal: str):
        self.literal = literal


def parse_json_object(text: str | None) -> dict | None:
    """Parse the JSON object at the start of the text, or return None if there is no valid one."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    decoder = json.JSONDecoder(parse_constant=reject_constant, parse_float=JsonFloat)
    try:
        value, _ = decoder.raw_decode((text or "").lstrip(" \t\r\n"))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@dataclass
class Document:
    key: str | None
    text: str | None

    def __post_init__(self):
        self.raw = parse_json_object(self.text)

    def is_mistyped(self, name: str) -> bool:
        value = (self.raw or {}).get(name)
        if value is None or name in STRING_FIELDS:
            return False
        if name in BOOLEAN_FIELDS:
            return not isinstance(value, bool)
        if not isinstance(value, dict) or not isinstance(
            value.get("values"), list | None
        ):
            return True
        element_type = {"nest_zone_ids": int, "time_blocks": dict}.get(name)
        items = [item for item in value.get("values") or [] if item is not None]
        return element_type is not None and any(
            type(item) is not element_type for item in items
        )

    def __getitem__(self, name: str):
        """Return a field as its schema type, unwrapping arrays, or None if missing or mistyped."""
        value = (self.raw or {}).get(name)
        if value is None or self.is_mistyped(name):
            return None
        if name in BOOLEAN_FIELDS or name in STRING_FIELDS:
            return value if name in BOOLEAN_FIELDS else _as_text(value)
        values = value.get("values")
        if values is None or name == "nest_zone_ids":
            return values
        return list(map(_as_time_block if name == "time_blocks" else _as_text, values))

    def present(self, name: str) -> list:
        return [value for value in self[name] or [] if value is not None]

    def joined(self, name: str) -> str:
        return ",".join(self.present(name))

    def flat_row(self) -> dict:
        """Flatten the document into the 38 columns of the notifications table."""
        first_block = (self["time_blocks"] or [None])[0] or {}
        zone_ids = self["nest_zone_ids"]
        is_corrupt = self.raw is None or any(map(self.is_mistyped, TRACKED_FIELDS))
        row = {name: self[name] for name in STRING_FIELDS + BOOLEAN_FIELDS}
        row |= {name: self.joined(name) for name in STRING_ARRAY_FIELDS}
        row |= {
            flag: row[name].lower() == word
            for flag, (name, word) in DERIVED_FLAG_SOURCES.items()
        }
        row |= {
            "accountuserid": row.pop("account_user_id"),
            "is_changed": row.pop("isChanged"),
            "serialnumber": row.pop("device_serial_numbers"),
            "nest_zone_ids": "" if zone_ids is None else _as_text(zone_ids),
            "from_time": first_block.get("from_time"),
            "to_time": first_block.get("to_time"),
            "days_of_week": encode_weekdays(
                [block["day"] for block in self.present("time_blocks")]
            ),
            "corrupt_record": self.text if is_corrupt else None,
        }
        del row["events"], row["notification_types"], row["device_serial_number"]
        return row


def encode_weekdays(days: list[str | None]) -> str:
    return "".join(
        letter.upper() if any(name in (day or "") for day in days) else letter
        for name, letter in zip(WEEKDAYS, "mtwrfsu")
    )


def is_subscription(row: dict) -> bool:
    return "subscription_" in (row["document_id"] or "")


def get_subscription_documents(rows: list[dict]) -> list[Document]:
    return [
        Document(row["document_id"], row["document"])
        for row in rows
        if is_subscription(row)
    ]


def subscriptions(tables) -> list[Document]:
    return [
        doc
        for doc in get_subscription_documents(tables.rows("userdata_entry"))
        if doc.raw is not None
    ]


def deduplicate_by_max_text(documents: list[Document]) -> dict[str, Document]:
    docs_with_text = [doc for doc in documents if doc.text is not None]
    return {doc.key: doc for doc in sorted(docs_with_text, key=lambda doc: doc.text)}


def inject_document_id(document: Document) -> Document:
    return Document(
        document.key, f'{{"document_id":"{document.key}", {document.text[1:]}'
    )


def get_ordered_mutations(tables) -> list[dict]:
    """Return the mutations in commit order, deduplicated by mutation ID."""
    mutations_by_id = {
        row["mutation_id"]: row for row in tables.rows("userdata_mutations")
    }
    return [row for _, row in sorted(mutations_by_id.items())]


def get_subscription_mutations(tables) -> list[dict]:
    return list(filter(is_subscription, get_ordered_mutations(tables)))


def get_current_documents(tables, mutations: list[dict]) -> list[Document]:
    """Apply the mutations to the snapshot in order and return subscriptions with non-null text."""
    docs_by_key = deduplicate_by_max_text(
        get_subscription_documents(tables.rows("userdata_entry"))
    )
    for row in mutations:
        key = row["document_id"]
        docs_by_key[key] = Document(key, None if row["is_delete"] else row["document"])
    return [doc for doc in docs_by_key.values() if doc.text is not None]


def _as_text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return _as_json(value)


def _as_json(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(":".join(map(_as_json, item)) for item in value.items())
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_as_json, value)) + "]"
    return (
        value.literal
        if isinstance(value, JsonFloat)
        else json.dumps(value, ensure_ascii=False)
    )


def _as_time_block(value: dict | None) -> dict | None:
    if value is None:
        return None
    return {name: _as_text(value.get(name)) for name in ("day", "from_time", "to_time")}
