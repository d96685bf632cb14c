"""Test PII detection against reference regexes. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.pii import bootstrap
from tallyhouse.llm.pii.spans import detect_pii, mask_spans
from tallyhouse.llm.queries import personal_data_spans
from tallyhouse.llm.support import joins
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_random_text

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    "a@b.example",
    "x_y",
    "@",
    ".",
    " ",
    " ",
    "-",
    "+",
    "(",
    ")",
    "\n",
    "\U0001f600",
    "٣",
]
TEXT_FRAGMENTS += [
    "10.0.0.1",
    "256",
    "00000000000255",
    "4111 1111 1111 1111",
    "4111111111111112",
    "0",
]
TEXT_FRAGMENTS += [
    "+1 (202) 555-0100",
    "+378282246310005",
    "1.2",
    "99999999999999999999",
]


def is_valid_pii(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_expected_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid_pii(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def expected_masked_text(text, spans):
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return text and "".join(parts) + text[cursor:]


def collect_masked_documents(result):
    return result.documents.withColumn(
        "masked", mask_spans(F.col("text"), F.col("spans"))
    ).collect()


def test_base_spans_and_masks_match_python_reference(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 12))) for _ in range(1_500)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "a@b.c\ufeff and",
        *["write to a@b.example"] * 700,
    ]
    documents_df = create_documents_df(
        spark, [(rng.choice([None, 1, i]), text) for i, text in enumerate(texts)]
    )
    result = detect_pii(documents_df.withColumn("Spans", F.lit(0)))
    assert result.documents.columns == [*documents_df.columns, "spans"]
    rows = collect_masked_documents(result)
    assert len(rows) == len(texts)
    for row in rows:
        assert [
            span for span in row.spans if span.kind in PII_PATTERNS
        ] == find_expected_spans(row.text)
        assert row.masked == expected_masked_text(row.text, row.spans)


def test_masks_adjacent_numbers(spark):
    text = "call +1 (202) 555-0100 4111111111111111 10.0.0.1 now"
    (row,) = collect_masked_documents(
        detect_pii(create_documents_df(spark, [(1, text)]))
    )
    assert row.masked == "call [NUMBER] [KEY] [IP] now"


def test_long_repetitive_texts_do_not_hang_or_overflow(spark):
    texts = [
        "a" * 500_000 + " @ 1",
        "1 " * 200_000,
        "1" * 300_000 + ".",
        "x@" + "a." * 100_000,
    ]
    texts += ["é a@b.example " * 20_000]
    rows = sorted(
        collect_masked_documents(
            detect_pii(create_documents_df(spark, enumerate(texts)))
        )
    )
    assert [len(row.spans) for row in rows] == [0, 0, 0, 1, 20_000]
    assert rows[-1].masked == "é [EMAIL] " * 20_000


@pytest.mark.parametrize("broadcasts", [True, False])
def test_confidence_propagates_from_seeds_through_patterns(
    spark, monkeypatch, broadcasts
):
    if not broadcasts:
        monkeypatch.setattr(joins, "MAX_BROADCAST_ITEMS", 0)
        monkeypatch.setattr(bootstrap, "MAX_BROADCAST_ITEMS", 0)
    rng = random.Random(2)
    member_ids = [f"M-{number}" for number in range(10_000, 10_012)]
    unseen_id = "ZX9/0042"
    order_ids = [f"ORD-{number}" for number in range(700, 706)]
    phrases = [f"Member no: {member_id}" for member_id in member_ids]
    # "badge" never precedes a seed, so it must be learned from identifiers the first pattern finds.
    phrases += [f"badge {identifier}" for identifier in [*member_ids[6:], unseen_id]]
    phrases += [f"order {order_id}" for order_id in order_ids]
    # Many seeds follow "the", but so do far more ordinary words.
    phrases += [f"the u{i}@example.org {'the end ' * 9}" for i in range(9)] + [
        f"the {order_ids[0]}"
    ]
    texts = [
        f"{generate_random_text(rng, 3)} {phrase} {generate_random_text(rng, 3)}"
        for phrase in phrases
    ]

    result = detect_pii(
        create_documents_df(spark, enumerate(texts)), seeds=member_ids[:5]
    )
    assert {row.pattern for row in result.patterns.collect()} == {
        "no _",
        "member no _",
        "badge _",
    }
    detected_ids = [
        row.text[span.start : span.end]
        for row in result.documents.collect()
        for span in row.spans
        if span.kind == "identifier"
    ]
    assert sorted(detected_ids) == sorted([*member_ids, *member_ids[6:], unseen_id])


def test_confidence_propagates_through_long_pattern_chain(spark):
    words = ["member", "badge", "ticket", "locker", "permit", "voucher"]
    identifiers = [f"M-{number}" for number in range(10_000, 10_042)]
    # Each word precedes six identifiers shared with the previous word and six new ones.
    texts = [
        f"{word} {identifier}"
        for i, word in enumerate(words)
        for identifier in identifiers[6 * i :][:12]
    ]
    result = detect_pii(
        create_documents_df(spark, enumerate(texts)), seeds=identifiers[:6]
    )
    assert {row.pattern for row in result.patterns.collect()} == {
        f"{word} _" for word in words
    }
    assert all(
        row.masked.endswith(" [IDENTIFIER]") for row in collect_masked_documents(result)
    )


def test_confidence_keeps_increasing_without_new_patterns(spark):
    identifiers = [f"M-{number}" for number in range(10_000, 10_020)]
    # "badge" requires higher confidence in its identifiers than the seeds alone give "member".
    texts = [f"member {identifier}" for identifier in identifiers]
    texts += [f"badge {identifier}" for identifier in [*identifiers[-3:], "ZX9/0042"]]
    result = detect_pii(
        create_documents_df(spark, enumerate(texts)), seeds=identifiers[:6]
    )
    assert {row.pattern for row in result.patterns.collect()} == {"member _", "badge _"}


def test_sample_base_spans_and_digests_match_reference(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in sample.rows("documents")}
    rows = personal_data_spans(spark, sample.dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = find_expected_spans(texts[row.doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PII_PATTERNS
        )
        assert [
            span
            for span in row.spans.split(",")
            if span.startswith(tuple(PII_PATTERNS))
        ] == serialized_spans
        assert not row.spans or re.search("[0-9]", texts[row.doc_id])
