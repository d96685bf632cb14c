"""Extract confirmed and candidate identifiers from text, with their offsets and context.

Every regex matches in linear time and without recursion, so a megabyte of digits or letters
cannot stall a task or cause a stack overflow.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import let
from tallyhouse.llm.support.joins import text_digest

# Number of characters on each side of a mention to search for context words.
CONTEXT_CHARS = 48

# Cloud access key ids, and long lower-case hexadecimal strings such as API tokens.
_SECRET_KEY_PATTERN = r"\A(?:AKIA[0-9A-Z]{16}|(?=[0-9]*+[a-f])[0-9a-f]{16,}+)\z"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.when(F.length(_extract_digits(value)).between(14, 19), passes_luhn)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


def _is_secret_key(value: Column) -> Column:
    """Match secret keys, plus card numbers that the card rule misses due to adjacent digits."""
    return value.rlike(_SECRET_KEY_PATTERN) | (
        value.rlike(r"\A[0-9-]++\z") & _is_card_number(value)
    )


@dataclass(frozen=True)
class Rule:
    """A detection rule: the mention kind, its regex, a required substring and a validator."""

    kind: str
    pattern: str
    needs: str
    is_valid: Callable[[Column], Column]


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
BASE_RULES = (
    Rule(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: F.lit(True),
    ),
    Rule("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", _is_ip_address),
    Rule("card", r"[0-9](?:[ -]?+[0-9])++", "", _is_card_number),
    Rule("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", _is_phone_number),
)
# Any token of six or more characters with a digit is a candidate; secret keys are confirmed matches.
TOKEN_RULE = Rule(
    "key", r"(?<![\w.@/-])(?=[A-Za-z_.@/-]*+[0-9])[\w.@/-]{5,}\w", "", _is_secret_key
)
# Matches phone numbers that the phone rule rejects as too long because of trailing digits.
NUMBER_RULE = Rule(
    "number",
    r"\+[0-9](?:[ ().-]{0,3}+[0-9]){9,14}?(?=\.? [0-9])",
    "+",
    _is_phone_number,
)
RULES = (*BASE_RULES, NUMBER_RULE, TOKEN_RULE)


def find_mentions(texts: DataFrame) -> DataFrame:
    """Find valid base-rule matches, and other matches not overlapping them, per distinct ``text``.

    Output columns: the text's ``digest`` and number of ``copies``; the ``rule`` index into `RULES`;
    ``value``; ``start`` and exclusive ``end`` offsets in code points; ``is_valid``; and the context
    ``before`` and ``after`` the mention.
    """
    text = F.col("text")
    candidate_texts = texts.filter(text.rlike("[0-9@]")).select(
        text_digest(text).alias("digest"), text
    )
    matches_by_rule = F.array(
        *[_extract_matches_and_gaps(text, rule) for rule in RULES]
    )
    parts = candidate_texts.select(
        "digest", F.posexplode(matches_by_rule).alias("rule", "parts")
    ).select("digest", "rule", F.posexplode("parts").alias("place", "part"))
    gap = F.col("part.gap")
    deduplicated = parts.groupBy(
        "digest",
        "rule",
        "place",
        F.col("part.value").alias("value"),
        F.length(gap).alias("gap_length"),
        F.right(gap, F.lit(CONTEXT_CHARS)).alias("before"),
        F.left(gap, F.lit(CONTEXT_CHARS)).alias("gap_start"),
    ).agg(F.count("*").alias("copies"))

    match_window = Window.partitionBy("digest", "rule").orderBy("place")
    length = F.length("value")
    validity_checks = [
        F.when(F.col("rule") == index, rule.is_valid(F.col("value")))
        for index, rule in enumerate(RULES)
    ]
    with_offsets = (
        deduplicated.repartition("digest")
        .withColumn("end", F.sum(F.col("gap_length") + length).over(match_window))
        .withColumn("after", F.lead("gap_start").over(match_window))
        .filter(F.col("value").isNotNull())
        .withColumn("start", F.col("end") - length)
        .withColumn("is_valid", F.coalesce(*validity_checks, F.lit(False)))
    )
    mentions = _drop_overlapping_tokens(with_offsets)
    return mentions.drop("place", "gap_length", "gap_start")


def _extract_matches_and_gaps(text: Column, rule: Rule) -> Column:
    """Pair each matched ``value`` with the preceding ``gap``. The trailing gap has a null value."""

    def zip_with_gaps(matches: Column) -> Column:
        parts = F.arrays_zip(matches, F.split(text, rule.pattern))
        return F.when(
            F.size(matches) > 0, parts.cast("array<struct<value string, gap string>>")
        )

    matches = F.regexp_extract_all(text, F.lit(rule.pattern), 0)
    return F.when(text.contains(rule.needs), let(matches, zip_with_gaps))


def _drop_overlapping_tokens(mentions: DataFrame) -> DataFrame:
    is_base = F.col("rule") < len(BASE_RULES)
    text_window = Window.partitionBy("digest")
    max_base_end = F.max(F.when(is_base, F.col("end"))).over(
        text_window.orderBy("start")
    )
    next_base_start = F.min(F.when(is_base, F.col("start"))).over(
        text_window.orderBy(F.desc("start"))
    )
    overlaps = (max_base_end > F.col("start")) | (next_base_start < F.col("end"))
    flagged = mentions.filter(F.col("is_valid") | ~is_base).withColumn(
        "overlaps", overlaps
    )
    return flagged.filter(is_base | ~F.coalesce("overlaps", F.lit(False))).drop(
        "overlaps"
    )
