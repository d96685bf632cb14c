"""Detect and mask PII spans in documents using rules and learned context patterns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column, columns, let, sum_or_zero
from tallyhouse.llm.pii.bootstrap import learn_patterns, extract_context_patterns
from tallyhouse.llm.pii.mentions import RULES, find_mentions
from tallyhouse.llm.support.joins import broadcast_if_small, text_digest
from tallyhouse.operators.skew import lookup
from tallyhouse.sources.scratch import materialize, scratch_tables

LEARNED_KIND = "identifier"


@dataclass(frozen=True)
class PiiResult:
    """The ``documents`` annotated with PII spans, and the ``patterns`` learned from them."""

    documents: DataFrame
    patterns: DataFrame


def detect_pii(
    documents: DataFrame,
    text_col: str = "text",
    seeds: Sequence[str] = (),
    output: str = "spans",
) -> PiiResult:
    """Add a column of PII spans (``kind``, ``start``, ``end``), ordered by start and then kind.

    Rules detect the kinds 'email', 'ip', 'card', 'phone', 'number' and 'key', which may overlap.
    These matches and any known identifiers in ``seeds`` are used to learn context patterns. Any
    other candidate token that is a seed or matches a learned pattern is labelled 'identifier'.
    Offsets are zero-based and measured in code points, and the end is exclusive.

    Null or empty text has no spans. Identical texts get identical spans regardless of id. All rows
    and columns are preserved, except that an existing ``output`` column is replaced. Empty input
    yields empty output.
    """
    texts = documents.select(column(text_col).alias("text"))
    with scratch_tables(documents.sparkSession) as materializer:
        is_seed = F.col("is_valid") | F.col("value").isin(list(seeds))
        mentions = materializer(find_mentions(texts).withColumn("is_seed", is_seed))
        pattern = F.explode(extract_context_patterns(F.col("before"), F.col("after")))
        contexts = mentions.withColumn("pattern", pattern)
        patterns = materialize(learn_patterns(contexts, texts, materializer))
        discovered = lookup(
            contexts.filter(~F.col("is_seed")), patterns, ["pattern"], "left_semi"
        )
        spans = materialize(
            _group_spans_by_digest(
                mentions.filter("is_seed").union(discovered.drop("pattern"))
            )
        )

    row_struct = F.struct(*columns(documents.columns)).alias("row")
    rows = documents.select(row_struct, text_digest(column(text_col)).alias("digest"))
    span_count = spans.agg(sum_or_zero(F.size("spans"))).first()[0]
    joined = rows.join(broadcast_if_small(spans, span_count), "digest", "left")
    passthrough_names = [
        name for name in documents.columns if name.lower() != output.lower()
    ]
    passthrough_cols = [F.col("row")[name].alias(name) for name in passthrough_names]
    with_spans = joined.select(
        *passthrough_cols, F.coalesce("spans", F.array()).alias(output)
    )
    return PiiResult(with_spans, patterns)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a tag for its kind, such as '[EMAIL]'. Null text stays null.

    Overlapping spans are merged and take the kind of the first span.
    """

    def apply_masks(utf32_bytes: Column, ends: Column) -> Column:
        # Starts and ends are sorted independently, so unmasked text runs from an end to the next start.
        def render_tag_and_gap(span: Column, index: Column) -> Column:
            starts_group = (index == 0) | (F.get(ends, index - 1) <= span["start"])
            tag = F.when(
                starts_group, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            )
            gap_end = F.coalesce(
                4 * F.get(spans, index + 1)["start"], F.length(utf32_bytes)
            )
            gap = F.substring(
                utf32_bytes, 4 * ends[index] + 1, gap_end - 4 * ends[index]
            )
            return F.concat_ws("", tag, _decode_utf32(gap))

        prefix = F.substring(text, 1, spans[0]["start"])
        return F.concat_ws("", prefix, F.transform(spans, render_tag_and_gap))

    # Slicing UTF-8 by code point scans from the start, whereas UTF-32 allows random access.
    precomputed = F.struct(
        F.encode(text, "UTF-32").alias("wide"), F.sort_array(spans["end"]).alias("ends")
    )
    masked_text = let(
        precomputed, lambda fields: apply_masks(fields["wide"], fields["ends"])
    )
    return F.when(F.size(spans) > 0, masked_text).otherwise(text)


def _decode_utf32(utf32_bytes: Column) -> Column:
    """Decode UTF-32, prepending a byte order mark so a leading U+FEFF in the text is preserved."""
    return F.decode(
        F.concat(F.lit("\ufeff".encode("utf-32-be")), utf32_bytes), "UTF-32"
    )


def _group_spans_by_digest(mentions: DataFrame) -> DataFrame:
    kinds = F.lit([*(rule.kind for rule in RULES), LEARNED_KIND])
    kind_index = (
        F.when(F.col("is_valid"), F.col("rule")).otherwise(len(RULES)).alias("order")
    )
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", kind_index, "end")))

    def label_span(span: Column) -> Column:
        offsets = [span[name].alias(name) for name in ("start", "end")]
        return F.struct(kinds[span["order"]].alias("kind"), *offsets)

    return mentions.groupBy("digest").agg(
        F.transform(sorted_spans, label_span).alias("spans")
    )
