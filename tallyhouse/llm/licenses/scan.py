"""Matching of passages against licence templates by the Dice coefficient of their word bigrams.

Dice is 2|A∩B| / (|A| + |B|). It reaches t only if each set has at least t / (2 - t) of the other's
size, so a passage is joined only to the templates in its size band. By the same bound, a document
without any of a template's longest bigrams is filtered out before passage extraction. The templates
are broadcast, and only the matches are shuffled.

A run of sentences is pruned only if it is too large for every template, or if its first or last
sentence adds no bigram of any template, so that the run without it matches at least as well.
"""

import math
from collections.abc import Callable, Collection, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column, without_pushdown, let
from tallyhouse.llm.licenses.templates import TEMPLATES
from tallyhouse.operators.skew import lookup

# Limits the broadcast size. The whole SPDX licence list has about half as many characters.
MAX_TEMPLATE_CHARS = 10_000_000
BANDS_PER_DOUBLING = 2

_SENTENCE_BREAK = r"[.!?]\s|\n"
# Paragraph, line and sentence delimiters.
_PASSAGE_BREAKS = r"\n[^\p{L}\p{N}\n]*+\n", r"\n", _SENTENCE_BREAK
# Lookahead sizes in bigrams, tried in order to bound a sentence's runs. The last exceeds any text.
_LOOKAHEADS = [2**power for power in range(3, 31)]
# Floating-point tolerance for bounds that are met exactly.
_EPSILON = 1e-9

Bigram = tuple[str, str]


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, best ``license`` and ``dice`` score, and all its ``licenses``.

    The passages of a document are its full text and each paragraph, line and sentence. A passage
    gets the licence of its most similar template, if the score reaches ``threshold``. Ties go to
    the longer template and then to the first name. ``templates`` are (name, text) pairs. Matching
    ignores case, punctuation, layout and the 'licence'/'license' spelling.

    Every run of consecutive sentences, and so of lines or paragraphs, is compared as well. Runs are
    selected greedily by best match, then shortest, then earliest, skipping any that overlap a
    selected run. This prevents part of one licence from being misclassified as a related licence.

    Without a match, as for a null or empty text, licence and dice are null and the list is empty.
    Rows with the same id, including null, get the same combined result. Other columns are ignored,
    and empty input gives an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    if not 0 < sum(len(text) for _, text in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates must have 1 to {MAX_TEMPLATE_CHARS} characters in all"
        )
    docs_df = documents.select(
        column(id_col).alias("doc_id"), column(text_col).alias("text")
    )
    sort_key = F.struct(
        (-F.col("dice")).alias("shortfall"), -F.col("template_size"), "license"
    )
    matches_df = _match_templates(
        docs_df, _build_template_df(documents.sparkSession, templates), threshold
    )
    by_passage = matches_df.groupBy("doc_id", "source", "first", "length", "passage")
    best_matches_df = _resolve_overlaps(by_passage.agg(F.min(sort_key).alias("match")))
    licenses_df = best_matches_df.groupBy("doc_id").agg(
        F.min("match")["license"].alias("license"),
        (-F.min("match")["shortfall"]).alias("dice"),
        F.sort_array(F.collect_set("match.license")).alias("licenses"),
    )
    result_df = lookup(docs_df.select("doc_id"), licenses_df, ["doc_id"], "left")
    return result_df.withColumn("licenses", F.coalesce("licenses", F.array()))


def _match_templates(
    docs_df: DataFrame, templates_df: DataFrame, threshold: float
) -> DataFrame:
    """Return every passage-template pair whose Dice score reaches the threshold."""
    min_ratio = threshold / (2 - threshold) - _EPSILON
    min_size = F.ceil(F.col("template_size") * min_ratio)
    max_size = F.floor(F.col("template_size") / min_ratio)
    banded_df = templates_df.withColumn(
        "band", F.explode(F.sequence(_size_band(min_size), _size_band(max_size)))
    )

    template_rows = templates_df.select("words", "template_bigrams").collect()
    anchors = {
        bigram
        for words, _ in template_rows
        for bigram in _select_anchor_bigrams(words, min_ratio)
    }
    known_bigrams = sorted(
        {bigram for _, bigrams in template_rows for bigram in bigrams}
    )
    max_bigrams = (
        max((len(bigrams) for _, bigrams in template_rows), default=0) / min_ratio
    )
    candidates_df = docs_df.filter(_contains_any_bigram(F.col("text"), anchors))
    passages_df = _extract_passages(
        candidates_df, lambda bigram: bigram.isin(known_bigrams), max_bigrams
    )
    joined_df = passages_df.join(F.broadcast(banded_df.drop("words")), "band")
    intersection_size = F.size(F.array_intersect("bigrams", "template_bigrams"))
    dice = 2 * intersection_size / (F.size("bigrams") + F.col("template_size"))
    scored_df = joined_df.withColumn(
        "dice", F.when(F.size("bigrams").between(min_size, max_size), dice)
    )
    return scored_df.filter(F.col("dice") >= threshold - _EPSILON)


def _resolve_overlaps(matches_df: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``match`` of each single passage and each greedily selected run.

    Only runs that overlap, directly or transitively, are collected into one row.
    """
    window_spec = Window.partitionBy("doc_id", "source").orderBy(
        "first", "length", "passage"
    )
    preceding, running = (
        window_spec.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
    )
    run_end = (F.col("first") + F.col("length")).alias("last")
    is_new_group = F.coalesce(
        F.col("first") > F.max(run_end).over(preceding), F.lit(True)
    )
    flagged_df = matches_df.withColumn("is_apart", is_new_group)
    grouped_df = flagged_df.withColumn("group", F.count_if("is_apart").over(running))
    ranked_runs = F.sort_array(
        F.collect_list(F.struct("match", "length", "first", run_end))
    )
    overlaps_df = grouped_df.groupBy("doc_id", "source", "group").agg(
        ranked_runs.alias("runs")
    )

    def append_if_disjoint(acc: Column, run: Column) -> Column:
        def overlaps(other: Column) -> Column:
            return (other["first"] <= run["last"]) & (run["first"] <= other["last"])

        return F.when(F.exists(acc, overlaps), acc).otherwise(
            F.concat(acc, F.array(run))
        )

    selected_runs = F.aggregate("runs", F.slice("runs", 1, 0), append_if_disjoint)
    return overlaps_df.select(
        "doc_id", F.explode(selected_runs["match"]).alias("match")
    )


def _build_template_df(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    names, texts = (F.lit(list(values)) for values in zip(*templates))
    raw_df = spark.range(1).select(
        F.inline(F.arrays_zip(names, texts)).alias("license", "text")
    )
    templates_df = raw_df.select(
        "license",
        F.array_remove(_words(F.col("text")), "").alias("words"),
        _distinct_bigram_hashes(F.col("text")).alias("template_bigrams"),
    )
    return templates_df.withColumn("template_size", F.size("template_bigrams")).filter(
        "template_size > 0"
    )


def _select_anchor_bigrams(words: Sequence[str], min_ratio: float) -> list[Bigram]:
    """Return enough of a template's longest bigrams that any match must contain at least one."""
    by_length = sorted(
        set(pairwise(words)), key=lambda bigram: (sum(map(len, bigram)), bigram)
    )
    return by_length[math.ceil(len(by_length) * min_ratio) - 1 :]


def _contains_any_bigram(text: Column, bigrams: Collection[Bigram]) -> Column:
    """Check whether the text contains any of the bigrams. Most words need only a single lookup."""
    first_words = sorted({first for first, _ in bigrams})
    phrases = sorted(map(" ".join, bigrams))

    def count_matches(words: Column) -> Column:
        def starts_bigram(word: Column, index: Column) -> Column:
            phrase = F.concat_ws(" ", word, F.get(words, index + 1))
            return word.isin(first_words) & phrase.isin(phrases)

        return F.size(F.filter(words, starts_bigram))

    return let(_words(text), count_matches) > 0


def _extract_passages(
    docs_df: DataFrame, is_known: Callable[[Column], Column], max_bigrams: float
) -> DataFrame:
    """Return ``bigrams`` per passage and run of a ``source`` text. Only runs have a ``first``."""

    def build_passage(bigrams: Column) -> Column:
        return _build_run(F.lit(None).cast("int"), bigrams, F.array(F.size(bigrams)))

    texts = F.concat(
        F.array("text"), *[F.split("text", pattern) for pattern in _PASSAGE_BREAKS]
    )
    passages = F.transform(
        F.array_distinct(texts),
        lambda text: let(_distinct_bigram_hashes(text), build_passage),
    )
    runs = F.concat(
        passages, _extract_sentence_runs(F.col("text"), is_known, max_bigrams)
    )
    sources_df = docs_df.withColumn("source", F.xxhash64("text"))
    runs_df = sources_df.select("doc_id", "source", F.inline(runs))
    exploded_df = runs_df.withColumn("length", F.explode("lengths"))
    bigrams = without_pushdown(F.array_distinct(F.slice("pairs", 1, F.col("length"))))
    bigrams_df = exploded_df.select(
        "doc_id", "source", "first", "length", bigrams.alias("bigrams")
    )
    return bigrams_df.withColumns(
        {"passage": F.xxhash64("bigrams"), "band": _size_band(F.size("bigrams"))}
    )


def _extract_sentence_runs(
    text: Column, is_known: Callable[[Column], Column], max_bigrams: float
) -> Column:
    """Return a `_build_run` struct for each sentence in which a template bigram starts."""

    def build_layout(sentences: Column) -> Column:
        # For each word, the number of words remaining in its sentence.
        words_left = F.flatten(
            F.transform(
                sentences, lambda words: F.sequence(F.size(words) - 1, F.lit(0))
            )
        )
        return F.struct(
            let(F.flatten(sentences), _hash_bigrams).alias("pairs"),
            words_left.alias("to_go"),
        )

    def build_runs(layout: Column) -> Column:
        bigrams = layout["pairs"]
        words_left = layout["to_go"]

        def build_run_from(start: Column, leading_bigrams: Column) -> Column:
            sentence_length = words_left[start] + 1

            def select_lookahead(acc: Column, size: Column) -> Column:
                def should_stop(following: Column) -> Column:
                    is_too_large = F.size(F.array_distinct(following)) > max_bigrams
                    repeats_leading = (
                        F.size(F.array_except(leading_bigrams, following)) == 0
                    )
                    return (F.size(following) < size) | is_too_large | repeats_leading

                is_sufficient = let(
                    _part(bigrams, start + sentence_length, size), should_stop
                )
                return F.coalesce(acc, F.when(is_sufficient, size))

            def with_lengths(window: Column) -> Column:
                def get_run_length(bigram: Column) -> Column:
                    position = F.array_position(window, bigram).cast("int")
                    return let(
                        position, lambda count: count + words_left[start + count]
                    )

                lengths = F.transform(
                    F.filter(F.array_distinct(window), is_known), get_run_length
                )
                valid_lengths = F.filter(
                    F.array_distinct(lengths), lambda n: n <= F.size(window)
                )
                return _build_run(start, window, valid_lengths)

            lookahead = F.aggregate(
                F.lit(_LOOKAHEADS), F.lit(None).cast("int"), select_lookahead
            )
            return F.when(
                F.size(leading_bigrams) > 0,
                let(_part(bigrams, start, sentence_length + lookahead), with_lengths),
            )

        def build_run_at_word(remaining: Column, index: Column) -> Column:
            is_sentence_start = (index == 0) | (F.get(words_left, index - 1) == 0)
            leading_bigrams = F.filter(_part(bigrams, index, remaining + 1), is_known)
            return F.when(
                is_sentence_start,
                let(leading_bigrams, lambda known: build_run_from(index, known)),
            )

        return F.filter(
            F.transform(words_left, build_run_at_word), lambda run: run.isNotNull()
        )

    tokenized = F.transform(
        F.split(text, _SENTENCE_BREAK), lambda s: F.array_remove(_words(s), "")
    )
    return let(
        let(F.filter(tokenized, lambda words: F.size(words) > 0), build_layout),
        build_runs,
    )


def _build_run(start: Column, bigrams: Column, lengths: Column) -> Column:
    """Build a struct of the bigrams from word ``start`` on and each passage's length in bigrams."""
    return F.struct(
        start.alias("first"), bigrams.alias("pairs"), lengths.alias("lengths")
    )


def _part(values: Column, start: Column, count: Column) -> Column:
    """Return up to ``count`` values from ``start``. In a lambda, ``slice`` would copy them all."""
    last = start + F.least(count, F.size(values) - start) - 1
    sliced = F.transform(F.sequence(start, last), lambda index: values[index])
    return F.when(last >= start, sliced).otherwise(F.array())


def _words(text: Column) -> Column:
    """Split text into normalised words. A leading or trailing delimiter yields an empty string."""
    return F.split(
        F.replace(F.lower(text), F.lit("licenc"), F.lit("licens")), r"[^\p{L}\p{N}]+"
    )


def _distinct_bigram_hashes(text: Column) -> Column:
    """Return the distinct word bigrams as 64-bit hashes."""
    return F.array_distinct(let(F.array_remove(_words(text), ""), _hash_bigrams))


def _hash_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return F.transform(
        next_words, lambda next_word, index: F.xxhash64(words[index], next_word)
    )


def _size_band(size: Column) -> Column:
    return F.floor(F.log2(size) * BANDS_PER_DOUBLING)
