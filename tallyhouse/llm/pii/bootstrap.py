"""Bootstrap context patterns for identifiers from seeds (based on Agichtein and Gravano, 2000).

A pattern is the one or two words on one side of a mention, such as a preceding "account number".
Patterns and the distinct values they co-occur with form a bipartite graph. Each pattern is scored
from its values, and each value from its trusted patterns. Iterating propagates confidence from the
seeds to patterns that never co-occur with a seed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import let
from tallyhouse.llm.support.joins import MAX_BROADCAST_ITEMS
from tallyhouse.operators.skew import lookup
from tallyhouse.sources.scratch import Materializer

MIN_CONFIDENCE = 0.7
# A pattern needs this many distinct values, and this fraction of its phrase's occurrences in the
# corpus must be next to a mention. This filters out common words such as "the".
MIN_VALUES = 3
MIN_SPECIFICITY = 0.2
# Weight of an unsupported value as evidence against a pattern; a seed counts as 1 in its favour.
CONFIDENCE_SMOOTHING = 0.1

_NON_LETTERS = r"\P{L}+"


def extract_context_patterns(before: Column, after: Column) -> Column:
    """Return a mention's patterns, e.g. "account number _", "number _", "_ is" and "_ is mine"."""
    left, right = (F.array_remove(_words(side), "") for side in (before, after))
    placeholder, patterns = F.lit("_"), []
    for n in (1, 2):
        patterns += [
            F.when(
                F.size(left) >= n, F.concat_ws(" ", F.slice(left, -n, n), placeholder)
            ),
            F.when(
                F.size(right) >= n, F.concat_ws(" ", placeholder, F.slice(right, 1, n))
            ),
        ]
    return F.array_compact(F.array(*patterns))


def learn_patterns(
    contexts: DataFrame, texts: DataFrame, keep: Materializer
) -> DataFrame:
    """Return each trusted ``pattern`` with its ``confidence``.

    ``contexts`` has one row per mention and pattern, with the mention's ``value``, ``is_seed`` and
    number of ``copies``. ``texts`` is the full corpus.

    Confidence is propagated until it reaches a fixed point. Convergence is guaranteed because value
    scores are non-decreasing, bounded by 1 and rounded to six decimal places.
    """
    edges = keep(
        contexts.groupBy("pattern", "value").agg(
            F.max("is_seed").alias("is_seed"), F.sum("copies").alias("mentions")
        )
    )
    graph = keep(
        lookup(
            edges,
            _select_specific_patterns(edges, texts, keep),
            ["pattern"],
            "left_semi",
        )
    )
    trusted = keep(_select_trusted_patterns(graph.withColumn("belief", F.lit(0.0))))
    changed = trusted
    while not changed.isEmpty():
        scored_edges = lookup(graph, _score_values(graph, trusted), ["value"], "left")
        previous = trusted
        trusted = keep(_select_trusted_patterns(scored_edges))
        changed = trusted.join(previous, ["pattern", "confidence"], "left_anti")
    return trusted


def _select_trusted_patterns(graph: DataFrame) -> DataFrame:
    value_score = F.when(F.col("is_seed"), 1.0).otherwise(
        F.coalesce("belief", F.lit(0.0))
    )
    # Sum as decimals so the result does not depend on aggregation order.
    support = F.sum(value_score.cast("decimal(7, 6)")).cast("double")
    confidence = support / (
        support + CONFIDENCE_SMOOTHING * (F.count("*") - support) + 1
    )
    scored = graph.groupBy("pattern").agg(confidence.alias("confidence"))
    return scored.filter(F.col("confidence") >= MIN_CONFIDENCE)


def _score_values(graph: DataFrame, trusted: DataFrame) -> DataFrame:
    """Score each value by its maximum pattern confidence, since a mention's patterns overlap."""
    trusted_edges = lookup(graph, trusted, ["pattern"])
    return trusted_edges.groupBy("value").agg(F.max("confidence").alias("belief"))


def _select_specific_patterns(
    edges: DataFrame, texts: DataFrame, keep: Materializer
) -> DataFrame:
    phrase_hash = F.xxhash64(F.array_remove(F.split("pattern", " "), "_"))
    totals = edges.groupBy("pattern").agg(
        F.count("*").alias("values"), F.sum("mentions").alias("mentions")
    )
    frequent = keep(
        totals.filter(F.col("values") >= MIN_VALUES).withColumn("phrase", phrase_hash)
    )
    with_counts = frequent.join(
        _count_phrases(texts, frequent.select("phrase")), "phrase"
    )
    return with_counts.filter(
        F.col("mentions") >= MIN_SPECIFICITY * F.col("count")
    ).select("pattern")


def _count_phrases(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the corpus ``count`` of each hashed unigram or bigram ``phrase`` in ``candidates``.

    If ``candidates`` is too large to broadcast, all phrases are counted instead.
    """
    bigrams = let(
        _words(F.col("text")),
        lambda tokens: F.arrays_zip(F.array_prepend(tokens, ""), tokens),
    )
    words = texts.select(F.inline(bigrams).alias("previous", "word")).dropna()
    hashes = F.array(F.xxhash64("word"), F.xxhash64("previous", "word"))
    phrases = words.select(F.explode(hashes).alias("phrase"))
    if candidates.count() <= MAX_BROADCAST_ITEMS:
        phrases = phrases.join(F.broadcast(candidates), "phrase", "left_semi")
    return phrases.groupBy("phrase").count()


def _words(text: Column) -> Column:
    return F.split(F.lower(text), _NON_LETTERS)
