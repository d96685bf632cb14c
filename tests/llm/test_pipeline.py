"""Test the pipeline stages on sample documents plus synthetic cases, and on an empty table."""

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm import stages
from tallyhouse.sources.datasets import load_raw_table, table_path
from tallyhouse.sources.scratch import materialize
from tests.llm.support import CONFLICTING_COLUMN_NAMES, write_tables

CLEAN, COPY, NEAR_COPY, TOXIC, NO_LETTERS, NO_TEXT, PRIVATE = range(-7, 0)


@pytest.fixture(scope="module")
def planted(sample):
    labels = {
        row["doc_id"]: (row["quality"], row["toxic"]) for row in sample.rows("labels")
    }
    english_rows = [row for row in sample.rows("documents") if row["lang"] == "en"]
    clean_text = " ".join(
        row["text"] for row in english_rows if labels.get(row["doc_id"]) == (1, 0)
    )
    rng = random.Random(1)
    words = re.findall("(?<= )[a-z]+(?= )", clean_text)
    first, second, third = (" ".join(rng.choices(words, k=200)) for _ in range(3))
    return {
        CLEAN: first,
        COPY: first,
        NEAR_COPY: f"{first} and the end",
        TOXIC: f"{second}. The idiot and the moron. The stupid and the worthless.",
        NO_LETTERS: "12 34 !?",
        NO_TEXT: None,
        PRIVATE: f"{third} jo@example.org",
    }


@pytest.fixture(scope="module")
def results(spark, sample, planted):
    """Return the input DataFrame followed by the output of each stage."""
    rows = [*planted.items(), (CLEAN, planted[CLEAN])]
    synthetic_df = spark.createDataFrame(rows, "doc_id long, text string")
    sample_df = load_raw_table(spark, sample.dir, "documents")
    documents_df = sample_df.unionByName(synthetic_df, allowMissingColumns=True)
    dfs = [
        materialize(
            documents_df.withColumns(
                dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "spans"], F.lit("x"))
            )
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        dfs.append(materialize(stage(spark, dfs[-1], sample.dir)))
    return dfs


def test_each_stage_drops_expected_documents(results):
    remaining_ids = [
        sorted(row.doc_id for row in df.filter("doc_id < 0").collect())
        for df in results
    ]
    assert remaining_ids[1] == [
        CLEAN,
        CLEAN,
        COPY,
        NEAR_COPY,
        NO_LETTERS,
        NO_TEXT,
        PRIVATE,
    ]
    assert remaining_ids[2] == [CLEAN, CLEAN, COPY, NEAR_COPY, PRIVATE]
    assert remaining_ids[3] == remaining_ids[4] == remaining_ids[5] == [CLEAN, PRIVATE]
    assert results[4].count() > 0.7 * results[0].count()


def test_preserves_schema_and_clean_documents(results, planted):
    assert all(df.schema == results[0].schema for df in results[:5])
    assert results[3].exceptAll(results[0]).isEmpty()
    before, after = ({row.doc_id: row for row in df.collect()} for df in results[3:5])
    assert before.keys() == after.keys()
    assert all(
        after[doc_id] == row
        for doc_id, row in before.items()
        if not re.search("[0-9@]", row.text)
    )
    assert after[PRIVATE].text == planted[PRIVATE].replace("jo@example.org", "[EMAIL]")
    assert after[PRIVATE].n_chars == len(after[PRIVATE].text)
    assert not any("@" in row.text for row in after.values())


def test_retained_documents_are_packed_without_truncation(results):
    token_counts_df = (
        results[5].groupBy("doc_id", "doc_tokens").agg(F.sum("length").alias("placed"))
    )
    assert (
        token_counts_df.filter("placed = doc_tokens").count()
        == token_counts_df.count()
        == results[4].count()
    )


def test_drops_only_texts_without_letters_when_all_languages_are_null(spark):
    documents_df = spark.createDataFrame(
        [("word", None), ("1", None)], "text string, lang string"
    )
    assert stages.drop_unclear_language(spark, documents_df, "").collect() == [
        ("word", None)
    ]


def test_empty_corpus_produces_empty_output(spark, sample, tmp_path):
    table_names = "documents", "labels"
    schemas = {
        name: pq.read_schema(table_path(sample.dir, name)) for name in table_names
    }
    data_dir = write_tables(
        tmp_path, **{name: schema.empty_table() for name, schema in schemas.items()}
    )
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
