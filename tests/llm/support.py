"""Small test corpora and helpers. All texts, addresses and numbers are synthetic."""

import random
from collections.abc import Callable, Iterable, Mapping
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallyhouse.sources.datasets import table_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 !?",
    "  Two  BLANKS\n\nand a tail \n",
    "Straße İstanbul ΟΔΟΣ é é no break nul\x00byte",
    "\ufeff日本語のテキスト。 \U0001f600\U0001f9ea \U00010348",
    "<|endoftext|> it's <s> in the text",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """node size row digest summary label tile band language score key toxic importance
    origin route segment pool overflow start length ids value pattern dice passage id""".split()


def generate_random_text(
    rng: random.Random, num_words: int, letters: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def create_documents_df(
    spark, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create documents from (ID, text) rows, adding `CONFLICTING_COLUMN_NAMES` as null columns."""
    rows = list(rows)
    ids, texts = ([row[index] for row in rows] for index in (0, 1))
    base_columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extra_columns = {
        name: pa.nulls(len(rows), pa.string())
        for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]
    }
    return spark.createDataFrame(pa.table(base_columns | extra_columns))


def write_tables(folder: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, table_path(folder, name))
    return str(folder)


def run_duckdb_query(query: str, folder: str, table_name: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{table_path(folder, table_name)}'"
        )
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def compute_component_ids(
    items: Mapping[int, object], is_match: Callable
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component by comparing all pairs."""
    component_ids = {item_id: item_id for item_id in items}
    for left, right in combinations(items, 2):
        if component_ids[left] != component_ids[right] and is_match(
            items[left], items[right]
        ):
            low, high = sorted((component_ids[left], component_ids[right]))
            component_ids = {
                item_id: low if label == high else label
                for item_id, label in component_ids.items()
            }
    return component_ids
