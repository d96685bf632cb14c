"""Helpers to read and write input tables without Spark and to compare results as multisets."""

from collections import Counter
from collections.abc import Iterable
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.sources.datasets import SCHEMAS, table_path


class Tables:
    def __init__(self, data_dir: Path):
        self.dir = str(data_dir)

    @classmethod
    def write(cls, data_dir: Path, **rows_by_table: list[dict]) -> "Tables":
        """Write all input tables. Omitted tables are empty and omitted columns are null."""
        data_dir.mkdir(exist_ok=True)
        for name in SCHEMAS:
            write_parquet(table_path(data_dir, name), name, rows_by_table.get(name, []))
        return cls(data_dir)

    def rows(self, table_name: str) -> list[dict]:
        return pq.read_table(table_path(self.dir, table_name)).to_pylist()

    def sql(self, query: str) -> list[dict]:
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{table_path(self.dir, name)}'"
                )
            result = connection.sql(query)
            return [dict(zip(result.columns, row)) for row in result.fetchall()]


def write_parquet(path: Path | str, table_name: str, rows: list[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])), path
    )


def collect_as_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def assert_same_rows(df: DataFrame, expected_rows: Iterable[dict]) -> None:
    """Assert that rows match in any order, counting duplicates. Floats use 12 significant digits."""
    actual = Counter(map(_normalize_value, collect_as_dicts(df)))
    expected = Counter(map(_normalize_value, expected_rows))
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, f"unexpected: {extra[:3]}\nmissing: {missing[:3]}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    files = Path(str(directory).removeprefix("file:")).rglob("*.parquet")
    return {path: path.stat().st_mtime_ns for path in files}


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(
            sorted((key, _normalize_value(item)) for key, item in value.items())
        )
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value
