"""Test that every job with a SQL definition exactly matches the result of that SQL in DuckDB."""

import pytest

from tallyhouse.jobs import discover_jobs
from tallyhouse.plans.core.trip_history import trip_history_rebuild
from tallyhouse.plans.revisions.nightly import trip_history_append
from tallyhouse.sql_definitions import load_sql_definition
from tallyhouse.streaming.trips import stream_trip_history
from tests.support.tables import assert_same_rows

JOBS_WITH_SQL = [job for job in discover_jobs().values() if load_sql_definition(job)]
SNAPSHOT_HISTORY_SQL = load_sql_definition(trip_history_rebuild, "changed_trip_values")
HISTORY_SQL_BY_JOB = {
    trip_history_rebuild: SNAPSHOT_HISTORY_SQL,
    stream_trip_history: SNAPSHOT_HISTORY_SQL,
    trip_history_append: load_sql_definition(
        trip_history_append, "nightly_changed_trip_values"
    ),
}


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_sql_definition(spark, tables, job):
    result_df = job(spark, tables.dir)
    expected = tables.sql(load_sql_definition(job))
    assert_same_rows(result_df, expected)
    assert not expected or result_df.columns == list(expected[0])


@pytest.mark.parametrize("job", HISTORY_SQL_BY_JOB)
def test_history_matches_sql_definition_and_has_consistent_hashes(spark, tables, job):
    history_df = job(spark, tables.dir)
    assert_same_rows(
        history_df.drop("hash_key", "hash_key_new"), tables.sql(HISTORY_SQL_BY_JOB[job])
    )
    rows = history_df.collect()
    assert all(row.hash_key != row.hash_key_new for row in rows)
    values = {row[:4] for row in rows}
    hashes = {row.hash_key_new for row in rows}
    assert (
        len(values) == len(hashes) == len({(row[:4], row.hash_key_new) for row in rows})
    )
