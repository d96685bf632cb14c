"""Inject failures during table writes to verify that jobs recover on restart."""

from collections.abc import Callable
from unittest import mock

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tallyhouse.sources import stored_table
from tallyhouse.sources.stored_table import StoredTable

FAILURE_MESSAGE = "stopped by the test"


class InjectedFailure(Exception):
    pass


def fail_after_writes(num_writes: int):
    """Return a context manager that lets `num_writes` table writes succeed and fails the next.

    The failed write leaves partial output without a success marker.
    """
    original_write_part = StoredTable._write_part
    remaining_writes = iter(range(num_writes))
    no_marker_options = dict.fromkeys(stored_table.MARK_SUCCESS, "false")

    def write_or_fail(table, part, df):
        if next(remaining_writes, None) is not None:
            return original_write_part(table, part, df)
        with mock.patch.object(stored_table, "MARK_SUCCESS", no_marker_options):
            original_write_part(table, part, df.limit(1))
        raise InjectedFailure(FAILURE_MESSAGE)

    return mock.patch.object(StoredTable, "_write_part", write_or_fail)


def run_with_failure_after_each_write(job: Callable[[], DataFrame]) -> DataFrame:
    """Retry the job until it completes, allowing exactly one successful write per attempt."""
    for num_failures in range(30):
        try:
            with fail_after_writes(1):
                result_df = job()
        except (InjectedFailure, StreamingQueryException) as error:
            assert FAILURE_MESSAGE in str(error)
        else:
            assert num_failures, "the job was never stopped"
            return result_df
    raise AssertionError("the job makes no progress")
