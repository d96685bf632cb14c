"""Assign version numbers to snapshot transitions based on content fingerprints."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.errors import InputChangedError
from tallyhouse.operators.counting import content_fingerprint
from tallyhouse.sources.files import Location


@dataclass(frozen=True)
class SnapshotStep:
    """The version numbers of a step's two snapshots.

    ``older`` is None if the previous step ended with the same snapshot, so it is already applied.
    """

    older: int | None
    newer: int


@contextmanager
def snapshot_step(
    log: Location, older: DataFrame, newer: DataFrame
) -> Iterator[SnapshotStep]:
    """Yield a step's version numbers, recording its start and completion in the ``log`` directory.

    The same snapshot pair always gets the same versions, so tables that commit each version once
    apply new input and skip replays. An interrupted step must complete before another can start.
    """
    fingerprint_pair = content_fingerprint(older), content_fingerprint(newer)
    log_entries = sorted(name.split("_")[1:] for name in log.names("begun_*"))
    logged_pairs = [(start, end) for _, start, end in log_entries]
    if fingerprint_pair not in logged_pairs:
        if logged_pairs and not (log / f"finished_{len(logged_pairs) - 1:09}").exists():
            raise InputChangedError(
                f"{log.path} notes a stopped run on other snapshots; finish it"
            )
        (
            log / "_".join(["begun", f"{len(logged_pairs):09}", *fingerprint_pair])
        ).touch()
        logged_pairs.append(fingerprint_pair)
    step_index = logged_pairs.index(fingerprint_pair)
    is_older_applied = (
        step_index > 0 and logged_pairs[step_index - 1][1] == fingerprint_pair[0]
    )
    yield SnapshotStep(None if is_older_applied else 2 * step_index, 2 * step_index + 1)
    (log / f"finished_{step_index:09}").touch()
