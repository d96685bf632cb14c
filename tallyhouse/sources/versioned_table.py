"""A versioned table that stays readable during a full overwrite."""

from pyspark.sql import DataFrame

from tallyhouse.sources.files import Location
from tallyhouse.sources.slots import VersionSlots
from tallyhouse.sources.stored_table import StoredTable

RETAINED_VERSIONS = 3


class VersionedTable(StoredTable):
    """A table stored as numbered versions in `VersionSlots`, each committed at most once."""

    def version(self) -> int | None:
        """Return the current version number, or None if no version is committed."""
        return self._slots().version()

    def replace(self, version: int, df: DataFrame) -> None:
        """Overwrite the table with ``df``. No-op if it is already at ``version`` or later."""
        slots = self._slots()
        if (current_version := slots.version()) is None or current_version < version:
            self._write_part(slots.spare(), df)
            slots.commit(version)

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if no version is committed."""
        return self._read_parts(self._current_parts())

    def as_sql(self) -> str:
        return self._select_from(self._slots().current())

    def size(self) -> int:
        """Return the size of the current version in bytes."""
        return sum(part.size() for part in self._current_parts())

    def _current_parts(self) -> list[Location]:
        return [current_dir] if (current_dir := self._slots().current()) else []

    def _slots(self) -> VersionSlots:
        return VersionSlots(self.folder, RETAINED_VERSIONS)
