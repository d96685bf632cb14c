"""Rotate table versions through a fixed set of directories to limit how many are retained."""

from dataclasses import dataclass

from tallyhouse.sources.files import Location

_MARKER = "_version_"


@dataclass(frozen=True)
class VersionSlots:
    """A table's ``slot_<n>`` subdirectories, reused round-robin for new versions.

    A version is committed by its marker file, which is written last. A failed write therefore
    leaves the previous version current, and a new version can be computed from the previous one.
    """

    folder: Location
    count: int

    def version(self) -> int | None:
        """Return the current version number, or None if no version is committed."""
        return max(self._by_version(), default=None)

    def current(self) -> Location | None:
        """Return the current version's directory, or None if no version is committed."""
        slot_by_version = self._by_version()
        return (
            self._slot(slot_by_version[max(slot_by_version)])
            if slot_by_version
            else None
        )

    def spare(self) -> Location:
        """Return the directory that the next version will overwrite."""
        slot_by_version = self._by_version()
        return self._slot(
            (slot_by_version[max(slot_by_version)] + 1) % self.count
            if slot_by_version
            else 0
        )

    def commit(self, version: int | None = None) -> None:
        """Commit the `spare` directory as ``version``, defaulting to the next version number."""
        version = (
            max(self._by_version(), default=-1) + 1 if version is None else version
        )
        (self.spare() / f"{_MARKER}{version}").touch()

    def _by_version(self) -> dict[int, int]:
        markers = (
            name.split(f"/{_MARKER}")
            for name in self.folder.names(f"slot_*/{_MARKER}*")
        )
        return {
            int(version): int(slot.removeprefix("slot_")) for slot, version in markers
        }

    def _slot(self, index: int) -> Location:
        return self.folder / f"slot_{index}"
