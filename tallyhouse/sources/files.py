"""File utilities for any Hadoop-compatible file system (HDFS, object store, local)."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Write the marker even if the cluster disables it, since it is used to detect completed writes.
MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True)
class Location:
    """A file or directory accessed through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def absolute(self) -> "Location":
        """Return the fully qualified location (scheme and absolute path) the catalog requires."""
        file_system, path = self.resolve()
        return Location(self.spark, file_system.makeQualified(path).toString())

    def exists(self) -> bool:
        file_system, path = self.resolve()
        return file_system.exists(path)

    def is_complete(self) -> bool:
        """Return whether this directory has the success marker of a completed Spark write."""
        return (self / SUCCESS_MARKER).exists()

    def is_folder(self) -> bool:
        file_system, path = self.resolve()
        return file_system.getFileStatus(path).isDirectory()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the relative paths matching a glob, or an empty list if the directory is missing."""
        file_system, path = (self / pattern).resolve()
        if not (statuses := file_system.globStatus(path)):
            return []
        # Fetch all paths from the JVM as a single string, since one Py4J call per path is slow.
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = self._java_class("org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        prefix = (self.absolute() / "").path
        return f",{joined_paths[1:-1]}".split(f",{prefix}")[1:]

    def numbers(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of entries named ``<prefix><number>``, in ascending order."""
        return sorted(
            int(name.removeprefix(prefix)) for name in self.names(f"{prefix}[0-9]*")
        )

    def size(self) -> int:
        """Return the total size in bytes of the data under this location."""
        file_system, path = self.resolve()
        return file_system.getContentSummary(path).getLength()

    def make_folder(self) -> None:
        file_system, path = self.resolve()
        file_system.mkdirs(path)

    def touch(self) -> None:
        """Create an empty file if it does not already exist."""
        file_system, path = self.resolve()
        file_system.createNewFile(path)

    def resolve(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        path = self._java_class("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _java_class(self, name: str):
        """Look up a JVM class by fully qualified name, avoiding one Py4J call per package."""
        return getattr(self.spark._jvm, name)
