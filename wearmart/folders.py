"""File operations for table storage on any Hadoop-compatible file system."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession


class Folder:
    """A directory on a local disk, HDFS or an object store.

    An instance can delete only the entries it created, so it cannot be used to remove data that
    existed before the run.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made: set[str] = set()

    def child(self, name: str) -> str:
        """Return the full path of an entry, which may be nested."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._fs.exists(self._entry(name))

    def is_folder(self, name: str) -> bool:
        """Return whether the entry is a directory."""
        return self._fs.isDirectory(self._entry(name))

    def names(self, subdir: str = "") -> list[str]:
        """List entry names in this directory or ``subdir``, unordered; empty if it does not exist."""
        if not self.has(subdir):
            return []
        # Fetch the listing from the JVM as one string to avoid several Py4J calls per entry.
        statuses = self._fs.listStatus(self._entry(subdir))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]

    def modified_times(self) -> dict[str, datetime]:
        """Return the last modification time of each entry."""
        return {
            status.getPath().getName(): datetime.fromtimestamp(
                status.getModificationTime() / 1e3, UTC
            )
            for status in self._fs.listStatus(self._entry(""))
        }

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._entry(""))

    def make_folder(self, name: str) -> str:
        """Create a new subdirectory and return its path."""
        self._require_absent(name)
        self._fs.mkdirs(self._entry(name))
        self._made.add(name)
        return self.child(name)

    def make_marker(self, name: str) -> None:
        """Create a new empty marker file."""
        self._fs.create(self._entry(name), False).close()
        self._made.add(name)

    def renew_marker(self, name: str) -> None:
        """Refresh the modification time of a marker file created by this instance."""
        self._require_own(name)
        self._fs.create(self._entry(name), True).close()

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        self._require_absent(new_name)
        if not self._fs.rename(self._entry(name), self._entry(new_name)):
            raise OSError(
                f"could not move {self.child(name)} to {self.child(new_name)}"
            )

    def made(self, name: str) -> bool:
        """Return whether this instance created the entry."""
        return name in self._made

    def discard(self, name: str) -> None:
        """Recursively delete an entry created by this instance."""
        self._require_own(name)
        self._fs.delete(self._entry(name), True)
        self._made.remove(name)

    def _require_own(self, name: str) -> None:
        if not self.made(name):
            raise PermissionError(f"{self.child(name)} was not made by this run")

    def _require_absent(self, name: str) -> None:
        if self.has(name):
            raise FileExistsError(self.child(name))

    def _entry(self, name: str):
        return self._to_path(self.child(name))
