"""Minimal Hadoop FileSystem wrappers for any storage that the session is configured to use."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A path on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._handle: JavaObject = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._storage: JavaObject = self._handle.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._storage.exists(self._handle)

    def is_mounted(self) -> bool:
        """Return whether the path uses the local ``file`` scheme rather than a distributed store."""
        return self._storage.getUri().getScheme() == "file"

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._storage.mkdirs(self._handle)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._storage.listStatus(self._handle)
        )

    def is_empty(self) -> bool:
        """Return whether the folder is missing or empty."""
        return (
            not self.exists()
            or not self._storage.listStatusIterator(self._handle).hasNext()
        )

    def holds(self, pattern: str) -> bool:
        """Return whether any direct child matches a glob pattern."""
        return bool(self._storage.globStatus((self / pattern)._handle))

    def read_text(self) -> str:
        """Read the file at this path as text. Intended for small files."""
        stream = self._storage.open(self._handle)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def partition_values(self, column: str) -> list[str]:
        """Return the values of the ``column=value`` partition folders, sorted lexicographically."""
        return [
            name.removeprefix(f"{column}=")
            for name in self.names()
            if name.startswith(f"{column}=")
        ]


class OwnedFolder(Folder):
    """A folder owned by this run; its path must not already exist. Only owned folders can be deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)

    def move_inside(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, both relative to this folder."""
        if not self._storage.rename((self / source)._handle, (self / target)._handle):
            raise OSError(f"cannot move {source} to {target} in {self.path}")

    def hand_over(self, name: str, target: Folder, modified_ms: int) -> None:
        """Set a file's modification time, then move it from this folder to ``target``."""
        source = (self / name)._handle
        self._storage.setTimes(source, modified_ms, -1)
        if not self._storage.rename(source, target._handle):
            raise OSError(f"cannot move {name} from {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._storage.delete(self._handle, True)

    def remove_at_exit(self) -> None:
        """Delete the folder when the application exits; until then, results may be read from it lazily."""
        self._storage.deleteOnExit(self._handle)
