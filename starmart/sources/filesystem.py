"""File system operations using Spark's Hadoop client, which supports any storage Spark can read."""

from pyspark.sql import SparkSession


class Location:
    """A file or directory on the cluster's shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def _open(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        fs, path = self._open()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._open()
        return fs.exists(path)

    def children(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        fs, path = self._open()
        if not fs.exists(path):
            return []
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        # Fetch all paths in one JVM call; a call per entry costs a second per 2000 files.
        joined_paths = (
            getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(
            entry.rpartition("/")[2] for entry in joined_paths.split("\0") if entry
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        fs, path = self._open()
        return fs.getContentSummary(path).getLength()

    def modified_millis(self) -> int:
        fs, path = self._open()
        return fs.getFileStatus(path).getModificationTime()

    def make_folder(self) -> None:
        fs, path = self._open()
        if not fs.mkdirs(path):
            raise OSError(f"Cannot create {self}")

    def touch(self) -> None:
        """Create an empty marker file."""
        fs, path = self._open()
        fs.createNewFile(path)

    def move_to(self, target: "Location") -> None:
        fs, path = self._open()
        if not fs.rename(path, target._open()[1]):
            raise OSError(f"Cannot move {self} to {target}")


class TemporaryFolder(Location):
    """A newly created directory that is deleted on release or when the application exits."""

    def __init__(self, parent: Location, name: str):
        super().__init__(parent.spark, f"{parent}/{name}")
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()
        fs, path = self._open()
        fs.deleteOnExit(path)

    def release(self) -> None:
        fs, path = self._open()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)
