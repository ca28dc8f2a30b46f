"""Basic file operations for any file system Spark can write to."""

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._system = self._hadoop.Path(path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _entry(self, name: str = ""):
        return self._hadoop.Path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._entry()).toString()

    def has(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._system.exists(self._entry(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in this folder or one of its subfolders."""
        if not self.has(subfolder):
            return []
        entries = self._system.listStatus(self._entry(subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._entry(f"{name}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._entry(name)):
            raise OSError(f"could not create {self.path}/{name}")

    def remove(self, name: str) -> None:
        """Recursively delete a subfolder created by this run."""
        self._system.delete(self._entry(name), True)
        self._system.cancelDeleteOnExit(self._entry(name))

    def make_temporary(self, name: str) -> str:
        """Create a new subfolder that is deleted on application exit, and return its path."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        self._system.mkdirs(self._entry(name))
        self._system.deleteOnExit(self._entry(name))
        return f"{self.path}/{name}"
