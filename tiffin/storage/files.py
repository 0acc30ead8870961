"""Small-file and folder operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def generate_unique_token() -> str:
    """Return a random hex token for building unique file and folder names."""
    return uuid.uuid4().hex[:16]


class Folder:
    """A folder on a Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(str(location))
        self._fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.location: str = self._fs.makeQualified(path).toString().rstrip("/")

    def exists(self, name: str = "") -> bool:
        """Return whether the given path exists. Defaults to this folder itself."""
        return self._fs.exists(self._path(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        return [
            self._name(status)
            for status in self._fs.globStatus(self._path(pattern)) or ()
        ]

    def count_files(self, name: str) -> int:
        """Count the files in a subfolder recursively."""
        return self._fs.getContentSummary(self._path(name)).getFileCount()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._fs.create(self._path(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Create a file atomically by renaming a temp file. Returns false if it already exists."""
        temp_name = f"{name}.{generate_unique_token()}.draft"
        self.write_bytes(temp_name, text.encode())
        try:
            self.move(temp_name, name)
        except FileExistsError:
            self._fs.delete(self._path(temp_name), False)
            return False
        return True

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the destination already exists."""
        if self.exists(new_name) or not self._fs.rename(
            self._path(name), self._path(new_name)
        ):
            error_type = FileExistsError if self.exists(new_name) else OSError
            raise error_type(f"could not move {name} to {new_name} in {self.location}")

    def make_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        path = self._path(f"{prefix}-{generate_unique_token()}")
        self._fs.mkdirs(path)
        self._fs.deleteOnExit(path)
        return path.toString()

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Yield a unique path for a temporary subfolder and delete it when the context exits."""
        path = self._path(f"{prefix}-{generate_unique_token()}")
        try:
            yield path.toString()
        finally:
            self._fs.delete(path, True)

    def _path(self, name: str):
        return self._path_class(f"{self.location}/{name}")

    def _name(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.location}/")
