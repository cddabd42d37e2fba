"""Directory operations and small text file I/O on any file system available to the Spark session."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on the session's Hadoop file system. Name arguments are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_class(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def absolute(self) -> str:
        """Return the fully qualified URI, which resolves to the same location in every process."""
        return self._files.makeQualified(self._path_class(self.location)).toString()

    def names(self, name: str = ".") -> list[str]:
        """Return the sorted entry names of this directory or a subdirectory, or an empty list if it doesn't exist."""
        statuses = (
            self._files.listStatus(self._handle(name)) if self.exists(name) else ()
        )
        return sorted(status.getPath().getName() for status in statuses)

    def exists(self, name: str) -> bool:
        return self._files.exists(self._handle(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._handle(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write a new text file, failing if it already exists."""
        stream = self._files.create(self._handle(name), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def rename_if_free(self, name: str, new_name: str) -> bool:
        """Rename a file unless the target exists, and return whether the rename succeeded."""
        target = self._handle(new_name)
        self._files.mkdirs(target.getParent())
        return not self._files.exists(target) and self._files.rename(
            self._handle(name), target
        )

    def create_temporary(self, name: str) -> None:
        """Create a new subdirectory that is deleted when the application exits."""
        if self.exists(name):
            raise FileExistsError(self.path(name))
        self._files.mkdirs(self._handle(name))
        self._files.deleteOnExit(self._handle(name))

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory created by this run."""
        self._files.delete(self._handle(name), True)

    def _handle(self, name: str):
        return self._path_class(self.path(name))
