"""Small text file I/O and directory listings on any file system configured for Spark."""

import uuid

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed via Hadoop FileSystem with the session's URI schemes and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        if set(path) & set("*?[]{}\\"):
            raise ValueError(
                f"Spark would read {path!r} as a pattern and miss its files"
            )
        self._path_type = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def address(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._files.makeQualified(self._path).toString()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [entry.getPath().getName() for entry in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last of ``names(pattern)``, if any, without fetching the rest from the JVM."""
        entries = self._glob(pattern)
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def read(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Raises if it already exists."""
        temp_path = self._child(f"_{uuid.uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{target_path.toString()} was written by another job"
            )

    def _child(self, name: str):
        return self._path_type(self._path, name)

    def _glob(self, pattern: str):
        return self._files.globStatus(self._child(pattern)) or []
