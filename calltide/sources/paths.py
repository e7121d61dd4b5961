"""Path operations on the session's configured file system. Used only for metadata."""

from __future__ import annotations

from copy import copy

from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder accessed via the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        jvm_path = self._hadoop_path(str(path))
        self._files = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._text = self._files.makeQualified(jvm_path).toString()

    @property
    def _path(self):
        return self._hadoop_path(self._text)

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        child = copy(self)
        child._text = f"{self}/{name}"
        return child

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def is_local(self) -> bool:
        return self._text.startswith("file:")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this folder's entries, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not _is_hidden(name))

    def total_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create this file with ``text``, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: SharedPath) -> None:
        """Atomically rename this folder, failing if ``target`` already exists."""
        moved = not target.exists() and self._files.rename(self._path, target._path)
        # If a concurrent writer has just created the target, Hadoop moves the folder *into* it.
        nested_path = target / self.name
        if moved and nested_path.exists():
            self._files.rename(nested_path._path, self._path)
            moved = False
        if not moved:
            raise FileExistsError(
                f"cannot publish {target}: is another job writing there?"
            )

    def remove(self) -> None:
        """Recursively delete a folder created by this run."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark a folder created by this run for deletion when the application exits."""
        self._files.deleteOnExit(self._path)


def _is_hidden(name: str) -> bool:
    """Return whether Spark's file sources ignore a file with this name."""
    return name.startswith(("_", "."))
