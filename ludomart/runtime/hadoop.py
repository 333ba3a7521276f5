"""Hadoop FileSystem helpers for file operations that Spark has no API for."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark import SparkContext

_CLAIM_FILE = "content"


def iter_file_sizes(context: SparkContext, uris: Iterable[str]) -> Iterator[int]:
    """Lazily yield the size in bytes of the file at each URI."""
    new_path = getattr(context._jvm, "org.apache.hadoop.fs.Path")
    for uri in uris:
        path = new_path(context._jvm.java.net.URI(uri))
        yield path.getFileSystem(context._jsc.hadoopConfiguration()).getFileStatus(
            path
        ).getLen()


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, context: SparkContext, path: str):
        self._new_path = getattr(context._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(context._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the URI of an existing folder, with any mount points resolved."""
        return self._fs.resolvePath(self._path).toUri().toASCIIString()

    def full_path(self) -> str:
        """Return the fully qualified path, whether or not the folder exists."""
        return self._fs.makeQualified(self._path).toString()

    def sql_literal(self) -> str:
        """Return the fully qualified path as a Spark SQL string literal."""
        return "'" + self.full_path().replace("\\", "\\\\").replace("'", "\\'") + "'"

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def child_until_exit(self, prefix: str) -> str:
        """Create a temporary subfolder that is deleted on application exit, and return its path."""
        child = self._new_child(prefix)
        self._fs.deleteOnExit(child)
        return child.toString()

    @contextmanager
    def brief_child(self, prefix: str) -> Iterator[str]:
        """Yield the path of a new temporary subfolder that is deleted when the context exits."""
        child = self._new_child(prefix)
        try:
            yield child.toString()
        finally:
            self._fs.delete(child, True)

    def names(self) -> list[str]:
        """List the names of the folder's files and subfolders."""
        return [entry.getPath().getName() for entry in self._fs.listStatus(self._path)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name that matches a glob pattern, or None."""
        matches = self._fs.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._fs.exists(self._child(name))

    def claim(self, name: str, text: str) -> bool:
        """Atomically write a short string under `name` if absent, and return whether it succeeded.

        A rename may overwrite a file, but never a non-empty folder. The text is therefore staged
        in a folder, so that only one of several concurrent writers reads its own text back.
        """
        temp_dir = f".draft-{uuid4().hex}"
        stream = self._fs.create(self._child(f"{temp_dir}/{_CLAIM_FILE}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return (
            self._fs.rename(self._child(temp_dir), self._child(name))
            and self.claimed(name) == text
        )

    def claimed(self, name: str) -> str:
        """Read the text that `claim` stored under `name`."""
        stream = self._fs.open(self._child(f"{name}/{_CLAIM_FILE}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _new_child(self, prefix: str):
        child = self._child(f"{prefix}-{uuid4().hex}")
        self._fs.mkdirs(child)
        return child

    def _child(self, name: str):
        return self._new_path(self._path, name)
