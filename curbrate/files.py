"""Directory and small-file operations on any Hadoop file system (HDFS, object store, local)."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from uuid import uuid4

from pyspark.sql import SparkSession

_MILLISECOND = timedelta(milliseconds=1)


class Location:
    """A path on a Hadoop file system. This is the only code that calls the JVM directly."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._path = self._class("hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the URI with scheme and authority, so it resolves the same on every machine."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def qualified(self) -> str:
        """Return the unescaped form of `uri`, as Spark readers expect it."""
        return self._system.makeQualified(self._path).toString()

    def is_local(self) -> bool:
        return self._system.getUri().getScheme() == "file"

    def moves_atomically(self) -> bool:
        """Return whether directory renames are known to be atomic on this file system."""
        return self._system.getUri().getScheme() in ("file", "hdfs")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def names(self) -> list[str]:
        """List the directory's entry names. A missing path has none; a file lists its own name."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        if not len(entries):
            return []
        paths = self._class("hadoop.fs.FileUtil").stat2Paths(entries)
        # Fetch the string "{<folder>/a,<folder>/b}" in one JVM call instead of two per entry.
        listing = self._class("commons.lang3.ArrayUtils").toString(paths)
        folder = paths[0].getParent().toString().rstrip("/")
        return f",{listing[1:-1]}".split(f",{folder}/")[1:]

    def values(self, key: str) -> list[str]:
        """Return the partition values of the `<key>=<value>` entries in this directory."""
        return [
            name[len(key) + 1 :] for name in self.names() if name.startswith(f"{key}=")
        ]

    def make_folder(self) -> "Location":
        self._system.mkdirs(self._path)
        return self

    def move_to(self, target: "Location") -> None:
        """Rename this path to `target`. Fails if `target` exists rather than overwriting it."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def set_aside(self) -> None:
        """Free this path by moving an interrupted job's output to a name that readers ignore."""
        if self.exists():
            self.move_to(self._sibling(f"_unfinished-{uuid4().hex}"))

    def touch(self, now: datetime, unless_within: timedelta) -> None:
        """Recursively set file mtimes to `now` where they differ by more than `unless_within`."""
        millis = int(now.timestamp() * 1000)
        folders = [self._path]
        while folders:
            for entry in self._system.listStatus(folders.pop()):
                if entry.isDirectory():
                    folders.append(entry.getPath())
                elif (
                    abs(entry.getModificationTime() - millis)
                    > unless_within / _MILLISECOND
                ):
                    self._system.setTimes(entry.getPath(), millis, -1)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create the file atomically by writing a hidden temporary file and renaming it."""
        temp_file = self._sibling(f".{uuid4().hex}")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    @contextmanager
    def temporary_child(self) -> Iterator["Location"]:
        """Yield a randomly named temporary subdirectory and delete it on exit."""
        child = (self / f"temporary-{uuid4().hex}").make_folder()
        try:
            yield child
        finally:
            child.remove()

    def remove(self) -> None:
        """Recursively delete this directory. Only use it on one the caller created in this run."""
        self._system.delete(self._path, True)

    def _sibling(self, name: str) -> "Location":
        return Location(self._spark, f"{self._path.getParent().toString()}/{name}")

    def _class(self, name: str):
        return getattr(self._spark._jvm, f"org.apache.{name}")
