"""Driver-side helpers built on the Hadoop FileSystem API. Table data is never read or written here."""

import json
import re
from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on any file system that Spark can read."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._path = self._java_class("org.apache.hadoop.fs.Path")(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._path)

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with the given name."""
        return self._file_system.exists(self._path.suffix(f"/{name}"))

    def qualified_path(self) -> str:
        """Return the absolute path, including its URI scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def make_folder(self) -> None:
        """Create the directory and any missing parents."""
        self._file_system.mkdirs(self._path)

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted names of the directory entries that match the glob pattern."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name that matches the glob pattern, or None."""
        sorted_statuses = self._glob(pattern)
        return sorted_statuses[-1].getPath().getName() if sorted_statuses else None

    def move_to(self, path: str) -> None:
        """Rename to ``path``, raising ``FileExistsError`` if it already exists."""
        target = StoragePath(self.spark, path)
        if target.exists():
            raise FileExistsError(
                f"{path} already exists; is another job writing here?"
            )
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {path}")

    def move_files(self, pattern: str, target_dir: str) -> None:
        """Move the entries that match the glob pattern into ``target_dir``, creating it if needed."""
        target = StoragePath(self.spark, target_dir)
        target.make_folder()
        for status in self._glob(pattern):
            if not self._file_system.rename(
                status.getPath(), target._path.suffix(f"/{status.getPath().getName()}")
            ):
                raise OSError(f"could not move {status.getPath()} to {target_dir}")

    def read_json(self) -> dict | list:
        """Parse the file as a single JSON document."""
        with closing(self._file_system.open(self._path)) as stream:
            return json.loads(stream.readAllBytes())

    def write_json(self, document: dict | list) -> None:
        """Write JSON to the file, overwriting any existing content. Dates and timestamps use ISO 8601."""
        self.write_bytes(to_json(document, indent=1).encode())

    def write_bytes(self, content: bytes) -> None:
        """Write bytes to the file, overwriting any existing content."""
        with closing(self._file_system.create(self._path, True)) as stream:
            stream.write(bytearray(content))

    def _glob(self, pattern: str) -> Sequence:
        glob_path = self._java_class("org.apache.hadoop.fs.Path")(
            f"{escape_glob(self.path)}/{pattern}"
        )
        return self._file_system.globStatus(glob_path) or ()

    def _java_class(self, name: str) -> JavaClass:
        return JavaClass(name, self.spark._jvm._gateway_client)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def strip_scheme(path: str) -> str:
    """Strip the URI scheme for comparison, since Spark may report the same file as ``file:/a`` or ``file:///a``."""
    return re.sub(r"^[\w+.-]+:/+", "", path)


def to_json(document: dict | list, indent: int | None = None) -> str:
    """Serialize a document to JSON, formatting dates and timestamps as ISO 8601."""
    return json.dumps(document, indent=indent, default=lambda value: value.isoformat())
