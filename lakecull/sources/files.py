"""List folders and read or write small JSON records on any file system that Spark supports."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession

from lakecull.errors import DestinationError


def join_path(folder: str, *segments: str) -> str:
    """Join path segments with the separator that every Hadoop file system uses."""
    return "/".join([folder.rstrip("/"), *segments])


def plain_path(uri: str) -> str:
    """Normalize a URI from ``inputFiles`` or ``_metadata`` to the format returned by ``FileSystem.qualified``."""
    return unquote(uri).replace(":///", ":/", 1)


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """The sorted names in a folder; none if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        )

    def sizes(self, folder: str) -> Iterator[tuple[str, int]]:
        """Recursively yield the path and size in bytes of every file in a folder, including hidden files."""
        listing = self._system.listFiles(self._path(folder), True)
        while listing.hasNext():
            status = listing.next()
            yield status.getPath().toString(), status.getLen()

    def make_folders(self, *folders: str) -> None:
        for folder in folders:
            self._system.mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise DestinationError(f"{source} could not be moved to {target}")

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def canonical(self, path: str) -> str:
        """Return the fully qualified path with local symlinks resolved."""
        qualified_path = self._system.makeQualified(self._path(path))
        uri = qualified_path.toUri()
        return (
            f"file:{os.path.realpath(uri.getPath())}"
            if uri.getScheme() == "file"
            else qualified_path.toString()
        )

    def read_record(self, path: str) -> Any:
        """Read the JSON record at ``path``, or return None if the file does not exist."""
        if not self.exists(path):
            return None
        stream = self._system.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_record(self, path: str, record: Any) -> None:
        """Write a JSON record atomically. Never overwrites an existing file."""
        self.write_bytes(path, json.dumps(record, indent=1, sort_keys=True).encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file atomically. Never overwrites an existing file."""
        folder, _, name = path.rpartition("/")
        temp_path = self._path(join_path(folder, f".{name}.{uuid4().hex}"))
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise DestinationError(f"{path} was written by another run")

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named temporary folder and delete only that folder on exit."""
        folder = join_path(parent, f"{prefix}{uuid4().hex}")
        self._system.mkdirs(self._path(folder))
        try:
            yield folder
        finally:
            self._system.delete(self._path(folder), True)


class OwnedFolders:
    """Tracks the uniquely named folders created by the current run, which are the only ones it may delete."""

    def __init__(self, files: FileSystem):
        self._files = files
        self._made: set[str] = set()

    def add(self, folder: str) -> None:
        self._made.add(folder)

    def discard(self, folder: str) -> None:
        """Delete a tracked folder. Untracked folders are ignored."""
        if folder in self._made:
            self._files._system.delete(self._files._path(folder), True)
            self._made.remove(folder)


def check_no_path_overlap(
    spark: SparkSession, destination: str, input_paths: Iterable[str]
) -> None:
    """Raise if the destination equals, contains or is nested under any input path."""
    target = join_path(FileSystem(spark, destination).canonical(destination), "")
    for input_path in set(input_paths):
        source = join_path(FileSystem(spark, input_path).canonical(input_path), "")
        if source.startswith(target) or target.startswith(source):
            raise DestinationError(
                f"destination {destination} overlaps the input {input_path}"
            )
