"""File I/O for Python tasks on shared storage: a mounted directory or any filesystem supported by Arrow."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if ":/" not in location:
        return fs.LocalFileSystem(), os.path.abspath(location)
    # Hadoop paths are not percent-encoded, so quote them before parsing as URIs.
    return fs.FileSystem.from_uri(quote(location, safe="/:@"))


@contextmanager
def publishing(location: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file and rename it on success, so a failed task never publishes a partial file."""
    filesystem, path = _resolve_filesystem(location)
    directory, _, filename = path.rpartition("/")
    filesystem.create_dir(directory)
    temp_path = f"{directory}/.{filename}.{uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def exists(location: str) -> bool:
    """Return whether a file exists at ``location``."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random access."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


def memory_map(location: str) -> pa.Buffer:
    """Memory-map an immutable file.

    Workers on the same host share the mapped pages. A remote file is first downloaded, once per executor, to the
    application's ``SparkFiles`` directory.
    """
    filesystem, path = _resolve_filesystem(location)
    if not isinstance(filesystem, fs.LocalFileSystem):
        path = os.path.abspath(
            SparkFiles.get(hashlib.sha256(location.encode()).hexdigest())
        )
        if not os.path.exists(path):
            with open_file(location) as source, publishing(path) as destination:
                destination.upload(source)
    with pa.memory_map(path) as mapped_file:
        return mapped_file.read_buffer()
