"""Distribute this package to the executors for the few operators that run Python there."""

from __future__ import annotations

import io
import zipfile
from functools import cache
from pathlib import Path
from threading import Lock

from pyspark import SparkContext
from pyspark.sql import SparkSession

from lakecull.sources.files import FileSystem, join_path
from lakecull.workspace import get_run_folder

_SHIP_LOCK = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors, whether or not it is installed there."""
    with _SHIP_LOCK:
        _add_py_file(spark.sparkContext)


@cache
def _add_py_file(context: SparkContext) -> None:
    package_dir = Path(__file__).resolve().parent
    zip_buffer = io.BytesIO()
    if not package_dir.is_dir():
        return
    with zipfile.ZipFile(zip_buffer, "w") as zip_file:
        for source_file in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    spark = SparkSession.active()
    path = join_path(
        get_run_folder(spark), f"{package_dir.name}-{context.applicationId}.zip"
    )
    FileSystem(spark, path).write_bytes(path, zip_buffer.getvalue())
    context.addPyFile(path)
