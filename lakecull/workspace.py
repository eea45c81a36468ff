"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from lakecull.errors import PurgeError
from lakecull.sources.files import FileSystem, join_path

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Stored as a Spark local property so that threads started by a job inherit it.
_SCOPE_PROPERTY = "lakecull.scratchScope"
_UNSCOPED = f"lakecull-{uuid4().hex}"
_SETUP_LOCK = threading.Lock()


def _resolve_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _SETUP_LOCK:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
        if checkpoint_dir:
            return checkpoint_dir
        if not sc.master.startswith("local"):
            raise PurgeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakecull-"))
        return sc.getCheckpointDir()


def get_run_folder(spark: SparkSession) -> str:
    """This run's own folder under ``spark.checkpoint.dir``. It outlives every ``scratch_scope``."""
    return join_path(_resolve_checkpoint_dir(spark), _UNSCOPED)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path in a folder of this run's own under ``spark.checkpoint.dir``."""
    scratch_folder = spark.sparkContext.getLocalProperty(
        _SCOPE_PROPERTY
    ) or get_run_folder(spark)
    return join_path(scratch_folder, f"{prefix}-{uuid4().hex[:12]}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch folder within the block and delete it on exit.

    DataFrames created in the block may read from that folder, so collect or write them before exiting.
    """
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    checkpoint_dir = _resolve_checkpoint_dir(spark)
    with FileSystem(spark, checkpoint_dir).temporary_folder(
        checkpoint_dir, "lakecull-"
    ) as folder:
        sc.setLocalProperty(_SCOPE_PROPERTY, folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)
