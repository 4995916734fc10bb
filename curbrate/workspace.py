"""Intermediate results. They live under `spark.checkpoint.dir`, so they outlast any executor."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import cache, partial
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from curbrate.files import Location

_SHARED_FOLDER_KEY = "spark.checkpoint.dir"
_current_temp_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all nodes. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(_SHARED_FOLDER_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {_SHARED_FOLDER_KEY} to a folder that every executor can reach"
        )
    return _get_local_folder()


@cache
def _get_local_folder() -> str:
    return Path(tempfile.mkdtemp(prefix="curbrate-")).resolve().as_uri()


def _get_application_folder(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/curbrate-{spark.sparkContext.applicationId}"


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new folder path in shared storage. It is kept, as lazy results may read from it."""
    return f"{_current_temp_folder.get() or _get_application_folder(spark)}/{purpose}-{uuid4().hex}"


def temporary_folder(spark: SparkSession) -> AbstractContextManager[Location]:
    """Return a context manager for a temporary folder in shared storage, deleted on exit."""
    return Location(spark, _get_application_folder(spark)).temporary_child()


@contextmanager
def short_lived_work(spark: SparkSession) -> Iterator[None]:
    """Delete this context's work folders on exit, so that recurring steps don't accumulate them."""
    with temporary_folder(spark) as folder:
        token = _current_temp_folder.set(folder.path)
        try:
            yield
        finally:
            _current_temp_folder.reset(token)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to Parquet and read them back, to truncate lineage and get size statistics."""
    return _write_and_read_back(rows, new_work_folder(rows.sparkSession, purpose))


@contextmanager
def scaffolding(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Like `short_lived_work`, but yield a function that saves one result to keep after cleanup."""
    path = new_work_folder(spark, purpose)
    with short_lived_work(spark):
        yield partial(_write_and_read_back, path=path)


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the context exits. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
