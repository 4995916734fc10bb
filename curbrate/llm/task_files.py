"""Helpers for writing files directly from tasks, in formats that Spark has no writer for.

Each task attempt writes to unique file names and records them in a manifest, which Spark commits
like any other table. Readers use the manifest, so orphan files from failed or retried attempts are
ignored.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from posixpath import dirname

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from curbrate.files import Location
from curbrate.llm.batches import Batches, with_memory_release, limit_arrow_batch_size


def write_with_manifest(
    df: DataFrame,
    output_dir: str,
    writer: Callable[[Batches, str], Batches],
    schema: str,
) -> DataFrame:
    """Run `writer(batches, uri)` on each partition, then save and return its output as the manifest.

    Fails if `output_dir` already contains a manifest.
    """
    spark = df.sparkSession
    uri = Location(spark, output_dir).uri()
    manifest = df.mapInArrow(
        with_memory_release(lambda batches: writer(batches, uri)), schema
    )
    with limit_arrow_batch_size(spark):
        manifest.write.parquet(f"{output_dir}/manifest")
    return spark.read.schema(schema).parquet(f"{output_dir}/manifest")


def repartition_by_file(manifest: DataFrame) -> DataFrame:
    """Repartition by file count, since a manifest's small size does not reflect the work per row."""
    return manifest.repartition(max(manifest.count(), 1))


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file that is renamed to `uri` on success."""
    fs, path = _resolve_uri(uri)
    fs.create_dir(dirname(path))
    with fs.open_output_stream(
        f"{path}.open", compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    fs.move(f"{path}.open", path)


def open_file(uri: str) -> pa.NativeFile:
    """Open an input stream over a file's raw bytes, without decompression."""
    fs, path = _resolve_uri(uri)
    return fs.open_input_stream(path, compression=None, buffer_size=2**20)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
