"""Streaming sources for files that arrive in a folder.

A *delivery* is a file or a folder of files. Stage it elsewhere or under a name that starts with `.`
or `_`, then rename it once it is complete.

`table_stream` and `csv_line_stream` only watch a folder, so several jobs can share it. Each
micro-batch reads everything that arrived since the previous one, and lists every file again. An
`Inbox` passes deliveries to a single job one at a time and then archives them, so that job can run
indefinitely.

`max_files` limits the number of files per micro-batch. Use it only for jobs whose result doesn't
depend on micro-batch boundaries.
"""

import re
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from curbrate.files import Location

# Standard value for `max_files`, so a job can process a large backlog in retryable micro-batches.
MAX_FILES = 1_000

# `maxFileAge` values: Spark tracks files within this age of the newest file and ignores older ones.
_SHORT_MEMORY = timedelta(days=1)
_LASTING_MEMORY = timedelta(days=36_500)
_PROCESSING_FOLDER = "being-processed"
# A hyphen counts as a minus sign only at the start of a name or after `=`, so not within a date.
_NUMBER_PATTERN = re.compile(r"((?:(?<![^=])-)?[0-9]+)")


def table_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream incoming Parquet files with an explicit schema (see `tables.SCHEMAS`)."""
    return _reader(spark, max_files).schema(schema).parquet(folder)


def csv_line_stream(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream the lines of incoming feature CSV files as `line_text`.

    `conform_lines` parses them into the declared fields. Spark's CSV reader would accept `nan` and
    padded numbers, reject a count written as `2.0`, and report no reason in either case.
    """
    return _reader(spark, max_files).text(folder).toDF("line_text")


class Inbox:
    """A queue of deliveries that move from `path` to `archive` on the same file system.

    The stream watches only `<archive>/being-processed`. Each delivery is moved there with a
    timestamp prefix, so senders can reuse names, and then on to `<archive>/<date>`. The stream
    therefore lists one delivery at a time and tracks one day of files. Nothing is deleted.
    """

    def __init__(self, spark: SparkSession, path: str, archive: str):
        self._spark = spark
        self._waiting = Location(spark, path)
        self._archive = Location(spark, archive)
        if f"{self._archive.uri()}/".startswith(f"{self._waiting.uri()}/"):
            raise ValueError(f"the archive {archive} must lie outside the inbox {path}")
        self._intake = (self._archive / _PROCESSING_FOLDER).make_folder()
        # Object stores lack atomic folder renames and may not support setting modification times.
        self.admits_at_once = self._intake.moves_atomically()

    def table(
        self, schema: StructType | str, max_files: int | None = None
    ) -> DataFrame:
        """Stream the admitted deliveries as Parquet, like `table_stream`."""
        return self._reader(max_files).schema(schema).parquet(self._intake.path)

    def lines(self, max_files: int | None = None) -> DataFrame:
        """Stream the admitted deliveries like `csv_line_stream`, with their names in `delivery`."""
        relative_path = substring_index(
            "_metadata.file_path", f"/{_PROCESSING_FOLDER}/", -1
        )
        delivery_name = substring_index(relative_path, "/", 1).alias("delivery")
        lines_df = self._reader(max_files).text(self._intake.path)
        return lines_df.select(col("value").alias("line_text"), delivery_name)

    def waiting(self) -> list[str]:
        """List the names of pending deliveries in natural sort order."""

        def natural_sort_key(name: str) -> list:
            return [
                int(token) if i % 2 else token
                for i, token in enumerate(_NUMBER_PATTERN.split(name))
            ]

        return sorted(_list_visible_names(self._waiting), key=natural_sort_key)

    def admit(self, count: int = 1) -> None:
        """Move the next `count` deliveries to the processing folder, unless any are still there."""
        if _list_visible_names(self._intake):
            return
        for name in self.waiting()[:count]:
            now = datetime.now(UTC)
            if self.admits_at_once:
                (self._waiting / name).touch(now, unless_within=_SHORT_MEMORY / 4)
            (self._waiting / name).move_to(
                self._intake / f"{now:%Y-%m-%dT%H%M%S.%f}-{name}"
            )

    def archive(self) -> None:
        """Archive the admitted deliveries. The stream must have finished processing them."""
        for name in _list_visible_names(self._intake):
            date_folder = (self._archive / name.partition("T")[0]).make_folder()
            (self._intake / name).move_to(date_folder / name)

    def _reader(self, max_files: int | None) -> DataStreamReader:
        max_file_age = _SHORT_MEMORY if self.admits_at_once else _LASTING_MEMORY
        # A processed delivery may be archived while the idle stream is listing it.
        return _reader(self._spark, max_files, max_file_age).option(
            "ignoreMissingFiles", True
        )


def _list_visible_names(folder: Location) -> list[str]:
    return [name for name in folder.names() if not name.startswith((".", "_"))]


def _reader(
    spark: SparkSession, max_files: int | None, memory: timedelta = _LASTING_MEMORY
) -> DataStreamReader:
    rate_limit_options = {"maxFilesPerTrigger": max_files} if max_files else {}
    return spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=f"{memory.days}d", **rate_limit_options
    )
