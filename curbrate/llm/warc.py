"""Read and write WARC archives of web pages, with payload deduplication."""

from collections.abc import Iterator
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha1, struct
from pyspark.sql.pandas.types import from_arrow_schema

from curbrate.llm.batches import Batches
from curbrate.llm.joins import salted_join
from curbrate.llm.task_files import (
    create_file,
    repartition_by_file,
    open_file,
    write_with_manifest,
)
from curbrate.llm.warc_records import decode_record, encode_record, iter_gzip_members
from curbrate.workspace import materialize, short_lived_work

MANIFEST_SCHEMA = "path string, records long, bytes long"
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_BYTES_PER_BATCH = 8 * 2**20


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 10**9,
) -> DataFrame:
    """Write `pages` (`page_id`, `url`, `html`) as one WARC record each and return the manifest.

    Archives are written to a new `output_dir` and roll over at about `archive_bytes`. The payload
    is the full HTML in UTF-8. Among pages that share a payload of at least `min_revisit_bytes`, the
    one with the largest id becomes a response record and the others become revisit records that
    refer to it. `captured_at` is the capture timestamp, treated as UTC if it has no time zone. The
    manifest follows `MANIFEST_SCHEMA`.

    Null HTML becomes an empty payload, a missing URL defaults to `about:blank`, and a missing
    timestamp to the Unix epoch. Null ids sort lowest. Duplicate rows each get a record, and rows
    that tie for the largest id are all responses. Other columns are ignored, and empty input
    produces no archives.
    """
    payload = coalesce("html", lit("")).cast("binary")
    capture_time = (
        lit(None).cast("timestamp_ntz") if captured_at is None else captured_at
    )
    page = struct(
        col("page_id").cast("long").alias("page_id"),
        "url",
        capture_time.alias("captured_at"),
        sha1(payload).alias("sha1"),
        F.length(payload).alias("payload_bytes"),
    )
    rows = pages.select(page.alias("page"), payload.alias("payload"))
    with short_lived_work(pages.sparkSession):
        revisits = _find_revisits(rows.select("page"), min_revisit_bytes)
        join_key = struct("page.page_id", "page.sha1").alias("identity")
        responses = rows.select("*", join_key).join(
            revisits.select(join_key), "identity", "anti"
        )
        records = responses.drop("identity").unionByName(
            revisits, allowMissingColumns=True
        )
        return write_with_manifest(
            records.select("page", "payload", "original"),
            output_dir,
            lambda batches, uri: _write(batches, uri, archive_bytes),
            MANIFEST_SCHEMA,
        )


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read response and revisit records from WARC archives.

    `archives` is a manifest or any DataFrame with archive URIs in a `path` column.

    Returns `page_id`, `url`, `date`, `record_type`, `payload_bytes` and `payload_digest` (both for
    the full payload), `refers_to` (the response's page id), the record's `path`, `offset` and
    `length`, and, if `with_payload` is set, the response `payload`. A corrupt archive fails the job.
    """
    schema = (
        _RECORD_SCHEMA.append(pa.field("payload", pa.binary()))
        if with_payload
        else _RECORD_SCHEMA
    )

    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with open_file(path) as stream:
                rows, buffered_bytes = [], 0
                for offset, length, record in iter_gzip_members(stream):
                    if fields := decode_record(record):
                        rows.append(
                            fields | {"path": path, "offset": offset, "length": length}
                        )
                        buffered_bytes += len(record)
                    if buffered_bytes >= _BYTES_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return repartition_by_file(archives.select("path")).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return each `page` with a duplicate payload and its `original`.

    Pages are matched by digest, so payloads are never shuffled.
    """
    pages = materialize(pages, "payload-digests").where(
        col("page.payload_bytes") >= min_bytes
    )
    pages = pages.select("page", "page.sha1")
    groups = pages.groupBy("sha1").agg(
        F.max("page").alias("original"), count("*").alias("pages")
    )
    duplicate_groups = materialize(groups.where("pages > 1"), "repeated-payloads")
    duplicates = salted_join(pages, duplicate_groups, "sha1", "pages", "page")
    revisits = duplicates.where("NOT page.page_id <=> original.page_id").select(
        "page", "original"
    )
    return materialize(revisits, "revisits")


def _write(batches: Batches, uri: str, archive_bytes: int) -> Iterator[pa.RecordBatch]:
    records = (
        encode_record(*(value.as_py() for value in row))
        for batch in batches
        for row in zip(*batch.columns)
    )
    for first_record in records:
        path = f"{uri}/{uuid4().hex}.warc.gz"
        num_records = 0
        bytes_written = 0
        with create_file(path) as stream:
            for record in chain([first_record], records):
                num_records, bytes_written = (
                    num_records + 1,
                    bytes_written + stream.write(record),
                )
                if bytes_written >= archive_bytes:
                    break
        yield pa.record_batch(
            {"path": [path], "records": [num_records], "bytes": [bytes_written]}
        )
