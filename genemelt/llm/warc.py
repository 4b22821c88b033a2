"""Write web pages to WARC archives and read archives of any size in parallel.

Tasks open files through pyarrow, so paths may be on a shared local filesystem, HDFS, S3 or GCS.
"""

import base64
import hashlib
import math
import os
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from genemelt.llm.columns import encode_utf8, with_lookup_columns
from genemelt.llm.warc_records import (
    ArchiveReader,
    Record,
    gzip_record,
    serialize_message,
    parse_message,
)
from genemelt.operators.partitioning import get_parallelism

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "headers": _HEADERS_TYPE,
        "http_headers": _HEADERS_TYPE,
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)

_MIN_SPLIT_BYTES = 256 << 10
_MAX_SPLIT_BYTES = 128 << 20
_BATCH_BYTES = 4 << 20
_HEADER_BYTES = 1024


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    compression_level: int = 3,
) -> int:
    """Write one record per ``page_id, url, html`` row to an empty directory and return the count.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the smallest ``page_id`` is written as a
    response record and the rest as revisit records. Ties are all written as responses, and null IDs
    sort last. IDs are stored in the ``Page-ID`` and ``Refers-To-Page-ID`` headers. The header for a
    null ID or URL is omitted.

    Each task writes a hidden temporary file and renames it to a deterministic name, so retries are
    idempotent: a retried task overwrites its file instead of duplicating records.
    """
    filesystem, path = _resolve_filesystem(output_dir)
    if filesystem.get_file_info(FileSelector(path, allow_not_found=True)):
        raise FileExistsError(f"{output_dir} is not empty")
    filesystem.create_dir(path)
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[i : i + 256] for batch in batches for i in range(0, len(batch), 256)
        )
        rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        if first_row := next(rows, None):
            temp_path = f"{path}/.{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path, None, _BATCH_BYTES) as file:
                for record_count, page in enumerate(chain([first_row], rows), 1):
                    file.write(
                        gzip_record(
                            *_build_page_record(page, timestamp), compression_level
                        )
                    )
            filesystem.move(
                temp_path, f"{path}/part-{TaskContext.get().partitionId():06}.warc.gz"
            )
            yield pa.record_batch({"records": [record_count]})

    record_counts = _with_revisit_targets(pages, min_revisit_bytes).mapInArrow(
        write_partition, "records long"
    )
    return record_counts.agg(F.sum("records")).first()[0] or 0


def read_warc(
    spark: SparkSession,
    path: str,
    split_bytes: int | None = None,
    skip_corrupt: bool = False,
) -> DataFrame:
    """Read the ``*.warc.gz`` files at ``path`` into a DataFrame with ``RECORD_SCHEMA``.

    Each record must be a separate gzip member. Files are divided into splits of ``split_bytes``,
    sized by default to use all cores and capped at 128 MB. A task scans its split for the gzip
    magic bytes, validates candidates by decoding them, and reads the records starting in the split.

    Header names are lowercased. ``payload`` is the body for HTTP messages and the whole block
    otherwise. ``payload_digest`` is its base32 SHA-1, or that of the original payload for a revisit.
    Corrupt data raises ``CorruptArchiveError``. With ``skip_corrupt``, reading instead resumes at
    the next run of valid records that is longer than 64 KB or reaches the end of the file.
    """
    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    files = reader.load(path, "binaryFile").select("path", "length")
    total_bytes = files.agg(F.sum("length")).first()[0] or 1
    target_split_bytes = total_bytes // (2 * get_parallelism(spark))
    split_bytes = split_bytes or min(
        max(target_split_bytes, _MIN_SPLIT_BYTES), _MAX_SPLIT_BYTES
    )
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes).cast("long"))
    splits = files.where(F.col("length") > 0).select(
        "path", F.explode(starts).alias("start")
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            file_uri, start = split["path"], split["start"]
            filesystem, file_path = _resolve_filesystem(file_uri)
            with filesystem.open_input_file(file_path) as file:
                for record in ArchiveReader(file, file_uri).records(
                    start, start + split_bytes, skip_corrupt
                ):
                    yield _record_to_row(file_uri, record)

    repartitioned = splits.repartition(math.ceil(total_bytes / split_bytes))
    schema = from_arrow_schema(RECORD_SCHEMA)
    return repartitioned.mapInArrow(
        lambda batches: _to_record_batches(read_splits(batches)), schema
    )


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32, the format web archives use."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI or local path to a pyarrow filesystem and a path within it."""
    if not (uri_match := re.match(r"(\w+):(//[^/]*)?(/.*)?$", location)):
        return FileSystem.from_uri(f"file://{quote(os.path.abspath(location))}")
    scheme = re.sub(r"^s3[an]$", "s3", uri_match[1])
    return FileSystem.from_uri(
        f"{scheme}:{uri_match[2] or '//'}{quote(uri_match[3] or '')}"
    )


def _with_revisit_targets(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return each page with its ``payload`` and, for duplicates, the ``original`` it refers to."""
    url = F.make_valid_utf8("url").alias("url")
    encoded_pages = pages.select("page_id", url, encode_utf8("html").alias("payload"))
    payload_hash = F.unhex(F.sha2("payload", 256))
    page_ref = F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))
    originals = (
        encoded_pages.where(F.octet_length("payload") >= min_bytes)
        .groupBy(payload_hash.alias("key"))
        .agg(F.min(page_ref).alias("value"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )

    def get_revisit_target(original: Column) -> dict[str, Column]:
        return {
            "original": F.when(
                ~original["page_id"].eqNullSafe(F.col("page_id")), original
            )
        }

    return with_lookup_columns(
        encoded_pages, payload_hash, originals, get_revisit_target
    )


def _build_page_record(page: dict, date: str) -> tuple[dict, bytes]:
    """Build the WARC headers and block. Revisits omit the body but keep its HTTP Content-Length."""
    payload = page["payload"]
    original = page["original"]
    digest = payload_digest(page["payload"])
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return headers, serialize_message(
        "HTTP/1.1 200 OK", http_headers, b"" if original else payload
    )


def _record_id(page: dict, digest: str, date: str) -> str:
    name = f"{page['page_id']} {page['url']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _record_to_row(file_uri: str, record: Record) -> dict:
    headers = record.headers
    http_headers = {}
    payload = record.block
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, payload = parse_message(payload)
    header_digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    return {
        "file": file_uri,
        "offset": record.offset,
        "record_type": headers["warc-type"],
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "http_headers": http_headers,
        "payload": payload,
        "payload_digest": (
            header_digest
            if headers["warc-type"] == "revisit"
            else payload_digest(payload)
        ),
    }


def _to_record_batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row["payload"]) + _HEADER_BYTES
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
