"""Shared record schema and file readers for ARC and WARC web archives."""

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.llm.batches import BLOCK_BYTES, chunk_by_size

RECORD_SCHEMA = """
    record_id string, record_type string, date timestamp, target_uri string, ip_address string,
    content_type string, payload_digest string, refers_to string, refers_to_uri string,
    refers_to_date timestamp, http_header binary, payload binary, archive string, offset long, problem string
"""
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
GZIP_MAGIC = b"\x1f\x8b"
HEADER_END_PATTERN = re.compile(rb"\n\r?\n")
MAX_LINE_BYTES = 2**20
# Approximate size in bytes of a record's non-payload fields.
RECORD_OVERHEAD_BYTES = 1024


class WarcRecord(NamedTuple):
    """A ``RECORD_SCHEMA`` row: either a WARC record or a parse error described by ``problem``.

    The record's block is ``http_header`` followed by ``payload``. ``payload_digest`` is a hex SHA-1,
    and ``offset`` is the byte position in the uncompressed archive.
    """

    record_id: str | None = None
    record_type: str | None = None
    date: datetime | None = None
    target_uri: str | None = None
    ip_address: str | None = None
    content_type: str | None = None
    payload_digest: str | None = None
    refers_to: str | None = None
    refers_to_uri: str | None = None
    refers_to_date: datetime | None = None
    http_header: bytes = b""
    payload: bytes = b""
    archive: str | None = None
    offset: int | None = None
    problem: str | None = None


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files as ``path`` and ``content`` rows. A task loads a whole file, which must be under 2 GB."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def read_records(
    archives_df: DataFrame, parse: Callable[[BinaryIO, str], Iterator[WarcRecord]]
) -> DataFrame:
    """Extract records from each archive with ``parse``, decompressing gzipped archives on the fly."""
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[WarcRecord]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                raw_bytes = content.as_py() or b""
                stream = io.BytesIO(raw_bytes)
                try:
                    yield from parse(
                        (
                            gzip.open(stream)
                            if raw_bytes.startswith(GZIP_MAGIC)
                            else stream
                        ),
                        path,
                    )
                except (EOFError, gzip.BadGzipFile, zlib.error):
                    yield WarcRecord(archive=path, problem="damaged compression")

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_size(
            iter_records(batches),
            lambda record: len(record.payload) + RECORD_OVERHEAD_BYTES,
        ):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    return archives_df.select("path", "content").mapInArrow(parse_partition, schema)


def read_block(stream: BinaryIO, length: int) -> bytes | None:
    """Read exactly ``length`` bytes, or return None at early EOF. Reads in chunks so a bad length can't over-allocate."""
    chunks = []
    while length and (chunk := stream.read(min(length, BLOCK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return None if length else b"".join(chunks)


def split_http_message(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its header, including the terminating blank line, and its payload."""
    separator = HEADER_END_PATTERN.search(block)
    header_end = separator.end() if separator else len(block)
    return block[:header_end], block[header_end:]


def record_id(*key_parts: object) -> str:
    """Derive a deterministic record id from the record's provenance, so it is stable across reruns."""
    return uuid.uuid5(uuid.NAMESPACE_URL, " ".join(map(str, key_parts))).urn
