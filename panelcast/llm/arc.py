"""Convert legacy ARC archives (versions 1 and 2) to WARC records.

An ARC file starts with a version block. Each subsequent record consists of a header line, whose fields
depend on the version, followed by the number of bytes that the header declares. ARC has no record ids,
types or digests, so these are generated.
"""

import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote_from_bytes

from pyspark.sql import DataFrame

from panelcast.llm.archives import (
    HTTP_RESPONSE_CONTENT_TYPE,
    MAX_LINE_BYTES,
    WarcRecord,
    read_block,
    read_records,
    record_id,
    split_http_message,
)

# Header line patterns for each version. Old crawlers left spaces in URLs and content types.
LEADING_FIELDS_PATTERN = (
    rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{12,17}) (?P<type>\S.*?)"
)
VERSION_2_FIELDS_PATTERN = rb" (?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+|-) (?P<file>\S+)"
LENGTH_FIELD_PATTERN = rb" (?P<length>\d{1,18})\r?\n"
HEADER_PATTERNS = {
    b"1": re.compile(LEADING_FIELDS_PATTERN + LENGTH_FIELD_PATTERN),
    b"2": re.compile(
        LEADING_FIELDS_PATTERN + VERSION_2_FIELDS_PATTERN + LENGTH_FIELD_PATTERN
    ),
}
VERSION_BLOCK_PREFIX = b"filedesc://"
UNKNOWN_IP_ADDRESSES = (b"-", b"0", b"0.0.0.0")
UNKNOWN_CONTENT_TYPES = (b"-", b"no-type")
# Characters that need no percent-encoding in a URI, in addition to letters, digits and "_.-~".
URI_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="


def convert_arc(archives_df: DataFrame) -> DataFrame:
    """Convert the ARC files in ``path`` and ``content`` to one ``RECORD_SCHEMA`` row per record.

    HTTP and DNS captures become ``response`` records, other captures ``resource`` and the version block
    ``metadata``. Blocks are preserved byte for byte. Ids are derived from a record's path, offset and
    content, so reruns and duplicate input files produce identical records.

    Corrupt data never fails the job: it yields a row with ``problem`` set, and parsing resumes at the next
    valid header line. Null or empty content yields no rows, as does an empty table. Null paths are allowed,
    empty and very long captures are converted in full, and other columns are ignored. No shuffle is needed.
    """
    return read_records(archives_df, parse_arc)


def parse_arc(stream: BinaryIO, path: str | None) -> Iterator[WarcRecord]:
    """Yield WARC records from one uncompressed ARC archive or several concatenated ones."""
    header_pattern, is_resyncing, end = None, False, 0
    while line := stream.readline(MAX_LINE_BYTES):
        offset, end = end, end + len(line)
        if line.isspace():
            continue
        is_version_block = line.startswith(VERSION_BLOCK_PREFIX)
        # Length is the last field in both versions, so the version 1 pattern extracts it from any version block.
        header = (
            HEADER_PATTERNS[b"1"].fullmatch(line)
            if is_version_block
            else header_pattern and header_pattern.fullmatch(line)
        )
        if header:
            block = read_block(stream, int(header["length"]))
            if block is None:
                yield WarcRecord(
                    archive=path,
                    offset=offset,
                    problem="shorter than its declared length",
                )
                return
            end += len(block)
            if is_version_block:
                header_pattern = HEADER_PATTERNS.get(block.partition(b" ")[0])
                header = header_pattern and header_pattern.fullmatch(line)
        if not header:
            if not is_resyncing:
                problem = (
                    "unreadable header line"
                    if header_pattern
                    else "no known version block"
                )
                yield WarcRecord(archive=path, offset=offset, problem=problem)
            is_resyncing = True
            continue
        trailing_bytes = b"" if is_version_block else stream.readline(MAX_LINE_BYTES)
        is_resyncing = bool(trailing_bytes.strip())
        end = end + len(trailing_bytes)
        if is_resyncing:
            yield WarcRecord(
                archive=path,
                offset=offset,
                problem="doesn't end at its declared length",
            )
        else:
            yield _to_warc_record(header, block, path, offset)


def _to_warc_record(
    header: re.Match, block: bytes, path: str | None, offset: int
) -> WarcRecord:
    timestamp = header["date"].decode().ljust(14, "0")
    try:
        date = datetime.fromisoformat(f"{timestamp[:8]}T{timestamp[8:14]}").replace(
            tzinfo=UTC
        )
    except ValueError:
        return WarcRecord(archive=path, offset=offset, problem="impossible date")

    url = header["url"]
    http_header = b""
    payload = block
    content_type = (
        "application/octet-stream"
        if header["type"] in UNKNOWN_CONTENT_TYPES
        else header["type"].decode("latin-1")
    )
    if url.startswith(VERSION_BLOCK_PREFIX):
        record_type = "metadata"
    elif block.startswith(b"HTTP/"):
        record_type = "response"
        content_type = HTTP_RESPONSE_CONTENT_TYPE
        http_header, payload = split_http_message(block)
    else:
        record_type = "response" if url.startswith(b"dns:") else "resource"
    digest = hashlib.sha1(payload).hexdigest()
    return WarcRecord(
        record_id=record_id(path, offset, header[0], digest),
        record_type=record_type,
        date=date,
        target_uri=quote_from_bytes(url, URI_SAFE_CHARACTERS),
        ip_address=(
            None
            if header["ip"] in UNKNOWN_IP_ADDRESSES
            else header["ip"].decode("latin-1")
        ),
        content_type=content_type,
        payload_digest=digest,
        http_header=http_header,
        payload=payload,
        archive=path,
        offset=offset,
    )
