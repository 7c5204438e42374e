"""Read and write WARC 1.1 files, and deduplicate payloads using revisit records."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.cleaning import unique_column_name
from panelcast.llm.archives import (
    MAX_LINE_BYTES,
    WarcRecord,
    read_block,
    read_records,
    record_id,
    split_http_message,
)
from panelcast.llm.batches import chunk_by_size
from panelcast.llm.frames import with_group_aggregates
from panelcast.sources.folders import change_file_extension

# Values defined by the WARC specification.
VERSION_LINE_PATTERN = re.compile(rb"WARC/\d+\.\d+\r?\n")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
WARCINFO_PAYLOAD = b"software: panelcast\r\nformat: WARC File Format 1.1\r\n"
LINE_BREAKS_TO_SPACES = str.maketrans("\r\n", "  ")
GZIP_WBITS = 31


def mark_revisits(
    records: DataFrame, min_bytes: int = 1000, precedence: Column | None = None
) -> DataFrame:
    """Deduplicate responses with identical payloads of at least ``min_bytes`` by converting duplicates to revisits.

    The response with the highest ``precedence`` (by default the earliest) is kept as the original. Ties go to
    the greater record ID, and nulls rank last. A revisit keeps its HTTP header and payload digest but has an
    empty payload. Duplicate rows of the original are all kept. Other records and columns are unchanged, and
    empty input gives an empty result. ``records`` is scanned twice, the first time only for its digests.
    """
    group_col = unique_column_name(records, "group")
    original_col = unique_column_name(records, "original")
    is_large_response = (F.col("record_type") == "response") & (
        F.length("payload") >= min_bytes
    )
    fallback_key = F.concat_ws(" ", "record_id", "archive", "offset")
    keyed_df = records.withColumn(
        group_col,
        F.coalesce(F.when(is_large_response, F.col("payload_digest")), fallback_key),
    )
    rank = -F.unix_micros("date") if precedence is None else precedence
    top_record = F.max(F.struct(rank.alias("rank"), "record_id", "target_uri", "date"))
    with_original_df = with_group_aggregates(
        keyed_df, group_col, "record_id", **{original_col: top_record}
    )
    revisit_values = {
        "record_type": F.lit("revisit"),
        "refers_to": F.col(original_col)["record_id"],
        "refers_to_uri": F.col(original_col)["target_uri"],
        "refers_to_date": F.col(original_col)["date"],
        "payload": F.lit(b""),
    }
    is_duplicate = F.col(original_col)["record_id"] != F.col("record_id")
    updates = {
        name: F.when(is_duplicate, value).otherwise(F.col(name))
        for name, value in revisit_values.items()
    }
    return with_original_df.withColumns(updates).drop(group_col, original_col)


def with_originals(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct of ``columns``, from the referenced record for revisits and the record itself otherwise.

    The struct is null if the referenced record isn't in the table.
    """
    group_col = unique_column_name(records, "group")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    keyed_df = records.withColumn(
        group_col,
        F.coalesce(F.when(is_revisit, F.col("refers_to")), "record_id", F.lit("")),
    )
    original = F.max(F.when(~is_revisit, F.struct(*columns)))
    return with_group_aggregates(
        keyed_df.drop("original"), group_col, "record_id", original=original
    ).drop(group_col)


def write_warc(
    records: DataFrame,
    path: str,
    compression_level: int = 6,
    file_records: int = 20_000,
) -> None:
    """Write a new directory of ``.warc.gz`` files with one gzip member per record.

    Each file has a ``warcinfo`` record and up to ``file_records`` other records. Rows with a ``problem``, or
    without an ID, type or date, are skipped; other null fields are omitted or treated as empty. Output goes
    through Spark's writer, so any shared storage is supported and task retries don't create duplicates.
    """

    def iter_gzip_members(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        rows = (
            WarcRecord(*row)
            for batch in batches
            for row in zip(*map(_to_python_values, batch.columns))
        )
        for index, record in enumerate(rows):
            if index % file_records == 0:
                yield _to_gzip_member(_build_warcinfo_record(record), compression_level)
            yield _to_gzip_member(record, compression_level)

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"value": chunk})
            for chunk in chunk_by_size(iter_gzip_members(batches), len)
        )

    valid_df = records.filter(F.col("problem").isNull()).dropna(
        subset=["record_id", "record_type", "date"]
    )
    serialized_df = valid_df.select(*WarcRecord._fields[:-3]).mapInArrow(
        serialize_partition, "value binary"
    )
    writer = serialized_df.select(F.col("value").cast("string")).write.option(
        "maxRecordsPerFile", file_records + 1
    )
    writer.text(path, compression="none", lineSep="\0")
    change_file_extension(records.sparkSession, path, ".txt", ".warc.gz")


def read_warc(archives: DataFrame) -> DataFrame:
    """Parse the WARC files in the ``path`` and ``content`` columns into one ``RECORD_SCHEMA`` row per record.

    SHA-1 block digests are verified, and payload digests are recomputed except for revisits. Corrupt data
    yields a row with ``problem`` set, and parsing resumes at the next record. Null or empty content yields
    no rows, duplicate files yield duplicate rows, and other columns are ignored. No shuffle is needed.
    """
    return read_records(archives, parse_warc)


def serialize_record(record: WarcRecord) -> bytes:
    """Serialize a record to uncompressed WARC bytes."""
    block = (record.http_header or b"") + (record.payload or b"")
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": f"<{record.record_id}>",
        "WARC-Date": _format_timestamp(record.date),
        "WARC-Target-URI": record.target_uri,
        "WARC-IP-Address": record.ip_address,
        "WARC-Profile": record.record_type == "revisit" and REVISIT_PROFILE,
        "WARC-Refers-To": record.refers_to and f"<{record.refers_to}>",
        "WARC-Refers-To-Target-URI": record.refers_to_uri,
        "WARC-Refers-To-Date": record.refers_to_date
        and _format_timestamp(record.refers_to_date),
        "WARC-Block-Digest": _format_sha1_digest(hashlib.sha1(block).digest()),
        "WARC-Payload-Digest": record.payload_digest
        and _format_sha1_digest(bytes.fromhex(record.payload_digest)),
        "Content-Type": record.content_type,
        "Content-Length": str(len(block)),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value)
    header = "\r\n".join(
        line if line.isprintable() else line.translate(LINE_BREAKS_TO_SPACES)
        for line in lines
    )
    return b"WARC/1.1\r\n%b\r\n\r\n%b\r\n\r\n" % (header.encode(), block)


def parse_warc(stream: BinaryIO, path: str | None) -> Iterator[WarcRecord]:
    """Yield the records of one uncompressed WARC stream."""
    is_resyncing, position = False, 0
    while line := stream.readline(MAX_LINE_BYTES):
        offset, position = position, position + len(line)
        if not VERSION_LINE_PATTERN.fullmatch(line):
            if not (is_resyncing or line.isspace()):
                is_resyncing = True
                yield WarcRecord(
                    archive=path, offset=offset, problem="not the start of a record"
                )
            continue
        fields = {}
        while (line := stream.readline(MAX_LINE_BYTES)) and not line.isspace():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
            position += len(line)
        length = fields.get("content-length", "")
        block = (
            read_block(stream, int(length))
            if length.isdecimal() and len(length) < 19
            else None
        )
        is_resyncing = block is None
        position = position + len(line) + len(block or b"")
        if is_resyncing:
            yield WarcRecord(
                archive=path, offset=offset, problem="without a usable length"
            )
            continue
        try:
            yield _parse_record(fields, block, path, offset)
        except (KeyError, ValueError, OverflowError):
            yield WarcRecord(
                archive=path, offset=offset, problem="missing or unreadable field"
            )


def _parse_record(
    fields: dict[str, str], block: bytes, path: str | None, offset: int
) -> WarcRecord:
    content_type = fields.get("content-type")
    refers_to_date = fields.get("warc-refers-to-date")
    is_http = (content_type or "").startswith("application/http")
    http_header, payload = split_http_message(block) if is_http else (b"", block)
    is_revisit = fields["warc-type"] == "revisit"
    is_digest_valid = _parse_sha1_digest(fields.get("warc-block-digest")) in (
        None,
        hashlib.sha1(block).hexdigest(),
    )
    return WarcRecord(
        record_id=fields["warc-record-id"].strip("<>"),
        record_type=fields["warc-type"],
        date=datetime.fromisoformat(fields["warc-date"]),
        target_uri=fields.get("warc-target-uri", "").strip("<>") or None,
        ip_address=fields.get("warc-ip-address"),
        content_type=content_type,
        payload_digest=(
            _parse_sha1_digest(fields.get("warc-payload-digest"))
            if is_revisit
            else hashlib.sha1(payload).hexdigest()
        ),
        refers_to=fields.get("warc-refers-to", "").strip("<>") or None,
        refers_to_uri=fields.get("warc-refers-to-target-uri"),
        refers_to_date=(
            datetime.fromisoformat(refers_to_date) if refers_to_date else None
        ),
        http_header=http_header,
        payload=payload,
        archive=path,
        offset=offset,
        problem=None if is_digest_valid else "block digest differs",
    )


def _to_python_values(column: pa.Array) -> list:
    """Convert an Arrow array to a list of Python values, with timestamps in UTC."""
    return column.to_numpy(zero_copy_only=False).tolist()


def _build_warcinfo_record(first_record: WarcRecord) -> WarcRecord:
    warcinfo_id = record_id("warcinfo", first_record.record_id)
    return WarcRecord(
        warcinfo_id,
        "warcinfo",
        first_record.date,
        content_type="application/warc-fields",
        payload=WARCINFO_PAYLOAD,
    )


def _to_gzip_member(record: WarcRecord, level: int) -> bytes:
    """Gzip a record and strip the trailing zero byte, which the writer adds back as the line separator.

    A gzip member ends with the most significant byte of its uncompressed size. If that byte is nonzero,
    an empty member is appended so that the output still ends in zero.
    """
    member = zlib.compress(serialize_record(record), level, GZIP_WBITS)
    return (member + zlib.compress(b"", level, GZIP_WBITS) if member[-1] else member)[
        :-1
    ]


def _format_timestamp(date: datetime) -> str:
    return f"{(date.astimezone(UTC).replace(tzinfo=None) if date.tzinfo else date).isoformat()}Z"


def _format_sha1_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def _parse_sha1_digest(header_value: str | None) -> str | None:
    """Convert a ``sha1:``-prefixed Base32 or hex digest to hex. Return None for any other digest."""
    algorithm, _, value = (header_value or "").lower().partition(":")
    if algorithm != "sha1":
        return None
    return (
        base64.b32decode(value, casefold=True)
        if len(value) == 32
        else bytes.fromhex(value)
    ).hex()
