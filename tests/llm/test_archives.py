"""Tests for converting ARC files and for writing and reading WARC files. All captures are synthetic."""

import base64
import gzip
import hashlib
import io
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from panelcast.llm.arc import convert_arc, parse_arc
from panelcast.llm.archives import RECORD_SCHEMA, WarcRecord, read_archive_files
from panelcast.llm.warc import (
    mark_revisits,
    parse_warc,
    read_warc,
    serialize_record,
    with_originals,
    write_warc,
)
from panelcast.sources.tables import create_small_table
from tests.llm.support import index_by_key, with_clashing_columns

FILES_SCHEMA = "path string, content binary"
HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# A binary payload containing byte sequences that look like WARC and ARC record headers.
ADVERSARIAL_PAYLOAD = (
    b"\r\n\r\nWARC/1.1\r\n\nhttp://example.org/ 192.0.2.9 19990101000000 text/html 3\n\0\xff"
    * 20
)


def build_arc_record(
    version, url, block, date=b"19961104142103", content_type=b"text/html", length=None
):
    v2_fields = (
        b" 200 fac069150613fe55599cc7fa88aa089d - 209 old.arc" if version == 2 else b""
    )
    return b"%b 192.0.2.7 %b %b%b %d\n%b\n" % (
        url,
        date,
        content_type,
        v2_fields,
        length or len(block),
        block,
    )


def build_arc_file(version, *captures):
    version_block = (
        b"%d 0 Example Crawl\nURL IP-address Archive-date Content-type Archive-length\n"
        % version
    )
    return build_arc_record(
        version, b"filedesc://old.arc", version_block, content_type=b"text/plain"
    ) + b"".join(captures)


def parse_arc_bytes(content):
    return list(parse_arc(io.BytesIO(content), "old.arc"))


@pytest.mark.parametrize("version", [1, 2])
def test_arc_v1_and_v2_parse_to_same_record_types(version):
    content = build_arc_file(
        version,
        build_arc_record(
            version,
            b"http://example.com/a b",
            HTTP_HEADERS + ADVERSARIAL_PAYLOAD,
            content_type=b"text/html; charset=x",
        ),
        build_arc_record(
            version,
            b"dns:example.com",
            b"example.com. 60 IN A 192.0.2.7",
            content_type=b"text/dns",
        ),
        build_arc_record(
            version,
            b"ftp://example.com/x",
            b"",
            date=b"199611041421",
            content_type=b"no-type",
        ),
    )
    metadata_record, http_record, dns_record, ftp_record = records = parse_arc_bytes(
        content
    )
    assert [record.record_type for record in records] == [
        "metadata",
        "response",
        "response",
        "resource",
    ]
    assert (
        http_record.http_header,
        http_record.payload,
        http_record.payload_digest,
    ) == (
        HTTP_HEADERS,
        ADVERSARIAL_PAYLOAD,
        hashlib.sha1(ADVERSARIAL_PAYLOAD).hexdigest(),
    )
    assert (http_record.target_uri, http_record.ip_address) == (
        "http://example.com/a%20b",
        "192.0.2.7",
    )
    assert http_record.date == datetime(
        1996, 11, 4, 14, 21, 3, tzinfo=UTC
    ) and ftp_record.date == http_record.date.replace(second=0)
    assert (dns_record.content_type, ftp_record.content_type) == (
        "text/dns",
        "application/octet-stream",
    )
    assert metadata_record.offset == 0 and content[dns_record.offset :].startswith(
        b"dns:"
    )
    assert len(
        {record.record_id for record in records}
    ) == 4 and records == parse_arc_bytes(content)


@pytest.mark.parametrize(
    ("damage", "problem"),
    [
        (b"two lines\nof noise\n", "unreadable header line"),
        (
            build_arc_record(1, b"http://example.com/", b"in the other version"),
            "unreadable header line",
        ),
        (
            build_arc_record(2, b"http://example.com/", b"x", date=b"19961304142103"),
            "impossible date",
        ),
        (
            build_arc_record(2, b"http://example.com/", b"longer\nthan said", length=3),
            "doesn't end at its declared length",
        ),
    ],
)
def test_arc_parser_recovers_after_corrupt_record(damage, problem):
    records = parse_arc_bytes(
        build_arc_file(
            2, damage, build_arc_record(2, b"http://example.com/", HTTP_HEADERS)
        )
        + build_arc_file(1)
    )
    assert [record.problem for record in records] == [None, problem, None, None]


def test_warc_record_has_standard_fields_and_corruption_is_detected():
    record = parse_arc_bytes(
        build_arc_file(
            1, build_arc_record(1, b"http://example.com/", HTTP_HEADERS + b"body")
        )
    )[1]
    serialized = serialize_record(record)
    assert serialized.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert b"WARC-Date: 1996-11-04T14:21:03Z\r\n" in serialized
    assert (
        b"WARC-Payload-Digest: sha1:%b\r\n"
        % base64.b32encode(hashlib.sha1(b"body").digest())
        in serialized
    )
    assert serialized.endswith(
        b"Content-Length: %d\r\n\r\n%bbody\r\n\r\n"
        % (len(HTTP_HEADERS) + 4, HTTP_HEADERS)
    )
    corrupted = (
        serialized.replace(b"body", b"b0dy")
        + b"noise\n"
        + serialized.replace(b"1996", b"?")
        + serialized
        + serialized[:-9]
    )
    assert [record.problem for record in parse_warc(io.BytesIO(corrupted), None)] == [
        "block digest differs",
        "not the start of a record",
        "missing or unreadable field",
        None,
        "without a usable length",
    ]


def test_records_and_revisits_round_trip(spark, tmp_path):
    payloads = [
        ADVERSARIAL_PAYLOAD,
        ADVERSARIAL_PAYLOAD,
        ADVERSARIAL_PAYLOAD,
        b"x" * 999,
        b"x" * 999,
        b"",
        b"long" * 5_000_000,
    ]
    captures = [
        build_arc_record(
            2,
            b"http://example.com/%d" % n,
            HTTP_HEADERS + payload,
            date=b"200%d0101000000" % ((n + 2) % 3),
        )
        for n, payload in enumerate(payloads)
    ]
    gzip_members = b"".join(map(gzip.compress, [build_arc_file(2), *captures[2:]]))
    files = [("a.arc", build_arc_file(2, *captures[:2])), ("b.arc.gz", gzip_members)]
    records_df = mark_revisits(
        with_clashing_columns(
            convert_arc(
                with_clashing_columns(create_small_table(spark, files, FILES_SCHEMA))
            )
        )
    )
    write_warc(records_df, f"{tmp_path}/out", file_records=4)
    reloaded_df = read_warc(read_archive_files(spark, f"{tmp_path}/out")).filter(
        "record_type <> 'warcinfo'"
    )
    stored_columns = [
        name for name in WarcRecord._fields if name not in ("archive", "offset")
    ]
    assert index_by_key(
        reloaded_df.select(stored_columns), "record_id"
    ) == index_by_key(records_df.select(stored_columns), "record_id")

    pages = with_originals(reloaded_df, "target_uri", "payload").filter(
        F.col("target_uri").startswith("http")
    )
    pages = pages.orderBy("target_uri").collect()
    actual = [
        (row.record_type, row.original.target_uri[-1], row.original.payload)
        for row in pages
    ]
    assert actual == list(
        zip(["revisit", "response", "revisit", *["response"] * 4], "1113456", payloads)
    )
    assert len(list(tmp_path.glob("out/part-*"))) >= 3
    for part_file in tmp_path.glob("out/part-*"):
        first_member = zlib.decompressobj(31).decompress(part_file.read_bytes())
        assert part_file.name.endswith(".warc.gz")
        assert (
            first_member.count(b"WARC-Type: ") == first_member.count(b"warcinfo") == 1
        )


def test_malformed_files_are_reported_without_raising(spark, tmp_path):
    valid_arc = build_arc_file(
        1,
        build_arc_record(1, b"http://example.com/", HTTP_HEADERS + ADVERSARIAL_PAYLOAD),
    )
    files = [
        ("null", None),
        ("empty", b""),
        (None, valid_arc),
        (None, valid_arc),
        ("cut", valid_arc[:-9]),
        ("text", b"a\nb\n"),
    ]
    files += [
        ("cut.gz", gzip.compress(valid_arc)[:30]),
        ("vast", build_arc_file(1, build_arc_record(1, b"x", b"y", length=10**17))),
    ]
    records_df = mark_revisits(
        convert_arc(create_small_table(spark, files, FILES_SCHEMA))
    )
    assert dict(
        records_df.filter("problem IS NOT NULL").select("archive", "problem").collect()
    ) == {
        "cut": "shorter than its declared length",
        "vast": "shorter than its declared length",
        "text": "no known version block",
        "cut.gz": "damaged compression",
    }
    minimal_record = WarcRecord(
        "urn:x",
        "resource",
        datetime(2001, 1, 1, tzinfo=UTC),
        "a\r\nb",
        http_header=None,
        payload=None,
    )
    write_warc(
        records_df.union(
            create_small_table(spark, [minimal_record, WarcRecord()], RECORD_SCHEMA)
        ),
        f"{tmp_path}/odd",
    )
    reloaded_df = read_warc(read_archive_files(spark, f"{tmp_path}/odd")).filter(
        "NOT record_type <=> 'warcinfo'"
    )
    assert dict(reloaded_df.groupBy("record_type").count().collect()) == {
        "metadata": 4,
        "response": 2,
        "resource": 1,
    }


def test_empty_input_produces_no_records(spark, tmp_path):
    write_warc(
        mark_revisits(convert_arc(create_small_table(spark, [], FILES_SCHEMA))),
        f"{tmp_path}/none",
    )
    assert read_warc(read_archive_files(spark, f"{tmp_path}/none")).collect() == []
