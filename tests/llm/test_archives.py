"""Round-trip tests for ARC-to-WARC conversion, using handwritten ARC files with fictitious hosts and addresses."""

import gzip
import hashlib
import io
import zlib
from datetime import datetime
from pathlib import Path

from aislerank.llm.arc import UNKNOWN_DATE, ArcReader
from aislerank.llm.arc_conversion import convert_arc_files
from aislerank.llm.warc import (
    format_record,
    labelled_digest,
    parse_records,
    read_warc,
    resolve_revisits,
)
from tests.comparing import assert_rows_equal, collect_rows

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
# A payload that looks like the header lines of both formats.
LARGE_PAYLOAD = (
    b"\nhttp://decoy.example/ 192.0.2.9 19990101000000 text/html 3\nWARC/1.1\r\n\r\n\xff\x00"
    * 20
)[:1000]


def entry(header: str, block: bytes) -> bytes:
    return f"{header} {len(block)}\n".encode() + block + b"\n"


ARC_V1_RECORDS = [
    entry(
        "filedesc://old.arc 0.0.0.0 19960923142103 text/plain",
        b"1 0 Test\nURL IP-address Archive-date\n",
    ),
    entry(
        "http://a.example/with space 192.0.2.1 19961104142103 text/html; charset=latin1",
        HTTP_HEADER + LARGE_PAYLOAD,
    ),
    entry(
        "http://a.example/small 192.0.2.1 199611041421 text/html",
        HTTP_HEADER + LARGE_PAYLOAD[:999],
    ),
    entry("ftp://a.example/file 192.0.2.1 19961399000000 no-type", LARGE_PAYLOAD),
]
ARC_V2_RECORDS = [
    entry(
        "filedesc://new.arc 0.0.0.0 19950101000000 text/plain 200 - - 0 new.arc",
        b"2 0 Test\nURL IP-address\n",
    ),
    entry(
        "http://b.example/first 192.0.2.2 19950101000000 text/html 200 abc - 99 new.arc",
        HTTP_HEADER + LARGE_PAYLOAD,
    ),
    entry(
        "http://b.example/tie 192.0.2.2 19950101000000 text/html 302 - http://c.example/ 200 new.arc",
        HTTP_HEADER + LARGE_PAYLOAD,
    ),
    entry(
        "http://b.example/small 192.0.2.2 19950101000000 text/html 200 - - 300 new.arc",
        HTTP_HEADER + LARGE_PAYLOAD[:999],
    ),
    entry(
        "http://b.example/empty 192.0.2.2 19950101000000 text/html 204 - - 400 new.arc",
        HTTP_HEADER,
    ),
    entry(
        "http://b.example/long 192.0.2.2 19950101000000 text/html 200 - - 500 new.arc",
        HTTP_HEADER + LARGE_PAYLOAD * 20_000,
    ),
]


def test_version_block_sets_header_format_for_subsequent_records():
    records = list(
        ArcReader(
            io.BytesIO(
                b"".join(ARC_V1_RECORDS + ARC_V2_RECORDS[:3] + ARC_V1_RECORDS[:2])
            )
        )
    )
    assert [record.version for record in records] == [1, 1, 1, 1, 2, 2, 2, 1, 1]
    assert (records[1].offset, records[1].block) == (
        len(ARC_V1_RECORDS[0]),
        HTTP_HEADER + LARGE_PAYLOAD,
    )
    assert records[1].fields["url"] == "http://a.example/with space"
    assert records[1].fields["content_type"] == "text/html; charset=latin1"
    assert [record.date for record in records[1:4]] == [
        "1996-11-04T14:21:03Z",
        "1996-11-04T14:21:00Z",
        UNKNOWN_DATE,
    ]
    assert (records[6].fields["status"], records[6].fields["location"]) == (
        "302",
        "http://c.example/",
    )


def test_skips_corrupt_bytes_and_flags_truncated_record():
    reader = ArcReader(
        io.BytesIO(
            ARC_V1_RECORDS[0]
            + b"\xff no header\n"
            + ARC_V1_RECORDS[1]
            + ARC_V1_RECORDS[2][:-50]
        )
    )
    assert [record.truncated for record in reader] == [
        False,
        False,
        True,
    ] and reader.skipped_bytes == 12


def test_warc_record_matches_standard_format():
    record = format_record({"WARC-Type": "resource", "Left-Out": None}, b"abc")
    digest = b"WARC-Block-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5"
    assert (
        record
        == b"WARC/1.1\r\nWARC-Type: resource\r\n"
        + digest
        + b"\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    )
    assert [block for _, block in parse_records(io.BytesIO(record * 2))] == [b"abc"] * 2


def test_preserves_payloads_and_writes_large_duplicates_as_revisits_of_earliest_record(
    table, with_clashes, tmp_path
):
    gzipped = b"".join(map(gzip.compress, ARC_V2_RECORDS))
    contents = {
        "old.arc": b"".join(ARC_V1_RECORDS),
        "new.arc.gz": gzipped,
        "none.arc": b"",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    paths = [(f"file://{tmp_path}/{name}",) for name in [*contents, "old.arc"]] + [
        (None,)
    ]
    files = convert_arc_files(
        with_clashes(table("path string", paths)), str(tmp_path / "out")
    )
    assert_rows_equal(
        files.drop("source", "path"),
        [(1, 1, 1, 1, 0, 0), (1, 4, 0, 1, 0, 0), (0, 0, 0, 0, 0, 0)],
    )

    records = resolve_revisits(read_warc(files, with_payload=True)).filter(
        "record_type <> 'warcinfo'"
    )
    expected = [
        (
            "http://a.example/with%20space",
            "revisit",
            "http://b.example/first",
            LARGE_PAYLOAD,
        ),
        ("http://a.example/small", "response", None, LARGE_PAYLOAD[:999]),
        ("ftp://a.example/file", "resource", None, LARGE_PAYLOAD),
        ("http://b.example/first", "response", None, LARGE_PAYLOAD),
        ("http://b.example/tie", "revisit", "http://b.example/first", LARGE_PAYLOAD),
        ("http://b.example/small", "response", None, LARGE_PAYLOAD[:999]),
        ("http://b.example/empty", "response", None, b""),
        ("http://b.example/long", "response", None, LARGE_PAYLOAD * 20_000),
    ]
    actual = records.select(
        *"url record_type refers_to_url payload payload_bytes payload_digest intact".split()
    )
    assert_rows_equal(
        actual,
        [
            (*row, len(row[3]), hashlib.sha1(row[3]).hexdigest(), True)
            for row in expected
        ],
    )
    assert_rows_equal(
        records.filter("url LIKE '%space'").select("date"),
        [(datetime(1996, 11, 4, 14, 21, 3),)],
    )

    warc_bytes = Path(
        collect_rows(files.filter("source LIKE '%old.arc'").select("path"))[0][0]
    ).read_bytes()
    assert zlib.decompressobj(31).decompress(warc_bytes).count(b"WARC-Type") == 1
    (warcinfo, _), (revisit, block), *_ = parse_records(
        io.BytesIO(gzip.decompress(warc_bytes))
    )
    assert block == HTTP_HEADER and revisit["warc-payload-digest"] == labelled_digest(
        LARGE_PAYLOAD
    )
    assert (
        revisit["warc-warcinfo-id"]
        == warcinfo["warc-record-id"]
        != revisit["warc-record-id"]
    )


def test_empty_input_returns_no_records(table, tmp_path):
    assert (
        read_warc(convert_arc_files(table("path string", []), str(tmp_path))).count()
        == 0
    )
