"""Convert legacy ARC files to WARC, deduplicating payloads across all files.

Payloads are never shuffled. The first pass streams every file and lists its captures with their digests, which Spark
uses to mark duplicates as revisits. The second pass streams each file again, together with its list of revisits, and
writes one WARC file per input.
"""

from __future__ import annotations

import hashlib
import string
import uuid
from collections import Counter
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, min_by, struct

from aislerank.llm.arc import ArcReader, ArcRecord
from aislerank.llm.archive_files import (
    archive_paths,
    open_archive,
    payload_start,
    scan_archives,
    write_archive,
)
from aislerank.llm.warc import HTTP_RESPONSE, format_record, labelled_digest
from aislerank.operators.combining import skew_join, union_tables
from aislerank.session import get_parallelism
from aislerank.sources.files import generate_unique_name
from aislerank.sources.scratch import WorkTable

MIN_REVISIT_BYTES = 1000
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CAPTURE_SCHEMA = "path string, offset bigint, record_id string, url string, date string, payload_bytes bigint, digest binary"
_COUNTER_NAMES = (
    "warcinfo",
    "response",
    "resource",
    "revisit",
    "truncated",
    "skipped_bytes",
)


def _record_id(path: str, record: ArcRecord) -> str:
    """Derive a deterministic record ID from the path and offset, so it is stable across passes and task retries."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{record.offset}').urn}>"


def _target_uri(record: ArcRecord) -> str:
    return quote(
        record.fields["url"], safe=string.punctuation, errors="surrogateescape"
    )


def _record_type(record: ArcRecord) -> str:
    if record.describes_file:
        return "warcinfo"
    return (
        "response"
        if payload_start(record.block) or record.fields["url"].startswith("dns:")
        else "resource"
    )


def _read_captures(path: str) -> Iterator[dict]:
    """Yield the metadata and payload digest of each complete HTTP response in a file."""
    with open_archive(path) as stream:
        for record in ArcReader(stream):
            if (start := payload_start(record.block)) and not record.truncated:
                yield {
                    "path": path,
                    "offset": record.offset,
                    "record_id": _record_id(path, record),
                    "url": _target_uri(record),
                    "date": record.date,
                    "payload_bytes": len(record.block) - start,
                    # SHA-1 is vulnerable to collision attacks, so it is unsafe as a deduplication key.
                    "digest": hashlib.sha256(record.block[start:]).digest(),
                }


def _to_warc_record(
    record: ArcRecord, headers: dict[str, str | None], original: dict | None
) -> bytes:
    """Serialize a capture as a WARC record, or as a revisit with only the HTTP headers if ``original`` is given."""
    start = payload_start(record.block)
    fields = record.fields
    content_type = " ".join(fields.get("content_type", "").split())
    headers = headers | {
        "WARC-Target-URI": _target_uri(record),
        "WARC-IP-Address": (
            None if fields.get("ip") in ("0", "0.0.0.0") else fields.get("ip")
        ),
        "WARC-Payload-Digest": labelled_digest(record.block[start:]),
        "WARC-Truncated": "unspecified" if record.truncated else None,
        "Content-Type": (
            HTTP_RESPONSE
            if start
            else content_type if "/" in content_type else "application/octet-stream"
        ),
        "ARC-Result-Code": fields.get("status"),
        "ARC-Checksum": fields.get("checksum"),
        "ARC-Location": fields.get("location"),
    }
    if original is None:
        return format_record(headers, record.block)
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Truncated": "length",
    }
    return format_record(headers | revisit_headers, record.block[:start])


def _convert_file(
    path: str, revisits: pa.Table, output_dir: str, compression_level: int
) -> dict:
    """Convert one ARC file to WARC and return its source path, output path and counters."""
    stem = path.rpartition("/")[2].removesuffix(".gz").removesuffix(".arc")
    filename = f"{stem}-{hashlib.sha256(path.encode()).hexdigest()[:16]}.warc.gz"
    row_index = {
        offset: row for row, offset in enumerate(revisits["offset"].to_pylist())
    }
    counters = Counter()

    def convert_records(reader: ArcReader) -> Iterator[bytes]:
        warcinfo_id = None
        for record in reader:
            original = (
                revisits["original"][row_index[record.offset]].as_py()
                if record.offset in row_index
                else None
            )
            warc_type = "revisit" if original else _record_type(record)
            counters[warc_type] += 1
            counters["truncated"] += record.truncated
            headers = {
                "WARC-Type": warc_type,
                "WARC-Record-ID": _record_id(path, record),
                "WARC-Date": record.date,
            }
            if record.describes_file:
                warcinfo_id = headers["WARC-Record-ID"]
                body = f"format: WARC File Format 1.1\r\ndescription: from ARC {record.version}, {_target_uri(record)}\r\n"
                warcinfo_headers = {
                    "WARC-Filename": filename,
                    "Content-Type": "application/warc-fields",
                }
                yield format_record(headers | warcinfo_headers, body.encode())
            else:
                yield _to_warc_record(
                    record, headers | {"WARC-Warcinfo-ID": warcinfo_id}, original
                )
        counters["skipped_bytes"] = reader.skipped_bytes

    with open_archive(path) as stream:
        write_archive(
            f"{output_dir}/{filename}",
            convert_records(ArcReader(stream)),
            compression_level,
        )
    return {
        "source": path,
        "path": f"{output_dir}/{filename}",
        **{name: counters[name] for name in _COUNTER_NAMES},
    }


def convert_arc_files(
    files: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    precedence: Column | None = None,
    compression_level: int = 3,
) -> DataFrame:
    """Convert the plain or gzipped ARC files in the ``path`` column to WARC, in a new directory under ``output_dir``.

    Version blocks become ``warcinfo`` records, HTTP and DNS responses ``response`` and everything else ``resource``.
    HTTP responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the one with the lowest
    ``precedence`` is kept and the rest become ``revisit`` records that refer to it. ``precedence`` is an expression
    over ``url``, ``date``, ``path`` and ``offset``, and defaults to ``date``. Ties are broken by path, then offset.

    Files are written eagerly. Returns one row per file with its ``source``, output ``path``, record count per type,
    number of ``truncated`` records, and ``skipped_bytes`` that belonged to no record. Null and duplicate paths are
    ignored, and empty input writes no files. The job fails if a file cannot be opened or decompressed.
    """
    run_dir = f"{output_dir}/{generate_unique_name()}"
    captures = WorkTable(
        scan_archives(files, _read_captures, _CAPTURE_SCHEMA).filter(
            col("payload_bytes") >= min_revisit_bytes
        )
    )
    sort_key = struct(
        (col("date") if precedence is None else precedence).alias("precedence"),
        "path",
        "offset",
    )
    originals = captures.rows.groupBy("digest").agg(
        min_by(struct("record_id", "url", "date"), sort_key).alias("original"),
        count("*").alias("copies"),
    )
    duplicates = skew_join(captures.rows, originals.filter(col("copies") > 1), "digest")
    revisits = duplicates.filter(col("record_id") != col("original.record_id")).select(
        "path", "offset", "original"
    )

    def convert_group(key: tuple, file_revisits: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [_convert_file(key[0].as_py(), file_revisits, run_dir, compression_level)]
        )

    inputs = union_tables(archive_paths(files), revisits).repartition(
        get_parallelism(files.sparkSession), "path"
    )
    schema = "source string, path string, " + ", ".join(
        f"{name} bigint" for name in _COUNTER_NAMES
    )
    return captures.then(
        inputs.groupBy("path").applyInArrow(convert_group, schema)
    ).rows
