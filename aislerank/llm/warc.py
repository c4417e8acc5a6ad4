"""Write and read WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_to_timestamp

from aislerank.llm.archive_files import (
    MAX_LINE_BYTES,
    open_archive,
    payload_start,
    read_up_to,
    scan_archives,
)
from aislerank.operators.combining import skew_join
from aislerank.sources.scratch import WorkTable

HTTP_RESPONSE = "application/http;msgtype=response"

_RECORD_SCHEMA = (
    "path string, record_id string, record_type string, url string, date string, refers_to string, "
    "refers_to_url string, payload_bytes bigint, payload_digest string, intact boolean, payload binary"
)


def labelled_digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in the WARC header format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block's length and digest and omitting headers set to ``None``."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n"
        for name, value in all_headers.items()
        if value is not None
    )
    return b"".join(
        (
            b"WARC/1.1\r\n",
            header_lines.encode(errors="replace"),
            b"\r\n",
            block,
            b"\r\n\r\n",
        )
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each record in the stream, with header names lowercased."""
    while line := stream.readline(MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record but found {line[:60]!r}")
        headers, name = {}, ""
        while header_line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if header_line[0] in " \t":
                headers[name] = f"{headers.get(name, '')} {header_line.strip()}"
            else:
                name, _, value = header_line.partition(":")
                headers[name := name.lower()] = value.strip()
        yield headers, read_up_to(stream, int(headers.get("content-length", 0)))


def read_warc(files: DataFrame, with_payload: bool = False) -> DataFrame:
    """Read the WARC files in the ``path`` column into one row per record, ignoring null and duplicate paths.

    The output columns are ``path``, ``record_id``, ``record_type``, ``url``, ``date``, ``refers_to``,
    ``refers_to_url``, ``payload_bytes`` and ``payload_digest`` (size and hex SHA-1 of the payload stored in the
    record), ``intact`` (whether the block matches its declared length and SHA-1), and optionally ``payload``.
    """

    def read_records(path: str) -> Iterator[dict]:
        with open_archive(path) as stream:
            for headers, block in parse_records(stream):
                is_http = headers.get("content-type", "").startswith("application/http")
                payload = block[payload_start(block) :] if is_http else block
                declared_digest = headers.get("warc-block-digest", "")
                digest_ok = not declared_digest.startswith(
                    "sha1:"
                ) or declared_digest == labelled_digest(block)
                yield {
                    "path": path,
                    "record_id": headers.get("warc-record-id"),
                    "record_type": headers.get("warc-type"),
                    "url": headers.get("warc-target-uri"),
                    "date": headers.get("warc-date"),
                    "refers_to": headers.get("warc-refers-to"),
                    "refers_to_url": headers.get("warc-refers-to-target-uri"),
                    "payload_bytes": len(payload),
                    "payload_digest": hashlib.sha1(payload).hexdigest(),
                    "intact": digest_ok
                    and len(block) == int(headers.get("content-length", -1)),
                    "payload": payload if with_payload else None,
                }

    records = scan_archives(files, read_records, _RECORD_SCHEMA).withColumn(
        "date", try_to_timestamp("date")
    )
    return records if with_payload else records.drop("payload")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill the payload columns of each revisit in the ``read_warc`` output from the record it refers to.

    The payload columns are null if the referenced record is missing from the input.
    """
    materialized = WorkTable(records).rows
    payload_cols = [name for name in records.columns if name.startswith("payload")]
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = materialized.filter(~is_revisit).select(
        col("record_id").alias("refers_to"), *payload_cols
    )
    revisits = materialized.filter(is_revisit).drop(*payload_cols)
    return materialized.filter(~is_revisit).unionByName(
        skew_join(
            revisits, originals.dropDuplicates(["refers_to"]), "refers_to", "left"
        )
    )
