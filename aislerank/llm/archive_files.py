"""Stream archive files inside tasks, from and to any store that PyArrow can reach."""

from __future__ import annotations

import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aislerank.llm.corpus import BATCH_BYTES
from aislerank.session import get_parallelism

MAX_LINE_BYTES = 1 << 20
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 31
_READ_BYTES = 1 << 24
_ROW_BYTES = 1024
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a location, which may be spelt as Hadoop does."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


@contextmanager
def open_archive(path: str) -> Iterator[BinaryIO]:
    """A file's bytes as a stream, decompressed if it is gzipped, whatever its name."""
    system, inner = _resolve_path(path)
    with system.open_input_file(inner) as file:
        codec = "gzip" if file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC else None
    with system.open_input_stream(inner, compression=codec) as stream:
        yield io.BufferedReader(stream, 1 << 16)


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """So many bytes, or what is left. A false length claims no more memory than the file can fill."""
    parts = []
    while length > 0 and (part := stream.read(min(length, _READ_BYTES))):
        parts.append(part)
        length -= len(part)
    return b"".join(parts)


def write_archive(path: str, records: Iterable[bytes], level: int) -> None:
    """Write each record as a gzip member of its own. The file appears whole, so a task may safely be run again."""
    system, inner = _resolve_path(path)
    folder, _, name = inner.rpartition("/")
    system.create_dir(folder)
    draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as stream:
        for record in records:
            stream.write(zlib.compress(record, level, _GZIP_WBITS))
    system.move(draft, inner)


def payload_start(block: bytes) -> int:
    """Where the payload of a captured response begins: after its HTTP headers, if it has any."""
    if not block.startswith(b"HTTP/"):
        return 0
    end = _END_OF_HEADERS.search(block)
    return end.end() if end else len(block)


def archive_paths(files: DataFrame) -> DataFrame:
    """The distinct, non-null values of ``path``, spread over the tasks."""
    paths = files.select(col("path").cast("string")).dropna()
    return paths.repartition(get_parallelism(files.sparkSession), "path").distinct()


def scan_archives(
    files: DataFrame, rows_of: Callable[[str], Iterator[dict]], schema: str
) -> DataFrame:
    """The rows that a function reads from each file, passed on in batches of bounded size."""
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in (
            row
            for batch in batches
            for path in batch["path"]
            for row in rows_of(path.as_py())
        ):
            rows.append(row)
            size += _ROW_BYTES + len(row.get("payload") or b"")
            if size >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return archive_paths(files).mapInArrow(scan, fields)
