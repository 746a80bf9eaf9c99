"""Write and scan WARC files (ISO 28500).

Tasks open files through PyArrow, so directories must be on a file system accessible to both Spark and PyArrow.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.columns import text_or_empty
from ordermart.llm.tasks import map_rows
from ordermart.session import shuffle_partitions
from ordermart.sources import files
from ordermart.sources.scratch import materialize

_BLANK_LINE = b"\r\n\r\n"
_GZIP_START = b"\x1f\x8b\x08"
_WARC_START = b"WARC/"
_CHUNK, _BUFFER = 1 << 14, 1 << 22


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of ``folder``, so tasks resolve the same location as Spark."""
    fs, path = files.get_filesystem_and_path(spark, folder)
    return fs.makeQualified(path).toUri().toASCIIString()


def write_archives(
    pages_df: DataFrame, output_dir: str, captured_at: str, file_bytes: int = 1 << 30
) -> DataFrame:
    """Write each page as a gzipped resource record and return ``page_id``, ``file``, ``offset`` and ``length``.

    ``output_dir`` must not exist yet, and ``captured_at`` is a UTC timestamp such as ``2024-05-01T12:00:00Z``.
    Each partition writes temporary files of about ``file_bytes`` and renames them on completion, so a retried task
    overwrites its own output. A null ``html`` or ``url`` is written as empty, and duplicate rows are preserved.
    """
    spark = pages_df.sparkSession
    if files.exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} already exists.")
    files.make_directory(spark, output_dir)
    uri = resolve_folder_uri(spark, output_dir)

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        fs, root = FileSystem.from_uri(uri)
        for file_index, first_row in enumerate(rows):
            file_name = (
                f"pages-{TaskContext.get().partitionId():06}-{file_index:04}.warc.gz"
            )
            temp_path = f"{root}/_{uuid.uuid4().hex}"
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=_BUFFER
            ) as archive:
                for page_id, url, html in chain([first_row], rows):
                    gzip_member = gzip.compress(
                        _build_resource_record(page_id, url, html, captured_at),
                        4,
                        mtime=0,
                    )
                    yield page_id, file_name, archive.tell(), len(gzip_member)
                    archive.write(gzip_member)
                    if archive.tell() >= file_bytes:
                        break
            fs.move(temp_path, f"{root}/{file_name}")

    content_df = pages_df.select(
        F.col("page_id").cast("long"),
        text_or_empty("url").alias("url"),
        text_or_empty("html").cast("binary"),
    )
    return materialize(
        map_rows(
            content_df,
            write_partition,
            "page_id long, file string, offset long, length long",
        ),
        "warc-index",
    )


def _build_resource_record(
    page_id: int | None, url: str, html: bytes, captured_at: str
) -> bytes:
    digest = base64.b32encode(hashlib.sha1(html).digest()).decode()
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}').urn}>",
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(url, safe="%/:?#[]@!$&'()*+,;="),
        "WARC-Block-Digest": f"sha1:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(html),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + html + _BLANK_LINE


def scan_archives(
    spark: SparkSession, input_dir: str, split_bytes: int = 128 << 20
) -> DataFrame:
    """Recursively scan ``input_dir`` for ``.warc`` and ``.warc.gz`` files and return one row per record.

    The columns are ``file`` (relative to ``input_dir``), ``offset``, ``length``, ``digest`` (SHA-256 of the stored
    bytes), ``intact``, ``record_id`` and ``target_uri``. Records are validated by gzip checksum or, if
    uncompressed, by length and block digest. A corrupt byte range yields one row with ``intact`` set to false that
    extends to the next valid record, so every byte is hashed. Files are read in splits, and an empty file or
    directory yields no rows.
    """
    uri = resolve_folder_uri(spark, input_dir)

    def scan_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        fs, root = FileSystem.from_uri(uri)
        for file_name, size, start in rows:
            with io.BufferedReader(
                fs.open_input_file(f"{root}/{file_name}"), _BUFFER
            ) as stream:
                reader = _WarcReader(stream, size, compressed=file_name.endswith(".gz"))
                yield from (
                    (file_name, *record)
                    for record in reader.records(start, start + split_bytes)
                )

    prefix = files.qualified_path(spark, input_dir).rstrip("/")
    files_df = spark.read.load(
        input_dir,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{warc,warc.gz}",
    )
    splits_df = files_df.filter("length > 0").select(
        F.substr("path", F.lit(len(prefix) + 2)).alias("file"),
        "length",
        F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))).alias(
            "start"
        ),
    )
    # Set the partition count explicitly because these rows are tiny but expensive to process.
    repartitioned_df = splits_df.repartition(shuffle_partitions(spark), "file", "start")
    schema = "file string, offset long, length long, digest string, intact boolean, record_id string, target_uri string"
    return map_rows(repartitioned_df, scan_partition, schema)


def _get_header_field(header: bytes, name: bytes) -> str | None:
    match = re.search(rb"(?i)\n" + name + rb":[ \t]*([^\r\n]*)", header)
    return match[1].decode(errors="replace").strip() if match else None


class _WarcReader:
    """Reader for an open WARC file. Reads in chunks to support records of any size."""

    def __init__(self, stream: BinaryIO, size: int, compressed: bool):
        self.stream, self.size = stream, size
        self.marker, self.parse = (
            (_GZIP_START, self._member) if compressed else (_WARC_START, self._plain)
        )

    def records(self, start: int, stop: int) -> Iterator[tuple]:
        """Yield the valid records starting in ``[start, stop)`` and any corrupt byte ranges that follow them."""
        offset = self._next_record(start, stop) if start else 0
        if offset >= stop:
            return
        while offset < self.size:
            record = self.parse(offset)
            if record and offset >= stop:
                return
            end, header = record or (self._next_record(offset + 1, self.size), b"")
            header_values = _get_header_field(
                header, b"WARC-Record-ID"
            ), _get_header_field(header, b"WARC-Target-URI")
            yield offset, end - offset, self._hash("sha256", offset, end).hex(), bool(
                record
            ), *header_values
            offset = end

    def _read(self, offset: int, length: int) -> bytes:
        self.stream.seek(offset)
        return self.stream.read(length)

    def _hash(self, algorithm: str, start: int, end: int) -> bytes:
        hasher = hashlib.new(algorithm)
        for offset in range(start, end, _BUFFER):
            hasher.update(self._read(offset, min(_BUFFER, end - offset)))
        return hasher.digest()

    def _next_record(self, offset: int, stop: int) -> int:
        while offset < min(stop, self.size):
            marker_pos = self._read(offset, _CHUNK + len(self.marker) - 1).find(
                self.marker
            )
            if marker_pos >= 0 and self.parse(offset + marker_pos):
                return offset + marker_pos
            offset += _CHUNK if marker_pos < 0 else marker_pos + 1
        return self.size

    def _member(self, offset: int) -> tuple[int, bytes] | None:
        """Return the end offset and WARC header of the gzip member at ``offset``, or None if it is invalid."""
        decompressor = zlib.decompressobj(wbits=31)
        prefix = b""
        while not decompressor.eof:
            chunk = self._read(offset, _CHUNK)
            if not chunk:
                return None
            try:
                content = decompressor.decompress(chunk)
            except zlib.error:
                return None
            prefix += content[: max(0, _BUFFER - len(prefix))]
            offset += len(chunk)
        header = prefix.partition(_BLANK_LINE)[0]
        return (
            (offset - len(decompressor.unused_data), header)
            if header.startswith(_WARC_START)
            else None
        )

    def _plain(self, offset: int) -> tuple[int, bytes] | None:
        """Return the end offset and header of the uncompressed record at ``offset``, or None if it is invalid."""
        prefix = self._read(offset, _CHUNK)
        if not prefix.startswith(_WARC_START):
            return None
        header = (
            prefix if _BLANK_LINE in prefix else self._read(offset, _BUFFER)
        ).partition(_BLANK_LINE)[0]
        length = _get_header_field(header, b"Content-Length") or ""
        if not re.fullmatch("[0-9]{1,18}", length):
            return None
        start = offset + len(header) + len(_BLANK_LINE)
        end = start + int(length)
        if end > self.size or self._read(end, len(_BLANK_LINE)) != _BLANK_LINE:
            return None
        algorithm, _, expected = (
            (_get_header_field(header, b"WARC-Block-Digest") or "")
            .lower()
            .partition(":")
        )
        if algorithm in ("md5", "sha1", "sha256", "sha512"):
            actual = self._hash(algorithm, start, end)
            if expected.rstrip("=") not in (
                actual.hex(),
                base64.b32encode(actual).decode().lower().rstrip("="),
            ):
                return None
        return end + len(_BLANK_LINE), header
