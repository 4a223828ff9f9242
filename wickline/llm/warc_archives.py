"""Convert WARC archives to a seekable format and read records through an index.

An archive compressed as a single gzip stream is not splittable: one task must read it from the
start. Normalisation decompresses it once and rewrites each record as a separate gzip member, with
a sidecar index of byte offsets. This gives every task random access to any record.

Tasks access files through PyArrow, so archives must be on a mounted file system, HDFS, S3 or GCS.
"""

import gzip
import hashlib
import io
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.warc_records import RECORD_END
from wickline.sources.folders import checkpoint, qualify_path

INDEX_SUFFIX = ".idx.jsonl"

# Column name -> WARC header field. These are stored in the index and returned by `read_records`.
_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "stated_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_HEADER_SCHEMA = ", ".join(f"{name} string" for name in _HEADER_FIELDS)
_INDEX_SCHEMA = f"archive string, offset bigint, length bigint, plain_offset bigint, {_HEADER_SCHEMA}"
_REPORT_SCHEMA = "source string, archive string, records bigint, error string"

_GZIP_WBITS = 31
_COPY_CHUNK_BYTES = 1 << 20
_MAX_HEADER_BYTES = 16 << 20
_DECOMPRESS_CHUNK_BYTES = 4 << 20


class CorruptArchiveError(ValueError):
    """Raised when the next WARC record in a stream is malformed or truncated."""


def normalise_archives(
    spark: SparkSession, source: str, target: str, compression_level: int = 4
) -> DataFrame:
    """Rewrite each `*.gz` archive in `source` to `target` with per-record gzip and an index.

    Record bytes are preserved, and multi-member input archives are also supported. Each task
    buffers one compressed record at a time. Files are renamed into place only when complete, so a
    failed or retried task never publishes a partial archive.

    Returns one row per archive with its record count. A corrupt archive keeps the records before
    the corruption and reports an `error`; an empty one produces an empty archive and index. Headers
    over 16 MB are treated as corrupt, while payloads have no size limit.
    """
    target_dir = qualify_path(spark, target)
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source)
    )

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                archive, record_count, error = _normalise_archive(
                    path, target_dir, compression_level
                )
                report = {
                    "source": [path],
                    "archive": [archive],
                    "records": [record_count],
                }
                yield pa.record_batch(
                    report | {"error": pa.array([error], pa.string())}
                )

    return checkpoint(
        files_df.select("path").mapInArrow(normalise_partition, _REPORT_SCHEMA)
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read all sidecar indexes in a folder. Filter the result to fetch a subset of records."""
    index_df = spark.read.schema(_INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    return index_df.withColumn(
        "archive", F.concat(F.lit(f"{qualify_path(spark, folder)}/"), "archive")
    )


def read_records(index_df: DataFrame) -> DataFrame:
    """Fetch each indexed record's main header fields and `payload`, stripping HTTP headers.

    Consecutive entries in an archive are fetched in a single read. No shuffle is required.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for archive, archive_entries in groupby(
            entries, lambda entry: entry["archive"]
        ):
            file_system, path = _resolve_uri(archive)
            with file_system.open_input_file(path) as file:
                for _, chunk in groupby(
                    archive_entries,
                    lambda e: e["plain_offset"] // _DECOMPRESS_CHUNK_BYTES,
                ):
                    yield _fetch_records(
                        file, [(e["offset"], e["offset"] + e["length"]) for e in chunk]
                    )

    locations_df = index_df.select("archive", "offset", "length", "plain_offset")
    return locations_df.mapInArrow(fetch_partition, f"{_HEADER_SCHEMA}, payload binary")


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Populate `columns` of each revisit record from the original record it references.

    The values are null if the original is missing. The input is checkpointed, so reduce payloads
    to the data you need first.
    """
    checkpointed_df = checkpoint(records_df)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals_by_id = checkpointed_df.where(~is_revisit).groupBy(
        F.col("record_id").alias("refers_to")
    )
    lookup_df = checkpoint(
        originals_by_id.agg(*(F.min(name).alias(name) for name in columns))
    )
    resolved_df = (
        checkpointed_df.where(is_revisit)
        .drop(*columns)
        .join(lookup_df, "refers_to", "left")
    )
    return checkpointed_df.where(~is_revisit).unionByName(resolved_df)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


@contextmanager
def _open_atomic_output(uri: str) -> Iterator[pa.NativeFile]:
    """Open a hidden temporary file unique to this attempt, and rename it to `uri` on success."""
    file_system, path = _resolve_uri(uri)
    folder = posixpath.dirname(path)
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path, None, _COPY_CHUNK_BYTES) as stream:
        yield stream
    file_system.move(temp_path, path)


def _normalise_archive(
    source: str, target_dir: str, level: int
) -> tuple[str, int, str | None]:
    file_system, path = _resolve_uri(source)
    stem = posixpath.basename(path).partition(".")[0]
    name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:12]}.warc.gz"
    record_count = 0
    offset = 0
    uncompressed_offset = 0
    error = None
    with (
        file_system.open_input_stream(path, None, _COPY_CHUNK_BYTES) as compressed,
        _open_atomic_output(f"{target_dir}/{name}{INDEX_SUFFIX}") as index,
        _open_atomic_output(f"{target_dir}/{name}") as archive,
    ):
        try:
            for fields, member, size in _iter_gzip_members(
                gzip.GzipFile(fileobj=compressed), level
            ):
                entry = {"archive": name, "offset": offset, "length": len(member)}
                entry |= {"plain_offset": uncompressed_offset, **_columns(fields)}
                archive.write(member)
                index.write(json.dumps(entry).encode() + b"\n")
                record_count += 1
                offset += len(member)
                uncompressed_offset += size
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            error = str(exc)
    return f"{target_dir}/{name}", record_count, error


def _iter_gzip_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes, int]]:
    """Yield (header fields, gzip member, uncompressed size) for each record."""
    terminator = RECORD_END.encode()
    while header := _read_header(stream):
        fields = _parse_header(header)
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        parts = [compressor.compress(header)]
        remaining = int(fields["content-length"])
        while remaining and (chunk := stream.read(min(remaining, _COPY_CHUNK_BYTES))):
            parts.append(compressor.compress(chunk))
            remaining -= len(chunk)
        if stream.read(len(terminator)) != terminator:
            raise CorruptArchiveError("A record does not end where its length says")
        member = b"".join((*parts, compressor.compress(terminator), compressor.flush()))
        yield fields, member, len(header) + int(fields["content-length"]) + len(
            terminator
        )


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record's header, including its trailing blank line, or empty bytes at EOF."""
    header = bytearray()
    while line := stream.readline(_MAX_HEADER_BYTES - len(header)):
        is_blank = line in (b"\r\n", b"\n")
        if header or not is_blank:
            header += line
            if not header.startswith(b"WARC/"):
                raise CorruptArchiveError("A record does not start with a WARC version")
            if is_blank:
                return bytes(header)
    if header:
        raise CorruptArchiveError("The header of a record does not end")
    return b""


def _parse_header(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":") for line in header.decode(errors="replace").split("\n")[1:]
    )
    fields = {name.lower(): value.strip(" \t\r") for name, _, value in lines}
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("A record states no length")
    return fields


def _columns(fields: dict[str, str]) -> dict[str, str | None]:
    return {column: fields.get(name) for column, name in _HEADER_FIELDS.items()}


def _fetch_records(
    file: pa.NativeFile, byte_ranges: list[tuple[int, int]]
) -> pa.RecordBatch:
    read_start = min(byte_ranges)[0]
    read_end = max(byte_ranges)[1]
    compressed = memoryview(file.read_at(read_end - read_start, read_start))
    rows = []
    for start, stop in byte_ranges:
        record = io.BytesIO(
            zlib.decompress(
                compressed[start - read_start : stop - read_start], _GZIP_WBITS
            )
        )
        fields = _parse_header(_read_header(record))
        payload = record.read(int(fields["content-length"]))
        if fields.get("content-type", "").startswith("application/http"):
            payload = payload.partition(RECORD_END.encode())[2]
        rows.append(_columns(fields) | {"payload": payload})
    schema = pa.schema(
        dict.fromkeys(_HEADER_FIELDS, pa.string()) | {"payload": pa.binary()}
    )
    return pa.RecordBatch.from_pylist(rows, schema)
