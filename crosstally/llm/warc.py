"""Write, normalize and read web archive (WARC) files.

An archive gzipped as a single stream is not splittable, so one task must read it from the start.
Normalization decompresses it once and rewrites each record as its own gzip member, with a sidecar
offset index. The result is still a standard ``.warc.gz``, but supports parallel reads and seeks.

Tasks process one record at a time. They open archives through ``pyarrow.fs``, which supports shared
file systems, HDFS and object stores.
"""

import gzip
import json
import math
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from hashlib import sha256
from io import BytesIO
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from crosstally.llm.warc_records import build_warc_records
from crosstally.sources.files import Location
from crosstally.sources.publish import Publication
from crosstally.sources.scratch import create_scratch_folder

# Target number of compressed bytes read per task.
SPLIT_BYTES = 16 << 20

_RECORD_END = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 24
_BATCH_BYTES = 8 << 20
_MAX_TASKS = 100_000

_REPORT_SCHEMA = (
    "source STRING, archive STRING, records BIGINT, bytes BIGINT, error STRING"
)
_SIDECAR_SCHEMA = (
    "archive STRING, offset BIGINT, length BIGINT, type STRING, id STRING, uri STRING"
)
_RECORD_SCHEMA = "archive STRING, offset BIGINT, fields MAP<STRING, STRING>, head BINARY, payload BINARY"


class ArchiveStore:
    """Normalized archives and their sidecar indexes, published atomically to ``<folder>/archives``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._publication = Publication(Location(spark, folder), "archives")

    def report(self) -> DataFrame:
        """Return each ``source`` file's ``archive``, ``records``, ``bytes`` and ``error``, if any."""
        return self._publication.read("report")

    def index(self) -> DataFrame:
        """Read the sidecars: ``archive``, ``offset``, ``length``, ``type``, ``id`` and ``uri``."""
        reader = self._spark.read.schema(_SIDECAR_SCHEMA).option(
            "pathGlobFilter", "*.idx"
        )
        return reader.option("mode", "FAILFAST").json(self._publication.folder.path)

    def read(
        self, entries: DataFrame | None = None, split_bytes: int = SPLIT_BYTES
    ) -> DataFrame:
        """Read the records for the given ``index`` entries, or all records by default.

        ``fields`` is the WARC header with lowercase field names. The block of an HTTP record is
        split into ``head`` and ``payload``; any other block is returned whole as ``payload``.
        """
        entries = self.index() if entries is None else entries
        total_bytes = self.report().agg(F.sum("bytes")).first()[0] or 0
        num_partitions = max(
            math.ceil(total_bytes / split_bytes),
            self._spark.sparkContext.defaultParallelism,
        )
        # Use several offset buckets per task to reduce skew from hash partitioning.
        offset_bucket = floor(col("offset") / max(split_bytes // 256, 1))
        base_uri = self._publication.folder.address()
        return (
            entries.select("archive", "offset", "length")
            .repartition(min(num_partitions, _MAX_TASKS), "archive", offset_bucket)
            .sortWithinPartitions("archive", "offset")
            .mapInArrow(
                lambda batches: _fetch_records(base_uri, batches), _RECORD_SCHEMA
            )
        )


def normalize_archives(spark: SparkSession, sources: str, folder: str) -> ArchiveStore:
    """Write normalized copies of the gzipped archives in ``sources``, a folder or glob.

    Sources are not modified and may have any gzip member boundaries. For a corrupt or truncated
    source, the records before the error are kept and the error is reported. Reruns are idempotent.
    """
    publication = Publication(Location(spark, folder), "archives", sources)
    if not publication.is_published():
        _publish(spark, sources, publication)
    return ArchiveStore(spark, folder)


def archive_pages(
    pages: DataFrame, folder: str, captured_at: datetime, revisit_from: int = 0
) -> ArchiveStore:
    """Write the output of ``build_warc_records`` to a folder that has no archives yet.

    Empty input produces no records. Spark's text writer gzips each file as a single stream, so its
    output is staged and then normalized.
    """
    spark = pages.sparkSession
    publication = Publication(Location(spark, folder), "archives")
    if publication.folder.exists():
        raise FileExistsError(f"{folder} already holds archives")
    staging_dir = create_scratch_folder(spark)
    try:
        build_warc_records(pages, captured_at, revisit_from).write.text(
            f"{staging_dir.path}/records",
            compression="gzip",
            lineSep=_RECORD_END.decode(),
        )
        _publish(spark, f"{staging_dir.path}/records", publication)
    finally:
        staging_dir.remove()
    return ArchiveStore(spark, folder)


def _publish(spark: SparkSession, sources: str, publication: Publication) -> None:
    files = spark.read.format("binaryFile").load(sources).select("path")
    num_partitions = min(max(files.count(), 1), _MAX_TASKS)
    with publication.draft() as draft:
        base_uri = draft.folder.address()

        def rewrite_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for source in batch["path"].to_pylist():
                    yield _rewrite_archive(source, base_uri)

        partitioned_files = files.repartitionByRange(num_partitions, "path")
        draft.write(
            "report", partitioned_files.mapInArrow(rewrite_partition, _REPORT_SCHEMA)
        )


def _rewrite_archive(source: str, base_uri: str) -> pa.RecordBatch:
    archive = f"{sha256(source.encode()).hexdigest()[:24]}.warc.gz"
    num_records, offset, error = 0, 0, None
    fs, path = _resolve_filesystem(source)
    with (
        fs.open_input_stream(path, compression=None) as source_file,
        _atomic_write(f"{base_uri}/{archive}.idx") as index_file,
        _atomic_write(f"{base_uri}/{archive}") as archive_file,
    ):
        stream = gzip.GzipFile(fileobj=source_file, mode="rb")
        try:
            while record := _read_next_record(stream):
                header, fields, block = record
                member = gzip.compress(
                    header + block + _RECORD_END, compresslevel=6, mtime=0
                )
                entry = {
                    "archive": archive,
                    "offset": offset,
                    "length": len(member),
                    "type": fields.get("warc-type"),
                    "id": fields.get("warc-record-id"),
                    "uri": fields.get("warc-target-uri"),
                }
                archive_file.write(member)
                index_file.write(f"{json.dumps(entry)}\n".encode())
                num_records, offset = num_records + 1, offset + len(member)
        except (gzip.BadGzipFile, zlib.error, EOFError, ValueError) as exc:
            error = str(exc)
    row = {
        "source": [source],
        "archive": [archive],
        "records": [num_records],
        "bytes": [offset],
    }
    return pa.record_batch(row | {"error": pa.array([error], pa.string())})


def _read_next_record(stream: BinaryIO) -> tuple[bytes, dict[str, str], bytes] | None:
    """Return the next record's raw header, parsed fields and block, or ``None`` at end of stream.

    Only ``Content-Length`` determines where a block ends.
    """
    while (header := stream.readline(_MAX_HEADER_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not header:
        return None
    if not header.startswith(b"WARC/"):
        raise ValueError("a record does not begin with a WARC version")
    header, fields = bytearray(header), {}
    while (line := stream.readline(_MAX_HEADER_BYTES)) not in (b"\r\n", b"\n"):
        header += line
        if not line or len(header) > _MAX_HEADER_BYTES:
            raise ValueError("a header does not end")
        name, _, value = line.partition(b":")
        fields[name.decode(errors="replace").lower()] = value.strip().decode(
            errors="replace"
        )
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record has no Content-Length")
    block = bytearray()
    length = int(fields["content-length"])
    while len(block) < length:
        if not (chunk := stream.read(min(length - len(block), _BATCH_BYTES))):
            raise ValueError("a block is cut off")
        block += chunk
    return bytes(header + line), fields, bytes(block)


def _fetch_records(
    base_uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "archive": pa.string(),
            "offset": pa.int64(),
            "fields": pa.map_(pa.string(), pa.string()),
            "head": pa.binary(),
            "payload": pa.binary(),
        }
    )
    fs, folder = _resolve_filesystem(base_uri)
    records, buffered_bytes = [], 0
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for archive, archive_entries in groupby(entries, itemgetter("archive")):
        with fs.open_input_file(f"{folder}/{archive}") as archive_file:
            for entry in archive_entries:
                content = gzip.decompress(
                    archive_file.read_at(entry["length"], entry["offset"])
                )
                _, fields, payload = _read_next_record(BytesIO(content))
                http_header = None
                if fields.get("content-type", "").startswith("application/http"):
                    http_header, _, payload = payload.partition(b"\r\n\r\n")
                records.append(
                    entry | {"fields": fields, "head": http_header, "payload": payload}
                )
                buffered_bytes += len(content)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)


@contextmanager
def _atomic_write(address: str) -> Iterator[pa.NativeFile]:
    """Write to a temp file and rename on success, so a failed task leaves no partial target file."""
    fs, path = _resolve_filesystem(address)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/_attempt-{uuid4().hex}"
    fs.create_dir(folder)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def _resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(address, safe="/:@").replace("s3a://", "s3://", 1))
