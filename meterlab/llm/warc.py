"""Write WARC archives, recompress them with one gzip member per record, and read them by index.

An archive compressed as a single gzip stream is not splittable. ``normalise_archives`` decompresses it once and
recompresses each record as a separate member, with a sidecar index of member offsets. This allows random access
to records and lets multiple tasks read one archive in parallel.

Tasks stream files through ``pyarrow.fs`` and buffer only a few records at a time. Each task attempt writes to a
unique path and renames the file on completion. The returned manifest is checkpointed and lists only the output of
attempts that Spark accepted. Always read archives through the manifest, as task retries may leave duplicate files.
"""

from __future__ import annotations

import base64
import contextlib
import gzip
import hashlib
import io
import itertools
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    make_valid_utf8,
    posexplode,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlab.llm.texts import rebatch_by_size
from meterlab.runtime import (
    checkpoint_and_release,
    ensure_checkpoint_dir,
    make_scratch_path,
    resolve_filesystem,
    spread,
    get_task_count,
)

BUFFER_BYTES = 1 << 20
RECORD_END = b"\r\n\r\n"
# The WARC 1.1 revisit profile for duplicate payloads.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MANIFEST_SCHEMA = "source string, path string, index_path string, n_records bigint, splits array<bigint>, error string"
RECORD_SCHEMA = (
    "path string, offset bigint, record_type string, record_id string, url string, page_id bigint, refers_to bigint, "
    "payload_digest string, payload_bytes bigint, payload binary"
)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives, read them back by index, and return each record's metadata."""
    scratch_dir = make_scratch_path(spark, "warc")
    archives = write_archives(
        spread(spark.read.parquet(f"{data_dir}/pages.parquet")),
        f"{scratch_dir}/written",
    )
    records = read_archives(normalise_archives(archives, f"{scratch_dir}/indexed"))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write each (``page_id``, ``url``, ``html``) row to single-stream gzip archives; return each archive's ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` gets a response record,
    and the others get revisit records that reference it and omit the payload. All rows tied for the smallest id
    are responses, and null ids sort last. Null html and url values are treated as empty. Other columns are
    ignored, and empty input produces no archives. The writer rolls over to a new archive after ``archive_bytes``
    of uncompressed records. A page is never split across records, even if it exceeds that limit.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    ensure_checkpoint_dir(pages.sparkSession)
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(coalesce("url", lit(""))).alias("url"),
        payload.alias("payload"),
        # Deduplicate on SHA-256 because SHA-1 has known collisions.
        unhex(sha2(payload, 256)).alias("content"),
    )
    # Checkpoint so both join inputs are plain shuffles, letting Spark split partitions skewed by a hot payload.
    duplicate_payloads = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("first_id"), count("*").alias("copies"))
        .where(col("copies") > 1)
        .drop("copies")
        .checkpoint()
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_iter = (
            page
            for batch in rebatch_by_size(batches, columns=["payload"])
            for page in batch.to_pylist()
        )
        for first_page in page_iter:
            path = f"{output_dir}/{uuid.uuid4().hex}.warc.gz"
            with _open_atomic_output(path) as file, gzip.GzipFile(
                "", "wb", 1, file, mtime=0
            ) as archive:
                for page in itertools.chain([first_page], page_iter):
                    archive.write(_format_record(date=date, **page))
                    if archive.tell() >= archive_bytes:
                        break
            yield pa.record_batch({"path": [path]})

    return checkpoint_and_release(
        hashed_pages.join(duplicate_payloads, "content", "left").mapInArrow(
            write_partition, "path string"
        )
    )


def normalise_archives(
    archives: DataFrame, output_dir: str, level: int = 3, split_bytes: int = 32 << 20
) -> DataFrame:
    """Rewrite the archive at each ``path`` with one gzip member per record; return a ``MANIFEST_SCHEMA`` manifest.

    Records are preserved byte for byte. Input may be single-member gzip, multi-member gzip or uncompressed. Each
    output has a sidecar index with one JSON line per record: ``offset``, ``length``, ``type``, ``id`` and ``url``.
    ``splits`` holds the index offsets where a reader can start, roughly one per ``split_bytes`` of archive data.
    For a corrupt archive, records before the corruption are kept and ``error`` is set. Null paths are skipped,
    paths are deduplicated, and other columns are ignored.
    """
    ensure_checkpoint_dir(archives.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(MANIFEST_SCHEMA))

    def normalise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source_path in batch["path"].to_pylist():
                manifest_entry = _normalise_archive(
                    source_path,
                    f"{output_dir}/{uuid.uuid4().hex}.warc.gz",
                    level,
                    split_bytes,
                )
                yield pa.RecordBatch.from_pylist([manifest_entry], schema)

    paths = (
        archives.select("path")
        .dropna()
        .distinct()
        .repartition(get_task_count(archives.sparkSession))
    )
    return paths.mapInArrow(normalise_partition, MANIFEST_SCHEMA).checkpoint()


def read_archives(manifest: DataFrame, allow_damaged: bool = False) -> DataFrame:
    """Read normalised archives by index into ``RECORD_SCHEMA`` rows, distributing the splits across tasks.

    The payload is a record's content block without its HTTP headers. ``payload_digest`` (base32 SHA-1) and
    ``payload_bytes`` are computed from it; for revisits, they come from the headers and describe the original.
    Missing fields are null. Raise ``ValueError`` if the manifest has errors, unless ``allow_damaged`` is set.
    """
    damaged_entry = (
        None if allow_damaged else manifest.where(col("error").isNotNull()).first()
    )
    if damaged_entry:
        raise ValueError(f"{damaged_entry.source} is damaged: {damaged_entry.error}")
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            with _open_input(split["index_path"]) as index, _open_input(
                split["path"]
            ) as archive:
                index.seek(split["start"])
                records, buffered_bytes = [], 0
                while index.tell() < split["end"]:
                    index_entry = json.loads(index.readline())
                    archive.seek(index_entry["offset"])
                    fields = _parse_record_fields(archive.read(index_entry["length"]))
                    records.append(
                        {
                            "path": split["path"],
                            "offset": index_entry["offset"],
                            **fields,
                        }
                    )
                    buffered_bytes += index_entry["length"] + len(fields["payload"])
                    if buffered_bytes >= 4 * BUFFER_BYTES:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, buffered_bytes = [], 0
                yield pa.RecordBatch.from_pylist(records, schema)

    splits = (
        manifest.select(
            "path",
            "index_path",
            "splits",
            posexplode("splits").alias("number", "start"),
        )
        .select(
            "path", "index_path", "start", get("splits", col("number") + 1).alias("end")
        )
        .where(col("start") < col("end"))
    )
    return splits.repartition(get_task_count(manifest.sparkSession)).mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def _normalise_archive(
    source_path: str, output_path: str, level: int, split_bytes: int
) -> dict:
    manifest_entry = {
        "source": source_path,
        "path": output_path,
        "index_path": f"{output_path}.idx",
        "n_records": 0,
        "splits": [0],
    }
    with _open_input(source_path) as file, _open_atomic_output(
        manifest_entry["index_path"]
    ) as index, _open_atomic_output(output_path) as archive:
        stream = (
            gzip.GzipFile(fileobj=file, mode="rb")
            if file.peek(2).startswith(b"\x1f\x8b")
            else file
        )
        offset = split_start = 0
        try:
            for raw_header, headers, block in _iter_records(stream):
                if offset - split_start >= split_bytes:
                    manifest_entry["splits"].append(index.tell())
                    split_start = offset
                length = archive.write(
                    zlib.compress(raw_header + block + RECORD_END, level, wbits=31)
                )
                header_names = {
                    "type": "warc-type",
                    "id": "warc-record-id",
                    "url": "warc-target-uri",
                }
                index_entry = {"offset": offset, "length": length} | {
                    key: headers.get(name) for key, name in header_names.items()
                }
                index.write(json.dumps(index_entry).encode() + b"\n")
                offset += length
                manifest_entry["n_records"] += 1
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            manifest_entry["error"] = str(error)
        manifest_entry["splits"].append(index.tell())
    return manifest_entry


def _iter_records(stream: BinaryIO) -> Iterator[tuple[bytes, dict[str, str], bytes]]:
    """Yield each record's raw header, parsed headers keyed by lowercase name, and content block."""
    while line := stream.readline(BUFFER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("Expected the start of a record.")
        header_lines, headers = [line], {}
        while (line := stream.readline()).strip():
            header_lines.append(line)
            name, _, value = line.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip()
        length = _number(headers.get("content-length"))
        if length is None or length < 0:
            raise ValueError("A record has no valid Content-Length.")
        block = bytearray()
        while len(block) < length:
            if not (chunk := stream.read(min(BUFFER_BYTES, length - len(block)))):
                raise ValueError("The last record is cut short.")
            block += chunk
        yield b"".join(header_lines) + line, headers, bytes(block)


def _format_record(
    page_id: int | None,
    url: str,
    payload: bytes,
    content: bytes,
    first_id: int | None,
    date: str,
) -> bytes:
    def make_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{target_page_id}:{content.hex()}').urn}>"

    is_revisit = first_id not in (None, page_id)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = block.encode() + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), url
        ),
        "WARC-Payload-Digest": f"sha1:{_sha1_base32(payload)}",
        "WARC-Page-ID": page_id,
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(first_id) if is_revisit else None,
        "WARC-Refers-To-Page-ID": first_id if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{header_text}\r\n".encode() + block + RECORD_END


def _parse_record_fields(gzip_member: bytes) -> dict:
    _, headers, payload = next(
        _iter_records(io.BytesIO(zlib.decompress(gzip_member, wbits=31)))
    )
    http_headers = b""
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = payload.partition(b"\r\n\r\n")
    digest = _sha1_base32(payload)
    payload_bytes = len(payload)
    if headers.get("warc-type") == "revisit":
        length_match = re.search(rb"(?im)^content-length: *(\d+)", http_headers)
        digest = headers.get("warc-payload-digest", "").rpartition(":")[2] or None
        payload_bytes = _number(length_match and length_match[1].decode())
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "page_id": _number(headers.get("warc-page-id")),
        "refers_to": _number(headers.get("warc-refers-to-page-id")),
        "payload_digest": digest,
        "payload_bytes": payload_bytes,
        "payload": payload,
    }


def _sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _number(text: str | None) -> int | None:
    return (
        int(text)
        if text
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(2**63) <= int(text) < 2**63
        else None
    )


def _open_input(uri: str) -> io.BufferedReader:
    filesystem, path = resolve_filesystem(uri)
    return io.BufferedReader(filesystem.open_input_file(path), BUFFER_BYTES)


@contextlib.contextmanager
def _open_atomic_output(uri: str) -> Iterator[BinaryIO]:
    """Open a temporary file for writing and rename it to ``uri`` on success."""
    filesystem, path = resolve_filesystem(uri)
    parent_dir, _, filename = path.rpartition("/")
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        f"{parent_dir}/_{filename}", compression=None, buffer_size=BUFFER_BYTES
    ) as file:
        yield file
    filesystem.move(f"{parent_dir}/_{filename}", path)
