"""Read and write web archives (WARC 1.1) with an index for random access.

Each record is a separate gzip member, and the index stores its file, offset, length, URL and
payload digest. Reads filter the index, sort the entries by position and coalesce nearby byte ranges
into a single request. Payloads are deduplicated, with duplicates stored as revisit records.
Archives written by a crawler are scanned once to build the index and then read the same way.

Executors open the archives with PyArrow, so they must be on a file system that PyArrow supports.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from turnout.common.skew import (
    broadcast_if_small,
    choose_num_partitions,
    skew_join,
    repartition_for_fan_out,
)
from turnout.common.storage import Folder, materialize
from turnout.llm.columns import sanitize_text

FILE_BYTES = 128 << 20
MAX_GAP_BYTES = 64 << 10
MAX_READ_BYTES = 8 << 20
UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=timezone.utc)

_INDEX_SCHEMA = (
    "page_id bigint, url string, record_type string, payload_digest string, "
    "file string, offset bigint, length bigint"
)
_RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, "
    "payload binary"
)
# The WARC profile URI for a revisit with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 4
_SCAN_BYTES = 16 << 10
_ENTRIES_PER_BATCH = 10_000
_PAGE_RECORD_ID = re.compile(r"<urn:page:\w+:(-?\d+)>")
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")


def _compute_digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _format_record_id(digest: str, page_id: int | None) -> str:
    return f"<urn:page:{digest}:{'' if page_id is None else page_id}>"


def _parse_page_id(record_id: str) -> int | None:
    match = _PAGE_RECORD_ID.fullmatch(record_id)
    return int(match[1]) if match else None


def _format_record(page: dict, digest: str, warc_date: str) -> bytes:
    """Serialize a page as a gzipped record. Revisits keep the HTTP header but omit the payload."""
    is_revisit = page["record_type"] == "revisit"
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(page["payload"])
    ) + (b"" if is_revisit else page["payload"])
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _format_record_id(digest, page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_URL_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _format_record_id(digest, page["original"])
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
    return (
        compressor.compress(header.encode() + _BLANK_LINE + block + _BLANK_LINE)
        + compressor.flush()
    )


def _parse_record(content: bytes) -> dict:
    """Parse a WARC record. The digest is read from the header for revisits, otherwise computed."""
    header, _, body = content.partition(_BLANK_LINE)
    lines = _FOLDED_LINE.sub(" ", header.decode(errors="replace")).split("\r\n")[1:]
    field_parts = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip() for name, _, value in field_parts}
    length = int(fields["content-length"])
    if body[length:].strip():
        raise ValueError(
            "a gzip member holds more than one record, so they cannot be read apart"
        )
    payload = body[:length]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]
    header_digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    return {
        "page_id": _parse_page_id(fields["warc-record-id"]),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": _parse_page_id(fields.get("warc-refers-to", "")),
        "payload_digest": (
            header_digest
            if fields["warc-type"] == "revisit"
            else _compute_digest(payload)
        ),
        "payload": payload,
    }


def _write_file(
    pages: Iterable[dict], uri: str, warc_date: str, file_bytes: int
) -> list[dict]:
    """Write pages to one file until it reaches ``file_bytes``, and return its index entries.

    The completed file is renamed using its content hash, so task retries leave no duplicate files.
    """
    content, index = bytearray(), []
    for page in pages:
        digest = _compute_digest(page["payload"])
        member = _format_record(page, digest, warc_date)
        entry = {name: page[name] for name in ("page_id", "url", "record_type")}
        index.append(
            entry | dict(payload_digest=digest, offset=len(content), length=len(member))
        )
        content += member
        if len(content) >= file_bytes:
            break
    if not index:
        return []
    partition_id = TaskContext.get().partitionId()
    file_name = (
        f"pages-{partition_id:05d}-{hashlib.sha1(content).hexdigest()[:16]}.warc.gz"
    )
    fs, archive_dir = FileSystem.from_uri(uri)
    fs.create_dir(archive_dir)
    temp_path = f"{archive_dir}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream:
        stream.write(content)
    fs.move(temp_path, f"{archive_dir}/{file_name}")
    return [entry | {"file": file_name} for entry in index]


def write_archives(
    pages: DataFrame,
    folder: Folder,
    min_dedup_bytes: int = 0,
    crawl_date: datetime = UNKNOWN_DATE,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write a record for each ``(page_id, url, html)`` row to a new folder and return the index.

    Identical payloads of at least ``min_dedup_bytes`` are deduplicated: rows with the smallest
    ``page_id`` (nulls last) become responses and the rest become revisits. The index is committed
    only after all files are written, and a folder that already has an index is rejected.

    Null ``html`` is treated as empty, and pages are never truncated. The index stores the exact
    URL; the header stores it percent-encoded, or ``about:blank`` if null or empty. Duplicate rows
    each get a record, other columns are ignored, and empty input produces an empty index.
    """
    payloads = pages.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = (
        payloads.where(F.length("payload") >= min_dedup_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
        .where(F.col("n") > 1)
        .drop("n")
    )
    is_revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(
        F.col("page_id")
    )
    records = skew_join(
        payloads, broadcast_if_small(originals), "content", "left"
    ).withColumn("record_type", F.when(is_revisit, "revisit").otherwise("response"))

    uri = (folder / "archives").uri()
    warc_date = crawl_date.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_pages = (page for batch in batches for page in batch.to_pylist())
        while index := _write_file(partition_pages, uri, warc_date, file_bytes):
            yield pa.RecordBatch.from_pylist(index, schema)

    return (folder / "index").write_table(
        records.drop("content").mapInArrow(write_partition, _INDEX_SCHEMA)
    )


def _iter_gzip_members(archive: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield ``(offset, length, content)`` per gzip member, holding one in memory at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or archive.read(_SCAN_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or archive.read(_SCAN_BYTES)):
                raise ValueError(f"the record at byte {offset} is cut off")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length


def _index_file(uri: str, file_name: str) -> Iterator[dict]:
    fs, archive_dir = FileSystem.from_uri(uri)
    with fs.open_input_stream(
        f"{archive_dir}/{file_name}", None, MAX_READ_BYTES
    ) as archive:
        try:
            for offset, length, content in _iter_gzip_members(archive):
                record = _parse_record(content)
                if record["record_type"] in ("response", "revisit"):
                    yield record | dict(
                        payload=None, file=file_name, offset=offset, length=length
                    )
        except (KeyError, ValueError, zlib.error) as error:
            raise ValueError(
                f"{file_name} is no readable archive: {error!r}"
            ) from error


def index_archives(folder: Folder) -> DataFrame:
    """Index the ``*.warc.gz`` files in the ``archives`` subfolder and return the index.

    Each file is streamed by one task. Responses and revisits are indexed with the URL from their
    header, and ``page_id`` is null unless :func:`write_archives` wrote them. Request and metadata
    records are skipped, an empty file produces no entries, and a corrupt file fails the job.
    """
    archives = folder / "archives"
    uri = archives.uri()
    schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_names = (name for batch in batches for name in batch["file"].to_pylist())
        entries = (entry for name in file_names for entry in _index_file(uri, name))
        while entry_batch := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(entry_batch, schema)

    listing = folder.spark.read.load(
        archives.path, "binaryFile", pathGlobFilter="*.warc.gz"
    )
    files = repartition_for_fan_out(
        listing.select(F.substring_index("path", "/", -1).alias("file"))
    )
    return (folder / "index").write_table(
        files.mapInArrow(index_partition, _INDEX_SCHEMA)
    )


def coalesce_ranges(
    entries: Iterable[dict],
    max_gap: int = MAX_GAP_BYTES,
    max_read: int = MAX_READ_BYTES,
) -> Iterator[tuple[int, int, list[dict]]]:
    """Merge one file's entries, sorted by offset, into ``(start, end, entries)`` read ranges."""
    start, end, group = 0, 0, []
    for entry in entries:
        entry_end = entry["offset"] + entry["length"]
        if group and (
            entry["offset"] - end > max_gap or entry_end > max(end, start + max_read)
        ):
            yield start, end, group
            group = []
        start = start if group else entry["offset"]
        end = entry_end
        group.append(entry)
    if group:
        yield start, end, group


def _fetch_records(entries: list[dict], uri: str, max_gap: int) -> Iterator[dict]:
    """Yield the record for each sorted index entry. Entry fields override record fields."""
    fs, archive_dir = FileSystem.from_uri(uri)
    for file_name, file_entries in groupby(entries, itemgetter("file")):
        if file_name is None:
            yield from (entry | {"payload": None} for entry in file_entries)
            continue
        with fs.open_input_file(f"{archive_dir}/{file_name}") as archive:
            for start, end, group in coalesce_ranges(file_entries, max_gap):
                data = archive.read_at(end - start, start)
                for entry in group:
                    relative_offset = entry["offset"] - start
                    member = data[relative_offset : relative_offset + entry["length"]]
                    record = _parse_record(zlib.decompress(member, _GZIP_WBITS))
                    if record["payload_digest"] != entry["payload_digest"]:
                        raise ValueError(
                            f"{file_name} lacks the indexed digest at {entry['offset']}"
                        )
                    yield record | entry


def _read_entries(entries: DataFrame, uri: str, max_gap: int) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records, buffered_bytes = [], 0
            for record in _fetch_records(batch.to_pylist(), uri, max_gap):
                records.append(record)
                buffered_bytes += len(record["payload"] or b"")
                if buffered_bytes >= MAX_READ_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(records, schema)

    # Salt with the row hash to spread a heavily revisited record across several partitions.
    range_keys = ["file", "offset", F.xxhash64(*entries.columns)]
    partitioned = entries.repartitionByRange(
        choose_num_partitions(entries.sparkSession), *range_keys
    )
    return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def read_index(folder: Folder) -> DataFrame:
    return (folder / "index").read_table()


def read_records(
    folder: Folder, predicate: Column | None = None, max_gap: int = MAX_GAP_BYTES
) -> DataFrame:
    """Read the records whose index rows match ``predicate``, or all records by default.

    Each record includes its full ``payload``. A revisit's payload is read from the response it
    ``refers_to``, even if that response is filtered out, and is null if the folder has no such
    response. Ranges at most ``max_gap`` bytes apart are coalesced into one read. A digest mismatch
    between a record and the index fails the job.
    """
    uri = (folder / "archives").uri()
    index = read_index(folder)
    location_cols = ["file", "offset", "length"]
    is_response = F.col("record_type") == "response"

    def read_by_type(type_filter: Column) -> DataFrame:
        selected = index.where(
            type_filter if predicate is None else type_filter & predicate
        )
        return _read_entries(
            selected.select("url", "payload_digest", *location_cols), uri, max_gap
        )

    revisits = materialize(read_by_type(~is_response).drop("payload"))
    responses = index.where(is_response).groupBy("payload_digest")
    locations = responses.agg(F.min(F.struct(*location_cols)).alias("place"))
    resolved_revisits = skew_join(revisits, locations, "payload_digest", "left")
    resolved_revisits = resolved_revisits.select(*revisits.columns, "place.*")
    return read_by_type(is_response).union(
        _read_entries(resolved_revisits, uri, max_gap)
    )
