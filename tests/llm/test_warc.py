from __future__ import annotations

import base64
import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, collect_rows
from tests.llm import corpus
from turnout.llm import queries, sql, warc

PAGES_SCHEMA = "page_id bigint, url string, html string"

# Synthetic pages, including a URL and a body that attempt WARC header injection.
ROWS = [
    *((n, f"https://example.org/{n}", "<p>the same</p>") for n in range(40, 10, -1)),
    *(
        (100 + n, "https://example.org/é ü", text)
        for n, text in enumerate(corpus.EDGE_CASE_TEXTS)
    ),
    (-5, "https://example.org/\r\nWARC-Type: revisit", "a\r\n\r\nWARC/1.1\r\n\r\n"),
    (7, None, corpus.generate_text(1, 200_000)),
    (8, "", "twice"),
    (8, "", "twice"),
    (None, None, "twice"),
    (None, None, "no id"),
]


def expected_records(rows: list[tuple], revisit_from_bytes: int = 0) -> list[tuple]:
    records = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        matching_ids = {row[0] for row in rows if (row[2] or "") == (html or "")} - {
            None
        }
        canonical_id = (
            min(matching_ids)
            if matching_ids and len(payload) >= revisit_from_bytes
            else page_id
        )
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        records.append((page_id, url, *type_and_ref, digest, payload))
    return records


@pytest.mark.parametrize("revisit_from_bytes", [0, 6])
def test_round_trip_preserves_all_pages(frame, folder, revisit_from_bytes):
    pages_df = corpus.with_conflicting_columns(frame(ROWS, PAGES_SCHEMA)).withColumn(
        "payload", F.lit(1)
    )
    warc.write_archives(pages_df, folder / "a b", revisit_from_bytes, file_bytes=1000)
    records_df = warc.read_records(folder / "a b")
    assert_same_rows(records_df, expected_records(ROWS, revisit_from_bytes))


def test_index_ranges_cover_files_exactly_and_hold_valid_records(frame, folder):
    index = (
        warc.write_archives(frame(ROWS, PAGES_SCHEMA), folder)
        .orderBy("file", "offset")
        .collect()
    )
    files = {
        path.name: path.read_bytes() for path in Path(folder.path, "archives").iterdir()
    }
    members = {name: [] for name in files}
    for entry in index:
        members[entry.file].append(files[entry.file][entry.offset :][: entry.length])
        header, _, block = gzip.decompress(members[entry.file][-1]).partition(
            b"\r\n\r\n"
        )
        version, *lines = header.decode("ascii").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, len(fields)) == ("WARC/1.1", len(lines))
        assert fields["WARC-Type"] == entry.record_type
        assert fields["WARC-Payload-Digest"] == f"sha1:{entry.payload_digest}"
        assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    assert {name: b"".join(parts) for name, parts in members.items()} == files
    assert (
        sum(gzip.decompress(content).count(b"the same") for content in files.values())
        == 1
    )


def test_revisit_resolves_payload_from_filtered_out_response(frame, folder):
    warc.write_archives(frame(ROWS, PAGES_SCHEMA), folder)
    filtered_df = warc.read_records(folder, F.col("page_id").isin(-5, 20), max_gap=0)
    assert_same_rows(
        filtered_df, [row for row in expected_records(ROWS) if row[0] in (-5, 20)]
    )


def make_warc_record(record_type: str, block: bytes, *fields: str) -> bytes:
    """Build a synthetic WARC record as a third-party tool might write it."""
    lines = [
        "WARC/1.0",
        f"warc-type:{record_type}",
        "WARC-Record-ID: <urn:uuid:7>",
        *fields,
    ]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}"])
    return b"%s\r\n\r\n%s\r\n\r\n" % (header.encode(), block)


def write_archive_file(folder, name: str, content: bytes) -> None:
    Path(folder.path, "archives").mkdir(parents=True, exist_ok=True)
    Path(folder.path, "archives", name).write_bytes(content)


def test_rebuilt_index_matches_written_index(frame, folder):
    index_df = warc.write_archives(
        frame(ROWS, PAGES_SCHEMA), folder / "first", file_bytes=1000
    )
    for path in Path(folder.path, "first", "archives").iterdir():
        write_archive_file(folder / "copy", path.name, path.read_bytes())
    assert_same_rows(
        warc.index_archives(folder / "copy").drop("url"),
        collect_rows(index_df.drop("url")),
    )


def test_indexes_and_reads_third_party_archives(folder):
    def compute_digest(payload: bytes) -> str:
        return base64.b32encode(hashlib.sha1(payload).digest()).decode()

    content_type = "Content-Type: application/http"
    http_header = b"HTTP/1.1 200 OK\r\n\r\n"
    records = [
        make_warc_record("warcinfo", b"software: none"),
        make_warc_record(
            "request", b"GET / HTTP/1.1\r\n\r\n", content_type, "WARC-Target-URI: a"
        ),
        make_warc_record(
            "response",
            http_header + b"\xffpage",
            content_type,
            "WARC-Target-URI:\r\n a",
        ),
        make_warc_record(
            "response", b"127.0.0.1", "Content-Type: text/dns", "WARC-Target-URI: dns:a"
        ),
        *(
            make_warc_record(
                "revisit",
                http_header,
                content_type,
                f"WARC-Payload-Digest: sha1:{compute_digest(payload)}",
            )
            for payload in (b"\xffpage", b"in another crawl")
        ),
    ]
    write_archive_file(
        folder, "a crawl 100%.warc.gz", b"".join(map(gzip.compress, records))
    )
    write_archive_file(folder, "empty.warc.gz", b"")
    write_archive_file(folder, "notes.txt", b"no archive")
    warc.index_archives(folder)
    assert_same_rows(
        warc.read_records(folder),
        [
            (None, "a", "response", None, compute_digest(b"\xffpage"), b"\xffpage"),
            (
                None,
                "dns:a",
                "response",
                None,
                compute_digest(b"127.0.0.1"),
                b"127.0.0.1",
            ),
            (None, None, "revisit", None, compute_digest(b"\xffpage"), b"\xffpage"),
            (None, None, "revisit", None, compute_digest(b"in another crawl"), None),
        ],
    )


@pytest.mark.parametrize(
    "n_records, end, fault", [(1, -9, "cut off"), (2, None, "more than one")]
)
def test_indexing_error_includes_archive_name(folder, n_records, end, fault):
    # Deliberately write a malformed archive.
    write_archive_file(
        folder,
        "bad.warc.gz",
        gzip.compress(make_warc_record("response", b"page") * n_records)[:end],
    )
    with pytest.raises(PythonException, match=f"bad.warc.gz.*{fault}"):
        warc.index_archives(folder)
    assert not (folder / "index").exists()


def test_coalesces_nearby_byte_ranges():
    ranges = [
        (0, 10),
        (10, 5),
        (10, 5),
        (18, 2),
        (24, 6),
        (30, 500),
        (30, 500),
        (530, 1),
    ]
    entries = [{"offset": offset, "length": length} for offset, length in ranges]
    reads = warc.coalesce_ranges(entries, max_gap=3, max_read=100)
    actual = [(start, end, len(covered)) for start, end, covered in reads]
    assert actual == [(0, 20, 4), (24, 30, 1), (30, 530, 2), (530, 531, 1)]


def test_read_fails_on_payload_digest_mismatch(frame, folder):
    warc.write_archives(
        frame([(1, "u", corpus.generate_text(1, 50))], PAGES_SCHEMA), folder
    )
    (path,) = Path(folder.path, "archives").iterdir()
    # Deliberately corrupt the archive by truncating the payload.
    path.write_bytes(gzip.compress(gzip.decompress(path.read_bytes())[:-100]))
    with pytest.raises(PythonException, match="indexed digest"):
        warc.read_records(folder).collect()


def test_empty_input_writes_empty_archive_and_rejects_overwrite(frame, folder):
    warc.write_archives(frame([], PAGES_SCHEMA), folder)
    assert collect_rows(warc.read_records(folder)) == []
    with pytest.raises(FileExistsError):
        warc.write_archives(frame(ROWS, PAGES_SCHEMA), folder)


def test_job_matches_reference_sql(spark, sample_dir):
    pages_df = queries.archived_pages(spark, sample_dir)
    corpus.assert_matches_sql(pages_df, sample_dir, "pages", sql.ARCHIVED_PAGES)
