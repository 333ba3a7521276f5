import base64
import gzip
import hashlib
import io
import tracemalloc
import zlib

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from ludomart.llm import sql, warc, warc_files
from tests.llm.corpora import with_clashing_columns
from tests.support import assert_rows_equal, to_row_tuples

# All pages and archives in these tests, including the malformed ones, are synthetic.
LARGE_PAYLOAD = "<p>ü</p>\r\n\r\nWARC/1.1\r\n" * 3000
PAGES = [
    *[
        (page_id, f"http://example.com/{page_id}", LARGE_PAYLOAD)
        for page_id in (7, 3, 3, None, 9)
    ],
    *[(20 + i, None, "é" * 50) for i in range(2)],
    *[(30 + i, "", "x" * 99) for i in range(2)],
    *[(40, "http://example.com/a b\r\nWARC-Type: revisit", None)] * 2,
    (None, None, ""),
]
RESULT_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def make_warc_record(payload: bytes, *fields: str) -> bytes:
    header = "\r\n".join(["WARC/1.0", f"content-length: {len(payload)}", *fields])
    return header.encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def parse_archive(archive: bytes, chunk_bytes: int = 4) -> list[dict]:
    return list(warc_files.parse(io.BufferedReader(io.BytesIO(archive)), chunk_bytes))


@pytest.fixture(scope="module")
def pages():
    return pa.table(dict(zip(["page_id", "url", "html"], zip(*PAGES))))


@pytest.fixture(scope="module")
def folder(spark, pages, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web archives")
    chunks = warc.page_chunks(
        with_clashing_columns(spark.createDataFrame(pages)), chunk_bytes=999
    )
    warc.write_archives(chunks, str(archive_dir), in_order=True)
    return archive_dir


def test_edge_case_page_round_trip_matches_reference_sql(spark, pages, folder):
    index = warc.record_index(warc.read_archives(spark, str(folder))).toArrow()
    with duckdb.connect() as conn:
        conn.register("pages", pages)
        expected = conn.sql(sql.ARCHIVED_PAGES).to_arrow_table()
    assert_rows_equal(to_row_tuples(index, RESULT_COLUMNS), to_row_tuples(expected))
    assert sorted(index["refers_to"].drop_null().to_pylist()) == [3, 3, 3, 3, 20]
    assert len(index["record_id"].unique()) == len(PAGES)


def test_chunks_have_running_digest_and_reassemble_into_payload(spark, folder):
    chunks = warc.read_archives(spark, str(folder), chunk_bytes=10_000)
    predicate = "headers['WARC-Page-ID'] = '3' AND headers['WARC-Type'] = 'response'"
    payload = b""
    for i, chunk in enumerate(
        chunks.filter(predicate).orderBy("chunk_number").collect()
    ):
        payload += chunk.data
        assert (chunk.chunk_number, chunk.bytes_so_far) == (i, len(payload))
        assert chunk.digest_so_far == hashlib.sha256(payload).hexdigest()
        assert len(chunk.data) <= 10_000 and chunk.is_last == (
            payload == LARGE_PAYLOAD.encode()
        )
    assert payload == LARGE_PAYLOAD.encode()


def test_each_record_is_a_separate_gzip_member(folder):
    members = []
    for remaining in (path.read_bytes() for path in folder.iterdir()):
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert len(members) == len(PAGES)
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )


def test_shuffled_chunks_can_be_archived_again(spark, folder, tmp_path):
    chunks = warc.read_archives(spark, str(folder), chunk_bytes=500)
    warc.write_archives(chunks.repartition(5), str(tmp_path))
    rewritten_index = warc.record_index(warc.read_archives(spark, str(tmp_path)))
    assert_rows_equal(
        rewritten_index.drop("archive"), warc.record_index(chunks).drop("archive")
    )


def test_write_raises_on_missing_chunk_or_non_empty_directory(spark, folder, tmp_path):
    chunks = warc.read_archives(spark, str(folder), chunk_bytes=500)
    with pytest.raises(PythonException, match="out of order"):
        warc.write_archives(chunks.filter("chunk_number != 2"), str(tmp_path))
    with pytest.raises(FileExistsError):
        warc.write_archives(chunks, str(folder))


def test_large_record_streams_with_bounded_memory():
    size, data = 64 << 20, bytes(1 << 16)
    common_fields = {
        "record_id": "r",
        "headers": {"Content-Length": str(size)},
        "http_head": None,
    }
    chunks = (
        common_fields | {"chunk_number": i, "data": data, "is_last": i == 1023}
        for i in range(1024)
    )
    tracemalloc.start()
    archive = gzip.open(io.BytesIO(b"".join(warc_files.serialise(chunks, 1))))
    bytes_read = sum(len(chunk["data"]) for chunk in warc_files.parse(archive, 1 << 16))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == size and peak < size / 16


def test_parses_records_from_third_party_writers():
    digest = base64.b32encode(hashlib.sha1(b"hello").digest()).decode()
    fields = ["Content-Type: application/http", f"WARC-Payload-Digest: sha1:{digest}"]
    info_record = make_warc_record(b"", "Note: one", "Note: two", "\tfolded")
    chunks = parse_archive(
        info_record + make_warc_record(b"HTTP/1.0 200 OK\n\nhello", *fields)
    )
    assert [chunk["data"] for chunk in chunks] == [b"", b"hell", b"o"]
    assert chunks[0]["headers"]["Note"] == "one, two folded"


@pytest.mark.parametrize(
    ("archive", "complaint"),
    [
        (make_warc_record(b"hello")[:-6], "cut off"),
        (
            make_warc_record(b"hello", f"WARC-Payload-Digest: sha256:{'0' * 64}"),
            "stated digest",
        ),
        (b"WARC/1.1\r\n\r\n", "length"),
        (b"<html>", "starts with"),
    ],
)
def test_malformed_archive_raises(archive, complaint):
    with pytest.raises(warc_files.BrokenArchiveError, match=complaint):
        parse_archive(archive)
