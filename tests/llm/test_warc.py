import gzip
import hashlib
import io
import tracemalloc

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from jobmart.clock import LOAD_TIME
from jobmart.llm import queries, statements, warc
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    sort_nulls_first,
    generate_text,
    run_sql,
)
from tests.support import assert_same_rows

LONG_PAYLOAD = "é\r\n\r\nWARC/1.1\r\n" + generate_text(1, 3000)
PAGES = [
    (5, "http://example.org/a", LONG_PAYLOAD),
    (3, "http://example.org/b c", LONG_PAYLOAD),
    (None, "http://example.org/c", LONG_PAYLOAD),
    (6, "http://example.org/d", "x" * 99),
    (7, "http://example.org/e", "x" * 99),
    (8, "http://example.org/f", "é" * 50),
    (9, "http://example.org/g", "é" * 50),
    (9, "http://example.org/g", "é" * 50),
    (10, None, None),
    # Synthetic header injection attempt.
    (11, "http://example.org/\r\nWARC-Type: revisit", ""),
]
ORIGINAL_PAGE_IDS = {5: 3, None: 3, 9: 8}


def write(spark, rows, output_dir, **options):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages_df = pages_df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
    warc.write_archives(
        warc.build_page_chunks(pages_df, LOAD_TIME, **options), str(output_dir)
    )


def expected_pages():
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        original_id = ORIGINAL_PAGE_IDS.get(page_id)
        record_type = "revisit" if original_id else "response"
        yield page_id, len(payload), hashlib.sha256(
            payload
        ).hexdigest(), record_type, original_id


def read_pages(spark, archive_dir):
    return (
        warc.summarize_archived_pages(warc.read_archives(spark, str(archive_dir)))
        .drop("url")
        .collect()
    )


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "with space"
    write(spark, PAGES, archive_dir, chunk_bytes=333)
    return archive_dir


def test_pages_round_trip_with_revisit_records(spark, archives):
    assert sort_nulls_first(read_pages(spark, archives)) == sort_nulls_first(
        expected_pages()
    )


def test_each_chunk_has_cumulative_digest(spark, archives):
    chunks_df = warc.read_archives(spark, str(archives), chunk_bytes=1000)
    rows = (
        chunks_df.filter(col("headers")[warc.PAGE_ID_HEADER] == "3")
        .orderBy("chunk_no")
        .collect()
    )
    payload = LONG_PAYLOAD.encode()
    assert b"".join(row.data for row in rows) == payload
    assert [row.is_last for row in rows] == [False] * (len(payload) // 1000) + [True]
    for row in rows:
        assert (
            row.sha256_so_far == hashlib.sha256(payload[: row.bytes_so_far]).hexdigest()
        )


def test_out_of_order_chunks_must_be_sorted_before_writing(spark, archives, tmp_path):
    chunks_df = warc.read_archives(spark, str(archives), chunk_bytes=500).orderBy(
        "sha256_so_far"
    )
    with pytest.raises(PythonException, match="out of order"):
        warc.write_archives(chunks_df, f"{tmp_path}/refused")
    warc.write_archives(warc.sort_chunks_by_record(chunks_df), f"{tmp_path}/copy")
    assert sort_nulls_first(read_pages(spark, tmp_path / "copy")) == sort_nulls_first(
        expected_pages()
    )


def test_write_fails_if_output_directory_exists(spark, archives):
    with pytest.raises(FileExistsError):
        write(spark, PAGES, archives)


def test_reads_uncompressed_third_party_archives(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nwarc-record-id: <urn:a>\r\nNote: one\r\n two\r\n"
    (tmp_path / "a.warc").write_bytes(record + b"content-length: 3\r\n\r\nabc\r\n\r\n")
    (row,) = warc.read_archives(spark, str(tmp_path)).collect()
    assert (row.record_id, row.data, row.http_head) == ("<urn:a>", b"abc", b"")
    assert row.headers == {
        "WARC-Type": "resource",
        "Note": "one two",
        "Content-Length": "3",
    }


def test_corrupt_archive_error_includes_file_name(spark, tmp_path):
    # The record is deliberately truncated.
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 30\r\n\r\nabc")
    with pytest.raises(PythonException, match="cut.warc is damaged"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_reader_streams_large_record_with_bounded_memory():
    record_size = 40 * 2**20
    compressed = gzip.compress(
        b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % record_size + bytes(record_size), 1
    )
    tracemalloc.start()
    stream = gzip.GzipFile(fileobj=io.BytesIO(compressed))
    num_chunks = sum(1 for _ in warc._read_chunks(stream, warc.CHUNK_BYTES))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        num_chunks == record_size // warc.CHUNK_BYTES and peak_bytes < record_size / 20
    )


def test_empty_input_writes_no_records(spark, tmp_path):
    write(spark, [], tmp_path / "none")
    assert read_pages(spark, tmp_path / "none") == []


def test_archive_contents_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, statements.ARCHIVE_CONTENTS)
    assert_same_rows(queries.archive_contents(spark, sample_dir), expected)
