"""Read and write web archives (WARC 1.1) as a table of payload chunks.

A record of any size is a sequence of rows numbered by ``chunk_no``. Readers and writers buffer one
batch of chunks at a time rather than a whole record. Each row read includes the cumulative length
and SHA-256 of the payload.
"""

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, count
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    greatest,
    lit,
    map_filter,
    map_from_arrays,
    md5,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from jobmart.llm.corpus import text_or_empty
from jobmart.llm.task_files import (
    MANIFEST,
    created,
    resolve_new_folder,
    open_input_file,
    part_file_name,
)
from jobmart.operators.joins import broadcast_if_small, lookup_join, salted_lookup
from jobmart.sources.scratch import checkpoint

CHUNK_BYTES = 2**16
BATCH_BYTES = 4 * 2**20
MAX_HEAD_BYTES = 2**20
# Below this size, storing the payload is cheaper than storing a revisit reference to it.
MIN_REVISIT_BYTES = 100
COMPRESSION_LEVEL = 3
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_HEADER = "Page-ID"

CHUNK_SCHEMA = pa.schema(
    [
        ("record_id", pa.string()),
        ("chunk_no", pa.int64()),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("http_head", pa.binary()),
        ("data", pa.binary()),
        ("bytes_so_far", pa.int64()),
        ("sha256_so_far", pa.string()),
        ("is_last", pa.bool_()),
    ]
)


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's ID without a lookup."""
    hex_digest = md5(concat_ws(":", page_id_col, "digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _find_revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``(page_id, digest, original)`` for pages that duplicate a lower ID's payload."""
    digests = checkpoint(
        payloads.where(octet_length("payload") >= min_bytes).select("page_id", "digest")
    )
    duplicate_digests = (
        digests.groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("pages"))
        .where(col("pages") > 1)
        .drop("pages")
    )
    duplicates = salted_lookup(digests, duplicate_digests, ["digest"])
    return duplicates.where(~col("page_id").eqNullSafe(col("original"))).distinct()


def build_page_chunks(
    pages: DataFrame,
    fetched_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each ``(page_id, url, html)`` row to a chunked record for :func:`write_archives`.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ID gets the response
    record and the rest get revisit records. Null HTML becomes an empty payload, and a null or empty
    URL becomes ``about:blank``. Control characters are stripped from URLs to prevent header
    injection. A page with a null ID has no ID header and is never the target of a revisit.
    Duplicate rows are written again with the same record ID. Empty input produces no records, and
    extra columns are ignored.
    """
    payloads = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    payloads = payloads.withColumn("digest", sha2("payload", 256))
    revisits = broadcast_if_small(_find_revisits(payloads, min_revisit_bytes))

    is_revisit = col("original").isNotNull()
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    http_head = concat(
        lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        octet_length("payload"),
        lit("\r\n\r\n"),
    )
    url = replace(regexp_replace("url", r"\p{Cc}", ""), lit(" "), lit("%20"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Date": lit(f"{fetched_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": when(url != "", url).otherwise("about:blank"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original")),
        PAGE_ID_HEADER: col("page_id").cast("string"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": (octet_length(http_head) + octet_length(body)).cast("string"),
    }
    headers = map_from_arrays(lit(list(fields)), array(*fields.values()))
    starts = sequence(lit(1), greatest(octet_length(body), lit(1)), lit(chunk_bytes))
    records = lookup_join(payloads, revisits, ["page_id", "digest"], "left").select(
        _record_id("page_id").alias("record_id"),
        map_filter(headers, lambda _, value: value.isNotNull()).alias("headers"),
        http_head.cast("binary").alias("http_head"),
        transform(starts, lambda start: substring(body, start, chunk_bytes)).alias(
            "chunks"
        ),
    )
    return records.select("*", posexplode("chunks").alias("chunk_no", "data")).drop(
        "chunks"
    )


def _serialize_record(
    first_chunk: dict, remaining_chunks: Iterator[dict]
) -> Iterator[bytes]:
    """Yield one record's bytes from ``first_chunk``, consuming ``remaining_chunks`` as needed."""
    headers = {
        "WARC-Record-ID": first_chunk["record_id"],
        **dict(first_chunk["headers"]),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    yield f"WARC/1.1\r\n{lines}\r\n".encode() + first_chunk["http_head"]
    remaining_bytes = int(headers["Content-Length"]) - len(first_chunk["http_head"])
    for chunk_no, chunk in enumerate(chain([first_chunk], remaining_chunks)):
        if (chunk["record_id"], chunk["chunk_no"]) != (
            first_chunk["record_id"],
            chunk_no,
        ):
            break
        yield chunk["data"]
        remaining_bytes -= len(chunk["data"])
        if remaining_bytes == 0:
            yield b"\r\n\r\n"
            return
    raise ValueError(
        f"the chunks of {first_chunk['record_id']} are incomplete or out of order"
    )


def sort_chunks_by_record(chunks: DataFrame) -> DataFrame:
    """Repartition and sort so each record's chunks are contiguous and ordered after a shuffle."""
    return chunks.repartition("record_id").sortWithinPartitions("record_id", "chunk_no")


def write_archives(chunks: DataFrame, folder: str) -> None:
    """Stream each partition of ``chunks`` into a ``.warc.gz`` file in a new ``folder``.

    A record's chunks must be contiguous and ordered, as returned by :func:`build_page_chunks` and
    :func:`read_archives`. Each record is written as a separate gzip member.
    """
    folder = resolve_new_folder(chunks.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[i : i + 64] for batch in batches for i in range(0, len(batch), 64)
        )
        rows = (row for batch_slice in slices for row in batch_slice.to_pylist())
        first_row = next(rows, None)
        if first_row is None:
            return
        file_name = part_file_name(".warc.gz")
        record_count = 0
        with created(folder, file_name) as file:
            for first_chunk in chain([first_row], rows):
                compressor = zlib.compressobj(
                    COMPRESSION_LEVEL, wbits=16 + zlib.MAX_WBITS
                )
                for data in _serialize_record(first_chunk, rows):
                    file.write(compressor.compress(data))
                file.write(compressor.flush())
                record_count += 1
        yield pa.record_batch({"name": [file_name], "records": [record_count]})

    df = chunks.select("record_id", "chunk_no", "headers", "http_head", "data")
    df.mapInArrow(write_partition, "name string, records long").write.parquet(
        f"{folder}/{MANIFEST}"
    )


def _read_header_lines(stream: BinaryIO, limit: int) -> list[bytes]:
    """Read lines through the first blank line, consuming at most ``limit`` bytes."""
    lines = []
    while line := stream.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return lines


def _parse_headers(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse headers, normalizing name case and joining folded lines and repeated fields."""
    headers, name = {}, ""
    for line in lines:
        text = line.decode(errors="replace").rstrip("\r\n")
        if text[:1] in (" ", "\t") and name:
            headers[name] += f" {text.strip()}"
        elif text:
            name, _, value = text.partition(":")
            words = name.strip().title().split("-")
            name = "-".join(
                w.upper() if w in ("Warc", "Id", "Ip", "Uri") else w for w in words
            )
            value = value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    """Yield :data:`CHUNK_SCHEMA` rows for every record in an uncompressed stream."""
    while version_line := stream.readline(MAX_HEAD_BYTES):
        if version_line.isspace():
            continue
        headers = _parse_headers(_read_header_lines(stream, MAX_HEAD_BYTES))
        if (
            not version_line.startswith(b"WARC/")
            or not headers.get("Content-Length", "").isdecimal()
        ):
            raise ValueError(f"no record starts at {version_line[:40]!r}")
        record_id = headers.pop("WARC-Record-ID", None)
        length = int(headers["Content-Length"])
        http_head = b""
        if headers.get("Content-Type", "").startswith("application/http"):
            http_head = b"".join(
                _read_header_lines(stream, min(length, MAX_HEAD_BYTES))
            )
        payload_size = length - len(http_head)
        bytes_read = 0
        digest = hashlib.sha256()
        for chunk_no in count():
            read_size = min(chunk_bytes, payload_size - bytes_read)
            data = stream.read(read_size)
            if len(data) < read_size:
                raise ValueError(f"record {record_id} is cut short")
            bytes_read += read_size
            digest.update(data)
            is_last = bytes_read == payload_size
            yield record_id, chunk_no, headers, http_head, data, bytes_read, digest.hexdigest(), is_last
            if is_last:
                break


def _read_file(path: str, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    with open_input_file(path) as file:
        stream = io.BufferedReader(file, 2**20)
        if path.endswith(".gz"):
            stream = gzip.GzipFile(fileobj=stream)
        rows, batch_start = [], 0
        for row in _read_chunks(stream, chunk_bytes):
            rows.append(row)
            if stream.tell() - batch_start >= BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows)), CHUNK_SCHEMA)
                rows, batch_start = [], stream.tell()
        if rows:
            yield pa.record_batch(list(zip(*rows)), CHUNK_SCHEMA)


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files into a :data:`CHUNK_SCHEMA` DataFrame.

    ``data`` is the raw payload after any HTTP headers. An empty payload produces one empty chunk.
    A corrupt file fails the job and reports its path, rather than silently dropping records.
    """
    if chunk_bytes < 1:
        raise ValueError("a chunk must hold at least one byte")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            try:
                yield from _read_file(path, chunk_bytes)
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error

    # Spark lists the files and partitions them by size. Selecting only paths avoids opening them.
    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    return files.select("path").mapInArrow(
        read_partition, from_arrow_schema(CHUNK_SCHEMA)
    )


def summarize_archived_pages(chunks: DataFrame) -> DataFrame:
    """Return ``page_id, payload_bytes, payload_digest, record_type, refers_to, url`` per record.

    Length and digest are computed from the bytes read. A revisit inherits them from its response,
    or gets nulls if that response is missing from ``chunks``.
    """
    headers = col("headers")
    payload = struct(
        col("bytes_so_far").alias("payload_bytes"),
        col("sha256_so_far").alias("payload_digest"),
    )
    records = checkpoint(
        chunks.where("is_last").select(
            "record_id",
            headers[PAGE_ID_HEADER].try_cast("long").alias("page_id"),
            headers["WARC-Type"].alias("record_type"),
            headers["WARC-Target-URI"].alias("url"),
            headers["WARC-Refers-To"].alias("source"),
            payload.alias("payload"),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = records.where(~is_revisit)
    revisits = records.where(is_revisit).drop("payload")
    sources = originals.groupBy(col("record_id").alias("source")).agg(
        F.min("page_id").alias("refers_to"), F.min("payload").alias("payload")
    )
    resolved = salted_lookup(revisits, sources, ["source"], "left")
    return originals.unionByName(resolved, allowMissingColumns=True).select(
        "page_id", "payload.*", "record_type", "refers_to", "url"
    )
