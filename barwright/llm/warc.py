"""Read and write WARC archives as DataFrames of record chunks.

A record of any size is a sequence of rows that share a `record_id` and are numbered by `chunk_no`,
each holding a bounded slice of the payload. Tasks stream between these rows and the archive files,
so neither the writer nor the reader buffers a whole record. Executors open the files with PyArrow,
which supports mounted file systems, HDFS, S3 and Google Cloud Storage.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barwright.llm.common.columns import id_to_rank, text_or_empty
from barwright.operators.joins import materialize_lookup
from barwright.runtime.files import Location, resolve_arrow_path
from barwright.runtime.scratch import checkpointed
from barwright.runtime.shipping import ship_package

CHUNK_BYTES = 2**16
PAGE_ID_HEADER = "Barwright-Page-ID"

# `headers` and `http_head` are only set in a record's first chunk. `payload_bytes` and `digest`
# (base32 SHA-1) are cumulative, so the last chunk has the size and digest of the whole payload.
CHUNKS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int32(),
        "is_last": pa.bool_(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "data": pa.binary(),
        "payload_bytes": pa.int64(),
        "digest": pa.string(),
        "archive": pa.string(),
        "record_no": pa.int64(),
    }
)
_WRITTEN_COLUMNS = CHUNKS_SCHEMA.names[:6]

# WARC 1.1 format constants.
_VERSION = b"WARC/1.1\r\n"
_RECORD_END = b"\r\n\r\n"
_HTTP_RESPONSE = "application/http;msgtype=response"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTML_CONTENT_TYPE = "text/html; charset=utf-8"
_HTTP_HEAD = f"HTTP/1.1 200 OK\r\nContent-Type: {_HTML_CONTENT_TYPE}\r\nContent-Length: %d\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"

_MAX_HEAD_BYTES = 2**22
_BATCH_BYTES = 2**22


class ArchiveError(ValueError):
    """Raised when an archive or a chunk sequence is truncated or malformed."""


def pages_to_chunks(
    pages: DataFrame,
    captured_at: str,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each (`page_id`, `url`, `html`) row to WARC record chunks for `write_archives`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest
    ID becomes the response, and the others become revisit records with no payload. Null IDs sort
    last, and the lower URL breaks ties. Duplicate rows produce duplicate records. Null `html` is
    treated as empty, a null URL becomes `about:blank`, and other columns are ignored. `captured_at`
    is a UTC timestamp such as `2025-01-31T12:00:00Z`.
    """
    payload = text_or_empty("html").cast("binary")
    url = F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
    for character in "\r\n\t ":
        url = F.replace(url, F.lit(character), F.lit(quote(character)))
    hashed_pages = pages.select(
        F.col("page_id").cast("string").alias("page_id"),
        id_to_rank("page_id").alias("rank"),
        url.alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
    )
    responses = materialize_lookup(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(
            F.min(F.struct("rank", "url")).alias("first"), F.count("*").alias("n_pages")
        )
        .where("n_pages > 1")
        .selectExpr("sha1", "first.rank AS first_rank", "first.url AS first_url")
    )
    is_revisit = F.expr("coalesce(rank != first_rank OR url != first_url, false)")
    records = hashed_pages.join(responses, "sha1", "left").withColumns(
        {
            "record_id": _record_id("rank", "url"),
            "http_head": F.format_string(_HTTP_HEAD, F.length("payload")).cast(
                "binary"
            ),
            "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
        }
    )
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _base32("sha1")),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("first_rank", "first_url")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("first_url")),
        "WARC-Refers-To-Date": F.when(is_revisit, captured_at),
        PAGE_ID_HEADER: F.col("page_id"),
        "Content-Type": F.lit(_HTTP_RESPONSE),
        "Content-Length": (F.length("http_head") + F.length("payload")).cast("string"),
    }
    entries = F.create_map(
        *chain.from_iterable((F.lit(k), v) for k, v in headers.items())
    )
    last_chunk_no = F.greatest(
        F.ceil(F.length("payload") / chunk_bytes) - 1, F.lit(0)
    ).cast("int")
    chunk_no = F.col("chunk_no")
    return records.withColumn(
        "chunk_no", F.explode(F.sequence(F.lit(0), last_chunk_no))
    ).select(
        "record_id",
        "chunk_no",
        (chunk_no == last_chunk_no).alias("is_last"),
        F.when(chunk_no == 0, F.map_filter(entries, lambda _, v: v.isNotNull())).alias(
            "headers"
        ),
        F.when(chunk_no == 0, F.col("http_head")).alias("http_head"),
        F.substring("payload", chunk_no * chunk_bytes + 1, chunk_bytes).alias("data"),
    )


def write_archives(
    chunks: DataFrame, folder: str, compression_level: int = 3
) -> DataFrame:
    """Write each partition of `chunks` to a `.warc.gz` file, one gzip member per record.

    A record's chunks must be contiguous and in order, as returned by `pages_to_chunks` and
    `read_archives`. The folder must be new or empty. Each file is written under a temporary name
    and renamed on completion, and task retries are idempotent. Returns each `archive` with its
    `n_records`.
    """
    spark = chunks.sparkSession
    target = Location(spark, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    ship_package(spark)
    write = partial(_write_partition, folder=target.uri, level=compression_level)
    manifest = chunks.select(*_WRITTEN_COLUMNS).mapInArrow(
        write, "archive string, n_records long"
    )
    return checkpointed(manifest)


def read_archives(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files at or under `path` into `CHUNKS_SCHEMA` rows.

    The payload is the body as recorded for an HTTP message, and the whole content block for any
    other record. Every record has at least one chunk. `archive` and `record_no` distinguish records
    with duplicate IDs. A corrupt archive raises `ArchiveError`, and a missing path returns no rows.
    """
    schema = from_arrow_schema(CHUNKS_SCHEMA)
    if not Location(spark, path).exists():
        return spark.createDataFrame([], schema)
    ship_package(spark)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
        return _batch_chunks(
            chain.from_iterable(_read_archive(a, chunk_bytes) for a in archives)
        )

    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    files = spark.read.load(path, "binaryFile", **options)
    return files.select("path").mapInArrow(read_partition, schema)


def summarize_archived_pages(chunks: DataFrame) -> DataFrame:
    """Aggregate the chunks from `read_archives` into one row per response or revisit record.

    Each row has `page_id`, `payload_bytes`, `payload_digest` and `record_type`. A revisit takes its
    size and digest from the response it references, and that response's page ID as `refers_to`.
    All three are null if the response is missing.
    """
    header_fields = {
        "page_id": PAGE_ID_HEADER,
        "record_type": "WARC-Type",
        "response_id": "WARC-Refers-To",
    }
    payload_fields = {"payload_bytes": "payload_bytes", "payload_digest": "digest"}
    records = checkpointed(
        chunks.where("chunk_no = 0 OR is_last")
        .groupBy("archive", "record_no", "record_id")
        .agg(
            *(
                F.max(F.col("headers")[header]).alias(name)
                for name, header in header_fields.items()
            ),
            *(
                F.max_by(column, "chunk_no").alias(name)
                for name, column in payload_fields.items()
            ),
        )
        .withColumn("page_id", F.col("page_id").try_cast("long"))
        .drop("archive", "record_no")
    )
    responses = records.where("record_type = 'response'")
    originals = responses.dropDuplicates(["record_id"]).selectExpr(
        "record_id AS response_id", "page_id AS refers_to", *payload_fields
    )
    revisits = records.where("record_type = 'revisit'").drop(*payload_fields)
    revisits = revisits.join(checkpointed(originals), "response_id", "left")
    pages = revisits.unionByName(responses, allowMissingColumns=True)
    return pages.select("page_id", *payload_fields, "record_type", "refers_to")


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict[str, Any]]:
    """Yield the chunks of each record in an uncompressed WARC stream."""
    record_no = 0
    while version := stream.readline(_MAX_HEAD_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ArchiveError(f"record {record_no} doesn't begin with a WARC version")
        for chunk in _read_record(stream, chunk_bytes):
            yield chunk | {"record_no": record_no}
        record_no += 1


def _read_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict[str, Any]]:
    headers = _parse_headers(_read_head(stream, _MAX_HEAD_BYTES))
    normalized_headers = {name.lower(): value for name, value in headers.items()}
    if not normalized_headers.get("content-length", "").isdecimal():
        raise ArchiveError("a record has no valid Content-Length")
    content_length = int(normalized_headers["content-length"])
    is_http = (
        normalized_headers.get("content-type", "")
        .lower()
        .startswith("application/http")
    )
    http_head = (
        _read_head(stream, min(content_length, _MAX_HEAD_BYTES)) if is_http else b""
    )
    payload_length = content_length - len(http_head)

    digest = hashlib.sha1()
    first_chunk_fields = {"headers": headers, "http_head": http_head}
    for chunk_no, start in enumerate(range(0, max(payload_length, 1), chunk_bytes)):
        end = min(start + chunk_bytes, payload_length)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise ArchiveError("a record is cut off")
        digest.update(data)
        yield {
            "record_id": normalized_headers.get("warc-record-id"),
            "chunk_no": chunk_no,
            "is_last": end == payload_length,
            "data": data,
            "payload_bytes": end,
            "digest": base64.b32encode(digest.digest()).decode(),
            **(first_chunk_fields if chunk_no == 0 else {}),
        }


def _read_head(stream: BinaryIO, limit: int) -> bytes:
    """Read up to and including the first blank line, or at most `limit` bytes."""
    head = bytearray()
    while line := stream.readline(limit - len(head)):
        head += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(head)


def _parse_headers(head: bytes) -> dict[str, str]:
    """Parse header fields, unfolding continuation lines and comma-joining repeated fields."""
    text = head.decode(errors="replace").replace("\r\n", "\n")
    headers: dict[str, str] = {}
    for line in filter(None, text.replace("\n ", " ").replace("\n\t", " ").split("\n")):
        name, _, value = (part.strip() for part in line.partition(":"))
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _read_archive(uri: str, chunk_bytes: int) -> Iterator[dict[str, Any]]:
    try:
        with _open_decompressed(uri) as stream:
            yield from (
                chunk | {"archive": uri} for chunk in read_chunks(stream, chunk_bytes)
            )
    except (ArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise ArchiveError(f"{uri}: {error}") from error


@contextmanager
def _open_decompressed(uri: str) -> Iterator[BinaryIO]:
    fs, path = resolve_arrow_path(uri)
    with io.BufferedReader(
        fs.open_input_stream(path, compression=None), 2**20
    ) as stream:
        is_gzipped = stream.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC)
        yield gzip.GzipFile(fileobj=stream, mode="rb") if is_gzipped else stream


def _batch_chunks(chunks: Iterable[dict[str, Any]]) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_bytes += len(chunk["data"]) + 2**10
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, CHUNKS_SCHEMA)
            buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, CHUNKS_SCHEMA)


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, level: int
) -> Iterator[pa.RecordBatch]:
    sub_batches = (
        sub_batch for batch in batches for sub_batch in pa.table(batch).to_batches(64)
    )
    chunks = chain.from_iterable(sub_batch.to_pylist() for sub_batch in sub_batches)
    if (first_chunk := next(chunks, None)) is None:
        return
    fs, path = resolve_arrow_path(folder)
    name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}.draft"
    fs.create_dir(path)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as archive:
        n_records = _write_records(chain([first_chunk], chunks), archive, level)
    fs.move(temp_path, f"{path}/{name}")
    yield pa.record_batch({"archive": [f"{folder}/{name}"], "n_records": [n_records]})


def _write_records(
    chunks: Iterator[dict[str, Any]], archive: BinaryIO, level: int
) -> int:
    n_records = 0
    for first_chunk in chunks:
        compressor = zlib.compressobj(level, wbits=zlib.MAX_WBITS | 16)
        fields = "".join(
            f"{name}: {value}\r\n" for name, value in first_chunk["headers"] or ()
        )
        head = _VERSION + fields.encode() + b"\r\n" + (first_chunk["http_head"] or b"")
        archive.write(compressor.compress(head))
        for data in _iter_payload(first_chunk, chunks):
            archive.write(compressor.compress(data))
        archive.write(compressor.compress(_RECORD_END) + compressor.flush())
        n_records += 1
    return n_records


def _iter_payload(
    first_chunk: dict[str, Any], chunks: Iterator[dict[str, Any]]
) -> Iterator[bytes]:
    for chunk_no, chunk in enumerate(chain([first_chunk], chunks)):
        if (chunk["record_id"], chunk["chunk_no"]) != (
            first_chunk["record_id"],
            chunk_no,
        ):
            break
        yield chunk["data"] or b""
        if chunk["is_last"]:
            return
    raise ArchiveError(
        f"the chunks of {first_chunk['record_id']} are incomplete or out of order"
    )


def _record_id(rank_col: str, url_col: str) -> Column:
    """Build a name-based UUID, so revisits can derive their response's ID and retries match."""
    md5_hex = F.md5(F.concat_ws(" ", rank_col, url_col, "sha1"))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _base32(sha1: str) -> Column:
    """Convert a hex SHA-1 digest to RFC 4648 base32, 40 bits at a time."""
    parts = (
        F.lpad(F.conv(F.substring(sha1, pos, 10), 16, 32), 8, "0")
        for pos in range(1, 40, 10)
    )
    conv_alphabet = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    rfc_alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    return F.translate(F.concat(*parts), conv_alphabet, rfc_alphabet)
