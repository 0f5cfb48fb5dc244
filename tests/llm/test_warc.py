import base64
import gzip
import hashlib
import io
import random
import tracemalloc
from collections import Counter

import pytest

from barwright.llm import queries, warc
from tests.llm import corpus

# Synthetic pages, including one whose body mimics a WARC record header.
PAGES = [
    (7, "https://example.org/a", "<p>é</p>"),
    (3, "https://example.org/b c\r\nInjected: header", "<p>é</p>"),
    (3, "https://example.org/b c\r\nInjected: header", "<p>é</p>"),
    (None, None, "<p>é</p>"),
    (4, None, None),
    (5, "", ""),
    (6, "https://example.org/ü", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (8, "https://example.org/long", corpus.random_text(random.Random(8), 50_000)),
    (9, "https://example.org/full", "x" * 2000),
]


def digest(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def expected_pages(pages, min_revisit_bytes=0):
    first_id_by_payload, expected = {}, Counter()
    for page_id, _, html in sorted(pages, key=lambda page: corpus.rank(page[0])):
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        is_revisit = original_id != page_id and len(payload) >= min_revisit_bytes
        type_and_reference = (
            ("revisit", original_id) if is_revisit else ("response", None)
        )
        expected[page_id, len(payload), digest(payload), *type_and_reference] += 1
    return expected


def make_page_chunks(spark, **options):
    pages_df = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    return warc.pages_to_chunks(pages_df, queries.CAPTURE_TIME, **options)


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_edge_case_pages_survive_two_round_trips(spark, tmp_path, min_revisit_bytes):
    first_dir = str(tmp_path / "first copy%20")
    second_dir = str(tmp_path / "second")
    chunks_df = make_page_chunks(
        spark, min_revisit_bytes=min_revisit_bytes, chunk_bytes=500
    )
    warc.write_archives(chunks_df, first_dir)
    manifest_df = warc.write_archives(
        warc.read_archives(spark, first_dir, chunk_bytes=777), second_dir
    )
    assert sum(row.n_records for row in manifest_df.collect()) == len(PAGES)
    pages_df = warc.summarize_archived_pages(
        warc.read_archives(spark, second_dir, chunk_bytes=1000)
    )
    assert corpus.to_multiset(pages_df, "*") == expected_pages(PAGES, min_revisit_bytes)
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "second").iterdir()
    )
    assert content.startswith(b"WARC/1.1\r\n") and b"\r\nInjected" not in content


def test_chunks_have_bounded_size_and_running_digest(spark, tmp_path):
    warc.write_archives(make_page_chunks(spark), str(tmp_path))
    chunks = (
        warc.read_archives(spark, str(tmp_path), 4096).orderBy("chunk_no").collect()
    )
    first_chunk = next(c for c in chunks if c.headers.get(warc.PAGE_ID_HEADER) == "8")
    payload = b""
    for chunk in (c for c in chunks if c.record_id == first_chunk.record_id):
        payload += chunk.data
        assert len(chunk.data) <= 4096
        assert (chunk.payload_bytes, chunk.digest) == (len(payload), digest(payload))
    assert payload == PAGES[7][2].encode()
    assert first_chunk.headers["WARC-Payload-Digest"] == f"sha1:{digest(payload)}"


def test_streams_large_record_with_bounded_memory():
    header = b"WARC/1.0\r\nwarc-record-id: <a>\r\nNote: one\r\n two\r\ncontent-length: %d\r\n\r\n"
    archive = io.BytesIO(gzip.compress(header % 2**25 + bytes(2**25), 1))
    tracemalloc.start()
    chunk_sizes = [
        len(chunk["data"]) for chunk in warc.read_chunks(gzip.open(archive), 2**16)
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert chunk_sizes == [2**16] * 2**9 and peak_bytes < 2**21


# These records are deliberately malformed.
@pytest.mark.parametrize(
    "content",
    [b"<html>", b"WARC/1.1\r\n\r\n", b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort"],
)
def test_rejects_malformed_records(content):
    with pytest.raises(warc.ArchiveError):
        list(warc.read_chunks(io.BytesIO(content), 4))


def test_rejects_incomplete_records_and_non_empty_output_directory(spark, tmp_path):
    with pytest.raises(Exception, match="incomplete or out of order"):
        warc.write_archives(
            make_page_chunks(spark).filter("chunk_no != 1"), str(tmp_path / "gap")
        )
    with pytest.raises(FileExistsError):
        warc.write_archives(make_page_chunks(spark), str(tmp_path))


def test_query_round_trips_every_page(spark, sample_inputs):
    pages = queries.read_table(spark, sample_inputs, "pages").collect()
    assert corpus.to_multiset(
        queries.warc_round_trip(spark, sample_inputs), "*"
    ) == expected_pages(pages)
