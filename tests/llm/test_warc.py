"""Test lossless WARC round trips and validate the written bytes with an independent parser."""

import base64
import gzip
import hashlib
import zlib
from email.parser import BytesHeaderParser

import pytest
from pyspark.errors import PySparkException

from tests.llm.support import prose, read_table_rows, with_conflicting_columns
from tests.support import assert_same_rows, rows_of
from tunelens.llm import queries
from tunelens.llm.warc import read_warc, write_warc
from tunelens.sources.literals import create_local_dataframe

# Synthetic pages, including one with WARC syntax injected into its URL and body.
PAGES = [
    (-1, None, None),
    (0, "", ""),
    (1, "http://a.example/é b\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\r\n\x00"),
    *((n, f"http://a.example/{n}", "x" * 999) for n in (2, 3)),
    *((n, f"http://a.example/{n}", "é" * 500) for n in range(4, 60, 2)),
    *((n, "http://b.example/", prose(n, 300)) for n in range(5, 60, 2)),
    (2**62, "http://c.example/", prose("long", 200_000)),
]
SMALL_FILE_OPTIONS = {"shard_bytes": 30_000, "file_bytes": 5000}


def pages(spark, rows):
    return create_local_dataframe(spark, rows, "page_id long, url string, html string")


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "a crawl"
    pages_df = with_conflicting_columns(
        pages(spark, [*PAGES, PAGES[7], (None, "u", "lost")])
    )
    return (
        archive_dir,
        write_warc(pages_df, str(archive_dir), **SMALL_FILE_OPTIONS)
        .sort("file")
        .collect(),
    )


def test_sample_pages_round_trip(spark, tiny_dir):
    payloads = {
        row["page_id"]: row["html"].encode()
        for row in read_table_rows(tiny_dir, "pages")
    }
    assert_same_rows(
        queries.warc_round_trip(spark, tiny_dir).drop("file"),
        [
            (n, len(p), hashlib.sha1(p).hexdigest(), "response", None)
            for n, p in payloads.items()
        ],
    )


def test_round_trip_preserves_pages_and_stores_large_duplicates_as_revisits(
    spark, archive
):
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        size_and_digest = (len(payload), hashlib.sha1(payload).hexdigest())
        if html == "é" * 500 and page_id != 58:
            expected.append((page_id, "revisit", 58, *size_and_digest, None))
        else:
            expected.append((page_id, "response", None, *size_and_digest, payload))
    records_df = read_warc(spark, str(archive[0]))
    assert_same_rows(records_df.drop("url", "file"), expected)
    assert_same_rows(
        records_df.filter("page_id < 2").select("url"),
        [
            ("about:blank",),
            ("about:blank",),
            ("http://a.example/%C3%A9%20b%0D%0AWARC-Type:%20x",),
        ],
    )


def test_files_are_sorted_size_limited_well_formed_and_match_manifest(archive):
    archive_dir, manifest = archive
    assert {path.name for path in archive_dir.iterdir()} == {
        "manifest",
        *(row.file for row in manifest),
    }
    boundary_ids = [
        n for entry in manifest for n in (entry.first_page_id, entry.last_page_id)
    ]
    assert (
        boundary_ids == sorted(boundary_ids)
        and len({entry.file[:13] for entry in manifest}) > 2
    )
    for entry in manifest:
        data = (archive_dir / entry.file).read_bytes()
        assert (len(data), hashlib.sha256(data).hexdigest()) == (
            entry.n_bytes,
            entry.sha256,
        )
        assert len(data) <= SMALL_FILE_OPTIONS["file_bytes"] or entry.n_records == 1
        assert len(records := list(iter_gzip_members(data))) == entry.n_records
        for record in records:
            header_bytes, _, rest = record.removeprefix(b"WARC/1.1\r\n").partition(
                b"\r\n\r\n"
            )
            headers = BytesHeaderParser().parsebytes(header_bytes)
            block = rest.removesuffix(b"\r\n\r\n")
            assert int(headers["Content-Length"]) == len(block) == len(rest) - 4
            assert (
                base64.b32decode(headers["WARC-Block-Digest"][5:])
                == hashlib.sha1(block).digest()
            )


def test_output_bytes_are_independent_of_partitioning(
    spark, archive, tmp_path, like_a_cluster
):
    shuffled_df = pages(spark, PAGES[::-1]).repartition(7)
    assert_same_rows(
        write_warc(shuffled_df, str(tmp_path / "again"), **SMALL_FILE_OPTIONS),
        archive[1],
    )


def test_archive_write_is_atomic(spark, archive, tmp_path):
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, PAGES), str(archive[0]))
    with pytest.raises(PySparkException):
        write_warc(pages(spark, PAGES), str(tmp_path / "broken"), file_bytes=None)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "damage", [(b"intact", b"forged"), None], ids=["altered", "emptied"]
)
def test_read_fails_on_corrupted_archive(spark, tmp_path, damage):
    write_warc(pages(spark, [(1, "u", "intact")]), str(tmp_path / "crawl"))
    (file,) = tmp_path.glob("crawl/*.gz")
    content = gzip.decompress(file.read_bytes()).replace(*damage) if damage else b""
    file.write_bytes(gzip.compress(content))
    with pytest.raises(PySparkException, match="does not"):
        read_warc(spark, str(tmp_path / "crawl")).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert rows_of(write_warc(pages(spark, []), str(tmp_path / "crawl"))) == []
    assert rows_of(read_warc(spark, str(tmp_path / "crawl"))) == []
