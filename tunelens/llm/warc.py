"""Read and write web pages as WARC 1.1 archives, with byte-identical output on any cluster.

Pages are range-partitioned by id using their exact cumulative size. Each task writes one range in
order, one gzip member per record, and rolls over to a new file when the next member would exceed
the size limit. Files are renamed to their final names only once complete, and the output folder
only once its manifest lists all of them.

Tasks perform file I/O through Arrow, so the folder may be on any file system that Arrow supports.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import Any, BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tunelens.functions.columns import alias_expressions
from tunelens.llm.frames import deduplicate_by_id, stored
from tunelens.operators.joins import skew_aware_join, union_all
from tunelens.operators.ordered import with_running_sums
from tunelens.sources.storage import Storage

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_TARGET_URI = "about:blank"
_HEADER_BYTES = 512

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime = EPOCH,
    min_revisit_bytes: int = 1000,
    shard_bytes: int = 2**25,
    file_bytes: int = 2**23,
) -> DataFrame:
    """Write (page_id, url, html) rows as WARC files in a new folder and return the manifest.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest
    id becomes the response record and the others become revisit records that refer to it. Null html
    becomes an empty payload, a null or empty url becomes about:blank, and characters not allowed in
    a header are percent-encoded. Rows with a null id are dropped, and duplicate ids keep the row
    with the maximum html value. Empty input produces an empty manifest.

    Args:
        captured_at: Timestamp for all records. The clock is not used, so reruns are deterministic.
        shard_bytes: Approximate uncompressed input size per task.
        file_bytes: Maximum compressed file size. Only a single-record file can exceed it.
    """
    spark = pages.sparkSession
    storage = Storage(spark, folder)
    with storage.publishing(folder) as staging:
        records = deduplicate_by_id(
            pages.select("page_id", "url", "html"), "page_id", "html"
        ).selectExpr(
            "bigint(page_id) AS page_id", "url", "binary(nvl(html, '')) AS payload"
        )
        page_metadata = stored(
            records.selectExpr(
                "page_id",
                "url",
                "length(payload) AS size",
                "unhex(sha2(payload, 256)) AS content",
            )
        )
        # Revisit markers sort just before their page, so payloads avoid a join and shuffle once.
        revisits = _find_revisits(
            page_metadata.where(F.col("size") >= min_revisit_bytes)
        )
        shards = _range_partition_and_sort(
            union_all([records, revisits]), page_metadata, shard_bytes
        )
        storage.make_folder(staging)
        date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        write_partition = partial(
            _write_files, uri=storage.uri(staging), date=date, file_bytes=file_bytes
        )
        shards.mapInArrow(
            write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
        ).write.json(f"{staging}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per archive file with its record count, size, checksum and id range."""
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).json(
        f"{folder}/manifest"
    )


def read_warc(spark: SparkSession, folder: str, *, payloads: bool = True) -> DataFrame:
    """Read records from the files in the manifest. A digest or count mismatch fails the job.

    `payload_bytes` and `payload_digest` (hex SHA-1) describe the full payload, even for revisit
    records, where `payload` is null and `refers_to` is the id of the page that stores it.

    Args:
        payloads: If false, payloads are still verified but not returned.
    """
    manifest = read_manifest(spark, folder)
    read_partition = partial(
        _read_files, uri=Storage(spark, folder).uri(folder), payloads=payloads
    )
    files = manifest.repartitionByRange(max(1, manifest.count()), "file")
    return files.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def _find_revisits(page_metadata: DataFrame) -> DataFrame:
    """Return duplicate pages, each with the id and URL of the highest-id page with that payload."""
    responses = stored(
        page_metadata.groupBy("content")
        .agg(*alias_expressions(response="max(struct(page_id, url))", count="count(*)"))
        .where("count > 1")
    )
    return (
        skew_aware_join(
            page_metadata, responses, ["content"], salt_by=["page_id"], load=responses
        )
        .where("page_id <> response.page_id")
        .select("page_id", "response")
    )


def _range_partition_and_sort(
    records: DataFrame, page_metadata: DataFrame, shard_bytes: int
) -> DataFrame:
    """Repartition records into one sorted partition per `shard`.

    Spark's built-in range partitioning samples the data, so its boundaries vary between runs.
    """
    sizes = page_metadata.selectExpr("page_id", f"size + {_HEADER_BYTES}L AS size")
    shard_start_ids = (
        with_running_sums(sizes, [], ["page_id"], {"bytes": "size"})
        .groupBy(F.expr(f"(bytes_so_far - size) div {shard_bytes}"))
        .agg(*alias_expressions(page_id="min(page_id)"))
    )
    bounds = np.sort(shard_start_ids.toArrow()["page_id"].to_numpy())[1:]

    @F.arrow_udf("int")
    def assign_shard(page_ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(bounds, page_ids.to_numpy(), "right"), pa.int32()
        )

    sharded_df = records.withColumn("shard", assign_shard("page_id"))
    partitioned_df = sharded_df.repartitionById(len(bounds) + 1, "shard")
    return partitioned_df.sortWithinPartitions("page_id", F.isnull("response"))


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    for file_name, members in groupby(
        _assign_records_to_files(_iter_pages(batches), date, file_bytes),
        key=itemgetter(0),
    ):
        # Task attempts write identical bytes to unique temp files, so any attempt can commit.
        temp_path = f"{folder}/.{file_name}.{uuid.uuid4().hex}.open"
        checksum, page_ids = hashlib.sha256(), []
        with fs.open_output_stream(temp_path, compression=None) as stream:
            for _, page_id, member in members:
                stream.write(member)
                checksum.update(member)
                page_ids.append(page_id)
            size = stream.tell()
        fs.move(temp_path, f"{folder}/{file_name}")
        entry = (
            file_name,
            len(page_ids),
            size,
            checksum.hexdigest(),
            page_ids[0],
            page_ids[-1],
        )
        yield pa.record_batch([[value] for value in entry], schema=_MANIFEST_SCHEMA)


def _iter_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    """Yield each page, merging in `response` from its preceding revisit marker, if any."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, (*revisit_markers, page) in groupby(rows, key=itemgetter("page_id")):
        yield (
            page | {"response": revisit_markers[0]["response"]}
            if revisit_markers
            else page
        )


def _assign_records_to_files(
    pages: Iterable[dict[str, Any]], date: str, file_bytes: int
) -> Iterator[tuple[str, int, bytes]]:
    """Yield (file name, page id, compressed record) for each page."""
    for shard, shard_pages in groupby(pages, key=itemgetter("shard")):
        part = part_bytes = 0
        for page in shard_pages:
            member = zlib.compress(_serialize_record(page, date), wbits=31)
            if part_bytes and part_bytes + len(member) > file_bytes:
                part, part_bytes = part + 1, 0
            part_bytes += len(member)
            yield f"pages-{shard:07d}-{part:05d}.warc.gz", page["page_id"], member


def _serialize_record(page: dict[str, Any], date: str) -> bytes:
    payload = page["payload"]
    response = page["response"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if response else payload
    )
    digest = _sha1_digest(payload)
    fields = {
        "WARC-Type": "revisit" if response else "response",
        "WARC-Record-ID": _format_record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
    }
    if response:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _format_record_id(response["page_id"], digest),
            "WARC-Refers-To-Target-URI": _encode_target_uri(response["url"]),
            "WARC-Refers-To-Date": date,
        }
    fields |= {
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": _sha1_digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_header("WARC/1.1", fields) + block + b"\r\n\r\n"


def _serialize_header(first_line: str, fields: dict[str, Any]) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + b"\r\n\r\n"


def _sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _encode_target_uri(url: str | None) -> str:
    return quote(url or _DEFAULT_TARGET_URI, safe=string.punctuation)


def _format_record_id(page_id: int, digest: str) -> str:
    return f"<urn:page:{page_id}:{digest}>"


def _parse_page_id(record_id: str) -> int:
    return int(record_id.split(":")[2])


def _read_files(
    batches: Iterator[pa.RecordBatch], uri: str, payloads: bool
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        file_name = entry["file"]
        n_remaining = entry["n_records"]
        overrides = (
            {"file": file_name} if payloads else {"file": file_name, "payload": None}
        )
        with fs.open_input_stream(f"{folder}/{file_name}", compression=None) as stream:
            for records in batched(_parse_records(gzip.GzipFile(fileobj=stream)), 256):
                n_remaining -= len(records)
                yield pa.RecordBatch.from_pylist(
                    [record | overrides for record in records], _RECORD_SCHEMA
                )
        if n_remaining:
            raise ValueError(
                f"{file_name} does not hold its {entry['n_records']} listed records"
            )


def _parse_records(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {version[:20]!r}")
        fields = _parse_header_fields(iter(lambda: stream.readline().rstrip(), b""))
        block = stream.read(int(fields["Content-Length"]) + 4)[:-4]
        http_headers, _, payload = block.partition(b"\r\n\r\n")
        digest = fields["WARC-Payload-Digest"]
        refers_to = fields.get("WARC-Refers-To")
        payload_valid = refers_to or _sha1_digest(payload) == digest
        if not payload_valid or _sha1_digest(block) != fields["WARC-Block-Digest"]:
            raise ValueError(
                f"record {fields['WARC-Record-ID']} does not match its digests"
            )
        yield {
            "page_id": _parse_page_id(fields["WARC-Record-ID"]),
            "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"],
            "refers_to": _parse_page_id(refers_to) if refers_to else None,
            "payload_bytes": int(
                _parse_header_fields(http_headers.split(b"\r\n")[1:])["Content-Length"]
            ),
            "payload_digest": base64.b32decode(digest.removeprefix("sha1:")).hex(),
            "payload": None if refers_to else payload,
        }


def _parse_header_fields(lines: Iterable[bytes]) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)
