"""Write and read indexed WARC 1.1 archives.

The writer stores each record's archive, offset, length, URL and digest in a Parquet index. The
reader takes any subset of index rows, sorts them by position, and coalesces nearby records into
one byte-range read. Each record is a separate gzip member, so no full archive scan is needed.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from keelwatch.llm.arrays import slice_by_size, get_text_sizes
from keelwatch.llm.frames import (
    MAX_BROADCAST_BYTES,
    limit_arrow_batches,
    scratch_tables,
    estimate_task_count,
)
from keelwatch.operators.joins import broadcast_if_small, skew_safe_join
from keelwatch.sources.files import Location

_METADATA_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
    ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()),
]
_LOCATION_FIELDS = [
    ("archive", pa.string()),
    ("offset", pa.int64()),
    ("length", pa.int64()),
]
_INDEX_SCHEMA = pa.schema([*_METADATA_FIELDS, *_LOCATION_FIELDS])
_RECORD_SCHEMA = pa.schema([*_METADATA_FIELDS, ("payload", pa.binary())])

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_INDEX_ROWS_PER_BATCH = 4096
# Archives are partitioned across read tasks, and fetched, in byte ranges of this size.
_READ_BYTES = 4 * 2**20

_RecordLocation = tuple[str, int, int]


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 2**30,
) -> DataFrame:
    """Write one record per page (page_id, url, html) to a new `folder` and return the index.

    The payload is the UTF-8 encoded html. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the largest id is stored as a `response`, and the others as
    `revisit` records that refer to it. An archive rolls over once it reaches `archive_bytes`.

    Each task attempt writes archives under unique names, and Spark commits the index rows of only
    one attempt, so a lost executor at worst leaves an orphaned archive that is not in the index.

    Null html becomes an empty payload. A null id ranks lowest, and a null URL is stored as
    `about:blank`. Every row gets a record, so rows that tie for the largest id are all responses.
    Other columns are ignored. Empty input gives an empty index.
    """
    spark = pages_df.sparkSession
    limit_arrow_batches(spark)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures_df = pages_df.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    duplicates_df = (
        captures_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_fn = partial(
        _write_partition, _resolve_archive_uri(spark, folder), date, archive_bytes
    )
    with scratch_tables(spark) as checkpoint:
        originals_df = broadcast_if_small(
            checkpoint(duplicates_df.drop("copies")), MAX_BROADCAST_BYTES
        )
        records_df = skew_safe_join(captures_df, originals_df, ["content"]).drop(
            "content"
        )
        records_df.mapInArrow(write_fn, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
            f"{folder}/index"
        )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index in `folder`, one row per record. Filter it to select rows for `read_records`."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_records(index_df: DataFrame, folder: str, max_gap: int = 2**16) -> DataFrame:
    """Read the records listed in `index_df`, coalescing reads up to `max_gap` bytes apart.

    Returns page_id, url, record_type, refers_to, payload, payload_bytes and payload_digest (base32
    SHA-1 with no prefix). A revisit resolves to the payload of its response, even if the response
    is not in `index_df`. A payload that does not match its record's digest raises an error.
    """
    spark = index_df.sparkSession
    location = F.struct("archive", "offset", "length")
    responses_df = (
        read_index(spark, folder)
        .where("record_type = 'response' AND page_id IS NOT NULL")
        .groupBy(F.col("page_id").alias("refers_to"), "payload_digest")
        .agg(F.min(location).alias("original"))
    )
    entries_df = index_df.select(*_INDEX_SCHEMA.names)
    reads_df = skew_safe_join(
        entries_df, responses_df, ["refers_to", "payload_digest"]
    ).select(
        "url",
        "payload_bytes",
        location.alias("own"),
        F.coalesce("original", location).alias("source"),
    )
    (total_bytes,) = entries_df.select(
        F.sum(F.greatest("length", "payload_bytes"))
    ).first()
    # Index rows are tiny, so by default Spark would coalesce them into too few read tasks.
    num_partitions = estimate_task_count(spark, total_bytes or 0, _READ_BYTES)
    return (
        reads_df.repartition(
            num_partitions, "own.archive", F.floor(F.col("own.offset") / _READ_BYTES)
        )
        .sortWithinPartitions("own")
        .mapInArrow(
            partial(_read_partition, _resolve_archive_uri(spark, folder), max_gap),
            from_arrow_schema(_RECORD_SCHEMA),
        )
    )


def coalesce_reads(
    locations: Iterable[_RecordLocation], max_gap: int
) -> Iterator[list[_RecordLocation]]:
    """Group distinct (archive, offset, length) tuples into sorted runs, one per bounded read."""
    run: list[_RecordLocation] = []
    for archive, offset, length in sorted(set(locations)):
        if run and (
            archive != run[0][0]
            or offset - (run[-1][1] + run[-1][2]) > max_gap
            or offset + length - run[0][1] > _READ_BYTES
        ):
            yield run
            run = []
        run.append((archive, offset, length))
    if run:
        yield run


def _resolve_archive_uri(spark: SparkSession, folder: str) -> str:
    """Return the archive folder's fully qualified URI, so tasks use the same filesystem as Spark."""
    return quote(Location(spark, f"{folder}/archives").absolute().path, safe="/:@")


def _sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _encode_headers(first_line: str, headers: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _HEADER_TERMINATOR


def _get_target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=_URI_SAFE_CHARS)


def _make_record_id(page: dict, digest: str) -> str:
    name = f"{page['page_id']} {digest} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_record(page: dict, date: str) -> tuple[dict, bytes]:
    """Return a page's index entry (without location fields) and its compressed record."""
    payload = page["payload"]
    original = page["original"]
    digest = _sha1_base32(page["payload"])
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    entry = {
        "page_id": page["page_id"],
        "url": page["url"],
        "record_type": "revisit" if is_revisit else "response",
        "refers_to": original["page_id"] if is_revisit else None,
        "payload_digest": digest,
        "payload_bytes": len(payload),
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    warc_headers = {
        "WARC-Type": entry["record_type"],
        "WARC-Record-ID": _make_record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _get_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest),
            "WARC-Refers-To-Target-URI": _get_target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_WBITS)
    record = _encode_headers("WARC/1.1", warc_headers) + block + _HEADER_TERMINATOR
    return entry, compressor.compress(record) + compressor.flush()


def _decode(member: bytes) -> tuple[dict[str, str], bytes]:
    """Decompress a record and return its WARC headers and inline payload (empty for revisits)."""
    header_bytes, _, body = zlib.decompress(member, _GZIP_WBITS).partition(
        _HEADER_TERMINATOR
    )
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    return (
        headers,
        body[: int(headers["Content-Length"])].partition(_HEADER_TERMINATOR)[2],
    )


def _write_partition(
    uri: str, date: str, archive_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    fs.create_dir(folder)
    records = (
        _encode_record(page, date)
        for batch in batches
        for rows in slice_by_size(get_text_sizes(batch["payload"]))
        for page in batch[rows].to_pylist()
    )
    for first_record in records:
        name = f"{uuid.uuid4().hex}.warc.gz"
        entries = []
        offset = 0
        with fs.open_output_stream(f"{folder}/{name}", None, _READ_BYTES) as archive:
            for entry, member in chain([first_record], records):
                archive.write(member)
                entries.append(
                    entry | {"archive": name, "offset": offset, "length": len(member)}
                )
                offset += len(member)
                if offset >= archive_bytes:
                    break
                if len(entries) == _INDEX_ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)
                    entries = []
        yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)


def _fetch_records(
    uri: str, locations: Iterable[_RecordLocation], max_gap: int
) -> dict[_RecordLocation, tuple[dict, bytes]]:
    """Fetch and decode the record at each location."""
    fs, folder = FileSystem.from_uri(uri)
    records = {}
    for name, reads in groupby(
        coalesce_reads(locations, max_gap), lambda run: run[0][0]
    ):
        with fs.open_input_file(f"{folder}/{name}") as archive:
            for run in reads:
                start = run[0][1]
                data = memoryview(
                    archive.read_at(run[-1][1] + run[-1][2] - start, start)
                )
                for _, offset, length in run:
                    records[name, offset, length] = _decode(
                        data[offset - start :][:length]
                    )
    return records


def _read_partition(
    uri: str, max_gap: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_size(batch["payload_bytes"].to_numpy(), _READ_BYTES):
            record_locs, payload_locs = (
                [
                    tuple(location.values())
                    for location in batch[column][rows].to_pylist()
                ]
                for column in ("own", "source")
            )
            fetched = _fetch_records(uri, record_locs + payload_locs, max_gap)
            records = [
                _build_verified_record(
                    url, fetched[record_loc][0], fetched[payload_loc][1]
                )
                for url, record_loc, payload_loc in zip(
                    batch["url"][rows].to_pylist(), record_locs, payload_locs
                )
            ]
            yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _build_verified_record(
    url: str | None, headers: dict[str, str], payload: bytes
) -> dict:
    digest = _sha1_base32(payload)
    if headers["WARC-Payload-Digest"] != f"sha1:{digest}":
        raise ValueError(
            f"The payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        headers.get(name) for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": url,
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "payload": payload,
    }
