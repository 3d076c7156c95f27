"""Write pages to WARC 1.1 archives with payload deduplication, and read them back.

Every record is its own gzip member, so a file offset is enough to fetch it. Tasks stream to and
from shared storage. Each task attempt writes new files, and the manifest lists only those of the
successful attempt, so losing an executor neither drops nor duplicates records.
"""

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnotnull,
    lit,
    make_valid_utf8,
    md5,
    regexp_replace,
    replace,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marketlake.llm.memory import use_small_batches
from marketlake.llm.words import sanitise_text
from marketlake.operators.joins import balanced_join, lookup
from marketlake.session import get_parallelism
from marketlake.storage import Folder, Location, resolve_filesystem

ARCHIVE_BYTES = 256 * 2**20
_CHUNK_BYTES = 2**14
_BATCH_BYTES = 4 * 2**20
_GZIP_WBITS = 31

# Maps record columns to WARC header field names.
_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "captured_at": "WARC-Date",
    "url": "WARC-Target-URI",
    "stated_digest": "WARC-Payload-Digest",
    "original_id": "WARC-Refers-To",
    "page_id": "Page-ID",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*_HEADER_FIELDS, "archive"], pa.string()),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    location: Location,
    captured_at: Column,
    min_revisit_bytes: int = 100,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new folder at ``location``.

    The payload is the UTF-8 encoded HTML, and ``captured_at`` is a UTC ``timestamp_ntz``. Payloads
    of at least ``min_revisit_bytes`` are deduplicated: the row with the lowest id becomes a
    ``response`` and the others become ``revisit`` records that refer to it. Returns the manifest,
    which is stored beside the archives and lists each ``archive`` with its ``records`` and
    ``bytes``.

    Null HTML becomes an empty payload. A null URL, id or timestamp omits that header field, and
    whitespace and control characters in a URL are percent-encoded. Rows tied for the lowest id,
    and rows without an id, are all responses. Other columns are ignored, and empty input produces
    no archive.
    """
    spark = pages.sparkSession
    use_small_batches(spark)
    folder = Folder(spark, location)
    folder.create()
    records = _plan_records(pages, captured_at, min_revisit_bytes)
    write_partition = partial(_write, folder=folder.uri(), archive_bytes=archive_bytes)
    manifest = records.mapInArrow(
        write_partition, "archive string, records long, bytes long"
    )
    manifest.write.parquet((folder / "manifest").path)
    return spark.read.schema(manifest.schema).parquet((folder / "manifest").path)


def read_archives(manifest: DataFrame) -> DataFrame:
    """Read one row per record from each ``archive``, a WARC file with one gzip member per record.

    A row has ``record_type``, ``record_id``, ``captured_at``, ``url``, ``stated_digest``,
    ``original_id`` (for revisits), ``page_id``, ``archive``, ``offset``, the compressed ``length``,
    and the ``payload`` without HTTP headers. A corrupt or truncated archive fails the read.
    """
    num_partitions = max(get_parallelism(manifest.sparkSession), manifest.count())
    records = (
        manifest.select("archive")
        .repartition(num_partitions)
        .mapInArrow(_read_records, from_arrow_schema(_RECORD_SCHEMA))
    )
    return records.withColumns(
        {
            "page_id": col("page_id").try_cast("long"),
            "captured_at": col("captured_at").try_cast("timestamp_ntz"),
        }
    )


def digest_payloads(records: DataFrame) -> DataFrame:
    """Replace ``payload`` with its size, ``payload_bytes``, and its SHA-256, ``payload_digest``."""
    return records.withColumns(
        {
            "payload_bytes": F.length("payload").cast("long"),
            "payload_digest": sha2("payload", 256),
        }
    ).drop("payload")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Copy each original response's payload size, digest and page id to its revisits.

    Expects the output of ``digest_payloads``. The page id is added as ``refers_to``. A revisit
    whose response is missing from ``captures`` gets nulls.
    """
    captures = captures.drop("refers_to")
    payload_columns = ("payload_bytes", "payload_digest")
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = captures.where(~is_revisit)
    originals = responses.groupBy(col("record_id").alias("original_id")).agg(
        *(F.min(name).alias(name) for name in payload_columns),
        F.min("page_id").alias("refers_to"),
    )
    revisits = captures.where(is_revisit).drop(*payload_columns)
    resolved = balanced_join(revisits, originals, ["original_id"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _plan_records(
    pages: DataFrame, captured_at: Column, min_revisit_bytes: int
) -> DataFrame:
    """Classify each record as a response or a revisit.

    Groups by digest rather than payload, and joins back only the duplicated digests.
    """
    payload = sanitise_text("html").cast("binary")
    records = pages.select(
        "page_id",
        make_valid_utf8("url").alias("url"),
        concat(replace(captured_at.cast("string"), lit(" "), lit("T")), lit("Z")).alias(
            "captured_at"
        ),
        concat(lit("sha256:"), sha2(payload, 256)).alias("stated_digest"),
        payload.alias("payload"),
    )
    record_hash = md5(to_json(struct("page_id", "url", "captured_at", "stated_digest")))
    uuid_substitution = (
        r"(.{8})(.{4}).(.{3}).(.{3})(.{12})",
        "<urn:uuid:$1-$2-3$3-8$4-$5>",
    )
    records = records.withColumn(
        "record_id", regexp_replace(record_hash, *uuid_substitution)
    )
    digest_stats = (
        records.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("stated_digest")
        .agg(
            F.min(when(isnotnull("page_id"), struct("page_id", "record_id"))).alias(
                "first"
            ),
            count("*").alias("copies"),
        )
    )
    duplicate_digests = digest_stats.where(col("copies") > 1).drop("copies")
    is_revisit = col("page_id") > col("first.page_id")
    classified = lookup(records, duplicate_digests, ["stated_digest"]).withColumns(
        {
            "record_type": when(is_revisit, "revisit").otherwise("response"),
            "original_id": when(is_revisit, col("first.record_id")),
        }
    )
    return classified.select(*_HEADER_FIELDS, "payload")


def _write(
    batches: Iterator[pa.RecordBatch], folder: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for start in range(0, len(batch), 256)
        for row in batch.slice(start, 256).to_pylist()
    )
    members = (zlib.compress(_format_record(row), 1, _GZIP_WBITS) for row in rows)
    for first_member in members:
        archive = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        record_count = 0
        size = 0
        fs, path = resolve_filesystem(archive)
        with fs.open_output_stream(
            path, compression=None, buffer_size=_BATCH_BYTES
        ) as stream:
            for member in chain([first_member], members):
                record_count, size = record_count + 1, size + stream.write(member)
                if size >= archive_bytes:
                    break
        yield pa.record_batch(
            {"archive": [archive], "records": [record_count], "bytes": [size]}
        )


def _format_record(row: dict) -> bytes:
    lines = ["WARC/1.1"]
    if row["url"]:
        row["url"] = re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), row["url"]
        )
    lines += [
        f"{field}: {row[name]}"
        for name, field in _HEADER_FIELDS.items()
        if row[name] is not None
    ]
    block = _HTTP_HEADER_TEMPLATE % len(row["payload"])
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {_REVISIT_PROFILE}")
    else:
        block += row["payload"]
    lines += [
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return b"\r\n\r\n".join(("\r\n".join(lines).encode(), block, b""))


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for archive in chain.from_iterable(
        batch["archive"].to_pylist() for batch in batches
    ):
        fs, path = resolve_filesystem(archive)
        rows, buffered_bytes = [], 0
        with fs.open_input_stream(
            path, compression=None, buffer_size=_BATCH_BYTES
        ) as stream:
            chunks = iter(partial(stream.read, _CHUNK_BYTES), b"")
            for offset, length, record in _iter_gzip_members(chunks, archive):
                rows.append(
                    dict(
                        _parse_record(record),
                        archive=archive,
                        offset=offset,
                        length=length,
                    )
                )
                buffered_bytes += len(record)
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _iter_gzip_members(
    chunks: Iterable[bytes], archive: str
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    start = 0
    position = 0
    for chunk in chunks:
        position += len(chunk)
        while chunk:
            parts.append(decompressor.decompress(chunk))
            chunk = decompressor.unused_data
            if decompressor.eof:
                end = position - len(chunk)
                yield start, end - start, b"".join(parts)
                decompressor = zlib.decompressobj(_GZIP_WBITS)
                parts = []
                start = end
    if start < position:
        raise ValueError(f"{archive} is cut off in the record at byte {start}")


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(b"\r\n\r\n")
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    length = int(fields.get("content-length", -1))
    if (
        not version.startswith("WARC/")
        or not 0 <= length <= len(body)
        or body[length:].strip()
    ):
        raise ValueError(f"not one whole WARC record: {record[:80]!r}")
    payload = body[:length]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    header_values = {
        name: fields.get(field.lower()) for name, field in _HEADER_FIELDS.items()
    }
    return header_values | {"payload": payload}
