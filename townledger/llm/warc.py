"""Write pages as sorted, deduplicated WARC 1.1 archives, and read them back.

Output is deterministic: the same pages produce the same file names and bytes regardless of partitioning. This makes
writes idempotent: each file is written to a temporary path and renamed once complete, so a retry can only overwrite
it with identical content. An archive is committed once its ``manifest`` folder exists, and readers open only the
files listed there.
"""

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lpad,
    make_valid_utf8,
    nullif,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from townledger.errors import ConfigurationError, UnfitInputError
from townledger.execution import (
    materialize_lookup,
    materialize,
    new_run_dir,
    screen_by_key,
)
from townledger.filesystem import FileSystem, resolve_arrow_path
from townledger.llm.sharding import find_ranges, range_index

# Defined by the WARC 1.1 standard, ISO 28500.
VERSION_LINE = b"WARC/1.1\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BATCH_BYTES = 4 * 1024 * 1024

# Approximate header size per record, so that empty pages still count towards range sizes.
_HEADER_BYTES = 500

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
        "first_url": pa.string(),
        "last_url": pa.string(),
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
        "record_no": pa.int64(),
    }
)

ARCHIVE_RECORDS_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
originals AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000 THEN max(page_id) OVER (PARTITION BY payload) END AS original
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN original != page_id THEN 'revisit' ELSE 'response' END AS record_type,
       nullif(original, page_id) AS refers_to
FROM originals
"""


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    file_bytes: int = 256 * 1024 * 1024,
    min_revisit_bytes: int = 1000,
    range_bytes: int = 2 * 1024 * 1024 * 1024,
    min_ranges: int = 18,
) -> None:
    """Write ``page_id, url, html`` rows to ``folder``, sorted by URL, with one gzip member per record.

    Pages are partitioned into at least ``min_ranges`` key ranges of about ``range_bytes``. Within a range, files roll
    over before exceeding ``file_bytes`` compressed; an oversized record gets its own file. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the highest ``page_id`` is stored and the rest become revisit records.

    Null html becomes an empty payload, a null or empty URL becomes ``about:blank``, and invalid URI characters are
    percent-encoded. Every row produces a record, including duplicates, and rows with a null ``page_id`` are always
    stored in full. Other columns are ignored. Empty input produces an empty manifest. Raises ``ConfigurationError``
    if ``folder`` already contains an archive.
    """
    fs = FileSystem(pages.sparkSession, folder)
    folder = fs.qualified(folder)
    if fs.exists(f"{folder}/manifest"):
        raise ConfigurationError(f"{folder} already holds an archive")

    records = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8(coalesce(nullif("url", lit("")), lit("about:blank"))).alias(
            "url"
        ),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    )
    # WARC digests use SHA-1, which is vulnerable to collision attacks, so deduplicate on SHA-256 instead.
    is_large = length("payload") >= min_revisit_bytes
    sha256 = when(is_large, unhex(sha2("payload", 256))).alias("content")
    sha1 = when(is_large, unhex(F.sha1("payload"))).alias("sha1")
    digests = materialize(
        records.select(
            "page_id", "url", length("payload").alias("n_bytes"), sha256, sha1
        )
    )
    responses, revisits = _split_originals_and_revisits(
        records.select("*", sha256), digests
    )

    hex_key = concat_ws("00", F.hex("url"), lpad(F.hex("page_id"), 16, "0"))
    key_sizes = digests.withColumns(
        {"hex_key": hex_key, "size": col("n_bytes").cast("bigint") + _HEADER_BYTES}
    )
    ranges = find_ranges(
        key_sizes, shards=1, tolerance=0, range_bytes=range_bytes, min_ranges=min_ranges
    )

    manifest = (
        responses.unionByName(revisits, allowMissingColumns=True)
        .withColumn("hex_key", hex_key)
        .withColumn(
            "range", range_index(col("hex_key"), [r.first_key for r in ranges[1:]])
        )
        .repartitionById(len(ranges), "range")
        .sortWithinPartitions("hex_key", "payload", "original", "sha1")
        .select("range", "page_id", "url", "payload", "original", "n_bytes", "sha1")
        .mapInArrow(
            partial(
                _write_ranges,
                folder=folder,
                captured_at=captured_at,
                file_bytes=file_bytes,
            ),
            from_arrow_schema(_MANIFEST_SCHEMA),
        )
    )
    temp_path = f"{folder}/_pending/manifest-{uuid.uuid4().hex}"
    manifest.write.json(temp_path)
    fs.move(temp_path, f"{folder}/manifest")


def _split_originals_and_revisits(
    records: DataFrame, digests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split pages into full responses and revisits, which carry a digest and length instead of a payload.

    Duplicates are detected from the digests alone. If there are too many to broadcast, their payloads are shuffled to
    the anti join by page id, which avoids hot keys, and nearly all other pages bypass that join.
    """
    eligible = digests.dropna(subset="content")
    originals = (
        eligible.groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where(col("copies") > 1)
        .select("content", "original")
    )
    revisits = materialize(
        eligible.join(materialize_lookup(originals), "content").where(
            col("original.page_id") != col("page_id")
        )
    )
    candidates, passthrough, duplicates = screen_by_key(
        records, revisits.select("page_id", "content"), "page_id"
    )
    responses = candidates.join(
        duplicates, ["page_id", "content"], "left_anti"
    ).unionByName(passthrough)
    return responses.drop("content"), revisits.drop("content")


def _write_ranges(
    batches: Iterable[pa.RecordBatch], folder: str, captured_at: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Stream a partition's sorted pages to WARC files, yielding a manifest row for each completed file."""
    fs, root = resolve_arrow_path(folder)
    fs.create_dir(f"{root}/_pending")
    rows = (
        row
        for batch in batches
        for i in range(0, len(batch), 64)
        for row in batch.slice(i, 64).to_pylist()
    )
    for range_no, pages in groupby(rows, itemgetter("range")):
        members = ((page["url"], _page_record(page, captured_at)) for page in pages)
        url, member = next(members)
        for file_no in count():
            stem = f"part-{range_no:05d}-{file_no:05d}"
            temp_path = f"{root}/_pending/{stem}-{uuid.uuid4().hex}"
            warcinfo = _info_record(stem, captured_at)
            entry = {"n_records": 0, "n_bytes": len(warcinfo), "first_url": url}
            checksum = hashlib.sha256(warcinfo)
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=_BATCH_BYTES
            ) as sink:
                sink.write(warcinfo)
                while member and (
                    entry["n_records"] == 0
                    or entry["n_bytes"] + len(member) <= file_bytes
                ):
                    sink.write(member)
                    checksum.update(member)
                    entry.update(
                        n_records=entry["n_records"] + 1,
                        n_bytes=entry["n_bytes"] + len(member),
                        last_url=url,
                    )
                    url, member = next(members, (None, None))
            # The name includes the checksum, so the rename can only overwrite an identical file.
            entry.update(
                file=f"{stem}-{checksum.hexdigest()[:16]}.warc.gz",
                sha256=checksum.hexdigest(),
            )
            fs.move(temp_path, f"{root}/{entry['file']}")
            yield pa.RecordBatch.from_pylist([entry], _MANIFEST_SCHEMA)
            if member is None:
                break


def _format_sha1(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _digest(data: bytes) -> str:
    return _format_sha1(hashlib.sha1(data).digest())


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_parts)))}>"


def _gzip_member(headers: dict[str, object], block: bytes) -> bytes:
    headers = {
        **headers,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return zlib.compress(
        b"".join([VERSION_LINE, lines.encode(), b"\r\n", block, b"\r\n\r\n"]), wbits=31
    )


def _info_record(stem: str, captured_at: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(stem, captured_at),
        "WARC-Date": captured_at,
        "Content-Type": "application/warc-fields",
    }
    return _gzip_member(
        headers, b"software: townledger\r\nformat: WARC File Format 1.1\r\n"
    )


def _page_record(page: dict, captured_at: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record with only the HTTP header and payload digest."""
    payload = page["payload"]
    original = page["original"]
    digest, n_bytes = (
        (_format_sha1(page["sha1"]), page["n_bytes"])
        if original
        else (_digest(payload), len(payload))
    )
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % n_bytes
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest, captured_at),
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(page["url"], safe=_URI_PUNCTUATION),
        "WARC-Payload-Digest": digest,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _gzip_member(headers, block + payload)
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], digest, captured_at
        ),
        "WARC-Refers-To-Target-URI": quote(original["url"], safe=_URI_PUNCTUATION),
        "WARC-Refers-To-Date": captured_at,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _gzip_member(headers | revisit_headers, block)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the page records of an archive committed by ``write_archive``, streaming one file at a time.

    For revisits, ``payload`` is null, and ``payload_bytes`` and the hex ``payload_digest`` describe the page given by
    ``refers_to``. The job fails if a file has a digest mismatch or does not match its manifest entry.
    """
    folder = FileSystem(spark, folder).qualified(folder)
    manifest = spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).json(
        f"{folder}/manifest"
    )
    return manifest.repartitionByRange(max(manifest.count(), 1), "file").mapInArrow(
        partial(_read_files, folder=folder), from_arrow_schema(_RECORD_SCHEMA)
    )


def _read_files(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_arrow_path(folder)
    for entry in (row for batch in batches for row in batch.to_pylist()):
        path = f"{root}/{entry['file']}"
        rows = []
        buffered_bytes = 0
        n_records = 0
        with io.BufferedReader(
            fs.open_input_stream(path, compression="gzip"), _BATCH_BYTES
        ) as stream:
            for headers, block in _parse_records(stream, path):
                if headers["WARC-Type"] == "warcinfo":
                    continue
                rows.append(
                    {
                        **_page_fields(headers, block, path),
                        "file": entry["file"],
                        "record_no": n_records,
                    }
                )
                n_records += 1
                buffered_bytes += len(block) + _HEADER_BYTES
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        if (n_records, fs.get_file_info(path).size) != (
            entry["n_records"],
            entry["n_bytes"],
        ):
            raise UnfitInputError(f"{path} differs from its manifest entry")
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _parse_records(
    stream: BinaryIO, path: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers and block. Blocks are read by length, so they can safely contain WARC syntax."""
    while version := stream.readline():
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers.get("Content-Length", 0)))
        has_valid_framing = version == VERSION_LINE and stream.read(4) == b"\r\n\r\n"
        if not has_valid_framing or headers.get("WARC-Block-Digest") != _digest(block):
            raise UnfitInputError(f"{path} holds a damaged record")
        yield headers, block


def _page_fields(headers: dict[str, str], block: bytes, path: str) -> dict:
    http_header, _, payload = block.partition(b"\r\n\r\n")
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
    is_response = headers["WARC-Type"] == "response"
    if is_response and hashlib.sha1(payload).digest() != digest:
        raise UnfitInputError(f"{path} holds a payload that fails its digest")
    return {
        "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": None if is_response else int(headers["Refers-To-Page-ID"]),
        "payload_bytes": (
            len(payload)
            if is_response
            else int(http_header.rpartition(b"Content-Length: ")[2])
        ),
        "payload_digest": digest.hex(),
        "payload": payload if is_response else None,
    }


def restore_pages(records: DataFrame) -> DataFrame:
    """Reconstruct ``page_id, url, html`` from archive records, resolving each revisit to its original payload."""
    responses = records.where(col("record_type") == "response")
    originals = responses.select(
        col("page_id").alias("refers_to"), "payload_digest", "payload"
    )
    revisits = (
        records.where(col("record_type") == "revisit")
        .drop("payload")
        .join(originals.distinct(), ["refers_to", "payload_digest"])
    )
    return responses.unionByName(revisits).select(
        "page_id", "url", col("payload").cast("string").alias("html")
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages to a new shared folder, then read the archive back and return its record metadata."""
    folder = f"{new_run_dir(spark)}/warc"
    write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_archive(spark, folder).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "file",
        "record_no",
    )
