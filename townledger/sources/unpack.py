"""Split delivered files into record-aligned blocks for Spark to decode, split and parse.

Spark cannot read ZIP archives or dBASE tables, so Python streams them one block at a time without decoding the
records. Blocks are staged as Parquet, so each archive member is decompressed only once regardless of how many tasks
parse it, and an archive's blocks can be discarded even if corruption is only detected at the end of the file.
"""

import io
import json
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from townledger.execution import materialize, broadcast_if_small
from townledger.sources.landing import normalize_deliveries, open_delivery

BLOCK_BYTES = 256 * 1024

# Target bytes per task. Archives with a larger uncompressed size are split across tasks where possible.
TASK_BYTES_SETTING = "spark.townledger.unpackTaskBytes"
DEFAULT_TASK_BYTES = 32 * 1024 * 1024

_BATCH_BYTES = 8 * 1024 * 1024
_BLOCKS_PER_FILE = 128

_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "period": pa.string(),
        "start": pa.int64(),
        "member_name": pa.string(),
        "header": pa.binary(),
        "first_no": pa.int64(),
        "n_records": pa.int64(),
        "data": pa.binary(),
        "checksum_share": pa.int64(),
        "deferred_path": pa.string(),
        "problem": pa.string(),
    }
)
STAGING_SCHEMA = from_arrow_schema(_BLOCK_ARROW_SCHEMA)

# Exceptions raised by corrupt archives. Filesystem errors are excluded so that the task fails and is retried.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    RuntimeError,
    ValueError,
    struct.error,
)

# The bzip2 codec raises OSError on corruption, so only this message distinguishes it from a filesystem error.
_BZIP2_CORRUPTION_MESSAGE = "Invalid data stream"

# A dBASE III header holds the record count, header length and record length; field descriptors hold a name and width.
_DBASE_HEADER_FORMAT = "<4xIHH20x"
_DBASE_FIELD_FORMAT = "<11s5xB15x"
_DBASE_ENTRY_BYTES = 32
_DBASE_END_OF_FIELDS = 0x0D


class Block(NamedTuple):
    """Consecutive records, with the first record's number and the ``header`` needed to parse them.

    An empty block may carry metadata instead: a byte range's contribution to its member's checksum (contributions
    XOR to zero for a valid member), or the path of an archive deferred to other tasks.
    """

    header: bytes
    first_no: int
    n_records: int
    data: bytes
    member_name: str | None = None
    checksum_share: int = 0
    deferred_path: str | None = None


class UnusableFileError(Exception):
    """Raised at any point while reading blocks to reject a file. The message is the rejection reason."""


def text_blocks(
    stream: BinaryIO, start: int = 0, end: int = sys.maxsize
) -> Iterator[Block]:
    """Yield blocks of the data lines that begin in the byte range ``[start, end)``, numbering lines from 2.

    A file with no data lines yields one empty block containing its header.
    """
    header, line_no = stream.readline(), 2
    position = len(header)
    if start > position:
        position = stream.seek(start - 1) + len(stream.readline())
    while position < end and (
        lines := stream.read(min(BLOCK_BYTES, end - position) - 1) + stream.readline()
    ):
        n_lines = lines.count(b"\n")
        yield Block(header, line_no, n_lines, lines)
        line_no = line_no + n_lines
        position = position + len(lines)
    if position == len(header):
        yield Block(header, line_no, 0, b"")


class DbaseLayout(NamedTuple):
    """Byte layout of a dBASE table's fixed-width records.

    ``header`` is JSON containing ``record_length`` and, under ``fields``, each field's 1-based start and width.
    """

    header: bytes
    n_records: int
    header_length: int
    record_length: int

    def offset(self, record_index: int) -> int:
        return self.header_length + record_index * self.record_length

    def blocks(self, stream: BinaryIO, record_range: range) -> Iterator[Block]:
        """Yield blocks for the 0-based ``record_range``. The stream must be positioned at the start of the range."""
        records_per_block = max(BLOCK_BYTES // self.record_length, 1)
        for first_index in record_range[::records_per_block]:
            count = min(records_per_block, record_range.stop - first_index)
            if (
                len(data := stream.read(count * self.record_length))
                < count * self.record_length
            ):
                raise UnusableFileError("short_table")
            yield Block(self.header, first_index + 1, count, data)


def read_dbase_header(stream: BinaryIO, fields: Sequence[str]) -> DbaseLayout:
    """Parse a dBASE header and check for the required ``fields``, leaving the stream at the first record."""
    file_header = stream.read(_DBASE_ENTRY_BYTES).ljust(_DBASE_ENTRY_BYTES, b"\0")
    n_records, header_length, record_length = struct.unpack(
        _DBASE_HEADER_FORMAT, file_header
    )
    if header_length <= _DBASE_ENTRY_BYTES or record_length == 0:
        raise UnusableFileError("unreadable_table")
    descriptors = stream.read(header_length - _DBASE_ENTRY_BYTES)
    layout, start = {}, 2
    for offset in range(
        0, len(descriptors) - _DBASE_ENTRY_BYTES + 1, _DBASE_ENTRY_BYTES
    ):
        if descriptors[offset] == _DBASE_END_OF_FIELDS:
            break
        name, width = struct.unpack_from(_DBASE_FIELD_FORMAT, descriptors, offset)
        layout[name.partition(b"\0")[0].decode("latin-1").strip().lower()] = (
            start,
            width,
        )
        start += width
    if not layout.keys() >= set(fields):
        raise UnusableFileError("missing_fields")

    header = json.dumps({"record_length": record_length, "fields": layout}).encode()
    return DbaseLayout(header, n_records, header_length, record_length)


def dbase_blocks(stream: BinaryIO, fields: Sequence[str]) -> Iterator[Block]:
    """Read a dBASE table as blocks. It must contain ``fields`` and every record its header declares."""
    layout = read_dbase_header(stream, fields)
    return layout.blocks(stream, range(layout.n_records))


@contextmanager
def reporting_damage(
    problem: str = "unreadable_archive", *more_errors: type[Exception]
) -> Iterator[None]:
    """Re-raise archive corruption errors as ``UnusableFileError``, with ``problem`` as the rejection reason."""
    try:
        yield
    except (*_CORRUPTION_ERRORS, *more_errors, OSError) as error:
        if isinstance(error, OSError) and str(error) != _BZIP2_CORRUPTION_MESSAGE:
            raise
        raise UnusableFileError(problem) from error


def validate_member_offsets(
    archive: zipfile.ZipFile, members: Iterable[zipfile.ZipInfo]
) -> None:
    """Reject out-of-bounds member offsets, which would otherwise be mistaken for filesystem errors."""
    for member in members:
        if not 0 <= member.header_offset <= archive.start_dir:
            raise zipfile.BadZipFile(member.filename)


def find_data_members(
    archive: zipfile.ZipFile, suffix: str, only_first: bool = False
) -> list[zipfile.ZipInfo]:
    """Return the members whose lowercased names end with ``suffix``, rejecting the archive if there are none."""
    members = [
        member
        for member in archive.infolist()
        if member.filename.lower().endswith(suffix)
    ]
    if not members:
        raise UnusableFileError("no_data_member")
    members = members[:1] if only_first else members
    validate_member_offsets(archive, members)
    return members


def iter_member_blocks(
    archive: zipfile.ZipFile,
    member: zipfile.ZipInfo,
    cutter: Callable[[BinaryIO], Iterator[Block]],
) -> Iterator[Block]:
    """Yield the blocks of one member, then read to EOF to trigger checksum verification."""
    with io.BufferedReader(archive.open(member)) as stream:
        yield from (
            block._replace(member_name=member.filename) for block in cutter(stream)
        )
        while stream.read(BLOCK_BYTES):
            pass


def iter_zip_blocks(
    stream: BinaryIO,
    suffix: str,
    cutter: Callable[[BinaryIO], Iterator[Block]],
    only_first: bool = False,
) -> Iterator[Block]:
    """Yield the blocks of each ZIP member matching ``suffix``, in archive order."""
    with reporting_damage():
        archive = zipfile.ZipFile(stream)
        for member in find_data_members(archive, suffix, only_first):
            yield from iter_member_blocks(archive, member, cutter)


def blocks_to_batches(
    splits: Iterable[tuple[dict, Iterator[Block]]],
) -> Iterator[pa.RecordBatch]:
    """Convert blocks to Arrow batches, tagging each row with its split's ``file_id, period, start``.

    A rejected split ends with a row containing the ``problem``.
    """
    rows, batch_bytes = [], 0
    for split_key, blocks in splits:
        try:
            for block in blocks:
                rows.append(split_key | block._asdict())
                batch_bytes += len(block.data)
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _BLOCK_ARROW_SCHEMA)
                    rows, batch_bytes = [], 0
        except UnusableFileError as error:
            rows.append(split_key | {"problem": str(error)})
    yield pa.RecordBatch.from_pylist(rows, _BLOCK_ARROW_SCHEMA)


def _unpack_batches(
    batches: Iterator[pa.RecordBatch], cutter: Callable
) -> Iterator[pa.RecordBatch]:
    def read_blocks(piece: dict) -> Iterator[Block]:
        if not piece["is_complete"]:
            raise UnusableFileError("cut_off")
        with open_delivery(piece["content"], piece["path"]) as stream:
            yield from cutter(stream, piece)

    return blocks_to_batches(
        (
            {name: piece[name] for name in ("file_id", "period", "start")},
            read_blocks(piece),
        )
        for batch in batches
        for piece in batch.to_pylist()
    )


def unpack_splits(
    splits: DataFrame, cutter: Callable[[BinaryIO, dict], Iterator[Block]]
) -> DataFrame:
    """Unpack each split from ``plan_splits`` into blocks by calling ``cutter`` with its open file and its row."""
    return splits.mapInArrow(partial(_unpack_batches, cutter=cutter), STAGING_SCHEMA)


def get_task_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))


def plan_splits(deliveries: DataFrame, splittable: bool) -> DataFrame:
    """Return input splits with ``start`` and ``end`` byte offsets, partitioned for unpacking.

    Inline content is unpacked by the tasks that scan the table. Spark cannot estimate the size of files referenced
    by path, so they are partitioned explicitly: plain text is split into byte ranges, each large split gets its own
    task, and small splits are grouped together.
    """
    files = normalize_deliveries(deliveries).select(
        "file_id", "period", "is_complete", "n_bytes", "content", "path"
    )
    splits = files.withColumns(
        {"start": lit(0).cast("bigint"), "end": lit(None).cast("bigint")}
    )
    if "content" in deliveries.columns:
        return splits

    task_bytes = get_task_bytes(deliveries.sparkSession)
    if splittable:
        offsets = sequence(
            lit(0), greatest(col("n_bytes") - 1, lit(0)), lit(task_bytes)
        )
        splits = files.withColumn("start", explode(offsets)).withColumn(
            "end", col("start") + task_bytes
        )
    splits = materialize(splits)

    size = least("end", "n_bytes") - col("start")
    is_large = size >= task_bytes
    n_large, small_bytes = splits.agg(
        count_if(is_large), zeroifnull(F.sum(when(~is_large, size)))
    ).first()
    small = splits.where(~is_large).repartition(
        small_bytes // task_bytes + 1, "file_id"
    )
    return (
        small.union(
            splits.where(is_large).repartitionByRange(n_large, "file_id", "start")
        )
        if n_large
        else small
    )


def stage(blocks: DataFrame, folder: str) -> DataFrame:
    """Stage blocks as Parquet in a new folder and read them back. Files are kept small to allow parallel reads."""
    writer = blocks.write.option("maxRecordsPerFile", _BLOCKS_PER_FILE).option(
        "parquet.enable.dictionary", False
    )
    writer.parquet(folder)
    return blocks.sparkSession.read.schema(STAGING_SCHEMA).parquet(folder)


def separate_valid_and_rejected(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the staged blocks of valid deliveries and one ``file_id, period, problem`` row per rejected delivery."""
    # Splits are read independently, so record offsets and corruption elsewhere in the file are resolved after staging.
    preceding_splits = (
        Window.partitionBy("file_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    problem = coalesce(
        F.min("problem"), when(bit_xor("checksum_share") != 0, "unreadable_archive")
    )
    corrections = materialize(
        staged.groupBy("file_id", "period", "start")
        .agg(F.sum("n_records").alias("n_records"), problem.alias("problem"))
        .select(
            "file_id",
            "period",
            "start",
            "problem",
            F.sum("n_records").over(preceding_splits).alias("n_before"),
        )
        .where(col("problem").isNotNull() | (col("n_before") > 0))
    )
    valid_blocks = (
        staged.drop("problem")
        .join(
            broadcast_if_small(corrections.drop("period")), ["file_id", "start"], "left"
        )
        .where(col("problem").isNull())
        .withColumn("first_no", col("first_no") + zeroifnull("n_before"))
        .select("file_id", "period", "member_name", "header", "first_no", "data")
    )
    rejected_files = corrections.where(col("problem").isNotNull() & (col("start") == 0))
    return valid_blocks, rejected_files.select("file_id", "period", "problem")


def _read_text_split(stream: BinaryIO, piece: dict) -> Iterator[Block]:
    return text_blocks(stream, piece["start"], piece["end"] or sys.maxsize)


def unpack_text_files(
    deliveries: DataFrame, staging_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the blocks of valid plain-text files and one ``file_id, period, problem`` row per rejected file.

    Both DataFrames are backed by ``staging_dir``, a new folder that must be retained while they are in use.
    """
    return separate_valid_and_rejected(
        stage(
            unpack_splits(plan_splits(deliveries, splittable=True), _read_text_split),
            staging_dir,
        )
    )
