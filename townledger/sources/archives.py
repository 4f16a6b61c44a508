"""Parallel reads of ZIP archives, with partitions planned from the central directory.

Each data member can be decompressed independently. An uncompressed dBASE member can be split further into record
ranges, since its header determines each record's offset. Small archives do not benefit from splitting and are
unpacked by a single task. The rest are read through the ``zip_members`` data source, which can also be used directly:

    spark.dataSource.register(ZipMembers)
    spark.read.format("zip_members").option("suffix", ".csv").load("hdfs://cluster/benefits/202512")
"""

import json
import zipfile
import zlib
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from townledger.filesystem import FileSystem, resolve_arrow_path, write_file_if_absent
from townledger.sources.landing import open_delivery
from townledger.sources.unpack import (
    BLOCK_BYTES,
    DEFAULT_TASK_BYTES,
    STAGING_SCHEMA,
    Block,
    UnusableFileError,
    blocks_to_batches,
    unpack_splits,
    find_data_members,
    dbase_blocks,
    iter_member_blocks,
    read_dbase_header,
    reporting_damage,
    plan_splits,
    separate_valid_and_rejected,
    stage,
    get_task_bytes,
    text_blocks,
    iter_zip_blocks,
)

# The CRC-32 polynomial and x^8, both in the bit-reflected form used by ZIP.
_CRC_POLYNOMIAL, _ONE_BYTE = 0xEDB88320, 1 << 23

# Every task reads the full central directory, so members below this fraction of the total size are grouped together.
_MIN_SHARE = 1 / 256

# Number of central directories fetched concurrently.
_PLANNING_THREADS = 16


class ArchiveLayout(NamedTuple):
    """Selects data members by ``suffix``. If ``dbase_fields`` is set, only the first is read, as a dBASE table."""

    suffix: str
    dbase_fields: Sequence[str] = ()

    @property
    def cutter(self) -> Callable[[BinaryIO], Iterator[Block]]:
        return (
            partial(dbase_blocks, fields=self.dbase_fields)
            if self.dbase_fields
            else text_blocks
        )

    def members(self, archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
        return find_data_members(
            archive, self.suffix, only_first=bool(self.dbase_fields)
        )


@dataclass
class ArchivePartition(InputPartition):
    """Input for one task: a range of data ``members`` by index, or a range of ``records`` within one member."""

    origin: dict
    path: str
    members: range
    records: range | None = None


def plan_partitions(
    archive: zipfile.ZipFile, layout: ArchiveLayout, task_bytes: int
) -> list[tuple[range, range | None]]:
    """Return each partition's member and record ranges, reading only the central directory and any dBASE header."""
    members = layout.members(archive)
    if layout.dbase_fields and members[0].compress_type == zipfile.ZIP_STORED:
        with archive.open(members[0]) as stream:
            table = read_dbase_header(stream, layout.dbase_fields)
        records = range(table.n_records)
        step = max(task_bytes // table.record_length, 1)
        if len(records) > step and table.offset(len(records)) <= members[0].file_size:
            return [
                (range(1), records[start : start + step]) for start in records[::step]
            ]

    target_bytes = min(
        task_bytes, _MIN_SHARE * sum(member.file_size for member in members)
    )
    partitions, start, partition_bytes = [], 0, 0
    for stop, member in enumerate(members, 1):
        partition_bytes += member.file_size
        if partition_bytes > target_bytes or stop == len(members):
            partitions.append((range(start, stop), None))
            start, partition_bytes = stop, 0
    return partitions


def _gf2_multiply(left: int, right: int) -> int:
    product = 0
    for bit in reversed(range(32)):
        product ^= right * (left >> bit & 1)
        right = right >> 1 ^ _CRC_POLYNOMIAL * (right & 1)
    return product


def crc32_contribution(crc: int, bytes_after: int) -> int:
    """Return a byte range's contribution to its member's CRC-32, which is the XOR of all contributions."""
    power = _ONE_BYTE
    while bytes_after > 0:
        crc = _gf2_multiply(crc, power) if bytes_after & 1 else crc
        power = _gf2_multiply(power, power)
        bytes_after = bytes_after >> 1
    return crc


def _read_range_blocks(
    archive: zipfile.ZipFile,
    member: zipfile.ZipInfo,
    layout: ArchiveLayout,
    records: range,
) -> Iterator[Block]:
    """Yield the blocks for a record range of an uncompressed dBASE table, followed by a checksum block.

    The first range's checksum also covers the header, and the last range's covers any trailing bytes.
    """
    with archive.open(member) as stream:
        table = read_dbase_header(stream, layout.dbase_fields)
        start = stream.seek(table.offset(records.start) if records.start else 0)
        crc = zlib.crc32(stream.read(table.offset(records.start) - start))
        for block in table.blocks(stream, records):
            crc = zlib.crc32(block.data, crc)
            yield block._replace(member_name=member.filename)
        while records.stop == table.n_records and (tail := stream.read(BLOCK_BYTES)):
            crc = zlib.crc32(tail, crc)
        contribution = crc32_contribution(crc, member.file_size - stream.tell()) ^ (
            0 if records.start else member.CRC
        )
    yield Block(
        table.header,
        records.stop + 1,
        0,
        b"",
        member.filename,
        checksum_share=contribution,
    )


class _ArchivePartitionReader(DataSourceReader):
    def __init__(self, files: list[dict], layout: ArchiveLayout, task_bytes: int):
        self.files = files
        self.layout = layout
        self.task_bytes = task_bytes

    def _pieces_of(self, file: dict) -> list[ArchivePartition]:
        origin = {
            "file_id": file.get("file_id"),
            "period": file.get("period"),
            "start": 0,
        }
        try:
            with open_delivery(None, file["path"]) as stream, reporting_damage():
                plan = plan_partitions(
                    zipfile.ZipFile(stream), self.layout, self.task_bytes
                )
        except UnusableFileError:
            # Plan a single partition, whose task will hit the same error and report it as a row.
            plan = [(range(1), None)]
        return [ArchivePartition(origin, file["path"], *ranges) for ranges in plan]

    def partitions(self) -> list[ArchivePartition]:
        with ThreadPoolExecutor(_PLANNING_THREADS) as pool:
            return [
                partition
                for partitions in pool.map(self._pieces_of, self.files)
                for partition in partitions
            ]

    def _blocks(self, partition: ArchivePartition) -> Iterator[Block]:
        with open_delivery(None, partition.path) as stream, reporting_damage():
            archive = zipfile.ZipFile(stream)
            for member in self.layout.members(archive)[
                partition.members.start : partition.members.stop
            ]:
                if partition.records is None:
                    yield from iter_member_blocks(archive, member, self.layout.cutter)
                else:
                    yield from _read_range_blocks(
                        archive, member, self.layout, partition.records
                    )

    def read(self, partition: ArchivePartition | None) -> Iterator[pa.RecordBatch]:
        return blocks_to_batches(
            [(partition.origin, self._blocks(partition))] if partition else []
        )


def list_archives(path: str) -> list[str]:
    """Return ``[path]`` for a file, or the sorted ZIP paths anywhere under a directory. Requires a URI scheme."""
    filesystem, location = resolve_arrow_path(path)
    if filesystem.get_file_info(location).is_file:
        return [path]
    entries = filesystem.get_file_info(
        pyarrow.fs.FileSelector(location, recursive=True)
    )
    zip_paths = sorted(
        entry.path
        for entry in entries
        if entry.is_file and entry.path.lower().endswith(".zip")
    )
    return [
        f"{path.rstrip('/')}/{zip_path.removeprefix(location).lstrip('/')}"
        for zip_path in zip_paths
    ]


class ZipMembers(DataSource):
    """Data source that reads blocks of raw records from ZIP archives, partitioned by member or record range.

    Small members are grouped into one partition. Corrupt data produces a row with ``problem`` set, which invalidates
    the whole archive.

    Options:
        path: An archive or directory. Archives found by ``list_archives`` get a sequential ``file_id`` from 0.
        files: A JSON list of ``file_id, period, path`` objects, used instead of ``path``.
        suffix: The file name suffix of the data members.
        dbaseFields: The comma-separated fields that a dBASE table must have.
        taskBytes: The target size of a record range, in bytes.
    """

    @classmethod
    def name(cls) -> str:
        return "zip_members"

    def schema(self) -> StructType:
        return STAGING_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        if "files" in self.options:
            files = json.loads(self.options["files"])
        else:
            files = [
                {"file_id": file_id, "path": path}
                for file_id, path in enumerate(list_archives(self.options["path"]))
            ]
        fields = [
            field for field in self.options.get("dbaseFields", "").split(",") if field
        ]
        layout = ArchiveLayout(self.options.get("suffix", ".csv"), fields)
        return _ArchivePartitionReader(
            files, layout, int(self.options.get("taskBytes", DEFAULT_TASK_BYTES))
        )


def _unpack_or_defer(
    stream: BinaryIO, file: dict, layout: ArchiveLayout, task_bytes: int, folder: str
) -> Iterator[Block]:
    """Yield an archive's blocks, or only a marker with its path if it should be split across tasks."""
    with reporting_damage():
        archive = zipfile.ZipFile(stream)
        is_large = (
            sum(member.file_size for member in layout.members(archive)) > task_bytes
        )
        should_defer = (
            is_large and len(plan_partitions(archive, layout, task_bytes)) > 1
        )
    if should_defer:
        path = file["path"] or f"{folder}/{file['file_id']}.zip"
        # Write inline content to a file so that other tasks can seek within it.
        if not file["path"]:
            write_file_if_absent(path, file["content"])
        yield Block(b"", 0, 0, b"", deferred_path=path)
    else:
        yield from iter_zip_blocks(
            stream, layout.suffix, layout.cutter, only_first=bool(layout.dbase_fields)
        )


def stage_archives(
    deliveries: DataFrame, layout: ArchiveLayout, scratch: str
) -> DataFrame:
    """Unpack zipped deliveries into staged blocks. The driver collects metadata only for multi-task archives."""
    spark = deliveries.sparkSession
    task_bytes = get_task_bytes(deliveries.sparkSession)
    folder = FileSystem(spark, scratch).qualified(f"{scratch}/archives")
    block_reader = partial(
        _unpack_or_defer, layout=layout, task_bytes=task_bytes, folder=folder
    )
    staged = stage(
        unpack_splits(plan_splits(deliveries, splittable=False), block_reader),
        f"{scratch}/whole",
    )

    deferred = staged.select(
        "file_id", "period", col("deferred_path").alias("path")
    ).dropna(subset="path")
    if not (files := [row.asDict() for row in deferred.collect()]):
        return staged
    # Spark resolves Python data sources through the calling thread's active session, which is unset in a new thread.
    getattr(spark._jvm, "org.apache.spark.sql.classic.SparkSession").setActiveSession(
        spark._jsparkSession
    )
    spark.dataSource.register(ZipMembers)
    deferred_blocks = spark.read.format(ZipMembers.name()).load(
        files=json.dumps(files),
        suffix=layout.suffix,
        dbaseFields=",".join(layout.dbase_fields),
        taskBytes=task_bytes,
    )
    return staged.filter(col("deferred_path").isNull()).union(
        stage(deferred_blocks, f"{scratch}/shared")
    )


def split_archives(
    deliveries: DataFrame, layout: ArchiveLayout, scratch: str
) -> tuple[DataFrame, DataFrame]:
    """Return the blocks of valid archives, and ``file_id, period, problem`` for each rejected archive.

    Both DataFrames are backed by ``scratch``, a new directory that must exist for as long as they are in use.
    """
    return separate_valid_and_rejected(stage_archives(deliveries, layout, scratch))
