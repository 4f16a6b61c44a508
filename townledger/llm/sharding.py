"""Split a table into sorted shards of roughly equal byte size using histogram sort.

Spark's range partitioning balances sampled row counts rather than bytes, and its boundaries vary between runs. This
module computes splitters from exact counts instead. Each round sums the bytes between probe keys across all
partitions, then refines the buckets where a splitter is still too far from its target. These rounds read only keys
and sizes; full rows are shuffled once. All row-level work uses native Spark expressions.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    get,
    lit,
    lpad,
    octet_length,
    row_number,
    split,
    struct,
    unhex,
    when,
    xxhash64,
)

from townledger.errors import ConfigurationError
from townledger.execution import materialize

# Cap the histogram at about 200,000 buckets to bound driver memory. Larger inputs get larger ranges.
MAX_RANGES = 32_768
_PROBES_PER_ROUND = 4_096
_MIN_PROBES_PER_BUCKET = 4

_PROBE_DIGITS = 10
_MAX_KEY_SENTINEL = "G"

# Ranges within a shard only add parallelism, so their splitters may be off by this fraction of a range.
_INNER_TOLERANCE = 0.25

DOCUMENT_SIZES_SQL = (
    "SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents"
)


class KeyRange(NamedTuple):
    """A range of hex-encoded keys, from ``first_key`` (inclusive) to the start of the next range (exclusive)."""

    first_key: str
    rows_below: int


def range_index(hex_key: Column, splitters: Sequence[str]) -> Column:
    """Return the number of sorted ``splitters`` less than or equal to ``hex_key``, using binary search."""
    if not splitters:
        return lit(0)
    # A single string that Catalyst constant-folds into an array is much cheaper to plan than one literal per splitter.
    splitter_array = split(lit(",".join(splitters)), ",")
    strides = [2**power for power in reversed(range(len(splitters).bit_length()))]
    return aggregate(
        lit(strides),
        lit(0),
        lambda acc, stride: when(
            get(splitter_array, acc + stride - 1) <= hex_key, acc + stride
        ).otherwise(acc),
    )


def _probes_between(min_key: str, max_key: str, count: int) -> set[str]:
    """Return evenly spaced probe keys, at least one of which separates ``min_key`` from ``max_key``."""
    prefix = commonprefix([min_key, max_key])
    end = len(prefix) + _PROBE_DIGITS
    low, high = (
        int(key[len(prefix) : end].ljust(_PROBE_DIGITS, "0"), 16)
        for key in (min_key, max_key)
    )
    evenly_spaced = (low + (high - low) * step // count for step in range(1, count))
    return {
        max_key[:end],
        *(f"{prefix}{digits:0{_PROBE_DIGITS}X}" for digits in evenly_spaced),
    }


def find_ranges(
    keys: DataFrame,
    shards: int,
    tolerance: float,
    range_bytes: int,
    min_ranges: int = 1,
) -> list[KeyRange]:
    """Compute key ranges of about ``range_bytes`` from ``hex_key, size`` rows, with the same number in each shard.

    The byte offset of each shard boundary is within ``tolerance`` times the mean shard size of its target. If a
    skewed key makes that impossible, the nearest splitter is used. The result is deterministic for the same data.
    """
    keys = materialize(keys.select("hex_key", "size"))

    def compute_histogram(probes: Sequence[str]) -> list:
        buckets = (
            keys.withColumn("bucket", range_index(col("hex_key"), probes))
            .groupBy("bucket")
            .agg(
                F.min("hex_key").alias("first"),
                F.max("hex_key").alias("last"),
                F.sum("size").alias("size"),
                F.count("*").alias("rows"),
            )
        )
        return sorted(buckets.collect())

    buckets = compute_histogram([])
    total = sum(bucket.size for bucket in buckets)
    if total == 0:
        return [KeyRange("", 0)] * shards
    ranges_per_shard = max(
        1,
        min(
            math.ceil(max(min_ranges, total / range_bytes) / shards),
            MAX_RANGES // shards,
        ),
    )
    n_ranges = shards * ranges_per_shard

    while True:
        edges = [*(bucket.first for bucket in buckets), _MAX_KEY_SENTINEL]
        byte_offsets = [0, *accumulate(bucket.size for bucket in buckets)]
        row_offsets = [0, *accumulate(bucket.rows for bucket in buckets)]
        ranges, probes, buckets_to_refine = [KeyRange("", 0)], set(), set()
        for i in range(1, n_ranges):
            target = total * i // n_ranges
            max_error = (
                _INNER_TOLERANCE * total / n_ranges
                if i % ranges_per_shard
                else tolerance * total / shards
            )
            bucket_idx = bisect_right(byte_offsets, target) - 1
            error, nearest = min(
                (abs(byte_offsets[edge] - target), edge)
                for edge in (bucket_idx, bucket_idx + 1)
            )
            ranges.append(KeyRange(edges[nearest], row_offsets[nearest]))
            probes.update(edges[bucket_idx : bucket_idx + 2])
            if (
                error > max_error
                and buckets[bucket_idx].first != buckets[bucket_idx].last
            ):
                buckets_to_refine.add(buckets[bucket_idx])
        if not buckets_to_refine:
            return ranges
        for bucket in buckets_to_refine:
            count = max(
                _MIN_PROBES_PER_BUCKET, _PROBES_PER_ROUND // len(buckets_to_refine)
            )
            probes |= _probes_between(bucket.first, bucket.last, count)
        buckets = compute_histogram(sorted(probes))


def histogram_sort(
    df: DataFrame,
    key: Column,
    size: Column,
    shards: int,
    tolerance: float = 0.002,
    range_bytes: int = 128 * 1024 * 1024,
    min_ranges: int = 48,
) -> DataFrame:
    """Sort ``df`` by a string or binary ``key``, adding zero-based ``shard`` and ``slot`` (position in the shard).

    Each shard is a key range whose total ``size`` is within twice ``tolerance`` of the mean, or within one key's size
    if that is larger. Shards are sorted in tasks of about ``range_bytes``, so shard count does not limit parallelism.

    Null keys sort first and null sizes count as 0. Rows with equal keys, including duplicates, get adjacent slots in
    the same shard. Some shards are empty if there are fewer keys than shards, and empty input produces empty output.
    Existing ``shard`` and ``slot`` columns are overwritten; all other columns are preserved.
    """
    if not 1 <= shards <= MAX_RANGES:
        raise ConfigurationError(f"shards must be from 1 to {MAX_RANGES}")
    keyed = df.select(
        struct("*").alias("row"),
        coalesce(F.hex(key), lit("")).alias("hex_key"),
        coalesce(size, lit(0)).cast("bigint").alias("size"),
    )
    ranges = find_ranges(keyed, shards, tolerance, range_bytes, min_ranges)
    ranges_per_shard = len(ranges) // shards
    slot_offsets = [
        r.rows_below - ranges[i - i % ranges_per_shard].rows_below
        for i, r in enumerate(ranges)
    ]
    slot_offset = split(lit(",".join(map(str, slot_offsets))), ",").cast(
        "array<bigint>"
    )[col("range")]

    ranked = (
        keyed.withColumn(
            "range", range_index(col("hex_key"), [r.first_key for r in ranges[1:]])
        )
        .repartitionById(len(ranges), "range")
        .withColumn(
            "slot",
            slot_offset
            + row_number().over(Window.partitionBy("range").orderBy("hex_key"))
            - 1,
        )
    )
    shard = floor(col("range") / ranges_per_shard).cast("int")
    return ranked.select(
        col("row").withField("shard", shard).withField("slot", col("slot")).alias("row")
    ).select("row.*")


def assign_shards(
    documents: DataFrame, shards: int, tolerance: float = 0.002
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns to documents using ``histogram_sort``.

    Size is the text's UTF-8 byte length (0 if null) plus one for a separator. Rows are ordered by text hash, then
    ``doc_id``, which mixes sources evenly and splits duplicate texts across shards only when needed for balance.
    """
    sized = documents.withColumn(
        "size", coalesce(octet_length("text"), lit(0)).cast("bigint") + 1
    )
    key_parts = [
        lpad(F.hex(column), 16, "0") for column in (xxhash64("text"), col("doc_id"))
    ]
    return histogram_sort(
        sized, unhex(concat_ws("", *key_parts)), col("size"), shards, tolerance
    )


def write_shards(documents: DataFrame, folder: str, shards: int) -> None:
    """Write documents to a new ``folder`` as Parquet partitioned by shard, with file names sorting in slot order."""
    assign_shards(documents, shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(folder)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight size-balanced shards and return their positions and post-shuffle text checksums."""
    sharded = assign_shards(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"),
        shards=8,
    )
    return sharded.select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
