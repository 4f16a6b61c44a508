"""Spark execution helpers for checkpointing, size-aware broadcast joins and concurrent actions."""

import atexit
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    floor,
    getbit,
    lit,
    octet_length,
    pmod,
    struct,
    substring,
    xxhash64,
)

from townledger.errors import ConfigurationError

BROADCAST_LIMIT_SETTING = "spark.townledger.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Per-field overhead in a Spark row, added to the field's string length when estimating size.
_BYTES_PER_FIELD = 8

# The join key Bloom filter is 32 MiB, split into bitmaps of the size that Spark's bitmap aggregate produces.
_BITMAPS, _BITS_PER_BITMAP = 8192, 32_768

Result = TypeVar("Result")

_checkpoint_setup_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may do without the setting. It gets a temporary folder that ends with the process.
    """
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if shared_dir is None:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise ConfigurationError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            temp_dir = tempfile.TemporaryDirectory(
                prefix="townledger-", ignore_cleanup_errors=True
            )
            atexit.register(temp_dir.cleanup)
            shared_dir = temp_dir.name
        if (
            checkpoint_dir is None
            or urlsplit(shared_dir).path.rstrip("/") not in checkpoint_dir
        ):
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_run_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/townledger-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and write them to a reliable checkpoint that survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution (AQE) coalesces them."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a config value for the whole session during the block, and restore it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def _fits_broadcast(df: DataFrame) -> bool:
    limit_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    row_bytes = octet_length(struct("*").cast("string")) + _BYTES_PER_FIELD * len(
        df.columns
    )
    [(total_bytes,)] = df.agg(F.sum(row_bytes)).collect()
    return (total_bytes or 0) <= limit_bytes


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Checkpoint derived ``rows`` and add a size-based hint for joining them to a much larger table.

    Within the broadcast limit they are broadcast, so the large table is never shuffled. Above it the join is a
    sort-merge join that shuffles both sides, which lets AQE split skewed partitions.
    """
    return broadcast_if_small(materialize(rows))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Apply the same join hint as ``materialize_lookup`` to an already materialized DataFrame."""
    return broadcast(df) if _fits_broadcast(df) else df.hint("merge")


def fan_out_join(rows: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Join wide ``rows`` one-to-many to a derived ``lookup``, choosing the strategy as in ``materialize_lookup``.

    A shuffle join uses twice the usual number of partitions, because each task sorts both its input for the join and
    its expanded output for the next step. AQE would size the partitions by the input alone.
    """
    lookup_df = materialize(lookup)
    if _fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), keys)
    return rows.repartition(2 * get_shuffle_partitions(rows.sparkSession), *keys).join(
        lookup_df.hint("merge"), keys
    )


def screen_by_key(
    rows: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pre-filter wide ``rows`` to avoid shuffling them all for a join in which few match ``lookup`` on ``key``.

    Returns the candidate rows, the rows that cannot match, and ``lookup`` prepared as by ``materialize_lookup``. If
    the lookup is broadcast, there is no shuffle and all rows are candidates. Otherwise its keys are hashed into a
    fixed-size, single-hash Bloom filter, which is broadcast instead. The filter has no false negatives, even for null
    keys. Its false positive rate is one in 27 at ten million keys and one in three at a hundred million, and it is
    skipped when there are more keys than bits.
    """
    lookup_df = materialize(lookup)
    if _fits_broadcast(lookup_df):
        return rows, rows.limit(0), broadcast(lookup_df)
    if lookup_df.count() > _BITMAPS * _BITS_PER_BITMAP:
        return rows, rows.limit(0), lookup_df.hint("merge")

    def hash_to_position(value: Column) -> tuple[Column, Column]:
        hashed = pmod(
            xxhash64(value.try_cast(rows.schema[key].dataType)),
            lit(_BITMAPS * _BITS_PER_BITMAP),
        )
        return floor(hashed / _BITS_PER_BITMAP), hashed % _BITS_PER_BITMAP

    bucket, bit = hash_to_position(col(key))
    # Repartition before aggregating, since each task's partial bitmaps would be larger to shuffle than the keys.
    bitmaps = materialize(
        lookup_df.select(bucket.alias("number"), bit.alias("bit"))
        .repartition("number")
        .groupBy("number")
        .agg(bitmap_construct_agg("bit").alias("bitmap"))
    )
    bucket, bit = hash_to_position(rows[key])
    byte = conv(
        F.hex(substring(bitmaps["bitmap"], (bit / 8).cast("int") + 1, 1)), 16, 10
    ).cast("int")
    is_bit_set = (bucket == bitmaps["number"]) & (
        getbit(byte, (bit % 8).cast("int")) == 1
    )
    candidate_df = rows.join(broadcast(bitmaps), is_bit_set, "left_semi")
    unmatched_df = rows.join(broadcast(bitmaps), is_bit_set, "left_anti")
    return candidate_df, unmatched_df, lookup_df.hint("merge")


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent Spark actions concurrently so that small stages do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
