"""Land an exact copy of every source file, so that a month can be rebuilt after the agency republishes.

A delivery has ``file_id, feed, competencia, file_name, landed_at, declared_bytes`` and either inline bytes in
``content``, or a ``path`` and ``n_bytes``. Path-based files are streamed and can be any size.

A single log records the deliveries of all runs and flags the current copy of each file. Copies are immutable, and
their names are prefixed with the ``file_id``. The log is committed after the copies are written, so an interrupted
run leaves the previous copies current.
"""

import hashlib
import io
import shutil
import uuid
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    element_at,
    last,
    length,
    lit,
    max_by,
    spark_partition_id,
    split,
    struct,
    udf,
    when,
    xxhash64,
    zeroifnull,
)

from townledger import schemas
from townledger.execution import materialize_lookup, materialize, new_run_dir
from townledger.filesystem import FileSystem, resolve_arrow_path
from townledger.storage import (
    read_latest_commit,
    new_version,
    collect_periods,
    read_current,
)

FILE_KEY = ["feed", "period", "file_name"]
ACCEPTED_OUTCOMES = ("stored", "replaced")

LOG_SCHEMA = (
    "file_id bigint, feed string, period string, file_name string, n_bytes bigint, outcome string, is_held boolean,"
    " landed_at timestamp_ntz, copy string"
)

_MAX_NAME_LENGTH = 160


def list_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """List the files under ``<folder>/<feed>/<period>/`` as deliveries, without reading their contents."""
    path_parts = split("path", "/")
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folder)
        .select(
            xxhash64("path", "modificationTime", "length")
            .bitwiseAND(2**63 - 1)
            .alias("file_id"),
            element_at(path_parts, -3).alias("feed"),
            element_at(path_parts, -2).alias("competencia"),
            element_at(path_parts, -1).alias("file_name"),
            col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
            col("length").alias("declared_bytes"),
            col("length").alias("n_bytes"),
            "path",
        )
    )


def normalize_deliveries(deliveries: DataFrame) -> DataFrame:
    """Normalize inline and path-based deliveries to one schema, adding ``period`` and ``is_complete``."""
    if "content" in deliveries.columns:
        missing_cols = {
            "path": lit(None).cast("string"),
            "n_bytes": length("content").cast("bigint"),
        }
    else:
        missing_cols = {"content": lit(None).cast("binary")}
    declared_size = zeroifnull("declared_bytes")
    return deliveries.withColumns(missing_cols).withColumns(
        {
            "period": col("competencia"),
            "is_complete": (declared_size == 0) | (declared_size == col("n_bytes")),
        }
    )


def open_delivery(content: bytes | None, path: str | None) -> BinaryIO:
    """Open a delivery as a seekable binary stream, for use inside a Spark task."""
    if content is not None:
        return io.BytesIO(content)
    fs, resolved_path = resolve_arrow_path(path)
    return io.BufferedReader(fs.open_input_file(resolved_path))


def with_content(deliveries: DataFrame) -> DataFrame:
    """Apply ``normalize_deliveries`` and load path-based files into ``content``. For small files only."""

    @udf("binary", useArrow=True)
    def read_file_bytes(path: str) -> bytes:
        with open_delivery(None, path) as stream:
            return stream.read()

    files = normalize_deliveries(deliveries)
    # Marked nondeterministic only to stop Catalyst from re-reading the file for every reference to the column.
    content = (
        col("content")
        if "content" in deliveries.columns
        else read_file_bytes.asNondeterministic()("path")
    )
    return files.withColumn("content", content)


def read_delivery_log(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read the log of deliveries from all runs."""
    return read_current(
        spark, f"{warehouse}/bronze/landing_log", empty_schema=LOG_SCHEMA
    )


def with_last_non_null(
    deliveries: DataFrame, output_col: str, value: Column
) -> DataFrame:
    """Add ``output_col`` with the last non-null ``value`` among earlier deliveries of the same file.

    To avoid sorting a frequently delivered file's history in one skewed task, deliveries are range-partitioned
    into roughly equal sizes, and only the last value of each range is carried forward.
    """
    partitioned = materialize(
        deliveries.withColumn("value", value)
        .repartitionByRange(*FILE_KEY, "landed_at", "file_id")
        .withColumn("range", spark_partition_id())
    )
    last_value = last("value", ignorenulls=True)
    cross_range_window = (
        Window.partitionBy(*FILE_KEY)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_values = (
        partitioned.groupBy(*FILE_KEY, "range")
        .agg(
            max_by(
                "value", when(col("value").isNotNull(), struct("landed_at", "file_id"))
            ).alias("value")
        )
        .select(
            *FILE_KEY, "range", last_value.over(cross_range_window).alias("carried")
        )
    )
    within_range_window = (
        Window.partitionBy(*FILE_KEY, "range")
        .orderBy("landed_at", "file_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return partitioned.join(carried_values, [*FILE_KEY, "range"]).select(
        *deliveries.columns,
        coalesce(last_value.over(within_range_window), "carried").alias(output_col),
    )


def classify_deliveries(
    deliveries: DataFrame, log: DataFrame, force: bool = False
) -> DataFrame:
    """Assign an ``outcome`` to each delivery not yet in ``log``, in arrival order.

    A truncated delivery has no effect. A complete one replaces the current copy only if it declares a different size
    or ``force`` is set. ``force`` also retries skipped deliveries that arrived after the current copy.
    """
    arrival_order = struct("landed_at", "file_id")
    current_copies = log.filter(col("is_held")).select(
        *FILE_KEY,
        col("n_bytes").alias("stored_bytes"),
        arrival_order.alias("held_since"),
    )
    candidates = (
        normalize_deliveries(deliveries)
        .select(
            "file_id",
            *FILE_KEY,
            "n_bytes",
            "landed_at",
            "declared_bytes",
            "is_complete",
        )
        .join(current_copies, FILE_KEY, "left")
        .join(
            log.select("file_id", col("outcome").alias("logged_as")), "file_id", "left"
        )
    )
    should_retry = (
        lit(force)
        & (col("logged_as") == "skipped")
        & (arrival_order > col("held_since"))
    )
    candidates = materialize(
        candidates.filter(col("logged_as").isNull() | should_retry)
    )

    # After a complete delivery with a declared size, accepted or skipped, the current copy always has that size.
    declared_size = when(
        col("is_complete") & (col("declared_bytes") != 0), col("n_bytes")
    )
    first_deliveries = (
        candidates.filter(col("is_complete"))
        .groupBy(FILE_KEY)
        .agg(F.min(struct("landed_at", "file_id", "n_bytes")).alias("first"))
    )
    first_size = when(col("first.file_id") != col("file_id"), col("first.n_bytes"))
    current_size = coalesce("announced_before", "stored_bytes", first_size)
    outcome = (
        when(~col("is_complete"), "incomplete")
        .when(current_size.isNull(), "stored")
        .when(lit(force) | (declared_size != current_size), "replaced")
        .otherwise("skipped")
    )
    return (
        with_last_non_null(candidates, "announced_before", declared_size)
        .join(first_deliveries, FILE_KEY, "left")
        .select("file_id", *FILE_KEY, "n_bytes", outcome.alias("outcome"), "landed_at")
    )


def _sanitize_file_name(name: str) -> str:
    """Escape an untrusted name into a collision-free, non-hidden file name that is safe from path traversal."""
    escaped = quote(name, safe="")
    if not escaped or escaped[0] in "._":
        escaped = f"%{escaped[:1].encode().hex().upper()}{escaped[1:]}"
    if len(escaped) > _MAX_NAME_LENGTH:
        escaped = f"{escaped[: _MAX_NAME_LENGTH // 2]}+{hashlib.sha256(name.encode()).hexdigest()}"
    return escaped


def _copy_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Copy each delivery to a hidden temp file and rename it on completion, skipping files already copied."""
    fs, root = resolve_arrow_path(folder)
    for batch in batches:
        copy_paths = []
        for delivery in batch.to_pylist():
            feed, period, name = (
                _sanitize_file_name(delivery[key_col]) for key_col in FILE_KEY
            )
            copy_paths.append(f"{feed}/{period}/{delivery['file_id']}-{name}")
            if not fs.get_file_info(f"{root}/{copy_paths[-1]}").is_file:
                temp_path = f"{root}/{feed}/{period}/.{uuid.uuid4().hex}.partial"
                fs.create_dir(f"{root}/{feed}/{period}")
                with (
                    open_delivery(delivery["content"], delivery["path"]) as source,
                    fs.open_output_stream(temp_path, compression=None) as sink,
                ):
                    shutil.copyfileobj(source, sink)
                fs.move(temp_path, f"{root}/{copy_paths[-1]}")
        yield pa.record_batch(
            {"file_id": batch["file_id"], "new_copy": pa.array(copy_paths, pa.string())}
        )


def land_deliveries(
    deliveries: DataFrame, warehouse: str, force: bool = False
) -> DataFrame:
    """Incrementally land ``deliveries`` in the warehouse and return the full delivery log.

    ``copy`` is a current file's path relative to ``bronze/files``. Deliveries that are already logged have no effect,
    so reruns are idempotent, and only periods with new deliveries are rewritten.
    """
    spark = deliveries.sparkSession
    table = f"{warehouse}/bronze/landing_log"
    base_commit = read_latest_commit(spark, table)
    new_entries = materialize(
        classify_deliveries(
            deliveries, read_current(spark, table, empty_schema=LOG_SCHEMA), force
        )
    )
    periods = collect_periods(new_entries)
    if not periods:
        return read_current(spark, table, empty_schema=LOG_SCHEMA)

    entries = (
        read_current(spark, table, periods, empty_schema=LOG_SCHEMA)
        .join(new_entries, "file_id", "left_anti")
        .unionByName(new_entries, allowMissingColumns=True)
    )
    is_new = col("is_held").isNull()
    current_copies = materialize(
        entries.filter(
            col("is_held") | (is_new & col("outcome").isin(*ACCEPTED_OUTCOMES))
        )
        .groupBy(FILE_KEY)
        .agg(
            F.max(
                struct(is_new, "landed_at", "file_id", col("copy").alias("old_copy"))
            ).alias("last")
        )
        .select("last.file_id", "last.old_copy")
    )

    files_dir = FileSystem(spark, warehouse).qualified(f"{warehouse}/bronze/files")
    new_copies = materialize(
        normalize_deliveries(deliveries)
        .join(
            materialize_lookup(current_copies.filter(col("old_copy").isNull())),
            "file_id",
            "left_semi",
        )
        .select("file_id", *FILE_KEY, "content", "path")
        .mapInArrow(
            partial(_copy_files, folder=files_dir), "file_id bigint, new_copy string"
        )
    )

    copy_path = coalesce("old_copy", "new_copy")
    log = entries.join(
        current_copies.join(new_copies, "file_id", "left"), "file_id", "left"
    ).select(
        "file_id",
        *FILE_KEY,
        "n_bytes",
        "outcome",
        copy_path.isNotNull().alias("is_held"),
        "landed_at",
        copy_path.alias("copy"),
    )
    with new_version(log, table, periods, since=base_commit) as version_dir:
        log.write.partitionBy("period").parquet(version_dir)
    return read_current(spark, table)


def get_current_copies(log: DataFrame, warehouse: str) -> DataFrame:
    """Return the current copies in ``log`` as path-based deliveries that point to the landed files."""
    files_dir = FileSystem(log.sparkSession, warehouse).qualified(
        f"{warehouse}/bronze/files"
    )
    return log.filter(col("is_held")).select(
        "file_id",
        "feed",
        col("period").alias("competencia"),
        "file_name",
        col("n_bytes").alias("declared_bytes"),
        "n_bytes",
        concat(lit(f"{files_dir}/"), "copy").alias("path"),
    )


def bronze_land_files(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Land an exact copy of each source file and return the outcome of every delivery."""
    deliveries = spark.read.schema(schemas.DELIVERIES_SCHEMA).parquet(
        f"{data_dir}/landed_files.parquet"
    )
    return land_deliveries(deliveries, warehouse or new_run_dir(spark), force).drop(
        "landed_at", "copy"
    )
