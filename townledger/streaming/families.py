"""State store for families seen by a stream. A batch's cost scales with its size, not with the months it touches.

Each month's families are stored in an LSM-style stack of segments, each less than half the size of the one below.
A batch writes only its delta: new families, and those now known to have been paid on time. The delta becomes the top
segment, compacted with the segments below as needed to maintain the size ratio. Each family is therefore rewritten a
logarithmic number of times, and a family that appears in several segments is merged on read.

Rows within a segment are sorted by the family's hash bucket, so looking up a few families reads only a few pages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_set,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)

from townledger.errors import ConfigurationError
from townledger.execution import materialize, broadcast_if_small
from townledger.storage import read_latest_commit, new_version, read_current

GROUP_KEY = ["mes_referencia", "uf", "siafi"]
N_BUCKETS = 1024

_FAMILY_KEY = [*GROUP_KEY, "nis", "bucket"]
_SEGMENT_SCHEMA = "mes_referencia string, uf string, siafi string, nis string, bucket int, all_late boolean, segment string"


class FamilyStateStore:
    """Family state in ``table`` as of its latest commit, which was written by batch ``batch_id``."""

    def __init__(self, spark: SparkSession, table: str):
        self._spark = spark
        self._table = table
        self._commit = read_latest_commit(spark, table)
        if self._commit["folders"] and not self._commit["note"]:
            raise ConfigurationError(
                f"{table} is not kept in segments; start the stream on a new folder"
            )
        self.batch_id: int = self._commit["note"].get("batch_id", -1)
        self._sizes: dict[str, list[int]] = self._commit["note"].get("sizes", {})

    def _read(self, segments: list[str]) -> DataFrame:
        return read_current(
            self._spark, self._table, segments, empty_schema=_SEGMENT_SCHEMA
        ).drop("segment")

    def in_buckets(self, months: list[str], buckets: list[int]) -> DataFrame:
        """Read the unmerged state rows for the given months and buckets."""
        segments = [
            f"{month}-{level}"
            for month in months
            for level in range(len(self._sizes.get(month, [])))
        ]
        return self._read(segments).filter(
            f"bucket IN ({', '.join(map(str, buckets)) or 'NULL'})"
        )

    def changes(self, payments: DataFrame) -> DataFrame:
        """Return the families in ``payments`` that are new or have their first on-time payment.

        ``all_late`` is the updated state, and ``was_late`` is the previous state (null for new families).
        """
        incoming = materialize(
            payments.dropna(subset="nis")
            .withColumn("bucket", pmod(xxhash64("nis"), lit(N_BUCKETS)).cast("int"))
            .groupBy(_FAMILY_KEY)
            .agg(bool_and("is_late").alias("all_late"))
        )
        existing = (
            self.in_buckets(
                *incoming.agg(
                    collect_set("mes_referencia"), collect_set("bucket")
                ).first()
            )
            .join(broadcast_if_small(incoming), _FAMILY_KEY, "left_semi")
            .groupBy(_FAMILY_KEY)
            .agg(bool_and("all_late").alias("was_late"))
        )
        is_changed = col("was_late").isNull() | (col("was_late") & ~col("all_late"))
        return materialize(
            incoming.join(existing, _FAMILY_KEY, "left").filter(is_changed)
        )

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch's ``changes`` into all affected months in a single commit."""
        sizes = dict(self._sizes)
        segments_to_compact = []
        top_segments = {}
        for month, n_rows in changes.groupBy("mes_referencia").count().collect():
            stack = list(sizes.get(month, []))
            while stack and stack[-1] <= 2 * n_rows:
                n_rows += stack.pop()
                segments_to_compact.append(f"{month}-{len(stack)}")
            top_segments[month], sizes[month] = f"{month}-{len(stack)}", [
                *stack,
                n_rows,
            ]

        rows = changes.select(*_FAMILY_KEY, "all_late")
        if segments_to_compact:
            rows = (
                rows.unionByName(self._read(segments_to_compact))
                .groupBy(_FAMILY_KEY)
                .agg(bool_and("all_late").alias("all_late"))
            )
        segment_by_month = map_from_arrays(
            *(
                lit(list(items)).cast("array<string>")
                for items in (top_segments, top_segments.values())
            )
        )
        rows = rows.withColumn("segment", segment_by_month[col("mes_referencia")])

        metadata = {"batch_id": batch_id, "sizes": sizes}
        with new_version(
            rows, self._table, segments_to_compact, since=self._commit, note=metadata
        ) as version_path:
            sorted_rows = rows.repartitionByRange(
                "segment", "bucket"
            ).sortWithinPartitions("segment", "bucket")
            sorted_rows.write.partitionBy("segment").parquet(version_path)
