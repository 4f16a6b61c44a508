"""Running sums and ranks over groups of any size.

A plain window sorts each group in one task. Here each group is range-partitioned and summed in parallel, and
only one subtotal per partition passes through a window over the whole group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from townledger.execution import materialize


def with_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    amount_cols: Sequence[str],
) -> DataFrame:
    """Add an exclusive running sum and a group total for each of ``amount_cols``.

    The new columns are ``<amount>_before`` and ``<amount>_total``. Null amounts count as 0, null keys form their own
    group, and ties in ``order_cols`` are ordered nondeterministically. ``df`` is read twice, first to sample the
    range boundaries.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "range_no", spark_partition_id()
        )
    )

    # A struct join key is null-safe: it matches even when one of its fields is null.
    join_key = struct("range_no", *group_cols).alias("stretch")
    group_window = Window.partitionBy(*group_cols)
    preceding_ranges = group_window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*group_cols, "range_no")
        .agg(*(zeroifnull(F.sum(amount)).alias(amount) for amount in amount_cols))
        .select(
            join_key,
            *(
                F.sum(amount).over(preceding_ranges).alias(f"{amount}_before")
                for amount in amount_cols
            ),
            *(
                F.sum(amount).over(group_window).alias(f"{amount}_total")
                for amount in amount_cols
            ),
        )
    )

    preceding_rows = (
        Window.partitionBy("stretch")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_sums = {
        f"{amount}_before": zeroifnull(f"{amount}_before")
        + zeroifnull(F.sum(amount).over(preceding_rows))
        for amount in amount_cols
    }
    joined = partitioned.select(*df.columns, join_key).join(
        offsets.hint("shuffle_hash"), "stretch"
    )
    return joined.withColumns(running_sums).drop("stretch")


def with_positions(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, the zero-based row number within each group, and the ``group_size``."""
    running_counts = with_running_sums(
        df.withColumn("rows", lit(1)), group_cols, order_cols, ["rows"]
    )
    return running_counts.drop("rows").withColumnsRenamed(
        {"rows_before": "position", "rows_total": "group_size"}
    )


def with_count_below(
    df: DataFrame, group_cols: Sequence[str], value_col: str, spread_by: str
) -> DataFrame:
    """Add ``n_below``, the number of the group's rows with a strictly lower ``value_col``, and the ``group_size``.

    Only counts per distinct value are sorted. Rows are salted with a hash of ``spread_by``, so even a value shared by
    a third of the group does not cause skew. Nulls sort first. ``df`` is read twice.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("salt", pmod(xxhash64(spread_by), lit(n_salts)))
    counts = salted.groupBy(*group_cols, value_col, "salt").agg(
        count("*").alias("rows")
    )

    join_key = struct(*group_cols, value_col, "salt").alias("cell")
    ranks = with_running_sums(counts, group_cols, [value_col], ["rows"]).select(
        join_key,
        F.min("rows_before")
        .over(Window.partitionBy(*group_cols, value_col))
        .alias("n_below"),
        col("rows_total").alias("group_size"),
    )
    return (
        salted.select(*df.columns, join_key)
        .join(ranks.hint("merge"), "cell")
        .drop("cell")
    )
