"""Tests for distributed running sums and ranks, checked against plain Python and closed-form results."""

from pyspark.sql.functions import col, count_if, lit, spark_partition_id, when

from tests.building import make_df
from tests.comparing import assert_rows_equal
from townledger import ordering


def test_running_sums_positions_and_ranks_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        (["hot", "hot", None, str(key % 5)][key % 4], key, [None, 0, 3, 3, 8][key % 5])
        for key in range(400)
    ]
    df = make_df(spark, "team string, key int, size int", rows)
    rows_by_team = {
        team: [row for row in rows if row[0] == team] for team, _, _ in rows
    }

    def sum_sizes(group: list[tuple]) -> int:
        return sum(size or 0 for *_, size in group)

    def count_below(row: tuple) -> int:
        return sum(
            (size is not None, size or 0) < (row[2] is not None, row[2] or 0)
            for *_, size in rows_by_team[row[0]]
        )

    indexed_rows = [
        (row, rows_by_team[row[0]], rows_by_team[row[0]].index(row)) for row in rows
    ]
    summed_df = ordering.with_running_sums(df, ["team"], ["key"], ["size"])
    assert_rows_equal(
        summed_df,
        [
            (*row, sum_sizes(group[:index]), sum_sizes(group))
            for row, group, index in indexed_rows
        ],
    )
    assert_rows_equal(
        ordering.with_positions(df, ["team"], ["key"]),
        [(*row, index, len(group)) for row, group, index in indexed_rows],
    )
    ranked_df = ordering.with_count_below(df, ["team"], "size", spread_by="key")
    assert_rows_equal(
        ranked_df,
        [(*row, count_below(row), len(group)) for row, group, _ in indexed_rows],
    )
    assert (
        ordering.with_count_below(
            df.limit(0), ["team"], "size", spread_by="key"
        ).collect()
        == []
    )


def test_ranks_ten_million_rows_exactly_and_splits_ties_across_partitions(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 32)
    n_places = 10_000_000
    n_tied = 4_000_000
    place_id = col("id")
    expected = when(place_id < n_tied, 0).otherwise(place_id - place_id % 50)
    places_df = spark.range(n_places).select(
        "id", lit(1).alias("line"), (expected / n_places).alias("part")
    )

    ranked_df = ordering.with_count_below(places_df, ["line"], "part", spread_by="id")
    is_correct = (col("n_below") == expected) & (col("group_size") == n_places)
    partition_counts = [
        n_correct
        for _, n_correct in ranked_df.groupBy(spark_partition_id())
        .agg(count_if(is_correct))
        .collect()
    ]
    assert sum(partition_counts) == n_places and max(partition_counts) < n_tied / 4
