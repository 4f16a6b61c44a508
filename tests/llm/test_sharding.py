"""Tests for histogram sort: shard balance, ordering, contiguous slots, and a single exchange."""

from collections import Counter
from itertools import accumulate, groupby

from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from tests.llm.corpus import EDGE_CASE_TEXTS, assert_columns_match_sql
from townledger.llm import sharding


def validate_and_get_shard_sizes(rows):
    """Assert that each shard's slots are contiguous from zero and return the total size per shard."""
    shard_sizes = {}
    for shard, shard_rows in groupby(
        sorted(rows, key=lambda row: (row.shard, row.slot)), lambda row: row.shard
    ):
        shard_rows = list(shard_rows)
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        shard_sizes[shard] = sum(row.size or 0 for row in shard_rows)
    return shard_sizes


def test_skewed_input_is_balanced_and_sorted_regardless_of_partitioning(spark):
    id_col = col("id")
    key = when(
        id_col % 3 == 0, concat(lit("https://example.com/" + "deep/" * 30), id_col)
    )
    df = spark.range(12_000).select(
        key.otherwise(F.hex(id_col * id_col)).alias("key"), (id_col % 97).alias("size")
    )
    rows, repartitioned_rows = (
        sorted(
            sharding.histogram_sort(
                input_df, col("key"), col("size"), shards=5, tolerance=0.001
            ).collect()
        )
        for input_df in (df, df.repartition(13))
    )
    shard_sizes = validate_and_get_shard_sizes(rows)
    assert (
        rows
        == repartitioned_rows
        == sorted(rows, key=lambda row: (row.shard, row.slot))
    )
    assert all(
        abs(5 * size / sum(shard_sizes.values()) - 1) <= 0.002
        for size in shard_sizes.values()
    )


def test_zero_tolerance_splitters_match_sort_and_prefix_sum(spark):
    rows = sorted((f"{i * 7919 % 3001:x}", 1 + i * i % 50) for i in range(3000))
    offsets = [0, *accumulate(size for _, size in rows)]
    splits = [
        min(
            range(len(offsets)),
            key=lambda i: abs(offsets[i] - offsets[-1] * shard // 6),
        )
        for shard in range(6)
    ]
    df = spark.createDataFrame(rows[::-1], "key string, size bigint")
    sharded_df = sharding.histogram_sort(
        df, col("key"), col("size"), shards=6, tolerance=0
    )
    assert [row.key for row in sorted(sharded_df.collect()) if row.slot == 0] == [
        rows[split][0] for split in splits
    ]


def test_heavily_duplicated_text_does_not_skew_shards(spark):
    text = when(col("id") % 3 == 0, "the same text").otherwise(
        concat(lit("text no. "), "id")
    )
    shard_sizes = validate_and_get_shard_sizes(
        sharding.assign_shards(
            spark.range(9000).select(col("id").alias("doc_id"), text.alias("text")), 8
        ).collect()
    )
    assert (
        len(shard_sizes) == 8
        and max(shard_sizes.values()) / min(shard_sizes.values()) < 1.01
    )


def test_assign_shards_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (i - 3, text, "kept", "replaced") for i, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None, None, None, None)] * 2
    documents_df = spark.createDataFrame(
        rows, "doc_id bigint, text string, hex_key string, slot string"
    )
    sharded_rows = sharding.assign_shards(documents_df, 8).collect()
    assert Counter(row[:3] for row in sharded_rows) == Counter(row[:3] for row in rows)
    assert sum(validate_and_get_shard_sizes(sharded_rows).values()) == sum(
        len((row[1] or "").encode()) + 1 for row in rows
    )
    assert sharding.assign_shards(documents_df.limit(0), 8).collect() == []


def test_written_shards_are_in_slot_order(spark, data_dir, tmp_path):
    sharding.write_shards(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        str(tmp_path / "shards"),
        16,
    )
    slots = [
        row.slot
        for path in sorted(tmp_path.glob("shards/shard=3/*.parquet"))
        for row in spark.read.parquet(str(path)).collect()
    ]
    assert slots and slots == list(range(len(slots)))


def test_sample_data_is_sharded_with_one_exchange_and_no_python_udfs(spark, data_dir):
    sharded_df = sharding.shard_documents(spark, data_dir)
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan
    rows = sharded_df.collect()
    shard_sizes = validate_and_get_shard_sizes(rows).values()
    assert max(shard_sizes) - min(shard_sizes) <= 2 * max(row.size for row in rows)
    assert_columns_match_sql(sharded_df, sharding.DOCUMENT_SIZES_SQL, data_dir)
