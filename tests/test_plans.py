"""Tests for the physical plan properties that determine whether the jobs scale on a large cluster."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from townledger.execution import BROADCAST_LIMIT_SETTING, materialize_lookup
from townledger.queries import QUERIES

RECORD_SCAN_PATTERN = re.compile(
    r"FileScan parquet .*?(benefits|instalments|job_records|place_lookups)\.parquet.*"
)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans_of(spark, data_dir, monkeypatch, configure):
    """Return a function that runs a query and returns the physical plans of its checkpoints, writes and result."""
    configure("spark.sql.maxMetadataStringLength", 2000)
    plans, dataframe_class = [], type(spark.range(0))

    def capture_plan(action):
        def wrapper(df):
            plans.append(get_physical_plan(df))
            return action(df)

        return wrapper

    def get_query_plans(name: str) -> str:
        result_df = QUERIES[name](spark, data_dir)
        return "\n".join([*plans, get_physical_plan(result_df)])

    monkeypatch.setattr(
        dataframe_class, "checkpoint", capture_plan(dataframe_class.checkpoint)
    )
    monkeypatch.setattr(
        dataframe_class, "write", property(capture_plan(dataframe_class.write.fget))
    )
    return get_query_plans


def get_pre_shuffle_operators(plans: str) -> list[list[str]]:
    """Return the operators from each record table scan up to and including the first shuffle, if any."""
    paths, ancestors = [], []
    for line in plans.splitlines():
        operator = line.lstrip(" :+-")
        depth = len(line) - len(operator)
        ancestors = [entry for entry in ancestors if entry[0] < depth]
        ancestors.append((depth, re.match(r"\w*", operator)[0]))
        if RECORD_SCAN_PATTERN.match(operator):
            path_to_root = [name for _, name in reversed(ancestors)]
            paths.append(
                path_to_root[: path_to_root.index("Exchange") + 1]
                if "Exchange" in path_to_root
                else path_to_root
            )
    return paths


@pytest.mark.parametrize(
    "name",
    [
        "build_match_keys",
        "link_residuals",
        "search_places",
        "exposure_ranking",
        "modal_values",
        "raw_feed_profile",
    ],
)
def test_records_are_aggregated_before_shuffle_without_python_udfs(plans_of, name):
    plans = plans_of(name)
    paths = get_pre_shuffle_operators(plans)
    assert paths
    for path in paths:
        assert not {
            "ArrowEvalPython",
            "BatchEvalPython",
            "BroadcastExchange",
            "SortAggregate",
        } & set(path)
        assert path[-1] != "Exchange" or path[-2] == "HashAggregate"
    assert not re.search("CartesianProduct|NestedLoopJoin", plans)


def test_each_feed_is_scanned_once_and_aggregated_before_union(plans_of):
    plans = plans_of("raw_feed_profile")
    paths = get_pre_shuffle_operators(plans)
    assert len(paths) == 3
    assert not any("Union" in path for path in paths)
    assert len(re.findall(r"hashpartitioning\(period#\d+, field#\d+, raw#", plans)) == 3


@pytest.mark.parametrize("name", ["line_indicators", "monthly_run"])
def test_record_scan_counts_column_pruning_and_predicate_pushdown(plans_of, name):
    scans = list(RECORD_SCAN_PATTERN.finditer(plans_of(name)))
    assert Counter(scan[1] for scan in scans) == {
        "benefits": 1,
        "job_records": 1,
        "instalments": 2,
    }
    for scan in scans:
        pushed_filters, read_schema = re.search(
            r"PushedFilters: \[(.*)\], ReadSchema: (.*)", scan[0]
        ).groups()
        assert not re.search("banco|cpf|ocupacao", read_schema)
        if scan[1] == "job_records":
            assert "EqualTo(ano,2025)" in pushed_filters
        elif name == "monthly_run":
            assert "competencia,202512)" in pushed_filters


def test_landed_files_are_scanned_once_and_extracted_without_shuffle(plans_of):
    plans = plans_of("read_benefit_archives")
    assert plans.count("landed_files.parquet") == 1
    assert (
        "Exchange"
        not in plans[plans.index("MapInArrow") : plans.index("landed_files.parquet")]
    )


def test_lookup_above_broadcast_limit_uses_skew_join(spark, configure):
    skewed_key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1000)
    records_df = spark.range(0, 300_000, numPartitions=8).withColumn("key", skewed_key)
    lookup_df = spark.range(1000).withColumnRenamed("id", "key")
    assert "BroadcastHashJoin" in get_physical_plan(
        records_df.join(materialize_lookup(lookup_df), "key")
    )

    configure(BROADCAST_LIMIT_SETTING, 100)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    totals_df = records_df.join(materialize_lookup(lookup_df), "key").agg(
        count("id"), F.sum("id")
    )
    assert totals_df.collect()[0][0] == 300_000
    assert "SortMergeJoin(skew=true)" in get_physical_plan(totals_df)
