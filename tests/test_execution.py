"""Tests for bitmap pre-filtering of joins too large to broadcast, and for temporary session settings."""

import pytest
from pyspark.sql.functions import col, lit, nullif

from townledger import execution


@pytest.mark.parametrize(
    ("limit", "n_bitmaps", "fewest", "most"),
    [
        pytest.param(10**9, 8192, 200_000, 200_000, id="broadcast"),
        pytest.param(0, 8192, 40_001, 40_100, id="sparse bitmap"),
        pytest.param(0, 2, 100_000, 130_000, id="crowded bitmap"),
        pytest.param(0, 1, 200_000, 200_000, id="more keys than bits"),
    ],
)
def test_screen_by_key_preserves_all_rows_and_has_no_false_negatives(
    spark, configure, monkeypatch, limit, n_bitmaps, fewest, most
):
    configure(execution.BROADCAST_LIMIT_SETTING, limit)
    monkeypatch.setattr(execution, "_BITMAPS", n_bitmaps)
    df = spark.range(200_000).select(
        nullif("id", lit(1)).alias("id"), lit("mine").alias("bitmap")
    )
    is_match = col("id").isNull() | (col("id") % 5 == 0)

    keys_df = df.filter(is_match).select(col("id").cast("int"))
    candidates_df, unmatched_df, _ = execution.screen_by_key(df, keys_df, "id")
    n_candidates = candidates_df.count()
    assert (
        fewest <= n_candidates <= most
        and n_candidates + unmatched_df.count() == 200_000
    )
    assert candidates_df.filter(is_match).count() == 40_001
    assert candidates_df.columns == unmatched_df.columns == df.columns


def test_session_setting_restores_previous_value_after_exception(spark):
    key = execution.BROADCAST_LIMIT_SETTING
    with execution.session_setting(spark, key, "1"):
        with pytest.raises(RuntimeError), execution.session_setting(spark, key, "2"):
            assert spark.conf.get(key) == "2"
            raise RuntimeError
        assert spark.conf.get(key) == "1"
    assert spark.conf.get(key, None) is None
