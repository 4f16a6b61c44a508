"""Test source mixing against a sort-and-running-sum reference, and check document sampling probabilities."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import EDGE_CASE_TEXTS, assert_columns_match_sql
from townledger.execution import BROADCAST_LIMIT_SETTING
from townledger.llm import mixing

WEIGHTS_SCHEMA = "source string, weight double"


def compute_reference_targets(sizes, weights, budget, max_epochs):
    """Compute per-source targets, redistributing excess budget until no source exceeds its epoch cap."""
    capped_targets = {}
    while uncapped_weight := sum(
        weight for source, weight in weights.items() if source not in capped_targets
    ):
        remaining = budget - sum(capped_targets.values())
        shares = {
            source: remaining * weight / uncapped_weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        over_cap = [
            source
            for source, share in shares.items()
            if share > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped_targets | shares
        capped_targets |= {source: max_epochs * sizes[source] for source in over_cap}
    return capped_targets


@pytest.mark.parametrize("budget_share", [0.3, 1.5, 9])
def test_targets_and_samples_match_sort_based_reference(spark, configure, budget_share):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    sources = ["hot"] * 20 + ["mid"] * 8 + [None] * 3 + ["tiny", "unweighted"]
    rows = [
        (i, "word " * (i * i % 37), sources[i % len(sources)]) for i in range(2000)
    ] + [(2000, " ", "blank")]
    weights = {"hot": 2.0, "mid": 3.0, None: 2.0, "tiny": 5.0, "blank": 1.0}
    keys_df = mixing.compute_sampling_keys(
        spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    )
    weights_df = spark.createDataFrame(
        [*weights.items(), ("mid", 1.0), ("unweighted", None), ("absent", 9.0)],
        WEIGHTS_SCHEMA,
    )
    actual = mixing.count_sampled(
        keys_df, mixing.plan_quotas(keys_df, weights_df, budget_share, max_epochs=3)
    ).collect()

    rows_by_source = defaultdict(list)
    for row in sorted(keys_df.collect(), key=lambda row: row.key):
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    targets = compute_reference_targets(
        sizes, weights, budget_share * sum(sizes.values()), 3
    )
    expected = {}
    for source, source_rows in rows_by_source.items():
        epochs, remaining = divmod(targets.get(source, 0), sizes[source] or 1)
        for row in source_rows:
            expected[row.doc_id], remaining = (
                row.size * (epochs + (remaining > row.size / 2)),
                remaining - row.size,
            )
        assert (
            abs(
                sum(expected[row.doc_id] for row in source_rows)
                - targets.get(source, 0)
            )
            <= 18
        )
    assert {row.doc_id: row.taken for row in actual} == expected
    assert {row.source: row.target for row in actual} == pytest.approx(
        targets | {"unweighted": 0}
    )


def test_sampling_is_quality_weighted_and_larger_budget_yields_superset(
    spark, configure
):
    documents = spark.range(30_000).select(
        col("id").alias("doc_id"),
        lit("one copy").alias("text"),
        lit("web").alias("source"),
    )
    weights = spark.createDataFrame([("web", 1.0)], WEIGHTS_SCHEMA)
    quality = lit([0, 1, 4])[col("doc_id") % 3]
    sampled_ids = {
        row.doc_id
        for row in mixing.mix_documents(
            documents, weights, 0.2, quality=quality
        ).collect()
    }
    unsampled_share = {
        tier: 1 - count / 10_000
        for tier, count in Counter(doc_id % 3 for doc_id in sampled_ids).items()
    }
    assert (
        len(sampled_ids) == 6000
        and 0 not in unsampled_share
        and unsampled_share[2] == pytest.approx(unsampled_share[1] ** 4, abs=0.03)
    )

    configure(BROADCAST_LIMIT_SETTING, 0)
    configure("spark.sql.shuffle.partitions", 13)
    assert sampled_ids < {
        row.doc_id
        for row in mixing.mix_documents(
            documents.repartition(5), weights, 0.3, quality=quality
        ).collect()
    }


def test_training_order_interleaves_sources_and_keeps_epochs_sequential(spark):
    source = (
        when(col("id") < 2000, "rare")
        .when(col("id") < 20_000, "common")
        .alias("source")
    )
    text = when(col("id") < 20_000, "one copy").alias("text")
    documents = spark.range(20_005).select(
        col("id").alias("doc_id"), text, source, lit("old").alias("at")
    )
    weights = spark.createDataFrame(
        [("rare", 1.0), ("common", 3.0), (None, 1.0)], WEIGHTS_SCHEMA
    )
    ordered_rows = (
        mixing.mix_documents(documents, weights, max_epochs=3, progress="at")
        .orderBy("at")
        .collect()
    )
    assert (
        len(ordered_rows) == 20_000 and 0 < ordered_rows[0].at < ordered_rows[-1].at < 1
    )
    for start in range(0, 20_000, 2000):
        assert sum(
            row.source == "rare" for row in ordered_rows[start : start + 2000]
        ) == pytest.approx(500, abs=70)

    rare_rows = [row for row in ordered_rows if row.source == "rare"]
    assert [row.epoch for row in rare_rows] == [0] * 2000 + [1] * 2000 + [2] * 1000
    assert [row.doc_id for row in rare_rows[:2000]] != [
        row.doc_id for row in rare_rows[2000:4000]
    ]


def test_prose_quality_ranks_prose_above_short_and_noisy_text(spark):
    # Deliberately corrupted for the test.
    texts = ["Plain words in a row. " * 40, "A scrap.", "$$ 12 ## <b> " * 60, None]
    scores = (
        spark.createDataFrame(zip(texts), "text string")
        .select(mixing.prose_quality(col("text")))
        .collect()
    )
    assert (
        scores == sorted(scores, reverse=True)
        and scores[0][0] > 0.8 > 0.1 > scores[1][0]
    )


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    rows = [
        (i // 2, text, "web", "kept", "kept", "old")
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None,) * 6] * 2
    rows += [(None, "no id", None, None, None, None)]
    schema = "doc_id bigint, text string, source string, key string, copies string, epoch string"
    documents = spark.createDataFrame(rows, schema)
    weights = mixing.assign_cyclic_weights(documents, (5, 2, 1))
    assert dict(weights.collect()) == {"web": 5, None: 2}

    mixed_rows = mixing.mix_documents(documents, weights, budget_share=2).collect()
    assert Counter(map(tuple, mixed_rows)) == Counter(
        (*row[:-1], epoch) for row in rows for epoch in (0, 1)
    )
    assert mixing.mix_documents(documents.limit(0), weights).collect() == []


def test_sample_data_meets_targets_without_python_udfs(spark, data_dir):
    mixed_df = mixing.mix_sources(spark, data_dir)
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()
    assert_columns_match_sql(mixed_df, mixing.SOURCE_TARGETS_SQL, data_dir)
    for row in (
        mixed_df.groupBy("source", "target")
        .agg(F.sum("taken"), F.max("size"), F.max("copies"))
        .collect()
    ):
        _, target, sampled_size, max_size, max_copies = row
        assert abs(sampled_size - target) <= max_size / 2 and max_copies <= 2
