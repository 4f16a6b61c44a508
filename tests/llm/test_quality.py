"""Test quality metrics against Python and SQL references, and the label model against known accuracies and labels."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, rand, when

from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_columns_match_sql, generate_text
from townledger.llm import quality


def compute_reference_counts(text):
    words = (text or "").encode().split()
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    ngram_counts = Counter(
        tuple(words[start : start + 8]) for start in range(len(words) - 7)
    )
    repeated_positions = {
        start + offset
        for start in range(len(words) - 7)
        if ngram_counts[tuple(words[start : start + 8])] > 1
        for offset in range(8)
    }
    joined = b"".join(words).decode()
    return (
        len(words),
        len(joined),
        sum(map(joined.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_base_counts_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b\t", "b\n", "#|x< ", "\r\n", "😀 "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(200)),
    ]
    metrics_df = quality.compute_quality_metrics(
        spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    )
    assert_rows_equal(
        metrics_df.select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        [
            (doc_id, *compute_reference_counts(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_label_model_recovers_rule_accuracies(spark):
    accuracies = [0.95, 0.85, 0.75, 0.9, 0.6]
    documents = spark.range(40_000, numPartitions=4).withColumn(
        "truth", when(rand(0) < 0.6, 1).otherwise(-1)
    )
    for i, accuracy in enumerate(accuracies):
        vote = col("truth") * when(rand(10 + 10 * i) < accuracy, 1).otherwise(-1)
        documents = documents.withColumn(
            f"signal{i}", when(rand(100 + 10 * i) < 0.8, vote)
        )
    model = quality.fit_label_model(
        documents, [quality.LabellingRule(f"signal{i}", 1, -1) for i in range(5)]
    )
    assert model.good_share == pytest.approx(0.6, abs=0.04)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.05)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.1)


def test_trailing_whitespace_does_not_change_votes(spark):
    endings = ["", " " * 7, " " * 8, "\t\r" * 5000]
    texts = [
        f"{generate_text(1, 30)}{ending}\n“{generate_text(2, 30)}”{ending}\nno end. x{ending}"
        for ending in endings
    ]
    scored_rows = quality.score_documents(
        spark.createDataFrame(enumerate(texts), "doc_id bigint, text string")
    ).collect()
    assert {(row.sentence_line_share, *row.votes) for row in scored_rows} == {
        (2 / 3, *scored_rows[0].votes)
    }


def test_posterior_matches_reference_expectation_maximisation(spark, samples):
    rows = quality.score_documents(
        spark.read.parquet(f"{samples}/sf0.001/documents.parquet")
    ).collect()
    prior_strength, posteriors = 0.02 * len(rows) + 1, [
        0.5 ** row.votes.count(-1) ** 2 for row in rows
    ]

    def compute_likelihoods(weights, label, prior_accuracy):
        accuracies = [
            (
                sum(
                    weight
                    for weight, row in zip(weights, rows)
                    if row.votes[rule] == label
                )
                + prior_strength * prior_accuracy
            )
            / (
                sum(weight for weight, row in zip(weights, rows) if row.votes[rule])
                + prior_strength
            )
            for rule in range(len(quality.RULES))
        ]
        vote_probs = [
            {label: accuracy, -label: 1 - accuracy, 0: 1} for accuracy in accuracies
        ]
        return [
            (sum(weights) + prior_strength / 2)
            * math.prod(map(dict.get, vote_probs, row.votes))
            for row in rows
        ]

    for _ in range(300):
        good_likelihoods, bad_likelihoods = compute_likelihoods(
            posteriors, 1, 0.9
        ), compute_likelihoods([1 - weight for weight in posteriors], -1, 0.4)
        posteriors = [
            good / (good + bad) for good, bad in zip(good_likelihoods, bad_likelihoods)
        ]
    assert [row.quality for row in rows] == pytest.approx(posteriors, abs=1e-6)


def test_filter_tolerates_one_negative_vote_and_drops_low_quality_documents(spark):
    good_texts = [generate_text(seed, 60 + seed) for seed in range(120)] + [
        generate_text(500, 200).rstrip(".")
    ]
    # Deliberately corrupted for the test.
    bad_texts = [generate_text(seed, 80).replace(" ", "### ") for seed in range(8)]
    bad_texts += [
        " ".join(word for word in generate_text(seed, 14).split() for _ in range(6))
        for seed in range(4)
    ]
    rows = [
        (doc_id, text, "mine")
        for doc_id, text in enumerate([*good_texts, *bad_texts, *EDGE_CASE_TEXTS])
    ]
    rows += [
        rows[0],
        (None, good_texts[1], None),
        (None, bad_texts[0], None),
        (2, bad_texts[1], "mine"),
    ]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, row string")
    assert (
        "Join"
        not in quality.filter_by_quality(documents)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert_rows_equal(
        quality.filter_by_quality(documents),
        [row for row in rows if row[1] in good_texts],
    )
    assert quality.filter_by_quality(documents.limit(0)).collect() == []


def test_sample_data_matches_sql_and_ground_truth_labels(spark, data_dir):
    scored_df = quality.assess_quality(spark, data_dir)
    assert_columns_match_sql(scored_df, quality.BASE_METRICS_SQL, data_dir)
    labels = dict(
        spark.read.parquet(f"{data_dir}/labels.parquet")
        .select("doc_id", "quality")
        .collect()
    )
    rows = scored_df.collect()
    is_correct = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(is_correct) / len(is_correct) > 0.98 and not any(
        row.kept and row.base_failed for row in rows
    )


def test_metrics_plan_has_no_python_udf_or_shuffle(spark, data_dir):
    metrics_df = quality.compute_quality_metrics(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    plan = metrics_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "Python" not in plan
        and "Exchange" not in plan
        and plan.count("array_remove") == 1
    )
