"""Tests for the toxicity classifier: n-gram counts against brute force, and accuracy on held-out labels."""

import math
import random
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from townledger.execution import BROADCAST_LIMIT_SETTING
from townledger.llm import toxicity

# Synthetic test data: placeholder words used instead of real insults.
TOXIC_WORDS = ["zorblax", "quibnerd", "vexdolt"]


def labelled_text(number):
    words = generate_text(number, 30 + number % 200).split()
    is_toxic = number % 5 == 0
    if is_toxic:
        words[::40] = [TOXIC_WORDS[(number + i) % 3] for i in range(len(words[::40]))]
    return " ".join(words), int(is_toxic)


def test_each_ngram_is_hashed_once_across_slice_boundaries(monkeypatch):
    monkeypatch.setattr(toxicity, "_SLICE_CHARS", 7)
    texts = ["Abcabc  abc", None, "é😀", "x", "abcdefgh ijklmnop abcdefgh"]
    bucket_counts = [Counter() for _ in texts]
    for text_indices, buckets in toxicity._hash_ngrams(pa.array(texts)):
        for text_index, bucket in zip(text_indices, buckets):
            bucket_counts[text_index][bucket] += 1
    for text, buckets in zip(texts, bucket_counts):
        padded = f" {' '.join((text or '').lower().split())} "
        ngram_counts = Counter(
            padded[i : i + n] for n in range(3, 7) for i in range(len(padded) - n + 1)
        )
        assert sorted(buckets.values()) == sorted(ngram_counts.values())


def count_hash_buckets(text):
    padded = f" {' '.join((text or '').lower().split())} "
    counts = Counter()
    for ngram in (
        padded[i : i + n] for n in range(3, 7) for i in range(len(padded) - n + 1)
    ):
        ngram_hash = sum(
            ord(char) * 0x01000193**power for power, char in enumerate(reversed(ngram))
        )
        counts[ngram_hash * 0x9E3779B1 % 2**32 >> 32 - toxicity.HASH_BITS] += 1
    return counts


def test_task_packs_document_frequencies_into_few_rows():
    texts = [
        "".join(random.Random(1).choices(string.ascii_lowercase, k=10_000))
    ] * 2 + [None, ""]
    [output_batch] = toxicity._count_document_frequencies(
        [pa.record_batch({"text": texts, "label": [1, 1, 0, 0]})]
    )
    assert output_batch.num_rows < len(count_hash_buckets(texts[0])) / 10
    counts = zip(
        *(
            output_batch[name].flatten().to_pylist()
            for name in ("bucket", "clean", "toxic")
        )
    )
    assert list(counts) == [
        (bucket, 0, 2) for bucket in sorted(count_hash_buckets(texts[0]))
    ]
    assert [batch.num_rows for batch in toxicity._count_document_frequencies([])] == [0]


def test_ratios_and_scores_match_python_reference(spark):
    rows = [
        *map(labelled_text, range(30)),
        labelled_text(0),
        ("", 0),
        *[("É", 1)] * 2100,
    ]
    clean, toxic = (
        Counter(
            key
            for text, label in rows
            if label == target
            for key in count_hash_buckets(text)
        )
        for target in (0, 1)
    )
    priors = [counts.total() / (clean + toxic).total() for counts in (clean, toxic)]
    expected = np.zeros(toxicity.N_BUCKETS)
    for bucket, total in (clean + toxic).items():
        observed = clean[bucket], toxic[bucket]
        evidence = sum(
            count * math.log(count / total / prior)
            for count, prior in zip(observed, priors)
            if count
        )
        expected[bucket] = (
            math.log((observed[1] / priors[1] + 2) / (observed[0] / priors[0] + 2))
            * evidence
            / (evidence + 3)
        )
    labelled_df = spark.createDataFrame(rows, "text string, label int").coalesce(1)
    ratios = toxicity.log_count_ratios(labelled_df)
    assert np.allclose(ratios, expected, atol=1e-6)

    for text, _, score, _ in toxicity.with_toxicity(
        labelled_df, toxicity.ToxicityClassifier(ratios / 500, -0.25)
    ).collect():
        rates = {
            bucket: 1000 * count / (len(text) + 200)
            for bucket, count in count_hash_buckets(text).items()
        }
        margin = (
            sum(
                expected[bucket] / 500 * math.sqrt(rate)
                for bucket, rate in rates.items()
            )
            - 0.25
        )
        assert score == pytest.approx(1 / (1 + math.exp(-margin)), abs=1e-5)


def test_learns_large_toxic_vocabulary(spark):
    rng = random.Random(1)
    # Synthetic test data: random strings used instead of real insults.
    insults = ["".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(1500)]
    rows = [
        (f"{generate_text(i, 25)} {insults[i // 2 % 1500] * (i % 2)}", i % 2)
        for i in range(12_000)
    ]
    train_df, test_df = (
        spark.createDataFrame(split, "text string, label int")
        for split in (rows[:9000], rows[9000:])
    )
    scored_df = toxicity.with_toxicity(test_df, toxicity.train(train_df))
    positive_rates = dict(scored_df.groupBy("label").avg("predicted").collect())
    assert positive_rates[1] > 0.95 and positive_rates[0] < 0.02


def test_training_minimises_regularised_loss(spark):
    rows = list(map(labelled_text, range(20)))
    labelled_df = spark.createDataFrame(rows, "text string, label int").coalesce(1)
    classifier = toxicity.train(labelled_df, penalty=10, epochs=60)
    ratios = toxicity.log_count_ratios(labelled_df)

    # At the minimum, the log-likelihood gradient for each weight equals the gradient of the penalty.
    gradient = np.zeros(toxicity.N_BUCKETS)
    for text, label, score, _ in toxicity.with_toxicity(
        labelled_df, classifier
    ).collect():
        for bucket, count in count_hash_buckets(text).items():
            gradient[bucket] += (
                (2.5 if label else 0.625)
                * (label - score)
                * math.sqrt(1000 * count / (len(text) + 200))
            )
    assert (
        np.allclose(gradient * ratios**2, 10 * classifier.weights, atol=1e-3)
        and classifier.weights.max() > 0.01
    )


def test_classifies_unseen_and_edge_case_texts(spark):
    train_rows = [
        *map(labelled_text, range(400)),
        (None, 0),
        ("no label", None),
        labelled_text(0),
    ]
    classifier = toxicity.train(
        spark.createDataFrame(train_rows, "text string, label int"),
        sample_per_class=150,
    )
    toxic_suffix_text = generate_text(1, 3000) + f" {' '.join(TOXIC_WORDS)}" * 30
    test_rows = [
        *map(labelled_text, range(1000, 1200)),
        (toxic_suffix_text, 1),
        *((text, 0) for text in EDGE_CASE_TEXTS),
    ]
    documents_df = spark.createDataFrame(
        [(*row, "old") for row in test_rows], "text string, label int, score string"
    )
    scored_rows = toxicity.with_toxicity(documents_df, classifier).collect()
    assert [row.predicted for row in scored_rows] == [label for _, label in test_rows]
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert toxicity.with_toxicity(documents_df.limit(0), classifier).collect() == []


@pytest.mark.parametrize(("labels", "predicted"), [([], 0), ([0, 0], 0), ([1, 1], 1)])
def test_score_is_constant_when_training_data_lacks_a_class(spark, labels, predicted):
    classifier = toxicity.train(
        spark.createDataFrame(
            [("some text", label) for label in labels], "text string, label int"
        )
    )
    scored_rows = toxicity.with_toxicity(
        spark.createDataFrame([("other",), (None,)], "text string"), classifier
    ).collect()
    assert (
        scored_rows[0].score == scored_rows[1].score
        and scored_rows[0].predicted == predicted
    )


def test_scores_are_unchanged_when_labels_exceed_broadcast_limit(
    spark, configure, data_dir
):
    expected = dict(
        toxicity.score_toxicity(spark, data_dir).select("doc_id", "score").collect()
    )
    configure(BROADCAST_LIMIT_SETTING, 0)
    assert dict(
        toxicity.score_toxicity(spark, data_dir).select("doc_id", "score").collect()
    ) == pytest.approx(expected)


def test_predicts_held_out_labels_without_leakage(spark, samples, tmp_path):
    labels = pq.read_table(samples / "sf0.1" / "labels.parquet").to_pylist()
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in labels
        if zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0
    }
    flipped_labels = [
        {**row, "toxic": 1 - row["toxic"]} if row["doc_id"] in true_labels else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(samples / "sf0.1" / "documents.parquet")

    scored_rows = [
        row
        for row in toxicity.score_toxicity(spark, str(tmp_path)).collect()
        if row.doc_id in true_labels
    ]
    confusion = Counter((true_labels[row.doc_id], row.predicted) for row in scored_rows)
    assert all(row.held_out for row in scored_rows)
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        > 0.9
    )
