"""Tests for SimHash fingerprints and grouping against per-bit counting and brute-force pairwise comparison."""

import random

import numpy as np
import pytest
import xxhash

from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from townledger.execution import BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_LIMIT
from townledger.llm import simhash


def compute_reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def find_components_brute_force(fingerprints, max_distance=3):
    """Return the lowest index in each fingerprint's connected component."""
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.arange(len(fingerprints))
    while (
        (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return labels.tolist()


def make_fingerprint_df(spark, fingerprints):
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    return spark.createDataFrame(
        list(enumerate(signed_fingerprints)), "doc_id bigint, fingerprint bigint"
    )


@pytest.mark.parametrize(
    ("max_distance", "crowded"), [(3, 2048), (3, 2), (1, 2), (5, 8)]
)
def test_groups_match_brute_force_components(spark, max_distance, crowded):
    rng = random.Random(max_distance + crowded)
    fingerprints = [0, 0, 2**64 - 1, 2**63]
    for _ in range(600):
        flipped_bits = rng.sample(
            rng.choice([range(64), range(32), range(30, 64)]),
            rng.randint(0, max_distance + 2),
        )
        fingerprints.append(
            rng.choice(fingerprints[-12:]) ^ sum(1 << bit for bit in flipped_bits)
        )
    rng.shuffle(fingerprints)
    grouped_df = simhash.group_fingerprints(
        make_fingerprint_df(spark, fingerprints), max_distance, crowded
    )
    assert_rows_equal(
        grouped_df.select("doc_id", "component_id"),
        enumerate(find_components_brute_force(fingerprints, max_distance)),
    )


def test_dense_cluster_produces_few_edges(spark):
    edges_df = simhash.link_fingerprints(
        make_fingerprint_df(
            spark, [0xABCD << 40 | low_bits for low_bits in range(4096)]
        )
    )
    assert 4095 <= edges_df.count() < 10 * 4096


def test_heavily_duplicated_fingerprint_does_not_skew_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    fingerprints_df = spark.range(6000).selectExpr(
        "id AS doc_id", "xxhash64(if(id % 3 = 0, 0, id)) AS fingerprint"
    )
    rows = (
        simhash.group_fingerprints(fingerprints_df)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert (
        all(row.component_id == (row.doc_id if row.doc_id % 3 else 0) for row in rows)
        and len(rows) == 6000
    )
    assert np.bincount([row.task for row in rows]).max() < 1000


@pytest.mark.parametrize("broadcast_limit", [DEFAULT_BROADCAST_LIMIT, 0])
def test_edge_case_documents_are_deduplicated_to_one_row_per_group(
    spark, configure, broadcast_limit
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
    long_text = generate_text(1, 3000)
    rows = [
        (text, doc_id, "mine")
        for doc_id, text in enumerate(
            [*EDGE_CASE_TEXTS, long_text, f"{long_text.upper()} more"]
        )
    ]
    null_id_row = ("one", None, None)
    documents_df = spark.createDataFrame(
        [*rows, rows[3], rows[5], null_id_row],
        "text string, doc_id bigint, stays string",
    )
    actual = {
        row.doc_id: row.fingerprint % 2**64
        for row in simhash.fingerprint(documents_df).collect()
    }
    assert actual == {
        doc_id: compute_reference_simhash(text)
        for text, doc_id, _ in [*rows, null_id_row]
    }
    assert_rows_equal(
        simhash.drop_near_duplicates(documents_df),
        [null_id_row, *(row for row in rows if row[1] not in (1, 2, 5, 12))],
    )
    assert simhash.drop_near_duplicates(documents_df.limit(0)).collect() == []


def test_duplicate_ids_keep_first_row_ordered_by_text(spark):
    rows = [
        (1, "z", "some other words"),
        (1, "b", "a few words"),
        (1, "a", "a few words"),
    ]
    for input_rows in (rows, rows[::-1]):
        documents_df = spark.createDataFrame(
            input_rows, "doc_id bigint, source string, text string"
        )
        assert_rows_equal(simhash.drop_near_duplicates(documents_df), rows[2:])


def test_sample_data_matches_brute_force(spark, samples):
    documents = sorted(
        spark.read.parquet(f"{samples}/sf0.001/documents.parquet").collect()
    )
    fingerprints = [compute_reference_simhash(row.text) for row in documents]
    expected = [
        (row.doc_id, f"{fingerprint:016x}", documents[root_index].doc_id)
        for row, fingerprint, root_index in zip(
            documents, fingerprints, find_components_brute_force(fingerprints)
        )
    ]
    assert_rows_equal(simhash.group_near_copies(spark, f"{samples}/sf0.001"), expected)
