"""Test Merkle manifests against a pure-Python reference implementation. All documents are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, when

from tests.comparing import assert_rows_equal
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS
from tests.llm.plain_merkle import build_reference_manifest
from townledger.errors import ConfigurationError, UnfitInputError
from townledger.llm import merkle


def assert_matches_reference_manifest(documents, layout=merkle.TreeLayout()):
    expected = build_reference_manifest(
        [row.asDict() for row in documents.collect()], layout.fanout
    )
    actual = merkle.build_manifest(documents, layout).collect()
    assert Counter(
        (*row[:-1], tuple(map(tuple, row.proof))) for row in actual
    ) == Counter(
        (row["lang"], row["doc_id"], *hashes, tuple(proof))
        for row, *hashes, proof in expected
    )


def make_grouped_documents(spark, group_sizes):
    rows = [
        (1000 * i - size, f"Text {i}", f"g{size}", "web", 6)
        for size in group_sizes
        for i in range(size)
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


@pytest.mark.parametrize(
    ("sizes", "layout"),
    [
        ([1], merkle.TreeLayout()),
        ([1, 2, 7, 8, 9, 64, 65, 511, 512, 513], merkle.TreeLayout()),
        ([1, 2, 3, 4, 5, 16, 17, 70], merkle.TreeLayout(fanout=2, block_levels=2)),
    ],
)
def test_proofs_match_reference_across_tree_shapes(spark, configure, sizes, layout):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_matches_reference_manifest(make_grouped_documents(spark, sizes), layout)


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    langs = [None, "", "z", "é", "\uffff", "😀"]
    rows = [
        (i // 2, text, langs[i % 6], None, len(text) if text else None)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(None,) * 5] * 2 + [
        (4, "tied", "z", "-", 0),
        (4, "tied", "z", None, 0),
        (4, "tied", "z", None, 0),
    ]
    conflicting_columns = {
        name: lit("mine")
        for name in ("tree", "node", "hash", "leaf", "proof", "position", "root")
    }
    documents = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumns(
        conflicting_columns
    )
    assert_matches_reference_manifest(documents)
    assert merkle.build_manifest(documents.limit(0)).collect() == []


def test_verify_proofs_detects_tampering_given_only_root_hash(spark):
    documents = make_grouped_documents(spark, [3, 20])
    manifest = merkle.build_manifest(documents)
    plan = manifest._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Python" not in plan

    with_proofs_df = documents.join(manifest.drop("lang"), "doc_id").checkpoint()
    root = manifest.first().root
    assert {
        row.verified for row in merkle.verify_proofs(with_proofs_df, root).collect()
    } == {True}
    # Deliberately corrupted for the test.
    corruptions = {
        "text": lower("text"),
        "source": lit(None),
        "n_chars": lit(7),
        "proof": when(col("doc_id") % 2 == 0, F.slice("proof", 2, 9)),
    }
    for name, value in corruptions.items():
        assert {
            row.verified
            for row in merkle.verify_proofs(
                with_proofs_df.withColumn(name, value), root
            ).collect()
        } == {False}


def test_audit_copies_flags_only_mismatched_copies(spark):
    pairs = [("same", "same"), (None, None), ("Case", "case"), ("", None), (None, "")]
    rows = [
        (doc_id, text, "aa", "web", 4, copy)
        for doc_id, (text, copy) in enumerate(pairs)
    ]
    audited_df = merkle.audit_copies(
        spark.createDataFrame(rows, f"{DOCUMENTS_SCHEMA}, received string"),
        {"text": "received"},
    )
    assert [row.verified for row in audited_df.orderBy("doc_id").collect()] == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_audit_dataset_detects_missing_duplicated_and_altered_rows(spark, tmp_path):
    rows = [
        (i, text, ["aa", None][i % 2], "web", i)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None,) * 5] * 3
    conflicting_columns = {
        name: lit("mine") for name in ("key", "leaf", "surplus", "change")
    }
    documents = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumns(
        conflicting_columns
    )
    manifest_dir = f"{tmp_path}/manifest"
    root = merkle.write_manifest(documents, manifest_dir)
    assert (
        root
        == build_reference_manifest([row.asDict() for row in documents.collect()])[0][3]
    )
    assert merkle.audit_dataset(documents, manifest_dir, root).collect() == []

    # Deliberately corrupted for the test.
    corrupted_df = spark.createDataFrame(
        [(0, "", "aa", "web", 0), *rows[2:-2], rows[4], (99, *rows[3][1:])],
        DOCUMENTS_SCHEMA,
    )
    assert_rows_equal(
        merkle.audit_dataset(corrupted_df, manifest_dir, root),
        [
            (0, 1, 1, "altered"),
            (1, 1, 0, "missing"),
            (None, 2, 0, "missing"),
            (4, 0, 1, "added"),
            (99, 0, 1, "added"),
        ],
    )
    merkle.write_manifest(corrupted_df, manifest_dir)
    with pytest.raises(UnfitInputError, match="does not lead to the root"):
        merkle.audit_dataset(corrupted_df, manifest_dir, root)

    assert merkle.write_manifest(documents.limit(0), manifest_dir) is None
    assert_rows_equal(
        merkle.audit_dataset(documents.filter("doc_id = 3"), manifest_dir, None),
        [(3, 0, 1, "added")],
    )


def test_rejects_fanout_below_two(spark):
    with pytest.raises(ConfigurationError):
        merkle.build_manifest(
            make_grouped_documents(spark, [1]), merkle.TreeLayout(fanout=1)
        )
