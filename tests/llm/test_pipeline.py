"""Test the corpus pipeline on documents with injected defects."""

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tests.comparing import assert_rows_equal
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text
from townledger.errors import ConfigurationError, UnfitInputError
from townledger.llm import decontamination, language

# Names that the operators use internally for intermediate columns.
CONFLICTING_COLUMNS = "row document rejected hash score lang_pred text_hash fingerprint stays content leaks spans ids".split()


def write_corpus(spark, folder, texts, benchmark_items):
    rows = [
        (doc_id, text, lang, None, text and len(text))
        for doc_id, (text, lang) in texts.items()
    ]
    spark.createDataFrame(rows + rows[:1], DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    benchmark_text = generate_text(900, 20)
    texts = {
        seed: (generate_text(seed, 150, lang), lang)
        for seed, lang in enumerate(["aa", "bb", "cc"] * 20)
    }
    # Deliberately corrupted, duplicated and contaminated for the test.
    texts |= {
        100: (None, "aa"),
        101: ("12 34 " * 40, "bb"),
        102: (generate_text(102, 10), "aa"),
        103: (generate_text(103, 90).replace(" ", "$$$ "), "aa"),
        104: (texts[3][0].upper().replace(" ", "  ").capitalize(), "aa"),
        105: (f"{generate_text(105, 100)} {benchmark_text}", "aa"),
        106: (f"{generate_text(106, 900)} {benchmark_text}", None),
    }
    write_corpus(spark, tmp_path, texts, [(1, benchmark_text)])

    current_df = input_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    remaining_ids = set(texts)
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{100, 101}, {102, 103}, {104}, {105}]
    ):
        stage(spark, current_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        current_df, remaining_ids = (
            spark.read.parquet(f"{tmp_path}/{name}"),
            remaining_ids - removed_ids,
        )
        assert {
            row.doc_id for row in current_df.collect()
        } == remaining_ids and current_df.dtypes == input_df.dtypes
    [redacted_row] = [row for row in current_df.collect() if row.doc_id == 106]
    assert (redacted_row.text, redacted_row.lang) == (
        f"{generate_text(106, 900)} ….",
        "aa",
    )

    tokenized_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in tokenized_rows) == sorted(
        remaining_ids
    ) and all(row.n_tokens > 150 for row in tokenized_rows)


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", ["twice", "twice", "tied", "long", "no id", None]),
        ("quality_rules", ["twice", "twice", "tied", "long", "no id", None]),
        ("simhash_near_dedup", ["twice", "null", "long", "no id", None]),
        (
            "decontamination",
            ["twice", "twice", "tied", "null", "empty", "long", "no id", None],
        ),
        (
            "bpe_encoding",
            ["twice", "twice", "tied", "null", "empty", "long", "no id", None],
        ),
    ],
)
def test_each_stage_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(
    spark, tmp_path, name, kept
):
    rows = [
        *[(1, generate_text(1, 150), "aa", "twice", 1)] * 2,
        (2, generate_text(1, 150), "aa", "tied", 1),
        (3, None, "aa", "null", 1),
        (4, "", "aa", "empty", 0),
        (5, generate_text(5, 60_000), "aa", "long", 1),
        (None, generate_text(6, 150), "aa", "no id", 1),
        (7, generate_text(7, 150), None, None, None),
    ]
    input_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumns(
        {column: lit("mine") for column in CONFLICTING_COLUMNS}
    )
    write_corpus(spark, tmp_path, {}, [(None, generate_text(900, 20)), (2, None)])

    result_df = dict(corpus_pipeline.STAGES)[name](spark, input_df, str(tmp_path))
    if name == "bpe_encoding":
        has_tokens_df = result_df.select("source", col("n_tokens") > 0)
        assert_rows_equal(
            has_tokens_df,
            [(source, source not in ("null", "empty")) for source in kept],
        )
    else:
        expected_df = (
            input_df.fillna("aa", "lang") if name == "language_id" else input_df
        )
        expected_by_source = {row.source: row for row in expected_df.collect()}
        assert result_df.dtypes == input_df.dtypes
        assert_rows_equal(result_df, [expected_by_source[source] for source in kept])


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    write_corpus(spark, tmp_path, {}, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_unlabelled_corpus_requires_saved_language_model(spark, tmp_path, configure):
    rows = [
        (seed, generate_text(seed, 80, lang), lang, None, 1)
        for seed, lang in enumerate(["aa", "bb"] * 5)
    ]
    labelled_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    unlabelled_df = labelled_df.withColumn("lang", lit(None).cast("string"))
    with pytest.raises(UnfitInputError, match="stored model"):
        corpus_pipeline.keep_identified_languages(spark, unlabelled_df, str(tmp_path))

    language.train(labelled_df, f"{tmp_path}/model")
    configure(corpus_pipeline.LANGUAGE_MODEL_SETTING, f"{tmp_path}/model")
    assert_rows_equal(
        corpus_pipeline.keep_identified_languages(spark, unlabelled_df, str(tmp_path)),
        rows,
    )


def test_failed_run_restores_session_config_and_resumes_with_same_output(
    spark, tmp_path, configure
):
    write_corpus(
        spark,
        tmp_path,
        {seed: (generate_text(seed % 9, 150), "aa") for seed in range(12)},
        [(1, generate_text(3, 40))],
    )
    configure(corpus_pipeline.ARROW_BATCH_SETTING, "12345678")
    expected = corpus_pipeline.run(spark, str(tmp_path)).collect()
    work_dir = f"{tmp_path}/work"
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(decontamination, "decontaminate", lambda *_: 1 / 0)
        corpus_pipeline.run(spark, str(tmp_path), work_dir)
    assert spark.conf.get(corpus_pipeline.ARROW_BATCH_SETTING) == "12345678"

    assert (
        sorted(corpus_pipeline.run(spark, str(tmp_path), work_dir).collect())
        == sorted(expected)
        and len(expected) == 8
    )
    assert len(list(tmp_path.glob("work/*/version=*"))) == len(corpus_pipeline.STAGES)
    with pytest.raises(ConfigurationError, match="holds a run on"):
        corpus_pipeline.run(spark, f"{tmp_path}/other", work_dir)
