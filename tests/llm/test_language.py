"""Test cross-parsing against brute-force substring search, and language ID accuracy on held-out documents."""

import math
import random
import string
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, crc32, when

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from townledger.errors import UnfitInputError
from townledger.llm import language


def count_phrases_brute_force(text: bytes, reference: bytes) -> int:
    n_phrases = 0
    while text:
        length = 1
        while length < len(text) and text[: length + 1] in reference:
            length += 1
        text, n_phrases = text[length:], n_phrases + 1
    return n_phrases


@settings(deadline=None, max_examples=60)
@given(
    st.text("abé ", max_size=60),
    st.lists(st.text("abcéA ,", max_size=40), min_size=1, max_size=5),
    st.integers(1, 90),
)
def test_phrase_counts_match_greedy_longest_match_parsing(reference, texts, repeats):
    normalized = language.normalize_texts(pa.array([reference]))[0].tobytes()
    profile = language.LanguageProfile(
        "xx", 1.0, len(normalized), language.build_suffix_automaton(normalized)
    )
    data, offsets = language.normalize_texts(
        pa.array([*texts, None, texts[0] * repeats])
    )
    expected = [
        count_phrases_brute_force(data[start:stop].tobytes(), normalized)
        for start, stop in zip(offsets, offsets[1:])
    ]
    assert language.count_phrases(data, offsets, [profile])[:, 0].tolist() == expected
    with mock.patch.multiple(language, BLOCK_BYTES=5, RUN_UP_BYTES=1):
        assert (
            language.count_phrases(data, offsets, [profile])[:, 0].tolist() == expected
        )


def test_predictions_match_brute_force_for_500_languages_with_ties(spark):
    rng = random.Random(1)
    references = {
        f"l{i:03d}": "".join(rng.choices(string.ascii_lowercase, k=30 + i % 9))
        for i in range(500)
    }
    references |= {"l499": references["l003"], "l400": references["l007"]}
    labelled_rows = [(text, name) for name, text in references.items()] + [
        (references["l400"], "l400")
    ]
    model = language.train(
        spark.createDataFrame(labelled_rows, "text string, lang string")
    )

    texts = [references["l003"], references["l007"], references["l250"] * 70, "ab"]
    predictions = language.with_language(
        spark.createDataFrame(zip(texts), "text string"), model
    ).collect()
    assert [row.lang_pred for row in predictions[:3]] == [
        "l003",
        "l400",
        "l250",
    ] and len(model.files) > 30
    for row in predictions:
        bits_by_lang = {
            name: count_phrases_brute_force(
                f" {row.text} ".encode(), f" {text} ".encode()
            )
            * (math.log2(len(text) + 2) + 8)
            - math.log2((1 + (name == "l400")) / 501)
            for name, text in references.items()
        }
        best_lang = min(bits_by_lang, key=bits_by_lang.get)
        score = 1 / sum(
            math.exp((bits_by_lang[best_lang] - bits) / 24)
            for bits in bits_by_lang.values()
        )
        assert (row.lang_pred, row.score) == (best_lang, pytest.approx(score))


def test_normalization_lowercases_and_strips_non_letters():
    data, offsets = language.normalize_texts(pa.array(["ÉTÉ, 12  b!", None, "c"]))
    assert data.tobytes() == " été b   c ".encode() and offsets.tolist() == [
        0,
        9,
        10,
        13,
    ]


def test_identifies_and_filters_edge_case_rows(spark):
    labelled_rows = [
        (generate_text(seed, 80, lang), lang)
        for seed in range(20)
        for lang in ("aa", "bb", "cc")
    ]
    labelled_rows += [
        ("q", "tiny"),
        (None, "aa"),
        ("123", "digits"),
        (generate_text(1, 80), None),
        *[labelled_rows[0]] * 50,
    ]
    model = language.train(
        spark.createDataFrame(labelled_rows, "text string, lang string")
    )
    assert [
        profile.name
        for file in model.files
        for profile in language.read_languages(file)
    ] == ["aa", "bb", "cc", "tiny"]

    expected = {generate_text(99, 12, lang): lang for lang in ("aa", "bb", "cc")}
    expected[f"{generate_text(5, 2000, 'aa')} {generate_text(5, 9000, 'bb')}"] = "bb"
    rows = [(text, None, "kept", "kept") for text in [*expected, *EDGE_CASE_TEXTS]]
    documents = spark.createDataFrame(
        rows, "text string, lang string, score string, row string"
    )
    predictions = language.with_language(documents, model).collect()
    assert {
        row.text: row.lang_pred for row in predictions
    }.items() >= expected.items() and len(predictions) == len(rows)
    for row in predictions:
        assert (row.lang_pred == "und") == (
            not any(map(str.isalpha, row.text or ""))
        ) and 0 <= row.score <= 1

    filtered_df = language.filter_by_language(documents, model, wanted=["cc"])
    assert list(map(tuple, filtered_df.collect())) == [
        (generate_text(99, 12, "cc"), "cc", "kept", "kept")
    ]
    assert (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert language.with_language(documents.limit(0), model).collect() == []


def test_model_trained_without_labels_predicts_undetermined_and_cannot_filter(spark):
    documents = spark.createDataFrame(
        [("some words", None)], "text string, lang string"
    )
    assert (
        language.with_language(documents, language.train(documents)).first().lang_pred
        == "und"
    )
    with pytest.raises(UnfitInputError, match="no language was learned"):
        language.filter_by_language(documents, language.train(documents))


def test_predicts_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    masked_df = documents.withColumn(
        "lang", when(is_held_out, "xx").otherwise(col("lang"))
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    rows = (
        language.identify_languages(spark, str(tmp_path))
        .join(documents, "doc_id")
        .collect()
    )
    is_correct = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert len(rows) == documents.count() and sum(is_correct) / len(is_correct) > 0.98
