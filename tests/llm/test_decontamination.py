"""Test benchmark decontamination against brute-force n-gram search and SQL. Benchmark items are synthetic."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_columns_match_sql, generate_text
from townledger.llm import decontamination

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_contamination_brute_force(text, items, window_words, item_coverage):
    ngram_index = {}
    for item_id, item in items:
        words = tokenize_words(item)
        size = min(window_words, math.ceil(item_coverage * len(words)))
        for start in range(len(words) - size + 1 if words else 0):
            ngram_index.setdefault(tuple(words[start : start + size]), set()).add(
                item_id
            )
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for size in set(map(len, ngram_index)):
        for start in range(len(words) - size + 1):
            if (ngram := tuple(words[start : start + size])) in ngram_index:
                hit_positions.update(range(start, start + size))
                matched_ids |= ngram_index[ngram]
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize(
    ("window_words", "item_coverage", "block_bytes"),
    [(13, 1, 10**6), (6, 0.8, 10**6), (6, 1, 300)],
)
def test_contamination_matches_brute_force_search(
    spark, window_words, item_coverage, block_bytes
):
    rng = random.Random(window_words)

    def generate_random_text(min_words, max_words):
        return "".join(
            rng.choices(
                ["a ", "A-", "b\n", "É ", "é, "], k=rng.randint(min_words, max_words)
            )
        )

    items = [(item_id, generate_random_text(4, 22)) for item_id in range(24)]
    items += [
        items[0],
        (100, items[1][1]),
        (101, None),
        (102, "?!"),
        (103, "W17"),
        (None, "two words"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_random_text(0, 60)
            + rng.choice(items[:24])[1][: rng.randint(0, 60)]
            for _ in range(150)
        ),
    ]
    documents = spark.createDataFrame(
        [(doc_id, text, 0) for doc_id, text in enumerate(texts)],
        "doc_id int, text string, leaks int",
    )
    result_df = decontamination.with_contamination(
        documents,
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
        window_words,
        item_coverage,
        block_bytes=block_bytes,
    )
    assert_rows_equal(
        result_df.select(
            "doc_id", "leaks", "n_words", "n_hit", "item_ids", "contaminated"
        ),
        [
            (
                doc_id,
                0,
                *find_contamination_brute_force(
                    text, items, window_words, item_coverage
                ),
            )
            for doc_id, text in enumerate(texts)
        ],
    )


@pytest.mark.parametrize("window_words", [1, 2, 5, 13, 150])
def test_automaton_has_one_state_per_endpos_set_and_finds_longest_matches(window_words):
    rng = random.Random(window_words)
    items = [
        "".join(rng.choices("abc", k=length)) for length in (0, 1, 7, 7, 30, 170)
    ] + ["a" * 20] * 2
    texts = pa.array(" ".join(item) for item in items)
    automaton = decontamination.build_automaton(texts, texts, window_words, 1.0)

    end_positions = {}
    for item_index, item in enumerate(items):
        for end in range(1, len(item) + 1):
            for start in range(max(end - window_words, 0), end):
                end_positions.setdefault(item[start:end], set()).add((item_index, end))
    assert len(automaton.link) == len(set(map(frozenset, end_positions.values()))) + 1

    stream = "".join(
        rng.choice(items)[rng.randrange(3) :] + rng.choice(["", "z"]) for _ in range(40)
    )
    word_ids = {
        word.decode(): word_id
        for word_id, word in enumerate(automaton.vocabulary.to_pylist())
    }
    _, lengths = automaton.longest_matches(
        np.array([word_ids.get(word, -1) for word in stream])
    )
    assert lengths.tolist() == [
        sum(
            stream[start:end] in end_positions
            for start in range(max(end - window_words, 0), end)
        )
        for end in range(1, len(stream) + 1)
    ]


def test_matches_do_not_cross_document_boundaries():
    automaton = decontamination.build_automaton(
        pa.array(["abc", "c"]), pa.array(["a b c", "c"]), 13, 1.0
    )
    words, word_offsets, _ = decontamination.split_words(
        pa.array(["a b", None, "c a", "b c"])
    )
    assert list(automaton.scan(words, word_offsets)) == [
        ([], set()),
        ([], set()),
        ([(0, 1)], {"c"}),
        ([(1, 2)], {"c"}),
    ]


def test_large_benchmark_scans_documents_once(spark):
    items = [(item_id, generate_text(item_id, 100, "bb")) for item_id in range(6000)]
    assert sum(len(text) for _, text in items) > 4 * 1024 * 1024
    texts = [
        f"{generate_text(doc_id, 200)} {items[doc_id * 97][1][: doc_id * 9]}"
        for doc_id in range(60)
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    documents = documents.mapInArrow(count_rows, documents.schema)
    result_df = decontamination.with_contamination(
        documents, spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        [
            (doc_id, *find_contamination_brute_force(text, [items[doc_id * 97]], 13, 1))
            for doc_id, text in enumerate(texts)
        ],
    )
    assert rows_read.value == len(texts)


def test_drops_documents_at_five_percent_overlap_and_redacts_smaller_overlaps(spark):
    item = generate_text(1, 13, "cc")
    prefix = generate_text(2, 123, "bb")
    suffix = generate_text(3, 124, "bb")
    texts = [
        f"{prefix} {item} {suffix}",
        f"é {prefix} {item} {suffix}",
        prefix,
        prefix,
        None,
        "",
    ]
    rows = [(None, text, 7, "mine") for text in texts]
    documents = spark.createDataFrame(
        rows, "doc_id bigint, text string, n_chars bigint, spans string"
    )
    benchmark = spark.createDataFrame([(1, item)], BENCHMARK_SCHEMA)

    redacted_text = f"é {prefix} …. {suffix}"
    cleaned_df = decontamination.decontaminate(documents, benchmark)
    assert_rows_equal(
        cleaned_df, [(None, redacted_text, len(redacted_text), "mine"), *rows[2:]]
    )
    assert cleaned_df.dtypes == documents.dtypes
    assert_rows_equal(
        decontamination.decontaminate(documents, benchmark.limit(0)), rows
    )
    assert decontamination.decontaminate(documents.limit(0), benchmark).collect() == []


def test_sample_data_matches_sql_without_shuffle(spark, data_dir):
    result_df = decontamination.find_contamination(spark, data_dir)
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert_columns_match_sql(result_df, decontamination.CONTAMINATION_SQL, data_dir)
