"""Test byte-pair encoding and decoding against the ``tokenizers`` library as a reference."""

import hashlib
import json
import os
import random
import string
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS
from townledger.errors import ConfigurationError
from townledger.llm import bpe

TEXT_FRAGMENTS = [
    "a",
    "aa",
    "in",
    "g",
    " ",
    "\n",
    "'s",
    "'",
    "!",
    "1",
    "Σ",
    "İ",
    "́",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return bpe.Vocabulary(path), Tokenizer.from_file(path)


def reference_round_trip(reference, texts):
    encodings = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    return [
        (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, skip_special_tokens=False),
        )
        for ids in encodings
    ]


def assert_matches_reference_tokenizer(tokenizer_pair, texts):
    vocabulary, reference = tokenizer_pair
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert list(
        zip(ids.to_pylist(), vocabulary.decode(ids).to_pylist())
    ) == reference_round_trip(reference, texts)


@settings(deadline=None, max_examples=80)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_arbitrary_texts_match_reference(both, texts):
    assert_matches_reference_tokenizer(both, texts)


@settings(deadline=None, max_examples=60)
@given(alphabet=st.sampled_from(["aeol", "-=._*!", "ing", "ха"]), seed=st.integers())
def test_long_words_with_repeated_characters_match_reference(both, alphabet, seed):
    rng = random.Random(seed)
    word = "".join(
        rng.choice(alphabet) * rng.choice([1, 1, 1, 2, 3, rng.randrange(300)])
        for _ in range(200)
    )
    assert_matches_reference_tokenizer(
        both, [f"some short words {word} and more", word[1:]]
    )


def test_merge_rounds_are_bounded_for_long_words(both, monkeypatch):
    calls = []
    original_rank_pairs = bpe.Vocabulary._rank_pairs
    monkeypatch.setattr(
        bpe.Vocabulary,
        "_rank_pairs",
        lambda *args: calls.append(1) or original_rank_pairs(*args),
    )
    assert_matches_reference_tokenizer(
        both, ["".join(random.Random(0).choices(string.ascii_lowercase, k=200_000))]
    )
    assert len(calls) < 600


def test_all_assigned_unicode_planes_match_reference(both):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 97),
    ]
    assert_matches_reference_tokenizer(
        both, [f"Aͅ{chr(code_point)}̴1" for code_point in code_points]
    )


def test_decoding_arbitrary_ids_matches_reference(both):
    vocabulary, reference = both
    rows = [
        [],
        [2**32 - 1],
        *np.random.default_rng(0).integers(0, 52_000, (50, 40)).tolist(),
        [127, 160, 60_000, 222],
    ]
    decoded = vocabulary.decode(
        pa.array([np.array(ids, "<u4").tobytes() for ids in rows] + [None])
    )
    assert decoded.to_pylist() == [
        reference.decode(ids, skip_special_tokens=False) for ids in rows
    ] + [""]


def test_encodes_and_decodes_edge_case_documents(spark, both):
    vocabulary, reference = both
    documents_df = spark.createDataFrame(
        [(text, 1, None) for text in EDGE_CASE_TEXTS],
        "text string, ids int, doc_id int",
    )
    rows = bpe.decode(bpe.encode(documents_df, vocabulary), vocabulary).collect()
    assert [(row.ids, row.decoded) for row in rows] == reference_round_trip(
        reference, EDGE_CASE_TEXTS
    )
    assert all(4 * row.n_tokens == len(row.ids) for row in rows)
    assert bpe.encode(documents_df.limit(0), vocabulary).collect() == []


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    )
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ConfigurationError):
        bpe.Vocabulary(str(tmp_path / "dropout.json"))


def test_sample_data_matches_reference(spark, data_dir):
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    expected = [
        (
            row.doc_id,
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest(),
        )
        for row, (ids, decoded) in zip(
            documents, reference_round_trip(reference, [row.text for row in documents])
        )
    ]
    assert_rows_equal(bpe.tokenize_documents(spark, data_dir), expected)
