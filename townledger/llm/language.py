"""Identify languages by cross-parsing, after Ziv and Merhav, "A Measure of Relative Entropy" (1993).

Each language has a suffix automaton built from labelled text, which accepts exactly that text's substrings. A document
is split greedily into the longest phrases that the automaton accepts. Phrases are long in the correct language and
short in others, and the phrase count times the bits needed to encode a phrase estimates the cross entropy. The
language with the lowest cost in bits is predicted.

The automata are stored in a shared folder and tasks load them a few at a time, so memory does not limit their number.
"""

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    crc32,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from townledger.errors import MissingTableError, UnfitInputError
from townledger.execution import materialize_lookup, materialize, new_run_dir
from townledger.filesystem import FileSystem, resolve_arrow_path
from townledger.llm.batches import flatten_to_bytes, slice_by_size

UNDETERMINED = "und"

# Texts are parsed in blocks, in lockstep. Each block's start state is predicted by warming up on the preceding bytes.
BLOCK_BYTES, RUN_UP_BYTES = 1024, 128

_LANGUAGES_PER_FILE = 16
_PASSAGE_CHARS = 200
_SLICE_BYTES = 8 * 1024 * 1024

# Encoding a phrase takes one byte for its length, in addition to its position in the reference text.
_LENGTH_BITS = 8

# Softmax temperature for the score: this many extra bits (about one phrase) make a language e times less likely.
_BITS_PER_NAT = 24

# Map digits, punctuation and whitespace to a space. Non-ASCII bytes are unchanged.
_SPACE = ord(" ")
_NORMALIZATION_TABLE = np.array(
    [byte if byte >= 0x80 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


class LanguageProfile(NamedTuple):
    """A language's share of the labelled documents, and its automaton as rows of (state, byte, next state)."""

    name: str
    prior: float
    reference_bytes: int
    edges: np.ndarray


class LanguageIdModel(NamedTuple):
    """The files that store a trained model's language profiles, in name order."""

    files: Sequence[str]
    n_languages: int


def load_model(spark: SparkSession, folder: str) -> LanguageIdModel:
    """Load the model that ``train`` wrote to ``folder``."""
    fs = FileSystem(spark, folder)
    files = [
        fs.qualified(f"{folder}/{name}")
        for name in fs.names(folder)
        if name.startswith("part-")
    ]
    if not files:
        raise MissingTableError(f"{folder} holds no language model")
    return LanguageIdModel(files, spark.read.parquet(folder).count())


def read_languages(file: str) -> list[LanguageProfile]:
    """Read the language profiles from one model file. Intended for use inside a task."""
    fs, path = resolve_arrow_path(file)
    with fs.open_input_file(path) as stream:
        rows = pq.ParquetFile(stream).read(use_threads=False).to_pylist()
    return [
        LanguageProfile(
            **row | {"edges": np.frombuffer(row["edges"], np.int32).reshape(-1, 3)}
        )
        for row in rows
    ]


def normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated lowercase UTF-8 bytes, with one space around each word, and their offsets."""
    lowered = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    data, offsets = flatten_to_bytes(pc.binary_join_element_wise("", lowered, "", " "))
    data = _NORMALIZATION_TABLE[data]
    is_space = data == _SPACE
    is_extra_space = is_space & np.roll(is_space, 1)
    is_extra_space[offsets[:-1]] = False
    return data[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def build_suffix_automaton(reference: bytes) -> np.ndarray:
    """Build the suffix automaton of ``reference`` online and return its edges. The initial state is 0."""
    transitions: list[dict[int, int]] = [{}]
    suffix_link, max_length, last = [-1], [0], 0
    for byte in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        next_state = suffix_link[last] = transitions[state][byte]
        if max_length[next_state] > max_length[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[next_state]))
            suffix_link.append(suffix_link[next_state])
            max_length.append(max_length[state] + 1)
            suffix_link[next_state] = suffix_link[last] = clone
            while state >= 0 and transitions[state][byte] == next_state:
                transitions[state][byte] = clone
                state = suffix_link[state]
    edges = (
        (state, byte, target)
        for state, outgoing in enumerate(transitions)
        for byte, target in outgoing.items()
    )
    return np.fromiter(edges, np.dtype((np.int32, 3)))


def _build_transition_table(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte-to-column mapping and a flat transition table.

    Each entry is twice the next state's row offset, plus one if a new phrase starts. A missing edge ends the current
    phrase, and the byte starts the next one. A byte that is absent from the reference text leads to a dead state in
    the last row, so it counts as a phrase by itself.
    """
    states, symbols, targets = edges.T
    is_known = np.bincount(symbols, minlength=256) > 0
    columns = (np.cumsum(is_known) * is_known).astype(np.int32)
    width = int(columns.max()) + 1
    dead_state = int(targets.max()) + 1
    restart_states = np.full(width, dead_state, np.int32)
    restart_states[columns[symbols[states == 0]]] = targets[states == 0]
    table = np.tile(2 * width * restart_states + 1, dead_state + 1)
    table[states * width + columns[symbols]] = 2 * width * targets
    return columns, table


def _parse_vectorized(
    table: np.ndarray,
    columns: np.ndarray,
    rows: np.ndarray,
    steps: Sequence[np.ndarray],
) -> np.ndarray:
    """Advance the states in ``rows`` in place through each step's bytes, and count the phrases started."""
    phrase_counts = np.zeros(len(rows), np.int32)
    for symbols in steps:
        entries = table.take(rows[: len(symbols)] + columns.take(symbols))
        phrase_counts[: len(symbols)] += entries & 1
        rows[: len(symbols)] = entries >> 1
    return phrase_counts


def count_phrases(
    data: np.ndarray, offsets: np.ndarray, languages: Sequence[LanguageProfile]
) -> np.ndarray:
    """Count the longest-match phrases in each full normalized text (row) for each language (column).

    Two parses of the same bytes stay in sync once they start a phrase at the same position, so a block's predicted
    start state nearly always matches the previous block's end state. If not, the block is reparsed from that state.
    """
    n_blocks = -(-np.diff(offsets) // BLOCK_BYTES)
    text_ids = np.repeat(np.arange(len(n_blocks)), n_blocks)
    starts = offsets[text_ids] + BLOCK_BYTES * (
        np.arange(len(text_ids)) - (np.cumsum(n_blocks) - n_blocks)[text_ids]
    )
    lengths = np.minimum(offsets[text_ids + 1] - starts, BLOCK_BYTES)
    is_continuation = np.append(starts > offsets[text_ids], False)
    continuations = np.flatnonzero(is_continuation)
    warmup_steps = [
        data[starts[continuations] - lookback]
        for lookback in range(RUN_UP_BYTES, 0, -1)
    ]

    # Sort blocks by descending length so that the active blocks at any step form a prefix.
    order = np.argsort(-lengths, kind="stable")
    sorted_starts = starts[order]
    inverse_order = np.argsort(order)
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
    steps = [
        data[sorted_starts[:n_active] + step]
        for step, n_active in enumerate(active_counts)
    ]

    counts = np.empty((len(n_blocks), len(languages)))
    for language_index, language in enumerate(languages):
        columns, table = _build_transition_table(language.edges)
        start_states = np.full(len(text_ids), len(table) - columns.max() - 1, np.int32)
        predicted_states = start_states[continuations]
        _parse_vectorized(table, columns, predicted_states, warmup_steps)
        start_states[continuations] = predicted_states
        states = start_states[order]
        block_counts = _parse_vectorized(table, columns, states, steps)[inverse_order]
        end_states = states[inverse_order]

        transitions = memoryview(table)
        for block in continuations[
            predicted_states != end_states[continuations - 1]
        ].tolist():
            while (
                is_continuation[block] and start_states[block] != end_states[block - 1]
            ):
                state, n_phrases = int(end_states[block - 1]), 0
                start_states[block] = state
                for column in columns.take(
                    data[starts[block] :][: lengths[block]]
                ).tolist():
                    entry = transitions[state + column]
                    state = entry >> 1
                    n_phrases = n_phrases + (entry & 1)
                end_states[block], block_counts[block] = state, n_phrases
                block += 1
        counts[:, language_index] = np.bincount(text_ids, block_counts, len(n_blocks))
    return counts


def train(
    labelled_df: DataFrame,
    folder: str | None = None,
    reference_chars: int = 64_000,
    sample_documents: int = 512,
) -> LanguageIdModel:
    """Build an automaton per ``lang`` from ``text`` and write them to a new ``folder``, by default a shared one.

    Each language's reference text is at most ``reference_chars`` of distinct passages, taken round-robin from at most
    ``sample_documents`` distinct texts. Both are sampled by hash, so neither duplicates nor a long text can dominate.
    Priors are computed over all usable rows, not just the sample. Rows with no label or no letters are ignored.
    """
    valid_df = (
        labelled_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        .select("lang", make_valid_utf8("text").alias("text"))
        .withColumn("hash", xxhash64("text"))
    )
    sample_df = materialize(
        valid_df.groupBy("lang", pmod("hash", lit(sample_documents))).agg(
            F.min("hash").alias("hash"), count("*").alias("rows")
        )
    )
    n_labelled = sample_df.agg(F.sum("rows")).first()[0] or 1
    priors_df = sample_df.groupBy("lang").agg(
        (F.sum("rows") / n_labelled).alias("prior")
    )

    @arrow_udf("reference_bytes int, edges binary")
    def compile_reference(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for reference in slice_by_size(batches, 1):
            normalized = normalize_texts(reference)[0].tobytes()
            fields = [
                pa.array([len(normalized)], pa.int32()),
                pa.array([build_suffix_automaton(normalized).tobytes()]),
            ]
            yield pa.StructArray.from_arrays(fields, ["reference_bytes", "edges"])

    passages = regexp_extract_all("text", lit(f"(?s).{{1,{_PASSAGE_CHARS}}}"), 0)
    shuffled = sort_array(
        transform(passages, lambda text: struct(xxhash64(text), text.alias("text")))
    ).text
    round_robin_window = Window.partitionBy("lang").orderBy(
        "turn", xxhash64("passage"), "passage"
    )
    automata_df = (
        valid_df.join(
            materialize_lookup(sample_df.select("lang", "hash")),
            ["lang", "hash"],
            "left_semi",
        )
        .distinct()
        .select("lang", posexplode(shuffled).alias("turn", "passage"))
        .filter(col("passage").rlike(r"\p{L}"))
        .groupBy("lang", "passage")
        .agg(F.min("turn").alias("turn"))
        .withColumn("rank", row_number().over(round_robin_window))
        .filter(col("rank") <= max(reference_chars // _PASSAGE_CHARS, 1))
        .groupBy("lang")
        .agg(array_join(sort_array(collect_list("passage")), " ").alias("reference"))
        .join(priors_df, "lang")
        .orderBy("lang")
        .withColumn("automaton", compile_reference("reference"))
        .select(col("lang").alias("name"), "prior", "automaton.*")
    )
    folder = folder or new_run_dir(labelled_df.sparkSession)
    automata_df.write.option("maxRecordsPerFile", _LANGUAGES_PER_FILE).parquet(folder)
    return load_model(labelled_df.sparkSession, folder)


def _predict_languages(
    texts: pa.Array, profile_batches: Iterator[list[LanguageProfile]]
) -> list[pa.Array]:
    """Return each text's language, score and bits per byte, keeping only the best match so far across batches."""
    data, offsets = normalize_texts(texts)
    predictions = np.full(len(texts), UNDETERMINED, object)
    min_bits = np.full(len(texts), np.inf)
    log_total = np.full(len(texts), -np.inf)
    for languages in profile_batches:
        for language, phrase_counts in zip(
            languages, count_phrases(data, offsets, languages).T
        ):
            bits = phrase_counts * (
                math.log2(language.reference_bytes) + _LENGTH_BITS
            ) - math.log2(language.prior)
            predictions[bits < min_bits] = language.name
            min_bits = np.minimum(min_bits, bits)
            log_total = np.logaddexp(log_total, -bits / _BITS_PER_NAT)
    has_letter = (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    return [
        pa.array(np.where(has_letter, predictions, UNDETERMINED), pa.string()),
        pa.array(np.exp(-min_bits / _BITS_PER_NAT - log_total) * has_letter),
        pa.array(min_bits / np.diff(offsets), mask=~has_letter),
    ]


def with_language(documents: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Add ``lang_pred`` for the whole ``text``, its ``score`` from 0 to 1, and the cross entropy ``bits_per_byte``.

    A text that is null or has no letters gets ``und``, score 0 and null entropy, as does every text if the model is
    empty. Near ties go to the language with the higher prior, and exact ties to the first by name. Duplicate rows are
    preserved, and empty input gives empty output. Existing columns with these three names are overwritten, and all
    others are preserved.
    """
    if not model.n_languages:
        return documents.withColumns(
            {
                "lang_pred": lit(UNDETERMINED),
                "score": lit(0.0),
                "bits_per_byte": lit(None).cast("double"),
            }
        )
    fields = ["lang_pred", "score", "bits_per_byte"]

    @arrow_udf("lang_pred string, score double, bits_per_byte double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        read_cached = lru_cache(maxsize=1)(read_languages)
        for texts in slice_by_size(batches, _SLICE_BYTES):
            yield pa.StructArray.from_arrays(
                _predict_languages(texts, map(read_cached, model.files)), fields
            )

    # Marked nondeterministic so that a filter on the result does not make Catalyst parse every text twice.
    predictions_df = documents.withColumn(
        "lang_pred", predict.asNondeterministic()(make_valid_utf8("text"))
    )
    return predictions_df.withColumns({name: col("lang_pred")[name] for name in fields})


def filter_by_language(
    documents: DataFrame,
    model: LanguageIdModel,
    wanted: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep documents in a ``wanted`` language (by default, any in the model) that score at least ``min_score``.

    All columns are unchanged, except that a null ``lang`` is filled with the prediction. An empty model would drop
    every document, so it raises ``UnfitInputError`` instead, unless no text contains a letter.
    """
    if (
        not model.n_languages
        and not documents.filter(col("text").rlike(r"\p{L}")).isEmpty()
    ):
        raise UnfitInputError(
            "no language was learned: label some documents, or use a stored model"
        )
    predictions_df = with_language(
        documents.select(struct("*").alias("row"), "text"), model
    )
    is_wanted = (
        col("bits_per_byte").isNotNull()
        if wanted is None
        else col("lang_pred").isin(list(wanted))
    )
    filled_row = col("row").withField("lang", coalesce("row.lang", "lang_pred"))
    filtered_df = predictions_df.filter(is_wanted & (col("score") >= min_score))
    return filtered_df.select(filled_row.alias("row")).select("row.*")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three quarters of the documents and predict the language of all; the rest are flagged ``held_out``."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text", "lang"
    )
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    return with_language(documents, train(documents.filter(~is_held_out))).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )
