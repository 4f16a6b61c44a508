"""Detect benchmark passages in training documents, remove them, and drop heavily contaminated documents.

Benchmark items are indexed in a word-level generalised suffix automaton. A single pass over a document gives, at each
word, the longest n-gram ending there that occurs in any item. A match counts as contamination when it reaches a length
threshold or covers enough of a short item. Matching is exact (no hashing), and document text is never shuffled. An
executor builds the automaton and writes it to shared storage, so the items never pass through the driver.

A word is a sequence of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

import math
import uuid
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    col,
    collect_list,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from townledger.errors import ConfigurationError
from townledger.execution import materialize_lookup, new_run_dir
from townledger.filesystem import FileSystem, resolve_arrow_path
from townledger.llm.batches import flatten_to_bytes, slice_by_size

_SLICE_BYTES = 2 * 1024 * 1024
_LANE_WORDS = 128

# Maps word bytes to their lowercase form and delimiter bytes to 0.
_NORMALIZATION_TABLE = np.array(
    [
        byte if byte >= 0x80 else ord(chr(byte).lower()) * chr(byte).isalnum()
        for byte in range(256)
    ],
    np.uint8,
)

_SPAN_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "start_byte": pa.int32(),
        "end_byte": pa.int32(),
    }
)
_CONTAMINATION_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "item_ids": pa.list_(pa.string()),
    }
)

CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, doc_id AS row_no, text FROM documents
    UNION ALL
    SELECT 'item', item_id, row_number() OVER (), text FROM benchmark
),
split AS (
    SELECT side, id, row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
tokens AS (
    SELECT side, id, row_no, least(len(words), 13) AS size, unnest(words) AS word,
           generate_subscripts(words, 1) AS position
    FROM split
),
runs AS (
    SELECT *, list(word) OVER (
        PARTITION BY side, row_no ORDER BY position ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM tokens
),
item_windows AS (SELECT DISTINCT id AS item_id, run FROM runs WHERE side = 'item' AND len(run) = size),
document_windows AS (
    SELECT id AS doc_id, position, run[1:sizes.size] AS run
    FROM runs, (SELECT DISTINCT len(run) AS size FROM item_windows) AS sizes
    WHERE side = 'document'
),
hits AS (
    SELECT doc_id, count(DISTINCT inside) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(position, position + len(run))) AS inside
        FROM document_windows JOIN item_windows USING (run)
    )
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits ON id = hits.doc_id
WHERE side = 'document'
"""


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts into a flat word array, each text's offset into it, and each word's byte range in its text."""
    data, byte_offsets = flatten_to_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()).fill_null(b""), b"", b" ")
    )
    normalized = _NORMALIZATION_TABLE[data]
    in_word = normalized > 0
    byte_ranges = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2)
    word_offsets = np.append(0, np.cumsum(byte_ranges[:, 1] - byte_ranges[:, 0]))
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(normalized[in_word])]
    text_offsets = np.searchsorted(byte_ranges[:, 0], byte_offsets)
    byte_ranges -= np.repeat(byte_offsets[:-1], np.diff(text_offsets))[:, None]
    return (
        pa.Array.from_buffers(pa.large_binary(), len(byte_ranges), buffers),
        text_offsets,
        byte_ranges,
    )


class ItemAutomaton(NamedTuple):
    """A generalised suffix automaton over benchmark items, stored as flat arrays.

    A state represents the n-grams that share the same end positions in the items; state 0 is the root (empty n-gram).
    ``shortest`` is the length of a state's shortest n-gram, and ``link`` is its suffix link: the state of that n-gram
    without its first word. ``edges`` holds sorted transition keys, encoded as ``state * len(vocabulary) + token_id``.

    ``windows`` holds sorted window keys, encoded as ``end_state * window_words + size - 1``, and ``owners`` lists the
    item indices for each window. ``nearest`` is the first state on the suffix link chain that has any windows.
    """

    vocabulary: pa.Array
    item_ids: pa.Array
    edges: np.ndarray
    targets: np.ndarray
    link: np.ndarray
    shortest: np.ndarray
    nearest: np.ndarray
    windows: np.ndarray
    owners: pa.Array
    window_words: int

    def _edge_numbers(self, wanted: np.ndarray) -> np.ndarray:
        """Return the index or insertion point of each ``wanted`` key in ``edges``.

        The root has an edge for every word, so its keys need no search. Other keys are sorted first for cache locality.
        """
        edge_indices = wanted.copy()
        non_root = np.flatnonzero(wanted >= len(self.vocabulary))
        non_root = non_root[np.argsort(wanted[non_root])]
        edge_indices[non_root] = np.searchsorted(self.edges[:-1], wanted[non_root])
        return edge_indices

    def longest_matches(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each token, capped at ``window_words``.

        The token stream is split into lanes that are processed in lockstep. Each lane overlaps the previous one by
        ``window_words - 1`` tokens, which is all the context a match needs. Out-of-vocabulary words are token -1.
        """
        overlap = self.window_words - 1
        n_lanes = math.ceil(len(tokens) / _LANE_WORDS)
        padded = np.pad(tokens, (overlap, _LANE_WORDS), constant_values=-1)
        state, match_length = np.zeros((2, n_lanes), np.int64)
        trace = np.zeros((2, _LANE_WORDS, n_lanes), np.int32)
        for step in range(overlap + _LANE_WORDS):
            token = padded[step::_LANE_WORDS][:n_lanes]
            # Slide the window: drop the first word of any match that has reached the maximum length.
            state = np.where(
                self.shortest[state] > overlap, self.link[state], state
            ) * (token >= 0)
            match_length = np.minimum(match_length, overlap) * (token >= 0)
            lanes = np.flatnonzero(token >= 0)
            while len(lanes):
                edge_keys = state[lanes] * len(self.vocabulary) + token[lanes]
                edge_indices = self._edge_numbers(edge_keys)
                has_edge = self.edges[edge_indices] == edge_keys
                match_length[lanes] = np.where(
                    has_edge, match_length[lanes] + 1, self.shortest[state[lanes]] - 1
                )
                state[lanes] = np.where(
                    has_edge, self.targets[edge_indices], self.link[state[lanes]]
                )
                lanes = lanes[~has_edge]
            trace[:, max(step - overlap, 0)] = state, match_length
        return trace[0].T.ravel()[: len(tokens)], trace[1].T.ravel()[: len(tokens)]

    def scan(
        self, words: pa.Array, text_offsets: np.ndarray
    ) -> Iterator[tuple[list[tuple[int, int]], set]]:
        """Yield the word ranges of matching windows and their item IDs for each text tokenized by ``split_words``."""
        states, match_lengths = self.longest_matches(
            pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy()
        )
        positions = _word_positions(text_offsets)
        indices = np.flatnonzero(self.nearest[states])
        suffix = self.nearest[states[indices]].astype(np.int64)
        max_size = np.minimum(match_lengths, positions)[indices]

        # Each iteration takes the state's largest window within max_size, or moves to the next suffix with windows.
        hits = [np.empty((3, 0), np.int64)]
        while len(indices):
            window = (
                np.searchsorted(self.windows, suffix * self.window_words + max_size) - 1
            )
            size = self.windows[window] - suffix * self.window_words + 1
            fits = (size > 0) & (size <= max_size)
            hits.append(np.stack([indices, size, window])[:, fits])
            suffix = np.where(fits, suffix, self.nearest[self.link[suffix]])
            max_size = np.where(fits, size - 1, max_size)
            indices, suffix, max_size = (
                indices[suffix > 0],
                suffix[suffix > 0],
                max_size[suffix > 0],
            )

        hits = np.hstack(hits)
        indices, size, window = hits[:, np.argsort(hits[0])]
        for start, stop in pairwise(np.searchsorted(indices, text_offsets).tolist()):
            if start == stop:
                yield [], set()
                continue
            ends = positions[indices[start:stop]]
            items = self.owners.take(np.unique(window[start:stop])).flatten().unique()
            ranges = zip((ends - size[start:stop]).tolist(), ends.tolist())
            yield list(ranges), set(self.item_ids.take(items).to_pylist())


def _word_positions(text_offsets: np.ndarray) -> np.ndarray:
    """Return the 1-based position of each word within its text."""
    return (
        np.arange(1, text_offsets[-1] + 1)
        - np.repeat(text_offsets[:-1], np.diff(text_offsets))
    ).astype(np.int32)


def build_automaton(
    item_ids: pa.Array, texts: pa.Array, window_words: int, item_coverage: float
) -> ItemAutomaton:
    """Build the suffix automaton for a set of benchmark items.

    An item's windows are its n-grams of ``window_words`` words, or of the ``item_coverage`` fraction of its words if
    that is smaller.

    Each iteration extends all n-grams by one word. An n-gram that occurs as often as its suffix without the first word
    shares that suffix's state; any other gets a new state. N-grams longer than the largest window cannot affect the
    result, so they get no states.
    """
    words, text_offsets = split_words(texts)[:2]
    words = words.dictionary_encode()
    lengths = np.diff(text_offsets)
    positions = _word_positions(text_offsets)
    tokens = words.indices.to_numpy()
    vocab_size = np.int64(len(words.dictionary))
    item_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    window_size = np.clip(np.ceil(item_coverage * lengths), 1, window_words).astype(
        np.int32
    )[item_indices]

    state, window_state = np.zeros((2, len(tokens)), np.int32)
    ngram_counts = np.full(len(tokens), len(tokens) + 1, np.int32)
    edges, targets, link, state_offsets = [], [], [np.zeros(1, np.int32)], [0, 1]

    def extend_ngrams(length: int) -> None:
        ends = np.flatnonzero(positions >= length).astype(np.int32)
        edge_keys = state[ends - 1] * vocab_size + tokens[ends]
        ends = ends[np.argsort(edge_keys)]
        edge_keys, counts = np.unique(edge_keys, return_counts=True)
        representative_ends = ends[np.cumsum(counts) - 1]
        next_states = state[representative_ends]
        is_new_state = counts < ngram_counts[representative_ends]
        link.append(next_states[is_new_state])
        next_states[is_new_state] = state_offsets[-1] + np.arange(len(link[-1]))

        # All n-grams of a state share its edges, so only states created in the previous iteration have new edges.
        is_new_edge = edge_keys >= state_offsets[-2] * vocab_size
        edges.append(edge_keys[is_new_edge])
        targets.append(next_states[is_new_edge])
        state_offsets.append(state_offsets[-1] + len(link[-1]))
        state[ends], ngram_counts[ends] = np.repeat(next_states, counts), np.repeat(
            counts.astype(np.int32), counts
        )
        np.copyto(window_state, state, where=window_size == length)

    for length in range(1, window_words + 1):
        extend_ngrams(length)
    edges, targets, link = (
        np.concatenate(edges),
        np.concatenate(targets),
        np.concatenate(link),
    )
    shortest = np.repeat(
        np.arange(window_words + 1, dtype=np.int32), np.diff(state_offsets)
    )

    is_window_end = positions >= window_size
    window_state, window_size, item_indices = (
        window_state[is_window_end],
        window_size[is_window_end],
        item_indices[is_window_end],
    )
    nearest = np.zeros(len(link), np.int32)
    nearest[window_state] = window_state
    for start, stop in pairwise(state_offsets):
        nearest[start:stop] = np.maximum(nearest[start:stop], nearest[link[start:stop]])

    windows = window_state * np.int64(window_words) + window_size - 1
    item_indices = item_indices[np.argsort(windows)]
    windows, counts = np.unique(windows, return_counts=True)
    owners = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), item_indices
    )
    return ItemAutomaton(
        words.dictionary,
        item_ids,
        edges,
        targets,
        link,
        shortest,
        nearest,
        windows,
        owners,
        window_words,
    )


def build_and_save_automaton(
    items: DataFrame, window_words: int, item_coverage: float
) -> str:
    """Build the automaton for a block of ``item_id, text`` rows in a single task and return its Arrow file path."""
    run_dir = new_run_dir(items.sparkSession)
    shared_fs = FileSystem(items.sparkSession, run_dir)
    shared_fs.make_folder(run_dir)
    run_dir = shared_fs.qualified(run_dir)

    def build_and_write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *arrays, _ = build_automaton(
                *batch["items"].flatten().flatten(), window_words, item_coverage
            )
            columns = [
                pa.LargeListArray.from_arrays([0, len(values)], values)
                for values in arrays
            ]
            row = pa.record_batch(
                [*columns, pa.array([window_words])], ItemAutomaton._fields
            )
            # Each task attempt writes to a unique path, so a partial file from a failed attempt is never read.
            path = f"{run_dir}/{uuid.uuid4().hex}.arrow"
            arrow_fs, fs_path = resolve_arrow_path(path)
            with arrow_fs.open_output_stream(fs_path) as stream, pa.ipc.new_file(
                stream, row.schema
            ) as writer:
                writer.write(row)
            yield pa.record_batch({"path": [path]})

    block_df = items.agg(collect_list(struct("item_id", "text")).alias("items"))
    [(path,)] = block_df.mapInArrow(build_and_write, "path string").collect()
    return path


def load_automaton(path: str) -> ItemAutomaton:
    arrow_fs, fs_path = resolve_arrow_path(path)
    with arrow_fs.open_input_file(fs_path) as file:
        *columns, window_words = pa.ipc.open_file(file).get_batch(0).columns
    arrays = (column.values for column in columns)
    arrays = (
        values.to_numpy() if pa.types.is_integer(values.type) else values
        for values in arrays
    )
    return ItemAutomaton(*arrays, window_words[0].as_py())


def _match_contamination(
    spark: SparkSession, path: str, text: Column, earlier: Column
) -> Column:
    """Match ``text`` against the automaton at ``path`` and merge in the ``earlier`` matches from previous blocks."""
    # Broadcast values persist across tasks, so each worker loads the file only once.
    automaton_cache = spark.sparkContext.broadcast({})

    @arrow_udf(from_arrow_type(_CONTAMINATION_TYPE))
    def find_matches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        automaton = automaton_cache.value[path] = automaton_cache.value.get(
            path
        ) or load_automaton(path)
        for batch, previous_matches in batches:
            previous_matches = iter(previous_matches.to_pylist())
            for texts in slice_by_size([batch], _SLICE_BYTES):
                words, text_offsets, byte_ranges = split_words(texts)
                results = zip(
                    pairwise(text_offsets.tolist()),
                    automaton.scan(words, text_offsets),
                    previous_matches,
                )
                rows = []
                for (text_start, text_end), (ranges, item_ids), previous in results:
                    if previous:
                        ranges += [
                            (span["start"], span["end"]) for span in previous["spans"]
                        ]
                        item_ids.update(previous["item_ids"])
                    merged: list[list[int]] = []
                    for start, end in sorted(ranges):
                        if merged and start <= merged[-1][1]:
                            merged[-1][1] = max(merged[-1][1], end)
                        else:
                            merged.append([start, end])
                    spans = [
                        (
                            start,
                            end,
                            byte_ranges[text_start + start, 0],
                            byte_ranges[text_start + end - 1, 1],
                        )
                        for start, end in merged
                    ]
                    rows.append(
                        (text_end - text_start, spans, sorted(item_ids - {None}))
                    )
                yield pa.array(rows, _CONTAMINATION_TYPE)

    # Marked nondeterministic so that a filter on the result does not make Catalyst scan every text twice.
    return find_matches.asNondeterministic()(text.cast("binary"), earlier)


def with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    item_coverage: float = 1.0,
    contaminated_percent: int = 5,
    block_bytes: int = 24 * 1024 * 1024,
) -> DataFrame:
    """Add columns describing the overlap of each document's full ``text`` with the ``item_id, text`` of ``benchmark``.

    ``spans`` holds the merged matching windows as word and UTF-8 byte ranges. ``n_hit`` counts how many of the
    ``n_words`` they cover, and ``item_ids`` lists the matched items as sorted strings. A document is ``contaminated``
    if it has matches and they cover at least ``contaminated_percent`` of its words.

    Each automaton indexes about ``block_bytes`` of item text and needs ten times that in memory per worker. A larger
    benchmark is hash-partitioned into blocks and the documents are scanned once per block, with the same result.

    Null texts have no words. Items with a null ID still match but are not listed, and duplicate items count once.
    Duplicate documents are preserved, empty input gives empty output, and an empty benchmark matches nothing. Existing
    columns with these five names are overwritten; all others are preserved.
    """
    if min(window_words, block_bytes) < 1:
        raise ConfigurationError(
            "the sizes of a window and of a block must be positive"
        )
    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("binary")
    ).dropna(subset="text")
    items = items.distinct()
    n_blocks = max(
        1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_bytes)
    )

    keyed_df = documents.select(
        struct("*").alias("row"), "text", sha2("text", 256).alias("content")
    )
    scanned_df = keyed_df.withColumn(
        "leaks", lit(None).cast(from_arrow_type(_CONTAMINATION_TYPE))
    )
    for block_index in range(n_blocks):
        if block_index:
            previous_matches_df = (
                scanned_df.where(F.size("leaks.spans") > 0)
                .select("content", "leaks")
                .distinct()
            )
            scanned_df = keyed_df.join(
                materialize_lookup(previous_matches_df), "content", "left"
            )
        block_df = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_index
        )
        path = build_and_save_automaton(block_df, window_words, item_coverage)
        scanned_df = scanned_df.withColumn(
            "leaks",
            _match_contamination(
                documents.sparkSession, path, col("text"), col("leaks")
            ),
        )

    n_hit = aggregate(
        "leaks.spans",
        lit(0).cast("bigint"),
        lambda total, span: total + span.end - span.start,
    )
    annotated_row = (
        col("row")
        .withField("n_words", col("leaks.n_words"))
        .withField("n_hit", n_hit)
        .withField("spans", col("leaks.spans"))
        .withField("item_ids", col("leaks.item_ids"))
        .withField(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= contaminated_percent * col("leaks.n_words")),
        )
    )
    return scanned_df.select(annotated_row.alias("row")).select("row.*")


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, placeholder: str = "…", **options: float
) -> DataFrame:
    """Drop contaminated documents and remove matched spans from the rest. ``options`` go to ``with_contamination``.

    Each span is replaced with ``placeholder``. The default counts as a word, so the text on either side cannot combine
    into a new match. Documents without matches, including null texts, are unchanged. For the others, ``n_chars`` is
    recomputed if the column exists.
    """
    scanned_df = with_contamination(
        documents.select(struct("*").alias("document"), "text"), benchmark, **options
    )
    retained_df = scanned_df.where(~col("contaminated")).select(
        "document", "spans", col("text").cast("binary").alias("bytes")
    )

    spans = col("spans")
    segment_starts = array_prepend(spans.end_byte, 0)
    segment_ends = array_append(spans.start_byte, F.length("bytes"))
    segments = zip_with(
        segment_starts,
        segment_ends,
        lambda start, end: substring("bytes", start + 1, end - start),
    )
    cleaned_text = array_join(segments.cast("array<string>"), placeholder)
    cleaned_row = col("document").withField("text", cleaned_text)
    if "n_chars" in documents.columns:
        cleaned_row = cleaned_row.withField(
            "n_chars", F.length(cleaned_text).cast(documents.schema["n_chars"].dataType)
        )
    return retained_df.select(
        when(F.size(spans) > 0, cleaned_row).otherwise(col("document")).alias("row")
    ).select("row.*")


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a count and checksum of the matched item IDs."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    return with_contamination(
        documents, spark.read.parquet(f"{data_dir}/benchmark.parquet")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
