"""Rank documents by BM25 using bit-sliced Bloom signatures, based on Goodwin et al., "BitFunnel" (2017).

A document's signature is a Bloom filter of its terms, in which a term sets additional bits for each frequency step it
exceeds. Signatures are stored transposed: a slice holds one bit from every document in a block. ANDing a term's slices
marks all documents that may contain it, and a weighted sum of these rows gives an upper bound on each score.

A search first computes exact scores for the documents with the highest bounds. The k-th best of these scores becomes
the pruning threshold, and every document whose bound reaches it is then scored from its text. Signatures can only
overestimate, so the ranking is exact. All arithmetic after computing the term weights is on integer values.
"""

import math
import string
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    row_number,
    size,
    struct,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from townledger.errors import ConfigurationError, MissingTableError
from townledger.execution import materialize_lookup, materialize, screen_by_key
from townledger.filesystem import FileSystem, scratch_folder
from townledger.llm.batches import flatten_to_bytes, slice_by_size
from townledger.ordering import with_running_sums

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Byte-level equivalent of TERM_PATTERN: lowercases ASCII letters and maps every delimiter to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

# Term frequencies above which a term sets more bits, and the bits set per step. Presence gets the most bits, since rare
# terms have the highest weights. Later steps need few, because they are only checked where the earlier ones match.
COUNT_STEPS = (0, 1, 2, 3, 5, 8, 16)
_BITS_PER_STEP = (10, 3, 3, 3, 3, 3, 3)

# This many slices per set bit keeps the fill ratio of a block's densest signature just under 50%.
_SLICES_PER_BIT = 1.6

# Fixed-point scale of a term's gain, and the value at which it saturates as term frequency grows.
_GAIN_SCALE = 1_000_000

_BLOCK_DOCUMENTS = 2048
_BLOCK_BYTES = 4 * 1024 * 1024

# Sums of this many weights stay below 2 ** 24, so they are exact in single precision.
_TERM_BATCH_SIZE = 512

# Bounds are held in memory for this many queries at a time, regardless of how many share a corpus scan.
_QUERY_BATCH_SIZE = 512

_SEEDS_PER_RESULT = 2
_TOP_K_TASKS = 64

_SUCCESS_MARKER = "_FINISHED"

_INDEX_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "slices": pa.binary(),
        "terms": pa.list_(pa.string()),
        "holders": pa.list_(pa.int32()),
    }
)
_PAIRS_SCHEMA = pa.schema(
    {"query": pa.int32(), "doc_id": pa.int64(), "score": pa.int64()}
)

BEST_MATCHES_SQL = rf"""
WITH tokens AS (
    SELECT doc_id, translate(unnest(regexp_extract_all(text, '{TERM_PATTERN}')),
                             '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS term
    FROM documents
),
asked AS (
    SELECT DISTINCT item_id, translate(unnest(regexp_extract_all(text, '{TERM_PATTERN}')),
                                       '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS term
    FROM benchmark
),
corpus AS (SELECT count(DISTINCT doc_id) AS n_documents, count(*) AS n_terms FROM tokens),
counts AS (SELECT doc_id, term, count(*) AS tf FROM tokens GROUP BY ALL),
norms AS (
    SELECT doc_id, 50 + 50 * count(*) * any_value(n_documents) // any_value(n_terms) AS m
    FROM tokens, corpus GROUP BY doc_id
),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(n_documents) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, corpus GROUP BY term
),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN counts USING (term) JOIN norms USING (doc_id) GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""


class TermCounts(NamedTuple):
    """A sparse document-term matrix. ``cells`` holds sorted flat indices: text index * vocabulary size + term index."""

    vocabulary: pa.Array
    cells: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


class Queries(NamedTuple):
    """A block of queries, with their terms flattened and delimited by ``offsets``, plus corpus statistics."""

    terms: pa.Array
    weights: np.ndarray
    offsets: np.ndarray
    n_documents: int
    n_terms: int

    def gains(self, term_freqs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the BM25 term-frequency component in millionths, with k1 = 2 and b = 0.5."""
        # For a long text in a corpus of billions, the product can overflow 64 bits even though the quotient fits.
        fits_int64 = 50 * int(lengths.max(initial=0)) * self.n_documents < 2**63
        norms = 50 + (
            50
            * self.n_documents
            * (lengths if fits_int64 else lengths.astype(object))
            // self.n_terms
        )
        return (
            1000
            * _GAIN_SCALE
            * term_freqs
            // (1000 * term_freqs + 20 * norms.astype(np.int64))
        )

    def parts(self) -> Iterator[tuple[int, "Queries"]]:
        """Yield batches of up to ``_QUERY_BATCH_SIZE`` queries, each with the index of its first query."""
        for start in range(0, len(self.offsets) - 1, _QUERY_BATCH_SIZE):
            offsets = self.offsets[start : start + _QUERY_BATCH_SIZE + 1]
            span = slice(offsets[0], offsets[-1])
            yield start, self._replace(
                terms=self.terms[span],
                weights=self.weights[span],
                offsets=offsets - offsets[0],
            )


def count_terms(texts: pa.Array) -> TermCounts:
    """Compute term frequencies for each of ``texts``."""
    data, offsets = flatten_to_bytes(texts)
    normalized = pa.py_buffer(data.tobytes().translate(_NORMALIZATION_TABLE))
    tokens = pc.ascii_split_whitespace(
        pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), normalized)
    )
    encoded = tokens.flatten().dictionary_encode()
    is_term = pc.binary_length(tokens.flatten()).to_numpy() > 0
    doc_indices = pc.list_parent_indices(tokens).to_numpy()[is_term]
    cells = doc_indices * len(encoded.dictionary) + encoded.indices.to_numpy()[is_term]
    lengths = np.bincount(doc_indices, minlength=len(texts))
    return TermCounts(
        encoded.dictionary.cast(pa.string()),
        *np.unique(cells, return_counts=True),
        lengths,
    )


def _hash_terms(terms: pa.Array) -> np.ndarray:
    as_bytes = terms.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(terms))


def _slice_indices(
    hashes: np.ndarray, step: int, n_slices: int
) -> Iterator[np.ndarray]:
    """Yield the indices of the slices in which terms set a bit at ``step``, using multiply-shift hashing."""
    for bit in range(_BITS_PER_STEP[step]):
        multiplier = np.uint64(xxhash.xxh3_64_intdigest(bytes([step, bit])) | 1)
        yield ((hashes * multiplier >> 32) * np.uint64(n_slices) >> 32).view(np.int64)


def build_signatures(term_counts: TermCounts) -> np.ndarray:
    """Build the signatures for a block of texts, as one row of packed bits per slice."""
    n_texts = len(term_counts.lengths)
    doc_indices, term_indices = np.divmod(
        term_counts.cells, len(term_counts.vocabulary)
    )
    hashes = _hash_terms(term_counts.vocabulary)[term_indices]
    cells_by_step = [
        np.flatnonzero(term_counts.counts > count) for count in COUNT_STEPS
    ]
    n_bits = sum(
        bits * np.bincount(doc_indices[cells], minlength=n_texts)
        for bits, cells in zip(_BITS_PER_STEP, cells_by_step)
    )
    n_slices = math.ceil(_SLICES_PER_BIT * n_bits.max()) + 1

    bitmap = np.zeros(n_texts * n_slices, bool)
    for step, cells in enumerate(cells_by_step):
        row_offsets = doc_indices[cells] * n_slices
        for slice_indices in _slice_indices(hashes[cells], step, n_slices):
            bitmap[row_offsets + slice_indices] = True
    return np.packbits(bitmap.reshape(n_texts, n_slices), axis=0).T


def _index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build index blocks, bucketing texts by size so that no signature is much wider than its text needs."""
    for batch in batches:
        size_classes = np.frexp(pc.binary_length(batch["text"]).to_numpy() | 0xFF)[1]
        for size_class in np.unique(size_classes).tolist():
            row_indices = np.flatnonzero(size_classes == size_class)
            docs_per_block = min(_BLOCK_DOCUMENTS, max(_BLOCK_BYTES >> size_class, 1))
            for block_rows in np.array_split(
                row_indices, math.ceil(len(row_indices) / docs_per_block)
            ):
                block = batch.take(block_rows)
                term_counts = count_terms(block["text"])
                doc_freqs = np.bincount(
                    term_counts.cells % len(term_counts.vocabulary),
                    minlength=len(term_counts.vocabulary),
                )
                doc_ids, lengths, terms, doc_freqs = (
                    pa.ListArray.from_arrays([0, len(values)], values)
                    for values in (
                        block["doc_id"],
                        term_counts.lengths,
                        term_counts.vocabulary,
                        doc_freqs.astype(np.int32),
                    )
                )
                yield pa.record_batch(
                    [
                        doc_ids,
                        lengths,
                        pa.array([build_signatures(term_counts).tobytes()]),
                        terms,
                        doc_freqs,
                    ],
                    _INDEX_SCHEMA,
                )


def _select_searchable(documents: DataFrame) -> DataFrame:
    with_text = documents.where(col("text").isNotNull())
    return with_text.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )


def build_index(documents: DataFrame, folder: str) -> DataFrame:
    """Write the signatures of ``doc_id, text`` to a new ``folder`` in one shuffle-free pass and return the index.

    The index is query-independent. Each block stores its slices, its terms and their document frequencies.
    """
    (
        _select_searchable(documents)
        .mapInArrow(_index_blocks, from_arrow_schema(_INDEX_SCHEMA))
        # Keep row groups small: a row can be several megabytes, and readers load a whole row group into memory.
        .write.option("parquet.block.size", 4 * _BLOCK_BYTES)
        .option("parquet.page.size.row.check.min", 1)
        .option("parquet.page.size.row.check.max", 1)
        .option("parquet.enable.dictionary", False)
        .parquet(folder)
    )
    FileSystem(documents.sparkSession, folder).write_text(
        f"{folder}/{_SUCCESS_MARKER}", ""
    )
    return read_index(documents.sparkSession, folder)


def read_index(spark: SparkSession, *folders: str) -> DataFrame:
    """Read the output of ``build_index`` from ``folders`` as a single index.

    Signatures are independent of the rest of the corpus, so new documents can be indexed into a separate folder. An
    incomplete write raises ``MissingTableError``, since its missing documents would be silently left out of results.
    """
    for folder in folders:
        if not FileSystem(spark, folder).exists(f"{folder}/{_SUCCESS_MARKER}"):
            raise MissingTableError(f"{folder} holds no finished index")
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(*folders)


def score_upper_bounds(
    slices: np.ndarray,
    lengths: np.ndarray,
    queries: Queries,
    hashes: np.ndarray | None = None,
) -> np.ndarray:
    """Return an upper bound on the score for each query (row) and document in a block (column)."""
    hashes = _hash_terms(queries.terms) if hashes is None else hashes
    n_queries = len(queries.offsets) - 1
    query_by_term = np.repeat(np.arange(n_queries), np.diff(queries.offsets))

    # A term frequency above one step may be as high as the next, so each step adds the gain between the two.
    step_gains = queries.gains(np.array(COUNT_STEPS)[:, None], lengths)
    gain_deltas = np.diff(step_gains, axis=0, append=_GAIN_SCALE)

    bounds = np.zeros((n_queries, len(lengths)), np.int64)
    for start in range(0, len(hashes), _TERM_BATCH_SIZE):
        term_indices = np.arange(start, min(start + _TERM_BATCH_SIZE, len(hashes)))
        query_ids = np.arange(
            query_by_term[term_indices[0]], query_by_term[term_indices[-1]] + 1
        )
        may_contain = np.full((len(term_indices), slices.shape[1]), 0xFF, np.uint8)
        for step, gain_delta in enumerate(gain_deltas):
            for slice_indices in _slice_indices(
                hashes[term_indices], step, len(slices)
            ):
                may_contain &= slices.take(slice_indices, axis=0)
            has_match = may_contain.any(axis=1)
            term_indices = term_indices[has_match]
            may_contain = may_contain[has_match]
            weights = (
                (query_by_term[term_indices] == query_ids[:, None])
                * queries.weights[term_indices]
            ).astype(np.float32)
            weight_sums = weights @ np.unpackbits(
                may_contain, axis=1, count=len(lengths)
            ).astype(np.float32)
            bounds[query_ids] += weight_sums.astype(np.int64) * gain_delta
    return bounds


def _iter_block_bounds(
    batches: Iterator[pa.RecordBatch], queries: Queries
) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """Yield the query offset, document ids and score bounds for each document block and query batch."""
    query_batches = [
        (query_offset, query_batch, _hash_terms(query_batch.terms))
        for query_offset, query_batch in queries.parts()
    ]
    for batch in batches:
        for doc_ids, lengths, slices in zip(*batch.columns):
            slice_matrix = np.frombuffer(slices.as_buffer(), np.uint8).reshape(
                -1, math.ceil(len(doc_ids) / 8)
            )
            for query_offset, query_batch, hashes in query_batches:
                yield query_offset, doc_ids.values, score_upper_bounds(
                    slice_matrix, lengths.values.to_numpy(), query_batch, hashes
                )


def _top_candidates_by_bound(
    batches: Iterator[pa.RecordBatch], queries: Broadcast, count: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``count`` documents with the highest bounds for each query within a partition."""
    top_candidates: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for query_offset, doc_ids, bounds in _iter_block_bounds(
        batches, Queries(*queries.value)
    ):
        ids = np.broadcast_to(doc_ids.fill_null(0).to_numpy(), bounds.shape)
        if query_offset in top_candidates:
            bounds, ids = map(
                np.hstack, zip(top_candidates[query_offset], (bounds, ids))
            )
        if bounds.shape[1] > count:
            top_indices = np.argpartition(bounds, -count, axis=1)[:, -count:]
            bounds = np.take_along_axis(bounds, top_indices, 1)
            ids = np.take_along_axis(ids, top_indices, 1)
        top_candidates[query_offset] = bounds, ids
    for query_offset, (bounds, ids) in top_candidates.items():
        hits = np.nonzero(bounds)
        yield pa.record_batch(
            [(query_offset + hits[0]).astype(np.int32), ids[hits], bounds[hits]],
            _PAIRS_SCHEMA,
        )


def _prune_by_bound(
    batches: Iterator[pa.RecordBatch], queries: Broadcast, floors: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the query-document pairs whose upper bound reaches the query's threshold in ``floors``."""
    for query_offset, doc_ids, bounds in _iter_block_bounds(
        batches, Queries(*queries.value)
    ):
        hits = np.nonzero(
            bounds >= floors[query_offset : query_offset + len(bounds), None]
        )
        yield pa.record_batch(
            [
                (query_offset + hits[0]).astype(np.int32),
                doc_ids.take(hits[1]),
                bounds[hits],
            ],
            _PAIRS_SCHEMA,
        )


def _exact_scores(
    batches: Iterator[pa.RecordBatch], queries: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Score each ``text`` against the queries in its ``asking`` column, tokenizing the text only once."""
    query_block = Queries(*queries.value)
    for batch in batches:
        row_offset = 0
        for texts in slice_by_size([batch["text"]], _BLOCK_BYTES):
            rows = batch.slice(row_offset, len(texts))
            row_offset = row_offset + len(texts)
            term_counts = count_terms(texts)
            vocab_indices = (
                pc.index_in(query_block.terms, term_counts.vocabulary)
                .fill_null(-1)
                .to_numpy()
            )
            query_ids = rows["asking"].flatten().to_numpy()
            row_indices = pc.list_parent_indices(rows["asking"]).to_numpy()
            scores = np.zeros(len(query_ids), np.int64)
            query_order = np.argsort(query_ids)
            for pair_indices in np.split(
                query_order, np.flatnonzero(np.diff(query_ids[query_order])) + 1
            ):
                term_start, term_end = query_block.offsets[
                    query_ids[pair_indices[0]] :
                ][:2]
                matched_terms = term_start + np.flatnonzero(
                    vocab_indices[term_start:term_end] >= 0
                )
                doc_indices = row_indices[pair_indices, None]
                for start in range(0, len(matched_terms), _TERM_BATCH_SIZE):
                    term_indices = matched_terms[start : start + _TERM_BATCH_SIZE]
                    cells = (
                        doc_indices * len(term_counts.vocabulary)
                        + vocab_indices[term_indices]
                    )
                    positions = np.searchsorted(term_counts.cells[:-1], cells)
                    term_freqs = term_counts.counts[positions] * (
                        term_counts.cells[positions] == cells
                    )
                    scores[pair_indices] += (
                        query_block.gains(term_freqs, term_counts.lengths[doc_indices])
                        @ query_block.weights[term_indices]
                    )
            yield pa.record_batch(
                [query_ids, rows["doc_id"].take(row_indices), scores], _PAIRS_SCHEMA
            )


def _top_k_per_query(pairs: DataFrame, count: int) -> DataFrame:
    """Return each query's top ``count`` scores with their ``rank``.

    Ranks within salted partitions first, so that no single task receives all rows for a query.
    """
    for partition_cols in (["query", "salt"], ["query"]):
        rank_window = Window.partitionBy(*partition_cols).orderBy(
            desc("score"), "doc_id"
        )
        salted = pairs.withColumn("salt", pmod(xxhash64("doc_id"), lit(_TOP_K_TASKS)))
        pairs = salted.withColumn("rank", row_number().over(rank_window)).where(
            col("rank") <= count
        )
    return pairs.drop("salt")


def _rescore(pairs: DataFrame, documents: DataFrame, queries: Broadcast) -> DataFrame:
    """Replace the upper bounds in ``pairs`` with exact scores. Only the referenced texts are sent to Python workers."""
    # Wrap the join key in a struct for a null-safe join: structs match even when their field is null.
    join_key = struct("doc_id").alias("key")
    queries_by_doc = (
        pairs.groupBy("doc_id")
        .agg(collect_set("query").alias("asking"))
        .select(join_key, "asking")
    )
    candidates, _, queries_by_doc = screen_by_key(
        _select_searchable(documents).select("*", join_key), queries_by_doc, "key"
    )
    texts = candidates.join(queries_by_doc, "key").drop("key")
    return texts.mapInArrow(
        partial(_exact_scores, queries=queries), from_arrow_schema(_PAIRS_SCHEMA)
    )


def find_candidates(
    index: DataFrame, documents: DataFrame, queries: Broadcast, top: int
) -> DataFrame:
    """Return all ``query, doc_id`` pairs that may rank in the ``top`` results, with their upper bound as ``score``."""
    signatures = index.select("doc_ids", "lengths", "slices")
    schema = from_arrow_schema(_PAIRS_SCHEMA)
    n_seeds = _SEEDS_PER_RESULT * top
    seeds = _top_k_per_query(
        signatures.mapInArrow(
            partial(_top_candidates_by_bound, queries=queries, count=n_seeds), schema
        ),
        n_seeds,
    )

    thresholds = np.ones(len(Queries(*queries.value).offsets) - 1, np.int64)
    for kth_result in (
        _top_k_per_query(_rescore(seeds, documents, queries), top)
        .where(col("rank") == top)
        .collect()
    ):
        thresholds[kth_result.query] = max(kth_result.score, 1)
    return signatures.mapInArrow(
        partial(_prune_by_bound, queries=queries, floors=thresholds), schema
    )


def _extract_terms(text: Column) -> Column:
    lowered = translate(
        make_valid_utf8(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowered, lit(TERM_PATTERN), 0)


def _weight_item_terms(
    index: DataFrame, items: DataFrame, n_documents: int
) -> DataFrame:
    """Return each ``item_id`` and its ``terms`` with IDF weights, dropping terms that cannot contribute to a score."""
    item_terms = materialize(
        items.select(
            "item_id", explode(_extract_terms(col("text"))).alias("term")
        ).distinct()
    )
    idf = floor(1000 * log((2 * n_documents + 2) / (2 * F.sum("holders") + 1)))
    weights = (
        index.select(inline(arrays_zip(col("terms").alias("term"), "holders")))
        .join(
            materialize_lookup(item_terms.select("term").distinct()),
            "term",
            "left_semi",
        )
        .groupBy("term")
        .agg(idf.alias("weight"))
        .where(col("weight") > 0)
    )
    return (
        item_terms.join(weights, "term")
        .groupBy("item_id")
        .agg(collect_list(struct("term", "weight")).alias("terms"))
    )


def search(
    index: DataFrame,
    documents: DataFrame,
    items: DataFrame,
    top: int = 50,
    max_block_items: int = 16_384,
    max_block_terms: int = 1_048_576,
) -> DataFrame:
    """Return ``item_id, rank, doc_id, score`` for the ``top`` positive-scoring documents for each ``item_id, text``.

    ``index`` must be built from ``documents`` by ``build_index``. Items are processed in blocks of at most
    ``max_block_items`` items and ``max_block_terms`` terms; the term limit may be exceeded by one item's terms. Each
    block is broadcast and scans the signatures and texts twice. Results are materialized, so the index is no longer
    needed once this returns.

    Terms are sequences of letters and digits. All non-ASCII characters count as letters, and only A to Z are
    lowercased. Null text has no terms, and a document or item without terms never matches. Ties are broken by
    ``doc_id``, nulls first. Rows of ``documents`` are not deduplicated. Rows with the same ``item_id``, including null,
    are merged into one item with all their terms. Other columns are ignored. If either input is empty, so is the result.
    """
    if min(top, max_block_items, max_block_terms) < 1:
        raise ConfigurationError(
            "the number of results and the sizes of a block must be positive"
        )
    spark = documents.sparkSession
    length = col("length")
    lengths = index.select(explode("lengths").alias("length"))
    n_documents, n_terms = lengths.agg(count_if(length > 0), F.sum(length)).first()

    item_cost = greatest(
        size("terms"), lit(math.ceil(max_block_terms / max_block_items))
    )
    weighted_items = materialize(
        _weight_item_terms(index, items, n_documents).withColumn("load", item_cost)
    )
    block_no = floor(col("load_before") / max_block_terms)
    blocks = materialize(
        with_running_sums(weighted_items, [], ["item_id"], ["load"]).withColumn(
            "block_no", block_no
        )
    )

    def search_block(block_id: int) -> DataFrame:
        block = (
            blocks.where(col("block_no") == block_id)
            .select("item_id", "terms")
            .toArrow()
        )
        term_lists = block["terms"].combine_chunks()
        terms, weights = term_lists.flatten().flatten()
        queries = Queries(
            terms,
            weights.to_numpy(),
            term_lists.offsets.to_numpy(),
            n_documents,
            n_terms,
        )
        # Broadcast a plain tuple: classes are pickled by name, which workers without this package could not resolve.
        queries = spark.sparkContext.broadcast(tuple(queries))

        scored = _rescore(
            find_candidates(index, documents, queries, top), documents, queries
        )
        item_lookup = spark.createDataFrame(
            pa.table({"query": np.arange(len(block)), "item_id": block["item_id"]})
        )
        ranked = _top_k_per_query(scored.where(col("score") > 0), top).join(
            broadcast(item_lookup), "query"
        )
        ranked = materialize(ranked.select("item_id", "rank", "doc_id", "score"))
        queries.destroy()
        return ranked

    result_schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id bigint, score bigint"
    results = [
        search_block(row.block_no)
        for row in blocks.select("block_no").distinct().collect()
    ]
    return (
        reduce(DataFrame.union, results)
        if results
        else spark.createDataFrame([], result_schema)
    )


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 best-matching documents for each benchmark item, as candidates for paraphrases of it."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    with scratch_folder(spark) as scratch_dir:
        index = build_index(documents, f"{scratch_dir}/signatures")
        return search(
            index,
            documents,
            spark.read.parquet(f"{data_dir}/benchmark.parquet"),
            top=50,
        )
