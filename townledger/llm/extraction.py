"""Extract the main text of web pages with a recurrent block labeller.

The design follows Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural Sequence Labeling Model" (2020).
A page is a sequence of leaf blocks, each encoded as a feature vector of its tag path and hashed words. A bidirectional
LSTM classifies each block using the context of the whole page. The network is small and implemented in numpy. It is
trained on a bounded sample of blocks, and then labels all pages in one pass without a shuffle.
"""

from collections.abc import Iterator, Sequence
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    length,
    lit,
    make_valid_utf8,
    pmod,
    udf,
    xxhash64,
)

from townledger.llm.batches import slice_by_size
from townledger.llm.html_blocks import (
    N_FEATURES,
    SECTION_FEATURES,
    WORD_BUCKETS,
    extract_block_features,
    label_blocks_from_markup,
    split_blocks,
)
from townledger.llm.page_layouts import SyntheticPageGenerator

EMBEDDING, HIDDEN = 48, 16

_SLICE_BYTES = 1024 * 1024
_BATCH_PAGES = 24
_DIRECTIONS = np.array([[0], [1]])


class BlockLabeller(NamedTuple):
    """The network's weights. ``gates`` and ``gate_bias`` have one slice for each direction."""

    embedding: np.ndarray
    embedding_bias: np.ndarray
    gates: np.ndarray
    gate_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def init_labeller(random: np.random.Generator) -> BlockLabeller:
    """Initialize a labeller with small random weights and a forget gate bias of 1."""
    gate_bias = np.zeros((2, 1, 4 * HIDDEN), np.float32)
    gate_bias[..., HIDDEN : 2 * HIDDEN] = 1
    return BlockLabeller(
        embedding=0.1 * random.standard_normal((N_FEATURES, EMBEDDING), np.float32),
        embedding_bias=np.zeros(EMBEDDING, np.float32),
        gates=0.12
        * random.standard_normal((2, EMBEDDING + HIDDEN, 4 * HIDDEN), np.float32),
        gate_bias=gate_bias,
        output=0.2 * random.standard_normal((2, HIDDEN), np.float32),
        output_bias=np.zeros(1, np.float32),
    )


def compute_block_logits(
    labeller: BlockLabeller,
    features: np.ndarray,
    lengths: np.ndarray,
    tape: list | None = None,
) -> np.ndarray:
    """Run the forward pass and return the log-odds that each block is main text.

    ``features`` concatenates the blocks of all pages, and ``lengths`` gives the number of blocks per page. Pages are
    processed as one batch, in both directions at once. They are sorted longest first, so the active sequences always
    form a prefix and need no padding. If given, ``tape`` records each step's activations for backpropagation.
    """
    embedded = np.maximum(features @ labeller.embedding + labeller.embedding_bias, 0)
    order = np.argsort(-lengths, kind="stable")
    ends = np.cumsum(lengths)[order]
    rows = np.stack([ends - lengths[order], ends - 1])
    hidden = cell = np.zeros((2, len(lengths), HIDDEN), embedded.dtype)
    logits = np.zeros((2, len(features)), embedded.dtype)
    for n_active in np.searchsorted(
        -lengths[order], -np.arange(lengths.max(initial=0))
    ):
        rows = rows[:, :n_active]
        prev_cell = cell[:, :n_active]
        inputs = np.concatenate([embedded[rows], hidden[:, :n_active]], axis=2)
        activations = np.tanh(inputs @ labeller.gates + labeller.gate_bias)

        # The input, forget and output gates are sigmoids (rescaled tanh). The last quarter is the candidate cell state.
        gates = 0.5 + 0.5 * activations[..., : 3 * HIDDEN]
        cell = (
            gates[..., :HIDDEN] * activations[..., 3 * HIDDEN :]
            + gates[..., HIDDEN : 2 * HIDDEN] * prev_cell
        )
        cell_tanh = np.tanh(cell)
        hidden = gates[..., 2 * HIDDEN :] * cell_tanh
        logits[_DIRECTIONS, rows] = (hidden @ labeller.output[:, :, None])[..., 0]
        if tape is not None:
            tape.append(
                (rows, inputs, activations, gates, prev_cell, cell_tanh, hidden)
            )
        rows = rows + 1 - 2 * _DIRECTIONS
    return logits.sum(axis=0) + labeller.output_bias


def compute_loss_gradient(
    labeller: BlockLabeller,
    features: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
) -> BlockLabeller:
    """Compute the gradient of the mean cross-entropy loss over blocks using backpropagation through time."""
    tape: list = []
    d_logits = (
        0.5
        + 0.5 * np.tanh(compute_block_logits(labeller, features, lengths, tape) / 2)
        - labels
    ) / len(labels)
    d_hidden, d_cell = np.zeros((2, 2, len(lengths), HIDDEN), d_logits.dtype)
    gate_weights_t = labeller.gates.transpose(0, 2, 1).copy()
    d_steps = []
    for rows, _, activations, gates, prev_cell, cell_tanh, _ in reversed(tape):
        n_active = rows.shape[1]
        d_hidden_total = (
            d_hidden[:, :n_active]
            + d_logits[rows][..., None] * labeller.output[:, None]
        )
        d_cell_total = d_cell[:, :n_active] + d_hidden_total * gates[
            ..., 2 * HIDDEN :
        ] * (1 - cell_tanh * cell_tanh)
        d_gates = [
            d_cell_total * activations[..., 3 * HIDDEN :],
            d_cell_total * prev_cell,
            d_hidden_total * cell_tanh,
        ]
        d_step = (
            np.concatenate([*d_gates, 2 * d_cell_total * gates[..., :HIDDEN]], axis=2)
            * (1 - activations * activations)
            / 2
        )
        d_hidden[:, :n_active] = d_step @ gate_weights_t[..., EMBEDDING:]
        d_cell[:, :n_active] = d_cell_total * gates[..., HIDDEN : 2 * HIDDEN]
        d_steps.append(d_step)

    d_steps = np.concatenate(d_steps[::-1], axis=1)
    rows, inputs, hidden = (
        np.concatenate([step[field] for step in tape], axis=1) for field in (0, 1, -1)
    )
    d_embedded = np.zeros((2, len(features), EMBEDDING), d_logits.dtype)
    d_embedded[_DIRECTIONS, rows] = (d_steps @ gate_weights_t[..., :EMBEDDING]) * (
        inputs[..., :EMBEDDING] > 0
    )
    return BlockLabeller(
        embedding=features.T @ d_embedded.sum(axis=0),
        embedding_bias=d_embedded.sum(axis=(0, 1)),
        gates=inputs.transpose(0, 2, 1) @ d_steps,
        gate_bias=d_steps.sum(axis=1, keepdims=True),
        output=(d_logits[rows][..., None] * hidden).sum(axis=1),
        output_bias=d_logits.sum(keepdims=True),
    )


def fit_labeller(
    examples: Sequence[tuple[np.ndarray, np.ndarray]], epochs: int, seed: int
) -> BlockLabeller:
    """Train a labeller using Adam with weight decay. Each example holds one page's block features and labels."""
    rng = np.random.default_rng(seed)
    labeller = init_labeller(rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in labeller] for _ in range(2)
    )
    lengths = np.array([len(labels) for _, labels in examples])

    # Bucket pages by length, since a batch takes as many steps as its longest page.
    batches = []
    for _ in range(epochs):
        by_length = np.argsort(lengths * rng.uniform(0.6, 1.4, len(lengths)))
        starts = rng.permutation(np.arange(0, len(lengths), _BATCH_PAGES))
        batches += [by_length[start : start + _BATCH_PAGES] for start in starts]

    for step, batch in enumerate(batches, 1):
        features = np.concatenate(
            [examples[page_index][0] for page_index in batch], dtype=np.float32
        )
        labels = np.concatenate(
            [examples[page_index][1] for page_index in batch], dtype=np.float32
        )
        # Apply dropout to word features per block and section features per page, so the model relies on neither.
        features[rng.random(len(features)) < 0.5, -WORD_BUCKETS:] = 0
        features[
            np.repeat(rng.random(len(batch)) < 0.2, lengths[batch]), SECTION_FEATURES
        ] = 0
        gradients = compute_loss_gradient(labeller, features, lengths[batch], labels)
        learning_rate = 0.015 * min(step / 20, 1.02 - step / len(batches))
        for weights, grad, first_moment, second_moment in zip(
            labeller, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            weights -= learning_rate * (
                first_moment / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
                + 0.05 * weights
            )
    return labeller


def sample_excerpt(
    page: str, n_blocks: int, seed: int
) -> tuple[bytes, list[bool], list[str]]:
    """Sample features and labels for up to ``n_blocks`` consecutive blocks, and as many words from the whole page."""
    blocks = split_blocks(page)
    rng = np.random.default_rng(seed)
    start = rng.integers(max(len(blocks) - n_blocks, 0) + 1)
    window = slice(start, start + n_blocks)
    words = [word for block in blocks for word in block.text.split()]
    sampled_words = [words[i] for i in np.sort(rng.permutation(len(words))[:n_blocks])]
    return (
        extract_block_features(blocks)[window].astype(np.float16).tobytes(),
        label_blocks_from_markup(blocks)[window],
        sampled_words,
    )


def learn_from_excerpts(
    excerpts: Sequence[tuple], n_synthetic_pages: int, epochs: int, seed: int
) -> BlockLabeller:
    """Train on excerpts with at least one positive label, plus synthetic pages built from all excerpts' words."""
    examples = [
        (np.frombuffer(features, np.float16).reshape(-1, N_FEATURES), np.array(labels))
        for features, labels, _ in excerpts
        if any(labels)
    ]
    words = [word for *_, sampled_words in excerpts for word in sampled_words]
    generator = SyntheticPageGenerator(words, seed)
    for _ in range(n_synthetic_pages):
        blocks, labels = generator.compose()
        if blocks:
            examples.append(
                (extract_block_features(blocks).astype(np.float16), np.array(labels))
            )
    return fit_labeller(examples, epochs, seed)


def train(
    pages: DataFrame,
    sample_blocks: int = 50_000,
    sample_pages: int = 200,
    n_synthetic_pages: int = 2400,
    epochs: int = 7,
    seed: int = 0,
) -> BlockLabeller:
    """Train a labeller on at most ``sample_blocks`` labelled blocks and ``n_synthetic_pages`` synthetic pages.

    The block budget is split evenly across ``sample_pages`` distinct pages, sampled by hash regardless of size.
    Executors extract features from each full page, and only the sampled excerpt is collected to the driver. No manual
    labels are needed. Null pages are skipped; if there are no pages, only synthetic ones are used.
    """

    @udf("features binary, labels array<boolean>, words array<string>", useArrow=True)
    def sample_excerpt_udf(page, page_hash):
        return sample_excerpt(
            page, max(sample_blocks // sample_pages, 1), abs(page_hash)
        )

    candidates_df = pages.dropna(subset="html").select(
        make_valid_utf8("html").alias("html"), xxhash64("html").alias("hash")
    )
    sampled_hashes_df = candidates_df.groupBy(pmod("hash", lit(sample_pages))).agg(
        F.min("hash").alias("hash")
    )
    sample_df = candidates_df.join(
        broadcast(sampled_hashes_df), "hash", "left_semi"
    ).distinct()
    excerpts = [
        excerpt
        for _, excerpt in sorted(
            sample_df.select("hash", sample_excerpt_udf("html", "hash")).collect()
        )
    ]
    return learn_from_excerpts(excerpts, n_synthetic_pages, epochs, seed)


def predict_main_texts(
    pages: Sequence[str | None], labeller: BlockLabeller
) -> list[str]:
    """Return each page's blocks classified as main text, joined with newlines."""
    page_blocks = [split_blocks(page or "") for page in pages]
    lengths = np.array([len(blocks) for blocks in page_blocks])
    logits = compute_block_logits(
        labeller,
        np.concatenate([extract_block_features(blocks) for blocks in page_blocks]),
        lengths,
    )
    predictions = np.split(logits > 0, np.cumsum(lengths)[:-1])
    return [
        "\n".join(block.text for block in compress(blocks, mask))
        for blocks, mask in zip(page_blocks, predictions)
    ]


def with_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add the main ``text`` extracted from the full ``html``, and its length ``n_chars`` in code points.

    Pages that are null, empty or have no main text yield an empty string. Duplicate rows are preserved, and empty input
    gives empty output. Existing columns with these two names are overwritten; all others are preserved.
    """

    @arrow_udf("string")
    def extract_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html_batch in slice_by_size(batches, _SLICE_BYTES):
            yield pa.array(
                predict_main_texts(html_batch.to_pylist(), labeller), pa.string()
            )

    # Marked nondeterministic so that a filter on the result does not make Catalyst parse every page twice.
    extracted_df = pages.withColumn(
        "text", extract_text.asNondeterministic()(make_valid_utf8("html"))
    )
    return extracted_df.withColumn("n_chars", length("text").cast("bigint"))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, removing boilerplate such as menus, notices, adverts, forms and comments."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select(
        "page_id", "url", "html"
    )
    return with_main_text(pages, train(pages)).select(
        "page_id", "url", "text", "n_chars"
    )
