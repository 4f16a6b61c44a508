"""Score toxicity with a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

This follows Wang and Manning, "Baselines and Bigrams" (2012), with a logistic loss. Spark computes the per-class
document frequency of each hashed n-gram over all labelled texts. Each hash bucket is a feature, scaled by its
log-count ratio. The weights are fitted on a bounded sample of texts using the dual coordinate descent method of
Yu, Huang and Lin (2011). Scoring takes a single pass with no shuffle.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    explode,
    greatest,
    inline,
    lit,
    log,
    make_valid_utf8,
    pmod,
    sequence,
    xxhash64,
)

from townledger.execution import materialize, screen_by_key
from townledger.filesystem import scratch_folder
from townledger.llm.batches import slice_by_size

SHORTEST_GRAM, LONGEST_GRAM = 3, 6
HASH_BITS = 21
N_BUCKETS = 1 << HASH_BITS

# The 32-bit FNV prime, and Knuth's multiplier for spreading a hash over buckets.
_FNV_PRIME = np.uint32(0x01000193)
_GOLDEN_RATIO = np.uint32(0x9E3779B1)

_SLICE_CHARS = 128 * 1024

# A text's index within its slice is packed with a bucket index into 32 bits.
_SLICE_TEXTS = 1 << 32 - HASH_BITS

# Each task emits one row of counts per range of this many buckets.
_RANGE_BUCKETS = 1024

# A ratio is shrunk by half when its log-likelihood gain over the null hypothesis (no class difference) equals this.
_SHRINKAGE_MIDPOINT = 3

# Intercept scaling: the bias is the weight of a constant feature, large enough that it is barely regularized.
_CONSTANT_FEATURE = 3

# Rates are per thousand characters. Lengths are padded so that a single n-gram cannot dominate a short text's score.
_RATE_CHARS, _PADDING_CHARS = 1000, 200


class ToxicityClassifier(NamedTuple):
    """A linear model with one weight per hash bucket, premultiplied by the bucket's log-count ratio."""

    weights: np.ndarray
    bias: float


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash bucket of every n-gram, in chunks of bounded size regardless of text length."""
    normalized = [
        f" {' '.join((text or '').lower().split())} " for text in texts.to_pylist()
    ]
    code_points = np.frombuffer("".join(normalized).encode("utf-32-le"), np.uint32)
    text_ids = np.repeat(
        np.arange(len(normalized), dtype=np.uint32), [len(text) for text in normalized]
    )
    for start in range(0, len(code_points), _SLICE_CHARS):
        chunk = slice(start, start + _SLICE_CHARS + LONGEST_GRAM - 1)
        hashes, ids = code_points[chunk], text_ids[chunk]
        for length in range(2, LONGEST_GRAM + 1):
            hashes = hashes[:-1] * _FNV_PRIME + code_points[chunk][length - 1 :]
            if length >= SHORTEST_GRAM:
                n_grams = min(len(hashes), _SLICE_CHARS)
                in_same_text = ids[:n_grams] == ids[length - 1 :][:n_grams]
                yield ids[:n_grams][in_same_text], hashes[:n_grams][
                    in_same_text
                ] * _GOLDEN_RATIO >> (32 - HASH_BITS)


class SparseFeatures(NamedTuple):
    """Sparse features for a batch of texts: concatenated bucket indices, nonzeros per text, and square-root rates."""

    buckets: np.ndarray
    sizes: np.ndarray
    values: np.ndarray

    def margins(self, classifier: ToxicityClassifier) -> np.ndarray:
        """Return each text's log-odds of being toxic."""
        terms = np.append(
            self.values * classifier.weights.take(self.buckets), np.float32(0)
        )
        sums = np.add.reduceat(terms, np.cumsum(self.sizes) - self.sizes, dtype=float)
        return sums * (self.sizes > 0) + classifier.bias


def _extract_features(batches: Iterator[pa.Array]) -> Iterator[SparseFeatures]:
    for chunk in slice_by_size(batches, _SLICE_CHARS):
        for texts in (
            chunk.slice(start, _SLICE_TEXTS)
            for start in range(0, len(chunk), _SLICE_TEXTS)
        ):
            packed_keys = np.concatenate(
                [
                    text_ids << HASH_BITS | buckets
                    for text_ids, buckets in _hash_ngrams(texts)
                ]
            )
            packed_keys, term_counts = np.unique(packed_keys, return_counts=True)
            starts = np.searchsorted(
                packed_keys, np.arange(len(texts), dtype=np.uint32) << HASH_BITS
            )
            sizes = np.diff(starts, append=len(packed_keys))
            scales = _RATE_CHARS / (
                pc.utf8_length(texts).fill_null(0).to_numpy() + _PADDING_CHARS
            )
            rates = term_counts.astype(np.float32) * np.repeat(
                scales.astype(np.float32), sizes
            )
            yield SparseFeatures(
                (packed_keys & N_BUCKETS - 1).astype(np.intp), sizes, np.sqrt(rates)
            )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each bucket's clean and toxic document frequencies in a partition, as lists per bucket ``range``."""
    counts = np.zeros((2, N_BUCKETS), np.int64)
    for batch in batches:
        for label in (0, 1):
            for features in _extract_features(
                [batch["text"].filter(pc.equal(batch["label"], label))]
            ):
                np.add.at(counts[label], features.buckets, 1)
    nonzero_buckets = np.flatnonzero(counts.any(axis=0))
    ranges, starts = np.unique(nonzero_buckets // _RANGE_BUCKETS, return_index=True)
    columns = nonzero_buckets.astype(np.int32), *counts[:, nonzero_buckets]
    list_arrays = [
        pa.ListArray.from_arrays(np.append(starts, len(nonzero_buckets)), column)
        for column in columns
    ]
    yield pa.record_batch([ranges, *list_arrays], ["range", "bucket", "clean", "toxic"])


def log_count_ratios(labelled: DataFrame) -> np.ndarray:
    """Compute each bucket's toxic-to-clean log-count ratio, shrunk towards zero where the evidence is weak."""
    # Each task emits a bucket only once, so map-side aggregation would gain nothing.
    schema = "range bigint, bucket array<int>, clean array<bigint>, toxic array<bigint>"
    counts = materialize(
        labelled.mapInArrow(_count_document_frequencies, schema)
        .repartition("range")
        .select("range", inline(arrays_zip("bucket", "clean", "toxic")))
        .groupBy("range", "bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .drop("range")
    )
    ratios = np.zeros(N_BUCKETS, np.float32)
    total_clean, total_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not total_clean or not total_toxic:
        return ratios

    # Two pseudocounts, split in proportion to the class totals, smooth the ratios of rare n-grams towards zero.
    toxic, clean = col("toxic"), col("clean")
    toxic_share = total_toxic / (total_toxic + total_clean)
    clean_share = total_clean / (total_toxic + total_clean)
    ratio = log((toxic / toxic_share + 2) / (clean / clean_share + 2))
    log_likelihood_gain = sum(
        observed * log(greatest(observed, lit(1)) / ((toxic + clean) * share))
        for observed, share in ((toxic, toxic_share), (clean, clean_share))
    )
    shrunk_ratio = (
        (ratio * log_likelihood_gain / (log_likelihood_gain + _SHRINKAGE_MIDPOINT))
        .cast("float")
        .alias("ratio")
    )
    ratio_table = counts.select(col("bucket").cast("int"), shrunk_ratio).toArrow()
    ratios[ratio_table["bucket"].to_numpy()] = ratio_table["ratio"].to_numpy()
    return ratios


def _solve_error_probability(margin: float, scaled_sq_norm: float) -> float:
    """Solve ``p = sigmoid(-(margin + scaled_sq_norm * p))`` by bisection for the misclassification probability."""
    low, high = margin, margin + scaled_sq_norm
    while high - low > 1e-6:
        mid = (low + high) / 2
        low, high = (
            (low, mid)
            if mid > margin + scaled_sq_norm * (0.5 - 0.5 * math.tanh(mid / 2))
            else (mid, high)
        )
    return 0.5 - 0.5 * math.tanh(low / 2)


def _run_coordinate_descent(
    batches: Iterator[pa.RecordBatch],
    ratios: Broadcast,
    costs: dict[int, float],
    epochs: int,
) -> Iterator[pa.RecordBatch]:
    """Run dual coordinate descent on texts streamed once per epoch, storing only the weights and dual variables.

    The optimal weights are a linear combination of the texts' features, weighted by misclassification probability.
    Each step updates one text's dual variable. Weights are averaged over the last epoch to reduce recency bias.
    """
    squared_ratios = ratios.value**2
    weights = np.zeros(N_BUCKETS, np.float32)
    bias = 0.0
    duals: dict[tuple[int, int], float] = {}
    weight_sum = np.zeros(N_BUCKETS + 1, np.float32)
    n_snapshots = 0
    for batch in batches:
        examples = zip(
            *(batch[name].to_pylist() for name in ("epoch", "label", "hash"))
        )
        for features in _extract_features([batch["text"]]):
            ends = np.cumsum(features.sizes)
            for start, end, (epoch, label, key) in zip(
                ends - features.sizes, ends, examples
            ):
                buckets = features.buckets[start:end]
                values = features.values[start:end]
                sign = 2 * label - 1
                coefs = weights.take(buckets)
                direction = values * squared_ratios.take(buckets)
                scaled_sq_norm = costs[label] * (
                    float((direction * values).sum()) + _CONSTANT_FEATURE**2
                )
                margin = sign * (float((coefs * values).sum()) + bias)
                prev_dual = duals.get((label, key), 0.0)
                duals[label, key] = _solve_error_probability(
                    margin - prev_dual * scaled_sq_norm, scaled_sq_norm
                )
                step = sign * costs[label] * (duals[label, key] - prev_dual)
                weights[buckets], bias = (
                    coefs + step * direction,
                    bias + step * _CONSTANT_FEATURE**2,
                )
            if epoch == epochs:
                weight_sum = weight_sum + np.append(weights, np.float32(bias))
                n_snapshots = n_snapshots + 1
    yield pa.record_batch({"fitted": [(weight_sum / n_snapshots).tobytes()]})


def _fit(
    sample: DataFrame,
    sizes: dict[int, int],
    ratios: np.ndarray,
    penalty: float,
    epochs: int,
) -> ToxicityClassifier:
    """Fit logistic regression on features scaled by ``ratios``, with balanced class weights derived from ``sizes``."""
    costs = {
        label: sum(sizes.values()) / (2 * size * penalty)
        for label, size in sizes.items()
    }
    ratios_bc = sample.sparkSession.sparkContext.broadcast(ratios)
    [(weight_bytes,)] = (
        sample.repartition(1)
        .withColumn("epoch", explode(sequence(lit(1), lit(epochs))))
        .sortWithinPartitions("epoch", xxhash64("epoch", "hash", "label"))
        .mapInArrow(
            partial(
                _run_coordinate_descent, ratios=ratios_bc, costs=costs, epochs=epochs
            ),
            "fitted binary",
        )
        .collect()
    )
    ratios_bc.destroy()
    weights = np.frombuffer(weight_bytes, np.float32)
    return ToxicityClassifier(weights[:-1], float(weights[-1]))


def train(
    labelled: DataFrame,
    sample_per_class: int = 6000,
    penalty: float = 10,
    epochs: int = 4,
) -> ToxicityClassifier:
    """Train a classifier on ``text`` and ``label`` (1 for toxic, 0 for clean).

    N-gram counts and ratios use all rows. The weights are fitted on at most ``sample_per_class`` distinct texts per
    class, sampled by hash and streamed through one executor ``epochs`` times. No text is collected to the driver.

    Rows with a null or invalid label are ignored, null text is treated as empty, and duplicate rows each count towards
    the ratios. If no n-gram separates the classes (e.g. single-class input), the model predicts the smoothed prior.
    """
    labelled = labelled.filter(col("label").isin(0, 1)).select(
        make_valid_utf8(coalesce("text", lit(""))).alias("text"),
        col("label").cast("int"),
    )
    hashed = labelled.withColumn("hash", xxhash64("text"))
    sample_keys = materialize(
        hashed.groupBy("label", pmod("hash", lit(sample_per_class))).agg(
            F.min("hash").alias("hash"), count("*").alias("rows")
        )
    )
    ratios = log_count_ratios(labelled)
    if not ratios.any():
        class_counts = dict(sample_keys.groupBy("label").agg(F.sum("rows")).collect())
        return ToxicityClassifier(
            ratios,
            float(
                np.log((class_counts.get(1, 0) + 0.5) / (class_counts.get(0, 0) + 1))
            ),
        )

    sample = hashed.join(
        broadcast(sample_keys.select("label", "hash")), ["label", "hash"], "left_semi"
    ).distinct()
    return _fit(
        sample,
        dict(sample_keys.groupBy("label").count().collect()),
        ratios,
        penalty,
        epochs,
    )


def with_toxicity(documents: DataFrame, classifier: ToxicityClassifier) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 for the full ``text``, and ``predicted`` (1 if score >= 0.5, else 0).

    Null or empty text is scored as having no known n-grams. Rows are scored independently, so duplicates are kept and
    empty input produces empty output. Existing columns with these two names are overwritten; all others are preserved.
    """
    # Broadcast a plain tuple: pickle refers to classes by name, which workers without this package cannot resolve.
    model_bc = documents.sparkSession.sparkContext.broadcast(tuple(classifier))

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for features in _extract_features(batches):
            yield pa.array(
                0.5
                + 0.5
                * np.tanh(features.margins(ToxicityClassifier(*model_bc.value)) / 2)
            )

    scored = documents.withColumn("score", score(make_valid_utf8("text")))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on an 80% split of the labels and score every document, flagging the other 20% as ``held_out``."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0

    # Training scans its input three times, so join the labels once and write the result to scratch storage.
    train_labels = labels.filter(~held_out).select(
        "doc_id", col("toxic").alias("label")
    )
    candidates, _, train_labels = screen_by_key(documents, train_labels, "doc_id")
    with scratch_folder(spark) as scratch:
        candidates.join(train_labels, "doc_id").write.parquet(f"{scratch}/labelled")
        classifier = train(spark.read.parquet(f"{scratch}/labelled"))
    return with_toxicity(documents, classifier).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )
