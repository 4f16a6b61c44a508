"""Cluster near-duplicates by SimHash, using deletion-variant signatures to find similar fingerprints.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, some segment differs by at
most one bit. Each distinct segment value is therefore indexed once per bit, with that bit as a wildcard, and an
equi-join finds values one bit apart. Distance 3 uses two 32-bit segments, which are much more selective than exact
matches on four 16-bit segments.

No step is quadratic in cluster size: identical fingerprints are deduplicated before the search, at most two segment
values share a variant, oversized buckets are split on their remaining bits, and verification emits only the edges
needed to connect matching fingerprints.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    lower,
    lpad,
    min_by,
    pmod,
    posexplode,
    size,
    struct,
    to_json,
    when,
)

from townledger.errors import ConfigurationError
from townledger.execution import materialize, screen_by_key
from townledger.graphs import connected_components
from townledger.llm.batches import slice_by_size

HASH_SEED = 42

_SLICE_ITEMS = 256 * 1024

# Salts are hash-partitioned, so several per task are needed to balance the load.
_SALTS_PER_TASK = 16


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash, setting each bit that is set in more than half of the shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 0xFFFF):
        bits = np.unpackbits(hashes[start : start + 0xFFFF].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def fingerprint(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each ``doc_id`` with the signed 64-bit SimHash ``fingerprint`` of its full ``text``.

    Text is ASCII-lowercased and tokenized on ASCII whitespace. Every shingle of ``shingle_words`` words, including
    repeats, contributes its XXH64 to a bitwise majority vote, with ties resolving to 0. Shorter texts form a single
    shingle, and null or blank texts have fingerprint 0. Other columns are ignored.
    """

    @arrow_udf("bigint")
    def hash_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [simhash(text.as_py() or b"", shingle_words) for text in texts],
                pa.int64(),
            )

    return documents.select(
        "doc_id", hash_texts(col("text").cast("binary")).alias("fingerprint")
    )


def _bit_mask(bits: Iterable[int]) -> int:
    """Return a signed 64-bit mask with the given bit positions set."""
    return int.from_bytes(sum(1 << bit for bit in bits).to_bytes(8), signed=True)


def _split_segments(bits: Sequence[int], max_distance: int) -> list[Sequence[int]]:
    """Split ``bits`` into enough segments that some segment has at most one of ``max_distance`` differing bits."""
    n_segments = max_distance // 2 + 1
    return [
        bits[len(bits) * i // n_segments : len(bits) * (i + 1) // n_segments]
        for i in range(n_segments)
    ]


def _link_within_buckets(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints within each bucket and use union-find to link each to the lowest id in its component.

    Comparisons are vectorized across all buckets in a slice: pass ``k`` compares members ``k`` positions apart.
    """
    for buckets in slice_by_size((batch["members"] for batch in batches), _SLICE_ITEMS):
        fingerprints, doc_ids = (
            field.to_numpy() for field in buckets.flatten().flatten()
        )
        nodes, node_indices = np.unique(doc_ids, return_inverse=True)
        root = np.arange(len(nodes))
        bucket_sizes = pc.list_value_length(buckets).to_numpy()
        positions = np.arange(len(fingerprints))
        n_remaining = np.repeat(np.cumsum(bucket_sizes), bucket_sizes) - positions - 1
        for offset in count(1):
            positions = positions[n_remaining[positions] >= offset]
            if not len(positions):
                break
            differing_bits = (
                fingerprints[positions] ^ fingerprints[positions + offset]
            ).view(np.uint64)
            matches = positions[np.bitwise_count(differing_bits) <= max_distance]
            left = root[node_indices[matches]]
            right = root[node_indices[matches + offset]]
            while (left != right).any():
                np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
                while (root != root[root]).any():
                    root = root[root]
                left, right = root[left], root[right]
        has_parent = root != np.arange(len(nodes))
        yield pa.record_batch(
            {"node": nodes[has_parent], "neighbour": nodes[root[has_parent]]}
        )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, crowded_threshold: int = 2048
) -> DataFrame:
    """Return ``node, neighbour`` edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must have one ``doc_id`` per ``fingerprint``. Buckets larger than ``crowded_threshold`` are split
    by the deletion variants of their remaining bits, without missing any pair. At distance 3 this fixes 46 of the 64
    bits, so no bucket can exceed 262,144 members regardless of skew.
    """
    if not 0 <= max_distance <= 15 or crowded_threshold < 2:
        raise ConfigurationError(
            "max_distance must be from 0 to 15, and crowded at least 2"
        )
    segments = _split_segments(range(64), max_distance)
    segment = col("segment")
    value = col("value")
    wildcard = col("wildcard")
    variant = col("variant")

    segment_values = array(
        *(col("fingerprint").bitwiseAND(_bit_mask(bits)) for bits in segments)
    )
    members = fingerprints.select(
        "fingerprint", "doc_id", posexplode(segment_values).alias("segment", "value")
    )
    value_counts = members.groupBy("segment", "value").agg(F.count("*").alias("size"))

    wildcards = lit([[_bit_mask([bit]) for bit in bits] for bits in segments])
    variants = value_counts.withColumn(
        "wildcard", explode(wildcards[segment])
    ).withColumn("variant", value.bitwiseAND(bitwise_not(wildcard)))
    bit_unset = variants.filter(value == variant).select(
        "variant", "wildcard", "segment", "size"
    )
    bit_set = variants.filter(value != variant).select(
        "variant", "wildcard", col("size").alias("other_size")
    )
    one_bit_matches = bit_unset.join(bit_set, ["variant", "wildcard"]).select(
        "segment",
        "variant",
        "wildcard",
        (col("size") + col("other_size")).alias("size"),
        explode(array(variant, variant.bitwiseOR(wildcard))).alias("value"),
    )
    exact_matches = value_counts.filter(col("size") > 1).withColumns(
        {"variant": value, "wildcard": lit(0)}
    )

    sub_bucket_masks = [
        [
            _bit_mask(bit for bit in subsegment if bit != wildcard_bit)
            for subsegment in _split_segments(
                [bit for bit in range(64) if bit not in bits], max_distance
            )
            for wildcard_bit in subsegment
        ]
        or [0]
        for bits in segments
    ]
    split_masks = when(
        col("size") > crowded_threshold, lit(sub_bucket_masks)[segment]
    ).otherwise(lit([0]))
    buckets = (
        members.join(one_bit_matches.unionByName(exact_matches), ["segment", "value"])
        .withColumn("cut", explode(split_masks))
        .groupBy(
            "segment",
            "variant",
            "wildcard",
            "cut",
            col("fingerprint").bitwiseAND(col("cut")),
        )
        .agg(
            collect_list(struct("fingerprint", col("doc_id").cast("bigint"))).alias(
                "members"
            )
        )
        .filter(size("members") > 1)
    )
    return buckets.select("members").mapInArrow(
        partial(_link_within_buckets, max_distance=max_distance),
        "node bigint, neighbour bigint",
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, crowded_threshold: int = 2048
) -> DataFrame:
    """Add ``component_id`` to ``doc_id, fingerprint``: the lowest id reachable via pairs within ``max_distance`` bits.

    Each id must identify a single text, but duplicate rows are allowed and preserved. Rows with a null id cannot be
    referenced, so they add no edges and get a component only if a row with a non-null id shares their fingerprint.
    """
    # Salt by id hash to spread duplicates across tasks, and replicate each label to the salts its fingerprint uses.
    n_salts = _SALTS_PER_TASK * int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salt = pmod(F.hash("doc_id"), lit(n_salts)).alias("salt")
    salted = materialize(fingerprints.select("doc_id", "fingerprint", salt))
    min_id = F.min("doc_id").alias("doc_id")
    salts = collect_set("salt").alias("salts")
    distinct = materialize(salted.groupBy("fingerprint").agg(min_id, salts).dropna())
    components = connected_components(
        materialize(link_fingerprints(distinct, max_distance, crowded_threshold)),
        scope=[],
    )
    labels = distinct.join(components, col("doc_id") == col("node"), "left").select(
        "fingerprint",
        explode("salts").alias("salt"),
        coalesce("component", "doc_id").alias("component_id"),
    )
    return salted.join(labels, ["fingerprint", "salt"], "left").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each near-duplicate cluster, preserving all columns.

    Null and blank texts form one cluster. Ties on id are broken by text, then by all columns. Rows with a null id
    cannot be distinguished, so all of them are kept. Empty input produces empty output.
    """
    grouped = group_fingerprints(fingerprint(documents, shingle_words), max_distance)
    id_stats = grouped.groupBy("doc_id").agg(
        bool_or(col("doc_id") == col("component_id")).alias("stays"),
        F.count("*").alias("rows"),
    )
    duplicate_ids = id_stats.filter(~col("stays") | (col("rows") > 1)).select(
        "doc_id", "stays"
    )
    candidates, passthrough, duplicate_ids = screen_by_key(
        documents, duplicate_ids, "doc_id"
    )
    deduplicated = candidates.join(duplicate_ids, "doc_id", "left_anti").unionByName(
        passthrough
    )
    tied_ids = duplicate_ids.filter(col("stays"))
    if not tied_ids.isEmpty():
        tied_rows = candidates.join(tied_ids, "doc_id", "left_semi").select(
            "doc_id", struct("*").alias("row")
        )
        first_row = min_by("row", struct("row.text", to_json("row"))).alias("row")
        deduplicated = deduplicated.unionByName(
            tied_rows.groupBy("doc_id").agg(first_row).select("row.*")
        )
    return documents.limit(0).unionByName(deduplicated)


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate cluster."""
    grouped = group_fingerprints(
        fingerprint(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    return grouped.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
