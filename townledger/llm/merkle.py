"""Compute a Merkle root for a dataset and a short inclusion proof for every row (Merkle, 1987).

Each group of rows has its own tree, and the roots of these trees are the leaves of a top-level tree. Written in base
``fanout``, a leaf's rank encodes its path from the root, so aggregating over the lowest digit builds one level, with
the children nested in each row. Several levels form a block, which one task aggregates after a single shuffle, and the
block roots are the leaves of the next tier. Proofs are then propagated top-down: each block is unioned and grouped
with its path to the root, then exploded into the proofs of its leaves. This avoids joining proofs, and leaf proofs are
never shuffled.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_sort,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    inline,
    least,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)

from townledger.errors import ConfigurationError, UnfitInputError
from townledger.execution import materialize
from townledger.ordering import with_positions
from townledger.storage import new_version, read_current

# One step per level, from the leaf up, holding the concatenated digests of the node's left and right siblings.
PROOF_TYPE = "array<struct<left: string, right: string>>"

_PATH_FIELDS = ("subroot", "root", "proof")


class TreeLayout(NamedTuple):
    """The hashed fields and the tree shape. ``block_levels`` bounds the rows per task and does not affect hashes."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group_by: str = "lang"
    order_by: str = "doc_id"
    fanout: int = 8
    block_levels: int = 3

    @property
    def leaf(self) -> Column:
        return leaf_hash([col(name) for name in self.fields])


def leaf_hash(values: Sequence[Column]) -> Column:
    """Return the SHA-256 of ``values``, each encoded as ``<UTF-8 length>:<text>``, or as ``-`` if null."""
    texts = [value.cast("string") for value in values]
    length_prefixed = [
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    ]
    return sha2(concat(*(coalesce(text, lit("-")) for text in length_prefixed)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root hash from a leaf hash and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of all sibling hashes in a proof, level by level and left to right."""
    return sha2(
        concat_ws(
            "", transform(proof, lambda step: concat(step["left"], step["right"]))
        ),
        256,
    )


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _aggregate_blocks(nodes_df: DataFrame, layout: TreeLayout) -> DataFrame:
    """Nest rows of ``tree, position, group_size, node`` into one per block, with the block index as ``position``."""
    digits = {
        f"digit_{level}": _int_div(col("position"), layout.fanout**level)
        % layout.fanout
        for level in range(layout.block_levels)
    }
    block_index = _int_div(col("position"), layout.fanout**layout.block_levels)
    level_df = (
        nodes_df.withColumns(digits)
        .withColumn("position", block_index)
        .repartition("tree", "position")
    )

    for level, digit in enumerate(digits):
        group_keys = ["tree", "position", "group_size", *list(digits)[level + 1 :]]
        siblings = collect_list(struct(col(digit).cast("int").alias("digit"), "node"))
        children = array_sort(
            siblings, lambda left, right: left["digit"] - right["digit"]
        )["node"]
        hashes = col("children.hash")
        # Once a tree is reduced to one node, the block's remaining levels pass its hash through unchanged.
        parent_hash = when(
            col("group_size") > layout.fanout**level, sha2(concat_ws("", hashes), 256)
        )
        level_df = (
            level_df.groupBy(group_keys)
            .agg(children.alias("children"))
            .select(
                *group_keys,
                struct(
                    parent_hash.otherwise(hashes[0]).alias("hash"), "children"
                ).alias("node"),
            )
        )
    return level_df


def _build_tiers(
    leaves_df: DataFrame, sort_keys: Sequence[str], layout: TreeLayout
) -> list[DataFrame]:
    """Materialize each tier of blocks over rows of ``tree, node``, lowest first. The last has one row per tree."""
    nodes_df = with_positions(leaves_df, ["tree"], sort_keys)
    tiers = []
    block_size = layout.fanout**layout.block_levels
    while True:
        tiers.append(materialize(_aggregate_blocks(nodes_df, layout)))
        if not tiers[-1].agg(F.max("position")).first()[0]:
            return tiers
        n_blocks = _int_div(col("group_size") + block_size - 1, block_size)
        nodes_df = tiers[-1].withColumns(
            {"group_size": n_blocks, "node": struct("node.hash")}
        )


def _expand_level(parents_df: DataFrame, level: int, fanout: int) -> DataFrame:
    """Explode each node into its children and prepend this level's step to their proofs."""
    hashes = col("node.children.hash")
    proof = col("proof")

    def with_proof(child: Column, digit: Column) -> Column:
        left = F.slice(hashes, 1, digit)
        right = F.slice(hashes, digit + 2, fanout)
        step = struct(
            concat_ws("", left).alias("left"), concat_ws("", right).alias("right")
        )
        extended_proof = when(
            col("group_size") > fanout**level, concat(array(step), proof)
        )
        position = col("position") * fanout + digit
        return struct(
            position.alias("position"),
            child.alias("node"),
            extended_proof.otherwise(proof).alias("proof"),
        )

    return parents_df.select(
        "tree",
        "group_size",
        "subroot",
        "root",
        inline(transform("node.children", with_proof)),
    )


def _propagate_proofs(
    tiers: Sequence[DataFrame], paths_df: DataFrame, layout: TreeLayout
) -> DataFrame:
    """Propagate ``paths_df`` from the tree roots down through the tiers, and return the leaves with their proofs."""
    for blocks_df in reversed(tiers):
        paths_df = (
            blocks_df.unionByName(
                paths_df.select("tree", "position", *_PATH_FIELDS),
                allowMissingColumns=True,
            )
            .repartition("tree", "position")
            .groupBy("tree", "position")
            .agg(
                *(
                    any_value(name, True).alias(name)
                    for name in ("group_size", "node", *_PATH_FIELDS)
                )
            )
        )
        for level in reversed(range(layout.block_levels)):
            paths_df = _expand_level(paths_df, level, layout.fanout)
    return paths_df


def _build_leaves(
    df: DataFrame, leaf: Column, layout: TreeLayout, carry: Sequence[Column | str] = ()
) -> DataFrame:
    if layout.fanout < 2 or layout.block_levels < 1:
        raise ConfigurationError(
            "a tree needs a fan-out of at least 2 and blocks of at least one level"
        )
    node = struct(
        leaf.alias("hash"),
        struct(layout.group_by, layout.order_by, *carry).alias("entry"),
    )
    return materialize(
        df.select(col(layout.group_by).alias("tree"), node.alias("node"))
    )


def _build_trees(
    leaves_df: DataFrame, layout: TreeLayout
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Return the tiers of the per-group trees and the tiers of the top-level tree over their roots."""
    group_tiers = _build_tiers(
        leaves_df, [f"node.entry.{layout.order_by}", "node.hash"], layout
    )
    subroots_df = group_tiers[-1].select(
        lit(0).alias("tree"), struct("node.hash", "tree").alias("node")
    )
    return group_tiers, _build_tiers(subroots_df, ["node.tree"], layout)


def _compute_root(leaves_df: DataFrame, layout: TreeLayout) -> str | None:
    return _build_trees(leaves_df, layout)[1][-1].agg(F.max("node.hash")).first()[0]


def build_manifest(
    df: DataFrame, layout: TreeLayout = TreeLayout(), carry: Sequence[Column | str] = ()
) -> DataFrame:
    """Return each row's group and order columns, ``carry`` columns, and hex-encoded ``leaf, subroot, root, proof``.

    A group's leaves are sorted by ``order_by``. Every ``fanout`` consecutive nodes (the last chunk may be shorter,
    even a single node) are hashed into a parent until one node remains: the group's ``subroot``. The subroots, sorted
    by group, give the ``root`` in the same way. The input is scanned once, and digests are shuffled instead of rows.

    A null field hashes differently from an empty one. Nulls sort first, both as a group and within a group. Ties are
    broken by leaf hash, and each duplicate row is a separate leaf with its own proof. A single row is its own root,
    with an empty proof, and empty input gives empty output. Other columns are ignored, regardless of their names.
    """
    group_tiers, top_tiers = _build_trees(
        _build_leaves(df, layout.leaf, layout, carry), layout
    )

    node_hash = col("node.hash")
    root_df = top_tiers[-1].withColumns(
        {"subroot": node_hash, "root": node_hash, "proof": array().cast(PROOF_TYPE)}
    )
    subroots_df = _propagate_proofs(top_tiers, root_df, layout).withColumns(
        {
            "tree": col("node.tree"),
            "position": lit(0).cast("bigint"),
            "subroot": node_hash,
        }
    )
    return _propagate_proofs(group_tiers, subroots_df, layout).select(
        "node.entry.*", node_hash.alias("leaf"), *_PATH_FIELDS
    )


def verify_proofs(
    df: DataFrame, root: str, layout: TreeLayout = TreeLayout()
) -> DataFrame:
    """Verify each row's ``proof`` against ``root``, the only trusted input, and add ``folded_root`` and ``verified``.

    A row without a proof fails verification. Existing columns with these two names are overwritten, and all others
    are preserved.
    """
    recomputed_df = df.withColumn(
        "folded_root", compute_root_from_proof(layout.leaf, col("proof"))
    )
    return recomputed_df.withColumn("verified", col("folded_root").eqNullSafe(root))


def audit_copies(
    df: DataFrame, copy_columns: Mapping[str, str], layout: TreeLayout = TreeLayout()
) -> DataFrame:
    """Return the manifest of ``df``, with ``folded_root`` and ``verified`` computed for a copy of each row.

    ``copy_columns`` maps a subset of the fields to the columns that hold the copy's values. Each copy is hashed
    alongside its original and its hash is carried through the trees, which avoids joining all texts to their proofs
    afterwards. Edge cases are handled as in ``build_manifest``.
    """
    copy_values = [col(copy_columns.get(name, name)) for name in layout.fields]
    is_modified = struct(*copy_columns) != struct(
        *(col(copy).alias(name) for name, copy in copy_columns.items())
    )
    return (
        build_manifest(
            df,
            layout,
            carry=[when(is_modified, leaf_hash(copy_values)).alias("copy_leaf")],
        )
        .withColumn(
            "folded_root",
            compute_root_from_proof(coalesce("copy_leaf", "leaf"), col("proof")),
        )
        .withColumn("verified", col("folded_root") == col("root"))
        .drop("copy_leaf")
    )


def write_manifest(
    df: DataFrame, folder: str, layout: TreeLayout = TreeLayout()
) -> str | None:
    """Write the leaf hashes of ``df`` to ``folder`` and return the root, or ``None`` if ``df`` is empty.

    ``audit_dataset`` needs only the leaves, which take one digest per row, whereas a proof takes dozens. Edge cases
    are handled as in ``build_manifest``.
    """
    leaves_df = _build_leaves(df, layout.leaf, layout)
    root = _compute_root(leaves_df, layout)
    manifest_df = leaves_df.select("node.entry.*", col("node.hash").alias("leaf"))
    with new_version(manifest_df, folder) as version:
        manifest_df.write.parquet(version)
    return root


def read_manifest(
    spark: SparkSession,
    folder: str,
    root: str | None,
    layout: TreeLayout = TreeLayout(),
) -> DataFrame:
    """Read the leaves written by ``write_manifest``, and raise if they do not hash to the trusted ``root``."""
    leaves_df = _build_leaves(read_current(spark, folder), col("leaf"), layout)
    if _compute_root(leaves_df, layout) != root:
        raise UnfitInputError(
            f"the manifest in {folder} does not lead to the root {root}"
        )
    return leaves_df.select("node.entry.*", col("node.hash").alias("leaf"))


def audit_dataset(
    df: DataFrame, folder: str, root: str | None, layout: TreeLayout = TreeLayout()
) -> DataFrame:
    """Diff ``df`` against the dataset with this ``root``; return the order column and ``n_missing, n_added, change``.

    An inclusion proof cannot detect dropped or duplicated rows. This audit can: the result is empty only if ``df``
    matches the dataset exactly. An id is ``missing`` if it lacks rows, ``added`` if it has extra rows, and ``altered``
    if both. Null is treated as a regular id, and duplicates are counted. Only digests are shuffled.
    """
    manifest_df = read_manifest(df.sparkSession, folder, root, layout)
    key = col(layout.order_by).alias("key")
    count_diff = col("surplus")
    change = (
        when(col("n_added") == 0, "missing")
        .when(col("n_missing") == 0, "added")
        .otherwise("altered")
    )
    return (
        df.select(key, layout.leaf.alias("leaf"), lit(1).alias("surplus"))
        .union(manifest_df.select(key, "leaf", lit(-1)))
        .groupBy("key", "leaf")
        .agg(F.sum(count_diff).alias("surplus"))
        .filter(count_diff != 0)
        .groupBy("key")
        .agg(
            F.sum(-least(count_diff, lit(0))).alias("n_missing"),
            F.sum(count_diff).alias("surplus"),
        )
        .withColumn("n_added", count_diff + col("n_missing"))
        .select(
            col("key").alias(layout.order_by),
            "n_missing",
            "n_added",
            change.alias("change"),
        )
    )
