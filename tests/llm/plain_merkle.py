"""Pure-Python reference implementation of Merkle trees, built level by level."""

import hashlib
from collections import defaultdict


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row: dict) -> str:
    values = [row[name] for name in ("doc_id", "source", "lang", "n_chars", "text")]
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root of ``nodes`` and the inclusion proof for each node."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % fanout
            proof.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + fanout]),
                )
            )
        nodes = [
            digest(*nodes[start : start + fanout])
            for start in range(0, len(nodes), fanout)
        ]
        positions = [position // fanout for position in positions]
    return nodes[0], proofs


def build_reference_manifest(rows: list[dict], fanout: int = 8) -> list[tuple]:
    """Return each row with its leaf hash, per-language subroot, root and inclusion proof."""
    rows_by_lang = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0, leaf_of(row)),
    ):
        rows_by_lang[row["lang"]].append(row)
    langs = sorted(
        rows_by_lang, key=lambda lang: (lang is not None, (lang or "").encode())
    )
    subtrees = [
        build_merkle_tree(list(map(leaf_of, rows_by_lang[lang])), fanout)
        for lang in langs
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (row, leaf_of(row), subroot, root, proof + subroot_proof)
        for lang, (subroot, proofs), subroot_proof in zip(
            langs, subtrees, subroot_proofs
        )
        for row, proof in zip(rows_by_lang[lang], proofs)
    ]
