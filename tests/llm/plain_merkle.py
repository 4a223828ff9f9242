"""Pure-Python reference implementation of the manifest's Merkle trees and inclusion proofs."""

import hashlib
from itertools import batched

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DOCUMENTS_SCHEMA = (
    "doc_id bigint, source string, lang string, n_chars bigint, text string"
)

Proof = list[tuple[str, str]]


def sha256(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def reference_leaf_hash(doc: dict) -> str:
    values = (doc[name] for name in FIELDS)
    return sha256(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def reference_tree(nodes: list[str], fan_in: int) -> tuple[str, list[Proof]]:
    """Return the Merkle root of the nodes and an inclusion proof for each node."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = list(batched(nodes, fan_in))
    root, parent_proofs = reference_tree([sha256(*group) for group in groups], fan_in)
    return root, [
        [("".join(group[:i]), "".join(group[i + 1 :])), *proof]
        for group, proof in zip(groups, parent_proofs, strict=True)
        for i in range(len(group))
    ]


def reference_proofs(
    docs: list[dict], fan_in: int = 8
) -> list[tuple[dict, str, str, Proof]]:
    """Return (document, language subtree root, Merkle root, inclusion proof) for each document."""
    sorted_docs = sorted(
        docs,
        key=lambda d: (d["doc_id"] is not None, d["doc_id"], reference_leaf_hash(d)),
    )
    langs = sorted(
        {d["lang"] for d in docs}, key=lambda v: (v is not None, (v or "").encode())
    )
    partitions = [[doc for doc in sorted_docs if doc["lang"] == lang] for lang in langs]
    subtrees = [
        reference_tree([reference_leaf_hash(doc) for doc in partition], fan_in)
        for partition in partitions
    ]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in subtrees], fan_in)
    return [
        (doc, subroot, root, proof + subroot_proof)
        for partition, (subroot, proofs), subroot_proof in zip(
            partitions, subtrees, subroot_proofs, strict=True
        )
        for doc, proof in zip(partition, proofs, strict=True)
    ]


def reference_root_from_proof(node_hash: str, proof: Proof) -> str:
    for left, right in proof:
        node_hash = sha256(left, node_hash, right)
    return node_hash
