"""Pure-Python reference implementations of the prefix trie and the Merkle tree."""

from __future__ import annotations

import hashlib
from collections import defaultdict


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def nulls_first_key(value) -> tuple:
    return value is not None, value


def group_conversations(turns) -> dict[int | None, list[tuple[str, str]]]:
    """Group (conv_id, turn, role, text) rows into an ordered list of (role, text) per conversation."""
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        turns, key=lambda row: (nulls_first_key(row[1]), row[2] or "", row[3] or "")
    ):
        conversations[conv_id].append((role or "", text or ""))
    return dict(conversations)


def expected_trie_rows(conversations: dict) -> list[tuple]:
    """Return (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256) per node."""

    def add_node(parent: dict | None, text: str) -> dict:
        depth = parent["depth"] + 1 if parent else 0
        nodes.append(
            {
                "parent": parent,
                "depth": depth,
                "text": text,
                "children": {},
                "members": [],
                "ends": [],
            }
        )
        return nodes[-1]

    def min_conv_id(node: dict | None) -> int | None:
        return min(set(node["members"]) - {None}, default=None) if node else None

    nodes, rows = [], []
    for conv_id, turns in conversations.items():
        node = nodes[0] if nodes else add_node(None, "")
        node["members"].append(conv_id)
        for turn in turns:
            node["children"][turn] = node["children"].get(turn) or add_node(
                node, turn[1]
            )
            node = node["children"][turn]
            node["members"].append(conv_id)
        node["ends"] += [] if conv_id is None else [conv_id]
    for node in reversed(nodes):
        children, n_convs = node["children"].values(), len(node["members"])
        node["leaves"] = sum(child["leaves"] for child in children) or 1
        node["saved"] = sum(child["saved"] for child in children) + (n_convs - 1) * len(
            node["text"].encode().split()
        )
        aggregates = (
            node["leaves"],
            node["saved"],
            sha256(",".join(map(str, sorted(node["ends"])))),
        )
        rows.append(
            (
                min_conv_id(node),
                node["depth"],
                min_conv_id(node["parent"]),
                n_convs,
                len(children),
                *aggregates,
            )
        )
    return rows


def compute_leaf_hash(doc_id, text, lang, source, n_chars) -> str:
    values = (doc_id, source, lang, n_chars, text)
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(
    digests: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's witness (inclusion proof): its (left, right) sibling hashes per level."""
    witnesses, positions = [[] for _ in digests], range(len(digests))
    while len(digests) > 1:
        for witness, position in zip(witnesses, positions):
            start = position - position % arity
            witness.append(
                (
                    "".join(digests[start:position]),
                    "".join(digests[position + 1 : start + arity]),
                )
            )
        digests = [
            sha256("".join(digests[start : start + arity]))
            for start in range(0, len(digests), arity)
        ]
        positions = [position // arity for position in positions]
    return digests[0], witnesses


def expected_manifest_rows(docs, arity: int = 16) -> list[tuple]:
    """Return (doc_id, source, leaf, subroot, root, witness) for each (doc_id, text, lang, source, n_chars) row."""
    leaves_by_source = defaultdict(list)
    for row in sorted(
        docs,
        key=lambda row: (
            nulls_first_key(row[3]),
            nulls_first_key(row[0]),
            compute_leaf_hash(*row),
        ),
    ):
        leaves_by_source[row[3]].append((row[0], compute_leaf_hash(*row)))
    subtrees = [
        build_merkle_tree([leaf for _, leaf in leaves], arity)
        for leaves in leaves_by_source.values()
    ]
    root, subroot_witnesses = build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (doc_id, source, leaf, subroot, root, witness + subroot_witness)
        for (source, leaves), (subroot, witnesses), subroot_witness in zip(
            leaves_by_source.items(), subtrees, subroot_witnesses
        )
        for (doc_id, leaf), witness in zip(leaves, witnesses)
    ]
