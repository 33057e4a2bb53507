"""Pure Python reference for the Merkle manifest, computing every parent hash from scratch."""

import hashlib

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
FIELDS = [column.split()[0] for column in SCHEMA.split(", ")]


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return sha(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(
    nodes: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's proof: its left and right siblings at every level."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, positions, strict=True):
            group_start = i - i % arity
            proof.append(
                (
                    "".join(nodes[group_start:i]),
                    "".join(nodes[i + 1 : group_start + arity]),
                )
            )
        nodes = [sha(*nodes[i : i + arity]) for i in range(0, len(nodes), arity)]
        positions = [i // arity for i in positions]
    return nodes[0], proofs


def folded(node: str, proof) -> str:
    for left, right in proof:
        node = sha(left, node, right)
    return node


def verified(rows: list[tuple], tamper_fn, arity: int = 3):
    """Yield each row's id, leaf, subroot, root and proof, and verify it after ``tamper_fn``.

    The last two values are the recomputed root and whether it matches the original.
    """
    sources = sorted(
        {row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode())
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf(row))
    )
    groups = [[row for row in sorted_rows if row[1] == source] for source in sources]
    subtrees = [build_merkle_tree([*map(leaf, group)], arity) for group in groups]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    for group, (subroot, proofs), subroot_proof in zip(
        groups, subtrees, subroot_proofs, strict=True
    ):
        for row, proof in zip(group, proofs, strict=True):
            computed_root = folded(leaf(tamper_fn(row)), proof + subroot_proof)
            yield row[0], leaf(
                row
            ), subroot, root, proof + subroot_proof, computed_root, computed_root == root


def with_proof_digests(results):
    return [(*row[:4], sha(*map("".join, row[4])), *row[5:]) for row in results]
