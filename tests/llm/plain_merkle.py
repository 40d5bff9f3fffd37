"""In-memory reference implementation of the Merkle manifest in plain Python."""

from hashlib import sha256


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes, fanout):
    """Return the Merkle root and each leaf's inclusion proof as (left, right) sibling hashes."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for proof, position in zip(proofs, positions, strict=True):
            group, offset = groups[position // fanout], position % fanout
            proof.append(("".join(group[:offset]), "".join(group[offset + 1 :])))
        nodes, positions = [digest(*group) for group in groups], [
            position // fanout for position in positions
        ]
    return nodes[0], proofs


def fold(node, proof):
    for left, right in proof:
        node = digest(left, node, right)
    return node


def manifest(rows, fanout=16):
    """Return the root and (row, subroot, proof) per row. Rows must start with an ID and a source."""
    sources = sorted(
        {row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode())
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, leaf(row)))
    rows_by_source = [
        [row for row in sorted_rows if row[1] == source] for source in sources
    ]
    subtrees = [
        tree(list(map(leaf, source_rows)), fanout) for source_rows in rows_by_source
    ]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], fanout)
    return root, [
        (row, subroot, proof + subroot_proof)
        for source_rows, (subroot, proofs), subroot_proof in zip(
            rows_by_source, subtrees, subroot_proofs, strict=True
        )
        for row, proof in zip(source_rows, proofs, strict=True)
    ]
