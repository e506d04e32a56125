"""Build a partial prefix trie from a range of sorted paths using union-find.

Adjacent paths are connected by an edge whose depth is their common prefix length. Edges are processed deepest first,
and each merges two components under a branching node at that depth. A component that touches neither range boundary
is a complete subtree: its nodes are emitted and it is collapsed to its aggregates. The remaining open nodes lie on the
first and last paths, and are merged with the next range's open nodes by the same procedure.
"""

import hashlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

# A path contains one digest of this size per conversation turn.
DIGEST_BYTES = 16
# Branch fields that are retained after their task ends.
AGGREGATE_FIELDS = (
    "depth",
    "conv_id",
    "n_convs",
    "n_ends",
    "n_children",
    "n_leaves",
    "saved_tokens",
)
_NO_MEMBER_SENTINEL = 2**63 - 1


@dataclass(slots=True)
class Branch:
    """The trie node at ``depth`` on ``path``, with aggregates over its finalized subtrees and the paths ending at it."""

    path: bytes
    sizes: Sequence[int]
    depth: int
    conv_id: int = _NO_MEMBER_SENTINEL
    n_convs: int = 0
    n_ends: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    # Whether children may have been emitted before this node's minimum conv_id was known.
    was_open: bool = False
    children: list[dict] = field(default_factory=list)

    def common_depth(self, other: "Branch") -> int:
        limit = min(self.depth, other.depth)
        return next(
            (
                depth
                for depth in range(limit)
                if self.digest(depth) != other.digest(depth)
            ),
            limit,
        )

    def digest(self, turn: int) -> bytes:
        return self.path[turn * DIGEST_BYTES : (turn + 1) * DIGEST_BYTES]

    def absorb(self, other: "Branch") -> None:
        """Merge another partial aggregate of the same node into this one."""
        self.conv_id = min(self.conv_id, other.conv_id)
        self.n_convs += other.n_convs
        self.n_ends += other.n_ends
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved_tokens += other.saved_tokens
        self.was_open |= other.was_open
        self.children += other.children


def node_id(path: bytes) -> bytes:
    """Return the ID of the node at the end of ``path``. The ID is deterministic across tasks."""
    return hashlib.blake2b(path, digest_size=DIGEST_BYTES).digest()


class Forest:
    """Incremental trie builder that consumes batches of branches in path order and retains only the open ones.

    ``borders`` lists the open branches: bottom-up along the range's first path, then top-down along its last path.
    """

    def __init__(self):
        self.borders: tuple[list[Branch], list[Branch]] = [], []
        self._finished: list[dict] = []

    def extend(self, branches: Iterable[Branch]) -> list[dict]:
        """Add the next branches in the range and return the newly finalized nodes."""
        left_border, right_border = [], []
        root = self._unite(
            [*self.borders[0], *self.borders[1], *branches], left_border, right_border
        )
        self.borders = tuple(
            [branch for branch in border if branch.n_convs]
            for border in ([*left_border, root], right_border[::-1])
        )
        for branch in (*self.borders[0], *self.borders[1]):
            branch.was_open, branch.children = True, []
        finished, self._finished = self._finished, []
        return finished

    def close(self) -> list[dict]:
        """Finalize and return the open nodes and the root. The range must cover the whole table."""
        root = self._unite([*self.borders[0], *self.borders[1]], None, None)
        if root.n_convs:
            self._finish(root, 0)
        finished, self._finished, self.borders = self._finished, [], ([], [])
        return finished

    def _unite(
        self,
        subtrees: list[Branch],
        left_border: list[Branch] | None,
        right_border: list[Branch] | None,
    ) -> Branch:
        """Merge all adjacent subtrees. Each component's first member represents it and indexes its root in ``subtrees``."""
        parents = list(range(len(subtrees)))

        def find(index: int) -> int:
            while parents[index] != index:
                parents[index] = parents[parents[index]]
                index = parents[index]
            return index

        depths = [a.common_depth(b) for a, b in pairwise(subtrees)]
        for edge in sorted(range(len(depths)), key=depths.__getitem__, reverse=True):
            left, right = find(edge), find(edge + 1)
            ancestor = self._ancestor(
                subtrees[left], depths[edge], left_border if left == 0 else None
            )
            ancestor.absorb(
                self._ancestor(
                    subtrees[right],
                    depths[edge],
                    right_border if right == find(len(depths)) else None,
                )
            )
            parents[right], subtrees[left] = left, ancestor
        return subtrees[0] if subtrees else Branch(b"", (), 0)

    def _ancestor(
        self, subtree: Branch, depth: int, border: list[Branch] | None
    ) -> Branch:
        """Return the ancestor at ``depth``. A deeper ``subtree`` stays open on ``border`` if given, or is finalized."""
        if subtree.depth == depth:
            return subtree
        ancestor = Branch(subtree.path, subtree.sizes, depth)
        if border is not None:
            border.append(subtree)
            return ancestor
        child = self._finish(subtree, depth + 1)
        ancestor.conv_id, ancestor.n_convs, ancestor.n_children = (
            subtree.conv_id,
            subtree.n_convs,
            1,
        )
        ancestor.n_leaves, ancestor.saved_tokens, ancestor.children = (
            child["n_leaves"],
            child["saved_tokens"],
            [child],
        )
        return ancestor

    def _finish(self, branch: Branch, min_depth: int) -> dict:
        """Emit the branch's node and its single-child ancestors up to ``min_depth``, and return the last node emitted."""
        for child in branch.children:
            child["parent_conv_id"] = branch.conv_id
        node_ids = _compute_node_ids(branch, max(min_depth - 1, 0))
        saved_tokens = branch.saved_tokens
        for depth in range(branch.depth, min_depth - 1, -1):
            is_branch_node = depth == branch.depth
            saved_tokens += (
                (branch.n_convs - 1) * branch.sizes[depth - 1] if depth else 0
            )
            node = {
                "node_id": node_ids[depth],
                "parent_id": node_ids.get(depth - 1),
                "conv_id": branch.conv_id,
                "depth": depth,
                "parent_conv_id": branch.conv_id if depth > min_depth else None,
                "n_convs": branch.n_convs,
                "n_ends": branch.n_ends if is_branch_node else 0,
                "n_children": branch.n_children if is_branch_node else 1,
                "n_leaves": max(branch.n_leaves, 1),
                "saved_tokens": saved_tokens,
                "was_open": is_branch_node and branch.was_open,
            }
            self._finished.append(node)
        return self._finished[-1]


def _compute_node_ids(branch: Branch, min_depth: int) -> dict[int, bytes]:
    """Return :func:`node_id` for each depth from ``min_depth`` to the branch, in a single pass over its path."""
    hasher = hashlib.blake2b(
        branch.path[: min_depth * DIGEST_BYTES], digest_size=DIGEST_BYTES
    )
    node_ids = {min_depth: hasher.digest()}
    for turn in range(min_depth, branch.depth):
        hasher.update(branch.digest(turn))
        node_ids[turn + 1] = hasher.digest()
    return node_ids
