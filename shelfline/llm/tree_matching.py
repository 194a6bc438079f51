"""Optimally align two page trees with a non-recursive implementation of simple tree matching (Yang, 1991).

Equivalent subtrees in the common prefix or suffix of two sibling lists are anchors: some optimal alignment pairs them.
Text that appears in only one page can never match, so it is ignored when comparing subtrees, and pages that share a
template consist mostly of anchors. The remaining siblings are aligned by dynamic programming, vectorized so that each
left node is scored against an entire level of the right subtrees at once.
"""

import zlib
from collections.abc import Iterator, Sequence

import numpy as np

from shelfline.llm.page_tree import Node

NodePairs = list[tuple[Node, Node]]

# Score offset between consecutive sibling lists. It exceeds any score, so one cumulative maximum covers all lists.
_LIST_STEP = 1 << 32


def align_trees(left_root: Node, right_root: Node) -> tuple[int, NodePairs]:
    """Return the score and node pairs of the optimal top-down, order-preserving alignment of two trees.

    The roots must have equal labels, and only nodes with equal labels are paired. A pair scores 1, or 2 if both nodes
    have the same text.
    """
    class_ids, pairs, stack = (
        _subtree_class_ids(left_root, right_root),
        [],
        [(left_root, right_root)],
    )
    while stack:
        left, right = stack.pop()
        pairs.append((left, right))
        if class_ids[left] == class_ids[right]:
            stack += zip(left.children, right.children)
        elif shared_labels := {child.label for child in left.children} & {
            child.label for child in right.children
        }:
            left_nodes, right_nodes = (
                [child for child in node.children if child.label in shared_labels]
                for node in (left, right)
            )
            # Strip anchors from the prefix on the first pass and, after reversing again, from the suffix.
            for _ in range(2):
                left_nodes.reverse()
                right_nodes.reverse()
                while (
                    left_nodes
                    and right_nodes
                    and class_ids[left_nodes[-1]] == class_ids[right_nodes[-1]]
                ):
                    stack.append((left_nodes.pop(), right_nodes.pop()))
            left_labels = [child.label for child in left_nodes]
            if left_labels == [child.label for child in right_nodes] and len(
                set(left_labels)
            ) == len(left_labels):
                stack += zip(left_nodes, right_nodes)
            elif left_nodes and right_nodes:
                pairs += _match_forests(left_nodes, right_nodes)
    return (
        sum(
            1 + (left_node.digest == right_node.digest != 0)
            for left_node, right_node in pairs
        ),
        pairs,
    )


def _subtree_class_ids(left_root: Node, right_root: Node) -> dict[Node, int]:
    """Map each node to its subtree's equivalence class ID, ignoring text that appears in only one of the two trees."""
    left_nodes = left_root.walk()
    right_nodes = right_root.walk()
    shared_digests = {node.digest for node in left_nodes} & {
        node.digest for node in right_nodes
    }
    id_by_signature, class_ids = {}, {}
    for node in reversed(left_nodes + right_nodes):
        signature = (
            node.label,
            node.digest if node.digest in shared_digests else 0,
            *map(class_ids.get, node.children),
        )
        class_ids[node] = id_by_signature.setdefault(signature, len(id_by_signature))
    return class_ids


class _Level:
    """The concatenated sibling lists of a level, each preceded by a sentinel column. `last` is each list's last column."""

    def __init__(self, sibling_lists: Sequence[Sequence[Node]]):
        sentinel = Node("")
        self.nodes = [
            node for siblings in sibling_lists for node in (sentinel, *siblings)
        ]
        sizes = np.array([len(siblings) + 1 for siblings in sibling_lists])
        self.last = sizes.cumsum() - 1
        self.start = np.repeat(np.arange(len(sibling_lists)) * _LIST_STEP, sizes)
        self.codes: dict[str, int] = {}
        self.labels = np.array(
            [self.codes.setdefault(node.label, len(self.codes)) for node in self.nodes]
        )
        self.digests = np.array([node.digest for node in self.nodes])

    def extend(
        self, row: np.ndarray, node: Node, child_scores: np.ndarray | int
    ) -> bytes:
        """Advance the DP `row` in place by one left sibling, `node`, and return compressed traceback flags.

        `row` holds the best score of the left siblings so far against each prefix of each list. `child_scores` holds
        the score of the node's children against each column's children. The flags mark the columns whose score
        improved, and those whose score differs from the previous column's.
        """
        same_text = self.digests == node.digest if node.digest else 0
        match_scores = (self.labels == self.codes[node.label]) * (
            1 + same_text + child_scores
        )
        new_scores = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + match_scores[1:])
        )
        flags = np.zeros((2, len(row)), bool)
        flags[0, 1:], row[1:] = new_scores != row[1:], new_scores
        flags[1, 1:] = row[1:] != row[:-1]
        return zlib.compress(np.packbits(flags).tobytes(), 1)


def _match_forests(
    left_nodes: list[Node], right_nodes: list[Node]
) -> Iterator[tuple[Node, Node]]:
    levels = [_Level([right_nodes])]
    while any(node.children for node in levels[-1].nodes):
        levels.append(_Level([node.children for node in levels[-1].nodes]))

    traceback_flags = {}
    path = [(None, iter(left_nodes), levels[0].start.copy())]
    while path:
        (parent, siblings, row), level = path[-1], levels[len(path) - 1]
        if (
            node := next(
                (sibling for sibling in siblings if sibling.label in level.codes), None
            )
        ) is None:
            path.pop()
            if parent:
                traceback_flags[parent] = levels[len(path) - 1].extend(
                    path[-1][2], parent, row[level.last] % _LIST_STEP
                )
        elif node.children and len(path) < len(levels):
            path.append((node, iter(node.children), levels[len(path)].start.copy()))
        else:
            traceback_flags[node] = level.extend(row, node, 0)

    stack = [(left_nodes, 0, len(right_nodes))]
    while stack:
        siblings, depth, column = stack.pop()
        for node in filter(traceback_flags.__contains__, reversed(siblings)):
            packed = np.frombuffer(zlib.decompress(traceback_flags[node]), np.uint8)
            improved, score_steps = np.unpackbits(
                packed, count=2 * len(levels[depth].nodes)
            ).reshape(2, -1)
            if improved[column]:
                column = score_steps.tobytes().rindex(1, 0, column + 1)
                yield node, levels[depth].nodes[column]
                if depth + 1 < len(levels):
                    stack.append(
                        (node.children, depth + 1, levels[depth + 1].last[column])
                    )
                column -= 1
