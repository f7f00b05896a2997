"""A ternary search tree over sequences of integers, in which every node stands for a prefix."""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence


class TernaryTree:
    """Each node has a key and links to nodes with lower and higher keys at the same place of a sequence,
    and down to the next place. Node 0 is the empty prefix; a link to 0 leads nowhere."""

    def __init__(self) -> None:
        self.key, self.low, self.high, self.down = [-1], [0], [0], [0]
        self.parent, self.depth = [0], [0]

    @classmethod
    def of(cls, sequences: Sequence[Sequence[int]]) -> tuple[TernaryTree, list[int]]:
        """The tree of distinct ``sequences`` in ascending order, and the node of each.

        The middle one goes in first, then the middles of both halves, and so on, which keeps the keys
        of one place balanced.
        """
        tree, nodes = cls(), [0] * len(sequences)
        spans = deque([(0, len(sequences))])
        while spans:
            start, end = spans.popleft()
            if start < end:
                middle = (start + end) // 2
                nodes[middle] = tree.insert(sequences[middle])
                spans += [(start, middle), (middle + 1, end)]
        return tree, nodes

    def _add(self, key: int, parent: int) -> int:
        for column, value in ((self.key, key), (self.low, 0), (self.high, 0), (self.down, 0), (self.parent, parent),
                              (self.depth, self.depth[parent] + 1)):
            column.append(value)
        return len(self.key) - 1

    def insert(self, sequence: Sequence[int]) -> int:
        """The node of ``sequence``, made with all that lead to it as far as they are missing."""
        at = 0
        for key in sequence:
            links, place = self.down, at
            node = links[place]
            while node and self.key[node] != key:
                links, place = (self.low if key < self.key[node] else self.high), node
                node = links[place]
            if not node:
                node = links[place] = self._add(key, at)
            at = node
        return at

    def walk(self) -> list[int]:
        """All nodes, each after its parent."""
        order, waiting = [0], [self.down[0]]
        while waiting:
            node = waiting.pop()
            if node:
                order.append(node)
                waiting += [self.low[node], self.high[node], self.down[node]]
        return order
