"""A prefix tree of ordered sets that finds similar sets and joins them to groups."""

from __future__ import annotations

from bisect import bisect_right

import numpy as np


class Node:
    """A run of tokens shared by all sets below.

    ``group`` is a member if all sets below are in its group, else None.
    ``rest`` is the most tokens that follow, ``least_size`` the smallest set below.
    """

    __slots__ = ("run", "members", "last", "children", "ends", "group", "rest", "least_size")

    def __init__(self, run: np.ndarray, group: int | None, rest: int, least_size: int):
        self.set_run(run)
        self.children: dict[int, Node] = {}
        self.ends: list[int] = []
        self.group, self.rest, self.least_size = group, rest, least_size

    def set_run(self, run: np.ndarray) -> None:
        self.run, self.members = run, frozenset(run.tolist())
        self.last = int(run[-1]) if len(run) else -1


class SetTrie:
    """Sets are added one by one; each is first compared with those already held.

    Two sets link when their intersection is at least ``percent`` of their
    union. ``sizes`` may exceed the number of tokens given for a set: tokens
    that occur in one set only count for its size but need not be listed.
    """

    def __init__(self, sizes: list[int], percent: int):
        self.sizes, self.percent = sizes, percent
        self.parent = list(range(len(sizes)))
        self.root = Node(np.zeros(0, dtype=np.int64), None, 0, 1 << 62)
        self.empty = True

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def possible(self, overlap: int, a: int, b: int) -> bool:
        return (100 + self.percent) * overlap >= self.percent * (a + b)

    def links(self, i: int, tokens: np.ndarray) -> list[tuple[int, int]]:
        """Link set ``i`` to one set of every group it is similar to.

        Walks the tree with the overlap of the path so far. A branch is left out
        when even all remaining tokens could not make it similar, or when all of
        it is in the group of ``i`` already.
        """
        own, order, size, found = frozenset(tokens.tolist()), tokens.tolist(), self.sizes[i], []
        stack = [(self.root, 0)]
        while stack:
            node, overlap = stack.pop()
            if node.group is not None and self.find(node.group) == self.find(i):
                continue
            overlap += len(node.members & own)
            left = len(order) - bisect_right(order, node.last)
            for j in node.ends:
                if self.possible(overlap, size, self.sizes[j]) and self.find(i) != self.find(j):
                    self.parent[self.find(i)] = self.find(j)
                    found.append((i, j))
            if node.children and self.possible(overlap + min(left, node.rest), size, node.least_size):
                stack.extend((child, overlap) for child in node.children.values())
        return found

    def add(self, i: int, tokens: np.ndarray) -> None:
        node, at = self.root, 0
        while True:
            same = node.group is not None and self.find(node.group) == self.find(i)
            node.group = i if self.empty or same else None
            self.empty = False
            node.rest = max(node.rest, len(tokens) - at)
            node.least_size = min(node.least_size, self.sizes[i])
            if at == len(tokens):
                node.ends.append(i)
                return
            child = node.children.get(int(tokens[at]))
            if child is None:
                child = node.children[int(tokens[at])] = Node(tokens[at:], i, 0, self.sizes[i])
                child.ends.append(i)
                return
            n = min(len(child.run), len(tokens) - at)
            differs = np.flatnonzero(child.run[:n] != tokens[at : at + n])
            common = int(differs[0]) if len(differs) else n
            if common < len(child.run):
                upper = Node(child.run[:common], child.group, child.rest + len(child.run) - common, child.least_size)
                child.set_run(child.run[common:])
                upper.children[int(child.run[0])] = child
                node.children[int(tokens[at])] = child = upper
            node, at = child, at + common


def similar_links(sizes: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all similar sets to the groups they form.

    Every pair of similar sets ends up in one group, and every link is between
    similar sets; links inside a group that is joined already are left out.
    Tokens are ordered by falling frequency, so that similar sets share long
    paths.
    """
    flat = np.concatenate([np.zeros(0, dtype=np.int64), *sets])
    _, place, counts = np.unique(flat, return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), dtype=np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    ends = np.cumsum([len(s) for s in sets]).tolist()
    trie, links = SetTrie(sizes, percent), []
    for i, end in enumerate(ends):
        tokens = np.sort(rank[place[end - len(sets[i]) : end]])
        links += trie.links(i, tokens)
        trie.add(i, tokens)
    return links
