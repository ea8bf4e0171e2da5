"""Zero-suppressed decision diagrams with counts at their leaves, reordered by swapping adjacent levels.

A path from the root assigns each variable in order, and ends at the counts of the rows with exactly that
assignment. Identical subdiagrams are shared, and a node is omitted if its variable is not set in any row
below it. See Minato, "Zero-suppressed BDDs for set manipulation", 1993, and Rudell, "Dynamic
variable ordering for ordered binary decision diagrams", 1993.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from operator import add
from weakref import WeakValueDictionary

Counts = tuple[int, ...]


@dataclass(eq=False)
class Node:
    """A leaf, or a decision node that tests `variable`. In both cases `counts` aggregates all rows below it."""

    counts: Counts
    variable: int | None = None
    clear: Node | None = None
    set: Node | None = None


class CountDiagram:
    def __init__(self, counts_by_mask: Mapping[int, Counts], n_variables: int):
        """Build a diagram from the counts of at least one bitmask. Variable `v` is bit `v`; `order` starts ascending."""
        self.order = list(range(n_variables))
        # One unique table per variable, keyed by children. Weak references let unused nodes be garbage collected.
        self._nodes = [WeakValueDictionary() for _ in self.order]
        self._none = Node((0,) * len(next(iter(counts_by_mask.values()))))
        leaves = {self._none.counts: self._none}
        level = {
            mask: leaves.setdefault(counts, Node(counts))
            for mask, counts in counts_by_mask.items()
        }
        for variable in reversed(self.order):
            bit = 1 << variable
            level = {
                prefix: self._node(
                    variable,
                    level.get(prefix, self._none),
                    level.get(prefix | bit, self._none),
                )
                for prefix in {mask % bit for mask in level}
            }
        self.root = level[0]

    def swap(self, level: int) -> None:
        """Swap the variables at `level` and `level + 1`. Only nodes at these two levels are modified."""
        upper, lower = self.order[level : level + 2]
        for children, node in list(self._nodes[upper].items()):
            if any(child.variable == lower for child in children):
                del self._nodes[upper][children]
                cofactors = zip(
                    *(self._branches(child, lower) for child in children), strict=True
                )
                node.variable, (node.clear, node.set) = lower, (
                    self._node(upper, *pair) for pair in cofactors
                )
                self._nodes[lower][node.clear, node.set] = node
        self.order[level : level + 2] = lower, upper

    def all_clear_path(self) -> list[tuple[int, Counts, Counts]]:
        """Follow the all-zero path and return `(variable, set-branch counts, clear-branch counts)` for each level."""
        node, steps = self.root, []
        for variable in self.order:
            node, set_branch = self._branches(node, variable)
            steps.append((variable, set_branch.counts, node.counts))
        return steps

    def every_order(self) -> Iterator[CountDiagram]:
        """Yield this diagram once per variable permutation, reordering it in place by one adjacent swap each time."""
        yield self
        for level in permutation_swaps(len(self.order)):
            self.swap(level)
            yield self

    def _branches(self, node: Node, variable: int) -> tuple[Node, Node]:
        return (
            (node.clear, node.set) if node.variable == variable else (node, self._none)
        )

    def _node(self, variable: int, if_clear: Node, if_set: Node) -> Node:
        if if_set is self._none:
            return if_clear
        node = Node(
            tuple(map(add, if_clear.counts, if_set.counts)), variable, if_clear, if_set
        )
        return self._nodes[variable].setdefault((if_clear, if_set), node)


def permutation_swaps(n: int) -> list[int]:
    """Return the adjacent swap positions that generate all permutations of `n` items (Steinhaus-Johnson-Trotter)."""
    if n < 2:
        return []
    left_swaps = list(reversed(range(n - 1)))
    right_swaps = list(range(n - 1))
    swaps = list(left_swaps)
    for i, swap in enumerate(permutation_swaps(n - 1)):
        swaps += [swap, *left_swaps] if i % 2 else [swap + 1, *right_swaps]
    return swaps
