"""Hiding small counts of a table with totals so that none can be worked out from what is shown.

A reader knows that totals are sums and that counts are whole numbers of 0 or more. So a hidden figure is safe if it could
change while all shown figures and all sums stay right. Take rows and columns as nodes and each hidden figure as a link between
its row and its column. Then such a change is a closed way over other hidden figures that alternates between raising and lowering;
a figure of 0 can only be raised. A closed way of one unit is enough, and if none exists, the figure has one possible value.
"""

from __future__ import annotations

import heapq

import numpy as np

SMALLEST_SHOWN = 10


class _Table:
    """Figures with their totals in the last row and column, and the hidden ones among them."""

    def __init__(self, figures: np.ndarray, hidden: np.ndarray):
        self.figures, self.hidden = figures, hidden
        self.rows, self.columns = figures.shape

    def moves(self, r: int, c: int) -> list[tuple[int, int]]:
        """Ways over the figure at (r, c): from its row to its column, from its column to its row, or both."""
        up, down = (r, self.rows + c), (self.rows + c, r)
        if (r == self.rows - 1) != (c == self.columns - 1):
            up, down = down, up
        return [up, down] if self.figures[r, c] else [up]

    def links(self) -> list[int]:
        """For each node, the nodes that one hidden figure leads to, as bits."""
        out = [0] * (self.rows + self.columns)
        for r, c in np.argwhere(self.hidden).tolist():
            for a, b in self.moves(r, c):
                out[a] |= 1 << b
        return out

    def is_safe(self, r: int, c: int, out: list[int]) -> bool:
        """Whether another value is possible for the hidden figure at (r, c)."""
        for goal, start in self.moves(r, c):
            own = out[start]
            out[start] &= ~(1 << goal)
            seen = fresh = 1 << start
            while fresh and not seen >> goal & 1:
                node = (fresh & -fresh).bit_length() - 1
                fresh &= fresh - 1
                fresh |= out[node] & ~seen
                seen |= out[node]
            out[start] = own
            if seen >> goal & 1:
                return True
        return False

    def all_safe(self) -> bool:
        out = self.links()
        return all(self.is_safe(r, c, out) for r, c in np.argwhere(self.hidden).tolist())

    def cheapest_way(self, r: int, c: int) -> list[tuple[int, int]]:
        """Figures to hide so that the one at (r, c) is safe: those with the smallest sum."""
        ways: dict[int, list] = {}
        for i in range(self.rows):
            for j in range(self.columns):
                if (i, j) != (r, c):
                    cost = 0 if self.hidden[i, j] else int(self.figures[i, j]) + 1
                    for a, b in self.moves(i, j):
                        ways.setdefault(a, []).append((b, cost, (i, j)))
        best = None
        for goal, start in self.moves(r, c):
            queue, done = [(0, start, ())], set()
            while queue:
                cost, node, path = heapq.heappop(queue)
                if node == goal:
                    best = min(best or (cost, path), (cost, path))
                    break
                if node not in done:
                    done.add(node)
                    for after, more, cell in ways.get(node, []):
                        if after not in done:
                            heapq.heappush(queue, (cost + more, after, (*path, cell)))
        return list(best[1]) if best else []


def hidden_figures(figures: np.ndarray, smallest_shown: int = SMALLEST_SHOWN) -> np.ndarray:
    """Which figures of a table with totals (last row and column) to hide.

    Hidden are all from 1 to below `smallest_shown`, and as many others as it takes for none to be worked out. None of these
    others could be shown again by itself.
    """
    small = (figures > 0) & (figures < smallest_shown)
    table = _Table(figures, small.copy())
    for r, c in np.argwhere(small).tolist():
        if not table.is_safe(r, c, table.links()):
            for cell in table.cheapest_way(r, c):
                table.hidden[cell] = True
    while not table.all_safe():
        out = table.links()
        for r, c in np.argwhere(table.hidden).tolist():
            if not table.is_safe(r, c, out):
                for cell in table.cheapest_way(r, c):
                    table.hidden[cell] = True
                break
    changed = True
    while changed:
        changed = False
        further = np.argwhere(table.hidden & ~small)
        for r, c in further[np.argsort(-figures[tuple(further.T)], kind="stable")].tolist():
            table.hidden[r, c] = False
            if table.all_safe():
                changed = True
            else:
                table.hidden[r, c] = True
    return table.hidden
