"""Merge many sorted runs with one comparison per level of a tournament tree."""

from __future__ import annotations

from collections.abc import Iterable, Iterator


def merge_runs(runs: list[Iterable], key) -> Iterator:
    """All items of the sorted ``runs`` in order of ``key``; ties go to the earlier run.

    Each inner node of the tree keeps the loser of its match, so that after an item is taken only
    the matches on the path from its run to the root are played again.
    """
    sources = [iter(run) for run in runs]
    n = len(sources)
    if not n:
        return

    def pull(i: int) -> tuple:
        item = next(sources[i], None)
        return (1, None, i, None) if item is None else (0, key(item), i, item)

    def beats(a: tuple, b: tuple) -> bool:
        return a[0] < b[0] or (a[0] == b[0] and (a[0] == 1 or (a[1], a[2]) < (b[1], b[2])))

    tree: list[tuple | None] = [None] * n  # tree[0] is the winner, the others are losers
    for i in range(n):
        now, at = pull(i), (i + n) // 2
        while at and tree[at] is not None:
            if beats(tree[at], now):
                tree[at], now = now, tree[at]
            at //= 2
        tree[at] = now
    while (best := tree[0])[0] == 0:
        yield best[3]
        now, at = pull(best[2]), (best[2] + n) // 2
        while at:
            if beats(tree[at], now):
                tree[at], now = now, tree[at]
            at //= 2
        tree[0] = now
