"""Merging sorted runs of byte strings without comparing known prefixes again.

A loser tree finds the smallest of k heads with log k comparisons.  Each head
and each stored loser also carries how many leading bytes it shares with the
string given out last.  The one that shares more is the smaller, and only if
both share equally much are bytes compared, from there on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator


def common_prefix(a: bytes, b: bytes, start: int = 0) -> int:
    """How many leading bytes are equal, given that the first ``start`` are."""
    most = min(len(a), len(b))
    while start + 32 <= most and a[start:start + 32] == b[start:start + 32]:
        start += 32
    while start < most and a[start] == b[start]:
        start += 1
    return start


def front_code(keys: list[bytes]) -> tuple[list[int], bytes, list[int]]:
    """Shared prefix lengths, all remaining bytes, and their lengths, of a sorted run."""
    shared, rest, last = [], [], b""
    for key in keys:
        n = common_prefix(last, key)
        shared.append(n)
        rest.append(key[n:])
        last = key
    return shared, b"".join(rest), [len(r) for r in rest]


def front_decode(shared: Iterable[int], rest: bytes, lengths: Iterable[int]) -> Iterator[tuple[bytes, int]]:
    """The run's strings, each with the length of the prefix shared with the one before."""
    key, at = b"", 0
    for n, size in zip(shared, lengths):
        key = key[:n] + rest[at:at + size]
        at += size
        yield key, n


def merge_runs(runs: list[Iterable[tuple[bytes, int, object]]]) -> Iterator[tuple[bytes, int, object]]:
    """Merge sorted runs of (string, prefix shared with the one before, value).

    Gives the same triples in order, the prefix now being that shared with the
    string given out before.  Equal strings come in the order of their runs.
    """
    sources = [iter(r) for r in runs]
    if not sources:
        return
    width = 1 << (len(sources) - 1).bit_length()
    heads: list[tuple[bytes, int, object] | None] = [next(s, None) for s in sources] + [None] * (width - len(sources))

    def play(a: tuple[int, int], b: tuple[int, int]) -> tuple[tuple[int, int], tuple[int, int]]:
        """Winner and loser of two (run, shared prefix); the loser's prefix is then that shared with the winner."""
        (i, m), (j, n) = a, b
        if heads[i] is None or heads[j] is None:
            return (b, a) if heads[i] is None else (a, b)
        if m != n:
            return (a, b) if m > n else (b, a)
        x, y = heads[i][0], heads[j][0]
        shared = common_prefix(x, y, m)
        if shared == len(x) == len(y):
            first = i < j
        else:
            first = shared == len(x) or (shared < len(y) and x[shared] < y[shared])
        return (a, (j, shared)) if first else (b, (i, shared))

    losers: list[tuple[int, int]] = [(0, 0)] * width
    level = [(i, 0) for i in range(width)]
    while len(level) > 1:
        ahead = []
        for k in range(0, len(level), 2):
            winner, loser = play(level[k], level[k + 1])
            losers[(len(level) + k) // 2] = loser
            ahead.append(winner)
        level = ahead
    winner = level[0]
    while (head := heads[winner[0]]) is not None:
        yield head[0], winner[1], head[2]
        run = winner[0]
        heads[run] = next(sources[run], None)
        winner = (run, heads[run][1] if heads[run] else 0)
        node = (run + width) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
