"""Merging sorted runs of suffixes without comparing a known prefix twice.

A run is sorted and front-coded: each suffix is stored as the length of the
prefix it shares with the one before, and the rest. Runs meet in a tournament
of losers. Every loser remembers how long a prefix it shares with the suffix
that beat it, so two candidates are told apart by those lengths alone, or by
the first byte after them.
"""

from __future__ import annotations

import numpy as np


def front_code(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(shared, rest) of sorted keys, a matrix with a row of bytes for each:
    the prefix length shared with the row above, and all bytes beyond it."""
    shared = np.zeros(len(keys), dtype=np.uint8)
    if len(keys) > 1:
        differs = keys[1:] != keys[:-1]
        shared[1:] = np.where(differs.any(axis=1), differs.argmax(axis=1), keys.shape[1])
    return shared, keys[np.arange(keys.shape[1]) >= shared[:, None]]


def front_decode(shared: np.ndarray, rest: np.ndarray, width: int) -> np.ndarray:
    """The keys of a front-coded run."""
    own = np.arange(width) >= shared[:, None]
    keys = np.zeros((len(shared), width), dtype=np.uint8)
    keys[own] = rest
    rows = np.arange(len(shared))
    for column in range(width):         # a shared byte stands in the last row above that holds its own
        keys[:, column] = keys[np.maximum.accumulate(np.where(own[:, column], rows, 0)), column]
    return keys


def merge(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """(order, shared) of all suffixes: their places in the concatenated runs,
    sorted, and the prefix length each shares with the one before it.

    ``runs`` holds (keys, shared) pairs as ``front_decode`` and ``front_code`` give them.
    """
    runs = [(k, s) for k, s in runs if len(k)]
    if len(runs) < 2:
        return (np.arange(len(runs[0][0])), runs[0][1].astype(np.int64)) if runs else (np.zeros(0, int),) * 2
    width, count = runs[0][0].shape[1], len(runs)
    last = 1 << (8 * width)             # above every key: an exhausted run
    number = int.from_bytes
    values = [[*(number(row, "big") for row in map(bytes, keys)), last] for keys, _ in runs]
    prefixes = [[*shared.tolist(), -1] for _, shared in runs]
    place, offsets = [0] * count, np.cumsum([0, *(len(k) for k, _ in runs)]).tolist()
    key, known = [v[0] for v in values], [0] * count
    losers = [-1] * count

    def play(run: int) -> int:
        """Let a run's next suffix rise from its leaf; returns the winner of
        all, or -1 while some leaf of the path has not played."""
        node = (run + count) // 2
        mine, shared = key[run], known[run]
        while node:
            other = losers[node]
            if other < 0:
                losers[node], known[run] = run, shared
                return -1
            theirs = known[other]
            if shared == theirs:
                rival = key[other]
                common = width - ((mine ^ rival).bit_length() + 7) // 8 if shared >= 0 else -1
                if rival < mine:
                    known[run], losers[node] = common, run
                    run, mine = other, rival
                else:
                    known[other] = common
            elif shared < theirs:       # the rival agrees longer with the last suffix, so it is smaller
                known[run], losers[node] = shared, run
                run, mine, shared = other, key[other], theirs
            node //= 2
        known[run] = shared
        return run

    winner = -1
    for run in range(count):
        winner = max(winner, play(run))
    order, out = [], []
    while key[winner] != last:
        at = place[winner]
        order.append(offsets[winner] + at)
        out.append(known[winner])
        place[winner] = at = at + 1
        key[winner], known[winner] = values[winner][at], prefixes[winner][at]
        winner = play(winner)
    return np.array(order), np.array(out)
