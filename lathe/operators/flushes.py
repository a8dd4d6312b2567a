"""The flushes of count-or-timeout buffers as a graph, so that a key's time can be cut.

What a buffer does next depends only on the last flush, and a flush happens either at the
arrival of some row or when the timer of some row is due. So the possible states of a key
are two per row, besides a fresh start after a pause, and each has one successor that
follows from the arrivals within two timeouts. A block of time can thus be worked out
before it is known in which state it is entered: its result is a list of entry states
with the exit state of each, and joining the lists of a key's blocks in order gives the
entry state of every block.
"""

from __future__ import annotations

import numpy as np

FRESH, COUNT, TIMER = range(3)
NONE = -1
_NEVER = np.iinfo(np.int64).max


def full_at(n: int, max_rows: int, ids: np.ndarray | None = None) -> np.ndarray:
    """For a buffer that starts at each of ``n`` rows (or after the last), the row at which
    it is full, n if none does. With ``ids`` only different ids count."""
    if ids is None:
        return np.minimum(np.arange(n + 1) + max_rows - 1, n)
    out, held, end = np.full(n + 1, n), np.zeros(ids.max(initial=-1) + 1, dtype=np.int64), 0
    different = 0
    for start in range(n):
        while different < max_rows and end < n:
            different += held[ids[end]] == 0
            held[ids[end]] += 1
            end += 1
        if different < max_rows:
            break
        out[start] = end - 1
        held[ids[start]] -= 1
        different -= held[ids[start]] == 0
    return out


class FlushGraph:
    """States ``kind * n + row`` of keys whose ``n`` arrivals (microseconds) are laid out one
    after the other, more than a timeout apart. ``since`` is the time of a state's last
    flush, ``start`` the first row after it and ``next`` the following state."""

    def __init__(self, arrivals: np.ndarray, full: np.ndarray, timeout: int, tolerance: int):
        n = self.n = len(arrivals)
        rows = np.arange(n)
        self.fresh = np.diff(arrivals, prepend=arrivals[:1] - timeout) >= timeout
        self.since = np.concatenate([arrivals, arrivals, arrivals + timeout])
        self.start = np.concatenate([rows, rows + 1, np.searchsorted(arrivals, arrivals + timeout)])
        timer = np.searchsorted(arrivals, self.since - tolerance)
        count = full[self.start]
        padded = np.append(arrivals, _NEVER - timeout)
        by_timer = (timer < n) & (padded[timer] + timeout <= padded[count])
        after = np.where(by_timer, TIMER * n + timer, np.where(count < n, COUNT * n + count, NONE))
        paused = np.append(self.fresh, True)[timer] & (self.start == timer)
        paused[:n] = False
        self.next = np.where(paused, NONE, after)

    def exits(self, until: np.ndarray) -> np.ndarray:
        """The last state before the time ``until`` (one per state) that each state leads to,
        or NONE if a pause comes first."""
        states = np.arange(3 * self.n)
        inside = (self.next != NONE) & (self.since[self.next] < until)
        jump = np.where(inside, self.next, states)
        while True:
            further = jump[jump]
            if np.array_equal(further, jump):
                return np.where(self.next[jump] == NONE, NONE, jump)
            jump = further


def path(graph: FlushGraph, state: int, since: int, until: int) -> list[tuple[int, int, int]]:
    """First row, end and time of the flushes with ``since <= time < until`` after ``state``."""
    out = []
    while (after := int(graph.next[state])) != NONE and graph.since[after] < until:
        if graph.since[after] >= since and graph.start[after] > graph.start[state]:
            out.append((int(graph.start[state]), int(graph.start[after]), int(graph.since[after])))
        state = after
    return out
