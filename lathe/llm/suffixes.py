"""Two-stage suffix sorting, to find the stretches of a text that come again in it."""

from __future__ import annotations

import numpy as np


def _eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every place but the last seven, as one number each."""
    key = text.astype(np.uint64)
    for width in (1, 2, 4):
        key = (key[:-width] << np.uint64(8 * width)) | key[width:]
    return key


def _sort_directly(places: np.ndarray, key: np.ndarray, depth: int) -> np.ndarray:
    """``places`` by the ``depth`` bytes from each, eight at a time; only places still
    tied, and of them only groups that differ in the next eight bytes, are sorted again."""
    first = key[places]
    order = np.argsort(first, kind="stable")
    places, first = places[order], first[order]
    starts = np.concatenate([[True], first[1:] != first[:-1]])
    tied = np.arange(len(places))
    for at in range(8, depth, 8):
        opens = starts[tied]
        tied = tied[~(opens & np.append(opens[1:], True))]
        if not len(tied):
            break
        group, following = np.cumsum(starts[tied]), key[places[tied] + at]
        differ = (following[1:] != following[:-1]) & (group[1:] == group[:-1])
        unsorted = np.zeros(group[-1] + 1, dtype=bool)
        unsorted[group[1:][differ]] = True
        some = unsorted[group]
        if some.any():
            group, following, among = group[some], following[some], tied[some]
            order = np.lexsort((following, group))
            places[among] = places[among][order]
            following = following[order]
            starts[among[1:]] |= following[1:] != following[:-1]
    return places


def sort_suffixes(text: np.ndarray, wanted: np.ndarray, depth: int, key: np.ndarray) -> np.ndarray:
    """The places ``wanted`` in the order of their suffixes' first ``depth`` bytes.

    Only suffixes smaller than their successors are compared. Every other suffix is
    its first byte and a suffix already placed: one scan over the buckets of first
    bytes, in order, puts it where it belongs."""
    ends = np.flatnonzero(text[1:] != text[:-1])
    smaller = np.zeros(len(text), dtype=bool)
    smaller[:ends[-1] + 1] = np.repeat(text[ends + 1] > text[ends], np.diff(ends, prepend=-1))
    small = np.flatnonzero(smaller)
    edges = np.zeros(len(text) + 1, dtype=np.int32)
    edges[wanted] = 1
    np.subtract.at(edges, small[np.searchsorted(small, wanted)] + 1, 1)
    needed = np.cumsum(edges)[:-1] > 0
    induced = needed & ~smaller

    direct = _sort_directly(np.flatnonzero(needed & smaller), key, depth)
    buckets = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    order: list[np.ndarray] = []

    def place_predecessors(places: np.ndarray) -> None:
        order.append(places)
        before = places - 1
        before = before[induced[before]]
        letters = text[before]
        by_letter = np.argsort(letters, kind="stable")
        counts = np.bincount(letters, minlength=256)
        stops = np.cumsum(counts)
        for letter in np.flatnonzero(counts):
            waiting[letter].append(before[by_letter[stops[letter] - counts[letter]:stops[letter]]])

    for letter in range(256):
        while waiting[letter]:
            place_predecessors(waiting[letter].pop(0))
        if buckets[letter + 1] > buckets[letter]:
            place_predecessors(direct[buckets[letter]:buckets[letter + 1]])
    order_all = np.concatenate(order)
    is_wanted = np.zeros(len(text), dtype=bool)
    is_wanted[wanted] = True
    return order_all[is_wanted[order_all]]


def repeated_starts(texts: list[bytes], starts: list[int], length: int) -> np.ndarray:
    """For the first ``starts[i]`` places of every text, one after the other, whether
    the ``length`` bytes (eight at least) from there come at another of these places.
    Every place has that many bytes to the end of its text. No text holds byte 255."""
    joined = b"\xff".join([b"", *texts, b"\xff" * (length + 8)])
    text = np.frombuffer(joined, dtype=np.uint8) + np.uint8(1)
    begins = np.cumsum([1, *(len(t) + 1 for t in texts[:-1])])
    counts = np.asarray(starts)
    first = np.cumsum(counts) - counts
    wanted = np.repeat(begins - first, counts) + np.arange(counts.sum())
    text[-length - 7:] = 255
    key = _eight_bytes(text)
    order = sort_suffixes(text, wanted, length, key)
    same = np.arange(len(order) - 1)
    for at in [*range(0, length - 8, 8), length - 8]:
        same = same[key[order[same] + at] == key[order[same + 1] + at]]
    found = np.zeros(len(text), dtype=bool)
    found[order[same]] = found[order[same + 1]] = True
    return found[wanted]
