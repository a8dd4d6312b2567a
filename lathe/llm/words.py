"""Vectorised word hashing over Arrow text columns.

Words are maximal runs of bytes other than ASCII white space (or, on request, of
letters, digits and non-ASCII characters only), with A-Z folded to lower case.
All functions work on whole texts; long batches are walked in segments so that
temporary arrays stay small.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SEGMENT = 1 << 20
#: Which bytes belong to words: all but white space, or letters and digits only.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_ASCII_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
#: Maps bytes A-Z to a-z and leaves the others.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _fold_table() -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return values[LOWER]


_BYTE_VALUE = _fold_table()
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse modulo 2**64, at least n of each."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, _SEGMENT + 1)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 2 ** 64)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers[:] = tables
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets (n + 1) and UTF-8 bytes of a text column; null counts as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.uint8)
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] else np.zeros(0, dtype=np.uint8)
    return offsets - offsets[0], data[offsets[0]:offsets[-1]]


def _cut(is_word: np.ndarray, begin: int, offsets: np.ndarray) -> int:
    """The end of a segment from ``begin`` that splits no word, near _SEGMENT bytes on."""
    n = len(is_word)
    end = begin + _SEGMENT
    if end >= n:
        return n
    gaps = np.flatnonzero(~is_word[begin:end])
    edge = int(offsets[np.searchsorted(offsets, end, side="right") - 1])
    best = max(edge, begin + int(gaps[-1]) + 1 if len(gaps) else 0)
    if best > begin:
        return best
    after = np.flatnonzero(~is_word[end:])
    following = int(offsets[np.searchsorted(offsets, end, side="left")])
    return min(following, end + int(after[0]) if len(after) else n)


def word_hashes(column: pa.Array, letters: np.ndarray = SPACED, stem: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of every text, and each text's range in them:
    text i owns ``hashes[bounds[i]:bounds[i + 1]]``, in text order. With ``stem``,
    only the first ``stem`` bytes of each word count."""
    hashes, _, bounds = located_words(column, letters, stem)
    return hashes, bounds


def located_words(column: pa.Array, letters: np.ndarray = SPACED, stem: int = 0,
                  marks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``word_hashes``, with the byte at which each word starts in the joined
    texts as the second result. A byte of ``marks`` after a letter A-Z starts a new
    word."""
    offsets, data = text_buffers(column)
    hashes, starts_all, begin = [], [], 0
    is_word = letters[data]
    values = np.where(letters, _BYTE_VALUE, np.uint64(0))
    while begin < len(data):
        end = _cut(is_word, begin, offsets)
        part = is_word[begin:end]
        first = part.copy()
        first[1:] &= ~part[:-1]
        if marks is not None:
            first[1:] |= marks[data[begin + 1:end]] & _ASCII_LETTER[data[begin:end - 1]]
        inside = offsets[np.searchsorted(offsets, begin):np.searchsorted(offsets, end)] - begin
        first[inside] = part[inside]
        starts = np.flatnonzero(first)
        if len(starts):
            up, down = _power_tables(end - begin + 1)
            terms = values[data[begin:end]] * up[:end - begin]
            if stem:
                stops = starts + np.minimum(np.add.reduceat(part, starts, dtype=np.int64), stem)
                sums = np.add.reduceat(np.append(terms, np.uint64(0)), np.stack([starts, stops], 1).ravel())[::2]
            else:
                sums = np.add.reduceat(terms, starts)
            hashes.append(mix(sums * down[starts]))
            starts_all.append(starts + begin)
        begin = end
    if not hashes:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(len(offsets), dtype=np.int64)
    places = np.concatenate(starts_all)
    return np.concatenate(hashes), places, np.searchsorted(places, offsets)


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``size`` consecutive words as sorted 64-bit
    hashes. A text with fewer words has its whole word sequence as its one
    shingle; a text without words has none."""
    words, bounds = word_hashes(column)
    n = len(words)
    rolled = words.copy()
    for k in range(1, size):
        rolled[:n - k] = mix(rolled[:n - k] * np.uint64(0x9FB21C651E98DF25) + words[k:])
    out = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= size:
            out.append(np.unique(rolled[a:b - size + 1]))
        elif b > a:
            value = np.uint64(b - a)
            for w in words[a:b]:
                value = mix(np.array([value]) * np.uint64(0x9FB21C651E98DF25) + w)[0]
            out.append(np.array([value], dtype=np.uint64))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out


def slices(batch: pa.RecordBatch, text: str, limit: int = 2 << 20):
    """``batch`` in consecutive slices of about ``limit`` bytes of text at most, a
    longer text alone, to bound a task's temporary memory."""
    offsets, _ = text_buffers(batch.column(text))
    begin = 0
    while begin < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[begin] + limit, side="right")) - 1
        end = min(max(end, begin + 1), batch.num_rows)
        yield batch.slice(begin, end - begin)
        begin = end
    pa.default_memory_pool().release_unused()
