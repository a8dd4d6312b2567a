"""Token ids of whole texts, with one tokenizer call per distinct word."""

from __future__ import annotations

import os
import sys
import types

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lathe.llm.words import located_words, mix, text_buffers

#: Token ids remembered by a worker, at most (with their words, some 60 MB), the bytes up to which words are looked
#: up by their hash, and how many new words are encoded in one call.
_REMEMBERED = 6_000_000
_SHORT = 200
_AT_ONCE = 10_000
#: Words end at blanks and line feeds, and before these marks if a letter precedes them.
_INSIDE = np.array([chr(b) not in " \n" for b in range(256)])
_MARKS = np.array([chr(b) in ".,;:!?#$%&*-_=+/|()[]{}<>\"" for b in range(256)])


class WordEncoder:
    """Encodes texts with a lower-casing tokenizer whose tokens never span white
    space, never contain it, and never join a letter with a mark after it. Such a
    tokenizer gives a text the tokens of its words one after another, so each
    distinct word is encoded once and then found by its 64-bit hash. Texts with one
    of the tokenizer's special tokens are encoded whole."""

    def __init__(self, definition: str) -> None:
        """``definition`` is the tokenizer file's content."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        # Known words by ascending hash: where their ids start, how many, and when last used.
        self._hashes = np.zeros(0, dtype=np.uint64)
        self._starts, self._counts, self._used = (np.zeros(0, dtype=np.int32) for _ in range(3))
        self._ids = np.zeros(0, dtype="<u4")
        self._calls = self._long = 0

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words and the number of each word's ids, told apart by their
        offsets in the joined words."""
        ids, counts = [], []
        for begin in range(0, len(words), _AT_ONCE):
            part = words[begin:begin + _AT_ONCE]
            found = self._tokenizer.encode(" ".join(part), add_special_tokens=False)
            ends = np.cumsum([len(w) + 1 for w in part])
            at = np.searchsorted(ends, [a for a, _ in found.offsets], side="right")
            ids.append(np.array(found.ids, dtype="<u4"))
            counts.append(np.bincount(at, minlength=len(part)))
        return np.concatenate(ids), np.concatenate(counts)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null
        text counts as empty."""
        hashes, starts, bounds = located_words(texts, _INSIDE, marks=_MARKS)
        _, data = text_buffers(texts)
        ends = np.append(starts[1:], len(data))
        # Very long words are taken as new each time, as their hashes are weaker.
        long = np.flatnonzero(ends - starts > _SHORT)
        hashes[long] = mix(np.arange(self._long, self._long + len(long), dtype=np.uint64))
        self._long += len(long)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self._hashes, distinct)
        new = np.flatnonzero(np.append(self._hashes, np.uint64(0))[at] != distinct)
        new = np.union1d(new, np.flatnonzero(at == len(self._hashes)))
        if len(new):
            raw, places = data.tobytes(), first[new]
            self._learn(distinct[new], at[new], [
                raw[a:b].rstrip(b" \n").decode() for a, b in zip(starts[places].tolist(), ends[places].tolist())])
            at = np.searchsorted(self._hashes, distinct)
        self._calls += 1
        self._used[at] = self._calls
        counts = self._counts[at][which]
        stops = np.append(0, np.cumsum(counts, dtype=np.int64))
        ids = self._ids[np.repeat(self._starts[at][which] - stops[:-1], counts) + np.arange(stops[-1])].tobytes()
        edges = (4 * stops[bounds]).tolist()
        out = [ids[a:b] for a, b in zip(edges, edges[1:])]
        for special in self._special:
            for k in np.flatnonzero(pc.match_substring(texts, special).fill_null(False)):
                whole = self._tokenizer.encode(texts[int(k)].as_py(), add_special_tokens=False)
                out[k] = np.array(whole.ids, dtype="<u4").tobytes()
        if len(self._ids) > _REMEMBERED:
            self._forget()
        return out

    def _learn(self, hashes: np.ndarray, at: np.ndarray, words: list[str]) -> None:
        """Insert words before the places ``at``."""
        ids, counts = self._words(words)
        self._starts = np.insert(self._starts, at, len(self._ids) + np.cumsum(counts) - counts)
        self._counts, self._used = np.insert(self._counts, at, counts), np.insert(self._used, at, 0)
        self._hashes, self._ids = np.insert(self._hashes, at, hashes), np.concatenate([self._ids, ids])

    def _forget(self) -> None:
        """Keep the half of the words that was used last, at most."""
        keep = self._used > np.median(self._used)
        starts, counts = self._starts[keep], self._counts[keep]
        self._starts = (np.cumsum(counts) - counts).astype(np.int32)
        self._ids = self._ids[np.repeat(starts - self._starts, counts) + np.arange(counts.sum())]
        self._hashes, self._counts, self._used = self._hashes[keep], counts, self._used[keep]


def shared_encoder(definition: str) -> WordEncoder:
    """The encoder of this Python worker, which its later tasks find again with all
    the words that it knows."""
    state = sys.modules.setdefault("lathe_worker_state", types.ModuleType("lathe_worker_state"))
    if getattr(state, "encoder_of", None) != definition:
        state.encoder, state.encoder_of = WordEncoder(definition), definition
    return state.encoder


def tokenizer_definition(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The content of the tokenizer file at ``path``, by default the file ``name`` in
    the folder that the environment variable TOKENIZER_DIR names. It is read where
    the job is submitted and travels with the job."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
