"""Phrases repeated back to back, found with a dictionary of basic factors.

The dictionary names every stretch of 1, 2, 4, 8, ... words, so that equal
stretches of one length have equal names. Where a stretch comes again within its own
length, and so do the ones that start at the next words, the places form an
arithmetic progression whose step is the period of a run. A period is looked for at
one length only, the first power of two that reaches it, so no run is found twice.
Stretches that come once in a text leave the dictionary, which keeps it small on ordinary
prose.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lathe.llm.grouped import group_bounds
from lathe.llm.words import slices

_RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def split_words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a text column, and each text's range in them."""
    lists = pc.ascii_split_whitespace(column.cast(pa.string()).fill_null(""))
    words = lists.flatten()
    full = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    return words.filter(full), before[np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])]


def find_runs(words: np.ndarray, bounds: np.ndarray, shortest: int, times: int) -> np.ndarray:
    """Rows (first word, length, period) of all runs, by first word and period.
    ``words`` numbers the words of all texts, text i owning ``bounds[i]:bounds[i + 1]``;
    ``times``, 3 at least, is how often a run has to hold its period."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    end = bounds[1:][text]
    names, places, size, found = words.astype(np.int64), np.arange(len(words)), 1, [np.zeros((0, 3), np.int64)]
    while len(places):
        places = places[np.argsort(names[places], kind="stable")]
        here, after = places[:-1], places[1:]
        step = after - here
        again = (names[here] == names[after]) & (text[here] == text[after])
        proposed = again & (step <= size) & (2 * step > size)
        step_at = np.zeros(len(words) + 1, dtype=np.int64)
        step_at[here[proposed]] = step[proposed]
        firsts = group_bounds(step_at)
        periods = step_at[firsts[:-1]]
        lengths = np.diff(firsts) - 1 + size + periods
        runs = (periods > 0) & (lengths >= np.maximum(shortest, times * periods))
        found.append(np.stack([firsts[:-1][runs], lengths[runs], periods[runs]], 1))

        recurs = np.zeros(len(words), dtype=bool)
        recurs[here[again]] = recurs[after[again]] = True
        places = np.flatnonzero(recurs)
        places = places[places + 2 * size <= end[places]]
        places = places[recurs[places + size]]
        pairs = names[places] * (len(words) + 1) + names[places + size]
        names = np.zeros(len(words), dtype=np.int64)
        names[places] = np.unique(pairs, return_inverse=True)[1]
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _map_runs(shortest: int, times: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                words, bounds = split_words(batch.column("text"))
                runs = find_runs(words.dictionary_encode().indices.to_numpy(), bounds, shortest, times)
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
                np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
                once = np.cumsum(edges)[:-1] == 0
                kept = np.concatenate([[0], np.cumsum(once)])[bounds]
                of_text = np.searchsorted(runs[:, 0], bounds)
                starts = runs[:, 0] - np.repeat(bounds[:-1], np.diff(of_text))
                yield pa.RecordBatch.from_arrays([
                    batch.column("id"),
                    pa.array(np.diff(bounds)),
                    pa.ListArray.from_arrays(pa.array(of_text.astype(np.int32)), pa.StructArray.from_arrays(
                        [pa.array(starts), pa.array(runs[:, 1]), pa.array(runs[:, 2])], ["start", "length", "period"])),
                    pc.binary_join(pa.ListArray.from_arrays(pa.array(kept.astype(np.int32)), words.filter(pa.array(once))), " "),
                ], ["id", "n_words", "runs", "collapsed"])
    return run


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                  shortest: int = 6, times: int = 4) -> DataFrame:
    """One row per document: its id, ``n_words``, ``runs`` and ``collapsed``.

    A run is a stretch of at least ``shortest`` words and ``times`` times its smallest
    period q, in which words q apart are equal, and which no neighbouring word
    continues. ``runs`` lists start (in words from 0), length and period, by start and
    then period. ``collapsed`` is the text without what any run repeats after its first q
    words, its words joined by one space. Words are separated by ASCII white space and
    compared exactly. A null, empty or blank text has no words, no runs and collapses to
    the empty text. Rows stand for themselves, whatever their id; other columns are not
    read, and an empty table gives an empty result."""
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_map_runs(shortest, times), f"id {docs.schema[id_col].dataType.simpleString()}, "
                        f"n_words bigint, runs {_RUNS}, collapsed string")
            .withColumnRenamed("id", id_col))


def run_summary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the number of runs, the one that repeats its period most often
    (ties: the first, then the shortest period; else nulls) with a thousand times its
    length over its period, and digests of the list of runs and of the collapsed text."""
    stronger = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return (periodic_runs(docs, id_col, text_col).withColumn("best", stronger)
            .select(id_col, F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.floor(F.expr("1000 * best.length div best.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
