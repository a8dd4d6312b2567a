"""Count-or-timeout batching per key, replayed exactly over arrival time.

Rule, per key, with size ``N`` and timeout ``T`` on the arrival clock:

* ``last_flush`` starts at the key's first arrival;
* every row sets a timer at ``arrival + T`` (never cancelled) and joins the
  buffer; timers due at or before a row's arrival fire before that row;
* when the buffer holds ``N`` rows (``N`` distinct ids in de-duplicating mode,
  where a repeated id replaces its earlier row) it flushes at that arrival and
  ``last_flush`` becomes the arrival;
* a timer at deadline ``d`` flushes when ``d - last_flush >= T - tolerance``
  and sets ``last_flush = d`` even when the buffer is empty;
* empty buffers emit nothing, and all timers fire at the end of input.

The rule is sequential per key, yet a busy key need not stay in one task. Its time is
cut into blocks, each with the rows of a few timeouts before and after it, and the
blocks are worked out side by side for every state in which they may be entered (see
``flushes``). One small row per block then settles which state it is, and a second
pass over the blocks assigns the rows. Batch numbers are made global per key from the
number of batches in each block.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from lathe.operators.flushes import COUNT, FRESH, NONE, TIMER, FlushGraph, full_at, path
from lathe.operators.partitioning import materialize
from lathe.operators.prefix import number_rows

#: Length of a block in timeouts.
BLOCK_TIMEOUTS = 60


class Batcher:
    """The count-or-timeout rule for one key, as a small state machine.

    ``add`` takes a row with its arrival (microseconds) and ``fire_until``
    fires the pending timers due at or before a time (all of them for
    ``None``). Flushed batches are appended to ``out`` as ``(batch_no,
    flush_us, rows)``. State is one buffer of at most ``max_rows`` rows plus the
    pending timer deadlines, so it is small enough to keep as per-key state in
    a streaming query.
    """

    def __init__(self, max_rows: int, timeout_us: int, tolerance_us: int, dedup: bool,
                 first_arrival: int, batch_no: int = 0):
        self.max_rows = max_rows
        self.timeout_us = timeout_us
        self.tolerance_us = tolerance_us
        self.dedup = dedup
        self.buf: list | dict = {} if dedup else []
        self.timers: deque = deque()
        self.last_flush = first_arrival
        self.batch_no = batch_no
        self.out: list[tuple[int, int, list]] = []

    def _flush(self, at_us: int) -> None:
        rows = list(self.buf.values()) if self.dedup else self.buf
        if rows:
            self.batch_no += 1
            self.out.append((self.batch_no, at_us, rows))
        self.buf = {} if self.dedup else []

    def fire_until(self, limit: int | None) -> None:
        while self.timers and (limit is None or self.timers[0] <= limit):
            d = self.timers.popleft()
            if d - self.last_flush >= self.timeout_us - self.tolerance_us:
                self._flush(d)
                self.last_flush = d

    def add(self, row, arrival_us: int, row_id=None) -> None:
        self.fire_until(arrival_us)
        deadline = arrival_us + self.timeout_us
        if not self.timers or self.timers[-1] != deadline:
            self.timers.append(deadline)
        if self.dedup:
            self.buf[row_id] = row
        else:
            self.buf.append(row)
        if len(self.buf) >= self.max_rows:
            self._flush(arrival_us)
            self.last_flush = arrival_us

    def take(self) -> list[tuple[int, int, list]]:
        out, self.out = self.out, []
        return out

    def to_state(self) -> dict:
        """Plain data for a state store (pending output must be taken first)."""
        return {"buf": list(self.buf.items()) if self.dedup else list(self.buf),
                "timers": list(self.timers), "last_flush": self.last_flush,
                "batch_no": self.batch_no}

    @classmethod
    def from_state(cls, state: dict, max_rows: int, timeout_us: int, tolerance_us: int,
                   dedup: bool) -> "Batcher":
        machine = cls(max_rows, timeout_us, tolerance_us, dedup, state["last_flush"],
                      state["batch_no"])
        machine.buf = dict(state["buf"]) if dedup else list(state["buf"])
        machine.timers = deque(state["timers"])
        return machine


class _Blocks:
    """Blocks of keys from a partition sorted by key, ``_block`` and ``_row``."""

    def __init__(self, key: str, clock: str, id_col: str | None, max_rows: int, timeout_us: int, tolerance_us: int):
        self.key, self.clock, self.id_col, self.max_rows = key, clock, id_col, max_rows
        self.timeout, self.tolerance, self.length = timeout_us, tolerance_us, BLOCK_TIMEOUTS * timeout_us

    def whole(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
        """The partition in tables of whole blocks, with the first row of each and the end."""
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
                if sum(b.num_rows for b in held) < 20_000:
                    continue
            if not held or not sum(b.num_rows for b in held):
                continue
            table = pa.Table.from_batches(held)
            keys = table.column(self.key).combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
            blocks = table.column("_block").to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (blocks[1:] != blocks[:-1])]))
            end = len(table) if batch is None else int(starts[-1])
            held = table.slice(end).to_batches()
            if end:
                yield table.slice(0, end), np.append(starts[starts < end], end)

    def graph(self, table: pa.Table, bounds: np.ndarray) -> tuple[FlushGraph, np.ndarray, np.ndarray]:
        """The flush graph of all blocks, laid out far apart; where each begins there, and how
        far it is moved."""
        at = table.column(self.clock).cast(pa.timestamp("us")).cast(pa.int64()).to_numpy()
        number = np.arange(len(bounds) - 1)
        moved = number * (3 * self.length) - table.column("_block").to_numpy()[bounds[:-1]] * self.length
        ids = None
        if self.id_col:
            ids = table.column(self.id_col).combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        full = np.full(len(table) + 1, len(table))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            of_block = full_at(b - a, self.max_rows, None if ids is None else ids[a:b])[:-1]
            full[a:b] = np.where(of_block < b - a, of_block + a, len(table))
        arrivals = at + np.repeat(moved, np.diff(bounds))
        return FlushGraph(arrivals, full, self.timeout, self.tolerance), number * (3 * self.length), moved

    def exits(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per block the states in which it may be entered, and the exit state of each. Where
        a pause lies in the block, the exit is the same for all (``entry`` is null)."""
        for table, bounds in self.whole(batches):
            graph, begins, _ = self.graph(table, bounds)
            sizes, n = np.diff(bounds), len(table)
            begin = np.tile(np.repeat(begins, sizes), 3)
            block = np.tile(np.repeat(np.arange(len(sizes)), sizes), 3)
            exits = graph.exits(begin + self.length)
            names = np.append(3 * np.tile(table.column("_row").to_numpy(), 3) + np.repeat([FRESH, COUNT, TIMER], n), NONE)
            restarts = np.flatnonzero(graph.fresh & (graph.since[:n] >= begin[:n]) & (graph.since[:n] < begin[:n] + self.length))
            last = np.full(len(sizes), NONE)
            last[block[restarts]] = restarts
            real = np.concatenate([graph.fresh, np.ones(2 * n, dtype=bool)])
            entries = np.flatnonzero(real & (graph.since < begin) & (graph.since >= begin - 2 * self.timeout)
                                     & (last[block] == NONE) & (graph.next != NONE))
            entries = entries[graph.since[graph.next[entries]] >= begin[entries]]
            known = np.flatnonzero(last != NONE)
            states, blocks = np.concatenate([entries, last[known]]), np.concatenate([block[entries], known])
            yield pa.RecordBatch.from_arrays([
                *(table.column(c).take(pa.array(bounds[blocks])).combine_chunks() for c in (self.key, "_block")),
                pa.array(names[states], mask=np.arange(len(states)) >= len(entries)), pa.array(names[exits[states]])],
                ["key", "_block", "entry", "exit"])

    def assign(self, schema: pa.Schema):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table, bounds in self.whole(batches):
                graph, begins, moved = self.graph(table, bounds)
                numbers, entered = table.column("_row").to_numpy(), table.column("_entry").fill_null(NONE).to_numpy()
                rows, batch_no, flushed, pos = [], [], [], []
                ids = table.column(self.id_col).to_pylist() if self.id_col else None
                for a, b, begin, shift in zip(bounds[:-1], bounds[1:], begins, moved, strict=True):
                    inside = slice(a + np.searchsorted(graph.since[a:b], begin), a + np.searchsorted(graph.since[a:b], begin + self.length))
                    states = [int(x) + inside.start for x in np.flatnonzero(graph.fresh[inside])]
                    if entered[a] != NONE:
                        states.insert(0, int(entered[a] % 3 * len(table) + a + np.searchsorted(numbers[a:b], entered[a] // 3)))
                    flushes = [f for state in states for f in path(graph, state, begin, begin + self.length)]
                    for number, (first, end, at) in enumerate(flushes, 1):
                        chosen = range(first, end) if ids is None else {ids[i]: i for i in range(first, end)}.values()
                        rows.extend(chosen)
                        batch_no.extend([number] * len(chosen))
                        flushed.extend([at - shift] * len(chosen))
                        pos.extend(range(len(chosen)))
                out = table.take(pa.array(rows, pa.int64())).select(schema.names[:-3])
                for name, values in zip(schema.names[-3:], (batch_no, flushed, pos), strict=True):
                    out = out.append_column(name, pa.array(values, pa.int64()))
                yield from out.cast(schema).combine_chunks().to_batches()
        return run


def _entries(key_type: pa.DataType):
    """The entry state of every block of a partition sorted by key and block."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, state, found = None, NONE, NONE
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                here = (row["key"], row["_block"])
                if here != at:
                    state = found if at == (here[0], here[1] - 1) else NONE
                    at, found = here, NONE
                    if state != NONE:
                        out.append((*here, state))
                if row["entry"] is None or row["entry"] == state:
                    found = row["exit"]
            yield pa.RecordBatch.from_arrays([pa.array([o[i] for o in out], kind) for i, kind in enumerate(
                (key_type, pa.int64(), pa.int64()))], ["key", "_block", "_entry"])
    return run


def count_or_timeout(df: DataFrame, key: str, clock: str, order: Sequence[str] = (),
                     max_rows: int = 100, timeout_seconds: float = 10.0,
                     tolerance_ms: int = 100, dedup_id: str | None = None) -> DataFrame:
    """Assign every surviving row to its batch.

    Returns the input columns plus ``batch_no`` (1, 2, ... per key in flush
    order), ``flush_ts`` and ``pos`` (position in the buffer). In
    de-duplicating mode (``dedup_id`` set) rows replaced by a later row with the
    same id are not returned. ``order`` breaks ties of ``clock`` within a key. Rows
    without a key or a time are left out.
    """
    timeout = int(timeout_seconds * 1_000_000)
    blocks = _Blocks(key, clock, dedup_id, max_rows, timeout, tolerance_ms * 1000)
    ties = [*[c for c in order if c != clock], F.xxhash64(*df.columns)]
    rows = number_rows(df.where(F.col(key).isNotNull() & F.col(clock).isNotNull()), [key], clock, ties, out="_row")
    at = F.unix_micros(clock)
    placed = (rows.withColumn("_block", F.explode(F.sequence(F.floor((at - 2 * timeout) / blocks.length),
                                                             F.floor((at + 4 * timeout) / blocks.length))))
              .repartition(key, "_block"))
    key_type = df.schema[key].dataType
    exits = (placed.select(*dict.fromkeys([key, clock, "_row", "_block", *([dedup_id] if dedup_id else [])]))
             .sortWithinPartitions(key, "_block", "_row")
             .mapInArrow(blocks.exits, f"key {key_type.simpleString()}, _block bigint, entry bigint, exit bigint"))
    entries = (exits.repartition("key").sortWithinPartitions("key", "_block")
               .mapInArrow(_entries(to_arrow_type(key_type)), f"key {key_type.simpleString()}, _block bigint, _entry bigint")
               .withColumnRenamed("key", key))
    schema = T.StructType([*df.schema.fields, *[T.StructField(c, T.LongType()) for c in ("_block", "_local_no", "_flush_us", "_pos")]])
    assigned = materialize(placed.join(entries, [key, "_block"], "left").sortWithinPartitions(key, "_block", "_row")
                           .mapInArrow(blocks.assign(to_arrow_schema(schema)), schema))

    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = (assigned.groupBy(key, "_block").agg(F.max("_local_no").alias("_n"))
              .select(key, "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    return assigned.join(before, [key, "_block"]).select(
        *df.columns, (F.col("_before") + F.col("_local_no")).alias("batch_no"),
        F.timestamp_micros("_flush_us").alias("flush_ts"), F.col("_pos").alias("pos"))


def collect_batches(assigned: DataFrame, key: str, value: str | Sequence[str],
                    out: str) -> DataFrame:
    """One row per batch: key, batch_no, flush_ts, n_rows and ``out``, the list of
    ``value`` (a column, or a struct of several) in buffer order."""
    item = F.col(value) if isinstance(value, str) else F.struct(*[F.col(c) for c in value])
    grouped = (assigned.groupBy(key, "batch_no", "flush_ts")
               .agg(F.count(F.lit(1)).alias("n_rows"),
                    F.sort_array(F.collect_list(F.struct(F.col("pos").alias("p"),
                                                         item.alias("v")))).alias("_items")))
    return grouped.select(key, "batch_no", "flush_ts", "n_rows",
                          F.transform("_items", lambda x: x["v"]).alias(out))
