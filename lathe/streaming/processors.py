"""Custom stateful streaming operators.

``count_or_timeout_stream`` runs the count-or-timeout rule per key inside a
streaming query with ``transformWithState``. The per-key state is the
``Batcher`` of ``lathe.operators.batching`` (a buffer of at most N rows and the
pending timer deadlines), kept in the state store, so it survives restarts.
Time is the arrival column (event-time mode with a zero-delay watermark), which
makes results replayable: within a micro-batch rows are taken in arrival order
and due deadlines fire between them; deadlines after the last row fire as
event-time timers once the watermark passes them. Rows are handled as they are:
most keys have few per micro-batch, and a data frame for each key and timer would
cost more than the rule itself. For the same reason a key has one timer at a time.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta, timezone
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from lathe.operators.batching import Batcher

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _micros(at: datetime) -> int:
    """Microseconds since the epoch; a time without a zone is taken as UTC."""
    return ((at if at.tzinfo else at.replace(tzinfo=timezone.utc)) - EPOCH) // timedelta(microseconds=1)


class CountOrTimeoutProcessor(StatefulProcessor):
    """Emit one row per (batch, buffered row): key, batch_no, flush_ts, pos and
    the row's columns."""

    def __init__(self, key: str, clock: str, columns: Sequence[str], id_col: str | None,
                 max_rows: int, timeout_seconds: float, tolerance_ms: int, order: Sequence[str]):
        self.key = key
        self.clock = clock
        self.columns = list(columns)
        self.id_col = id_col
        self.max_rows = max_rows
        self.timeout_us = int(timeout_seconds * 1_000_000)
        self.tolerance_us = tolerance_ms * 1000
        self.order = [c for c in order if c != clock]
        self.result = Row(key, "batch_no", "flush_ts", "pos", *columns)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState(
            "batcher", T.StructType([T.StructField("blob", T.BinaryType())]))

    def _load(self, first_arrival: int) -> Batcher:
        if self.state.exists():
            return Batcher.from_state(pickle.loads(self.state.get()[0]), self.max_rows,
                                      self.timeout_us, self.tolerance_us, self.id_col is not None)
        return Batcher(self.max_rows, self.timeout_us, self.tolerance_us,
                       self.id_col is not None, first_arrival)

    def _save(self, machine: Batcher) -> None:
        """Keep the state, with a timer for the next deadline only: when it expires, all
        deadlines that are due by then fire in order."""
        if machine.timers:
            ms = -(-machine.timers[0] // 1000)
            if ms not in set(self.handle.listTimers()):
                self.handle.registerTimer(ms)
        self.state.update((pickle.dumps(machine.to_state()),))

    def _emit(self, key_value, machine: Batcher) -> Iterator[Row]:
        for no, at_us, rows in machine.take():
            at = EPOCH + timedelta(microseconds=at_us)
            for pos, rec in enumerate(rows):
                yield self.result(key_value, no, at, pos, *rec)

    def handleInputRows(self, key, rows, timerValues):
        first = next(rows)
        places = [first.__fields__.index(c) for c in self.columns]
        records = [tuple([row[i] for i in places]) for row in chain([first], rows)]
        clock_i, *order = (self.columns.index(c) for c in [self.clock, *self.order])
        records.sort(key=lambda rec: (rec[clock_i], *[(rec[i] is None, rec[i]) for i in order]))
        machine = self._load(_micros(records[0][clock_i]))
        id_i = self.columns.index(self.id_col) if self.id_col else None
        for rec in records:
            machine.add(rec, _micros(rec[clock_i]), rec[id_i] if id_i is not None else None)
        yield from self._emit(key[0], machine)
        self._save(machine)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        if not self.state.exists():
            return
        machine = self._load(0)
        watermark = timerValues.getCurrentWatermarkInMs() * 1000
        if not machine.timers or machine.timers[0] > watermark:
            return
        machine.fire_until(watermark)
        yield from self._emit(key[0], machine)
        self._save(machine)

    def close(self) -> None:
        pass


def count_or_timeout_stream(stream: DataFrame, key: str, clock: str, order: Sequence[str] = (),
                            max_rows: int = 100, timeout_seconds: float = 10.0,
                            tolerance_ms: int = 100, dedup_id: str | None = None) -> DataFrame:
    """Streaming count-or-timeout batching; see ``CountOrTimeoutProcessor``. Set
    ``spark.sql.streaming.stateStore.providerClass`` to ``ROCKSDB_PROVIDER``."""
    columns = [c for c in stream.columns if c != key]
    schema = T.StructType([stream.schema[key],
                           T.StructField("batch_no", T.LongType()),
                           T.StructField("flush_ts", T.TimestampType()),
                           T.StructField("pos", T.LongType()),
                           *[stream.schema[c] for c in columns]])
    processor = CountOrTimeoutProcessor(key, clock, columns, dedup_id, max_rows,
                                        timeout_seconds, tolerance_ms, order)
    return (stream.where(stream[clock].isNotNull()).withWatermark(clock, "0 seconds").groupBy(key)
            .transformWithState(statefulProcessor=processor, outputStructType=schema,
                                outputMode="Append", timeMode="EventTime"))


class RunningCountProcessor(StatefulProcessor):
    """Per key: count rows per tumbling event-time window and, when the watermark
    closes a window, emit its count and the key's running total. Open window
    counts and the total are per-key state; a timer at each window end fires
    the emission. Rows whose window already closed are ignored."""

    def __init__(self, key: str, ts: str, seconds: int, offset: int):
        self.key, self.ts = key, ts
        self.size_us, self.offset_us = seconds * 1_000_000, offset * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState(
            "counts", T.StructType([T.StructField("blob", T.BinaryType())]))

    def _load(self) -> dict:
        if self.state.exists():
            return pickle.loads(self.state.get()[0])
        return {"total": 0, "open": {}}

    def handleInputRows(self, key, rows, timerValues):
        state = self._load()
        watermark_us = timerValues.getCurrentWatermarkInMs() * 1000
        for pdf in rows:
            ts = pdf[self.ts].dropna().values.astype("datetime64[us]").astype(np.int64)
            starts = ts - np.mod(ts - self.offset_us, self.size_us)
            for start in starts.tolist():
                end = start + self.size_us
                if end - 1 <= watermark_us and start not in state["open"]:
                    continue
                if start not in state["open"]:
                    state["open"][start] = 0
                    self.handle.registerTimer(int(math.ceil(end / 1000)))
                state["open"][start] += 1
        self.state.update((pickle.dumps(state),))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        state = self._load()
        expiry_us = expiredTimerInfo.getExpiryTimeInMs() * 1000
        out = []
        for start in sorted(s for s in state["open"] if s + self.size_us <= expiry_us):
            n = state["open"].pop(start)
            state["total"] += n
            out.append((pd.Timestamp(start, unit="us"), key[0], n, state["total"]))
        self.state.update((pickle.dumps(state),))
        yield pd.DataFrame(out, columns=["window_start", self.key, "n_rows", "running_count"])

    def close(self) -> None:
        pass


def running_count_stream(stream: DataFrame, key: str, ts: str, seconds: int = 5, offset: int = 2,
                         delay: str = "10 seconds") -> DataFrame:
    """Streaming per-key window counts with a running total kept in state."""
    schema = T.StructType([T.StructField("window_start", T.TimestampType()), stream.schema[key],
                           T.StructField("n_rows", T.LongType()),
                           T.StructField("running_count", T.LongType())])
    return (stream.where(stream[ts].isNotNull()).withWatermark(ts, delay).groupBy(key)
            .transformWithStateInPandas(statefulProcessor=RunningCountProcessor(key, ts, seconds, offset),
                                        outputStructType=schema, outputMode="Append",
                                        timeMode="EventTime"))
