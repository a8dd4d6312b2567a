"""Search-index requests and a bulk writer with retries.

``index_requests`` turns records into index actions (document id, routing
value, JSON body with null fields kept) as a column projection.
``BulkIndexWriter`` sends them from the executors in bulks of at most
``bulk_size`` actions to a comma-separated list of hosts, retrying a failed
bulk with exponential back-off. The HTTP transport is injectable, so the same
code can be exercised without a search server.
"""

from __future__ import annotations

import json
import time
import urllib.request
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Index writer defaults: actions per bulk, retries after the first try, and the
# first back-off in seconds (doubled on every retry).
BULK_SIZE = 50
MAX_RETRIES = 5
FIRST_BACKOFF_SECONDS = 2.0


def index_requests(df: DataFrame, id_col: str, routing_col: str, fields: Sequence[str],
                   keep: Sequence[str] = (), version_col: str | None = None) -> DataFrame:
    """One request per row: ``keep`` columns, ``doc_id``, ``routing`` and ``body``.
    A null id leaves the id to the index. With ``version_col`` (a bigint) a request also
    has a ``version``: the index keeps the document it has if that one's is greater."""
    body = F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
    return df.select(*keep, F.col(id_col).alias("doc_id"), F.col(routing_col).alias("routing"),
                     body.alias("body"), *([F.col(version_col).alias("version")] if version_col else []))


def bulk_payload(index: str, rows: Sequence[tuple]) -> str:
    """Newline-delimited bulk body for ``(doc_id, routing, body)`` rows, or such rows with a
    version."""
    lines = []
    for doc_id, routing, body, *version in rows:
        meta = {"_index": index}
        if doc_id is not None:
            meta["_id"] = doc_id
        if routing is not None:
            meta["routing"] = routing
        if version:
            meta |= {"version": version[0], "version_type": "external_gte"}
        lines.append(json.dumps({"index": meta}, ensure_ascii=False))
        lines.append(body)
    return "\n".join(lines) + "\n"


def http_transport(host: str, payload: str, timeout: float = 30.0) -> int:
    """POST a bulk body to ``host/_bulk``; returns the HTTP status."""
    req = urllib.request.Request(host.rstrip("/") + "/_bulk", data=payload.encode("utf-8"),
                                 headers={"Content-Type": "application/x-ndjson"}, method="POST")
    with urllib.request.urlopen(req, timeout=timeout) as resp:
        status = resp.status
        answer = json.loads(resp.read() or b"{}")
    return 500 if refused_actions(answer) else status


def refused_actions(answer: dict) -> int:
    """Failed actions in a bulk answer. A version conflict is none: the index holds a
    newer document already."""
    if not answer.get("errors"):
        return 0
    statuses = [next(iter(item.values())).get("status", 500) for item in answer.get("items", [])]
    return sum(s >= 300 and s != 409 for s in statuses) if statuses else 1


def accept_all_transport(host: str, payload: str) -> int:
    """A transport that accepts every bulk without sending it (dry run)."""
    return 200


class BulkIndexWriter:
    """Send index requests in bulks with retries; hosts are tried round-robin."""

    def __init__(self, hosts: str, index: str, bulk_size: int = BULK_SIZE,
                 max_retries: int = MAX_RETRIES, backoff_seconds: float = FIRST_BACKOFF_SECONDS,
                 transport: Callable[[str, str], int] = http_transport,
                 sleep: Callable[[float], None] = time.sleep):
        self.hosts = [h.strip() for h in hosts.split(",") if h.strip()]
        if not self.hosts:
            raise ValueError("no search host given")
        self.index = index
        self.bulk_size = bulk_size
        self.max_retries = max_retries
        self.backoff_seconds = backoff_seconds
        self.transport = transport
        self.sleep = sleep

    def send(self, rows: Sequence[tuple], bulk_no: int = 0) -> tuple[int, int]:
        """Send one bulk; returns ``(attempts, status)``. Raises after the last retry."""
        payload = bulk_payload(self.index, rows)
        delay = self.backoff_seconds
        for attempt in range(self.max_retries + 1):
            host = self.hosts[(bulk_no + attempt) % len(self.hosts)]
            try:
                status = self.transport(host, payload)
            except Exception:
                status = -1
            if 200 <= status < 300:
                return attempt + 1, status
            if attempt < self.max_retries:
                self.sleep(delay)
                delay *= 2
        raise RuntimeError(f"bulk {bulk_no} failed after {self.max_retries + 1} attempts")

    def receipts(self, requests: DataFrame) -> DataFrame:
        """Send every request (``doc_id``, ``routing``, ``body``) when evaluated; one
        receipt row per bulk: partition, bulk number, actions, attempts, status."""
        writer = self
        columns = ["doc_id", "routing", "body", *(["version"] if "version" in requests.columns else [])]

        def run(batches):
            from pyspark import TaskContext
            ctx = TaskContext.get()
            part = ctx.partitionId() if ctx else 0
            pending: list[tuple] = []
            out = []
            bulk_no = 0

            def ship():
                nonlocal bulk_no, pending
                bulk_no += 1
                attempts, status = writer.send(pending, bulk_no)
                out.append((part, bulk_no, len(pending), attempts, status))
                pending = []

            for pdf in batches:
                for rec in pdf[columns].itertuples(index=False, name=None):
                    pending.append(rec)
                    if len(pending) >= writer.bulk_size:
                        ship()
            if pending:
                ship()
            yield pd.DataFrame(out, columns=["partition_id", "bulk_no", "n_actions",
                                             "attempts", "status"])

        return requests.select(*columns).mapInPandas(
            run, "partition_id int, bulk_no int, n_actions int, attempts int, status int")

    def write(self, requests: DataFrame) -> None:
        """Send every request (eager)."""
        self.receipts(requests).write.format("noop").mode("overwrite").save()
