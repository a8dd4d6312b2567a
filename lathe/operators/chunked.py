"""Chunked lookups against a remote table that is queried, not scanned.

Facts are processed where they lie (``mapInPandas``): each task cuts its rows
into chunks of at most ``chunk_rows`` facts, fetches each chunk's distinct
non-null keys with one parameterised query, keeps the latest version per key
and merges. Key values are always bound as parameters, never pasted into the
query text. The result does not depend on chunk size or partitioning.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _ident(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


class KeyedQuery:
    """Fetch dimension rows by key over any DB-API connection (``qmark`` style).

    ``connect`` is called once per task and must return a DB-API connection;
    credentials belong in whatever configuration ``connect`` reads.
    """

    def __init__(self, connect: Callable[[], object], table: str, key: str,
                 columns: Sequence[str]):
        self.connect = connect
        self.table = _ident(table)
        self.key = _ident(key)
        self.columns = [_ident(c) for c in columns]
        self._conn = None

    def __getstate__(self):
        state = dict(self.__dict__)
        state["_conn"] = None
        return state

    def fetch(self, keys: Sequence) -> pd.DataFrame:
        if self._conn is None:
            self._conn = self.connect()
        cols = list(dict.fromkeys([self.key, *self.columns]))
        marks = ", ".join("?" for _ in keys)
        sql = (f"SELECT {', '.join(cols)} FROM {self.table} "
               f"WHERE {self.key} IN ({marks})")
        cur = self._conn.cursor()
        cur.execute(sql, list(keys))
        rows = cur.fetchall()
        return pd.DataFrame(rows, columns=cols)


def parquet_table_connection(path: str, table: str) -> Callable[[], object]:
    """A connection factory exposing one parquet dataset as a queryable table
    through an in-process DuckDB connection (stand-in for a remote database)."""
    table = _ident(table)

    def connect():
        import duckdb
        conn = duckdb.connect()
        literal = "'" + path.replace("'", "''") + "'"
        conn.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet({literal})")
        return conn

    return connect


def lookup_chunked(facts: DataFrame, query: KeyedQuery, fact_key: str,
                   assign: Mapping[str, str], order_by: str, chunk_rows: int = 100,
                   on_rows: Callable[[pd.DataFrame], None] | None = None) -> DataFrame:
    """Left lookup of ``facts`` through ``query`` in chunks of ``chunk_rows``.

    A matched fact gets ``fact_col := dim_col`` for each entry of ``assign`` from
    the key's row with the greatest ``order_by`` (a null value overwrites).
    ``on_rows`` is called with every enriched chunk (for example to log it).
    """
    schema = facts.schema
    targets = dict(assign)
    # Pandas turns integers beside nulls into floats; its nullable type keeps them whole.
    whole = {f.name: "Int64" for f in schema if isinstance(f.dataType, IntegralType)}

    def run(batches):
        for pdf in batches:
            pdf = pdf.astype(whole)
            parts = []
            for start in range(0, len(pdf), chunk_rows):
                chunk = pdf.iloc[start:start + chunk_rows].copy()
                keys = chunk[fact_key].dropna().unique().tolist()
                keys = [k.item() if hasattr(k, "item") else k for k in keys]
                if keys:
                    found = query.fetch(keys)
                    if len(found):
                        # Newest row per key; ties go to the greatest values,
                        # as in the in-Spark lookup.
                        found = (found.sort_values([order_by, *targets.values()],
                                                   kind="stable", na_position="first")
                                 .drop_duplicates(query.key, keep="last")
                                 .set_index(query.key))
                        hit = chunk[fact_key].isin(found.index)
                        for fact_col, dim_col in targets.items():
                            mapped = chunk.loc[hit, fact_key].map(found[dim_col])
                            chunk[fact_col] = chunk[fact_col].astype(object)
                            chunk.loc[hit, fact_col] = mapped.astype(object).where(
                                mapped.notna(), None)
                if on_rows is not None:
                    on_rows(chunk)
                parts.append(chunk)
            if parts:
                yield pd.concat(parts, ignore_index=True)

    return facts.mapInPandas(run, schema)
