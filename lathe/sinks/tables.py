"""Keep a table of an external database equal to the last change of every row.

``DatabaseTable`` is a callback for batched writers (``lathe.sinks.batched``): every
writer opens one connection, applies lists of changes in a transaction each, and
closes it at the end. A change replaces the row under its name, a deletion marker
removes it, so applying a list again changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence


class DatabaseTable:
    """``connect`` returns a new DB-API connection; ``names`` are the columns that name a
    row, ``columns`` all stored ones, ``mark`` the driver's parameter mark. Records with a
    true ``deleted`` field are removed."""

    def __init__(self, connect: Callable[[], object], table: str, names: Sequence[str], columns: Sequence[str],
                 mark: str = "?"):
        self.connect, self.names, self.columns = connect, list(names), list(columns)
        named = " AND ".join(f"{name} = {mark}" for name in names)
        self.delete = f"DELETE FROM {table} WHERE {named}"
        self.insert = f"INSERT INTO {table} ({', '.join(columns)}) VALUES ({', '.join([mark] * len(self.columns))})"
        self.connection = None

    def open(self, context: dict) -> None:
        self.connection = self.connect()

    def __call__(self, records: list[dict], context: dict) -> None:
        cursor = self.connection.cursor()
        try:
            cursor.executemany(self.delete, [[r[name] for name in self.names] for r in records])
            stored = [[r[c] for c in self.columns] for r in records if not r["deleted"]]
            if stored:
                cursor.executemany(self.insert, stored)
            self.connection.commit()
        except Exception:
            self.connection.rollback()
            raise

    def close(self) -> None:
        self.connection.close()
