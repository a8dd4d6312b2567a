"""The cheapest repair of a conversation's structure, by iterative-deepening A*.

A well-formed conversation is empty, or an optional system turn and then user and
assistant turns in strict alternation. Turns can be deleted, given another role or kept,
and empty ones inserted, each at a price. A depth-first search tries these edits in the
order of their initials under a cost bound that rises until a path is accepted, so
the first such path is the cheapest, and of equals the first in ASCII order. What a
state turned out to need at least is remembered and prunes later visits.

Long conversations are cut into stretches. Each is searched from every role that may
come before it to every role it may end on; the stretches' results are then joined in
order. So one very long conversation is searched by many tasks.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lathe.operators.partitioning import materialize

DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3
#: Turns searched together.
STRETCH = 48
#: What came last: nothing, a system, a user or an assistant turn; or the whole is accepted.
EMPTY, SYSTEM, USER, ASSISTANT, ACCEPTED = range(5)
_SPACE = " \t\n\x0b\x0c\r"
#: The role that an inserted or changed turn gets after each of them.
_NEXT = (USER, USER, ASSISTANT, USER)
_KEPT = {(EMPTY, "s"): SYSTEM} | {(before, "u"): USER for before in (EMPTY, SYSTEM, ASSISTANT)} | {(USER, "a"): ASSISTANT}
#: What can come before when no more than a system turn may be left.
_BEFORE = {EMPTY: {EMPTY}, SYSTEM: {EMPTY, SYSTEM}}
#: The insertions that complete what ends on each of them.
_TAIL = ("", "II", "I", "", "")

_LONG, _INT, _TEXT = pa.int64(), pa.int32(), pa.string()
_STRETCH = pa.schema({
    "conversation": _LONG, "stretch": _LONG,
    "turns": pa.list_(pa.struct({"turn": _LONG, "role": _TEXT, "text": _TEXT, "fault": _TEXT})),
    "ways": pa.list_(pa.struct({"before": _INT, "after": _INT, "cost": _LONG, "edits": _TEXT}))})
_EDIT = pa.schema({"conversation": _LONG, "position": _LONG, "edit": _TEXT, "turn": _LONG, "old_role": _TEXT,
                   "role": _TEXT, "text": _TEXT, "fault": _TEXT, "cost": _LONG})
_SUMMARY = pa.schema({"conversation": _LONG, "gaps": _LONG, "blank": _LONG, "duplicate": _LONG, "truncated": _LONG,
                      "illegal": _LONG, "cost": _LONG, "audit": _TEXT, "repaired_sha256": _TEXT})


def _least_costs(turns: list[tuple[str, str | None]]) -> list[int]:
    """What the turns from each on cost at least, whatever came before: the price of their
    faults, and an edit for every pair of neighbours that may not follow each other, no
    turn counted in two pairs. Such an edit adds 3, or 1 to delete a truncated turn."""
    least, pairs, after = [0], [0, 0], None
    for role, fault in reversed(turns):
        if fault in ("blank", "duplicate"):
            least.append(least[-1] + DELETE)
            continue
        cost = TRUNCATED if fault else 0
        legal = after is None or role + after[0] in ("su", "ua", "au")
        extra = 0 if legal else DELETE - TRUNCATED if fault or after[1] else REROLE
        faults = least[-1] - pairs[-1] + cost
        pairs.append(max(pairs[-1], pairs[-2] + extra))
        least.append(faults + pairs[-1])
        after = (role, fault)
    return least[::-1]


def cheapest_edits(turns: list[tuple[str, str | None]], before: int, after: int) -> tuple[int, str] | None:
    """Cost and initials of the edits that lead over ``turns`` (role initial and fault)
    from ``before`` to ``after``, or None if none do."""
    n, least = len(turns), _least_costs(turns)
    failed: dict[tuple[int, int], float] = {}
    path: list[str] = []

    def needs(at: int, last: int, budget: float) -> float:
        """0 once a path is found within the budget, else what it takes at least."""
        if at == n and (last == after or after == ACCEPTED and last in (EMPTY, ASSISTANT)):
            return 0
        if last not in _BEFORE.get(after, range(4)) or at == n and after != ACCEPTED:
            return math.inf
        bound = max(least[at], failed.get((at, last), 0))
        if after in _BEFORE:
            bound = max(bound, DELETE * (n - at - (last != after)))
        if bound > budget:
            return bound
        edits = [("I", INSERT, at, _NEXT[last])]
        if at < n:
            role, fault = turns[at]
            edits.insert(0, ("D", DELETE, at + 1, last))
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED if fault else 0
                if (last, role) in _KEPT:
                    edits.append(("K", extra, at + 1, _KEPT[last, role]))
                edits.append(("R", REROLE + extra, at + 1, _NEXT[last]))
        bound = math.inf
        for edit, cost, following, role in edits:
            rest: float = least[following]
            if cost <= budget:
                path.append(edit)
                rest = needs(following, role, budget - cost)
                if not rest:
                    return 0
                path.pop()
            bound = min(bound, cost + rest)
        failed[at, last] = bound
        return bound

    bound: float = least[0]
    while bound < math.inf:
        rest = needs(0, before, bound)
        if not rest:
            return int(bound), "".join(path)
        bound = rest
    return None


def _stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[dict], bool]]:
    """The turns of a sorted partition, cut where the conversation changes or grows
    long, and whether they surely are a whole conversation."""
    held: list[dict] = []
    continued = True
    for batch in batches:
        for row in batch.to_pylist():
            other = bool(held) and held[-1]["conversation"] != row["conversation"]
            if other or len(held) == STRETCH:
                yield held, other and not continued
                held, continued = [], not other
            held.append(row)
    if held:
        yield held, False


def _search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId() << 32
    for number, (rows, whole) in enumerate(_stretches(batches)):
        turns = [(row["role"][:1], row["fault"]) for row in rows]
        ends = [(EMPTY, ACCEPTED)] if whole else [(before, after) for before in range(4) for after in range(4)]
        found = [(before, after, cheapest_edits(turns, before, after)) for before, after in ends]
        yield pa.RecordBatch.from_pylist([{
            "conversation": rows[0]["conversation"], "stretch": part + number, "turns": rows,
            "ways": [{"before": before, "after": after, "cost": way[0], "edits": way[1]} for before, after, way in found if way],
        }], schema=_STRETCH)


def join_ways(stretches: list[list[dict]]) -> tuple[list[int], list[str]]:
    """What comes before each stretch of one conversation, and its edits, so that all
    cost least together, ties ASCII-least. Paths over the same turns never begin one
    another, so their order is that of the first stretch in which they differ."""
    best, steps = {EMPTY: (0, 0)}, []
    for ways in stretches:
        options: dict[int, tuple] = {}
        for way in ways:
            if way["before"] in best:
                cost, rank = best[way["before"]]
                option = (cost + way["cost"], rank, way["edits"], way["before"])
                options[way["after"]] = min(options.get(way["after"], option), option)
        order = sorted(options, key=lambda after: options[after][1:3])
        best = {after: (options[after][0], rank) for rank, after in enumerate(order)}
        steps.append(options)
    last = min(best, key=lambda after: (best[after][0] + INSERT * len(_TAIL[after]), best[after][1]))
    before, edits, tail = [], [], _TAIL[last]
    for options in reversed(steps):
        _, _, path, last = options[last]
        before.append(last)
        edits.append(path + tail)
        tail = ""
    return before[::-1], edits[::-1]


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[dict]]]:
    """The rows of each conversation of a sorted partition, as a stream."""
    return groupby((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["conversation"])


def _choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, rows in _conversations(batches):
        numbers, ways = zip(*((row["stretch"], row["ways"]) for row in rows), strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(numbers), *map(pa.array, join_ways(list(ways)))], ["stretch", "before", "edits"])


def _apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            turns, last = iter(row["turns"]), "u" if row["before"] == USER else ""
            for step, edit in enumerate(row["edits"]):
                turn = {"turn": None, "role": None, "text": "", "fault": None} if edit == "I" else next(turns)
                role = turn["role"] if edit in "DK" else "assistant" if last == "u" else "user"
                cost = {"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}[edit]
                if edit != "D":
                    last = role[:1]
                    cost += TRUNCATED if turn["fault"] else 0
                out.append(turn | {"conversation": row["conversation"], "position": (row["stretch"] << 10) + step,
                                   "edit": edit, "old_role": turn["role"], "role": role, "cost": cost})
        yield pa.RecordBatch.from_pylist(out, schema=_EDIT)


def repair_dialogues(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                     role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per edit: the conversation's id, ``position`` (rising), ``edit`` (the
    initial of Delete, Insert, Keep or Rerole), ``turn``, ``old_role``, ``role``, ``text``,
    ``fault`` and ``cost``. The repaired conversation is all rows but the deleted ones.

    Turns are ordered by number, nulls first, then by role and text. Their first fault
    counts: ``blank`` (nothing but white space), ``duplicate`` (role and text as in an
    earlier turn) or ``truncated`` (the last other character is none of ``.!?``). Blank
    and duplicate turns have to go; a truncated one that stays adds to the cost. Of
    equally cheap repairs, the one whose edits come first in ASCII order is taken. A
    null role or text counts as empty; turns without an id form one conversation. Other
    columns are not read; an empty table gives an empty result."""
    rows = turns.select(F.col(id_col).cast("bigint").alias("conversation"), F.col(turn_col).cast("bigint").alias("turn"),
                        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    last = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    copies = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    fault = (F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated"))
    order = ["conversation", "turn", "role"]
    stretches = materialize(
        rows.withColumn("copy", F.row_number().over(copies)).withColumn("fault", fault)
        .repartitionByRange(*order, F.substring("text", 1, 64)).sortWithinPartitions(*order, "text", "copy")
        .drop("copy").mapInArrow(_search, from_arrow_schema(_STRETCH)))
    chosen = (stretches.select("conversation", "stretch", "ways").repartition("conversation")
              .sortWithinPartitions("conversation", "stretch").mapInArrow(_choose, "stretch bigint, before bigint, edits string"))
    return (stretches.drop("ways").join(chosen, "stretch").select("conversation", "stretch", "turns", "before", "edits")
            .mapInArrow(_apply, from_arrow_schema(_EDIT)).withColumnRenamed("conversation", id_col))


def _summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for conversation, rows in _conversations(batches):
        digest, audit, found, numbers = hashlib.sha256(), [], Counter(), []
        before, joint = None, ""
        for row in rows:
            audit.append(row["edit"])
            found["cost"] += row["cost"]
            if row["edit"] != "I":
                found[row["fault"]] += 1
                found["illegal"] += before is not None and before + row["old_role"][:1] not in ("su", "ua", "au")
                before = row["old_role"][:1]
                if row["turn"] is not None and numbers[-1:] != [row["turn"]]:
                    found["missing"] += row["turn"] - numbers[-1] - 1 if numbers else 0
                    numbers = [row["turn"]]
            if row["edit"] != "D":
                digest.update(f"{joint}{row['role']}:{row['text']}".encode())
                joint = "\n"
        yield pa.RecordBatch.from_pylist([{
            "conversation": conversation, "gaps": found["missing"], "blank": found["blank"], "duplicate": found["duplicate"],
            "truncated": found["truncated"], "illegal": found["illegal"], "cost": found["cost"],
            "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}],
            schema=_SUMMARY)


def repair_summary(edits: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Per conversation of ``edits``, the result of ``repair_dialogues``: missing turn
    numbers, faults by kind, pairs of neighbouring turns whose roles may not follow each
    other, the cost, all edits' initials and a digest of the repaired conversation. Its
    turns pass as a stream, so a long conversation is never held whole."""
    return (edits.withColumnRenamed(id_col, "conversation").repartition("conversation")
            .sortWithinPartitions("conversation", "position").mapInArrow(_summarise, from_arrow_schema(_SUMMARY))
            .withColumnRenamed("conversation", id_col))
