"""Near-duplicate documents by a chosen-path set similarity join.

Documents are sets of word shingles. In each of several independent trees a
document walks down a path chosen by its minwise shingles: two documents take
the same branch with a probability equal to their Jaccard similarity, so
unrelated documents part after a few levels. Where a node is small, its
documents are compared exhaustively by short sketches; a larger node branches
again, in two ways at once and by an order of minwise functions of its tree's own.
Repeating the trees brings the chance of missing a pair at the threshold below one in
a million, or to about one in 100,000 where nodes branch five times more. Candidate clusters are then settled on their full
shingle sets, so every reported link is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.llm.components import connected_components
from lathe.llm.grouped import fixed_rows, group_bounds, whole_groups
from lathe.llm.words import mix, shingle_sets, slices
from lathe.operators.partitioning import materialize
from lathe.tables import load

TREES = 16
#: Minwise functions per document; each leaves one byte in the sketch.
LANES = 64
#: Equal sketch bytes that make two documents worth an exact comparison. A pair
#: at similarity 0.8 has 51 on average and fewer than 35 once in a million.
PLAUSIBLE = 35
#: A node with more documents than this branches again once comparisons stop
#: finding similar ones.
SMALL_NODE = 512
#: Ways in which a large node branches. A pair at similarity 0.8 is parted in both
#: once in 25 times; more ways would multiply the work on documents with a common part.
WAYS = 2
#: Members of a candidate cluster that one task compares on full sets.
BLOCK = 4000

_rng = np.random.default_rng(11)
_MULTIPLY = _rng.integers(1, 2 ** 63, LANES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ADD = _rng.integers(1, 2 ** 63, LANES, dtype=np.uint64)
#: The functions by which each tree branches below the two that lead to its nodes.
_ORDERS = [[int(k) for k in _rng.permutation(LANES) if k // 2 != tree] for tree in range(TREES)]


def _minima(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest hash of each non-empty set under each minwise function."""
    values = np.concatenate(sets)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    out = np.empty((len(sets), LANES), dtype=np.uint32)
    for k in range(LANES):
        out[:, k] = np.minimum.reduceat(((values * _MULTIPLY[k] + _ADD[k]) >> np.uint64(32)).astype(np.uint32), starts)
    return out


def _sketch(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                sets = shingle_sets(batch.column("text"), size)
                full = [i for i, s in enumerate(sets) if len(s)]
                minima = np.zeros((len(sets), LANES), dtype=np.uint32)
                if full:
                    minima[full] = _minima([sets[i] for i in full])
                yield pa.RecordBatch.from_arrays([
                    batch.column("id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([m.tobytes() for m in minima], pa.binary()),
                ], ["id", "n_shingles", "set_id", "minima"])
    return run


def _roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and tree: the node two levels down, and the sketch. The
    node's remainder by TREES is the tree."""
    for batch in batches:
        if not batch.num_rows:
            continue
        minima = fixed_rows(batch.column("minima"), "uint32", LANES).astype(np.uint64)
        lanes = [m.tobytes() for m in mix(minima).astype(np.uint8)]
        for tree in range(TREES):
            node = mix(mix(minima[:, 2 * tree] + np.uint64(tree << 32)) + minima[:, 2 * tree + 1])
            node = node - node % np.uint64(TREES) + np.uint64(tree)
            yield pa.RecordBatch.from_arrays(
                [pa.array(node.view(np.int64)), batch.column("id"), pa.array(lanes, pa.binary())],
                ["node", "id", "lanes"])


def _compare_node(ids: np.ndarray, lanes: np.ndarray, order: list[int], out: list) -> None:
    """Append (member, seed) arrays that connect each plausible group of the node.
    ``order`` has the lanes by which it can branch."""
    todo, idle = np.arange(len(ids)), 0
    while len(todo) > 1:
        if len(todo) > SMALL_NODE and idle >= 32 and len(order) >= WAYS:
            for lane in order[:WAYS]:
                token = lanes[todo, lane]
                by_token = np.argsort(token, kind="stable")
                bounds = group_bounds(token[by_token])
                for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                    if b - a > 1:
                        part = todo[by_token[a:b]]
                        _compare_node(ids[part], lanes[part], order[WAYS:], out)
            return
        seed, todo = todo[0], todo[1:]
        queue, idle = [seed], idle + 1
        while queue and len(todo):
            same = np.count_nonzero(lanes[todo] == lanes[queue.pop()], axis=1) >= PLAUSIBLE
            if same.any():
                hits, todo, idle = todo[same], todo[~same], 0
                out.append((ids[hits], np.full(len(hits), ids[seed])))
                queue.extend(hits)


def _plausible(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate links of the nodes in a partition sorted by node."""
    for table in whole_groups(batches, "node"):
        bounds = group_bounds(table.column("node").to_numpy())
        sizes = np.diff(bounds)
        keep = np.repeat(sizes > 1, sizes)
        if not keep.any():
            continue
        table = table.filter(pa.array(keep))
        ids = table.column("id").to_numpy()
        trees = table.column("node").to_numpy().view(np.uint64) % np.uint64(TREES)
        lanes = fixed_rows(table.column("lanes"), "uint8", LANES)
        sizes = sizes[sizes > 1]
        ends = np.cumsum(sizes)
        out: list = []
        pairs = ends[sizes == 2] - 2
        same = np.count_nonzero(lanes[pairs] == lanes[pairs + 1], axis=1) >= PLAUSIBLE
        out.append((ids[pairs[same] + 1], ids[pairs[same]]))
        for end, size in zip(ends[sizes > 2], sizes[sizes > 2], strict=True):
            _compare_node(ids[end - size:end], lanes[end - size:end], _ORDERS[int(trees[end - 1])], out)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([x[k] for x in out])) for k in (0, 1)], ["a", "b"])


def _sets(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                sets = [s.tobytes() for s in shingle_sets(batch.column("text"), size)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("cell"), batch.column("id"), pa.array(sets, pa.large_binary())],
                    ["cell", "id", "shingles"])
    return run


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The component of each set, as the position of its first member, where two
    sets are linked when ``100 * intersection >= percent * union``. Every member
    reached is compared with all sets not reached yet, so no link is missed, and
    a group of near copies costs a few sweeps instead of all pairs."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    component = np.full(len(sets), -1, dtype=np.int64)
    todo = np.arange(len(sets))
    values, owner = np.concatenate(sets), np.repeat(todo, sizes)
    while len(todo):
        seed = todo[0]
        component[seed], todo, queue = seed, todo[1:], [seed]
        stale = len(todo)
        while queue and len(todo):
            x = queue.pop()
            if len(todo) < stale // 2:
                alive = component[owner] < 0
                values, owner, stale = values[alive], owner[alive], len(todo)
            at = np.minimum(np.searchsorted(sets[x], values), sizes[x] - 1)
            shared = np.bincount(owner[sets[x][at] == values], minlength=len(sets))[todo]
            near = 100 * shared >= percent * (sizes[todo] + sizes[x] - shared)
            if near.any():
                component[todo[near]] = seed
                queue.extend(todo[near])
                todo = todo[~near]
    return component


def _settle(percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            ids = table.column("id").to_numpy()
            raw = table.column("shingles")
            bounds = group_bounds(table.column("cell").to_numpy())
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                sets = [np.frombuffer(x.as_py(), dtype=np.uint64) for x in raw.slice(a, b - a)]
                component = link_sets(sets, percent)
                yield pa.RecordBatch.from_arrays([pa.array(ids[a:b]), pa.array(ids[a:b][component])], ["a", "b"])
    return run


def _settled(rows: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Exact links (``a`` under the smallest linked ``b``) inside each block of a
    cluster; ``members`` has ``node``, ``component`` and ``block``."""
    cells = members.select(F.col("node").alias("id"), F.xxhash64("component", "block").alias("cell"))
    return (rows.join(cells, "id").select("cell", "id", "text")
            .mapInArrow(_sets(size), "cell bigint, id bigint, shingles binary")
            .repartition("cell").sortWithinPartitions("cell", "id")
            .mapInArrow(_settle(percent), "a bigint, b bigint"))


def _across_blocks(rows: DataFrame, members: DataFrame, links: DataFrame, size: int, percent: int) -> DataFrame:
    """Join the groups found in the blocks of large clusters. The first document of every
    group, and everything outside a block's largest group, is compared with all blocks
    of its cluster, which mostly joins the largest groups. Where some stay apart, a single
    link may still join them, so the blocks of their members are compared in pairs."""
    large = members.where("blocks > 1").join(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")), "node")
    groups = large.groupBy("component", "block", "root").agg(F.count(F.lit(1)).alias("n"))
    main = groups.groupBy("component", "block").agg(F.max_by("root", "n").alias("main"))
    placed = materialize(large.join(main, ["component", "block"]).withColumn("probe", F.expr("root != main or node = root"))
                         .select("node", "component", "block", "blocks", "probe"))
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    both = (placed.select("node", "component", "block")
            .union(placed.where("probe").select("node", "component", every_block)).distinct())
    found = links.union(_settled(rows, both, size, percent))
    joined = connected_components(found).select(F.col("node").alias("a"), F.col("component").alias("b"))

    held = placed.where("not probe").join(joined.select(F.col("a").alias("node"), F.col("b").alias("root")), "node")
    largest = (held.groupBy("component", "root").count().groupBy("component").agg(F.max_by("root", "count").alias("largest")))
    apart = materialize(held.join(largest, "component").where("root != largest").drop("largest"))
    if not apart.head(1):
        return joined
    pair = (F.col("one") * F.col("blocks") + F.col("other")).alias("block")
    sides = apart.withColumn("one", every_block).withColumn("other", F.col("block"))
    facing = held.join(apart.select("component", F.col("block").alias("other")).distinct(), "component").withColumn("one", F.col("block"))
    pairs = sides.select("node", "component", pair).union(facing.select("node", "component", pair)).distinct()
    found = joined.union(_settled(rows, pairs, size, percent))
    return connected_components(found).select(F.col("node").alias("a"), F.col("component").alias("b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` (the smallest
    id reachable over links) and ``kept`` (true for that smallest document).

    Documents are linked when their sets of ``shingle_words``-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more. Texts are compared whole, with
    A-Z in lower case. A text with fewer words counts as one shingle; a null or
    wordless text has none and is linked with nothing. Equal sets are collapsed
    first, so copies cost one comparison however many there are. Rows that repeat
    an id share its verdict; a null id keeps a null component and is kept. Other
    columns are not read. An empty table gives an empty result."""
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    sketches = materialize(rows.mapInArrow(
        _sketch(shingle_words), "id bigint, n_shingles bigint, set_id binary, minima binary"))
    distinct = materialize(sketches.where("n_shingles > 0 and id is not null").groupBy("set_id")
                           .agg(F.min("id").alias("id"), F.first("minima").alias("minima")))
    nodes = (distinct.select("id", "minima").mapInArrow(_roots, "node bigint, id bigint, lanes binary")
             .repartition("node").sortWithinPartitions("node"))
    clusters = materialize(connected_components(nodes.mapInArrow(_plausible, "a bigint, b bigint")))
    sizes = clusters.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    members = clusters.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    links = _settled(rows, members, shingle_words, percent)
    if members.where("blocks > 1").head(1):
        links = _across_blocks(rows, members, materialize(links), shingle_words, percent)
    found = links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component_id"))
    of_set = distinct.select("set_id", "id").join(found, "id", "left").select(
        "set_id", F.coalesce("component_id", "id").alias("component_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return (sketches.drop("minima").join(of_set, "set_id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of every near-duplicate group, all columns kept. Rows
    without an id or without words stay, and rows that repeat an id stay or go together."""
    kept = near_duplicates(docs, id_col, text_col, **options).where("kept").select(id_col).distinct()
    return docs.join(kept, id_col, "left_semi").unionByName(docs.where(F.col(id_col).isNull()))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on two-word shingles."""
    return near_duplicates(load(spark, data_dir, "documents"), shingle_words=2)
