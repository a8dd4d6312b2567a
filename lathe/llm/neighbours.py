"""Nearest vectors by randomly rotated one-bit codes.

Vectors are grouped around centroids. What is left of a vector after its centroid
is rotated at random, and only the signs are compared: one bit per dimension and
two correction scalars estimate an inner product without bias, with a known error
bound. A query computes exact distances only for vectors whose lower bound is
within reach. It first searches its own cell; the distance of the tenth neighbour
there rules out every cell that lies further away.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lathe.operators.partitioning import materialize
from lathe.tables import load

#: Vectors that the centroids are fitted on, at most; all vectors are indexed.
SAMPLE_ROWS = 20_000
#: Vectors per cell, about, and cells, at most.
CELL, MOST_CELLS = 2048, 1024
#: Vectors of a cell, and queries, that meet in one task at a time.
BLOCK, QUERY_BLOCK = 4096, 50_000
#: Width of the error bound, in standard deviations of an estimate.
DEVIATIONS = 4.0


class Codebook:
    """Centroids and a random rotation."""

    def __init__(self, sample: np.ndarray, cells: int) -> None:
        rng = np.random.default_rng(3)
        self.rotation, _ = np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2))
        self.centroids = sample[rng.choice(len(sample), cells, replace=False)]
        for _ in range(8):
            near = self.distances(sample).argmin(1)
            sums = np.zeros_like(self.centroids)
            np.add.at(sums, near, sample)
            counts = np.bincount(near, minlength=cells)
            self.centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], self.centroids)

    def distances(self, x: np.ndarray) -> np.ndarray:
        squares = (x ** 2).sum(1)[:, None] - 2 * x @ self.centroids.T + (self.centroids ** 2).sum(1)
        return np.sqrt(np.maximum(squares, 0))


def _matrix(column: pa.Array, dtype: str = "<f8") -> np.ndarray:
    raw = column.to_pylist()
    return np.frombuffer(b"".join(raw), dtype=dtype).reshape(len(raw), -1)


def _encode(book: Codebook):
    """Cell, packed signs, length of the remainder, and its product with its code."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype("<f8")
            x = flat.reshape(batch.num_rows, -1)
            cell = book.distances(x).argmin(1)
            rest = x - book.centroids[cell]
            turned = rest @ book.rotation
            length = np.sqrt((rest ** 2).sum(1))
            fit = np.abs(turned).sum(1) / np.sqrt(x.shape[1]) / np.maximum(length, 1e-300)
            yield pa.RecordBatch.from_arrays([
                pa.array(cell.astype(np.int32)), batch.column("id"),
                pa.array([c.tobytes() for c in np.packbits(turned > 0, axis=1)], pa.binary()),
                pa.array(length), pa.array(np.where(length > 0, fit, 1.0)),
                pa.array([v.tobytes() for v in x], pa.binary()),
            ], ["cell", "id", "code", "length", "fit", "vector"])
    return run


def _search(book: Codebook, k: int):
    """The k nearest of a block's vectors for each query that visits it."""
    def run(key: tuple, block: pa.Table, queries: pa.Table) -> pa.Table:
        ids = block.column("id").to_numpy()
        x, length, fit = _matrix(block.column("vector")), block.column("length").to_numpy(), block.column("fit").to_numpy()
        dims = x.shape[1]
        signs = np.unpackbits(_matrix(block.column("code"), "u1"), axis=1)[:, :dims].astype(np.float32) * 2 - 1
        centroid = book.centroids[int(block.column("cell")[0].as_py())]
        error = DEVIATIONS * np.sqrt(np.maximum(1 - fit ** 2, 0)) / fit / np.sqrt(max(dims - 1, 1))
        names, qs, out = queries.column("query_id").to_numpy(), _matrix(queries.column("vector")), []
        for begin in range(0, len(qs), 256):
            q = qs[begin:begin + 256]
            rest = q - centroid
            reach = np.sqrt((rest ** 2).sum(1))
            product = (rest @ book.rotation).astype(np.float32) @ signs.T / np.sqrt(dims) / fit
            slack = 2 * length * error * reach[:, None] + 1e-5
            estimate = length ** 2 + (reach ** 2)[:, None] - 2 * length * product
            for i in range(len(q)):
                able = ids != names[begin + i]
                upper = np.where(able, estimate[i] + slack[i], np.inf)
                bound = np.partition(upper, k - 1)[k - 1] if len(upper) > k else np.inf
                near = np.flatnonzero(able & (estimate[i] - slack[i] <= bound))
                exact = np.sqrt(((x[near] - q[i]) ** 2).sum(1))
                best = np.lexsort((ids[near], exact))[:k]
                out.append((np.full(len(best), names[begin + i]), ids[near][best], exact[best]))
        return pa.table({n: np.concatenate([o[j] for o in out]) for j, n in enumerate(("query_id", "vec_id", "score"))})
    return run


def _visits(book: Codebook, radii: np.ndarray, blocks: np.ndarray, home: bool):
    """A row for each query and block to search: in the query's own cell, or in all
    others within ``reach``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            away = book.distances(_matrix(batch.column("vector")))
            own = batch.column("cell").to_numpy()
            mine = np.arange(away.shape[1]) == own[:, None]
            if home:
                visit = mine
            else:
                reach = batch.column("reach").to_numpy(zero_copy_only=False)
                visit = ~mine & (away - radii <= reach[:, None] * (1 + 1e-9) + 1e-6)
            rows, cells = np.nonzero(visit)
            times = blocks[cells]
            rows, cells = np.repeat(rows, times), np.repeat(cells, times)
            block = np.arange(len(rows)) - np.repeat(np.cumsum(times) - times, times)
            picked = batch.select(["query_id", "vector", "part"]).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(cells.astype(np.int32)), pa.array(block.astype(np.int32)), *picked.columns],
                ["cell", "block", "query_id", "vector", "part"])
    return run


def nearest(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", *,
            k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors of each query: ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the exact Euclidean distance; ties go to the smaller id.

    Vectors that are null or zero, hold a null or non-finite component, or have
    another number of dimensions than most take no part, nor do null ids. A
    query that repeats an id is searched once; repeated candidates count one by
    one. With fewer than ``k`` candidates all are returned, and without queries none.
    Copies of one vector are spread over blocks like any others."""
    v = F.col("vector")
    sound = F.size(v) > 0
    sound &= F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    sound &= F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"),
                          is_query.alias("asks")).where(F.col("id").isNotNull() & v.isNotNull() & sound)
    sizes = rows.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").head(1)
    result = "query_id bigint, vec_id bigint, score double"
    if not sizes:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows, n = rows.where(F.size("vector") == sizes[0]["d"]), sizes[0]["count"]
    picked = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow().column("vector")
    sample = np.array(picked.to_pylist(), dtype=float)
    book = Codebook(sample, int(np.clip(n // CELL, 1, min(MOST_CELLS, len(sample)))))
    index = materialize(rows.select("id", "vector").mapInArrow(
        _encode(book), "cell int, id bigint, code binary, length double, fit double, vector binary"))
    radii, blocks = np.zeros(len(book.centroids)), np.zeros(len(book.centroids), dtype=int)
    for r in index.groupBy("cell").agg(F.max("length").alias("r"), F.count(F.lit(1)).alias("n")).collect():
        radii[r["cell"]], blocks[r["cell"]] = r["r"], -(-r["n"] // BLOCK)
    spread = F.array(*[F.lit(int(b)) for b in blocks])
    asked = rows.where("asks").select("id").distinct()
    queries = materialize(index.join(asked, "id", "left_semi").dropDuplicates(["id"])
                          .select(F.col("id").alias("query_id"), "vector", "cell"))
    parts = -(-queries.count() // QUERY_BLOCK) or 1
    queries = queries.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int"))
    keys = ["cell", "block", "part"]
    held = (index.withColumn("block", F.pmod(F.xxhash64("id"), F.get(spread, F.col("cell"))).cast("int"))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).groupBy(*keys))

    def search(asking: DataFrame, home: bool) -> DataFrame:
        visits = asking.mapInArrow(_visits(book, radii, blocks, home),
                                   "cell int, block int, query_id bigint, vector binary, part int")
        return held.cogroup(visits.groupBy(*keys)).applyInArrow(_present(_search(book, k)), result)

    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    best = lambda found: found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    near = materialize(best(search(queries, True)))
    reach = near.groupBy("query_id").agg(F.max(F.when(F.col("rank") == k, F.col("score"))).alias("reach"))
    far = search(queries.join(reach, "query_id", "left").fillna(float("inf"), ["reach"]), False)
    return best(near.drop("rank").union(far)).select("query_id", "rank", "vec_id", "score")


def _present(search):
    """``search`` where a block has both vectors and queries, else nothing."""
    def run(key: tuple, block: pa.Table, queries: pa.Table) -> pa.Table:
        if block.num_rows and queries.num_rows:
            return search(key, block, queries)
        return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                         "score": pa.array([], pa.float64())})
    return run


def neighbour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest(load(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
