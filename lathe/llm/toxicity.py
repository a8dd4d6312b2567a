"""Toxic documents, scored by a factorization machine over hashed terms.

The machine adds to a linear model one weight for every pair of terms, as the
inner product of two short factor vectors. So it can learn that two terms which
are harmless alone, such as an insult in a quotation and the mention of a group,
are toxic together. Terms are whole words and word stems, so inflected forms of a
known insult are caught too.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.llm.grouped import unused_name
from lathe.llm.words import ALPHANUMERIC, slices, word_hashes
from lathe.tables import load

#: Labelled documents that the model is fitted on, at most.
SAMPLE_ROWS = 12_000
#: Terms with a weight: those whose presence tells most about the label.
TERMS = 512
#: Least chi-squared statistic of a term with a weight (one chance in 200).
ASSOCIATION = 8.0
FACTORS = 6
#: Leading bytes of a word that make its stem.
STEM = 5
THRESHOLD = 0.3


class FactorizationMachine:
    """Weights of known terms (by hash), with pairwise interactions."""

    def __init__(self, terms: np.ndarray, bias: float, weights: np.ndarray, factors: np.ndarray) -> None:
        self.terms, self.bias, self.weights, self.factors = terms, bias, weights, factors

    def scores(self, owner: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
        """The probability of label 1 for n documents, of which ``owner`` has ``hashes``."""
        linear, sums, squares = np.full(n, self.bias), np.zeros((n, self.factors.shape[1])), np.zeros(n)
        if len(self.terms):
            at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
            known = self.terms[at] == hashes
            pairs = np.unique(owner[known] * len(self.terms) + at[known])
            doc, term = pairs // len(self.terms), pairs % len(self.terms)
            linear += np.bincount(doc, self.weights[term], n)
            squares = np.bincount(doc, (self.factors[term] ** 2).sum(1), n)
            for k in range(self.factors.shape[1]):
                sums[:, k] = np.bincount(doc, self.factors[term, k], n)
        z = linear + 0.5 * ((sums ** 2).sum(1) - squares)
        return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def _hashed_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words and stems of a text column, and the row of each."""
    words, bounds = word_hashes(column, ALPHANUMERIC)
    stems, _ = word_hashes(column, ALPHANUMERIC, STEM)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return np.concatenate([owner, owner]), np.concatenate([words, stems])


def _terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            owner, hashes = _hashed_terms(batch.column("text"))
            hashes = hashes[np.argsort(owner, kind="stable")]
            ends = np.cumsum(np.bincount(owner, minlength=batch.num_rows))
            terms = [np.unique(hashes[a:b]).tobytes() for a, b in zip([0, *ends[:-1]], ends, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("pick"), batch.column("label"), pa.array(terms, pa.binary())], ["pick", "label", "terms"])


def _select_terms(owner: np.ndarray, hashes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The terms in 4 documents or more with the largest chi-squared statistic."""
    terms, inverse = np.unique(hashes, return_inverse=True)
    present = np.bincount(inverse, minlength=len(terms)).astype(float)
    toxic = np.bincount(inverse, labels[owner], len(terms))
    n, rate = len(labels), labels.mean()
    spread = present * (1 - present / n) * rate * (1 - rate) + 1e-9
    told = np.where(present >= 4, (toxic - present * rate) ** 2 / spread, 0)
    best = np.argsort(-told, kind="stable")[:TERMS]
    return np.sort(terms[best[told[best] >= ASSOCIATION]])


def fit(owner: np.ndarray, hashes: np.ndarray, labels: np.ndarray, steps: int = 300) -> FactorizationMachine:
    """Fit by gradient steps (Adam) on the logistic loss with weight decay. With one
    class only, or no telling terms, the model is the constant share of label 1."""
    share = float(np.clip(labels.mean(), 1e-6, 1 - 1e-6)) if len(labels) else 1e-6
    terms = _select_terms(owner, hashes, labels) if 1e-6 < share < 1 - 1e-6 else np.zeros(0, np.uint64)
    if not len(terms):
        return FactorizationMachine(terms, float(np.log(share / (1 - share))), np.zeros(0), np.zeros((0, FACTORS)))
    x = np.zeros((len(labels), len(terms)), dtype=np.float32)
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    known = terms[at] == hashes
    x[owner[known], at[known]] = 1
    theta = np.random.default_rng(5).normal(0, 0.01, (len(terms) + 1, FACTORS + 1)).astype(np.float32)
    theta[:, 0] = 0
    theta[-1] = 0
    theta[-1, 0] = np.log(share / (1 - share))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        v = theta[:-1, 1:]
        sums = x @ v
        z = theta[-1, 0] + x @ theta[:-1, 0] + 0.5 * ((sums ** 2).sum(1) - x @ (v ** 2).sum(1))
        error = ((1 / (1 + np.exp(-np.clip(z, -50, 50))) - labels) / len(labels)).astype(np.float32)
        grad = np.zeros_like(theta)
        grad[-1, 0] = error.sum()
        grad[:-1, 0] = x.T @ error + 1e-4 * theta[:-1, 0]
        grad[:-1, 1:] = x.T @ (error[:, None] * sums) - (x.T @ error)[:, None] * v + 1e-3 * v
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad ** 2
        theta -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    theta = theta.astype(float)
    return FactorizationMachine(terms, theta[-1, 0], theta[:-1, 0], theta[:-1, 1:])


def held_out(id_col: Column) -> Column:
    """Whether a document is kept out of every fit: a quarter, by checksum of its id."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> FactorizationMachine:
    """Fit on at most ``sample_rows`` labelled documents that are not held out, drawn
    by a hash of the id. Only their ids are broadcast and only the hashes of their
    distinct terms reach the driver. Null labels are left out; of several labels of
    one id the largest counts."""
    drawn = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~held_out(F.col(id_col)))
             .groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("double").alias("label"))
             .withColumn("pick", F.xxhash64("_id")).orderBy("pick").limit(sample_rows))
    rows = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
            .join(F.broadcast(drawn), "_id").select("pick", "label", "text")
            .mapInArrow(_terms, "pick bigint, label double, terms binary").toArrow())
    rows = rows.sort_by([("pick", "ascending")])
    terms = [np.frombuffer(t, dtype=np.uint64) for t in rows.column("terms").to_pylist()]
    owner = np.repeat(np.arange(len(terms)), [len(t) for t in terms]) if terms else np.zeros(0, np.int64)
    hashes = np.concatenate(terms) if terms else np.zeros(0, np.uint64)
    return fit(owner, hashes, rows.column("label").to_numpy())


def score_toxicity(docs: DataFrame, model: FactorizationMachine, text_col: str = "text",
                   score_col: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``score_col`` from 0 to 1, from the whole text alone. A
    null or empty text gets the score of a document without known terms."""
    def score(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for text in columns:
            out = []
            batch = pa.RecordBatch.from_arrays([pa.array(text, pa.large_string(), from_pandas=True)], ["text"])
            for part in slices(batch, "text"):
                out.append(model.scores(*_hashed_terms(part.column("text")), part.num_rows))
            yield pd.Series(np.concatenate(out) if out else np.zeros(0))

    return docs.withColumn(score_col, F.pandas_udf(score, "double")(F.col(text_col)))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more, all columns kept. A null or
    empty text is scored like one without known terms, a null id takes no part in the fit,
    and rows that repeat an id are judged one by one. Without labels nothing is dropped."""
    score = unused_name(docs, "toxicity")
    return score_toxicity(docs, train(docs, labels), score_col=score).where(F.col(score) < threshold).drop(score)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and prediction for every document."""
    docs = load(spark, data_dir, "documents")
    scored = score_toxicity(docs.select("doc_id", "text"), train(docs, load(spark, data_dir, "labels")), score_col="score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
