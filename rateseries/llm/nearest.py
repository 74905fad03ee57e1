"""Exact search for the vectors with the highest inner products.

A score has two parts, from a vector's leading dimensions and from the rest. Three phases find the
best totals: (1) every task lists, for each query, the vectors with the best leading parts and their
totals; the k-th best total of all lists is a safe cutoff. (2) From a vector's leading part and the
length of its rest follows the most that its total can be; only vectors that can reach the cutoff are
collected. (3) For these alone the rest is added, and the best totals win.

Every task keeps one list of at most k vectors for each query, however many rows it reads. Queries go
in blocks of bounded size, each against all rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The share of the dimensions that every vector is scored on.
LEADING = 0.875

#: Queries of a block, and vectors scored at once.
QUERY_BLOCK, ROWS = 2_048, 1_000


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Vectors of equal length and their ids: ``(length, ids, vectors)``, some rows at a time."""
    lengths = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        for start in range(0, len(at), ROWS):
            part = batch.take(pa.array(at[start : start + ROWS]))
            flat = part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            yield int(length), part.column(0).to_numpy(), flat.reshape(part.num_rows, length)


def _split(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    leading = math.ceil(vectors.shape[1] * LEADING)
    return vectors[:, :leading], vectors[:, leading:]


def _leaders(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of each query and the ``k`` vectors with the best leading parts."""
    scores = _split(queries)[0] @ _split(vectors)[0].T
    k = min(k, len(vectors))
    best = np.argpartition(scores, len(vectors) - k, axis=1)[:, len(vectors) - k :]
    return np.repeat(np.arange(len(queries)), k), best.ravel()


def _able(queries: np.ndarray, vectors: np.ndarray, cutoffs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a vector whose total can reach the query's cutoff."""
    (query, query_rest), (vector, vector_rest) = _split(queries), _split(vectors)
    most = np.linalg.norm(query_rest, axis=1)[:, None] * np.linalg.norm(vector_rest, axis=1)
    most *= 1 + 1e-9  # rounding
    most += query @ vector.T
    return np.nonzero(most >= cutoffs[:, None])


def _search(rows: DataFrame, queries: Broadcast, k: int, cutoffs: Broadcast | None = None) -> DataFrame:
    """Each task's best vectors for the queries (``{length: (ids, vectors)}``), among those with the
    best leading parts or, with ``cutoffs``, among all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {length: np.zeros((3, 0), np.int64) for length in queries.value}  # query, vec_id, score
        for batch in batches:
            for length, ids, vectors in _matrices(batch):
                if length not in best:
                    continue
                query_ids, asked = queries.value[length]
                if cutoffs is None:
                    q, v = _leaders(asked, vectors, k + 1)  # one more, as the query itself may be there
                else:
                    q, v = _able(asked, vectors, cutoffs.value[length])
                q, v = (pairs[query_ids[q] != ids[v]] for pairs in (q, v))
                score = np.einsum("ij,ij->i", asked[q], vectors[v]).astype(np.int64)
                found = np.concatenate([best[length], [q, ids[v], score]], axis=1)
                found = found[:, np.lexsort((found[1], -found[2], found[0]))]
                rank = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
                best[length] = found[:, rank < k]
        for length, (q, vec_id, score) in best.items():
            columns = [pa.array(x) for x in (queries.value[length][0][q], vec_id, score)]
            yield pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])

    return rows.mapInArrow(run, "query_id long, vec_id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``vectors`` with the highest scores (all,
    if fewer): ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both have ``vec_id`` and ``embedding``. Components become ``floor(scale * x)``, so that
    scores are integers, exact up to 2^53. Equal scores go to the smaller ``vec_id``. A query is
    compared with vectors of its own length; rows with its own id are no candidates. Vectors that
    are null or empty or hold null or non-finite components take no part; nor do rows without an
    id. Of queries that repeat an id, one counts; vectors that repeat one are ranked each on their
    own.
    """
    spark = vectors.sparkSession

    def usable(rows: DataFrame) -> DataFrame:
        whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
        bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        rows = rows.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~bad)
        return rows.select(F.col("vec_id").cast("long"), whole.alias("embedding"))

    rows, asked = usable(vectors), usable(queries)
    found = []
    blocks = math.ceil(asked.count() / QUERY_BLOCK)
    for block in range(blocks):
        some = dict(asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect())  # about QUERY_BLOCK rows
        by_length = {}
        for length in {len(vector) for vector in some.values()}:
            ids = [query for query, vector in some.items() if len(vector) == length]
            by_length[length] = np.array(ids, np.int64), np.array([some[query] for query in ids], np.float64)
        shared = spark.sparkContext.broadcast(by_length)
        last = _best(_search(rows, shared, k), k).filter(F.col("rank") == k)
        cutoff = dict(last.select("query_id", "score").collect())
        cutoffs = {length: np.array([cutoff.get(q, -np.inf) for q in ids.tolist()]) for length, (ids, _) in by_length.items()}
        found.append(_search(rows, shared, k, spark.sparkContext.broadcast(cutoffs)))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return _best(reduce(DataFrame.union, found), k).select("query_id", "rank", "vec_id", "score")
