"""Exact search for the vectors with the largest inner products, with a uniform threshold.

The components are cut into segments, and a score is the sum of its segments'
local scores. If a total reaches a cutoff, at least one of its ``m`` local
scores reaches the ``m``-th part of it. Three phases use this:

1. every task gathers, for each query, the entries that lead its local score
   lists; the k-th best total among them is a safe cutoff;
2. the cutoffs go to all tasks, which collect the entries with a local score
   that reaches its share, and leave an entry as soon as the segments still to
   come cannot lift its total to the cutoff;
3. the totals of the entries left are resolved in exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .stages import write_stage

#: Vectors scored at a time against a block of queries.
ROWS = 512


def integer_vectors(vectors: DataFrame, vector: str, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``components``, each ``floor(scale * x)``.

    Leaves out rows without an id and vectors that are null or hold a null or
    non-finite component. An empty vector stays; its scores are 0.
    """
    x = F.col(vector).cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & finite)
            .select("vec_id", F.transform(x, lambda c: F.floor(c * scale)).alias("components")))


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` components; missing ones are 0 and surplus ones meet nothing in a query."""
    if all(len(r) == width for r in rows):
        return np.stack(rows.to_numpy()).astype("i8")
    out = np.zeros((len(rows), width), "i8")
    for i, r in enumerate(rows):
        out[i, :min(len(r), width)] = r[:width]
    return out


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best entries of each query, ties to the smaller id."""
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < k], ids[place < k], scores[place < k]


def _leaders(segments: list[np.ndarray], chunk: list[np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Queries and rows of the entries that lead a query's local score list of any segment."""
    rows = len(chunk[0])
    chosen = np.zeros((len(segments[0]), rows), bool)
    for q, c in zip(segments, chunk):
        lead = np.argpartition(-(q @ c.T), min(k, rows - 1), axis=1)[:, :k + 1]  # one more: it may be the query itself
        np.put_along_axis(chosen, lead, True, axis=1)
    return np.nonzero(chosen)


def _lengths_after(segments: list[np.ndarray]) -> np.ndarray:
    """Length of each vector's part after each segment."""
    squares = np.stack([np.einsum("ij,ij->i", s, s) for s in segments])
    return np.sqrt(np.maximum(0, squares[::-1].cumsum(0)[::-1] - squares))


def promising(segments: list[np.ndarray], chunk: list[np.ndarray], cutoffs: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Queries and rows of the entries whose total can reach the query's cutoff, and how many local scores that took.

    Goes on to the next segment only with entries that can still reach the
    cutoff: the rest of a total is at most the product of the lengths of both
    vectors' remaining parts. An entry must also reach its share in a segment.
    """
    query_rest, row_rest = _lengths_after(segments), _lengths_after(chunk)
    share = cutoffs / len(segments)
    slack = 1e-9 * (1 + np.where(np.isfinite(cutoffs), np.abs(cutoffs), 0))
    total = segments[0] @ chunk[0].T
    work = total.size
    alive = total + np.outer(query_rest[0], row_rest[0]) * (1 + 1e-9) >= (cutoffs - slack)[:, None]
    query, row = np.nonzero(alive)
    total = total[query, row]
    reached = total >= share[query] - slack[query]
    for q, c, q_rest, r_rest in zip(segments[1:], chunk[1:], query_rest[1:], row_rest[1:]):
        if len(query) * 16 > len(q) * len(c):  # one product of matrices is then cheaper than single entries
            local = (q @ c.T)[query, row]
            work += len(q) * len(c)
        else:
            local = np.einsum("ij,ij->i", q[query], c[row])
            work += len(query)
        total = total + local
        reached |= local >= share[query] - slack[query]
        alive = total + q_rest[query] * r_rest[row] * (1 + 1e-9) >= cutoffs[query] - slack[query]
        query, row, total, reached = query[alive], row[alive], total[alive], reached[alive]
    return query[reached], row[reached], work


def _scan(vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int, segments: int,
          cutoffs: np.ndarray | None) -> DataFrame:
    """Phase 1 without cutoffs, phases 2 and 3 with them: at most k entries for each query from every task."""
    parts = np.array_split(np.arange(queries.shape[1]), min(segments, queries.shape[1]))
    by_part = [queries[:, p].astype("f8") for p in parts]

    def entries(chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        local = [chunk[:, p].astype("f8") for p in parts]
        return _leaders(by_part, local, k) if cutoffs is None else promising(by_part, local, cutoffs)[:2]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = (np.zeros(0, "i8"),) * 3
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                rows = batch.iloc[start:start + ROWS]
                chunk, ids = _matrix(rows["components"], queries.shape[1]), rows["vec_id"].to_numpy()
                query, row = entries(chunk)
                other = query_ids[query] != ids[row]
                query, row = query[other], row[other]
                totals = np.concatenate([np.einsum("ij,ij->i", queries[query[i:i + 65536]], chunk[row[i:i + 65536]])
                                         for i in range(0, len(query) + 1, 65536)])
                kept = _best(*(np.concatenate(c) for c in zip(kept, (query, ids[row], totals))), k)
        yield pd.DataFrame({"query_id": query_ids[kept[0]], "vec_id": kept[1], "score": kept[2]})

    return vectors.mapInPandas(scan, "query_id long, vec_id long, score long")


def exact_top_k(vectors: DataFrame, is_query: Column, k: int, segments: int = 4, query_block: int = 4096) -> DataFrame:
    """The k vectors of highest inner product for every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and integer ``components``. Queries are searched
    in blocks of about ``query_block``, which bounds what tasks are sent. Rows
    with the query's own id are no candidates; of rows that share a query id,
    the smallest vector is the query. Ties go to the smaller ``vec_id``, and a
    query with fewer candidates gets them all. Shorter vectors count as padded
    with zeros. Totals must fit 64-bit integers.
    """
    queries = vectors.where(is_query).groupBy("vec_id").agg(F.min("components").alias("components"))
    blocks = max(1, -(-queries.count() // query_block))
    results = None
    for block in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas().sort_values("vec_id")
        query_ids = asked["vec_id"].to_numpy("i8")
        matrix = _matrix(asked["components"], max([1, *map(len, asked["components"])])) if len(asked) else np.zeros((0, 1), "i8")
        lists = _scan(vectors, query_ids, matrix, k, segments, None)
        ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        last = lists.withColumn("rank", ranked).where(F.col("rank") == k).select("query_id", "score").toPandas()
        cutoffs = pd.Series(last["score"].to_numpy("f8"), last["query_id"]).reindex(query_ids).fillna(-np.inf).to_numpy()
        found = _scan(vectors, query_ids, matrix, k, segments, cutoffs).withColumn("rank", ranked).where(F.col("rank") <= k)
        found = found.select("query_id", "rank", "vec_id", "score")
        if blocks > 1:
            found, _ = write_stage(found, "nearest")
        results = found if results is None else results.union(found)
    return results
