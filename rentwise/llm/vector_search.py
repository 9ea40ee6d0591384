"""Approximate nearest neighbours over balanced posting lists.

Every vector lies in the list of its nearest centroid, and in those of other centroids that are
hardly further away, so neighbours across a border still share a list. A query reads the lists
whose centroids lie within a ratio of its nearest one, found by walking a graph of centroids that
each task holds in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwise.llm.near_vectors import unit_rows, usable
from rentwise.llm.tables import saved

#: Most centroids, so that the graph stays within a few MB in each task.
MAX_LISTS = 4096
#: Fewest vectors per list on average; smaller lists would part too many neighbours.
LIST_ROWS = 250
#: Vectors the centroids are fitted on; all vectors are then put in lists.
SAMPLE_ROWS = 20_000
#: A vector joins up to so many lists whose centroids are within this ratio of its nearest.
COPIES, BORDER = 4, 1.1
#: Vectors and queries that meet in one task.
VECTOR_BLOCK, QUERY_BLOCK = 8192, 2048


def balanced_centroids(sample: np.ndarray, lists: int, rounds: int = 12) -> np.ndarray:
    """Centroids on the unit sphere; a list larger than the average draws its vectors less in the next round."""
    centroids = sample[np.linspace(0, len(sample) - 1, lists).astype(int)].copy()
    handicap = np.zeros(lists)
    for _ in range(rounds):
        nearest = (sample @ centroids.T - handicap).argmax(axis=1)
        share = np.bincount(nearest, minlength=lists) * lists / len(sample)
        handicap += 0.02 * np.clip(share - 1, -1, 3)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centroids)
    return centroids


class CentroidGraph:
    """Each centroid knows its nearest others; a search walks from some entries towards the query."""

    def __init__(self, centroids: np.ndarray, links: int = 24):
        self.centroids = centroids
        near = np.argsort(-(centroids @ centroids.T), axis=1, kind="stable")
        self.links = near[:, 1 : links + 1]
        self.entries = np.arange(0, len(centroids), max(1, int(len(centroids) ** 0.5)))

    def search(self, query: np.ndarray, ratio: float) -> np.ndarray:
        """Centroids at most ``ratio`` times as far from ``query`` as the nearest, nearest first."""
        away = np.full(len(self.centroids), np.inf)
        front = self.entries
        while len(front):
            away[front] = np.sqrt(np.maximum(0, 2 - 2 * (self.centroids[front] @ query)))
            promising = front[away[front] <= ratio * away.min() + 1e-9]
            ahead = np.unique(self.links[promising])
            front = ahead[np.isinf(away[ahead])]
        found = np.flatnonzero(away <= ratio * away.min() + 1e-9)
        return found[np.argsort(away[found], kind="stable")]


def nearest_rows(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
    """Query id, id and cosine of each query's ``k`` nearest ids; an id counts once, with its nearest vector, and ties go to smaller ids."""
    by_id = np.argsort(ids, kind="stable")
    vectors, ids = vectors[by_id], ids[by_id]
    starts = np.unique(ids, return_index=True)[1]
    close = queries @ vectors.T
    close[query_ids[:, None] == ids[None, :]] = -np.inf
    best = close if len(starts) == len(ids) else np.maximum.reduceat(close, starts, axis=1)
    least = np.partition(best, -k, axis=1)[:, -k] if k < len(starts) else np.full(len(queries), -2.0)
    for q, row, limit in zip(range(len(queries)), close, least, strict=True):
        some = np.flatnonzero(row >= max(limit - 1e-12, -2))
        exact = (vectors[some] * queries[q]).sum(axis=1)  # the same for equal vectors, unlike a matrix product
        order = np.lexsort([ids[some], -exact])
        kept: dict[int, float] = {}
        for i, s in zip(ids[some][order].tolist(), exact[order].tolist(), strict=True):
            kept.setdefault(i, s)
        yield from ((int(query_ids[q]), i, s) for i, s in list(kept.items())[:k])


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    ratio: float = 1.18,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """The ``k`` nearest vectors by cosine of each row for which ``is_query`` holds.

    Ids are whole numbers. Returns ``query_id``, ``rank`` (from 1), the neighbour's id and ``score``,
    the cosine. Rows with the query's own id are no candidates, and repeated rows of an id count as one
    neighbour. Vectors without direction or with a NULL id take no part; those of different lengths are never compared.
    A query reads more lists, nearest first, while those it has can't hold ``k`` others, so it gets
    fewer rows only if there are fewer ids.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector")))
    sizes = rows.groupBy(F.size("vector").alias("d")).agg(F.count("*").alias("n")).orderBy("d").collect()
    found = [nearest_of_one_length(rows.where(F.size("vector") == s.d), s.n, k, ratio, sample_rows) for s in sizes]
    empty = vectors.sparkSession.createDataFrame([], "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.unionByName, found or [empty]).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_of_one_length(rows: DataFrame, total: int, k: int, ratio: float, sample_rows: int) -> DataFrame:
    """Candidates for the ``k`` nearest of each row that ``asks``, among ``total`` rows of ``id`` and ``vector``."""
    sample = rows.select("vector").orderBy(F.xxhash64("id", "vector")).limit(sample_rows).toArrow()
    lists = max(1, min(MAX_LISTS, sample.num_rows, int(total**0.5), total // LIST_ROWS))
    graph = CentroidGraph(balanced_centroids(unit_rows(sample.column("vector")), lists))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = unit_rows(batch.column(1))
            away = np.sqrt(np.maximum(0, 2 - 2 * units @ graph.centroids.T))
            near = np.argsort(away, axis=1, kind="stable")[:, :COPIES]
            chosen = np.take_along_axis(away, near, axis=1)
            row, place = np.nonzero(chosen <= BORDER * chosen[:, :1] + 1e-12)
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(row)).columns, pa.array(near[row, place]), pa.array(place == 0)], names=["id", "vector", "list", "first"])

    kind = rows.schema["vector"].dataType.simpleString()
    posted = saved(rows.select("id", "vector").mapInArrow(fill, f"id long, vector {kind}, list long, first boolean"))
    held = np.zeros(lists, dtype=np.int64)
    for r in posted.where("first").groupBy("id").agg(F.min("list").alias("list")).groupBy("list").agg(F.count("*").alias("n")).collect():
        held[r.list] = r.n

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, wanted = [], []
            for n, unit in enumerate(unit_rows(batch.column(1))):
                found = graph.search(unit, ratio)
                if held[found].sum() <= k:
                    order = np.argsort(-(graph.centroids @ unit), kind="stable")
                    found = order[: int(np.searchsorted(held[order].cumsum(), k + 1)) + 1]
                row += [n] * len(found)
                wanted += found.tolist()
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(row, pa.int64())).columns, pa.array(wanted, pa.int64())], names=["id", "vector", "list"])

    asked = saved(rows.where("asks").select("id", "vector").mapInArrow(ask, f"id long, vector {kind}, list long"))
    blocks = posted.groupBy("list").agg(F.ceil(F.count("*") / VECTOR_BLOCK).cast("int").alias("v")).join(
        asked.groupBy("list").agg(F.ceil(F.count("*") / QUERY_BLOCK).cast("int").alias("q")), "list"
    )

    def deal(side: DataFrame, own: str, other: str) -> DataFrame:
        dealt = side.join(saved_blocks, "list").withColumn(f"{own}_block", F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
        return dealt.withColumn(f"{other}_block", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))

    saved_blocks = saved(blocks)
    columns = ["list", "v_block", "q_block", "id", "vector"]
    met = deal(posted, "v", "q").select(*columns, F.lit(False).alias("asks")).unionByName(
        deal(asked, "q", "v").select(*columns, F.lit(True).alias("asks"))
    )

    def compare(group: pa.Table) -> pa.Table:
        asks = group.column("asks").to_numpy()
        ids, units = group.column("id").to_numpy(), unit_rows(group.column("vector"))
        found = [] if asks.all() or not asks.any() else list(nearest_rows(units[asks], ids[asks], units[~asks], ids[~asks], k))
        cells = list(zip(*found, strict=True)) or [(), (), ()]
        return pa.table({"query_id": pa.array(cells[0], pa.int64()), "id": pa.array(cells[1], pa.int64()), "score": pa.array(cells[2], pa.float64())})

    found = met.groupBy("list", "v_block", "q_block").applyInArrow(compare, "query_id long, id long, score double")
    return found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
