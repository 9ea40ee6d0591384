"""Link near-duplicate embeddings with an epsilon grid order join.

Unit vectors of cosine c lie sqrt(2 - 2c) apart. The vectors are rotated so that their leading
coordinates vary most, and sorted by the cells of a grid of that width on these coordinates. The
join compares intervals of this sequence, and halves them again and again, leaving out pairs of
intervals whose boxes lie further apart than a link can reach. Intervals meet by their leading
coordinates first; whole vectors follow only where these leave a partner within reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwise.llm.components import connected_components, merge_links
from rentwise.llm.tables import saved

GRID_DIMS = 6
#: Leading coordinates by which vectors of different intervals are compared before they are sent.
COARSE_DIMS = 16
#: Vectors in one interval of the sorted sequence; two of them meet in one task.
INTERVAL_ROWS = 16_384
#: Intervals of this length are compared without halving them further.
LEAF_ROWS = 256


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not NULL, no NULL or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long arrays as rows of length one, in double precision."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, dims: int) -> dict[int, np.ndarray]:
    """The ``dims`` leading principal axes of all unit vectors (column ``vector``), by vector length."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = batch.column(0).value_lengths().to_numpy()
            for d in np.unique(lengths):
                x = unit_rows(batch.column(0).filter(pa.array(lengths == d)))
                x = np.hstack([x, np.ones((len(x), 1))])
                sums[int(d)] = sums.get(int(d), 0) + x.T @ x
        for d, total in sums.items():
            places = np.arange(total.size)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(total.size, d)), pa.array(places), pa.array(total.ravel())], names=["d", "place", "value"])

    parts = vectors.select("vector").mapInArrow(moments, "d long, place long, value double")
    axes = {}
    found = parts.groupBy("d", "place").agg(F.sum("value").alias("value")).orderBy("d", "place").toPandas()
    for d, rows in found.groupby("d"):
        total = rows["value"].to_numpy().reshape(d + 1, d + 1)
        mean = total[-1, :-1] / total[-1, -1]
        axes[int(d)] = np.linalg.eigh(total[:-1, :-1] / total[-1, -1] - np.outer(mean, mean))[1][:, ::-1][:, :dims]
    return axes


def link_sequences(a: np.ndarray, b: np.ndarray, grid_a: np.ndarray, grid_b: np.ndarray, reach: float, min_product: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``a`` and ``b``, both in grid order, of rows whose inner product is at least ``min_product``.

    Rows further apart than ``reach`` on the grid's axes are taken to have less. When both are
    the same array, each pair of different rows comes once.
    """
    same = a is b
    todo = [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        if a0 == a1 or b0 == b1 or (same and b1 <= a0):
            continue
        left, right = grid_a[a0:a1], grid_b[b0:b1]
        gap = np.maximum(0, np.maximum(left.min(axis=0) - right.max(axis=0), right.min(axis=0) - left.max(axis=0)))
        if np.sqrt((gap**2).sum()) > reach:
            continue
        if max(a1 - a0, b1 - b0) > LEAF_ROWS:
            if a1 - a0 >= b1 - b0:
                middle = (a0 + a1) // 2
                todo += [(a0, middle, b0, b1), (middle, a1, b0, b1)]
            else:
                middle = (b0 + b1) // 2
                todo += [(a0, a1, b0, middle), (a0, a1, middle, b1)]
            continue
        i, j = np.nonzero(a[a0:a1] @ b[b0:b1].T >= min_product)
        i, j = i + a0, j + b0
        if same:
            i, j = i[i < j], j[i < j]
        if len(i):
            yield i, j


def within_reach(a: np.ndarray, b: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of ``a`` and of ``b``, both in grid order, have a row of the other within ``reach``."""
    half = lambda x: -(x**2).sum(axis=1, keepdims=True) / 2
    one = lambda x: np.ones((len(x), 1))
    # The inner product of these longer rows is minus half the squared distance.
    long_a, long_b = np.hstack([a, half(a), one(a)]), np.hstack([b, one(b), half(b)])
    near_a, near_b = np.zeros(len(a), dtype=bool), np.zeros(len(b), dtype=bool)
    for i, j in link_sequences(long_a, long_b, a[:, :GRID_DIMS], b[:, :GRID_DIMS], reach, -(reach**2) / 2 - 1e-12):
        near_a[i] = near_b[j] = True
    return near_a, near_b


def near_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    interval_rows: int = INTERVAL_ROWS,
) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``min_cosine``.

    Returns for each row its id, ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest id reachable over links, its own included) and ``kept`` (it is that id itself). Rows
    with a NULL label or a vector without direction, and vectors of different lengths, are not
    linked. Equal vectors are compared once and counted as often as they come, so repeated
    rows link to each other.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    able = rows.where(F.col("label").isNotNull() & usable(F.col("vector")))
    classes = able.groupBy("label", "vector").agg(F.min("id").alias("lowest"), F.count("*").alias("copies"))
    classes = saved(classes.withColumn("node", F.monotonically_increasing_id()))
    links = saved(_class_links(classes, min_cosine, interval_rows))

    found = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(links.where("node != root").select("node", "root"))
    member = classes.join(found, "node", "left").join(groups, "node", "left")
    member = saved(member.withColumn("component", F.coalesce("component", "node")))
    lowest = member.groupBy("component").agg(F.min("lowest").alias("component_id"))
    known = member.join(lowest, "component").select(
        F.col("label").alias("label_"), F.col("vector").alias("vector_"), "component_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    joined = rows.join(known, (F.col("label") == F.col("label_")) & (F.col("vector") == F.col("vector_")), "left")
    component = F.coalesce("component_id", "id")
    return joined.select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"),
    )


def _class_links(classes: DataFrame, min_cosine: float, interval_rows: int) -> DataFrame:
    """``node``, ``links`` (rows linked to it) and ``root`` (a node linked to it) from each pair of intervals."""
    axes = principal_axes(classes, COARSE_DIMS)
    width = float(np.sqrt(2 - 2 * min_cosine))
    reach = width + 1e-9

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(0)
            lengths = vectors.value_lengths().to_numpy()
            grid = np.zeros((len(lengths), COARSE_DIMS))
            for d in np.unique(lengths):
                own = axes[int(d)]
                grid[lengths == d, : own.shape[1]] = unit_rows(vectors.filter(pa.array(lengths == d))) @ own
            flat = pa.array(grid.ravel())
            offsets = pa.array(np.arange(0, grid.size + 1, COARSE_DIMS, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, flat)], names=[*batch.schema.names, "grid"])

    kinds = {f.name: f.dataType.simpleString() for f in classes.schema}
    columns = ["vector", "label", "node", "copies"]
    schema = ", ".join(f"{c} {kinds[c]}" for c in columns)
    placed = classes.select(*columns).mapInArrow(project, f"{schema}, grid array<double>")
    cells = F.transform(F.slice("grid", 1, GRID_DIMS), lambda x: F.floor(x / width))
    placed = placed.withColumns({"size": F.size("vector"), "cells": cells})
    order = ["label", "size", "cells", "node"]
    placed = placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("cells")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        interval, rows, last = TaskContext.get().partitionId() << 32, 0, None
        for batch in batches:
            numbers = []
            for key in zip(batch.column("label").to_pylist(), batch.column("size").to_pylist(), strict=True):
                if rows == interval_rows or (last is not None and key != last):
                    interval, rows = interval + 1, 0
                rows, last = rows + 1, key
                numbers.append(interval)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers, pa.int64())], names=[*batch.schema.names, "interval"])

    placed = saved(placed.mapInArrow(number, f"{schema}, grid array<double>, size int, interval long"))
    ends = [f(F.get("grid", F.lit(k))) for k in range(GRID_DIMS) for f in (F.min, F.max)]
    boxes = placed.groupBy("interval", "label", "size").agg(*[e.alias(f"{'lh'[n % 2]}{n // 2}") for n, e in enumerate(ends)])
    boxes = saved(boxes)
    cell = lambda c, more: (F.floor(F.col(c) / width) + more).cast("long")
    left = boxes.withColumn("cell", F.explode(F.sequence(cell("l0", 0), cell("h0", 0))))
    right = boxes.withColumn("cell", F.explode(F.sequence(cell("l0", -1), cell("h0", 1))))
    right = right.select("label", "size", "cell", *[F.col(c).alias(f"other_{c}") for c in boxes.columns if c not in ("label", "size")])
    gaps = [F.greatest(F.lit(0.0), F.col(f"l{k}") - F.col(f"other_h{k}"), F.col(f"other_l{k}") - F.col(f"h{k}")) for k in range(GRID_DIMS)]
    near = left.join(right, ["label", "size", "cell"]).where(sum(g * g for g in gaps) <= reach**2)
    pairs = near.select(F.least("interval", "other_interval").alias("low"), F.greatest("interval", "other_interval").alias("high")).distinct()
    pairs = pairs.where("low < high")
    sides = pairs.select("low", "high", F.explode(F.array("low", "high")).alias("interval"))

    def in_order(group: pa.Table) -> tuple[np.ndarray, np.ndarray, int]:
        """Places of a group's rows by interval and grid cell, their coordinates, and the number of rows in the first interval."""
        interval = group.column("interval").to_numpy()
        grid = group.column("grid").combine_chunks().flatten().to_numpy().reshape(-1, COARSE_DIMS)
        order = np.lexsort([*np.floor(grid[:, :GRID_DIMS] / width).T[::-1], interval])
        return order, grid[order], int((interval == interval.min()).sum())

    def coarse(group: pa.Table) -> pa.Table:
        order, grid, split = in_order(group)
        near = np.concatenate(within_reach(grid[:split], grid[split:], reach))
        return group.select(["low", "high", "node"]).take(pa.array(order[near]))

    def compare(group: pa.Table) -> pa.Table:
        order, grid, split = in_order(group)
        grid = grid[:, :GRID_DIMS]
        units = unit_rows(group.column("vector"))[order]
        copies, nodes = group.column("copies").to_numpy()[order], group.column("node").to_numpy()[order]
        links, roots = np.zeros(len(order), dtype=np.int64), np.arange(len(order))
        alone = split == len(order)
        a, grid_a = units[:split], grid[:split]
        b, grid_b, shift = (a, grid_a, 0) if alone else (units[split:], grid[split:], split)
        for i, j in link_sequences(a, b, grid_a, grid_b, reach, min_cosine):
            np.add.at(links, i, copies[j + shift])
            np.add.at(links, j + shift, copies[i])
            merge_links(roots, i, j + shift)
        linked = np.flatnonzero(links)
        return pa.table({"node": nodes[linked], "links": links[linked], "root": nodes[roots[linked]]})

    coordinates = placed.select("interval", "node", "grid").join(sides, "interval")
    asked = coordinates.groupBy("low", "high").applyInArrow(coarse, "low long, high long, node long")
    own = placed.select(F.col("interval").alias("low"), F.col("interval").alias("high"), "node")
    met = placed.select("interval", "node", "copies", "vector", "grid").join(asked.unionByName(own), "node")
    return met.groupBy("low", "high").applyInArrow(compare, "node long, links long, root long")
