"""Connected components of a link graph that is too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.llm.tables import saved


def merge_links(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the groups of linked positions in place.

    ``roots[i]`` is the smallest position of i's group, before and after the call.
    """
    while True:
        a, b = roots[left], roots[right]
        differ = a != b
        if not differ.any():
            return
        left, right = left[differ], right[differ]
        np.minimum.at(roots, np.maximum(a, b)[differ], np.minimum(a, b)[differ])
        while True:
            above = roots[roots]
            if np.array_equal(above, roots):
                break
            roots[:] = above


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that is not itself the smallest.

    ``links`` holds two columns of type long, one undirected link per row. Returns ``node`` and
    ``component``; nodes that do not appear are their own component. Rows with a NULL end and
    links of a node to itself are ignored.

    Large-star and small-star steps alternate: each hangs a node's neighbours on the smallest
    one, until every component is a star. The links stay in Spark, and each step reads what the
    one before has stored.
    """
    a, b = (F.col(c) for c in links.columns)
    stars = saved(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct())
    before = None
    while (now := _digest(stars)) != before:
        before = now
        both = stars.unionByName(stars.select(F.col("component").alias("node"), F.col("node").alias("component")))
        lowest = saved(both.groupBy("node").agg(F.least("node", F.min("component")).alias("lowest")))
        large = both.join(lowest, "node").where(F.col("component") > F.col("node"))
        large = saved(large.select(F.col("component").alias("node"), F.col("lowest").alias("component")).distinct())
        lowest = saved(large.groupBy("node").agg(F.min("component").alias("lowest"), F.count("*").alias("n")))
        many = large.join(lowest.where("n > 1"), "node").where(F.col("component") != F.col("lowest"))
        small = many.select(F.col("component").alias("node"), F.col("lowest").alias("component"))
        stars = saved(small.unionByName(lowest.select("node", F.col("lowest").alias("component"))).distinct())
    return stars


def _digest(links: DataFrame) -> tuple:
    mixed = F.xxhash64("node", "component")
    return tuple(links.agg(F.count("*"), F.bit_xor(mixed), F.sum(F.shiftright(mixed, 32))).first())
