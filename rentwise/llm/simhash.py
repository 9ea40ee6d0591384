"""Near-duplicate documents by 64-bit SimHash fingerprints.

A fingerprint bit is set when it is set in more than half of the hashes of a document's word
shingles, so documents that share most shingles differ in few bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwise.llm.components import connected_components, merge_links
from rentwise.llm.tables import free_name, saved

HASH_SEED = 42
#: Fingerprints that one task compares with as many others.
TILE_ROWS = 4_096
#: Most keys under which one fingerprint is compared with others.
MAX_KEYS = 40
#: Shingle hashes whose bits are counted at once.
HASHES_AT_ONCE = 65_536


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """The fingerprint of a UTF-8 text as an unsigned number; 0 for a text without words.

    Only A-Z are lower-cased and only ASCII white space parts words. A text shorter than one
    shingle counts as a single one.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - span + 1].tolist(), ends[span - 1 :].tolist()
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), HASHES_AT_ONCE):
        some = [xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in zip(starts[at : at + HASHES_AT_ONCE], ends[at : at + HASHES_AT_ONCE], strict=True)]
        bits = np.unpackbits(np.array(some, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(ones * 2 > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """For each row its ``id``, ``text_hash`` and ``bits``, the fingerprint as a signed long; a NULL text has no words."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            found = np.array([fingerprint(t.as_py() or b"", shingle_words) for t in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found.view(np.int64))], names=["id", "text_hash", "bits"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    return texts.mapInArrow(each, f"id {kind}, text_hash long, bits long")


def close_pairs(a: np.ndarray, b: np.ndarray, radius: int, side: int = 256) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``a`` and ``b`` of fingerprints that differ in at most ``radius`` bits.

    Both sides are cut into tiles in order of the set bits in their four 16-bit parts. Two
    fingerprints differ in at least as many bits as these counts differ, so tiles whose counts
    lie further apart are skipped; all others are compared in full. When both sides are the same
    array, each pair of tiles is compared once.
    """

    def tiles(x: np.ndarray):
        counts = np.bitwise_count(x.view(np.uint16).reshape(-1, 4)).astype(np.int16)
        order = np.lexsort(counts.T)
        for at in range(0, len(x), side):
            rows = order[at : at + side]
            yield rows, x[rows], counts[rows].min(axis=0), counts[rows].max(axis=0)

    right = list(tiles(b))
    lows, highs = (np.array([t[k] for t in right]).reshape(-1, 4) for k in (2, 3))
    for n, (rows, values, low, high) in enumerate(right if a is b else tiles(a)):
        near = np.maximum(0, np.maximum(lows - high, low - highs)).sum(axis=1) <= radius
        if a is b:
            near[:n] = False
        for k in np.flatnonzero(near):
            linked = np.bitwise_count(values[:, None] ^ right[k][1]) <= radius
            if linked.any():
                i, j = np.nonzero(linked)
                yield rows[i], right[k][0][j]


def shared_keys(bits: Column, max_distance: int, key_bits: int) -> list[Column]:
    """Keys of a fingerprint, one of which any two fingerprints within ``max_distance`` bits share at the same place.

    Bits that differ spoil at most ``max_distance`` parts of the 64, so that among
    ``max_distance + n`` parts at least n agree. Each key joins n parts, the fewest that give it
    ``key_bits`` bits, and keeps that many; it stays shorter where that would take over ``MAX_KEYS`` keys.
    """
    together = 1
    while together * (64 // (max_distance + together)) < key_bits and comb(max_distance + together + 1, together + 1) <= MAX_KEYS:
        together += 1
    width = 64 // (max_distance + together)
    part = lambda p: F.shiftrightunsigned(bits, p * width).bitwiseAND(F.lit((1 << width) - 1))
    keys = []
    for chosen in combinations(range(max_distance + together), together):
        key = part(chosen[0])
        for p in chosen[1:]:
            key = F.shiftleft(key, width).bitwiseOR(part(p))
        keys.append(key.bitwiseAND(F.lit((1 << key_bits) - 1)))
    return keys


def fingerprint_links(distinct: DataFrame, max_distance: int = 4, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links that connect all fingerprints (column ``bits``, no repeats) within ``max_distance`` bits.

    Fingerprints so close share one of a few keys made of their bits, so only those that share a
    key meet. The keys get longer as the table grows, which holds the rows that meet near
    ``tile_rows``. A key with more rows is dealt into blocks, and each pair of blocks is a group
    of its own. Each group returns a spanning set of its links, never more than its rows.
    """
    key_bits = min(32, (distinct.count() // tile_rows).bit_length())
    keys = F.array(*shared_keys(F.col("bits"), max_distance, key_bits))
    keyed = distinct.select("bits", F.posexplode(keys).alias("part", "key"))
    sizes = keyed.groupBy("part", "key").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    dealt = keyed.join(sizes, ["part", "key"]).withColumn("block", mine)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def compare(group: pa.Table) -> pa.Table:
        bits = group.column("bits").to_numpy().view(np.uint64)
        block = group.column("block").to_numpy()
        first = np.flatnonzero(block == block.min())
        second = np.flatnonzero(block != block.min())
        left = bits[first]
        right = bits[second]
        if group.column("low")[0].as_py() == group.column("high")[0].as_py():
            second, right = first, left
        roots = np.arange(len(bits))
        for i, j in close_pairs(left, right, max_distance):
            merge_links(roots, first[i], second[j])
        linked = np.flatnonzero(roots != np.arange(len(bits)))
        return pa.table({"a": bits[linked].view(np.int64), "b": bits[roots[linked]].view(np.int64)})

    columns = dealt.select("part", "key", "low", "high", "block", "bits")
    return columns.groupBy("part", "key", "low", "high").applyInArrow(compare, "a long, b long")


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group near-duplicate documents.

    Returns for each row its id, ``fingerprint`` (16 hexadecimal digits), ``component_id``, the
    smallest id of all documents reachable over fingerprints at most ``max_distance`` bits
    apart, ``group_key``, a number for each such group, and ``text_hash``. NULL and empty texts have fingerprint zero and are linked like any other. Repeated
    rows are returned as often as they come. A group whose ids are all NULL has a NULL
    component. An empty table gives an empty result. Other columns are ignored.
    """
    marks = saved(fingerprints(docs, id_col, text_col, shingle_words))
    classes = saved(marks.groupBy("bits").agg(F.min("id").alias("lowest")))
    groups = connected_components(fingerprint_links(classes.select("bits"), max_distance))
    member = classes.join(groups.withColumnRenamed("node", "bits"), "bits", "left")
    member = saved(member.select("bits", "lowest", F.coalesce("component", "bits").alias("component")))
    lowest = member.groupBy("component").agg(F.min("lowest").alias("component_id"))
    known = saved(member.join(lowest, "component").select("bits", "component_id", F.col("component").alias("group_key")))
    return marks.join(known, "bits").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id", "group_key", "text_hash"
    )


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """``docs`` with only the document of the smallest id of each near-duplicate group (NULL last).

    ``options`` go to ``simhash_groups``. Of rows that agree in id and text one stays.
    """
    best, other, mark = (free_name(docs, c) for c in ("best", "other_id", "text_hash"))
    groups = simhash_groups(docs, id_col, text_col, **options)
    first = F.min(F.struct(F.isnull(id_col), F.col(id_col).alias(other), F.col("text_hash").alias(mark))).alias(best)
    first = groups.groupBy("group_key").agg(first).select(f"{best}.{other}", F.col(f"{best}.{mark}").alias(f"{mark}_"))
    marked = docs.withColumn(mark, F.xxhash64(text_col))
    same = (F.col(mark) == F.col(f"{mark}_")) & F.col(id_col).eqNullSafe(F.col(other))
    return marked.join(first, same, "left_semi").dropDuplicates([id_col, mark]).drop(mark)
