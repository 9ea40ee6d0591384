"""Cut a corpus into shards of bounded size by extendible hashing.

A directory maps the leading bits of a row's hash to a shard. Only shards that are too large are
split on another bit, so a corpus that grows leaves most of its shards where they are.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwise.llm.tables import free_name, saved

KEY_BITS = 63
#: Parts that one turn may always measure; beyond them it measures about one or two for each shard.
FREE_PARTS = 4096


class Bucket(NamedTuple):
    """Rows whose hash starts with the ``depth`` bits of ``prefix``."""

    depth: int
    prefix: int
    size: int
    rows: int
    one_key: bool


def hash_key(*columns: str) -> Column:
    """A hash of ``columns`` as a number of ``KEY_BITS`` bits."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - KEY_BITS)


def leading(key: Column, depth: int) -> Column:
    return F.shiftright(key, KEY_BITS - depth)


def deeper(parts: int, shards: int) -> int:
    """How many more bits to look at, when ``parts`` buckets are too large and ``shards`` are settled."""
    return 4 if parts << 4 <= max(shards, FREE_PARTS) else 1


def shard_directory(keyed: DataFrame, max_bytes: int) -> list[Bucket]:
    """The shards of a table of ``key`` and ``size``.

    The first turn measures parts about as large as the limit. Each further turn measures the
    parts of the buckets that are still too large some bits deeper, and splits these buckets bit
    by bit. The driver holds a few numbers per shard and no rows.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    depth, below = 0, (total // max_bytes).bit_length()
    below += deeper(1 << below, 0) - 1
    found, too_large = [], [0]
    while too_large:
        rows = keyed
        if depth:
            wanted = keyed.sparkSession.createDataFrame([(p,) for p in too_large], "prefix long")
            rows = keyed.join(wanted, leading(F.col("key"), depth) == F.col("prefix"), "left_semi")
        parts = rows.groupBy(leading(F.col("key"), below).alias("prefix")).agg(
            F.sum("size").alias("size"), F.count("*").alias("rows"), (F.min("key") == F.max("key")).alias("one_key")
        )
        level = {r.prefix: Bucket(below, r.prefix, r.size, r.rows, r.one_key) for r in parts.collect()}
        buckets = {(below, p): b for p, b in level.items()}
        for above in range(below - 1, depth - 1, -1):
            for p in level:
                b, a = buckets[above + 1, p], buckets.get((above, p >> 1))
                buckets[above, p >> 1] = (
                    Bucket(above, p >> 1, a.size + b.size, a.rows + b.rows, False) if a else b._replace(depth=above, prefix=p >> 1)
                )
            level = {p >> 1 for p in level}
        still = []
        while too_large:
            b = buckets.get((depth, too_large.pop()))
            stack = [b] if b else []
            while stack:
                b = stack.pop()
                if b.size <= max_bytes or b.one_key or b.depth == KEY_BITS:
                    found.append(b)
                elif b.depth == below:
                    still.append(b.prefix)
                else:
                    stack += [buckets[k] for k in ((b.depth + 1, 2 * b.prefix), (b.depth + 1, 2 * b.prefix + 1)) if k in buckets]
        too_large, depth, below = still, below, min(KEY_BITS, below + deeper(len(still), len(found)))
    return found


def assign_shards(docs: DataFrame, max_bytes: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The shard of every row: its id, ``key``, ``size`` (UTF-8 bytes of the text), ``shard`` (its
    hash prefix in binary, empty when one shard holds all), ``shard_size`` and ``shard_rows``.

    No shard holds more than ``max_bytes``, except one whose rows all share a key: a single
    larger text, or repeated rows, which no further bit can part. NULL texts have size 0.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    keyed = saved(docs.select(F.col(id_col).alias("id"), hash_key(id_col, text_col).alias("key"), size.alias("size")))
    directory = shard_directory(keyed.select("key", "size"), max_bytes)
    names = [(b.depth, b.prefix, format(b.prefix, f"0{b.depth}b") if b.depth else "", b.size, b.rows) for b in directory]
    shards = docs.sparkSession.createDataFrame(names, "depth int, prefix long, shard string, shard_size long, shard_rows long")
    depths = sorted({b.depth for b in directory}) or [0]
    candidates = F.array(*[F.struct(F.lit(d).alias("depth"), leading(F.col("key"), d).alias("prefix")) for d in depths])
    keyed = keyed.select("id", "key", "size", F.inline(candidates))
    return keyed.join(shards, ["depth", "prefix"]).select(F.col("id").alias(id_col), "key", "size", "shard", "shard_size", "shard_rows")


def write_shards(docs: DataFrame, location: str, max_bytes: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write ``docs`` to ``location`` as Parquet, one folder ``shard=<prefix>`` for each shard."""
    key, other = free_name(docs, "key"), free_name(docs, "other_key")
    shard = assign_shards(docs, max_bytes, id_col, text_col).select(F.col("key").alias(other), F.concat(F.lit("p"), "shard").alias("shard"))
    placed = docs.withColumn(key, hash_key(id_col, text_col)).join(shard.distinct(), F.col(key) == F.col(other)).drop(key, other)
    placed.repartition("shard").write.partitionBy("shard").parquet(location)
