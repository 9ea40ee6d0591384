"""Session operators: closing open sessions and gap-based sessionization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def close_open_sessions(started: Column, ended: Column, as_of: Column, max_minutes: int = 1440) -> Column:
    """Final end of a session: its real end if present; else start + ``max_minutes`` once
    ``as_of`` is strictly later than that; else NULL (still open)."""
    cap = started + F.expr(f"INTERVAL {max_minutes} MINUTES")
    return F.when(ended.isNotNull(), ended).when(as_of > cap, cap)


def session_pieces(events: DataFrame, key: str, ts: str, value: str, gap: str = "30 MINUTES",
                   bucket_unit: str = "DAY") -> DataFrame:
    """Sessions cut inside each (key, time bucket): key, _start, _end, _n, _v.

    Pieces of different buckets may still belong to one session; ``merge_pieces`` joins them.
    """
    gap_iv = F.expr(f"INTERVAL {gap}")
    rows = events.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(
        key, ts, value, F.date_trunc(bucket_unit, F.col(ts)).alias("_bucket")
    )
    w_local = Window.partitionBy(key, "_bucket").orderBy(ts)
    prev = F.lag(ts).over(w_local)
    starts = rows.withColumn("_new", F.when(prev.isNull() | ((F.col(ts) - prev) > gap_iv), 1).otherwise(0))
    local = starts.withColumn("_piece", F.sum("_new").over(w_local.rowsBetween(Window.unboundedPreceding, 0)))
    return local.groupBy(key, "_bucket", "_piece").agg(
        F.min(ts).alias("_start"),
        F.max(ts).alias("_end"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(value).alias("_v"),
    ).drop("_bucket", "_piece")


def merge_pieces(pieces: DataFrame, key: str, gap: str = "30 MINUTES") -> DataFrame:
    """Merge session pieces (key, _start, _end, _n, _v) of each key whose gap to everything
    before them is at most ``gap``; pieces may overlap. Output: key, session_start, session_end,
    nr_events, total_value."""
    gap_iv = F.expr(f"INTERVAL {gap}")
    w_key = Window.partitionBy(key).orderBy("_start", "_end")
    prev_end = F.max("_end").over(w_key.rowsBetween(Window.unboundedPreceding, -1))
    merged = pieces.withColumn(
        "_new", F.when(prev_end.isNull() | ((F.col("_start") - prev_end) > gap_iv), 1).otherwise(0)
    ).withColumn("_sid", F.sum("_new").over(w_key.rowsBetween(Window.unboundedPreceding, 0)))
    return merged.groupBy(key, "_sid").agg(
        F.min("_start").alias("session_start"),
        F.max("_end").alias("session_end"),
        F.sum("_n").alias("nr_events"),
        F.sum("_v").alias("total_value"),
    ).drop("_sid")


def sessionize(events: DataFrame, key: str, ts: str, value: str, gap: str = "30 MINUTES",
               bucket_unit: str = "DAY") -> DataFrame:
    """Group each key's rows into sessions that end after more than ``gap`` without a row.

    Output: key, session_start, session_end, nr_events, total_value (sum of ``value``, NULLs
    skipped). Rows with a NULL key or time are left out; repeated rows all count.

    Two passes keep a hot key from funnelling all its rows through one sorted window: sessions
    are first cut inside each (key, day) bucket, then only the per-bucket pieces are ordered per
    key and merged where the gap between neighbours is at most ``gap``.
    """
    return merge_pieces(session_pieces(events, key, ts, value, gap, bucket_unit), key, gap)
