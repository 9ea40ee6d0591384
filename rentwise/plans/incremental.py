"""Incremental loads of the two facts and the day-by-day replay of the booking load.

A load reads the target's high-water mark (one scalar), takes the slice of source rows within
the lookback, builds fact rows for that slice only and upserts them by key into the
date-partitioned target, rewriting only the partitions it touches. An empty or missing target
gets a full load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentwise.operators.dedup import keep_latest
from rentwise.plans import intermediate, marts, staging
from rentwise.plans.warehouse import Warehouse
from rentwise.sources.io import checkpointed
from rentwise.sources.keyed import KeyedParquetTable


def high_water_mark(target: DataFrame | None, column: str, as_of: str):
    """Latest value of ``column`` in the target up to ``as_of``, so that one row dated in the future
    does not shut out later loads; None when there is none."""
    if target is None:
        return None
    return target.where(F.col(column) <= F.lit(as_of).cast(T.TimestampNTZType())).agg(F.max(column)).first()[0]


def lookback_slice(source: DataFrame, ts: str, mark, days: int = 7) -> DataFrame:
    """Rows with ``ts`` on or after the high-water mark minus ``days``; all rows without a mark."""
    if mark is None:
        return source
    return source.where(F.col(ts) >= F.lit(mark).cast(T.TimestampNTZType()) - F.expr(f"INTERVAL {days} DAYS"))


def session_slice(sessions_fact: DataFrame, mark, as_of: str, days: int = 7, horizon_days: int = 10) -> DataFrame:
    """Sessions whose final end is after the mark minus ``days`` or still open, dated within
    ``horizon_days`` of ``as_of``; all rows without a mark."""
    if mark is None:
        return sessions_fact
    recent = (F.col("tsp_ended_final") > F.lit(mark).cast(T.TimestampNTZType()) - F.expr(f"INTERVAL {days} DAYS")) | F.col(
        "tsp_ended_final"
    ).isNull()
    horizon = F.col("dt_session") >= F.date_sub(F.to_date(F.lit(as_of)), horizon_days)
    return sessions_fact.where(recent & horizon)


def bookings_fact_table(spark: SparkSession, location: str) -> KeyedParquetTable:
    return KeyedParquetTable(spark, location, ["booking_id"], partition_col="dt_booking")


def sessions_fact_table(spark: SparkSession, location: str) -> KeyedParquetTable:
    return KeyedParquetTable(spark, location, ["session_id"], partition_col="dt_session")


def bookings_to_load(wh: Warehouse, target: KeyedParquetTable, lookback_days: int = 7) -> DataFrame:
    """The fact rows of valid bookings within the lookback of the target's latest booking."""
    target.finish_swaps()
    mark = high_water_mark(target.read(), "tsp_booked", wh.as_of)
    valid = lookback_slice(wh.valid_bookings, "tsp_booked", mark, lookback_days)
    return marts.build_bookings_fact(valid, wh.partners, wh.valid_sessions, wh.cancellations)


def load_bookings_fact(wh: Warehouse, target: KeyedParquetTable, lookback_days: int = 7) -> DataFrame:
    """Upsert the bookings of this load and return them."""
    rows = checkpointed(wh.spark, bookings_to_load(wh, target, lookback_days))
    target.upsert(rows.withColumn("dt_booking", F.to_date("tsp_booked")))
    return rows


def load_sessions_fact(wh: Warehouse, target: KeyedParquetTable, lookback_days: int = 7, horizon_days: int = 10) -> None:
    """Upsert the session fact rows of recent or still-open sessions (full load when empty)."""
    target.finish_swaps()
    mark = high_water_mark(target.read(), "tsp_ended_final", wh.as_of)
    target.upsert(session_slice(wh.sessions_fact, mark, wh.as_of, lookback_days, horizon_days))


def replay_bookings_fact(wh: Warehouse, arrivals: DataFrame, lookback_days: int = 7) -> DataFrame:
    """The booking fact that daily incremental loads of ``arrivals`` would leave, one load per day of arrival.

    Each load sees the versions that had arrived by the end of its day and takes the newest valid one per
    booking, if booked on or after the target's latest booking time minus ``lookback_days``. The first loads take
    all, until the target has a booking time. Computed in one pass, without a loop over days:

    * a version can only be loaded first on the day it arrives, and only if it is the newest so far;
    * the target's latest booking time before a day is that of all valid versions which arrived earlier, a running
      maximum over one row per day. It never falls, so a version that comes too late is never loaded;
    * a booking keeps the last version that was loaded, even if a newer one is invalid or came too late.
    """
    day, version = "_arrival_day", F.struct(F.col("booked_at").isNull(), "booked_at", "ingested_at", "arrival_id")
    daily = staging.latest_arrivals(arrivals.withColumn(day, F.to_date("ingested_at")), ["booking_id", day])
    so_far = Window.partitionBy("booking_id").orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    newest = daily.withColumn("_newest", F.max(version).over(so_far)["arrival_id"]).where(F.col("_newest") == F.col("arrival_id"))
    valid = intermediate.build_valid_bookings(staging.conform_bookings(newest, keep=[day]), wh.partners, wh.exchange_rates)

    earlier = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    marks = valid.groupBy(day).agg(F.max("tsp_booked").alias("_latest")).select(day, F.max("_latest").over(earlier).alias("_mark"))
    in_reach = F.col("tsp_booked") >= F.col("_mark") - F.expr(f"INTERVAL {lookback_days} DAYS")
    loaded = valid.join(marks, day).where(F.col("_mark").isNull() | in_reach)
    kept = keep_latest(loaded, ["booking_id"], [F.desc(day)])
    return marts.build_bookings_fact(kept, wh.partners, wh.valid_sessions, intermediate.build_cancellations(wh.stage_cancellations, kept))


def compare_replay(replayed: DataFrame, full: DataFrame) -> DataFrame:
    """Per booking of either fact: whether the loads missed it, left it over, hold an outdated version, or are right."""
    side = lambda fact, name: fact.select("booking_id", F.struct("tsp_booked", "booking_status", "total_amount_amt").alias(name))
    both = side(replayed, "r").join(side(full, "f"), "booking_id", "full")
    same = F.col("r.tsp_booked").eqNullSafe(F.col("f.tsp_booked")) & F.col("r.booking_status").eqNullSafe(F.col("f.booking_status"))
    same = same & F.col("r.total_amount_amt").eqNullSafe(F.col("f.total_amount_amt"))
    outcome = F.when(F.col("r").isNull(), "missing").when(F.col("f").isNull(), "leftover").when(same, "equal").otherwise("outdated")
    return both.select(
        "booking_id", outcome.alias("outcome"), F.col("r.booking_status").alias("replayed_status"), F.col("f.booking_status").alias("full_status"),
        F.col("r.total_amount_amt").alias("replayed_total_amt"), F.col("f.total_amount_amt").alias("full_total_amt"))
