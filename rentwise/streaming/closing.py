"""Streams that settle something once: sessions when they close, days when their sales are final.

Rows may be read in any order, so nothing is dropped as late. The clock of a stream is the latest time it has read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentwise.operators.dedup import keep_latest
from rentwise.operators.sessions import close_open_sessions
from rentwise.plans import intermediate, staging
from rentwise.plans.intermediate import GROSS_STATUSES
from rentwise.plans.warehouse import Warehouse
from rentwise.session import table_path
from rentwise.sources.batches import BATCH, BatchTable
from rentwise.sources.schemas import RAW_BOOKING_ARRIVALS, RAW_SESSIONS
from rentwise.streaming.streams import run_name, run_stream

CLOCK = T.StructType([T.StructField("clock", T.TimestampNTZType())])
CLOSING = T.StructType([*RAW_SESSIONS, T.StructField("closed_at", T.TimestampNTZType())])


def advance(clocks: BatchTable, batch_id: int, batch: DataFrame, time: str) -> Column:
    """Store the latest time of a batch, and return the latest of this and all earlier ones."""
    clocks.write(batch_id, batch.agg(F.max(time).alias("clock")))
    return clocks.before(batch_id + 1).agg(F.max("clock")).scalar()


def stream_close_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Close each session at its reported end, or 24 hours after its start once the clock has passed that.

    A batch looks at its own sessions and at those left open by the batch before, which all started within a day of the
    clock; closed ones are never read again. It stores what it closed, and hands on what is still open. When a newer version of a
    closed session arrives, it replaces the earlier closing, or reopens the session, in the result.
    """
    name = run_name("stream_close_sessions", source_dir)
    clocks = BatchTable(spark, table_path(spark, f"{name}_clock"), CLOCK)
    still_open = BatchTable(spark, table_path(spark, f"{name}_open"), RAW_SESSIONS)
    closings = BatchTable(spark, table_path(spark, name), CLOSING)

    def process(batch: DataFrame, batch_id: int) -> None:
        clock = advance(clocks, batch_id, batch, "started_at")
        arrived = staging.latest_human_sessions(batch).withColumn("is_new", F.lit(True))
        known = arrived.unionByName(still_open.of(batch_id - 1).withColumn("is_new", F.lit(False)))
        newest = keep_latest(known, ["session_id"], [*staging.newest_session_first(), F.col("is_new")])
        judged = newest.withColumn("closed_at", close_open_sessions(F.col("started_at"), F.col("ended_at"), clock))
        closings.write(batch_id, judged.where(F.col("is_new") | F.col("closed_at").isNotNull()))
        still_open.write(batch_id, judged.where(F.col("closed_at").isNull()))

    run_stream(spark, source_dir, "raw_sessions", "stream_close_sessions", process)
    last = keep_latest(closings.read(), ["session_id"], [*staging.newest_session_first(), F.desc(BATCH)])
    reason = F.when(F.col("ended_at").isNotNull(), "end").otherwise("timeout")
    return last.where("closed_at IS NOT NULL").select("session_id", F.col("started_at").alias("tsp_started"), "closed_at", reason.alias("closed_by"))


#: Days after a day's end until its sales are final.
GRACE_DAYS = 7


def cutoff(day: Column) -> Column:
    """The time from which arrivals no longer count for ``day``."""
    return F.date_add(day, GRACE_DAYS + 1).cast("timestamp_ntz")


def final_daily_sales(timely: DataFrame, late: DataFrame, clock: Column, partners: DataFrame, rates: DataFrame) -> DataFrame:
    """Bookings and revenue per day whose cutoff the clock has reached, as known at that cutoff.

    A version counts for its day unless a newer version of the booking arrived before the day's cutoff. Late versions are only counted: one
    that is newer than a version of day D was booked on D or after it, and so arrived after D's cutoff too.
    """
    newer = Window.partitionBy("booking_id").orderBy(F.desc_nulls_first("booked_at"), F.desc("ingested_at"), F.desc("arrival_id")).rowsBetween(Window.unboundedPreceding, -1)
    day = F.to_date("booked_at")
    replaced = F.min("ingested_at").over(newer)
    standing = timely.withColumn("replaced_at", replaced).where(day.isNotNull() & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= cutoff(day))))
    valid = intermediate.build_valid_bookings(staging.conform_bookings(standing), partners, rates)
    gross = F.col("booking_status").isin(*GROSS_STATUSES)
    sales = valid.groupBy(F.to_date("tsp_booked").alias("dt_booked")).agg(
        F.count("*").alias("nr_bookings"), F.count_if(gross).alias("nr_gross_bookings"),
        F.sum(F.when(gross, F.col("total_amount_brl_amt"))).alias("gross_revenue_brl"))
    versions = timely.select(day.alias("dt_booked"), F.lit(0).alias("late")).unionByName(late.select(day.alias("dt_booked"), F.lit(1).alias("late")))
    arrived = versions.groupBy("dt_booked").agg(F.count_if(F.col("late") == 0).alias("nr_timely_versions"), F.count_if(F.col("late") == 1).alias("nr_late_versions"))
    days = arrived.where(clock >= cutoff(F.col("dt_booked"))).join(sales, "dt_booked", "left")
    return days.na.fill(0, ["nr_bookings", "nr_gross_bookings"]).na.fill(0.0, ["gross_revenue_brl"]).select(
        "dt_booked", "nr_bookings", "nr_gross_bookings", "gross_revenue_brl", "nr_timely_versions", "nr_late_versions")


def stream_final_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each day's bookings and revenue, published once the day is final.

    Each batch stores its versions in one of two tables, by whether they arrived before the cutoff of their own day. A
    day's figures depend only on timely versions, so later arrivals never alter them.
    """
    name = run_name("stream_final_daily_sales", source_dir)
    clocks = BatchTable(spark, table_path(spark, f"{name}_clock"), CLOCK)
    timely = BatchTable(spark, table_path(spark, f"{name}_timely"), RAW_BOOKING_ARRIVALS)
    late = BatchTable(spark, table_path(spark, f"{name}_late"), RAW_BOOKING_ARRIVALS)
    is_late = F.coalesce(F.col("ingested_at") >= cutoff(F.to_date("booked_at")), F.lit(False))

    def process(batch: DataFrame, batch_id: int) -> None:
        clocks.write(batch_id, batch.agg(F.max("ingested_at").alias("clock")))
        timely.write(batch_id, batch.where(~is_late))
        late.write(batch_id, batch.where(is_late))

    run_stream(spark, source_dir, "raw_booking_arrivals", "stream_final_daily_sales", process)
    wh = Warehouse(spark, source_dir)
    return final_daily_sales(timely.read(), late.read(), clocks.read().agg(F.max("clock")).scalar(), wh.partners, wh.exchange_rates)
