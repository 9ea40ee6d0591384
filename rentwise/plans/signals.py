"""Behavioural signals: event sessionization, rolling booking z-scores and approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.operators.sessions import sessionize
from rentwise.operators.stats import zscore
from rentwise.operators.windows import trailing_moments_by_day
from rentwise.plans._sql import with_ctes
from rentwise.plans.intermediate import BOOKINGS_CHAIN


def sessionize_events(events: DataFrame, gap: str = "30 MINUTES") -> DataFrame:
    """Group each user's events into sessions that end after more than ``gap`` without events."""
    return sessionize(events, "user_id", "ts", "value", gap).select(
        "user_id", "session_start", "session_end", "nr_events", "total_value"
    )


def rolling_booking_zscore(valid_bookings: DataFrame, window_days: int = 30, threshold: float = 3.0) -> DataFrame:
    """Per valid booking with a base-currency amount: count, mean and population deviation of the
    same partner's amounts over [t - window_days, t], the z-score of its own amount and an outlier flag.

    Partners are hot keys (the largest holds a fifth of bookings), so the frame is assembled
    from per-day sums and two windows inside single partner-days; no task holds a partner's
    whole month.
    """
    rows = valid_bookings.where(F.col("total_amount_brl_amt").isNotNull() & F.col("tsp_booked").isNotNull()).select(
        "booking_id", "partner_id", "tsp_booked", "total_amount_brl_amt"
    )
    stats = trailing_moments_by_day(rows, "partner_id", "tsp_booked", "total_amount_brl_amt", window_days)
    z = zscore("total_amount_brl_amt", "rolling_mean", "rolling_std")
    return stats.select(
        "booking_id", "partner_id", "tsp_booked", "total_amount_brl_amt", "nr_in_window", "rolling_mean", "rolling_std",
        z.alias("z_score"),
        F.when(F.abs(z) > threshold, 1).otherwise(0).alias("is_outlier_flag"),
    )


def approx_daily_distinct_users(stage_sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day of the staged human sessions: exact session count and a HyperLogLog++ estimate of
    distinct identified users (relative deviation ``rsd``)."""
    return stage_sessions.groupBy(F.to_date("tsp_started").alias("dt_date")).agg(
        F.count(F.lit(1)).alias("nr_sessions"),
        F.approx_count_distinct("user_id", rsd).alias("approx_users"),
    )


def approx_booking_value_quantiles(bookings_fact: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per partner over gross bookings with a base-currency amount: exact count and approximate
    median, 90th and 99th percentiles (rank error at most n / ``accuracy``)."""
    rows = bookings_fact.where((F.col("is_gross_booking_flag") == 1) & F.col("total_amount_brl_amt").isNotNull())
    q = rows.groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("nr_bookings"),
        F.percentile_approx("total_amount_brl_amt", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select("partner_id", "nr_bookings", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_top_pickup_locations(stage_searches: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Pickup places whose share of staged searches is at least ``min_share``, with their counts.

    Counting is a partially aggregated group-by, so popular places are combined before the
    shuffle; the share is taken against the total row count, a scalar subquery.
    """
    counts = stage_searches.groupBy("pickup_location_name").agg(F.count(F.lit(1)).alias("est_searches"))
    total = stage_searches.agg(F.count(F.lit(1)).alias("_n")).scalar()
    return counts.where(F.col("est_searches") >= total * min_share).select("pickup_location_name", "est_searches")


# DuckDB reference queries.

SESSIONIZE_EVENTS_SQL = """
WITH e AS (
  SELECT user_id, ts, value,
         CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL
                OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM e
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS nr_events, sum(value) AS total_value
FROM s GROUP BY user_id, sid"""

ROLLING_BOOKING_ZSCORE_SQL = with_ctes(*BOOKINGS_CHAIN, select="""
SELECT *, CASE WHEN rolling_std <> 0 THEN (total_amount_brl_amt - rolling_mean) / rolling_std END AS z_score,
       CASE WHEN rolling_std <> 0 AND abs((total_amount_brl_amt - rolling_mean) / rolling_std) > 3 THEN 1 ELSE 0 END
            AS is_outlier_flag
FROM (SELECT booking_id, partner_id, tsp_booked, total_amount_brl_amt,
             count(total_amount_brl_amt) OVER w AS nr_in_window, avg(total_amount_brl_amt) OVER w AS rolling_mean,
             stddev_pop(total_amount_brl_amt) OVER w AS rolling_std
      FROM build_valid_bookings WHERE total_amount_brl_amt IS NOT NULL AND tsp_booked IS NOT NULL
      WINDOW w AS (PARTITION BY partner_id ORDER BY tsp_booked RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND CURRENT ROW)) t""")
