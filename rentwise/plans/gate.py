"""Publish each day's bookings only if that day's load passes; keep the others apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.functions import flag
from rentwise.plans._sql import with_ctes
from rentwise.plans.marts import BOOKINGS_FACT_CHAIN, USERS_CHAIN

#: Share of high-value bookings from which a load is held back.
HIGH_VALUE_SHARE = 0.02
REVENUES = ["gross_revenue_amt", "commission_revenue_amt", "gross_revenue_brl_amt", "commission_revenue_brl_amt"]


def checked_bookings(bookings_fact: DataFrame, sessions: DataFrame, users_dim: DataFrame) -> DataFrame:
    """The fact with ``dt_load``, the day of its booking time, and ``is_failed``: the row fails a declared check.

    A row fails if its session or its identified user is unknown, a revenue is negative or no exchange rate was known.
    """
    known_sessions = sessions.select(F.col("session_id").alias("known_session")).distinct()
    known_users = users_dim.select(F.col("user_id").alias("known_user")).distinct()
    joined = bookings_fact.join(known_sessions, F.col("session_id") == F.col("known_session"), "left")
    joined = joined.join(known_users, F.col("user_id") == F.col("known_user"), "left")
    failed = F.col("known_session").isNull() | (F.col("user_id").isNotNull() & F.col("known_user").isNull()) | flag(F.col("is_missing_fx_rate_flag"))
    for revenue in REVENUES:
        failed = failed | flag(F.col(revenue) < 0)
    return joined.select(*bookings_fact.columns, F.to_date("tsp_booked").alias("dt_load"), failed.alias("is_failed"))


def judge_loads(checked: DataFrame, high_value_share: float = HIGH_VALUE_SHARE) -> DataFrame:
    """One verdict per load, from its own rows alone. Bookings without a time form a load with a NULL day."""
    loads = checked.groupBy("dt_load").agg(
        F.count("*").alias("nr_bookings"), F.count_if(F.col("is_high_value_booking") == 1).alias("nr_high_value"), F.count_if("is_failed").alias("nr_failed_rows"))
    passes = (F.col("nr_failed_rows") == 0) & (F.col("nr_high_value") / F.col("nr_bookings") < high_value_share)
    return loads.withColumn("is_published", passes)


def rows_of_loads(checked: DataFrame, verdicts: DataFrame, published: bool) -> DataFrame:
    """The fact rows of the loads that are published, or of those that are not."""
    loads = verdicts.where(F.col("is_published") == published).select(F.col("dt_load").alias("chosen"))
    return checked.join(loads, F.col("dt_load").eqNullSafe(F.col("chosen")), "left_semi").drop("is_failed")


PUBLISH_GATED_LOADS_SQL = with_ctes(*USERS_CHAIN, *BOOKINGS_FACT_CHAIN, select="""
SELECT CAST(tsp_booked AS DATE) AS dt_load, count(*) AS nr_bookings, sum(is_high_value_booking) AS nr_high_value,
       count(*) FILTER (WHERE session_id NOT IN (SELECT session_id FROM build_valid_sessions)
                        OR (user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM build_users_dim)) OR is_missing_fx_rate_flag
                        OR least(gross_revenue_amt, commission_revenue_amt, gross_revenue_brl_amt, commission_revenue_brl_amt) < 0) AS nr_failed_rows,
       nr_failed_rows = 0 AND nr_high_value < 0.02 * nr_bookings AS is_published
FROM build_bookings_fact GROUP BY 1""")
