"""Partner commissions at the rate in force when each booking was made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.operators.lookup import asof_join_timed
from rentwise.plans._sql import with_ctes
from rentwise.plans.intermediate import BOOKINGS_CHAIN, GROSS_STATUSES


def settle_partner_commissions(valid_bookings: DataFrame, raw_partners: DataFrame, partners: DataFrame) -> DataFrame:
    """Commission of each confirmed or completed booking at the partner's rate of that time, and at today's.

    Each partner record takes effect when it was updated, or created if it never was. Bookings before a partner's
    first record are settled at its first rate; those without a time have no rate of their own.
    """
    sold = valid_bookings.where(F.col("booking_status").isin(*GROSS_STATUSES)).select(
        "booking_id", "partner_id", "tsp_booked", F.col("total_amount_brl_amt").alias("revenue_brl"))
    rates = raw_partners.select("partner_id", F.coalesce("updated_at", "created_at").alias("in_force_from"), "commission_rate")
    settled = asof_join_timed(sold, rates, "partner_id", "tsp_booked", "in_force_from", ["commission_rate"])
    today = partners.select("partner_id", F.col("commission_rate_num").alias("current_rate"))
    return settled.join(today, "partner_id", "left").select(
        "booking_id", "partner_id", "tsp_booked", "revenue_brl", "commission_rate", "current_rate",
        (F.col("revenue_brl") * F.col("commission_rate")).alias("commission_brl"),
        (F.col("revenue_brl") * F.col("current_rate")).alias("current_commission_brl"))


def commission_statements(settled: DataFrame) -> DataFrame:
    """One statement per partner and booking month."""
    month = F.to_date(F.date_trunc("MONTH", "tsp_booked"))
    sums = [F.sum(c).alias(c) for c in ("revenue_brl", "commission_brl", "current_commission_brl")]
    return settled.groupBy("partner_id", month.alias("month")).agg(F.count("*").alias("nr_bookings"), *sums)


SETTLE_PARTNER_COMMISSIONS_SQL = with_ctes(*BOOKINGS_CHAIN, ("records", """
SELECT partner_id, coalesce(updated_at, created_at) AS in_force_from, max(commission_rate) AS rate FROM raw_partners GROUP BY ALL"""), ("settled", """
SELECT b.booking_id, b.partner_id, b.tsp_booked, b.total_amount_brl_amt AS revenue_brl,
       if(b.tsp_booked IS NULL, NULL, coalesce(
           (SELECT max_by(rate, in_force_from) FROM records r WHERE r.partner_id = b.partner_id AND in_force_from <= b.tsp_booked),
           (SELECT min_by(rate, in_force_from) FROM records r WHERE r.partner_id = b.partner_id))) AS commission_rate,
       p.commission_rate_num AS current_rate
FROM build_valid_bookings b LEFT JOIN build_partners p ON p.partner_id = b.partner_id
WHERE b.booking_status IN ('confirmed', 'completed')"""), select="""
SELECT *, revenue_brl * commission_rate AS commission_brl, revenue_brl * current_rate AS current_commission_brl FROM settled""")
