"""Analytical reports over the facts: funnel, partners, cohorts, fraud signals, revenue trend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentwise.functions import round_half_up, safe_div, to_ntz
from rentwise.operators.funnel import funnel
from rentwise.operators.stats import zscore_outliers
from rentwise.plans._sql import with_ctes
from rentwise.plans.intermediate import BOOKINGS_CHAIN, CANCELLATIONS_CHAIN, SEARCHES_CHAIN, count_search_bursts
from rentwise.plans.marts import BOOKINGS_FACT_CHAIN, SESSIONS_FACT_CHAIN, USERS_CHAIN
from rentwise.plans.staging import LATEST_BOOKINGS_CTE, STAGE_BOOKINGS_CTE, STAGE_SEARCHES_CTE


def conversion_funnel(sessions_fact: DataFrame) -> DataFrame:
    """Per country and device: sessions, sessions with a search, sessions with a confirmed or
    completed booking (a search is not required), and three ratios rounded to 4 decimals."""
    g = sessions_fact.groupBy("country_code", "device_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("has_search_flag").cast(T.LongType()).alias("sessions_with_search"),
        F.sum("has_valid_booking_flag").cast(T.LongType()).alias("sessions_with_booking"),
    )
    return g.select(
        "*",
        round_half_up("sessions_with_search", "sessions", 4).alias("session_to_search"),
        round_half_up("sessions_with_booking", "sessions_with_search", 4).alias("search_to_booking"),
        round_half_up("sessions_with_booking", "sessions", 4).alias("session_to_booking"),
    ).orderBy(F.desc("sessions"), "country_code", "device_type")


def top_partners_by_revenue(
    bookings_fact: DataFrame, anchor: str = "2025-03-31", days: int = 90, k: int = 10, revenue: str = "gross_revenue_amt"
) -> DataFrame:
    """The ``k`` partners with the greatest gross revenue from non-cancelled bookings made on or
    after ``anchor`` minus ``days`` (no upper bound; pending and no-show bookings count at 0).

    ``revenue`` names the summed column. The default adds amounts in the currencies they were paid
    in; "gross_revenue_brl_amt" compares partners in one currency."""
    since = F.date_sub(F.lit(anchor).cast(T.DateType()), days).cast(T.TimestampNTZType())
    recent = bookings_fact.where((F.col("tsp_booked") >= since) & (F.col("is_cancelled_booking_flag") == 0))
    g = recent.groupBy("partner_id", "partner_name").agg(
        F.sum(revenue).alias("total_revenue"), F.count(F.lit(1)).alias("total_bookings")
    )
    return g.orderBy(F.desc("total_revenue"), "partner_id").limit(k)


def user_gross_revenue(bookings_fact: DataFrame, revenue: str = "gross_revenue_amt") -> DataFrame:
    return bookings_fact.groupBy("user_id").agg(F.sum(revenue).alias("_lifetime_revenue"))


def cohort_lifetime_value(users_dim: DataFrame, bookings_fact: DataFrame, revenue: str = "gross_revenue_amt") -> DataFrame:
    """Per month of first session: users, their total gross revenue (non-buyers count as 0) and
    the mean per user rounded to 2 decimals. ``revenue`` is as in ``top_partners_by_revenue``."""
    cohorts = users_dim.select("user_id", to_ntz(F.date_trunc("MONTH", "first_session_at")).alias("cohort_month"))
    joined = cohorts.join(user_gross_revenue(bookings_fact, revenue), "user_id", "left")
    g = joined.groupBy("cohort_month").agg(
        F.count_distinct("user_id").alias("users"),
        F.sum(F.coalesce("_lifetime_revenue", F.lit(0.0))).alias("total_ltv"),
    )
    return g.withColumn("avg_ltv_per_user", F.round(safe_div("total_ltv", "users"), 2)).orderBy("cohort_month")


def suspicious_search_sessions(sessions_fact: DataFrame, threshold: int = 40) -> DataFrame:
    """Sessions whose peak five-minute search count exceeds ``threshold``."""
    return (
        sessions_fact.where(F.col("max_search_intensity") > threshold)
        .select("session_id", "user_id", "country_code", "device_type", "nr_searches", "max_search_intensity")
        .orderBy(F.desc("max_search_intensity"), "session_id")
    )


def partner_cancellation_outliers(bookings_fact: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Cancelled share of each partner's bookings, z-score against the unweighted mean over
    partners, and a flag when its magnitude exceeds ``threshold``."""
    rates = bookings_fact.groupBy("partner_id", "partner_name").agg(
        F.count(F.lit(1)).alias("total_bookings"),
        F.sum("is_cancelled_booking_flag").cast(T.LongType()).alias("total_cancellations"),
    ).withColumn("cancellation_rate", safe_div("total_cancellations", "total_bookings"))
    return zscore_outliers(rates, "cancellation_rate", threshold).orderBy(F.desc("cancellation_rate"), "partner_id")


def glossary_kpis(sessions_fact: DataFrame, bookings_fact: DataFrame) -> DataFrame:
    """Session conversion rate, mean ticket of gross bookings in the base currency, and
    cancelled over gross bookings, in one row."""
    s = sessions_fact.agg(
        F.count(F.lit(1)).alias("nr_sessions"),
        F.count_if(F.col("has_valid_booking_flag") == 1).alias("nr_converted_sessions"),
    )
    status = F.col("booking_status")
    gross = status.isin("confirmed", "completed")
    b = bookings_fact.agg(
        F.count_if(gross).alias("nr_gross_bookings"),
        F.avg(F.when(gross, F.col("total_amount_brl_amt"))).alias("avg_ticket_brl"),
        F.count_if(status == "cancelled").alias("nr_cancelled_bookings"),
    )
    booking_side = [b.select(c).scalar().alias(c) for c in ("nr_gross_bookings", "avg_ticket_brl", "nr_cancelled_bookings")]
    return s.select("*", *booking_side).select(
        "nr_sessions",
        "nr_converted_sessions",
        safe_div("nr_converted_sessions", "nr_sessions").alias("conversion_rate"),
        "nr_gross_bookings",
        "avg_ticket_brl",
        "nr_cancelled_bookings",
        safe_div("nr_cancelled_bookings", "nr_gross_bookings").alias("cancellation_rate"),
    )


def booking_velocity_alerts(stage_bookings: DataFrame, min_count: int = 4) -> DataFrame:
    """Identified users with ``min_count`` or more bookings on one calendar day."""
    rows = stage_bookings.where(F.col("user_id").isNotNull() & F.col("tsp_booked").isNotNull())
    g = rows.groupBy("user_id", F.to_date("tsp_booked").alias("dt_booking")).agg(
        F.count(F.lit(1)).alias("nr_bookings"), F.sum("total_amount_amt").alias("total_amount_amt")
    )
    return g.where(F.col("nr_bookings") >= min_count)


def session_search_intensity(stage_searches: DataFrame) -> DataFrame:
    """Per session over all staged searches (bots and unknown sessions included): search count,
    uncapped peak five-minute count, first and last search time."""
    counted = count_search_bursts(stage_searches)
    return counted.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("nr_searches"),
        F.max("nr_searches_5min").alias("max_searches_5min"),
        F.min("tsp_searched").alias("first_search_at"),
        F.max("tsp_searched").alias("last_search_at"),
    )


def monthly_revenue_trend(bookings_fact: DataFrame) -> DataFrame:
    """Per booking month: bookings, gross and cancelled bookings, gross and commission revenue in
    the base currency (missing rates skipped) and the mean ticket over converted gross bookings."""
    month = F.to_date(F.date_trunc("MONTH", "tsp_booked")).alias("month")
    g = bookings_fact.groupBy(month).agg(
        F.count(F.lit(1)).alias("nr_bookings"),
        F.sum("is_gross_booking_flag").cast(T.LongType()).alias("nr_gross_bookings"),
        F.sum("is_cancelled_booking_flag").cast(T.LongType()).alias("nr_cancelled_bookings"),
        F.sum("gross_revenue_brl_amt").alias("gross_revenue_brl"),
        F.sum("commission_revenue_brl_amt").alias("commission_revenue_brl"),
        F.count_if((F.col("is_gross_booking_flag") == 1) & F.col("is_missing_fx_rate_flag")).alias("nr_missing_rate"),
    )
    priced = F.col("nr_gross_bookings") - F.col("nr_missing_rate")
    return g.withColumn("avg_ticket_brl", safe_div("gross_revenue_brl", F.when(priced != 0, priced)))


def cancellation_breakdown(cancellations: DataFrame) -> DataFrame:
    """Cancellations by reason and initiator with refunds, anomalies and late cancellations."""
    return cancellations.groupBy("cancellation_reason", "cancelled_by").agg(
        F.count(F.lit(1)).alias("nr_cancellations"),
        F.count_distinct("booking_id").alias("nr_bookings"),
        F.sum("refund_amount_amt").alias("total_refund_amt"),
        F.count_if("is_refund_anomaly_flag").alias("nr_refund_anomalies"),
        F.count_if("is_late_cancellation_flag").alias("nr_late_cancellations"),
        F.avg("days_before_pickup_qty").alias("avg_days_before_pickup"),
    )


def fx_rate_coverage(valid_bookings_with_rate_day: DataFrame) -> DataFrame:
    """Per currency and booking month: valid bookings, those without a usable rate, and the
    largest age in days of the dated rate applied."""
    b = valid_bookings_with_rate_day
    return b.groupBy(
        F.upper(F.trim("currency_code")).alias("currency"), F.to_date(F.date_trunc("MONTH", "tsp_booked")).alias("month")
    ).agg(
        F.count(F.lit(1)).alias("nr_bookings"),
        F.count_if("is_missing_fx_rate_flag").alias("nr_missing_rate"),
        F.max(F.datediff(F.to_date("tsp_booked"), F.col("rate_date_day"))).alias("max_rate_age_days"),
    )


# DuckDB reference queries.

CONVERSION_FUNNEL_SQL = with_ctes(*SESSIONS_FACT_CHAIN, select="""
SELECT country_code, device_type, sessions, sessions_with_search, sessions_with_booking,
       CASE WHEN sessions > 0 THEN ((((2 * sessions_with_search * 10000 + sessions) // (2 * sessions)))::DOUBLE / 10000)::DECIMAL(10,4) END
            AS session_to_search,
       CASE WHEN sessions_with_search > 0 THEN ((((2 * sessions_with_booking * 10000 + sessions_with_search)
            // (2 * sessions_with_search)))::DOUBLE / 10000)::DECIMAL(10,4) END AS search_to_booking,
       CASE WHEN sessions > 0 THEN ((((2 * sessions_with_booking * 10000 + sessions) // (2 * sessions)))::DOUBLE / 10000)::DECIMAL(10,4) END
            AS session_to_booking
FROM (SELECT country_code, device_type, count(*) AS sessions, sum(has_search_flag)::BIGINT AS sessions_with_search,
             sum(has_valid_booking_flag)::BIGINT AS sessions_with_booking
      FROM build_sessions_fact GROUP BY 1, 2) g
ORDER BY sessions DESC""")

TOP_PARTNERS_BY_REVENUE_SQL = with_ctes(*BOOKINGS_FACT_CHAIN, select="""
SELECT partner_id, partner_name, sum(gross_revenue_amt) AS total_revenue, count(*) AS total_bookings
FROM build_bookings_fact
WHERE tsp_booked >= TIMESTAMP '2024-12-31 00:00:00' AND is_cancelled_booking_flag = 0
GROUP BY 1, 2 ORDER BY total_revenue DESC, partner_id LIMIT 10""")

COHORT_LIFETIME_VALUE_SQL = with_ctes(*USERS_CHAIN, *BOOKINGS_FACT_CHAIN, select="""
SELECT date_trunc('month', u.first_session_at)::TIMESTAMP AS cohort_month, count(DISTINCT u.user_id) AS users,
       sum(coalesce(r.rev, 0.0)) AS total_ltv, round(sum(coalesce(r.rev, 0.0)) / count(DISTINCT u.user_id), 2) AS avg_ltv_per_user
FROM build_users_dim u
LEFT JOIN (SELECT user_id, sum(gross_revenue_amt) AS rev FROM build_bookings_fact GROUP BY 1) r ON u.user_id = r.user_id
GROUP BY 1 ORDER BY 1""")

SUSPICIOUS_SEARCH_SESSIONS_SQL = with_ctes(*SESSIONS_FACT_CHAIN, select="""
SELECT session_id, user_id, country_code, device_type, nr_searches, max_search_intensity
FROM build_sessions_fact WHERE max_search_intensity > 40 ORDER BY max_search_intensity DESC""")

PARTNER_CANCELLATION_OUTLIERS_SQL = with_ctes(*BOOKINGS_FACT_CHAIN, select="""
SELECT r.*, s.avg_rate, s.std_rate,
       CASE WHEN s.std_rate <> 0 THEN (r.cancellation_rate - s.avg_rate) / s.std_rate END AS z_score,
       CASE WHEN s.std_rate <> 0 AND abs((r.cancellation_rate - s.avg_rate) / s.std_rate) > 2 THEN 1 ELSE 0 END
            AS is_outlier_flag
FROM (SELECT partner_id, partner_name, count(*) AS total_bookings, sum(is_cancelled_booking_flag)::BIGINT AS total_cancellations,
             sum(is_cancelled_booking_flag) / count(*) AS cancellation_rate
      FROM build_bookings_fact GROUP BY 1, 2) r,
     (SELECT avg(cancellation_rate) AS avg_rate, stddev_pop(cancellation_rate) AS std_rate
      FROM (SELECT sum(is_cancelled_booking_flag) / count(*) AS cancellation_rate
            FROM build_bookings_fact GROUP BY partner_id, partner_name) x) s
ORDER BY r.cancellation_rate DESC""")

GLOSSARY_KPIS_SQL = with_ctes(*SESSIONS_FACT_CHAIN, *BOOKINGS_FACT_CHAIN, select="""
SELECT s.nr_sessions, s.nr_converted_sessions,
       CASE WHEN s.nr_sessions > 0 THEN s.nr_converted_sessions / s.nr_sessions END AS conversion_rate,
       b.nr_gross_bookings, b.avg_ticket_brl, b.nr_cancelled_bookings,
       CASE WHEN b.nr_gross_bookings > 0 THEN b.nr_cancelled_bookings / b.nr_gross_bookings END AS cancellation_rate
FROM (SELECT count(*) AS nr_sessions, count(*) FILTER (WHERE has_valid_booking_flag = 1) AS nr_converted_sessions
      FROM build_sessions_fact) s,
     (SELECT count(*) FILTER (WHERE booking_status IN ('confirmed', 'completed')) AS nr_gross_bookings,
             avg(total_amount_brl_amt) FILTER (WHERE booking_status IN ('confirmed', 'completed')) AS avg_ticket_brl,
             count(*) FILTER (WHERE booking_status = 'cancelled') AS nr_cancelled_bookings
      FROM build_bookings_fact) b""")

BOOKING_VELOCITY_ALERTS_SQL = with_ctes(LATEST_BOOKINGS_CTE, STAGE_BOOKINGS_CTE, select="""
SELECT user_id, CAST(tsp_booked AS DATE) AS dt_booking, count(*) AS nr_bookings, sum(total_amount_amt) AS total_amount_amt
FROM stage_bookings WHERE user_id IS NOT NULL AND tsp_booked IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 4""")

SESSION_SEARCH_INTENSITY_SQL = with_ctes(STAGE_SEARCHES_CTE, select="""
SELECT session_id, count(*) AS nr_searches, max(c) AS max_searches_5min, min(tsp_searched) AS first_search_at,
       max(tsp_searched) AS last_search_at
FROM (SELECT *, count(*) OVER (PARTITION BY session_id ORDER BY tsp_searched
                               RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING AND CURRENT ROW) AS c
      FROM stage_searches) t
GROUP BY 1""")

MONTHLY_REVENUE_TREND_SQL = with_ctes(*BOOKINGS_FACT_CHAIN, select="""
SELECT *, CASE WHEN nr_gross_bookings - nr_missing_rate <> 0
               THEN gross_revenue_brl / (nr_gross_bookings - nr_missing_rate) END AS avg_ticket_brl
FROM (SELECT CAST(date_trunc('month', tsp_booked) AS DATE) AS month, count(*) AS nr_bookings,
             sum(is_gross_booking_flag)::BIGINT AS nr_gross_bookings, sum(is_cancelled_booking_flag)::BIGINT AS nr_cancelled_bookings,
             sum(gross_revenue_brl_amt) AS gross_revenue_brl, sum(commission_revenue_brl_amt) AS commission_revenue_brl,
             count(*) FILTER (WHERE is_gross_booking_flag = 1 AND is_missing_fx_rate_flag) AS nr_missing_rate
      FROM build_bookings_fact GROUP BY 1) g""")

CANCELLATION_BREAKDOWN_SQL = with_ctes(*CANCELLATIONS_CHAIN, select="""
SELECT cancellation_reason, cancelled_by, count(*) AS nr_cancellations, count(DISTINCT booking_id) AS nr_bookings,
       sum(refund_amount_amt) AS total_refund_amt, count(*) FILTER (WHERE is_refund_anomaly_flag) AS nr_refund_anomalies,
       count(*) FILTER (WHERE is_late_cancellation_flag) AS nr_late_cancellations,
       avg(days_before_pickup_qty) AS avg_days_before_pickup
FROM build_cancellations GROUP BY 1, 2""")

FX_RATE_COVERAGE_SQL = with_ctes(*BOOKINGS_CHAIN, select="""
SELECT upper(trim(currency_code)) AS currency, CAST(date_trunc('month', tsp_booked) AS DATE) AS month,
       count(*) AS nr_bookings, count(*) FILTER (WHERE is_missing_fx_rate_flag) AS nr_missing_rate,
       max(date_diff('day', rate_date_day, CAST(tsp_booked AS DATE)))::INTEGER AS max_rate_age_days
FROM valid_bookings_rated GROUP BY 1, 2""")


def campaign_conversion_funnel(sessions_fact: DataFrame) -> DataFrame:
    """Per UTM source and campaign: sessions, sessions with a search and with a confirmed or
    completed booking, base-currency revenue, and the guarded conversion ratios."""
    measures = {
        "sessions": F.count(F.lit(1)),
        "sessions_with_search": F.sum("has_search_flag").cast(T.LongType()),
        "sessions_with_booking": F.sum("has_valid_booking_flag").cast(T.LongType()),
        "total_revenue_amt": F.sum("total_revenue_amt"),
    }
    ratios = {
        "session_to_search": ("sessions_with_search", "sessions"),
        "session_to_booking": ("sessions_with_booking", "sessions"),
        "revenue_per_session": ("total_revenue_amt", "sessions"),
    }
    return funnel(sessions_fact, ["utm_source", "utm_campaign"], measures, ratios)


def partner_click_to_booking(valid_searches: DataFrame, bookings_fact: DataFrame) -> DataFrame:
    """Per partner: clicks in valid searches, sessions that clicked it, gross bookings, bookings
    made in a session that clicked it, and bookings per click. Both sides are reduced to one row
    per partner (or partner and session) before they meet."""
    clicks = valid_searches.where(F.col("valid_partner_id").isNotNull()).select(
        F.col("valid_partner_id").alias("partner_id"), "session_id"
    )
    per_partner = clicks.groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("nr_clicks"), F.count_distinct("session_id").alias("nr_clicking_sessions")
    )
    gross = bookings_fact.where(F.col("is_gross_booking_flag") == 1)
    clicked_sessions = clicks.select("partner_id", "session_id").distinct()
    after_click = gross.join(clicked_sessions, ["partner_id", "session_id"], "left_semi").groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("nr_bookings_after_click")
    )
    booked = gross.groupBy("partner_id").agg(F.count(F.lit(1)).alias("nr_gross_bookings"))
    partners = per_partner.select("partner_id").union(booked.select("partner_id")).distinct()
    out = partners.join(per_partner, "partner_id", "left").join(booked, "partner_id", "left").join(after_click, "partner_id", "left")
    zero = F.lit(0).cast(T.LongType())
    out = out.select(
        "partner_id",
        F.coalesce("nr_clicks", zero).alias("nr_clicks"),
        F.coalesce("nr_clicking_sessions", zero).alias("nr_clicking_sessions"),
        F.coalesce("nr_gross_bookings", zero).alias("nr_gross_bookings"),
        F.coalesce("nr_bookings_after_click", zero).alias("nr_bookings_after_click"),
    )
    return out.withColumn("bookings_per_click", safe_div("nr_bookings_after_click", "nr_clicks"))


CAMPAIGN_CONVERSION_FUNNEL_SQL = with_ctes(*SESSIONS_FACT_CHAIN, select="""
SELECT utm_source, utm_campaign, count(*) AS sessions, sum(has_search_flag)::BIGINT AS sessions_with_search,
       sum(has_valid_booking_flag)::BIGINT AS sessions_with_booking, sum(total_revenue_amt) AS total_revenue_amt,
       sum(has_search_flag) / count(*) AS session_to_search, sum(has_valid_booking_flag) / count(*) AS session_to_booking,
       sum(total_revenue_amt) / count(*) AS revenue_per_session
FROM build_sessions_fact GROUP BY 1, 2""")

PARTNER_CLICK_TO_BOOKING_SQL = with_ctes(*SEARCHES_CHAIN, *BOOKINGS_FACT_CHAIN, ("clicks", """
SELECT valid_partner_id AS partner_id, session_id FROM build_valid_searches WHERE valid_partner_id IS NOT NULL"""), select="""
SELECT p.partner_id, coalesce(c.n, 0) AS nr_clicks, coalesce(c.s, 0) AS nr_clicking_sessions,
       coalesce(g.n, 0) AS nr_gross_bookings, coalesce(a.n, 0) AS nr_bookings_after_click,
       CASE WHEN coalesce(c.n, 0) > 0 THEN coalesce(a.n, 0) / c.n END AS bookings_per_click
FROM (SELECT partner_id FROM clicks UNION SELECT partner_id FROM build_bookings_fact WHERE is_gross_booking_flag = 1) p
LEFT JOIN (SELECT partner_id, count(*) AS n, count(DISTINCT session_id) AS s FROM clicks GROUP BY 1) c USING (partner_id)
LEFT JOIN (SELECT partner_id, count(*) AS n FROM build_bookings_fact WHERE is_gross_booking_flag = 1 GROUP BY 1) g USING (partner_id)
LEFT JOIN (SELECT b.partner_id, count(*) AS n FROM build_bookings_fact b
           WHERE b.is_gross_booking_flag = 1
             AND EXISTS (SELECT 1 FROM clicks k WHERE k.partner_id = b.partner_id AND k.session_id = b.session_id)
           GROUP BY 1) a USING (partner_id)""")


def partner_daily_performance(bookings_fact: DataFrame) -> DataFrame:
    """Per partner and booking day: bookings, gross and cancelled bookings, gross and commission
    revenue in the base currency (missing rates skipped), for partner account reviews."""
    return bookings_fact.groupBy("partner_id", "partner_name", F.to_date("tsp_booked").alias("dt_booking")).agg(
        F.count(F.lit(1)).alias("nr_bookings"),
        F.sum("is_gross_booking_flag").cast(T.LongType()).alias("nr_gross_bookings"),
        F.sum("is_cancelled_booking_flag").cast(T.LongType()).alias("nr_cancelled_bookings"),
        F.sum("gross_revenue_brl_amt").alias("gross_revenue_brl"),
        F.sum("commission_revenue_brl_amt").alias("commission_revenue_brl"),
    )


PARTNER_DAILY_PERFORMANCE_SQL = with_ctes(*BOOKINGS_FACT_CHAIN, select="""
SELECT partner_id, partner_name, CAST(tsp_booked AS DATE) AS dt_booking, count(*) AS nr_bookings,
       sum(is_gross_booking_flag)::BIGINT AS nr_gross_bookings, sum(is_cancelled_booking_flag)::BIGINT AS nr_cancelled_bookings,
       sum(gross_revenue_brl_amt) AS gross_revenue_brl, sum(commission_revenue_brl_amt) AS commission_revenue_brl
FROM build_bookings_fact GROUP BY 1, 2, 3""")


def refund_exposure_by_partner(cancellations: DataFrame, stage_bookings: DataFrame) -> DataFrame:
    """Per partner and month of cancellation: cancellations, refunds above the booking total and
    the excess refunded, late cancellations and all refunds (transaction currencies, as stored)."""
    partner_of = stage_bookings.select("booking_id", "partner_id")
    c = cancellations.join(partner_of, "booking_id")
    excess = F.when(F.col("is_refund_anomaly_flag"), F.col("refund_amount_amt") - F.col("total_amount_amt"))
    return c.groupBy("partner_id", F.to_date(F.date_trunc("MONTH", "tsp_cancelled")).alias("month")).agg(
        F.count(F.lit(1)).alias("nr_cancellations"),
        F.count_if("is_refund_anomaly_flag").alias("nr_refund_anomalies"),
        F.coalesce(F.sum(excess), F.lit(0.0)).alias("refund_excess_amt"),
        F.count_if("is_late_cancellation_flag").alias("nr_late_cancellations"),
        F.sum("refund_amount_amt").alias("total_refund_amt"),
    )


REFUND_EXPOSURE_BY_PARTNER_SQL = with_ctes(*CANCELLATIONS_CHAIN, select="""
SELECT b.partner_id, CAST(date_trunc('month', c.tsp_cancelled) AS DATE) AS month, count(*) AS nr_cancellations,
       count(*) FILTER (WHERE c.is_refund_anomaly_flag) AS nr_refund_anomalies,
       coalesce(sum(CASE WHEN c.is_refund_anomaly_flag THEN c.refund_amount_amt - c.total_amount_amt END), 0.0)
            AS refund_excess_amt,
       count(*) FILTER (WHERE c.is_late_cancellation_flag) AS nr_late_cancellations, sum(c.refund_amount_amt) AS total_refund_amt
FROM build_cancellations c JOIN stage_bookings b USING (booking_id)
GROUP BY 1, 2""")
