"""Staging: one cleaned current version per raw record.

Each function takes the raw DataFrame (read with its declared schema) and returns the staged
view. The order of the steps matters and is fixed: sessions drop bots before choosing the
newest version, bookings choose the newest version before the amount filter, searches choose
before the date filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwise.functions import title_case
from rentwise.operators.dedup import keep_latest, newest_first, tie_breakers
from rentwise.plans._sql import title_case_sql, with_ctes

UNKNOWN = "unknown"


def stage_partners(raw: DataFrame) -> DataFrame:
    """Newest record per partner by ``updated_at`` (a NULL update ranks last); names, tier and
    status lower-cased, country upper-cased."""
    latest = keep_latest(
        raw,
        ["partner_id"],
        [newest_first("updated_at", nulls_first=False),
         *tie_breakers(["created_at", "status", "tier", "commission_rate", "partner_name", "country", "contact_email"])],
    )
    return latest.select(
        "partner_id",
        F.lower("partner_name").alias("partner_name"),
        F.upper("country").alias("country_code"),
        F.lower("tier").alias("tier_name"),
        F.lower("status").alias("partner_status"),
        F.col("commission_rate").alias("commission_rate_num"),
        F.col("created_at").alias("tsp_created"),
        F.col("updated_at").alias("tsp_updated"),
        F.col("contact_email").alias("email"),
    )


def human_sessions(raw: DataFrame) -> DataFrame:
    """All versions of sessions that are not from bots (``is_bot`` false; NULL counts as not human)."""
    return raw.where(F.col("is_bot") == F.lit(False))


def latest_human_sessions(raw: DataFrame) -> DataFrame:
    """The newest version of each session by ``started_at`` (NULL ranks newest) among rows that are
    not from bots (``is_bot`` false; NULL counts as not human)."""
    return keep_latest(human_sessions(raw), ["session_id"], newest_session_first())


SESSION_TIEBREAK = ["ended_at", "user_id", "channel", "device", "country", "page_views", "utm_source", "utm_campaign"]


def newest_session_first(tiebreak: Sequence[str] = SESSION_TIEBREAK) -> list[Column]:
    """The order of versions of one session."""
    return [newest_first("started_at"), *tie_breakers(tiebreak)]


def stage_session_users(raw: DataFrame) -> DataFrame:
    """Only id, user and start of each staged session.

    Versions that tie as far as the user agree in all three, so the columns after it decide nothing here and are not shuffled.
    """
    upto_user = SESSION_TIEBREAK[:SESSION_TIEBREAK.index("user_id") + 1]
    latest = keep_latest(human_sessions(raw), ["session_id"], newest_session_first(upto_user))
    return latest.select("session_id", "user_id", F.col("started_at").alias("tsp_started"))


def stage_sessions(raw: DataFrame) -> DataFrame:
    """The newest human version of each session; text normalised, UTM fields defaulted."""
    latest = latest_human_sessions(raw)
    return latest.select(
        "session_id",
        "user_id",
        F.lower("channel").alias("channel_name"),
        F.lower("device").alias("device_type"),
        F.upper("country").alias("country_code"),
        F.col("is_bot").alias("is_bot_flag"),
        F.col("started_at").alias("tsp_started"),
        F.col("ended_at").alias("tsp_ended"),
        F.col("page_views").alias("page_views_qty"),
        F.coalesce("utm_source", F.lit(UNKNOWN)).alias("utm_source"),
        F.coalesce("utm_campaign", F.lit(UNKNOWN)).alias("utm_campaign"),
    )


def search_dates_ok() -> Column:
    """True unless a raw search has a reversed date range."""
    return F.col("dropoff_date").isNull() | (F.col("dropoff_date") >= F.col("pickup_date"))


def stage_searches(raw: DataFrame) -> DataFrame:
    """Newest version per search, then rows with a reversed date range dropped (a missing
    drop-off keeps the row); place names title-cased, category lower-cased."""
    # Rows sharing a search id are copies, so the newest-first order needs no tie-breaker and
    # the scan reads only the columns a job uses.
    latest = keep_latest(raw, ["search_id"], [newest_first("searched_at")])
    return latest.where(search_dates_ok()).select(
        "search_id",
        "session_id",
        F.col("searched_at").alias("tsp_searched"),
        title_case("pickup_location").alias("pickup_location_name"),
        title_case("dropoff_location").alias("dropoff_location_name"),
        F.col("pickup_date").alias("dt_pickup"),
        F.col("dropoff_date").alias("dt_dropoff"),
        F.lower("car_category").alias("car_category_name"),
        F.col("num_results").alias("results_qty"),
        "partner_id_clicked",
        F.col("price_shown").alias("price_shown_amt"),
    )


BOOKING_TIEBREAK = ["status", "total_amount", "session_id", "user_id", "partner_id", "pickup_date", "dropoff_date",
                    "pickup_location", "car_category", "daily_rate", "currency", "payment_method"]


def latest_booking_versions(raw: DataFrame) -> DataFrame:
    """The newest raw version of each booking (a NULL ``booked_at`` ranks newest)."""
    return keep_latest(raw, ["booking_id"], [newest_first("booked_at"), *tie_breakers(BOOKING_TIEBREAK)])


def latest_arrivals(arrivals: DataFrame, keys: Sequence[str] = ("booking_id",)) -> DataFrame:
    """The newest delivered version per ``keys``; of versions booked at the same time, the one that arrived last."""
    return keep_latest(arrivals, keys, [newest_first("booked_at"), F.desc("ingested_at"), F.desc("arrival_id")])


def conform_bookings(latest: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Amount filter and text normalisation applied to chosen booking versions; ``keep`` names further columns."""
    return latest.where(F.col("total_amount") > 0).select(
        *keep,
        "booking_id",
        "session_id",
        "user_id",
        "partner_id",
        F.col("booked_at").alias("tsp_booked"),
        F.col("pickup_date").alias("dt_pickup"),
        F.col("dropoff_date").alias("dt_dropoff"),
        title_case("pickup_location").alias("pickup_location_name"),
        F.lower("car_category").alias("car_category_name"),
        F.col("daily_rate").alias("daily_rate_amt"),
        F.col("total_amount").alias("total_amount_amt"),
        F.col("currency").alias("currency_code"),
        F.lower("status").alias("booking_status"),
        F.coalesce("payment_method", F.lit(UNKNOWN)).alias("payment_method_name"),
    )


def stage_bookings(raw: DataFrame) -> DataFrame:
    """Newest version per booking, then only positive amounts: an invalid newest version removes
    the booking even when an older version was valid."""
    return conform_bookings(latest_booking_versions(raw))


def stage_cancellations(raw: DataFrame) -> DataFrame:
    """Newest version per cancellation id; missing reason, actor and refund status become
    'unknown'. Two cancellations of one booking with different ids both stay."""
    # Rows sharing a cancellation id are copies: no tie-breaker is needed.
    latest = keep_latest(raw, ["cancellation_id"], [newest_first("cancelled_at")])
    return latest.select(
        "cancellation_id",
        "booking_id",
        F.col("cancelled_at").alias("tsp_cancelled"),
        F.coalesce("reason", F.lit(UNKNOWN)).alias("cancellation_reason"),
        F.coalesce("cancelled_by", F.lit(UNKNOWN)).alias("cancelled_by"),
        F.col("refund_amount").alias("refund_amount_amt"),
        F.coalesce("refund_status", F.lit(UNKNOWN)).alias("refund_status"),
        F.col("days_before_pickup").alias("days_before_pickup_qty"),
    )


def load_exchange_rates(seed: DataFrame) -> DataFrame:
    """Typed daily rates with upper-cased (untrimmed) currency codes; rows are not deduplicated."""
    return seed.select(
        "date_day",
        F.upper("from_currency_code").alias("from_currency_code"),
        F.upper("to_currency_code").alias("to_currency_code"),
        "exchange_rate",
    )


# DuckDB reference queries over the raw tables, registered as views under their own names.

STAGE_PARTNERS_CTE = ("stage_partners", """
SELECT partner_id, lower(partner_name) AS partner_name, upper(country) AS country_code, lower(tier) AS tier_name,
       lower(status) AS partner_status, commission_rate AS commission_rate_num, created_at AS tsp_created,
       updated_at AS tsp_updated, contact_email AS email
FROM (SELECT *, row_number() OVER (PARTITION BY partner_id ORDER BY updated_at DESC NULLS LAST,
        created_at ASC NULLS LAST, status ASC NULLS LAST, tier ASC NULLS LAST, commission_rate ASC NULLS LAST,
        partner_name ASC NULLS LAST, country ASC NULLS LAST, contact_email ASC NULLS LAST) AS rn
      FROM raw_partners) t
WHERE rn = 1""")

STAGE_SESSIONS_CTE = ("stage_sessions", """
SELECT session_id, user_id, lower(channel) AS channel_name, lower(device) AS device_type, upper(country) AS country_code,
       is_bot AS is_bot_flag, started_at AS tsp_started, ended_at AS tsp_ended, page_views AS page_views_qty,
       coalesce(utm_source, 'unknown') AS utm_source, coalesce(utm_campaign, 'unknown') AS utm_campaign
FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY started_at DESC NULLS FIRST,
        ended_at ASC NULLS LAST, user_id ASC NULLS LAST, channel ASC NULLS LAST, device ASC NULLS LAST,
        country ASC NULLS LAST, page_views ASC NULLS LAST, utm_source ASC NULLS LAST, utm_campaign ASC NULLS LAST) AS rn
      FROM raw_sessions WHERE is_bot = false) t
WHERE rn = 1""")

STAGE_SEARCHES_CTE = ("stage_searches", f"""
SELECT search_id, session_id, searched_at AS tsp_searched,
       {title_case_sql('pickup_location')} AS pickup_location_name,
       {title_case_sql('dropoff_location')} AS dropoff_location_name,
       pickup_date AS dt_pickup, dropoff_date AS dt_dropoff, lower(car_category) AS car_category_name,
       num_results AS results_qty, partner_id_clicked, price_shown AS price_shown_amt
FROM (SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY searched_at DESC NULLS FIRST) AS rn
      FROM raw_searches) t
WHERE rn = 1 AND (dropoff_date IS NULL OR dropoff_date >= pickup_date)""")

LATEST_BOOKINGS_CTE = ("latest_bookings", """
SELECT * EXCLUDE (rn)
FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY booked_at DESC NULLS FIRST,
        status ASC NULLS LAST, total_amount ASC NULLS LAST, session_id ASC NULLS LAST, user_id ASC NULLS LAST,
        partner_id ASC NULLS LAST, pickup_date ASC NULLS LAST, dropoff_date ASC NULLS LAST,
        pickup_location ASC NULLS LAST, car_category ASC NULLS LAST, daily_rate ASC NULLS LAST,
        currency ASC NULLS LAST, payment_method ASC NULLS LAST) AS rn
      FROM raw_bookings) t
WHERE rn = 1""")

STAGE_BOOKINGS_CTE = ("stage_bookings", f"""
SELECT booking_id, session_id, user_id, partner_id, booked_at AS tsp_booked, pickup_date AS dt_pickup,
       dropoff_date AS dt_dropoff, {title_case_sql('pickup_location')} AS pickup_location_name,
       lower(car_category) AS car_category_name, daily_rate AS daily_rate_amt, total_amount AS total_amount_amt,
       currency AS currency_code, lower(status) AS booking_status,
       coalesce(payment_method, 'unknown') AS payment_method_name
FROM latest_bookings
WHERE total_amount > 0""")

STAGE_CANCELLATIONS_CTE = ("stage_cancellations", """
SELECT cancellation_id, booking_id, cancelled_at AS tsp_cancelled, coalesce(reason, 'unknown') AS cancellation_reason,
       coalesce(cancelled_by, 'unknown') AS cancelled_by, refund_amount AS refund_amount_amt,
       coalesce(refund_status, 'unknown') AS refund_status, days_before_pickup AS days_before_pickup_qty
FROM (SELECT *, row_number() OVER (PARTITION BY cancellation_id ORDER BY cancelled_at DESC NULLS FIRST) AS rn
      FROM raw_cancellations) t
WHERE rn = 1""")

EXCHANGE_RATES_CTE = ("dim_exchange_rates", """
SELECT date_day, upper(from_currency_code) AS from_currency_code, upper(to_currency_code) AS to_currency_code,
       exchange_rate
FROM exchange_rates""")

STAGE_PARTNERS_SQL = with_ctes(STAGE_PARTNERS_CTE, select="SELECT * FROM stage_partners")
STAGE_SESSIONS_SQL = with_ctes(STAGE_SESSIONS_CTE, select="SELECT * FROM stage_sessions")
STAGE_SEARCHES_SQL = with_ctes(STAGE_SEARCHES_CTE, select="SELECT * FROM stage_searches")
STAGE_BOOKINGS_SQL = with_ctes(LATEST_BOOKINGS_CTE, STAGE_BOOKINGS_CTE, select="SELECT * FROM stage_bookings")
STAGE_CANCELLATIONS_SQL = with_ctes(STAGE_CANCELLATIONS_CTE, select="SELECT * FROM stage_cancellations")
EXCHANGE_RATES_SQL = with_ctes(EXCHANGE_RATES_CTE, select="SELECT * FROM dim_exchange_rates")
