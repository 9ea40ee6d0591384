"""Governance jobs: pseudonymised publishing, surrogate keys and partner change history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.functions import md5_key, salted_sha256
from rentwise.operators.history import change_history
from rentwise.plans._sql import with_ctes
from rentwise.plans.marts import BOOKINGS_FACT_CHAIN


def pseudonymize_bookings(bookings_fact: DataFrame, salt: str) -> DataFrame:
    """The booking fact with ``user_id`` replaced by the salted SHA-256 of the user key.

    Equal users keep equal pseudonyms, so per-user counts are unchanged; NULL stays NULL.
    """
    return bookings_fact.withColumn("user_id", salted_sha256("user_id", salt))


def partners_without_contact(partners: DataFrame) -> DataFrame:
    """The partner dimension without the contact e-mail column."""
    return partners.drop("email")


def booking_surrogate_keys(bookings_fact: DataFrame) -> DataFrame:
    """Hashed surrogate keys (MD5 hex, with a marker for NULL) of each booking's ids, hashed
    exactly as stored."""
    return bookings_fact.select(
        "booking_id",
        md5_key("booking_id").alias("booking_sk"),
        md5_key("session_id").alias("session_sk"),
        md5_key("user_id").alias("user_sk"),
        md5_key("partner_id").alias("partner_sk"),
    )


def partner_commission_history(raw_partners: DataFrame) -> DataFrame:
    """Validity intervals of each partner's commission rate, tier and status, from the distinct
    raw records ordered by their effective time (update time, else creation time)."""
    versions = raw_partners.distinct().select(
        "partner_id",
        "commission_rate",
        F.lower("tier").alias("tier_name"),
        F.lower("status").alias("partner_status"),
        F.coalesce("updated_at", "created_at").alias("_effective"),
    )
    history = change_history(versions, "partner_id", "_effective", ["commission_rate", "tier_name", "partner_status"])
    return history.select("partner_id", "commission_rate", "tier_name", "partner_status", "valid_from", "valid_to", "is_current")


# DuckDB reference queries.

BOOKING_SURROGATE_KEYS_SQL = with_ctes(*BOOKINGS_FACT_CHAIN, select="""
SELECT booking_id, md5(coalesce(booking_id, '_null_')) AS booking_sk, md5(coalesce(session_id, '_null_')) AS session_sk,
       md5(coalesce(user_id, '_null_')) AS user_sk, md5(coalesce(partner_id, '_null_')) AS partner_sk
FROM build_bookings_fact""")

PARTNER_COMMISSION_HISTORY_SQL = """
WITH v AS (
  SELECT DISTINCT partner_id, commission_rate, lower(tier) AS tier_name, lower(status) AS partner_status,
         coalesce(updated_at, created_at) AS e, partner_name, country, tier, status, created_at, updated_at, contact_email
  FROM raw_partners
), o AS (
  SELECT *, row_number() OVER w AS rn,
         lag(commission_rate) OVER w AS pc, lag(tier_name) OVER w AS pt, lag(partner_status) OVER w AS ps
  FROM v
  WINDOW w AS (PARTITION BY partner_id ORDER BY e ASC NULLS LAST, commission_rate ASC NULLS LAST,
               tier_name ASC NULLS LAST, partner_status ASC NULLS LAST)
), emitted AS (
  SELECT * FROM o
  WHERE rn = 1 OR commission_rate IS DISTINCT FROM pc OR tier_name IS DISTINCT FROM pt OR partner_status IS DISTINCT FROM ps
)
SELECT partner_id, commission_rate, tier_name, partner_status, e AS valid_from,
       lead(e) OVER (PARTITION BY partner_id ORDER BY e ASC NULLS LAST, commission_rate ASC NULLS LAST,
                     tier_name ASC NULLS LAST, partner_status ASC NULLS LAST) AS valid_to,
       lead(e) OVER (PARTITION BY partner_id ORDER BY e ASC NULLS LAST, commission_rate ASC NULLS LAST,
                     tier_name ASC NULLS LAST, partner_status ASC NULLS LAST) IS NULL AS is_current
FROM emitted"""


def pseudonymized_bookings_sql(salt: str) -> str:
    """DuckDB form of the published pseudonymised booking columns for a given salt."""
    quoted = salt.replace("'", "''")
    return with_ctes(*BOOKINGS_FACT_CHAIN, select=f"""
SELECT booking_id, CASE WHEN user_id IS NOT NULL THEN sha256('{quoted}' || user_id) END AS user_id, partner_id, tsp_booked,
       booking_status, gross_revenue_amt
FROM build_bookings_fact""")
