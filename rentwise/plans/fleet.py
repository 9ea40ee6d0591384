"""Demand and fleet reports: searched places, cars on rent, cancellations to settle, channel credit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwise.functions.names import composed, place_spelling
from rentwise.operators.windows import running_by_day
from rentwise.plans._sql import with_ctes
from rentwise.plans.intermediate import BOOKINGS_CHAIN, GROSS_STATUSES, SEARCHES_CHAIN, SESSIONS_CHAIN
from rentwise.plans.marts import BOOKINGS_FACT_CHAIN
from rentwise.plans.staging import LATEST_BOOKINGS_CTE, STAGE_BOOKINGS_CTE, STAGE_CANCELLATIONS_CTE


def search_demand_by_place(valid_searches: DataFrame, valid_bookings: DataFrame) -> DataFrame:
    """Searches, searches with a click and bookings per pickup place and week (named by its Monday).

    Spellings of a place that differ in case, outer spaces or Unicode form count together. Rows
    are counted per spelling first, so the Unicode step sees few of them.
    """

    def counted(rows: DataFrame, at: str, searches: Column, clicks: Column, bookings: Column) -> DataFrame:
        week = F.to_date(F.date_trunc("WEEK", at)).alias("week")
        return rows.groupBy(place_spelling().alias("place"), week).agg(
            F.sum(searches).alias("searches"), F.sum(clicks).alias("clicks"), F.sum(bookings).alias("bookings"))

    one, none = F.lit(1), F.lit(0)
    searched = counted(valid_searches, "tsp_searched", one, F.col("partner_id_clicked").isNotNull().cast("int"), none)
    booked = counted(valid_bookings, "tsp_booked", none, none, one)
    return searched.unionByName(booked).withColumn("place", composed("place")).groupBy("place", "week").agg(
        F.sum("searches").alias("nr_searches"), F.sum("clicks").alias("nr_searches_with_click"), F.sum("bookings").alias("nr_bookings"))


def partner_cars_on_rent(bookings_fact: DataFrame, first_day: str = "2024-01-01", last_day: str = "2026-12-30") -> DataFrame:
    """Cars of each partner out on rent, picked up and returned on each day of the calendar.

    Every confirmed or completed booking is one car, on rent from its pickup to its return day. The
    count is a running sum of pickups less returns, so a long rental costs no more than a short one.
    """
    rentals = bookings_fact.where(F.col("booking_status").isin(*GROSS_STATUSES) & (F.col("dt_dropoff") >= F.col("dt_pickup")))

    def on(day: Column, pickups: int, returns: int) -> DataFrame:
        return rentals.groupBy("partner_id", day.alias("dt_date")).agg((F.count("*") * pickups).alias("pickups"), (F.count("*") * returns).alias("returns"))

    calendar = F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    every_day = rentals.select("partner_id").distinct().select("partner_id", calendar.alias("dt_date"), F.lit(0).alias("pickups"), F.lit(0).alias("returns"))
    days = on(F.col("dt_pickup"), 1, 0).unionByName(on(F.col("dt_dropoff"), 0, 1)).unionByName(every_day)
    days = days.groupBy("partner_id", "dt_date").agg(F.sum("pickups").alias("pickups"), F.sum("returns").alias("returns"))
    so_far = Window.partitionBy("partner_id").orderBy("dt_date").rowsBetween(Window.unboundedPreceding, 0)
    cars = F.sum(F.col("pickups") - F.col("returns")).over(so_far) + F.col("returns")
    return days.select("partner_id", "dt_date", cars.alias("cars_on_rent"), "pickups", "returns").where(
        (F.col("cars_on_rent") > 0) & F.col("dt_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))


def reconcile_cancellations(raw_bookings: DataFrame, stage_bookings: DataFrame, stage_cancellations: DataFrame) -> DataFrame:
    """Bookings whose status and cancellation records disagree, one row per booking and issue.

    ``missing_record``: cancelled without a cancellation. ``not_cancelled``: another status, yet
    cancelled by a record. ``several_records``: more than one. ``unknown_booking``: the records name
    a booking that was never received.
    """
    staged = stage_bookings.select("booking_id", "booking_status", F.lit(True).alias("is_staged"))
    known = raw_bookings.select("booking_id").distinct().join(staged, "booking_id", "left").withColumn("is_known", F.lit(True))
    records = stage_cancellations.groupBy("booking_id").agg(F.count("*").alias("n"), F.sum("refund_amount_amt").alias("refund_amt"))
    both = known.join(records, "booking_id", "full").withColumn("nr_cancellations", F.coalesce("n", F.lit(0)).cast("long"))
    n, cancelled = F.col("nr_cancellations"), F.col("booking_status") == "cancelled"
    issues = F.array_compact(F.array(
        F.when(F.col("is_staged") & cancelled & (n == 0), "missing_record"),
        F.when(F.col("is_staged") & ~cancelled & (n > 0), "not_cancelled"),
        F.when(F.col("is_staged") & (n > 1), "several_records"),
        F.when(F.col("is_known").isNull(), "unknown_booking"),
    ))
    return both.select("booking_id", F.explode(issues).alias("issue"), "booking_status", "nr_cancellations", "refund_amt")


def channel_revenue_attribution(bookings_fact: DataFrame, valid_sessions: DataFrame) -> DataFrame:
    """Revenue in BRL credited to the channels of all sessions the user had before the booking.

    Sessions and bookings of a user are put on one time line. Running counts tell each booking how
    many sessions share its revenue, and running sums from the end tell each session its part of
    all later bookings, so no booking is paired with every session.
    """
    sold = F.col("booking_status").isin(*GROSS_STATUSES) & F.col("tsp_booked").isNotNull() & F.col("gross_revenue_brl_amt").isNotNull()
    visits = valid_sessions.where(F.col("tsp_started").isNotNull()).select(
        "user_id", F.col("tsp_started").alias("at"), F.lit(0).alias("is_booking"), F.col("session_id").alias("id"),
        F.struct(F.col("tsp_started").alias("at"), F.col("session_id").alias("id"), "channel_name").alias("visit"), F.lit(None).cast("double").alias("revenue"))
    bookings = bookings_fact.where(sold).select(
        "user_id", F.col("tsp_booked").alias("at"), F.lit(1).alias("is_booking"), F.col("booking_id").alias("id"),
        F.lit(None).cast(visits.schema["visit"].dataType).alias("visit"), F.col("gross_revenue_brl_amt").cast("double").alias("revenue"))
    line = visits.unionByName(bookings).where(F.col("user_id").isNotNull())

    order = [F.col("is_booking"), F.col("id")]
    line = running_by_day(line, "user_id", "at", order, {
        "visits": ("sum", 1 - F.col("is_booking")), "first": ("min", F.col("visit")), "last": ("max", F.col("visit"))}).where("visits > 0")
    line = running_by_day(line, "user_id", "at", order, {
        "part": ("sum", F.col("revenue") / F.col("visits")), "later": ("sum", F.col("is_booking"))}, backwards=True)
    opening = visits.where(F.col("user_id").isNotNull()).groupBy("user_id", "visit.channel_name").agg(F.min("visit")["id"].alias("opening_id"))
    line = line.join(opening.select(F.col("user_id").alias("of_user"), "opening_id"), (F.col("user_id") == F.col("of_user")) & (F.col("visit.id") == F.col("opening_id")), "left")

    def credit(visit: str, bookings: Column, first: Column, last: Column, linear: Column) -> Column:
        return F.struct(F.col(f"{visit}.channel_name").alias("channel_name"), bookings.cast("long").alias("n"),
                        first.alias("first_part"), last.alias("last_part"), linear.alias("linear_part"))

    nothing, revenue = F.lit(0.0), F.col("revenue")
    own = credit("visit", F.when(F.col("opening_id").isNotNull(), F.col("later")).otherwise(0), nothing, nothing, F.coalesce("part", nothing))
    ends = [credit("first", F.lit(0), revenue, nothing, nothing), credit("last", F.lit(0), nothing, revenue, nothing)]
    credits = line.select(F.inline(F.when(F.col("is_booking") == 1, F.array(*ends)).otherwise(F.array(own))))
    return credits.groupBy("channel_name").agg(
        F.sum("n").alias("nr_bookings"), F.sum("first_part").alias("first_touch_revenue_brl"),
        F.sum("last_part").alias("last_touch_revenue_brl"), F.sum("linear_part").alias("linear_revenue_brl"),
    ).where("nr_bookings > 0")


SEARCH_DEMAND_BY_PLACE_SQL = with_ctes(*SEARCHES_CHAIN, *BOOKINGS_CHAIN, select="""
SELECT trim(nfc_normalize(lower(name))) AS place, CAST(date_trunc('week', tsp) AS DATE) AS week,
       count(*) FILTER (WHERE kind <> 'booking') AS nr_searches, count(*) FILTER (WHERE kind = 'click') AS nr_searches_with_click,
       count(*) FILTER (WHERE kind = 'booking') AS nr_bookings
FROM (SELECT pickup_location_name AS name, tsp_searched AS tsp, CASE WHEN partner_id_clicked IS NULL THEN 'search' ELSE 'click' END AS kind
      FROM build_valid_searches
      UNION ALL SELECT pickup_location_name, tsp_booked, 'booking' FROM build_valid_bookings) t
GROUP BY 1, 2""")

PARTNER_CARS_ON_RENT_SQL = with_ctes(*BOOKINGS_FACT_CHAIN, select="""
SELECT b.partner_id, CAST(d.day AS DATE) AS dt_date, count(*) AS cars_on_rent,
       count(*) FILTER (WHERE b.dt_pickup = d.day) AS pickups, count(*) FILTER (WHERE b.dt_dropoff = d.day) AS returns
FROM build_bookings_fact b
JOIN generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2026-12-30', INTERVAL 1 DAY) d(day) ON d.day BETWEEN b.dt_pickup AND b.dt_dropoff
WHERE b.booking_status IN ('confirmed', 'completed')
GROUP BY 1, 2""")

RECONCILE_CANCELLATIONS_SQL = with_ctes(LATEST_BOOKINGS_CTE, STAGE_BOOKINGS_CTE, STAGE_CANCELLATIONS_CTE, ("records", """
SELECT booking_id, count(*) AS nr_cancellations, sum(refund_amount_amt) AS refund_amt FROM stage_cancellations GROUP BY 1"""), select="""
SELECT booking_id, 'missing_record' AS issue, booking_status, 0 AS nr_cancellations, NULL::DOUBLE AS refund_amt
FROM stage_bookings WHERE booking_status = 'cancelled' AND booking_id NOT IN (SELECT booking_id FROM records)
UNION ALL
SELECT booking_id, 'not_cancelled', booking_status, nr_cancellations, refund_amt
FROM stage_bookings JOIN records USING (booking_id) WHERE booking_status <> 'cancelled'
UNION ALL
SELECT booking_id, 'several_records', booking_status, nr_cancellations, refund_amt
FROM stage_bookings JOIN records USING (booking_id) WHERE nr_cancellations > 1
UNION ALL
SELECT booking_id, 'unknown_booking', NULL, nr_cancellations, refund_amt
FROM records WHERE booking_id NOT IN (SELECT booking_id FROM raw_bookings)""")

CHANNEL_REVENUE_ATTRIBUTION_SQL = with_ctes(*SESSIONS_CHAIN, *BOOKINGS_FACT_CHAIN, ("touches", """
SELECT b.booking_id, s.channel_name, b.gross_revenue_brl_amt AS revenue, count(*) OVER (PARTITION BY b.booking_id) AS n,
       row_number() OVER (PARTITION BY b.booking_id ORDER BY s.tsp_started, s.session_id) AS nth
FROM build_bookings_fact b JOIN build_valid_sessions s ON s.user_id = b.user_id AND s.tsp_started <= b.tsp_booked
WHERE b.booking_status IN ('confirmed', 'completed') AND b.gross_revenue_brl_amt IS NOT NULL"""), select="""
SELECT channel_name, count(DISTINCT booking_id) AS nr_bookings,
       coalesce(sum(revenue) FILTER (WHERE nth = 1), 0) AS first_touch_revenue_brl,
       coalesce(sum(revenue) FILTER (WHERE nth = n), 0) AS last_touch_revenue_brl, sum(revenue / n) AS linear_revenue_brl
FROM touches GROUP BY 1""")
