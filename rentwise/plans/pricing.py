"""Prices and revenue in context: daily rates that are out of line, and what moved each month's revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentwise.functions.names import composed, place_spelling
from rentwise.plans._sql import with_ctes
from rentwise.plans.intermediate import BOOKINGS_CHAIN
from rentwise.plans.marts import BOOKINGS_FACT_CHAIN


def booking_price_anomalies(valid_bookings: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Each booking's daily rate against all rates for the same pickup place and car category.

    Mean and deviation are taken per spelling of a place first and then merged, so the rows are grouped once and
    only a small table knows the places. NULL is a place and a category of its own. A context whose rates are all equal has no score.
    """
    rate = F.col("daily_rate_brl_amt")
    rated = valid_bookings.where(rate.isNotNull()).select("booking_id", rate, place_spelling().alias("spelling"), F.col("car_category_name").alias("category"))
    spelled = rated.groupBy("spelling", "category").agg(
        F.count("*").alias("n"), F.avg(rate).alias("mean"), F.var_pop(rate).alias("variance"), F.min(rate).alias("low"), F.max(rate).alias("high"))
    context = Window.partitionBy("place", "category")
    total = F.sum("n").over(context)
    merged = spelled.withColumn("place", composed("spelling")).withColumn("context_mean_brl", F.sum(F.col("n") * F.col("mean")).over(context) / total)
    spread = F.col("variance") + F.pow(F.col("mean") - F.col("context_mean_brl"), 2)
    varies = F.max("high").over(context) > F.min("low").over(context)
    merged = merged.withColumn("context_std_brl", F.when(varies, F.sqrt(F.sum(F.col("n") * spread).over(context) / total)).otherwise(0.0))
    contexts = merged.select(F.col("spelling").alias("of_spelling"), F.col("category").alias("of_category"), "context_mean_brl", "context_std_brl")
    same = F.col("spelling").eqNullSafe(F.col("of_spelling")) & F.col("category").eqNullSafe(F.col("of_category"))
    score = F.try_divide(rate - F.col("context_mean_brl"), F.col("context_std_brl"))
    return rated.join(contexts, same).select(
        "booking_id", rate, "context_mean_brl", "context_std_brl", score.alias("z_score"),
        F.coalesce(F.abs(score) > threshold, F.lit(False)).alias("is_anomaly"))


DIMENSIONS = {"partner": "partner_id", "channel": "channel_name", "country": "session_country", "category": "car_category_name"}


def revenue_change_drivers(bookings_fact: DataFrame) -> DataFrame:
    """What every partner, channel, country, car category and pickup place added to each month's change in revenue.

    Bookings are summed per month and segment once. Each sum then counts as revenue of its own month and as
    previous revenue of the next, so no month is joined to another and segments that vanish still show their loss.
    """
    month = F.to_date(F.date_trunc("MONTH", "tsp_booked"))
    segments = [F.struct(F.lit(name).alias("dimension"), F.col(c).alias("segment")) for name, c in DIMENSIONS.items()]
    segments.append(F.struct(F.lit("place").alias("dimension"), place_spelling().alias("segment")))
    booked = bookings_fact.where(F.col("tsp_booked").isNotNull()).select(month.alias("month"), "gross_revenue_brl_amt", F.inline(F.array(*segments)))
    sums = booked.groupBy("month", "dimension", "segment").agg(F.coalesce(F.sum("gross_revenue_brl_amt"), F.lit(0.0)).alias("revenue"))
    sums = sums.withColumn("segment", F.when(F.col("dimension") == "place", composed("segment")).otherwise(F.col("segment")))

    both = F.array(
        F.struct(F.col("month"), F.col("revenue").alias("revenue_brl"), F.lit(0.0).alias("previous_revenue_brl")),
        F.struct(F.to_date(F.add_months("month", 1)).alias("month"), F.lit(0.0).alias("revenue_brl"), F.col("revenue").alias("previous_revenue_brl")))
    first, last = sums.agg(F.min("month")).scalar(), sums.agg(F.max("month")).scalar()
    months = sums.select("dimension", "segment", F.inline(both)).where((F.col("month") > first) & (F.col("month") <= last))
    drivers = months.groupBy("month", "dimension", "segment").agg(
        F.sum("revenue_brl").alias("revenue_brl"), F.sum("previous_revenue_brl").alias("previous_revenue_brl"))
    change = F.col("revenue_brl") - F.col("previous_revenue_brl")
    before = F.sum("previous_revenue_brl").over(Window.partitionBy("month", "dimension"))
    return drivers.withColumn("change_brl", change).withColumn("growth_contribution", F.try_divide(change, before))


BOOKING_PRICE_ANOMALIES_SQL = with_ctes(*BOOKINGS_CHAIN, ("rated", """
SELECT booking_id, daily_rate_brl_amt, trim(nfc_normalize(lower(pickup_location_name))) AS place, car_category_name AS category
FROM build_valid_bookings WHERE daily_rate_brl_amt IS NOT NULL"""), ("scored", """
SELECT *, avg(daily_rate_brl_amt) OVER c AS context_mean_brl,
       if(min(daily_rate_brl_amt) OVER c = max(daily_rate_brl_amt) OVER c, 0, stddev_pop(daily_rate_brl_amt) OVER c) AS context_std_brl
FROM rated WINDOW c AS (PARTITION BY place, category)"""), select="""
SELECT booking_id, daily_rate_brl_amt, context_mean_brl, context_std_brl,
       (daily_rate_brl_amt - context_mean_brl) / nullif(context_std_brl, 0) AS z_score,
       coalesce(abs((daily_rate_brl_amt - context_mean_brl) / nullif(context_std_brl, 0)) > 2, false) AS is_anomaly
FROM scored""")

REVENUE_CHANGE_DRIVERS_SQL = with_ctes(*BOOKINGS_FACT_CHAIN, ("booked", """
SELECT CAST(date_trunc('month', tsp_booked) AS DATE) AS month, gross_revenue_brl_amt AS brl, d.dimension, d.segment
FROM build_bookings_fact, unnest([
    {'dimension': 'partner', 'segment': partner_id}, {'dimension': 'channel', 'segment': channel_name},
    {'dimension': 'country', 'segment': session_country}, {'dimension': 'category', 'segment': car_category_name},
    {'dimension': 'place', 'segment': trim(nfc_normalize(lower(pickup_location_name)))}]) AS u(d)
WHERE tsp_booked IS NOT NULL"""), ("months", """
SELECT CAST(unnest(generate_series(min(month) + INTERVAL 1 MONTH, max(month)::TIMESTAMP, INTERVAL 1 MONTH)) AS DATE) AS m FROM booked"""), ("totals", "SELECT month + INTERVAL 1 MONTH AS m, sum(brl) AS total FROM booked WHERE dimension = 'partner' GROUP BY month"), ("drivers", """
SELECT m AS month, dimension, segment, coalesce(sum(brl) FILTER (WHERE month = m), 0) AS revenue_brl,
       coalesce(sum(brl) FILTER (WHERE month < m), 0) AS previous_revenue_brl
FROM booked JOIN months ON month = m OR month = m - INTERVAL 1 MONTH GROUP BY ALL"""), select="""
SELECT d.*, revenue_brl - previous_revenue_brl AS change_brl, (revenue_brl - previous_revenue_brl) / nullif(total, 0) AS growth_contribution
FROM drivers d LEFT JOIN totals ON m = month""")
