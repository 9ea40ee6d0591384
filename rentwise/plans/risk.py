"""Cancellation risk: the probability that a new booking is cancelled, learned from earlier ones."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT = "2025-03-01 00:00:00"
NUMBERS = ["lead_days", "rental_days", "log_amount", "log_daily_rate", "partner_cancelled_share"]
LABELS = ["payment_method_name", "car_category_name", "currency_code", "channel_name", "device_type", "country_code"]
#: Bookings of average risk that are added to each partner's own, so that few bookings say little.
PRIOR_BOOKINGS = 20


def booking_traits(valid_bookings: DataFrame, valid_sessions: DataFrame, split: str) -> DataFrame:
    """What is known of each booking when it is made, and ``is_cancelled``; the partner's share of cancelled bookings is that before ``split``."""
    cancelled = (F.col("booking_status") == "cancelled").cast("double")
    earlier = valid_bookings.where(F.col("tsp_booked") < F.lit(split).cast("timestamp_ntz"))
    share = F.coalesce(earlier.agg(F.avg(cancelled)).scalar(), F.lit(0.0))
    partners = earlier.groupBy("partner_id").agg(F.sum(cancelled).alias("partner_cancelled"), F.count("*").alias("partner_bookings"))
    visits = valid_sessions.select("session_id", "channel_name", "device_type", "country_code")
    joined = valid_bookings.join(visits, "session_id", "left").join(partners, "partner_id", "left").withColumn("share", share)
    filled = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("double")
    return joined.select(
        "booking_id", "tsp_booked", cancelled.alias("is_cancelled"),
        F.coalesce(F.datediff("dt_pickup", F.to_date("tsp_booked")), F.lit(0)).cast("double").alias("lead_days"),
        F.datediff("dt_dropoff", "dt_pickup").cast("double").alias("rental_days"),
        F.log1p(filled("total_amount_brl_amt")).alias("log_amount"), F.log1p(F.greatest(filled("daily_rate_brl_amt"), F.lit(0.0))).alias("log_daily_rate"),
        ((filled("partner_cancelled") + PRIOR_BOOKINGS * F.col("share")) / (filled("partner_bookings") + PRIOR_BOOKINGS)).alias("partner_cancelled_share"),
        *[F.coalesce(F.col(c), F.lit("none")).alias(c) for c in LABELS])


def cancellation_risk_model(valid_bookings: DataFrame, valid_sessions: DataFrame, split: str = SPLIT) -> DataFrame:
    """Probability of cancellation of each booking made at or after ``split``, by a logistic regression on those before.

    Without earlier bookings every probability is one half; if all or none of them were cancelled, so are the new ones.
    """
    traits = booking_traits(valid_bookings, valid_sessions, split)
    at = F.lit(split).cast("timestamp_ntz")
    earlier, new = traits.where(F.col("tsp_booked") < at), traits.where(F.col("tsp_booked") >= at)
    seen = earlier.agg(F.min("is_cancelled").alias("least"), F.max("is_cancelled").alias("most")).first()
    if seen.least == seen.most:
        return new.select("booking_id", F.lit(0.5 if seen.least is None else seen.least).alias("cancel_probability"))
    model = Pipeline(stages=[
        FeatureHasher(inputCols=NUMBERS + LABELS, outputCol="hashed", numFeatures=1024),
        StandardScaler(inputCol="hashed", outputCol="features"),
        LogisticRegression(labelCol="is_cancelled", maxIter=50, regParam=0.02),
    ]).fit(earlier)
    return model.transform(new).select("booking_id", vector_to_array("probability")[1].alias("cancel_probability"))
