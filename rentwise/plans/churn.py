"""Churn propensity: the probability that an active user has no session next month.

Features are per identified user and calendar month, from the session and booking facts:
sessions, searches, converted sessions, bookings, gross revenue, days from the last session to
the month end, and months since the first session. A user active in month m is labelled as
churned when the user has no session in m + 1. A logistic regression (Spark ML, trained in the
executors) is fitted on every labelled month and scores the users active in the latest month.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentwise.sources.io import checkpointed

FEATURES = ["sessions", "searches", "converted_sessions", "bookings", "gross_revenue", "days_since_last_session",
            "tenure_months"]


def user_month_features(sessions_fact: DataFrame, bookings_fact: DataFrame) -> DataFrame:
    """One row per identified user and month with a session: features and the churn label
    (NULL for the latest month, whose next month is not observed yet)."""
    month = F.to_date(F.date_trunc("MONTH", "dt_session"))
    s = sessions_fact.where(F.col("user_id").isNotNull()).groupBy("user_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("nr_searches").cast(T.DoubleType()).alias("searches"),
        F.sum("is_converted_session").cast(T.DoubleType()).alias("converted_sessions"),
        F.max("dt_session").alias("_last_day"),
    )
    s = checkpointed(sessions_fact.sparkSession, s)
    b = bookings_fact.where(F.col("user_id").isNotNull() & F.col("tsp_booked").isNotNull()).groupBy(
        "user_id", F.to_date(F.date_trunc("MONTH", "tsp_booked")).alias("month")
    ).agg(F.count(F.lit(1)).alias("bookings"), F.sum("gross_revenue_amt").alias("gross_revenue"))
    first = s.groupBy("user_id").agg(F.min("month").alias("_first_month"))
    latest = s.agg(F.max("month").alias("_latest")).scalar()
    nxt = s.select("user_id", F.add_months("month", -1).alias("month"), F.lit(1).alias("_active_next"))
    f = (
        s.join(b, ["user_id", "month"], "left")
        .join(first, "user_id")
        .join(nxt, ["user_id", "month"], "left")
        .withColumn("_latest", latest)
    )
    month_end = F.last_day("month")
    return f.select(
        "user_id", "month",
        F.col("sessions").cast(T.DoubleType()).alias("sessions"),
        F.coalesce("searches", F.lit(0.0)).alias("searches"),
        F.coalesce("converted_sessions", F.lit(0.0)).alias("converted_sessions"),
        F.coalesce(F.col("bookings").cast(T.DoubleType()), F.lit(0.0)).alias("bookings"),
        F.coalesce("gross_revenue", F.lit(0.0)).alias("gross_revenue"),
        F.datediff(month_end, "_last_day").cast(T.DoubleType()).alias("days_since_last_session"),
        F.months_between("month", "_first_month").cast(T.DoubleType()).alias("tenure_months"),
        F.when(F.col("month") < F.col("_latest"), F.when(F.col("_active_next").isNull(), 1.0).otherwise(0.0)).alias("label"),
    )


def churn_pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_raw_features")
    scaler = StandardScaler(inputCol="_raw_features", outputCol="features", withMean=True, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, model])


def fit_churn_model(features: DataFrame):
    return churn_pipeline().fit(features.where(F.col("label").isNotNull()))


def churn_auc(model, labelled: DataFrame) -> float:
    """Area under the ROC curve of ``model`` on labelled rows."""
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    return evaluator.evaluate(model.transform(labelled))


def churn_propensity(sessions_fact: DataFrame, bookings_fact: DataFrame) -> DataFrame:
    """Scores for the users active in the latest month: probability of no session next month and
    the predicted class at 0.5."""
    # Fitting reads the features several times, and would build both facts anew each time.
    features = checkpointed(sessions_fact.sparkSession, user_month_features(sessions_fact, bookings_fact))
    model = fit_churn_model(features)
    scored = model.transform(features.where(F.col("label").isNull()))
    probability = vector_to_array("probability")[1]
    return scored.select(
        "user_id",
        F.col("month").alias("score_month"),
        *FEATURES,
        probability.alias("churn_probability"),
        F.col("prediction").cast(T.IntegerType()).alias("predicted_churn"),
    )
