"""Groups of users who behave alike, and how many users of one week come back in another."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUPS = 4
MEASURES = ["recency_days", "nr_sessions", "gross_revenue_brl"]
#: Times that the clustering starts anew when a group stays empty.
STARTS = 10
#: Binary logarithm of the users that a summary holds exactly; above, counts of a range err by 0.4% on average.
SKETCH_SIZE = 16


def user_measures(valid_sessions: DataFrame, bookings_fact: DataFrame, as_of: str) -> DataFrame:
    """Per identified user: days since the latest session, number of sessions and gross revenue in BRL."""
    known = F.col("user_id").isNotNull()
    visits = valid_sessions.where(known).groupBy("user_id").agg(
        F.datediff(F.to_date(F.lit(as_of)), F.to_date(F.max("tsp_started"))).alias("recency_days"), F.count("*").alias("nr_sessions"))
    spent = bookings_fact.where(known).groupBy("user_id").agg(F.sum("gross_revenue_brl_amt").alias("gross_revenue_brl"))
    return visits.join(spent, "user_id", "left").fillna(0.0, ["gross_revenue_brl"])


def customer_behaviour_clusters(measures: DataFrame, groups: int = GROUPS, seed: int = 1) -> DataFrame:
    """Put users into ``groups`` groups of similar recency, frequency and revenue with k-means.

    The measures are taken as logarithms and scaled to the same spread. The model is fitted on distinct points with
    their numbers of users as weights: equal users can't be parted, and many equal ones cost no more than one.
    """
    logs = [F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0)).cast("double"), F.lit(0.0))).alias(f"log_{c}") for c in MEASURES]
    spread = measures.select(*logs).agg(*[f(f"log_{c}").alias(f"{f.__name__}_{c}") for c in MEASURES for f in (F.avg, F.stddev_pop, F.min, F.max)]).first()

    def scaled(c: str) -> F.Column:
        varies = spread[f"max_{c}"] is not None and spread[f"max_{c}"] > spread[f"min_{c}"]
        return ((F.col(f"log_{c}") - spread[f"avg_{c}"]) / spread[f"stddev_pop_{c}"] if varies else F.lit(0.0)).alias(f"scaled_{c}")

    places = [f"scaled_{c}" for c in MEASURES]
    users = measures.select("*", *logs).select(*measures.columns, *[scaled(c) for c in MEASURES])
    users = VectorAssembler(inputCols=places, outputCol="features").transform(users)
    points = users.groupBy(*places).agg(F.count("*").cast("double").alias("users"), F.first("features").alias("features")).cache()
    wanted = min(groups, points.limit(groups).count())
    if wanted < 2:
        return measures.withColumn("cluster", F.lit(0))
    for start in range(STARTS):
        mode = "random" if start % 2 else "k-means||"
        model = KMeans(k=wanted, seed=seed + start, initMode=mode, weightCol="users", maxIter=300, tol=1e-6, predictionCol="cluster").fit(points)
        if len(model.summary.clusterSizes) == wanted and all(model.summary.clusterSizes):
            break
    points.unpersist()
    return model.transform(users).select(*measures.columns, "cluster")


def daily_user_summaries(valid_sessions: DataFrame) -> DataFrame:
    """One theta sketch of the identified users of each day. Sketches of any days can be united later."""
    active = valid_sessions.where(F.col("user_id").isNotNull() & F.col("tsp_started").isNotNull())
    return active.groupBy(F.to_date("tsp_started").alias("dt_date")).agg(F.theta_sketch_agg(F.xxhash64("user_id"), SKETCH_SIZE).alias("users"))


def returning_users(summaries: DataFrame, first: tuple[str, str], later: tuple[str, str]) -> DataFrame:
    """Estimated users of two ranges of days (each a first and last day, both included), and of both, as one row."""
    within = lambda days: F.when(F.col("dt_date").between(*days), F.col("users"))
    both = summaries.agg(*[F.theta_union_agg(within(d), SKETCH_SIZE).alias(n) for n, d in (("first", first), ("later", later))])
    return both.select(
        F.theta_sketch_estimate("first").alias("first_users"), F.theta_sketch_estimate("later").alias("later_users"),
        F.theta_sketch_estimate(F.theta_intersection("first", "later")).alias("returning_users"))


def weekly_return_matrix(summaries: DataFrame) -> DataFrame:
    """For every pair of weeks, named by their Mondays: estimated users of each, and of both.

    Reads one row per day, however many sessions there were. The pairs grow with the calendar, not with the users.
    """
    weeks = summaries.groupBy(F.to_date(F.date_trunc("WEEK", "dt_date")).alias("week")).agg(F.theta_union_agg("users", SKETCH_SIZE).alias("users"))
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    first, later = (weeks.select(F.col("week").alias(f"{n}_week"), F.col("users").alias(f"{n}_sketch")) for n in ("first", "later"))
    return first.join(later, F.col("first_week") < F.col("later_week")).select(
        "first_week", "later_week", size("first_sketch").alias("first_users"), size("later_sketch").alias("later_users"),
        size(F.theta_intersection("first_sketch", "later_sketch")).alias("returning_users"))
