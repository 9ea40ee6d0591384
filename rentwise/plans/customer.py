"""Customer-success metrics over identified users: activity, revenue, retention, value, health.

All metrics read the session and booking facts and the user dimension. Health scores and the daily
KPIs add up revenue in BRL; other revenue is in the transaction currency of each booking.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentwise.functions import safe_div
from rentwise.plans._sql import with_ctes
from rentwise.plans.marts import BOOKINGS_FACT_CHAIN, SESSIONS_FACT_CHAIN, USERS_CHAIN
from rentwise.sources.io import checkpointed, distinct_values, location_exists

ACTIVITY_START = "2024-10-01"
ACTIVITY_END = "2025-03-31"


def _month(c) -> F.Column:
    return F.to_date(F.date_trunc("MONTH", c))


def user_activity_daily(sessions_fact: DataFrame) -> DataFrame:
    """Per identified user and session day: sessions, searches, last session time and days since
    the user's previous active day. The window per user runs over at most one row per day."""
    daily = sessions_fact.where(F.col("user_id").isNotNull()).groupBy("user_id", F.col("dt_session").alias("dt_date")).agg(
        F.count(F.lit(1)).alias("nr_sessions"),
        F.sum("nr_searches").cast(T.LongType()).alias("nr_searches"),
        F.max("tsp_started").alias("last_session_at"),
    )
    prev = F.lag("dt_date").over(Window.partitionBy("user_id").orderBy("dt_date"))
    return daily.withColumn("days_since_last_activity", F.datediff("dt_date", prev))


def user_revenue_daily(bookings_fact: DataFrame) -> DataFrame:
    """Per identified user and booking day: gross and commission revenue, bookings and completed
    bookings."""
    return bookings_fact.where(F.col("user_id").isNotNull()).groupBy(
        "user_id", F.to_date("tsp_booked").alias("dt_date")
    ).agg(
        F.sum("gross_revenue_amt").alias("gross_revenue"),
        F.sum("commission_revenue_amt").alias("net_revenue"),
        F.count(F.lit(1)).alias("nr_bookings"),
        F.sum("is_realized_booking_flag").cast(T.LongType()).alias("nr_completed_bookings"),
    )


def date_spine(spark, start: str, end: str) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast(T.DateType()), F.lit(end).cast(T.DateType()))).alias("dt_date")
    )


def daily_active_users(
    sessions_fact: DataFrame, start_date: str = ACTIVITY_START, end_date: str = ACTIVITY_END, days: int = 30
) -> DataFrame:
    """For each day in [start, end]: identified users with a session in the trailing ``days`` days, the day itself included.

    A session keeps its user active for ``days`` more days. Each user-day adds one user on the first day that the
    user's earlier ones don't cover yet, and takes one off when it runs out; a running sum over the calendar gives the counts."""
    user_days = sessions_fact.where(F.col("user_id").isNotNull() & F.col("dt_session").isNotNull()).select("user_id", "dt_session").distinct()
    covered_until = F.date_add(F.lag("dt_session").over(Window.partitionBy("user_id").orderBy("dt_session")), days)
    joins = F.greatest(F.col("dt_session"), F.date_add(covered_until, 1))
    steps = F.array(F.struct(joins.alias("dt_date"), F.lit(1).alias("users")), F.struct(F.date_add("dt_session", days + 1).alias("dt_date"), F.lit(-1).alias("users")))
    changes = user_days.withColumn("steps", steps).select(F.inline("steps")).groupBy("dt_date").agg(F.sum("users").alias("users"))
    spine = date_spine(sessions_fact.sparkSession, start_date, end_date).withColumn("users", F.lit(0))
    calendar = changes.unionByName(spine).groupBy("dt_date").agg(F.sum("users").alias("users"))
    running = F.sum("users").over(Window.orderBy("dt_date").rowsBetween(Window.unboundedPreceding, 0))
    return calendar.select("dt_date", running.alias("active_users")).where(F.col("dt_date").between(F.lit(start_date).cast("date"), F.lit(end_date).cast("date")))


def _month_spine(months: DataFrame, column: str = "month", skip_first: bool = False) -> DataFrame:
    """Every calendar month from the earliest to the latest value of ``column``."""
    bounds = months.agg(F.min(column).alias("_lo"), F.max(column).alias("_hi"))
    lo = F.add_months("_lo", 1) if skip_first else F.col("_lo")
    return bounds.where(lo <= F.col("_hi")).select(
        F.explode(F.sequence(lo, F.col("_hi"), F.expr("INTERVAL 1 MONTH"))).alias(column)
    )


def monthly_churn_retention(sessions_fact: DataFrame) -> DataFrame:
    """Per month from the second session month on: users active the month before, how many stayed
    active, churned, and the two rates (NULL when nobody was active before)."""
    active = sessions_fact.where(F.col("user_id").isNotNull()).select("user_id", _month("dt_session").alias("month")).distinct()
    previous = active.select("user_id", F.add_months("month", 1).alias("month"))
    stayed = previous.join(active.withColumn("_still", F.lit(1)), ["user_id", "month"], "left")
    counts = stayed.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_previous"), F.count("_still").alias("retained")
    )
    spine = _month_spine(sessions_fact.select(_month("dt_session").alias("month")), skip_first=True)
    out = spine.join(counts, "month", "left").select(
        "month",
        F.coalesce("active_previous", F.lit(0).cast(T.LongType())).alias("active_previous"),
        F.coalesce("retained", F.lit(0).cast(T.LongType())).alias("retained"),
    )
    return out.select(
        "month", "active_previous", "retained", (F.col("active_previous") - F.col("retained")).alias("churned"),
    ).select(
        "*",
        safe_div("churned", "active_previous").alias("churn_rate"),
        safe_div("retained", "active_previous").alias("retention_rate"),
    )


def user_lifetime_value(bookings_fact: DataFrame) -> DataFrame:
    """Per identified user: commission (net) and gross lifetime revenue, bookings, first and last
    booking time."""
    return bookings_fact.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.sum("commission_revenue_amt").alias("ltv_net"),
        F.sum("gross_revenue_amt").alias("ltv_gross"),
        F.count(F.lit(1)).alias("nr_bookings"),
        F.min("tsp_booked").alias("first_booking_at"),
        F.max("tsp_booked").alias("last_booking_at"),
    )


def customer_value_segments(ltv: DataFrame, vip_threshold: float = 10000, top_tier_threshold: float = 5000) -> DataFrame:
    """'vip' from ``vip_threshold`` of gross lifetime value, 'top_tier' from ``top_tier_threshold``,
    else 'standard'."""
    g = F.col("ltv_gross")
    segment = F.when(g >= vip_threshold, "vip").when(g >= top_tier_threshold, "top_tier").otherwise("standard")
    return ltv.select("user_id", "ltv_gross", segment.alias("segment"))


def monthly_arpu(sessions_fact: DataFrame, bookings_fact: DataFrame) -> DataFrame:
    """Per month with a session or a booking: identified users' gross and commission revenue,
    active users and revenue per active user."""
    revenue = bookings_fact.where(F.col("user_id").isNotNull()).groupBy(_month("tsp_booked").alias("month")).agg(
        F.sum("gross_revenue_amt").alias("gross_revenue"), F.sum("commission_revenue_amt").alias("net_revenue")
    )
    active = sessions_fact.where(F.col("user_id").isNotNull()).groupBy(_month("dt_session").alias("month")).agg(
        F.count_distinct("user_id").alias("active_users")
    )
    months = (
        sessions_fact.select(_month("dt_session").alias("month"))
        .union(bookings_fact.select(_month("tsp_booked").alias("month")))
        .where(F.col("month").isNotNull())
        .distinct()
    )
    out = months.join(revenue, "month", "left").join(active, "month", "left").select(
        "month",
        F.coalesce("gross_revenue", F.lit(0.0)).alias("gross_revenue"),
        F.coalesce("net_revenue", F.lit(0.0)).alias("net_revenue"),
        F.coalesce("active_users", F.lit(0).cast(T.LongType())).alias("active_users"),
    )
    return out.select(
        "*", safe_div("gross_revenue", "active_users").alias("arpu_gross"), safe_div("net_revenue", "active_users").alias("arpu_net")
    )


def user_month_revenue(bookings_fact: DataFrame) -> DataFrame:
    return bookings_fact.where(F.col("user_id").isNotNull() & F.col("tsp_booked").isNotNull()).groupBy(
        "user_id", _month("tsp_booked").alias("month")
    ).agg(F.sum("gross_revenue_amt").alias("revenue"))


def monthly_expansion_revenue(bookings_fact: DataFrame) -> DataFrame:
    """Per month from the second booking month on: customers with revenue in the previous month,
    their previous and current revenue, and the change."""
    r = user_month_revenue(bookings_fact)
    existing = r.where(F.col("revenue") > 0).select(
        "user_id", F.add_months("month", 1).alias("month"), F.col("revenue").alias("_prev")
    )
    joined = existing.join(r, ["user_id", "month"], "left")
    g = joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("existing_customers"),
        F.sum("_prev").alias("previous_revenue"),
        F.sum(F.coalesce("revenue", F.lit(0.0))).alias("current_revenue"),
    )
    spine = _month_spine(bookings_fact.where(F.col("tsp_booked").isNotNull()).select(_month("tsp_booked").alias("month")),
                         skip_first=True)
    out = spine.join(g, "month", "left").select(
        "month",
        F.coalesce("existing_customers", F.lit(0).cast(T.LongType())).alias("existing_customers"),
        F.coalesce("previous_revenue", F.lit(0.0)).alias("previous_revenue"),
        F.coalesce("current_revenue", F.lit(0.0)).alias("current_revenue"),
    )
    return out.withColumn("expansion_revenue", F.col("current_revenue") - F.col("previous_revenue"))


def cohort_retention(users_dim: DataFrame, sessions_fact: DataFrame, bookings_fact: DataFrame) -> DataFrame:
    """Per acquisition month and months since acquisition (up to the latest session month): cohort
    size, users with a session that month, retention rate and the month's gross revenue per user."""
    cohort = users_dim.select("user_id", _month("first_session_at").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    latest = sessions_fact.agg(F.max(_month("dt_session")).alias("_latest")).scalar()
    grid = sizes.select(
        "cohort_month", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.months_between(latest, "cohort_month").cast(T.IntegerType()))).alias("period_index"),
    )
    period = F.months_between("month", "cohort_month").cast(T.IntegerType()).alias("period_index")
    active = (
        sessions_fact.where(F.col("user_id").isNotNull()).select("user_id", _month("dt_session").alias("month")).distinct()
        .join(cohort, "user_id").select("cohort_month", period, "user_id")
        .groupBy("cohort_month", "period_index").agg(F.count(F.lit(1)).alias("retained_users"))
    )
    revenue = (
        user_month_revenue(bookings_fact).join(cohort, "user_id").select("cohort_month", period, "revenue")
        .groupBy("cohort_month", "period_index").agg(F.sum("revenue").alias("_revenue"))
    )
    out = grid.join(active, ["cohort_month", "period_index"], "left").join(revenue, ["cohort_month", "period_index"], "left")
    return out.select(
        "cohort_month", "period_index", "cohort_size",
        F.coalesce("retained_users", F.lit(0).cast(T.LongType())).alias("retained_users"),
        safe_div(F.coalesce("retained_users", F.lit(0)), "cohort_size").alias("retention_rate"),
        safe_div(F.coalesce("_revenue", F.lit(0.0)), "cohort_size").alias("revenue_per_user"),
    )


def user_days(sessions_fact: DataFrame, bookings_fact: DataFrame) -> DataFrame:
    """Per identified user and day with a session or booking: ``sessions``, ``searches``, ``bookings`` and ``revenue`` in BRL."""
    sessions = sessions_fact.where(F.col("user_id").isNotNull()).groupBy("user_id", F.col("dt_session").alias("dt_date")).agg(
        F.count(F.lit(1)).alias("_sessions"), F.sum("nr_searches").alias("_searches")
    )
    revenue = bookings_fact.where(F.col("user_id").isNotNull() & F.col("tsp_booked").isNotNull()).groupBy(
        "user_id", F.to_date("tsp_booked").alias("dt_date")
    ).agg(F.sum("gross_revenue_brl_amt").alias("_revenue"), F.count(F.lit(1)).alias("_bookings"))
    return sessions.join(revenue, ["user_id", "dt_date"], "full")


def user_history(days: DataFrame, before: Column, known: DataFrame | None = None) -> DataFrame:
    """Each user's first day, last day with a session and revenue over all days before ``before``.

    With ``known``, the history up to an earlier day, only the days since then need to be in ``days``.
    """
    row = days.where(F.col("dt_date") < before).select(
        "user_id", F.col("dt_date").alias("first_day"), F.when(F.col("_sessions") > 0, F.col("dt_date")).alias("last_active"),
        F.coalesce("_revenue", F.lit(0.0)).alias("revenue_before"))
    rows = row if known is None else known.unionByName(row)
    return rows.groupBy("user_id").agg(F.min("first_day").alias("first_day"), F.max("last_active").alias("last_active"), F.sum("revenue_before").alias("revenue_before"))


def last_full_day(as_of: str) -> str:
    """The last day that is over at ``as_of``."""
    return (dt.datetime.fromisoformat(as_of) - dt.timedelta(microseconds=1)).date().isoformat()


def customer_health_daily(
    sessions_fact: DataFrame,
    bookings_fact: DataFrame,
    start_date: str | None = None,
    end_date: str = ACTIVITY_END,
    window_days: int = 30,
    with_month: bool = False,
    with_earlier: bool = False,
) -> DataFrame:
    """Per identified user and reference date, from the user's first active day (or
    ``start_date``, if given) to ``end_date``: sessions in 7 and 30 days, searches, revenue and bookings in
    30 days, days since the last session, active (a session within ``window_days``) and churned
    (had one before, none within ``window_days``) flags, and the health score.

    Revenue is in BRL, and ``lifetime_revenue`` counts all of it up to the date. The grid grows as
    users times days, so it is bounded by the date range. ``with_month`` adds ``dt_month``, by which ``store_health`` partitions it.
    ``with_earlier`` adds what ``cs_kpis_daily`` compares: ``was_active`` and ``earlier_revenue_30d``, the user's values ``window_days`` earlier.
    """
    days = user_days(sessions_fact, bookings_fact)
    history = user_history(days, inputs_from(start_date, window_days)) if start_date else None
    health = health_of_days(days, history, start_date, end_date, window_days, with_earlier)
    return health if with_month else health.drop("dt_month")


def inputs_from(start_date: str, window_days: int) -> Column:
    """The first day whose sessions and bookings count in the windows of ``start_date``."""
    return F.date_sub(F.lit(start_date).cast(T.DateType()), window_days)


def health_steps(days: DataFrame, history: DataFrame | None, start_date: str | None, end_date: str, window_days: int = 30, with_earlier: bool = False) -> DataFrame:
    """The spans of days, ``from_day`` to ``until_day``, on which a user's trailing sums stay the same, up to ``end_date``.

    A sum changes only on a day with a session or booking and on the days when one leaves the 7 or ``window_days`` days, so there are
    a few rows per active day, however long the calendar is. ``history`` sums up all that lies before the windows of ``start_date``.
    """
    hi = F.lit(end_date).cast(T.DateType())
    daily = days.where(F.col("dt_date") <= hi).na.fill(0, ["_sessions", "_searches", "_bookings"]).na.fill(0.0, ["_revenue"])
    sums = ["_sessions", "_searches", "_revenue", "_bookings"]
    nothing = [F.lit(0).cast(daily.schema[c].dataType).alias(c) for c in sums]
    no_history = [F.lit(None).cast("date").alias("_active_before"), F.lit(0.0).alias("_revenue_before")]
    rows = daily.select("user_id", "dt_date", *sums, *no_history)
    if start_date:
        since = inputs_from(start_date, window_days)
        known = history.select("user_id", since.alias("dt_date"), *nothing, F.col("last_active").alias("_active_before"), F.col("revenue_before").alias("_revenue_before"))
        rows = rows.where(F.col("dt_date") >= since).unionByName(known)
    # Only the days themselves are shuffled; the dates on which they leave a window are added after that.
    own = F.struct("dt_date", *sums, "_active_before", "_revenue_before")
    leaves = [F.struct(F.date_add("dt_date", n).alias("dt_date"), *nothing, *no_history) for n in sorted({7, window_days} | ({2 * window_days} if with_earlier else set()))]
    dates = F.when(F.col("_sessions") + F.col("_bookings") > 0, F.array(own, *leaves)).otherwise(F.array(own))
    changes = rows.repartition("user_id").select("user_id", F.inline(dates)).where(F.col("dt_date") <= hi).groupBy("user_id", "dt_date").agg(
        *[F.sum(c).alias(c) for c in [*sums, "_revenue_before"]], F.max("_active_before").alias("_active_before"))

    w = Window.partitionBy("user_id").orderBy(F.unix_date("dt_date"))
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    trailing = lambda c, n: F.sum(c).over(w.rangeBetween(-(n - 1), 0))
    active_day = F.greatest(F.when(F.col("_sessions") > 0, F.col("dt_date")), "_active_before")
    earlier = [
        F.max(active_day).over(w.rangeBetween(Window.unboundedPreceding, -window_days)).alias("_earlier_active"),
        F.sum("_revenue").over(w.rangeBetween(1 - 2 * window_days, -window_days)).alias("_earlier_revenue"),
        F.min("dt_date").over(so_far).alias("_first_day"),
    ]
    return changes.select(
        *(earlier if with_earlier else []),
        "user_id", F.col("dt_date").alias("from_day"),
        F.coalesce(F.date_sub(F.lead("dt_date").over(w), 1), hi).alias("until_day"),
        trailing("_sessions", 7).cast(T.LongType()).alias("sessions_7d"),
        trailing("_sessions", window_days).cast(T.LongType()).alias("sessions_30d"),
        trailing("_searches", window_days).cast(T.LongType()).alias("searches_30d"),
        trailing("_revenue", window_days).alias("revenue_30d"),
        trailing("_bookings", window_days).cast(T.LongType()).alias("bookings_30d"),
        F.max(active_day).over(so_far).alias("_last_active"),
        F.col("_revenue").alias("_revenue_first_day"),
        (F.sum("_revenue_before").over(so_far) + F.sum("_revenue").over(so_far)).alias("lifetime_revenue"),
    )


def health_of_days(days: DataFrame, history: DataFrame | None, start_date: str | None, end_date: str, window_days: int = 30, with_earlier: bool = False) -> DataFrame:
    """The health grid from ``start_date`` to ``end_date``, with ``dt_month``.

    ``history`` sums up all that lies before the windows of ``start_date``, so ``days`` needs to hold only what follows.
    Without ``start_date`` there is no history, and ``days`` holds all. Only the few spans per user are shuffled and sorted. They are
    spread over their days last, by a join with the calendar, which also brings each day's maxima over all users.
    """
    steps = health_steps(days, history, start_date, end_date, window_days, with_earlier)
    if start_date:
        first = F.lit(start_date).cast(T.DateType())
        steps = steps.where(F.col("until_day") >= first)
    else:
        first = F.col("from_day")
    months = F.sequence(_month(F.greatest("from_day", first)), _month("until_day"), F.expr("INTERVAL 1 MONTH"))
    # This window leaves each task's spans in the order of months, which the join keeps, so that storing months sorts no grid rows.
    in_month = Window.partitionBy("dt_month", "user_id").orderBy("from_day")
    last_in_month = F.coalesce(F.date_sub(F.lead("from_day").over(in_month), 1), F.last_day("dt_month"))
    spans = steps.withColumn("dt_month", F.explode(months)).withColumn("until_day", F.least("until_day", last_in_month))
    maxima = steps.select(F.explode(F.sequence(F.greatest("from_day", first), "until_day")).alias("dt_date"), "sessions_30d", "revenue_30d").groupBy("dt_date").agg(
        F.max("sessions_30d").alias("_max_s"), F.max("revenue_30d").alias("_max_r"))
    calendar = maxima.withColumn("_in_month", _month("dt_date"))
    of_day = (F.col("dt_month") == F.col("_in_month")) & F.col("dt_date").between(F.col("from_day"), F.col("until_day"))
    then = F.date_sub("dt_date", window_days)
    in_grid = then >= (first if start_date else F.col("_first_day"))
    earlier = [
        F.when(in_grid, F.coalesce(F.datediff(then, "_earlier_active") <= window_days, F.lit(False))).alias("was_active"),
        F.when(in_grid, F.coalesce("_earlier_revenue", F.lit(0.0))).alias("earlier_revenue_30d"),
    ]
    health = spans.join(F.broadcast(calendar), of_day).select(
        *(earlier if with_earlier else []),
        "dt_month", "dt_date", "user_id", "sessions_7d", "sessions_30d", "searches_30d", "revenue_30d", "bookings_30d",
        F.datediff("dt_date", "_last_active").alias("recency_days"),
        F.when(F.col("dt_date") == F.col("from_day"), F.col("_revenue_first_day")).otherwise(0.0).alias("revenue_day"),
        "lifetime_revenue", "_max_s", "_max_r",
    )
    health = health.withColumn("is_active", F.coalesce(F.col("recency_days") <= window_days, F.lit(False))).withColumn(
        "is_churned", F.col("recency_days").isNotNull() & (F.col("recency_days") > window_days)
    )
    return score_health(health, window_days)


def store_health(grid: DataFrame, location: str, overwrite: str = "dynamic") -> None:
    """Write whole months of the health grid; others stay, unless ``overwrite`` is "static". The rows of a user stay together, so that the files hardly repeat the ids.
    Values stay the same over many days, which Zstandard packs much closer than the default codec."""
    grid.write.mode("overwrite").option("compression", "zstd").option("partitionOverwriteMode", overwrite).partitionBy("dt_month").parquet(location)


class HealthTables(NamedTuple):
    """Where the health grid and the users' histories behind it are stored."""

    health: str
    history: str


def refresh_customer_health(
    sessions_fact: DataFrame, bookings_fact: DataFrame, tables: HealthTables, end_date: str, lookback_days: int = 30, window_days: int = 30
) -> DataFrame:
    """Write the last ``lookback_days`` of the health grid up to ``end_date`` and return the whole stored grid.

    Late bookings and status changes within the lookback are taken up; older days stay as they were stored, also those in the month
    where the lookback begins, which is written whole. Each refresh
    stores the users' histories up to its first window, from which the next one continues, so it reads only the
    days since then. The first one, without a stored history, builds all days, and one after a longer pause, or after a refresh that was stopped, also those that are missing. A refresh that is run again replaces its own days.
    """
    spark, last = sessions_fact.sparkSession, dt.date.fromisoformat(end_date)
    start = last - dt.timedelta(days=lookback_days - 1)
    grid_before = spark.read.parquet(tables.health) if location_exists(spark, tables.health) else None
    if grid_before is not None:
        start = min(start, first_missing_day(distinct_values(grid_before, "dt_date")) or start)
    cut = start - dt.timedelta(days=window_days)
    stored = spark.read.parquet(tables.history) if grid_before is not None and location_exists(spark, tables.history) else None
    known_until = stored.where(F.col("until") <= F.lit(cut)).agg(F.max("until")).first()[0] if stored is not None else None
    known = None
    if known_until:
        known = stored.where(F.col("until") == F.lit(known_until)).drop("until")
        sessions_fact = sessions_fact.where(F.col("dt_session") >= F.lit(known_until))
        bookings_fact = bookings_fact.where(F.col("tsp_booked") >= F.lit(known_until).cast(T.TimestampNTZType()))
    days = checkpointed(spark, user_days(sessions_fact, bookings_fact))
    history = checkpointed(spark, user_history(days, F.lit(cut), known))
    grid = health_of_days(days, history if known_until else None, start.isoformat() if known_until else None, end_date, window_days)
    if known_until and start.day > 1:
        kept = grid_before.where((F.col("dt_month") == F.lit(start.replace(day=1))) & (F.col("dt_date") < F.lit(start)))
        grid = grid.unionByName(kept)
    store_health(grid, tables.health)
    history.write.mode("overwrite").parquet(f"{tables.history}/until={cut}")
    return spark.read.parquet(tables.health).select(*grid.drop("dt_month").columns)


def first_missing_day(days: list[dt.date]) -> dt.date | None:
    """The first day after the earliest of ``days`` that is not among them; None if there are none."""
    found = set(days)
    return min((d + dt.timedelta(days=1) for d in found if d + dt.timedelta(days=1) not in found), default=None)


def score_health(df: DataFrame, window_days: int = 30) -> DataFrame:
    """Health score 0-100: 40% recency (1 on the day of a session, falling linearly to 0 at
    ``window_days``), 30% 30-day sessions and 30% 30-day revenue, each scaled by that date's
    maximum over users, which ``df`` holds as ``_max_s`` and ``_max_r``."""
    recency = F.greatest(F.lit(0.0), 1.0 - F.coalesce(F.col("recency_days"), F.lit(window_days)).cast("double") / window_days)
    freq = F.coalesce(safe_div("sessions_30d", F.when(F.col("_max_s") > 0, F.col("_max_s"))), F.lit(0.0))
    value = F.coalesce(safe_div(F.greatest("revenue_30d", F.lit(0.0)), F.when(F.col("_max_r") > 0, F.col("_max_r"))), F.lit(0.0))
    score = F.round(100 * (0.4 * recency + 0.3 * freq + 0.3 * value), 2)
    return df.withColumn("health_score", score).drop("_max_s", "_max_r")


def add_health_score(df: DataFrame, window_days: int = 30) -> DataFrame:
    """Add the health score of each user and date, scaled by the date's maxima over the users in ``df``."""
    maxima = df.groupBy("dt_date").agg(F.max("sessions_30d").alias("_max_s"), F.max("revenue_30d").alias("_max_r"))
    return score_health(df.join(maxima, "dt_date"), window_days)


def health_score(
    sessions_fact: DataFrame, bookings_fact: DataFrame, as_of_date: str = ACTIVITY_END, window_days: int = 30
) -> DataFrame:
    """Each identified user's health score on ``as_of_date`` from the trailing ``window_days``, that
    date included: recency, session frequency and revenue in BRL, with the components shown. It
    equals the score of that date in ``customer_health_daily``."""
    d = F.lit(as_of_date).cast(T.DateType())
    since = F.date_sub(d, window_days - 1)
    s = sessions_fact.where(F.col("user_id").isNotNull() & (F.col("dt_session") <= d)).groupBy("user_id").agg(
        F.count_if(F.col("dt_session") >= since).alias("sessions_30d"), F.max("dt_session").alias("_last")
    )
    r = bookings_fact.where(F.col("user_id").isNotNull() & (F.to_date("tsp_booked") <= d)).groupBy("user_id").agg(
        F.sum(F.when(F.to_date("tsp_booked") >= since, F.col("gross_revenue_brl_amt"))).alias("revenue_30d")
    )
    users = s.join(r, "user_id", "full").select(
        "user_id", F.lit(as_of_date).cast(T.DateType()).alias("dt_date"), F.coalesce("sessions_30d", F.lit(0)).alias("sessions_30d"),
        F.coalesce("revenue_30d", F.lit(0.0)).alias("revenue_30d"), F.datediff(d, "_last").alias("recency_days"),
    )
    return add_health_score(users, window_days)


def cs_kpis_daily(health: DataFrame, window_days: int = 30) -> DataFrame:
    """Daily customer-success KPIs from the health grid, each date compared with ``window_days``
    earlier: active users, churned and retained users among those active then, churn and
    retention rates, ARPU over the trailing window, mean lifetime value of the users known so far
    over all their history, and expansion revenue of users who had revenue in the earlier window.

    A grid built ``with_earlier`` holds the earlier values and is only added up; any other is first sorted by user and day."""
    if "was_active" not in health.columns:
        w = Window.partitionBy("user_id").orderBy("dt_date")
        health = health.withColumns({
            "was_active": F.lag("is_active", window_days).over(w), "earlier_revenue_30d": F.lag("revenue_30d", window_days).over(w)})
    was_active = F.coalesce("was_active", F.lit(False))
    daily = health.groupBy("dt_date").agg(
        F.count_if("is_active").alias("active_users"),
        F.count_if(was_active).alias("active_before"),
        F.count_if(was_active & F.col("is_active")).alias("retained_users"),
        F.sum(F.when(F.col("is_active"), F.col("revenue_30d"))).alias("_active_revenue"),
        F.avg("lifetime_revenue").alias("mean_ltv"),
        F.sum(F.when(F.col("earlier_revenue_30d") > 0, F.col("revenue_30d") - F.col("earlier_revenue_30d"))).alias("expansion_revenue"),
    )
    return daily.select(
        "dt_date", "active_users", "active_before", "retained_users",
        (F.col("active_before") - F.col("retained_users")).alias("churned_users"),
        safe_div(F.col("active_before") - F.col("retained_users"), "active_before").alias("churn_rate"),
        safe_div("retained_users", "active_before").alias("retention_rate"),
        safe_div("_active_revenue", "active_users").alias("arpu_30d"),
        "mean_ltv",
        F.coalesce("expansion_revenue", F.lit(0.0)).alias("expansion_revenue"),
    )


# DuckDB reference queries.

USER_ACTIVITY_DAILY_SQL = with_ctes(*SESSIONS_FACT_CHAIN, select="""
SELECT user_id, dt_date, nr_sessions, nr_searches, last_session_at,
       date_diff('day', lag(dt_date) OVER (PARTITION BY user_id ORDER BY dt_date), dt_date)::INTEGER AS days_since_last_activity
FROM (SELECT user_id, dt_session AS dt_date, count(*) AS nr_sessions, sum(nr_searches)::BIGINT AS nr_searches,
             max(tsp_started) AS last_session_at
      FROM build_sessions_fact WHERE user_id IS NOT NULL GROUP BY 1, 2) d""")

USER_REVENUE_DAILY_SQL = with_ctes(*BOOKINGS_FACT_CHAIN, select="""
SELECT user_id, CAST(tsp_booked AS DATE) AS dt_date, sum(gross_revenue_amt) AS gross_revenue,
       sum(commission_revenue_amt) AS net_revenue, count(*) AS nr_bookings,
       sum(is_realized_booking_flag)::BIGINT AS nr_completed_bookings
FROM build_bookings_fact WHERE user_id IS NOT NULL GROUP BY 1, 2""")

DAILY_ACTIVE_USERS_SQL = with_ctes(*SESSIONS_FACT_CHAIN, select="""
SELECT d.dt_date::DATE AS dt_date,
       (SELECT count(DISTINCT user_id) FROM build_sessions_fact s
        WHERE s.user_id IS NOT NULL AND s.dt_session BETWEEN d.dt_date::DATE - 30 AND d.dt_date::DATE) AS active_users
FROM generate_series(DATE '2024-10-01', DATE '2025-03-31', INTERVAL 1 DAY) d(dt_date)""")

MONTHLY_CHURN_RETENTION_SQL = with_ctes(*SESSIONS_FACT_CHAIN, ("user_months", """
SELECT DISTINCT user_id, date_trunc('month', dt_session)::DATE AS month FROM build_sessions_fact WHERE user_id IS NOT NULL"""),
    select="""
SELECT m.month, count(p.user_id) AS active_previous, count(c.user_id) AS retained,
       count(p.user_id) - count(c.user_id) AS churned,
       CASE WHEN count(p.user_id) > 0 THEN (count(p.user_id) - count(c.user_id)) / count(p.user_id) END AS churn_rate,
       CASE WHEN count(p.user_id) > 0 THEN count(c.user_id) / count(p.user_id) END AS retention_rate
FROM (SELECT generate_series::DATE AS month FROM generate_series(
        (SELECT min(date_trunc('month', dt_session)) + INTERVAL 1 MONTH FROM build_sessions_fact),
        (SELECT max(date_trunc('month', dt_session)) FROM build_sessions_fact), INTERVAL 1 MONTH)) m
LEFT JOIN user_months p ON p.month = m.month - INTERVAL 1 MONTH
LEFT JOIN user_months c ON c.user_id = p.user_id AND c.month = m.month
GROUP BY 1""")

USER_LIFETIME_VALUE_SQL = with_ctes(*BOOKINGS_FACT_CHAIN, select="""
SELECT user_id, sum(commission_revenue_amt) AS ltv_net, sum(gross_revenue_amt) AS ltv_gross, count(*) AS nr_bookings,
       min(tsp_booked) AS first_booking_at, max(tsp_booked) AS last_booking_at
FROM build_bookings_fact WHERE user_id IS NOT NULL GROUP BY 1""")

CUSTOMER_VALUE_SEGMENTS_SQL = with_ctes(*BOOKINGS_FACT_CHAIN, select="""
SELECT user_id, ltv_gross, CASE WHEN ltv_gross >= 10000 THEN 'vip' WHEN ltv_gross >= 5000 THEN 'top_tier' ELSE 'standard' END
       AS segment
FROM (SELECT user_id, sum(gross_revenue_amt) AS ltv_gross FROM build_bookings_fact WHERE user_id IS NOT NULL GROUP BY 1) u""")

MONTHLY_ARPU_SQL = with_ctes(*SESSIONS_FACT_CHAIN, *BOOKINGS_FACT_CHAIN, select="""
SELECT m.month, coalesce(r.g, 0.0) AS gross_revenue, coalesce(r.n, 0.0) AS net_revenue, coalesce(a.u, 0) AS active_users,
       CASE WHEN coalesce(a.u, 0) > 0 THEN coalesce(r.g, 0.0) / a.u END AS arpu_gross,
       CASE WHEN coalesce(a.u, 0) > 0 THEN coalesce(r.n, 0.0) / a.u END AS arpu_net
FROM (SELECT date_trunc('month', dt_session)::DATE AS month FROM build_sessions_fact
      UNION SELECT date_trunc('month', tsp_booked)::DATE FROM build_bookings_fact WHERE tsp_booked IS NOT NULL) m
LEFT JOIN (SELECT date_trunc('month', tsp_booked)::DATE AS month, sum(gross_revenue_amt) AS g, sum(commission_revenue_amt) AS n
           FROM build_bookings_fact WHERE user_id IS NOT NULL GROUP BY 1) r ON r.month = m.month
LEFT JOIN (SELECT date_trunc('month', dt_session)::DATE AS month, count(DISTINCT user_id) AS u
           FROM build_sessions_fact WHERE user_id IS NOT NULL GROUP BY 1) a ON a.month = m.month
WHERE m.month IS NOT NULL""")

MONTHLY_EXPANSION_REVENUE_SQL = with_ctes(*BOOKINGS_FACT_CHAIN, ("user_month_revenue", """
SELECT user_id, date_trunc('month', tsp_booked)::DATE AS month, sum(gross_revenue_amt) AS revenue
FROM build_bookings_fact WHERE user_id IS NOT NULL AND tsp_booked IS NOT NULL GROUP BY 1, 2"""), select="""
SELECT m.month, count(p.user_id) AS existing_customers, coalesce(sum(p.revenue), 0.0) AS previous_revenue,
       coalesce(sum(coalesce(c.revenue, 0.0)), 0.0) AS current_revenue,
       coalesce(sum(coalesce(c.revenue, 0.0)), 0.0) - coalesce(sum(p.revenue), 0.0) AS expansion_revenue
FROM (SELECT generate_series::DATE AS month FROM generate_series(
        (SELECT min(date_trunc('month', tsp_booked)) + INTERVAL 1 MONTH FROM build_bookings_fact),
        (SELECT max(date_trunc('month', tsp_booked)) FROM build_bookings_fact), INTERVAL 1 MONTH)) m
LEFT JOIN user_month_revenue p ON p.month = m.month - INTERVAL 1 MONTH AND p.revenue > 0
LEFT JOIN user_month_revenue c ON c.user_id = p.user_id AND c.month = m.month
GROUP BY 1""")

COHORT_RETENTION_SQL = with_ctes(*USERS_CHAIN, *SESSIONS_FACT_CHAIN, *BOOKINGS_FACT_CHAIN, ("cohorts", """
SELECT user_id, date_trunc('month', first_session_at)::DATE AS cohort_month FROM build_users_dim"""), select="""
SELECT g.cohort_month, g.p::INTEGER AS period_index, g.cohort_size,
       coalesce(a.n, 0) AS retained_users, coalesce(a.n, 0) / g.cohort_size AS retention_rate,
       coalesce(r.rev, 0.0) / g.cohort_size AS revenue_per_user
FROM (SELECT c.cohort_month, c.cohort_size, p
      FROM (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1) c,
           (SELECT max(date_trunc('month', dt_session))::DATE AS latest FROM build_sessions_fact) l,
           generate_series(0, date_diff('month', c.cohort_month, l.latest)) t(p)) g
LEFT JOIN (SELECT c.cohort_month, date_diff('month', c.cohort_month, s.month) AS p, count(*) AS n
           FROM (SELECT DISTINCT user_id, date_trunc('month', dt_session)::DATE AS month
                 FROM build_sessions_fact WHERE user_id IS NOT NULL) s JOIN cohorts c USING (user_id)
           GROUP BY 1, 2) a ON a.cohort_month = g.cohort_month AND a.p = g.p
LEFT JOIN (SELECT c.cohort_month, date_diff('month', c.cohort_month, date_trunc('month', b.tsp_booked)::DATE) AS p,
                  sum(b.gross_revenue_amt) AS rev
           FROM build_bookings_fact b JOIN cohorts c USING (user_id) WHERE b.tsp_booked IS NOT NULL
           GROUP BY 1, 2) r ON r.cohort_month = g.cohort_month AND r.p = g.p""")

HEALTH_SCORE_SQL = with_ctes(*SESSIONS_FACT_CHAIN, *BOOKINGS_FACT_CHAIN, ("health_inputs", """
SELECT user_id, DATE '2025-03-31' AS dt_date, coalesce(s.sessions_30d, 0) AS sessions_30d, coalesce(r.revenue_30d, 0.0) AS revenue_30d,
       date_diff('day', s.last_day, DATE '2025-03-31')::INTEGER AS recency_days
FROM (SELECT user_id, count(*) FILTER (WHERE dt_session >= DATE '2025-03-31' - 29) AS sessions_30d, max(dt_session) AS last_day
      FROM build_sessions_fact WHERE user_id IS NOT NULL AND dt_session <= DATE '2025-03-31' GROUP BY 1) s
FULL JOIN (SELECT user_id, sum(gross_revenue_brl_amt) FILTER (WHERE CAST(tsp_booked AS DATE) >= DATE '2025-03-31' - 29)
                  AS revenue_30d FROM build_bookings_fact WHERE user_id IS NOT NULL AND CAST(tsp_booked AS DATE) <= DATE '2025-03-31'
           GROUP BY 1) r USING (user_id)"""), select="""
SELECT h.dt_date, h.user_id, h.sessions_30d, h.revenue_30d, h.recency_days,
       round(100 * (0.4 * greatest(0.0, 1.0 - coalesce(h.recency_days, 30) / 30.0)
                    + 0.3 * coalesce(CASE WHEN m.max_s > 0 THEN h.sessions_30d / m.max_s END, 0.0)
                    + 0.3 * coalesce(CASE WHEN m.max_r > 0 THEN greatest(h.revenue_30d, 0.0) / m.max_r END, 0.0)), 2)
       AS health_score
FROM health_inputs h, (SELECT max(sessions_30d) AS max_s, max(revenue_30d) AS max_r FROM health_inputs) m""")

HEALTH_GRID_STEPS = (("health_days", """
SELECT coalesce(s.user_id, r.user_id) AS user_id, coalesce(s.dt_date, r.dt_date) AS dt_date, coalesce(s.n_s, 0) AS n_s,
       coalesce(s.n_q, 0) AS n_q, coalesce(r.rev, 0.0) AS rev, coalesce(r.n_b, 0) AS n_b
FROM (SELECT user_id, dt_session AS dt_date, count(*) AS n_s, sum(nr_searches) AS n_q
      FROM build_sessions_fact WHERE user_id IS NOT NULL GROUP BY 1, 2) s
FULL JOIN (SELECT user_id, CAST(tsp_booked AS DATE) AS dt_date, sum(gross_revenue_brl_amt) AS rev, count(*) AS n_b
           FROM build_bookings_fact WHERE user_id IS NOT NULL AND tsp_booked IS NOT NULL GROUP BY 1, 2) r
  ON s.user_id = r.user_id AND s.dt_date = r.dt_date"""), ("health_grid", """
SELECT user_id, CAST(unnest(generate_series(first_day::TIMESTAMP, TIMESTAMP '2025-03-31',
                                            INTERVAL 1 DAY)) AS DATE) AS dt_date
FROM (SELECT user_id, min(dt_date) AS first_day FROM health_days GROUP BY 1) f
WHERE first_day <= DATE '2025-03-31'"""), ("health_windows", """
SELECT g.user_id, g.dt_date,
       sum(coalesce(d.n_s, 0)) OVER (PARTITION BY g.user_id ORDER BY g.dt_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)::BIGINT
            AS sessions_7d,
       sum(coalesce(d.n_s, 0)) OVER w30::BIGINT AS sessions_30d,
       sum(coalesce(d.n_q, 0)) OVER w30::BIGINT AS searches_30d,
       sum(coalesce(d.rev, 0.0)) OVER w30 AS revenue_30d,
       sum(coalesce(d.n_b, 0)) OVER w30::BIGINT AS bookings_30d,
       date_diff('day', last_value(CASE WHEN d.n_s > 0 THEN g.dt_date END IGNORE NULLS) OVER (PARTITION BY g.user_id
                  ORDER BY g.dt_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), g.dt_date)::INTEGER AS recency_days,
       coalesce(d.rev, 0.0) AS revenue_day,
       sum(coalesce(d.rev, 0.0)) OVER (PARTITION BY g.user_id ORDER BY g.dt_date ROWS UNBOUNDED PRECEDING) AS lifetime_revenue
FROM health_grid g LEFT JOIN health_days d ON d.user_id = g.user_id AND d.dt_date = g.dt_date
WINDOW w30 AS (PARTITION BY g.user_id ORDER BY g.dt_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"""), ("health_rows", """
SELECT *, coalesce(recency_days <= 30, false) AS is_active, recency_days IS NOT NULL AND recency_days > 30 AS is_churned
FROM health_windows WHERE dt_date >= DATE '2024-10-01'"""))

CUSTOMER_HEALTH_DAILY_SQL = with_ctes(*SESSIONS_FACT_CHAIN, *BOOKINGS_FACT_CHAIN, *HEALTH_GRID_STEPS, select="""
SELECT h.dt_date, h.user_id, h.sessions_7d, h.sessions_30d, h.searches_30d, h.revenue_30d, h.bookings_30d, h.recency_days,
       h.revenue_day, h.lifetime_revenue, h.is_active, h.is_churned,
       round(100 * (0.4 * greatest(0.0, 1.0 - coalesce(h.recency_days, 30) / 30.0)
                    + 0.3 * coalesce(CASE WHEN m.max_s > 0 THEN h.sessions_30d / m.max_s END, 0.0)
                    + 0.3 * coalesce(CASE WHEN m.max_r > 0 THEN greatest(h.revenue_30d, 0.0) / m.max_r END, 0.0)), 2)
       AS health_score
FROM health_rows h JOIN (SELECT dt_date, max(sessions_30d) AS max_s, max(revenue_30d) AS max_r FROM health_rows GROUP BY 1) m
  USING (dt_date)""")

CS_KPIS_DAILY_SQL = with_ctes(*SESSIONS_FACT_CHAIN, *BOOKINGS_FACT_CHAIN, *HEALTH_GRID_STEPS, ("kpi_rows", """
SELECT dt_date, user_id, is_active, revenue_30d, lifetime_revenue,
       lag(is_active, 30) OVER (PARTITION BY user_id ORDER BY dt_date) AS was_active,
       lag(revenue_30d, 30) OVER (PARTITION BY user_id ORDER BY dt_date) AS prev_revenue
FROM health_rows"""), ("kpi_days", """
SELECT dt_date, count(*) FILTER (WHERE is_active) AS active_users,
       count(*) FILTER (WHERE coalesce(was_active, false)) AS active_before,
       count(*) FILTER (WHERE coalesce(was_active, false) AND is_active) AS retained_users,
       sum(CASE WHEN is_active THEN revenue_30d END) AS active_revenue, avg(lifetime_revenue) AS mean_ltv,
       sum(CASE WHEN prev_revenue > 0 THEN revenue_30d - prev_revenue END) AS expansion_revenue
FROM kpi_rows GROUP BY 1"""), select="""
SELECT dt_date, active_users, active_before, retained_users, active_before - retained_users AS churned_users,
       CASE WHEN active_before > 0 THEN (active_before - retained_users) / active_before END AS churn_rate,
       CASE WHEN active_before > 0 THEN retained_users / active_before END AS retention_rate,
       CASE WHEN active_users > 0 THEN active_revenue / active_users END AS arpu_30d,
       mean_ltv,
       coalesce(expansion_revenue, 0.0) AS expansion_revenue
FROM kpi_days""")
