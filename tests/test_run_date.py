"""Jobs take "now" from the session, and a refresh of customer health equals a full build."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from rentwise import jobs
from rentwise.plans import churn, customer
from rentwise.plans.warehouse import Warehouse
from rentwise.session import AS_OF_KEY, table_path
from rentwise.sources.schemas import RAW_TABLES
from tests.conftest import assert_frames_match, scale_dir


@pytest.fixture
def later(spark):
    spark.conf.set(AS_OF_KEY, "2025-06-01 00:00:00")
    yield "2025-06-01"
    spark.conf.unset(AS_OF_KEY)


def test_a_later_run_date_reaches_every_dated_job(spark, later):
    source = scale_dir("odd")
    assert jobs.check_no_future_dates(spark, source).count() == 0
    future = jobs.quality_report(spark, source).where("check_type = 'no_future_dates'").collect()
    assert future and all(r.status == "pass" for r in future)
    assert all(r.is_stale for r in jobs.data_freshness(spark, source).collect())
    assert {r.dt_date for r in jobs.health_score(spark, source).select("dt_date").distinct().collect()} == {dt.date(2025, 5, 31)}
    assert jobs.cs_kpis_daily(spark, source).agg(F.max("dt_date")).first()[0] == dt.date(2025, 5, 31)


def test_refreshed_health_equals_a_full_build(spark):
    wh = Warehouse(spark, scale_dir("odd"))
    sessions, bookings = wh.sessions_fact.cache(), wh.bookings_fact.cache()
    folder = table_path(spark, f"health_{uuid.uuid4().hex}")
    tables = customer.HealthTables(f"{folder}/health", f"{folder}/history")
    until = lambda day: (sessions.where(F.col("dt_session") <= day), bookings.where(F.to_date("tsp_booked") <= day))
    for day in ("2025-01-10", "2025-02-28", "2025-03-15", "2025-03-31"):
        refreshed = customer.refresh_customer_health(*until(day), tables, day)
        full = customer.customer_health_daily(*until(day), end_date=day)
        assert_frames_match(refreshed.toPandas()[full.columns], full.toPandas(), ["user_id", "dt_date"], rtol=1e-6)


def test_a_refresh_leaves_older_days_alone(spark):
    wh = Warehouse(spark, scale_dir("sf0.001"))
    folder = table_path(spark, f"health_{uuid.uuid4().hex}")
    tables = customer.HealthTables(f"{folder}/health", f"{folder}/history")
    customer.refresh_customer_health(wh.sessions_fact, wh.bookings_fact, tables, "2025-02-28")
    files = lambda: {r[0] for r in spark.read.parquet(tables.health).where("dt_date <= '2025-02-28'").select(F.input_file_name()).distinct().collect()}
    before = files()
    customer.refresh_customer_health(wh.sessions_fact, wh.bookings_fact, tables, "2025-03-31")
    assert files() == before


def made_up_days(spark, users: int):
    """Made-up sessions and bookings: every user comes on two days, and every third one books on the second."""
    user = F.format_string("user-%06d", "id").alias("user_id")
    visits = spark.range(users).select("id", user, F.explode(F.array(F.lit("2024-10-05").cast("date"), F.lit("2025-01-20").cast("date"))).alias("dt_session"))
    sessions = visits.select("user_id", "dt_session", F.lit(2).cast("long").alias("nr_searches"))
    bookings = visits.where("id % 3 = 0 AND dt_session = '2025-01-20'").select(
        "user_id", F.col("dt_session").cast("timestamp_ntz").alias("tsp_booked"), F.lit(50.0).alias("gross_revenue_brl_amt"))
    return sessions, bookings


def test_the_health_grid_is_spread_over_days_after_the_last_shuffle(spark):
    health = customer.customer_health_daily(*made_up_days(spark, 500), with_month=True)
    location = table_path(spark, f"health_{uuid.uuid4().hex}")
    customer.store_health(health, location)
    stored = spark.read.parquet(location)
    assert stored.count() == 500 * 178 == stored.select("user_id", "dt_date").distinct().count()
    # Storing months asks for this order, which the spans have before the join with the calendar.
    plan = health.sortWithinPartitions("dt_month")._jdf.queryExecution().executedPlan().toString()
    top = plan[:plan.index("Window [")]
    assert "BroadcastHashJoin" in top and "Exchange" not in top and "Sort [" not in top


def test_a_refresh_fills_days_that_a_stopped_one_left_out(spark):
    facts = made_up_days(spark, 20)
    folder = table_path(spark, f"health_{uuid.uuid4().hex}")
    tables = customer.HealthTables(f"{folder}/health", f"{folder}/history")
    full = customer.customer_health_daily(*facts, end_date="2025-03-20", with_month=True)
    customer.refresh_customer_health(*facts, tables, "2025-03-10")
    kept = spark.read.parquet(tables.health).where("dt_month <> '2024-12-01'").localCheckpoint()
    customer.store_health(kept, tables.health, "static")
    refreshed = customer.refresh_customer_health(*facts, tables, "2025-03-20")
    assert_frames_match(refreshed.toPandas(), full.drop("dt_month").toPandas(), ["user_id", "dt_date"])


def test_kpis_from_stored_earlier_values_equal_those_from_a_sorted_grid(spark):
    facts = made_up_days(spark, 30)
    for start in (None, "2024-12-20"):
        plain = customer.cs_kpis_daily(customer.customer_health_daily(*facts, start_date=start))
        added_up = customer.cs_kpis_daily(customer.customer_health_daily(*facts, start_date=start, with_earlier=True))
        assert_frames_match(added_up.toPandas(), plain.toPandas(), ["dt_date"])


def test_monthly_features_build_the_session_fact_once(spark):
    sessions, bookings = made_up_days(spark, 30)
    sessions = sessions.withColumn("is_converted_session", F.lit(0))
    features = churn.user_month_features(sessions, bookings.withColumn("gross_revenue_amt", F.lit(50.0)))
    assert features._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1  # the bookings
    assert features.where("label = 1").count() == 30


def test_users_sessions_equal_those_of_the_session_fact(spark):
    """Made-up sessions in several versions and searches with copies, bursts, reversed dates and unknown partners."""
    noon = dt.datetime(2025, 1, 10, 11, 58)
    session = lambda sid, user, **kw: dict(session_id=sid, user_id=user, started_at=noon, is_bot=False) | kw
    search = lambda n, sid, at=noon, **kw: dict(search_id=f"Q{n}", session_id=sid, searched_at=at, pickup_date=dt.date(2025, 2, 2)) | kw
    sessions = [
        session("S1", "U2", channel="a"), session("S1", "U1", channel="b"), session("S1", "U1", channel="a"),
        session("S2", "U1"), session("S2", None, started_at=noon + dt.timedelta(days=1)),
        session("S3", "U3"), session("S3", "U4", started_at=noon + dt.timedelta(days=1), is_bot=True),
        session("S4", "U4"), session("S5", "U5", is_bot=True),
    ]
    searches = [
        *[search(1, "S1")] * 3, search(2, "S1", partner_id_clicked="P1"), search(3, "S1", partner_id_clicked="P9"),
        search(4, "S1", dropoff_date=dt.date(2025, 2, 1)), search(5, "S2"), search(6, "S5"), search(7, "S9"),
        *[search(100 + n, "S3", noon + dt.timedelta(seconds=4 * n)) for n in range(60)] * 2,
    ]
    raw = {"raw_sessions": sessions, "raw_searches": searches, "raw_partners": [dict(partner_id="P1", status="active")], "raw_bookings": [], "exchange_rates": []}
    tables = {n: spark.createDataFrame([tuple(r.get(c) for c in RAW_TABLES[n].fieldNames()) for r in rows], RAW_TABLES[n]) for n, rows in raw.items()}
    wh = Warehouse(spark, "", overrides=tables)
    found = {tuple(r) for r in wh.user_sessions.collect()}
    assert found == {("S1", "U1", noon.date(), 2), ("S3", "U3", noon.date(), 49), ("S4", "U4", noon.date(), 0)}
    assert found == {tuple(r) for r in wh.sessions_fact.where("user_id IS NOT NULL").select(*wh.user_sessions.columns).collect()}


def test_customer_health_shuffles_only_days_and_the_columns_behind_them(spark):
    steps = customer.health_steps(customer.user_days(*made_up_days(spark, 20)), None, None, "2025-03-31")
    plan = steps._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Exchange")  # the dates on which days leave a window are added after the shuffle
    plan = Warehouse(spark, scale_dir("sf0.001")).user_sessions._jdf.queryExecution().executedPlan().toString()
    assert "channel" not in plan and "hashpartitioning(search_id" not in plan
