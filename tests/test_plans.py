"""Physical plans: no Python UDFs, no cartesian products, filters and column pruning reach the
scans, broadcasts only for small sides, and hot keys are split before windows."""

import pytest

from rentwise.plans import analytics, customer, signals
from rentwise.plans.warehouse import Warehouse
from tests.conftest import scale_dir

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


def physical(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(spark, scale_dir("sf0.01"))


def plans(wh):
    return {
        "bookings_fact": wh.bookings_fact,
        "sessions_fact": wh.sessions_fact,
        "funnel_mart": wh.funnel_mart,
        "users_dim": wh.users_dim,
        "conversion_funnel": analytics.conversion_funnel(wh.sessions_fact),
        "top_partners": analytics.top_partners_by_revenue(wh.bookings_fact),
        "cohort_ltv": analytics.cohort_lifetime_value(wh.users_dim, wh.bookings_fact),
        "outliers": analytics.partner_cancellation_outliers(wh.bookings_fact),
        "glossary": analytics.glossary_kpis(wh.sessions_fact, wh.bookings_fact),
        "rolling": signals.rolling_booking_zscore(wh.valid_bookings),
        "cohort_retention": customer.cohort_retention(wh.users_dim, wh.sessions_fact, wh.bookings_fact),
        "daily_active": customer.daily_active_users(wh.sessions_fact),
    }


def test_no_python_udf_or_cartesian_product(wh):
    for name, df in plans(wh).items():
        text = physical(df)
        for op in FORBIDDEN:
            assert op not in text, (name, op)


def test_filters_and_pruning_reach_the_scans(wh):
    text = physical(analytics.session_search_intensity(wh.stage_searches))
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema") and "searched_at" in line][0]
    for unused in ("pickup_location", "dropoff_location", "car_category", "num_results", "price_shown"):
        assert unused not in scan, unused
    assert "PushedFilters: [IsNotNull(is_bot), Not(EqualTo(is_bot,true))]" in physical(wh.stage_sessions)


def test_burst_window_is_partitioned_by_session_and_time_bucket(wh):
    text = physical(wh.valid_searches)
    window = [line for line in text.splitlines() if "RangeFrame" in line and "count(1)" in line][0]
    assert "_time_bucket" in window and "session_id" in window
    assert "Generate" in text and "explode" in text


def test_partner_and_rate_sides_are_broadcast(wh):
    text = physical(wh.valid_bookings)
    assert text.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in text


def test_broadcast_only_below_the_bound(spark):
    from rentwise.operators.lookup import broadcast_if_small

    small = spark.range(10).withColumnRenamed("id", "k")
    exploded = spark.range(1).selectExpr("explode(sequence(1, 50)) AS k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    left = spark.range(100).withColumnRenamed("id", "k")

    def strategy(side, **bounds):
        plan = physical(left.join(broadcast_if_small(side, **bounds), "k"))
        return "broadcast" if "BroadcastHashJoin" in plan else "shuffle"

    # Without a hint the join is Spark's choice; turn its own broadcasting off to see the hint.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert strategy(small) == "broadcast"
        assert strategy(exploded, max_rows=49, max_bytes=0) == "shuffle"
        assert strategy(exploded, max_rows=50, max_bytes=0) == "broadcast"
        assert strategy(big, max_rows=999, max_bytes=0) == "shuffle"
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_building_plans_starts_no_job_over_bookings_or_sessions(spark, wh):
    tracker, sc = spark.sparkContext.statusTracker(), spark.sparkContext
    facts = wh.sessions_fact, wh.bookings_fact
    valid = wh.valid_bookings
    sc.setJobGroup("plans", "building plans")
    signals.rolling_booking_zscore(valid)
    customer.customer_health_daily(*facts)
    started = tracker.getJobIdsForGroup("plans")
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(started) == 0
