"""Boundary cases of the business rules, on small tables built here.

Ids, names and amounts below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rentwise.functions import round_half_up, title_case
from rentwise.operators.stats import zscore_outliers
from rentwise.plans import analytics, staging
from rentwise.sources.schemas import RAW_BOOKINGS, RAW_PARTNERS, RAW_SEARCHES, RAW_SESSIONS

T0 = dt.datetime(2025, 1, 10, 12, 0, 0)


def frame(spark, schema, rows):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def partner(pid="PRT0001", **kw):
    base = dict(partner_id=pid, partner_name="Acme", status="active", commission_rate=0.10, created_at=T0)
    return {**base, **kw}


def booking(bid="BKG1", **kw):
    base = dict(booking_id=bid, session_id="S1", user_id="U1", partner_id="PRT0001", booked_at=T0,
                pickup_date=dt.date(2025, 2, 1), dropoff_date=dt.date(2025, 2, 3), total_amount=100.0, daily_rate=50.0,
                currency="BRL", status="confirmed")
    return {**base, **kw}


def test_title_case_starts_words_after_any_non_alphanumeric(spark):
    df = spark.createDataFrame([("FLORIANÓPOLIS",), ("rio de janeiro",), ("embu-guaçu",), ("d'ávila",), (None,), ("",),
                                ("  são paulo ",)], "s string")
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == ["Florianópolis", "Rio De Janeiro", "Embu-Guaçu", "D'Ávila", None, "", "  SãO Paulo "]


def test_newest_version_null_time_wins_for_bookings_not_partners(spark):
    raw_b = frame(spark, RAW_BOOKINGS, [booking(booked_at=T0, status="pending"), booking(booked_at=None, status="confirmed")])
    assert [r.booking_status for r in staging.stage_bookings(raw_b).collect()] == ["confirmed"]
    raw_p = frame(spark, RAW_PARTNERS, [partner(updated_at=None, status="inactive"), partner(updated_at=T0, status="active")])
    assert [r.partner_status for r in staging.stage_partners(raw_p).collect()] == ["active"]


def test_amount_filter_follows_version_choice(spark):
    raw = frame(spark, RAW_BOOKINGS, [booking(booked_at=T0, total_amount=100.0),
                                      booking(booked_at=T0 + dt.timedelta(hours=1), total_amount=0.0)])
    assert staging.stage_bookings(raw).count() == 0


def test_bot_filter_precedes_version_choice(spark):
    raw = frame(spark, RAW_SESSIONS, [
        dict(session_id="S1", started_at=T0, device="Mobile", country="br", is_bot=False),
        dict(session_id="S1", started_at=T0 + dt.timedelta(hours=1), device="mobile", country="BR", is_bot=True),
        dict(session_id="S2", started_at=T0, device="tablet", country="AR", is_bot=None),
    ])
    rows = staging.stage_sessions(raw).collect()
    assert [(r.session_id, r.tsp_started, r.device_type, r.country_code, r.utm_source) for r in rows] == [
        ("S1", T0, "mobile", "BR", "unknown")
    ]


def searches(spark, session, times, **kw):
    return frame(spark, RAW_SEARCHES, [
        dict(search_id=f"{session}-{i}", session_id=session, searched_at=t, pickup_location="x",
             pickup_date=dt.date(2025, 2, 1), **kw) for i, t in enumerate(times)
    ])


def test_asof_join_equals_brute_force(spark):
    import random

    from rentwise.operators.lookup import asof_join

    rng = random.Random(7)
    right = [(k, dt.date(2025, 1, 1) + dt.timedelta(days=rng.randrange(60)), float(rng.randrange(100)))
             for k in "ABC" for _ in range(12)]
    left = [(i, rng.choice("ABCD"), dt.date(2024, 12, 20) + dt.timedelta(days=rng.randrange(90))) for i in range(300)]
    r = spark.createDataFrame(right, "k string, d date, v double")
    lf = spark.createDataFrame(left, "id int, lk string, ld date")
    got = {row.id: row.v for row in asof_join(lf, r, [("lk", "k")], "ld", "d", ["v"]).collect()}
    for i, lk, ld in left:
        candidates = [(d, v) for k, d, v in right if k == lk and d <= ld]
        want = max(v for d, v in candidates if d == max(c[0] for c in candidates)) if candidates else None
        assert got[i] == want, (i, lk, ld)


def test_trailing_count_equals_brute_force(spark):
    import random

    from rentwise.operators.windows import trailing_count

    rng = random.Random(3)
    base = dt.datetime(2025, 1, 1, 23, 40)
    rows = [(i, rng.choice("AB"), base + dt.timedelta(seconds=rng.randrange(3600))) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, k string, t timestamp_ntz")
    got = {r.id: r.n for r in trailing_count(df, ["k"], "t", "5 MINUTES", "n").collect()}
    for i, k, t in rows:
        want = sum(1 for _, k2, t2 in rows if k2 == k and t - dt.timedelta(minutes=5) <= t2 <= t)
        assert got[i] == want


def test_top_partners_window_starts_90_days_before_the_anchor(spark):
    times = [dt.datetime(2024, 12, 30, 23, 59, 59), dt.datetime(2024, 12, 31), dt.datetime(2025, 4, 5)]
    fact = spark.createDataFrame([(f"B{i}", "P1", "acme", t, 0, 10.0) for i, t in enumerate(times)],
                                 "booking_id string, partner_id string, partner_name string, tsp_booked timestamp_ntz, "
                                 "is_cancelled_booking_flag int, gross_revenue_amt double")
    row = analytics.top_partners_by_revenue(fact).first()
    assert (row.total_bookings, row.total_revenue) == (2, 20.0)


def test_revenue_reports_in_one_currency(spark):
    fact = spark.createDataFrame(
        [("P1", "ours", "U1", dt.datetime(2025, 3, 1), 0, 100.0, 100.0), ("P2", "abroad", "U2", dt.datetime(2025, 3, 1), 0, 50.0, 250.0)],
        "partner_id string, partner_name string, user_id string, tsp_booked timestamp_ntz, is_cancelled_booking_flag int, "
        "gross_revenue_amt double, gross_revenue_brl_amt double")
    assert analytics.top_partners_by_revenue(fact).first().partner_id == "P1"
    assert analytics.top_partners_by_revenue(fact, revenue="gross_revenue_brl_amt").first().partner_id == "P2"
    users = spark.createDataFrame([("U2", dt.datetime(2025, 2, 3))], "user_id string, first_session_at timestamp_ntz")
    assert analytics.cohort_lifetime_value(users, fact, "gross_revenue_brl_amt").first().total_ltv == 250.0


def test_ratios_round_half_up_to_four_decimals(spark):
    from decimal import Decimal

    df = spark.createDataFrame([(7548, 15639), (1072, 7548), (1072, 15639), (1, 8), (0, 0)], "a long, b long")
    got = [r[0] for r in df.select(round_half_up("a", "b", 4)).collect()]
    assert got == [Decimal("0.4826"), Decimal("0.1420"), Decimal("0.0685"), Decimal("0.1250"), None]
    half = spark.createDataFrame([(1, 20000)], "a long, b long").select(round_half_up("a", "b", 4)).first()[0]
    assert half == Decimal("0.0001")


def test_zscore_example_and_equal_rates(spark):
    # Bookings and cancellations per partner behind a published partner report.
    pairs = [(846, 137), (826, 129), (871, 133), (843, 125), (867, 122), (806, 113), (827, 115), (807, 111), (847, 114),
             (825, 111), (876, 117), (882, 117), (865, 114), (846, 110), (851, 107), (806, 100), (845, 104)]
    rates = spark.createDataFrame([(f"P{i}", c / t) for i, (t, c) in enumerate(pairs)], "p string, cancellation_rate double")
    rows = zscore_outliers(rates, "cancellation_rate").orderBy(F.desc("cancellation_rate")).collect()
    assert rows[0].avg_rate == pytest.approx(0.138039, abs=1e-6)
    assert rows[0].std_rate == pytest.approx(0.010792, abs=1e-6)
    assert rows[0].z_score == pytest.approx(2.214690, abs=1e-6)
    assert [r.is_outlier_flag for r in rows].count(1) == 1
    flat = zscore_outliers(spark.createDataFrame([("a", 0.1), ("b", 0.1)], "p string, cancellation_rate double"),
                           "cancellation_rate").collect()
    assert all(r.z_score is None and r.is_outlier_flag == 0 for r in flat)


def test_sessionize_gap_of_exactly_thirty_minutes_continues(spark):
    from rentwise.plans.signals import sessionize_events

    ev = [(1, T0, 1.0), (1, T0 + dt.timedelta(minutes=30), None), (1, T0 + dt.timedelta(minutes=60, seconds=1), 2.0),
          (1, T0 + dt.timedelta(minutes=60, seconds=1), None), (2, None, 5.0), (None, T0, 5.0),
          (3, dt.datetime(2025, 1, 10, 23, 50), None), (3, dt.datetime(2025, 1, 11, 0, 10), None)]
    df = spark.createDataFrame([(i, t, u, "x", v, None) for i, (u, t, v) in enumerate(ev)],
                               "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string")
    rows = sessionize_events(df).orderBy("user_id", "session_start").collect()
    assert [(r.user_id, r.nr_events, r.total_value) for r in rows] == [(1, 2, 1.0), (1, 2, 2.0), (3, 2, None)]


def test_day_split_trailing_moments_equal_brute_force(spark):
    import math
    import random

    from rentwise.operators.windows import trailing_moments_by_day

    rng = random.Random(11)
    base = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(500):
        key = "hot" if i % 3 else rng.choice(["a", "b"])
        t = base + dt.timedelta(minutes=rng.randrange(60 * 24 * 70))
        amount = 100.0 if key == "b" else float(rng.choice([99.9, 150.25, 1234.5, 10.01]))
        rows.append((f"R{i}", key, t, amount))
    rows.append(("R-tie", "hot", rows[1][2], 55.5))
    df = spark.createDataFrame(rows, "booking_id string, k string, t timestamp_ntz, v double")
    got = {r.booking_id: r for r in trailing_moments_by_day(df, "k", "t", "v", 30).collect()}
    for rid, k, t, v in rows:
        window = [x for _, k2, t2, x in rows if k2 == k and t - dt.timedelta(days=30) <= t2 <= t]
        n = len(window)
        mean = sum(window) / n
        std = math.sqrt(sum((x - mean) ** 2 for x in window) / n)
        r = got[rid]
        assert r.nr_in_window == n
        assert r.rolling_mean == pytest.approx(mean, rel=1e-9)
        assert r.rolling_std == pytest.approx(std, rel=1e-6, abs=1e-9)
        if k == "b":
            assert r.rolling_std == 0.0


def test_nearly_equal_amounts_keep_their_deviation(spark):
    from rentwise.operators.windows import trailing_moments_by_day

    rows = [("a", "p", T0, 15000.00), ("b", "p", T0 + dt.timedelta(days=2), 15000.01), ("c", "q", T0, 0.1), ("d", "q", T0, 0.1),
            ("e", "q", T0 + dt.timedelta(days=1), 0.1)]
    df = spark.createDataFrame(rows, "booking_id string, k string, t timestamp_ntz, v double")
    got = {r.booking_id: r for r in trailing_moments_by_day(df, "k", "t", "v", 30).collect()}
    assert got["b"].rolling_std == pytest.approx(0.005, rel=1e-6) and got["b"].nr_in_window == 2
    assert got["a"].rolling_std == got["e"].rolling_std == 0.0 and got["e"].rolling_mean == 0.1


def test_health_counts_history_before_the_range(spark):
    from rentwise.plans import customer

    day = dt.date
    sessions = spark.createDataFrame(
        [("old", day(2024, 8, 1), 2), ("new", day(2024, 11, 1), 3), ("new", day(2024, 10, 3), 1)],
        "user_id string, dt_session date, nr_searches long")
    bookings = spark.createDataFrame(
        [("old", dt.datetime(2024, 8, 1, 9), 100.0), ("new", dt.datetime(2024, 11, 1, 9), 60.0), ("buyer", dt.datetime(2024, 11, 1), 30.0)],
        "user_id string, tsp_booked timestamp_ntz, gross_revenue_brl_amt double")
    grid = customer.customer_health_daily(sessions, bookings, "2024-10-15", "2024-11-01")
    last = {r.user_id: r for r in grid.where("dt_date = '2024-11-01'").collect()}
    assert (last["old"].recency_days, last["old"].is_churned, last["old"].is_active) == (92, True, False)
    assert (last["new"].sessions_30d, last["new"].is_active, last["old"].lifetime_revenue) == (2, True, 100.0)
    single = {r.user_id: r.health_score for r in customer.health_score(sessions, bookings, "2024-11-01").collect()}
    assert single == {u: r.health_score for u, r in last.items()}
    kpis = customer.cs_kpis_daily(grid).where("dt_date = '2024-11-01'").first()
    assert kpis.mean_ltv == pytest.approx(190 / 3)


def test_load_gate_judges_the_load_and_blocking_checks(spark):
    from rentwise.plans.daily import publishing_barrier

    failed = spark.createDataFrame([("bookings_fact.booking_id.unique",)], "check_name string")
    load = lambda high: spark.createDataFrame([(int(n < high),) for n in range(100)], "is_high_value_booking int")
    assert publishing_barrier(load(1), failed.limit(0)) is None
    assert "high-value" in publishing_barrier(load(2), failed.limit(0))
    assert "booking_id" in publishing_barrier(load(0), failed)


def test_future_booking_does_not_move_the_mark(spark):
    from rentwise.plans.incremental import high_water_mark

    stored = spark.createDataFrame([(T0,), (dt.datetime(2035, 1, 1),)], "t timestamp_ntz")
    assert high_water_mark(stored, "t", "2025-04-01 00:00:00") == T0
    assert high_water_mark(None, "t", "2025-04-01 00:00:00") is None
