"""Forecasts, clusters, sketches, risk scores, settlements and gated loads: laws and known answers.

Rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from rentwise import jobs
from rentwise.operators.lookup import asof_join_timed
from rentwise.plans import behaviour, demand, gate, risk
from rentwise.plans.warehouse import Warehouse
from rentwise.session import table_path
from tests.conftest import scale_dir

START = dt.date(2025, 3, 3)


def weekly(searches: pd.DataFrame) -> pd.DataFrame:
    place = searches.pickup_location_name.str.lower().str.strip().str.normalize("NFC")
    week = searches.tsp_searched.dt.to_period("W").dt.start_time
    return searches.groupby([place, week]).size().unstack(fill_value=0)


def test_forecast_beats_repeating_the_last_week(spark):
    searches = Warehouse(spark, scale_dir("sf0.1")).valid_searches.select("pickup_location_name", "tsp_searched")
    found = demand.search_demand_forecast(searches).toPandas()
    counts = weekly(searches.toPandas())
    weeks = [pd.Timestamp(START) + pd.Timedelta(weeks=k) for k in range(4)]
    assert len(found) == 4 * len(counts) and (found.expected_searches >= 0).all()
    expected = found.assign(week=pd.to_datetime(found.week)).pivot(index="place", columns="week", values="expected_searches").loc[counts.index]
    actual, last = counts[weeks], counts[[weeks[0] - pd.Timedelta(weeks=1)]]
    assert np.abs(expected.values - actual.values).sum() <= np.abs(last.values - actual.values).sum()


def test_forecast_knows_only_the_past(spark):
    searches = Warehouse(spark, scale_dir("odd")).valid_searches.select("pickup_location_name", "tsp_searched")
    past = searches.where(F.col("tsp_searched") < F.lit(START))
    everything, known = (sorted(map(tuple, demand.search_demand_forecast(s).collect()), key=str) for s in (searches, past))
    assert everything == known


def test_forecast_follows_a_trend_and_keeps_forgotten_places(spark):
    at = lambda weeks, n: [(name, dt.datetime(2025, 3, 3) - dt.timedelta(weeks=weeks, hours=-h)) for h in range(n) for name in [" Porto"]]
    rows = [r for k in range(1, 9) for r in at(k, 20 - 2 * k)] + [("Old", dt.datetime(2024, 6, 1))]
    found = demand.search_demand_forecast(spark.createDataFrame(rows, "pickup_location_name string, tsp_searched timestamp_ntz")).collect()
    by_place = {(r.place, r.week): r.expected_searches for r in found}
    assert by_place["old", START] == 0
    assert [round(by_place["porto", START + dt.timedelta(weeks=k)], 6) for k in range(4)] == [15.5, 16.5, 17.5, 18.5]
    nothing = spark.createDataFrame([], "pickup_location_name string, tsp_searched timestamp_ntz")
    assert demand.search_demand_forecast(nothing).collect() == []


def test_clusters_have_settled(spark):
    found = jobs.customer_behaviour_clusters(spark, scale_dir("sf0.01")).toPandas()
    assert sorted(found.cluster.unique()) == [0, 1, 2, 3]
    assert (found.groupby(behaviour.MEASURES).cluster.nunique() == 1).all()
    points = np.log1p(found[behaviour.MEASURES].clip(lower=0))
    points = ((points - points.mean()) / points.std(ddof=0)).values
    means = np.array([points[found.cluster == c].mean(axis=0) for c in range(4)])
    away = np.linalg.norm(points[:, None] - means, axis=2)
    own = away[np.arange(len(points)), found.cluster]
    away[np.arange(len(points)), found.cluster] = np.inf
    assert (own <= 1.01 * away.min(axis=1)).mean() >= 0.99


def test_few_or_equal_users_can_be_clustered(spark):
    schema = "user_id string, recency_days int, nr_sessions long, gross_revenue_brl double"
    cluster = lambda rows: [r.cluster for r in behaviour.customer_behaviour_clusters(spark.createDataFrame(rows, schema)).orderBy("user_id").collect()]
    assert cluster([]) == []
    assert cluster([("a", 3, 1, 0.0), ("b", 3, 1, 0.0)]) == [0, 0]
    four = cluster([(f"{name}{n}", k, 1, 10.0 * k) for name, k in zip("abcd", (1, 5, 50, 400), strict=True) for n in range(5)])
    assert len(set(four)) == 4 and all(len({*four[i : i + 5]}) == 1 for i in (0, 5, 10, 15))


def test_return_matrix_is_close_to_exact_counts(spark):
    source = scale_dir("sf0.1")
    found = jobs.weekly_return_matrix(spark, source).toPandas()
    active = Warehouse(spark, source).valid_sessions.where("user_id IS NOT NULL").select("user_id", F.to_date(F.date_trunc("WEEK", "tsp_started")).alias("week"))
    users = active.toPandas().groupby("week").user_id.agg(set)
    assert len(found) == len(users) * (len(users) - 1) // 2
    for r in found.itertuples():
        first, later = users[r.first_week], users[r.later_week]
        assert abs(r.first_users - len(first)) <= 0.05 * len(first) and abs(r.later_users - len(later)) <= 0.05 * len(later)
        assert abs(r.returning_users - len(first & later)) <= 0.01 * len(first | later)


def test_any_range_of_days_is_answered_from_the_summaries(spark):
    at = lambda day: dt.datetime(2025, 1, day, 12)
    visits = [("a", at(1)), ("a", at(2)), ("b", at(2)), ("", at(3)), ("b", at(9)), (None, at(9)), ("c", at(9))]
    summaries = behaviour.daily_user_summaries(spark.createDataFrame(visits, "user_id string, tsp_started timestamp_ntz"))
    found = behaviour.returning_users(summaries, ("2025-01-01", "2025-01-03"), ("2025-01-04", "2025-01-09")).first()
    assert tuple(found) == (3, 2, 1)


def test_risk_is_better_than_one_rate_for_all_and_ignores_new_statuses(spark):
    wh = Warehouse(spark, scale_dir("sf0.1"))
    valid, sessions = wh.valid_bookings.cache(), wh.valid_sessions
    found = {r.booking_id: r.cancel_probability for r in risk.cancellation_risk_model(valid, sessions).collect()}
    at = F.lit(risk.SPLIT).cast("timestamp_ntz")
    new = valid.where(F.col("tsp_booked") >= at).select("booking_id", (F.col("booking_status") == "cancelled").cast("int").alias("y")).toPandas()
    share = valid.where(F.col("tsp_booked") < at).agg(F.avg((F.col("booking_status") == "cancelled").cast("int"))).first()[0]
    assert sorted(found) == sorted(new.booking_id)
    scores = new.booking_id.map(found)
    assert scores.between(0, 1).all()
    assert ((scores - new.y) ** 2).mean() <= 1.02 * ((share - new.y) ** 2).mean()
    changed = valid.withColumn("booking_status", F.when(F.col("tsp_booked") >= at, "cancelled").otherwise(F.col("booking_status")))
    again = {r.booking_id: r.cancel_probability for r in risk.cancellation_risk_model(changed, sessions).collect()}
    assert max(abs(again[b] - found[b]) for b in found) < 1e-9
    assert {r.cancel_probability for r in risk.cancellation_risk_model(valid, sessions, "2024-01-01").collect()} == {0.5}


def test_timed_asof_join_matches_a_plain_search_with_a_hot_key(spark):
    rng = random.Random(9)
    moment = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randrange(9000))
    key = lambda: "hot" if rng.random() < 0.4 else rng.choice(["a", "b", "only left"])
    asked = [(n, key(), None if n % 50 == 0 else moment(), "given") for n in range(1500)]
    changes = {(k, at): (k, at, rng.randrange(99)) for k, at in ((rng.choice(["hot", "hot", "a", "b"]), moment()) for _ in range(300))}
    changes |= {("hot", asked[7][2]): ("hot", asked[7][2], 7), ("null", None): ("a", None, 5)}
    left = spark.createDataFrame(asked, "n int, k string, at timestamp_ntz, other string")
    right = spark.createDataFrame(list(changes.values()), "k string, since timestamp_ntz, v int")
    found = {r.n: r for r in asof_join_timed(left, right.unionAll(right), "k", "at", "since", ["v"]).collect()}
    assert len(found) == len(asked)
    for n, k, at, _ in asked:
        known = sorted((since, v) for name, since, v in changes.values() if name == k and since)
        before = [v for since, v in known if at and since <= at]
        wanted = None if at is None or not known else before[-1] if before else known[0][1]
        assert (found[n].v, found[n].other) == (wanted, "given")


def test_a_bad_day_is_quarantined_alone(spark):
    fact = Warehouse(spark, scale_dir("sf0.001")).bookings_fact.where("tsp_booked IS NOT NULL AND user_id IS NOT NULL").limit(1)
    day = lambda d: F.lit(dt.datetime(2025, 1, d)).cast("timestamp_ntz")
    make = lambda d, n, **columns: fact.withColumns({"is_missing_fx_rate_flag": F.lit(False), "is_high_value_booking": F.lit(0), "tsp_booked": day(d)} | columns).join(spark.range(n))
    loads = [make(1, 60), make(2, 60, gross_revenue_amt=F.lit(-1.0)), make(3, 60), make(3, 1, is_high_value_booking=F.lit(1)), make(4, 49),
             make(4, 1, is_high_value_booking=F.lit(1)), make(5, 3, session_id=F.lit("unknown")), make(6, 2, tsp_booked=F.lit(None).cast("timestamp_ntz"))]
    rows = loads[0]
    for more in loads[1:]:
        rows = rows.unionByName(more)
    known = fact.select("session_id"), fact.select("user_id")
    checked = gate.checked_bookings(rows.drop("id"), *known)
    verdicts = gate.judge_loads(checked)
    found = {r.dt_load and r.dt_load.day: (r.nr_bookings, r.nr_high_value, r.nr_failed_rows, r.is_published) for r in verdicts.collect()}
    assert found == {1: (60, 0, 0, True), 2: (60, 0, 60, False), 3: (61, 1, 0, True), 4: (50, 1, 0, False), 5: (3, 0, 3, False), None: (2, 0, 0, True)}
    assert gate.rows_of_loads(checked, verdicts, True).count() == 123
    assert gate.rows_of_loads(checked, verdicts, False).count() == 113


def test_gated_loads_fill_both_tables(spark):
    source = scale_dir("sf0.01")
    verdicts = {r.dt_load: r for r in jobs.publish_gated_loads(spark, source).collect()}
    for name, published in (("bookings_fact_gated", True), ("bookings_fact_quarantine", False)):
        stored = {r.dt_load: r["count"] for r in spark.read.parquet(table_path(spark, name)).groupBy("dt_load").count().collect()}
        assert stored == {d: v.nr_bookings for d, v in verdicts.items() if v.is_published == published}
