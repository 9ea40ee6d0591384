"""Keyed upserts, incremental fact loads, the booking replay and the estimating jobs.

Rows built here are made up for the tests.
"""

import datetime as dt
import itertools
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from rentwise import jobs
from rentwise.operators import lookup
from rentwise.plans import changes, churn, customer, incremental
from rentwise.plans.warehouse import Warehouse
from rentwise.sources.io import read_raw
from rentwise.sources.keyed import KeyedParquetTable
from tests.conftest import assert_frames_match, scale_dir


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="run-upsert-")


def rows(table: KeyedParquetTable):
    return sorted(tuple(r) for r in table.read().select("k", "day", "v").collect())


def test_upsert_updates_keeps_others_and_is_idempotent(spark):
    t = KeyedParquetTable(spark, os.path.join(fresh_dir(), "t"), ["k"], partition_col="day")
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    t.upsert(spark.createDataFrame([("a", d1, "pending"), ("b", d1, "confirmed"), ("c", d2, "confirmed")], "k string, day date, v string"))
    change = spark.createDataFrame([("a", d1, "confirmed")], "k string, day date, v string")
    t.upsert(change)
    t.upsert(change)
    assert rows(t) == [("a", d1, "confirmed"), ("b", d1, "confirmed"), ("c", d2, "confirmed")]


def test_upsert_moves_a_key_and_leaves_other_partitions_alone(spark):
    location = os.path.join(fresh_dir(), "t")
    t = KeyedParquetTable(spark, location, ["k"], partition_col="day")
    d1, d2, d3 = dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 3)
    t.upsert(spark.createDataFrame([("a", d1, "x"), ("b", d2, "y")], "k string, day date, v string"))
    untouched = os.listdir(os.path.join(location, "day=2025-01-02"))
    t.upsert(spark.createDataFrame([("a", d3, "x")], "k string, day date, v string"))
    assert rows(t) == [("a", d3, "x"), ("b", d2, "y")]
    assert spark.read.parquet(os.path.join(location, "day=2025-01-01")).count() == 0
    assert os.listdir(os.path.join(location, "day=2025-01-02")) == untouched


def test_upsert_deletes_keys_and_matches_null_keys(spark):
    t = KeyedParquetTable(spark, os.path.join(fresh_dir(), "t"), ["k", "day"])
    schema = "k string, day date, v string"
    t.upsert(spark.createDataFrame([(None, dt.date(2025, 1, 1), "x"), ("b", None, "y"), ("c", None, "z")], schema))
    t.upsert(spark.createDataFrame([(None, dt.date(2025, 1, 1), "x2")], schema),
             delete_keys=spark.createDataFrame([("b", None)], "k string, day date"))
    got = {tuple(r) for r in t.read().select("k", "day", "v").collect()}
    assert got == {(None, dt.date(2025, 1, 1), "x2"), ("c", None, "z")}


@pytest.mark.parametrize("lost", [True, False])
def test_a_load_stopped_in_the_swap_is_finished_by_the_next(spark, monkeypatch, lost):
    location = os.path.join(fresh_dir(), "t")
    t = KeyedParquetTable(spark, location, ["k"], partition_col="day")
    d1, d2, schema = dt.date(2025, 1, 1), dt.date(2025, 1, 2), "k string, day date, v string"
    t.upsert(spark.createDataFrame([("a", d1, "x"), ("b", d1, "y"), ("c", d2, "z")], schema))

    def stop(self, swap):
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as stopped:
        stopped.setattr(KeyedParquetTable, "_swap_in", stop)
        with pytest.raises(RuntimeError):
            t.upsert(spark.createDataFrame([("a", d1, "new")], schema))
    if lost:  # the old files were removed already, the new ones not moved in yet
        spark.createDataFrame([], "k string, v string").write.mode("overwrite").parquet(os.path.join(location, "day=2025-01-01"))
    t.upsert(spark.createDataFrame([("c", d2, "newer")], schema))
    t.upsert(spark.createDataFrame([("a", d1, "newest")], schema))
    assert rows(t) == [("a", d1, "newest"), ("b", d1, "y"), ("c", d2, "newer")]


def test_incremental_load_equals_full_build_and_reruns_change_nothing(spark):
    source = scale_dir("odd")
    wh = Warehouse(spark, source)
    target = incremental.bookings_fact_table(spark, os.path.join(fresh_dir(), "fact"))
    incremental.load_bookings_fact(wh, target)
    first = target.read().select(*wh.bookings_fact.columns).toPandas()
    incremental.load_bookings_fact(wh, target)
    second = target.read().select(*wh.bookings_fact.columns).toPandas()
    assert_frames_match(second, first, ["booking_id"])
    assert_frames_match(first, wh.bookings_fact.toPandas(), ["booking_id"])


def test_lookback_reach(spark):
    """A status change 15 days before the high-water mark is missed with 7 days of lookback and
    applied with 30."""
    source = scale_dir("odd")
    base = Warehouse(spark, source)
    mark = base.valid_bookings.agg(F.max("tsp_booked")).first()[0]
    old = (base.valid_bookings.where(F.col("tsp_booked").between(mark - dt.timedelta(days=16), mark - dt.timedelta(days=15)))
           .where("booking_status = 'pending'").select("booking_id").first())
    if old is None:
        old = base.valid_bookings.where(F.col("tsp_booked").between(mark - dt.timedelta(days=20), mark - dt.timedelta(days=14))
                                        ).select("booking_id").first()
    changed = base.valid_bookings.withColumn(
        "booking_status", F.when(F.col("booking_id") == old.booking_id, F.lit("completed")).otherwise(F.col("booking_status"))
    )
    results = {}
    for days in (7, 30):
        target = incremental.bookings_fact_table(spark, os.path.join(fresh_dir(), "fact"))
        incremental.load_bookings_fact(base, target)
        incremental.load_bookings_fact(Warehouse(spark, source, overrides={"valid_bookings": changed}), target, days)
        results[days] = target.read().where(F.col("booking_id") == old.booking_id).first().booking_status
    original = base.valid_bookings.where(F.col("booking_id") == old.booking_id).first().booking_status
    assert results[30] == "completed"
    assert results[7] == original


def test_open_session_gets_its_end(spark):
    source = scale_dir("odd")
    base = Warehouse(spark, source)
    target = incremental.sessions_fact_table(spark, os.path.join(fresh_dir(), "sessions"))
    incremental.load_sessions_fact(base, target)
    recent_open = (base.valid_sessions.where(F.col("tsp_ended").isNull())
                   .orderBy(F.desc("tsp_started")).select("session_id", "tsp_started").first())
    end = recent_open.tsp_started + dt.timedelta(minutes=30)
    closed = base.valid_sessions.withColumn(
        "tsp_ended", F.when(F.col("session_id") == recent_open.session_id, F.lit(end).cast("timestamp_ntz"))
        .otherwise(F.col("tsp_ended"))
    )
    incremental.load_sessions_fact(Warehouse(spark, source, overrides={"valid_sessions": closed}), target)
    got = target.read().where(F.col("session_id") == recent_open.session_id).collect()
    assert len(got) == 1 and got[0].tsp_ended_final == end


def version_key(row) -> tuple:
    return row.booked_at is None, row.booked_at or dt.datetime.min, row.ingested_at, row.arrival_id


def daily_loads(versions: list, valid: dict, lookback: dt.timedelta = dt.timedelta(days=7)) -> tuple[dict, dict]:
    """The arrival behind each row of the target after loading day by day, and of the last full build."""
    target, newest = {}, {}
    by_day = sorted(versions, key=lambda v: v.ingested_at)
    for _, arrived in itertools.groupby(by_day, key=lambda v: v.ingested_at.date()):
        for v in arrived:
            if v.booking_id not in newest or version_key(v) > version_key(newest[v.booking_id]):
                newest[v.booking_id] = v
        full = {b: v for b, v in newest.items() if v.arrival_id in valid}
        times = [v.booked_at for v in target.values() if v.booked_at]
        target |= {b: v for b, v in full.items() if not times or (v.booked_at and v.booked_at >= max(times) - lookback)}
    return target, full


@pytest.mark.parametrize("most", [0, 100])
def test_only_rows_with_the_wanted_keys_are_shuffled(spark, monkeypatch, most):
    monkeypatch.setattr(lookup, "MAX_MARKED_KEYS", most)
    table = spark.range(5000).select(F.when(F.col("id") > 0, F.col("id") % 1000).alias("k"), F.col("id").alias("v"))
    keys = spark.createDataFrame([(7,), (None,), (7,), (2000,)], "k long")
    found, others = lookup.rows_with_keys(table, keys, ["k"]), lookup.rows_with_keys(table, keys, ["k"], keep=False)
    assert sorted(r.v for r in found.collect()) == [0, 7, 1007, 2007, 3007, 4007]
    assert others.count() == 5000 - 6 and others.where("k = 7 OR k IS NULL").count() == 0
    assert ("_mark" in found._jdf.queryExecution().optimizedPlan().toString()) == (most > 0)


@pytest.mark.parametrize("last_load", ["2025-01-06 00:00:00", "2025-03-24 00:00:00"])
def test_changes_of_a_load_lead_to_the_full_build(spark, last_load):
    source, this_load = scale_dir("odd"), "2025-03-31 00:00:00"
    arrivals = read_raw(spark, source, "raw_booking_arrivals")
    facts, whole = (changes.stored_facts(spark, f"changes_{uuid.uuid4().hex}") for _ in range(2))
    changes.build_facts(spark, source, changes.before(arrivals, last_load), facts)
    before = {f: getattr(facts, f).read().toPandas() for f in facts._fields}
    listed = changes.apply_booking_changes(spark, source, arrivals, facts, last_load, this_load).toPandas()
    changes.build_facts(spark, source, changes.before(arrivals, this_load), whole)
    for fact, key in (("bookings", "booking_id"), ("sessions", "session_id")):
        now, full = getattr(facts, fact).read().toPandas(), getattr(whole, fact).read().toPandas()
        assert_frames_match(now[full.columns], full, [key])
        ids, old = set(full[key]), set(before[fact][key])
        told = listed[listed.fact == fact].set_index("row_id").change
        assert {i for i, c in told.items() if c == "inserted"} == ids - old
        assert {i for i, c in told.items() if c == "deleted"} == old - ids
        same = sorted((ids & old) - set(told.index))
        assert_frames_match(before[fact].set_index(key).loc[same].reset_index()[full.columns], full.set_index(key).loc[same].reset_index()[full.columns], [key])
    assert not listed.duplicated(["fact", "row_id"]).any() and len(listed)
    again = changes.apply_booking_changes(spark, source, arrivals.unionAll(arrivals), facts, last_load, this_load)
    assert again.count() == 0


def test_approximate_summaries_within_their_bounds(spark):
    source = scale_dir("sf0.01")
    wh = Warehouse(spark, source)
    users = jobs.approx_daily_distinct_users(spark, source).toPandas().set_index("dt_date")
    exact = wh.stage_sessions.groupBy(F.to_date("tsp_started").alias("dt_date")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("u")).toPandas().set_index("dt_date")
    for d, row in exact.iterrows():
        est = users.loc[d, "approx_users"]
        assert users.loc[d, "nr_sessions"] == row.n
        assert abs(est - row.u) <= (2 if row.u < 40 else 0.05 * row.u)

    q = jobs.approx_booking_value_quantiles(spark, source).toPandas().set_index("partner_id")
    values = wh.bookings_fact.where("is_gross_booking_flag = 1 AND total_amount_brl_amt IS NOT NULL").select(
        "partner_id", "total_amount_brl_amt").toPandas()
    for pid, group in values.groupby("partner_id"):
        s = sorted(group.total_amount_brl_amt)
        n = len(s)
        assert q.loc[pid, "nr_bookings"] == n
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = q.loc[pid, col]
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1
        assert q.loc[pid, "p50"] <= q.loc[pid, "p90"] <= q.loc[pid, "p99"]

    top = jobs.approx_top_pickup_locations(spark, source).toPandas().set_index("pickup_location_name")
    counts = wh.stage_searches.groupBy("pickup_location_name").count().toPandas().set_index("pickup_location_name")
    n = counts["count"].sum()
    for place, c in counts["count"].items():
        if c >= 0.01 * n:
            assert place in top.index
        if c < 0.005 * n:
            assert place not in top.index
        if place in top.index:
            assert abs(top.loc[place, "est_searches"] - c) <= 0.001 * n


def test_churn_model_beats_chance_on_a_held_out_month(spark):
    source = scale_dir("sf0.01")
    wh = Warehouse(spark, source)
    features = churn.user_month_features(wh.sessions_fact, wh.bookings_fact).where(F.col("label").isNotNull())
    last = features.agg(F.max("month")).first()[0]
    model = churn.fit_churn_model(features.where(F.col("month") < last))
    auc = churn.churn_auc(model, features.where(F.col("month") == last))
    assert auc > 0.6


def test_customer_health_laws(spark):
    wh = Warehouse(spark, scale_dir("sf0.01"))
    health = customer.customer_health_daily(wh.sessions_fact, wh.bookings_fact)
    bad = health.where((F.col("health_score") < 0) | (F.col("health_score") > 100) | (F.col("sessions_7d") > F.col("sessions_30d")))
    assert bad.count() == 0
    assert health.groupBy("user_id", "dt_date").count().where("count > 1").count() == 0
    kpis = customer.cs_kpis_daily(health).toPandas()
    both = kpis.dropna(subset=["churn_rate", "retention_rate"])
    assert ((both.churn_rate + both.retention_rate - 1).abs() < 1e-9).all()
