"""Bring the stored facts up to date with one load of booking versions, touching only what it affects.

The versions of a load name the bookings that can change. Their fact rows are built anew and compared with the stored
ones. Each changed booking names the sessions it belongs or belonged to, whose fact rows are then built from
the stored bookings. Everything else stays as it was stored.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.operators.changes import changed_rows
from rentwise.operators.lookup import rows_with_keys
from rentwise.plans import incremental, staging
from rentwise.plans.daily import warehouse_prefix
from rentwise.plans.warehouse import Warehouse
from rentwise.session import table_path
from rentwise.sources.io import checkpointed, read_raw, write_table
from rentwise.sources.keyed import KeyedParquetTable

LAST_LOAD, THIS_LOAD = "2025-03-24 00:00:00", "2025-03-31 00:00:00"


class Facts(NamedTuple):
    bookings: KeyedParquetTable
    sessions: KeyedParquetTable


def stored_facts(spark: SparkSession, folder: str) -> Facts:
    """The two fact tables under ``folder`` of the published tables."""
    location = table_path(spark, folder)
    return Facts(incremental.bookings_fact_table(spark, f"{location}/bookings_fact"), incremental.sessions_fact_table(spark, f"{location}/sessions_fact"))


def before(arrivals: DataFrame, time: str) -> DataFrame:
    return arrivals.where(F.col("ingested_at") < F.lit(time).cast("timestamp_ntz"))


def with_day(bookings_fact: DataFrame) -> DataFrame:
    return bookings_fact.withColumn("dt_booking", F.to_date("tsp_booked"))


def build_facts(spark: SparkSession, source_dir: str, arrivals: DataFrame, facts: Facts) -> None:
    """Full build of both facts from all versions in ``arrivals``, replacing what was stored."""
    bookings = staging.conform_bookings(staging.latest_arrivals(arrivals))
    wh = Warehouse(spark, source_dir, overrides={"stage_bookings": checkpointed(spark, bookings)})
    write_table(with_day(wh.bookings_fact), facts.bookings.location, ["dt_booking"])
    write_table(wh.sessions_fact, facts.sessions.location, ["dt_session"])


def store_changes(table: KeyedParquetTable, changes: DataFrame, rows: DataFrame) -> None:
    """Write the changed rows and remove the deleted ones."""
    key = table.keys[0]
    table.upsert(rows.join(changes.where("change <> 'deleted'"), key, "left_semi"), delete_keys=changes.where("change = 'deleted'"))


def apply_booking_changes(spark: SparkSession, source_dir: str, arrivals: DataFrame, facts: Facts, last_load: str, this_load: str) -> DataFrame:
    """Update the stored facts with the versions that arrived from ``last_load`` up to ``this_load``, and list the changed rows.

    The result has one row per changed fact row: ``fact``, ``row_id`` and ``change``. Versions that were delivered before change nothing.
    """
    for table in facts:
        table.finish_swaps()
    known = before(arrivals, this_load)
    touched = checkpointed(spark, known.where(F.col("ingested_at") >= F.lit(last_load).cast("timestamp_ntz")).select("booking_id").distinct())
    latest = checkpointed(spark, staging.latest_arrivals(rows_with_keys(known, touched, ["booking_id"])))
    raw = lambda name, keys: rows_with_keys(read_raw(spark, source_dir, name), keys, keys.columns)

    bookings = Warehouse(spark, source_dir, overrides={
        "stage_bookings": staging.conform_bookings(latest), "raw_sessions": raw("raw_sessions", latest.select("session_id").distinct()),
        "raw_cancellations": raw("raw_cancellations", touched)}).bookings_fact
    new = checkpointed(spark, bookings)
    old = checkpointed(spark, rows_with_keys(facts.bookings.read(), touched, ["booking_id"]))
    changed = checkpointed(spark, changed_rows(old, new, "booking_id"))
    store_changes(facts.bookings, changed, with_day(new))

    places = old.select("booking_id", "session_id").unionByName(new.select("booking_id", "session_id"))
    visits = checkpointed(spark, places.join(changed, "booking_id", "left_semi").select("session_id").distinct())
    wh = Warehouse(spark, source_dir, overrides={
        "raw_sessions": raw("raw_sessions", visits), "raw_searches": raw("raw_searches", visits),
        "valid_bookings": rows_with_keys(facts.bookings.read(), visits, ["session_id"])})
    sessions = checkpointed(spark, wh.sessions_fact)
    changed_sessions = checkpointed(spark, changed_rows(rows_with_keys(facts.sessions.read(), visits, ["session_id"]), sessions, "session_id"))
    store_changes(facts.sessions, changed_sessions, sessions)

    listed = lambda fact, rows, key: rows.select(F.lit(fact).alias("fact"), F.col(key).alias("row_id"), "change")
    return listed("bookings", changed, "booking_id").unionByName(listed("sessions", changed_sessions, "session_id"))


def replay_load(spark: SparkSession, source_dir: str, last_load: str = LAST_LOAD, this_load: str = THIS_LOAD) -> DataFrame:
    """Store both facts as they were at ``last_load``, then apply the load up to ``this_load``."""
    arrivals = read_raw(spark, source_dir, "raw_booking_arrivals")
    facts = stored_facts(spark, f"{warehouse_prefix(source_dir)}/changes")
    build_facts(spark, source_dir, before(arrivals, last_load), facts)
    return apply_booking_changes(spark, source_dir, arrivals, facts, last_load, this_load)
