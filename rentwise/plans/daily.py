"""The daily batch: stage, validate, build dimensions, facts and mart, check, gate and publish.

Intermediate tables are written once and read back, so every later layer, check and report
reads stored files instead of re-deriving them from the raw tables. Facts load incrementally
into their date-partitioned tables (a full load when a fact does not exist yet). All declared
checks run over the stored layers. The funnel mart and the reports are replaced only when the
bookings of this load pass the high-value gate and no blocking check fails.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.plans import analytics, incremental, marts, quality
from rentwise.plans.warehouse import Warehouse
from rentwise.session import table_path
from rentwise.sources.io import publish_table, save_report_csv

INTERMEDIATES = ["partners", "valid_sessions", "valid_searches", "valid_bookings", "cancellations"]
DIMENSIONS = {"exchange_rates": "exchange_rates_dim", "partners": "partners_dim", "users_dim": "users_dim"}
#: Types of checks on the facts whose errors keep a load from being published.
BLOCKING_CHECKS = ["not_null", "unique"]
STAGED = ["stage_partners", "stage_sessions", "stage_searches", "stage_bookings", "stage_cancellations"]


def warehouse_prefix(source_dir: str) -> str:
    """Folder of one warehouse's tables under the output folder, named after its source, so the
    incremental facts of different sources never mix."""
    return f"warehouse_{hashlib.md5(source_dir.rstrip('/').encode()).hexdigest()[:10]}"


def publishing_barrier(loaded: DataFrame, broken: DataFrame) -> str | None:
    """Why this load may not be published: the high-value share of its own bookings, however clean the
    history is, or a failed blocking check. None when it may."""
    if quality.high_value_load_gate(loaded).first()["is_quarantined"]:
        return "high-value share of the load at or above the limit"
    if names := [r.check_name for r in broken.select("check_name").collect()]:
        return f"failed checks {', '.join(sorted(names))}"
    return None


def daily_warehouse_build(spark: SparkSession, source_dir: str, as_of: str | None = None, lookback_days: int = 7) -> DataFrame:
    """Run the whole daily batch and return one row per step: table, rows and status."""
    wh = Warehouse(spark, source_dir, as_of)
    prefix = warehouse_prefix(source_dir)

    def named(table: str) -> str:
        return f"{prefix}/{table}"
    steps: list[tuple[str, str, DataFrame, str]] = []

    for name in STAGED:
        getattr(wh, name).createOrReplaceTempView(name)

    stored: dict[str, DataFrame] = {}
    for name in INTERMEDIATES:
        stored[name] = publish_table(spark, getattr(wh, name), named(f"int_{name}"))
        steps.append(("intermediate", f"int_{name}", stored[name], "built"))
    built = Warehouse(spark, source_dir, as_of, overrides=stored)

    dimensions: dict[str, DataFrame] = {}
    for layer, name in DIMENSIONS.items():
        dimensions[layer] = publish_table(spark, getattr(built, layer), named(name))
        steps.append(("dimension", name, dimensions[layer], "built"))
    dates = publish_table(spark, marts.build_dates_dim(spark), named("dates_dim"))
    steps.append(("dimension", "dates_dim", dates, "built"))

    bookings = incremental.bookings_fact_table(spark, table_path(spark, named("bookings_fact")))
    loaded = incremental.load_bookings_fact(built, bookings, lookback_days)
    sessions = incremental.sessions_fact_table(spark, table_path(spark, named("sessions_fact")))
    incremental.load_sessions_fact(built, sessions, lookback_days)
    bookings_fact = bookings.read().select(*marts.BOOKINGS_FACT_COLUMNS)
    sessions_fact = sessions.read().select(*marts.SESSIONS_FACT_COLUMNS)
    steps += [("fact", "bookings_fact", bookings_fact, "loaded"), ("fact", "sessions_fact", sessions_fact, "loaded")]

    mart = marts.build_funnel_mart(sessions_fact)
    tables = {name: getattr(wh, name) for name in STAGED}
    tables.update(stored)
    tables.update({"exchange_rates": built.exchange_rates, "users_dim": dimensions["users_dim"], "dates_dim": dates,
                   "bookings_fact": bookings_fact, "sessions_fact": sessions_fact, "funnel_mart": mart})
    report = publish_table(spark, quality.quality_report(tables, as_of=wh.as_of), named("quality_report"))
    failing = report.where(F.col("status") != "pass")
    steps.append(("checks", "quality_report", failing, "failing checks"))

    broken = report.where((F.col("layer") == "fact") & F.col("check_type").isin(BLOCKING_CHECKS) & (F.col("status") == "error"))
    reason = publishing_barrier(loaded, broken)
    if reason is None:
        steps.append(("mart", "funnel_mart", publish_table(spark, mart, named("funnel_mart")), "built"))
        users = dimensions["users_dim"]
        reports = {
            "conversion_funnel": analytics.conversion_funnel(sessions_fact),
            "top_partners_by_revenue": analytics.top_partners_by_revenue(bookings_fact),
            "cohort_lifetime_value": analytics.cohort_lifetime_value(users, bookings_fact),
            "suspicious_search_sessions": analytics.suspicious_search_sessions(sessions_fact),
            "partner_cancellation_outliers": analytics.partner_cancellation_outliers(bookings_fact),
        }
        for name, df in reports.items():
            steps.append(("report", name, save_report_csv(spark, df, named(name)), "published"))
    else:
        steps.append(("report", "all", spark.range(0), f"quarantined: {reason}"))

    summary = [(step, name, status, df.count()) for step, name, df, status in steps]
    return spark.createDataFrame(summary, "step string, table_name string, status string, nr_rows bigint")
