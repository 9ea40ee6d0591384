"""One function per job, each taking ``(spark, source_dir)``.

``source_dir`` holds the raw tables as ``<name>.parquet``. Jobs that publish a table write it
under the session's output folder (``spark.rentwise.output.dir``, else the warehouse folder)
and return the published table; report jobs also save a CSV copy with a header.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.plans import (
    analytics, behaviour, changes, churn, customer, daily, demand, fleet, gate, governance, incremental, marts, pricing, quality, risk, settlement, signals,
    staging,
)
from rentwise.plans.warehouse import Warehouse
from rentwise.session import table_path
from rentwise.streaming import closing, streams
from rentwise.sources.io import checkpointed, publish_table, read_raw, save_report_csv

SALT_KEY = "spark.rentwise.pseudonym.salt"

RAW_NAMES = ["raw_partners", "raw_sessions", "raw_searches", "raw_bookings", "raw_cancellations"]


def _raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, source_dir, name) for name in RAW_NAMES}


# Staging and intermediate ---------------------------------------------------------------

def stage_partners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current partner records; also published as the ``stage_partners`` view."""
    df = Warehouse(spark, source_dir).stage_partners
    df.createOrReplaceTempView("stage_partners")
    return df


def stage_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    df = Warehouse(spark, source_dir).stage_sessions
    df.createOrReplaceTempView("stage_sessions")
    return df


def stage_searches(spark: SparkSession, source_dir: str) -> DataFrame:
    df = Warehouse(spark, source_dir).stage_searches
    df.createOrReplaceTempView("stage_searches")
    return df


def stage_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    df = Warehouse(spark, source_dir).stage_bookings
    df.createOrReplaceTempView("stage_bookings")
    return df


def stage_cancellations(spark: SparkSession, source_dir: str) -> DataFrame:
    df = Warehouse(spark, source_dir).stage_cancellations
    df.createOrReplaceTempView("stage_cancellations")
    return df


def load_exchange_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rate lookup, published as the rate dimension."""
    return publish_table(spark, Warehouse(spark, source_dir).exchange_rates, "exchange_rates_dim")


def build_partners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Partner dimension (contact e-mail included; see ``publish_pseudonymized_bookings``)."""
    return publish_table(spark, Warehouse(spark, source_dir).partners, "partners_dim")


def build_valid_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).valid_sessions


def build_valid_searches(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).valid_searches


def build_valid_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).valid_bookings


def build_cancellations(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).cancellations


# Marts ------------------------------------------------------------------------------------

def build_users_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_table(spark, Warehouse(spark, source_dir).users_dim, "users_dim")


def build_bookings_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full build of the booking fact, written partitioned by booking date."""
    fact = Warehouse(spark, source_dir).bookings_fact
    published = publish_table(spark, fact.withColumn("dt_booking", F.to_date("tsp_booked")), "bookings_fact", ["dt_booking"])
    return published.select(*fact.columns)


def build_sessions_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full build of the session fact, written partitioned by session date."""
    return publish_table(spark, Warehouse(spark, source_dir).sessions_fact, "sessions_fact", ["dt_session"])


def build_funnel_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_table(spark, Warehouse(spark, source_dir).funnel_mart, "funnel_mart")


# Reports ----------------------------------------------------------------------------------

def conversion_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return save_report_csv(spark, analytics.conversion_funnel(Warehouse(spark, source_dir).sessions_fact), "conversion_funnel")


def top_partners_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    report = analytics.top_partners_by_revenue(Warehouse(spark, source_dir).bookings_fact)
    return save_report_csv(spark, report, "top_partners_by_revenue")


def cohort_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return save_report_csv(spark, analytics.cohort_lifetime_value(wh.users_dim, wh.bookings_fact), "cohort_lifetime_value")


def suspicious_search_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    report = analytics.suspicious_search_sessions(Warehouse(spark, source_dir).sessions_fact)
    return save_report_csv(spark, report, "suspicious_search_sessions")


def partner_cancellation_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    report = analytics.partner_cancellation_outliers(Warehouse(spark, source_dir).bookings_fact)
    return save_report_csv(spark, report, "partner_cancellation_outliers")


def glossary_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return analytics.glossary_kpis(wh.sessions_fact, wh.bookings_fact)


def booking_velocity_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.booking_velocity_alerts(Warehouse(spark, source_dir).stage_bookings)


def session_search_intensity(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.session_search_intensity(Warehouse(spark, source_dir).stage_searches)


def monthly_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.monthly_revenue_trend(Warehouse(spark, source_dir).bookings_fact)


def cancellation_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.cancellation_breakdown(Warehouse(spark, source_dir).cancellations)


def fx_rate_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.fx_rate_coverage(Warehouse(spark, source_dir).valid_bookings_with_rate_day)


# Customer success -------------------------------------------------------------------------

def user_activity_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    df = customer.user_activity_daily(Warehouse(spark, source_dir).sessions_fact)
    return publish_table(spark, df, "user_activity_daily", ["dt_date"])


def user_revenue_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    df = customer.user_revenue_daily(Warehouse(spark, source_dir).bookings_fact)
    return publish_table(spark, df, "user_revenue_daily", ["dt_date"])


def daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer.daily_active_users(Warehouse(spark, source_dir).sessions_fact)


def monthly_churn_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer.monthly_churn_retention(Warehouse(spark, source_dir).sessions_fact)


def user_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer.user_lifetime_value(Warehouse(spark, source_dir).bookings_fact)


def customer_value_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer.customer_value_segments(customer.user_lifetime_value(Warehouse(spark, source_dir).bookings_fact))


def monthly_arpu(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return customer.monthly_arpu(wh.sessions_fact, wh.bookings_fact)


def monthly_expansion_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer.monthly_expansion_revenue(Warehouse(spark, source_dir).bookings_fact)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return customer.cohort_retention(wh.users_dim, wh.sessions_fact, wh.bookings_fact)


def customer_health_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The health of every identified user on every day up to the last one before the run."""
    wh = Warehouse(spark, source_dir)
    health = customer.customer_health_daily(wh.user_sessions, wh.bookings_fact, end_date=customer.last_full_day(wh.as_of), with_month=True)
    location = table_path(spark, "customer_health_daily")
    customer.store_health(health, location, "static")
    return spark.read.schema(health.schema).parquet(location).select(*health.drop("dt_month").columns)


def refresh_customer_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the stored health grid up to the run date: the last 30 days are written anew, all others stay."""
    wh, folder = Warehouse(spark, source_dir), table_path(spark, daily.warehouse_prefix(source_dir))
    tables = customer.HealthTables(f"{folder}/customer_health_by_month", f"{folder}/customer_health_history")
    return customer.refresh_customer_health(wh.user_sessions, wh.bookings_fact, tables, customer.last_full_day(wh.as_of))


def health_score(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return customer.health_score(wh.user_sessions, wh.bookings_fact, customer.last_full_day(wh.as_of))


def cs_kpis_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    health = customer.customer_health_daily(wh.user_sessions, wh.bookings_fact, end_date=customer.last_full_day(wh.as_of), with_earlier=True)
    return customer.cs_kpis_daily(health)


# Quality ------------------------------------------------------------------------------------

def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_not_null(_raw(spark, source_dir))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_unique(_raw(spark, source_dir))


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return quality.check_accepted_values({
        "stage_bookings": wh.stage_bookings, "stage_sessions": wh.stage_sessions,
        "stage_partners": wh.stage_partners, "stage_cancellations": wh.stage_cancellations,
    })


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_relationships(_raw(spark, source_dir))


def check_between(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_between(_raw(spark, source_dir))


def check_pair_greater(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_pair_greater(_raw(spark, source_dir))


def check_unique_combination(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_unique_combination(Warehouse(spark, source_dir).funnel_mart)


def check_no_future_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return quality.check_no_future_dates(wh.stage_bookings, wh.as_of)


def warehouse_tables(wh: Warehouse) -> dict[str, DataFrame]:
    names = ["stage_bookings", "stage_cancellations", "stage_partners", "stage_searches", "stage_sessions", "cancellations",
             "partners", "valid_bookings", "valid_searches", "valid_sessions", "funnel_mart", "exchange_rates",
             "users_dim", "bookings_fact", "sessions_fact"]
    tables = {n: getattr(wh, n) for n in names}
    tables["dates_dim"] = marts.build_dates_dim(wh.spark)
    return tables


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All declared checks over every layer, one row per check with its status. Each layer is
    checkpointed once, since many checks read it; searches, the largest ones, only with the columns that are read."""
    searches = checkpointed(spark, Warehouse(spark, source_dir).stage_searches.select(*quality.CHECKED_SEARCH_COLUMNS))
    wh = Warehouse(spark, source_dir, overrides={"stage_searches": searches}, materialize=True)
    return quality.quality_report(warehouse_tables(wh), as_of=wh.as_of)


def high_value_load_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.high_value_load_gate(Warehouse(spark, source_dir).bookings_fact)


def data_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.data_freshness(_raw(spark, source_dir), Warehouse(spark, source_dir).as_of)


def rejected_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected bookings with their first failed rule, written as a quarantine table."""
    wh = Warehouse(spark, source_dir)
    return publish_table(spark, quality.rejected_bookings(wh.raw("raw_bookings"), wh.partners), "rejected_bookings")


def profile_raw_defects(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.profile_raw_defects(_raw(spark, source_dir))


# Governance and signals ---------------------------------------------------------------------

def publish_pseudonymized_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the booking fact with salted user pseudonyms and the partner dimension without
    contact e-mail. The salt comes from ``spark.rentwise.pseudonym.salt``. A run without it draws a
    random one that it keeps nowhere, so its pseudonyms can't be recomputed or joined to other runs."""
    wh = Warehouse(spark, source_dir)
    salt = spark.conf.get(SALT_KEY, None) or secrets.token_hex(32)
    publish_table(spark, governance.partners_without_contact(wh.partners), "partners_dim_public")
    fact = governance.pseudonymize_bookings(wh.bookings_fact, salt)
    published = publish_table(spark, fact.withColumn("dt_booking", F.to_date("tsp_booked")), "bookings_fact_public",
                              ["dt_booking"])
    return published.select("booking_id", "user_id", "partner_id", "tsp_booked", "booking_status", "gross_revenue_amt")


def booking_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return governance.booking_surrogate_keys(Warehouse(spark, source_dir).bookings_fact)


def partner_commission_history(spark: SparkSession, source_dir: str) -> DataFrame:
    history = governance.partner_commission_history(read_raw(spark, source_dir, "raw_partners"))
    return publish_table(spark, history, "partner_commission_history")


def sessionize_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return signals.sessionize_events(read_raw(spark, source_dir, "events"))


def rolling_booking_zscore(spark: SparkSession, source_dir: str) -> DataFrame:
    return signals.rolling_booking_zscore(Warehouse(spark, source_dir).valid_bookings)


def approx_daily_distinct_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return signals.approx_daily_distinct_users(Warehouse(spark, source_dir).stage_sessions)


def approx_booking_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return signals.approx_booking_value_quantiles(Warehouse(spark, source_dir).bookings_fact)


def approx_top_pickup_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return signals.approx_top_pickup_locations(Warehouse(spark, source_dir).stage_searches)



# Streaming ------------------------------------------------------------------------------------

def stream_bookings_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.stream_bookings_fact(spark, source_dir)


def stream_daily_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.stream_daily_sessions(spark, source_dir)


def stream_search_burst_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.stream_search_burst_alerts(spark, source_dir)


def stream_sessionize_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.stream_sessionize_events(spark, source_dir)


def stream_close_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return closing.stream_close_sessions(spark, source_dir)


def stream_final_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return closing.stream_final_daily_sales(spark, source_dir)


# Batch orchestration ----------------------------------------------------------------------------

def daily_warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily batch end to end; one row per step with its table, row count and status."""
    return daily.daily_warehouse_build(spark, source_dir)


def incremental_replay_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the booking fact that day-by-day loads would leave with a full build; the replayed fact is published."""
    wh, arrivals = Warehouse(spark, source_dir), read_raw(spark, source_dir, "raw_booking_arrivals")
    replayed = incremental.replay_bookings_fact(wh, arrivals).withColumn("dt_booking", F.to_date("tsp_booked"))
    published = publish_table(spark, replayed, "bookings_fact_replay", ["dt_booking"])
    full = Warehouse(spark, source_dir, overrides={"stage_bookings": staging.conform_bookings(staging.latest_arrivals(arrivals))})
    return incremental.compare_replay(published, full.bookings_fact)


def apply_booking_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store both facts as of the last load, bring them up to date with this load, and list the rows that changed."""
    return changes.replay_load(spark, source_dir)


def churn_propensity_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn probability next month for users active in the latest month (logistic regression)."""
    wh = Warehouse(spark, source_dir)
    return churn.churn_propensity(wh.sessions_fact, wh.bookings_fact)


def campaign_conversion_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.campaign_conversion_funnel(Warehouse(spark, source_dir).sessions_fact)


def partner_click_to_booking(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return analytics.partner_click_to_booking(wh.valid_searches, wh.bookings_fact)


def partner_daily_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.partner_daily_performance(Warehouse(spark, source_dir).bookings_fact)


def refund_exposure_by_partner(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return analytics.refund_exposure_by_partner(wh.cancellations, wh.stage_bookings)


def search_demand_by_place(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return fleet.search_demand_by_place(wh.valid_searches, wh.valid_bookings)


def partner_cars_on_rent(spark: SparkSession, source_dir: str) -> DataFrame:
    return fleet.partner_cars_on_rent(Warehouse(spark, source_dir).bookings_fact)


def reconcile_cancellations(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return fleet.reconcile_cancellations(wh.raw("raw_bookings"), wh.stage_bookings, wh.stage_cancellations)


def channel_revenue_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return fleet.channel_revenue_attribution(wh.bookings_fact, wh.valid_sessions)


# Forecasts, prices, settlements and gated loads ---------------------------------------------------

def search_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected searches per place in the four weeks from the configured one on."""
    return demand.search_demand_forecast(Warehouse(spark, source_dir).valid_searches)


def customer_behaviour_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four groups of identified users by recency, session frequency and revenue."""
    wh = Warehouse(spark, source_dir)
    return behaviour.customer_behaviour_clusters(checkpointed(spark, behaviour.user_measures(wh.valid_sessions, wh.bookings_fact, wh.as_of)))


def weekly_return_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users of one week who are back in a later one; the daily summaries are published for other ranges."""
    summaries = behaviour.daily_user_summaries(Warehouse(spark, source_dir).valid_sessions)
    return behaviour.weekly_return_matrix(publish_table(spark, summaries, "daily_user_summaries"))


def publish_gated_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge each day's bookings, then publish the days that pass and quarantine the others; one verdict per day."""
    wh = Warehouse(spark, source_dir)
    checked = checkpointed(spark, gate.checked_bookings(wh.bookings_fact, wh.valid_sessions, wh.users_dim))
    verdicts = checkpointed(spark, gate.judge_loads(checked))
    for name, published in (("bookings_fact_gated", True), ("bookings_fact_quarantine", False)):
        publish_table(spark, gate.rows_of_loads(checked, verdicts, published), name, ["dt_load"])
    return verdicts


def booking_price_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return pricing.booking_price_anomalies(Warehouse(spark, source_dir).valid_bookings)


def revenue_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return pricing.revenue_change_drivers(Warehouse(spark, source_dir).bookings_fact)


def settle_partner_commissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commission per booking; statements per partner and month are published beside it."""
    wh = Warehouse(spark, source_dir)
    settled = checkpointed(spark, settlement.settle_partner_commissions(wh.valid_bookings, wh.raw("raw_partners"), wh.partners))
    publish_table(spark, settlement.commission_statements(settled), "commission_statements")
    return settled


def cancellation_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return risk.cancellation_risk_model(wh.valid_bookings, wh.valid_sessions)
