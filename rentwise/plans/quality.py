"""Data-quality checks, the quality report, the load gate, freshness and rejected rows.

Every check returns its violations as a DataFrame; a check passes when that is empty (or its
count is 0). Row-level checks on one table are computed in a single aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentwise.functions import flag, row_digest, title_case
from rentwise.operators.lookup import broadcast_if_small
from rentwise.operators.windows import trailing_count
from rentwise.plans._sql import title_case_sql, with_ctes
from rentwise.plans.marts import AS_OF, BOOKINGS_FACT_CHAIN, FUNNEL_CHAIN
from rentwise.plans.intermediate import PARTNERS_CHAIN
from rentwise.plans.staging import (
    LATEST_BOOKINGS_CTE,
    STAGE_BOOKINGS_CTE,
    STAGE_CANCELLATIONS_CTE,
    STAGE_PARTNERS_CTE,
    STAGE_SESSIONS_CTE,
    latest_booking_versions,
)


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# Generic checks -------------------------------------------------------------------------

def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: NULL count (blank strings are not NULL) and whether it is 0."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = counts.unpivot([], list(columns), "column_name", "nr_nulls")
    return long.select(F.lit(table).alias("table_name"), "column_name", "nr_nulls", (F.col("nr_nulls") == 0).alias("passed"))


def duplicate_ids(df: DataFrame, table: str, id_col: str) -> DataFrame:
    """Non-NULL ids on two or more rows, with their row count and number of different rows. Only ids and digests of rows are shuffled."""
    rows = df.where(F.col(id_col).isNotNull()).select(id_col, row_digest(df.columns).alias("_digest"))
    distinct_rows = rows.groupBy(id_col, "_digest").agg(F.count(F.lit(1)).alias("_copies"))
    per_id = distinct_rows.groupBy(id_col).agg(
        F.sum("_copies").cast(T.LongType()).alias("nr_rows"), F.count(F.lit(1)).alias("nr_distinct_rows")
    )
    return per_id.where(F.col("nr_rows") >= 2).select(
        F.lit(table).alias("table_name"), F.col(id_col).cast(T.StringType()).alias("id_value"), "nr_rows", "nr_distinct_rows"
    )


def unaccepted_values(df: DataFrame, table: str, column: str, values: Sequence[str]) -> DataFrame:
    """Values outside ``values`` (exact match; NULL passes), with their row counts."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
    return bad.groupBy(F.col(column).cast(T.StringType()).alias("value")).agg(F.count(F.lit(1)).alias("nr_rows")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "nr_rows"
    )


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, field_name: str, relation: str) -> DataFrame:
    """Non-NULL child values with no parent row, with the number of child rows carrying them.

    Child rows are counted per value before the anti-join, so a value carried by a large share
    of the rows reaches the join as one row."""
    parents = parent.select(F.col(field_name).alias(column)).distinct()
    per_value = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("nr_rows"))
    orphans = per_value.join(parents, column, "left_anti")
    return orphans.select(F.lit(relation).alias("relation"), F.col(column).alias("child_value"), "nr_rows")


def outside_range(c: Column, lo: float | None = None, hi: float | None = None) -> Column:
    """True when a non-NULL value lies outside the inclusive bounds (either may be absent)."""
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (c < lo)
    if hi is not None:
        cond = cond | (c > hi)
    return flag(c.isNotNull() & cond)


def not_greater(a: Column, b: Column, or_equal: bool = False) -> Column:
    """True when both are present and ``a`` is not above ``b`` (not at least, with ``or_equal``)."""
    ok = (a >= b) if or_equal else (a > b)
    return flag(a.isNotNull() & b.isNotNull() & ~ok)


def repeated_combinations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Tuples of ``columns`` occurring more than once (NULLs compare equal)."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("nr_rows")).where(F.col("nr_rows") > 1)


def future_rows(df: DataFrame, column: str, as_of: str = AS_OF) -> DataFrame:
    """Rows whose ``column`` lies strictly after ``as_of``; NULLs pass."""
    return df.where(F.col(column) > F.lit(as_of).cast(T.TimestampNTZType()))


# The raw-table checks ---------------------------------------------------------------------

REQUIRED_COLUMNS = {
    "raw_partners": ["partner_id", "partner_name", "status", "commission_rate", "created_at"],
    "raw_sessions": ["session_id", "started_at", "device", "country", "is_bot"],
    "raw_searches": ["search_id", "session_id", "searched_at", "pickup_location", "pickup_date"],
    "raw_bookings": ["booking_id", "session_id", "partner_id", "booked_at", "pickup_date", "currency", "status"],
    "raw_cancellations": ["cancellation_id", "booking_id", "cancelled_at"],
}

ID_COLUMNS = {
    "raw_partners": "partner_id",
    "raw_sessions": "session_id",
    "raw_searches": "search_id",
    "raw_bookings": "booking_id",
    "raw_cancellations": "cancellation_id",
}

# Allowed values of the coded staged columns.
ACCEPTED_VALUES = [
    ("stage_bookings", "booking_status", ["confirmed", "completed", "pending", "cancelled", "no_show"]),
    ("stage_sessions", "device_type", ["desktop", "mobile", "tablet", "unknown"]),
    ("stage_partners", "partner_status", ["active", "inactive", "suspended"]),
    ("stage_cancellations", "cancelled_by", ["customer", "partner", "system", "admin", "unknown"]),
]

# Documented inclusive ranges of raw values.
RANGES = [
    ("raw_partners", "commission_rate", 0.05, 0.30),
    ("raw_sessions", "page_views", 1, 25),
    ("raw_searches", "num_results", 0, 40),
    ("raw_cancellations", "days_before_pickup", 0, 90),
]

# Raw foreign keys: relation, child table, child column, parent table, parent column.
RELATIONS = [
    ("searches_session", "raw_searches", "session_id", "raw_sessions", "session_id"),
    ("bookings_session", "raw_bookings", "session_id", "raw_sessions", "session_id"),
    ("bookings_partner", "raw_bookings", "partner_id", "raw_partners", "partner_id"),
    ("searches_clicked_partner", "raw_searches", "partner_id_clicked", "raw_partners", "partner_id"),
    ("cancellations_booking", "raw_cancellations", "booking_id", "raw_bookings", "booking_id"),
]

# Ordered start/end pairs: rule, table, end column, start column, whether equality passes.
PAIRS = [
    ("sessions_end_after_start", "raw_sessions", "ended_at", "started_at", False),
    ("searches_dropoff_not_before_pickup", "raw_searches", "dropoff_date", "pickup_date", True),
    ("bookings_dropoff_not_before_pickup", "raw_bookings", "dropoff_date", "pickup_date", True),
]


def check_not_null(raw: dict[str, DataFrame]) -> DataFrame:
    return _union([null_counts(raw[t], t, cols) for t, cols in REQUIRED_COLUMNS.items()])


def check_unique(raw: dict[str, DataFrame]) -> DataFrame:
    return _union([duplicate_ids(raw[t], t, c) for t, c in ID_COLUMNS.items()])


def check_accepted_values(staged: dict[str, DataFrame]) -> DataFrame:
    return _union([unaccepted_values(staged[t], t, c, v) for t, c, v in ACCEPTED_VALUES])


def check_relationships(raw: dict[str, DataFrame]) -> DataFrame:
    return _union([orphan_keys(raw[ct], cc, raw[pt], pc, rel) for rel, ct, cc, pt, pc in RELATIONS])


def check_between(raw: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for table, column, lo, hi in RANGES:
        n = raw[table].agg(F.count_if(outside_range(F.col(column), lo, hi)).alias("nr_violations"))
        frames.append(n.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "nr_violations",
                               (F.col("nr_violations") == 0).alias("passed")))
    return _union(frames)


def check_pair_greater(raw: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for rule, table, end, start, or_equal in PAIRS:
        n = raw[table].agg(F.count_if(not_greater(F.col(end), F.col(start), or_equal)).alias("nr_violations"))
        frames.append(n.select(F.lit(rule).alias("rule_name"), "nr_violations", (F.col("nr_violations") == 0).alias("passed")))
    return _union(frames)


def check_unique_combination(funnel_mart: DataFrame) -> DataFrame:
    return repeated_combinations(funnel_mart, ["dt_date", "channel_name", "device_type", "country_code"])


def check_no_future_dates(stage_bookings: DataFrame, as_of: str = AS_OF) -> DataFrame:
    return future_rows(stage_bookings, "tsp_booked", as_of).select("booking_id", "tsp_booked")


# Declared checks over every layer -------------------------------------------------------

@dataclass(frozen=True)
class Check:
    """One declared check: ``kind`` is not_null, unique, accepted_values, relationships,
    between, pair_greater, unique_combination or no_future_dates."""

    layer: str
    table: str
    kind: str
    columns: tuple[str, ...]
    params: dict = field(default_factory=dict)
    severity: str = "error"
    where: str | None = None

    @property
    def name(self) -> str:
        return f"{self.layer}__{self.kind}__{self.table}__{'__'.join(self.columns)}"


def _nn(layer, table, *cols, severity="error"):
    return [Check(layer, table, "not_null", (c,), severity=severity) for c in cols]


def _uq(layer, table, col):
    return [Check(layer, table, "not_null", (col,)), Check(layer, table, "unique", (col,))]


DEVICES = ["desktop", "mobile", "tablet", "unknown"]
CHANNELS = ["google_cpc", "direct", "affiliate", "unknown"]

DECLARED_CHECKS: list[Check] = [
    *_uq("staging", "stage_bookings", "booking_id"),
    Check("staging", "stage_bookings", "no_future_dates", ("tsp_booked",)),
    *_uq("staging", "stage_cancellations", "cancellation_id"),
    *_uq("staging", "stage_partners", "partner_id"),
    *_uq("staging", "stage_searches", "search_id"),
    *_uq("staging", "stage_sessions", "session_id"),
    *_uq("intermediate", "cancellations", "cancellation_id"),
    *_nn("intermediate", "cancellations", "is_refund_anomaly_flag", "is_late_cancellation_flag"),
    Check("intermediate", "cancellations", "relationships", ("booking_id",), {"to": "stage_bookings", "field": "booking_id"}),
    *_uq("intermediate", "partners", "partner_id"),
    *_nn("intermediate", "partners", "partner_status"),
    Check("intermediate", "partners", "accepted_values", ("partner_status",), {"values": ["active", "inactive", "suspended"]}),
    *_nn("intermediate", "partners", "commission_rate_num"),
    Check("intermediate", "partners", "between", ("commission_rate_num",), {"lo": 0.05, "hi": 0.30}, severity="warn"),
    *_nn("intermediate", "partners", "is_active_partner_flag", "is_valid_commission_flag"),
    Check("intermediate", "valid_bookings", "pair_greater", ("dt_dropoff", "dt_pickup")),
    *_uq("intermediate", "valid_bookings", "booking_id"),
    Check("intermediate", "valid_bookings", "relationships", ("partner_id",), {"to": "partners", "field": "partner_id"}),
    *_uq("intermediate", "valid_searches", "search_id"),
    *_nn("intermediate", "valid_searches", "nr_searches_5min"),
    Check("intermediate", "valid_searches", "relationships", ("partner_id_clicked",), {"to": "partners", "field": "partner_id"},
          where="partner_id_clicked is not null"),
    *_uq("intermediate", "valid_sessions", "session_id"),
    *_nn("intermediate", "valid_sessions", "nr_session_duration_minutes", "is_24h_session_duration_flag",
         "is_anonymous_user_flag"),
    *_nn("mart", "funnel_mart", "dt_date", "channel_name", "device_type"),
    Check("mart", "funnel_mart", "accepted_values", ("device_type",), {"values": DEVICES}, severity="warn"),
    *_nn("mart", "funnel_mart", "country_code", "nr_sessions", "nr_sessions_with_search", "nr_sessions_with_booking",
         "nr_sessions_with_valid_booking", "nr_total_searches", "total_revenue_amt"),
    *[Check("mart", "funnel_mart", "between", (c,), {"lo": 0, "hi": 1}) for c in ("search_rate", "booking_rate",
                                                                                  "search_to_booking_rate")],
    Check("mart", "funnel_mart", "unique_combination", ("dt_date", "channel_name", "device_type", "country_code")),
    Check("mart", "funnel_mart", "pair_greater", ("nr_sessions", "nr_sessions_with_search")),
    Check("mart", "funnel_mart", "pair_greater", ("nr_sessions_with_search", "nr_sessions_with_booking")),
    *_uq("dimension", "dates_dim", "dt_date"),
    *_nn("dimension", "exchange_rates", "date_day", "from_currency_code", "to_currency_code"),
    Check("dimension", "exchange_rates", "accepted_values", ("to_currency_code",), {"values": ["BRL"]}),
    *_nn("dimension", "exchange_rates", "exchange_rate"),
    Check("dimension", "exchange_rates", "between", ("exchange_rate",), {"lo": 0}),
    *_uq("dimension", "partners", "partner_id"),
    *_uq("dimension", "users_dim", "user_id"),
    Check("dimension", "users_dim", "accepted_values", ("first_channel",), {"values": CHANNELS}),
    Check("dimension", "users_dim", "accepted_values", ("first_device",), {"values": DEVICES}),
    *_nn("dimension", "users_dim", "first_country"),
    *_uq("fact", "bookings_fact", "booking_id"),
    Check("fact", "bookings_fact", "relationships", ("session_id",), {"to": "sessions_fact", "field": "session_id"}),
    Check("fact", "bookings_fact", "relationships", ("user_id",), {"to": "users_dim", "field": "user_id"}),
    Check("fact", "bookings_fact", "relationships", ("partner_id",), {"to": "partners", "field": "partner_id"}),
    *[Check("fact", "bookings_fact", "between", (c,), {"lo": 0}) for c in ("gross_revenue_amt", "commission_revenue_amt",
                                                                            "gross_revenue_brl_amt",
                                                                            "commission_revenue_brl_amt")],
    Check("fact", "bookings_fact", "accepted_values", ("is_missing_fx_rate_flag",), {"values": [False]}, severity="warn"),
    *_uq("fact", "sessions_fact", "session_id"),
    Check("fact", "sessions_fact", "relationships", ("user_id",), {"to": "users_dim", "field": "user_id"}),
    Check("fact", "sessions_fact", "accepted_values", ("channel_name",), {"values": CHANNELS}, severity="warn"),
]


def _row_failures(check: Check, as_of: str) -> Column:
    c = F.col(check.columns[0])
    if check.kind == "not_null":
        bad = c.isNull()
    elif check.kind == "accepted_values":
        bad = c.isNotNull() & ~c.isin(*check.params["values"])
    elif check.kind == "between":
        bad = outside_range(c, check.params.get("lo"), check.params.get("hi"))
    elif check.kind == "pair_greater":
        bad = not_greater(c, F.col(check.columns[1]), check.params.get("or_equal", False))
    elif check.kind == "no_future_dates":
        bad = c > F.lit(as_of).cast(T.TimestampNTZType())
    else:
        raise ValueError(check.kind)
    if check.where:
        bad = bad & F.expr(check.where)
    return F.count_if(flag(bad))


def _keyed_failures(check: Check, tables: dict[str, DataFrame]) -> DataFrame:
    df = tables[check.table]
    if check.where:
        df = df.where(check.where)
    if check.kind == "unique":
        col = check.columns[0]
        # Counting the ids instead of filtering them leaves a staged table's shuffle the same as for its row checks, so it runs once.
        failures = df.groupBy(col).agg(F.count(col).alias("_rows")).where("_rows > 1")
    elif check.kind == "unique_combination":
        failures = repeated_combinations(df, check.columns)
    elif check.kind == "relationships":
        col = check.columns[0]
        parent = tables[check.params["to"]].select(F.col(check.params["field"]).alias(col)).distinct()
        per_value = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_rows"))
        orphans = per_value.join(parent, col, "left_anti")
        return orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast(T.LongType()).alias("nr_failures")).select(
            F.lit(check.name).alias("check_name"), "nr_failures")
    else:
        raise ValueError(check.kind)
    return failures.agg(F.count(F.lit(1)).alias("nr_failures")).select(F.lit(check.name).alias("check_name"), "nr_failures")


#: What the checks and the layers above read of the staged searches.
CHECKED_SEARCH_COLUMNS = ["search_id", "session_id", "tsp_searched", "partner_id_clicked"]
ROW_KINDS = {"not_null", "accepted_values", "between", "pair_greater", "no_future_dates"}


def quality_report(tables: dict[str, DataFrame], checks: Sequence[Check] = tuple(DECLARED_CHECKS), as_of: str = AS_OF) -> DataFrame:
    """Run ``checks`` over ``tables`` at the time ``as_of`` and report one row per check: layer, table, kind, columns,
    failure count, severity and status (pass, or the check's severity when anything fails).

    Row checks on one table share one aggregation; keyed checks each aggregate to one row.
    """
    spark: SparkSession = next(iter(tables.values())).sparkSession
    counts: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    for check in checks:
        if check.kind in ROW_KINDS:
            by_table.setdefault(check.table, []).append(check)
        else:
            counts.append(_keyed_failures(check, tables))
    for table, table_checks in by_table.items():
        agg = tables[table].agg(*[_row_failures(c, as_of).alias(c.name) for c in table_checks])
        counts.append(agg.unpivot([], [c.name for c in table_checks], "check_name", "nr_failures"))
    meta = spark.createDataFrame(
        [(c.name, c.layer, c.table, c.kind, ",".join(c.columns), c.severity) for c in checks],
        "check_name string, layer string, table_name string, check_type string, column_names string, severity string",
    )
    failures = _union(counts)
    report = meta.join(F.broadcast(failures), "check_name", "left")
    return report.select(
        "check_name", "layer", "table_name", "check_type", "column_names",
        F.coalesce("nr_failures", F.lit(0)).cast(T.LongType()).alias("nr_failures"),
        "severity",
        F.when(F.coalesce("nr_failures", F.lit(0)) == 0, "pass").otherwise(F.col("severity")).alias("status"),
    )


# Load gate, freshness, rejected bookings, defect profile --------------------------------

def high_value_load_gate(bookings_fact: DataFrame, limit: float = 0.02) -> DataFrame:
    """Quarantine decision: true when the high-value share of the load's bookings reaches ``limit``."""
    g = bookings_fact.agg(
        F.count(F.lit(1)).alias("nr_bookings"), F.sum("is_high_value_booking").cast(T.LongType()).alias("nr_high_value")
    )
    g = g.withColumn("nr_high_value", F.coalesce("nr_high_value", F.lit(0).cast(T.LongType())))
    share = F.try_divide(F.col("nr_high_value").cast(T.DoubleType()), F.when(F.col("nr_bookings") > 0, F.col("nr_bookings")))
    return g.withColumn("high_value_share", share).withColumn("is_quarantined", flag(F.col("high_value_share") >= limit))


ACTIVITY_TIMES = {
    "raw_sessions": "started_at",
    "raw_searches": "searched_at",
    "raw_bookings": "booked_at",
    "raw_cancellations": "cancelled_at",
}


def data_freshness(raw: dict[str, DataFrame], as_of: str = AS_OF, max_age_hours: float = 24.0) -> DataFrame:
    """Per raw activity table: newest event time, its age in hours at ``as_of`` and a stale flag."""
    as_of_ts = F.lit(as_of).cast(T.TimestampNTZType())
    frames = []
    for table, column in ACTIVITY_TIMES.items():
        newest = raw[table].agg(F.max(column).alias("newest_at"))
        age = F.timestamp_diff("MICROSECOND", F.col("newest_at"), as_of_ts).cast(T.DoubleType()) / 3.6e9
        frames.append(newest.select(F.lit(table).alias("table_name"), "newest_at", age.alias("age_hours")))
    out = _union(frames)
    return out.withColumn("is_stale", F.col("newest_at").isNull() | (F.col("age_hours") > max_age_hours))


def rejected_bookings(raw_bookings: DataFrame, partners: DataFrame) -> DataFrame:
    """Every raw booking that does not reach the valid bookings, with the first rule it fails:
    not_positive_amount, invalid_dates, missing_status or inactive_or_unknown_partner."""
    latest = latest_booking_versions(raw_bookings)
    versions = raw_bookings.groupBy("booking_id").agg(F.count(F.lit(1)).alias("nr_versions"))
    active = broadcast_if_small(
        partners.where(F.col("is_active_partner_flag")).select(F.col("partner_id").alias("_active_id")).distinct()
    )
    checked = latest.join(active, latest["partner_id"] == active["_active_id"], "left")
    reason = (
        F.when(F.col("total_amount").isNull() | (F.col("total_amount") <= 0), "not_positive_amount")
        .when(F.col("dropoff_date").isNull() | (F.col("dropoff_date") < F.col("pickup_date")) | F.col("pickup_date").isNull(),
              "invalid_dates")
        .when(F.col("status").isNull(), "missing_status")
        .when(F.col("_active_id").isNull(), "inactive_or_unknown_partner")
    )
    rejected = checked.select("booking_id", reason.alias("reason")).where(F.col("reason").isNotNull())
    return rejected.join(versions, "booking_id", "left").select("booking_id", "reason", "nr_versions")


def row_defects() -> list[tuple[int, str, str, Column]]:
    """Defects that a single row shows: number, name, table and condition."""
    differs = lambda column, canonical: F.col(column) != canonical(F.col(column))
    duration = F.timestamp_diff("MINUTE", F.col("started_at"), F.col("ended_at"))
    return [
        (2, "device_case_variants", "raw_sessions", differs("device", F.lower)),
        (3, "country_case_variants", "raw_sessions", differs("country", F.upper)),
        (4, "sessions_over_24h", "raw_sessions", duration > 1440),
        (6, "searches_dropoff_before_pickup", "raw_searches", F.col("dropoff_date") < F.col("pickup_date")),
        (7, "place_case_variants", "raw_searches", differs("pickup_location", title_case)),
        (8, "bookings_negative_amount", "raw_bookings", F.col("total_amount") < 0),
        (9, "bookings_zero_amount", "raw_bookings", F.col("total_amount") == 0),
        (10, "bookings_above_15000", "raw_bookings", F.col("total_amount") > 15000),
        (12, "booking_status_case_variants", "raw_bookings", differs("status", F.lower)),
        (14, "partner_status_case_variants", "raw_partners", differs("status", F.lower)),
        (15, "cancellations_after_pickup", "raw_cancellations", F.col("days_before_pickup") < 0),
    ]


#: Tables whose repeated rows are counted, with the number of that defect.
REPEATED_ROWS = {"raw_sessions": 1, "raw_searches": 1, "raw_bookings": 1, "raw_cancellations": 1, "raw_partners": 13}


def profile_raw_defects(raw: dict[str, DataFrame], burst_limit: int = 50, min_daily_bookings: int = 4) -> DataFrame:
    """Row counts for the catalogued raw-data defects, one row per defect.

    All defects that single rows show are counted in one pass over each table.
    """
    def named(counts: DataFrame, number: int, defect: str, table: str) -> DataFrame:
        return counts.select(F.lit(number).alias("defect_id"), F.lit(defect).alias("defect"), F.lit(table).alias("table_name"), F.col("nr_rows").cast("long"))

    def repeated_rows(table: str) -> DataFrame:
        copies = raw[table].groupBy(row_digest(raw[table].columns)).agg(F.count(F.lit(1)).alias("_n"))
        return copies.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("nr_rows"))

    profile = [named(repeated_rows(t), number, "repeated_rows", t) for t, number in REPEATED_ROWS.items()]
    for table, df in raw.items():
        found = [(number, name, F.count_if(flag(condition))) for number, name, of, condition in row_defects() if of == table]
        cells = [F.struct(F.lit(n).alias("defect_id"), F.lit(d).alias("defect"), F.lit(table).alias("table_name"), F.col(d).cast("long").alias("nr_rows")) for n, d, _ in found]
        profile.append(df.agg(*[count.alias(d) for _, d, count in found]).select(F.inline(F.array(*cells))))

    searches, bookings = raw["raw_searches"], raw["raw_bookings"]
    bursts = trailing_count(searches.where(F.col("searched_at").isNotNull()), ["session_id"], "searched_at", "5 MINUTES", "_n5")
    burst_sessions = bursts.where(F.col("_n5") >= burst_limit).agg(F.count_distinct("session_id").alias("nr_rows"))
    by_day = bookings.where(F.col("user_id").isNotNull() & F.col("booked_at").isNotNull()).groupBy("user_id", F.to_date("booked_at")).count()
    sprees = by_day.where(F.col("count") >= min_daily_bookings).agg(F.count(F.lit(1)).alias("nr_rows"))
    profile += [named(burst_sessions, 5, "sessions_with_search_bursts", "raw_searches"), named(sprees, 11, "users_with_booking_sprees", "raw_bookings")]
    return _union(profile)


# DuckDB reference queries.

def _union_sql(parts: Sequence[str]) -> str:
    return "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_SQL = _union_sql([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nr_nulls, "
    f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM {t}"
    for t, cols in REQUIRED_COLUMNS.items() for c in cols
])

CHECK_UNIQUE_SQL = _union_sql([
    f"SELECT '{t}' AS table_name, CAST({c} AS VARCHAR) AS id_value, count(*) AS nr_rows, "
    f"count(DISTINCT {t}) AS nr_distinct_rows FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) >= 2"
    for t, c in ID_COLUMNS.items()
])

CHECK_ACCEPTED_VALUES_SQL = with_ctes(
    STAGE_PARTNERS_CTE, STAGE_SESSIONS_CTE, LATEST_BOOKINGS_CTE, STAGE_BOOKINGS_CTE, STAGE_CANCELLATIONS_CTE,
    select=_union_sql([
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS nr_rows FROM {t} "
        f"WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in vals)}) GROUP BY {c}"
        for t, c, vals in ACCEPTED_VALUES
    ]),
)

CHECK_RELATIONSHIPS_SQL = _union_sql([
    f"SELECT '{rel}' AS relation, {cc} AS child_value, count(*) AS nr_rows FROM {ct} "
    f"WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL) GROUP BY {cc}"
    for rel, ct, cc, pt, pc in RELATIONS
])

CHECK_BETWEEN_SQL = _union_sql([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} < {lo} OR {c} > {hi}) AS nr_violations, "
    f"count(*) FILTER (WHERE {c} < {lo} OR {c} > {hi}) = 0 AS passed FROM {t}"
    for t, c, lo, hi in RANGES
])

CHECK_PAIR_GREATER_SQL = _union_sql([
    f"SELECT '{rule}' AS rule_name, count(*) FILTER (WHERE NOT ({a} {'>=' if eq else '>'} {b})) AS nr_violations, "
    f"count(*) FILTER (WHERE NOT ({a} {'>=' if eq else '>'} {b})) = 0 AS passed FROM {t}"
    for rule, t, a, b, eq in PAIRS
])

CHECK_UNIQUE_COMBINATION_SQL = with_ctes(*FUNNEL_CHAIN, select="""
SELECT dt_date, channel_name, device_type, country_code, count(*) AS nr_rows
FROM build_funnel_mart GROUP BY ALL HAVING count(*) > 1""")

CHECK_NO_FUTURE_DATES_SQL = with_ctes(LATEST_BOOKINGS_CTE, STAGE_BOOKINGS_CTE, select="""
SELECT booking_id, tsp_booked FROM stage_bookings WHERE tsp_booked > TIMESTAMP '2025-04-01 00:00:00'""")

HIGH_VALUE_LOAD_GATE_SQL = with_ctes(*BOOKINGS_FACT_CHAIN, select="""
SELECT nr_bookings, nr_high_value, share AS high_value_share, coalesce(share >= 0.02, false) AS is_quarantined
FROM (SELECT count(*) AS nr_bookings, coalesce(sum(is_high_value_booking), 0)::BIGINT AS nr_high_value,
             CASE WHEN count(*) > 0 THEN coalesce(sum(is_high_value_booking), 0) / count(*) END AS share
      FROM build_bookings_fact) g""")

DATA_FRESHNESS_SQL = _union_sql([
    f"SELECT '{t}' AS table_name, max({c}) AS newest_at, "
    f"(epoch_us(TIMESTAMP '2025-04-01 00:00:00') - epoch_us(max({c}))) / 3.6e9 AS age_hours, "
    f"max({c}) IS NULL OR (epoch_us(TIMESTAMP '2025-04-01 00:00:00') - epoch_us(max({c}))) / 3.6e9 > 24 AS is_stale FROM {t}"
    for t, c in ACTIVITY_TIMES.items()
])

REJECTED_BOOKINGS_SQL = with_ctes(*PARTNERS_CHAIN, LATEST_BOOKINGS_CTE, select="""
SELECT l.booking_id,
       CASE WHEN l.total_amount IS NULL OR l.total_amount <= 0 THEN 'not_positive_amount'
            WHEN l.dropoff_date IS NULL OR l.pickup_date IS NULL OR l.dropoff_date < l.pickup_date THEN 'invalid_dates'
            WHEN l.status IS NULL THEN 'missing_status'
            WHEN p.partner_id IS NULL THEN 'inactive_or_unknown_partner' END AS reason,
       v.nr_versions
FROM latest_bookings l
LEFT JOIN (SELECT DISTINCT partner_id FROM build_partners WHERE is_active_partner_flag) p ON l.partner_id = p.partner_id
LEFT JOIN (SELECT booking_id, count(*) AS nr_versions FROM raw_bookings GROUP BY 1) v ON l.booking_id = v.booking_id
WHERE l.total_amount IS NULL OR l.total_amount <= 0 OR l.dropoff_date IS NULL OR l.pickup_date IS NULL
   OR l.dropoff_date < l.pickup_date OR l.status IS NULL OR p.partner_id IS NULL""")



def _repeated_rows_sql(table: str) -> str:
    return (f"SELECT coalesce(sum(n - 1), 0) AS nr_rows FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL "
            f"HAVING count(*) > 1) t")


PROFILE_RAW_DEFECTS_SQL = _union_sql([
    f"SELECT {i} AS defect_id, '{name}' AS defect, '{table}' AS table_name, CAST(({body}) AS BIGINT) AS nr_rows"
    for i, name, table, body in [
        (1, "repeated_rows", "raw_sessions", _repeated_rows_sql("raw_sessions")),
        (1, "repeated_rows", "raw_searches", _repeated_rows_sql("raw_searches")),
        (1, "repeated_rows", "raw_bookings", _repeated_rows_sql("raw_bookings")),
        (1, "repeated_rows", "raw_cancellations", _repeated_rows_sql("raw_cancellations")),
        (2, "device_case_variants", "raw_sessions", "SELECT count(*) FROM raw_sessions WHERE device <> lower(device)"),
        (3, "country_case_variants", "raw_sessions", "SELECT count(*) FROM raw_sessions WHERE country <> upper(country)"),
        (4, "sessions_over_24h", "raw_sessions",
         "SELECT count(*) FROM raw_sessions WHERE (epoch_us(ended_at) - epoch_us(started_at)) // 60000000 > 1440"),
        (5, "sessions_with_search_bursts", "raw_searches",
         "SELECT count(DISTINCT session_id) FROM (SELECT session_id, count(*) OVER (PARTITION BY session_id "
         "ORDER BY searched_at RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING AND CURRENT ROW) AS c FROM raw_searches "
         "WHERE searched_at IS NOT NULL) t WHERE c >= 50"),
        (6, "searches_dropoff_before_pickup", "raw_searches",
         "SELECT count(*) FROM raw_searches WHERE dropoff_date < pickup_date"),
        (7, "place_case_variants", "raw_searches",
         f"SELECT count(*) FROM raw_searches WHERE pickup_location <> ({title_case_sql('pickup_location')})"),
        (8, "bookings_negative_amount", "raw_bookings", "SELECT count(*) FROM raw_bookings WHERE total_amount < 0"),
        (9, "bookings_zero_amount", "raw_bookings", "SELECT count(*) FROM raw_bookings WHERE total_amount = 0"),
        (10, "bookings_above_15000", "raw_bookings", "SELECT count(*) FROM raw_bookings WHERE total_amount > 15000"),
        (11, "users_with_booking_sprees", "raw_bookings",
         "SELECT count(*) FROM (SELECT user_id, CAST(booked_at AS DATE) FROM raw_bookings WHERE user_id IS NOT NULL "
         "AND booked_at IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 4) t"),
        (12, "booking_status_case_variants", "raw_bookings", "SELECT count(*) FROM raw_bookings WHERE status <> lower(status)"),
        (13, "repeated_rows", "raw_partners", _repeated_rows_sql("raw_partners")),
        (14, "partner_status_case_variants", "raw_partners", "SELECT count(*) FROM raw_partners WHERE status <> lower(status)"),
        (15, "cancellations_after_pickup", "raw_cancellations",
         "SELECT count(*) FROM raw_cancellations WHERE days_before_pickup < 0"),
    ]
])
