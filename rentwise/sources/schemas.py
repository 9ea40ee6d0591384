"""Declared schemas of the raw inputs. Sources are never read with schema inference."""

from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS, DT = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SESSIONS = _schema(
    ("session_id", S), ("user_id", S), ("started_at", TS), ("ended_at", TS), ("channel", S),
    ("device", S), ("country", S), ("page_views", I), ("utm_source", S), ("utm_campaign", S),
    ("is_bot", B),
)

RAW_SEARCHES = _schema(
    ("search_id", S), ("session_id", S), ("searched_at", TS), ("pickup_location", S),
    ("dropoff_location", S), ("pickup_date", DT), ("dropoff_date", DT), ("car_category", S),
    ("num_results", I), ("partner_id_clicked", S), ("price_shown", D),
)

RAW_BOOKINGS = _schema(
    ("booking_id", S), ("session_id", S), ("user_id", S), ("partner_id", S), ("booked_at", TS),
    ("pickup_date", DT), ("dropoff_date", DT), ("pickup_location", S), ("car_category", S),
    ("daily_rate", D), ("total_amount", D), ("currency", S), ("status", S), ("payment_method", S),
)

# An append-only log of deliveries: every booking version as it reached the landing area.
RAW_BOOKING_ARRIVALS = T.StructType([*_schema(("arrival_id", L), ("ingested_at", TS)), *RAW_BOOKINGS])

RAW_CANCELLATIONS = _schema(
    ("cancellation_id", S), ("booking_id", S), ("cancelled_at", TS), ("reason", S),
    ("cancelled_by", S), ("refund_amount", D), ("refund_status", S), ("days_before_pickup", I),
)

RAW_PARTNERS = _schema(
    ("partner_id", S), ("partner_name", S), ("country", S), ("tier", S), ("status", S),
    ("commission_rate", D), ("created_at", TS), ("updated_at", TS), ("contact_email", S),
)

EXCHANGE_RATES = _schema(
    ("date_day", DT), ("from_currency_code", S), ("to_currency_code", S),
    ("exchange_rate", T.DecimalType(12, 6)),
)

EVENTS = _schema(
    ("event_id", L), ("ts", TS), ("user_id", L), ("event_type", S), ("value", D), ("props", S),
)

RAW_TABLES = {
    "raw_sessions": RAW_SESSIONS,
    "raw_searches": RAW_SEARCHES,
    "raw_bookings": RAW_BOOKINGS,
    "raw_booking_arrivals": RAW_BOOKING_ARRIVALS,
    "raw_cancellations": RAW_CANCELLATIONS,
    "raw_partners": RAW_PARTNERS,
    "exchange_rates": EXCHANGE_RATES,
    "events": EVENTS,
}
