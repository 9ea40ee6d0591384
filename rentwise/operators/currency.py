"""Conversion of amounts to a base currency at the latest known daily rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentwise.operators.lookup import asof_join

RATE_TYPE = T.DecimalType(12, 6)


def convert_currency(
    df: DataFrame,
    rates: DataFrame,
    currency: str,
    at: str,
    amounts: dict[str, str],
    base: str = "BRL",
    rate_col: str = "exchange_rate",
    applied_col: str = "applied_fx_rate",
    missing_col: str = "is_missing_fx_rate_flag",
    rate_day_col: str | None = None,
) -> DataFrame:
    """Add the rate of the row's currency (trimmed, upper-cased) dated on or before the day of
    ``at`` (``rate_col``, NULL when none), the applied rate (1 for ``base``), each amount of
    ``amounts`` (source column to output column) times the applied rate, and a missing-rate flag.

    ``rates`` has date_day, from_currency_code, to_currency_code and exchange_rate; only rows to
    ``base`` are used. ``rate_day_col`` optionally names the date of the rate applied (NULL for
    the base currency)."""
    code = "_currency_code"
    keyed = df.withColumn(code, F.upper(F.trim(F.col(currency)))).withColumn("_rate_on", F.to_date(F.col(at)))
    to_base = rates.where(F.col("to_currency_code") == base).select(
        "from_currency_code", "date_day", F.col("exchange_rate").alias("_rate")
    )
    priced = asof_join(keyed, to_base, [(code, "from_currency_code")], "_rate_on", "date_day", ["_rate"],
                       matched_on="_rate_day")
    applied = F.when(F.col(code) == base, F.lit(1).cast(RATE_TYPE)).otherwise(F.col("_rate").cast(RATE_TYPE))
    out = priced.withColumn(rate_col, F.col("_rate").cast(RATE_TYPE)).withColumn(applied_col, applied)
    for source, target in amounts.items():
        out = out.withColumn(target, F.col(source) * F.col(applied_col).cast(T.DoubleType()))
    out = out.withColumn(missing_col, F.col(applied_col).isNull())
    if rate_day_col:
        out = out.withColumn(rate_day_col, F.when(F.col(code) != base, F.col("_rate_day")))
    return out.drop(code, "_rate_on", "_rate", "_rate_day")

