"""Trailing time-range aggregates that stay exact when one key holds a large share of the rows.

A plain ``RANGE BETWEEN <interval> PRECEDING AND CURRENT ROW`` window partitioned by the key
puts every row of a hot key (a crawler session, the top partner) into one task. Here rows are
also partitioned by a time bucket at least as long as the frame, and each row is copied into
the later buckets its frame can reach. Every row then finds its whole frame inside its own
(key, bucket) partition, the copies only feed frames, and the result equals the unbucketed
window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_OWN = "_owns_row"
_BUCKET = "_time_bucket"


def _bucketed(df: DataFrame, ts: str, interval: str, bucket_unit: str) -> DataFrame:
    """Rows tagged with their own bucket, plus copies in each later bucket their frame reaches."""
    ts_col = F.col(ts)
    reach = ts_col + F.expr(f"INTERVAL {interval}")
    own = df.withColumn(_BUCKET, F.date_trunc(bucket_unit, ts_col)).withColumn(_OWN, F.lit(True))
    later = F.sequence(
        F.date_trunc(bucket_unit, ts_col) + F.expr(f"INTERVAL 1 {bucket_unit}"),
        F.date_trunc(bucket_unit, reach),
        F.expr(f"INTERVAL 1 {bucket_unit}"),
    )
    copies = (
        df.where(ts_col.isNotNull() & (F.date_trunc(bucket_unit, reach) > F.date_trunc(bucket_unit, ts_col)))
        .withColumn(_BUCKET, F.explode(later))
        .withColumn(_OWN, F.lit(False))
    )
    return own.unionByName(copies)


def _frame(keys: Sequence[str], ts: str, interval: str) -> str:
    parts = ", ".join(f"`{k}`" for k in [*keys, _BUCKET])
    return f"(PARTITION BY {parts} ORDER BY `{ts}` RANGE BETWEEN INTERVAL {interval} PRECEDING AND CURRENT ROW)"


def trailing_count(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    interval: str = "5 MINUTES",
    out: str = "nr_in_window",
    bucket_unit: str = "HOUR",
    drop_copies: bool = False,
) -> DataFrame:
    """Add ``out``: rows with the same keys whose ``ts`` lies in the closed range [t - interval, t].

    Equal times count each other. ``bucket_unit`` must be at least as long as ``interval``.
    ``drop_copies`` first drops rows that are equal in all columns; the shuffle for the frames brings them together too.
    """
    frame = _frame(keys, ts, interval)
    rows = _bucketed(df, ts, interval, bucket_unit)
    if drop_copies:
        rows = rows.repartition(*keys, _BUCKET).distinct()
    counted = rows.withColumn(out, F.expr(f"count(1) OVER {frame}"))
    return counted.where(F.col(_OWN)).drop(_OWN, _BUCKET)


def trailing_stats(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    value: str,
    interval: str = "30 DAYS",
    bucket_unit: str = "MONTH",
    prefix: str = "rolling",
) -> DataFrame:
    """Add the count, mean and population deviation of ``value`` over [t - interval, t] per key.

    Columns: ``nr_in_window``, ``<prefix>_mean``, ``<prefix>_std``.
    """
    frame = _frame(keys, ts, interval)
    stats = (
        _bucketed(df, ts, interval, bucket_unit)
        .withColumn("nr_in_window", F.expr(f"count(`{value}`) OVER {frame}"))
        .withColumn(f"{prefix}_mean", F.expr(f"avg(`{value}`) OVER {frame}"))
        .withColumn(f"{prefix}_std", F.expr(f"stddev_pop(`{value}`) OVER {frame}"))
    )
    return stats.where(F.col(_OWN)).drop(_OWN, _BUCKET)


def trailing_moments_by_day(
    df: DataFrame,
    key: str,
    ts: str,
    value: str,
    days: int = 30,
    row_id: str = "booking_id",
    prefix: str = "rolling",
) -> DataFrame:
    """Count, mean and population deviation of ``value`` over [t - days, t] per ``key``, for a
    frame of whole days where one key may hold a large share of all rows.

    No task sees more than one (key, day) of rows: the frame splits into the full days between,
    taken from per-day statistics (a series of at most one row per key and calendar day), the part
    of the row's own day up to t (a running window inside that day), and the part of the day
    ``days`` earlier from t - ``days`` on (a reverse running window inside that day, reached by a
    probe row carrying ``row_id``). Each part is described by its count, mean, centred sum of
    squares and extremes, so merging them keeps the precision of nearly equal values, and the
    deviation is zero exactly when all values in the frame are equal. Rows with a NULL time or
    value are left out.

    Columns added: ``nr_in_window``, ``<prefix>_mean``, ``<prefix>_std``.
    """
    day_of = lambda t: F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date"))
    rows = df.where(F.col(ts).isNotNull() & F.col(value).isNotNull()).withColumns({"_day": day_of(F.col(ts)), "_y": F.col(value)})

    def described(over=None) -> Column:
        parts = {"n": F.count("_y"), "mean": F.avg("_y"), "spread": F.var_pop("_y"), "low": F.min("_y"), "high": F.max("_y")}
        return F.struct(*[(c.over(over) if over is not None else c).alias(name) for name, c in parts.items()])

    daily = rows.groupBy(key, "_day").agg(described().alias("_part"))
    between = Window.partitionBy(key).orderBy("_day").rangeBetween(-(days - 1), -1)
    full_days = daily.select(key, "_day", F.collect_list("_part").over(between).alias("_between"))

    reals = rows.select(key, ts, "_day", "_y", F.col(row_id).alias("_rid"), F.lit(False).alias("_probe"))
    start = F.col(ts) - F.expr(f"INTERVAL {days} DAYS")
    probes = rows.select(
        key, start.alias(ts), day_of(start).alias("_day"), F.lit(None).cast("double").alias("_y"),
        F.col(row_id).alias("_rid"), F.lit(True).alias("_probe"),
    )
    both = reals.unionByName(probes)
    upto = Window.partitionBy(key, "_day").orderBy(F.col(ts).asc()).rangeBetween(Window.unboundedPreceding, 0)
    since = Window.partitionBy(key, "_day").orderBy(F.col(ts).desc()).rangeBetween(Window.unboundedPreceding, 0)
    edges = both.select("_rid", "_probe", described(upto).alias("_upto"), described(since).alias("_since"))
    own_day = edges.where(~F.col("_probe")).select("_rid", "_upto")
    day_before = edges.where(F.col("_probe")).select("_rid", "_since")

    out = (
        rows.join(own_day, rows[row_id] == own_day["_rid"]).drop("_rid")
        .join(day_before, rows[row_id] == day_before["_rid"]).drop("_rid")
        .join(full_days, [key, "_day"])
    )
    parts = F.filter(F.concat("_between", F.array("_upto", "_since")), lambda p: p["n"] > 0)
    total = lambda of: F.aggregate("_parts", F.lit(0.0), lambda so_far, p: so_far + of(p))
    out = out.withColumn("_parts", parts).withColumn("_n", total(lambda p: p["n"]))
    out = out.withColumn("_mean", total(lambda p: p["n"] / F.col("_n") * p["mean"]))
    spread = total(lambda p: p["n"] * (p["spread"] + (p["mean"] - F.col("_mean")) * (p["mean"] - F.col("_mean")))) / F.col("_n")
    low = F.array_min(F.transform("_parts", lambda p: p["low"]))
    equal = low == F.array_max(F.transform("_parts", lambda p: p["high"]))
    return out.select(
        *df.columns,
        F.col("_n").cast("long").alias("nr_in_window"),
        F.when(equal, low).otherwise(F.col("_mean")).alias(f"{prefix}_mean"),
        F.when(equal, F.lit(0.0)).otherwise(F.sqrt(spread)).alias(f"{prefix}_std"),
    )


def running_by_day(
    df: DataFrame, key: str, time: str, order: Sequence[Column], values: dict[str, tuple[str, Column]], backwards: bool = False
) -> DataFrame:
    """Add running values of each ``key`` in the order of ``time`` and then ``order``, the row itself included.

    ``values`` gives each new column a kind ('sum', 'min' or 'max') and what it is taken of. ``backwards`` runs from the end. What other
    days add comes from one row per key and day, so a key with a large part of all rows is worked on day by day.
    """
    kinds = {"sum": (F.sum, lambda a, b: F.coalesce(a + b, a, b)), "min": (F.min, F.least), "max": (F.max, F.greatest)}
    rows = df.withColumns({"_day": F.to_date(time)} | {f"_of_{n}": c for n, (_, c) in values.items()})
    daily = rows.groupBy(F.col(key).alias("_key"), F.col("_day").alias("_on")).agg(*[kinds[k][0](f"_of_{n}").alias(f"_day_{n}") for n, (k, _) in values.items()])
    days, inside = Window.partitionBy("_key").orderBy("_on"), Window.partitionBy(key, "_day").orderBy(time, *order)
    if backwards:
        days, inside = days.rowsBetween(1, Window.unboundedFollowing), inside.rowsBetween(0, Window.unboundedFollowing)
    else:
        days, inside = days.rowsBetween(Window.unboundedPreceding, -1), inside.rowsBetween(Window.unboundedPreceding, 0)
    others = daily.select("_key", "_on", *[kinds[k][0](f"_day_{n}").over(days).alias(f"_other_{n}") for n, (k, _) in values.items()])
    joined = rows.join(others, (F.col(key) == F.col("_key")) & (F.col("_day") == F.col("_on")))
    own = {n: kinds[k][0](f"_of_{n}").over(inside) for n, (k, _) in values.items()}
    return joined.select(*df.columns, *[kinds[k][1](own[n], F.col(f"_other_{n}")).alias(n) for n, (k, _) in values.items()])
