"""Size-checked broadcast and the backward as-of join."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentwise.operators.dedup import keep_latest

# Largest side that is ever shipped whole to every task, in rows and in estimated bytes.
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 16 * 1024 * 1024

# Spark's size estimate carries file sizes through filters, projections, windows, aggregates,
# unions and (as a product) joins, so it bounds the result from above, except across a Generate
# (explode), whose estimate ignores how many rows each input row yields.
_UNBOUNDED_ESTIMATE = ("Generate",)


def _estimated_upper_bound(df: DataFrame) -> int | None:
    plan = df._jdf.queryExecution().optimizedPlan()
    if any(op in plan.toString() for op in _UNBOUNDED_ESTIMATE):
        return None
    return int(str(plan.stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its size is proven small; otherwise leave the join to
    a shuffle.

    When the plan cannot multiply rows, Spark's size estimate bounds it without running a job;
    otherwise the rows are counted (reading at most ``max_rows + 1``).
    """
    bound = _estimated_upper_bound(df)
    if bound is not None and bound <= max_bytes:
        return F.broadcast(df)
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


# Most keys whose hashes are shipped to every task: some 100 MB there.
MAX_MARKED_KEYS = 4_000_000


def rows_with_keys(df: DataFrame, keys: DataFrame, on: Sequence[str], keep: bool = True) -> DataFrame:
    """The rows of ``df`` whose ``on`` columns are among ``keys``, or with ``keep`` false those whose columns are not. NULLs match.

    For few keys and a large ``df``: every task gets the hashes of the keys, so only rows that may match are shuffled for the exact
    join, and the others stay where they are. The keys are counted first, so they should be stored. With more than ``MAX_MARKED_KEYS``, all rows are shuffled.
    """
    wanted = keys.select(*[F.col(c).alias(f"_key_{c}") for c in on])

    def exact(rows: DataFrame, how: str) -> DataFrame:
        return rows.join(wanted, reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in on]), how)

    if keys.limit(MAX_MARKED_KEYS + 1).count() > MAX_MARKED_KEYS:
        return exact(df, "left_semi" if keep else "left_anti")
    marks = F.broadcast(wanted.select(F.xxhash64(*wanted.columns).alias("_mark")))
    marked = F.xxhash64(*on) == F.col("_mark")
    candidates = df.join(marks, marked, "left_semi")
    return exact(candidates, "left_semi") if keep else df.join(marks, marked, "left_anti").unionByName(exact(candidates, "left_anti"))


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[tuple[str, str]],
    left_on: str,
    right_on: str,
    values: Sequence[str],
    matched_on: str | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left outer, backward, inclusive as-of join on dates, with unlimited look-back.

    Each left row gets ``values`` of the right row with equal ``by`` keys and the latest
    ``right_on`` on or before ``left_on`` (NULL when there is none). ``matched_on`` names an
    optional output column carrying that right row's date.

    The right side is first reduced to one row per key and date, then expanded into one row per
    key and calendar day up to the key's last date, with a one-row-per-key tail for later days.
    Both are keyed by equality, so the join is a hash join whose cost does not depend on how far
    back the matched date lies; the expanded side is bounded by keys times days, not by the left
    side, and is broadcast only when its counted size allows.
    """
    right_keys = [r for _, r in by]
    picked = keep_latest(right, [*right_keys, right_on], [F.desc_nulls_last(v) for v in values])
    w = Window.partitionBy(*right_keys).orderBy(right_on)
    ranged = picked.select(*right_keys, right_on, *values).withColumn("_next_on", F.lead(right_on).over(w))

    day = "_asof_day"
    daily = ranged.where(F.col("_next_on").isNotNull()).select(
        *right_keys,
        F.explode(F.sequence(F.col(right_on), F.date_sub(F.col("_next_on"), 1))).alias(day),
        *[F.col(v).alias(f"_d_{v}") for v in values],
        F.col(right_on).alias("_d_on"),
    )
    tail = ranged.where(F.col("_next_on").isNull()).select(
        *[F.col(k).alias(f"_t_{k}") for k in right_keys],
        *[F.col(v).alias(f"_t_{v}") for v in values],
        F.col(right_on).alias("_t_on"),
    )
    daily = broadcast_if_small(daily, max_broadcast_rows)
    tail = broadcast_if_small(tail, max_broadcast_rows)

    left_day = F.col(left_on).cast("date")
    cond_daily = [F.col(lk) == daily[rk] for lk, rk in by] + [left_day == daily[day]]
    joined = left.join(daily, cond_daily, "left")
    cond_tail = [F.col(lk) == tail[f"_t_{rk}"] for lk, rk in by] + [left_day >= tail["_t_on"]]
    joined = joined.join(tail, cond_tail, "left")

    out = joined.select(
        *left.columns,
        *[F.coalesce(F.col(f"_d_{v}"), F.col(f"_t_{v}")).alias(v) for v in values],
        *([F.coalesce(F.col("_d_on"), F.col("_t_on")).alias(matched_on)] if matched_on else []),
    )
    return out


def asof_join_timed(left: DataFrame, right: DataFrame, key: str, left_on: str, right_on: str, values: Sequence[str], unit: str = "MONTH") -> DataFrame:
    """Left outer, backward, inclusive as-of join on timestamps, for a right side of any size.

    Adds ``values`` of the newest right row of the same ``key`` at or before ``left_on``; a left row before the first
    right row takes the first one. Left rows with a NULL time, or whose key the right side lacks, get NULLs. Among right rows
    of one time the greatest values count.

    Both sides are put on one time line, along which values are carried forward. The line is cut by ``unit`` of time, so a key
    with a large part of all rows is worked on by many tasks; what was in force before each cut is found from one row per key and cut.
    """
    cut = lambda at: F.date_trunc(unit, at).cast("timestamp_ntz").alias("_cut")
    found = F.struct(*values)
    changes = right.where(F.col(right_on).isNotNull()).select(key, F.col(right_on).alias("_at"), found.alias("_found"), cut(right_on))
    row = F.struct(*left.columns)
    asked = left.select(key, F.col(left_on).alias("_at"), row.alias("_row"), cut(left_on))
    line = changes.unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy(key, "_cut").orderBy("_at", F.asc_nulls_first("_row"), "_found").rowsBetween(Window.unboundedPreceding, 0)
    line = line.select(key, "_cut", "_row", F.last("_found", ignorenulls=True).over(so_far).alias("_found")).where(F.col("_row").isNotNull())

    newest = F.struct("_at", "_found")
    ends = changes.groupBy(key, "_cut").agg(F.max(newest).alias("_last"), F.min(newest).alias("_first"))
    cuts = ends.unionByName(asked.select(key, "_cut").where("_cut IS NOT NULL").distinct(), allowMissingColumns=True)
    cuts = cuts.groupBy(key, "_cut").agg(F.max("_last").alias("_last"), F.min("_first").alias("_first"))
    by_key = Window.partitionBy(key).orderBy("_cut")
    before = F.last("_last", ignorenulls=True).over(by_key.rowsBetween(Window.unboundedPreceding, -1))
    first = F.min("_first").over(Window.partitionBy(key))
    carried = cuts.select(F.col(key).alias("_key"), F.col("_cut").alias("_from"), F.coalesce(before, first)["_found"].alias("_before"))
    joined = line.join(carried, (F.col(key) == F.col("_key")) & (F.col("_cut") == F.col("_from")), "left")
    chosen = F.coalesce("_found", "_before")
    return joined.select("_row.*", *[chosen[v].alias(v) for v in values])
