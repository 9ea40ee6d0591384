"""Forecast of searches per pickup place, so that partners can place cars in time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.functions.names import composed, place_spelling

FIRST_WEEK = "2025-03-03"
#: Past weeks that set the level of all searches, their trend and each place's share.
PAST_WEEKS = 8
#: Part of the past trend that is expected to last.
DAMPING = 0.5


def search_demand_forecast(valid_searches: DataFrame, first_week: str = FIRST_WEEK, weeks: int = 4) -> DataFrame:
    """Expected searches of each place in each of ``weeks`` weeks from ``first_week``, a Monday.

    Weekly counts of one place are mostly noise, so only all searches together get a level and a trend, from a
    straight line through the last ``PAST_WEEKS`` weeks whose slope is damped. Each place then takes its share of
    those weeks. Only searches before ``first_week`` count. A place that was searched before but not lately gets 0.
    """
    start = dt.date.fromisoformat(first_week)
    ago = F.ceil(F.datediff(F.lit(start), F.to_date("tsp_searched")) / 7)
    past = valid_searches.where(F.col("tsp_searched") < F.lit(start).cast("timestamp_ntz"))
    recent = [F.count_if(ago == k).alias(f"ago_{k}") for k in range(1, PAST_WEEKS + 1)]
    spelled = past.groupBy(place_spelling().alias("place")).agg(*recent).withColumn("place", composed("place"))
    places = spelled.groupBy("place").agg(*[F.sum(f"ago_{k}").alias(f"ago_{k}") for k in range(1, PAST_WEEKS + 1)])

    totals = places.agg(*[F.coalesce(F.sum(f"ago_{k}"), F.lit(0)).alias(f"ago_{k}") for k in range(1, PAST_WEEKS + 1)]).first()
    counts = {-k: totals[f"ago_{k}"] for k in range(1, PAST_WEEKS + 1)}
    level, middle = sum(counts.values()) / PAST_WEEKS, -(PAST_WEEKS + 1) / 2
    slope = sum((k - middle) * n for k, n in counts.items()) / sum((k - middle) ** 2 for k in counts)
    expected = [(start + dt.timedelta(weeks=k), max(0.0, level + DAMPING * slope * (k - middle))) for k in range(weeks)]

    share = F.coalesce(F.try_divide(sum(F.col(f"ago_{k}") for k in range(1, PAST_WEEKS + 1)), F.lit(float(sum(counts.values())))), F.lit(0.0))
    ahead = F.array(*[F.struct(F.lit(week).alias("week"), F.lit(n).alias("all_searches")) for week, n in expected])
    return places.select("place", share.alias("share"), F.inline(ahead)).select(
        "place", "week", (F.col("share") * F.col("all_searches")).alias("expected_searches"))
