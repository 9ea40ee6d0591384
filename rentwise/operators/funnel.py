"""Segment funnels: stage measures per segment, then guarded ratios between them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from rentwise.functions import safe_div


def funnel(
    df: DataFrame,
    dims: Sequence[Column | str],
    measures: Mapping[str, Column],
    ratios: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Group by ``dims`` (NULL keys form their own group), compute ``measures`` (name to aggregate
    expression), then each ratio ``name -> (numerator, denominator)`` over the measures, NULL when
    the denominator is zero or NULL. Aggregation is partial before the shuffle."""
    grouped = df.groupBy(*dims).agg(*[expr.alias(name) for name, expr in measures.items()])
    return grouped.select("*", *[safe_div(num, den).alias(name) for name, (num, den) in ratios.items()])
