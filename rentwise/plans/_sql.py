"""Helpers to assemble the DuckDB reference queries that tests compare the jobs with."""

from __future__ import annotations


def with_ctes(*ctes: tuple[str, str], select: str) -> str:
    """``WITH name AS (body), ... select``, keeping each named step once, in first-seen order."""
    seen: dict[str, str] = {}
    for name, body in ctes:
        seen.setdefault(name, body)
    parts = ",\n".join(f"{name} AS (\n{body}\n)" for name, body in seen.items())
    return f"WITH {parts}\n{select}"


def title_case_sql(expr: str) -> str:
    """DuckDB form of the title case: upper-case the first character of each run of letters and
    digits, lower-case the rest."""
    runs = f"regexp_extract_all({expr}, '([\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}]+)', 1)"
    return (
        f"CASE WHEN {expr} IS NULL THEN NULL ELSE array_to_string(list_transform({runs}, "
        f"lambda r: upper(substring(r, 1, 1)) || lower(substring(r, 2))), '') END"
    )
