"""The daily batch builds every layer, and a second run over unchanged input changes nothing."""

from rentwise import jobs
from rentwise.plans import quality
from rentwise.plans.daily import warehouse_prefix
from rentwise.plans.warehouse import Warehouse
from tests.conftest import scale_dir


def test_quality_report_keeps_of_searches_only_what_is_read(spark, monkeypatch):
    seen = {}
    monkeypatch.setattr(quality, "quality_report", lambda tables, as_of: seen.update(tables))
    jobs.quality_report(spark, scale_dir("odd"))
    assert seen["stage_searches"].columns == quality.CHECKED_SEARCH_COLUMNS
    assert "price_shown_amt" not in seen["valid_searches"].columns and seen["valid_searches"].count()


def test_checks_of_a_staged_table_rank_its_versions_once(spark):
    table = "stage_sessions"
    checks = [c for c in quality.DECLARED_CHECKS if c.table == table]
    report = quality.quality_report({table: Warehouse(spark, scale_dir("odd")).stage_sessions}, checks)
    assert {r.check_type: r.nr_failures for r in report.collect()} == {"not_null": 0, "unique": 0}
    assert "ReusedExchange" in report._jdf.queryExecution().executedPlan().toString()
