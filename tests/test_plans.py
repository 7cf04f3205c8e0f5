"""Physical plans of the fact stagings: pushed filters, early limits, no
Cartesian products and no Python evaluation."""

from __future__ import annotations

import datetime as dt

import pytest

from admart.functions.time import FLOOR
from admart.plans import  forecasts, insights, lookups, reports
from admart.plans.performance import performance_staging, spend_rows
from admart.plans.refresh import PERFORMANCE, SEARCH
from admart.plans.reports import account_daily_spend
from admart.plans.search import search_staging
from admart.sources.tables import RawReports

START, FINISH = dt.datetime(2026, 2, 20, 12), dt.datetime(2026, 3, 2, 12)
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython"]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def _simple_plan(df, capsys) -> list[str]:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.splitlines()


@pytest.mark.parametrize("build, windowed", [
    (performance_staging, 3),
    (search_staging, 2),
])
def test_staging_plan(spark, sf0001, capsys, build, windowed):
    plan = _plan(build(RawReports(spark, sf0001), START, FINISH, FINISH), capsys)
    for name in FORBIDDEN:
        assert name not in plan
    bounds = "GreaterThanOrEqual(create_timestamp,2026-02-20T12:00)"
    assert plan.count(bounds) >= windowed
    assert plan.count("WindowGroupLimit") >= 2 * windowed


def test_newest_load_lookup_pushes_an_equality(spark, sf0001, capsys):
    plan = _plan(search_staging(RawReports(spark, sf0001), START, FINISH, FINISH),
                 capsys)
    assert plan.count("EqualTo(create_timestamp,") == 2


def test_spend_reports_read_no_ad_texts(spark, sf0001, capsys):
    plan = _plan(account_daily_spend(spark, sf0001), capsys)
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and "budget_performance_report" not in plan
    for name in ["headline1", "description", "finalurl", "trackingtemplate", "labels"]:
        assert not any(f"{name}:" in line for line in schemas)


def test_negative_keyword_candidates_read_no_keyword_texts(spark, sf0001, capsys):
    plan = _plan(reports.negative_keyword_candidates(spark, sf0001), capsys)
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert any("addedexcluded:" in line for line in schemas)
    for name in ["keyword", "bidstrategyname", "qualityscore", "labels"]:
        assert not any(f"{name}:" in line for line in schemas)


def test_spend_rows_equal_the_staging(spark, odd):
    """Also among tied rows, of which the shorter tie-break keeps any."""
    raw = RawReports(spark, odd)
    spend = spend_rows(raw, FLOOR, FINISH)
    staged = performance_staging(raw, FLOOR, FINISH, FINISH).select(*spend.columns)
    assert spend.count() > 0
    assert spend.exceptAll(staged).isEmpty() and staged.exceptAll(spend).isEmpty()


@pytest.mark.parametrize("job", [
    insights.competing_ad_groups,
    insights.search_phrase_costs,
    reports.search_term_totals,
    insights.new_keyword_candidates,
    reports.negative_keyword_candidates,
])
def test_keywords_are_not_broadcast(spark, sf0001, capsys, job):
    """However small their compressed file looks."""
    joins = [line for line in _simple_plan(job(spark, sf0001), capsys) if "RightOuter" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


@pytest.mark.parametrize("job, joins", [(reports.search_term_totals, 3), (insights.new_keyword_candidates, 4),
                                        (insights.search_phrase_costs, 3)])
def test_search_term_reports_gather_nothing_on_the_driver(spark, sf0001, capsys, job, joins):
    plan = _simple_plan(job(spark, sf0001), capsys)
    assert not any("Broadcast" in line for line in plan)
    assert sum("SortMergeJoin" in line for line in plan) == joins


def test_hierarchy_is_not_broadcast(spark, sf0001, capsys):
    staging = performance_staging(RawReports(spark, sf0001), START, FINISH, FINISH)
    joins = [line for line in _simple_plan(staging, capsys) if "Join [" in line and "Inner" in line]
    assert len(joins) == 3 and all("SortMergeJoin" in line for line in joins)


@pytest.mark.parametrize("spec", [PERFORMANCE, SEARCH], ids=["performance", "search"])
def test_staging_is_counted_by_ids(spark, odd, capsys, spec):
    raw = RawReports(spark, odd)
    ids = spec.build_ids(raw, FLOOR, FINISH, FINISH)
    assert ids.count() == spec.build(raw, FLOOR, FINISH, FINISH).count() > 0
    plan = _plan(ids.groupBy().count(), capsys)
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and not any(f"{name}:" in line for line in schemas for name in ["labels", "account"])


@pytest.mark.parametrize("job", [
    lookups.latest_search_term_rows,
    forecasts.search_term_conversion_model,
])
def test_newest_search_terms_read_only_used_columns(spark, sf0001, capsys, job):
    plan = _plan(job(spark, sf0001), capsys)
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert any("searchterm:" in line for line in schemas)
    for name in ["account", "campaign", "adgroup", "totalconvvalue", "labels"]:
        assert not any(f"{name}:" in line for line in schemas)
