"""Reports that suggest changes, against reference SQL and by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from admart.plans import insights
from tests.compare import assert_same, duck

CASES = {name: (getattr(insights, name), getattr(insights, f"{name.upper()}_SQL")) for name in (
    "account_spend_alerts", "ad_copy_tests", "search_phrase_costs", "new_keyword_candidates", "competing_ad_groups", "search_term_exclusion_impact")}


@pytest.mark.parametrize("name", CASES)
def test_report_matches_reference_sql(spark, sf0001, odd, name):
    job, sql = CASES[name]
    for folder in (sf0001, odd):
        assert_same(job(spark, folder), duck(folder), sql)


def test_spend_alerts_fill_gaps(spark):
    day = lambda n: dt.date(2026, 1, 1) + dt.timedelta(n)
    # Account 1 spends 1 a day, then 1.000001; account 2 has gaps, then one usual and one high day.
    rows = [(1, day(n), Decimal(1)) for n in range(14)] + [(1, day(14), Decimal("1.000001"))]
    rows += [(2, day(0), Decimal(14)), (2, day(14), Decimal("14.5")), (2, day(40), Decimal("0.01"))]
    found = insights.spend_alerts(spark.createDataFrame(rows, "account_id long, business_date date, cost decimal(24,6)"))
    assert sorted((r.account_id, r.business_date, float(r.usual_cost), float(r.excess_cost)) for r in found.collect()) == [
        (1, day(14), 1.0, 0.000001), (2, day(14), 1.0, 13.5), (2, day(40), 0.0, 0.01)]


def test_phrases_count_once_in_a_term(spark):
    totals = spark.createDataFrame([(1, "red red shoes", 3), (1, "shoes", 4), (1, "", 9), (2, "shoes", 5)], "account_id long, term string, clicks long") \
        .selectExpr("*", "CAST(clicks AS decimal(24,6)) AS cost", "CAST(NULL AS decimal(28,2)) AS conversions")
    assert {(r.account_id, r.phrase, r.words, r.terms, r.clicks) for r in insights.phrase_costs(totals).collect()} == {
        (1, "red", 1, 1, 3), (1, "shoes", 1, 2, 7), (1, "red red", 2, 1, 3), (1, "red shoes", 2, 1, 3), (2, "shoes", 1, 1, 5)}
