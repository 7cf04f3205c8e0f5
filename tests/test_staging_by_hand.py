"""Both stagings on a few rows, made up for the test, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from admart import schemas as S
from admart.functions.time import FLOOR
from admart.plans.performance import performance_staging
from admart.plans.search import search_staging
from admart.sources.tables import RawReports

FIRST, SECOND, LATER = (dt.datetime(2026, 3, day, 10) for day in (2, 3, 4))
IDS = {"day": "2026-03-01", "device": "Desktop", "customerid": 1, "campaignid": 10, "adgroupid": 20}
MEASURES = ["cost", "clicks", "impressions", "views", "conversions", "totalconvvalue"]
KPIS = ["avg_cpc", "avg_cpm", "avg_cpv", "ctr", "cpa", "conversion_rate", "roi", "aov"]


def put(spark, root, table, rows):
    """Write rows given as (load time, {column: value}); other columns are null."""
    schema = S.SCHEMAS[table]
    rows = [{**IDS, **values, S.LOAD_TS: loaded} for loaded, values in rows]
    text = [tuple(None if row.get(name) is None else str(row[name]) for name in schema.names) for row in rows]
    frame = spark.createDataFrame(text, ", ".join(f"`{name}` string" for name in schema.names))
    frame.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]).write.parquet(f"{root}/{table}.parquet")


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("raw"))
    measures = lambda *values: dict(zip(MEASURES, values))
    put(spark, root, S.CAMPAIGN, [
        (FIRST, {"budgetid": 5, "budget": "1500000"}), (SECOND, {"budgetid": 5, "budget": " --"}),
        (FIRST, {"campaignid": 11}), (SECOND, {"campaignid": 12, "budgetid": 6, "trackingtemplate": "of campaign"})])
    put(spark, root, S.ADGROUP, [
        (FIRST, {"adgrouptype": "Standard"}), (SECOND, {"adgrouptype": "Standard"}),
        (SECOND, {"campaignid": 11, "adgroupid": 21}), (SECOND, {"campaignid": 12, "adgroupid": 22})])
    put(spark, root, S.AD, [
        (FIRST, {"adid": 30, **measures(3000000, 6, 120, 4, 1, 12)}), (FIRST, {"adid": 30, **measures(2000000, 4, 80, 0, 1, 8)}),
        (SECOND, {"adid": 30, "adstate": "enabled", **measures(8000000, 12, 250, 4, 5, 60)}),
        # Its campaign is loaded only before it.
        (SECOND, {"adid": 31, "campaignid": 11, "adgroupid": 21, **measures(1, 1, 1, 1, 1, 1)}),
        (SECOND, {"adid": 32, "campaignid": 12, "adgroupid": 22, **measures(1000000, 0, 0, None, 0, 5)})])
    put(spark, root, S.BUDGET, [(FIRST, {"budgetid": 5, "totalbudgetamount": 7000000}), (LATER, {"budgetid": 5, "totalbudgetamount": 9000000})])
    put(spark, root, S.KEYWORDS, [(SECOND, {"keywordid": 40, "keyword": "red shoes", "bidstrategytype": "cpc", "maxcpc": "auto: 500000"})])
    search = {"adid": 30, "keywordid": 40, "searchterm": "shoes", "matchtype": "exact"}
    put(spark, root, S.SEARCH, [
        (SECOND, {**search, "cost": 2000000, "clicks": 4, "impressions": 10}), (SECOND, {**search, "cost": 2000000, "clicks": 3, "impressions": 10}),
        (SECOND, {**search, "keywordid": 41, "adid": 99, "cost": 1000000, "clicks": 0})])
    return RawReports(spark, root)


def test_performance_follows_the_newest_load(raw):
    numbers = lambda row, names: [None if row[name] is None else Decimal(row[name]).normalize() for name in names]
    exact = lambda *values: [None if value is None else Decimal(value).normalize() for value in values]
    before = {row.ad_id: row for row in performance_staging(raw, FLOOR, FIRST, FIRST).collect()}
    assert list(before) == [30]
    assert numbers(before[30], ["cost", "clicks", "conversions", "budget"]) == exact("5", "10", "2", "1.5")
    assert numbers(before[30], KPIS) == exact("0.5", "25", "1.25", "5", "0.025", "1", "3", "10")
    assert int(before[30].total_budget) == 7000000

    after = {row.ad_id: row for row in performance_staging(raw, SECOND, SECOND, LATER).collect()}
    assert sorted(after) == [30, 32]
    assert numbers(after[30], ["cost", "clicks", "conversions", "budget"]) == exact("8", "12", "5", None)
    assert numbers(after[30], KPIS) == exact("0.666667", "32", "2", "4.8", "0.032", "2", "6.5", "12")
    # The budget is the newest by the run's time, also if loaded after the window.
    assert int(after[30].total_budget) == 9000000 and after[32].total_budget is None
    assert numbers(after[32], KPIS) == exact(None, None, None, None, None, None, "4", None)
    assert after[32].tracking_template == "of campaign"


def test_search_terms_with_and_without_a_keyword(raw):
    rows = {row.keyword_id: row for row in search_staging(raw, FLOOR, SECOND, SECOND).collect()}
    assert sorted(rows) == [40, 41]
    matched, dynamic = rows[40], rows[41]
    # Of two rows for one search term in one load, the smaller measures stay.
    assert (matched.clicks, matched.cost, matched.ad_id, matched.ad_status) == (3, 2, 30, "enabled")
    assert (matched.keyword_name, matched.bidding_strategy_type, matched.ad_group_type) == ("red shoes", "cpc", "Standard")
    assert matched.bidding_strategy_name == "DSA Campaign" and matched.max_cpc_bid is None
    for name in ["keyword_name", "keyword_status", "approval_status", "criterion_serving_status", "keyword_match_type",
                 "bidding_strategy_name", "bidding_strategy_type", "keywords_lablels_id", "keywords_lablels"]:
        assert dynamic[name] == "DSA Campaign"
    assert dynamic.ad_id is None and dynamic.avg_cpc is None and dynamic.search_term == "shoes"
