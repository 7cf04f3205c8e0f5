"""Jobs exposing the building blocks of the facts one at a time: load windows,
newest rows per key, newest loads, lookups, bids, templates, budgets, KPIs.

Each takes the session and the raw-table folder; parameters default to a run
at 2026-04-02 noon over all history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart import schemas as S
from admart.functions import sqltext as sq
from admart.functions.kpis import kpi_columns
from admart.functions.money import guarded_micros, micros_to_units
from admart.functions.time import FLOOR
from admart.operators.incremental import (deciding, latest_rows, load_window,
                                          loaded_by, newest_load)
from admart.plans import performance as perf
from admart.plans import search as srch
from admart.sources.tables import RawReports

FINISH = dt.datetime(2026, 4, 2, 12)


def _latest_full(df: DataFrame, key: list[str], columns: list[str],
                 start, finish, used: Sequence[str] | None = None) -> DataFrame:
    """Newest row per key among rows loaded in [start, finish], all columns;
    ties go to the smallest row by ``columns`` in order (nulls first), then
    by the remaining columns.  Only ``used`` columns are settled among ties, if
    they are given, so that the columns after them need not be read."""
    first = [c for c in columns if c not in key and c != S.LOAD_TS]
    rest = [c for c in df.columns if c not in key and c != S.LOAD_TS and c not in first]
    return latest_rows(load_window(df, start, finish), key, deciding(first + rest, used))


def _latest_job(df: DataFrame, key: list[str], columns: list[str],
                start, finish) -> DataFrame:
    """:func:`_latest_full` projected to ``columns``."""
    return _latest_full(df, key, columns, start, finish, columns).select(*columns)


CAMPAIGN_ROW = ["campaignid", "day", "device", "customerid", S.LOAD_TS,
                "campaignstate", "budgetid", "budget", "trackingtemplate"]
ADGROUP_ROW = ["adgroupid", "day", "device", "customerid", "campaignid",
               S.LOAD_TS, "adgroupstate", "defaultmaxcpc", "trackingtemplate"]
AD_ROW = ["adid", "day", "device", S.LOAD_TS, "adgroupid", "customerid",
          "campaignid", "adnetworktype", "adstate", "trackingtemplate"]
KEYWORD_ROW = ["adgroupid", "keywordid", "day", "device", "customerid",
               S.LOAD_TS, "keyword", "matchtype", "qualityscore", "isnegative"]
SEARCH_TERM_ROW = ["adgroupid", "adid", "keywordid", "searchterm", "day",
                   "device", "matchtype", S.LOAD_TS, "cost", "clicks",
                   "impressions", "conversions", "customerid"]


def latest_campaign_rows(spark: SparkSession, data_dir: str, start=FLOOR,
                         finish=FINISH) -> DataFrame:
    """Newest campaign row per (campaignid, day, device)."""
    return _latest_job(RawReports(spark, data_dir).campaign,
                       perf.CAMPAIGN_KEY, CAMPAIGN_ROW, start, finish)


def latest_adgroup_rows(spark: SparkSession, data_dir: str, start=FLOOR,
                        finish=FINISH) -> DataFrame:
    """Newest ad group row per (adgroupid, day, device)."""
    return _latest_job(RawReports(spark, data_dir).adgroup,
                       perf.ADGROUP_KEY, ADGROUP_ROW, start, finish)


def latest_ad_rows(spark: SparkSession, data_dir: str, start=FLOOR,
                   finish=FINISH) -> DataFrame:
    """Newest ad row per (adid, day, device), one row even when the ad ran in
    two ad groups or networks of one load."""
    return _latest_job(RawReports(spark, data_dir).ad, perf.AD_KEY, AD_ROW,
                       start, finish)


def latest_keyword_rows(spark: SparkSession, data_dir: str, start=FLOOR,
                        finish=FINISH) -> DataFrame:
    """Newest keyword row per (adgroupid, keywordid, day, device)."""
    return keyword_rows(RawReports(spark, data_dir), start, finish, KEYWORD_ROW).select(*KEYWORD_ROW)


def keyword_rows(raw: RawReports, start=FLOOR, finish=FINISH,
                 used: Sequence[str] | None = None) -> DataFrame:
    """Newest keyword rows, as :func:`latest_keyword_rows`: all columns, or
    those ``used`` beside the key (the others must then not be read)."""
    return _latest_full(raw.keywords, srch.KEYWORD_KEY, KEYWORD_ROW, start, finish, used)


def latest_search_term_rows(spark: SparkSession, data_dir: str, start=FLOOR,
                            finish=FINISH) -> DataFrame:
    """Newest search row per exact search-term key (same-key rows of one load
    are not summed: the smallest by measures is kept)."""
    return search_term_rows(RawReports(spark, data_dir), start, finish,
                            SEARCH_TERM_ROW).select(*SEARCH_TERM_ROW)


def search_term_rows(raw: RawReports, start=FLOOR, finish=FINISH,
                     used: Sequence[str] | None = None) -> DataFrame:
    """Newest search-term rows, as :func:`latest_search_term_rows`: all columns,
    or those ``used`` beside the key (the others must then not be read)."""
    return _latest_full(raw.search, srch.SEARCH_TERM_KEY, SEARCH_TERM_ROW,
                        start, finish, used)


def latest_budget_rows(spark: SparkSession, data_dir: str,
                       run_ts=FINISH) -> DataFrame:
    """Newest budget row per budgetid loaded by ``run_ts`` (any business
    day); ``amount_units`` in currency units, the total budget in micros."""
    budget = loaded_by(RawReports(spark, data_dir).budget, run_ts)
    kept = latest_rows(budget, ["budgetid"],
                       ["amount", "budgetname", "customerid",
                        "totalbudgetamount"])
    return kept.select("budgetid", "customerid", S.LOAD_TS, "budgetname",
                       "amount", micros_to_units(F.col("amount")).alias("amount_units"),
                       "totalbudgetamount")


def newest_load_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the ad group report's single newest load."""
    return newest_load(RawReports(spark, data_dir).adgroup).select(
        "day", "customerid", "campaignid", "adgroupid", "device",
        "adgrouptype", S.LOAD_TS)


def incremental_load_window(spark: SparkSession, data_dir: str,
                            start=dt.datetime(2026, 2, 10, 12),
                            finish=dt.datetime(2026, 2, 20, 12)) -> DataFrame:
    """Ad rows loaded in [start, finish], both ends included."""
    return load_window(RawReports(spark, data_dir).ad, start, finish).select(
        "day", "customerid", "adgroupid", "adid", "device", "adnetworktype",
        "cost", "clicks", "conversions", S.LOAD_TS)


def ad_batch_metric_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums of each ad's measures per load, day and device."""
    sums = perf.batch_metric_sums(RawReports(spark, data_dir).ad)
    return sums.select(S.LOAD_TS, "adid", "day", "device", *perf.MEASURES)


def adgroup_type_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ad group types of the newest ad group load."""
    return srch.adgroup_type_lookup(RawReports(spark, data_dir).adgroup)


def ad_attribute_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ad attribute combinations of the newest ad load."""
    return srch.ad_attribute_lookup(RawReports(spark, data_dir).ad)


def bid_micros_to_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad group bids held as micros text, converted to currency units."""
    adgroup = RawReports(spark, data_dir).adgroup
    return adgroup.select(
        "adgroupid", "day", "device", S.LOAD_TS, "defaultmaxcpc",
        guarded_micros(F.col("defaultmaxcpc")).alias("max_cpc_bid"),
        guarded_micros(F.col("maxcpm")).alias("max_cpm_bid"),
        guarded_micros(F.col("maxcpv")).alias("max_cpv_bid"))


def effective_tracking_template(spark: SparkSession, data_dir: str,
                                start=FLOOR, finish=FINISH) -> DataFrame:
    """Each staged ad's tracking template and the level that set it: the ad,
    else its ad group, else its campaign ('none' when no level sets one; an
    empty string is a value and stops the fallback)."""
    joined = perf.kept_hierarchy(RawReports(spark, data_dir), start, finish,
                                 ["trackingtemplate"])
    ad_t, group_t, camp_t = (F.col("a.trackingtemplate"),
                             F.col("g.trackingtemplate"),
                             F.col("c.trackingtemplate"))
    level = (F.when(ad_t.isNotNull(), "ad").when(group_t.isNotNull(), "ad_group")
             .when(camp_t.isNotNull(), "campaign").otherwise("none"))
    return joined.select(F.col("a.adid").alias("ad_id"),
                         F.col("a.day").alias("business_date"),
                         F.col("a.device").alias("device"),
                         F.coalesce(ad_t, group_t, camp_t).alias("tracking_template"),
                         level.alias("level"))


def newest_batch_sums(ad: DataFrame) -> DataFrame:
    """Per (adid, day, device), the measure sums of its newest load."""
    sums = perf.batch_metric_sums(ad)
    return latest_rows(sums, perf.AD_KEY)


def ad_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost and the eight KPIs per ad, day and device from the newest load's
    summed measures."""
    m = newest_batch_sums(RawReports(spark, data_dir).ad)
    cost = micros_to_units(F.col("cost"))
    return m.select(
        F.col("adid").alias("ad_id"), F.col("day").alias("business_date"),
        "device", cost.alias("cost"), "clicks", "impressions", "views",
        "conversions", F.col("totalconvvalue").alias("total_conv_value"),
        *kpi_columns(cost, F.col("clicks"), F.col("impressions"),
                     F.col("views"), F.col("conversions"),
                     F.col("totalconvvalue")))


def campaign_budget_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campaign's budget as last reported, or NULLs and
    ``has_budget = false`` when its budget never appeared in a report."""
    raw = RawReports(spark, data_dir)
    campaigns = latest_rows(raw.campaign.select("campaignid", "day", "budgetid",
                                                S.LOAD_TS),
                            ["campaignid"],
                            [F.col("day").desc(), "budgetid"]).alias("c")
    budgets = latest_rows(raw.budget, ["budgetid"],
                          ["amount", "budgetname", "totalbudgetamount"]).alias("b")
    joined = campaigns.join(budgets, F.col("c.budgetid") == F.col("b.budgetid"),
                            "left")
    return joined.select(
        F.col("c.campaignid").alias("campaign_id"),
        F.col("c.budgetid").alias("budget_id"),
        F.col("b.budgetname").alias("budget_name"),
        micros_to_units(F.col("b.amount")).alias("amount_units"),
        F.col("b.totalbudgetamount").alias("total_budget"),
        F.col("b.budgetid").isNotNull().alias("has_budget"))


def keyword_search_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each newest search-term row with its newest keyword row, keyword
    fields defaulting to 'DSA Campaign' for terms served without one."""
    raw = RawReports(spark, data_dir)
    keywords = keyword_rows(raw)
    search = search_term_rows(raw)
    joined = srch.keyword_search_join(keywords, search)
    k, s = (lambda n: F.col(f"k.{n}")), (lambda n: F.col(f"s.{n}"))
    dsa = F.lit(srch.DSA_DEFAULT)
    return joined.select(
        F.coalesce(k("adgroupid"), s("adgroupid")).alias("ad_group_id"),
        s("adid").alias("ad_id"),
        F.coalesce(k("keywordid"), s("keywordid")).alias("keyword_id"),
        s("searchterm").alias("search_term"),
        F.coalesce(k("day"), s("day")).alias("business_date"),
        s("device").alias("device"),
        s("matchtype").alias("search_term_match_type"),
        F.coalesce(k("keyword"), dsa).alias("keyword_name"),
        F.coalesce(k("keywordstate"), dsa).alias("keyword_status"),
        F.coalesce(k("matchtype"), dsa).alias("keyword_match_type"),
        F.coalesce(k("bidstrategyname"), dsa).alias("bidding_strategy_name"),
        k("qualityscore").alias("quality_score"),
        k("keywordid").isNotNull().alias("has_keyword"))


# -- reference SQL (DuckDB dialect) over the raw tables ------------------------

def _others(table: str, skip) -> list[str]:
    return [c for c in S.SCHEMAS[table].names if c not in set(skip) | {S.LOAD_TS}]


def _latest_sql(table: str, key: list[str], columns: list[str],
                start=FLOOR, finish=FINISH) -> str:
    first = [c for c in columns if c not in key and c != S.LOAD_TS]
    window = f"create_timestamp BETWEEN {sq.ts(start)} AND {sq.ts(finish)}"
    return sq.newest(table, key, first + _others(table, key + first), window,
                     ", ".join(columns))


LATEST_CAMPAIGN_ROWS_SQL = _latest_sql(S.CAMPAIGN, perf.CAMPAIGN_KEY, CAMPAIGN_ROW)
LATEST_ADGROUP_ROWS_SQL = _latest_sql(S.ADGROUP, perf.ADGROUP_KEY, ADGROUP_ROW)
LATEST_AD_ROWS_SQL = _latest_sql(S.AD, perf.AD_KEY, AD_ROW)
LATEST_KEYWORD_ROWS_SQL = _latest_sql(S.KEYWORDS, srch.KEYWORD_KEY, KEYWORD_ROW)
LATEST_SEARCH_TERM_ROWS_SQL = _latest_sql(S.SEARCH, srch.SEARCH_TERM_KEY,
                                          SEARCH_TERM_ROW)

LATEST_BUDGET_ROWS_SQL = f"""
SELECT budgetid, customerid, create_timestamp, budgetname, amount,
       {sq.units("amount")} AS amount_units, totalbudgetamount
FROM ({sq.newest(S.BUDGET, ["budgetid"],
                 ["amount", "budgetname", "customerid", "totalbudgetamount"],
                 f"create_timestamp <= {sq.ts(FINISH)}")})
"""

NEWEST_LOAD_ROWS_SQL = f"""
SELECT day, customerid, campaignid, adgroupid, device, adgrouptype, create_timestamp
FROM {S.ADGROUP}
WHERE create_timestamp = (SELECT max(create_timestamp) FROM {S.ADGROUP})
"""

INCREMENTAL_LOAD_WINDOW_SQL = f"""
SELECT day, customerid, adgroupid, adid, device, adnetworktype, cost, clicks,
       conversions, create_timestamp
FROM {S.AD}
WHERE create_timestamp BETWEEN TIMESTAMP '2026-02-10 12:00:00'
                           AND TIMESTAMP '2026-02-20 12:00:00'
"""

AD_BATCH_METRIC_SUMS_SQL = f"""
SELECT create_timestamp, adid, day, device, sum(cost) AS cost,
       sum(clicks) AS clicks, sum(impressions) AS impressions,
       sum(views) AS views, sum(conversions) AS conversions,
       sum(totalconvvalue) AS totalconvvalue
FROM {S.AD}
GROUP BY create_timestamp, adid, day, device
"""

ADGROUP_TYPE_LOOKUP_SQL = f"""
SELECT DISTINCT customerid, campaignid, adgroupid, adgrouptype
FROM {S.ADGROUP}
WHERE create_timestamp = (SELECT max(create_timestamp) FROM {S.ADGROUP})
"""

AD_ATTRIBUTE_LOOKUP_SQL = f"""
SELECT DISTINCT customerid, campaignid, adgroupid, adid, adtype, adstate,
       approvalstatus, autoappliedadsuggestion, businessname
FROM {S.AD}
WHERE create_timestamp = (SELECT max(create_timestamp) FROM {S.AD})
"""

BID_MICROS_TO_UNITS_SQL = f"""
SELECT adgroupid, day, device, create_timestamp, defaultmaxcpc,
       {sq.guarded_units("defaultmaxcpc")} AS max_cpc_bid,
       {sq.guarded_units("maxcpm")} AS max_cpm_bid,
       {sq.guarded_units("maxcpv")} AS max_cpv_bid
FROM {S.ADGROUP}
"""

_NEWEST_SUMS = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY adid, day, device
                               ORDER BY create_timestamp DESC) AS rn_
  FROM ({AD_BATCH_METRIC_SUMS_SQL})) WHERE rn_ = 1
"""

AD_DAILY_KPIS_SQL = f"""
SELECT adid AS ad_id, day AS business_date, device,
       {sq.units("cost")} AS cost, clicks, impressions, views, conversions,
       totalconvvalue AS total_conv_value,
       {sq.select_list(sq.kpi_exprs(sq.units("cost"), "clicks", "impressions",
                                    "views", "conversions", "totalconvvalue"),
                       S.KPI_COLUMNS)}
FROM ({_NEWEST_SUMS})
"""

CAMPAIGN_BUDGET_LOOKUP_SQL = f"""
WITH c AS (SELECT campaignid, budgetid FROM (
             SELECT *, row_number() OVER (PARTITION BY campaignid ORDER BY
               create_timestamp DESC, day DESC, budgetid ASC NULLS FIRST) AS rn_
             FROM {S.CAMPAIGN}) WHERE rn_ = 1),
     b AS ({sq.newest(S.BUDGET, ["budgetid"],
                      ["amount", "budgetname", "totalbudgetamount"])})
SELECT c.campaignid AS campaign_id, c.budgetid AS budget_id,
       b.budgetname AS budget_name, {sq.units("b.amount")} AS amount_units,
       b.totalbudgetamount AS total_budget, b.budgetid IS NOT NULL AS has_budget
FROM c LEFT JOIN b ON c.budgetid = b.budgetid
"""

EFFECTIVE_TRACKING_TEMPLATE_SQL = perf.performance_staging_sql(
    FLOOR, FINISH, FINISH,
    ["ad_id", "business_date", "device", "tracking_template", "level"])

# Newest keyword and search-term rows with all their columns.
KEYWORD_ROWS_SQL = _latest_sql(S.KEYWORDS, srch.KEYWORD_KEY, KEYWORD_ROW).replace(
    ", ".join(KEYWORD_ROW), "* EXCLUDE (rn_)", 1)
SEARCH_TERM_ROWS_SQL = _latest_sql(S.SEARCH, srch.SEARCH_TERM_KEY,
                                   SEARCH_TERM_ROW).replace(
    ", ".join(SEARCH_TERM_ROW), "* EXCLUDE (rn_)", 1)

KEYWORD_SEARCH_MATCH_SQL = f"""
WITH k AS ({KEYWORD_ROWS_SQL}),
     s AS ({LATEST_SEARCH_TERM_ROWS_SQL})
SELECT coalesce(k.adgroupid, s.adgroupid) AS ad_group_id, s.adid AS ad_id,
       coalesce(k.keywordid, s.keywordid) AS keyword_id,
       s.searchterm AS search_term, coalesce(k.day, s.day) AS business_date,
       s.device, s.matchtype AS search_term_match_type,
       coalesce(k.keyword, 'DSA Campaign') AS keyword_name,
       coalesce(k.keywordstate, 'DSA Campaign') AS keyword_status,
       coalesce(k.matchtype, 'DSA Campaign') AS keyword_match_type,
       coalesce(k.bidstrategyname, 'DSA Campaign') AS bidding_strategy_name,
       k.qualityscore AS quality_score, k.keywordid IS NOT NULL AS has_keyword
FROM k RIGHT JOIN s ON k.customerid = s.customerid AND k.adgroupid = s.adgroupid
      AND k.keywordid = s.keywordid AND k.day = s.day AND k.device = s.device
"""
