"""Business reports over the facts and the newest raw rows.

Reports over a fact take its rows as a DataFrame; the jobs read the fact as
rebuilt from all history (the backfill), computed in the same plan.  KPIs of
a roll-up are recomputed from summed measures, never averaged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from admart import schemas as S
from admart.functions import sqltext as sq
from admart.functions.kpis import kpi_columns, ratio
from admart.functions.money import micros_to_units
from admart.functions.text import normalize_term
from admart.functions.time import FLOOR
from admart.operators.incremental import latest_rows
from admart.plans import lookups
from admart.plans.performance import (AD_KEY, performance_staging_sql,
                                     spend_rows)
from admart.plans.refresh import BACKFILL_RUN
from admart.plans.search import (DSA_DEFAULT, search_staging,
                                 search_staging_sql, term_rows)
from admart.sources.tables import RawReports

COST = S.MONEY
SUMMED = S.SUMMED_MEASURE


def performance_rows(raw: RawReports, run_ts=BACKFILL_RUN) -> DataFrame:
    """Ids, budgets and measures of the performance fact as rebuilt from all
    history at ``run_ts``."""
    return spend_rows(raw, FLOOR, run_ts)


def search_rows(raw: RawReports, run_ts=BACKFILL_RUN) -> DataFrame:
    """The search-term fact as rebuilt from all history at ``run_ts``."""
    return search_staging(raw, FLOOR, run_ts, run_ts)


def search_terms(raw: RawReports, run_ts=BACKFILL_RUN, exclusions: bool = False) -> DataFrame:
    """Ids, search terms and measures of the search-term fact as rebuilt from
    all history at ``run_ts``; with ``exclusions``, also which terms are excluded."""
    return term_rows(raw, FLOOR, run_ts, run_ts, exclusions)


def _sum_cost(column: str = "cost"):
    return F.sum(column).cast(COST)


def _sum_measure(column: str):
    return F.sum(column).cast(SUMMED)


# -- performance fact ---------------------------------------------------------

def account_daily_spend_report(fact: DataFrame) -> DataFrame:
    """Daily spend, traffic and return per account."""
    sums = fact.groupBy("account_id", "business_date").agg(
        F.min("account_name").alias("account_name"),
        _sum_cost().alias("cost"), F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"),
        _sum_measure("conversions").alias("conversions"),
        _sum_measure("total_conv_value").alias("total_conv_value"))
    return sums.select(
        "*", ratio(F.col("clicks") * 100, F.col("impressions")).alias("ctr"),
        (ratio(F.col("total_conv_value"), F.col("cost")) - 1).cast(COST).alias("roi"))


def account_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_daily_spend_report(performance_rows(RawReports(spark, data_dir)))


def campaign_daily_kpis_report(fact: DataFrame) -> DataFrame:
    """The fact rolled up to campaign, day and device, KPIs from the sums."""
    sums = fact.groupBy("campaign_id", "business_date", "device").agg(
        _sum_cost().alias("cost"), F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"), F.sum("views").alias("views"),
        _sum_measure("conversions").alias("conversions"),
        _sum_measure("total_conv_value").alias("total_conv_value"))
    return sums.select("*", *kpi_columns(
        F.col("cost"), F.col("clicks"), F.col("impressions"), F.col("views"),
        F.col("conversions"), F.col("total_conv_value")))


def campaign_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_daily_kpis_report(performance_rows(RawReports(spark, data_dir)))


def device_spend_share_report(fact: DataFrame) -> DataFrame:
    """Each device's share of its account's spend over the whole period."""
    per_device = fact.groupBy("account_id", "device").agg(_sum_cost().alias("cost"))
    total = F.sum("cost").over(Window.partitionBy("account_id"))
    return per_device.select("account_id", "device", "cost",
                             ratio(F.col("cost"), total).alias("share"))


def device_spend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_spend_share_report(performance_rows(RawReports(spark, data_dir)))


def budget_utilization_report(fact: DataFrame) -> DataFrame:
    """Each campaign's daily spend against its daily budget."""
    daily = fact.groupBy("campaign_id", "business_date").agg(
        _sum_cost().alias("spend"), F.max("budget").alias("daily_budget"))
    utilization = ratio(F.col("spend"), F.col("daily_budget"))
    return daily.select("campaign_id", "business_date", "spend", "daily_budget",
                        utilization.alias("utilization"),
                        (utilization > 1).alias("over_budget"))


def budget_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_utilization_report(performance_rows(RawReports(spark, data_dir)))


def top_campaigns_by_roi_report(fact: DataFrame, top: int = 3) -> DataFrame:
    """Each account's ``top`` campaigns by return on spend over the period
    (campaigns with spend only; ties go to the smaller campaign id)."""
    totals = (fact.groupBy("account_id", "campaign_id")
              .agg(_sum_cost().alias("cost"),
                   _sum_measure("total_conv_value").alias("value"))
              .where(F.col("cost") > 0)
              .withColumn("roi", (ratio(F.col("value"), F.col("cost")) - 1).cast(COST)))
    rank = F.row_number().over(Window.partitionBy("account_id")
                               .orderBy(F.col("roi").desc(), "campaign_id"))
    return (totals.withColumn("rank", rank).where(F.col("rank") <= top)
            .select("account_id", F.col("rank").cast("int"), "campaign_id",
                    "cost", "roi"))


def top_campaigns_by_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_campaigns_by_roi_report(performance_rows(RawReports(spark, data_dir)))


def campaign_budget_pacing_report(fact: DataFrame) -> DataFrame:
    """Month-to-date spend of each campaign projected to the month's end and
    compared with its budget.

    Per campaign and calendar month: ``spend`` so far, ``last_day`` with
    spend data, ``daily_budget`` (the greatest budget on that last day),
    ``projected_spend`` = spend / day-of-month of ``last_day`` x days in
    the month, and ``pacing`` = projected spend / (daily budget x days in
    the month); ratios are rounded half up to 6 decimals and NULL unless
    the divisor is above zero.  Pacing above 1 means the campaign is on
    course to overspend its budget.
    """
    month = F.trunc("business_date", "month")
    daily = fact.groupBy("campaign_id", "business_date").agg(
        _sum_cost().alias("spend"), F.max("budget").alias("budget"))
    monthly = daily.groupBy("campaign_id", month.alias("month")).agg(
        F.sum("spend").cast(COST).alias("spend"),
        F.max("business_date").alias("last_day"),
        F.max_by("budget", "business_date").alias("daily_budget"))
    days = F.dayofmonth(F.last_day("month"))
    projected = ratio(F.col("spend") * days, F.dayofmonth("last_day"))
    return (monthly.withColumn("projected_spend", projected)
            .withColumn("pacing", ratio(F.col("projected_spend"),
                                        F.col("daily_budget") * days))
            .select("campaign_id", "month", "spend", "last_day", "daily_budget",
                    "projected_spend", "pacing"))


def campaign_budget_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_budget_pacing_report(performance_rows(RawReports(spark, data_dir)))


# -- search-term fact ---------------------------------------------------------

def search_term_totals_report(fact: DataFrame) -> DataFrame:
    """Traffic and return per account and normalised search term.

    Rows are first summed per exact term in Spark, so the Python
    normalisation runs once per distinct (account, term), not per row.
    """
    exact = (fact.where(F.col("search_term").isNotNull())
             .groupBy("account_id", "search_term")
             .agg(F.sum("clicks").alias("clicks"),
                  F.sum("impressions").alias("impressions"),
                  _sum_cost().alias("cost"),
                  _sum_measure("conversions").alias("conversions")))
    return (exact.withColumn("term", normalize_term(F.col("search_term")))
            .groupBy("account_id", "term")
            .agg(F.sum("clicks").alias("clicks"),
                 F.sum("impressions").alias("impressions"),
                 _sum_cost().alias("cost"),
                 _sum_measure("conversions").alias("conversions"),
                 F.count(F.lit(1)).alias("variants")))


def search_term_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_term_totals_report(search_terms(RawReports(spark, data_dir)))


def dsa_search_terms_report(fact: DataFrame) -> DataFrame:
    """Search terms served without a keyword (dynamic targeting), per
    campaign."""
    return (fact.where(F.col("keyword_name") == DSA_DEFAULT)
            .groupBy("account_id", "campaign_id")
            .agg(F.countDistinct("search_term").alias("terms"),
                 F.count(F.lit(1)).alias("rows"),
                 F.sum("clicks").alias("clicks"), _sum_cost().alias("cost"),
                 _sum_measure("conversions").alias("conversions")))


def dsa_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return dsa_search_terms_report(search_rows(RawReports(spark, data_dir)))


def negative_keyword_candidates_report(fact: DataFrame, min_clicks: int = 5) -> DataFrame:
    """Exact search terms per ad group with at least ``min_clicks`` clicks,
    no conversions and no exclusion yet: candidates for negative keywords."""
    excluded = F.col("added_or_excluded").isin("Excluded", "Both")
    groups = fact.groupBy("ad_group_id", "search_term").agg(
        F.sum("clicks").alias("clicks"), _sum_cost().alias("cost"),
        F.sum(F.coalesce("conversions", F.lit(0))).alias("_conversions"),
        F.max(F.when(excluded, 1).otherwise(0)).alias("_excluded"))
    return (groups.where((F.col("clicks") >= min_clicks)
                         & (F.col("_conversions") == 0)
                         & (F.col("_excluded") == 0))
            .select("ad_group_id", "search_term", "clicks", "cost"))


def negative_keyword_candidates(spark: SparkSession, data_dir: str,
                                min_clicks: int = 5) -> DataFrame:
    return negative_keyword_candidates_report(
        search_terms(RawReports(spark, data_dir), exclusions=True), min_clicks)


# -- newest raw rows ----------------------------------------------------------

def keyword_quality_scores_report(keywords: DataFrame) -> DataFrame:
    """Impression-weighted quality score per account (negatives left out)."""
    scored = F.col("qualityscore").isNotNull()
    rows = keywords.where(~F.col("isnegative"))
    sums = rows.groupBy("customerid").agg(
        F.countDistinct(F.when(scored, F.col("keywordid"))).alias("keywords"),
        F.sum(F.when(scored, F.col("qualityscore") * F.col("impressions"))).alias("_weighted"),
        F.sum(F.when(scored, F.col("impressions"))).alias("_impressions"),
        F.count(F.when(~scored, 1)).alias("unscored_rows"))
    return sums.select(F.col("customerid").alias("account_id"), "keywords",
                       ratio(F.col("_weighted"), F.col("_impressions"))
                       .alias("avg_quality_score"), "unscored_rows")


def keyword_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawReports(spark, data_dir)
    return keyword_quality_scores_report(lookups.keyword_rows(raw))


def newest_load_sums(ad: DataFrame, *extra) -> DataFrame:
    """Per (adid, day, device): the newest load's cost, conversions and
    ``extra`` aggregates, summed over that load's rows.

    Rows are first combined per key and load (map-side), then the newest
    load is kept with a per-key limit, so no key is gathered whole."""
    per_load = ad.groupBy(*AD_KEY, S.LOAD_TS).agg(
        F.min("customerid").alias("customerid"), F.sum("cost").alias("cost"),
        F.sum("conversions").alias("conversions"), *extra)
    return latest_rows(per_load, AD_KEY)


def search_vs_ad_spend_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily spend per account in the ad report versus the search-term
    report, newest loads only; a side without rows counts 0."""
    raw = RawReports(spark, data_dir)
    ad = (newest_load_sums(raw.ad)
          .groupBy("customerid", "day").agg(F.sum("cost").alias("ad_micros")))
    search = (lookups.search_term_rows(raw, used=["customerid", "cost"])
              .groupBy("customerid", "day").agg(F.sum("cost").alias("search_micros")))
    both = ad.join(search, ["customerid", "day"], "full")
    ad_cost = micros_to_units(F.coalesce("ad_micros", F.lit(0)))
    search_cost = micros_to_units(F.coalesce("search_micros", F.lit(0)))
    return both.select(F.col("customerid").alias("account_id"),
                       F.col("day").alias("business_date"),
                       ad_cost.alias("ad_cost"), search_cost.alias("search_cost"),
                       (ad_cost - search_cost).cast(COST).alias("gap"))


LABELS_TYPE = "array<string>"


def spend_by_label_report(ad: DataFrame) -> DataFrame:
    """Spend and conversions attributed to each label of an ad.

    Per (adid, day, device) the newest load's rows are summed and its labels
    (a JSON array of strings) are the smallest non-null text among them; each
    distinct label receives the key's full cost and conversions.
    """
    keys = newest_load_sums(ad, F.min("labels").alias("labels"))
    parsed = F.array_distinct(F.from_json("labels", LABELS_TYPE))
    exploded = (keys.select("*", F.explode(parsed).alias("label"))
                .where(F.col("label").isNotNull()))
    return exploded.groupBy(F.col("customerid").alias("account_id"), "label").agg(
        F.countDistinct("adid").alias("ads"),
        micros_to_units(F.sum("cost")).alias("cost"),
        _sum_measure("conversions").alias("conversions"))


def spend_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend_by_label_report(RawReports(spark, data_dir).ad)



# -- reference SQL (DuckDB dialect) over the raw tables ------------------------

_FACT = performance_staging_sql(FLOOR, BACKFILL_RUN, BACKFILL_RUN)
_SEARCH_FACT = search_staging_sql(FLOOR, BACKFILL_RUN, BACKFILL_RUN)

ACCOUNT_DAILY_SPEND_SQL = f"""
WITH a AS (
  SELECT account_id, business_date, min(account_name) AS account_name,
         CAST(sum(cost) AS DECIMAL(24,6)) AS cost, sum(clicks) AS clicks,
         sum(impressions) AS impressions,
         CAST(sum(conversions) AS DECIMAL(28,2)) AS conversions,
         CAST(sum(total_conv_value) AS DECIMAL(28,2)) AS total_conv_value
  FROM ({_FACT}) GROUP BY account_id, business_date)
SELECT *, {sq.ratio("clicks * 100", "impressions")} AS ctr,
       CAST({sq.ratio("total_conv_value", "cost")} - 1 AS DECIMAL(24,6)) AS roi
FROM a
"""

CAMPAIGN_DAILY_KPIS_SQL = f"""
WITH a AS (
  SELECT campaign_id, business_date, device,
         CAST(sum(cost) AS DECIMAL(24,6)) AS cost, sum(clicks) AS clicks,
         sum(impressions) AS impressions, sum(views) AS views,
         CAST(sum(conversions) AS DECIMAL(28,2)) AS conversions,
         CAST(sum(total_conv_value) AS DECIMAL(28,2)) AS total_conv_value
  FROM ({_FACT}) GROUP BY campaign_id, business_date, device)
SELECT *, {sq.select_list(sq.kpi_exprs("cost", "clicks", "impressions", "views",
                                       "conversions", "total_conv_value"),
                          S.KPI_COLUMNS)}
FROM a
"""

DEVICE_SPEND_SHARE_SQL = f"""
WITH a AS (SELECT account_id, device, CAST(sum(cost) AS DECIMAL(24,6)) AS cost
           FROM ({_FACT}) GROUP BY account_id, device),
     t AS (SELECT *, sum(cost) OVER (PARTITION BY account_id) AS total FROM a)
SELECT account_id, device, cost, {sq.ratio("cost", "total")} AS share FROM t
"""

BUDGET_UTILIZATION_SQL = f"""
WITH a AS (SELECT campaign_id, business_date,
                  CAST(sum(cost) AS DECIMAL(24,6)) AS spend,
                  max(budget) AS daily_budget
           FROM ({_FACT}) GROUP BY campaign_id, business_date)
SELECT *, {sq.ratio("spend", "daily_budget")} AS utilization,
       {sq.ratio("spend", "daily_budget")} > 1 AS over_budget
FROM a
"""

TOP_CAMPAIGNS_BY_ROI_SQL = f"""
WITH a AS (SELECT account_id, campaign_id, CAST(sum(cost) AS DECIMAL(24,6)) AS cost,
                  CAST(sum(total_conv_value) AS DECIMAL(28,2)) AS value
           FROM ({_FACT}) GROUP BY account_id, campaign_id HAVING sum(cost) > 0),
     r AS (SELECT *, CAST({sq.ratio("value", "cost")} - 1 AS DECIMAL(24,6)) AS roi FROM a),
     k AS (SELECT *, row_number() OVER (PARTITION BY account_id
                                        ORDER BY roi DESC, campaign_id) AS rank
           FROM r)
SELECT account_id, CAST(rank AS INTEGER) AS rank, campaign_id, cost, roi
FROM k WHERE rank <= 3
"""

SEARCH_TERM_TOTALS_SQL = f"""
SELECT account_id, {sq.normalized_term("search_term")} AS term,
       sum(clicks) AS clicks, sum(impressions) AS impressions,
       CAST(sum(cost) AS DECIMAL(24,6)) AS cost,
       CAST(sum(conversions) AS DECIMAL(28,2)) AS conversions,
       count(DISTINCT search_term) AS variants
FROM ({_SEARCH_FACT}) WHERE search_term IS NOT NULL
GROUP BY account_id, term
"""

DSA_SEARCH_TERMS_SQL = f"""
SELECT account_id, campaign_id, count(DISTINCT search_term) AS terms,
       count(*) AS rows, sum(clicks) AS clicks,
       CAST(sum(cost) AS DECIMAL(24,6)) AS cost,
       CAST(sum(conversions) AS DECIMAL(28,2)) AS conversions
FROM ({_SEARCH_FACT}) WHERE keyword_name = 'DSA Campaign'
GROUP BY account_id, campaign_id
"""

NEGATIVE_KEYWORD_CANDIDATES_SQL = f"""
SELECT ad_group_id, search_term, sum(clicks) AS clicks,
       CAST(sum(cost) AS DECIMAL(24,6)) AS cost
FROM ({_SEARCH_FACT})
GROUP BY ad_group_id, search_term
HAVING sum(clicks) >= 5 AND sum(coalesce(conversions, 0)) = 0
   AND count(*) FILTER (WHERE added_or_excluded IN ('Excluded', 'Both')) = 0
"""

KEYWORD_QUALITY_SCORES_SQL = f"""
WITH a AS (
  SELECT customerid AS account_id,
         count(DISTINCT keywordid) FILTER (WHERE qualityscore IS NOT NULL) AS keywords,
         sum(qualityscore * impressions) FILTER (WHERE qualityscore IS NOT NULL) AS w,
         sum(impressions) FILTER (WHERE qualityscore IS NOT NULL) AS i,
         count(*) FILTER (WHERE qualityscore IS NULL) AS unscored_rows
  FROM ({lookups.KEYWORD_ROWS_SQL}) WHERE NOT isnegative GROUP BY customerid)
SELECT account_id, keywords, {sq.ratio("w", "i")} AS avg_quality_score, unscored_rows
FROM a
"""

_NEWEST_AD_ROWS = f"""
SELECT * FROM (SELECT *, max(create_timestamp) OVER (PARTITION BY adid, day, device)
                         AS newest_ FROM {S.AD}) WHERE create_timestamp = newest_
"""

SEARCH_VS_AD_SPEND_GAP_SQL = f"""
WITH a AS (SELECT customerid, day, sum(cost) AS ad_micros FROM ({_NEWEST_AD_ROWS})
           GROUP BY customerid, day),
     s AS (SELECT customerid, day, sum(cost) AS search_micros
           FROM ({lookups.SEARCH_TERM_ROWS_SQL}) GROUP BY customerid, day),
     j AS (SELECT coalesce(a.customerid, s.customerid) AS account_id,
                  coalesce(a.day, s.day) AS business_date,
                  {sq.units("coalesce(ad_micros, 0)")} AS ad_cost,
                  {sq.units("coalesce(search_micros, 0)")} AS search_cost
           FROM a FULL JOIN s ON a.customerid = s.customerid AND a.day = s.day)
SELECT *, CAST(ad_cost - search_cost AS DECIMAL(24,6)) AS gap FROM j
"""

SPEND_BY_LABEL_SQL = f"""
WITH k AS (SELECT adid, day, device, min(customerid) AS customerid,
                  sum(cost) AS cost, sum(conversions) AS conversions,
                  min(labels) AS labels
           FROM ({_NEWEST_AD_ROWS}) GROUP BY adid, day, device),
     l AS (SELECT *, unnest(list_distinct(
                   CASE WHEN json_valid(labels) AND json_type(labels) = 'ARRAY'
                        THEN from_json(labels, '["VARCHAR"]') END)) AS label
           FROM k)
SELECT customerid AS account_id, label, count(DISTINCT adid) AS ads,
       {sq.units("sum(cost)")} AS cost,
       CAST(sum(conversions) AS DECIMAL(28,2)) AS conversions
FROM l WHERE label IS NOT NULL GROUP BY customerid, label
"""

CAMPAIGN_BUDGET_PACING_SQL = f"""
WITH d AS (SELECT campaign_id, business_date, CAST(sum(cost) AS DECIMAL(24,6)) AS spend,
                  max(budget) AS budget
           FROM ({_FACT}) GROUP BY campaign_id, business_date),
     m AS (SELECT campaign_id, date_trunc('month', business_date) AS month,
                  CAST(sum(spend) AS DECIMAL(24,6)) AS spend,
                  max(business_date) AS last_day,
                  arg_max_null(budget, business_date) AS daily_budget
           FROM d GROUP BY campaign_id, month),
     p AS (SELECT *, day(last_day(month)) AS days_, day(last_day) AS elapsed_ FROM m),
     q AS (SELECT *, {sq.ratio("spend * days_", "elapsed_")} AS projected_spend FROM p)
SELECT campaign_id, CAST(month AS DATE) AS month, spend, last_day, daily_budget,
       projected_spend, {sq.ratio("projected_spend", "daily_budget * days_")} AS pacing
FROM q
"""
