"""Reports that suggest what to change: overspending accounts, winning ads, and
search terms to exclude, add or keep apart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from admart import schemas as S
from admart.functions import sqltext as sq
from admart.functions.kpis import ratio
from admart.functions.money import micros_to_units
from admart.functions.text import normalize_term
from admart.operators.incremental import latest_rows, loaded_by
from admart.plans import reports
from admart.plans.performance import performance_staging_sql
from admart.plans.refresh import BACKFILL_RUN
from admart.plans.search import SEARCH_TERM_KEY, search_staging_sql
from admart.functions.time import FLOOR, to_datetime
from admart.sources.tables import RawReports

DAYS_BEFORE = 14


def spend_alerts(daily: DataFrame) -> DataFrame:
    """Days on which an account spends more than the mean plus three standard
    deviations of the 14 calendar days before; days without a row cost nothing.

    Compared exactly: with s and q the sums of cost and squared cost over n days,
    cost > s/n + 3 sqrt(n q - s s)/n, in whole micros, without roots or quotients."""
    micros = (F.coalesce("cost", F.lit(0)) * 1_000_000).cast("decimal(18,0)")
    day = F.datediff("business_date", F.lit(dt.date(1970, 1, 1)))
    account = Window.partitionBy("account_id")
    before = account.orderBy("day").rangeBetween(-DAYS_BEFORE, -1)
    sums = (daily.select("account_id", "business_date", F.coalesce("cost", F.lit(0)).alias("cost"), micros.alias("c"), day.alias("day"))
            .select("*", F.coalesce(F.sum("c").over(before), F.lit(0)).alias("s"), F.coalesce(F.sum(F.col("c") * F.col("c")).over(before), F.lit(0)).alias("q"),
                    F.min("day").over(account).alias("first_day")))
    above = DAYS_BEFORE * F.col("c") - F.col("s")
    alert = (above > 0) & (above * above > 9 * (DAYS_BEFORE * F.col("q") - F.col("s") * F.col("s")))
    usual = F.col("s") * F.lit(0.000001).cast("decimal(6,6)")
    return (sums.where((F.col("day") >= F.col("first_day") + DAYS_BEFORE) & alert)
            .select("account_id", "business_date", F.col("cost").cast(S.MONEY).alias("cost"), ratio(usual, F.lit(DAYS_BEFORE)).alias("usual_cost"),
                    ratio(F.col("cost") * DAYS_BEFORE - usual, F.lit(DAYS_BEFORE)).alias("excess_cost")))


def account_spend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend_alerts(reports.account_daily_spend(spark, data_dir))


def compare_ads(fact: DataFrame) -> DataFrame:
    """Each ad's click-through rate against that of its ad group's other ads, with
    a two-proportion z test; ads and ad groups without a comparison are left out."""
    group = Window.partitionBy("account_id", "ad_group_id")
    ads = (fact.groupBy("account_id", "ad_group_id", "ad_id").agg(F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions"))
           .where("impressions > 0")
           .select("*", (F.sum("clicks").over(group) - F.col("clicks")).alias("other_clicks"), (F.sum("impressions").over(group) - F.col("impressions")).alias("others"))
           .where("others > 0"))
    rate = lambda clicks, shown: F.col(clicks).cast("double") / F.col(shown)
    p = (F.col("clicks") + F.col("other_clicks")).cast("double") / (F.col("impressions") + F.col("others"))
    spread = F.sqrt(p * (1 - p) * (1 / F.col("impressions") + 1 / F.col("others")))
    z = F.when((p > 0) & (p < 1), (rate("clicks", "impressions") - rate("other_clicks", "others")) / spread)
    return ads.withColumn("z", z).select(
        "account_id", "ad_group_id", "ad_id", "clicks", "impressions", ratio(F.col("clicks") * 100, F.col("impressions")).alias("ctr"),
        ratio(F.col("other_clicks") * 100, F.col("others")).alias("rest_ctr"), "z",
        F.when(F.col("z") >= 1.96, "better").when(F.col("z") <= -1.96, "worse").otherwise("open").alias("verdict"))


def ad_copy_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_ads(reports.performance_rows(RawReports(spark, data_dir)))


def phrase_costs(totals: DataFrame) -> DataFrame:
    """Cost and return of the words and neighbouring word pairs inside search terms.
    A phrase gets a term's whole figures once, however often the term has it."""
    words = totals.where("term <> ''").withColumn("words", F.split("term", " "))
    pairs = F.expr("zip_with(slice(words, 1, size(words) - 1), slice(words, 2, size(words)), (a, b) -> concat(a, ' ', b))")
    phrases = words.withColumn("phrase", F.explode(F.array_distinct(F.concat("words", pairs))))
    return phrases.groupBy("account_id", "phrase").agg(
        F.max(F.size(F.split("phrase", " "))).alias("words"), F.count("*").alias("terms"), F.sum("clicks").alias("clicks"),
        F.sum("cost").cast(S.MONEY).alias("cost"), F.sum("conversions").cast(S.SUMMED_MEASURE).alias("conversions"))


def search_phrase_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return phrase_costs(reports.search_term_totals(spark, data_dir))


def missing_keywords(totals: DataFrame, keywords: DataFrame) -> DataFrame:
    """Search terms with conversions that are no keyword of their account yet.
    The keywords grow with the accounts, so they are not broadcast."""
    known = keywords.where("NOT isnegative AND keyword IS NOT NULL").select(F.col("customerid").alias("account_id"), "keyword").distinct()
    known = known.select("account_id", normalize_term(F.col("keyword")).alias("term")).distinct()
    return (totals.where("conversions > 0").join(known.hint("merge"), ["account_id", "term"], "left_anti")
            .select("account_id", "term", "clicks", "impressions", "cost", "conversions", ratio(F.col("cost"), F.col("conversions")).alias("cost_per_conversion")))


def new_keyword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_keywords(reports.search_term_totals(spark, data_dir), RawReports(spark, data_dir).keywords)


def competing_groups(fact: DataFrame) -> DataFrame:
    """Search terms that several ad groups of an account pay clicks for."""
    sums = lambda rows, term: rows.groupBy("account_id", term, "ad_group_id").agg(
        F.sum("clicks").alias("clicks"), F.sum("cost").cast(S.MONEY).alias("cost"), F.sum("conversions").cast(S.SUMMED_MEASURE).alias("conversions"))
    # Summed by exact term first, so that each distinct one is normalised once.
    exact = sums(fact.where("search_term IS NOT NULL"), "search_term").withColumn("term", normalize_term(F.col("search_term")))
    term = Window.partitionBy("account_id", "term")
    return (sums(exact, "term").where("clicks > 0")
            .select("*", F.count("*").over(term).alias("ad_groups"), F.sum("cost").over(term).alias("total")).where("ad_groups > 1")
            .select("account_id", "term", "ad_group_id", "ad_groups", "clicks", "cost", "conversions", ratio(F.col("cost") * 100, F.col("total")).alias("cost_share")))


def competing_ad_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return competing_groups(reports.search_terms(RawReports(spark, data_dir)))


IMPACT_TIE = ["cost", "clicks", "impressions", "conversions", "totalconvvalue", "addedexcluded"]
DECISION = dt.datetime(2026, 3, 2, 12)


def exclusion_impact(search: DataFrame, decision_ts=DECISION, as_of=BACKFILL_RUN) -> DataFrame:
    """What excluding the negative keyword candidates of ``decision_ts`` would have
    saved and lost since, as known at ``as_of``.  ``late_conversions`` came in for
    days before the decision and speak against it."""
    rows = search.select(*SEARCH_TERM_KEY, *IMPACT_TIE, S.LOAD_TS)
    seen = lambda by: latest_rows(loaded_by(rows, by), SEARCH_TERM_KEY, IMPACT_TIE)
    candidates = (seen(decision_ts).groupBy("adgroupid", "searchterm")
                  .agg(F.sum("clicks").alias("clicks"), F.sum("cost").alias("cost"), F.sum(F.coalesce("conversions", F.lit(0))).alias("conversions"),
                       F.max(F.coalesce(F.col("addedexcluded").isin("Excluded", "Both"), F.lit(False))).alias("excluded"))
                  .where("clicks >= 5 AND conversions = 0 AND NOT excluded")
                  .select(F.col("adgroupid").alias("ad_group_id"), F.col("searchterm").alias("search_term"), F.col("cost").alias("before")))
    later = F.col("day") >= F.lit(to_datetime(decision_ts).date())
    total = lambda column, days: F.coalesce(F.sum(F.when(days, F.col(column))), F.lit(0))
    since = seen(as_of).groupBy("adgroupid", "searchterm").agg(
        total("cost", later).alias("saved"), total("clicks", later).alias("lost_clicks"), total("conversions", later).alias("lost_conversions"),
        total("totalconvvalue", later).alias("lost_conv_value"), total("conversions", ~later).alias("late_conversions"))
    same = F.col("ad_group_id").eqNullSafe(F.col("adgroupid")) & F.col("search_term").eqNullSafe(F.col("searchterm"))
    return candidates.join(since, same, "left").select(
        "ad_group_id", "search_term", micros_to_units(F.coalesce("before", F.lit(0))).alias("cost_before"), micros_to_units(F.col("saved")).alias("saved_cost"),
        "lost_clicks", *(F.col(c).cast(S.SUMMED_MEASURE).alias(c) for c in ("lost_conversions", "lost_conv_value", "late_conversions")))


def search_term_exclusion_impact(spark: SparkSession, data_dir: str, decision_ts=DECISION) -> DataFrame:
    return exclusion_impact(RawReports(spark, data_dir).search, decision_ts)


# -- reference SQL (DuckDB dialect) over the raw tables ------------------------

_FACT = performance_staging_sql(FLOOR, BACKFILL_RUN, BACKFILL_RUN)
_SEARCH_FACT = search_staging_sql(FLOOR, BACKFILL_RUN, BACKFILL_RUN)

ACCOUNT_SPEND_ALERTS_SQL = f"""
WITH d AS (SELECT account_id, business_date, cost FROM ({reports.ACCOUNT_DAILY_SPEND_SQL})),
f AS (SELECT account_id, min(business_date) AS first_ FROM d GROUP BY account_id),
p AS (SELECT a.account_id, a.business_date, a.cost, coalesce(sum(b.cost), 0) AS s,
             CAST(a.cost * 1000000 AS HUGEINT) AS c_, CAST(coalesce(sum(b.cost), 0) * 1000000 AS HUGEINT) AS s_,
             coalesce(sum(CAST(b.cost * 1000000 AS HUGEINT) * CAST(b.cost * 1000000 AS HUGEINT)), 0) AS q_
      FROM d a JOIN f USING (account_id) LEFT JOIN d b ON a.account_id = b.account_id
        AND b.business_date BETWEEN a.business_date - 14 AND a.business_date - 1
      WHERE a.business_date >= first_ + 14 GROUP BY a.account_id, a.business_date, a.cost)
SELECT account_id, business_date, cost, {sq.ratio("s", "14")} AS usual_cost, {sq.ratio("14 * cost - s", "14")} AS excess_cost
FROM p WHERE 14 * c_ > s_ AND (14 * c_ - s_) * (14 * c_ - s_) > 9 * (14 * q_ - s_ * s_)
"""

AD_COPY_TESTS_SQL = f"""
WITH a AS (SELECT account_id, ad_group_id, ad_id, sum(clicks) AS clicks, sum(impressions) AS impressions
           FROM ({_FACT}) GROUP BY ALL HAVING sum(impressions) > 0),
g AS (SELECT *, sum(clicks) OVER w - clicks AS c2, sum(impressions) OVER w - impressions AS n2,
             sum(clicks) OVER w / CAST(sum(impressions) OVER w AS DOUBLE) AS p
      FROM a WINDOW w AS (PARTITION BY account_id, ad_group_id)),
z AS (SELECT *, CASE WHEN p > 0 AND p < 1 THEN (clicks / impressions - c2 / n2) / sqrt(p * (1 - p) * (1 / impressions + 1 / n2)) END AS z FROM g WHERE n2 > 0)
SELECT account_id, ad_group_id, ad_id, clicks, impressions, {sq.ratio("clicks * 100", "impressions")} AS ctr, {sq.ratio("c2 * 100", "n2")} AS rest_ctr, z,
       CASE WHEN z >= 1.96 THEN 'better' WHEN z <= -1.96 THEN 'worse' ELSE 'open' END AS verdict
FROM z
"""

SEARCH_PHRASE_COSTS_SQL = f"""
WITH t AS (SELECT *, string_split(term, ' ') AS w FROM ({reports.SEARCH_TERM_TOTALS_SQL}) WHERE term <> ''),
p AS (SELECT *, unnest(list_distinct(list_concat(w, list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])))) AS phrase FROM t)
SELECT account_id, phrase, len(string_split(phrase, ' ')) AS words, count(*) AS terms, sum(clicks) AS clicks,
       CAST(sum(cost) AS DECIMAL(24,6)) AS cost, CAST(sum(conversions) AS DECIMAL(28,2)) AS conversions
FROM p GROUP BY account_id, phrase
"""

NEW_KEYWORD_CANDIDATES_SQL = f"""
SELECT account_id, term, clicks, impressions, cost, conversions, {sq.ratio("cost", "conversions")} AS cost_per_conversion
FROM ({reports.SEARCH_TERM_TOTALS_SQL}) t
WHERE conversions > 0 AND NOT EXISTS (
  SELECT 1 FROM {S.KEYWORDS} k WHERE k.customerid = t.account_id AND NOT isnegative AND {sq.normalized_term("keyword")} = t.term)
"""

COMPETING_AD_GROUPS_SQL = f"""
WITH a AS (SELECT account_id, {sq.normalized_term("search_term")} AS term, ad_group_id, sum(clicks) AS clicks,
                  CAST(sum(cost) AS DECIMAL(24,6)) AS cost, CAST(sum(conversions) AS DECIMAL(28,2)) AS conversions
           FROM ({_SEARCH_FACT}) WHERE search_term IS NOT NULL GROUP BY ALL HAVING sum(clicks) > 0),
g AS (SELECT *, count(*) OVER w AS ad_groups, sum(cost) OVER w AS total FROM a WINDOW w AS (PARTITION BY account_id, term))
SELECT account_id, term, ad_group_id, ad_groups, clicks, cost, conversions, {sq.ratio("cost * 100", "total")} AS cost_share
FROM g WHERE ad_groups > 1
"""


def _seen_sql(by) -> str:
    return sq.newest(S.SEARCH, SEARCH_TERM_KEY, IMPACT_TIE, f"create_timestamp <= {sq.ts(by)}")


SEARCH_TERM_EXCLUSION_IMPACT_SQL = f"""
WITH c AS (SELECT adgroupid, searchterm, sum(cost) AS before FROM ({_seen_sql(DECISION)}) GROUP BY ALL
           HAVING sum(clicks) >= 5 AND sum(coalesce(conversions, 0)) = 0 AND count(*) FILTER (WHERE addedexcluded IN ('Excluded', 'Both')) = 0),
s AS (SELECT *, day >= DATE '{DECISION:%Y-%m-%d}' AS later FROM ({_seen_sql(BACKFILL_RUN)}))
SELECT c.adgroupid AS ad_group_id, c.searchterm AS search_term, {sq.units("coalesce(any_value(before), 0)")} AS cost_before,
       {sq.units("coalesce(sum(cost) FILTER (WHERE later), 0)")} AS saved_cost, coalesce(sum(clicks) FILTER (WHERE later), 0) AS lost_clicks,
       CAST(coalesce(sum(conversions) FILTER (WHERE later), 0) AS DECIMAL(28,2)) AS lost_conversions,
       CAST(coalesce(sum(totalconvvalue) FILTER (WHERE later), 0) AS DECIMAL(28,2)) AS lost_conv_value,
       CAST(coalesce(sum(conversions) FILTER (WHERE NOT later), 0) AS DECIMAL(28,2)) AS late_conversions
FROM c LEFT JOIN s ON c.adgroupid IS NOT DISTINCT FROM s.adgroupid AND c.searchterm IS NOT DISTINCT FROM s.searchterm
GROUP BY c.adgroupid, c.searchterm
"""
