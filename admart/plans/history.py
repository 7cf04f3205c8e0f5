"""Histories of ads and campaigns across loads, as validity intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart import schemas as S
from admart.operators.history import validity_intervals
from admart.sources.tables import RawReports


def ad_status_history_report(ad: DataFrame) -> DataFrame:
    """Each ad's status over successive loads.  The status at a load is the
    smallest non-NULL ``adstate`` among the ad's rows of that load (any ad
    group); loads without one are skipped."""
    states = (ad.groupBy("adid", S.LOAD_TS).agg(F.min("adstate").alias("ad_status"))
              .where(F.col("ad_status").isNotNull()))
    return validity_intervals(states, "adid", S.LOAD_TS, ["ad_status"]).select(
        F.col("adid").alias("ad_id"), "ad_status", "valid_from", "valid_to")


def ad_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_status_history_report(RawReports(spark, data_dir).ad)


def campaign_change_history_report(campaign: DataFrame) -> DataFrame:
    """Changes of a campaign's status, bidding type and budget text.  The
    state at a load comes from the campaign's row of that load with the
    latest business day (then the smallest device)."""
    state = F.struct(F.col("campaignstate").alias("campaign_status"),
                     F.col("bidstrategytype").alias("bidding_strategy_type"),
                     F.col("budget"))
    order = F.struct(F.datediff(F.lit("9999-12-31").cast("date"), F.col("day")),
                     F.col("device"), state)
    states = (campaign.groupBy("campaignid", S.LOAD_TS)
              .agg(F.min_by(state, order).alias("s"))
              .select("campaignid", S.LOAD_TS, "s.*"))
    columns = ["campaign_status", "bidding_strategy_type", "budget"]
    return validity_intervals(states, "campaignid", S.LOAD_TS, columns).select(
        F.col("campaignid").alias("campaign_id"), *columns, "valid_from", "valid_to")


def campaign_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_change_history_report(RawReports(spark, data_dir).campaign)


# -- reference SQL (DuckDB dialect) over the raw tables ------------------------

AD_STATUS_HISTORY_SQL = f"""
WITH st AS (SELECT adid, create_timestamp, min(adstate) AS ad_status
            FROM {S.AD} GROUP BY adid, create_timestamp HAVING min(adstate) IS NOT NULL),
     ch AS (SELECT *, CASE WHEN lag(ad_status) OVER w IS NULL
                            OR lag(ad_status) OVER w <> ad_status THEN 1 ELSE 0 END AS new_
            FROM st WINDOW w AS (PARTITION BY adid ORDER BY create_timestamp)),
     rn AS (SELECT *, sum(new_) OVER (PARTITION BY adid ORDER BY create_timestamp) AS run_
            FROM ch),
     iv AS (SELECT adid, run_, ad_status, min(create_timestamp) AS valid_from
            FROM rn GROUP BY adid, run_, ad_status)
SELECT adid AS ad_id, ad_status, valid_from,
       lead(valid_from) OVER (PARTITION BY adid ORDER BY valid_from) AS valid_to
FROM iv
"""

CAMPAIGN_CHANGE_HISTORY_SQL = f"""
WITH st AS (SELECT campaignid, create_timestamp, campaignstate, bidstrategytype, budget
            FROM (SELECT *, row_number() OVER (
                    PARTITION BY campaignid, create_timestamp
                    ORDER BY day DESC, device, campaignstate NULLS FIRST,
                             bidstrategytype NULLS FIRST, budget NULLS FIRST) AS rn_
                  FROM {S.CAMPAIGN}) WHERE rn_ = 1),
     ch AS (SELECT *, CASE WHEN row_number() OVER w = 1
                            OR lag(campaignstate) OVER w IS DISTINCT FROM campaignstate
                            OR lag(bidstrategytype) OVER w IS DISTINCT FROM bidstrategytype
                            OR lag(budget) OVER w IS DISTINCT FROM budget
                       THEN 1 ELSE 0 END AS new_
            FROM st WINDOW w AS (PARTITION BY campaignid ORDER BY create_timestamp)),
     rn AS (SELECT *, sum(new_) OVER (PARTITION BY campaignid ORDER BY create_timestamp)
                      AS run_ FROM ch),
     iv AS (SELECT campaignid, run_, campaignstate, bidstrategytype, budget,
                   min(create_timestamp) AS valid_from
            FROM rn GROUP BY ALL)
SELECT campaignid AS campaign_id, campaignstate AS campaign_status,
       bidstrategytype AS bidding_strategy_type, budget, valid_from,
       lead(valid_from) OVER (PARTITION BY campaignid ORDER BY valid_from) AS valid_to
FROM iv
"""
