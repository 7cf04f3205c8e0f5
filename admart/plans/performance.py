"""Ad performance fact: one run's staging rows per ad, business day and device.

From the campaign, ad group and ad reports loaded in the run's window
``[start, finish]`` the job keeps, per key, the newest load's row:

* campaign per (campaignid, day, device),
* ad group per (adgroupid, day, device),
* ad per (adid, day, device) -- ties go to the smallest ad group, then the
  other columns ascending, so an ad id served from two ad groups in one load
  still yields one row.

Measures are the sums over *all* ad rows of the chosen key and load (other
networks, other ad groups and repeated extract rows included).  An ad row
needs a kept campaign row and a kept ad group row from the same window; if
either was not loaded in the window, the ad is not staged (see
:mod:`admart.plans.diagnostics` for a report of such ads).

The budget is the newest budget row loaded by the run time, whatever its
business day and regardless of the window start; ``total_budget`` stays in
micros while the campaign's ``budget`` text is converted to units.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart import schemas as S
from admart.functions import sqltext as sq
from admart.functions.kpis import kpi_columns
from admart.functions.money import guarded_micros, micros_to_units
from admart.functions.time import ts_lit
from admart.operators.incremental import (deciding, latest_rows, load_window,
                                          loaded_by, other_columns, same)
from admart.sources.tables import RawReports

MEASURES = ["cost", "clicks", "impressions", "views", "conversions",
            "totalconvvalue"]

AD_KEY = ["adid", "day", "device"]
CAMPAIGN_KEY = ["campaignid", "day", "device"]
ADGROUP_KEY = ["adgroupid", "day", "device"]


def latest_campaigns(campaign: DataFrame,
                     used: Sequence[str] | None = None) -> DataFrame:
    """Newest campaign row per (campaignid, day, device).  Here and below,
    only ``used`` columns are settled among ties, if they are given."""
    return latest_rows(campaign, CAMPAIGN_KEY, deciding(
        other_columns(campaign, CAMPAIGN_KEY, S.LOAD_TS), used))


def latest_adgroups(adgroup: DataFrame,
                    used: Sequence[str] | None = None) -> DataFrame:
    """Newest ad group row per (adgroupid, day, device)."""
    return latest_rows(adgroup, ADGROUP_KEY, deciding(
        other_columns(adgroup, ADGROUP_KEY, S.LOAD_TS), used))


def ad_tie_break(ad: DataFrame) -> list[str]:
    first = ["adgroupid", "customerid", "campaignid", "adnetworktype"]
    return first + other_columns(ad, AD_KEY, S.LOAD_TS, first)


def latest_ads(ad: DataFrame, used: Sequence[str] | None = None) -> DataFrame:
    """Newest ad row per (adid, day, device); ties: smallest ad group first."""
    return latest_rows(ad, AD_KEY, deciding(ad_tie_break(ad), used))


def latest_budgets(budget: DataFrame) -> DataFrame:
    """Newest budget row per budgetid over all history; ties: smallest amount,
    then budget name, then the other columns."""
    first = ["amount", "budgetname"]
    return latest_rows(budget, ["budgetid"],
                       first + other_columns(budget, "budgetid", S.LOAD_TS, first))


def batch_metric_sums(ad: DataFrame) -> DataFrame:
    """Sums of the measures per (create_timestamp, adid, day, device).

    A plain grouped sum: partial sums are computed before the shuffle, so
    repeated rows and other networks collapse map-side.
    """
    return (ad.groupBy(S.LOAD_TS, *AD_KEY)
            .agg(*[F.sum(m).alias(m) for m in MEASURES]))


def latest_ads_with_sums(ad: DataFrame,
                         used: Sequence[str] | None = None) -> DataFrame:
    """Newest ad row per (adid, day, device) with its load's measure sums
    (``sum_<measure>`` columns).

    Both halves shrink a key before it is shuffled: the newest row is a
    ``row_number() = 1`` window, limited per key in each map task, and the
    sums are a grouped aggregation combined map-side, of which the newest
    load's stays.  Both keep the newest load, so they join one row to one row
    on the key alone and stay where their windows put them; even an ad key
    holding a large share of all rows never gathers its rows in one task.
    """
    newest = latest_rows(batch_metric_sums(ad), AD_KEY).select(
        *AD_KEY, *[F.col(m).alias(f"sum_{m}") for m in MEASURES])
    return latest_ads(ad, used).join(newest.hint("merge"), AD_KEY)


def kept_hierarchy(raw: RawReports, start, finish,
                   used: Sequence[str] | None = None) -> DataFrame:
    """Kept ad rows (alias ``a``, with ``sum_*`` measures of their load)
    joined to their kept campaign (``c``) and ad group (``g``) rows.

    With ``used``, only these columns and the hierarchy's ids may be read from
    the result; the others are then not read from the raw tables either.

    Ad groups are joined to their campaigns first, so that the ad rows, which
    are the widest and the most, move once for both.  Rows are unique per their
    window key; the account and campaign are compared beside it
    (:func:`same`), so that the smaller side is not shuffled again.

    All three sides grow with the history, and Spark takes the size of a
    compressed file for that of its rows.  The joins therefore ask for a sorted
    merge: a broadcast would gather millions of rows on the driver.
    """
    if used is not None:
        used = ["customerid", "campaignid", "adgroupid", *used]
    ads = latest_ads_with_sums(load_window(raw.ad, start, finish), used).alias("a")
    campaigns = latest_campaigns(load_window(raw.campaign, start, finish), used).alias("c")
    adgroups = latest_adgroups(load_window(raw.adgroup, start, finish), used).alias("g")

    a, c, g = (alias_columns(n) for n in "acg")
    groups = adgroups.join(campaigns.hint("merge"), [
        *[g(k) == c(k) for k in CAMPAIGN_KEY], same(g("customerid"), c("customerid"))])
    return ads.join(groups.hint("merge"), [
        *[a(k) == g(k) for k in ADGROUP_KEY], same(a("customerid"), g("customerid")),
        same(a("campaignid"), g("campaignid"))])


def performance_joined(raw: RawReports, start, finish, run_ts) -> DataFrame:
    """The kept hierarchy with each campaign's newest budget row (``b``)."""
    budgets = latest_budgets(loaded_by(raw.budget, run_ts)).alias("b")
    return (kept_hierarchy(raw, start, finish)
            .join(budgets, F.col("c.budgetid") == F.col("b.budgetid"), "left"))


def alias_columns(alias: str):
    """Column accessor for one side of an aliased join."""
    return lambda name: F.col(f"{alias}.{name}")


def performance_staging(raw: RawReports, start, finish, run_ts) -> DataFrame:
    """The run's 78-column staging rows (see the module docstring)."""
    joined = performance_joined(raw, start, finish, run_ts)
    a, c, g, b = (alias_columns(n) for n in "acgb")

    def m(name: str):
        return a(f"sum_{name}")

    run = ts_lit(run_ts)
    cost = micros_to_units(m("cost"))
    columns = [
        run.alias("create_timestamp"),
        a("day").alias("business_date"),
        a("customerid").alias("account_id"),
        c("account").alias("account_name"),
        c("currency").alias("currency"),
        a("campaignid").alias("campaign_id"),
        c("campaign").alias("campaign_name"),
        c("campaignstate").alias("campaign_status"),
        c("advertisingchannel").alias("campaign_type"),
        c("bidstrategyid").alias("bidding_strategy_id"),
        c("bidstrategyname").alias("bidding_strategy_name"),
        c("bidstrategytype").alias("bidding_strategy_type"),
        c("labelids").alias("labels_id_campaign"),
        c("labels").alias("labels_campaign"),
        guarded_micros(c("budget")).alias("budget"),
        b("totalbudgetamount").alias("total_budget"),
        b("budgetname").alias("budget_name"),
        a("adgroupid").alias("ad_group_id"),
        g("adgroup").alias("ad_group_name"),
        g("adgroupstate").alias("ad_group_status"),
        g("adgrouptype").alias("ad_group_type"),
        g("labelids").alias("labels_id_ad_group"),
        g("labels").alias("labels_ad_group"),
        guarded_micros(g("defaultmaxcpc")).alias("max_cpc_bid"),
        guarded_micros(g("maxcpm")).alias("max_cpm_bid"),
        guarded_micros(g("maxcpv")).alias("max_cpv_bid"),
        a("adid").alias("ad_id"),
        a("adtype").alias("ad_type"),
        a("adstate").alias("ad_status"),
        a("approvalstatus").alias("ad_approval_status"),
        a("autoappliedadsuggestion").alias("is_automated_ad"),
        a("businessname").alias("ad_business_name"),
        a("devicepreference").alias("device_preference"),
        a("finalurl").alias("final_url"),
        a("mobilefinalurl").alias("mobile_final_url"),
        a("displayurl").alias("ad_display_url"),
        a("ad").alias("headline"),
        a("headline1").alias("headline_part_1"),
        a("headline2").alias("headline_part_2"),
        a("description").alias("description"),
        a("descriptionline1").alias("description_part_1"),
        a("descriptionline2").alias("description_part_2"),
        a("longheadline").alias("long_headline"),
        a("promotiontextresponsive").alias("promotion_text"),
        a("priceprefixresponsive").alias("price_prefix"),
        a("imageidresponsive").alias("image_id"),
        a("squareimageidresponsive").alias("square_image_id"),
        a("logosmultiassetresponsivedisplay").alias("logo_id"),
        a("landscapelogoidresponsive").alias("landscape_logo_id"),
        a("calltoactiontextresponsive").alias("call_to_action_text"),
        F.coalesce(a("trackingtemplate"), g("trackingtemplate"),
                   c("trackingtemplate")).alias("tracking_template"),
        a("customparameter").alias("custom_parameter"),
        a("path1").alias("path_1"),
        a("path2").alias("path_2"),
        a("callonlyadphonenumber").alias("phone_number"),
        a("shortheadline").alias("short_headline"),
        a("gmailadmarketingimageheadline").alias("image_headline"),
        a("gmailadmarketingimagedescription").alias("image_description"),
        a("labelids").alias("labels_ad_id"),
        a("labels").alias("labels_ad"),
        a("device").alias("device"),
        cost.alias("cost"),
        m("clicks").alias("clicks"),
        m("impressions").alias("impressions"),
        m("views").alias("views"),
        m("conversions").alias("conversions"),
        m("totalconvvalue").alias("total_conv_value"),
        *kpi_columns(cost, m("clicks"), m("impressions"), m("views"),
                     m("conversions"), m("totalconvvalue")),
        F.lit(0).alias("atg_conversions"),
        F.lit(0).alias("atg_order_val"),
        run.alias("snapshot_timestamp"),
    ]
    out = joined.select(*columns)
    assert out.columns == S.PERFORMANCE_COLUMNS
    return out


def spend_rows(raw: RawReports, start, finish) -> DataFrame:
    """The staging rows' ids, account names, daily budgets and measures, for
    reports that need no more: no ad texts and no budget table are read."""
    a, c = alias_columns("a"), alias_columns("c")
    return kept_hierarchy(raw, start, finish, ["account", "budget"]).select(
        a("day").alias("business_date"), a("customerid").alias("account_id"),
        c("account").alias("account_name"), a("campaignid").alias("campaign_id"),
        guarded_micros(c("budget")).alias("budget"),
        a("adgroupid").alias("ad_group_id"), a("adid").alias("ad_id"),
        a("device").alias("device"),
        micros_to_units(a("sum_cost")).alias("cost"),
        a("sum_clicks").alias("clicks"),
        a("sum_impressions").alias("impressions"),
        a("sum_views").alias("views"),
        a("sum_conversions").alias("conversions"),
        a("sum_totalconvvalue").alias("total_conv_value"))


def _others(table: str, *skip) -> list[str]:
    drop = {S.LOAD_TS}
    for item in skip:
        drop.update([item] if isinstance(item, str) else item)
    return [c for c in S.SCHEMAS[table].names if c not in drop]


def performance_staging_sql(start, finish, run_ts, columns=S.PERFORMANCE_VIEW) -> str:
    """Reference SQL of :func:`performance_staging` (DuckDB dialect) over the
    raw tables, for the published columns."""
    window = f"create_timestamp BETWEEN {sq.ts(start)} AND {sq.ts(finish)}"
    ad_first = ["adgroupid", "customerid", "campaignid", "adnetworktype"]
    cost = sq.units("m.cost")
    exprs = {
        "business_date": "a.day", "account_id": "a.customerid",
        "account_name": "c.account", "currency": "c.currency",
        "campaign_id": "a.campaignid", "campaign_name": "c.campaign",
        "campaign_status": "c.campaignstate",
        "campaign_type": "c.advertisingchannel",
        "budget": sq.guarded_units("c.budget"),
        "total_budget": "b.totalbudgetamount", "budget_name": "b.budgetname",
        "ad_group_id": "a.adgroupid", "ad_group_name": "g.adgroup",
        "ad_group_type": "g.adgrouptype",
        "max_cpc_bid": sq.guarded_units("g.defaultmaxcpc"),
        "max_cpm_bid": sq.guarded_units("g.maxcpm"),
        "max_cpv_bid": sq.guarded_units("g.maxcpv"),
        "ad_id": "a.adid", "ad_type": "a.adtype", "ad_status": "a.adstate",
        "final_url": "a.finalurl",
        "tracking_template": "coalesce(a.trackingtemplate, g.trackingtemplate, c.trackingtemplate)",
        "level": ("CASE WHEN a.trackingtemplate IS NOT NULL THEN 'ad' "
                  "WHEN g.trackingtemplate IS NOT NULL THEN 'ad_group' "
                  "WHEN c.trackingtemplate IS NOT NULL THEN 'campaign' ELSE 'none' END"),
        "device": "a.device", "cost": cost, "clicks": "m.clicks",
        "impressions": "m.impressions", "views": "m.views",
        "conversions": "CAST(m.conversions AS DECIMAL(28,2))",
        "total_conv_value": "CAST(m.totalconvvalue AS DECIMAL(28,2))",
        "atg_conversions": "0", "atg_order_val": "0",
        "create_timestamp": sq.ts(run_ts), "snapshot_timestamp": sq.ts(run_ts),
    }
    exprs.update(sq.kpi_exprs(cost, "m.clicks", "m.impressions", "m.views",
                              "m.conversions", "m.totalconvvalue"))
    select = sq.select_list(exprs, columns)
    return f"""
WITH c AS ({sq.newest(S.CAMPAIGN, CAMPAIGN_KEY, _others(S.CAMPAIGN, CAMPAIGN_KEY), window)}),
g AS ({sq.newest(S.ADGROUP, ADGROUP_KEY, _others(S.ADGROUP, ADGROUP_KEY), window)}),
aw AS (SELECT * FROM {S.AD} WHERE {window}),
a AS ({sq.newest("aw", AD_KEY, ad_first + _others(S.AD, AD_KEY, ad_first))}),
m AS (SELECT create_timestamp, adid, day, device, sum(cost) AS cost,
             sum(clicks) AS clicks, sum(impressions) AS impressions,
             sum(views) AS views, sum(conversions) AS conversions,
             sum(totalconvvalue) AS totalconvvalue
      FROM aw GROUP BY create_timestamp, adid, day, device),
b AS ({sq.newest(S.BUDGET, ["budgetid"], ["amount", "budgetname"] + _others(S.BUDGET, "budgetid", "amount", "budgetname"), f"create_timestamp <= {sq.ts(run_ts)}")})
SELECT
  {select}
FROM a
JOIN c ON a.customerid = c.customerid AND a.campaignid = c.campaignid
      AND a.day = c.day AND a.device = c.device
JOIN g ON a.customerid = g.customerid AND a.campaignid = g.campaignid
      AND a.adgroupid = g.adgroupid AND a.day = g.day AND a.device = g.device
JOIN m ON a.adid = m.adid AND a.day = m.day AND a.device = m.device
      AND a.create_timestamp = m.create_timestamp
LEFT JOIN b ON c.budgetid = b.budgetid
"""
