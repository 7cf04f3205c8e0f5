"""Search-term fact: one run's staging rows, enriched with keyword, ad group
type and ad attributes.

* Search rows loaded in the window keep, per (adgroupid, adid, keywordid,
  searchterm, day, device, matchtype), one row of the newest load -- the one
  with the smallest measures when a load repeats a key with other figures.
  Same-key rows of one load are *not* summed.  The search term is exact text.
* Keyword rows loaded in the window keep the newest per (adgroupid,
  keywordid, day, device) and are matched on those columns plus customerid.
  Every search row survives (right outer join); a term served without a
  keyword (dynamic search ads) gets ``'DSA Campaign'`` in the keyword's text
  columns, and ids, day and names fall back to the search row's values.
* The ad group type and the ad attributes come from the newest load of the
  ad group and ad reports at or before the run time, as distinct rows; an ad
  missing from that load leaves ``ad_id`` NULL, and conflicting attributes in
  that load give several rows.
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
                                          newest_load, other_columns, same)
from admart.plans.performance import alias_columns
from admart.sources.tables import RawReports

DSA_DEFAULT = "DSA Campaign"

KEYWORD_KEY = ["adgroupid", "keywordid", "day", "device"]
SEARCH_TERM_KEY = ["adgroupid", "adid", "keywordid", "searchterm", "day",
                   "device", "matchtype"]
SEARCH_TIE_BREAK = ["cost", "clicks", "impressions", "conversions",
                    "totalconvvalue"]
ADGROUP_LOOKUP = ["customerid", "campaignid", "adgroupid", "adgrouptype"]
AD_LOOKUP = ["customerid", "campaignid", "adgroupid", "adid", "adtype",
             "adstate", "approvalstatus", "autoappliedadsuggestion",
             "businessname"]


def latest_keywords(keywords: DataFrame,
                    used: Sequence[str] | None = None) -> DataFrame:
    """Newest keyword row per (adgroupid, keywordid, day, device).  Here and
    below, only ``used`` columns are settled among ties, if they are given."""
    return latest_rows(keywords, KEYWORD_KEY, deciding(
        other_columns(keywords, KEYWORD_KEY, S.LOAD_TS), used))


def latest_search_terms(search: DataFrame,
                        used: Sequence[str] | None = None) -> DataFrame:
    """Newest search row per search-term key; ties: smallest measures."""
    return latest_rows(search, SEARCH_TERM_KEY, deciding(
        SEARCH_TIE_BREAK + other_columns(
            search, SEARCH_TERM_KEY, S.LOAD_TS, SEARCH_TIE_BREAK), used))


def adgroup_type_lookup(adgroup: DataFrame, as_of=None) -> DataFrame:
    """Distinct ad group types of the newest ad group load."""
    return newest_load(adgroup, as_of).select(*ADGROUP_LOOKUP).distinct()


def ad_attribute_lookup(ad: DataFrame, as_of=None) -> DataFrame:
    """Distinct ad attribute combinations of the newest ad load."""
    return newest_load(ad, as_of).select(*AD_LOOKUP).distinct()


def keyword_search_join(keywords: DataFrame, search: DataFrame) -> DataFrame:
    """Every search row with its keyword row, if any (aliases ``k``, ``s``).

    Both sides grow with the history, and Spark takes the size of a compressed
    file for that of its rows.  The join therefore asks for a sorted merge: a
    broadcast would gather millions of keyword rows on the driver."""
    k, s = keywords.alias("k").hint("merge"), search.alias("s")
    return k.join(s, [*[F.col(f"k.{c}") == F.col(f"s.{c}") for c in KEYWORD_KEY],
                      same(F.col("k.customerid"), F.col("s.customerid"))], "right")


def search_joined(raw: RawReports, start, finish, run_ts,
                  used: Sequence[str] | None = None) -> DataFrame:
    """The run's search rows (alias ``s``) with their keyword (``k``), ad group
    type (``gl``) and ad attributes (``al``).  With ``used``, only these columns
    of ``s`` and the ids of both may be read.  Such short rows are cheap to sort
    for the lookups, which then need not be gathered on the driver: they grow
    with the accounts."""
    ids = None if used is None else ["customerid", "campaignid"]
    keywords = latest_keywords(load_window(raw.keywords, start, finish), ids)
    search = latest_search_terms(load_window(raw.search, start, finish),
                                 ids and [*ids, *used])
    groups = adgroup_type_lookup(raw.adgroup, run_ts).alias("gl")
    ads = ad_attribute_lookup(raw.ad, run_ts).alias("al")
    if used is not None:
        groups, ads = groups.hint("merge"), ads.hint("merge")

    s, gl, al = (alias_columns(n) for n in ("s", "gl", "al"))
    return (keyword_search_join(keywords, search)
            .join(groups, (s("customerid") == gl("customerid"))
                  & (s("campaignid") == gl("campaignid"))
                  & (s("adgroupid") == gl("adgroupid")), "left")
            .join(ads, (s("customerid") == al("customerid"))
                  & (s("campaignid") == al("campaignid"))
                  & (s("adgroupid") == al("adgroupid"))
                  & (s("adid") == al("adid")), "left"))


TERM_MEASURES = ["cost", "clicks", "impressions", "conversions"]


def term_rows(raw: RawReports, start, finish, run_ts, exclusions: bool = False) -> DataFrame:
    """The staging rows' ids, search terms and measures, for reports that need
    no more: no names and no keyword attributes are read.  With ``exclusions``,
    also ``added_or_excluded``, which the names settle among ties."""
    k, s = alias_columns("k"), alias_columns("s")
    extra = {"addedexcluded": "added_or_excluded"} if exclusions else {}
    return search_joined(raw, start, finish, run_ts, [*TERM_MEASURES, *extra]).select(
        F.coalesce(k("customerid"), s("customerid")).alias("account_id"),
        F.coalesce(k("adgroupid"), s("adgroupid")).alias("ad_group_id"),
        s("searchterm").alias("search_term"),
        micros_to_units(s("cost")).alias("cost"),
        *[s(c).alias(c) for c in TERM_MEASURES if c != "cost"],
        *[s(c).alias(name) for c, name in extra.items()])


def search_staging(raw: RawReports, start, finish, run_ts) -> DataFrame:
    """The run's 54-column search staging rows (see the module docstring)."""
    joined = search_joined(raw, start, finish, run_ts)
    k, s, gl, al = (alias_columns(n) for n in ("k", "s", "gl", "al"))

    def prefer(kw: str, sr: str | None = None):
        return F.coalesce(k(kw), s(sr or kw))

    def dsa(kw: str):
        return F.coalesce(k(kw), F.lit(DSA_DEFAULT))

    run = ts_lit(run_ts)
    cost = micros_to_units(s("cost"))
    columns = [
        run.alias("create_timestamp"),
        prefer("day").alias("business_date"),
        prefer("customerid").alias("account_id"),
        prefer("account").alias("account_name"),
        prefer("currency").alias("currency"),
        prefer("campaignid").alias("campaign_id"),
        prefer("campaign").alias("campaign_name"),
        prefer("campaignstate").alias("campaign_status"),
        F.lit("Search").alias("campaign_type"),
        k("bidstrategyid").alias("bidding_strategy_id"),
        dsa("bidstrategyname").alias("bidding_strategy_name"),
        dsa("bidstrategytype").alias("bidding_strategy_type"),
        prefer("adgroupid").alias("ad_group_id"),
        prefer("adgroup").alias("ad_group_name"),
        prefer("adgroupstate").alias("ad_group_status"),
        gl("adgrouptype").alias("ad_group_type"),
        al("adid").alias("ad_id"),
        al("adtype").alias("ad_type"),
        al("adstate").alias("ad_status"),
        al("approvalstatus").alias("ad_approval_status"),
        al("autoappliedadsuggestion").alias("automated"),
        al("businessname").alias("ad_business_name"),
        s("device").alias("device"),
        prefer("keywordid").alias("keyword_id"),
        dsa("keyword").alias("keyword_name"),
        dsa("keywordstate").alias("keyword_status"),
        dsa("approvalstatus").alias("approval_status"),
        dsa("criterionservingstatus").alias("criterion_serving_status"),
        guarded_micros(k("maxcpc")).alias("max_cpc_bid"),
        guarded_micros(k("maxcpm")).alias("max_cpm_bid"),
        dsa("labelids").alias("keywords_lablels_id"),
        dsa("labels").alias("keywords_lablels"),
        dsa("matchtype").alias("keyword_match_type"),
        s("searchterm").alias("search_term"),
        s("addedexcluded").alias("added_or_excluded"),
        s("matchtype").alias("search_term_match_type"),
        k("qualityscore").alias("quality_score"),
        cost.alias("cost"),
        s("clicks").alias("clicks"),
        s("impressions").alias("impressions"),
        s("views").alias("views"),
        s("conversions").alias("conversions"),
        s("totalconvvalue").alias("total_conv_value"),
        *kpi_columns(cost, s("clicks"), s("impressions"), s("views"),
                     s("conversions"), s("totalconvvalue")),
        F.lit(0).alias("atg_conversions"),
        F.lit(0).alias("atg_order_val"),
        run.alias("snapshot_timestamp"),
    ]
    out = joined.select(*columns)
    assert out.columns == S.SEARCH_COLUMNS
    return out


def _others(table: str, *skip) -> list[str]:
    drop = {S.LOAD_TS}
    for item in skip:
        drop.update([item] if isinstance(item, str) else item)
    return [c for c in S.SCHEMAS[table].names if c not in drop]


def search_staging_sql(start, finish, run_ts, columns=S.SEARCH_VIEW) -> str:
    """Reference SQL of :func:`search_staging` (DuckDB dialect) over the raw
    tables, for the published columns."""
    window = f"create_timestamp BETWEEN {sq.ts(start)} AND {sq.ts(finish)}"
    cost = sq.units("s.cost")
    dsa = f"'{DSA_DEFAULT}'"
    exprs = {
        "business_date": "coalesce(k.day, s.day)",
        "account_id": "coalesce(k.customerid, s.customerid)",
        "account_name": "coalesce(k.account, s.account)",
        "campaign_id": "coalesce(k.campaignid, s.campaignid)",
        "campaign_type": "'Search'",
        "bidding_strategy_name": f"coalesce(k.bidstrategyname, {dsa})",
        "bidding_strategy_type": f"coalesce(k.bidstrategytype, {dsa})",
        "ad_group_id": "coalesce(k.adgroupid, s.adgroupid)",
        "ad_group_type": "gl.adgrouptype",
        "ad_id": "al.adid", "ad_status": "al.adstate", "device": "s.device",
        "keyword_id": "coalesce(k.keywordid, s.keywordid)",
        "keyword_name": f"coalesce(k.keyword, {dsa})",
        "keyword_match_type": f"coalesce(k.matchtype, {dsa})",
        "max_cpc_bid": sq.guarded_units("k.maxcpc"),
        "quality_score": "k.qualityscore", "search_term": "s.searchterm",
        "search_term_match_type": "s.matchtype",
        "added_or_excluded": "s.addedexcluded", "cost": cost,
        "clicks": "s.clicks", "impressions": "s.impressions", "views": "s.views",
        "conversions": "s.conversions", "total_conv_value": "s.totalconvvalue",
        "create_timestamp": sq.ts(run_ts), "snapshot_timestamp": sq.ts(run_ts),
    }
    exprs.update(sq.kpi_exprs(cost, "s.clicks", "s.impressions", "s.views",
                              "s.conversions", "s.totalconvvalue"))
    by_run = f"create_timestamp <= {sq.ts(run_ts)}"
    return f"""
WITH k AS ({sq.newest(S.KEYWORDS, KEYWORD_KEY, _others(S.KEYWORDS, KEYWORD_KEY), window)}),
s AS ({sq.newest(S.SEARCH, SEARCH_TERM_KEY, SEARCH_TIE_BREAK + _others(S.SEARCH, SEARCH_TERM_KEY, SEARCH_TIE_BREAK), window)}),
gl AS (SELECT DISTINCT {', '.join(ADGROUP_LOOKUP)} FROM {S.ADGROUP}
       WHERE create_timestamp = (SELECT max(create_timestamp) FROM {S.ADGROUP} WHERE {by_run})),
al AS (SELECT DISTINCT {', '.join(AD_LOOKUP)} FROM {S.AD}
       WHERE create_timestamp = (SELECT max(create_timestamp) FROM {S.AD} WHERE {by_run}))
SELECT
  {sq.select_list(exprs, columns)}
FROM k RIGHT JOIN s ON k.customerid = s.customerid AND k.adgroupid = s.adgroupid
      AND k.keywordid = s.keywordid AND k.day = s.day AND k.device = s.device
LEFT JOIN gl ON s.customerid = gl.customerid AND s.campaignid = gl.campaignid
      AND s.adgroupid = gl.adgroupid
LEFT JOIN al ON s.customerid = al.customerid AND s.campaignid = al.campaignid
      AND s.adgroupid = al.adgroupid AND s.adid = al.adid
"""
