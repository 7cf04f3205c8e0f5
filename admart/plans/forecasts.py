"""Forecasts and models learned from the raw loads, all as Spark aggregates.

* Conversion lag: conversions of a day keep growing for weeks after the day
  (late conversions are restated by later loads).  The final figure of a
  recent ad-day is predicted from its early figure with chain-ladder
  factors: per load age (days between business day and load day), the ratio
  of the matured totals to the early totals over older ad-days.
* Spend forecast: each campaign's daily spend for the next days, from the
  average spend of the same weekday in recent weeks.
* Search-term conversion model: each normalised term's conversion rate per
  click, shrunk towards its account's rate (empirical Bayes; the prior
  strength is chosen on held-out later days), so terms with few clicks are
  not ranked on noise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart import schemas as S
from admart.functions.money import micros_to_units
from admart.functions.text import normalize_term
from admart.operators.incremental import latest_rows, loaded_by
from admart.plans import lookups
from admart.plans.performance import AD_KEY, CAMPAIGN_KEY, batch_metric_sums
from admart.sources.tables import RawReports

EARLY_AGES = (0, 10)
MATURE_AGES = (21, 30)


# -- conversion lag -------------------------------------------------------------

def load_figures(ad: DataFrame, as_of=None) -> DataFrame:
    """Per ad-day-device and load: summed conversions and clicks, and the
    load's age in days."""
    rows = ad if as_of is None else loaded_by(ad, as_of)
    sums = batch_metric_sums(rows)
    return sums.select(*AD_KEY, S.LOAD_TS,
                       F.coalesce("conversions", F.lit(0)).cast("double").alias("conversions"),
                       F.datediff(F.to_date(S.LOAD_TS), "day").alias("age"))


def _newest_in(figures: DataFrame, ages: tuple[int, int], name: str) -> DataFrame:
    within = figures.where(F.col("age").between(*ages))
    return latest_rows(within, AD_KEY).select(
        *AD_KEY, F.col("age").alias(f"{name}_age"),
        F.col("conversions").alias(f"{name}_conversions"),
        F.col(S.LOAD_TS).alias(f"{name}_load"))


def lag_factors(figures: DataFrame) -> DataFrame:
    """Chain-ladder factor per early age: matured total over early total of
    ad-days that have both an early load and a matured, later load."""
    early = _newest_in(figures, EARLY_AGES, "early")
    mature = _newest_in(figures, MATURE_AGES, "mature")
    pairs = early.join(mature, AD_KEY).where(F.col("mature_load") > F.col("early_load"))
    return (pairs.groupBy("early_age")
            .agg(F.sum("mature_conversions").alias("mature"),
                 F.sum("early_conversions").alias("early"))
            .where(F.col("early") > 0)
            .select(F.col("early_age").alias("age"),
                    (F.col("mature") / F.col("early")).alias("factor")))


def conversion_lag_forecast_report(ad: DataFrame, as_of=None) -> DataFrame:
    """Predicted final conversions of every ad-day-device whose newest load
    (by ``as_of``) is at most ten days old."""
    figures = load_figures(ad, as_of)
    factors = lag_factors(figures)
    # One value: the fallback factor for ages without training pairs.
    overall = factors.agg(F.avg("factor")).first()[0] or 1.0
    newest = latest_rows(figures, AD_KEY).where(F.col("age") <= EARLY_AGES[1])
    # Factors are one row per age (at most eleven): a small lookup.
    predicted = newest.join(F.broadcast(factors), "age", "left")
    factor = F.coalesce("factor", F.lit(float(overall)))
    return predicted.select(
        F.col("adid").alias("ad_id"), F.col("day").alias("business_date"), "device",
        F.greatest(F.col("conversions") * factor, F.lit(0.0))
        .alias("predicted_final_conversions"))


def conversion_lag_forecast(spark: SparkSession, data_dir: str,
                            as_of=None) -> DataFrame:
    return conversion_lag_forecast_report(RawReports(spark, data_dir).ad, as_of)


# -- spend forecast ---------------------------------------------------------------

def daily_campaign_spend(campaign: DataFrame) -> DataFrame:
    """Daily spend per campaign from the newest campaign rows."""
    newest = latest_rows(campaign.select(*CAMPAIGN_KEY, "cost", S.LOAD_TS),
                         CAMPAIGN_KEY, ["cost"])
    return newest.groupBy("campaignid", "day").agg(F.sum("cost").alias("cost"))


def spend_forecast_report(campaign: DataFrame, horizon: int = 7,
                          weeks: int = 4) -> DataFrame:
    """Each campaign's spend for the ``horizon`` days after the last business
    day in the data: the average spend on the same weekday over the last
    ``weeks`` weeks (days without spend count 0)."""
    daily = daily_campaign_spend(campaign)
    last = campaign.agg(F.max("day")).first()[0]
    if last is None:
        last = dt.date.today()
    recent = daily.where(F.col("day") > F.lit(last - dt.timedelta(days=7 * weeks)))
    by_weekday = recent.groupBy("campaignid", F.dayofweek("day").alias("weekday")).agg(
        (F.sum("cost") / F.lit(weeks)).alias("avg_micros"))
    dates = F.sequence(F.lit(last + dt.timedelta(days=1)),
                       F.lit(last + dt.timedelta(days=horizon)))
    grid = (recent.select("campaignid").distinct()
            .select("campaignid", F.explode(dates).alias("forecast_date"))
            .withColumn("weekday", F.dayofweek("forecast_date")))
    forecast = grid.join(by_weekday, ["campaignid", "weekday"], "left")
    return forecast.select(
        F.col("campaignid").alias("campaign_id"), "forecast_date",
        micros_to_units(F.round(F.coalesce("avg_micros", F.lit(0.0))).cast("bigint"))
        .alias("spend_forecast"),
        F.lit(f"weekday_mean_{weeks}w").alias("method"))


def spend_forecast(spark: SparkSession, data_dir: str, horizon: int = 7) -> DataFrame:
    return spend_forecast_report(RawReports(spark, data_dir).campaign, horizon)


# -- search-term conversion model ------------------------------------------------

# Candidate prior strengths, in clicks; the one with the smallest error on
# the validation days is used.
PRIOR_GRID = (1.0, 3.0, 10.0, 30.0, 100.0, 300.0, 1000.0, 3000.0, 10000.0)
VALIDATION_SHARE = 0.25


def with_account_rate(terms: DataFrame, conversions: str, clicks: str,
                      name: str) -> DataFrame:
    """``terms`` with its account's conversions per click.  The rate is a
    grouped (map-side combined) sum joined back, so an account with very many
    terms is never gathered in one task."""
    rates = terms.groupBy("customerid").agg(
        (F.sum(conversions) / F.greatest(F.sum(clicks), F.lit(1))).alias(name))
    return terms.join(rates, "customerid")


def select_prior_clicks(terms: DataFrame, grid=PRIOR_GRID) -> float:
    """The prior strength whose smoothed training rates best predict the
    validation days' conversions (squared error, click-weighted), computed
    for every candidate in one aggregate pass."""
    scored = with_account_rate(terms, "train_conversions", "train_clicks", "p")
    errors = []
    for i, m in enumerate(grid):
        rate = (F.col("train_conversions") + F.lit(m) * F.col("p")) / (
            F.col("train_clicks") + F.lit(m))
        errors.append(F.sum((F.col("valid_conversions")
                             - F.col("valid_clicks") * rate) ** 2).alias(f"e{i}"))
    row = scored.agg(*errors).first()
    values = [row[f"e{i}"] for i in range(len(grid))]
    if any(v is None for v in values):
        return grid[-1]
    return grid[min(range(len(grid)), key=values.__getitem__)]


def term_conversion_rates(search: DataFrame, keywords: DataFrame | None = None,
                          prior_clicks: float | None = None) -> DataFrame:
    """Smoothed conversions per click per account and normalised term.

    rate = (conversions + prior_clicks * account_rate) / (clicks + prior_clicks)
    with ``prior_clicks`` chosen on the last quarter of the days unless
    given.  ``lift`` compares the rate with the account's;
    ``keyword_match_share`` is the share of the term's clicks served by a
    listed keyword (the rest came from automatic targeting) when keyword
    rows are given.
    """
    rows = search.select("customerid", "searchterm", "clicks", "keywordid",
                         "adgroupid", "day", "device",
                         F.coalesce("conversions", F.lit(0)).cast("double").alias("conversions"))
    if keywords is not None:
        listed = keywords.select("customerid", "adgroupid", "keywordid", "day",
                                 "device").distinct().withColumn("_listed", F.lit(1))
        rows = rows.join(listed, ["customerid", "adgroupid", "keywordid", "day",
                                  "device"], "left")
    else:
        rows = rows.withColumn("_listed", F.lit(None).cast("int"))
    span = rows.agg(F.min("day"), F.max("day")).first()
    split = None
    if span[0] is not None:
        days = (span[1] - span[0]).days
        split = span[1] - dt.timedelta(days=int(days * VALIDATION_SHARE))
    valid = F.col("day") > F.lit(split) if split else F.lit(False)

    def part(column: str, when):
        return F.sum(F.when(when, F.col(column)).otherwise(0))

    exact = (rows.where(F.col("searchterm").isNotNull())
             .groupBy("customerid", "searchterm")
             .agg(F.sum("clicks").alias("clicks"),
                  F.sum("conversions").alias("conversions"),
                  F.sum(F.when(F.col("_listed") == 1, F.col("clicks"))).alias("listed"),
                  part("clicks", ~valid).alias("train_clicks"),
                  part("conversions", ~valid).alias("train_conversions"),
                  part("clicks", valid).alias("valid_clicks"),
                  part("conversions", valid).alias("valid_conversions")))
    measures = ["clicks", "conversions", "listed", "train_clicks",
                "train_conversions", "valid_clicks", "valid_conversions"]
    terms = (exact.withColumn("term", normalize_term(F.col("searchterm")))
             .groupBy("customerid", "term")
             .agg(*[F.sum(c).alias(c) for c in measures]))
    if prior_clicks is None:
        prior_clicks = select_prior_clicks(terms)
    rate = ((F.col("conversions") + F.lit(prior_clicks) * F.col("account_rate"))
            / (F.col("clicks") + F.lit(prior_clicks)))
    return (with_account_rate(terms, "conversions", "clicks", "account_rate")
            .withColumn("conversion_rate", rate)
            .select(F.col("customerid").alias("account_id"), "term", "clicks",
                    "conversions", "account_rate", "conversion_rate",
                    F.when(F.col("account_rate") > 0,
                           F.col("conversion_rate") / F.col("account_rate")).alias("lift"),
                    F.when(F.col("clicks") > 0, F.coalesce("listed", F.lit(0))
                           / F.col("clicks")).alias("keyword_match_share"),
                    F.lit(float(prior_clicks)).alias("prior_clicks")))


def search_term_conversion_model(spark: SparkSession, data_dir: str,
                                 until: dt.date | None = None) -> DataFrame:
    """Smoothed conversion rates of search terms from the newest search rows
    (business days before ``until`` when given, for held-out checks)."""
    raw = RawReports(spark, data_dir)
    search = lookups.search_term_rows(raw, used=["customerid", "clicks", "conversions"])
    keywords = lookups.keyword_rows(raw, used=["customerid"])
    if until is not None:
        search = search.where(F.col("day") < F.lit(until))
    return term_conversion_rates(search, keywords)
