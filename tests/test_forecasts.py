"""Held-out checks of the forecasts and the conversion model."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from admart import schemas as S
from admart.plans import forecasts
from admart.plans.performance import AD_KEY, batch_metric_sums
from admart.sources.tables import RawReports


@pytest.fixture(scope="module")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


def test_conversion_lag_forecast_beats_early_figures(spark, sf001):
    ad = RawReports(spark, sf001).ad
    as_of = dt.datetime(2026, 2, 20, 12)
    days = (dt.date(2026, 2, 10), dt.date(2026, 2, 19))
    predicted = (forecasts.conversion_lag_forecast_report(ad, as_of)
                 .where(F.col("business_date").between(*days))
                 .withColumnRenamed("ad_id", "adid")
                 .withColumnRenamed("business_date", "day"))
    early = (forecasts.load_figures(ad, as_of)
             .where(F.col("day").between(*days)))
    early = forecasts.latest_rows(early, AD_KEY).select(*AD_KEY, "conversions")
    actual = (batch_metric_sums(ad)
              .where(F.to_date(S.LOAD_TS) == F.lit(dt.date(2026, 3, 12)))
              .select(*AD_KEY, F.coalesce("conversions", F.lit(0)).cast("double")
                      .alias("actual")))
    joined = predicted.join(early, AD_KEY).join(actual, AD_KEY)
    totals = joined.agg(F.sum("predicted_final_conversions"), F.sum("conversions"),
                        F.sum("actual")).first()
    predicted_total, early_total, actual_total = totals
    assert actual_total > 0
    assert abs(predicted_total - actual_total) <= 0.10 * actual_total
    assert abs(predicted_total - actual_total) < abs(early_total - actual_total)
    assert joined.where(F.col("predicted_final_conversions") < 0).count() == 0


def test_term_model_ranks_later_converting_terms_first(spark, sf001):
    split = dt.date(2026, 3, 1)
    model = forecasts.search_term_conversion_model(spark, sf001, until=split)
    later = forecasts.search_term_conversion_model(spark, sf001).select(
        "account_id", "term", F.col("clicks").alias("all_clicks"),
        F.col("conversions").alias("all_conversions"))
    held = (later.join(model, ["account_id", "term"])
            .withColumn("test_clicks", F.col("all_clicks") - F.col("clicks"))
            .withColumn("test_conv", F.col("all_conversions") - F.col("conversions"))
            .where(F.col("test_clicks") > 0))
    median = held.approxQuantile("lift", [0.5], 0.0)[0]
    groups = (held.withColumn("top", F.col("lift") > median)
              .groupBy("top").agg((F.sum("test_conv") / F.sum("test_clicks")).alias("rate"))
              .collect())
    rates = {r["top"]: r["rate"] for r in groups}
    assert rates[True] > rates[False]
    assert model.where((F.col("conversion_rate") < 0)).count() == 0


def test_spend_forecast_covers_each_campaign_for_seven_days(spark, sf001):
    campaign = RawReports(spark, sf001).campaign
    cutoff = dt.date(2026, 3, 24)
    history = campaign.where(F.col("day") <= F.lit(cutoff))
    forecast = forecasts.spend_forecast_report(history)
    per_campaign = forecast.groupBy("campaign_id").count().collect()
    assert per_campaign and all(r["count"] == 7 for r in per_campaign)
    assert forecast.where(F.col("spend_forecast") < 0).count() == 0
    dates = {r[0] for r in forecast.select("forecast_date").distinct().collect()}
    assert dates == {cutoff + dt.timedelta(days=i) for i in range(1, 8)}
    actual = (forecasts.daily_campaign_spend(campaign)
              .where(F.col("day").between(cutoff + dt.timedelta(days=1),
                                          cutoff + dt.timedelta(days=7)))
              .agg(F.sum("cost")).first()[0]) / 1_000_000
    predicted = float(forecast.agg(F.sum("spend_forecast")).first()[0])
    assert abs(predicted - actual) <= 0.5 * actual
