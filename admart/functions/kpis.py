"""The eight advertising KPIs, computed exactly on decimals.

Each KPI is NULL unless its denominator is above zero, so zero, negative and
NULL denominators all give NULL.  Results are rounded half up to six decimals.

Two KPIs keep the established warehouse definitions even though their names
suggest otherwise: ``cpa`` is cost per *impression* and ``conversion_rate``
is conversions per *impression* (in percent).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from admart.schemas import MONEY

# Operands are widened to decimal(38,12).  Spark types the quotient of two
# decimal(38,12) values as decimal(38,6) and rounds it half up in one step,
# which is exactly the rounding the KPIs need (no double rounding).
_WIDE = "decimal(38,12)"


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half up to 6 decimals, or NULL
    unless the denominator is above zero."""
    quotient = numerator.cast(_WIDE) / denominator.cast(_WIDE)
    return F.when(denominator > 0, quotient.cast(MONEY))


def kpi_columns(cost: Column, clicks: Column, impressions: Column,
                views: Column, conversions: Column, value: Column
                ) -> list[Column]:
    """The eight KPI columns, named, from measures with cost in units."""
    return [
        ratio(cost, clicks).alias("avg_cpc"),
        ratio(cost * 1000, impressions).alias("avg_cpm"),
        ratio(cost, views).alias("avg_cpv"),
        ratio(clicks * 100, impressions).alias("ctr"),
        ratio(cost, impressions).alias("cpa"),
        ratio(conversions * 100, impressions).alias("conversion_rate"),
        (ratio(value, cost) - 1).cast(MONEY).alias("roi"),
        ratio(value, conversions).alias("aov"),
    ]
