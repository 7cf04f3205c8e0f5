"""Column functions: money in micros, KPIs, registry ids, terms, dates."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import (DecimalType, LongType, StringType, StructField,
                               StructType)

from admart.functions import guarded_micros, kpi_columns, ratio
from admart.functions.money import micros_to_units
from admart.functions.text import normalize_text


def test_guarded_micros_accepts_only_digit_strings(spark):
    values = ["1500000", "5000000000", " --", "auto: 500000", "-5", "1.5",
              "5\n", "5 ", "", None, "0", "9" * 40]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(guarded_micros(F.col("t"))).collect()]
    assert got[:2] == [Decimal("1.5"), Decimal("5000")]
    assert got[2:10] == [None] * 8
    assert got[10] == Decimal("0")
    assert got[11] is None  # too large for decimal(24,6)


def test_micros_to_units_is_exact(spark):
    df = spark.createDataFrame([(123456789,), (1,), (None,)], "m bigint")
    got = [r[0] for r in df.select(micros_to_units(F.col("m"))).collect()]
    assert got == [Decimal("123.456789"), Decimal("0.000001"), None]


def test_ratio_rounds_half_up_and_guards_denominator(spark):
    df = spark.createDataFrame(
        [(41, 640), (1, 3), (2, 3), (1, 0), (1, -1), (1, None), (-1, 8)],
        "n bigint, d bigint")
    got = [r[0] for r in df.select(ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [Decimal("0.064063"), Decimal("0.333333"), Decimal("0.666667"),
                   None, None, None, Decimal("-0.125000")]


MEASURES = StructType([
    StructField("cost", DecimalType(24, 6)), StructField("clicks", LongType()),
    StructField("impressions", LongType()), StructField("views", LongType()),
    StructField("conversions", DecimalType(28, 2)),
    StructField("value", DecimalType(28, 2))])


def _kpis(spark, rows):
    df = spark.createDataFrame(rows, MEASURES)
    cols = [F.col(c) for c in ["cost", "clicks", "impressions", "views",
                               "conversions", "value"]]
    return [tuple(r) for r in df.select(*kpi_columns(*cols)).collect()]


def test_kpis_hand_computed(spark):
    # Made-up measures: one ad-day after the first run, then restated.
    first = (Decimal(5), 10, 200, 4, Decimal(2), Decimal(20))
    second = (Decimal(8), 12, 250, 4, Decimal(5), Decimal(60))
    d = Decimal
    assert _kpis(spark, [first, second]) == [
        (d("0.5"), d("25"), d("1.25"), d("5"), d("0.025"), d("1"), d("3"), d("10")),
        (d("0.666667"), d("32"), d("2"), d("4.8"), d("0.032"), d("2"), d("6.5"), d("12")),
    ]


def test_kpis_null_for_zero_negative_and_null_denominators(spark):
    zero = (Decimal(0), 0, 0, 0, Decimal(0), Decimal(0))
    negative = (Decimal(-1), -1, -1, -1, Decimal(-1), Decimal(1))
    empty = (None, None, None, None, None, None)
    for row in _kpis(spark, [zero, negative, empty]):
        assert row == (None,) * 8


def test_normalize_text_merges_case_space_and_accent_forms():
    composed, decomposed = "café  Berlin", "CAFÉ berlin "
    assert normalize_text(composed) == normalize_text(decomposed) == "café berlin"
    assert normalize_text("  Straße\tund Weg ") == "straße und weg"
    assert normalize_text(None) is None
