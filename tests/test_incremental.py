"""Load windows, newest row per key and newest load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import (LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from admart import schemas as S
from admart.operators.incremental import latest_rows, load_window, newest_load
from admart.sources.tables import RawReports

SCHEMA = StructType([StructField("k", LongType()), StructField("v", StringType()),
                     StructField("create_timestamp", TimestampNTZType())])
START, FINISH = dt.datetime(2024, 1, 21, 12), dt.datetime(2024, 1, 31, 12)
US = dt.timedelta(microseconds=1)


def test_window_includes_both_bounds_only(spark):
    rows = [(1, "start", START), (2, "finish", FINISH), (3, "before", START - US),
            (4, "after", FINISH + US)]
    df = spark.createDataFrame(rows, SCHEMA)
    kept = sorted(r["v"] for r in load_window(df, START, FINISH).collect())
    assert kept == ["finish", "start"]


def test_latest_rows_keeps_newest_load_and_breaks_ties(spark):
    rows = [(1, "old", START), (1, "b", FINISH), (1, "a", FINISH), (1, None, FINISH),
            (2, "only", START)]
    for ordering in (rows, list(reversed(rows))):
        df = spark.createDataFrame(ordering, SCHEMA).repartition(3)
        got = {r["k"]: r["v"] for r in latest_rows(df, ["k"], ["v"]).collect()}
        assert got == {1: None, 2: "only"}


def test_newest_load_is_table_wide(spark):
    rows = [(1, "x", START), (2, "y", FINISH), (3, "z", FINISH)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(r["k"] for r in newest_load(df).collect()) == [2, 3]
    assert sorted(r["k"] for r in newest_load(df, as_of=START).collect()) == [1]
    assert newest_load(df, as_of=START - US).count() == 0


def test_load_windows_prune_load_date_folders(spark, sf0001, tmp_path):
    ad = RawReports(spark, sf0001).ad
    (ad.withColumn("load_date", F.to_date(S.LOAD_TS)).write.partitionBy("load_date")
     .parquet(f"{tmp_path}/{S.AD}.parquet"))
    loads = sorted(r[0] for r in ad.select(S.LOAD_TS).distinct().collect())
    for table in (ad, RawReports(spark, str(tmp_path)).ad):
        window = load_window(table, loads[1], loads[2])
        assert {r[0] for r in window.select(S.LOAD_TS).distinct().collect()} == {loads[1], loads[2]}
        assert newest_load(table, loads[2]).count() == ad.where(F.col(S.LOAD_TS) == F.lit(loads[2])).count()
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "load_date" in plan.split("PartitionFilters: [")[1].split("]")[0]
