"""The running account spend does not depend on arrival order, batching or
restarts."""

from __future__ import annotations

import tempfile

import pandas as pd
from pyspark.sql import functions as F

from admart import schemas as S
from admart.sources.tables import RawReports
from admart.streaming import spend
from tests.compare import assert_same, duck


def test_spend_stream_in_reverse_load_order_with_restarts(spark, sf0001):
    ad = RawReports(spark, sf0001).ad
    root = tempfile.mkdtemp(prefix="spend-")
    loads = sorted((r[0] for r in ad.select(S.LOAD_TS).distinct().collect()),
                   reverse=True)
    for i, load in enumerate(loads):
        # Files arrive newest load first; every third arrival the job is
        # stopped and started again from its checkpoint.
        (ad.where(F.col(S.LOAD_TS) == F.lit(load)).coalesce(1)
         .write.mode("append").parquet(f"{root}/arrivals"))
        if i % 3 == 2 or i == len(loads) - 1:
            spend.run_spend_stream(spark, f"{root}/arrivals", f"{root}/changes",
                                   f"{root}/checkpoint", max_files=2)
    result = spend.account_spend(spark, f"{root}/changes")
    assert_same(result, duck(sf0001), spend.STREAM_ACCOUNT_SPEND_SQL)


def test_spend_stream_reads_tables_of_any_layout(spark, sf0001):
    ad = RawReports(spark, sf0001).ad
    root = tempfile.mkdtemp(prefix="spend-")
    ad.repartition(3).write.parquet(f"{root}/parts/{S.AD}.parquet")
    (ad.withColumn("load_date", F.to_date(S.LOAD_TS)).write.partitionBy("load_date")
     .parquet(f"{root}/dates/{S.AD}.parquet"))
    for folder in (sf0001, f"{root}/parts", f"{root}/dates"):
        assert_same(spend.stream_account_spend(spark, folder), duck(sf0001), spend.STREAM_ACCOUNT_SPEND_SQL)


def test_spend_state_takes_many_keys_at_once():
    """A group's rows are folded together, not key by key: older loads are
    ignored, rows of one load add up, and a newer load replaces them."""
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    def rows(load, cost, keys=range(1000)):
        return pd.DataFrame({"group": 0, "adid": list(keys), "day": 5, "device": "Computers", "customerid": 7, "cost": cost, "clicks": 1,
                             "hundredths": 150, "conversion_keys": 1, S.LOAD_TS: pd.Timestamp(load)})

    state, changes = State(), []
    for batch in ([rows("2026-01-02", 10), rows("2026-01-02", 5)], [rows("2026-01-01", 99)], [rows("2026-01-03", 1, [3])]):
        changes += spend.track_newest_load((0,), iter(batch), state)
    assert [len(c) for c in changes] == [1, 1, 1]
    assert [c.iloc[0].to_list() for c in changes] == [
        [7, 5, 15000, 2000, 300000, 1000], [7, 5, 0, 0, 0, 0], [7, 5, -14, -1, -150, 0]]
