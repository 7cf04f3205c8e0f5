"""Running daily spend per account from the ad report stream.

Rows may arrive in any order and in any batches.  For each (adid, day,
device) the state keeps the newest load time seen and the sums of cost,
clicks and conversions of that load's rows: rows of the same load add up, a
newer load replaces the figures, an older load arriving late is ignored.

The keys are dealt over a fixed number of groups.  A group keeps the figures
of its keys as one table, so that a batch updates thousands of keys with a few
table operations instead of calling Python for each.

Whenever figures change, the operator emits the change (new minus old) per
account and day.  The change rows go to an append-only, checkpointed Parquet
sink, and the running spend of an account and day is the sum of its change
rows -- independent of arrival order and batching, and exact after a restart
from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import (BinaryType, DateType, DecimalType, LongType,
                               StructField, StructType)

from admart import schemas as S
from admart.functions.money import micros_to_units
from admart.session import new_work_dir
from admart.sources.tables import RawReports, is_folder

KEY = ["adid", "day", "device"]
GROUPS = 1024  # a stream's checkpoint holds for one number of groups

CHANGE_SCHEMA = StructType([
    StructField("customerid", LongType()),
    StructField("day", DateType()),
    StructField("cost", LongType()),
    StructField("clicks", LongType()),
    StructField("conversions", DecimalType(28, 2)),
    # +1 / -1 when a key with conversions is added / withdrawn, so an
    # account-day whose keys all lack conversions stays NULL.
    StructField("conversion_keys", LongType()),
])
# Inside the operator, days are numbers and conversions are hundredths.
FIGURES = ["cost", "clicks", "hundredths", "conversion_keys"]
GROUP_CHANGES = StructType([StructField(c, LongType()) for c in ["customerid", "day", *FIGURES]])
STATE_SCHEMA = StructType([StructField("figures", BinaryType())])


def newest_figures(rows: pd.DataFrame) -> pd.DataFrame:
    """The newest load's figures per key.  Its result can be put together with
    more rows and given to it again."""
    newest = rows.groupby(KEY, sort=False, dropna=False)[S.LOAD_TS].transform("max")
    return (rows[rows[S.LOAD_TS] == newest]
            .groupby([*KEY, S.LOAD_TS], sort=False, dropna=False, as_index=False)
            .agg({"customerid": "min", "cost": "sum", "clicks": "sum",
                  "hundredths": "sum", "conversion_keys": "max"}))


def _pack(figures: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(figures, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpack(figures: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(bytes(figures)).read_pandas()


def track_newest_load(key, batches: Iterator[pd.DataFrame],
                      state: GroupState) -> Iterator[pd.DataFrame]:
    """Fold this batch's rows into the newest-load figures of a group's keys
    and emit the change per account and day (the old figures withdrawn, the new
    ones added)."""
    old = _unpack(state.get[0]) if state.exists else None
    new = old
    for rows in batches:
        new = newest_figures(rows if new is None else pd.concat([new, rows], ignore_index=True))
    state.update((_pack(new),))
    changes = new
    if old is not None:
        changes = pd.concat([new, old.assign(**{c: -old[c] for c in FIGURES})])
    yield changes.groupby(["customerid", "day"], as_index=False)[FIGURES].sum()[GROUP_CHANGES.names]


def spend_changes(ad_stream: DataFrame) -> DataFrame:
    """The stream of spend changes per account and day."""
    rows = ad_stream.select(
        F.pmod(F.xxhash64(*KEY), F.lit(GROUPS)).alias("group"),
        "adid", F.unix_date("day").cast("long").alias("day"), "device", "customerid",
        F.coalesce("cost", F.lit(0)).alias("cost"), F.coalesce("clicks", F.lit(0)).alias("clicks"),
        F.coalesce(F.col("conversions") * 100, F.lit(0)).cast("long").alias("hundredths"),
        F.col("conversions").isNotNull().cast("long").alias("conversion_keys"), S.LOAD_TS)
    changes = rows.groupBy("group").applyInPandasWithState(
        track_newest_load, GROUP_CHANGES, STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout)
    conversions = F.col("hundredths") * F.lit(0.01).cast("decimal(2,2)")
    return changes.select(
        "customerid", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "cost", "clicks",
        conversions.cast(CHANGE_SCHEMA["conversions"].dataType).alias("conversions"), "conversion_keys")


def run_spend_stream(spark: SparkSession, source_path: str, changes_path: str,
                     checkpoint: str, glob: str | None = None,
                     max_files: int | None = None) -> None:
    """Process every ad report file available in ``source_path`` (Parquet)
    and append the resulting spend changes; restartable from
    ``checkpoint``."""
    reader = spark.readStream.schema(S.SCHEMAS[S.AD])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    query = (spend_changes(reader.parquet(source_path)).writeStream
             .format("parquet").option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True)
             .start(changes_path))
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def account_spend(spark: SparkSession, changes_path: str) -> DataFrame:
    """Running daily spend per account: the sum of its change rows."""
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(changes_path)
    return changes.groupBy(F.col("customerid").alias("account_id"),
                           F.col("day").alias("business_date")).agg(
        micros_to_units(F.sum("cost")).alias("cost"),
        F.sum("clicks").alias("clicks"),
        F.when(F.sum("conversion_keys") > 0, F.sum("conversions"))
        .cast(S.SUMMED_MEASURE).alias("conversions"))


def stream_account_spend(spark: SparkSession, data_dir: str,
                         work_dir: str | None = None) -> DataFrame:
    """Run the spend stream over the ad report in ``data_dir`` and return
    the running daily spend per account."""
    root = work_dir or new_work_dir(spark, "account-spend")
    table = RawReports(spark, data_dir).path(S.AD)
    # A folder of files is streamed itself; Spark takes no single file as a
    # stream's path, so that one is picked out of its folder by name.
    single = not is_folder(spark, table)
    run_spend_stream(spark, data_dir if single else table, f"{root}/changes",
                     f"{root}/checkpoint", glob=f"{S.AD}.parquet" if single else None)
    return account_spend(spark, f"{root}/changes")


# Reference SQL (DuckDB dialect): the same figures computed in one pass over
# the whole ad report.
STREAM_ACCOUNT_SPEND_SQL = f"""
WITH n AS (SELECT * FROM (SELECT *, max(create_timestamp) OVER
                            (PARTITION BY adid, day, device) AS newest_
                          FROM {S.AD}) WHERE create_timestamp = newest_),
     k AS (SELECT adid, day, device, min(customerid) AS customerid,
                  sum(cost) AS cost, sum(clicks) AS clicks,
                  sum(conversions) AS conversions
           FROM n GROUP BY adid, day, device)
SELECT customerid AS account_id, day AS business_date,
       CAST(CAST(sum(cost) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(24,6)) AS cost,
       sum(clicks) AS clicks, CAST(sum(conversions) AS DECIMAL(28,2)) AS conversions
FROM k GROUP BY customerid, day
"""
