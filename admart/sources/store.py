"""Storage of one fact: the fact table, its staging table and its run log.

Layout below ``root``::

    fact/       Parquet, partitioned by business_date; merges overwrite only
                the dates they touch (dynamic partition overwrite)
    staging/    this run's rows, replaced every run, kept until merged
    merged/     per run, the complete new contents of the touched dates
    runs/       append-only log: one row per run and phase

A run is logged when its merge is published (``merged``).  Before that,
the merge output is prepared in ``merged/`` from the fact as it was before
the run and from staging, then published by a plain partition overwrite.
Staged rows carry their run time, so a staging newer than the last logged
run marks an unfinished run; a run stopped at any point can be finished
later with exactly the same result.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from admart.functions.time import FLOOR

RUN_LOG_SCHEMA = StructType([
    StructField("run_ts", TimestampNTZType()),
    StructField("phase", StringType()),
    StructField("staged_rows", LongType()),
    StructField("updated_rows", LongType()),
    StructField("inserted_rows", LongType()),
    StructField("watermark_before", TimestampNTZType()),
    StructField("watermark_after", TimestampNTZType()),
    StructField("reason", StringType()),
])


@dataclass(frozen=True)
class RunRecord:
    run_ts: dt.datetime
    phase: str
    staged_rows: int | None = None
    updated_rows: int | None = None
    inserted_rows: int | None = None
    watermark_before: dt.datetime | None = None
    watermark_after: dt.datetime | None = None
    reason: str | None = None


class FactStore:
    """One fact's tables below ``root``; ``schema`` is the stored schema."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.fact_path = f"{self.root}/fact"
        self.staging_path = f"{self.root}/staging"
        self.log_path = f"{self.root}/runs"

    def merged_path(self, run_ts: dt.datetime) -> str:
        return f"{self.root}/merged/run={run_ts:%Y%m%dT%H%M%S%f}"

    # -- reading -----------------------------------------------------------
    def _read(self, path: str, schema: StructType) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as error:
            if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
                return None
            raise

    def fact(self) -> DataFrame:
        """The fact table (empty, with its schema, before the first merge)."""
        df = self._read(self.fact_path, self.schema)
        if df is None:
            return self.spark.createDataFrame([], self.schema)
        return df.select(*self.schema.names)

    def staging(self) -> DataFrame:
        staging_schema = StructType(
            [f for f in self.schema.fields if f.name != "update_timestamp"])
        df = self._read(self.staging_path, staging_schema)
        if df is None:
            raise FileNotFoundError(f"no staging table at {self.staging_path}")
        return df

    def staged_run(self) -> tuple[dt.datetime, int] | None:
        """(run time, rows) of the staging table on disk, or None when there
        is no staging or it is empty (staged rows carry their run time as
        ``snapshot_timestamp``)."""
        try:
            staging = self.staging()
        except FileNotFoundError:
            return None
        row = staging.agg(F.max("snapshot_timestamp"), F.count(F.lit(1))).first()
        return (row[0], int(row[1])) if row[1] else None

    def watermark(self) -> dt.datetime:
        """Greatest snapshot_timestamp of the fact, or 1900-01-01 if empty."""
        df = self._read(self.fact_path, self.schema)
        if df is None:
            return FLOOR
        value = df.agg(F.max("snapshot_timestamp")).first()[0]
        return value or FLOOR

    def runs(self) -> list[RunRecord]:
        df = self._read(self.log_path, RUN_LOG_SCHEMA)
        if df is None:
            return []
        return [RunRecord(**row.asDict()) for row in df.collect()]

    # -- writing -----------------------------------------------------------
    def write_staging(self, df: DataFrame) -> None:
        """Replace staging with this run's rows, even when there are none."""
        df.write.mode("overwrite").parquet(self.staging_path)

    def write_merged(self, df: DataFrame, run_ts: dt.datetime) -> None:
        df.write.mode("overwrite").parquet(self.merged_path(run_ts))

    def read_merged(self, run_ts: dt.datetime) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            self.merged_path(run_ts))

    def publish(self, df: DataFrame) -> None:
        """Overwrite exactly the business dates present in ``df``.

        The rows are rebalanced by date first: adaptive execution splits a
        large date over several tasks and packs small ones together, so each
        date gets a few well-sized files instead of one per task."""
        (df.select(*self.schema.names).hint("rebalance", "business_date").write
         .mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("business_date")
         .parquet(self.fact_path))

    def replace_fact(self, df: DataFrame) -> None:
        """Replace the whole fact, dates that ``df`` lacks included."""
        (df.select(*self.schema.names).hint("rebalance", "business_date").write
         .mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("business_date").parquet(self.fact_path))

    def is_prepared(self, run_ts: dt.datetime) -> bool:
        """Whether the merge output of a run was completely written (the
        writer's commit leaves a success marker)."""
        return self._read_marker(f"{self.merged_path(run_ts)}/_SUCCESS")

    def _read_marker(self, path: str) -> bool:
        try:
            self.spark.read.text(path)
            return True
        except AnalysisException as error:
            if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
                return False
            raise

    def log(self, record: RunRecord, restart: bool = False) -> None:
        """Add a record to the run log, or start the log anew with it."""
        row = self.spark.createDataFrame([tuple(record.__dict__.values())],
                                         RUN_LOG_SCHEMA)
        row.coalesce(1).write.mode("overwrite" if restart else "append").option(
            "partitionOverwriteMode", "static").parquet(self.log_path)

