"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job of the library assumes: UTC session time, adaptive
# execution (runtime join strategy, partition coalescing, skew splitting) and
# dynamic partition overwrite so fact merges replace only the dates they touch.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "admart", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime (SQL) defaults to an existing session."""
    for key, value in DEFAULT_CONF.items():
        spark.conf.set(key, value)


@contextmanager
def sql_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Apply one runtime (SQL) setting to the jobs started inside the block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Staging tables, facts and run logs of a job live below it, so every
    executor can reach them and they outlive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a "
            "folder shared by all executors")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the work root for one job run."""
    return f"{work_root(spark)}/admart/{label}-{uuid.uuid4().hex[:12]}"
