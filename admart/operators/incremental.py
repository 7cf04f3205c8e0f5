"""Incremental selection: load windows, newest row per key, newest load.

Every raw row carries ``create_timestamp``, the time it was loaded, which also
identifies its batch.  A run stages the rows loaded between the fact's high
watermark and the run time, and within them keeps the newest row per key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admart.functions.time import to_datetime, ts_lit
from admart.schemas import LOAD_TS


# Raw tables written by this library lie in one folder for each load date.
LOAD_DATE = "load_date"


def _in_load_dates(df: DataFrame, condition: Column, ts: str) -> DataFrame:
    """Read only the load-date folders that ``condition`` allows, where the
    load time's metadata says that the table has such folders (Spark finds
    their column below the projection that drops it)."""
    return df.where(condition) if df.schema[ts].metadata.get(LOAD_DATE) else df


def load_window(df: DataFrame, start, finish, ts: str = LOAD_TS) -> DataFrame:
    """Rows loaded in ``[start, finish]``, both ends included.

    The bounds are literals, so the filter is pushed into the Parquet scan,
    and their dates prune the folders of a table partitioned by load date.
    """
    dates = F.col(LOAD_DATE).between(F.to_date(ts_lit(start)), F.to_date(ts_lit(finish)))
    return _in_load_dates(df, dates, ts).where(F.col(ts).between(ts_lit(start), ts_lit(finish)))


def loaded_by(df: DataFrame, as_of, ts: str = LOAD_TS) -> DataFrame:
    """Rows loaded at or before ``as_of``."""
    dates = F.col(LOAD_DATE) <= F.to_date(ts_lit(as_of))
    return _in_load_dates(df, dates, ts).where(F.col(ts) <= ts_lit(as_of))


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def newest_first(keys: Sequence[str], tie_break: Sequence[str | Column] = (),
                 ts: str = LOAD_TS) -> Column:
    """``row_number()`` per key, newest load first, ties by ``tie_break``
    ascending with nulls first (names; a Column orders as given)."""
    if all(isinstance(c, str) for c in tie_break):
        # One expression for the whole window: cheap to build for wide rows.
        order = ", ".join([f"{_quote(ts)} DESC"]
                          + [f"{_quote(c)} ASC NULLS FIRST" for c in tie_break])
        return F.expr(f"row_number() OVER (PARTITION BY "
                      f"{', '.join(_quote(k) for k in keys)} ORDER BY {order})")
    order = [F.col(c).asc_nulls_first() if isinstance(c, str) else c
             for c in tie_break]
    window = Window.partitionBy(*keys).orderBy(F.col(ts).desc(), *order)
    return F.row_number().over(window)


def latest_rows(df: DataFrame, keys: Sequence[str],
                tie_break: Sequence[str | Column] = (),
                ts: str = LOAD_TS) -> DataFrame:
    """Keep one row per key: the newest load's row.

    Rows of the newest load that tie are ordered by ``tie_break`` (ascending,
    nulls first) and the first is kept, so runs repeat exactly.  Catalyst
    plans ``row_number() = 1`` as a window group limit that also runs before
    the shuffle, so only each map task's best row per key is shuffled.
    """
    return (df.withColumn("_rank", newest_first(keys, tie_break, ts))
            .where(F.col("_rank") == 1)
            .drop("_rank"))


def same(left: Column, right: Column) -> Column:
    """``left = right``, checked on the rows that a join has matched by its
    other columns.  As a range it is no join key, so a side that is already
    distributed by those other columns is not shuffled again."""
    return left.between(right, right)


def other_columns(df: DataFrame, *exclude: str | Sequence[str]) -> list[str]:
    """The columns of ``df`` in table order, less the given ones."""
    skip: set[str] = set()
    for item in exclude:
        skip.update([item] if isinstance(item, str) else item)
    return [c for c in df.columns if c not in skip]


def deciding(tie_break: Sequence[str], used: Sequence[str] | None) -> list[str]:
    """The part of ``tie_break`` that settles the ``used`` columns (all of it
    for None).

    Rows that tie up to the last used column agree in all used columns, so it
    does not matter which of them is kept, and the columns after it need not
    be read.
    """
    if used is None:
        return list(tie_break)
    last = max((at for at, name in enumerate(tie_break, 1) if name in used), default=0)
    return list(tie_break[:last])


# Loads arrive every few days, so the newest load by a time is first looked
# for this far back; only when that finds nothing is all history read.
RECENT_LOADS = dt.timedelta(days=31)


def newest_load_time(df: DataFrame, as_of=None,
                     ts: str = LOAD_TS) -> dt.datetime | None:
    """Greatest load time of the table (at or before ``as_of``).

    With ``as_of``, the recent window is searched first: its bounds are
    pushed into the scan, so a table partitioned by load date reads only its
    last partitions.  One value returns to the driver; it is then used as a
    literal so the filter of :func:`newest_load` reaches the scan.
    """
    if as_of is None:
        return df.agg(F.max(ts)).first()[0]
    as_of = to_datetime(as_of)
    recent = load_window(df, as_of - RECENT_LOADS, as_of, ts)
    newest = recent.agg(F.max(ts)).first()[0]
    if newest is None:
        newest = loaded_by(df, as_of, ts).agg(F.max(ts)).first()[0]
    return newest


def newest_load(df: DataFrame, as_of=None, ts: str = LOAD_TS) -> DataFrame:
    """Rows of the table's single newest load (at or before ``as_of``),
    across all accounts and days; empty when nothing was loaded."""
    newest = newest_load_time(df, as_of, ts)
    if newest is None:
        return df.where(F.lit(False))
    date = F.col(LOAD_DATE) == F.to_date(ts_lit(newest))
    return _in_load_dates(df, date, ts).where(F.col(ts) == ts_lit(newest))
