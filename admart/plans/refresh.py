"""The incremental refresh cycle of a fact, and the one-pass backfill.

A run at time ``run_ts``:

1. finishes a previous run that stopped between staging and the end of its
   merge (its staging is still on disk; see :mod:`admart.sources.store`);
2. reads the fact's high watermark -- the greatest ``snapshot_timestamp``,
   or 1900-01-01 for an empty fact;
3. builds staging from the raw rows loaded in ``[watermark, run_ts]`` (both
   ends included, so a row loaded exactly at the watermark is read again) and
   replaces the staging table, even with zero rows;
4. merges staging into the fact (:func:`admart.operators.merge.upsert`):
   conversions and return are restated, spend and attributes stay frozen,
   new keys are inserted.  Only the staged business dates are rewritten.

The watermark moves only through merged rows: an empty staging leaves the
fact and the watermark unchanged.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from admart import schemas as S
from admart.functions.time import FLOOR, to_datetime
from admart.operators.merge import DUPLICATE_MATCH, insert, merge_counts, upsert
from admart.plans.performance import kept_hierarchy, performance_staging
from admart.plans.search import search_joined, search_staging
from admart.sources.store import FactStore, RunRecord
from admart.sources.tables import RawReports

# Default schedule of the refresh: one run at noon after each load day of
# the raw tables, plus a catch-up run the day after the last load.
SCHEDULE = [dt.datetime(2026, 1, 31, 12), dt.datetime(2026, 2, 10, 12),
            dt.datetime(2026, 2, 20, 12), dt.datetime(2026, 3, 2, 12),
            dt.datetime(2026, 3, 12, 12), dt.datetime(2026, 3, 22, 12),
            dt.datetime(2026, 4, 1, 12), dt.datetime(2026, 4, 2, 12)]
BACKFILL_RUN = dt.datetime(2026, 4, 2, 12)


@dataclass(frozen=True)
class FactSpec:
    """What distinguishes the two facts: name, staging builder, key, and a
    builder of as many rows as staging has, which reads only their ids."""
    name: str
    build: Callable[[RawReports, object, object, object], DataFrame]
    key: Sequence[str]
    view: Sequence[str]
    build_ids: Callable[[RawReports, object, object, object], DataFrame]


PERFORMANCE = FactSpec("performance", performance_staging,
                       S.PERFORMANCE_KEY, S.PERFORMANCE_VIEW,
                       lambda raw, start, finish, run_ts: kept_hierarchy(raw, start, finish, []))
SEARCH = FactSpec("search", search_staging, S.SEARCH_KEY, S.SEARCH_VIEW,
                  lambda raw, start, finish, run_ts: search_joined(raw, start, finish, run_ts, []))


def run_windows(raw: RawReports, spec: FactSpec, run_times: Sequence,
                start=FLOOR) -> list[tuple[dt.datetime, dt.datetime, int]]:
    """The load window ``(start, run_ts, staged_rows)`` of each scheduled run
    of a refresh starting from watermark ``start``, without writing a fact.

    The watermark moves to a run's time exactly when that run stages rows,
    so counting each run's staging rows reproduces the cycle's windows (one
    aggregate of ids per run instead of a full merge)."""
    windows, watermark = [], to_datetime(start)
    for run_ts in sorted(to_datetime(t) for t in run_times):
        staged = spec.build_ids(raw, watermark, run_ts, run_ts).count()
        windows.append((watermark, run_ts, staged))
        if staged:
            watermark = run_ts
    return windows


class RunInterrupted(RuntimeError):
    """Raised by :meth:`FactRefresher.run` when asked to stop after a phase."""


_SCHEMAS: dict[str, StructType] = {}


def stored_schema(raw: RawReports, spec: FactSpec) -> StructType:
    """The fact's stored schema: staging columns plus ``update_timestamp``.
    Derived once per process by analysing (not running) the staging plan;
    the raw tables have fixed schemas, so it is the same for every folder."""
    if spec.name not in _SCHEMAS:
        staging = spec.build(raw, FLOOR, FLOOR, FLOOR).schema
        _SCHEMAS[spec.name] = StructType(
            list(staging.fields)
            + [StructField("update_timestamp", TimestampNTZType())])
    return _SCHEMAS[spec.name]


class FactRefresher:
    """Runs refresh cycles of one fact stored below ``root``."""

    def __init__(self, spark: SparkSession, raw: RawReports, spec: FactSpec,
                 root: str, count_merges: bool = False):
        self.spark = spark
        # Counting updated and inserted rows costs one more (narrow) pass
        # over the merge output, so it is done only when asked for.
        self.count_merges = count_merges
        self.raw = raw
        self.spec = spec
        self.schema = stored_schema(raw, spec)
        self.store = FactStore(spark, root, self.schema)
        self._log: list[RunRecord] | None = None
        self._dates: dict[dt.datetime, list] = {}
        self._pending: RunRecord | None = None
        self._checked_staging = False

    # -- run log -------------------------------------------------------------
    @property
    def log(self) -> list[RunRecord]:
        if self._log is None:
            order = {"staged": 0, "rejected": 1, "merged": 2, "rebuilding": 3}
            self._log = sorted(self.store.runs(),
                               key=lambda r: (r.run_ts, order[r.phase]))
        return self._log

    def _record(self, record: RunRecord) -> RunRecord:
        self.store.log(record)
        self.log.append(record)
        return record

    def last_merged(self) -> dt.datetime | None:
        merged = [r.run_ts for r in self.log if r.phase == "merged"]
        return max(merged) if merged else None

    def pending(self) -> RunRecord | None:
        """A staged run whose merge did not complete, if any.

        A job knows the runs it staged itself.  A restarted job looks at the
        staging table once: staged rows carry their run time in
        ``snapshot_timestamp``, so a non-empty staging newer than the last
        merged run is unfinished.  (An empty staging needs no merge; its run
        is simply repeated.)"""
        if self._pending is None and not self._checked_staging:
            self._checked_staging = True
            found = self.store.staged_run()
            if found is not None:
                run_ts, rows = found
                done = self.last_merged()
                rejected = any(r.phase == "rejected" and r.run_ts == run_ts for r in self.log)
                if not rejected and (done is None or run_ts > done):
                    self._pending = RunRecord(run_ts, "staged", staged_rows=rows,
                                              watermark_before=self.watermark())
        return self._pending

    def watermark(self) -> dt.datetime:
        """The fact's high watermark.  Every merge records the watermark it
        leaves, so the log answers without scanning the fact; a fact without
        a log (written by other means) is scanned."""
        merged = [r.watermark_after for r in self.log if r.phase == "merged"]
        if merged:
            return max(merged)
        return self.store.watermark()

    # -- phases --------------------------------------------------------------
    def stage(self, run_ts) -> RunRecord:
        """Replace staging with the rows loaded since the watermark.  The row
        count and the business dates are observed while staging is written,
        so they cost no extra pass."""
        run_ts = to_datetime(run_ts)
        watermark = self.watermark()
        staging = self.spec.build(self.raw, watermark, run_ts, run_ts)
        observation = Observation()
        self.store.write_staging(staging.observe(
            observation, F.count(F.lit(1)).alias("rows"),
            F.collect_set("business_date").alias("dates")))
        metrics = observation.get
        self._dates[run_ts] = list(metrics["dates"])
        self._checked_staging = True
        self._pending = RunRecord(run_ts, "staged", staged_rows=int(metrics["rows"]),
                                  watermark_before=watermark)
        return self._pending

    def _staged_dates(self, run_ts: dt.datetime) -> list:
        if run_ts not in self._dates:
            rows = self.store.staging().select("business_date").distinct().collect()
            self._dates[run_ts] = [r[0] for r in rows]
        return self._dates[run_ts]

    def prepare(self, staged: RunRecord) -> RunRecord:
        """Compute the new contents of the staged dates from the fact as it is
        before this run and from the staging on disk."""
        run_ts = staged.run_ts
        if not staged.staged_rows:
            return staged
        staging = self.store.staging()
        dates = self._staged_dates(run_ts)
        fact = self.store.fact().where(F.col("business_date").isin(dates))
        # Only dates that the fact has are joined; the others are new as a whole.
        held = [row[0] for row in fact.select("business_date").distinct().collect()]
        in_fact = F.coalesce(F.col("business_date").isin(held), F.lit(False))
        merged = insert(staging.where(~in_fact), run_ts, self.schema.names)
        if held:
            merged = merged.union(upsert(fact, staging.where(in_fact), self.spec.key, S.RESTATED_COLUMNS,
                                         run_ts, self.schema.names))
        try:
            self.store.write_merged(merged, run_ts)
        except Exception as error:
            if DUPLICATE_MATCH in str(error):
                # The fact is untouched.  The next run drops this staging and
                # builds its own from the same watermark.
                self._record(replace(staged, phase="rejected", reason=DUPLICATE_MATCH))
                self._pending = None
            raise
        return staged

    def publish(self, staged: RunRecord) -> RunRecord:
        """Overwrite the staged dates of the fact with the prepared rows."""
        updated = inserted = None
        if staged.staged_rows:
            merged = self.store.read_merged(staged.run_ts)
            if self.count_merges:
                updated, inserted = merge_counts(merged, staged.run_ts)
            self.store.publish(merged)
            after = staged.run_ts
        else:
            updated = inserted = 0
            after = staged.watermark_before
        record = self._record(replace(staged, phase="merged", updated_rows=updated,
                                      inserted_rows=inserted, watermark_after=after))
        self._pending = None
        return record

    def resume(self) -> RunRecord | None:
        """Finish a run whose merge did not complete, if there is one: publish
        its prepared rows, or prepare them first if that did not finish.  A
        stopped rebuild is started again."""
        for record in self.log:
            if record.phase == "rebuilding":
                return self.backfill(record.run_ts)
        pending = self.pending()
        if pending is None:
            return None
        if pending.staged_rows and not self.store.is_prepared(pending.run_ts):
            self.prepare(pending)
        return self.publish(pending)

    # -- whole runs ----------------------------------------------------------
    def run(self, run_ts, stop_after: str | None = None) -> RunRecord:
        """One full cycle at ``run_ts``.  ``stop_after`` ('staged' or
        'prepared') stops the run after that phase, as a crash would."""
        self.resume()
        staged = self.stage(run_ts)
        if stop_after == "staged":
            raise RunInterrupted(f"stopped after staging {staged.run_ts}")
        self.prepare(staged)
        if stop_after == "prepared":
            raise RunInterrupted(f"stopped before publishing {staged.run_ts}")
        return self.publish(staged)

    def run_schedule(self, run_times: Sequence = SCHEDULE, skip_rejected: bool = False) -> list[RunRecord]:
        """Run every scheduled time not yet merged, in order (restartable).  With
        ``skip_rejected``, a run whose merge is rejected does not end the schedule."""
        self.resume()
        done = self.last_merged()
        results = []
        for run_ts in sorted(to_datetime(t) for t in run_times):
            if done is not None and run_ts <= done:
                continue
            try:
                results.append(self.run(run_ts))
            except Exception as error:
                if not skip_rejected or DUPLICATE_MATCH not in str(error):
                    raise
        return results

    def backfill(self, run_ts=BACKFILL_RUN) -> RunRecord:
        """Rebuild the fact from all raw history loaded by ``run_ts``, all rows
        as inserts (keys repeated in staging are all kept).

        Nothing of an earlier fact survives, and the watermark becomes
        ``run_ts``, also where later runs had been merged.  The log first
        notes the rebuild, so a stopped one is started again as a rebuild."""
        run_ts = to_datetime(run_ts)
        self._record(RunRecord(run_ts, "rebuilding"))
        observation = Observation()
        self.store.write_staging(self.spec.build(self.raw, FLOOR, run_ts, run_ts).observe(
            observation, F.count(F.lit(1)).alias("rows")))
        count = int(observation.get["rows"])
        self.store.replace_fact(self.store.staging().withColumn(
            "update_timestamp", F.lit(None).cast("timestamp_ntz")))
        record = RunRecord(run_ts, "merged", staged_rows=count, updated_rows=0,
                           inserted_rows=count, watermark_before=FLOOR,
                           watermark_after=run_ts if count else FLOOR)
        self.store.log(record, restart=True)
        self._log, self._pending, self._checked_staging = [record], None, True
        return record

    def fact(self) -> DataFrame:
        """The fact's published columns plus ``update_timestamp``."""
        return self.store.fact().select(*self.spec.view, "update_timestamp")
