"""Laws of the refresh cycle on the smallest tables."""

from __future__ import annotations

import datetime as dt
import tempfile
from dataclasses import replace

import pytest

from admart import schemas as S
from admart.plans.refresh import PERFORMANCE, SCHEDULE, FactRefresher, RunInterrupted
from admart.sources.store import RunRecord
from admart.sources.tables import RawReports
from tests.compare import spark_rows

RUNS = SCHEDULE[:4]
FROZEN = [c for c in S.PERFORMANCE_VIEW
          if c not in S.RESTATED_COLUMNS and c not in S.PERFORMANCE_KEY]


def _refresher(spark, folder, root=None):
    return FactRefresher(spark, RawReports(spark, folder), PERFORMANCE,
                         root or tempfile.mkdtemp(prefix="fact-"))


@pytest.fixture(scope="module")
def history(spark, sf0001):
    """The fact after each of the first runs, as collected rows."""
    job = _refresher(spark, sf0001)
    facts = []
    for run in RUNS:
        job.run(run)
        facts.append({tuple(r[k] for k in S.PERFORMANCE_KEY): r
                      for r in job.store.fact().collect()})
    return job, facts


def test_watermark_never_falls_and_moves_only_through_merges(history):
    job, _ = history
    merged = [r for r in job.log if r.phase == "merged"]
    marks = [r.watermark_after for r in merged]
    assert marks == sorted(marks)
    for record in merged:
        expected = record.run_ts if record.staged_rows else record.watermark_before
        assert record.watermark_after == expected


def test_frozen_columns_never_change_after_insertion(history):
    _, facts = history
    final = facts[-1]
    for earlier in facts[:-1]:
        assert set(earlier) <= set(final)
        for key, row in earlier.items():
            assert [row[c] for c in FROZEN] == [final[key][c] for c in FROZEN]


def test_empty_run_changes_nothing(spark, sf0001):
    job = _refresher(spark, sf0001)
    job.run(RUNS[0])
    before = spark_rows(job.store.fact())
    record = job.run(RUNS[0] + dt.timedelta(hours=1))
    assert record.staged_rows == 0
    assert record.watermark_after == RUNS[0]
    assert spark_rows(job.store.fact()) == before


def test_rerunning_a_schedule_is_a_no_op(spark, sf0001):
    job = _refresher(spark, sf0001)
    job.run_schedule(RUNS[:2])
    before = spark_rows(job.store.fact())
    again = _refresher(spark, sf0001, job.store.root)
    assert again.run_schedule(RUNS[:2]) == []
    assert spark_rows(again.store.fact()) == before


@pytest.mark.parametrize("phase", ["staged", "prepared"])
def test_stop_and_resume_equals_uninterrupted(spark, sf0001, phase):
    straight = _refresher(spark, sf0001)
    straight.run_schedule(RUNS)
    stopped = _refresher(spark, sf0001)
    stopped.run_schedule(RUNS[:2])
    with pytest.raises(RunInterrupted):
        stopped.run(RUNS[2], stop_after=phase)
    restarted = _refresher(spark, sf0001, stopped.store.root)
    restarted.run_schedule(RUNS)
    assert spark_rows(restarted.store.fact()) == spark_rows(straight.store.fact())
    merged = [r.run_ts for r in restarted.log if r.phase == "merged"]
    assert merged == RUNS
    assert restarted.pending() is None


def test_rebuild_leaves_nothing_of_the_old_fact(spark, sf0001):
    root = tempfile.mkdtemp(prefix="fact-")
    job = _refresher(spark, sf0001, root)
    job.run_schedule(RUNS)
    # As if the job had stopped right after it began to roll back to the
    # second run: the next start goes on with the rebuild, not with a merge.
    job._record(RunRecord(RUNS[1], "rebuilding"))
    restarted = _refresher(spark, sf0001, root)
    restarted.resume()
    fresh = _refresher(spark, sf0001)
    fresh.backfill(RUNS[1])
    assert spark_rows(restarted.fact()) == spark_rows(fresh.fact())
    assert _refresher(spark, sf0001, root).watermark() == RUNS[1]


def test_next_run_recovers_from_a_rejected_merge(spark, sf0001):
    faulty = [True]

    def build(raw, start, finish, run_ts):
        rows = PERFORMANCE.build(raw, start, finish, run_ts)
        return rows.union(rows) if faulty[0] and run_ts == RUNS[1] else rows

    root, spec = tempfile.mkdtemp(prefix="fact-"), replace(PERFORMANCE, build=build)
    job = FactRefresher(spark, RawReports(spark, sf0001), spec, root)
    job.run(RUNS[0])
    with pytest.raises(Exception, match="match"):
        job.run(RUNS[1])
    faulty[0] = False
    restarted = FactRefresher(spark, RawReports(spark, sf0001), spec, root)
    assert restarted.watermark() == RUNS[0]
    assert [r.reason is not None for r in restarted.log if r.phase == "rejected"] == [True]
    restarted.run(RUNS[2])
    expected = _refresher(spark, sf0001)
    for run in (RUNS[0], RUNS[2]):
        expected.run(run)
    assert spark_rows(restarted.fact()) == spark_rows(expected.fact())


def test_new_dates_are_inserted_without_a_join(spark, sf0001, monkeypatch, capsys):
    job, plans = _refresher(spark, sf0001), []

    def write(rows, run_ts, write_merged=job.store.write_merged):
        capsys.readouterr()
        rows.explain()
        plans.append(capsys.readouterr().out)
        write_merged(rows, run_ts)

    monkeypatch.setattr(job.store, "write_merged", write)
    for run in RUNS[:2]:
        job.run(run)
    assert "Exchange" not in plans[0] and "Join" not in plans[0]
    assert "Union" in plans[1] and "FullOuter" in plans[1]
