"""Validity intervals from per-load states (slowly changing history).

Given one state per entity and load, consecutive loads with an equal state
are merged into one interval ``[valid_from, valid_to)``; ``valid_to`` is the
first load of the next interval, NULL for the current one.  Intervals of an
entity neither overlap nor leave gaps.  Windows are partitioned by entity,
so each entity's few loads are processed together and entities spread
evenly over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(states: DataFrame, entity: str, ts: str,
                       state: Sequence[str]) -> DataFrame:
    """Merge runs of equal ``state`` (NULLs equal) per ``entity`` over ``ts``."""
    order = Window.partitionBy(entity).orderBy(ts)
    changed = reduce(lambda a, b: a | b,
                     [~F.col(c).eqNullSafe(F.lag(c).over(order)) for c in state])
    first = F.lag(ts).over(order).isNull()
    marked = states.withColumn("_new_run", F.when(first | changed, 1).otherwise(0))
    runs = marked.withColumn(
        "_run", F.sum("_new_run").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    intervals = runs.groupBy(entity, "_run", *state).agg(F.min(ts).alias("valid_from"))
    next_start = F.lead("valid_from").over(Window.partitionBy(entity).orderBy("valid_from"))
    return intervals.select(entity, *state, "valid_from", next_start.alias("valid_to"))
