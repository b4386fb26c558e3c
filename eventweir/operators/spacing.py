"""Downsample each key's timestamps: select the first, then the next at least a given spacing later, and so on.

Each selection depends on the previous one, but a hot key's timestamps must not be collected into a single task.
A timestamp after a gap of at least one spacing is always selected, so the sessions between such gaps are scanned
in parallel, and sessions shorter than the spacing need no scan.

Time is bucketed into steps one spacing wide, starting at the last selected timestamp. In dense data, the next
timestamps to select fall at the very start of their steps, so only the first few of each step are scanned. If a scan
needs a timestamp that was truncated, it stops and another pass resumes from there.

The result is exact. The data a task reads per key is bounded by the time span, and it holds one batch at a time.
"""

import math
from collections.abc import Iterator, Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, struct, when

from eventweir.functions.dates import time_slot_index
from eventweir.operators.sessions import with_sessions
from eventweir.warehouse.scratch import ScratchSpace

TIMESTAMPS_PER_STEP = 512


def downsample(
    points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    spacing: timedelta,
    scratch: ScratchSpace,
    per_step: int = TIMESTAMPS_PER_STEP,
) -> DataFrame:
    """Return the selected rows, numbered from 1 per key in ``taken_no``. Input must be unique by key and timestamp."""
    keyed = points.select(struct(*keys), time_col, struct("*")).toDF(
        "dedup_key", "event_time", "point"
    )
    sessionized = scratch.keep(
        with_sessions(keyed, spacing).selectExpr("point.*", "session_start AS stretch")
    )
    session_keys = [*keys, "stretch"]
    selected = sessionized.filter(col(time_col).eqNullSafe(col("stretch")))
    pending = sessionized.withColumn("origin", col("stretch"))
    while True:
        scan_results = _select_spaced_points(
            _first_points_per_step(pending, session_keys, time_col, spacing, per_step),
            time_col,
            spacing,
        )
        scan_results, metrics = scratch.keep_measured(
            scan_results, n_stopped=count_if("is_stop")
        )
        selected = selected.union(
            scan_results.filter("NOT is_stop").select(sessionized.columns)
        )
        if not metrics["n_stopped"]:
            break
        last_selected = F.max(when(~col("is_stop"), col(time_col))).alias("origin")
        progress = scan_results.groupBy(*session_keys).agg(
            last_selected, bool_or("is_stop").alias("has_stopped")
        )
        pending = sessionized.join(
            progress.filter("has_stopped").drop("has_stopped"), session_keys
        )

    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(time_col)).cast("bigint")
    )
    return selected.drop("stretch").withColumn("taken_no", row_number)


def _first_points_per_step(
    pending: DataFrame,
    keys: Sequence[str],
    time_col: str,
    spacing: timedelta,
    per_step: int,
) -> DataFrame:
    """Return the first ``per_step`` points of each step after the ``origin`` step, sorted by key and timestamp.

    Each point's ``place`` struct holds its ``step``, whether it starts its key's scan (``opens``), and whether it is
    the last point before a possible truncation (``is_last``).
    """
    remaining = pending.withColumn(
        "step", time_slot_index(col(time_col), spacing, col("origin"))
    ).filter("step > 0")
    rank = F.row_number().over(Window.partitionBy(*keys, "step").orderBy(time_col))
    candidates = remaining.withColumn("rank", rank).filter(col("rank") <= per_step)
    starts_scan = F.row_number().over(Window.partitionBy(*keys).orderBy(time_col)) == 1
    position = struct(
        "step", starts_scan.alias("opens"), (col("rank") == per_step).alias("is_last")
    )
    return (
        candidates.withColumn("place", position)
        .drop("origin", "step", "rank")
        .sortWithinPartitions(*keys, time_col)
    )


def _select_spaced_points(
    candidates: DataFrame, time_col: str, spacing: timedelta
) -> DataFrame:
    """Return the selected candidates, plus any at which a scan stopped early, flagged with ``is_stop``."""
    spacing_micros = spacing // timedelta(microseconds=1)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_eligible_time = math.inf
        selected_step = math.inf
        for batch in batches:
            columns = batch[time_col].cast(pa.int64()), *batch["place"].flatten()
            indices, stop_flags = [], []
            for i, (timestamp, step, starts_scan, is_last) in enumerate(
                zip(*(c.to_pylist() for c in columns), strict=True)
            ):
                if starts_scan or timestamp >= next_eligible_time:
                    next_eligible_time = timestamp + spacing_micros
                    selected_step = step
                # Skipping a step's last candidate is safe only if a point in that step was already selected.
                elif is_last and step > selected_step:
                    next_eligible_time = math.inf
                    selected_step = math.inf
                else:
                    continue
                indices.append(i)
                stop_flags.append(next_eligible_time == math.inf)
            if indices:
                yield batch.take(indices).drop_columns("place").append_column(
                    "is_stop", pa.array(stop_flags)
                )

    return candidates.mapInArrow(
        scan_partition,
        candidates.drop("place").schema.toNullable().add("is_stop", "boolean"),
    )
