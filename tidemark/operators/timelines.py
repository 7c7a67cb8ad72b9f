"""Point-in-time operators: SCD Type 2 validity periods and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.stamps import epoch_micros
from tidemark.operators.running import (
    SLICE_COLUMN,
    AdjacentValue,
    RunningAggregate,
    hot_key_slices,
    with_running_aggregates,
)


def build_state_periods(
    states: DataFrame,
    key: str,
    time_col: str,
    state_cols: Sequence[str],
    shaped_like: DataFrame | None = None,
) -> DataFrame:
    """Collapse each key's consecutive equal states into validity periods, using null-safe equality.

    `states` must have one row per key and integer `time_col`. The result has a 1-based `period_no`,
    the `state_cols`, `valid_from`, and `valid_to`, which is null for a key's last period.
    Pass `shaped_like` to detect hot keys on a cheaper input with the same keys and timestamps.
    """
    state = F.struct(*state_cols)
    sliced = states.withColumn(
        SLICE_COLUMN, hot_key_slices(shaped_like or states, [key], [time_col])
    )
    with_previous = with_running_aggregates(
        sliced, [key], [time_col], _previous=AdjacentValue(state)
    )
    period_starts = with_previous.filter(~state.eqNullSafe(F.col("_previous")))
    periods = with_running_aggregates(
        period_starts,
        [key],
        [time_col],
        _earlier=RunningAggregate("sum", F.lit(1)),
        valid_to=AdjacentValue(F.col(time_col), "after"),
    )
    period_no = F.expr("int(_earlier + 1) AS period_no")
    return periods.select(
        key, period_no, *state_cols, F.col(time_col).alias("valid_from"), "valid_to"
    )


def as_of_join(
    probes: DataFrame, events: DataFrame, on: str, probe_time: str, event_time: str
) -> DataFrame:
    """Join each probe row to the latest event with the same `on` key at or before the probe's time.

    Adds `event`, a struct of the event's non-key columns or null, and `later_events`, the number of
    events strictly after the probe. Ties between events go to the smallest struct. Keys and times
    must not be null. The inputs are unioned into one timeline, which avoids a many-to-many join.
    """
    event_struct = F.struct(*[name for name in events.columns if name != on])
    event_rows = events.select(
        on, epoch_micros(F.col(event_time)).alias("_time"), event_struct.alias("_event")
    )
    probe_rows = probes.select(
        on,
        epoch_micros(F.col(probe_time)).alias("_time"),
        F.struct("*").alias("_probe"),
    )
    # Events sort before probes with the same timestamp. The hash lets a hot timestamp span several slices.
    tiebreaker = F.expr(
        "IF(_probe IS NULL, -1L - abs(bigint(hash(_event))), abs(bigint(hash(_probe))))"
    )
    timeline = event_rows.unionByName(probe_rows, allowMissingColumns=True).withColumn(
        "_turn", tiebreaker
    )
    order_by = ["_time", "_turn"]
    with_latest_event = with_running_aggregates(
        timeline.withColumn(SLICE_COLUMN, hot_key_slices(timeline, [on], order_by)),
        [on],
        order_by,
        _latest=RunningAggregate(
            "min",
            F.expr("IF(_probe IS NULL, struct(~_time AS age, _event AS event), NULL)"),
        ),
        later_events=RunningAggregate("sum", F.expr("int(_probe IS NULL)"), "after"),
    )
    return with_latest_event.filter("_probe IS NOT NULL").select(
        "_probe.*", "_latest.event", "later_events"
    )
