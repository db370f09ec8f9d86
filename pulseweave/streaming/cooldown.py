"""Notifies staff once per patient and finding, and suppresses repeat alerts during a cooldown period.

Whether an alert triggers a notification depends on the previous notification, which would force all alerts for a key
into one task. To avoid this skew, alerts are split into time blocks. Only a few alerts can be a block's first
notification, so each block independently computes its final state for each candidate. A sequential scan over these
small summaries yields each block's actual initial state, and the blocks then select their notifications in parallel.

A key's cooldown state (the ``wait`` column) has two fields: ``quiet_until``, the time the cooldown expires, and
``held``, the number of alerts suppressed since the last notification.
"""

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    get,
    inline,
    lit,
    pandas_udf,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
)

from pulseweave import schemas
from pulseweave.functions.clock import HOUR, MIN_TIMESTAMP_MICROS, SECOND
from pulseweave.functions.numbers import floor_div
from pulseweave.operators.sizing import cached, lookup_join
from pulseweave.sinks.folders import DatePartitionedTable
from pulseweave.sources.replay import Replay, assign_balanced_deliveries
from pulseweave.sources.tables import load_table
from pulseweave.sources.workspace import create_scratch_path
from pulseweave.streaming.carried_state import KeyedStateStore
from pulseweave.streaming.runner import (
    NO_PAUSE,
    TRIGGER_S,
    MicroBatch,
    StreamJob,
    start_foreach_batch,
)

COOLDOWN_S = 300

NOTIFICATION_SCHEMA = schemas.build_schema(
    alert_id=schemas.BIGINT,
    patient_id=schemas.STRING,
    arrhythmia_type=schemas.STRING,
    window_start=schemas.TIMESTAMP,
    severity=schemas.STRING,
    held_before=schemas.BIGINT,
)

_COOLDOWN_KEY = ["patient_id", "arrhythmia_type"]
_ALERT_COLUMNS = ["alert_id", *_COOLDOWN_KEY, "window_start", "severity"]
_BLOCK_SPAN = 6 * HOUR

# Per-key cooldown state at the start of each block in a batch. The row with a null ``block`` holds the final state.
_COOLDOWN_STATE_SCHEMA = schemas.build_schema(
    patient_id=schemas.STRING,
    arrhythmia_type=schemas.STRING,
    block=schemas.BIGINT,
    wait=schemas.build_schema(quiet_until=schemas.BIGINT, held=schemas.BIGINT),
)


def _find_notification_indices(
    times: np.ndarray, quiet_until: int, cooldown: int
) -> list[int]:
    """Return the indices of the timestamps that trigger a notification. ``times`` must be sorted ascending."""
    indices = []
    while (index := times.searchsorted(quiet_until)) < len(times):
        indices.append(index)
        quiet_until = times[index] + cooldown
    return indices


def _compute_block_outcomes(
    times: np.ndarray, counts: np.ndarray, start: int, carried_until: int, cooldown: int
) -> list[dict]:
    """Return each candidate time ``at`` for a block's first notification, with the resulting final state.

    The block's initial cooldown either comes from the previous batch or expires within one cooldown of ``start``.
    """
    candidate_indices = {
        *range(times.searchsorted(start + cooldown) + 1),
        times.searchsorted(carried_until),
    } - {len(times)}
    outcomes = []
    for candidate_time in times[sorted(candidate_indices)]:
        last_index = _find_notification_indices(times, candidate_time, cooldown)[-1]
        outcomes.append(
            {
                "at": candidate_time,
                "quiet_until": times[last_index] + cooldown,
                "held": counts[last_index:].sum() - 1,
            }
        )
    return outcomes


def _select_block_notifications(
    times: np.ndarray, counts: np.ndarray, quiet_until: int, held: int, cooldown: int
) -> list[dict]:
    """Given a block's initial state, return each notification's index and the number of alerts suppressed before it."""
    indices = _find_notification_indices(times, quiet_until, cooldown)
    alert_offsets = held + (counts.cumsum() - counts)[indices]
    return [
        {"place": index, "held_before": gap - 1}
        for index, gap in zip(indices, np.diff(alert_offsets, prepend=-1))
    ]


def _group_into_blocks(alerts: DataFrame, span: int = _BLOCK_SPAN) -> DataFrame:
    """Group alerts by key and ``block`` start time into sorted ``windows``, each with its first alert and count."""
    return (
        alerts.groupBy(*_COOLDOWN_KEY, unix_micros("window_start").alias("at"))
        .agg(
            F.min(struct("alert_id", "severity")).alias("first"),
            count("*").alias("count"),
        )
        .groupBy(*_COOLDOWN_KEY, (floor_div(col("at"), span) * span).alias("block"))
        .agg(
            sort_array(
                collect_list(struct("at", "count", "first.alert_id", "first.severity"))
            ).alias("windows"),
            F.sum("count").alias("count"),
        )
    )


def _advance_cooldown_state(state: Column, block: Column) -> Column:
    outcome = get(
        F.filter(
            block["outcomes"], lambda outcome: outcome["at"] >= state["quiet_until"]
        ),
        0,
    )
    return coalesce(
        outcome.dropFields("at"),
        state.withField("held", state["held"] + block["count"]),
    )


def _propagate_cooldown_states(
    blocks: DataFrame, previous_state: DataFrame, cooldown: int
) -> DataFrame:
    """Compute each key's cooldown state before every block and after the last, starting from ``previous_state``."""

    @pandas_udf("array<struct<at: long, quiet_until: long, held: long>>")
    def outcomes_udf(
        times: pd.Series, counts: pd.Series, start: pd.Series, carried_until: pd.Series
    ) -> pd.Series:
        return pd.Series(
            map(
                _compute_block_outcomes,
                times,
                counts,
                start,
                carried_until,
                repeat(cooldown),
            ),
            dtype=object,
        )

    default_state = struct(lit(MIN_TIMESTAMP_MICROS), lit(0)).cast(
        _COOLDOWN_STATE_SCHEMA["wait"].dataType
    )
    summaries = (
        lookup_join(blocks, previous_state, _COOLDOWN_KEY, salt_by="block", how="left")
        .withColumn("wait", coalesce("wait", default_state))
        .withColumn(
            "outcomes",
            outcomes_udf("windows.at", "windows.count", "block", "wait.quiet_until"),
        )
        .select(
            *_COOLDOWN_KEY,
            "wait",
            struct("block", "count", "outcomes").alias("summary"),
        )
    )
    states = aggregate(
        "summaries",
        array("wait"),
        lambda acc, block: array_append(
            acc, _advance_cooldown_state(element_at(acc, -1), block)
        ),
    )
    return (
        summaries.groupBy(*_COOLDOWN_KEY)
        .agg(
            any_value("wait").alias("wait"),
            sort_array(collect_list("summary")).alias("summaries"),
        )
        .select(
            *_COOLDOWN_KEY,
            inline(arrays_zip("summaries.block", states)).alias("block", "wait"),
        )
    )


def _select_notifications(
    blocks: DataFrame, states: DataFrame, cooldown: int
) -> DataFrame:
    """Return the alerts that trigger a notification, each with the number of alerts suppressed before it."""

    @pandas_udf("array<struct<place: int, held_before: long>>")
    def notifications_udf(
        times: pd.Series, counts: pd.Series, quiet_until: pd.Series, held: pd.Series
    ) -> pd.Series:
        return pd.Series(
            map(
                _select_block_notifications,
                times,
                counts,
                quiet_until,
                held,
                repeat(cooldown),
            ),
            dtype=object,
        )

    return (
        blocks.hint("merge")
        .join(states, [*_COOLDOWN_KEY, "block"])
        .select(
            *_COOLDOWN_KEY,
            "windows",
            inline(
                notifications_udf(
                    "windows.at", "windows.count", "wait.quiet_until", "wait.held"
                )
            ),
        )
        .withColumn("window", get("windows", "place"))
        .select(
            *_COOLDOWN_KEY,
            "window.*",
            timestamp_micros("window.at").alias("window_start"),
            "held_before",
        )
        .select(*NOTIFICATION_SCHEMA.names)
    )


def start_notifications(
    alerts: DataFrame,
    folder: str,
    trigger_s: int | None = TRIGGER_S,
    cooldown_s: int = COOLDOWN_S,
    span: int = _BLOCK_SPAN,
) -> StreamJob:
    """Write each notification exactly once. Late alerts that predate their key's last notification are suppressed."""
    if cooldown_s <= 0:
        raise ValueError("the cooldown must be positive")
    spark = alerts.sparkSession
    cooldown = cooldown_s * SECOND
    state_store = KeyedStateStore(
        spark,
        f"{folder}/waits",
        _COOLDOWN_STATE_SCHEMA,
        _COOLDOWN_KEY,
        lasting="block IS NULL",
    )
    output = DatePartitionedTable(
        spark, f"{folder}/rows", NOTIFICATION_SCHEMA, ["alert_id"]
    )

    def process_batch(batch: MicroBatch) -> None:
        with cached(_group_into_blocks(batch.rows, span)) as blocks:
            previous_state = state_store.before(
                batch.number, blocks.select(*_COOLDOWN_KEY)
            ).drop("block")
            state_store.save(
                batch.number,
                _propagate_cooldown_states(blocks, previous_state, cooldown),
            )
            with cached(
                _select_notifications(blocks, state_store.after(batch.number), cooldown)
            ) as notifications:
                output.append(
                    notifications, notifications.count(), batch.maybe_repeated
                )

    query = start_foreach_batch(
        alerts.select(*_ALERT_COLUMNS), process_batch, folder, trigger_s
    )
    return StreamJob(query, lambda: output.read().select(*NOTIFICATION_SCHEMA.names))


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notify staff once per patient and finding, suppressing repeat alerts for five minutes."""
    alerts = load_table(spark, data_dir, "alert_log").select(*_ALERT_COLUMNS)
    replay = Replay(alerts, assign_balanced_deliveries(alerts, "window_start"))
    return start_notifications(
        replay.stream(), create_scratch_path(spark, "notifications"), NO_PAUSE
    ).feed(replay)
