"""Windowed aggregation with per-patient watermarks, since Spark's watermark is global.

The state holds each patient's open windows and two timestamps: ``newest``, the maximum event time, and ``settled``,
which excludes the last packet because it may continue in the next batch. A window is emitted when ``newest``
closes it, and retained in state until ``settled`` does. In the rare case that the rest of a packet updates the
window in between, it is emitted again, and readers keep the row with the highest sample count.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from pulseweave import schemas
from pulseweave.functions.clock import SECOND, add_micros
from pulseweave.operators.arrival import compute_arrival_watermarks
from pulseweave.operators.latest import WINDOW_KEY, get_latest_per_key
from pulseweave.operators.sizing import cached, lookup_join
from pulseweave.operators.windows import (
    LATENESS_S,
    STANDARD_WINDOW,
    SlidingWindowSpec,
    is_annotated,
)
from pulseweave.sinks.folders import DatePartitionedTable
from pulseweave.sources.replay import Replay, assign_balanced_deliveries
from pulseweave.sources.tables import load_table
from pulseweave.sources.topic import load_samples
from pulseweave.sources.workspace import create_scratch_path
from pulseweave.streaming.carried_state import KeyedStateStore
from pulseweave.streaming.runner import (
    NO_PAUSE,
    TRIGGER_S,
    MicroBatch,
    StreamJob,
    start_foreach_batch,
)

_COUNTS_SCHEMA = schemas.build_schema(
    patient_id=schemas.STRING,
    window_start=schemas.TIMESTAMP,
    sample_count=schemas.BIGINT,
    beat_count=schemas.BIGINT,
)
_OPEN_WINDOW_SCHEMA = schemas.build_schema(
    _COUNTS_SCHEMA, closed=schemas.BOOLEAN, final=schemas.BOOLEAN, due=schemas.BOOLEAN
)
_CLOSED_WINDOW_SCHEMA = schemas.build_schema(
    _COUNTS_SCHEMA, heart_rate_bpm=schemas.DOUBLE
)
_CLOCK_SCHEMA = schemas.build_schema(
    patient_id=schemas.STRING,
    last_arrival=schemas.TIMESTAMP,
    newest=schemas.TIMESTAMP,
    settled=schemas.TIMESTAMP,
)


def _compute_arrival_clocks(samples: DataFrame, clocks: DataFrame) -> DataFrame:
    """Compute the patient's ``clock`` as of each arrival, treating the two state timestamps as synthetic arrivals."""
    state_arrivals = array(
        struct(
            add_micros("last_arrival", -1).alias("arrived_at"),
            col("settled").alias("event_time"),
        ),
        struct(
            col("last_arrival").alias("arrived_at"), col("newest").alias("event_time")
        ),
    )
    arrivals = samples.drop("is_beat").unionByName(
        clocks.select("patient_id", inline(state_arrivals))
    )
    return compute_arrival_watermarks(arrivals, ["patient_id"], "clock")


def _advance_clocks(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("patient_id").agg(
        F.max("arrived_at").alias("last_arrival"),
        F.max("newest").alias("newest"),
        timestamp_micros(F.max("clock")).alias("settled"),
    )


def _count_on_time_samples(
    samples: DataFrame,
    arrivals: DataFrame,
    window_spec: SlidingWindowSpec,
    lateness_s: int,
) -> DataFrame:
    """Return the partial sample and beat counts to add to each window, excluding late samples."""
    is_late = unix_micros("event_time") < col("clock") - lateness_s * SECOND
    return (
        samples.join(arrivals, ["patient_id", "arrived_at"])
        .filter(~coalesce(is_late, lit(False)))
        .groupBy("patient_id", window_spec.pane("event_time").alias("pane"))
        .agg(count("*").alias("sample_count"), count_if("is_beat").alias("beat_count"))
        .withColumn("window", window_spec.covering("pane"))
        .select(
            "patient_id",
            col("window.start").alias("window_start"),
            "sample_count",
            "beat_count",
        )
    )


def _update_window_state(
    previous_state: DataFrame,
    new_counts: DataFrame,
    clocks: DataFrame,
    close_after_s: int,
) -> DataFrame:
    """Merge new counts into the window state, marking windows ``due`` if they just closed or changed after closing."""

    def is_closed_by(clock_col: str) -> Column:
        return coalesce(
            add_micros("window_start", close_after_s * SECOND) <= col(clock_col),
            lit(False),
        )

    totals = (
        previous_state.unionByName(
            new_counts.withColumn("closed", lit(False)), allowMissingColumns=True
        )
        .groupBy(*WINDOW_KEY)
        .agg(
            F.sum("sample_count").alias("sample_count"),
            F.sum("beat_count").alias("beat_count"),
            bool_and("closed").alias("written"),
        )
    )
    return lookup_join(
        totals, clocks, "patient_id", salt_by="window_start"
    ).withColumns(
        {
            "closed": is_closed_by("newest"),
            "final": is_closed_by("settled"),
            "due": is_closed_by("newest") & ~col("written"),
        }
    )


def start_own_clock_windows(
    samples: DataFrame,
    folder: str,
    trigger_s: int | None = TRIGGER_S,
    shape: SlidingWindowSpec = STANDARD_WINDOW,
    lateness_s: int = LATENESS_S,
) -> StreamJob:
    """Start a stream that emits windows as each patient's watermark closes them. Samples must be in arrival order."""
    spark = samples.sparkSession
    clock_store = KeyedStateStore(
        spark, f"{folder}/clocks", _CLOCK_SCHEMA, ["patient_id"]
    )
    window_store = KeyedStateStore(
        spark,
        f"{folder}/open_windows",
        _OPEN_WINDOW_SCHEMA,
        ["patient_id"],
        lasting="NOT final",
    )
    output_table = DatePartitionedTable(
        spark, f"{folder}/rows", _CLOSED_WINDOW_SCHEMA, [*WINDOW_KEY, "sample_count"]
    )

    def process_batch(batch: MicroBatch) -> None:
        batch_id = batch.number
        close_after_s = shape.length_s + lateness_s
        with cached(batch.rows) as batch_df, cached(
            batch_df.select("patient_id").distinct()
        ) as patients:
            with cached(
                _compute_arrival_clocks(
                    batch_df, clock_store.before(batch_id, patients)
                )
            ) as arrivals:
                clock_store.save(batch_id, _advance_clocks(arrivals))
                new_counts = _count_on_time_samples(
                    batch_df, arrivals, shape, lateness_s
                )
                window_store.save(
                    batch_id,
                    _update_window_state(
                        window_store.before(batch_id, patients),
                        new_counts,
                        clock_store.after(batch_id),
                        close_after_s,
                    ),
                )
        due_windows = (
            window_store.after(batch_id)
            .filter("due")
            .withColumn("heart_rate_bpm", shape.heart_rate(col("beat_count")))
        )
        output_table.append(due_windows, due_windows.count(), batch.maybe_repeated)

    identified_df = samples.filter(col("patient_id").isNotNull())
    input_df = identified_df.select(
        "patient_id", "arrived_at", "event_time", is_annotated().alias("is_beat")
    )
    query = start_foreach_batch(input_df, process_batch, folder, trigger_s)
    return StreamJob(
        query,
        lambda: get_latest_per_key(
            output_table.read().drop("window_date"), WINDOW_KEY, "sample_count"
        ),
    )


def stream_per_patient_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window samples with per-patient watermarks, so one device's clock skew cannot drop other patients' windows."""
    delivery_id = assign_balanced_deliveries(
        load_table(spark, data_dir, "sample_messages"), "arrived_at"
    )
    replay = Replay(
        load_samples(spark, data_dir, ("patient_id", "annotation")), delivery_id
    )
    return start_own_clock_windows(
        replay.stream(), create_scratch_path(spark, "own-clock"), NO_PAUSE
    ).feed(replay)
