"""Streaming sessionization that detects the end of a patient's wearing session or an inactive device.

Spark's watermark has millisecond precision, while session end times have microsecond precision. Each batch therefore
merges its rows with the open sessions and compares their exact end times with the maximum timestamp across all keys.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    session_window,
    timestamp_micros,
    unix_micros,
    when,
)

from pulseweave import schemas
from pulseweave.functions.clock import MIN_TIMESTAMP_MICROS, SECOND
from pulseweave.functions.numbers import floor_div
from pulseweave.operators.windows import LATENESS_S, is_annotated
from pulseweave.sinks.folders import DatePartitionedTable
from pulseweave.sources.tables import stream_table
from pulseweave.sources.topic import stream_samples
from pulseweave.sources.workspace import create_scratch_path
from pulseweave.streaming.carried_state import BatchStateStore
from pulseweave.streaming.runner import (
    TRIGGER_S,
    MicroBatch,
    StreamJob,
    start_foreach_batch,
)

SESSION_GAP_S = 30
SILENCE_S = 60


def _merged(intervals: DataFrame, key_col: str, gap_micros: int) -> DataFrame:
    """Merge each key's ``[first, last]`` intervals that are at most ``gap_micros`` apart, and sum their counts.

    Intervals that start in the same gap-sized bucket always share a session, so most are merged before the shuffle.
    """
    count_cols = intervals.drop(key_col, "first", "last").columns
    agg_exprs = (
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        *(F.sum(name).alias(name) for name in count_cols),
    )
    buckets = intervals.groupBy(key_col, floor_div(col("first"), gap_micros)).agg(
        *agg_exprs
    )
    gap_duration = concat(col("last") - col("first") + gap_micros, lit(" microseconds"))
    sessions = buckets.withColumns(
        {"opening": timestamp_micros("first"), "reach": gap_duration}
    )
    return sessions.groupBy(key_col, session_window("opening", col("reach"))).agg(
        *agg_exprs
    )


def _start_sessions(
    df: DataFrame,
    count_conditions: Mapping[str, Column],
    time_exprs: Mapping[str, Column],
    gap_micros: int,
    lateness_micros: int,
    folder: str,
    trigger_s: int | None,
) -> StreamJob:
    """Start a stream that sessionizes each key's rows and counts those matching each of ``count_conditions``.

    The first column of ``df`` is the key and the second is the timestamp. Rows at most ``gap_micros`` apart share a
    session. A session closes once the stream's maximum timestamp is at least ``gap_micros + lateness_micros`` past
    its ``last`` row; a row that is already that far behind on arrival is dropped as late.
    """
    spark, (key_col, time_col) = df.sparkSession, df.columns[:2]
    count_fields = dict.fromkeys(count_conditions, schemas.BIGINT)
    state_schema = schemas.build_schema(
        **{key_col: schemas.STRING},
        first=schemas.BIGINT,
        last=schemas.BIGINT,
        **count_fields,
    )
    schema = schemas.build_schema(
        **{key_col: schemas.STRING},
        **dict.fromkeys(time_exprs, schemas.TIMESTAMP),
        **count_fields,
    )
    state_store = BatchStateStore(spark, f"{folder}/sessions", state_schema)
    output_table = DatePartitionedTable(
        spark,
        f"{folder}/rows",
        schema,
        schema.names[:2],
        schema.names[1],
        "session_date",
    )

    def is_closed_by(sessions: DataFrame) -> Column:
        max_time_micros = sessions.agg(
            coalesce(F.max("last"), lit(MIN_TIMESTAMP_MICROS))
        ).first()[0]
        return col("last") <= max_time_micros - gap_micros - lateness_micros

    def process_batch(batch: MicroBatch) -> None:
        previous_state = state_store.after(batch.number - 1)
        state_store.save(
            batch.number,
            _merged(
                batch.rows.union(previous_state).filter(~is_closed_by(previous_state)),
                key_col,
                gap_micros,
            ),
        )
        sessions = state_store.after(batch.number)
        closed_sessions = sessions.filter(is_closed_by(sessions))
        output_df = closed_sessions.withColumns(
            {name: timestamp_micros(micros) for name, micros in time_exprs.items()}
        )
        output_table.append(output_df, closed_sessions.count(), batch.maybe_repeated)

    indicators = (
        when(condition, 1).otherwise(0) for condition in count_conditions.values()
    )
    intervals = df.select(
        key_col, unix_micros(time_col), unix_micros(time_col), *indicators
    ).toDF(*state_schema.names)
    return StreamJob(
        start_foreach_batch(intervals, process_batch, folder, trigger_s),
        lambda: output_table.read().select(*schema.names),
    )


def start_wearing_sessions(
    samples: DataFrame,
    folder: str,
    trigger_s: int | None = TRIGGER_S,
    gap_s: int = SESSION_GAP_S,
    lateness_s: int = LATENESS_S,
) -> StreamJob:
    """Start a stream that emits each patient session exactly once, when no on-time sample can extend it further."""
    input_df = samples.select("patient_id", "event_time", "annotation", "is_arrhythmia")
    count_conditions = {
        "sample_count": lit(True),
        "beat_count": is_annotated(),
        "arrhythmia_count": col("is_arrhythmia"),
    }
    time_exprs = {"first_sample": col("first"), "last_sample": col("last")}
    return _start_sessions(
        input_df,
        count_conditions,
        time_exprs,
        gap_s * SECOND,
        lateness_s * SECOND,
        folder,
        trigger_s,
    )


def start_silence_alarms(
    messages: DataFrame,
    folder: str,
    trigger_s: int | None = TRIGGER_S,
    silence_s: int = SILENCE_S,
) -> StreamJob:
    """Start a stream that alarms when a key is inactive for over ``silence_s``. Other keys advance the watermark."""
    input_df = messages.filter(col("msg_key").isNotNull()).select(
        "msg_key", "arrived_at"
    )
    time_exprs = {
        "last_seen": col("last"),
        "alarm_at": col("last") + silence_s * SECOND,
    }
    return _start_sessions(
        input_df,
        {"messages_before": lit(True)},
        time_exprs,
        silence_s * SECOND,
        1,
        folder,
        trigger_s,
    )


def stream_monitoring_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each patient's samples into wearing sessions and return the closed sessions."""
    samples = stream_samples(
        spark, data_dir, ("patient_id", "annotation", "is_arrhythmia")
    )
    return start_wearing_sessions(
        samples, create_scratch_path(spark, "sessions"), trigger_s=None
    ).finish()


def stream_silent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alarm when a device stops sending, since an inactive device produces no windows and thus no alerts."""
    messages = stream_table(spark, data_dir, "sample_messages")
    return start_silence_alarms(
        messages, create_scratch_path(spark, "silences"), trigger_s=None
    ).finish()
