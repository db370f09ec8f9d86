"""The monitor's two strategies for aggregating a sample stream into metrics for closed windows."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    collect_list,
    collect_set,
    inline,
    struct,
    unix_micros,
)

from pulseweave import schemas
from pulseweave.functions.clock import MIN_TIMESTAMP_MICROS, SECOND
from pulseweave.operators.inference import BLOCK_OVERLAP, infer_annotations
from pulseweave.operators.windows import (
    PARTIAL_METRICS_SCHEMA,
    SlidingWindowSpec,
    merge_panes,
    merge_partial_metrics,
    aggregate_panes,
    compute_partial_metrics,
)
from pulseweave.streaming.carried_state import BatchStateStore
from pulseweave.streaming.event_clock import (
    stream_window,
    to_event_time_window,
    read_batch_watermark,
)
from pulseweave.streaming.runner import MicroBatch, get_checkpoint_path

_READING_SCHEMA = schemas.build_schema(
    patient_id=schemas.STRING, event_time=schemas.TIMESTAMP, channel_0=schemas.DOUBLE
)
_PARTIAL_PANE_SCHEMA = schemas.build_schema(
    PARTIAL_METRICS_SCHEMA,
    patient_id=schemas.STRING,
    pane=schemas.TIMESTAMP,
    flagged_symbol=schemas.STRING,
)


class Windowing(Protocol):
    """A stateful streaming aggregation, plus per-batch processing of the rows emitted as the watermark advances."""

    def aggregate(self, samples: DataFrame) -> DataFrame:
        """Build the stateful aggregation over samples that have a ``stream_time`` column."""

    def finish(self, batch: MicroBatch) -> DataFrame:
        """Return the metrics for the windows completed by this micro-batch."""


class AnnotatedWindowing:
    """Windowing for annotated samples. State holds only fixed-width partial aggregates of open panes and windows.

    Each sample is aggregated once, into its pane, and is late if that pane has closed. Only closed panes are
    replicated across the overlapping windows. With ``count_stragglers``, each sample is replicated instead, so a
    late sample still counts towards any of its windows that remain open.
    """

    def __init__(
        self, shape: SlidingWindowSpec, count_stragglers: bool = False
    ) -> None:
        self._shape = shape
        self._count_stragglers = count_stragglers

    def aggregate(self, samples: DataFrame) -> DataFrame:
        spec = self._shape
        metrics = struct(*PARTIAL_METRICS_SCHEMA.names)
        if self._count_stragglers:
            partial_metrics = compute_partial_metrics(
                samples,
                "patient_id",
                stream_window("stream_time", spec.length_s, spec.slide_s),
            )
            return partial_metrics.withColumn("parts", array(metrics))
        return (
            compute_partial_metrics(
                samples,
                "patient_id",
                stream_window("stream_time", spec.pane_s, spec.pane_s),
            )
            .groupBy(
                "patient_id",
                stream_window("window", spec.length_s, spec.slide_s),
                "flagged_symbol",
            )
            .agg(collect_list(metrics).alias("parts"))
        )

    def finish(self, batch: MicroBatch) -> DataFrame:
        partial_metrics = batch.rows.select(
            "patient_id",
            to_event_time_window().alias("window"),
            "flagged_symbol",
            inline("parts"),
        )
        return merge_partial_metrics(partial_metrics, "patient_id", self._shape)


class RawSignalWindowing:
    """Windowing for unannotated samples, where beat detection needs several seconds of surrounding signal.

    State buffers the readings of each open pane. A pane is finalized once the watermark has closed all panes
    within ``BLOCK_OVERLAP`` of it. After that only its metrics are carried forward, and its readings are retained
    only while an unfinalized pane needs them as context. A window is therefore emitted about ten seconds later
    than an annotated one, even if its device has stopped sending, and its metrics match those of a batch run.
    """

    def __init__(
        self, spark: SparkSession, shape: SlidingWindowSpec, state_dir: str
    ) -> None:
        self._spark = spark
        self._shape = shape
        self._checkpoint = get_checkpoint_path(state_dir)
        self._readings = BatchStateStore(
            spark, f"{state_dir}/readings", _READING_SCHEMA
        )
        self._panes = BatchStateStore(
            spark, f"{state_dir}/settled_panes", _PARTIAL_PANE_SCHEMA
        )

    def _settled_until(self, batch_id: int) -> int:
        """Return the end time of the last pane whose annotations cannot be changed by samples in later batches."""
        if batch_id < 0:
            return MIN_TIMESTAMP_MICROS
        pane_micros = self._shape.pane_s * SECOND
        closed_until = (
            read_batch_watermark(self._spark, self._checkpoint, batch_id)
            // pane_micros
            * pane_micros
        )
        return (closed_until - BLOCK_OVERLAP) // pane_micros * pane_micros

    def aggregate(self, samples: DataFrame) -> DataFrame:
        return (
            samples.groupBy(
                "patient_id",
                stream_window("stream_time", self._shape.pane_s, self._shape.pane_s),
            )
            .agg(collect_set(struct("event_time", "channel_0")).alias("readings"))
            .select("patient_id", inline("readings"))
        )

    def finish(self, batch: MicroBatch) -> DataFrame:
        batch_id = batch.number
        prev_batch_id = batch.number - 1
        since = self._settled_until(prev_batch_id)
        until = self._settled_until(batch_id)
        event_micros = unix_micros("event_time")
        self._readings.save(
            batch_id,
            batch.rows.unionByName(
                self._readings.after(prev_batch_id).filter(
                    event_micros >= since - BLOCK_OVERLAP
                )
            ),
        )

        finalized_samples = infer_annotations(self._readings.after(batch_id)).filter(
            (event_micros >= since) & (event_micros < until)
        )
        retained_panes = self._panes.after(prev_batch_id).filter(
            unix_micros("pane") > since - self._shape.length_s * SECOND
        )
        self._panes.save(
            batch_id,
            aggregate_panes(finalized_samples, "patient_id", self._shape).unionByName(
                retained_panes
            ),
        )

        windows = merge_panes(self._panes.after(batch_id), "patient_id", self._shape)
        return windows.filter(unix_micros("window_end").between(since + 1, until))
