"""Operational metrics for each micro-batch: input, backlog, dropped rows and output."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from pulseweave import schemas
from pulseweave.sinks.folders import DatePartitionedTable
from pulseweave.streaming.event_clock import to_event_time_watermark

BATCH_PROGRESS_SCHEMA = schemas.build_schema(
    batch_id=schemas.BIGINT,
    started_at=schemas.TIMESTAMP,
    duration_ms=schemas.BIGINT,
    messages_read=schemas.BIGINT,
    backlog_messages=schemas.BIGINT,
    watermark=schemas.TIMESTAMP,
    state_rows=schemas.BIGINT,
    late_rows_dropped=schemas.BIGINT,
    samples_too_far_ahead=schemas.BIGINT,
    windows_written=schemas.BIGINT,
    alerts_written=schemas.BIGINT,
    alerts_set_aside=schemas.BIGINT,
    alerts_parked=schemas.BIGINT,
)

# Name passed to DataFrame.observe for a stream's custom input metrics.
INTAKE_OBSERVATION = "intake"


class BatchProgressTracker:
    """Tracks a streaming query and returns each batch's progress entry once, skipping idle triggers."""

    def __init__(self, query: StreamingQuery) -> None:
        self._query, self._last_seen = query, -1

    def newly_finished(self) -> list[dict]:
        """Return the progress entries of batches completed since the last call, oldest first."""
        entries = [json.loads(progress.json) for progress in self._query.recentProgress]
        new_entries = [
            entry
            for entry in entries
            if "addBatch" in entry["durationMs"] and entry["batchId"] > self._last_seen
        ]
        if new_entries:
            self._last_seen = new_entries[-1]["batchId"]
        return new_entries


def extract_batch_metrics(entry: Mapping) -> dict:
    """Extract batch metrics from a progress entry.

    ``late_rows_dropped`` counts partially aggregated rows for closed panes, not the underlying samples. Timestamps
    remain ISO-8601 strings, since clock skew can push the watermark outside Python's ``datetime`` range.
    """
    return {
        "batch_id": entry["batchId"],
        "started_at": entry["timestamp"],
        "duration_ms": entry["durationMs"]["triggerExecution"],
        "messages_read": sum(source["numInputRows"] for source in entry["sources"]),
        "watermark": to_event_time_watermark(entry["eventTime"]["watermark"]),
        "state_rows": sum(state["numRowsTotal"] for state in entry["stateOperators"]),
        "late_rows_dropped": sum(
            state["numRowsDroppedByWatermark"] for state in entry["stateOperators"]
        ),
        "samples_too_far_ahead": entry.get("observedMetrics", {})
        .get(INTAKE_OBSERVATION, {})
        .get("too_far_ahead", 0),
    }


class ProgressTable:
    """Metrics table with one row per micro-batch, persisted across restarts.

    ``backlog`` returns the number of unread messages, given a batch's source progress and the total consumed so far.
    """

    def __init__(
        self, spark: SparkSession, path: str, backlog: Callable[[Mapping, int], int]
    ) -> None:
        self._spark, self._backlog = spark, backlog
        self._table = DatePartitionedTable(
            spark, path, BATCH_PROGRESS_SCHEMA, ["batch_id"], "started_at", "run_date"
        )
        self._consumed = (
            0
            if self._table.is_empty()
            else self.read().agg(F.sum("messages_read")).first()[0] or 0
        )

    def read(self) -> DataFrame:
        """Return the recorded batch metrics."""
        return self._table.read().select(*BATCH_PROGRESS_SCHEMA.names)

    def record(self, batches: Sequence[tuple[Mapping, Mapping]]) -> None:
        """Append a row for each (progress entry, metrics) pair, including the backlog remaining after that batch."""
        rows = []
        for entry, metrics in batches:
            self._consumed += metrics["messages_read"]
            rows.append(
                {
                    **metrics,
                    "backlog_messages": self._backlog(
                        entry["sources"][0], self._consumed
                    ),
                }
            )
        parsed_rows = from_json(lit(json.dumps(rows)), ArrayType(BATCH_PROGRESS_SCHEMA))
        self._table.append(
            self._spark.range(1).select(inline(parsed_rows)),
            len(rows),
            maybe_stored=False,
        )
