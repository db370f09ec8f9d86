"""Folder- and database-backed alert stores. Both insert only new alerts, so writes are idempotent."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    timestamp_micros,
    unix_micros,
)

from pulseweave import schemas
from pulseweave.functions.constraints import MAX_LENGTHS, REQUIRED_COLUMNS
from pulseweave.operators.latest import WINDOW_KEY
from pulseweave.operators.numbering import assign_row_ids
from pulseweave.operators.sizing import cached
from pulseweave.sinks.database import Database, build_column_definitions, table_name
from pulseweave.sinks.folders import (
    DatePartitionedTable,
    read_newest,
    exclude_existing_keys,
)
from pulseweave.sources.tables import create_empty_df

# Outgoing alerts also record when their window was written and whether they were replayed.
_PROVENANCE_SCHEMA = schemas.build_schema(
    processing_ts=schemas.TIMESTAMP, replayed=schemas.BOOLEAN
)
OUTGOING_ALERT_SCHEMA = schemas.build_schema(schemas.ALERT, _PROVENANCE_SCHEMA)


def alert_columns() -> list[Column]:
    """Return the expressions that project and cast a classified window to the alert schema."""
    return [
        col(column.name).try_cast(column.dataType).alias(column.name)
        for column in schemas.ALERT
    ]


def build_outgoing_alerts(windows_df: DataFrame) -> DataFrame:
    """Build an outgoing alert for each data lake window that requires one."""
    return windows_df.filter("requires_alert").select(
        *alert_columns(), "processing_ts", lit(False).alias("replayed")
    )


def assign_alert_ids(
    alerts_df: DataFrame, key: Sequence[str], after: int
) -> tuple[DataFrame, int]:
    """Add a creation timestamp and unique IDs greater than ``after``; return the alerts and their count."""
    numbered_df, count = assign_row_ids(alerts_df, key, "alert_id", after)
    return numbered_df.withColumn("created_at", current_timestamp()), count


class AlertsRejectedError(Exception):
    """Raised on a partial write: ``written`` counts the stored alerts and ``refused`` holds the rejected ones."""

    def __init__(self, message: str, rejected_df: DataFrame, written: int) -> None:
        super().__init__(message)
        self.refused, self.written = rejected_df, written


class AlertStore(Protocol):
    """An alert table deduplicated on the ``key`` columns."""

    key: Sequence[str]

    def create(self) -> None:
        """Create the table if it does not exist."""

    def read(self) -> DataFrame:
        """Return all alerts with ``alert_id`` and ``created_at``, or an empty DataFrame if the table is missing."""

    def read_newest(self, count: int) -> DataFrame:
        """Return at least the ``count`` latest alerts without scanning the full history."""

    def add(self, alerts_df: DataFrame) -> int:
        """Insert the new outgoing alerts, one per key, and return the number inserted."""


class FolderAlertStore:
    """Alert store backed by a date-partitioned table. IDs continue from the stored maximum; single writer only."""

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str] = WINDOW_KEY
    ) -> None:
        self.key = key
        self._table = DatePartitionedTable(
            spark,
            path,
            schemas.build_schema(schemas.STORED_ALERT, _PROVENANCE_SCHEMA),
            key,
        )
        self._highest_id: int | None = None

    def create(self) -> None:
        self._table.create()

    def read(self) -> DataFrame:
        return self._table.read()

    def read_newest(self, count: int) -> DataFrame:
        return read_newest(
            self._table.spark, self._table.path, schemas.STORED_ALERT, count
        )

    def add(self, alerts_df: DataFrame) -> int:
        if not self._table.is_empty():
            alerts_df = self._table.unstored(alerts_df)
            if self._highest_id is None:
                self._highest_id = self.read().agg(F.max("alert_id")).first()[0]
        numbered_df, count = assign_alert_ids(
            alerts_df, self.key, self._highest_id or 0
        )
        # Reserve the IDs before writing, since a failed write may still persist some of them.
        self._highest_id = (self._highest_id or 0) + count
        self._table.append(numbered_df, count, maybe_stored=False)
        return count


class DatabaseAlertStore:
    """Alert store backed by a database table that generates IDs and creation timestamps and enforces constraints."""

    key = WINDOW_KEY

    def __init__(self, database: Database, table: str = "alert_log") -> None:
        self._database = database
        self._table = table_name(table)

    def create(self) -> None:
        if self._database.has_table(self._table):
            return
        definitions = [
            '"alert_id" BIGINT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY',
            *build_column_definitions(schemas.ALERT, MAX_LENGTHS, REQUIRED_COLUMNS),
            '"created_at" TIMESTAMP DEFAULT CURRENT_TIMESTAMP',
            'UNIQUE ("window_start", "patient_id")',
        ]
        self._database.execute(
            self._table, f"CREATE TABLE {self._table} ({', '.join(definitions)})"
        )

    def read(self) -> DataFrame:
        if not self._database.has_table(self._table):
            return create_empty_df(self._database.spark, schemas.STORED_ALERT)
        return self._database.read(self._table, split_by="alert_id")

    def read_newest(self, count: int) -> DataFrame:
        if not self._database.has_table(self._table):
            return create_empty_df(self._database.spark, schemas.STORED_ALERT)
        return self._database.read_first(
            self._table, '"window_start" DESC, "patient_id", "alert_id"', count
        )

    def add(self, alerts_df: DataFrame) -> int:
        window_start = col("window_start")
        min_us, max_us = alerts_df.agg(
            unix_micros(F.min(window_start)), unix_micros(F.max(window_start))
        ).first()
        if min_us is None:
            return 0
        self.create()
        existing_df = self.read().filter(
            window_start.between(
                *(timestamp_micros(lit(us)) for us in (min_us, max_us))
            )
        )
        with cached(
            exclude_existing_keys(alerts_df, existing_df, self.key).select(
                *schemas.ALERT.names
            )
        ) as new_df:
            count = new_df.count()
            self._database.append(new_df, self._table)
        return count
