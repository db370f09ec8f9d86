"""Folder- and database-backed report stores. Each holds one row per date, which a rerun overwrites."""

import uuid
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, current_timestamp, lit, row_number

from pulseweave import schemas
from pulseweave.functions.constraints import MAX_LENGTHS
from pulseweave.sinks.database import Database, build_column_definitions, table_name
from pulseweave.sinks.folders import VersionedTable


class ReportStore(Protocol):
    """A table of daily reports, created on first use."""

    def read(self) -> DataFrame:
        """Return all reports with their ``summary_id`` and ``generated_at``."""

    def upsert(self, reports_df: DataFrame) -> None:
        """Upsert reports by date, refreshing ``generated_at`` and preserving existing IDs."""


class FolderReportStore:
    """Report store backed by a versioned Parquet table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(
            spark, path, schemas.STORED_REPORT, key=["report_date"]
        )

    @classmethod
    def copy_of(cls, stored_reports_df: DataFrame, path: str) -> "FolderReportStore":
        """Create a store seeded with the rows of another report table."""
        store = cls(stored_reports_df.sparkSession, path)
        store._table.replace(stored_reports_df)
        return store

    def read(self) -> DataFrame:
        return self._table.read()

    def upsert(self, reports_df: DataFrame) -> None:
        existing_ids_df = self.read().select("report_date", "summary_id")
        max_id = existing_ids_df.agg(coalesce(F.max("summary_id"), lit(0))).scalar()
        # New dates have a null ID and share one window partition, which stays small with one row per date.
        id_offset = row_number().over(
            Window.partitionBy("summary_id").orderBy("report_date")
        )
        self._table.upsert(
            reports_df.join(existing_ids_df, "report_date", "left").withColumns(
                {
                    "summary_id": coalesce("summary_id", max_id + id_offset),
                    "generated_at": current_timestamp(),
                }
            )
        )


class DatabaseReportStore:
    """Report store backed by a database table, upserted in one transaction from a staging table loaded by Spark."""

    def __init__(self, database: Database, table: str = "daily_reports") -> None:
        self._database = database
        self._table = table_name(table)
        self._columns = build_column_definitions(
            schemas.REPORT,
            {"top_patient": MAX_LENGTHS["patient_id"]},
            required=["report_date"],
        )

    def _create(self) -> None:
        if self._database.has_table(self._table):
            return
        definitions = [
            '"summary_id" BIGINT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY',
            *self._columns,
            '"generated_at" TIMESTAMP DEFAULT CURRENT_TIMESTAMP',
            'UNIQUE ("report_date")',
        ]
        self._database.execute(
            self._table, f"CREATE TABLE {self._table} ({', '.join(definitions)})"
        )

    def _upsert_statements(self, staging: str) -> tuple[str, str]:
        """Build an UPDATE and an INSERT, since MERGE is unsupported or unreliable in many databases."""
        table, date_col = self._table, '"report_date"'
        columns = [f'"{name}"' for name in schemas.REPORT.names]
        join_condition = f"{staging}.{date_col} = {table}.{date_col}"
        column_list = ", ".join(columns)
        assignments = [
            f"{name} = (SELECT {name} FROM {staging} WHERE {join_condition})"
            for name in columns
            if name != date_col
        ]
        return (
            f'UPDATE {table} SET {", ".join(assignments)}, "generated_at" = CURRENT_TIMESTAMP '
            f"WHERE {date_col} IN (SELECT {date_col} FROM {staging})",
            f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging} "
            f"WHERE {date_col} NOT IN (SELECT {date_col} FROM {table})",
        )

    def read(self) -> DataFrame:
        self._create()
        return self._database.read(self._table, split_by="summary_id")

    def upsert(self, reports_df: DataFrame) -> None:
        self._create()
        staging = f"{self._table}_{uuid.uuid4().hex[:12]}"
        self._database.execute(
            staging, f"CREATE TABLE {staging} ({', '.join(self._columns)})"
        )
        try:
            self._database.append(reports_df.select(*schemas.REPORT.names), staging)
            self._database.execute(self._table, *self._upsert_statements(staging))
        finally:
            self._database.execute(staging, f"DROP TABLE {staging}")
