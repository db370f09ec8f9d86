"""Applies patient erasure requests to every table that can hold patient data, as required by data protection law."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from pulseweave.operators.decoding import BAD_JSON, decode
from pulseweave.operators.sizing import lookup_join
from pulseweave.sinks.folders import VersionedTable
from pulseweave.sources.layout import resolve_current_folder
from pulseweave.sources.tables import table_path
from pulseweave.sources.workspace import create_scratch_path, materialize

MESSAGES = "sample_messages"
REPORTS = "daily_reports"
PATIENT_KEYED_TABLES = (
    "window_history",
    "window_metrics",
    "alert_log",
    "recordings",
    "long_recordings",
)
# Tables keyed only by recording, mapped to the header table that identifies the patient.
RECORDING_KEYED_TABLES = {
    "signal_chunks": "recordings",
    "beat_annotations": "recordings",
    "long_annotations": "long_recordings",
    "rhythm_changes": "long_recordings",
}
PATIENT_TABLES = (MESSAGES, REPORTS, *PATIENT_KEYED_TABLES, *RECORDING_KEYED_TABLES)


def load_patient_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the ``PATIENT_TABLES`` with all stored columns, including any outside the declared schema."""
    return {
        name: spark.read.parquet(
            resolve_current_folder(spark, table_path(data_dir, name)).path
        )
        for name in PATIENT_TABLES
    }


def erase(
    patient_ids: Sequence[str], tables: Mapping[str, DataFrame], target_dir: str
) -> DataFrame:
    """Write the tables to ``target_dir`` without the patients' data, and return a receipt with one row per table.

    A message is dropped if its key or payload matches a patient, even if it is otherwise invalid. Reports are kept,
    with a matching ``top_patient`` set to null. IDs are matched exactly, and all other data is unchanged. The output
    is read back, and any remaining match raises an error. The sources are not modified: their owner is responsible
    for switching to the copies and deleting the originals. An interrupted run is safe to retry.
    """
    receipts = []
    for name, df in tables.items():
        target = VersionedTable(
            df.sparkSession, table_path(target_dir, name), df.schema
        )
        flagged_source = _flag_patient_rows(name, df, patient_ids, tables)
        if name == REPORTS:
            target.replace(
                flagged_source.withColumn(
                    "top_patient", when(~col("_listed"), col("top_patient"))
                )
            )
        else:
            target.replace(flagged_source.filter(~col("_listed")))
        rows_before = df.agg(count("*")).scalar()
        rows_changed = (
            flagged_source.agg(count_if("_listed")).scalar()
            if name == REPORTS
            else lit(0).cast("long")
        )
        flagged_target = _flag_patient_rows(name, target.read(), patient_ids, tables)
        receipts.append(
            flagged_target.agg(
                count("*").alias("rows_after"), count_if("_listed").alias("traces")
            ).select(
                lit(name).alias("table_name"),
                rows_before.alias("rows_before"),
                (rows_before - col("rows_after")).alias("rows_removed"),
                rows_changed.alias("rows_changed"),
                *("rows_after", "traces"),
            )
        )
    receipt = materialize(reduce(DataFrame.union, receipts), "erasure-receipt")
    if failed_tables := [
        row.table_name for row in receipt.filter(col("traces") > 0).collect()
    ]:
        raise RuntimeError(f"listed patients are left in {', '.join(failed_tables)}")
    return receipt.drop("traces")


def _flag_patient_rows(
    name: str,
    df: DataFrame,
    patient_ids: Sequence[str],
    tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Add a ``_listed`` flag to the named table, true for rows that refer to any of the given patients."""
    ids = list(patient_ids)
    matches_patient = col("top_patient" if name == REPORTS else "patient_id").isin(ids)
    if name == MESSAGES:
        decoded = decode(
            df.select(struct("*").alias("stored"), "msg_key", "msg_value"),
            ["patient_id"],
        )
        payload_matches = matches_patient & ~col("reason").eqNullSafe(BAD_JSON)
        flagged = decoded.select(
            "stored.*", (col("msg_key").isin(ids) | payload_matches).alias("_listed")
        )
    elif name in RECORDING_KEYED_TABLES:
        patient_recordings = (
            tables[RECORDING_KEYED_TABLES[name]]
            .filter(matches_patient)
            .select("record_id", lit(True).alias("_listed"))
        )
        salt_column = "start_index" if "start_index" in df.columns else "sample_index"
        flagged = lookup_join(
            df, patient_recordings, "record_id", salt_by=salt_column, how="left"
        )
    else:
        flagged = df.withColumn("_listed", matches_patient)
    return flagged.fillna({"_listed": False})


def erase_patient_data(
    spark: SparkSession, data_dir: str, patient_ids: Sequence[str] = ("P777",)
) -> DataFrame:
    """Erase patients from copies of the messages, lake, alerts, archives and reports, and return a receipt."""
    return erase(
        patient_ids,
        load_patient_tables(spark, data_dir),
        create_scratch_path(spark, "erased"),
    )
