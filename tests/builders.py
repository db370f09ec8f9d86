"""Builders for small test tables. All patients, devices and readings are synthetic."""

import datetime as dt
import json
import uuid
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pulseweave import schemas
from pulseweave.sources.archive import Archive
from pulseweave.sources.tables import stream_files, table_path

START = dt.datetime(2026, 3, 1)
UTC_START = START.replace(tzinfo=dt.UTC)

SYMBOLS = [
    {
        "symbol": symbol,
        "label": None if symbol in "!Q" else f"label of {symbol}",
        "short_label": f"short {symbol}" if symbol in "NV~" else None,
        "is_beat": symbol not in "~!",
        "is_arrhythmia": symbol in "VEFAaJSej",
    }
    for symbol in "NLRAaJSVFejE/fQ~!"
]


def at(seconds: float) -> dt.datetime:
    """Return the naive UTC datetime ``seconds`` after ``START``, which is at midnight."""
    return START + dt.timedelta(seconds=seconds)


def make_arrow_table(schema, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from rows and a Spark schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark, schema, rows: list[dict]):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def add_file(directory: Path, schema, rows: list[dict]) -> None:
    """Atomically add a Parquet file to a directory, so that a stream never reads a partially written file."""
    directory.mkdir(parents=True, exist_ok=True)
    name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(schema, rows), directory / f".{name}")
    (directory / f".{name}").rename(directory / name)


class Inbox:
    """A streaming file source that a test feeds one file at a time."""

    def __init__(self, spark, directory: Path, schema) -> None:
        directory.mkdir(parents=True)
        self.folder, self.schema = directory, schema
        self.stream = stream_files(spark, str(directory), schema)

    def add(self, rows: list[dict]) -> None:
        add_file(self.folder, self.schema, rows)


def write_tables(data_dir: Path, files: int = 1, **tables: list[dict]) -> str:
    """Write every table as a directory of Parquet files. Omitted tables are empty, except for ``beat_symbols``."""
    for name, schema in schemas.TABLE_SCHEMAS.items():
        rows = tables.get(name, SYMBOLS if name == "beat_symbols" else [])
        for file_index in range(files):
            add_file(Path(table_path(data_dir, name)), schema, rows[file_index::files])
    return str(data_dir)


def payload(seconds: float, patient_id: str | None = "a", **fields) -> bytes:
    defaults = {
        "patient_id": patient_id,
        "timestamp": f"{at(seconds).isoformat()}+00:00",
        "channel_0": 0.0,
    }
    return json.dumps(
        defaults | {"annotation": "", "is_arrhythmia": False} | fields
    ).encode()


def messages(
    values: list[bytes | None],
    arrived: float = 0,
    key: str | None = "a",
    first_offset: int = 0,
):
    """Build one message per value, with consecutive offsets and the same partition, key and arrival time."""
    metadata = {"topic_partition": 0, "arrived_at": at(arrived), "msg_key": key}
    return [
        metadata | {"log_offset": offset, "msg_value": value}
        for offset, value in enumerate(values, first_offset)
    ]


def make_heartbeat_payloads(
    first_s: int, last_s: int, patient_id: str | None = "a", every_s: int = 1
) -> list[bytes]:
    """Build payloads for a device that sends only normal beats."""
    return [
        payload(second, patient_id, annotation="N")
        for second in range(first_s, last_s + 1, every_s)
    ]


def window(seconds: float, patient_id: str | None = "a", **columns) -> dict:
    """Build a lake row for a complete window with normal rhythm. ``columns`` overrides the defaults."""
    return {
        "patient_id": patient_id,
        "window_start": at(seconds),
        "window_end": at(seconds + 30),
        "processing_ts": at(seconds + 50),
        "sample_count": 10800,
        "mean_channel_0": 0.0,
        "std_channel_0": 0.2,
        "beat_count": 35,
        "arrhythmia_count": 0,
        "arrhythmia_types": "",
        "heart_rate_bpm": 70.0,
        "rr_std_ms": 20.0,
        "arrhythmia_type": "Normal",
        "severity": "Low",
        "triggered_rule": "all_thresholds_within_normal_range",
        "confidence": 0.9,
        "requires_alert": False,
    } | columns


def make_alerting_window(
    seconds: float, patient_id: str | None = "a", **columns
) -> dict:
    classification = {
        "arrhythmia_type": "Bradycardia",
        "severity": "Medium",
        "triggered_rule": "hr_below_60.0_bpm",
    }
    metrics = {
        "beat_count": 25,
        "heart_rate_bpm": 50.0,
        "confidence": 0.8,
        "requires_alert": True,
    }
    return window(seconds, patient_id, **classification | metrics | columns)


def alert(alert_id: int, seconds: float, patient_id: str = "a", **columns) -> dict:
    return (
        make_alerting_window(seconds, patient_id)
        | {"alert_id": alert_id, "created_at": at(seconds + 55)}
        | columns
    )


def recording(record_id: int, fs: int = 360, **columns) -> dict:
    defaults = {
        "record_name": f"r{record_id}",
        "patient_id": "a",
        "started_at": START,
        "sig_len": 100 * fs,
    }
    return {"record_id": record_id, "fs": fs} | defaults | columns


def chunks(record_id: int, values, start: int = 0, size: int = 720) -> list[dict]:
    """Split one lead's values into signal chunk rows. The second lead is the negation of the first."""
    samples = [{"channel_0": value, "channel_1": value and -value} for value in values]
    return [
        {
            "record_id": record_id,
            "start_index": start + offset,
            "samples": samples[offset : offset + size],
        }
        for offset in range(0, len(samples), size)
    ]


def make_waveform(
    beats: list[tuple[float, str]], fs: int, seconds: int, seed: int = 0
) -> np.ndarray:
    """Generate an ECG lead with noise, drift and the given beats. V beats are wide and biphasic; others are narrow."""
    times = np.arange(seconds * fs) / fs
    values = np.random.default_rng(seed).normal(0, 0.01, len(times)) + 0.2 * np.sin(
        times
    )
    for beat_time_s, symbol in beats:
        waves = (
            [(0, 0.04, 1.5), (0.11, 0.04, -0.6)]
            if symbol == "V"
            else [(0, 0.012, 1.2), (0.26, 0.06, 0.25)]
        )
        values += sum(
            amplitude * np.exp(-(((times - beat_time_s - lag) / width) ** 2) / 2)
            for lag, width, amplitude in waves
        )
    return values


def marks(record_id: int, indexed_symbols) -> list[dict]:
    """Build annotation rows from ``(sample_index, symbol)`` pairs given in file order."""
    return [
        {
            "record_id": record_id,
            "ann_seq": position,
            "sample_index": int(index),
            "symbol": symbol,
        }
        for position, (index, symbol) in enumerate(indexed_symbols)
    ]


def archive(spark, recordings=(), signal=(), annotations=()) -> Archive:
    return Archive(
        make_df(spark, schemas.RECORDING, list(recordings)),
        make_df(spark, schemas.SIGNAL_CHUNK, list(signal)),
        make_df(spark, schemas.ANNOTATION, list(annotations)),
        make_df(spark, schemas.SYMBOL, SYMBOLS),
    )
