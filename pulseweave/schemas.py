"""Explicit schemas for the message payload and all tables. Schemas are never inferred from files."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


PAYLOAD = build_schema(
    patient_id=STRING,
    device_id=STRING,
    timestamp=STRING,
    sample_index=BIGINT,
    channel_0=DOUBLE,
    channel_1=DOUBLE,
    sampling_rate=INT,
    annotation=STRING,
    annotation_label=STRING,
    is_arrhythmia=BOOLEAN,
)

MESSAGE = build_schema(
    log_offset=BIGINT,
    topic_partition=INT,
    arrived_at=TIMESTAMP,
    msg_key=STRING,
    msg_value=BINARY,
)

SAMPLE = build_schema(
    build_schema(
        topic_partition=INT,
        log_offset=BIGINT,
        arrived_at=TIMESTAMP,
        event_time=TIMESTAMP,
    ),
    StructType([field for field in PAYLOAD if field.name != "timestamp"]),
)

REJECTED_MESSAGE = build_schema(MESSAGE, reason=STRING)

RECORDING = build_schema(
    record_id=BIGINT,
    record_name=STRING,
    patient_id=STRING,
    started_at=TIMESTAMP,
    fs=INT,
    sig_len=BIGINT,
    sig_name=ArrayType(STRING),
    rhythm_label=STRING,
    note=STRING,
)

# A recording captured from device messages also stores the device's sample index for its first sample.
CAPTURED_RECORDING = build_schema(RECORDING, first_index=BIGINT)

SIGNAL_CHUNK = build_schema(
    record_id=BIGINT,
    start_index=BIGINT,
    samples=ArrayType(build_schema(channel_0=DOUBLE, channel_1=DOUBLE)),
)

ANNOTATION = build_schema(
    record_id=BIGINT, ann_seq=BIGINT, sample_index=BIGINT, symbol=STRING
)

LONG_RECORDING = build_schema(
    record_id=BIGINT, patient_id=STRING, started_at=TIMESTAMP, fs=INT, sig_len=BIGINT
)

RHYTHM_CHANGE = build_schema(record_id=BIGINT, sample_index=BIGINT, rhythm_label=STRING)

SYMBOL = build_schema(
    symbol=STRING,
    label=STRING,
    short_label=STRING,
    is_beat=BOOLEAN,
    is_arrhythmia=BOOLEAN,
)

RAW_FILE = build_schema(file_name=STRING, size_bytes=BIGINT, modified_at=TIMESTAMP)

REPLAY_REQUEST = build_schema(
    request_id=BIGINT, record_name=STRING, max_samples=BIGINT, requested_at=TIMESTAMP
)

WINDOW_METRIC = build_schema(
    metric_id=BIGINT,
    patient_id=STRING,
    window_start=TIMESTAMP,
    heart_rate_bpm=DOUBLE,
    rr_std_ms=DOUBLE,
    beat_count=BIGINT,
    arrhythmia_count=BIGINT,
    arrhythmia_types=STRING,
)

CLASSIFICATION = build_schema(
    arrhythmia_type=STRING,
    severity=STRING,
    triggered_rule=STRING,
    confidence=DOUBLE,
    requires_alert=BOOLEAN,
)

WINDOW_STATS = build_schema(
    patient_id=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    sample_count=BIGINT,
    mean_channel_0=DOUBLE,
    std_channel_0=DOUBLE,
    min_channel_0=DOUBLE,
    max_channel_0=DOUBLE,
    beat_count=BIGINT,
    arrhythmia_count=BIGINT,
    arrhythmia_types=STRING,
    heart_rate_bpm=DOUBLE,
    rr_std_ms=DOUBLE,
)

LAKE_WINDOW = build_schema(WINDOW_STATS, CLASSIFICATION, processing_ts=TIMESTAMP)

ALERT = build_schema(
    patient_id=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    arrhythmia_type=STRING,
    severity=STRING,
    triggered_rule=STRING,
    heart_rate_bpm=DOUBLE,
    rr_std_ms=DOUBLE,
    confidence=DOUBLE,
    beat_count=INT,
    arrhythmia_count=INT,
)

STORED_ALERT = build_schema(build_schema(alert_id=BIGINT), ALERT, created_at=TIMESTAMP)

REPORT = build_schema(
    report_date=DATE,
    total_alerts=INT,
    critical_alerts=INT,
    high_alerts=INT,
    medium_alerts=INT,
    unique_patients=INT,
    bradycardia_count=INT,
    tachycardia_count=INT,
    afib_count=INT,
    vpc_count=INT,
    apc_count=INT,
    top_patient=STRING,
)

STORED_REPORT = build_schema(
    build_schema(summary_id=BIGINT), REPORT, generated_at=TIMESTAMP
)

TABLE_SCHEMAS = {
    "sample_messages": MESSAGE,
    "recordings": RECORDING,
    "signal_chunks": SIGNAL_CHUNK,
    "beat_annotations": ANNOTATION,
    "beat_symbols": SYMBOL,
    "raw_files": RAW_FILE,
    "replay_requests": REPLAY_REQUEST,
    "window_metrics": WINDOW_METRIC,
    "window_history": LAKE_WINDOW,
    "alert_log": STORED_ALERT,
    "daily_reports": STORED_REPORT,
    "long_recordings": LONG_RECORDING,
    "long_annotations": ANNOTATION,
    "rhythm_changes": RHYTHM_CHANGE,
}
