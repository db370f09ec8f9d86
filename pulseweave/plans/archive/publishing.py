"""Publishes stored recordings to the topic, one message per sample, to simulate a device stream."""

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import replace
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    timestamp_seconds,
    unix_seconds,
    when,
)

from pulseweave import schemas
from pulseweave.functions.clock import first_sample_index_from, sample_time
from pulseweave.functions.numbers import replace_non_finite
from pulseweave.functions.payload import serialize_payload
from pulseweave.operators.chunks import (
    CHUNK_KEY,
    get_labelled_marks,
    group_marks_by_chunk,
    explode_annotated_chunks,
)
from pulseweave.operators.decoding import decode
from pulseweave.operators.sequences import Measure, add_cumulative_measures
from pulseweave.operators.sizing import fits_broadcast, lookup_join
from pulseweave.sinks.folders import VersionedTable
from pulseweave.sources.archive import Archive
from pulseweave.sources.tables import load_table, read_files
from pulseweave.sources.topic import FolderTopic, Topic
from pulseweave.sources.workspace import create_scratch_path, materialize

log = logging.getLogger(__name__)

# Sample limit for requests without ``max_samples``, and the device id prefix for published messages.
DEFAULT_MAX_SAMPLES = 36_000
DEVICE_PREFIX = "wearable_"

PUBLISHED_MESSAGE = schemas.build_schema(
    request_id=schemas.BIGINT, msg_key=schemas.STRING, msg_value=schemas.BINARY
)

_NO_CAP = 2**62
_COUNTING_SPAN = 2**22

# Recordings with more requests than this are salted, limited to the _MAX_HOT_KEYS most requested.
_REQUESTS_PER_LANE = 1000
_MAX_HOT_KEYS = 100

_MESSAGES_PER_TASK = 2_000_000
_MIN_TASKS = 4
_NAMES_PER_LINE = 50


def build_requests(
    spark: SparkSession,
    record_names: Sequence[str],
    start: dt.datetime,
    max_samples: int | None = None,
) -> DataFrame:
    """Build one replay request per recording name, using ``start`` as the event time of sample 0."""
    names_df = spark.range(1).select(
        posexplode(lit(list(record_names))).alias("place", "record_name")
    )
    return names_df.select(
        (col("place") + 1).cast("long").alias("request_id"),
        "record_name",
        lit(max_samples).cast("long").alias("max_samples"),
        lit(start).alias("requested_at"),
    )


def _join_headers(requests: DataFrame, archive: Archive, how: str) -> DataFrame:
    """Join requests to recording headers by exact name and add ``cap``, the exclusive sample index limit."""
    headers = archive.recordings.select(
        "record_name", "record_id", "patient_id", "fs", "sig_len"
    )
    max_samples = coalesce("max_samples", lit(DEFAULT_MAX_SAMPLES))
    joined = lookup_join(
        requests, headers, "record_name", salt_by="request_id", how=how
    )
    return joined.withColumn(
        "cap", when(max_samples == 0, _NO_CAP).otherwise(max_samples)
    )


def _planned_samples() -> Column:
    return when(
        col("record_id").isNotNull(), greatest(least("sig_len", "cap"), lit(0))
    ).otherwise(0)


def _with_status(joined_requests: DataFrame, sample_count: Column) -> DataFrame:
    """Derive each request's status from its joined header and sample count. A null count is treated as zero."""
    stored_samples = coalesce(sample_count, lit(0))
    status = when(col("record_id").isNull(), "not_found").when(
        stored_samples == 0, "no_signal"
    )
    return joined_requests.select(
        "request_id",
        "record_name",
        "record_id",
        status.when(stored_samples < _planned_samples(), "partial")
        .otherwise("ready")
        .alias("status"),
        _planned_samples().alias("planned_samples"),
        stored_samples.alias("stored_samples"),
    )


def get_request_status(requests: DataFrame, archive: Archive) -> DataFrame:
    """Report whether each request's recording exists, with its planned and available sample counts.

    Caps are unioned with a recording's chunks and resolved against a running total, which avoids a many-to-many
    join between the requests and chunks of a frequently requested recording.
    """
    joined_requests = _join_headers(requests, archive, "left")
    index, length = col("at"), col("length")
    caps = joined_requests.filter(col("record_id").isNotNull()).select(
        "record_id", col("cap").alias("at")
    )
    chunks = archive.chunks.select(
        "record_id",
        col("start_index").alias("at"),
        size("samples.channel_0").alias("length"),
    )
    running_totals = add_cumulative_measures(
        chunks.unionByName(caps, allowMissingColumns=True).distinct(),
        ["record_id"],
        index,
        _COUNTING_SPAN,
        earlier={
            "begun": Measure(F.sum, length),
            "reach": Measure(F.max, index + length),
        },
    )
    below_cap = running_totals.filter(length.isNull()).select(
        "record_id",
        index.alias("cap"),
        (col("begun") - greatest(col("reach") - index, lit(0))).alias("stored"),
    )
    return _with_status(
        joined_requests.join(below_cap, ["record_id", "cap"], "left"), col("stored")
    )


def _salt_bucket_count(requests: DataFrame) -> Column:
    """Return the number of salt buckets per chunk of ``record_id``, which is 1 unless the recording is a hot key."""
    bucket_counts = requests.groupBy("record_id").agg(
        ceil(count("*") / _REQUESTS_PER_LANE).alias("lanes")
    )
    hot_keys = (
        bucket_counts.filter(col("lanes") > 1)
        .orderBy(desc("lanes"))
        .take(_MAX_HOT_KEYS)
    )
    return coalesce(
        *(
            when(col("record_id") == record_id, buckets)
            for record_id, buckets in hot_keys
        ),
        lit(1),
    )


def _get_requested_chunks(requests: DataFrame, archive: Archive) -> DataFrame:
    """Join each request to every annotated chunk that starts below its cap.

    Requests and annotations are joined to the chunk keys first, so the waveform is shuffled only once, for both
    deduplication and the final join. Long and frequently requested recordings are spread across tasks to avoid skew.
    """
    chunks, annotations, num_buckets = (
        archive.chunks,
        archive.annotations,
        _salt_bucket_count(requests),
    )
    if fits_broadcast(requests):
        requested_ids = broadcast(requests.select("record_id"))
        chunks, annotations = (
            df.join(requested_ids, "record_id", "left_semi")
            for df in (chunks, annotations)
        )
    marks = group_marks_by_chunk(
        chunks, get_labelled_marks(replace(archive, annotations=annotations))
    )
    chunk_starts = chunks.select(*CHUNK_KEY).distinct().join(marks, CHUNK_KEY, "left")
    salted_requests = (
        lookup_join(chunk_starts, requests, "record_id", salt_by="start_index")
        .filter(col("start_index") < col("cap"))
        .withColumn("lane", pmod(F.hash("request_id"), num_buckets))
    )
    join_keys = [*CHUNK_KEY, "lane"]
    salted_chunks = chunks.withColumn(
        "lane", explode(sequence(lit(0), num_buckets - 1))
    ).dropDuplicates(join_keys)
    return salted_chunks.hint("merge").join(salted_requests, join_keys)


def _split_by_second(chunks: DataFrame) -> DataFrame:
    """Truncate requested chunks at their cap and split them into one row per ``second`` of event time."""
    start = col("start_index")
    origin = col("requested_at")
    fs = col("fs")
    end = least(start + size("samples"), col("cap"))
    seconds = sequence(
        *(unix_seconds(sample_time(origin, index, fs)) for index in (start, end - 1))
    )
    first = greatest(
        start, first_sample_index_from(timestamp_seconds("second"), origin, fs)
    )
    length = (
        least(
            end,
            first_sample_index_from(timestamp_seconds(col("second") + 1), origin, fs),
        )
        - first
    )
    slice_cols = {
        "samples": F.slice(
            "samples", (first - start + 1).cast("int"), length.cast("int")
        ),
        "start_index": first,
    }
    return (
        chunks.filter(start < end)
        .withColumn("second", explode(seconds))
        .withColumns(slice_cols)
    )


def to_messages(requests: DataFrame, archive: Archive) -> DataFrame:
    """Build one message per request and stored sample below its cap, keyed by patient id with the payload as value.

    Messages are range-partitioned and sorted by event time, with less than a second of overlap between partitions.
    This spreads a long recording across many tasks without producing late data for a streaming consumer.
    """
    matched_requests = materialize(
        _join_headers(requests, archive, "inner").drop("record_name", "max_samples"),
        "requests",
    )
    planned_total, max_cap = matched_requests.agg(
        F.sum(_planned_samples()), F.max("cap")
    ).first()
    parallelism = requests.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        (planned_total or 0) // _MESSAGES_PER_TASK, parallelism, _MIN_TASKS
    )
    archive = replace(
        archive, chunks=archive.chunks.filter(col("start_index") < lit(max_cap))
    )
    slices = _split_by_second(
        _get_requested_chunks(matched_requests, archive)
    ).repartitionByRange(num_partitions, "second", "patient_id")
    return (
        explode_annotated_chunks(slices)
        .withColumn(
            "event_time",
            sample_time(col("requested_at"), col("sample_index"), col("fs")),
        )
        .sortWithinPartitions("event_time")
        .withColumns(
            {
                "device_id": concat(lit(DEVICE_PREFIX), "patient_id"),
                "channel_0": replace_non_finite(col("sample.channel_0")),
                "channel_1": replace_non_finite(col("sample.channel_1")),
                "sampling_rate": col("fs"),
            }
        )
        .select(
            "request_id",
            col("patient_id").alias("msg_key"),
            serialize_payload().alias("msg_value"),
        )
    )


def publish(
    requests: DataFrame,
    archive: Archive,
    destination: Topic,
    receipt_path: str | None = None,
) -> DataFrame:
    """Publish the requested recordings in event-time order, and return the receipt.

    The receipt lists each request's status and the number of messages actually written. It is saved to
    ``receipt_path``, or a scratch folder by default. The total count and all unknown recording names are logged.
    """
    spark = requests.sparkSession
    written_counts = (
        destination.write(to_messages(requests, archive)).groupBy("request_id").count()
    )
    requests_with_counts = _join_headers(requests, archive, "left").join(
        written_counts, "request_id", "left"
    )
    statuses = _with_status(requests_with_counts, col("count")).withColumnRenamed(
        "stored_samples", "published"
    )
    receipt_path = receipt_path or create_scratch_path(spark, "receipt")
    receipt_table = VersionedTable(spark, receipt_path, statuses.schema)
    receipt_table.replace(statuses)
    receipt = receipt_table.read()
    request_count, total = receipt.agg(count("*"), F.sum("published")).first()
    log.info(
        "published %d samples for %d requests; the receipt is in %s",
        total or 0,
        request_count,
        receipt_path,
    )
    not_found_rows = (
        receipt.filter(col("status") == "not_found")
        .select("record_name")
        .distinct()
        .toLocalIterator()
    )
    while names := [row.record_name for row in islice(not_found_rows, _NAMES_PER_LINE)]:
        log.warning("no recordings are named %s", names)
    return receipt


def replay_request_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each requested recording can be loaded and how many samples would be published."""
    return get_request_status(
        load_table(spark, data_dir, "replay_requests"), Archive.load(spark, data_dir)
    )


def publish_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the requested recordings as keyed JSON messages, and return them decoded as a consumer would."""
    topic = FolderTopic(create_scratch_path(spark, "published"))
    publish(
        load_table(spark, data_dir, "replay_requests"),
        Archive.load(spark, data_dir),
        topic,
    )
    return decode(read_files(spark, topic.path, PUBLISHED_MESSAGE)).select(
        *(
            "request_id",
            "sample_index",
            "msg_key",
            "patient_id",
            "device_id",
            "event_time",
        ),
        *(
            "channel_0",
            "channel_1",
            "sampling_rate",
            "annotation",
            "annotation_label",
            "is_arrhythmia",
        ),
    )
