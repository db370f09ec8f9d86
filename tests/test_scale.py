"""Scalability tests: column pruning, predicate pushdown, single-pass parsing, shuffles and key skew."""

import re
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from pulseweave.catalog import discover_queries
from pulseweave.operators.inference import infer_annotations
from pulseweave.operators.sequences import Measure, add_cumulative_measures, merge_runs
from pulseweave.operators.sizing import lookup_join, estimate_partition_count
from pulseweave.operators.windows import compute_window_metrics
from pulseweave.plans.archive.exploration import strips
from pulseweave.plans.archive.publishing import to_messages
from pulseweave.plans.reports.daily import filter_alerts_by_date
from pulseweave.plans.waveform.conditioning import judge_seconds, without_drift
from pulseweave.plans.waveform.hum import hum_levels
from pulseweave.plans.waveform.r_peaks import r_peaks
from pulseweave.sources.archive import Archive
from pulseweave.sources.tables import load_table
from pulseweave.sources.topic import load_samples
from pulseweave.streaming.runner import STATE_PARTITIONS_KEY, get_state_partition_count
from tests import builders
from tests.builders import START
from tests.compare import get_physical_plan, collect_tuples

ROWS = 100_000
WAVEFORM_JOBS = [
    r_peaks,
    without_drift,
    judge_seconds,
    hum_levels,
    partial(strips, start_s=0, end_s=10),
]


@pytest.fixture
def plan(spark, small_data):
    return lambda name: get_physical_plan(discover_queries()[name](spark, small_data))


@pytest.fixture
def hot_rows(spark, no_broadcasts):
    """Yield a DataFrame with a single hot key. AQE partition coalescing is disabled so that skew can be measured."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark.range(ROWS).withColumn("key", (col("id") / ROWS).cast("long"))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def count_sample_exchanges(df) -> int:
    exchanges = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df))
    return sum(
        bool(re.search(r"\b(samples|sample|first)#", columns)) for columns in exchanges
    )


def assert_not_skewed(df) -> None:
    partition_sizes = [
        size
        for (size,) in collect_tuples(df.groupBy(spark_partition_id()).count(), "count")
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


@pytest.mark.parametrize(
    "name", ["parse_messages", "window_stats", "sample_gaps", "true_rr_variability"]
)
def test_each_message_is_parsed_once(plan, name):
    assert plan(name).count("from_json") == 1


def test_beat_inference_does_not_reparse_messages(spark, small_data):
    assert (
        get_physical_plan(
            compute_window_metrics(infer_annotations(load_samples(spark, small_data)))
        ).count("from_json")
        == 1
    )


@pytest.mark.parametrize(
    "name", ["signal_strip", "beat_templates", "remove_baseline_wander", "mains_hum"]
)
def test_first_lead_jobs_prune_second_lead(plan, name):
    assert "channel_1" not in "".join(re.findall("ReadSchema: .*", plan(name)))


@pytest.mark.parametrize("job", WAVEFORM_JOBS)
def test_waveform_is_shuffled_once_without_broadcast_joins(
    spark, small_data, no_broadcasts, job
):
    assert count_sample_exchanges(job(Archive.load(spark, small_data))) == 1


def test_publishing_shuffles_waveform_only_for_join_and_sort(
    spark, small_data, no_broadcasts
):
    messages_df = to_messages(
        load_table(spark, small_data, "replay_requests"),
        Archive.load(spark, small_data),
    )
    assert count_sample_exchanges(messages_df) == 2


def test_strip_end_filter_is_pushed_down(plan):
    scans = re.findall(
        r"(signal_chunks|beat_annotations)\.parquet\]\nPushedFilters: (.*)",
        plan("signal_strip"),
    )
    assert len(dict(scans)) == 2 and all(
        re.search(r"LessThan\(\w+_index,3600\)", filters) for _, filters in scans
    )


def test_partition_count_scales_with_file_size(spark, small_data, monkeypatch):
    chunks_df = load_table(spark, small_data, "signal_chunks")
    file_size = Path(small_data, "signal_chunks.parquet").stat().st_size
    monkeypatch.setattr(
        "pulseweave.operators.sizing._STORED_BYTES_PER_TASK", file_size // 100
    )
    assert (
        estimate_partition_count(chunks_df),
        estimate_partition_count(chunks_df.join(chunks_df, "record_id")),
    ) == (100, 200)


def test_drift_removal_limits_samples_per_task_regardless_of_compression(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "pulseweave.operators.chunks._UNPACKED_SAMPLES_PER_TASK",
        ROWS // 50,
        raising=False,
    )
    tables = {
        "recordings": [builders.recording(1, fs=4)],
        "signal_chunks": builders.chunks(1, [0.5] * ROWS),
    }
    corrected_df = without_drift(
        Archive.load(spark, builders.write_tables(tmp_path, **tables)), span=100
    )
    partition_sizes = [
        size
        for (size,) in collect_tuples(
            corrected_df.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    assert sum(partition_sizes) == ROWS and max(partition_sizes) < ROWS / 25


@pytest.mark.parametrize(
    "master, settings, expected",
    [
        ("yarn", {}, 200),
        ("local[2]", {}, 2),
        ("yarn", {STATE_PARTITIONS_KEY: "48"}, 48),
    ],
)
def test_state_partition_count_is_not_limited_by_initial_cluster_size(
    master, settings, expected
):
    session = SimpleNamespace(
        conf=settings, sparkContext=SimpleNamespace(master=master, defaultParallelism=2)
    )
    assert get_state_partition_count(session) == expected


def test_windows_are_deduplicated_before_shuffle_and_unused_columns_are_pruned(plan):
    physical_plan = plan("rhythm_transitions")
    assert "row_number(), 1, Partial" in physical_plan
    assert set(
        re.findall(r"(\w+):\w", re.search("ReadSchema: (.*)", physical_plan)[1])
    ) == {
        "patient_id",
        "window_start",
        "processing_ts",
        "arrhythmia_type",
    }


@pytest.mark.parametrize("name", ["latest_alerts", "heart_rate_timeline"])
def test_latest_rows_are_selected_without_shuffle(plan, name):
    assert "TakeOrderedAndProject" in plan(name) and "Exchange" not in plan(name)


def test_report_date_filter_is_pushed_down(spark, small_data):
    daily_alerts_df = filter_alerts_by_date(
        load_table(spark, small_data, "alert_log"), START.date(), START.date()
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(window_start.*LessThan\(window_start",
        get_physical_plan(daily_alerts_df),
    )


def test_window_metrics_avoid_skew_on_hot_key(hot_rows):
    samples_df = hot_rows.selectExpr(
        "key",
        "timestamp_seconds(id) AS event_time",
        "1d AS channel_0",
        "'' AS annotation",
        "false AS is_arrhythmia",
    )
    assert_not_skewed(compute_window_metrics(samples_df, "key"))


def test_sequence_operators_avoid_skew_on_hot_key(hot_rows):
    position = col("id")
    assert_not_skewed(
        add_cumulative_measures(
            hot_rows, ["key"], position, 100, {"before": Measure(F.max, position)}
        ).dropna()
    )
    assert_not_skewed(
        merge_runs(hot_rows, ["key"], position, 100, label=position % 3 == 0)
    )


def test_salted_lookup_join_avoids_skew_on_hot_key(spark, hot_rows):
    assert_not_skewed(
        lookup_join(hot_rows, spark.range(5).toDF("key"), "key", salt_by="id")
    )
