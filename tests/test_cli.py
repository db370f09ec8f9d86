"""End-to-end CLI tests, from publishing a recording to generating the daily report."""

import re
import signal
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import pulseweave
from pulseweave import schemas
from pulseweave.catalog import discover_queries
from pulseweave.cli import build_parser, run
from pulseweave.cli.options import on_stop_signal, open_alerts, open_reports, open_topic
from pulseweave.sinks.folders import read_folder
from pulseweave.sinks.report_stores import FolderReportStore
from pulseweave.sources.topic import KafkaTopic
from pulseweave.sql_specs import load_sql
from pulseweave.streaming.runner import read_stream_files
from tests.builders import (
    add_file,
    make_alerting_window,
    at,
    chunks,
    make_df,
    make_heartbeat_payloads,
    marks,
    messages,
    payload,
    recording,
    window,
    write_tables,
)
from tests.compare import (
    assert_rows,
    assert_same_table,
    run_sql,
    collect_tuples,
    wait_until,
)

pytestmark = pytest.mark.usefixtures("two_partitions")

TOPIC_ARG = "--topic {data}/sample_messages.parquet"
LAKE_ARG = "--lake {data}/window_history.parquet"
ALERTS_ARG = "--alerts {data}/alert_log.parquet"


def command(spark, line: str) -> int:
    return run(spark, build_parser().parse_args(line.split()))


def test_published_recording_produces_alerts_report_and_dashboard(
    spark, tmp_path, capsys
):
    tables = {
        "recordings": [recording(1, fs=10)],
        "signal_chunks": chunks(1, [0.0] * 1000),
        "beat_annotations": marks(1, [(index, "V") for index in range(0, 1000, 8)]),
    }
    data_dir = write_tables(tmp_path / "data", **tables)
    output_dir = tmp_path / "monitor"
    command(spark, f"publish --data {data_dir} --topic {tmp_path}/topic --records r1")
    command(
        spark,
        f"monitor --topic {tmp_path}/topic --output {output_dir} --once --window 20 --limit min_beats=20",
    )
    command(
        spark, f"backfill --alerts {output_dir}/alerts --reports {tmp_path}/reports"
    )
    command(spark, f"dashboard --lake {output_dir}/lake --alerts {output_dir}/alerts")

    alerts = collect_tuples(
        read_folder(spark, f"{output_dir}/alerts", schemas.STORED_ALERT), "beat_count"
    )
    reports = collect_tuples(
        FolderReportStore(spark, f"{tmp_path}/reports").read(), "vpc_count"
    )
    assert alerts and all(20 <= beat_count <= 25 for (beat_count,) in alerts)
    assert sum(count for (count,) in reports) == len(alerts)
    assert "Ventricular_Premature_Contraction" in capsys.readouterr().out


def test_jobs_can_use_reprocessed_and_repaired_tables(spark, tmp_path):
    topic_path = tmp_path / "topic"
    lake_path = f"{tmp_path}/batch/lake"
    alerts_path = f"{tmp_path}/repaired"
    add_file(
        topic_path,
        schemas.MESSAGE,
        messages(make_heartbeat_payloads(100, 158, every_s=2)),
    )
    for _ in range(2):
        command(spark, f"reprocess --topic {topic_path} --output {tmp_path}/batch")
    command(
        spark,
        f"repair-alerts --lake {lake_path} --alerts {tmp_path}/batch/alerts --output {alerts_path}",
    )
    add_file(
        topic_path,
        schemas.MESSAGE,
        messages([*make_heartbeat_payloads(1000, 1058, "b", every_s=2), payload(2000)]),
    )
    command(
        spark,
        f"monitor --topic {topic_path} --output {tmp_path}/monitor --lake {lake_path} --alerts {alerts_path} --once",
    )
    command(
        spark, f"daily-counts --alerts {alerts_path} --output {tmp_path}/counts --once"
    )
    command(spark, f"backfill --alerts {alerts_path} --reports {tmp_path}/reports")

    # One minute at 30 bpm spans 17 windows. All but the last, which has only two beats, raise a low-rate alert.
    assert read_folder(spark, lake_path, schemas.LAKE_WINDOW).count() == 2 * 17
    assert sorted(
        collect_tuples(
            read_folder(spark, alerts_path, schemas.STORED_ALERT), "alert_id"
        )
    ) == [(n + 1,) for n in range(32)]
    counts_df = spark.read.parquet(
        *map(str, sorted((tmp_path / "counts" / "days").iterdir()))
    )
    for summary_df in (
        counts_df,
        FolderReportStore(spark, f"{tmp_path}/reports").read(),
    ):
        assert collect_tuples(
            summary_df, "total_alerts", "critical_alerts", "unique_patients"
        ) == [(32, 32, 2)]


def test_dashboard_shows_all_points_when_database_is_down(
    spark, tmp_path, capsys, job_log
):
    data_dir = write_tables(
        tmp_path,
        window_history=[window(5 * step, heart_rate_bpm=71.5) for step in range(700)],
    )
    assert (
        command(
            spark,
            f"dashboard {LAKE_ARG.format(data=data_dir)} --alerts jdbc:derby:memory:absent",
        )
        == 1
    )
    assert (
        capsys.readouterr().out.count("71.5") == 600
        and "alert store could not be read" in job_log.text
    )


@pytest.mark.parametrize(
    "line, written",
    [
        (f"catch-up {TOPIC_ARG} --output {{out}}", "reports"),
        (f"ingest {TOPIC_ARG} --output {{out}} --once", "rows"),
        (f"rates {TOPIC_ARG} --output {{out}} --once --counting no-copies", "rows"),
        (f"sessions {TOPIC_ARG} --output {{out}} --once", "rows"),
        (f"silences {TOPIC_ARG} --output {{out}} --once", "rows"),
        (f"ward-board {LAKE_ARG} --output {{out}} --once", "status"),
        (f"daily-counts {ALERTS_ARG} --output {{out}} --once", "days"),
        (f"notify {ALERTS_ARG} --output {{out}} --once", "rows"),
        (
            f"watch-delivery {LAKE_ARG} {ALERTS_ARG} --output {{out}} --once --deadline 1",
            "rows",
        ),
        (f"reprocess {TOPIC_ARG} --output {{out}}", "alerts"),
        (f"reprocess {TOPIC_ARG} --output {{out}} --infer-beats", "alerts"),
        (f"report {ALERTS_ARG} --reports {{out}}", ""),
        (f"refresh-reports {ALERTS_ARG} --reports {{out}}", ""),
        (f"compact {LAKE_ARG} --output {{out}}", ""),
        (f"repair-alerts {LAKE_ARG} {ALERTS_ARG} --output {{out}}", ""),
        (
            f"archive-topic --data {{data}} {TOPIC_ARG} --output {{out}}",
            "signal_chunks.parquet",
        ),
        ("erase --data {data} --patients P777 --output {out}", "alert_log.parquet"),
        ("explore --data {data} --output {out}", "strips"),
        ("query latest_alerts --data {data} --output {out}/result", "result"),
    ],
    ids=lambda value: value.partition(" ")[0],
)
def test_command_writes_output(spark, small_data, tmp_path, line, written):
    assert command(spark, line.format(data=small_data, out=tmp_path)) == 0
    assert not spark.read.parquet(
        *map(str, (tmp_path / written).rglob("*.parquet"))
    ).isEmpty()


@pytest.mark.parametrize(
    "line", ["classify-beats --data {data}", f"early-warning {LAKE_ARG}"]
)
def test_reloaded_model_reproduces_scores(spark, small_data, tmp_path, line):
    line = f"{line.format(data=small_data)} --model {tmp_path}/model --held-out-from 2026-03-01"
    command(spark, f"{line} --train --output {tmp_path}/trained")
    command(spark, f"{line} --output {tmp_path}/loaded")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/loaded"),
        collect_tuples(spark.read.parquet(f"{tmp_path}/trained")),
    )


def test_streaming_and_batch_layers_support_jdbc_stores(
    spark, small_data, tmp_path, capsys
):
    url = "jdbc:derby:memory:layers;create=true"
    for _ in range(2):
        command(
            spark,
            f"catch-up {TOPIC_ARG.format(data=small_data)} --output {tmp_path} --alerts {url} --reports {url}",
        )
    alerts_df = open_alerts(spark, url, "alert_log").read().select(*schemas.ALERT.names)
    reports_df = (
        open_reports(spark, url, "daily_reports").read().select(*schemas.REPORT.names)
    )
    assert_same_table(alerts_df, run_sql(load_sql("stream_alert_delivery"), small_data))
    assert_same_table(
        reports_df, run_sql(load_sql("messages_to_daily_report"), small_data)
    )

    command(spark, f"dashboard --lake {tmp_path}/lake --alerts {url} --alert-limit 7")
    assert re.search(r"kpi *\|alerts *\|7 ", capsys.readouterr().out)


def test_replay_delivers_alerts_raised_during_downtime(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        window_history=[make_alerting_window(0), make_alerting_window(3600)],
    )
    path_args = f"--alerts {tmp_path}/alerts --output {tmp_path}"

    def read_stored_alerts():
        return read_folder(spark, f"{tmp_path}/alerts", schemas.STORED_ALERT).select(
            "window_start"
        )

    command(
        spark,
        f"forward-alerts {LAKE_ARG.format(data=data_dir)} {path_args} --once --downtime 1",
    )
    assert_rows(read_stored_alerts(), [(at(0),)])
    command(spark, f"replay-alerts {path_args}")
    assert_rows(read_stored_alerts(), [(at(0),), (at(3600),)])


def test_verify_files_exits_nonzero_on_missing_files(spark, tmp_path):
    assert command(spark, f"verify-files --data {write_tables(tmp_path / 'none')}") == 0
    assert (
        command(
            spark,
            f"verify-files --data {write_tables(tmp_path / 'one', recordings=[recording(1)])}",
        )
        == 1
    )


def test_list_command_and_docs_include_all_queries():
    root = Path(pulseweave.__file__).parents[1]
    list_output = subprocess.check_output(
        [sys.executable, "-m", "pulseweave", "list"], cwd=root, text=True
    )
    documented_queries = re.findall(
        r"^- `(\w+)`",
        (root / "docs" / "queries.md").read_text(encoding="utf-8"),
        re.MULTILINE,
    )
    assert (
        re.findall(r"^\w+", list_output, re.MULTILINE)
        == sorted(documented_queries)
        == sorted(discover_queries())
    )


@pytest.mark.parametrize(
    "line",
    [
        "report --alerts a --reports b --date 2026-02-30",
        "monitor --topic a --output b --limit pulse=1",
        "monitor --topic a --output b --limit slow_bpm=low",
        "query no_such_query --data a",
    ],
)
def test_parser_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit):
        build_parser().parse_args(line.split())


def test_watch_delivery_runs_on_processing_time_until_sigterm(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", window_history=[make_alerting_window(-(10**8))]
    )

    def read_reported_patients() -> list[tuple]:
        return collect_tuples(
            read_stream_files(spark, str(tmp_path), schemas.LAKE_WINDOW), "patient_id"
        )

    def send_sigterm_after_report() -> None:
        try:
            wait_until(read_reported_patients)
        finally:
            signal.raise_signal(signal.SIGTERM)

    with on_stop_signal(lambda: None), ThreadPoolExecutor() as pool:
        pool.submit(send_sigterm_after_report)
        assert (
            command(
                spark,
                f"watch-delivery {LAKE_ARG} {ALERTS_ARG} --output {tmp_path} --trigger 1".format(
                    data=data_dir
                ),
            )
            == 0
        )
    assert read_reported_patients() == [("a",)] and not spark.streams.active


def test_kafka_url_sets_connector_options(spark):
    topic = open_topic("kafka://one:9092,two:9092/samples?kafka.security.protocol=SSL")
    expected = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "samples",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "50000",
    }
    assert expected.items() <= topic.read_options(spark).items()
    assert "maxOffsetsPerTrigger" not in open_topic(
        "kafka://one/samples", max_per_batch=0
    ).read_options(spark)
    progress = {
        "latestOffset": {"samples": {"0": 90, "1": 5}},
        "endOffset": {"samples": {"0": 70}},
    }
    assert topic.backlog(spark, progress, consumed=70) == 25


def test_messages_round_trip_through_kafka_records(spark):
    messages_df = make_df(
        spark,
        schemas.MESSAGE,
        messages([b"\xff"], arrived=3, key="Süd", first_offset=7),
    )
    [(key, value)] = collect_tuples(KafkaTopic.to_records(messages_df))
    record_ddl = (
        "key binary, value binary, partition int, offset long, timestamp timestamp"
    )
    record = {
        "key": key,
        "value": value,
        "partition": 0,
        "offset": 7,
        "timestamp": at(3),
    }
    assert_rows(
        KafkaTopic.from_records(
            make_df(spark, messages_df.schema.fromDDL(record_ddl), [record])
        ),
        collect_tuples(messages_df),
    )
