"""CLI commands for batch jobs and queries."""

import datetime as dt
import threading
from argparse import Namespace
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from pulseweave import schemas
from pulseweave.catalog import discover_queries
from pulseweave.cli import options
from pulseweave.cli.options import (
    ALERT_TABLE,
    ALERTS,
    DATA,
    LAKE,
    LIMITS,
    REPORT_TABLE,
    TOPIC,
    Command,
    option,
)
from pulseweave.operators.decoding import to_samples
from pulseweave.operators.inference import infer_annotations
from pulseweave.operators.windows import WINDOW_FIELDS
from pulseweave.plans.alerts.integrity import repair_copy
from pulseweave.plans.archive.capture import capture
from pulseweave.plans.archive.exploration import STRIP_S, explore
from pulseweave.plans.archive.files import check_files, list_files, log_check_results
from pulseweave.plans.archive.publishing import (
    DEFAULT_MAX_SAMPLES,
    publish,
    build_requests,
)
from pulseweave.plans.erasure import erase, load_patient_tables
from pulseweave.plans.lake.dashboard import (
    ALERT_LIMIT,
    REFRESH_S,
    WINDOW_LIMIT,
    LiveDashboard,
)
from pulseweave.plans.lake.upkeep import compact
from pulseweave.plans.learning.beat_classes import (
    beat_examples,
    score_beats,
    train_beat_classifier,
)
from pulseweave.plans.learning.early_warning import (
    onset_examples,
    score_onset,
    train_onset_model,
)
from pulseweave.plans.learning.fitting import HELD_OUT_FROM
from pulseweave.plans.messages.detection import reprocess
from pulseweave.plans.reports.daily import (
    backfill_reports,
    refresh_stale_reports,
    report_day,
)
from pulseweave.sinks.folders import read_folder, read_newest
from pulseweave.sinks.report_stores import ReportStore
from pulseweave.sources.archive import Archive
from pulseweave.sources.tables import load_table

_PREVIEW_ROWS = 40


def _show_all_rows(df: DataFrame) -> None:
    """Show all rows of a DataFrame. Intended for results bounded by a row limit or date range."""
    df.show(max(df.count(), 1), truncate=False)


def _write_or_show(df: DataFrame, path: str | None) -> None:
    """Write a DataFrame of any size to a new Parquet directory, or show a preview if no path is given."""
    if path:
        df.write.parquet(path)
    else:
        df.show(_PREVIEW_ROWS, truncate=False)


def _read_lake(spark: SparkSession, arguments: Namespace) -> DataFrame:
    return read_folder(spark, arguments.lake, schemas.LAKE_WINDOW)


def _read_alerts(spark: SparkSession, arguments: Namespace) -> DataFrame:
    if options.is_database(arguments.alerts):
        return options.open_alerts(
            spark, arguments.alerts, arguments.alert_table
        ).read()
    return read_folder(spark, arguments.alerts, schemas.STORED_ALERT)


def _open_report_store(spark: SparkSession, arguments: Namespace) -> ReportStore:
    return options.open_reports(spark, arguments.reports, arguments.report_table)


def _reprocess(spark: SparkSession, arguments: Namespace) -> None:
    """Reprocess the full message log in batch, overwriting the previous run's lake and alerts."""
    samples = to_samples(
        options.open_topic(arguments.topic, max_per_batch=0).read(spark), WINDOW_FIELDS
    )
    if arguments.infer_beats:
        samples = infer_annotations(samples)
    window_spec = options.get_window_shape(arguments)
    thresholds = options.get_rule_thresholds(arguments)
    reprocess(
        samples,
        f"{arguments.output}/lake",
        f"{arguments.output}/alerts",
        window_spec,
        thresholds,
    )


def _report(spark: SparkSession, arguments: Namespace) -> None:
    """Upsert one day's report."""
    yesterday = dt.datetime.now(dt.UTC).date() - dt.timedelta(days=1)
    report_day(
        _read_alerts(spark, arguments),
        _open_report_store(spark, arguments),
        arguments.date or yesterday,
    )


def _backfill(spark: SparkSession, arguments: Namespace) -> None:
    """Upsert the reports for a range of dates."""
    backfill_reports(
        _read_alerts(spark, arguments),
        _open_report_store(spark, arguments),
        arguments.first,
        arguments.last,
    )


def _refresh_reports(spark: SparkSession, arguments: Namespace) -> None:
    """Upsert missing reports and those made stale by late-arriving alerts."""
    _show_all_rows(
        refresh_stale_reports(
            _read_alerts(spark, arguments), _open_report_store(spark, arguments)
        )
    )


def _publish(spark: SparkSession, arguments: Namespace) -> None:
    """Publish stored recordings to the topic, one message per sample."""
    if arguments.records:
        requests = build_requests(
            spark, arguments.records, dt.datetime.now(dt.UTC), arguments.max_samples
        )
    else:
        requests = load_table(spark, arguments.data, "replay_requests")
    topic = options.open_topic(arguments.topic)
    receipt = publish(
        requests, Archive.load(spark, arguments.data), topic, arguments.receipt
    )
    if not arguments.receipt:
        for request in receipt.orderBy("request_id").toLocalIterator():
            print(*(f"{name}={value}" for name, value in request.asDict().items()))


def _dashboard(spark: SparkSession, arguments: Namespace) -> int:
    """Show key metrics, all heart rates and the latest alerts, even if a store is unavailable.

    The exit status is 1 if the last refresh failed to read either store.
    """
    read_lake = partial(read_newest, spark, arguments.lake, schemas.LAKE_WINDOW)
    read_alerts = options.open_alerts(
        spark, arguments.alerts, arguments.alert_table
    ).read_newest
    dashboard = LiveDashboard(
        spark, read_lake, read_alerts, arguments.window_limit, arguments.alert_limit
    )
    stop_event = threading.Event()
    with options.on_stop_signal(stop_event.set):
        for snapshot in (
            [dashboard.refresh()]
            if arguments.every is None
            else dashboard.refreshes(stop_event, arguments.every)
        ):
            for df in (
                snapshot.panels,
                snapshot.heart_rates,
                snapshot.displayed_alerts,
            ):
                _show_all_rows(df)
    return 0 if snapshot.lake_ok and snapshot.alerts_ok else 1


def _archive_topic(spark: SparkSession, arguments: Namespace) -> None:
    """Archive a topic's messages as recordings using the beat symbols in DATA, overwriting the previous run."""
    samples = to_samples(
        options.open_topic(arguments.topic, max_per_batch=0).read(spark)
    )
    capture(
        samples, load_table(spark, arguments.data, "beat_symbols"), arguments.output
    )


def _erase(spark: SparkSession, arguments: Namespace) -> None:
    """Copy all tables containing patient data, excluding the given patients, and show an erasure receipt."""
    _show_all_rows(
        erase(
            arguments.patients,
            load_patient_tables(spark, arguments.data),
            arguments.output,
        )
    )


def _explore(spark: SparkSession, arguments: Namespace) -> None:
    """Describe recordings: metadata, annotation symbols, heart-rate series and an ECG strip."""
    exploration = explore(
        Archive.load(spark, arguments.data), arguments.records, arguments.strip
    )
    for name, df in vars(exploration).items():
        _write_or_show(df, arguments.output and f"{arguments.output}/{name}")


def _verify_files(spark: SparkSession, arguments: Namespace) -> int:
    """Check that every recording has its three files. The exit status is 1 if any is missing."""
    if arguments.downloads:
        files = list_files(spark, arguments.downloads)
    else:
        files = load_table(spark, arguments.data, "raw_files")
    check_results = check_files(load_table(spark, arguments.data, "recordings"), files)
    _write_or_show(check_results, arguments.output)
    _, failed = log_check_results(check_results)
    return 1 if failed else 0


def _compact(spark: SparkSession, arguments: Namespace) -> None:
    """Write a compacted copy of the lake, partitioned by date and without superseded rows."""
    _show_all_rows(compact(_read_lake(spark, arguments), arguments.output))


def _repair_alerts(spark: SparkSession, arguments: Namespace) -> None:
    """Write a copy of the alert table reconciled with the lake."""
    repaired = repair_copy(
        _read_alerts(spark, arguments), _read_lake(spark, arguments), arguments.output
    )
    _show_all_rows(repaired.groupBy("action").count())


def _classify_beats(spark: SparkSession, arguments: Namespace) -> None:
    """Classify archived beats as ectopic or not using a saved model, or train and save one first."""
    archive = Archive.load(spark, arguments.data)
    split_date = arguments.held_out_from
    if arguments.train:
        predictions = train_beat_classifier(archive, arguments.model, split_date)
    else:
        predictions = score_beats(
            PipelineModel.load(arguments.model), beat_examples(archive, split_date)
        )
    _write_or_show(predictions, arguments.output)


def _early_warning(spark: SparkSession, arguments: Namespace) -> None:
    """Predict alert risk for non-alerting windows using a saved model, or train and save one first."""
    lake = _read_lake(spark, arguments)
    split_date = arguments.held_out_from
    if arguments.train:
        predictions = train_onset_model(lake, arguments.model, split_date)
    else:
        predictions = score_onset(
            PipelineModel.load(arguments.model), onset_examples(lake, split_date)
        )
    _write_or_show(predictions, arguments.output)


def _query(spark: SparkSession, arguments: Namespace) -> None:
    """Run a named query against a directory of tables."""
    _write_or_show(
        discover_queries()[arguments.name](spark, arguments.data), arguments.output
    )


_DATE_KWARGS = {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONAL_OUTPUT = option(
    "--output", "a new folder for the result; without it, the first rows are shown"
)
_REQUIRED_OUTPUT = option("--output", "the folder to write to", required=True)
_REPORTS = option("--reports", "the report table: a path or a JDBC URL", required=True)
_REPORT_OPTIONS = (ALERTS, ALERT_TABLE, _REPORTS, REPORT_TABLE)
_REPORT_DATE = option("--date", "the UTC date, if not yesterday", **_DATE_KWARGS)
_DATE_RANGE_OPTIONS = (
    option(
        "--first",
        "the first UTC date, if not that of the earliest alert",
        **_DATE_KWARGS,
    ),
    option(
        "--last", "the last UTC date, if not that of the latest alert", **_DATE_KWARGS
    ),
)
_PUBLISH_OPTIONS = (
    option(
        "--records",
        "the recordings' names, if not those in the table replay_requests",
        nargs="+",
    ),
    option(
        "--max-samples",
        "the cap on each named recording; 0 for none",
        type=int,
        default=DEFAULT_MAX_SAMPLES,
    ),
    option(
        "--receipt",
        "the folder that keeps the receipt; without it, the receipt is printed",
    ),
)
_DASHBOARD_OPTIONS = (
    option(
        "--window-limit",
        "how many of the newest windows count",
        type=int,
        default=WINDOW_LIMIT,
    ),
    option(
        "--alert-limit",
        "how many of the newest alerts count",
        type=int,
        default=ALERT_LIMIT,
    ),
    option(
        "--every",
        "refresh again after this many seconds, until stopped",
        type=int,
        nargs="?",
        const=REFRESH_S,
    ),
)
_EXPLORE_OPTIONS = (
    option("--records", "the recordings' names, if not all", nargs="+"),
    option(
        "--strip",
        "the seconds that a strip covers",
        type=int,
        nargs=2,
        metavar=("START", "END"),
        default=STRIP_S,
    ),
)
_PATIENTS = option(
    "--patients", "the ids of the patients, exactly as stored", nargs="+", required=True
)
_DOWNLOADS = option(
    "--downloads", "the download folder, if not the listing in the table raw_files"
)
_MODEL_OPTIONS = (
    option("--model", "the model's folder", required=True),
    option("--train", "train the model and save it there", action="store_true"),
    option(
        "--held-out-from",
        "the first date that is not trained on",
        default=HELD_OUT_FROM,
        **_DATE_KWARGS,
    ),
    _OPTIONAL_OUTPUT,
)
_QUERY = option(
    "name",
    "one of the names that the command list prints",
    choices=discover_queries(),
    metavar="NAME",
)

COMMANDS = {
    "reprocess": Command(
        _reprocess,
        [TOPIC, _REQUIRED_OUTPUT, *options.WINDOW_OPTIONS, LIMITS, options.INFER_BEATS],
    ),
    "report": Command(_report, [*_REPORT_OPTIONS, _REPORT_DATE]),
    "backfill": Command(_backfill, [*_REPORT_OPTIONS, *_DATE_RANGE_OPTIONS]),
    "refresh-reports": Command(_refresh_reports, _REPORT_OPTIONS),
    "publish": Command(_publish, [DATA, TOPIC, *_PUBLISH_OPTIONS]),
    "dashboard": Command(_dashboard, [LAKE, ALERTS, ALERT_TABLE, *_DASHBOARD_OPTIONS]),
    "archive-topic": Command(_archive_topic, [DATA, TOPIC, _REQUIRED_OUTPUT]),
    "erase": Command(_erase, [DATA, _PATIENTS, _REQUIRED_OUTPUT]),
    "explore": Command(_explore, [DATA, *_EXPLORE_OPTIONS, _OPTIONAL_OUTPUT]),
    "verify-files": Command(_verify_files, [DATA, _DOWNLOADS, _OPTIONAL_OUTPUT]),
    "compact": Command(_compact, [LAKE, _REQUIRED_OUTPUT]),
    "repair-alerts": Command(
        _repair_alerts, [LAKE, ALERTS, ALERT_TABLE, _REQUIRED_OUTPUT]
    ),
    "classify-beats": Command(_classify_beats, [DATA, *_MODEL_OPTIONS]),
    "early-warning": Command(_early_warning, [LAKE, *_MODEL_OPTIONS]),
    "query": Command(_query, [_QUERY, DATA, _OPTIONAL_OUTPUT]),
}
