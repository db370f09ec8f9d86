"""Shared CLI options, and helpers that build sources, stores and settings from them."""

import os
import signal
from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import fields
from typing import NamedTuple
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import SparkSession

from pulseweave.functions.rules import Thresholds
from pulseweave.operators.windows import STANDARD_WINDOW, SlidingWindowSpec
from pulseweave.sinks.alert_stores import (
    AlertStore,
    DatabaseAlertStore,
    FolderAlertStore,
)
from pulseweave.sinks.database import Database
from pulseweave.sinks.report_stores import (
    DatabaseReportStore,
    FolderReportStore,
    ReportStore,
)
from pulseweave.sources.topic import MESSAGES_PER_BATCH, FolderTopic, KafkaTopic, Topic

# Database credentials come from environment variables because command-line arguments are visible to other users.
CREDENTIAL_ENV_VARS = {
    "user": "PULSEWEAVE_DB_USER",
    "password": "PULSEWEAVE_DB_PASSWORD",
}

_LIMIT_TYPES = {field.name: field.type for field in fields(Thresholds)}


class Option(NamedTuple):
    """A flag and its settings for ``argparse``."""

    flag: str
    settings: dict


class Command(NamedTuple):
    """A subcommand's handler and options. The handler may return an exit status."""

    action: Callable[[SparkSession, Namespace], int | None]
    options: Sequence[Option]


def option(flag: str, help_text: str, **settings: object) -> Option:
    """Build an option, appending any truthy default to its help text."""
    default_suffix = " (default: %(default)s)" if settings.get("default") else ""
    return Option(flag, {"help": help_text + default_suffix, **settings})


def name_and_value(text: str) -> tuple[str, str]:
    """Parse ``NAME=VALUE`` into a ``(name, value)`` tuple."""
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_limit(text: str) -> tuple[str, float]:
    name, value = name_and_value(text)
    if name not in _LIMIT_TYPES:
        raise ArgumentTypeError(f"the rules have no limit named {name!r}")
    return name, _LIMIT_TYPES[name](value)


DATA = option(
    "--data", "the folder that holds each table as NAME.parquet", required=True
)
TOPIC = option(
    "--topic",
    "kafka://SERVERS/NAME[?OPTION=VALUE&...], or a path of message files",
    required=True,
)
LAKE = option("--lake", "the path of the lake of windows", required=True)
ALERTS = option("--alerts", "the alert table: a path or a JDBC URL", required=True)
ALERT_TABLE = option(
    "--alert-table", "the alert table's name in a database", default="alert_log"
)
REPORT_TABLE = option(
    "--report-table", "the report table's name in a database", default="daily_reports"
)
LIMITS = option(
    "--limit",
    f"another threshold for a rule: {', '.join(_LIMIT_TYPES)}",
    action="append",
    default=[],
    type=_parse_limit,
    metavar="NAME=VALUE",
)
INFER_BEATS = option(
    "--infer-beats",
    "find the beats in the signal and ignore annotations",
    action="store_true",
)
WINDOW = option(
    "--window",
    "the seconds that a window lasts",
    type=int,
    default=STANDARD_WINDOW.length_s,
)
SLIDE = option(
    "--slide",
    "the seconds from one window to the next",
    type=int,
    default=STANDARD_WINDOW.slide_s,
)
WINDOW_OPTIONS = (WINDOW, SLIDE)


def get_window_shape(arguments: Namespace) -> SlidingWindowSpec:
    """Build the sliding window spec from the ``WINDOW_OPTIONS`` arguments."""
    return SlidingWindowSpec(arguments.window, arguments.slide)


def get_rule_thresholds(arguments: Namespace) -> Thresholds:
    """Return the default rule thresholds with any ``LIMITS`` overrides applied."""
    return Thresholds(**dict(arguments.limit))


def open_topic(address: str, max_per_batch: int | None = None) -> Topic:
    """Open the topic at an address. ``max_per_batch`` counts messages for Kafka and files otherwise."""
    parsed_url = urlsplit(address)
    if parsed_url.scheme != "kafka":
        return FolderTopic(address, max_per_batch)
    max_messages = MESSAGES_PER_BATCH if max_per_batch is None else max_per_batch
    return KafkaTopic(
        parsed_url.netloc,
        parsed_url.path.strip("/"),
        max_messages,
        dict(parse_qsl(parsed_url.query)),
    )


def is_database(address: str) -> bool:
    """Check whether an address is a JDBC URL rather than a path."""
    return address.startswith("jdbc:")


def _database(spark: SparkSession, url: str) -> Database:
    return Database(
        spark,
        url,
        {
            name: os.environ[env_var]
            for name, env_var in CREDENTIAL_ENV_VARS.items()
            if env_var in os.environ
        },
    )


def open_alerts(spark: SparkSession, address: str, table: str) -> AlertStore:
    """Open the alert store at a path or JDBC URL. ``table`` is only used for JDBC."""
    if is_database(address):
        return DatabaseAlertStore(_database(spark, address), table)
    return FolderAlertStore(spark, address)


def open_reports(spark: SparkSession, address: str, table: str) -> ReportStore:
    """Open the report store at a path or JDBC URL. ``table`` is only used for JDBC."""
    if is_database(address):
        return DatabaseReportStore(_database(spark, address), table)
    return FolderReportStore(spark, address)


@contextmanager
def on_stop_signal(stop: Callable[[], None]) -> Iterator[None]:
    """Temporarily handle SIGINT and SIGTERM by calling ``stop`` instead of terminating the process."""
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
