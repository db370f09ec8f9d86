"""SparkSession setup for the CLI, and per-job config defaults. The library itself works with any session."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These defaults do not affect results. They apply only if neither the cluster nor the caller has set them.
DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this encoding has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Reference counts for the defaults applied by ``session_default``, per session and config key.
_CONF_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_CONF_LOCK = threading.RLock()


def build_session(
    app_name: str = "pulseweave",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create the session. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in DEFAULT_SPARK_CONF.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def session_default(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Set a config value unless it was set explicitly, and unset it when the last context using it exits."""
    key = (spark, name)
    with _CONF_LOCK:
        if applied := key in _CONF_REF_COUNTS or spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
            _CONF_REF_COUNTS[key] += 1
    try:
        yield
    finally:
        with _CONF_LOCK:
            if applied:
                _CONF_REF_COUNTS[key] -= 1
                if not _CONF_REF_COUNTS[key]:
                    del _CONF_REF_COUNTS[key]
                    spark.conf.unset(name)
