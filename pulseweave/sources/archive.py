"""The archive of stored recordings."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pulseweave.sources.tables import load_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Archive:
    """Recording headers, waveform chunks, annotations and beat symbols. Each table is scanned only if used."""

    recordings: DataFrame
    chunks: DataFrame
    annotations: DataFrame
    symbols: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Archive":
        """Load the four archive tables from ``data_dir``."""
        table_names = (
            "recordings",
            "signal_chunks",
            "beat_annotations",
            "beat_symbols",
        )
        return cls(*(load_table(spark, data_dir, name) for name in table_names))

    def only(self, record_names: Sequence[str]) -> "Archive":
        """Filter the archive to the given recordings using predicate pushdown. Unknown names are logged."""
        recordings_df = self.recordings.filter(
            col("record_name").isin(list(record_names))
        )
        ids_by_name = dict(
            recordings_df.select("record_name", "record_id").take(len(record_names))
        )
        for name in sorted(set(record_names) - set(ids_by_name)):
            log.warning("no recording is named %r", name)
        id_filter = col("record_id").isin(list(ids_by_name.values()))
        return Archive(
            recordings_df,
            self.chunks.filter(id_filter),
            self.annotations.filter(id_filter),
            self.symbols,
        )
