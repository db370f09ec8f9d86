"""Delivers alerts to a store without losing any or propagating store failures to the caller."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pulseweave import schemas
from pulseweave.functions.constraints import first_violation
from pulseweave.operators.sizing import cached
from pulseweave.sinks.alert_stores import (
    OUTGOING_ALERT_SCHEMA,
    AlertsRejectedError,
    AlertStore,
)
from pulseweave.sinks.folders import DatePartitionedTable

log = logging.getLogger(__name__)

QUARANTINED_ALERT_SCHEMA = schemas.build_schema(
    OUTGOING_ALERT_SCHEMA, reason=schemas.STRING
)
DEAD_LETTER_ALERT_SCHEMA = schemas.build_schema(
    OUTGOING_ALERT_SCHEMA, error=schemas.STRING
)


@dataclass(frozen=True)
class DeliveryResult:
    """Counts of written, quarantined and dead-lettered alerts in a batch. Already stored alerts are not counted."""

    written: int = 0
    set_aside: int = 0
    parked: int = 0


class AlertDelivery:
    """Wraps an alert store with quarantine and dead-letter tables under ``base_path``.

    ``set_aside`` quarantines alerts that violate the table's constraints, with the reason, for manual review.
    ``dead_letters`` holds alerts that the store failed to write, with the error; ``replay`` retries them later.
    """

    def __init__(self, spark: SparkSession, store: AlertStore, base_path: str) -> None:
        self.store = store
        self.set_aside = DatePartitionedTable(
            spark, f"{base_path}/set_aside", QUARANTINED_ALERT_SCHEMA, store.key
        )
        self.dead_letters = DatePartitionedTable(
            spark, f"{base_path}/dead_letters", DEAD_LETTER_ALERT_SCHEMA, store.key
        )

    def prepare(self) -> None:
        """Create the alert table if needed. If the store is unavailable, creation is deferred to the first write."""
        try:
            self.store.create()
        except Exception:
            log.exception("the alert table could not be created")

    def send(self, alerts_df: DataFrame) -> DeliveryResult:
        """Write alerts to the store, routing any that fail to the dead-letter table."""
        try:
            return DeliveryResult(written=self.store.add(alerts_df))
        except AlertsRejectedError as error:
            return DeliveryResult(
                written=error.written, parked=self._park(error.refused, error)
            )
        except Exception as error:
            return DeliveryResult(parked=self._park(alerts_df, error))

    def screen_and_send(self, alerts_df: DataFrame, window_s: int) -> DeliveryResult:
        """Quarantine alerts that violate a constraint so they cannot fail the batch, then send the valid ones."""
        checked_df = alerts_df.withColumn("reason", first_violation(window_s))
        total_count, invalid_count = checked_df.agg(
            F.count("*"), F.count("reason")
        ).first()
        self.set_aside.append(
            checked_df.filter(col("reason").isNotNull()), invalid_count
        )
        result = (
            self.send(checked_df.filter(col("reason").isNull()).drop("reason"))
            if total_count > invalid_count
            else DeliveryResult()
        )
        return DeliveryResult(result.written, invalid_count, result.parked)

    def _park(self, alerts_df: DataFrame, error: Exception) -> int:
        count = alerts_df.count()
        log.warning(
            "the alert store did not take %d alerts, which are parked: %s", count, error
        )
        self.dead_letters.append(
            alerts_df.withColumn("error", lit(f"{type(error).__name__}: {error}")),
            count,
        )
        return count

    def replay(self) -> int:
        """Retry dead-lettered alerts missing from the store and return the number written. Errors propagate."""
        with cached(
            self.dead_letters.read().drop("error").withColumn("replayed", lit(True))
        ) as dead_letters_df:
            written = self.store.add(dead_letters_df)
        log.info("replayed %d parked alerts", written)
        return written
