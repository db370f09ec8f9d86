"""Tests that alert and report stores behave the same with folder and database backends.

The database is the in-memory Derby bundled with Spark, which runs embedded in the test process.
"""

import datetime as dt
import uuid

import pytest

from pulseweave import schemas
from pulseweave.cli.options import open_alerts, open_reports
from pulseweave.plans.reports.daily import (
    backfill_reports,
    refresh_stale_reports,
    report_day,
)
from pulseweave.sinks.alert_stores import build_outgoing_alerts
from pulseweave.sinks.database import Database
from pulseweave.sinks.delivery import AlertDelivery, DeliveryResult
from tests.builders import alert, make_alerting_window, at, make_df, window
from tests.compare import assert_rows, collect_tuples

DAY_S = 86_400


@pytest.fixture(params=["folder", "database"])
def address(request, tmp_path):
    if request.param == "folder":
        return str(tmp_path / "store")
    return f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"


def make_outgoing_alerts(spark, *windows):
    return build_outgoing_alerts(make_df(spark, schemas.LAKE_WINDOW, list(windows)))


def day(offset: int) -> dt.date:
    return at(offset * DAY_S).date()


def test_alerts_are_deduplicated_and_assigned_unique_ids_and_created_at(spark, address):
    def open_store():
        return open_alerts(spark, address, "alerts")

    first = make_alerting_window(0)
    second = make_alerting_window(0, "b", rr_std_ms=None)
    third = make_alerting_window(DAY_S)
    open_store().create()
    assert open_store().read().isEmpty()
    assert open_store().add(make_outgoing_alerts(spark, first, second, window(5))) == 2
    assert open_store().add(make_outgoing_alerts(spark, second, third)) == 1
    assert open_store().add(make_outgoing_alerts(spark)) == 0

    stored_df = open_store().read()
    expected = [
        tuple(row[name] for name in schemas.ALERT.names)
        for row in (first, second, third)
    ]
    assert_rows(stored_df.select(*schemas.ALERT.names), expected)
    assert (
        len(set(collect_tuples(stored_df.filter("created_at IS NOT NULL"), "alert_id")))
        == 3
    )


def test_database_store_returns_latest_alerts_and_reads_do_not_create_table(spark):
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"
    store = open_alerts(spark, url, "alerts")
    assert (
        store.read().isEmpty()
        and store.read_newest(2).isEmpty()
        and not Database(spark, url).has_table("alerts")
    )
    store.add(
        make_outgoing_alerts(
            spark,
            *(
                make_alerting_window(second, patient)
                for second in (0, 5)
                for patient in "cab"
            ),
        )
    )
    assert_rows(
        store.read_newest(2).select("patient_id", "window_start"),
        [("a", at(5)), ("b", at(5))],
    )


def test_null_patient_alerts_count_in_totals_but_not_in_patient_metrics(
    spark, tmp_path
):
    store = open_reports(spark, str(tmp_path), "reports")
    alerts = [
        alert(1, 0, None, severity="High"),
        alert(2, 5, None, severity="High"),
        alert(3, 0, severity="High"),
    ]
    report_day(make_df(spark, schemas.STORED_ALERT, alerts), store, day(0))
    assert_rows(
        store.read().select("total_alerts", "unique_patients", "top_patient"),
        [(3, 1, "a")],
    )


def test_constraint_violations_are_quarantined_once_without_blocking_valid_alerts(
    spark, address, tmp_path
):
    delivery = AlertDelivery(
        spark, open_alerts(spark, address, "alerts"), str(tmp_path)
    )
    alerts_df = make_outgoing_alerts(
        spark,
        *(make_alerting_window(0, patient) for patient in ("ü" * 20, "x" * 21, None)),
    )
    assert delivery.screen_and_send(alerts_df, window_s=30) == DeliveryResult(
        written=1, set_aside=2
    )
    assert delivery.screen_and_send(alerts_df, window_s=30).written == 0
    assert_rows(delivery.store.read().select("patient_id"), [("ü" * 20,)])
    assert_rows(
        delivery.set_aside.read().select("patient_id", "reason"),
        [("x" * 21, "length"), (None, "required")],
    )


def test_alerts_for_unreachable_database_are_dead_lettered_and_replayed_once(
    spark, address, tmp_path, job_log
):
    failing_delivery = AlertDelivery(
        spark, open_alerts(spark, "jdbc:derby:memory:absent", "alerts"), str(tmp_path)
    )
    failing_delivery.prepare()
    assert failing_delivery.send(
        make_outgoing_alerts(spark, make_alerting_window(0), make_alerting_window(5))
    ) == DeliveryResult(parked=2)
    assert "did not take 2 alerts" in job_log.text
    assert all(
        "absent" in error
        for (error,) in collect_tuples(failing_delivery.dead_letters.read(), "error")
    )

    restored_delivery = AlertDelivery(
        spark, open_alerts(spark, address, "alerts"), str(tmp_path)
    )
    assert [restored_delivery.replay(), restored_delivery.replay()] == [2, 0]
    assert_rows(
        restored_delivery.store.read().select("window_start"), [(at(0),), (at(5),)]
    )


def test_rerun_upserts_only_target_report_and_preserves_its_id(spark, address):
    store = open_reports(spark, address, "reports")
    alerts = [
        alert(1, DAY_S - 10),
        alert(2, 2 * DAY_S, "b", severity="High"),
        alert(3, 2 * DAY_S, severity="High"),
    ]
    backfill_reports(make_df(spark, schemas.STORED_ALERT, alerts), store)
    before = sorted(
        collect_tuples(store.read(), "report_date", "summary_id", "generated_at")
    )

    report_day(
        make_df(
            spark,
            schemas.STORED_ALERT,
            [alerts[0], alert(4, 0, "c", severity="Critical")],
        ),
        store,
        day(0),
    )
    after = sorted(
        collect_tuples(store.read(), "report_date", "summary_id", "generated_at")
    )
    metrics_df = store.read().select("report_date", "total_alerts", "top_patient")
    assert_rows(metrics_df, [(day(0), 2, "c"), (day(1), 0, "None"), (day(2), 2, "a")])
    assert len({summary_id for _, summary_id, _ in after}) == 3
    assert (
        after[1:] == before[1:]
        and after[0][:2] == before[0][:2]
        and after[0][2] > before[0][2]
    )


def test_only_stale_reports_are_refreshed(spark, address):
    store = open_reports(spark, address, "reports")
    far_future = dt.datetime(2200, 1, 1)
    reported_alerts = [alert(1, 0, created_at=None), alert(2, DAY_S, created_at=None)]
    backfill_reports(make_df(spark, schemas.STORED_ALERT, reported_alerts), store)
    fresh_reports = collect_tuples(
        store.read().filter(f"report_date = DATE '{day(1)}'")
    )

    alerts_df = make_df(
        spark,
        schemas.STORED_ALERT,
        [*reported_alerts, alert(3, 5, created_at=far_future), alert(4, 3 * DAY_S)],
    )
    stale_df = refresh_stale_reports(alerts_df, store)
    assert_rows(
        stale_df.select("report_date", "reason"),
        [(day(0), "late_alerts"), (day(3), "never_reported")],
    )
    assert_rows(
        store.read().select("report_date", "total_alerts"),
        [(day(0), 2), (day(1), 1), (day(3), 1)],
    )
    assert fresh_reports[0] in collect_tuples(store.read())


@pytest.mark.parametrize(
    "date", ["2026-02-30", "2026-03-01' OR '1'='1", dt.datetime(2026, 3, 1), None]
)
def test_report_rejects_invalid_date(spark, tmp_path, date):
    with pytest.raises((TypeError, ValueError)):
        report_day(
            make_df(spark, schemas.STORED_ALERT, []),
            open_reports(spark, str(tmp_path), "reports"),
            date,
        )


@pytest.mark.parametrize("open_store", [open_alerts, open_reports])
def test_store_rejects_sql_injection_in_table_name(spark, open_store):
    with pytest.raises(ValueError, match="table name"):
        open_store(spark, "jdbc:derby:memory:absent", "alerts; DROP TABLE reports")
