"""Tests that approximate aggregates meet their error bounds and audit sampling is unbiased and deterministic."""

import math
import random
from collections import Counter

import numpy as np

from pulseweave import schemas
from pulseweave.plans.alerts.analysis import (
    alert_review_sample,
    approx_alert_latency,
    sample_per_rule,
)
from pulseweave.plans.lake.summaries import (
    approx_active_patients,
    approx_heart_rate_quantiles,
)
from tests.builders import alert, at, make_df, window, write_tables
from tests.compare import assert_rows, collect_tuples

DAY_S = 86_400


def assert_percentile_rank(
    estimate: float, values: list[float], percentile: int, error: float
) -> None:
    values = np.array(values)
    assert estimate in values
    assert 100 * np.mean(values < estimate) <= percentile + error
    assert 100 * np.mean(values <= estimate) >= percentile - error


def test_active_patient_counts_are_within_tolerance(spark, tmp_path):
    rng = random.Random(1)
    patients_by_day = {
        day: set(rng.sample(range(9000), size))
        for day, size in {0: 5000, 1: 1, 6: 3000, 7: 40, 30: 2}.items()
    }
    rows = [
        window(day * DAY_S, f"p{patient}")
        for day, patients in patients_by_day.items()
        for patient in patients
    ]
    reprocessed_rows = [row | {"processing_ts": at(10**7)} for row in rows]
    data_dir = write_tables(
        tmp_path,
        files=3,
        window_history=[*rows, *reprocessed_rows, window(2 * DAY_S, None)],
    )

    actual = sorted(collect_tuples(approx_active_patients(spark, data_dir)))
    assert [row[:2] for row in actual] == [
        (at(day * DAY_S).date(), 2 * len(patients))
        for day, patients in patients_by_day.items()
    ]
    for day, (*_, daily_estimate, weekly_estimate) in zip(patients_by_day, actual):
        weekly_patients = set().union(
            *(
                patients
                for other_day, patients in patients_by_day.items()
                if 0 <= day - other_day <= 6
            )
        )
        assert math.isclose(daily_estimate, len(patients_by_day[day]), rel_tol=0.02)
        assert math.isclose(weekly_estimate, len(weekly_patients), rel_tol=0.02)


def test_heart_rate_percentiles_are_within_tolerance(spark, tmp_path):
    rng = random.Random(2)
    rates_by_hour = {0: [rng.lognormvariate(4.2, 0.3) for _ in range(9000)], 23: [61.0]}
    valid_rows = [
        window(3600 * hour, f"p{i}", heart_rate_bpm=rate)
        for hour in rates_by_hour
        for i, rate in enumerate(rates_by_hour[hour])
    ]
    excluded_rows = [
        window(7200, None),
        window(7200, "thin", sample_count=9719),
        window(7200, "no beats", beat_count=2),
        window(7200, "no rate", heart_rate_bpm=math.nan),
        valid_rows[-1] | {"heart_rate_bpm": 200.0, "processing_ts": at(0)},
    ]
    actual = collect_tuples(
        approx_heart_rate_quantiles(
            spark, write_tables(tmp_path, 3, window_history=valid_rows + excluded_rows)
        )
    )
    assert {row[:2] for row in actual} == {
        (hour, percentile)
        for hour in rates_by_hour
        for percentile in (1, 5, 25, 50, 75, 95, 99)
    }
    for hour, percentile, count, rate in actual:
        assert count == len(rates_by_hour[hour])
        assert_percentile_rank(rate, rates_by_hour[hour], percentile, error=0.1)


def test_alert_latency_percentiles_are_within_tolerance(spark, tmp_path):
    rng = random.Random(3)
    latencies = {
        0: [round(rng.expovariate(0.1), 3) for _ in range(9000)],
        1: [-4.5, 0.0, 7.25],
    }
    alert_times = [
        (day * DAY_S, at(day * DAY_S + 30 + latency))
        for day in latencies
        for latency in latencies[day]
    ]
    rows = [
        alert(i, start, created_at=created_at)
        for i, (start, created_at) in enumerate([*alert_times, (DAY_S, None)])
    ]

    actual = collect_tuples(
        approx_alert_latency(spark, write_tables(tmp_path, files=3, alert_log=rows))
    )
    assert len(actual) == 6
    for date, percentile, count, max_latency, latency in actual:
        day_latencies = latencies[(date - at(0).date()).days]
        assert (count, max_latency) == (len(day_latencies), max(day_latencies))
        assert_percentile_rank(latency, day_latencies, percentile, error=0.1)


def test_review_sample_has_exact_stratum_sizes_and_ignores_input_order(spark, tmp_path):
    common_alerts = [alert(i, 5 * i, triggered_rule="common") for i in range(100)]
    rare_alerts = [alert(1000 + i, 0, f"p{i}", triggered_rule="rare") for i in range(3)]
    superseded_alert = alert(-1, 0, triggered_rule="superseded")
    rows = [*common_alerts, *rare_alerts, superseded_alert]

    sample = collect_tuples(
        alert_review_sample(spark, write_tables(tmp_path / "one", alert_log=rows))
    )
    expected = [("common", rank, 100, 4.0) for rank in range(1, 26)] + [
        ("rare", rank, 3, 1.0) for rank in (1, 2, 3)
    ]
    assert sorted(row[:4] for row in sample) == expected
    assert (
        len(
            {row[4:] for row in sample}
            & {(r["alert_id"], r["patient_id"], r["window_start"]) for r in rows}
        )
        == 28
    )
    assert_rows(
        alert_review_sample(
            spark, write_tables(tmp_path / "other", files=4, alert_log=rows[::-1])
        ),
        sample,
    )


def test_sampling_is_uniform_within_each_stratum(spark):
    num_strata, stratum_size = 400, 10
    rows = [
        alert(i, 5 * i, triggered_rule=str(i // stratum_size))
        for i in range(num_strata * stratum_size)
    ]
    alerts_df = make_df(spark, schemas.STORED_ALERT, rows)
    sample = collect_tuples(sample_per_rule(alerts_df, size=3), "alert_id")
    counts_by_position = Counter(alert_id % stratum_size for (alert_id,) in sample)
    stddev = math.sqrt(num_strata * 0.3 * 0.7)
    assert all(
        abs(counts_by_position[position] - num_strata * 0.3) < 4 * stddev
        for position in range(stratum_size)
    )
    assert set(sample) != set(
        collect_tuples(sample_per_rule(alerts_df, size=3, seed=1), "alert_id")
    )
