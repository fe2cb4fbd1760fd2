"""Tests for anomaly scoring: prediction intervals, warm-up, history limits and seasonality."""

import math
import random
import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbwatch.functions.clock import HOUR
from kerbwatch.jobs.detection import detect_surges
from kerbwatch.operators import baselines, scoring, seasonal, surges
from kerbwatch.operators.scoring import Detector
from kerbwatch.plans.detection import stl_anomaly_scores, zone_window_metrics_filled
from tests.support import (
    MILLISECOND,
    timestamp_at,
    make_df,
    collect_rows,
    make_event_series,
    values,
    window_time,
)

COUNT_SCHEMA = {"zone": "string", "window_time": "timestamp", "dropoff_count": "bigint"}


def make_counts_df(spark, **counts_by_zone):
    records = [
        (z, window_time(n), count)
        for z in counts_by_zone
        for n, count in enumerate(counts_by_zone[z])
    ]
    return make_df(spark, COUNT_SCHEMA, records)


def make_hourly_counts_df(spark, counts):
    records = [
        ("Quay", timestamp_at(hours=n + 1) - MILLISECOND, count)
        for n, count in enumerate(counts)
    ]
    return make_df(spark, COUNT_SCHEMA, records)


def compute_half_width(history, z):
    return z * statistics.stdev(history) * math.sqrt(1 + 1 / len(history))


def test_prediction_interval_matches_worked_example(spark):
    history = [2, 4, 2, 4]
    windows_df = make_counts_df(
        spark, calm=[*history, 5], high=[*history, 6], low=[*history, 0]
    )
    scored_df = scoring.score(windows_df, Detector(min_history=4, confidence=95))
    forecast_rows = collect_rows(scored_df.filter("forecast_value IS NOT NULL"))

    assert [row["is_anomaly"] for row in forecast_rows] == [False, True, True]
    assert {row["window_time"] for row in forecast_rows} == {window_time(4)}
    assert forecast_rows[0]["forecast_value"] == 3
    assert forecast_rows[0]["lower_bound"] == pytest.approx(0.469697, abs=1e-6)
    assert forecast_rows[0]["upper_bound"] == pytest.approx(5.530303, abs=1e-6)
    assert values(scoring.filter_surges(scored_df), "zone") == ["high"]


@pytest.mark.parametrize("level", [3, 4_000_000_001])
def test_any_change_after_constant_history_is_an_anomaly(spark, level):
    windows_df = make_counts_df(spark, same=[level] * 8, more=[level] * 7 + [level + 1])
    scored_df = scoring.score(windows_df, Detector(min_history=3, max_history=5))
    assert values(scored_df.filter("is_anomaly"), "zone") == ["more"]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    numbers=st.lists(st.integers(1, 60), min_size=12, max_size=40),
    cap=st.integers(3, 9),
)
def test_score_depends_only_on_trailing_history(spark, numbers, cap):
    detector = Detector(min_history=3, max_history=cap)
    scored_rows = collect_rows(
        scoring.score(make_counts_df(spark, Quay=numbers).repartition(3), detector)
    )
    for position, row in enumerate(scored_rows):
        history = numbers[max(0, position - cap) : position]
        assert row["history_size"] == len(history)
        if len(history) < 3:
            assert (row["upper_bound"], row["is_anomaly"]) == (None, False)
        else:
            upper_bound = statistics.mean(history) + compute_half_width(
                history, detector.z
            )
            assert row["upper_bound"] == pytest.approx(upper_bound)


def test_detects_injected_surge_with_default_settings(spark, root):
    baseline_counts = [2, 4] * 148
    surge_counts = baseline_counts[:287] + [45] * 4 + baseline_counts[291:]
    events_df = make_df(
        spark,
        "ride_events",
        make_event_series(surge_counts)
        + make_event_series(baseline_counts, zone="Park"),
    )
    for _ in range(2):
        surges_df = detect_surges(events_df, root).read()
        assert values(surges_df, "zone", "window_time", "expected_dropoffs") == [
            ("Quay", window_time(n), 3) for n in range(287, 291)
        ]


def test_forecast_is_rounded_half_up(spark):
    events_df = make_df(spark, "ride_events", make_event_series([2, 3, 40]))
    assert values(
        surges.detect(events_df, Detector(min_history=2)), "expected_dropoffs"
    ) == [3]


@pytest.mark.parametrize(
    "setting",
    [
        {"min_history": 1},
        {"max_history": 9},
        {"confidence": 100},
        {"window_seconds": 0},
    ],
)
def test_detector_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        Detector(**setting)


def test_alert_count_is_minimum_count_that_triggers_surge(spark):
    detector = Detector(min_history=4, max_history=5)
    history = [90, 2, 4, 2, 4, 7]
    baselines_df = baselines.current_baselines(
        make_counts_df(spark, Quay=history, young=[3]), detector
    )
    established_zone, new_zone = collect_rows(baselines_df)
    assert (new_zone["deviation"], new_zone["alert_count"]) == (None, None)

    threshold = established_zone["alert_count"]
    extended_df = make_counts_df(
        spark, at=[*history, threshold], below=[*history, threshold - 1]
    )
    assert values(
        scoring.filter_surges(scoring.score(extended_df, detector)), "zone"
    ) == ["at"]


def test_trimmed_baselines_match_python_reference(spark):
    rng = random.Random(11)
    detector = Detector(min_history=50)
    counts_by_zone = {
        f"z{n}": [int(rng.paretovariate(0.8)) for _ in range(300)] for n in range(8)
    }
    counts_by_zone |= {"constant": [4] * 50, "short": [4] * 49}
    trimmed_df = baselines.trimmed_baselines(
        make_counts_df(spark, **counts_by_zone), detector
    )
    rows_by_zone = {row["zone"]: row for row in collect_rows(trimmed_df)}

    assert set(rows_by_zone) == set(counts_by_zone) - {"short"}
    for zone, row in rows_by_zone.items():
        inliers, rounds = counts_by_zone[zone], 0
        while max(inliers) > (
            upper_bound := statistics.mean(inliers)
            + compute_half_width(inliers, detector.z)
        ):
            inliers, rounds = [
                count for count in inliers if count <= upper_bound
            ], rounds + 1
        assert (row["kept_windows"], row["rounds"]) == (len(inliers), rounds)
        assert row["upper_bound"] == pytest.approx(upper_bound)
    assert max(row["rounds"] for row in rows_by_zone.values()) > 5


def make_rush_hour_counts(days: int) -> list[int]:
    """Return hourly counts with a daily 17:00 peak and an equal spike at 03:00 on the last day."""
    rng = random.Random(2)
    counts = [rng.randint(9, 11) + 60 * (hour % 24 == 17) for hour in range(24 * days)]
    counts[-21] += 60
    return counts


@pytest.mark.parametrize("method", [seasonal.score_by_hour, seasonal.score_decomposed])
def test_seasonal_scoring_distinguishes_rush_hour_from_surge(spark, method):
    windows_df = make_hourly_counts_df(spark, make_rush_hour_counts(14))
    detector = Detector(HOUR, 8, 24 * 8)

    def get_last_day_anomaly_hours(scored_df):
        return [
            hour
            for hour, row in enumerate(collect_rows(scored_df)[-24:])
            if row["is_anomaly"]
        ]

    assert get_last_day_anomaly_hours(scoring.score(windows_df, detector)) == [3, 17]
    assert get_last_day_anomaly_hours(method(windows_df, detector)) == [3]


def test_seasonal_decomposition_matches_python_reference(spark):
    counts = make_rush_hour_counts(6)
    detector = Detector(HOUR, 8, 72)

    def mean(items):
        return statistics.fmean(items) if items else 0

    def fit(series):
        trend = [
            mean(series[max(0, n - 24) : n] or series[:1]) for n in range(len(series))
        ]
        season = [
            mean([series[m] - trend[m] for m in (n - 24, n - 48, n - 72) if m >= 0])
            for n in range(len(series))
        ]
        residuals = [y - t - s for y, t, s in zip(counts, trend, season, strict=True)]
        bounds = [(-math.inf, math.inf)] * 8
        for n in range(8, len(series)):
            history = residuals[max(0, n - 72) : n]
            forecast = trend[n] + season[n] + mean(history)
            half_width = compute_half_width(history, detector.z)
            bounds.append((forecast - half_width, forecast + half_width))
        return residuals, bounds

    _, bounds = fit(counts)
    residuals, bounds = fit(
        [min(max(y, lo), hi) for y, (lo, hi) in zip(counts, bounds, strict=True)]
    )
    scored_rows = collect_rows(
        seasonal.score_decomposed(make_hourly_counts_df(spark, counts), detector)
    )
    assert [row["remainder"] for row in scored_rows] == pytest.approx(
        residuals, abs=1e-9
    )
    assert [row["upper_bound"] for row in scored_rows[8:]] == pytest.approx(
        [hi for _, hi in bounds[8:]]
    )


def test_surge_detection_respects_seasonal_flag(spark):
    records = [
        e
        for hour, count in enumerate(make_rush_hour_counts(14))
        for e in make_event_series([count], 12 * hour)
    ]
    surges_df = surges.detect(
        make_df(spark, "ride_events", records), Detector(HOUR, 100, 200, seasonal=True)
    )
    assert values(surges_df, "window_time") == [
        timestamp_at(days=13, hours=4) - MILLISECOND
    ]


def test_stl_components_sum_to_dropoff_count_on_sample_data(spark, data_dir):
    max_error_expr = "max(abs(trend + season + remainder - dropoff_count))"
    scored_df = stl_anomaly_scores(spark, data_dir)
    window_count, max_error, anomaly_count = scored_df.selectExpr(
        "count(*)", max_error_expr, "count_if(is_anomaly)"
    ).first()
    assert window_count == zone_window_metrics_filled(spark, data_dir).count()
    assert max_error < 1e-9
    assert 0 < anomaly_count < 0.03 * window_count
