"""Tests for the autoregressive detector against a Python reference, and for detector backtests."""

import math
import random
import statistics
from itertools import accumulate

import pytest

from kerbwatch.operators import autoregression, scoring
from kerbwatch.operators.backtest import SurgeInjection, backtest
from kerbwatch.operators.scoring import Detector
from kerbwatch.sources.schemas import ARRIVED_DROPOFFS
from tests.support import (
    timestamp_at,
    make_event,
    make_df,
    collect_rows,
    make_event_series,
    values,
    window_time,
)


def make_counts_df(spark, **counts_by_zone):
    records = [
        (zone, window_time(n), count)
        for zone in counts_by_zone
        for n, count in enumerate(counts_by_zone[zone])
    ]
    return make_df(spark, ARRIVED_DROPOFFS, records)


def reference_band(history: list[int], z: float) -> tuple[float, float, float]:
    xs, ys = history[:-1], history[1:]
    has_variance = len(set(xs)) > 1
    slope, intercept = (
        statistics.linear_regression(xs, ys)
        if has_variance
        else (0, statistics.mean(ys))
    )
    residual_sum_squares = sum((y - intercept - slope * x) ** 2 for x, y in zip(xs, ys))
    margin = z * math.sqrt(residual_sum_squares / (len(xs) - 2) * (1 + 1 / len(xs)))
    forecast = intercept + slope * history[-1]
    return forecast, forecast + margin, forecast - margin


@pytest.mark.parametrize("cap", [4, 9, 500])
def test_scores_match_reference_least_squares_fit(spark, cap):
    rng = random.Random(cap)
    detector = Detector(300, 4, cap, autoregressive=True)
    counts_by_zone = {
        "flat": [5] * 12 + [9, 5, 5, 7],
        "huge": [rng.randrange(10**11) for _ in range(30)],
        "mixed": [rng.choice([1, 2, 3, 40]) for _ in range(60)],
    }
    scored_rows = iter(
        collect_rows(
            autoregression.score(
                make_counts_df(spark, **counts_by_zone).repartition(3), detector
            )
        )
    )
    for counts in counts_by_zone.values():
        for n, row in zip(range(len(counts)), scored_rows):
            band = row["forecast_value"], row["upper_bound"], row["lower_bound"]
            if n < detector.min_history:
                assert band == (None, None, None) and not row["is_anomaly"]
                continue
            expected = reference_band(counts[:n][-cap:], detector.z)
            assert band == pytest.approx(expected, rel=1e-7, abs=1e-7)
            assert row["is_anomaly"] != (
                expected[2] - 1e-6 <= counts[n] <= expected[1] + 1e-6
            )


def test_perfect_fit_flags_only_deviations_from_the_pattern(spark):
    counts_df = make_counts_df(
        spark, ramp=list(range(7, 90, 3)), swing=[1, 8] * 9, broken=[1, 8] * 9 + [2]
    )
    scored_df = autoregression.score(
        counts_df, Detector(min_history=4, autoregressive=True)
    )
    assert values(scored_df.filter("is_anomaly"), "zone", "dropoff_count") == [
        ("broken", 2)
    ]


def test_autocorrelated_series_has_nominal_false_positive_rate_and_narrower_band(spark):
    rng, counts_by_zone = random.Random(7), {}
    for zone in "abcd":
        noise = (rng.gauss(0, 8) for _ in range(5000))
        counts_by_zone[zone] = [
            round(500 + deviation)
            for deviation in accumulate(noise, lambda acc, x: 0.95 * acc + x)
        ]
    counts_df = make_counts_df(spark, **counts_by_zone)
    metrics = "avg(int(is_anomaly))", "avg(upper_bound - forecast_value)"
    scored_df = autoregression.score(
        counts_df, Detector(confidence=99, autoregressive=True)
    )
    false_positive_rate, margin = scored_df.dropna().selectExpr(*metrics).first()
    baseline_metrics = (
        scoring.score(counts_df, Detector(confidence=99)).selectExpr(*metrics).first()
    )
    assert 0.007 < false_positive_rate < 0.013 and margin < baseline_metrics[1] / 2.5


@pytest.mark.parametrize("settings", [{"min_history": 3}, {"seasonal": True}])
def test_rejects_invalid_autoregressive_settings(settings):
    with pytest.raises(ValueError):
        Detector(autoregressive=True, **settings)


def test_backtest_reports_detections_delays_and_other_alarms(spark):
    # Events start on the 8th, so surges are injected at 9:00 on the 9th and 12:00 on the 12th.
    events = (
        make_event_series([0, 0, 2], 288 + 9 * 12)
        + make_event_series([7, 1])
        + make_event_series([1], 4 * 288)
    )
    events += [
        make_event(timestamp_at(days=7), event_type="pickup"),
        make_event(timestamp_at(days=1), zone="Too quiet"),
    ]
    scorers = {
        "over six": lambda counts_df: counts_df.selectExpr("*", "6 AS upper_bound")
    }
    injection = SurgeInjection(sizes=(1, 5, 40), min_windows=4)
    result_df = backtest(make_df(spark, "ride_events", events), scorers, injection)
    assert values(result_df, *result_df.columns) == [
        ("Quay", 1, "over six", 2, 0, 1, None),
        ("Quay", 5, "over six", 2, 1, 1, 10),
        ("Quay", 40, "over six", 2, 2, 1, 0),
    ]
