"""Streaming implementations of gap filling and seasonal decomposition."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, unix_millis, window
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kerbwatch.functions import clock
from kerbwatch.operators import scoring
from kerbwatch.operators.scoring import Detector
from kerbwatch.operators.seasonal import decompose_two_pass, history_days
from kerbwatch.streaming import zone_state

STATE = {"points": "array<double>"}

_SALT_BUCKETS = 16
# Sentinel salt for a day that was already open when the stream started.
_OPEN_DAY_MARKER = -1
_TICK_SCHEMA = "zone string, last bigint"
_DAY_MILLIS = clock.DAY * 1000
_HOUR_MICROS = clock.HOUR * 1_000_000
_COMPONENT_SCHEMA = dict.fromkeys(
    ["trend", "season", "remainder", "history_mean", "deviation"], "double"
)
# A point's hour since the epoch, followed by its value, trend and remainder for each of the two passes.
_POINT_FIELDS = (
    "hour",
    "dropoff_count",
    "first_trend",
    "first_remainder",
    "calmed",
    "trend",
    "remainder",
)


class OpenDays(NamedTuple):
    """Days that are still open and on which zones were active before the stream started.

    ``activity`` is a stream with one (zone, event_ts) row per zone and day. Their windows have
    already been emitted up to ``done``, in epoch milliseconds.
    """

    activity: DataFrame
    done: int


def generate_window_ticks(
    events: DataFrame,
    seconds: int,
    slack_seconds: int,
    open_days: OpenDays | None = None,
) -> DataFrame:
    """Emit a tick (a zero-count metrics row) as each window of a zone's active days closes.

    Event-time timeouts drive the ticks, so they continue even when the zone receives no events.
    """
    if clock.DAY % seconds:
        raise ValueError(f"windows of {seconds} seconds don't divide a day")
    window_millis = seconds * 1000
    backfilled_until = open_days.done if open_days else 0

    def emit_ticks(key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState):
        zone, midnight = key[0], int(key[1])
        emitted_until = state.get[0] if state.exists else midnight
        if any(pdf["salt"].eq(_OPEN_DAY_MARKER).any() for pdf in pdf_iter):
            emitted_until = max(emitted_until, backfilled_until)
        closed_until = max(
            emitted_until,
            min(state.getCurrentWatermarkMs(), midnight + _DAY_MILLIS)
            // window_millis
            * window_millis,
        )
        if emitted_until == midnight + _DAY_MILLIS and state.hasTimedOut:
            state.remove()
        else:
            # Keep a finished day's state for one more window, until its delayed events count as late.
            state.update((closed_until,))
            state.setTimeoutTimestamp(
                max(closed_until + window_millis - 1, state.getCurrentWatermarkMs())
            )
        yield pd.DataFrame(
            {
                "zone": zone,
                "last": np.arange(emitted_until, closed_until, window_millis)
                + window_millis
                - 1,
            }
        )

    salted_df = events.selectExpr(
        "zone", "event_ts", f"pmod(hash(vehicle_id), {_SALT_BUCKETS}) AS salt"
    )
    if open_days:
        salted_df = salted_df.union(
            open_days.activity.select("zone", "event_ts", lit(_OPEN_DAY_MARKER))
        )
    watermarked_df = salted_df.withWatermark("event_ts", f"{slack_seconds} seconds")
    days = watermarked_df.select("zone", window("event_ts", "24 hours"), "salt")
    active_days = days.distinct().withColumn("midnight", unix_millis("window.start"))
    ticks = active_days.groupBy("zone", "midnight").applyInPandasWithState(
        emit_ticks,
        _TICK_SCHEMA,
        "done bigint",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    empty_metrics = [
        "0L AS dropoff_count",
        "int(NULL) AS avg_battery_level",
        "0L AS unique_vehicles",
    ]
    return ticks.selectExpr(
        "zone", "timestamp_millis(last) AS window_time", *empty_metrics
    )


def score_decomposed(
    windows: DataFrame, detector: Detector, histories: DataFrame | None = None
) -> DataFrame:
    """Score a stream of windows with the same results as ``operators.seasonal.score_decomposed``.

    ``windows`` holds closed windows and their ticks; a window with drop-offs replaces its tick. The
    state holds a zone's last ``max_history`` points, or the seasonal lookback if that is longer.
    ``histories`` is the optional initial state, as returned by ``state_after``.
    """

    def decompose_batch(
        state: Sequence[float], closed_windows: pd.DataFrame
    ) -> tuple[pd.DataFrame, list[float]]:
        new_windows = closed_windows.sort_values(
            ["micros", "dropoff_count"]
        ).drop_duplicates("micros", keep="last")
        counts = new_windows["dropoff_count"].to_numpy(float)
        past_points = np.reshape(state, (len(_POINT_FIELDS), -1))
        points = np.hstack(
            [past_points, np.zeros((len(_POINT_FIELDS), len(new_windows)))]
        )
        points[0, -len(new_windows) :] = new_windows["micros"] // _HOUR_MICROS
        first_pass = _fit_decomposition(
            points[0], points[1:4], counts, counts, detector
        )
        second_pass = _fit_decomposition(
            points[0],
            points[4:7],
            _clip_to_band(counts, first_pass, detector),
            counts,
            detector,
        )
        return (
            new_windows.assign(**second_pass),
            points[:, -_get_retention_size(detector) :].ravel().tolist(),
        )

    added_columns = _COMPONENT_SCHEMA | {"history_size": "bigint"}
    components = zone_state.apply_with_zone_state(
        windows, decompose_batch, added_columns, STATE, histories
    )
    return scoring.with_band(
        components, "dropoff_count", detector, "trend + season + history_mean"
    )


def state_after(windows: DataFrame, detector: Detector) -> DataFrame:
    """Return the (zone, points) state of ``score_decomposed`` after processing gap-free ``windows``."""
    hour = clock.period_number("window_time", clock.HOUR)
    points = decompose_two_pass(windows, detector).withColumn("hour", hour)
    fields = (col(f"latest.{name}").cast("array<double>") for name in _POINT_FIELDS)
    latest = zone_state.latest(points, _get_retention_size(detector), *_POINT_FIELDS)
    return latest.select("zone", concat(*fields).alias("points"))


def _get_retention_size(detector: Detector) -> int:
    seasonal_lookback = (
        history_days(detector) * clock.DAY + clock.HOUR
    ) // detector.window_seconds
    return max(detector.max_history, seasonal_lookback)


def _fit_decomposition(
    hours: np.ndarray,
    series: np.ndarray,
    values: np.ndarray,
    counts: np.ndarray,
    detector: Detector,
) -> dict[str, np.ndarray]:
    """Fit the latest points to ``values``, update ``series`` in place and return their components."""
    fitted, trend, remainder = series
    new_idx = np.arange(len(hours) - len(values), len(hours))
    fitted[new_idx] = values
    size, total = _rolling_count_and_sum(
        fitted, new_idx, max(1, clock.DAY // detector.window_seconds)
    )
    trend[new_idx] = np.where(size > 0, total / np.maximum(size, 1), values)

    lagged_hours = hours[new_idx, None] - 24 * np.arange(1, history_days(detector) + 1)
    starts = np.searchsorted(hours, lagged_hours)
    ends = np.searchsorted(hours, lagged_hours, "right")
    detrended_cumsum = np.concatenate([[0], np.cumsum(fitted - trend)])
    sample_count = np.maximum((ends - starts).sum(axis=1), 1)
    season = (detrended_cumsum[ends] - detrended_cumsum[starts]).sum(
        axis=1
    ) / sample_count

    remainder[new_idx] = counts - trend[new_idx] - season
    size, total = _rolling_count_and_sum(remainder, new_idx, detector.max_history)
    variance_numerator = np.maximum(
        size * _rolling_count_and_sum(remainder**2, new_idx, detector.max_history)[1]
        - total**2,
        0,
    )
    stddev = np.sqrt(variance_numerator / np.maximum(size * (size - 1), 1))
    components = (
        trend[new_idx],
        season,
        remainder[new_idx],
        total / np.maximum(size, 1),
        stddev,
    )
    return dict(zip(_COMPONENT_SCHEMA, components, strict=True)) | {
        "history_size": size
    }


def _rolling_count_and_sum(
    values: np.ndarray, ends: np.ndarray, span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and sum of up to ``span`` values preceding each index in ``ends``."""
    totals = np.concatenate([[0], np.cumsum(values)])
    starts = np.maximum(ends - span, 0)
    return ends - starts, totals[ends] - totals[starts]


def _clip_to_band(
    counts: np.ndarray, fit: dict[str, np.ndarray], detector: Detector
) -> np.ndarray:
    """Clip ``counts`` to the prediction band of ``fit`` where it has at least ``min_history`` points."""
    size = fit["history_size"]
    forecast = fit["trend"] + fit["season"] + fit["history_mean"]
    margin = detector.z * fit["deviation"] * np.sqrt(1 + 1 / np.maximum(size, 1))
    clipped = np.clip(counts, forecast - margin, forecast + margin)
    return np.where(size >= detector.min_history, clipped, counts)
