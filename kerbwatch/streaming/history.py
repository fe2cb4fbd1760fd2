"""Scoring a stream of closed windows. The state is each zone's latest counts.

A zone's windows must come in time order from batch to batch, as closed windows do. The sums over
their histories are exact integers, so the scores equal those of a batch run.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from kerbwatch.operators import autoregression, scoring
from kerbwatch.operators.scoring import Detector
from kerbwatch.streaming import zone_state

STATE = {"counts": "array<bigint>"}
# Sums of products can outgrow 64 bits, so they leave Python as text.
_SMALL_SUM_COLUMNS = ("history_size", "_total", "_first", "_last")
_LARGE_SUM_COLUMNS = ("_squares", "_products")


def score(
    windows: DataFrame, detector: Detector, histories: DataFrame | None = None
) -> DataFrame:
    """Add each window's ``history_size``, forecast and band.

    The state starts from ``histories``, a table that ``state_after`` has given.
    """
    sums = _with_rolling_sums(windows, detector.max_history, histories)
    if detector.autoregressive:
        return autoregression.with_band(sums, "dropoff_count", detector)
    moments = scoring.with_moments(sums.drop("_first", "_last", "_products"))
    return scoring.with_band(moments, "dropoff_count", detector)


def state_after(windows: DataFrame, detector: Detector) -> DataFrame:
    """(zone, counts): what ``score`` holds once it has seen a table of ``windows``."""
    latest = zone_state.latest(windows, detector.max_history, "dropoff_count")
    return latest.selectExpr("zone", "latest.dropoff_count AS counts")


def _with_rolling_sums(
    windows: DataFrame, span: int, histories: DataFrame | None
) -> DataFrame:
    added = dict.fromkeys(_SMALL_SUM_COLUMNS, "bigint") | dict.fromkeys(
        _LARGE_SUM_COLUMNS, "string"
    )
    sums = zone_state.apply_with_zone_state(
        windows, partial(_compute_rolling_sums, span=span), added, STATE, histories
    )
    return sums.selectExpr(
        f"* EXCEPT ({', '.join(_LARGE_SUM_COLUMNS)})",
        *(f"CAST({name} AS decimal(38, 0)) AS {name}" for name in _LARGE_SUM_COLUMNS),
    )


def _compute_rolling_sums(
    earlier: Sequence[int], windows: pd.DataFrame, span: int
) -> tuple[pd.DataFrame, list[int]]:
    """A zone's new windows with the sums over their histories, and the counts to remember."""
    new = windows.sort_values("micros")
    counts = [*earlier, *new["dropoff_count"].tolist()]
    ends = np.arange(len(earlier), len(counts))
    starts = np.maximum(ends - span, 0)
    # With a leading zero, a running sum at n covers the first n counts.
    exact = np.array([0, *counts], dtype=object)
    totals = np.cumsum(exact)
    squares = np.cumsum(exact * exact)
    products = np.cumsum(exact * np.roll(exact, 1))
    summed = new.assign(
        history_size=ends - starts,
        _total=(totals[ends] - totals[starts]).astype(np.int64),
        _first=exact[starts + 1].astype(np.int64),
        _last=exact[ends].astype(np.int64),
        _squares=(squares[ends] - squares[starts]).astype(str),
        _products=(products[ends] - products[starts + 1]).astype(str),
    )
    return summed, counts[-span:]
