"""Score each point of a keyed time series against a prediction interval based on its history.

The forecast is the historical mean and the band is the normal prediction interval around it
(Hyndman and Athanasopoulos, *Forecasting: Principles and Practice*). Each key's series has one row
per window, so it grows with time rather than event volume: a hot key costs no more to score than
any other.
"""

from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import IntegralType

from kerbwatch.functions import clock

BY_ZONE_AND_TIME = "PARTITION BY zone ORDER BY window_time"


def normal_quantile(confidence: float) -> float:
    """Return the z-score for a two-sided interval covering ``confidence`` percent."""
    return round(NormalDist().inv_cdf(0.5 + confidence / 200), 10)


@dataclass(frozen=True)
class Detector:
    """Surge detection settings.

    A window is scored once ``min_history`` earlier windows exist, using at most the last
    ``max_history``. With ``seasonal``, trend and daily seasonality are removed first. With
    ``autoregressive``, the forecast depends on the latest window instead of being the mean.
    """

    window_seconds: int = clock.WINDOW_SECONDS
    min_history: int = 286
    max_history: int = 7000
    confidence: float = 99.9
    seasonal: bool = False
    autoregressive: bool = False

    def __post_init__(self) -> None:
        if self.window_seconds < 1:
            raise ValueError("window_seconds must be positive")
        if not 2 <= self.min_history <= self.max_history:
            raise ValueError(
                "the history limits must satisfy 2 <= min_history <= max_history"
            )
        if not 0 < self.confidence < 100:
            raise ValueError("confidence is a percentage strictly between 0 and 100")
        if self.autoregressive and (self.seasonal or self.min_history < 4):
            raise ValueError(
                "autoregressive excludes seasonal, and needs a min_history of 4"
            )

    @property
    def z(self) -> float:
        """The band's half-width in standard deviations."""
        return normal_quantile(self.confidence)


# The monitoring chart uses a wider band than surge detection does.
CHART_DETECTOR = Detector(confidence=99.999)


def trailing_aggregate(aggregate: str, over: str, span: int, unit: str = "ROWS") -> str:
    """Build SQL for a rolling count or sum over the preceding ``span`` rows or range of values.

    Subtracting two running totals makes the cost independent of the span. With a sliding frame,
    Spark would recompute the aggregate for every row.
    """
    running_total, expired_total = (
        f"coalesce({aggregate} OVER"
        f" ({over} {unit} BETWEEN UNBOUNDED PRECEDING AND {offset} PRECEDING), 0)"
        for offset in (1, span + 1)
    )
    return f"({running_total} - {expired_total})"


def exact_square(value: str) -> str:
    """Build SQL that squares an integer as a decimal, so that sums neither round nor overflow."""
    return f"CAST({value} AS decimal(19, 0)) * {value}"


def with_moments(sums: DataFrame) -> DataFrame:
    """Derive ``history_mean`` and ``deviation`` from ``history_size``, ``_total`` and ``_squares``.

    Integer sums stay exact until the final division, so a constant history has zero deviation.
    """
    is_integral = isinstance(sums.schema["_total"].dataType, IntegralType)
    squared_total = exact_square("_total") if is_integral else "_total * _total"
    variance_numerator = (
        f"greatest(double(history_size * _squares - {squared_total}), 0)"
    )
    return sums.selectExpr(
        "* EXCEPT (_total, _squares)",
        "try_divide(_total, history_size) AS history_mean",
        f"sqrt(try_divide({variance_numerator}, history_size * (history_size - 1))) AS deviation",
    )


def with_history_stats(
    series: DataFrame,
    value: str,
    span: int,
    over: str = BY_ZONE_AND_TIME,
    unit: str = "ROWS",
) -> DataFrame:
    """Add ``history_size``, ``history_mean`` and ``deviation`` over preceding non-null values."""
    return with_moments(with_history_sums(series, value, span, over, unit))


def with_history_sums(
    series: DataFrame,
    value: str,
    span: int,
    over: str = BY_ZONE_AND_TIME,
    unit: str = "ROWS",
) -> DataFrame:
    """Add ``history_size``, ``_total`` and ``_squares`` over preceding non-null values."""
    is_integral = isinstance(series.schema[value].dataType, IntegralType)
    square = exact_square(value) if is_integral else f"{value} * {value}"
    return series.selectExpr(
        "*",
        f"{trailing_aggregate(f'count({value})', over, span, unit)} AS history_size",
        f"{trailing_aggregate(f'sum({value})', over, span, unit)} AS _total",
        f"{trailing_aggregate(f'sum({square})', over, span, unit)} AS _squares",
    )


def band_margin(z: float | str) -> str:
    """Build SQL for the half-width of the prediction interval from the history columns."""
    return f"(double({z}) * deviation * sqrt(1 + try_divide(1, history_size)))"


def with_band(
    history: DataFrame, value: str, detector: Detector, forecast: str = "history_mean"
) -> DataFrame:
    """Add ``forecast_value`` and bounds (null in warm-up) and ``is_anomaly`` (false in warm-up)."""
    return history.selectExpr(
        "*",
        f"if(history_size >= {detector.min_history}, {forecast}, NULL) AS forecast_value",
    ).selectExpr(
        "*",
        f"forecast_value + {band_margin(detector.z)} AS upper_bound",
        f"forecast_value - {band_margin(detector.z)} AS lower_bound",
        f"coalesce({value} > upper_bound OR {value} < lower_bound, false) AS is_anomaly",
    )


def score(
    series: DataFrame,
    detector: Detector = Detector(),
    value: str = "dropoff_count",
    over: str = BY_ZONE_AND_TIME,
) -> DataFrame:
    """Add rolling statistics and the prediction interval for ``value`` to each row of a series."""
    return with_band(
        with_history_stats(series, value, detector.max_history, over), value, detector
    )


def filter_surges(scored: DataFrame) -> DataFrame:
    """Return windows whose count exceeds the upper bound, adding the forecast as an integer."""
    return scored.filter("dropoff_count > upper_bound").withColumns(
        {
            "expected_dropoffs": expr("bigint(round(forecast_value))"),
            "is_surge": lit(True),
        }
    )
