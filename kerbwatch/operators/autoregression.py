"""Score each point against a first-order autoregressive, or AR(1), forecast.

Consecutive pairs (x, y) in the history are fitted as y = a + b x by least squares. The forecast
therefore tracks gradual trends, and the band only needs to cover the change from one window to the
next. The fit is computed from running sums, so the cost per window is independent of the history
length.
"""

from pyspark.sql import DataFrame

from kerbwatch.operators import scoring
from kerbwatch.operators.scoring import BY_ZONE_AND_TIME, Detector

# A perfect fit has a zero-width band, so rounding error alone must not trigger an anomaly.
TOLERANCE = 1e-6

_EXACT_INTEGER_TYPE = "decimal(38, 0)"


def score(
    series: DataFrame,
    detector: Detector = Detector(autoregressive=True),
    value: str = "dropoff_count",
    over: str = BY_ZONE_AND_TIME,
) -> DataFrame:
    """Add ``history_size``, the forecast and the band to a series of non-null integers."""
    lookback = detector.max_history
    oldest_sql = f"coalesce(lag({value}, {lookback}) OVER ({over}), first({value}) OVER ({over}))"
    lagged = series.selectExpr(
        "*", f"{oldest_sql} AS _first", f"lag({value}) OVER ({over}) AS _last"
    )
    products_sql = scoring.trailing_aggregate(
        f"sum(CAST(_last AS decimal(19, 0)) * {value})", over, lookback - 1
    )
    sums = scoring.with_history_sums(lagged, value, lookback, over).selectExpr(
        "*", f"{products_sql} AS _products"
    )
    return with_band(sums, value, detector)


def with_band(sums: DataFrame, value: str, detector: Detector) -> DataFrame:
    """Compute ``forecast_value``, the upper and lower bounds and ``is_anomaly`` from history sums.

    ``sums`` needs the columns from ``scoring.with_history_sums``, the summed ``_products`` of
    consecutive values, and the history's ``_first`` and ``_last`` value. The predictor x excludes
    the last value, and the target y excludes the first. Differences use exact integer arithmetic,
    so a perfect fit has a residual of exactly zero.
    """

    def cast_to_exact_integer(expr: str) -> str:
        return f"CAST({expr} AS {_EXACT_INTEGER_TYPE})"

    def scaled_covariance(sum_xy: str, sum_x: str, sum_y: str) -> str:
        return f"_pairs * ({sum_xy}) - {cast_to_exact_integer(sum_x)} * {sum_y}"

    pair_stats = sums.selectExpr(
        "*",
        f"if(history_size >= {detector.min_history}, history_size - 1, NULL) AS _pairs",
        "_total - _last AS _x",
        "_total - _first AS _y",
        f"{scaled_covariance('_squares - ' + scoring.exact_square('_last'), '_x', '_x')} AS _xx",
        f"{scaled_covariance('_squares - ' + scoring.exact_square('_first'), '_y', '_y')} AS _yy",
        f"{scaled_covariance('_products', '_x', '_y')} AS _xy",
    )
    exact_scaled_rss = (
        "double(try_multiply(_xx, _yy) - try_multiply(_xy, _xy)) / double(_xx)"
    )
    scaled_rss = f"if(_xx = 0, _yy, coalesce({exact_scaled_rss}, greatest(_yy - _slope * _xy, 0)))"
    fitted = pair_stats.selectExpr(
        "*",
        "if(_xx = 0, 0, double(_xy) / double(_xx)) AS _slope",
        f"sqrt(double({scaled_rss}) / (_pairs * (_pairs - 2))) AS _spread",
        f"double({detector.z}) * _spread * sqrt(1 + 1 / _pairs) AS _margin",
    )
    is_outside_band = (
        f"{value} > upper_bound + {TOLERANCE} OR {value} < lower_bound - {TOLERANCE}"
    )
    return fitted.selectExpr(
        *sums.drop("_total", "_squares", "_products", "_first", "_last").columns,
        "(_y + _slope * (_pairs * _last - _x)) / _pairs AS forecast_value",
        "forecast_value + _margin AS upper_bound",
        "forecast_value - _margin AS lower_bound",
        f"coalesce({is_outside_band}, false) AS is_anomaly",
    )
