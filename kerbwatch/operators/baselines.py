"""Per-zone baselines and the sensitivity of surge detection to the detector's settings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbwatch.operators import scoring
from kerbwatch.operators.scoring import Detector


def current_baselines(counts: DataFrame, detector: Detector = Detector()) -> DataFrame:
    """Return the forecast, upper bound and minimum alerting count for each zone's next window."""
    recent = counts.selectExpr(
        "*", "row_number() OVER (PARTITION BY zone ORDER BY window_time DESC) AS age"
    ).filter(f"age <= {detector.max_history}")
    sums = recent.groupBy("zone").agg(
        expr("max(window_time) AS last_window_time"),
        expr("count(*) AS history_size"),
        expr("sum(dropoff_count) AS _total"),
        expr(f"sum({scoring.exact_square('dropoff_count')}) AS _squares"),
    )
    upper_bound = f"history_mean + {scoring.band_margin(detector.z)}"
    return scoring.with_moments(sums).selectExpr(
        "zone",
        "last_window_time",
        "history_size",
        "history_mean AS forecast_value",
        "deviation",
        f"if(history_size >= {detector.min_history}, {upper_bound}, NULL) AS upper_bound",
        "floor(upper_bound) + 1 AS alert_count",
    )


def surges_by_confidence(
    counts: DataFrame, confidences: Sequence[float], detector: Detector = Detector()
) -> DataFrame:
    """Count each zone's surges at each confidence level, in a single pass over its history."""
    history = scoring.with_history_stats(counts, "dropoff_count", detector.max_history)
    is_scored = f"history_size >= {detector.min_history}"
    levels = ", ".join(
        f"struct('{confidence:.12g}' AS confidence, count_if({is_scored} AND dropoff_count >"
        f" history_mean + {scoring.band_margin(scoring.normal_quantile(confidence))}) AS surges)"
        for confidence in confidences
    )
    zone_counts = history.groupBy("zone").agg(
        expr(f"count_if({is_scored}) AS scored_windows"),
        expr(f"array({levels}) AS levels"),
    )
    return zone_counts.selectExpr(
        "zone", "scored_windows", "inline(levels)"
    ).selectExpr(
        "zone",
        "confidence",
        "scored_windows",
        "surges",
        "try_divide(surges, scored_windows) AS surge_rate",
    )


def trimmed_baselines(counts: DataFrame, detector: Detector = Detector()) -> DataFrame:
    """Compute each zone's baseline after iteratively trimming counts above the upper bound.

    Trimming only removes the highest counts, so every reachable state is a prefix of the zone's
    histogram, which has one entry per distinct count. Cumulative sums give the upper bound of every
    prefix, so a single descending fold over the histogram replaces repeated passes over the data.
    """
    histogram = counts.groupBy("zone", "dropoff_count").agg(expr("count(*) AS windows"))
    window_spec = "OVER (PARTITION BY zone ORDER BY dropoff_count)"
    prefix_sums = histogram.selectExpr(
        "zone",
        "dropoff_count",
        f"sum(windows) {window_spec} AS history_size",
        f"sum(windows * dropoff_count) {window_spec} AS _total",
        f"sum(windows * {scoring.exact_square('dropoff_count')}) {window_spec} AS _squares",
    )
    state_sql = f"""struct(
        dropoff_count AS highest,
        history_size AS kept_windows,
        history_mean AS baseline,
        history_mean + {scoring.band_margin(detector.z)} AS upper_bound)"""
    zone_states = (
        scoring.with_moments(prefix_sums)
        .groupBy("zone")
        .agg(
            expr("max(history_size) AS windows"),
            expr(f"sort_array(collect_list({state_sql}), false) AS states"),
        )
        .filter(f"windows >= {detector.min_history}")
    )
    trim_sql = """aggregate(
        states,
        struct(0 AS rounds, states[0] AS state),
        (now, next) -> if(
            now.state.highest > now.state.upper_bound AND next.highest <= now.state.upper_bound,
            struct(now.rounds + 1 AS rounds, next AS state),
            now))"""
    return zone_states.selectExpr(
        "zone", "windows", f"inline(array({trim_sql}))"
    ).selectExpr(
        "zone",
        "windows",
        "state.kept_windows",
        "rounds",
        "state.baseline",
        "state.upper_bound",
    )
