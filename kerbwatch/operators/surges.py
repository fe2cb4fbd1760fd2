"""Surge detection on the event log and analysis of the associated rides.

The analyses take the surge table as an argument and join the events to it by zone and window.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from kerbwatch.functions import clock
from kerbwatch.functions.clock import WINDOW_SECONDS
from kerbwatch.operators import autoregression, metrics, scoring, seasonal
from kerbwatch.operators.dispatch import CRITICAL_BATTERY
from kerbwatch.operators.keyed import first_per_key
from kerbwatch.operators.log_quality import late_arrivals
from kerbwatch.operators.scoring import BY_ZONE_AND_TIME, Detector
from kerbwatch.session import staged
from kerbwatch.sources.schemas import EVENT, SURGE, WINDOW_KEY


def score(
    windows: DataFrame, detector: Detector, over: str = BY_ZONE_AND_TIME
) -> DataFrame:
    """Add a prediction interval around the mean or autoregressive forecast to non-empty ``windows``."""
    scorer = autoregression.score if detector.autoregressive else scoring.score
    return scorer(windows, detector, over=over)


def detect(events: DataFrame, detector: Detector = Detector()) -> DataFrame:
    """Return the windows whose drop-off count exceeds the zone's upper bound, with their metrics."""
    return detect_from_windows(
        metrics.window_metrics(events, detector.window_seconds), events, detector
    )


def detect_from_windows(
    windows: DataFrame, events: DataFrame, detector: Detector
) -> DataFrame:
    """Detect surges in pre-aggregated ``windows``. Only a seasonal detector reads ``events``."""
    if detector.seasonal:
        filled = metrics.fill_gaps(windows, events, detector.window_seconds)
        scored = seasonal.score_decomposed(filled, detector).filter("dropoff_count > 0")
    else:
        scored = score(windows, detector)
    return scoring.filter_surges(scored).selectExpr(*SURGE)


def surge_windows(events: DataFrame, detector: Detector = Detector()) -> DataFrame:
    """Return only the zone, window and count of each surge, avoiding per-vehicle aggregation."""
    if detector.seasonal:
        surges = detect(events, detector)
    else:
        counts = metrics.window_counts(events, detector.window_seconds)
        surges = scoring.filter_surges(score(counts, detector))
    return surges.selectExpr(*WINDOW_KEY, "dropoff_count")


def compare_delivery_scenarios(
    events: DataFrame, detector: Detector = Detector()
) -> DataFrame:
    """Check whether each surge is sensitive to late or duplicate events.

    A window is returned if it is a surge in any scenario: ``as_logged`` (all events),
    ``without_late`` (the worst case for live detection) or ``without_repeats`` (deduplicated).
    """
    seconds = detector.window_seconds
    logged_counts = staged(metrics.window_counts(events, seconds))
    late_counts = metrics.window_counts(late_arrivals(events, seconds), seconds)
    joined_counts = logged_counts.join(
        late_counts.withColumnRenamed("dropoff_count", "late"), WINDOW_KEY, "left"
    )
    scenarios = {
        "as_logged": logged_counts,
        "without_late": joined_counts.selectExpr(
            *WINDOW_KEY, "dropoff_count - coalesce(late, 0) AS dropoff_count"
        ).filter("dropoff_count > 0"),
        "without_repeats": metrics.window_counts(
            events.selectExpr(*EVENT).distinct(), seconds
        ),
    }
    scenario_counts = reduce(
        DataFrame.union,
        (counts.withColumn("view", lit(name)) for name, counts in scenarios.items()),
    )
    scored = score(
        scenario_counts, detector, over="PARTITION BY zone, view ORDER BY window_time"
    )
    surge_flags = (expr(f"bool_or(view = '{name}') AS {name}") for name in scenarios)
    return scoring.filter_surges(scored).groupBy(*WINDOW_KEY).agg(*surge_flags)


def _surge_dropoffs(events: DataFrame, surges: DataFrame, seconds: int) -> DataFrame:
    return metrics.windowed_dropoffs(events, seconds).join(surges, WINDOW_KEY)


def group_into_episodes(
    events: DataFrame, surges: DataFrame, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Group consecutive surge windows into episodes, each with its peak and distinct vehicle count."""
    row_number = expr(f"row_number() OVER ({scoring.BY_ZONE_AND_TIME})")
    runs = surges.withColumn(
        "run", clock.period_number("window_time", seconds) - row_number
    )
    # Find the peak on the small surge table so the drop-off aggregation only needs numeric types.
    runs_with_peak = runs.selectExpr(
        "*",
        "first(window_time) OVER"
        " (PARTITION BY zone, run ORDER BY dropoff_count DESC, window_time) AS peak_time",
    )
    grouped = _surge_dropoffs(events, runs_with_peak, seconds).groupBy(
        "zone", "peak_time"
    )
    episodes = grouped.agg(
        clock.window_start("min(window_time)", seconds).alias("episode_start"),
        clock.window_end("max(window_time)", seconds).alias("episode_end"),
        expr("count(*) AS dropoffs"),
        expr("max(dropoff_count) AS peak_count"),
        expr("count(DISTINCT vehicle_id) AS unique_vehicles"),
    )
    return episodes.selectExpr(
        "zone",
        "episode_start",
        "episode_end",
        f"(unix_seconds(episode_end) - unix_seconds(episode_start)) div {seconds} AS windows",
        "dropoffs",
        "peak_count",
        "peak_time",
        "unique_vehicles",
    )


def compute_origin_shares(
    events: DataFrame, surges: DataFrame, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute each origin's share of a surge's drop-offs and of all drop-offs in the zone."""
    surge_shares = (
        _surge_dropoffs(events, surges, seconds)
        .groupBy(*WINDOW_KEY, "origin_zone")
        .agg(
            expr("count(*) AS dropoffs"),
            expr("count(*) / max(dropoff_count) AS surge_share"),
        )
    )
    origin_counts = (
        metrics.filter_dropoffs(events).groupBy("zone", "origin_zone").count()
    )
    baseline_shares = origin_counts.selectExpr(
        "zone",
        "origin_zone",
        "count / sum(count) OVER (PARTITION BY zone) AS usual_share",
    )
    return surge_shares.join(baseline_shares, ["zone", "origin_zone"]).selectExpr(
        *surge_shares.columns, "usual_share"
    )


def rank_swap_candidates(
    events: DataFrame, surges: DataFrame, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Rank each surge's vehicles whose latest battery reading is critical, lowest battery first."""
    readings = _surge_dropoffs(
        events.filter("vehicle_id != ''"), surges, seconds
    ).selectExpr(*WINDOW_KEY, "vehicle_id", "event_ts", "battery_level")
    latest_readings = first_per_key(
        readings, [*WINDOW_KEY, "vehicle_id"], ["event_ts DESC", "battery_level"]
    )
    return latest_readings.filter(f"battery_level < {CRITICAL_BATTERY}").selectExpr(
        "*",
        "row_number() OVER"
        " (PARTITION BY zone, window_time ORDER BY battery_level, vehicle_id) AS swap_order",
    )


def count_pickup_outcomes(
    events: DataFrame,
    surges: DataFrame,
    horizon_seconds: int = 6 * clock.HOUR,
    seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Count each surge's vehicles by next pickup: same zone, another zone or none within the horizon."""
    parked = (
        _surge_dropoffs(events, surges, seconds)
        .select(*WINDOW_KEY, "vehicle_id")
        .distinct()
    )
    pickups = events.filter("event_type = 'pickup' AND vehicle_id != ''")
    pickup_delays = _compute_pickup_delays(parked, pickups, horizon_seconds, seconds)
    return pickup_delays.groupBy(*WINDOW_KEY).agg(
        expr("count_if(vehicle_id != '') AS vehicles"),
        expr("count_if(wait_here = wait) AS ridden_away"),
        expr("count_if(wait_here IS DISTINCT FROM wait) AS moved"),
        expr("count_if(vehicle_id != '' AND wait IS NULL) AS unseen"),
        expr("avg(wait) FILTER (WHERE wait_here = wait) / 1e6 AS mean_wait_seconds"),
    )


def _compute_pickup_delays(
    parked: DataFrame, pickups: DataFrame, horizon_seconds: int, seconds: int
) -> DataFrame:
    """Compute microseconds from ``window_time`` to the next pickup in any zone and in the same zone.

    This as-of join uses a union and window functions to avoid a pairwise join. Each partition covers
    one vehicle and one horizon-sized time bucket, with at most one pickup per zone and window, so it
    stays small even for an ID shared by many vehicles. Each parked vehicle is looked up in its own
    bucket and the next one.
    """
    horizon_micros = horizon_seconds * 1_000_000
    window_micros = seconds * 1_000_000
    # Assign each pickup to the latest window_time strictly before it.
    windowed_pickups = pickups.selectExpr(
        "vehicle_id",
        "zone",
        "unix_micros(event_ts) AS picked",
        f"picked - 1 - pmod(picked + 999, {window_micros}) AS since",
    )
    first_pickups = windowed_pickups.groupBy("vehicle_id", "zone", "since").agg(
        expr("min(picked) AS picked")
    )
    bucket_start = f"since - pmod(since, {horizon_micros})"
    bucketed_pickups = first_pickups.selectExpr("*", f"{bucket_start} AS span")
    bucketed_parked = parked.selectExpr(
        "*", "unix_micros(window_time) AS since"
    ).selectExpr(
        "*",
        f"explode(array({bucket_start}, {bucket_start} + {horizon_micros})) AS span",
    )
    lookahead_frame = (
        "ORDER BY since DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    )
    timeline = bucketed_parked.unionByName(
        bucketed_pickups, allowMissingColumns=True
    ).selectExpr(
        *parked.columns,
        f"min(picked) OVER (PARTITION BY vehicle_id, span {lookahead_frame}) - since AS wait",
        f"min(picked) OVER (PARTITION BY vehicle_id, span, zone {lookahead_frame}) - since AS wait_here",
    )
    return (
        timeline.filter("window_time IS NOT NULL")
        .groupBy(*parked.columns)
        .agg(
            expr(f"min(wait) FILTER (WHERE wait <= {horizon_micros}) AS wait"),
            expr(
                f"min(wait_here) FILTER (WHERE wait_here <= {horizon_micros}) AS wait_here"
            ),
        )
    )
