"""Data quality checks for schema-valid events: implausible values and late arrivals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest

from kerbwatch.functions import clock
from kerbwatch.operators.metrics import filter_dropoffs
from kerbwatch.session import staged

_QUANTILE_ACCURACY = 5000


def daily_faults(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Count the events that would distort surge detection, by UTC date and fault type."""
    joined = events.join(zones.selectExpr("zone", "true AS _listed"), "zone", "left")
    return joined.groupBy(clock.utc_date("event_ts").alias("event_date")).agg(
        expr("count(*) AS events"),
        expr("count(*) - count(DISTINCT event_id) AS repeated_ids"),
        expr("count_if(event_type NOT IN ('pickup', 'dropoff')) AS unknown_types"),
        expr("count_if(_listed IS NULL) AS unknown_zones"),
        expr(
            "count_if(event_type = 'pickup' AND zone != origin_zone"
            " OR event_type = 'dropoff' AND zone != destination_zone) AS zone_mismatches"
        ),
        expr("count_if(battery_level < 0 OR battery_level > 100) AS bad_batteries"),
        expr("count_if(vehicle_id = '') AS empty_vehicles"),
    )


def publish_delays(
    events: DataFrame, slack_seconds: int = clock.SLACK_SECONDS
) -> DataFrame:
    """Summarise publish latency per zone, with exact counts and approximate percentiles."""
    delays = events.selectExpr(
        "zone", "(unix_micros(published_ts) - unix_micros(event_ts)) div 1000 AS delay"
    )
    summary = delays.groupBy("zone").agg(
        expr("count(*) AS events"),
        expr(f"count_if(delay > {slack_seconds * 1000}) AS over_slack"),
        expr("max(delay) AS max_ms"),
        expr(
            f"percentile_approx(delay, array(0.5, 0.95, 0.99), {_QUANTILE_ACCURACY}) AS marks"
        ),
    )
    return summary.selectExpr(
        "* EXCEPT (marks)",
        "marks[0] AS p50_ms",
        "marks[1] AS p95_ms",
        "marks[2] AS p99_ms",
    )


def late_arrivals(
    events: DataFrame,
    window_seconds: int = clock.WINDOW_SECONDS,
    slack_seconds: int = clock.SLACK_SECONDS,
) -> DataFrame:
    """Return events published after their window closed, with ``window_end`` and ``watermark_ts``.

    An event's watermark is the latest event time published before it, minus ``slack_seconds``. This
    running maximum is computed at two levels: globally over one summary row per publish minute, and
    in parallel over the distinct publish timestamps within each minute.
    """
    arrivals = events.withColumns(
        {
            "_minute": clock.period_number("published_ts", clock.MINUTE),
            "_reach": clock.add_seconds("event_ts", -slack_seconds),
            "window_end": clock.window_end("event_ts", window_seconds),
        }
    )
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    max_watermark = expr("max(_reach) AS _reach")
    minute_watermarks = (
        arrivals.groupBy("_minute")
        .agg(max_watermark)
        .selectExpr(
            "_minute",
            "_reach AS _in_minute",
            f"max(_reach) OVER (ORDER BY _minute {preceding_frame}) AS _before_minute",
        )
    )
    joined = arrivals.join(staged(minute_watermarks), "_minute")
    timestamp_watermarks = (
        arrivals.groupBy("_minute", "published_ts")
        .agg(max_watermark)
        .selectExpr(
            "_minute",
            "published_ts",
            f"max(_reach) OVER (PARTITION BY _minute ORDER BY published_ts {preceding_frame}) AS _before",
        )
    )
    late_candidates = joined.filter(
        "window_end <= greatest(_before_minute, _in_minute)"
    )
    return (
        late_candidates.join(timestamp_watermarks, ["_minute", "published_ts"])
        .withColumn("watermark_ts", greatest("_before_minute", "_before"))
        .filter("window_end <= watermark_ts")
        .selectExpr(*events.columns, "window_end", "watermark_ts")
    )


def losses_by_slack(events: DataFrame, slacks: Sequence[int]) -> DataFrame:
    """Count the drop-offs streaming detection would lose, per zone and slack value in seconds."""
    late_dropoffs = filter_dropoffs(late_arrivals(events, slack_seconds=0))
    lateness_sql = "unix_micros(watermark_ts) - unix_micros(window_end)"
    loss_counts_sql = ", ".join(
        f"count_if({lateness_sql} >= {slack * 1_000_000})" for slack in slacks
    )
    losses = late_dropoffs.groupBy("zone").agg(
        expr(f"array({loss_counts_sql}) AS losses")
    )
    zone_totals = (
        filter_dropoffs(events).groupBy("zone").agg(expr("count(*) AS dropoffs"))
    )
    explode_slacks_sql = (
        f"posexplode(array({', '.join(map(str, slacks))})) AS (option, slack_seconds)"
    )
    return (
        zone_totals.join(losses, "zone", "left")
        .selectExpr("*", explode_slacks_sql)
        .selectExpr(
            "zone",
            "slack_seconds",
            "dropoffs",
            "coalesce(losses[option], 0) AS lost_dropoffs",
            "lost_dropoffs / dropoffs AS lost_share",
        )
    )
