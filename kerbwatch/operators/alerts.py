"""Filter and deduplicate surge alerts, and group them into incidents for downstream stages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbwatch.functions.clock import WINDOW_SECONDS
from kerbwatch.operators.keyed import first_per_key
from kerbwatch.operators.scoring import BY_ZONE_AND_TIME
from kerbwatch.sources.schemas import WINDOW_KEY


def filter_surge_alerts(alerts: DataFrame) -> DataFrame:
    """Return the alerts that report a surge."""
    return alerts.filter("is_surge")


def deduplicate_surge_alerts(alerts: DataFrame) -> DataFrame:
    """Keep the surge alert with the lowest ``alert_id`` for each zone and window."""
    return first_per_key(filter_surge_alerts(alerts), WINDOW_KEY, ["alert_id"])


def group_into_incidents(
    alerts: DataFrame, gap_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Sessionize each zone's surge alerts into incidents, splitting at gaps over ``gap_seconds``."""
    windows = (
        filter_surge_alerts(alerts)
        .groupBy(*WINDOW_KEY)
        .agg(
            expr("count(*) AS alerts"),
            expr("max(dropoff_count) AS peak_count"),
            expr("min(avg_battery_level) AS lowest_battery"),
        )
    )
    gap_sql = f"unix_micros(window_time) - unix_micros(lag(window_time) OVER ({BY_ZONE_AND_TIME}))"
    sessionized = windows.selectExpr(
        "*", f"{gap_sql} > {gap_seconds * 1_000_000} AS starts_run"
    ).selectExpr("*", f"count_if(starts_run) OVER ({BY_ZONE_AND_TIME}) AS run")
    incidents = sessionized.groupBy("zone", "run").agg(
        expr("min(window_time) AS first_window_time"),
        expr("max(window_time) AS last_window_time"),
        expr("sum(alerts) AS alerts"),
        expr("count(*) AS windows"),
        expr("max(peak_count) AS peak_count"),
        expr("min(lowest_battery) AS lowest_battery"),
    )
    return incidents.drop("run")
