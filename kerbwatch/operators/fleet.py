"""Fleet utilisation and vehicle movement metrics, independent of individual surges."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbwatch.functions import clock
from kerbwatch.operators.dispatch import CRITICAL_BATTERY
from kerbwatch.operators.metrics import filter_dropoffs
from kerbwatch.session import staged

# 2^13 HyperLogLog registers give a standard error of about 1.2%.
_SKETCH_BITS = 13


def daypart_profile(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate drop-off counts and battery levels by zone and local-time daypart."""
    time_zones = zones.withColumn(
        "time_zone", clock.time_zone_or_utc(zones.sparkSession, "time_zone")
    )
    local_time = "from_utc_timestamp(event_ts, coalesce(time_zone, 'UTC'))"
    dropoffs = filter_dropoffs(events).join(time_zones, "zone", "left")
    daypart_stats = (
        dropoffs.withColumn("hour", clock.hour_of_day(local_time))
        .groupBy("zone", clock.daypart("hour").alias("daypart"))
        .agg(
            expr("count(*) AS dropoffs"),
            expr("avg(battery_level) AS mean_battery"),
            expr(f"count_if(battery_level < {CRITICAL_BATTERY}) AS critical_dropoffs"),
        )
    )
    return daypart_stats.selectExpr(
        "zone",
        "daypart",
        "dropoffs",
        "dropoffs / sum(dropoffs) OVER (PARTITION BY zone) AS zone_share",
        "mean_battery",
        "critical_dropoffs",
    )


def net_flow(events: DataFrame) -> DataFrame:
    """Compute net arrivals (drop-offs minus pickups) per zone and hour, with a running total."""
    hourly_counts = (
        events.filter("event_type IN ('pickup', 'dropoff')")
        .groupBy("zone", clock.window_start("event_ts", clock.HOUR).alias("hour_start"))
        .agg(
            expr("count_if(event_type = 'pickup') AS pickups"),
            expr("count_if(event_type = 'dropoff') AS dropoffs"),
        )
    )
    return hourly_counts.selectExpr(
        "*",
        "dropoffs - pickups AS net_arrivals",
        "sum(dropoffs - pickups) OVER (PARTITION BY zone ORDER BY hour_start) AS running_net",
    )


def estimated_reach(events: DataFrame) -> DataFrame:
    """Estimate distinct vehicles and riders per zone, for each UTC date and overall (``all``).

    Events are scanned once; the overall estimate is the union of the daily sketches.
    """
    sketch_columns = {"vehicles": "vehicle_id", "riders": "rider_email"}
    # Hash the values first, because sketches ignore empty strings.
    daily_sketches = (
        filter_dropoffs(events)
        .groupBy("zone", clock.utc_date("event_ts").alias("day"))
        .agg(
            expr("count(*) AS dropoffs"),
            *(
                expr(f"hll_sketch_agg(xxhash64({column}), {_SKETCH_BITS}) AS {name}")
                for name, column in sketch_columns.items()
            ),
        )
    )
    periods = daily_sketches.selectExpr(
        "*", "explode(array(string(day), 'all')) AS period"
    )
    return periods.groupBy("zone", "period").agg(
        expr("sum(dropoffs) AS dropoffs"),
        *(
            expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
            for name in sketch_columns
        ),
    )


def vehicle_states(events: DataFrame) -> DataFrame:
    """Return each vehicle's latest zone and battery level, in batch or update-mode streaming.

    Timestamp ties are broken by preferring drop-offs, then by lowest battery level, then by zone.
    """
    vehicle_events = events.filter(
        "event_type IN ('pickup', 'dropoff') AND vehicle_id != ''"
    )
    latest_state = expr("""min(struct(
            -unix_micros(event_ts) AS age, event_type = 'pickup' AS in_use, battery_level, zone
        )) AS seen""")
    return (
        vehicle_events.groupBy("vehicle_id")
        .agg(latest_state)
        .selectExpr(
            "vehicle_id",
            "seen.zone",
            "seen.battery_level",
            "timestamp_micros(-seen.age) AS event_ts",
            "NOT seen.in_use AS is_parked",
            f"NOT seen.in_use AND seen.battery_level < {CRITICAL_BATTERY} AS needs_swap",
        )
    )


def compute_zone_transitions(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one-ride transition probabilities between ``zones`` as (start_zone, end_zone, share).

    A zone with inbound rides but no outbound rides is treated as an absorbing state.
    """
    route_counts = (
        filter_dropoffs(events)
        .selectExpr("origin_zone AS start_zone", "destination_zone AS end_zone")
        .groupBy("start_zone", "end_zone")
        .count()
        .join(zones.selectExpr("zone AS start_zone"), "start_zone", "left_semi")
        .join(zones.selectExpr("zone AS end_zone"), "end_zone", "left_semi")
    )
    with_self_loops = route_counts.selectExpr(
        "stack(2, start_zone, end_zone, count, end_zone, end_zone, 0L)"
        " AS (start_zone, end_zone, rides)"
    )
    rides = with_self_loops.groupBy("start_zone", "end_zone").agg(
        expr("sum(rides) AS rides")
    )
    share = "coalesce(try_divide(rides, sum(rides) OVER (PARTITION BY start_zone)), 1)"
    return rides.selectExpr("start_zone", "end_zone", f"{share} AS share").filter(
        "share > 0"
    )


def project_zone_shares(transitions: DataFrame, rides: Sequence[int]) -> DataFrame:
    """Project the vehicle distribution after each count in ``rides``, as ``share_<n>`` columns.

    Each start zone's shares are multiplied by the one-ride transition matrix once per ride. That
    matrix stays sparse even when the shares become dense, and doesn't grow with the event count.
    """
    if min(rides) < 1:
        raise ValueError("a number of rides must be positive")
    shares = staged(transitions)
    routes = shares.selectExpr(
        "start_zone AS via", "end_zone AS next_zone", "share AS chance"
    )
    snapshots = []
    for current_step, target_step in pairwise([1, *sorted(rides)]):
        if target_step > current_step:
            shares = staged(_advance_shares(shares, routes, target_step - current_step))
        snapshots.append(shares.selectExpr("*", f"{target_step} AS rides"))
    by_pair = reduce(DataFrame.union, snapshots).groupBy("start_zone", "end_zone")
    return by_pair.agg(
        *(expr(f"max(if(rides = {n}, share, 0)) AS share_{n}") for n in rides)
    )


def _advance_shares(shares: DataFrame, routes: DataFrame, rides: int) -> DataFrame:
    # As long as the routes are small enough to broadcast, all steps reuse this single shuffle.
    shares = shares.repartition("start_zone")
    for _ in range(rides):
        joined = shares.join(routes, expr("end_zone = via"))
        shares = joined.groupBy("start_zone", expr("next_zone AS end_zone")).agg(
            expr("sum(share * chance) AS share")
        )
    return shares
