"""Vehicle state tracking from the event log: availability, relocations and battery swaps."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbwatch.functions import clock
from kerbwatch.operators.dispatch import CRITICAL_BATTERY
from kerbwatch.session import small_tasks, staged
from kerbwatch.sources.schemas import WINDOW_KEY


def _filter_vehicle_events(events: DataFrame) -> DataFrame:
    return events.filter("event_type IN ('pickup', 'dropoff') AND vehicle_id != ''")


def _with_previous_state(states: DataFrame) -> DataFrame:
    """Add the ``previous`` state to each (vehicle_id, seen) row; ``seen`` must sort by time first.

    Rows are partitioned by vehicle and day to limit skew, so a high-volume vehicle is sorted across
    multiple tasks. The last state of each day is carried forward to the vehicle's next active day.
    """
    states_with_day = states.withColumn(
        "day", clock.period_number("seen.time", clock.DAY)
    )
    carryover_states = (
        states_with_day.groupBy("vehicle_id", "day")
        .agg(expr("max(seen) AS last"))
        .selectExpr(
            "*", "lag(last) OVER (PARTITION BY vehicle_id ORDER BY day) AS carried"
        )
    )
    intraday_lag = "lag(seen) OVER (PARTITION BY vehicle_id, day ORDER BY seen)"
    return states_with_day.join(
        staged(carryover_states.drop("last")), ["vehicle_id", "day"]
    ).selectExpr(*states.columns, f"coalesce({intraday_lag}, carried) AS previous")


def service_log(events: DataFrame) -> DataFrame:
    """Return the stays (drop-off directly followed by a pickup) with a relocation or battery swap.

    Events are deduplicated by vehicle, type and timestamp, keeping the lowest battery level and then
    the lowest zone. At equal timestamps, a pickup sorts before a drop-off.
    """
    with small_tasks(events.sparkSession, events.count()):
        return staged(_serviced_stays(events))


def _serviced_stays(events: DataFrame) -> DataFrame:
    states = (
        _filter_vehicle_events(events)
        .groupBy("vehicle_id", "event_ts", expr("event_type = 'dropoff' AS is_parked"))
        .agg(expr("min(struct(battery_level, zone)) AS at"))
        .selectExpr("vehicle_id", "struct(event_ts AS time, is_parked, at.*) AS seen")
    )
    stays = _with_previous_state(staged(states)).filter(
        "previous.is_parked AND NOT seen.is_parked"
    )
    return stays.selectExpr(
        "vehicle_id",
        "previous.time AS dropoff_ts",
        "previous.zone AS dropoff_zone",
        "previous.battery_level AS dropoff_battery",
        "seen.time AS pickup_ts",
        "seen.zone AS pickup_zone",
        "seen.battery_level AS pickup_battery",
        "pickup_zone != dropoff_zone AS was_moved",
        "pickup_battery > dropoff_battery AS was_swapped",
    ).filter("was_moved OR was_swapped")


def availability(events: DataFrame, seconds: int = clock.WINDOW_SECONDS) -> DataFrame:
    """Count the vehicles ``parked`` in a zone at the end of each window with a ride event there.

    A vehicle's state comes from its latest event. Timestamp ties prefer a drop-off, then the lowest
    battery level, then the lowest zone. Each state change is applied as a delta to the running totals
    of the previous and new zones, which avoids joining vehicles to windows.
    """
    with small_tasks(events.sparkSession, events.count()):
        return staged(_parked_per_window(events, seconds))


def _parked_per_window(events: DataFrame, seconds: int) -> DataFrame:
    sort_key = (
        "-unix_micros(event_ts), event_type = 'pickup' AS in_use, battery_level, zone"
    )
    is_critical = f"NOT state.in_use AND state.battery_level < {CRITICAL_BATTERY}"
    states = (
        _filter_vehicle_events(events)
        .groupBy("vehicle_id", clock.window_time("event_ts", seconds).alias("time"))
        .agg(
            expr(f"min(struct({sort_key})) AS state"),
            expr("collect_set(zone) AS visited"),
        )
        .selectExpr(
            "vehicle_id",
            "visited",
            f"""struct(time, state.zone, int(NOT state.in_use) AS parked,
                int({is_critical}) AS critical) AS seen""",
        )
    )
    deltas = _with_previous_state(staged(states)).selectExpr(
        "seen.time AS window_time",
        """inline(concat(
            transform(visited, zone -> struct(zone, 0 AS parked, 0 AS critical, true AS has_ride)),
            array(
                struct(seen.zone, seen.parked, seen.critical, true AS has_ride),
                struct(previous.zone, -previous.parked AS parked, -previous.critical AS critical,
                       false AS has_ride))))""",
    )
    window_deltas = (
        deltas.filter("has_ride OR parked != 0")
        .groupBy(*WINDOW_KEY)
        .agg(
            *map(
                expr,
                ("sum(parked) came", "sum(critical) low", "bool_or(has_ride) has_ride"),
            )
        )
    )
    cumulative_window = "OVER (PARTITION BY zone ORDER BY window_time)"
    running_totals = window_deltas.selectExpr(
        "*",
        f"sum(came) {cumulative_window} AS parked",
        f"sum(low) {cumulative_window} AS critical",
    )
    return running_totals.filter("has_ride").selectExpr(
        *WINDOW_KEY, "parked", "critical", "parked - critical AS ready"
    )
