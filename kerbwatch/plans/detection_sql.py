"""DuckDB reference SQL for the detection queries."""

from kerbwatch.plans.events_sql import (
    ARRIVALS,
    DISTINCT_EVENTS,
    DROPOFFS,
    LOGGED_EVENTS,
    window_end,
    window_time,
)

# Two-sided z-scores, keyed by confidence level in percent.
_Z = {
    "95": 1.9599639845,
    "99": 2.5758293035,
    "99.9": 3.2905267315,
    "99.999": 4.4171734135,
}

_METRIC_AGGREGATES = """count(*) AS dropoff_count,
       trunc(avg(battery_level))::INT AS avg_battery_level,
       count(DISTINCT vehicle_id) AS unique_vehicles"""
_COUNT_COLUMNS = "zone, window_time, dropoff_count"
_METRIC_COLUMNS = f"{_COUNT_COLUMNS}, avg_battery_level, unique_vehicles"
_BAND_COLUMNS = "forecast_value, upper_bound, lower_bound, is_anomaly"

_WINDOWS = (
    f"SELECT zone, window_time, {_METRIC_AGGREGATES} FROM ({DROPOFFS}) GROUP BY ALL"
)

_HOURLY_COUNTS = f"""
SELECT zone, {window_time("event_ts", "1 HOUR")} AS window_time, count(*) AS dropoff_count
FROM ride_events WHERE event_type = 'dropoff' GROUP BY ALL
"""


def _margin_sql(z_score: float | str = _Z["99.9"]) -> str:
    return f"{z_score}::DOUBLE * s * sqrt(1 + 1 / nullif(n, 0))"


def _score_sql(
    series_sql: str,
    value_col: str = "dropoff_count",
    confidence: str = "99.9",
    least: int = 286,
    frame: str = "zone ORDER BY window_time ROWS BETWEEN 7000",
) -> str:
    return f"""
SELECT *,
       CASE WHEN n >= {least} THEN m END AS forecast_value,
       forecast_value + {_margin_sql(_Z[confidence])} AS upper_bound,
       forecast_value - {_margin_sql(_Z[confidence])} AS lower_bound,
       coalesce({value_col} NOT BETWEEN lower_bound AND upper_bound, false) AS is_anomaly
FROM (
    SELECT *, count(*) OVER past AS n, avg({value_col}) OVER past AS m, stddev({value_col}) OVER past AS s
    FROM ({series_sql})
    WINDOW past AS (PARTITION BY {frame} PRECEDING AND 1 PRECEDING)
)
"""


SCORED_WINDOWS = _score_sql(_WINDOWS)

WINDOW_METRICS = f"""
SELECT zone, time_bucket(INTERVAL 5 MINUTE, window_time) AS window_start,
       {window_end("window_time")} AS window_end, * EXCLUDE (zone)
FROM ({_WINDOWS})
"""

FILLED_WINDOW_METRICS = f"""
WITH days AS (
    SELECT DISTINCT zone, time_bucket(INTERVAL 24 HOUR, event_ts) AS midnight FROM ride_events
), grid AS (
    SELECT zone, midnight + to_milliseconds(unnest(range(1, 289)) * 300000 - 1) AS window_time
    FROM days
)
SELECT zone, window_time, coalesce(dropoff_count, 0) AS dropoff_count, avg_battery_level,
       coalesce(unique_vehicles, 0) AS unique_vehicles
FROM grid LEFT JOIN ({_WINDOWS}) USING (zone, window_time)
"""

REPAIRED_WINDOW_METRICS = f"""
SELECT zone, window_time, {_METRIC_AGGREGATES},
       CASE count(*) FILTER (published_ts < {window_end("event_ts")} + INTERVAL 5 SECOND)
            WHEN count(*) THEN 'kept' WHEN 0 THEN 'added' ELSE 'revised' END AS load_result
FROM ({DROPOFFS})
GROUP BY zone, window_time
"""

PERIOD_SUMMARY = """
WITH numbered AS (
    SELECT *, epoch_ms(event_ts) // 300000 - min(epoch_ms(event_ts) // 300000) OVER () AS number,
           number BETWEEN 287 AND 290 AS inside
    FROM ride_events
)
SELECT zone, (SELECT count(*) FROM ride_events) AS total_events,
       count(*) FILTER (inside) AS period_events,
       count(*) FILTER (inside AND event_type = 'dropoff') AS period_dropoffs,
       coalesce(avg(battery_level) FILTER (inside AND event_type = 'dropoff'), 0)
           AS avg_dropoff_battery
FROM numbered
GROUP BY zone
"""

RUNNING_BASELINES = f"""
SELECT {_COUNT_COLUMNS}, n AS history_size, m AS history_mean, s AS deviation FROM ({SCORED_WINDOWS})
"""

CHART_SCORES = f"SELECT {_METRIC_COLUMNS}, {_BAND_COLUMNS} FROM ({_score_sql(_WINDOWS, confidence='99.999')})"

SURGES = f"""
SELECT {_METRIC_COLUMNS}, floor(m + 0.5)::BIGINT AS expected_dropoffs, upper_bound, lower_bound,
       true AS is_surge
FROM ({SCORED_WINDOWS})
WHERE dropoff_count > upper_bound
"""

HOURLY_SCORES = f"""
SELECT {_COUNT_COLUMNS}, n AS history_size, {_BAND_COLUMNS}
FROM ({_score_sql(_HOURLY_COUNTS, least=24, frame="zone ORDER BY window_time ROWS BETWEEN 48")})
"""

FILLED_SURGES = f"""
SELECT {_COUNT_COLUMNS}, forecast_value, upper_bound
FROM ({_score_sql(FILLED_WINDOW_METRICS)})
WHERE dropoff_count > upper_bound
"""

_SAME_HOUR = """zone, epoch_ms(window_time) // 3600000 % 24
    ORDER BY epoch_ms(window_time) // 86400000 RANGE BETWEEN 24"""

SEASONAL_SCORES = f"""
SELECT {_COUNT_COLUMNS}, n AS history_size, forecast_value, upper_bound,
       dropoff_count > upper_bound AS is_surge
FROM ({_score_sql(_WINDOWS, least=12, frame=_SAME_HOUR)})
WHERE n >= 12
"""

LOW_BATTERY_WINDOWS = f"""
SELECT {_METRIC_COLUMNS}, forecast_value, lower_bound
FROM ({_score_sql(_WINDOWS, "avg_battery_level", "95")})
WHERE avg_battery_level < lower_bound
"""

CURRENT_BASELINES = f"""
SELECT zone, last_window_time, n AS history_size, m AS forecast_value, s AS deviation,
       CASE WHEN n >= 286 THEN m + {_margin_sql()} END AS upper_bound,
       floor(upper_bound)::BIGINT + 1 AS alert_count
FROM (
    SELECT zone, max(window_time) AS last_window_time, count(*) AS n, avg(dropoff_count) AS m,
           stddev(dropoff_count) AS s
    FROM (
        FROM ({_WINDOWS})
        QUALIFY row_number() OVER (PARTITION BY zone ORDER BY window_time DESC) <= 7000
    )
    GROUP BY zone
)
"""

TRIMMED_BASELINES = f"""
WITH RECURSIVE counts AS MATERIALIZED ({_WINDOWS}), trimming AS (
    SELECT zone, count(*) AS windows, -1::BIGINT AS kept_windows, -1 AS rounds,
           NULL::DOUBLE AS baseline, 'infinity'::DOUBLE AS upper_bound
    FROM counts GROUP BY zone HAVING count(*) >= 286
    UNION ALL
    SELECT zone, windows, n, rounds + 1, m, m + {_margin_sql()}
    FROM (
        SELECT zone, windows, kept_windows, rounds, count(*) AS n, avg(dropoff_count) AS m,
               stddev(dropoff_count) AS s
        FROM trimming JOIN counts USING (zone)
        WHERE dropoff_count <= upper_bound
        GROUP BY ALL
    )
    WHERE n != kept_windows
)
FROM trimming QUALIFY rounds = max(rounds) OVER (PARTITION BY zone)
"""

SURGES_BY_CONFIDENCE = " UNION ALL ".join(f"""
SELECT zone, '{confidence}' AS confidence, count(upper_bound) AS scored_windows,
       count(*) FILTER (dropoff_count > upper_bound) AS surges,
       surges / nullif(scored_windows, 0) AS surge_rate
FROM ({_score_sql(_WINDOWS, confidence=confidence)})
GROUP BY zone
""" for confidence in _Z)


def _surge_flag_sql(flag_col: str, events_sql: str) -> str:
    counts_sql = f"""SELECT zone, {window_time("event_ts")} AS window_time, count(*) AS dropoff_count
                 FROM ({events_sql}) WHERE event_type = 'dropoff' GROUP BY ALL"""
    return f"""(SELECT zone, window_time, true AS {flag_col}
                FROM ({_score_sql(counts_sql)}) WHERE dropoff_count > upper_bound)"""


_ON_TIME_EVENTS = f"FROM ({ARRIVALS}) WHERE (window_end + INTERVAL 5 SECOND <= newest_before) IS NOT TRUE"

SURGES_BY_DELIVERY = f"""
SELECT zone, window_time, as_logged IS TRUE AS as_logged, without_late IS TRUE AS without_late,
       without_repeats IS TRUE AS without_repeats
FROM {_surge_flag_sql("as_logged", LOGGED_EVENTS)}
FULL JOIN {_surge_flag_sql("without_late", _ON_TIME_EVENTS)} USING (zone, window_time)
FULL JOIN {_surge_flag_sql("without_repeats", DISTINCT_EVENTS)} USING (zone, window_time)
"""

_SURGE_DROPOFFS = f"FROM ({DROPOFFS}) JOIN ({SURGES}) USING (zone, window_time)"

SURGE_EPISODES = f"""
WITH marked AS (
    SELECT *, lag(window_time) OVER (PARTITION BY zone ORDER BY window_time)
              IS DISTINCT FROM window_time - INTERVAL 5 MINUTE AS opens
    FROM ({SURGES})
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY zone ORDER BY window_time) AS episode FROM marked
)
SELECT zone, time_bucket(INTERVAL 5 MINUTE, min(window_time)) AS episode_start,
       {window_end("max(window_time)")} AS episode_end,
       count(DISTINCT window_time) AS windows, count(*) AS dropoffs,
       max(dropoff_count) AS peak_count,
       first(window_time ORDER BY dropoff_count DESC, window_time) AS peak_time,
       count(DISTINCT vehicle_id) AS unique_vehicles
FROM numbered JOIN ({DROPOFFS}) USING (zone, window_time)
GROUP BY zone, episode
"""

SURGE_ORIGINS = f"""
WITH rides AS (
    SELECT *, count(*) OVER (PARTITION BY zone, origin_zone) / count(*) OVER (PARTITION BY zone)
              AS usual_share
    FROM ({DROPOFFS})
)
SELECT zone, window_time, origin_zone, count(*) AS dropoffs,
       count(*) / dropoff_count AS surge_share, usual_share
FROM rides JOIN ({SURGES}) USING (zone, window_time)
GROUP BY zone, window_time, origin_zone, dropoff_count, usual_share
"""

SWAP_LISTS = f"""
SELECT zone, window_time, vehicle_id, event_ts, battery_level,
       row_number() OVER (PARTITION BY zone, window_time ORDER BY battery_level, vehicle_id)::INT
           AS swap_order
FROM (
    {_SURGE_DROPOFFS}
    WHERE vehicle_id != ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY zone, window_time, vehicle_id ORDER BY event_ts DESC, battery_level)
)
WHERE battery_level < 30
"""

POST_SURGE_REDISTRIBUTION = f"""
WITH parked AS (
    SELECT DISTINCT zone, window_time, nullif(vehicle_id, '') AS vehicle {_SURGE_DROPOFFS}
), next_pickups AS (
    SELECT parked.*, pickup.zone = parked.zone AS here,
           (epoch_us(event_ts) - epoch_us(window_time)) / 1e6 AS wait
    FROM parked LEFT JOIN ride_events AS pickup
      ON vehicle_id = vehicle AND event_type = 'pickup'
     AND event_ts > window_time AND event_ts <= window_time + INTERVAL 6 HOUR
    QUALIFY 1 = row_number() OVER (
        PARTITION BY parked.zone, window_time, vehicle ORDER BY event_ts, here DESC)
)
SELECT zone, window_time, count(vehicle) AS vehicles,
       count(*) FILTER (here) AS ridden_away, count(*) FILTER (NOT here) AS moved,
       count(vehicle) - count(here) AS unseen, avg(wait) FILTER (here) AS mean_wait_seconds
FROM next_pickups
GROUP BY ALL
"""


def _autoregressive_score_sql(series_sql: str, partition_key: str = "zone") -> str:
    return f"""
SELECT *,
       CASE WHEN p >= 285 THEN mean_y + slope * (x - mean_x) END AS forecast_value,
       {_Z["99.9"]}::DOUBLE * sqrt(greatest(yy - slope * xy, 0) / greatest(p - 2, 1))
           * sqrt(1 + 1 / nullif(p, 0)) AS margin,
       forecast_value + margin AS upper_bound, forecast_value - margin AS lower_bound,
       coalesce(abs(dropoff_count - forecast_value) > margin + 1e-6, false) AS is_anomaly
FROM (
    SELECT *, count(x) OVER past AS p,
           regr_avgx(dropoff_count, x) OVER past AS mean_x,
           regr_avgy(dropoff_count, x) OVER past AS mean_y,
           regr_sxy(dropoff_count, x) OVER past AS xy, regr_syy(dropoff_count, x) OVER past AS yy,
           coalesce(xy / nullif(regr_sxx(dropoff_count, x) OVER past, 0), 0) AS slope
    FROM (
        SELECT *, lag(dropoff_count) OVER (PARTITION BY {partition_key} ORDER BY window_time) AS x
        FROM ({series_sql})
    )
    WINDOW past AS (
        PARTITION BY {partition_key} ORDER BY window_time ROWS BETWEEN 6999 PRECEDING AND 1 PRECEDING)
)
"""


AUTOREGRESSIVE_SCORES = f"SELECT {_COUNT_COLUMNS}, {_BAND_COLUMNS} FROM ({_autoregressive_score_sql(_WINDOWS)})"

_TRIAL_WINDOW_SPEC = "surge_size, zone ORDER BY window_time ROWS BETWEEN 7000"
_NONEMPTY_TRIAL_WINDOWS = "FROM trials WHERE dropoff_count > 0"
_TRIAL_SCORES = {
    "mean": _score_sql(_NONEMPTY_TRIAL_WINDOWS, frame=_TRIAL_WINDOW_SPEC),
    "filled": _score_sql("FROM trials", frame=_TRIAL_WINDOW_SPEC),
    "seasonal": _score_sql(
        _NONEMPTY_TRIAL_WINDOWS, least=12, frame=f"surge_size, {_SAME_HOUR}"
    ),
    "autoregressive": _autoregressive_score_sql(
        _NONEMPTY_TRIAL_WINDOWS, "surge_size, zone"
    ),
}
_DETECTOR_RESULTS = " UNION ALL ".join(
    f"""SELECT zone, surge_size, '{name}' AS detector, window_time, surge_start,
               coalesce(dropoff_count > upper_bound, false) AS is_alarm
        FROM ({scores_sql})""" for name, scores_sql in _TRIAL_SCORES.items()
)

BACKTEST_RESULTS = f"""
WITH windows AS (
    FROM ({_WINDOWS}) QUALIFY count(*) OVER (PARTITION BY zone) >= 286
), planted AS (
    SELECT zone, surge_start, surge_start + to_minutes(unnest([0, 5, 10, 15])) AS window_time
    FROM (
        SELECT DISTINCT zone, day(window_time AT TIME ZONE 'UTC') AS d,
               time_bucket(INTERVAL 24 HOUR, window_time) + to_hours(d % 24)
                   + to_milliseconds(299999) AS surge_start
        FROM windows WHERE d % 3 = 0
    )
), trials AS (
    SELECT zone, surge_size, window_time, surge_start,
           dropoff_count + if(surge_start IS NULL, 0, surge_size) AS dropoff_count
    FROM (SELECT *, unnest([5, 40]) AS surge_size FROM ({FILLED_WINDOW_METRICS}))
    LEFT JOIN planted USING (zone, window_time)
    WHERE zone IN (SELECT zone FROM windows)
), surges AS (
    SELECT zone, surge_size, detector, surge_start, count(*) FILTER (is_alarm) AS alarms,
           epoch(min(window_time) FILTER (is_alarm) - surge_start) / 60 AS delay
    FROM ({_DETECTOR_RESULTS})
    GROUP BY zone, surge_size, detector, surge_start
)
SELECT zone, surge_size, detector, count(surge_start) AS planted, count(delay) AS caught,
       coalesce(sum(alarms) FILTER (surge_start IS NULL), 0)::BIGINT AS other_alarms,
       avg(delay) AS mean_delay
FROM surges
GROUP BY ALL
"""

CLASSIFIED_WINDOWS = f"""
SELECT {_METRIC_COLUMNS}, n AS history_size, floor(forecast_value + 0.5)::BIGINT AS expected_dropoffs,
       upper_bound, lower_bound, coalesce(dropoff_count > upper_bound, false) AS is_surge
FROM ({SCORED_WINDOWS})
"""
