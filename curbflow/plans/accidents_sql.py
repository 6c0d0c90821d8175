"""DuckDB SQL reference implementations of the queries in `accidents`."""

from curbflow.plans.definitions_sql import (
    SHARED_CTES,
    FILE_SHARED_CTES,
    alerts_sql,
    build_shared_ctes,
)

_TIMELINE = """
merged AS (
    SELECT cell_id, event_time, IF(is_cleared, 4, 1) AS turn, accident_id AS entity_id, seq,
        false AS is_ride
    FROM clean_accidents
    UNION ALL SELECT cell_id, event_time, IF(is_start, 2, 3), ride_id, seq, true FROM crossings
    WHERE cell_id IN (SELECT cell_id FROM clean_accidents)),
numbered AS (
    SELECT *, (turn <= 2)::INT AS opens,
        row_number() OVER (PARTITION BY cell_id ORDER BY event_time, turn, seq) AS step
    FROM merged),
changed AS (
    SELECT *, opens - lag(opens, 1, 0) OVER (PARTITION BY cell_id, is_ride, entity_id ORDER BY step)
        AS change
    FROM numbered),
timeline AS (
    SELECT cell_id, step, event_time, ['onset', 'start', 'end', 'cleared'][turn] AS kind,
        entity_id, seq, change,
        (sum(IF(is_ride, change, 0)) OVER cell)::BIGINT AS active_rides,
        (sum(IF(is_ride, 0, change)) OVER cell)::BIGINT AS active_accidents
    FROM changed WINDOW cell AS (PARTITION BY cell_id ORDER BY step))"""

_MEETINGS = """
meetings AS (
    SELECT r.cell_id, r.seq AS start_seq, a.seq AS onset_seq, ride_id, accident_id,
        greatest(r.event_time, a.event_time) AS overlap_start,
        least(r.closed_time, a.closed_time) AS overlap_end,
        r.event_time < a.event_time AS ride_first
    FROM ride_periods r JOIN accident_periods a ON r.cell_id = a.cell_id
        AND r.event_time <= coalesce(a.closed_time, 'infinity')
        AND a.event_time <= coalesce(r.closed_time, 'infinity'))"""


def _on_time_events_sql(table: str) -> str:
    return f"""(SELECT * FROM {table} QUALIFY
        (event_time < max(event_time) OVER (ORDER BY seq) - INTERVAL 10 MINUTE) IS NOT TRUE)"""


def _expiring_periods_sql(
    name: str, source: str, entity_col: str, start_condition: str
) -> str:
    """Build CTEs for active periods that expire after at most two hours.

    Each subsequent period begins at the first start event after the previous period ends.
    """
    return f"""
{name}_candidates AS (
    SELECT *, least(event_time + INTERVAL 2 HOUR, min(IF({start_condition}, NULL, event_time)) OVER (
        PARTITION BY cell_id, {entity_col} ORDER BY event_time DESC)) AS closed_time
    FROM {source}
    QUALIFY {start_condition} AND row_number() OVER (
        PARTITION BY cell_id, {entity_col}, event_time, {start_condition} ORDER BY seq) = 1),
{name} AS (
    (SELECT * FROM {name}_candidates
        QUALIFY row_number() OVER (PARTITION BY cell_id, {entity_col} ORDER BY event_time) = 1)
    UNION ALL
    (SELECT c.* FROM {name} p JOIN {name}_candidates c
        ON c.cell_id = p.cell_id AND c.{entity_col} = p.{entity_col} AND c.event_time > p.closed_time
        QUALIFY row_number() OVER (PARTITION BY c.cell_id, c.{entity_col} ORDER BY c.event_time) = 1))
"""


ACCIDENT_CELLS = f"{SHARED_CTES} SELECT * EXCLUDE (x, y) FROM located_accidents"

ACTIVE_ACCIDENT_INTERVALS = f"""{SHARED_CTES}
SELECT cell_id, accident_id, event_time AS onset_time, seq AS onset_seq,
    closed_time AS cleared_time, closed_seq AS cleared_seq
FROM accident_periods"""

UNMATCHED_ACCIDENT_EVENTS = f"""{SHARED_CTES}
SELECT DISTINCT seq, accident_id, event_time, cell_id,
    CASE WHEN is_cleared THEN 'orphan_clearance'
        WHEN seq IN (SELECT seq FROM accident_periods) THEN 'never_cleared'
        ELSE 'repeated_onset' END AS reason
FROM clean_accidents
WHERE seq NOT IN (
    SELECT unnest([seq, closed_seq]) FROM accident_periods WHERE closed_seq IS NOT NULL)"""

ACTIVE_RIDE_INTERVALS = f"""{SHARED_CTES}
SELECT cell_id, ride_id, event_time AS start_time, seq AS start_seq,
    closed_time AS end_time, closed_seq AS end_seq
FROM ride_periods"""

CELL_TIMELINE = f"{SHARED_CTES}, {_TIMELINE} SELECT * EXCLUDE (change) FROM timeline"

ALERTS_ON_RIDE_START = f"{SHARED_CTES} SELECT * FROM alerts WHERE cause = 'ride_start'"

ALERTS_ON_ACCIDENT_ONSET = (
    f"{SHARED_CTES} SELECT * FROM alerts WHERE cause = 'accident_onset'"
)

ALERT_UNION = f"{SHARED_CTES} SELECT * FROM alerts"

ACCIDENT_DELAYS = ALERT_UNION

ACCIDENT_DELAYS_BACKFILL = ALERT_UNION

_COUNTED_ALERTS = """
SELECT cell_id, ride_id, seq AS start_seq, alert_time, cause, count(*) AS n
FROM alerts GROUP BY ALL"""

ALERT_LATE_MERGE = f"""
SELECT cell_id, ride_id, start_seq, alert_time, cause,
    CASE WHEN b.n IS NULL THEN 'inserted' WHEN a.n IS NULL THEN 'deleted' ELSE 'updated' END
        AS outcome,
    b.n AS old_alerts, a.n AS alerts
FROM ({build_shared_ctes(_on_time_events_sql("rides"), _on_time_events_sql("accidents"))} {_COUNTED_ALERTS}) b
FULL JOIN ({SHARED_CTES} {_COUNTED_ALERTS}) a USING (cell_id, ride_id, start_seq, alert_time, cause)
WHERE b.n IS DISTINCT FROM a.n"""

STREAM_ACCIDENT_ALERTS = f"""{FILE_SHARED_CTES}
SELECT cell_id, ride_id, event_time AS start_time, seq AS start_seq, alert_time, cause
FROM alerts"""

STREAM_ALERTS_WITH_EXPIRY = f"""{SHARED_CTES},
{_expiring_periods_sql("young_rides", "crossings", "ride_id", "is_start")},
{_expiring_periods_sql("young_accidents", "clean_accidents", "accident_id", "NOT is_cleared")}
SELECT cell_id, ride_id, event_time AS start_time, seq AS start_seq, alert_time, cause
FROM ({alerts_sql("young_rides", "young_accidents")})"""

STREAM_ALL_CLEAR = f"""{SHARED_CTES}, {_TIMELINE}
SELECT t.seq AS cleared_seq, r.ride_id, t.cell_id, t.event_time AS cleared_time, r.seq AS start_seq
FROM timeline t JOIN ride_periods r ON r.cell_id = t.cell_id
    AND r.event_time <= t.event_time AND t.event_time < coalesce(r.closed_time, 'infinity')
WHERE t.kind = 'cleared' AND t.change = -1 AND t.active_accidents = 0"""

STREAM_RIDE_ALERT_DIGEST = f"""{SHARED_CTES},
marked AS (
    SELECT *, (alert_time > lag(alert_time) OVER (PARTITION BY ride_id ORDER BY alert_time)
        + INTERVAL 5 MINUTE) IS TRUE AS begins
    FROM alerts)
SELECT ride_id, min(alert_time) AS first_time, max(alert_time) AS last_time, count(*) AS alerts,
    count(DISTINCT cell_id) AS cells
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY ride_id ORDER BY alert_time) AS n FROM marked)
GROUP BY ride_id, n"""

STREAM_CELL_OCCUPANCY = f"""{SHARED_CTES}
SELECT cell_id, coalesce(r.n, 0) AS active_rides, coalesce(a.n, 0) AS active_accidents,
    r.oldest AS oldest_start, a.oldest AS oldest_onset
FROM (SELECT cell_id, count(*) AS n, min(event_time) AS oldest FROM ride_periods
    WHERE closed_time IS NULL GROUP BY 1) r
FULL JOIN (SELECT cell_id, count(*) AS n, min(event_time) AS oldest FROM accident_periods
    WHERE closed_time IS NULL GROUP BY 1) a USING (cell_id)"""

RIDE_ACCIDENT_OVERLAPS = (
    f"{SHARED_CTES}, {_MEETINGS} SELECT * EXCLUDE (ride_first) FROM meetings"
)

ACCIDENT_IMPACT = f"""{SHARED_CTES}, {_MEETINGS}
SELECT a.seq AS onset_seq, a.accident_id, a.cell_id, a.event_time AS onset_time,
    count(*) FILTER (ride_first) AS caught, count(*) FILTER (NOT ride_first) AS entered,
    count(DISTINCT ride_id) AS ride_ids
FROM accident_periods a LEFT JOIN meetings m ON m.onset_seq = a.seq GROUP BY 1, 2, 3, 4"""

ACCIDENT_RATE_BY_CELL = f"""{SHARED_CTES},
covered AS (
    SELECT cell_id, epoch_us(closed_time) - epoch_us(greatest(event_time, max(closed_time) OVER (
        PARTITION BY cell_id ORDER BY event_time, seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))) AS added
    FROM accident_periods)
SELECT cell_id, coalesce(r.n, 0) AS crossings, coalesce(a.n, 0) AS accidents,
    coalesce(a.blocked, 0)::BIGINT AS blocked_us,
    coalesce(a.n, 0) * 1000 / r.n AS accidents_per_1000
FROM (SELECT cell_id, count(*) AS n FROM ride_periods GROUP BY 1) r
FULL JOIN (SELECT cell_id, count(*) AS n, sum(greatest(added, 0)) AS blocked FROM covered
    GROUP BY 1) a USING (cell_id)"""

ALERTED_TRIP_DELAY = f"""{SHARED_CTES},
counted AS (
    SELECT *, hour(start_time) AS hour_of_day FROM plausible
    LEFT JOIN (SELECT seq AS start_seq, count(*) AS n FROM alerts GROUP BY 1) USING (start_seq)),
paces AS (
    SELECT start_district, hour_of_day, sum(duration_ms) / sum(travel_distance) AS pace
    FROM counted WHERE n IS NULL GROUP BY ALL)
SELECT ride_id, start_time, n AS alerts, duration_ms, travel_distance * pace AS expected_ms,
    duration_ms / expected_ms AS delay_ratio
FROM counted LEFT JOIN paces USING (start_district, hour_of_day) WHERE n > 0"""

RIDES_NEAR_ACCIDENTS = f"""{SHARED_CTES},
pairs AS (
    SELECT a.seq AS onset_seq, accident_id, a.event_time AS onset_time, ride_id, start_time,
        (ex - sx) * 0.0843::DOUBLE AS rx, (ey - sy) * 0.1112::DOUBLE AS ry,
        (x - sx) * 0.0843::DOUBLE AS px, (y - sy) * 0.1112::DOUBLE AS py
    FROM (SELECT DISTINCT * FROM clean_accidents WHERE NOT is_cleared) a
    JOIN trips t ON a.event_time BETWEEN t.start_time AND t.end_time)
SELECT onset_seq, accident_id, onset_time, ride_id, start_time,
    floor(0.5 + CASE WHEN px * rx + py * ry <= 0 THEN sqrt(px ^ 2 + py ^ 2)
        WHEN px * rx + py * ry >= rx ^ 2 + ry ^ 2 THEN sqrt((px - rx) ^ 2 + (py - ry) ^ 2)
        ELSE abs(px * ry - py * rx) / sqrt(rx ^ 2 + ry ^ 2) END)::INT AS metres
FROM pairs WHERE metres <= 300"""
