"""DuckDB SQL reference implementations of the queries in `ingest`."""

from curbflow.plans.definitions_sql import SHARED_CTES, FILE_SHARED_CTES, RIDE_COLUMNS

RIDE_SOURCE = f"{SHARED_CTES} SELECT * FROM parsed_ride_lines"

ACCIDENT_SOURCE = f"{SHARED_CTES} SELECT * FROM parsed_accident_lines"

RESULT_SINK = (
    f"{SHARED_CTES} SELECT * EXCLUDE (file_id, line_no, status) FROM file_accidents"
)

RIDE_MESSAGES_DECODE = f"{SHARED_CTES} SELECT * EXCLUDE (msg_key) FROM decoded"

GEOFENCE_FILTER = f"{SHARED_CTES} SELECT {RIDE_COLUMNS} FROM located WHERE inside"

RIDE_CLEANSING = f"""{FILE_SHARED_CTES}
SELECT ride_id::VARCHAR AS msg_key, {RIDE_COLUMNS} FROM located WHERE inside"""

RIDE_CLEANSING_BACKFILL = f"""{SHARED_CTES}
SELECT {RIDE_COLUMNS}, event_time::DATE AS event_date,
    CASE WHEN (isfinite(start_lon) AND isfinite(start_lat)
            AND isfinite(end_lon) AND isfinite(end_lat)) IS NOT TRUE THEN 'no_position'
        WHEN start_cell IS NULL THEN 'start_outside'
        WHEN end_cell IS NULL THEN 'end_outside'
        ELSE 'kept' END AS verdict
FROM located"""

RIDE_HISTORY_MERGE = f"""{SHARED_CTES},
history AS (SELECT DISTINCT {RIDE_COLUMNS} FROM located),
updates AS (
    SELECT {RIDE_COLUMNS} FROM file_rides
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY file_id DESC, line_no DESC) = 1),
changed AS (SELECT * FROM updates EXCEPT SELECT * FROM history)
SELECT *, IF(seq IN (SELECT seq FROM history), 'updated', 'inserted') AS outcome FROM changed
UNION ALL
SELECT *, 'unchanged' FROM history WHERE seq NOT IN (SELECT seq FROM changed)"""

STREAM_MESSAGE_DEDUP = f"""{SHARED_CTES}
SELECT {RIDE_COLUMNS} FROM decoded WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY ride_id, seq
    ORDER BY msg_time, msg_partition, msg_offset) = 1"""

RIDE_FEED_QUALITY = f"""{SHARED_CTES},
judged AS (
    SELECT *, (isfinite(start_lon) AND isfinite(start_lat)
        AND isfinite(end_lon) AND isfinite(end_lat)) IS TRUE AS has_position
    FROM located)
SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS events,
    count(*) - count(DISTINCT seq) AS copies,
    count(*) FILTER (NOT complete) AS incomplete,
    count(*) FILTER (NOT has_position) AS no_position,
    count(*) FILTER (has_position AND NOT inside) AS outside,
    count(*) FILTER (NOT is_start
        AND (isfinite(travel_distance) AND travel_distance > 0) IS NOT TRUE) AS bad_distance,
    count(*) FILTER (complete AND inside) AS clean
FROM judged GROUP BY 1"""

LATE_RIDE_EVENTS = f"""{SHARED_CTES}
SELECT *, epoch_us(newest_time) - epoch_us(event_time) AS behind_us FROM late"""

TOPIC_PARTITION_AUDIT = f"""{SHARED_CTES},
marked AS (
    SELECT *,
        msg_offset - 1 - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset)
            AS gap,
        row_number() OVER (PARTITION BY ride_id, seq
            ORDER BY msg_time, msg_partition, msg_offset) AS sending
    FROM decoded)
SELECT msg_partition, count(*) AS messages,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    coalesce(sum(gap), 0)::BIGINT AS missing_offsets, count(*) FILTER (gap > 0) AS gaps,
    count(*) FILTER (msg_key IS NULL) AS unkeyed, count(*) FILTER (status != 'ok') AS unreadable,
    count(*) FILTER (status = 'ok' AND sending > 1) AS resent
FROM marked GROUP BY 1"""
