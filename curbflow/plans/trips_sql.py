"""DuckDB SQL reference implementations of the queries in `trips`."""

from curbflow.plans.definitions_sql import (
    SHARED_CTES,
    route_tiles_sql,
    paired_trips_sql,
    sliding_windows_sql,
)

_MESSAGE_EVENTS = """(SELECT * FROM decoded
    WHERE ride_id IS NOT NULL AND event_time IS NOT NULL AND is_start IS NOT NULL)"""

TRIP_PAIRING = (
    f"{SHARED_CTES} SELECT ride_id, start_time, end_time, travel_distance FROM trips"
)

TRIP_SPEED = f"{SHARED_CTES} SELECT ride_id, avg_speed FROM trips"

RIDE_SPEED_BACKFILL = f"""{SHARED_CTES}
SELECT ride_id, start_time, start_seq, end_time, end_seq, travel_distance, duration_ms, avg_speed
FROM trips"""

STREAM_TRIP_PAIRING = RIDE_SPEED_BACKFILL

TRIP_LATE_MERGE = f"""{SHARED_CTES},
before AS ({paired_trips_sql("(SELECT * FROM clean WHERE seq NOT IN (SELECT seq FROM late))")})
SELECT ride_id, start_time,
    CASE WHEN b.end_seq IS NULL THEN 'inserted' WHEN t.end_seq IS NULL THEN 'deleted'
        ELSE 'updated' END AS outcome,
    b.end_time AS old_end_time, b.end_seq AS old_end_seq, t.end_time, t.end_seq
FROM before b FULL JOIN trips t USING (ride_id, start_time)
WHERE b.end_seq IS DISTINCT FROM t.end_seq"""

UNPAIRED_RIDE_EVENTS = f"""{SHARED_CTES}
SELECT seq, ride_id, event_time,
    CASE WHEN is_start AND lead(is_start) OVER ride THEN 'superseded_start'
        WHEN is_start AND lead(is_start) OVER ride IS NULL THEN 'open_start'
        WHEN NOT is_start AND lag(is_start) OVER ride IS NULL THEN 'orphan_end'
        WHEN NOT is_start AND NOT lag(is_start) OVER ride THEN 'repeated_end' END AS reason
FROM (SELECT DISTINCT seq, ride_id, event_time, is_start FROM clean)
WINDOW ride AS (PARTITION BY ride_id ORDER BY event_time, is_start DESC, seq)
QUALIFY reason IS NOT NULL"""

IMPLAUSIBLE_TRIPS = f"""{SHARED_CTES}
SELECT ride_id, start_time, end_time, travel_distance, duration_ms,
    CASE WHEN (isfinite(travel_distance) AND travel_distance > 0) IS NOT TRUE THEN 'bad_distance'
        WHEN duration_ms < 60000 THEN 'too_short' WHEN duration_ms > 10800000 THEN 'too_long'
        WHEN avg_speed > 150 THEN 'too_fast' END AS reason
FROM trips WHERE reason IS NOT NULL"""

AVG_RIDE_SPEED = f"""{SHARED_CTES}
SELECT ride_id, start_time, end_time, avg_speed
FROM ({paired_trips_sql(_MESSAGE_EVENTS, "event_time, is_start DESC, seq, msg_partition, msg_offset")})"""

AVG_RIDE_SPEED_BY_ARRIVAL = f"""{SHARED_CTES}
SELECT closer.msg_partition, closer.msg_offset, ride_id, start_time, end_time,
    travel_distance * 3600000 / duration_ms::DOUBLE AS avg_speed
FROM ({paired_trips_sql(_MESSAGE_EVENTS, "msg_time, msg_partition, msg_offset")})"""

CLEANSED_RIDE_SPEEDS = (
    f"{SHARED_CTES} SELECT ride_id, start_time, end_time, avg_speed FROM trips"
)

STREAM_TRIP_TIMEOUTS = f"""{SHARED_CTES},
followed AS (
    SELECT *, event_time + INTERVAL 2 HOUR AS deadline,
        lead(event_time) OVER ride AS next_time, lead(is_start) OVER ride AS next_is_start
    FROM (SELECT DISTINCT seq, ride_id, event_time, is_start FROM clean)
    WINDOW ride AS (PARTITION BY ride_id ORDER BY event_time, is_start DESC, seq))
SELECT seq AS start_seq, ride_id, event_time AS start_time,
    CASE WHEN next_time IS NULL OR next_time > deadline THEN 'expired'
        WHEN next_is_start THEN 'superseded' ELSE 'completed' END AS outcome,
    IF(outcome = 'expired', deadline, next_time) AS closed_time
FROM followed WHERE is_start"""

STREAM_SPEED_WINDOWS = f"""{SHARED_CTES}
SELECT window_start, end_district AS district, count(*) AS trips, avg(avg_speed) AS mean_speed
FROM ({sliding_windows_sql("plausible", "end_time")}) GROUP BY ALL"""

ORIGIN_DESTINATION_FLOWS = f"""{SHARED_CTES}
SELECT start_district AS from_district, end_district AS to_district, count(*) AS trips,
    list_sort(list(duration_ms))[(count(*) + 1) // 2] AS median_ms,
    list_sort(list(duration_ms))[(9 * count(*) + 9) // 10] AS p90_ms,
    avg(avg_speed) AS mean_speed
FROM plausible GROUP BY 1, 2"""

ROUTE_SPEED_MAP = f"""{SHARED_CTES},
passes AS (
    SELECT cell_id, hour(start_time)::INT AS hour_of_day, avg_speed
    FROM ({route_tiles_sql("plausible")})),
all_day AS (SELECT cell_id, avg(avg_speed) AS usual FROM passes GROUP BY 1)
SELECT cell_id, hour_of_day, count(*) AS trips, avg(avg_speed) AS mean_speed,
    avg(avg_speed) / any_value(usual) AS relative_speed
FROM passes JOIN all_day USING (cell_id) GROUP BY 1, 2"""

RIDES_IN_PROGRESS = f"""{SHARED_CTES},
moves AS (
    SELECT start_time AS moment, 1 AS started, 0 AS ended FROM trips
    UNION ALL SELECT end_time, 0, 1 FROM trips),
levels AS (
    SELECT *, sum(started - ended) OVER (ORDER BY moment)::BIGINT AS level
    FROM (FROM moves UNION ALL SELECT time_bucket(INTERVAL 5 MINUTE, moment), 0, 0 FROM moves))
SELECT time_bucket(INTERVAL 5 MINUTE, moment) AS slot_start, sum(started)::BIGINT AS started,
    sum(ended)::BIGINT AS ended, arg_max(level, moment) AS under_way, max(level) AS peak
FROM levels GROUP BY 1"""

CELL_PEAK_LOAD = f"""{SHARED_CTES},
moves AS (
    SELECT cell_id, unnest([start_time, end_time]) AS moment, unnest([1, -1]) AS change
    FROM ({route_tiles_sql("trips")}) WHERE start_time < end_time),
levels AS (
    SELECT *, sum(change) OVER (PARTITION BY cell_id ORDER BY moment)::BIGINT AS level FROM moves)
SELECT cell_id, count(*) // 2 AS trips, max(level) AS peak,
    first(moment ORDER BY level DESC, moment) AS peak_time
FROM levels GROUP BY 1"""

SHAREABLE_RIDES = f"""{SHARED_CTES}
SELECT a.start_seq, a.ride_id, a.start_time, count(*) AS partners,
    first(b.start_seq ORDER BY abs(epoch_us(a.start_time) - epoch_us(b.start_time)), b.start_seq)
        AS nearest_seq
FROM trips a JOIN trips b ON a.start_cell = b.start_cell AND a.end_district = b.end_district
    AND a.start_seq != b.start_seq
    AND b.start_time BETWEEN a.start_time - INTERVAL 5 MINUTE AND a.start_time + INTERVAL 5 MINUTE
GROUP BY 1, 2, 3"""
