"""DuckDB SQL reference implementations of the queries in `places`."""

from curbflow.plans.definitions_sql import (
    SHARED_CTES,
    FILE_SHARED_CTES,
    route_tiles_sql,
    sliding_windows_sql,
)

_LON = "-74.25 + (cell_id % 440 + 0.5::DOUBLE) * 0.00125"
_LAT = "40.5 + (cell_id // 440 + 0.5::DOUBLE) * 0.00125"
_PLACES = f"""
SELECT window_start, window_end, is_start, cell_id, {_LON} AS lon, {_LAT} AS lat, ride_count
FROM counts"""

RIDE_EVENT_CELLS = f"""{SHARED_CTES}
SELECT ride_id, event_time, is_start, seq,
    CASE is_start WHEN true THEN start_cell WHEN false THEN end_cell END AS cell_id,
    {_LON} AS center_lon, {_LAT} AS center_lat
FROM located"""

CELL_CENTERS = f"""{SHARED_CTES}
SELECT cell_id, count(*) AS events, {_LON} AS lon, {_LAT} AS lat FROM placed GROUP BY cell_id"""

ROUTE_CELLS = f"""{SHARED_CTES}
SELECT ride_id, event_time, is_start, seq, cell_id
FROM ({route_tiles_sql("(SELECT * FROM located WHERE inside)")})"""

CELL_WINDOW_COUNTS = f"{SHARED_CTES} SELECT * FROM counts"

STREAM_SLIDING_WINDOW = CELL_WINDOW_COUNTS

STREAM_CELL_COUNTS_UPSERT = CELL_WINDOW_COUNTS

POPULAR_PLACES = f"{SHARED_CTES} {_PLACES} WHERE ride_count > 3"

POPULARITY_THRESHOLD = POPULAR_PLACES

POPULAR_PLACES_BACKFILL = f"{FILE_SHARED_CTES} {_PLACES} WHERE ride_count > 1"

POPULAR_PLACES_LATE_MERGE = f"""{SHARED_CTES}
SELECT window_start, is_start, cell_id, count(*) AS ride_count,
    count(*) FILTER (seq NOT IN (SELECT seq FROM late)) AS on_time_count,
    CASE WHEN on_time_count <= 3 THEN 'inserted' WHEN on_time_count != ride_count THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM ({sliding_windows_sql("placed")}) GROUP BY 1, 2, 3 HAVING ride_count > 3"""

STREAM_RIDE_STATUS = f"""{SHARED_CTES}
SELECT ride_id, IF(is_start, 'ongoing', 'ended') AS status,
    min(event_time) OVER (PARTITION BY ride_id) AS first_time,
    event_time AS last_time, seq AS last_seq, cell_id
FROM placed
QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY event_time DESC, is_start, seq DESC) = 1"""

POPULARITY_THRESHOLD_CURVE = f"""{SHARED_CTES},
steps AS (SELECT is_start, ride_count AS threshold, count(*) AS groups_at FROM counts GROUP BY ALL)
SELECT s.*, count(c.cell_id) AS groups_above, count(DISTINCT c.cell_id) AS cells_above
FROM steps s LEFT JOIN counts c ON c.is_start = s.is_start AND c.ride_count > s.threshold
GROUP BY ALL"""

TOP_PLACES_PER_WINDOW = f"""{SHARED_CTES}
SELECT window_start, is_start,
    (row_number() OVER (PARTITION BY window_start, is_start ORDER BY ride_count DESC, cell_id))::INT
        AS place_rank,
    cell_id, ride_count
FROM counts QUALIFY place_rank <= 10"""

POPULAR_EPISODES = f"""{SHARED_CTES},
popular AS (
    SELECT *, lag(window_start) OVER (PARTITION BY cell_id, is_start ORDER BY window_start)
        IS DISTINCT FROM window_start - INTERVAL 5 MINUTE AS begins
    FROM counts WHERE ride_count > 3),
episodes AS (
    SELECT cell_id, is_start, min(window_start) AS episode_start, max(window_end) AS episode_end,
        count(*) AS windows, max(ride_count) AS peak_count,
        first(window_start ORDER BY ride_count DESC, window_start) AS peak_start
    FROM (SELECT *,
            sum(begins::INT) OVER (PARTITION BY cell_id, is_start ORDER BY window_start) AS n
        FROM popular)
    GROUP BY cell_id, is_start, n)
SELECT e.*, count(*) AS events
FROM episodes e JOIN placed p ON p.cell_id = e.cell_id AND p.is_start = e.is_start
    AND p.event_time >= e.episode_start AND p.event_time < e.episode_end
GROUP BY ALL"""

DEMAND_SURGES = f"""{SHARED_CTES},
slots AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, event_time) AS slot_start, is_start, cell_id,
        count(*) AS ride_count
    FROM placed GROUP BY ALL),
compared AS (
    SELECT *, (SELECT count(DISTINCT event_time::DATE) - 1 FROM placed) AS other_days,
        sum(ride_count) OVER (PARTITION BY is_start, cell_id, slot_start::TIME) - ride_count AS rest
    FROM slots)
SELECT slot_start, is_start, cell_id, ride_count, rest::DOUBLE / other_days AS baseline
FROM compared WHERE ride_count > 3 AND ride_count * other_days > 3 * rest"""

CELL_NET_FLOW = f"""{SHARED_CTES}
SELECT *, arrivals - departures AS net_flow,
    (sum(arrivals - departures) OVER (PARTITION BY cell_id ORDER BY hour_start))::BIGINT AS balance
FROM (SELECT cell_id, date_trunc('hour', event_time) AS hour_start,
        count(*) FILTER (is_start) AS departures, count(*) FILTER (NOT is_start) AS arrivals
    FROM placed GROUP BY ALL)"""

PLACE_HEATMAP_LEVELS = f"""{SHARED_CTES},
zoomed AS (
    SELECT *, 1250 << zoom AS size
    FROM (SELECT is_start, sx, sy, ex, ey, unnest(range(7)) AS zoom FROM clean)),
marks AS (
    SELECT zoom, IF(is_start, sx, ex) // size AS x, IF(is_start, sy, ey) // size AS y,
        IF(is_start, 'departure', 'arrival') AS mark
    FROM zoomed
    UNION ALL
    SELECT zoom, col, lane, 'crossing' FROM ({route_tiles_sql("zoomed", "size")}) WHERE is_start)
SELECT zoom::INT AS zoom, x::INT AS tile_x, y::INT AS tile_y,
    count(*) FILTER (mark = 'departure') AS departures,
    count(*) FILTER (mark = 'arrival') AS arrivals,
    count(*) FILTER (mark = 'crossing') AS crossings
FROM marks GROUP BY ALL"""

NEXT_PICKUP_WAIT = f"""{SHARED_CTES},
pickups AS (SELECT cell_id, event_time, min(seq) AS seq FROM placed WHERE is_start GROUP BY ALL)
SELECT d.*, p.seq AS next_seq, epoch_us(p.event_time) - epoch_us(d.event_time) AS wait_us
FROM (SELECT DISTINCT seq, ride_id, event_time, cell_id FROM placed WHERE NOT is_start) d
ASOF LEFT JOIN pickups p ON p.cell_id = d.cell_id AND d.event_time < p.event_time"""
