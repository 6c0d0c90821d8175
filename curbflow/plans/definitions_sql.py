"""Shared DuckDB common table expressions (CTEs) used by the `_sql` modules.

They favour readability over scalability, using windows over all rows of a key and direct
inequality joins. Timestamps are timezone-naive and in UTC.
"""

_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity"
_TIME_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"
)
_TYPE_PATTERNS = {
    "BIGINT": r"[+-]?\d+",
    "BOOLEAN": "(?i)true|false",
    "DOUBLE": _NUMBER_PATTERN,
    "TIME": _TIME_PATTERN,
}

_JSON_TYPE_CHECKS = {
    "BIGINT": "{kind} IN ('BIGINT', 'UBIGINT')",
    "BOOLEAN": "{kind} = 'BOOLEAN'",
    "DOUBLE": """{kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR {text} IN ('NaN', 'Infinity', '-Infinity')""",
    "TIME": "{kind} = 'VARCHAR'",
}

_RIDE_FIELDS = {
    "ride_id": "BIGINT",
    "event_time": "TIME",
    "is_start": "BOOLEAN",
    "start_lon": "DOUBLE",
    "start_lat": "DOUBLE",
    "end_lon": "DOUBLE",
    "end_lat": "DOUBLE",
    "travel_distance": "DOUBLE",
    "seq": "BIGINT",
}
_ACCIDENT_FIELDS = {
    "accident_id": "BIGINT",
    "event_time": "TIME",
    "is_cleared": "BOOLEAN",
    "lon": "DOUBLE",
    "lat": "DOUBLE",
    "seq": "BIGINT",
}

RIDE_COLUMNS = ", ".join(_RIDE_FIELDS)


def _try_cast_sql(text_expr: str, data_type: str) -> str:
    validated_expr = f"CASE WHEN regexp_full_match({text_expr}, '{_TYPE_PATTERNS[data_type]}') THEN {text_expr} END"
    if data_type == "TIME":
        return f"make_timestamp(epoch_us(TRY_CAST({validated_expr} AS TIMESTAMPTZ)))"
    return f"TRY_CAST({validated_expr} AS {data_type})"


def _fields_if_ok_sql(fields: dict[str, str]) -> str:
    return ", ".join(
        f"CASE WHEN status = 'ok' THEN {name} END AS {name}" for name in fields
    )


def _parsed_lines_sql(table: str, fields: dict[str, str]) -> str:
    indexed_fields = list(enumerate(fields, start=1))
    cast_exprs = ", ".join(
        f"{_try_cast_sql(f'f[{n}]', fields[name])} AS {name}"
        for n, name in indexed_fields
    )
    field_checks = " AND ".join(
        f"(f[{n}] = '' OR {name} IS NOT NULL)" for n, name in indexed_fields
    )
    return f"""
    SELECT file_id, line_no, status, {_fields_if_ok_sql(fields)} FROM (
        SELECT *, CASE WHEN f = [''] THEN 'blank' WHEN f[1] = '{indexed_fields[0][1]}' THEN 'header'
            WHEN len(f) = {len(fields)} AND seq IS NOT NULL AND {field_checks} THEN 'ok'
            ELSE 'malformed' END AS status
        FROM (SELECT *, {cast_exprs} FROM (
            SELECT *, [trim(x, ' ' || chr(9) || chr(13)) FOR x IN string_split(line_text, ',')] AS f
            FROM {table})))"""


def _decoded_messages_sql() -> str:
    cast_exprs, field_checks = [], []
    for name, data_type in _RIDE_FIELDS.items():
        text_expr = f"json_extract_string(j, '$.{name}')"
        json_type_expr = f"json_type(j, '$.{name}')"
        cast_exprs.append(f"{_try_cast_sql(text_expr, data_type)} AS {name}")
        type_check = _JSON_TYPE_CHECKS[data_type].format(
            kind=json_type_expr, text=text_expr
        )
        field_checks.append(
            f"({text_expr} IS NULL OR {name} IS NOT NULL AND ({type_check}))"
        )
    return f"""
    SELECT msg_partition, msg_offset, make_timestamp(epoch_us(msg_time)) AS msg_time, msg_key,
        status, {_fields_if_ok_sql(_RIDE_FIELDS)}
    FROM (
        SELECT *, CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN seq IS NOT NULL AND {" AND ".join(field_checks)} THEN 'ok' ELSE 'malformed' END AS status
        FROM (SELECT *, {", ".join(cast_exprs)} FROM (
            SELECT *, TRY_CAST(try(decode(msg_value)) AS JSON) AS j FROM ride_messages)))"""


def route_tiles_sql(source: str, tile_size: str = "1250") -> str:
    """Build SQL to explode `source` into one row per tile (`col`, `lane`) from (sx, sy) to (ex, ey)."""
    return f"""
    SELECT *, (lane * 440 + col)::INT AS cell_id FROM (
        SELECT *, unnest(generate_series(least(a, b), greatest(a, b))) AS lane FROM (
            SELECT *,
                CASE WHEN dx = 0 THEN y0 // w
                    ELSE (y0 * dx + (greatest(x0, col * w) - x0) * dy) // (w * dx) END AS a,
                CASE WHEN col = (x0 + dx) // w THEN (y0 + dy) // w
                    ELSE (y0 * dx + ((col + 1) * w - x0) * dy - (dy > 0)::INT) // (w * dx) END AS b
            FROM (
                SELECT *, unnest(generate_series(x0 // w, (x0 + dx) // w)) AS col FROM (
                    SELECT *, {tile_size} AS w, least(sx, ex) AS x0, IF(sx <= ex, sy, ey) AS y0,
                        abs(ex - sx) AS dx, IF(sx <= ex, ey - sy, sy - ey) AS dy
                    FROM {source}))))"""


def located_rides_sql(source: str) -> str:
    """Build SQL to add grid coordinates, cells and districts to ride events (null outside the city)."""
    axes = [("lon", "x", "+ 74250000", 550000), ("lat", "y", "- 40500000", 450000)]
    coord_exprs = ", ".join(
        f"CASE WHEN floor({endpoint}_{coord} * 1e6 + 0.5) {offset} BETWEEN 0 AND {extent - 1} "
        f"THEN TRY_CAST(floor({endpoint}_{coord} * 1e6 + 0.5) AS BIGINT) {offset} END AS {endpoint[0]}{axis}"
        for endpoint in ("start", "end")
        for coord, axis, offset, extent in axes
    )
    return f"""
    SELECT *, sx + sy + ex + ey IS NOT NULL AS inside,
        ride_id IS NOT NULL AND event_time IS NOT NULL AND is_start IS NOT NULL AS complete,
        (sy // 1250 * 440 + sx // 1250)::INT AS start_cell,
        (ey // 1250 * 440 + ex // 1250)::INT AS end_cell,
        (sy // 10000 * 55 + sx // 10000)::INT AS start_district,
        (ey // 10000 * 55 + ex // 10000)::INT AS end_district
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time), {coord_exprs}
        FROM {source})"""


def paired_trips_sql(source: str, order: str = "event_time, is_start DESC, seq") -> str:
    """Build SQL to pair each START in `source` with an immediately following END, as `closer`."""
    return f"""
    SELECT * EXCLUDE (travel_distance), event_time AS start_time, seq AS start_seq,
        closer.event_time AS end_time, closer.seq AS end_seq, closer.travel_distance,
        epoch_ms(date_trunc('millisecond', closer.event_time))
            - epoch_ms(date_trunc('millisecond', event_time)) AS duration_ms,
        closer.travel_distance * 3600000 / nullif(duration_ms, 0) AS avg_speed
    FROM (SELECT e.*, lead(e) OVER (PARTITION BY ride_id ORDER BY {order}) AS closer
        FROM {source} e)
    WHERE is_start AND NOT closer.is_start"""


def sliding_windows_sql(source: str, time_col: str = "event_time") -> str:
    """Build SQL to explode `source` into one row per sliding window containing `time_col`."""
    return f"""
    SELECT *, time_bucket(INTERVAL 5 MINUTE, {time_col}) - to_minutes(back) AS window_start,
        window_start + INTERVAL 15 MINUTE AS window_end
    FROM (SELECT *, unnest([0, 5, 10]) AS back FROM {source})"""


def _active_periods_sql(source: str, entity_col: str, start_condition: str) -> str:
    window_spec = f"PARTITION BY cell_id, {entity_col} ORDER BY event_time, {start_condition} DESC, seq"
    return f"""
    SELECT *, lead(event_time) OVER ({window_spec}) AS closed_time, lead(seq) OVER ({window_spec}) AS closed_seq
    FROM (SELECT * FROM {source} QUALIFY lag({start_condition}, 1, false) OVER ({window_spec}) != ({start_condition}))
    QUALIFY {start_condition}"""


def alerts_sql(ride_periods: str, accident_periods: str) -> str:
    """Build SQL for ride-start and accident-onset alerts from the given active periods."""
    columns = ", ".join(f"r.{name}" for name in _RIDE_FIELDS)
    return f"""
    SELECT r.cell_id, {columns}, r.event_time AS alert_time, 'ride_start' AS cause
    FROM crossings r
    WHERE is_start AND EXISTS (SELECT 1 FROM {accident_periods} a WHERE a.cell_id = r.cell_id
        AND r.event_time BETWEEN a.event_time AND coalesce(a.closed_time, 'infinity'))
    UNION ALL
    SELECT r.cell_id, {columns}, a.event_time, 'accident_onset'
    FROM {ride_periods} r JOIN clean_accidents a ON a.cell_id = r.cell_id AND NOT a.is_cleared
        AND a.event_time > r.event_time AND a.event_time <= coalesce(r.closed_time, 'infinity')"""


def build_shared_ctes(
    rides_source: str = "rides", accidents_source: str = "accidents"
) -> str:
    """Build the WITH clause that defines all shared CTEs over the given event sources."""
    return f"""WITH RECURSIVE
parsed_ride_lines AS ({_parsed_lines_sql("ride_lines", _RIDE_FIELDS)}),
parsed_accident_lines AS ({_parsed_lines_sql("accident_lines", _ACCIDENT_FIELDS)}),
file_rides AS (SELECT * FROM parsed_ride_lines WHERE status = 'ok'),
file_accidents AS (SELECT * FROM parsed_accident_lines WHERE status = 'ok'),
decoded AS ({_decoded_messages_sql()}),
located AS ({located_rides_sql(rides_source)}),
clean AS (SELECT * FROM located WHERE inside AND complete),
placed AS (SELECT *, IF(is_start, start_cell, end_cell) AS cell_id FROM clean),
late AS (
    SELECT *, max(event_time) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS newest_time
    FROM (SELECT DISTINCT seq, ride_id, is_start, event_time FROM located)
    QUALIFY event_time < newest_time - INTERVAL 10 MINUTE),
trips AS ({paired_trips_sql("clean")}),
plausible AS (
    SELECT * FROM trips
    WHERE duration_ms BETWEEN 60000 AND 10800000 AND avg_speed > 0 AND avg_speed <= 150),
counts AS (
    SELECT window_start, window_end, is_start, cell_id, count(*) AS ride_count
    FROM ({sliding_windows_sql("placed")}) GROUP BY ALL),
crossings AS (SELECT cell_id, {RIDE_COLUMNS} FROM ({route_tiles_sql("clean")})),
located_accidents AS (
    SELECT *, CASE WHEN x >= 0 AND x < 550000 AND y >= 0 AND y < 450000
        THEN TRY_CAST(floor(y / 1250) * 440 + floor(x / 1250) AS INT) END AS cell_id
    FROM (SELECT accident_id, make_timestamp(epoch_us(event_time)) AS event_time, is_cleared,
            lon, lat, seq,
            floor(lon * 1e6 + 0.5) + 74250000 AS x, floor(lat * 1e6 + 0.5) - 40500000 AS y
        FROM {accidents_source})),
clean_accidents AS (
    SELECT * FROM located_accidents WHERE cell_id IS NOT NULL AND accident_id IS NOT NULL
        AND event_time IS NOT NULL AND is_cleared IS NOT NULL),
ride_periods AS ({_active_periods_sql("crossings", "ride_id", "is_start")}),
accident_periods AS ({_active_periods_sql("clean_accidents", "accident_id", "NOT is_cleared")}),
alerts AS ({alerts_sql("ride_periods", "accident_periods")})
"""


SHARED_CTES = build_shared_ctes()
FILE_SHARED_CTES = build_shared_ctes("file_rides", "file_accidents")
