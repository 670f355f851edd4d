"""DuckDB statements that state independently what each job returns.

They run over the same Parquet tables registered as views under their
table names, and serve as tests: window arithmetic is done on epoch
integers, text is built with plain string functions, and rounding uses
``printf('%.2f')``, which rounds the exact binary value.
"""

from __future__ import annotations

# Grid box of the map, as text so DuckDB parses each straight to a double.
_MIN_X, _MAX_X, _MIN_Y, _MAX_Y = "'-74.273621'::DOUBLE", "'25447.74'::DOUBLE", "'-1.68'::DOUBLE", "'36412.67'::DOUBLE"
_NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_CALENDAR_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_MEANS = ("CO", "CO2", "HC", "NOx", "PMx")
_BLANKS = "chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"


def _num(e: str) -> str:
    return f"(CASE WHEN regexp_full_match({e}, '{_NUMBER_RE}') THEN TRY_CAST({e} AS DOUBLE) END)"


def _time(e: str) -> str:
    return (f"(CASE WHEN regexp_full_match({e}, '{_CALENDAR_RE}') "
            f"THEN try_strptime({e} || ' +0000', '%Y-%m-%d %H:%M:%S %z') END)")


def _zone(x: str, y: str, n: int | str) -> str:
    xi = f"TRY_CAST(trunc(({x} - {_MIN_X}) / (({_MAX_X} - {_MIN_X}) / {n})) AS BIGINT)"
    yi = f"TRY_CAST(trunc(({y} - {_MIN_Y}) / (({_MAX_Y} - {_MIN_Y}) / {n})) AS BIGINT)"
    return f"TRY_CAST({yi} * {n} + {xi} AS INTEGER)"


def _text_ts(e: str) -> str:
    return f"strftime(timezone('UTC', {e}), '%Y-%m-%d %H:%M:%S')"


def _jvm_num(e: str) -> str:
    """A double in the JVM's text form: plain between 1e-3 and 1e7, else d.dddE<exp>."""
    exp = f"CAST(floor(log10(abs({e}))) AS INTEGER)"
    return (f"(CASE WHEN {e} IS NULL THEN '' WHEN {e} = 0 THEN '0.0' "
            f"WHEN abs({e}) >= 1e-3 AND abs({e}) < 1e7 THEN CAST({e} AS VARCHAR) "
            f"ELSE CAST(round({e} / pow(10, {exp}), 14) AS VARCHAR) || 'E' || CAST({exp} AS VARCHAR) END)")


def _round2(e: str) -> str:
    return f"CAST(printf('%.2f', {e}) AS DOUBLE)"


_EMS = f"""
ems_lines AS (SELECT DISTINCT msg_partition, msg_offset, msg_ts, decode(msg_value) AS line FROM ems_messages),
ems_split AS (SELECT *, string_split(line, ';') AS f FROM ems_lines),
ems_parsed AS (
  SELECT msg_partition, msg_offset, msg_ts, line, f, {_time('f[1]')} AS event_time,
         {_num('f[2]')} AS CO, {_num('f[3]')} AS CO2, {_num('f[4]')} AS HC, {_num('f[5]')} AS NOx,
         {_num('f[6]')} AS PMx, {_num('f[19]')} AS x, {_num('f[20]')} AS y, CAST(len(f) AS INTEGER) AS n_fields
  FROM ems_split),
ems_events AS (
  SELECT *, {_zone('x', 'y', 4)} AS zone, CAST(epoch_us(event_time) // 1000000 AS BIGINT) AS t
  FROM ems_parsed WHERE event_time IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL),
ems_complete AS (
  SELECT *, {_zone('x', 'y', 4)} AS zone, epoch_us(msg_ts) AS us
  FROM ems_parsed WHERE n_fields >= 20 AND CO IS NOT NULL AND CO2 IS NOT NULL AND HC IS NOT NULL
    AND NOx IS NOT NULL AND PMx IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL)"""


def _fcd(lane_field: int) -> str:
    return f"""
fcd_lines AS (SELECT DISTINCT msg_partition, msg_offset, msg_ts, decode(msg_value) AS line FROM fcd_messages),
fcd_split AS (SELECT *, string_split(line, ';') AS f FROM fcd_lines),
fcd_parsed AS (
  SELECT msg_partition, msg_offset, msg_ts, line, f, {_time('f[1]')} AS event_time,
         f[{lane_field + 1}] AS raw_lane, split_part(f[{lane_field + 1}], '#', 1) AS lane,
         {_num('f[9]')} AS x, {_num('f[10]')} AS y, CAST(len(f) AS INTEGER) AS n_fields
  FROM fcd_split),
fcd_events AS (
  SELECT *, {_zone('x', 'y', 4)} AS zone, CAST(epoch_us(event_time) // 1000000 AS BIGINT) AS t
  FROM fcd_parsed WHERE event_time IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL),
fcd_complete AS (
  SELECT *, {_zone('x', 'y', 4)} AS zone, epoch_us(msg_ts) AS us
  FROM fcd_parsed WHERE n_fields >= 10 AND x IS NOT NULL AND y IS NOT NULL)"""


_FCD = _fcd(3)
_AVGS = ", ".join(f"avg({m}) AS avg_{m}" for m in _MEANS)
_AVGS_ROUNDED = ", ".join(f"{_round2(f'avg({m})')} AS avg_{m}" for m in _MEANS)


def _sliding_seconds(src: str) -> str:
    return f"(SELECT {src}.*, {src}.t - k AS s FROM {src}, range(0, 5) AS r(k))"


def _tumbling_seconds(src: str, size: int = 5) -> str:
    return f"(SELECT *, t - t % {size} AS s FROM {src})"


def _gap_seconds(src: str) -> str:
    return f"(SELECT *, t - t % 5 AS s FROM {src} WHERE t % 5 < 2)"


def _ts_bounds(size: int = 5) -> str:
    return f"to_timestamp(s) AS window_start, to_timestamp(s + {size}) AS window_end"


def _ms_bounds(size_ms: int = 5000) -> str:
    return f"s_us // 1000 AS window_start, s_us // 1000 + {size_ms} AS window_end"


EMISSIONS_RUNNING_MEANS_SQL = f"""WITH {_EMS}
SELECT zone, {_ts_bounds()}, {_AVGS} FROM {_sliding_seconds('ems_events')} w GROUP BY zone, s"""

ZONE_EMISSION_MEANS_TUMBLING_SQL = f"""WITH {_EMS}
SELECT zone, {_ts_bounds()}, {_AVGS} FROM {_tumbling_seconds('ems_events')} w GROUP BY zone, s"""

ZONE_EMISSION_MEANS_ROUNDED_SQL = f"""WITH {_EMS}
SELECT zone, {_ts_bounds()}, {_AVGS_ROUNDED} FROM {_tumbling_seconds('ems_events')} w GROUP BY zone, s"""

GAP_WINDOW_EMISSION_MEANS_SQL = f"""WITH {_EMS}
SELECT zone, {_ts_bounds(2)}, {_AVGS} FROM {_gap_seconds('ems_events')} w GROUP BY zone, s"""

EMISSION_GRID_SWEEP_SQL = f"""WITH {_EMS},
sweep AS (SELECT e.*, g.grid_n, {_zone('x', 'y', 'g.grid_n')} AS gzone
          FROM ems_events e, (VALUES (2), (4), (8), (16)) AS g(grid_n))
SELECT CAST(grid_n AS INTEGER) AS grid_n, gzone AS zone, {_ts_bounds()}, {_AVGS}
FROM (SELECT *, t - t % 5 AS s FROM sweep WHERE gzone IS NOT NULL) w GROUP BY grid_n, gzone, s"""

EMISSIONS_FINAL_MEANS_SQL = f"""WITH {_EMS}
SELECT zone, {_ms_bounds()}, {_AVGS_ROUNDED}
FROM (SELECT *, us - us % 5000000 AS s_us FROM ems_complete) w GROUP BY zone, s_us"""

ARRIVAL_SLIDING_EMISSION_MEANS_SQL = f"""WITH {_EMS}
SELECT zone, {_ms_bounds()}, {_AVGS_ROUNDED}
FROM (SELECT c.*, (c.us - c.us % 1000000) - k * 1000000 AS s_us FROM ems_complete c, range(0, 5) AS r(k)) w
GROUP BY zone, s_us"""

TRAFFIC_RUNNING_COUNTS_SQL = f"""WITH {_FCD}
SELECT lane, zone, {_ts_bounds()}, count(*) AS count FROM {_sliding_seconds('fcd_events')} w
GROUP BY lane, zone, s ORDER BY count DESC, window_start, zone, lane"""

LANE_ZONE_COUNTS_TUMBLING_SQL = f"""WITH {_FCD}
SELECT lane, zone, {_ts_bounds()}, count(*) AS count FROM {_tumbling_seconds('fcd_events')} w GROUP BY lane, zone, s"""

LANE_ZONE_COUNTS_FIELD1_SQL = f"""WITH {_fcd(1)}
SELECT lane, zone, {_ts_bounds()}, count(*) AS count FROM {_tumbling_seconds('fcd_events')} w GROUP BY lane, zone, s"""

BUSIEST_LANE_WINDOWS_SQL = f"""WITH {_FCD},
counts AS (SELECT lane, zone, {_ts_bounds()}, count(*) AS count FROM {_tumbling_seconds('fcd_events')} w
           GROUP BY lane, zone, s)
SELECT row_number() OVER (ORDER BY count DESC, window_start, zone, lane) AS position,
       lane, zone, window_start, window_end, count FROM counts"""


def _final_counts(lane_field: int, windows: str, size_ms: int = 5000) -> str:
    return f"""WITH {_fcd(lane_field)}
SELECT lane, zone, {_ms_bounds(size_ms)}, count(*) AS count FROM {windows} w GROUP BY lane, zone, s_us"""


TRAFFIC_FINAL_COUNTS_SQL = _final_counts(3, "(SELECT *, us - us % 5000000 AS s_us FROM fcd_complete)")
TRAFFIC_FINAL_COUNTS_FIELD1_SQL = _final_counts(1, "(SELECT *, us - us % 5000000 AS s_us FROM fcd_complete)")
ARRIVAL_SLIDING_LANE_COUNTS_SQL = _final_counts(
    3, "(SELECT c.*, (c.us - c.us % 1000000) - k * 1000000 AS s_us FROM fcd_complete c, range(0, 5) AS r(k))"
)
ARRIVAL_GAP_WINDOW_COUNTS_SQL = _final_counts(
    3, "(SELECT *, us - us % 5000000 AS s_us FROM fcd_complete WHERE us % 5000000 < 2000000)", 2000
)

WINDOW_BOUNDS_TEXT_SQL = f"""SELECT lane, zone, {_text_ts('window_start')} AS window_start,
  {_text_ts('window_end')} AS window_end, count FROM ({LANE_ZONE_COUNTS_TUMBLING_SQL}) q"""

WINDOW_BOUNDS_MS_SQL = f"""SELECT zone, epoch_ms(window_start) AS window_start, epoch_ms(window_end) AS window_end,
  {', '.join(f'avg_{m}' for m in _MEANS)} FROM ({ZONE_EMISSION_MEANS_TUMBLING_SQL}) q"""

_EMS_VALUES = " || ';' || ".join(_jvm_num(f"avg_{m}") for m in _MEANS)
EMISSION_RESULT_TEXT_SQL = f"""SELECT zone, window_start,
  CAST(zone AS VARCHAR) || ';' || {_text_ts('window_start')} || ';' || {_text_ts('window_end')} || ';' || {_EMS_VALUES}
  AS value FROM ({ZONE_EMISSION_MEANS_TUMBLING_SQL}) q"""

COUNT_RESULT_TEXT_SQL = f"""SELECT lane, zone, window_start,
  CAST(zone AS VARCHAR) || ';' || {_text_ts('window_start')} || ';' || {_text_ts('window_end')} || ';'
  || lane || ';' || CAST(count AS VARCHAR) || ';' AS value FROM ({LANE_ZONE_COUNTS_TUMBLING_SQL}) q"""

_EMS_LABELLED = " || ', ' || ".join(f"'Avg {m}: ' || {_jvm_num(f'avg_{m}')}" for m in _MEANS)
EMISSION_CONSOLE_TEXT_SQL = f"""SELECT zone, window_start,
  'Zone: ' || CAST(zone AS VARCHAR) || ', Window Start: ' || {_text_ts('window_start')}
  || ', Window End: ' || {_text_ts('window_end')} || ', ' || {_EMS_LABELLED}
  AS line FROM ({ZONE_EMISSION_MEANS_TUMBLING_SQL}) q"""

COUNT_CONSOLE_TEXT_SQL = f"""SELECT lane, zone, window_start,
  'Zone: ' || CAST(zone AS VARCHAR) || ', Window Start: ' || {_text_ts('window_start')}
  || ', Window End: ' || {_text_ts('window_end')} || ', Lane: ' || lane || ', Count: ' || CAST(count AS VARCHAR)
  AS line FROM ({LANE_ZONE_COUNTS_TUMBLING_SQL}) q"""

_FRAMED_MEANS = " || ';' || chr(9) || ".join(f"'{m}: ' || CAST(avg_{m} AS VARCHAR)" for m in _MEANS)
EMISSION_FRAMED_TEXT_SQL = f"""SELECT zone, window_start,
  '|Zone: ' || CAST(zone AS VARCHAR) || ';' || chr(9) || 'WindowStart: ' || CAST(window_start AS VARCHAR)
  || ';' || chr(9) || 'WindowEnd: ' || CAST(window_end AS VARCHAR) || ';' || chr(9) || {_FRAMED_MEANS} || '|'
  AS line FROM ({EMISSIONS_FINAL_MEANS_SQL}) q"""

COUNT_FRAMED_TEXT_SQL = f"""SELECT lane, zone, window_start,
  '|Zone: ' || CAST(zone AS VARCHAR) || ';' || chr(9) || 'WindowStart:' || CAST(window_start AS VARCHAR)
  || ';' || chr(9) || 'WindowEnd: ' || CAST(window_end AS VARCHAR) || ';' || chr(9) || 'Lane: ' || lane
  || ';' || chr(9) || 'Count: ' || CAST(count AS VARCHAR) || '|' AS line FROM ({TRAFFIC_FINAL_COUNTS_SQL}) q"""

MESSAGE_LINES_SQL = """
SELECT DISTINCT 'ems' AS feed, msg_partition, msg_offset, msg_ts AS arrival_ts, decode(msg_value) AS line FROM ems_messages
UNION ALL
SELECT DISTINCT 'fcd' AS feed, msg_partition, msg_offset, msg_ts AS arrival_ts, decode(msg_value) AS line FROM fcd_messages"""

PARSED_EMISSION_MESSAGES_SQL = f"""WITH {_EMS}
SELECT msg_partition, msg_offset, event_time, CO, CO2, HC, NOx, PMx, x, y, n_fields FROM ems_parsed"""

PARSED_POSITION_MESSAGES_SQL = f"""WITH {_FCD}
SELECT msg_partition, msg_offset, event_time, raw_lane, lane, x, y, n_fields FROM fcd_parsed"""

EMISSION_ZONES_SQL = f"""WITH {_EMS}
SELECT msg_partition, msg_offset, x, y, {_zone('x', 'y', 4)} AS zone FROM ems_parsed
WHERE x IS NOT NULL AND y IS NOT NULL"""

POSITION_ZONES_8X8_SQL = f"""WITH {_FCD}
SELECT msg_partition, msg_offset, lane, x, y, {_zone('x', 'y', 8)} AS zone FROM fcd_parsed
WHERE x IS NOT NULL AND y IS NOT NULL"""

LANE_NORMALIZATION_SQL = f"""WITH {_FCD}
SELECT raw_lane, split_part(raw_lane, '#', 1) AS lane, count(*) AS n_records FROM fcd_parsed
WHERE raw_lane IS NOT NULL GROUP BY raw_lane"""

EMISSION_MESSAGE_AUDIT_SQL = f"""WITH {_EMS},
flagged AS (SELECT msg_partition, msg_offset, line, CASE
    WHEN n_fields < 20 THEN 'short'
    WHEN event_time IS NULL THEN 'bad_time'
    WHEN array_to_string(f[2:20], '') = '' THEN 'empty_step'
    WHEN x IS NULL OR y IS NULL THEN 'no_position'
    WHEN CO IS NULL OR CO2 IS NULL OR HC IS NULL OR NOx IS NULL OR PMx IS NULL THEN 'bad_number' END AS reason
  FROM ems_parsed)
SELECT msg_partition, msg_offset, reason, line FROM flagged WHERE reason IS NOT NULL"""

POSITION_MESSAGE_AUDIT_SQL = f"""WITH {_FCD},
flagged AS (SELECT msg_partition, msg_offset, line, CASE
    WHEN n_fields < 10 THEN 'short'
    WHEN event_time IS NULL THEN 'bad_time'
    WHEN f[2] = '' THEN 'empty_step'
    WHEN x IS NULL OR y IS NULL THEN 'no_position' END AS reason
  FROM fcd_parsed)
SELECT msg_partition, msg_offset, reason, line FROM flagged WHERE reason IS NOT NULL"""

_BODY = """
ems_body AS (SELECT DISTINCT trace_id, line_no, line FROM ems_trace_lines WHERE line_no > 0),
fcd_body AS (SELECT DISTINCT trace_id, line_no, line FROM fcd_trace_lines WHERE line_no > 0)"""

TRACE_BODY_LINES_SQL = f"""WITH {_BODY}
SELECT 'ems' AS feed, trace_id, line_no, line FROM ems_body
UNION ALL SELECT 'fcd' AS feed, trace_id, line_no, line FROM fcd_body"""

NONEMPTY_POSITION_LINES_SQL = f"""WITH {_BODY}
SELECT trace_id, line_no, line FROM fcd_body WHERE string_split(line, ';')[2] <> ''"""


def _audit(feed: str, width: int, empty: str, numeric: list[int]) -> str:
    bad = " OR ".join(f"{_num(f'f[{i + 1}]')} IS NULL" for i in numeric)
    return f"""SELECT '{feed}' AS feed, trace_id, line_no, CASE
    WHEN len(f) < {width} THEN 'short'
    WHEN {_num('f[1]')} IS NULL THEN 'bad_time'
    WHEN {empty} THEN 'empty_step'
    WHEN {bad} THEN 'bad_number' END AS reason
  FROM (SELECT *, string_split(trim(line, {_BLANKS}), ';') AS f FROM {feed}_body) s"""


TRACE_LINE_AUDIT_SQL = f"""WITH {_BODY},
checked AS ({_audit('ems', 20, "array_to_string(f[2:20], '') = ''", [1, 2, 3, 4, 5, 18, 19])}
  UNION ALL {_audit('fcd', 10, "f[2] = ''", [8, 9])})
SELECT feed, trace_id, line_no, reason FROM checked WHERE reason IS NOT NULL"""


def _ingest(feed: str, time_format: str | None = None) -> str:
    body = f"{feed}_body" if feed == "ems" else "(SELECT * FROM fcd_body WHERE string_split(line, ';')[2] <> '')"
    fmt = "" if time_format is None else f" AND r.time_format = '{time_format}'"
    return f"""WITH {_BODY},
timed AS (SELECT *, CASE WHEN strpos(line, ';') > 0 THEN {_num("split_part(line, ';', 1)")} END AS seconds FROM {body} b),
joined AS (SELECT r.run_id, t.line_no, r.topic, r.time_format, r.start_ts, t.seconds, t.line
           FROM timed t JOIN replay_runs r ON r.trace_id = t.trace_id
           WHERE r.feed = '{feed}'{fmt} AND t.seconds IS NOT NULL),
micro AS (SELECT *, epoch_us(start_ts) + CAST(round(seconds * 1000000) AS BIGINT) AS us FROM joined)
SELECT run_id, line_no, topic, trim(CASE
    WHEN time_format = 'calendar' THEN strftime(make_timestamp(us - ((us % 1000000) + 1000000) % 1000000), '%Y-%m-%d %H:%M:%S')
    WHEN time_format = 'elapsed_ms' THEN CAST(CAST(trunc(seconds * 1000) AS BIGINT) AS VARCHAR) END
  || substr(line, strpos(line, ';')), {_BLANKS}) AS value
FROM micro WHERE time_format IN ('calendar', 'elapsed_ms')"""


INGEST_EMISSION_TRACE_SQL = _ingest("ems")
INGEST_POSITION_TRACE_SQL = _ingest("fcd")

EMISSIONS_BACKFILL_FROM_TRACES_SQL = f"""WITH replayed AS ({_ingest('ems', 'calendar')}),
ems_messages AS (SELECT run_id AS msg_partition, line_no AS msg_offset, NULL::TIMESTAMPTZ AS msg_ts,
                        encode(value) AS msg_value FROM replayed),
{_EMS}
SELECT zone, {_ts_bounds()}, {_AVGS} FROM {_sliding_seconds('ems_events')} w GROUP BY zone, s"""

TRAFFIC_BACKFILL_FROM_TRACES_SQL = f"""WITH replayed AS ({_ingest('fcd', 'calendar')}),
fcd_messages AS (SELECT run_id AS msg_partition, line_no AS msg_offset, NULL::TIMESTAMPTZ AS msg_ts,
                        encode(value) AS msg_value FROM replayed),
{_FCD}
SELECT lane, zone, {_ts_bounds()}, count(*) AS count FROM {_sliding_seconds('fcd_events')} w GROUP BY lane, zone, s"""


REPLAY_RUN_REPORT_SQL = f"""WITH sent AS (
  SELECT run_id, count(*) AS n, min_by(split_part(value, ';', 1), line_no) AS first_time,
         max_by(split_part(value, ';', 1), line_no) AS last_time
  FROM (SELECT * FROM ({_ingest('ems')}) UNION ALL SELECT * FROM ({_ingest('fcd')})) GROUP BY run_id),
archived AS (SELECT feed, trace_id, count(*) AS n FROM ({TRACE_BODY_LINES_SQL}) GROUP BY feed, trace_id),
moving AS (SELECT 'fcd' AS feed, trace_id, count(*) AS n FROM ({NONEMPTY_POSITION_LINES_SQL}) GROUP BY trace_id),
counted AS (
  SELECT r.run_id, coalesce(a.n, 0) AS lines, coalesce(s.n, 0) AS published,
         CASE r.feed WHEN 'fcd' THEN coalesce(a.n, 0) - coalesce(m.n, 0) ELSE 0 END AS dropped, s.first_time, s.last_time
  FROM replay_runs r LEFT JOIN archived a USING (feed, trace_id) LEFT JOIN moving m USING (feed, trace_id) LEFT JOIN sent s USING (run_id))
SELECT run_id, lines, published, dropped, lines - published - dropped AS quarantined, first_time, last_time FROM counted"""

QUARANTINE_REASON_COUNTS_SQL = f"""
SELECT 'ems' AS feed, reason, count(*) AS n_records FROM ({EMISSION_MESSAGE_AUDIT_SQL}) a GROUP BY reason
UNION ALL
SELECT 'fcd' AS feed, reason, count(*) AS n_records FROM ({POSITION_MESSAGE_AUDIT_SQL}) b GROUP BY reason"""


def _late_counts(feed: str, events: str, cte: str) -> str:
    return f"""(WITH {cte},
ev AS (SELECT *, epoch_us(msg_ts) // 1000000 AS tick, t - t % 5 AS s FROM {events}),
ticks AS (SELECT tick, max(t) AS tick_max FROM ev GROUP BY tick),
marks AS (SELECT tick, max(tick_max) OVER (ORDER BY tick ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
          FROM ticks)
SELECT '{feed}' AS feed, to_timestamp(s) AS window_start, to_timestamp(s + 5) AS window_end, count(*) AS n_records,
       count(*) FILTER (WHERE seen IS NOT NULL AND s + 5 <= seen - 10) AS n_late
FROM ev JOIN marks USING (tick) GROUP BY s)"""


LATE_RECORD_COUNTS_SQL = (
    f"SELECT * FROM {_late_counts('ems', 'ems_events', _EMS)} UNION ALL SELECT * FROM {_late_counts('fcd', 'fcd_events', _FCD)}"
)

ZONE_TRAFFIC_AND_EMISSIONS_SQL = f"""WITH {_FCD},
traffic AS (SELECT zone, {_ts_bounds()}, count(*) AS observations, count(DISTINCT nullif(f[3], '')) AS vehicles
            FROM {_tumbling_seconds('fcd_events')} w WHERE zone IS NOT NULL GROUP BY zone, s)
SELECT zone, window_start, window_end, coalesce(observations, 0) AS observations, coalesce(vehicles, 0) AS vehicles,
       {', '.join(f'avg_{m}' for m in _MEANS)}
FROM traffic FULL JOIN ({ZONE_EMISSION_MEANS_TUMBLING_SQL}) e USING (zone, window_start, window_end)"""

SLOW_TRAFFIC_EPISODES_SQL = f"""WITH {_FCD},
slow AS (SELECT lane, event_time, nullif(f[3], '') AS vehicle,
                lag(event_time) OVER (PARTITION BY lane ORDER BY event_time) AS before
         FROM fcd_parsed WHERE event_time IS NOT NULL AND n_fields >= 10 AND lane <> '' AND {_num('f[7]')} < 1.39),
numbered AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR event_time - before > INTERVAL 5 SECONDS)
                       OVER (PARTITION BY lane ORDER BY event_time) AS episode FROM slow)
SELECT lane, min(event_time) AS episode_start, max(event_time) AS episode_end, count(*) AS observations,
       count(DISTINCT vehicle) AS vehicles FROM numbered GROUP BY lane, episode"""


def _delivery(feed: str) -> str:
    return f"""SELECT '{feed}' AS feed, msg_partition, count(*) AS records, min(msg_offset) AS first_offset,
  max(msg_offset) AS last_offset, max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing,
  CAST(sum(n) - count(*) AS BIGINT) AS copies, count(*) FILTER (WHERE filled AND nth > 1) AS resent
FROM (SELECT *, trim(substr(line, strpos(line || ';', ';')), ';') <> '' AS filled,
             row_number() OVER (PARTITION BY line ORDER BY msg_ts, msg_partition, msg_offset) AS nth
      FROM (SELECT msg_partition, msg_offset, msg_ts, decode(msg_value) AS line, count(*) AS n
            FROM {feed}_messages GROUP BY ALL) r) s GROUP BY msg_partition"""


TOPIC_DELIVERY_AUDIT_SQL = f"{_delivery('ems')} UNION ALL {_delivery('fcd')}"

_TRIP_LINES = f"""{_BODY},
ems_fields AS (SELECT trace_id, line_no, string_split(trim(line, {_BLANKS}), ';') AS f FROM ems_body),
fcd_fields AS (SELECT trace_id, line_no, string_split(trim(line, {_BLANKS}), ';') AS f FROM fcd_body),
fcd_trip_lines AS (SELECT trace_id, f[3] AS vehicle_id, line_no, {_num('f[1]')} AS s, {_num('f[9]')} AS x, {_num('f[10]')} AS y
                   FROM fcd_fields WHERE len(f) >= 10 AND f[3] <> ''),
points AS (SELECT *, lag(x) OVER t AS px, lag(y) OVER t AS py FROM fcd_trip_lines
           WHERE x IS NOT NULL AND y IS NOT NULL WINDOW t AS (PARTITION BY trace_id, vehicle_id ORDER BY line_no))"""

VEHICLE_TRIPS_SQL = f"""WITH {_TRIP_LINES},
times AS (SELECT trace_id, vehicle_id, min(s) AS first_s, max(s) AS last_s FROM fcd_trip_lines GROUP BY ALL),
driven AS (SELECT trace_id, vehicle_id, sum(coalesce(sqrt((x - px) ** 2 + (y - py) ** 2), 0)) AS distance_m
           FROM points GROUP BY ALL),
emitted AS (SELECT trace_id, f[11] AS vehicle_id, {', '.join(f"avg({_num(f'f[{i + 2}]')}) AS avg_{m}" for i, m in enumerate(_MEANS))}
            FROM ems_fields WHERE len(f) >= 20 AND f[11] <> '' GROUP BY trace_id, f[11])
SELECT trace_id, vehicle_id, first_s, last_s, distance_m, {', '.join(f'avg_{m}' for m in _MEANS)}
FROM times LEFT JOIN driven USING (trace_id, vehicle_id) FULL JOIN emitted USING (trace_id, vehicle_id)"""

ZONE_ORIGIN_DESTINATION_SQL = f"""WITH {_TRIP_LINES},
ends AS (SELECT arg_min({_zone('x', 'y', 4)}, line_no) AS from_zone, arg_max({_zone('x', 'y', 4)}, line_no) AS to_zone
         FROM points GROUP BY trace_id, vehicle_id)
SELECT from_zone, to_zone, count(*) AS trips FROM ends GROUP BY from_zone, to_zone"""

LANE_EMISSION_TOTALS_SQL = f"""WITH ems_split AS (
  SELECT DISTINCT msg_value, string_split(decode(msg_value), ';') AS f FROM ems_messages),
seen AS (SELECT string_split(f[12], '#')[1] AS lane, CAST(floor(epoch({_time('f[1]')}) / 3600) AS BIGINT) * 3600 AS h, {_num('f[16]')} AS speed,
                {', '.join(f"{_num(f'f[{i + 2}]')} AS {m}" for i, m in enumerate(_MEANS))}
         FROM ems_split WHERE len(f) >= 20 AND f[12] <> '' AND {_time('f[1]')} IS NOT NULL)
SELECT lane, to_timestamp(h) AS hour_start, count(*) AS observations, {', '.join(f'sum({m}) AS {m}' for m in _MEANS)},
       coalesce(sum(CO2) FILTER (WHERE speed = 0), 0) AS standing_CO2 FROM seen GROUP BY lane, h"""

LANE_TRAVEL_TIMES_SQL = f"""WITH {_TRIP_LINES},
driven AS (SELECT trace_id, f[3] AS vehicle_id, line_no, {_num('f[1]')} AS s, string_split(f[4], '#')[1] AS lane
           FROM fcd_fields WHERE len(f) >= 10 AND f[3] <> '' AND f[4] <> '' AND {_num('f[1]')} IS NOT NULL),
runs AS (SELECT *, row_number() OVER trip - row_number() OVER (PARTITION BY trace_id, vehicle_id, lane ORDER BY line_no) AS run
         FROM driven WINDOW trip AS (PARTITION BY trace_id, vehicle_id ORDER BY line_no)),
entries AS (SELECT trace_id, vehicle_id, lane, min(line_no) AS line_no, arg_min(s, line_no) AS s FROM runs GROUP BY trace_id, vehicle_id, lane, run),
passages AS (SELECT lane, lead(s) OVER (PARTITION BY trace_id, vehicle_id ORDER BY line_no) - s AS seconds FROM entries)
SELECT lane, count(*) AS passages, quantile_disc(seconds, 0.5) AS median_s, quantile_disc(seconds, 0.9) AS p90_s
FROM passages WHERE seconds IS NOT NULL GROUP BY lane"""

_FIRST = "ORDER BY msg_ts, msg_partition, msg_offset"

VEHICLE_OBSERVATIONS_SQL = f"""WITH {_EMS}, {_FCD},
p AS (SELECT f[3] AS vehicle_id, event_time, lane, x, y, {_num('f[7]')} AS speed FROM fcd_parsed
      WHERE event_time IS NOT NULL AND n_fields >= 10 AND f[3] <> ''
      QUALIFY row_number() OVER (PARTITION BY f[3], event_time {_FIRST}) = 1),
e AS (SELECT f[11] AS vehicle_id, event_time, {', '.join(_MEANS)} FROM ems_parsed
      WHERE event_time IS NOT NULL AND n_fields >= 20 AND f[11] <> ''
      QUALIFY row_number() OVER (PARTITION BY f[11], event_time {_FIRST}) = 1)
SELECT vehicle_id, event_time, p.vehicle_id IS NOT NULL AS has_position, e.vehicle_id IS NOT NULL AS has_emissions,
       lane, x, y, speed, {', '.join(_MEANS)} FROM p FULL JOIN e USING (vehicle_id, event_time)"""

VEHICLE_LAST_POSITIONS_SQL = f"""WITH {_FCD}
SELECT f[3] AS vehicle_id, event_time, lane, {_zone('x', 'y', 4)} AS zone, x, y, {_num('f[7]')} AS speed FROM fcd_parsed
WHERE event_time IS NOT NULL AND n_fields >= 10 AND x IS NOT NULL AND y IS NOT NULL AND f[3] <> ''
QUALIFY row_number() OVER (PARTITION BY f[3] ORDER BY event_time DESC, msg_ts DESC, msg_partition DESC, msg_offset DESC) = 1"""


def expected_sql() -> dict[str, str]:
    """Query name -> DuckDB statement."""
    return {
        "emissions_running_means": EMISSIONS_RUNNING_MEANS_SQL,
        "traffic_running_counts": TRAFFIC_RUNNING_COUNTS_SQL,
        "emissions_final_means": EMISSIONS_FINAL_MEANS_SQL,
        "traffic_final_counts": TRAFFIC_FINAL_COUNTS_SQL,
        "traffic_final_counts_field1": TRAFFIC_FINAL_COUNTS_FIELD1_SQL,
        "zone_emission_means_tumbling": ZONE_EMISSION_MEANS_TUMBLING_SQL,
        "zone_emission_means_rounded": ZONE_EMISSION_MEANS_ROUNDED_SQL,
        "lane_zone_counts_tumbling": LANE_ZONE_COUNTS_TUMBLING_SQL,
        "lane_zone_counts_field1": LANE_ZONE_COUNTS_FIELD1_SQL,
        "emission_grid_sweep": EMISSION_GRID_SWEEP_SQL,
        "arrival_sliding_emission_means": ARRIVAL_SLIDING_EMISSION_MEANS_SQL,
        "arrival_sliding_lane_counts": ARRIVAL_SLIDING_LANE_COUNTS_SQL,
        "arrival_gap_window_counts": ARRIVAL_GAP_WINDOW_COUNTS_SQL,
        "gap_window_emission_means": GAP_WINDOW_EMISSION_MEANS_SQL,
        "busiest_lane_windows": BUSIEST_LANE_WINDOWS_SQL,
        "window_bounds_text": WINDOW_BOUNDS_TEXT_SQL,
        "window_bounds_ms": WINDOW_BOUNDS_MS_SQL,
        "emission_result_text": EMISSION_RESULT_TEXT_SQL,
        "count_result_text": COUNT_RESULT_TEXT_SQL,
        "emission_console_text": EMISSION_CONSOLE_TEXT_SQL,
        "count_console_text": COUNT_CONSOLE_TEXT_SQL,
        "emission_framed_text": EMISSION_FRAMED_TEXT_SQL,
        "count_framed_text": COUNT_FRAMED_TEXT_SQL,
        "message_lines": MESSAGE_LINES_SQL,
        "parsed_emission_messages": PARSED_EMISSION_MESSAGES_SQL,
        "parsed_position_messages": PARSED_POSITION_MESSAGES_SQL,
        "emission_zones": EMISSION_ZONES_SQL,
        "position_zones_8x8": POSITION_ZONES_8X8_SQL,
        "lane_normalization": LANE_NORMALIZATION_SQL,
        "emission_message_audit": EMISSION_MESSAGE_AUDIT_SQL,
        "position_message_audit": POSITION_MESSAGE_AUDIT_SQL,
        "late_record_counts": LATE_RECORD_COUNTS_SQL,
        "quarantine_reason_counts": QUARANTINE_REASON_COUNTS_SQL,
        "topic_delivery_audit": TOPIC_DELIVERY_AUDIT_SQL,
        "slow_traffic_episodes": SLOW_TRAFFIC_EPISODES_SQL,
        "zone_traffic_and_emissions": ZONE_TRAFFIC_AND_EMISSIONS_SQL,
        "vehicle_observations": VEHICLE_OBSERVATIONS_SQL,
        "vehicle_last_positions": VEHICLE_LAST_POSITIONS_SQL,
    }


def unrounded_twin(name: str) -> str | None:
    """The statement of a rounded-mean job with its rounding left out, or None.

    Means that lie within 1e-9 of a rounding tie may round either way
    depending on summation order; the twin tells which means those are.
    """
    rounded = {
        "zone_emission_means_rounded": ZONE_EMISSION_MEANS_ROUNDED_SQL,
        "emissions_final_means": EMISSIONS_FINAL_MEANS_SQL,
        "arrival_sliding_emission_means": ARRIVAL_SLIDING_EMISSION_MEANS_SQL,
        "emission_framed_text": EMISSIONS_FINAL_MEANS_SQL,
    }.get(name)
    return None if rounded is None else rounded.replace(_AVGS_ROUNDED, _AVGS)
