"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a self-contained query over views named as the landed
tables (``state_vectors``, ``anomaly_events``, ``legacy_positions``,
``sectors``), with the session time zone set to UTC. They are tests of the
Spark jobs: the rows must agree. Rounding uses ``printf``, which rounds the
exact binary value half to even, as the jobs do.
"""

from __future__ import annotations

# White space stripped around callsigns (RE2 syntax).
_WS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]"

STORED_POSITIONS = f"""
positions AS (
  SELECT seq, icao24,
         nullif(regexp_replace(callsign, '^{_WS}+|{_WS}+$', '', 'g'), '') AS callsign,
         velocity, heading, to_timestamp(last_contact) AS last_contact, longitude, latitude
  FROM state_vectors
  WHERE icao24 IS NOT NULL AND icao24 <> '' AND last_contact IS NOT NULL
    AND longitude IS NOT NULL AND latitude IS NOT NULL AND NOT coalesce(on_ground, false)
    AND latitude BETWEEN 38 AND 43 AND longitude BETWEEN -78 AND -70
  QUALIFY row_number() OVER (PARTITION BY icao24, last_contact ORDER BY seq) = 1
)"""

_PAIRS_CTE = """
pairs AS (
  SELECT icao24, callsign,
         lag(velocity) OVER w AS prev_velocity, velocity AS new_velocity,
         lag(last_contact) OVER w AS prev_contact, last_contact,
         epoch(last_contact) - epoch(lag(last_contact) OVER w) AS time_gap_seconds
  FROM positions WHERE velocity IS NOT NULL
  WINDOW w AS (PARTITION BY icao24 ORDER BY last_contact)
  QUALIFY lag(last_contact) OVER w IS NOT NULL
)"""

_EVIDENCE_CTE = """
evidence AS (
  SELECT icao24, callsign, prev_velocity, new_velocity,
         CAST(printf('%.2f', abs(new_velocity - prev_velocity)) AS DOUBLE) AS delta_v,
         time_gap_seconds,
         CAST(printf('%.2f', abs(new_velocity - prev_velocity) / time_gap_seconds) AS DOUBLE)
           AS implied_accel,
         2.0 AS threshold, prev_contact, last_contact
  FROM pairs
  WHERE time_gap_seconds > 0 AND time_gap_seconds <= 25
    AND abs(new_velocity - prev_velocity) / time_gap_seconds > 2.0
)"""

SPEED_PAIRS = STORED_POSITIONS + "," + _PAIRS_CTE

EVIDENCE = SPEED_PAIRS + "," + _EVIDENCE_CTE

STORED_POSITIONS_SQL = "WITH" + STORED_POSITIONS + " SELECT * FROM positions"

CONSECUTIVE_PAIRS_SQL = "WITH" + SPEED_PAIRS + " SELECT * FROM pairs"

ACCELERATION_OUTLIERS_SQL = "WITH" + SPEED_PAIRS + """
SELECT * FROM pairs WHERE time_gap_seconds > 0 AND time_gap_seconds <= 25
  AND abs(new_velocity - prev_velocity) / time_gap_seconds > 2.0"""

ANOMALY_EVIDENCE_SQL = "WITH" + SPEED_PAIRS + """
SELECT *, CAST(printf('%.2f', abs(new_velocity - prev_velocity)) AS DOUBLE) AS delta_v,
       CAST(printf('%.2f', abs(new_velocity - prev_velocity) / time_gap_seconds) AS DOUBLE)
         AS implied_accel, 2.0 AS threshold
FROM pairs WHERE time_gap_seconds > 0"""

BACKFILL_EVIDENCE_SQL = "WITH" + EVIDENCE + " SELECT * FROM evidence"

CYCLE_EVIDENCE_SQL = "WITH" + STORED_POSITIONS + """,
win AS (SELECT * FROM positions WHERE velocity IS NOT NULL
        AND last_contact BETWEEN TIMESTAMPTZ '2026-03-02 17:58:35+00' AND TIMESTAMPTZ '2026-03-02 18:00:00+00'),
pairs AS (
  SELECT icao24, callsign, lag(velocity) OVER w AS prev_velocity, velocity AS new_velocity,
         lag(last_contact) OVER w AS prev_contact, last_contact,
         epoch(last_contact) - epoch(lag(last_contact) OVER w) AS time_gap_seconds
  FROM win WINDOW w AS (PARTITION BY icao24 ORDER BY last_contact)
  QUALIFY lag(last_contact) OVER w IS NOT NULL)
SELECT icao24, callsign, prev_velocity, new_velocity,
       CAST(printf('%.2f', abs(new_velocity - prev_velocity)) AS DOUBLE) AS delta_v,
       time_gap_seconds,
       CAST(printf('%.2f', abs(new_velocity - prev_velocity) / time_gap_seconds) AS DOUBLE) AS implied_accel,
       2.0 AS threshold, prev_contact, last_contact,
       NOT EXISTS (SELECT 1 FROM anomaly_events a WHERE a.icao24 = p.icao24
                   AND a.last_contact = p.last_contact) AS is_new
FROM pairs p WHERE time_gap_seconds > 0 AND time_gap_seconds <= 25
  AND abs(new_velocity - prev_velocity) / time_gap_seconds > 2.0"""

APPENDED_ANOMALIES_SQL = "WITH" + EVIDENCE + """
SELECT e.*, TIMESTAMPTZ '2026-03-03 00:00:00+00' AS detected_at FROM evidence e
WHERE NOT EXISTS (SELECT 1 FROM anomaly_events a WHERE a.icao24 = e.icao24
                  AND a.last_contact = e.last_contact)"""

DETECTION_COUNTS_SQL = "WITH" + EVIDENCE + """
SELECT count(*) AS candidates,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM anomaly_events a WHERE a.icao24 = e.icao24
                                          AND a.last_contact = e.last_contact)) AS new,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM anomaly_events a WHERE a.icao24 = e.icao24
                                      AND a.last_contact = e.last_contact)) AS known
FROM evidence e"""

MISSED_ANOMALIES_SQL = "WITH" + EVIDENCE + """
SELECT coalesce(r.icao24, s.icao24) AS icao24, coalesce(r.last_contact, s.last_contact) AS last_contact,
       CASE WHEN s.icao24 IS NULL THEN 'recomputed_only' WHEN r.icao24 IS NULL THEN 'stored_only'
            ELSE 'differs' END AS status
FROM evidence r FULL OUTER JOIN anomaly_events s
  ON r.icao24 = s.icao24 AND r.last_contact = s.last_contact
WHERE r.icao24 IS NULL OR s.icao24 IS NULL
   OR r.prev_velocity IS DISTINCT FROM s.prev_velocity OR r.new_velocity IS DISTINCT FROM s.new_velocity
   OR r.delta_v IS DISTINCT FROM s.delta_v OR r.time_gap_seconds IS DISTINCT FROM s.time_gap_seconds
   OR r.implied_accel IS DISTINCT FROM s.implied_accel"""

THRESHOLD_SWEEP_SQL = "WITH" + SPEED_PAIRS + """,
acc AS (SELECT icao24, abs(new_velocity - prev_velocity) / time_gap_seconds AS a FROM pairs
        WHERE time_gap_seconds > 0 AND time_gap_seconds <= 25),
t AS (SELECT 1.0 + 0.5 * i AS threshold FROM range(9) r(i))
SELECT t.threshold, count(acc.a) AS anomalies, count(DISTINCT acc.icao24) AS aircraft
FROM t LEFT JOIN acc ON acc.a > t.threshold GROUP BY t.threshold"""

PAIR_GAP_HISTOGRAM_SQL = "WITH" + SPEED_PAIRS + """
SELECT CASE WHEN time_gap_seconds <= 60 THEN CAST(time_gap_seconds AS INTEGER) ELSE 61 END AS bucket,
       count(*) AS pairs,
       (CASE WHEN time_gap_seconds <= 60 THEN CAST(time_gap_seconds AS INTEGER) ELSE 61 END) <= 25
         AS within_limit
FROM pairs GROUP BY ALL"""

WITHIN_BOX_SQL = """SELECT seq, icao24, longitude, latitude FROM state_vectors
WHERE latitude BETWEEN 38 AND 43 AND longitude BETWEEN -78 AND -70"""

AIRBORNE_SQL = """SELECT seq, icao24, last_contact, on_ground FROM state_vectors
WHERE icao24 IS NOT NULL AND icao24 <> '' AND last_contact IS NOT NULL
  AND longitude IS NOT NULL AND latitude IS NOT NULL AND NOT coalesce(on_ground, false)"""

NORMALIZED_SQL = f"""SELECT seq, icao24,
  nullif(regexp_replace(callsign, '^{_WS}+|{_WS}+$', '', 'g'), '') AS callsign,
  velocity, heading, to_timestamp(last_contact) AS last_contact, longitude, latitude
FROM state_vectors
WHERE icao24 IS NOT NULL AND icao24 <> '' AND last_contact IS NOT NULL
  AND longitude IS NOT NULL AND latitude IS NOT NULL AND NOT coalesce(on_ground, false)"""

FIRST_OBSERVATIONS_SQL = """SELECT seq, icao24, last_contact, velocity, heading, longitude, latitude
FROM state_vectors WHERE icao24 IS NOT NULL AND last_contact IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY icao24, last_contact ORDER BY seq) = 1"""

REJECTIONS_SQL = """SELECT DISTINCT seq, icao24,
  CASE WHEN icao24 IS NULL OR icao24 = '' THEN 'missing_icao24'
       WHEN last_contact IS NULL THEN 'missing_time'
       WHEN longitude IS NULL OR latitude IS NULL THEN 'missing_position'
       WHEN coalesce(on_ground, false) THEN 'on_ground'
       WHEN NOT (latitude BETWEEN 38 AND 43 AND longitude BETWEEN -78 AND -70) THEN 'outside_box'
  END AS reason
FROM state_vectors WHERE reason IS NOT NULL"""

RECENT_POSITIONS_SQL = "WITH" + STORED_POSITIONS + """
SELECT * FROM positions
WHERE last_contact BETWEEN TIMESTAMPTZ '2026-03-02 17:58:35+00' AND TIMESTAMPTZ '2026-03-02 18:00:00+00'"""

ACTIVE_LATEST_SQL = "WITH" + STORED_POSITIONS + """
SELECT * FROM positions
WHERE last_contact BETWEEN TIMESTAMPTZ '2026-03-02 17:59:30+00' AND TIMESTAMPTZ '2026-03-02 18:00:00+00'
QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY last_contact DESC) = 1"""

RECENT_ANOMALIES_SQL = """SELECT icao24, callsign, prev_velocity, new_velocity, delta_v, time_gap_seconds,
  implied_accel, threshold, last_contact, detected_at FROM anomaly_events
WHERE detected_at BETWEEN TIMESTAMPTZ '2026-03-02 17:55:00+00' AND TIMESTAMPTZ '2026-03-02 18:00:00+00'
QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY detected_at DESC, last_contact DESC) = 1"""

FEED_CHANGES_SQL = "WITH" + STORED_POSITIONS + """,
cur AS (SELECT DISTINCT icao24 FROM positions WHERE last_contact BETWEEN
        TIMESTAMPTZ '2026-03-02 17:59:30+00' AND TIMESTAMPTZ '2026-03-02 18:00:00+00'),
prev AS (SELECT DISTINCT icao24 FROM positions WHERE last_contact BETWEEN
         TIMESTAMPTZ '2026-03-02 17:59:20+00' AND TIMESTAMPTZ '2026-03-02 17:59:50+00')
SELECT coalesce(c.icao24, p.icao24) AS icao24,
       CASE WHEN p.icao24 IS NULL THEN 'added' WHEN c.icao24 IS NULL THEN 'removed' ELSE 'kept' END AS status
FROM cur c FULL OUTER JOIN prev p ON c.icao24 = p.icao24"""

ALERT_LINES_SQL = """SELECT icao24, last_contact,
  'Implied acceleration ' || printf('%.1f', implied_accel) || ' m/s² over ' || printf('%.0f', time_gap_seconds)
    || 's exceeds the ' || printf('%.1f', threshold) || ' m/s² threshold' AS summary,
  '[ANOMALY] ' || coalesce(nullif(callsign, ''), 'UNKNOWN') || ' (' || icao24 || '): '
    || 'Implied acceleration ' || printf('%.1f', implied_accel) || ' m/s² over '
    || printf('%.0f', time_gap_seconds) || 's exceeds the ' || printf('%.1f', threshold)
    || ' m/s² threshold' AS alert
FROM anomaly_events"""

ANOMALY_HOURS_SQL = """SELECT date_trunc('hour', detected_at) AS hour, count(*) AS events,
  count(DISTINCT icao24) AS aircraft, max(implied_accel) AS max_accel, avg(implied_accel) AS mean_accel
FROM anomaly_events GROUP BY 1"""

REPEAT_OFFENDERS_SQL = """SELECT icao24, count(*) AS events, min(detected_at) AS first_detected,
  max(detected_at) AS last_detected, max(implied_accel) AS max_accel,
  count(DISTINCT callsign) AS callsigns
FROM anomaly_events GROUP BY icao24 HAVING count(*) >= 2"""

UPGRADED_LEGACY_SQL = """SELECT id AS seq, icao24, callsign, velocity, heading,
  CAST(last_contact AS TIMESTAMPTZ) AS last_contact, longitude, latitude
FROM legacy_positions QUALIFY row_number() OVER (PARTITION BY icao24, last_contact ORDER BY id) = 1"""

MERGED_LEGACY_SQL = "WITH" + STORED_POSITIONS + """,
up AS (""" + UPGRADED_LEGACY_SQL + """)
SELECT * FROM up WHERE NOT EXISTS (SELECT 1 FROM positions p WHERE p.icao24 = up.icao24
                                   AND p.last_contact = up.last_contact)"""

LEGACY_DUPLICATES_SQL = """SELECT icao24, last_contact, count(*) AS copies, min(id) AS kept_id,
  count(DISTINCT (callsign, velocity, heading, longitude, latitude)) > 1 AS differing
FROM legacy_positions GROUP BY icao24, last_contact HAVING count(*) >= 2"""

LATE_ARRIVALS_SQL = """WITH v AS (SELECT DISTINCT seq, polled_at, last_contact FROM state_vectors
                    WHERE last_contact IS NOT NULL),
d AS (SELECT polled_at, epoch(polled_at) - last_contact AS delay FROM v)
SELECT date_trunc('hour', polled_at) AS hour, count(*) AS arrivals,
       count(*) FILTER (WHERE delay > 85) AS late, count(*) FILTER (WHERE delay < 0) AS future,
       max(delay) AS max_delay_seconds
FROM d GROUP BY 1"""

REPOLL_SQL = f"""WITH v AS (SELECT DISTINCT * EXCLUDE (sensors) FROM state_vectors
  WHERE icao24 IS NOT NULL AND icao24 <> '' AND last_contact IS NOT NULL
    AND longitude IS NOT NULL AND latitude IS NOT NULL AND NOT coalesce(on_ground, false)
    AND latitude BETWEEN 38 AND 43 AND longitude BETWEEN -78 AND -70),
k AS (SELECT icao24, last_contact, count(*) AS n,
        count(DISTINCT (velocity, heading, longitude, latitude,
              nullif(regexp_replace(callsign, '^{_WS}+|{_WS}+$', '', 'g'), ''))) AS variants
      FROM v GROUP BY 1, 2)
SELECT icao24, sum(n) AS vectors, count(*) AS keys, sum(n) - count(*) AS repeats,
       count(*) FILTER (WHERE variants > 1) AS conflicting_keys
FROM k GROUP BY icao24"""

TRACK_GAPS_SQL = "WITH" + STORED_POSITIONS + """,
p AS (SELECT icao24, lag(last_contact) OVER w AS gap_start, last_contact AS gap_end,
        epoch(last_contact) - epoch(lag(last_contact) OVER w) AS gap_seconds,
        lag(longitude) OVER w AS start_lon, lag(latitude) OVER w AS start_lat,
        longitude AS end_lon, latitude AS end_lat
      FROM positions WINDOW w AS (PARTITION BY icao24 ORDER BY last_contact))
SELECT * FROM p WHERE gap_seconds > 25"""

TRACK_SEGMENTS_SQL = "WITH" + STORED_POSITIONS + """,
p AS (SELECT icao24, last_contact, velocity,
        CASE WHEN lag(last_contact) OVER w IS NULL
               OR epoch(last_contact) - epoch(lag(last_contact) OVER w) > 25 THEN 1 ELSE 0 END AS s
      FROM positions WINDOW w AS (PARTITION BY icao24 ORDER BY last_contact)),
q AS (SELECT *, sum(s) OVER (PARTITION BY icao24 ORDER BY last_contact) AS segment_no FROM p)
SELECT icao24, CAST(segment_no AS INTEGER) AS segment_no, min(last_contact) AS started,
       max(last_contact) AS ended, count(*) AS positions, max(velocity) AS max_speed
FROM q GROUP BY icao24, segment_no"""

CALLSIGN_CHANGES_SQL = "WITH" + STORED_POSITIONS + """,
p AS (SELECT icao24, last_contact, lag(callsign) OVER w AS old_callsign, callsign AS new_callsign
      FROM positions WHERE callsign IS NOT NULL
      WINDOW w AS (PARTITION BY icao24 ORDER BY last_contact))
SELECT * FROM p WHERE old_callsign IS NOT NULL AND old_callsign <> new_callsign"""

DENSITY_GRID_SQL = "WITH" + STORED_POSITIONS + """
SELECT CAST(floor(CAST(round(longitude * 10000) AS BIGINT) / 1000) AS INTEGER) AS cell_x,
       CAST(floor(CAST(round(latitude * 10000) AS BIGINT) / 1000) AS INTEGER) AS cell_y,
       count(*) AS positions, count(DISTINCT icao24) AS aircraft, avg(velocity) AS mean_speed
FROM positions GROUP BY 1, 2"""

HIDDEN_FLAGS_SQL = "WITH" + STORED_POSITIONS + """,
la AS (""" + RECENT_ANOMALIES_SQL + """),
act AS (SELECT DISTINCT icao24 FROM positions WHERE last_contact BETWEEN
        TIMESTAMPTZ '2026-03-02 17:59:30+00' AND TIMESTAMPTZ '2026-03-02 18:00:00+00')
SELECT la.icao24, la.detected_at, la.implied_accel,
       (SELECT max(last_contact) FROM positions p WHERE p.icao24 = la.icao24
        AND p.last_contact <= TIMESTAMPTZ '2026-03-02 18:00:00+00') AS last_heard
FROM la WHERE la.icao24 NOT IN (SELECT icao24 FROM act)"""

PRUNE_COUNTS_SQL = "WITH" + STORED_POSITIONS + """
SELECT (SELECT count(*) FROM positions WHERE last_contact < TIMESTAMPTZ '2026-03-02 06:00:00+00')
         AS positions_pruned,
       (SELECT count(*) FROM anomaly_events WHERE detected_at < TIMESTAMPTZ '2026-03-02 06:00:00+00')
         AS anomalies_pruned"""

APPENDED_POSITIONS_SQL = f"""WITH v AS (
  SELECT seq, polled_at, icao24,
         nullif(regexp_replace(callsign, '^{_WS}+|{_WS}+$', '', 'g'), '') AS callsign,
         velocity, heading, to_timestamp(last_contact) AS last_contact, longitude, latitude
  FROM state_vectors
  WHERE icao24 IS NOT NULL AND icao24 <> '' AND last_contact IS NOT NULL
    AND longitude IS NOT NULL AND latitude IS NOT NULL AND NOT coalesce(on_ground, false)
    AND latitude BETWEEN 38 AND 43 AND longitude BETWEEN -78 AND -70),
stored AS (SELECT * FROM v WHERE polled_at < TIMESTAMPTZ '2026-03-02 12:00:00+00'
           QUALIFY row_number() OVER (PARTITION BY icao24, last_contact ORDER BY seq) = 1),
batch AS (SELECT * FROM v WHERE polled_at >= TIMESTAMPTZ '2026-03-02 12:00:00+00'
          QUALIFY row_number() OVER (PARTITION BY icao24, last_contact ORDER BY seq) = 1)
SELECT seq, icao24, callsign, velocity, heading, last_contact, longitude, latitude FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.icao24 = b.icao24 AND s.last_contact = b.last_contact)"""


# --- sectors ------------------------------------------------------------------

# A valid outline (RE2): POLYGON, one or more rings of at least one "x y" point.
_NUM = r"[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_POINT = rf"{_NUM}\s+{_NUM}"
_RING = rf"\(\s*{_POINT}(?:\s*,\s*{_POINT})*\s*\)"
_POLYGON = rf"(?is)^\s*POLYGON\s*\(\s*{_RING}(?:\s*,\s*{_RING})*\s*\)\s*$"

SECTOR_DIMENSION = f"""
sector_text AS (
  SELECT sector_id, code, name, regexp_extract_all(wkt, '\\(([^()]*)\\)', 1) AS ring_texts
  FROM sectors WHERE wkt IS NOT NULL AND regexp_full_match(wkt, '{_POLYGON}')
),
sector_rings AS (
  SELECT sector_id, code, name,
         list_transform(ring_texts, lambda t: list_transform(
           string_split(trim(regexp_replace(t, '\\s+', ' ', 'g')), ','),
           lambda p: {{'x': CAST(string_split(trim(p), ' ')[1] AS DOUBLE),
                 'y': CAST(string_split(trim(p), ' ')[2] AS DOUBLE)}})) AS rings
  FROM sector_text
),
sector_dim AS (
  SELECT * FROM sector_rings
  WHERE list_bool_and(list_transform(rings, lambda r: len(r) >= 4 AND r[1].x = r[-1].x AND r[1].y = r[-1].y))
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY sector_id) = 1
),
sector_points AS (
  SELECT sector_id, ring_no, i, rings[ring_no][i].x AS x, rings[ring_no][i].y AS y
  FROM (SELECT sector_id, rings, unnest(generate_series(1, len(rings))) AS ring_no FROM sector_dim),
       LATERAL (SELECT unnest(generate_series(1, len(rings[ring_no]))) AS i)
),
sector_edges AS (
  SELECT a.sector_id, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
  FROM sector_points a JOIN sector_points b
    ON a.sector_id = b.sector_id AND a.ring_no = b.ring_no AND b.i = a.i + 1
),
sector_box AS (
  SELECT d.sector_id, d.code, d.name, min(p.x) AS min_lon, min(p.y) AS min_lat,
         max(p.x) AS max_lon, max(p.y) AS max_lat
  FROM sector_dim d JOIN sector_points p USING (sector_id) GROUP BY ALL
)"""

# Every stored position with the lowest-id sector strictly containing it.
POSITION_SECTORS = STORED_POSITIONS + "," + SECTOR_DIMENSION + """,
candidates AS (
  SELECT p.icao24, p.last_contact, p.longitude AS x, p.latitude AS y, b.sector_id
  FROM positions p JOIN sector_box b
    ON p.longitude > b.min_lon AND p.longitude < b.max_lon
   AND p.latitude > b.min_lat AND p.latitude < b.max_lat
),
tests AS (
  SELECT c.icao24, c.last_contact, c.sector_id,
         sum(CASE WHEN (e.y1 > c.y) <> (e.y2 > c.y)
                   AND (((e.x2 - e.x1) * (c.y - e.y1) - (e.y2 - e.y1) * (c.x - e.x1)) > 0) = (e.y2 > e.y1)
                  THEN 1 ELSE 0 END) AS crossings,
         bool_or(((e.x2 - e.x1) * (c.y - e.y1) - (e.y2 - e.y1) * (c.x - e.x1)) = 0
                 AND c.x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                 AND c.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
  FROM candidates c JOIN sector_edges e USING (sector_id)
  GROUP BY c.icao24, c.last_contact, c.sector_id
),
winner AS (
  SELECT icao24, last_contact, min(sector_id) AS sector_id FROM tests
  WHERE crossings % 2 = 1 AND NOT on_edge GROUP BY icao24, last_contact
),
located AS (
  SELECT p.*, w.sector_id, b.code AS sector_code, b.name AS sector_name
  FROM positions p LEFT JOIN winner w USING (icao24, last_contact)
  LEFT JOIN sector_box b ON b.sector_id = w.sector_id
)"""

CLASSIFIED_POSITIONS_SQL = "WITH" + POSITION_SECTORS + """
SELECT icao24, last_contact, longitude, latitude, sector_id, sector_code, sector_name FROM located"""

SECTOR_BOUNDS_SQL = "WITH" + SECTOR_DIMENSION + """
SELECT sector_id, code, min_lon, min_lat, max_lon, max_lat,
       (min_lon + max_lon) / 2 AS center_lon, (min_lat + max_lat) / 2 AS center_lat
FROM sector_box"""

BOX_OVERLAPS_SQL = "WITH" + SECTOR_DIMENSION + """
SELECT a.sector_id AS a_id, b.sector_id AS b_id, a.code AS a_code, b.code AS b_code
FROM sector_box a JOIN sector_box b ON a.sector_id < b.sector_id
 AND a.min_lon < b.max_lon AND b.min_lon < a.max_lon AND a.min_lat < b.max_lat AND b.min_lat < a.max_lat"""

SECTOR_HOURLY_TRAFFIC_SQL = "WITH" + POSITION_SECTORS + """
SELECT sector_code, date_trunc('hour', last_contact) AS hour, count(*) AS positions,
       count(DISTINCT icao24) AS aircraft
FROM located WHERE sector_code IS NOT NULL GROUP BY 1, 2"""

SECTOR_DWELL_SQL = "WITH" + POSITION_SECTORS + """,
seq AS (SELECT icao24, last_contact, sector_code,
          lag(sector_code) OVER w AS prev_code,
          epoch(last_contact) - epoch(lag(last_contact) OVER w) AS gap
        FROM located WINDOW w AS (PARTITION BY icao24 ORDER BY last_contact))
SELECT icao24, sector_code, count(*) AS positions, min(last_contact) AS first_seen,
       max(last_contact) AS last_seen,
       coalesce(sum(gap) FILTER (WHERE prev_code = sector_code AND gap <= 25), 0.0) AS dwell_seconds
FROM seq WHERE sector_code IS NOT NULL GROUP BY icao24, sector_code"""

SECTOR_TRANSITIONS_SQL = "WITH" + POSITION_SECTORS + """,
seq AS (SELECT icao24, sector_code, lag(sector_code) OVER w AS prev_code,
          lag(last_contact) OVER w AS prev_contact,
          epoch(last_contact) - epoch(lag(last_contact) OVER w) AS gap
        FROM located WINDOW w AS (PARTITION BY icao24 ORDER BY last_contact))
SELECT prev_code AS from_code, sector_code AS to_code, count(*) AS transitions,
       count(DISTINCT icao24) AS aircraft
FROM seq WHERE prev_contact IS NOT NULL AND gap <= 25 AND prev_code IS DISTINCT FROM sector_code
GROUP BY 1, 2"""

ANOMALIES_BY_SECTOR_SQL = "WITH" + POSITION_SECTORS + "," + _PAIRS_CTE + "," + _EVIDENCE_CTE + """
SELECT l.sector_code, count(*) AS anomalies, count(DISTINCT e.icao24) AS aircraft,
       max(e.implied_accel) AS max_accel
FROM evidence e JOIN located l USING (icao24, last_contact) GROUP BY 1"""

POSITIONS_IN_FIRST_SECTOR_SQL = "WITH" + POSITION_SECTORS + """
SELECT p.* FROM positions p JOIN tests t USING (icao24, last_contact)
WHERE t.sector_id = 1 AND t.crossings % 2 = 1 AND NOT t.on_edge"""


# --- poll bodies --------------------------------------------------------------

_SNAPSHOT_ELEMENTS = """
snap AS (SELECT DISTINCT ON (snapshot_id) snapshot_id, body FROM snapshots),
doc AS (SELECT snapshot_id, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc FROM snap),
states AS (SELECT snapshot_id, json_extract(doc, '$.states') AS states FROM doc
           WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.states') = 'ARRAY'),
elements AS (
  SELECT snapshot_id, CAST(i - 1 AS INTEGER) AS slot, json_extract(states, '$[' || (i - 1) || ']') AS e
  FROM states, LATERAL (SELECT unnest(generate_series(1, CAST(json_array_length(states) AS BIGINT))) AS i)
),
decoded AS (
  SELECT snapshot_id, slot,
    CASE WHEN json_type(e, '$[0]') = 'VARCHAR' THEN json_extract_string(e, '$[0]') END AS icao24,
    CASE WHEN json_type(e, '$[1]') = 'VARCHAR' THEN json_extract_string(e, '$[1]') END AS callsign,
    CASE WHEN json_type(e, '$[4]') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(e, '$[4]') AS BIGINT) END AS last_contact,
    CASE WHEN json_type(e, '$[5]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(e, '$[5]') AS DOUBLE) END AS longitude,
    CASE WHEN json_type(e, '$[6]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(e, '$[6]') AS DOUBLE) END AS latitude,
    CASE WHEN json_type(e, '$[8]') = 'BOOLEAN' THEN CAST(json_extract(e, '$[8]') AS BOOLEAN) END AS on_ground,
    CASE WHEN json_type(e, '$[9]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(e, '$[9]') AS DOUBLE) END AS velocity,
    CASE WHEN json_type(e, '$[10]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(e, '$[10]') AS DOUBLE) END AS heading
  FROM elements WHERE json_type(e) = 'ARRAY' AND json_array_length(e) >= 17
),
kept AS (
  SELECT * FROM decoded
  WHERE icao24 IS NOT NULL AND icao24 <> '' AND last_contact IS NOT NULL
    AND longitude IS NOT NULL AND latitude IS NOT NULL AND NOT coalesce(on_ground, false)
    AND latitude BETWEEN 38 AND 43 AND longitude BETWEEN -78 AND -70
),
ingested AS (
  SELECT snapshot_id, slot, icao24,
         nullif(regexp_replace(callsign, '^""" + _WS + """+|""" + _WS + """+$', '', 'g'), '') AS callsign,
         velocity, heading, to_timestamp(last_contact) AS last_contact, longitude, latitude
  FROM kept QUALIFY row_number() OVER (PARTITION BY icao24, last_contact ORDER BY snapshot_id, slot) = 1
)"""

DECODED_VECTORS_SQL = "WITH" + _SNAPSHOT_ELEMENTS + " SELECT * FROM decoded"

INGESTED_SNAPSHOTS_SQL = "WITH" + _SNAPSHOT_ELEMENTS + " SELECT * FROM ingested"

INGEST_COUNTS_SQL = "WITH" + _SNAPSHOT_ELEMENTS + """
SELECT s.snapshot_id,
       coalesce((SELECT json_array_length(states) FROM states t WHERE t.snapshot_id = s.snapshot_id), 0) AS fetched,
       (SELECT count(*) FROM kept k WHERE k.snapshot_id = s.snapshot_id) AS kept,
       (SELECT count(*) FROM ingested n WHERE n.snapshot_id = s.snapshot_id) AS inserted
FROM snap s"""

SNAPSHOT_QUALITY_SQL = "WITH" + _SNAPSHOT_ELEMENTS + """
SELECT d.snapshot_id,
       coalesce(json_type(d.doc) = 'OBJECT', false) AS body_valid,
       CASE WHEN d.doc IS NULL THEN 'invalid'
            WHEN json_type(d.doc) <> 'OBJECT' OR json_type(d.doc, '$.states') IS NULL THEN 'missing'
            WHEN json_type(d.doc, '$.states') = 'NULL' THEN 'null'
            WHEN json_type(d.doc, '$.states') = 'ARRAY' THEN 'array' ELSE 'other' END AS states_kind,
       (SELECT count(*) FROM elements e WHERE e.snapshot_id = d.snapshot_id) AS elements,
       (SELECT count(*) FROM elements e WHERE e.snapshot_id = d.snapshot_id
          AND NOT (coalesce(json_type(e.e) = 'ARRAY', false) AND json_array_length(e.e) >= 17)) AS malformed,
       (SELECT count(*) - count(DISTINCT CAST(e.e AS VARCHAR)) FROM elements e
          WHERE e.snapshot_id = d.snapshot_id) AS repeated
FROM doc d"""


# --- the fleet view -----------------------------------------------------------

FLEET_VIEW = POSITION_SECTORS + """,
active AS (
  SELECT * FROM located
  WHERE last_contact BETWEEN TIMESTAMPTZ '2026-03-02 17:59:30+00' AND TIMESTAMPTZ '2026-03-02 18:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY last_contact DESC) = 1
),
flagged AS (
  SELECT * FROM anomaly_events
  WHERE detected_at BETWEEN TIMESTAMPTZ '2026-03-02 17:55:00+00' AND TIMESTAMPTZ '2026-03-02 18:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY detected_at DESC, last_contact DESC) = 1
),
feed AS (
  SELECT a.icao24, coalesce(a.callsign, 'UNKNOWN') AS callsign, a.velocity, a.heading, a.last_contact,
         a.longitude, a.latitude, a.sector_name AS sector, a.sector_code,
         f.icao24 IS NOT NULL AS is_anomaly,
         CASE WHEN f.icao24 IS NOT NULL THEN {
           'prev_velocity': f.prev_velocity, 'new_velocity': f.new_velocity, 'delta_v': f.delta_v,
           'time_gap_seconds': f.time_gap_seconds, 'implied_accel': f.implied_accel,
           'threshold': f.threshold, 'detected_at': f.detected_at,
           'summary': 'Implied acceleration ' || printf('%.1f', f.implied_accel) || ' m/s² over '
             || printf('%.0f', f.time_gap_seconds) || 's exceeds the ' || printf('%.1f', f.threshold)
             || ' m/s² threshold'} END AS anomaly
  FROM active a LEFT JOIN flagged f USING (icao24)
)"""

FLEET_VIEW_SQL = "WITH" + FLEET_VIEW + " SELECT * FROM feed"

FLEET_COUNTS_SQL = "WITH" + FLEET_VIEW + """
SELECT count(*) AS active, count(*) FILTER (WHERE is_anomaly) AS flagged FROM feed"""

SECTOR_FLEET_SQL = "WITH" + FLEET_VIEW + """
SELECT sector_code, count(*) AS aircraft, count(*) FILTER (WHERE is_anomaly) AS flagged,
       avg(velocity) AS mean_speed
FROM feed GROUP BY sector_code"""

NEWEST_FLAGGED_SQL = "WITH" + FLEET_VIEW + """
SELECT icao24, anomaly.detected_at AS detected_at FROM feed WHERE is_anomaly
ORDER BY anomaly.detected_at DESC, icao24 DESC LIMIT 1"""

FLIGHT_REPORT_SQL = "WITH" + FLEET_VIEW + """
SELECT icao24, callsign,
  CASE WHEN velocity IS NULL THEN 'N/A' ELSE printf('%.1f', velocity) || ' m/s' END AS speed_text,
  CASE WHEN heading IS NULL THEN 'N/A' ELSE printf('%.1f', heading) || '°' END AS heading_text,
  CASE WHEN sector IS NULL THEN 'En route' ELSE sector || ' (' || sector_code || ')' END AS sector_text,
  CASE WHEN is_anomaly THEN CASE WHEN anomaly.prev_velocity IS NULL THEN 'N/A'
       ELSE printf('%.1f', anomaly.prev_velocity) || ' m/s' END END AS prev_speed_text,
  CASE WHEN is_anomaly THEN CASE WHEN anomaly.new_velocity IS NULL THEN 'N/A'
       ELSE printf('%.1f', anomaly.new_velocity) || ' m/s' END END AS new_speed_text,
  CASE WHEN is_anomaly THEN printf('%.1f', anomaly.delta_v) || ' m/s in '
       || printf('%.0f', anomaly.time_gap_seconds) || 's' END AS delta_text,
  CASE WHEN is_anomaly THEN printf('%.1f', anomaly.implied_accel) || ' m/s²' END AS accel_text,
  CASE WHEN is_anomaly THEN printf('%.1f', anomaly.threshold) || ' m/s²' END AS threshold_text,
  CASE WHEN is_anomaly THEN anomaly.summary END AS summary
FROM feed"""

ANNOTATED_SQL = "WITH" + FLEET_VIEW + """
SELECT a.icao24, coalesce(a.callsign, 'UNKNOWN') AS callsign, a.velocity, a.heading, a.last_contact,
       a.longitude, a.latitude, f.icao24 IS NOT NULL AS is_anomaly,
       CASE WHEN f.icao24 IS NOT NULL THEN {
         'prev_velocity': f.prev_velocity, 'new_velocity': f.new_velocity, 'delta_v': f.delta_v,
         'time_gap_seconds': f.time_gap_seconds, 'implied_accel': f.implied_accel,
         'threshold': f.threshold, 'detected_at': f.detected_at} END AS anomaly
FROM active a LEFT JOIN flagged f USING (icao24)"""

# The fleet view at every 10 s tick of the live day (8,640 ticks).
FEED_TICKS = POSITION_SECTORS + """,
ticks AS (SELECT TIMESTAMPTZ '2026-03-02 00:00:00+00' + to_seconds(10 * k) AS tick
          FROM range(8640) r(k)),
shown AS (
  SELECT t.tick, l.icao24, l.last_contact, l.longitude, l.latitude, l.sector_code
  FROM ticks t JOIN located l ON l.last_contact <= t.tick AND l.last_contact >= t.tick - INTERVAL 30 SECOND
  QUALIFY row_number() OVER (PARTITION BY t.tick, l.icao24 ORDER BY l.last_contact DESC) = 1
),
marks AS (
  SELECT t.tick, a.icao24, a.detected_at, a.implied_accel
  FROM ticks t JOIN anomaly_events a ON a.detected_at <= t.tick AND a.detected_at >= t.tick - INTERVAL 300 SECOND
  QUALIFY row_number() OVER (PARTITION BY t.tick, a.icao24 ORDER BY a.detected_at DESC, a.last_contact DESC) = 1
),
history AS (
  SELECT s.tick, s.icao24, s.last_contact, s.longitude, s.latitude, s.sector_code,
         m.icao24 IS NOT NULL AS is_anomaly, m.implied_accel, m.detected_at
  FROM shown s LEFT JOIN marks m USING (tick, icao24)
)"""

FEED_HISTORY_SQL = "WITH" + FEED_TICKS + " SELECT * FROM history"

FLEET_COUNTS_HISTORY_SQL = "WITH" + FEED_TICKS + """
SELECT t.tick, count(h.icao24) AS active, count(h.icao24) FILTER (WHERE h.is_anomaly) AS flagged
FROM ticks t LEFT JOIN history h USING (tick) GROUP BY t.tick"""

AIRCRAFT_PROFILE_SQL = "WITH" + POSITION_SECTORS + "," + _PAIRS_CTE + "," + _EVIDENCE_CTE + """,
starts AS (SELECT icao24, CASE WHEN lag(last_contact) OVER w IS NULL
               OR epoch(last_contact) - epoch(lag(last_contact) OVER w) > 25 THEN 1 ELSE 0 END AS s
           FROM positions WINDOW w AS (PARTITION BY icao24 ORDER BY last_contact))
SELECT p.icao24, count(*) AS positions, min(last_contact) AS first_seen, max(last_contact) AS last_seen,
       (SELECT sum(s) FROM starts x WHERE x.icao24 = p.icao24) AS segments,
       (SELECT count(*) FROM evidence e WHERE e.icao24 = p.icao24) AS anomalies,
       (SELECT count(DISTINCT sector_code) FROM located l WHERE l.icao24 = p.icao24) AS sectors,
       count(DISTINCT callsign) AS callsigns
FROM positions p GROUP BY p.icao24"""

SECTOR_OCCUPANCY_SQL = "WITH" + FLEET_VIEW + """
SELECT b.sector_id, b.code AS sector_code, b.name AS sector_name, count(f.icao24) AS aircraft
FROM sector_box b LEFT JOIN feed f ON f.sector_code = b.code GROUP BY ALL"""

SHARED_ADDRESSES_SQL = "WITH" + EVIDENCE + """,
p AS (SELECT *, epoch(last_contact) - epoch(lag(last_contact) OVER w) AS gap,
        2 * 6371008.8 * asin(sqrt(least(1, pow(sin(radians(latitude - lag(latitude) OVER w) / 2), 2)
          + cos(radians(latitude)) * cos(radians(lag(latitude) OVER w))
            * pow(sin(radians(longitude - lag(longitude) OVER w) / 2), 2)))) AS metres
      FROM positions WINDOW w AS (PARTITION BY icao24 ORDER BY last_contact))
SELECT icao24, count(*) AS positions, count(*) FILTER (WHERE gap <= 25) AS pairs,
       count(*) FILTER (WHERE gap <= 25 AND metres / gap > 400) AS jumps,
       max(metres) FILTER (WHERE gap <= 25 AND metres / gap > 400) AS max_jump_m,
       count(DISTINCT callsign) AS callsigns,
       (SELECT count(*) FROM evidence e WHERE e.icao24 = p.icao24) AS anomalies
FROM p GROUP BY icao24 HAVING count(*) FILTER (WHERE gap <= 25 AND metres / gap > 400) > 0"""

ANOMALY_INCIDENTS_SQL = "WITH" + POSITION_SECTORS + "," + _PAIRS_CTE + "," + _EVIDENCE_CTE + """,
opened AS (SELECT *, CASE WHEN epoch(last_contact) - epoch(lag(last_contact) OVER w) <= 300 THEN 0 ELSE 1 END AS o
           FROM evidence WINDOW w AS (PARTITION BY icao24 ORDER BY last_contact)),
numbered AS (SELECT *, sum(o) OVER (PARTITION BY icao24 ORDER BY last_contact) AS n FROM opened),
incidents AS (SELECT icao24, min(prev_contact) AS started, max(last_contact) AS ended, count(*) AS events,
                first(prev_velocity ORDER BY last_contact) AS speed_before,
                last(new_velocity ORDER BY last_contact) AS speed_after, max(implied_accel) AS peak_accel,
                first(last_contact ORDER BY implied_accel DESC, last_contact) AS peak_at
              FROM numbered GROUP BY icao24, n)
SELECT i.*, l.sector_code FROM incidents i JOIN located l ON l.icao24 = i.icao24 AND l.last_contact = i.peak_at"""

_MORE = {
    "sector_occupancy_now": SECTOR_OCCUPANCY_SQL,
    "shared_addresses": SHARED_ADDRESSES_SQL,
    "anomaly_incidents": ANOMALY_INCIDENTS_SQL,
    "decode_vectors": DECODED_VECTORS_SQL,
    "ingest_snapshots": INGESTED_SNAPSHOTS_SQL,
    "ingest_stats": INGEST_COUNTS_SQL,
    "snapshot_quality": SNAPSHOT_QUALITY_SQL,
    "flight_feed": FLEET_VIEW_SQL,
    "fleet_summary": FLEET_COUNTS_SQL,
    "sector_fleet_summary": SECTOR_FLEET_SQL,
    "newest_anomaly": NEWEST_FLAGGED_SQL,
    "flight_report": FLIGHT_REPORT_SQL,
    "annotate_flights": ANNOTATED_SQL,
    "feed_history": FEED_HISTORY_SQL,
    "fleet_summary_history": FLEET_COUNTS_HISTORY_SQL,
    "aircraft_daily_summary": AIRCRAFT_PROFILE_SQL,
}


def reference_queries() -> dict[str, str]:
    """Query name -> reference SQL."""
    return {
        "load_state_vectors": STORED_POSITIONS_SQL,
        "within_bbox": WITHIN_BOX_SQL,
        "airborne_only": AIRBORNE_SQL,
        "normalize_positions": NORMALIZED_SQL,
        "dedupe_observations": FIRST_OBSERVATIONS_SQL,
        "rejected_vectors": REJECTIONS_SQL,
        "consecutive_pairs": CONSECUTIVE_PAIRS_SQL,
        "acceleration_outliers": ACCELERATION_OUTLIERS_SQL,
        "anomaly_evidence": ANOMALY_EVIDENCE_SQL,
        "detect_anomalies_backfill": BACKFILL_EVIDENCE_SQL,
        "detect_anomalies_cycle": CYCLE_EVIDENCE_SQL,
        "append_anomalies": APPENDED_ANOMALIES_SQL,
        "detection_stats": DETECTION_COUNTS_SQL,
        "missed_anomalies": MISSED_ANOMALIES_SQL,
        "threshold_sweep": THRESHOLD_SWEEP_SQL,
        "pair_gap_histogram": PAIR_GAP_HISTOGRAM_SQL,
        "recent_window": RECENT_POSITIONS_SQL,
        "latest_positions": ACTIVE_LATEST_SQL,
        "latest_anomalies": RECENT_ANOMALIES_SQL,
        "feed_changes": FEED_CHANGES_SQL,
        "anomaly_alerts": ALERT_LINES_SQL,
        "anomaly_hourly_counts": ANOMALY_HOURS_SQL,
        "repeat_offenders": REPEAT_OFFENDERS_SQL,
        "upgrade_legacy_positions": UPGRADED_LEGACY_SQL,
        "merge_legacy_positions": MERGED_LEGACY_SQL,
        "legacy_duplicates_report": LEGACY_DUPLICATES_SQL,
        "late_arrivals": LATE_ARRIVALS_SQL,
        "repoll_report": REPOLL_SQL,
        "reporting_gaps": TRACK_GAPS_SQL,
        "track_segments": TRACK_SEGMENTS_SQL,
        "callsign_changes": CALLSIGN_CHANGES_SQL,
        "hidden_flags": HIDDEN_FLAGS_SQL,
        "prune_history": PRUNE_COUNTS_SQL,
        "append_positions": APPENDED_POSITIONS_SQL,
        **_MORE,
    }
