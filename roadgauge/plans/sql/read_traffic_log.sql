WITH d AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM log_lines),
b AS (
  SELECT * FROM d
  WHERE line <> 'bus,car,location,motorbike,timestamp_utc,total_vehicles,traffic_status,truck'
    AND NOT regexp_full_match(line, '\s*')
), f AS (
  SELECT *, regexp_extract(line, '^' || repeat('("(?:[^"]|"")*"|[^,"]*),', 7) || '("(?:[^"]|"")*"|[^,"]*)$',
                           ['bus', 'car', 'location', 'motorbike', 'timestamp_utc', 'total_vehicles', 'traffic_status', 'truck']) AS r,
         regexp_full_match(line, repeat('("(?:[^"]|"")*"|[^,"]*),', 7) || '("(?:[^"]|"")*"|[^,"]*)') AS ok
  FROM b
), u AS (
  SELECT file_name, line_no,
         CASE WHEN starts_with(r.location, '"') THEN replace(r.location[2:-2], '""', '"') ELSE r.location END AS location,
         r.timestamp_utc AS t,
         CASE WHEN regexp_full_match(r.bus, '[0-9]+') THEN TRY_CAST(r.bus AS INTEGER) END AS bus,
         CASE WHEN regexp_full_match(r.car, '[0-9]+') THEN TRY_CAST(r.car AS INTEGER) END AS car,
         CASE WHEN regexp_full_match(r.motorbike, '[0-9]+') THEN TRY_CAST(r.motorbike AS INTEGER) END AS motorbike,
         CASE WHEN regexp_full_match(r.truck, '[0-9]+') THEN TRY_CAST(r.truck AS INTEGER) END AS truck,
         CASE WHEN regexp_full_match(r.total_vehicles, '[0-9]+') THEN TRY_CAST(r.total_vehicles AS INTEGER) END AS total_vehicles,
         CASE WHEN regexp_full_match(r.traffic_status, '[0-9]+') THEN TRY_CAST(r.traffic_status AS INTEGER) END AS traffic_status
  FROM f WHERE ok
), v AS (
  SELECT *, CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                 THEN TRY_CAST(CASE WHEN regexp_matches(t, '(Z|[+-]\d{2}:\d{2})$') THEN t ELSE t || 'Z' END AS TIMESTAMPTZ) END AS ts
  FROM u
)
SELECT file_name, line_no, location, ts, car, motorbike, bus, truck, total_vehicles, traffic_status
FROM v
WHERE bus IS NOT NULL AND car IS NOT NULL AND motorbike IS NOT NULL AND truck IS NOT NULL
  AND total_vehicles IS NOT NULL AND traffic_status IS NOT NULL AND length(location) > 0 AND ts IS NOT NULL
