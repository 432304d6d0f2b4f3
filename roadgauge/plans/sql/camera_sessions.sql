WITH o AS (
  SELECT camera_id, ts, "offset",
         lag(ts) OVER (PARTITION BY camera_id ORDER BY ts, "offset") AS prev_ts
  FROM clean_observations
), s AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR epoch_us(ts) - epoch_us(prev_ts) > 60000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY camera_id ORDER BY ts, "offset" ROWS UNBOUNDED PRECEDING) AS session_no
  FROM o
), g AS (
  SELECT camera_id, CAST(session_no AS INTEGER) AS session_no, min(ts) AS start_ts, max(ts) AS end_ts,
         CAST(count(*) AS BIGINT) AS observations FROM s GROUP BY 1, 2
)
SELECT *, CAST(floor((epoch_us(end_ts) - epoch_us(start_ts)) / 15000000) + 1 AS BIGINT) AS expected_cycles,
       CAST(greatest(floor((epoch_us(end_ts) - epoch_us(start_ts)) / 15000000) + 1 - observations, 0) AS BIGINT) AS missing_cycles
FROM g
