WITH o AS (
  SELECT camera_id, ts,
         CASE WHEN s < 50 THEN 1 WHEN s < 100 THEN 2 WHEN s < 150 THEN 3 WHEN s < 200 THEN 4 ELSE 5 END AS grade,
         lag(ts) OVER w AS prev_ts,
         lag(CASE WHEN s < 50 THEN 1 WHEN s < 100 THEN 2 WHEN s < 150 THEN 3 WHEN s < 200 THEN 4 ELSE 5 END) OVER w AS prev_grade
  FROM (SELECT *, 10 * car + 4 * motorbike + 25 * bus + 25 * truck AS s FROM clean_observations)
  WINDOW w AS (PARTITION BY camera_id ORDER BY ts, "offset")
), c AS (
  SELECT camera_id, prev_grade AS from_grade, grade AS to_grade, CAST(count(*) AS BIGINT) AS transitions
  FROM o WHERE prev_ts IS NOT NULL AND epoch_us(ts) - epoch_us(prev_ts) <= 60000000 GROUP BY 1, 2, 3
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY camera_id, from_grade) AS share FROM c
