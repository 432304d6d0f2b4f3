WITH o AS (
  SELECT camera_id, ts, "offset", s,
         CASE WHEN s < 50 THEN 1 WHEN s < 100 THEN 2 WHEN s < 150 THEN 3 WHEN s < 200 THEN 4 ELSE 5 END AS grade
  FROM (SELECT *, 10 * car + 4 * motorbike + 25 * bus + 25 * truck AS s FROM clean_observations)
), p AS (
  SELECT *, grade >= 4 AS heavy, lag(ts) OVER w AS prev_ts, lag(grade >= 4) OVER w AS prev_heavy
  FROM o WINDOW w AS (PARTITION BY camera_id ORDER BY ts, "offset")
), r AS (
  SELECT *, sum(CASE WHEN heavy AND (prev_ts IS NULL OR NOT prev_heavy OR epoch_us(ts) - epoch_us(prev_ts) > 60000000)
                     THEN 1 ELSE 0 END) OVER (PARTITION BY camera_id ORDER BY ts, "offset" ROWS UNBOUNDED PRECEDING) AS run_no
  FROM p
), e AS (
  SELECT camera_id, run_no, min(ts) AS start_ts, max(ts) AS end_ts, CAST(count(*) AS BIGINT) AS observations,
         max(grade) AS peak_grade, avg(s / 10.0) AS mean_score
  FROM r WHERE heavy GROUP BY 1, 2 HAVING count(*) >= 4
)
SELECT camera_id, CAST(row_number() OVER (PARTITION BY camera_id ORDER BY start_ts) AS INTEGER) AS episode_no,
       start_ts, end_ts, observations, peak_grade, mean_score
FROM e
