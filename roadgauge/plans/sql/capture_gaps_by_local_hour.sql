WITH f AS (
  SELECT camera_id, epoch_us(captured_at) + 25200000000 AS a,
         epoch_us(lead(captured_at) OVER (PARTITION BY camera_id ORDER BY captured_at, frame_id)) + 25200000000 AS b
  FROM (SELECT DISTINCT frame_id, camera_id, captured_at FROM frames)
), parts AS (
  SELECT camera_id, a // 3600000000 % 24 AS h, 1 AS gap, b - a AS len, 0 AS us FROM f WHERE b IS NOT NULL
  UNION ALL
  SELECT camera_id, k % 24, 0, 0, least(b, (k + 1) * 3600000000) - greatest(a, k * 3600000000)
  FROM (SELECT *, unnest(range(a // 3600000000, b // 3600000000 + 1)) AS k FROM f WHERE b - a > 60000000)
)
SELECT camera_id, CAST(h AS INTEGER) AS local_hour, CAST(sum(gap) AS BIGINT) AS gaps,
       count(*) FILTER (len BETWEEN 16000000 AND 60000000) AS slow, count(*) FILTER (len > 60000000) AS breaks,
       CAST(sum(us) AS BIGINT) / 1e6 AS silent_s
FROM parts WHERE gap = 1 OR us > 0
GROUP BY 1, 2
