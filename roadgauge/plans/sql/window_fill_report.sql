WITH x AS (
  SELECT camera_id, epoch_us(ts) // 15000000 * 15000000 - k * 15000000 AS ws
  FROM clean_observations, range(12) t(k)
), n AS (SELECT camera_id, ws, count(*) AS n FROM x GROUP BY 1, 2)
SELECT camera_id, CAST(count(*) FILTER (WHERE n < 12) AS BIGINT) AS short_windows,
       CAST(count(*) FILTER (WHERE n = 12) AS BIGINT) AS complete_windows,
       CAST(count(*) FILTER (WHERE n > 12) AS BIGINT) AS over_windows
FROM n GROUP BY 1
