WITH o AS (
  SELECT camera_id, district, ts, 10 * car + 4 * motorbike + 25 * bus + 25 * truck >= 150 AS heavy,
         epoch_us(lead(ts) OVER (PARTITION BY camera_id ORDER BY ts, topic, "partition", "offset")) - epoch_us(ts) AS gap
  FROM clean_observations JOIN (SELECT camera_id, district FROM cameras) USING (camera_id)
), h AS (SELECT *, CASE WHEN gap <= 60000000 THEN gap ELSE 15000000 END AS us FROM o)
SELECT district, CAST((ts AT TIME ZONE 'UTC') + INTERVAL 7 HOUR AS DATE) AS local_date, count(DISTINCT camera_id) AS cameras,
       CAST(sum(us) AS BIGINT) / 60e6 AS observed_minutes, CAST(coalesce(sum(us) FILTER (heavy), 0) AS BIGINT) / 60e6 AS heavy_minutes
FROM h GROUP BY 1, 2
