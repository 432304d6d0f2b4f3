SELECT camera_id, CAST(hour((ts AT TIME ZONE 'UTC') + INTERVAL 7 HOUR) AS INTEGER) AS local_hour,
       CAST(count(*) AS BIGINT) AS observations, avg(car + motorbike + bus + truck) AS mean_total,
       avg((10 * car + 4 * motorbike + 25 * bus + 25 * truck) / 10.0) AS mean_score,
       avg(CASE WHEN 10 * car + 4 * motorbike + 25 * bus + 25 * truck >= 150 THEN 1.0 ELSE 0.0 END) AS heavy_share
FROM clean_observations GROUP BY 1, 2
