WITH h AS (
  SELECT camera_id, CAST(hour((ts AT TIME ZONE 'UTC') + INTERVAL 7 HOUR) AS INTEGER) AS local_hour,
         CAST(count(*) AS BIGINT) AS observations, avg(car + motorbike + bus + truck) AS mean_total
  FROM clean_observations GROUP BY 1, 2
)
SELECT camera_id, arg_max(local_hour, (mean_total, -local_hour)) AS local_hour, max(mean_total) AS mean_total,
       arg_max(observations, (mean_total, -local_hour)) AS observations, CAST(count(*) AS INTEGER) AS hours_seen
FROM h GROUP BY 1
