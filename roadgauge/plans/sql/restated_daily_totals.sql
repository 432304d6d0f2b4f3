WITH o AS (
  SELECT camera_id, CAST((ts AT TIME ZONE 'UTC') + INTERVAL 7 HOUR AS DATE) AS local_date,
         CAST((kafka_ts AT TIME ZONE 'UTC') + INTERVAL 7 HOUR AS DATE) AS arrived, car + motorbike + bus + truck AS v
  FROM clean_observations
), runs AS (SELECT DISTINCT camera_id, local_date, arrived AS run_date FROM o WHERE arrived > local_date)
SELECT camera_id, local_date, run_date, CAST(count(*) FILTER (arrived = run_date) AS BIGINT) AS late_observations,
       CAST(coalesce(sum(v) FILTER (arrived < run_date), 0) AS BIGINT) AS previous_total,
       CAST(sum(v) FILTER (arrived <= run_date) AS BIGINT) AS new_total
FROM runs JOIN o USING (camera_id, local_date)
GROUP BY 1, 2, 3
