SELECT topic, "partition", "offset", camera_id, ts, total_vehicles, computed_total, traffic_status,
       score_tenths / 10.0 AS score, computed_grade
FROM (
  SELECT *, car + motorbike + bus + truck AS computed_total,
         10 * car + 4 * motorbike + 25 * bus + 25 * truck AS score_tenths,
         CASE WHEN 10 * car + 4 * motorbike + 25 * bus + 25 * truck < 50 THEN 1
              WHEN 10 * car + 4 * motorbike + 25 * bus + 25 * truck < 100 THEN 2
              WHEN 10 * car + 4 * motorbike + 25 * bus + 25 * truck < 150 THEN 3
              WHEN 10 * car + 4 * motorbike + 25 * bus + 25 * truck < 200 THEN 4 ELSE 5 END AS computed_grade
  FROM clean_observations
) WHERE total_vehicles IS DISTINCT FROM computed_total OR traffic_status IS DISTINCT FROM computed_grade
