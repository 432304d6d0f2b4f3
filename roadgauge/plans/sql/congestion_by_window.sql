WITH x AS (
  SELECT camera_id, epoch_us(ts) // 15000000 * 15000000 - k * 15000000 AS ws, ts, car, motorbike, bus, truck, traffic_status,
         10 * car + 4 * motorbike + 25 * bus + 25 * truck AS s
  FROM clean_observations, range(12) t(k)
), g AS (
  SELECT camera_id, ws, count(*) AS n, sum(car + motorbike + bus + truck) AS total,
         arg_max(CASE WHEN s < 50 THEN 1 WHEN s < 100 THEN 2 WHEN s < 150 THEN 3 WHEN s < 200 THEN 4 ELSE 5 END,
                 (ts, car, motorbike, bus, truck, traffic_status)) AS latest_grade,
         max(CASE WHEN s < 50 THEN 1 WHEN s < 100 THEN 2 WHEN s < 150 THEN 3 WHEN s < 200 THEN 4 ELSE 5 END) AS max_grade
  FROM x GROUP BY 1, 2
)
SELECT camera_id, make_timestamp(ws)::TIMESTAMPTZ AS window_start, make_timestamp(ws + 180000000)::TIMESTAMPTZ AS window_end,
       CAST(total AS BIGINT) AS total_vehicles, latest_grade, max_grade
FROM g WHERE n = 12
