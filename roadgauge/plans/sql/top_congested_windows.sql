WITH x AS (
  SELECT camera_id, epoch_us(ts) // 15000000 * 15000000 - k * 15000000 AS ws, car + motorbike + bus + truck AS v,
         CASE WHEN 10 * car + 4 * motorbike + 25 * bus + 25 * truck < 50 THEN 1
              WHEN 10 * car + 4 * motorbike + 25 * bus + 25 * truck < 100 THEN 2
              WHEN 10 * car + 4 * motorbike + 25 * bus + 25 * truck < 150 THEN 3
              WHEN 10 * car + 4 * motorbike + 25 * bus + 25 * truck < 200 THEN 4 ELSE 5 END AS g
  FROM clean_observations, range(12) t(k)
), w AS (SELECT camera_id, ws, count(*) AS n, CAST(sum(v) AS BIGINT) AS total_vehicles, max(g) AS max_grade FROM x GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY camera_id ORDER BY total_vehicles DESC, ws) AS rank FROM w WHERE n = 12)
SELECT camera_id, CAST(rank AS INTEGER) AS rank, make_timestamp(ws)::TIMESTAMPTZ AS window_start, total_vehicles, max_grade
FROM r WHERE rank <= 3
