SELECT camera_id, rush_rows, other_rows, rush_mean_total, other_mean_total,
       CASE WHEN other_mean_total <> 0 THEN rush_mean_total / other_mean_total END AS ratio
FROM (
  SELECT camera_id, CAST(count(*) FILTER (WHERE rush) AS BIGINT) AS rush_rows,
         CAST(count(*) FILTER (WHERE NOT rush) AS BIGINT) AS other_rows,
         avg(v) FILTER (WHERE rush) AS rush_mean_total, avg(v) FILTER (WHERE NOT rush) AS other_mean_total
  FROM (SELECT camera_id, car + motorbike + bus + truck AS v,
               isodow(lt) <= 5 AND hour(lt) IN (7, 8, 16, 17, 18) AS rush
        FROM (SELECT *, (ts AT TIME ZONE 'UTC') + INTERVAL 7 HOUR AS lt FROM clean_observations))
  GROUP BY 1)
