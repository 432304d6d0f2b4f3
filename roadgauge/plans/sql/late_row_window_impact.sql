WITH x AS (
  SELECT camera_id, epoch_us(ts) // 15000000 * 15000000 - k * 15000000 AS ws,
         epoch_us(kafka_ts) - epoch_us(ts) > 60000000 AS late
  FROM clean_observations, range(12) t(k)
), n AS (SELECT camera_id, ws, count(*) AS n_all, count(*) FILTER (WHERE NOT late) AS n_on FROM x GROUP BY 1, 2)
SELECT camera_id, CAST(count(*) FILTER (WHERE n_all = 12) AS BIGINT) AS complete_all,
       CAST(count(*) FILTER (WHERE n_on = 12) AS BIGINT) AS complete_on_time,
       CAST(count(*) FILTER (WHERE (n_all = 12) <> (n_on = 12)) AS BIGINT) AS changed
FROM n GROUP BY 1
