SELECT camera_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS observations,
       CAST(count(*) FILTER (WHERE epoch_us(kafka_ts) - epoch_us(ts) > 60000000) AS BIGINT) AS late,
       max((epoch_us(kafka_ts) - epoch_us(ts)) / 1000000.0) AS max_delay_s
FROM clean_observations GROUP BY 1, 2
