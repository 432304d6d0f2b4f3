SELECT topic, CAST(kafka_ts AT TIME ZONE 'UTC' AS DATE) AS day, coalesce(shape, 'other') AS shape,
       CAST(count(*) AS BIGINT) AS records, CAST(count(*) FILTER (WHERE is_valid) AS BIGINT) AS valid
FROM decoded_messages GROUP BY 1, 2, 3
