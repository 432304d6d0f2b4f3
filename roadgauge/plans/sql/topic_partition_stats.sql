SELECT topic, "partition", CAST(count(*) AS BIGINT) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       CAST(count(*) FILTER (WHERE key IS NULL) AS BIGINT) AS null_keys,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_values,
       min(kafka_ts) AS first_kafka_ts, max(kafka_ts) AS last_kafka_ts
FROM messages GROUP BY 1, 2
