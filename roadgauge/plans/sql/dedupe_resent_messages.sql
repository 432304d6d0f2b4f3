SELECT topic, decode(key) AS camera_id, decode(value) AS value_text, CAST(count(*) AS BIGINT) AS copies,
       min(kafka_ts) AS first_kafka_ts, max(kafka_ts) AS last_kafka_ts
FROM messages WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY topic, key, value HAVING count(*) > 1
