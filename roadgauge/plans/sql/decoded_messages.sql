-- Every broker record decoded into the canonical observation row.
WITH raw AS (
  SELECT topic, "partition", "offset", kafka_ts, key, value,
         CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS v
  FROM messages
), typed AS (
  SELECT *,
         CASE WHEN v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT' THEN json_keys(v) END AS ks
  FROM raw
), shaped AS (
  SELECT *,
         CASE WHEN list_contains(ks, 'timestamp_utc') THEN 'nested'
              WHEN list_contains(ks, 'time') THEN 'flat' END AS shape
  FROM typed
), fields AS (
  SELECT topic, "partition", "offset", kafka_ts,
         CASE WHEN key IS NOT NULL THEN decode(key) END AS camera_id, shape,
         CASE WHEN shape = 'nested' AND json_type(v, '$.location') = 'VARCHAR' THEN json_extract_string(v, '$.location') END AS location,
         CASE WHEN shape = 'nested' AND json_type(v, '$.timestamp_utc') = 'VARCHAR' THEN json_extract_string(v, '$.timestamp_utc')
              WHEN shape = 'flat' AND json_type(v, '$.time') = 'VARCHAR' THEN json_extract_string(v, '$.time') END AS ts_text,
         CASE WHEN shape = 'nested' AND json_type(v, '$.vehicle_details.car') IN ('UBIGINT', 'BIGINT') THEN json_extract(v, '$.vehicle_details.car')::BIGINT
              WHEN shape = 'flat' AND json_type(v, '$.car') IN ('UBIGINT', 'BIGINT') THEN json_extract(v, '$.car')::BIGINT END AS car,
         CASE WHEN shape = 'nested' AND json_type(v, '$.vehicle_details.motorbike') IN ('UBIGINT', 'BIGINT') THEN json_extract(v, '$.vehicle_details.motorbike')::BIGINT
              WHEN shape = 'flat' AND json_type(v, '$.motorbike') IN ('UBIGINT', 'BIGINT') THEN json_extract(v, '$.motorbike')::BIGINT END AS motorbike,
         CASE WHEN shape = 'nested' AND json_type(v, '$.vehicle_details.bus') IN ('UBIGINT', 'BIGINT') THEN json_extract(v, '$.vehicle_details.bus')::BIGINT
              WHEN shape = 'flat' AND json_type(v, '$.bus') IN ('UBIGINT', 'BIGINT') THEN json_extract(v, '$.bus')::BIGINT END AS bus,
         CASE WHEN shape = 'nested' AND json_type(v, '$.vehicle_details.truck') IN ('UBIGINT', 'BIGINT') THEN json_extract(v, '$.vehicle_details.truck')::BIGINT
              WHEN shape = 'flat' AND json_type(v, '$.truck') IN ('UBIGINT', 'BIGINT') THEN json_extract(v, '$.truck')::BIGINT END AS truck,
         CASE WHEN shape = 'nested' AND json_type(v, '$.total_vehicles') IN ('UBIGINT', 'BIGINT') THEN json_extract(v, '$.total_vehicles')::BIGINT
              WHEN shape = 'flat' AND json_type(v, '$.total') IN ('UBIGINT', 'BIGINT') THEN json_extract(v, '$.total')::BIGINT END AS total_vehicles,
         CASE WHEN shape = 'nested' AND json_type(v, '$.traffic_status') IN ('UBIGINT', 'BIGINT') THEN json_extract(v, '$.traffic_status')::BIGINT
              WHEN shape = 'flat' AND json_type(v, '$.status') IN ('UBIGINT', 'BIGINT') THEN json_extract(v, '$.status')::BIGINT END AS traffic_status,
         key, value
  FROM shaped
), decoded AS (
  SELECT topic, "partition", "offset", kafka_ts, camera_id, shape, location,
         CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
              THEN TRY_CAST(CASE WHEN regexp_matches(ts_text, '(Z|[+-]\d{2}:\d{2})$') THEN ts_text ELSE ts_text || 'Z' END AS TIMESTAMPTZ) END AS ts,
         CAST(CASE WHEN car BETWEEN -2147483648 AND 2147483647 THEN car END AS INTEGER) AS car,
         CAST(CASE WHEN motorbike BETWEEN -2147483648 AND 2147483647 THEN motorbike END AS INTEGER) AS motorbike,
         CAST(CASE WHEN bus BETWEEN -2147483648 AND 2147483647 THEN bus END AS INTEGER) AS bus,
         CAST(CASE WHEN truck BETWEEN -2147483648 AND 2147483647 THEN truck END AS INTEGER) AS truck,
         CAST(CASE WHEN total_vehicles BETWEEN -2147483648 AND 2147483647 THEN total_vehicles END AS INTEGER) AS total_vehicles,
         CAST(CASE WHEN traffic_status BETWEEN -2147483648 AND 2147483647 THEN traffic_status END AS INTEGER) AS traffic_status,
         key, value
  FROM fields
)
SELECT *, (camera_id IS NOT NULL AND ts IS NOT NULL AND car IS NOT NULL AND motorbike IS NOT NULL
           AND bus IS NOT NULL AND truck IS NOT NULL) AS is_valid
FROM decoded
