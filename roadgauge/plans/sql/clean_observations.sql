-- Valid observations, one per distinct (key bytes, value bytes): the copy with the lowest (kafka_ts, partition, offset).
SELECT topic, "partition", "offset", kafka_ts, camera_id, location, ts, car, motorbike, bus, truck, total_vehicles, traffic_status
FROM (
  SELECT *, row_number() OVER (PARTITION BY key, value ORDER BY kafka_ts, "partition", "offset") AS rn
  FROM decoded_messages WHERE is_valid
) WHERE rn = 1
