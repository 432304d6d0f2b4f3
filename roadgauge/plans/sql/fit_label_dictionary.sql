SELECT CAST(row_number() OVER (ORDER BY traffic_status) - 1 AS INTEGER) AS label_index, traffic_status AS label
FROM (SELECT DISTINCT traffic_status FROM read_traffic_log)
