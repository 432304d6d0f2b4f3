SELECT CAST(row_number() OVER (ORDER BY ts, file_name, line_no) AS INTEGER) AS rank, file_name, line_no, ts,
       car, motorbike, bus, truck, CAST(hour(ts AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       CAST(isodow(ts AT TIME ZONE 'UTC') - 1 AS INTEGER) AS dayofweek, traffic_status
FROM read_traffic_log ORDER BY ts, file_name, line_no LIMIT 5
