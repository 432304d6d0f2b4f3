WITH r AS (SELECT car::DOUBLE AS f0, motorbike::DOUBLE AS f1, bus::DOUBLE AS f2, truck::DOUBLE AS f3,
                  hour(ts AT TIME ZONE 'UTC')::DOUBLE AS f4, (isodow(ts AT TIME ZONE 'UTC') - 1)::DOUBLE AS f5
           FROM read_traffic_log),
s AS (SELECT avg(f0) m0, stddev_pop(f0) s0, avg(f1) m1, stddev_pop(f1) s1, avg(f2) m2, stddev_pop(f2) s2,
             avg(f3) m3, stddev_pop(f3) s3, avg(f4) m4, stddev_pop(f4) s4, avg(f5) m5, stddev_pop(f5) s5 FROM r)
SELECT * FROM (
  SELECT 'car' AS feature, 0 AS position, m0 AS mean, CASE WHEN s0 = 0 THEN 1.0 ELSE s0 END AS scale FROM s UNION ALL
  SELECT 'motorbike', 1, m1, CASE WHEN s1 = 0 THEN 1.0 ELSE s1 END FROM s UNION ALL
  SELECT 'bus', 2, m2, CASE WHEN s2 = 0 THEN 1.0 ELSE s2 END FROM s UNION ALL
  SELECT 'truck', 3, m3, CASE WHEN s3 = 0 THEN 1.0 ELSE s3 END FROM s UNION ALL
  SELECT 'hour', 4, m4, CASE WHEN s4 = 0 THEN 1.0 ELSE s4 END FROM s UNION ALL
  SELECT 'dayofweek', 5, m5, CASE WHEN s5 = 0 THEN 1.0 ELSE s5 END FROM s)
