SELECT camera_id, d AS local_date, isodow(d) IN (6, 7) AS is_weekend, CAST(count(*) AS BIGINT) AS observations,
       CAST(sum(car) AS BIGINT) AS car, CAST(sum(motorbike) AS BIGINT) AS motorbike, CAST(sum(bus) AS BIGINT) AS bus,
       CAST(sum(truck) AS BIGINT) AS truck, CAST(sum(car + motorbike + bus + truck) AS BIGINT) AS total,
       max(CASE WHEN s < 50 THEN 1 WHEN s < 100 THEN 2 WHEN s < 150 THEN 3 WHEN s < 200 THEN 4 ELSE 5 END) AS max_grade
FROM (SELECT *, CAST((ts AT TIME ZONE 'UTC') + INTERVAL 7 HOUR AS DATE) AS d,
             10 * car + 4 * motorbike + 25 * bus + 25 * truck AS s FROM clean_observations)
GROUP BY 1, 2
