SELECT camera_id, CAST(v AS BIGINT) AS vehicles,
       CASE WHEN v <> 0 THEN c / v END AS car_share, CASE WHEN v <> 0 THEN m / v END AS motorbike_share,
       CASE WHEN v <> 0 THEN b / v END AS bus_share, CASE WHEN v <> 0 THEN t / v END AS truck_share
FROM (SELECT camera_id, sum(car)::DOUBLE AS c, sum(motorbike)::DOUBLE AS m, sum(bus)::DOUBLE AS b, sum(truck)::DOUBLE AS t,
             sum(car + motorbike + bus + truck)::DOUBLE AS v FROM clean_observations GROUP BY 1)
