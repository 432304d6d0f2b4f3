WITH g AS (
  SELECT DISTINCT frame_id, camera_id, captured_at FROM frames
  WHERE error IS NULL AND image_url IS NOT NULL AND image_url <> '' AND content[1:2] = '\xFF\xD8'::BLOB
), b AS (SELECT DISTINCT frame_id, box_no, class_id FROM detections),
c AS (
  SELECT g.frame_id, g.camera_id, captured_at AS ts,
         CAST(count(*) FILTER (WHERE class_id = 2) AS INTEGER) AS car,
         CAST(count(*) FILTER (WHERE class_id = 3) AS INTEGER) AS motorbike,
         CAST(count(*) FILTER (WHERE class_id = 5) AS INTEGER) AS bus,
         CAST(count(*) FILTER (WHERE class_id = 7) AS INTEGER) AS truck
  FROM g LEFT JOIN b ON g.frame_id = b.frame_id GROUP BY 1, 2, 3
)
SELECT c.frame_id, c.camera_id, cam.location, ts, car, motorbike, bus, truck, car + motorbike + bus + truck AS total_vehicles,
       CASE WHEN 10 * car + 4 * motorbike + 25 * bus + 25 * truck < 50 THEN 1
            WHEN 10 * car + 4 * motorbike + 25 * bus + 25 * truck < 100 THEN 2
            WHEN 10 * car + 4 * motorbike + 25 * bus + 25 * truck < 150 THEN 3
            WHEN 10 * car + 4 * motorbike + 25 * bus + 25 * truck < 200 THEN 4 ELSE 5 END AS traffic_status
FROM c LEFT JOIN cameras cam ON c.camera_id = cam.camera_id
