WITH g AS (
  SELECT DISTINCT frame_id, camera_id, captured_at FROM frames
  WHERE error IS NULL AND image_url IS NOT NULL AND image_url <> '' AND content[1:2] = '\xFF\xD8'::BLOB
), b AS (SELECT DISTINCT frame_id, box_no, class_id FROM detections)
SELECT g.frame_id, camera_id, captured_at,
       CAST(count(*) FILTER (WHERE class_id = 2) AS INTEGER) AS car,
       CAST(count(*) FILTER (WHERE class_id = 3) AS INTEGER) AS motorbike,
       CAST(count(*) FILTER (WHERE class_id = 5) AS INTEGER) AS bus,
       CAST(count(*) FILTER (WHERE class_id = 7) AS INTEGER) AS truck,
       CAST(count(*) FILTER (WHERE class_id IS NOT NULL AND class_id NOT IN (2, 3, 5, 7)) AS INTEGER) AS other_boxes
FROM g LEFT JOIN b ON g.frame_id = b.frame_id GROUP BY 1, 2, 3
