SELECT DISTINCT frame_id, box_no, class_id,
       CASE class_id WHEN 2 THEN 'car' WHEN 3 THEN 'motorbike' WHEN 5 THEN 'bus' WHEN 7 THEN 'truck' END AS vehicle,
       confidence, bbox
FROM detections WHERE class_id IN (2, 3, 5, 7)
