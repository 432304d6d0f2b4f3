SELECT DISTINCT frame_id, camera_id, captured_at,
       CASE WHEN image_url IS NULL OR image_url = '' THEN 'no_url'
            WHEN error IS NULL AND coalesce(content[1:2] = '\xFF\xD8'::BLOB, false) THEN 'ok'
            WHEN error IS NULL THEN 'undecodable'
            WHEN error = 'timeout' THEN 'timeout'
            WHEN http_status BETWEEN 400 AND 599 THEN 'http_error'
            ELSE 'other_error' END AS outcome,
       attempts, http_status, CAST(octet_length(content) AS BIGINT) AS content_bytes
FROM frames
