WITH o AS (
  SELECT DISTINCT frame_id, camera_id,
         CASE WHEN image_url IS NULL OR image_url = '' THEN 'no_url'
              WHEN error IS NULL AND coalesce(content[1:2] = '\xFF\xD8'::BLOB, false) THEN 'ok'
              WHEN error IS NULL THEN 'undecodable' WHEN error = 'timeout' THEN 'timeout'
              WHEN http_status BETWEEN 400 AND 599 THEN 'http_error' ELSE 'other_error' END AS outcome, attempts
  FROM frames
)
SELECT o.camera_id, bool_or(c.camera_id IS NOT NULL) AS registered, CAST(count(*) AS BIGINT) AS frames,
       CAST(count(*) FILTER (WHERE outcome = 'ok') AS BIGINT) AS ok,
       CAST(count(*) FILTER (WHERE outcome = 'no_url') AS BIGINT) AS no_url,
       CAST(count(*) FILTER (WHERE outcome = 'undecodable') AS BIGINT) AS undecodable,
       CAST(count(*) FILTER (WHERE outcome = 'timeout') AS BIGINT) AS timeout,
       CAST(count(*) FILTER (WHERE outcome = 'http_error') AS BIGINT) AS http_error,
       CAST(count(*) FILTER (WHERE outcome = 'other_error') AS BIGINT) AS other_error,
       CAST(sum(attempts) AS BIGINT) AS attempts,
       count(*) FILTER (WHERE outcome = 'ok') / count(*) AS ok_share
FROM o LEFT JOIN cameras c ON o.camera_id = c.camera_id GROUP BY 1
