WITH c AS (
  SELECT *, trim(regexp_replace(nfc_normalize(location), '\s+', ' ', 'g')) AS location_clean FROM cameras
)
SELECT camera_id, location_clean,
       location <> regexp_replace(location, '^\s+|\s+$', '', 'g') AS location_untrimmed,
       regexp_matches(location, '\p{L}') AND location = upper(location) AS location_upper,
       district IS NULL AS district_missing, latitude IS NULL AS latitude_missing,
       coalesce(NOT (latitude BETWEEN -90 AND 90) OR NOT (longitude BETWEEN -180 AND 180), false) AS coords_out_of_range,
       CAST(count(*) OVER (PARTITION BY lower(location_clean)) - 1 AS BIGINT) AS location_shared
FROM c
