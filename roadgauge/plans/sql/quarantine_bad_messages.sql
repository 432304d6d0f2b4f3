SELECT topic, "partition", "offset",
       CASE WHEN m.key IS NULL THEN 'no_key'
            WHEN m.value IS NULL THEN 'no_value'
            WHEN NOT json_valid(decode(m.value)) OR json_type(decode(m.value)) <> 'OBJECT' THEN 'bad_json'
            WHEN shape IS NULL THEN 'unknown_shape'
            WHEN ts IS NULL THEN 'bad_time'
            ELSE 'bad_counts' END AS reason,
       CASE WHEN m.value IS NOT NULL THEN decode(m.value) END AS raw_value
FROM decoded_messages m WHERE NOT is_valid
