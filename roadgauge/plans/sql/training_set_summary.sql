WITH r AS (SELECT file_name, count(*) AS n FROM read_traffic_log GROUP BY 1),
s AS (SELECT file_name, greatest(n - 12, 0) AS m FROM r),
k AS (SELECT sum(m - (m * 2 + 9) // 10) AS train, sum((m * 2 + 9) // 10) AS validation FROM s)
SELECT 'train' AS split, CAST(train AS BIGINT) AS samples, CASE WHEN train > 0 THEN 12 END AS steps, CASE WHEN train > 0 THEN 6 END AS features FROM k
UNION ALL SELECT 'validation', CAST(validation AS BIGINT), CASE WHEN validation > 0 THEN 12 END, CASE WHEN validation > 0 THEN 6 END FROM k
UNION ALL SELECT 'all', CAST(train + validation AS BIGINT), CASE WHEN train + validation > 0 THEN 12 END, CASE WHEN train + validation > 0 THEN 6 END FROM k
