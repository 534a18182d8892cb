-- Per called number: distinct calls, calls not answered 200, and the latest answer.
WITH d AS (SELECT DISTINCT * FROM send_attempts),
latest AS (
  SELECT mobile, status_code,
         row_number() OVER (PARTITION BY mobile ORDER BY attempted_at DESC, status_code ASC NULLS LAST) AS rn
  FROM d
)
SELECT d.mobile, count(*) AS attempts,
       count(*) FILTER (WHERE d.status_code IS NULL OR d.status_code <> 200) AS failures,
       any_value(l.status_code) AS last_status_code
FROM d JOIN latest l ON d.mobile = l.mobile AND l.rn = 1
GROUP BY d.mobile
