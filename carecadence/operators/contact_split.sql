-- Each distinct telecom value with its one or two digit runs and their
-- international forms (country code after one leading zero is dropped).
WITH v AS (
  SELECT DISTINCT telecom FROM (
    SELECT CASE WHEN json_type(t, '$.value') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
                ELSE json_extract_string(t, '$.value') END AS telecom
    FROM (SELECT unnest(telecoms) AS t FROM observations)
  ) WHERE telecom IS NOT NULL
),
m AS (
  SELECT telecom,
         CASE WHEN regexp_full_match(telecom, '[\s\p{{Z}}]*\p{{Nd}}+(?:[\s\p{{Z}}]*[|,; ][\s\p{{Z}}]*\p{{Nd}}+)?[\s\p{{Z}}]*')
              THEN regexp_extract(telecom, '^[\s\p{{Z}}]*(\p{{Nd}}+)', 1) ELSE '' END AS mobile,
         CASE WHEN regexp_full_match(telecom, '[\s\p{{Z}}]*\p{{Nd}}+[\s\p{{Z}}]*[|,; ][\s\p{{Z}}]*\p{{Nd}}+[\s\p{{Z}}]*')
              THEN regexp_extract(telecom, '(\p{{Nd}}+)[\s\p{{Z}}]*$', 1) END AS mobile2
  FROM v
)
SELECT telecom, mobile, mobile2,
       CASE WHEN mobile = '' THEN NULL WHEN starts_with(mobile, '62') THEN mobile
            ELSE '62' || CASE WHEN starts_with(mobile, '0') THEN substr(mobile, 2) ELSE mobile END END AS to_number,
       CASE WHEN mobile2 IS NULL OR mobile2 = '' THEN NULL WHEN starts_with(mobile2, '62') THEN mobile2
            ELSE '62' || CASE WHEN starts_with(mobile2, '0') THEN substr(mobile2, 2) ELSE mobile2 END END AS to_number2
FROM m
