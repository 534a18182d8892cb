-- One row per pregnancy. Starts come from LMP dates and from weeks reported at a visit; week
-- differences count the Sundays crossed.
WITH seen AS (
  SELECT *, CASE WHEN regexp_full_match(visit_date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                 THEN CAST(try_strptime(visit_date, '%Y-%m-%d') AS DATE) END AS visit
  FROM observations WHERE patient_id IS NOT NULL
),
comp AS (
  SELECT patient_id, visit, json_extract_string(c, '$.code.coding[0].code') AS code,
         json_extract(c, '$.valueDateTime') AS lmp, json_extract(c, '$.valueQuantity.value') AS weeks
  FROM (SELECT patient_id, visit, unnest(components) AS c FROM seen WHERE active = 'true' OR active IS NULL)
  WHERE json_extract_string(c, '$.code.coding[0].system') = '{code_system}'
),
given AS (
  SELECT patient_id, visit, json_extract_string(lmp, '$') AS lmp_text, NULL AS weeks FROM comp WHERE code IN ({lmp_codes})
  UNION ALL
  SELECT patient_id, visit, NULL, CASE WHEN regexp_full_match(json_extract_string(weeks, '$'), '[+-]?[0-9]+')
                                       THEN TRY_CAST(json_extract_string(weeks, '$') AS BIGINT) END
  FROM comp WHERE code IN ({age_codes})
  UNION ALL
  SELECT patient_id, visit, json_extract_string(value_x, '$'), NULL FROM seen
  WHERE active = 'true' AND code_system = '{code_system}' AND code IN ({lmp_codes})
  UNION ALL
  SELECT patient_id, visit, NULL, CAST(round(TRY_CAST(json_extract_string(value_x, '$.value') AS DECIMAL(38, 9)), 0) AS BIGINT)
  FROM seen WHERE active = 'true' AND code_system = '{code_system}' AND code IN ({age_codes})
),
dated AS (
  SELECT patient_id, visit,
         CASE WHEN weeks BETWEEN 1 AND 40 THEN visit - CAST(7 * weeks AS INT)
              WHEN regexp_full_match(lmp_text, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
              THEN CAST(try_strptime(lmp_text, '%Y-%m-%d') AS DATE) END AS start
  FROM given
),
starts AS (
  SELECT DISTINCT patient_id, start FROM dated
  WHERE (date_diff('day', start, visit) - dayofweek(visit) + dayofweek(start)) // 7 BETWEEN 1 AND 40
),
opening AS (
  SELECT patient_id, start FROM (
    SELECT *, lag(start) OVER (PARTITION BY patient_id ORDER BY start) AS before FROM starts)
  WHERE before IS NULL OR start - before >= {pregnancy_gap}
),
pregnancies AS (
  SELECT *, coalesce(lead(start) OVER (PARTITION BY patient_id ORDER BY start), DATE '9999-12-31') AS until FROM opening
),
visited AS (
  SELECT p.patient_id, p.start, (date_diff('day', p.start, v.visit) - dayofweek(v.visit) + dayofweek(p.start)) // 7 AS week
  FROM pregnancies p JOIN (SELECT DISTINCT patient_id, visit FROM seen) v
    ON v.patient_id = p.patient_id AND v.visit >= p.start AND v.visit < p.until
),
closed AS (
  SELECT p.patient_id, p.start, min(c.day) AS closed_on
  FROM pregnancies p JOIN (
    SELECT patient_id, CAST(timezone('UTC', last_updated) AS DATE) AS day, unnest(codings) AS coding FROM conditions) c
    ON c.patient_id = p.patient_id AND c.day >= p.start AND c.day < p.until
  WHERE json_extract_string(c.coding, '$.code') IN ({closing_codes}) GROUP BY ALL
)
SELECT p.patient_id, p.start AS start_date, p.start + {pregnancy_days} AS due_date,
       count(*) FILTER (week BETWEEN 1 AND 27) AS visits_1, count(*) FILTER (week BETWEEN 28 AND 35) AS visits_2,
       count(*) FILTER (week BETWEEN 36 AND 40) AS visits_3, any_value(closed_on) AS closed_on
FROM pregnancies p LEFT JOIN visited USING (patient_id, start) LEFT JOIN closed USING (patient_id, start)
GROUP BY p.patient_id, p.start
