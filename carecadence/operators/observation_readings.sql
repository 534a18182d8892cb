-- Gestational-age readings usable on the run date: one row per observation
-- row x reading x name element x telecom element. Week differences count
-- the Sundays crossed; DuckDB numbers Sunday 0, hence the +1.
WITH parsed AS (
  SELECT o.*,
         CASE WHEN regexp_full_match(visit_date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
              THEN try_strptime(visit_date, '%Y-%m-%d')::DATE END AS visit
  FROM observations o
),
recent AS (
  SELECT * FROM parsed WHERE visit > DATE '{visit_floor}'
),
comp AS (
  SELECT * FROM (
    SELECT recent.*, unnest(components) AS c FROM recent
    WHERE active = 'true' OR active IS NULL
  )
  WHERE json_extract_string(c, '$.code.coding[0].system') = '{code_system}'
),
readings AS (
  SELECT source, patient_id, identifier, names, telecoms, district, city, visit_date, visit,
         'component_lmp' AS branch,
         CASE WHEN json_type(c, '$.valueDateTime') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
              ELSE json_extract_string(c, '$.valueDateTime') END AS lmp_text,
         NULL::BIGINT AS weeks
  FROM comp WHERE json_extract_string(c, '$.code.coding[0].code') IN ({lmp_codes})
  UNION ALL
  SELECT source, patient_id, identifier, names, telecoms, district, city, visit_date, visit,
         'component_age', NULL,
         CASE WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN TRY_CAST(v AS BIGINT) END
  FROM (SELECT *, CASE WHEN json_type(c, '$.valueQuantity.value') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
                       ELSE json_extract_string(c, '$.valueQuantity.value') END AS v
        FROM comp WHERE json_extract_string(c, '$.code.coding[0].code') IN ({age_codes}))
  UNION ALL
  SELECT source, patient_id, identifier, names, telecoms, district, city, visit_date, visit,
         'observation_lmp',
         CASE WHEN json_type(value_x) IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
              ELSE json_extract_string(value_x, '$') END,
         NULL
  FROM recent
  WHERE code_system = '{code_system}' AND active = 'true' AND code IN ({lmp_codes})
  UNION ALL
  SELECT source, patient_id, identifier, names, telecoms, district, city, visit_date, visit,
         'observation_age', NULL,
         round(TRY_CAST(v AS DECIMAL(38, 9)), 0)::BIGINT
  FROM (SELECT *, CASE WHEN json_type(value_x, '$.value') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
                       ELSE json_extract_string(value_x, '$.value') END AS v
        FROM recent
        WHERE code_system = '{code_system}' AND active = 'true' AND code IN ({age_codes}))
),
dated AS (
  SELECT *,
         CASE WHEN regexp_full_match(lmp_text, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
              THEN try_strptime(lmp_text, '%Y-%m-%d')::DATE END AS lmp
  FROM readings
),
aged AS (
  SELECT source, patient_id, identifier, names, telecoms, district, city,
         CASE WHEN ends_with(branch, '_lmp') THEN lmp_text ELSE '' END AS last_mens_date,
         visit_date AS last_visit_date,
         CASE WHEN ends_with(branch, '_lmp')
              THEN (date_diff('day', lmp, DATE '{as_of}') - (dayofweek(DATE '{as_of}') + 1) + (dayofweek(lmp) + 1)) // 7
              ELSE weeks + (date_diff('day', visit, DATE '{as_of}') - (dayofweek(DATE '{as_of}') + 1) + (dayofweek(visit) + 1)) // 7
         END AS gestational_age,
         branch
  FROM dated
  WHERE NOT ends_with(branch, '_lmp') OR lmp > DATE '{lmp_floor}'
),
named AS (
  SELECT *, CASE WHEN json_type(n, '$.text') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
                 ELSE json_extract_string(n, '$.text') END AS name
  FROM (SELECT *, unnest(names) AS n FROM aged)
),
phoned AS (
  SELECT *, CASE WHEN json_type(t, '$.value') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
                 ELSE json_extract_string(t, '$.value') END AS telecom
  FROM (SELECT *, unnest(telecoms) AS t FROM named)
)
SELECT source, patient_id, identifier, name, telecom, district, city,
       last_mens_date, last_visit_date, gestational_age, branch
FROM phoned
