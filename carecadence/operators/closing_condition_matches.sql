-- (identifier, telecom) of conditions with a closing code updated after the
-- look-back floor, one row per condition x closing coding x telecom element.
SELECT identifier,
       CASE WHEN json_type(t, '$.value') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL
            ELSE json_extract_string(t, '$.value') END AS telecom
FROM (
  SELECT identifier, unnest(telecoms) AS t
  FROM (
    SELECT identifier, telecoms, unnest(codings) AS coding
    FROM conditions
    WHERE CAST(timezone('UTC', last_updated) AS DATE) > DATE '{lmp_floor}'
  )
  WHERE json_extract_string(coding, '$.code') IN ({closing_codes})
)
