-- Stored observations per source and UTC day, with distinct patients.
SELECT source, CAST(timezone('UTC', last_updated) AS DATE) AS day,
       count(*) AS row_count, count(DISTINCT patient_id) AS patients
FROM observations
GROUP BY ALL
