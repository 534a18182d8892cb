-- Patients and days on which ledger, attempts and report don't tell the same of a reminder.
WITH ledger AS (
  SELECT nullif(nullif(id, ''), 'None') AS patient_id, CAST("timestamp" AS DATE) AS day,
         bool_or(coalesce(status = 'sent', false)) AS ledger_sent
  FROM sent_status GROUP BY 1, 2
),
attempts AS (
  SELECT nullif(nullif(patient_id, ''), 'None') AS patient_id, CAST(run_date AS DATE) AS day,
         bool_or(coalesce(status_code = 200, false)) AS attempts_sent
  FROM send_attempts GROUP BY 1, 2
),
report AS (
  SELECT nullif(nullif(patient_id, ''), 'None') AS patient_id, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS day,
         bool_or(coalesce(status = '200', false)) AS report_sent
  FROM outreach_report
  WHERE mode IS DISTINCT FROM 'Testing' AND regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
  GROUP BY 1, 2
),
keys AS (
  SELECT patient_id, day FROM ledger UNION SELECT patient_id, day FROM attempts UNION SELECT patient_id, day FROM report
)
SELECT k.patient_id, k.day, ledger_sent, attempts_sent, report_sent
FROM keys k
LEFT JOIN ledger l ON l.patient_id IS NOT DISTINCT FROM k.patient_id AND l.day = k.day
LEFT JOIN attempts a ON a.patient_id IS NOT DISTINCT FROM k.patient_id AND a.day = k.day
LEFT JOIN report r ON r.patient_id IS NOT DISTINCT FROM k.patient_id AND r.day = k.day
WHERE ledger_sent IS NULL OR report_sent IS NULL OR ledger_sent <> report_sent
   OR coalesce(attempts_sent, false) <> ledger_sent
