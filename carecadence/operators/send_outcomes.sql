-- Final outcome per (run_date, template, patient_id): the highest attempt,
-- then the latest call, then the lowest code decides.
WITH d AS (SELECT DISTINCT * FROM send_attempts),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_date, template, patient_id
                               ORDER BY attempt_no DESC, attempted_at DESC, status_code ASC NULLS LAST,
                                        mobile DESC) AS rn
  FROM d
),
counts AS (
  SELECT run_date, template, patient_id, count(DISTINCT attempt_no) AS attempts
  FROM d GROUP BY run_date, template, patient_id
)
SELECT r.run_date, r.template, r.patient_id, c.attempts, r.attempt_no AS final_attempt_no,
       r.mobile AS final_mobile, r.status_code AS final_status_code,
       CASE WHEN r.status_code = 200 THEN 'sent' ELSE 'failed' END AS outcome
FROM ranked r JOIN counts c
  ON r.run_date = c.run_date AND r.template = c.template AND r.patient_id IS NOT DISTINCT FROM c.patient_id
WHERE r.rn = 1
