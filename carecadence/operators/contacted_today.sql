-- Ledger rows of the run's template written on the run date, any status.
SELECT identifier, mobile_no
FROM sent_status
WHERE template = '{template_id}' AND CAST("timestamp" AS DATE) = DATE '{as_of}'
