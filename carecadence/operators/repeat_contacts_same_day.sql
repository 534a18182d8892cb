-- Mothers with more than one distinct ledger row on one day for one template.
SELECT send_date, template, identifier, count(*) AS row_count
FROM (SELECT DISTINCT *, CAST("timestamp" AS DATE) AS send_date FROM sent_status)
GROUP BY ALL
HAVING count(*) > 1
