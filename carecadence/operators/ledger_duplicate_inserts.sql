-- Ledger rows inserted more than once, identical in all seven columns.
SELECT id, identifier, name, mobile_no, template, status, "timestamp", count(*) AS copies
FROM sent_status
GROUP BY ALL
HAVING count(*) > 1
