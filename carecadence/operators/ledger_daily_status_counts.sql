-- Ledger rows and distinct identifiers per local send date, template and status.
SELECT CAST("timestamp" AS DATE) AS send_date, template, status,
       count(*) AS row_count, count(DISTINCT identifier) AS identifiers
FROM sent_status
GROUP BY ALL
