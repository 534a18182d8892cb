-- Report rows per month, city and outcome, dry-run rows left out.
SELECT month, city, outcome, count(*) AS row_count
FROM outreach_report
WHERE mode IS NULL OR mode <> 'Testing'
GROUP BY ALL
