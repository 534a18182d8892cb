-- Each message template with its ledger totals, unused templates included.
SELECT t.template_id, t.name, t.status,
       count(s.template) AS row_count,
       count(*) FILTER (WHERE s.status = 'sent') AS sent,
       min(CAST(s."timestamp" AS DATE)) AS first_send,
       max(CAST(s."timestamp" AS DATE)) AS last_send
FROM message_templates t LEFT JOIN sent_status s ON s.template = t.template_id
GROUP BY t.template_id, t.name, t.status
