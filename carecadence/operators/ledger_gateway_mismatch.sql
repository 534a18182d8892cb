-- Ledger rows marked sent with no broadcast that day, template and exact name.
WITH sent AS (
  SELECT DISTINCT CAST("timestamp" AS DATE) AS send_date, template, identifier, name
  FROM sent_status WHERE status = 'sent'
),
entries AS (
  SELECT substr(b.send_at, 1, 10) AS day, b.message_template.id AS template_id,
         b.contact_extra['customer_name'] AS customer_name
  FROM (SELECT unnest(data) AS b FROM gateway_log)
)
SELECT * FROM sent s
WHERE NOT EXISTS (SELECT 1 FROM entries e
                  WHERE e.day = strftime(s.send_date, '%Y-%m-%d') AND e.template_id = s.template
                    AND e.customer_name = s.name)
