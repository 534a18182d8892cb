-- One row per broadcast element of every gateway-log fetch.
SELECT fetch_id, b.id AS broadcast_id, b.send_at, b.message_template.id AS template_id,
       b.contact_extra['customer_name'] AS customer_name, b.contact_phone_number, b.status
FROM (SELECT fetch_id, unnest(data) AS b FROM gateway_log)
