-- Identifiers seen under more than one patient id or source server.
SELECT identifier, count(DISTINCT patient_id) AS patient_ids, count(DISTINCT source) AS sources
FROM observations
WHERE identifier IS NOT NULL
GROUP BY identifier
HAVING count(DISTINCT patient_id) > 1 OR count(DISTINCT source) > 1
