-- Observation rows exported more than once, identical in all fifteen columns.
SELECT observation_id, last_updated, count(*) AS copies
FROM observations
GROUP BY ALL
HAVING count(*) > 1
