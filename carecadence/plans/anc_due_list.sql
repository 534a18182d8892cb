-- Mothers due a reminder on the run date, without closing conditions or
-- today's contacts. Uses the best_reading_per_mother, closing_condition_matches
-- and contacted_today relations.
WITH cadence AS (
  SELECT *,
         CASE trimester WHEN 1 THEN 4 WHEN 2 THEN 2 WHEN 3 THEN 1 END AS week_range,
         CASE WHEN last_mens_date = '' THEN -1
              ELSE date_diff('day', try_strptime(last_mens_date, '%Y-%m-%d')::DATE, DATE '{as_of}') + {lead_days}
         END AS day_diff
  FROM best_reading_per_mother
),
due AS (
  SELECT * FROM cadence
  WHERE (day_diff > 0 AND day_diff % (7 * week_range) = 0)
     OR (day_diff < 0 AND dayofweek(DATE '{as_of}') + 1 = trimester + {lead_days} - 1)
)
SELECT source, patient_id, identifier, name, telecom, district, city, last_mens_date,
       gestational_age, trimester, last_visit_date, DATE '{next_visit}' AS next_visit_date
FROM due d
WHERE NOT EXISTS (SELECT 1 FROM closing_condition_matches c
                  WHERE c.identifier = d.identifier OR c.telecom = d.telecom)
  AND NOT EXISTS (SELECT 1 FROM contacted_today k
                  WHERE k.identifier = d.identifier OR k.mobile_no = d.telecom)
