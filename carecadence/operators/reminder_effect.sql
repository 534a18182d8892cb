-- Per stage, the share of delivered reminders followed by a visit, and the share expected
-- from the undelivered ones of the same districts.
WITH reminders AS (
  SELECT patient_id, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS day, district, trimester,
         bool_or(coalesce(status = '200', false)) AS delivered
  FROM outreach_report
  WHERE mode IS DISTINCT FROM 'Testing' AND patient_id <> ''
    AND regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND CAST(try_strptime(date, '%Y-%m-%d') AS DATE) <= DATE '{effect_end}' - {followup_days}
  GROUP BY ALL
),
visits AS (
  SELECT DISTINCT patient_id, CAST(try_strptime(visit_date, '%Y-%m-%d') AS DATE) AS visit
  FROM observations WHERE regexp_full_match(visit_date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
),
followed AS (
  SELECT r.*, EXISTS (SELECT 1 FROM visits v WHERE v.patient_id = r.patient_id
                      AND v.visit > r.day AND v.visit <= r.day + {followup_days}) AS came
  FROM reminders r
),
anyway AS (
  SELECT trimester, district, avg(CAST(came AS INT)) AS share FROM followed WHERE NOT delivered GROUP BY ALL
),
beside AS (
  SELECT f.*, a.share
  FROM followed f LEFT JOIN anyway a
    ON a.trimester IS NOT DISTINCT FROM f.trimester AND a.district IS NOT DISTINCT FROM f.district
)
SELECT trimester, count(*) FILTER (delivered) AS delivered, count(*) FILTER (NOT delivered) AS undelivered,
       count(share) FILTER (delivered) AS compared,
       avg(CAST(came AS INT)) FILTER (delivered AND share IS NOT NULL) AS visit_rate,
       avg(share) FILTER (delivered) AS expected_rate
FROM beside GROUP BY trimester
