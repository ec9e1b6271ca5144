-- Per normalised cohort: rows, distinct members, admitted members, members with an event.
WITH cm AS (SELECT lower(trim(cohort)) AS cohort, patient_id FROM cohort_members),
p AS (
  SELECT patient_id, deterioration_event FROM patients
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY updated_at DESC) = 1
), m AS (SELECT DISTINCT cohort, patient_id FROM cm)
SELECT r.cohort, r.n_rows, s.n_members, s.n_admitted, s.n_with_event
FROM (SELECT cohort, CAST(count(*) AS BIGINT) AS n_rows FROM cm GROUP BY cohort) r
JOIN (
  SELECT m.cohort, CAST(count(*) AS BIGINT) AS n_members,
         CAST(count(p.patient_id) AS BIGINT) AS n_admitted,
         CAST(count(*) FILTER (WHERE p.deterioration_event = 1) AS BIGINT) AS n_with_event
  FROM m LEFT JOIN p ON m.patient_id = p.patient_id GROUP BY m.cohort
) s USING (cohort)
