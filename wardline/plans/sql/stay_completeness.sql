-- Per hour since admission: stays that reach it, and those that vitals, labs and both cover there.
WITH p AS (
  SELECT patient_id, los_hours FROM patients
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY updated_at DESC) = 1
), grid AS (
  SELECT patient_id, CAST(unnest(range(0, los_hours)) AS INTEGER) AS hour_from_admission
  FROM p WHERE los_hours > 0
), vk AS (SELECT DISTINCT patient_id, hour_from_admission, 1 AS v FROM vitals),
lk AS (SELECT DISTINCT patient_id, hour_from_admission, 1 AS b FROM labs)
SELECT hour_from_admission, count(*) AS n_stays, count(v) AS n_vitals, count(b) AS n_labs,
       count(v + b) AS n_both, count(v + b) / count(*) AS share_covered
FROM grid LEFT JOIN vk USING (patient_id, hour_from_admission) LEFT JOIN lk USING (patient_id, hour_from_admission)
GROUP BY hour_from_admission
