-- The 12-hour look-ahead label for each distinct (patient, hour) of vitals.
WITH p AS (
  SELECT * FROM patients
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY updated_at DESC) = 1
), k AS (
  SELECT DISTINCT patient_id, hour_from_admission FROM vitals
)
SELECT k.patient_id, k.hour_from_admission, p.deterioration_hour,
       CASE WHEN p.deterioration_hour >= 0
             AND p.deterioration_hour > k.hour_from_admission
             AND p.deterioration_hour <= k.hour_from_admission + 12 THEN 1 ELSE 0 END
         AS deterioration_next_12h
FROM k LEFT JOIN p ON k.patient_id = p.patient_id
