-- Size and positive rate of the ML-ready view.
WITH p AS (
  SELECT * FROM patients
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY updated_at DESC) = 1
)
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(21 AS INTEGER) AS n_features,
       avg(CASE WHEN p.deterioration_hour >= 0
             AND p.deterioration_hour > v.hour_from_admission
             AND p.deterioration_hour <= v.hour_from_admission + 12 THEN 1.0 ELSE 0.0 END)
         AS positive_rate
FROM vitals v
JOIN labs l ON v.patient_id = l.patient_id AND v.hour_from_admission = l.hour_from_admission
LEFT JOIN p ON v.patient_id = p.patient_id
