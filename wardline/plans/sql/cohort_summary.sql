-- Latest patient versions per (admission route, sex): size, mean age and stay, outcome rates.
WITH p AS (
  SELECT * FROM patients
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY updated_at DESC) = 1
)
SELECT admission_type, gender, CAST(count(*) AS BIGINT) AS n_patients,
       avg(age) AS mean_age, avg(los_hours) AS mean_los_hours,
       avg(CASE WHEN deterioration_event = 1 THEN 1.0 ELSE 0.0 END) AS event_rate,
       avg(CASE WHEN deterioration_within_12h_from_admission = 1 THEN 1.0 ELSE 0.0 END) AS early_event_rate
FROM p GROUP BY admission_type, gender
