-- Every vitals row with its patient's latest attributes.
WITH p AS (
  SELECT * FROM patients
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY updated_at DESC) = 1
)
SELECT v.patient_id, v.hour_from_admission, v.heart_rate, v.respiratory_rate, v.spo2_pct,
       v.temperature_c, v.systolic_bp, v.diastolic_bp, v.oxygen_device, v.oxygen_flow,
       v.mobility_score, v.nurse_alert,
       p.age, p.gender, p.comorbidity_index, p.admission_type, p.baseline_risk_score, p.los_hours,
       p.deterioration_event, p.deterioration_within_12h_from_admission, p.deterioration_hour
FROM vitals v LEFT JOIN p ON v.patient_id = p.patient_id
